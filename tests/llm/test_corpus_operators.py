"""Near copies, mixing, token files, the archive and the two models against brute force, round trips and held-out rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from corpus import documents, prose, texts, words

import corpus_pipeline
from dinecard.llm import language_model, linking, mixing, near_documents, near_lines, token_files, toxicity, web_archive
from dinecard.llm.linking import components


def groups_of(sets: dict[int, frozenset]) -> dict[int, int]:
    """Smallest id reachable over pairs with four fifths in common, by comparing all pairs."""
    top = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and top[a] > top[b]:
                    top[a], changed = top[b], True
    return top


def test_near_documents_match_all_pairs(spark):
    rows = texts()
    sets = {}
    for i, text in enumerate(rows):
        w = words(text)
        sets[3 * i + 1] = frozenset(zip(w, w[1:], strict=False)) if len(w) > 1 else frozenset(map(tuple, [w] if w else []))
    docs = documents(spark, rows)
    got = near_documents.near_groups(docs, width=2).collect()
    expected = groups_of(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()
    }
    assert near_documents.keep_one(docs).columns == docs.columns
    assert near_documents.near_groups(docs.where("false")).count() == 0


def test_texts_larger_than_a_block_are_compared(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK", 50)
    base = prose(7, 400).split()
    rows = [" ".join(f"{w}{k}" if k and i % 20 == k else w for i, w in enumerate(base)) for k in range(4)]
    rows.append(" ".join("other" if i % 20 == 1 else w for i, w in enumerate(base[:390])))
    sets = {3 * i + 1: frozenset(zip(text.split(), text.split()[1:], strict=False)) for i, text in enumerate(rows)}
    got = near_documents.near_groups(documents(spark, rows), width=2, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == groups_of(sets)
    # Alike enough to share bands, too different to be linked: one outsider for many rows of blocks.
    apart = near_documents.near_groups(documents(spark, rows[1:3]), width=2, percent=95).collect()
    assert {r.doc_id: r.component_id for r in apart} == {1: 1, 4: 4}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    both, a, b = (np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (8000, 1000, 1000))
    sketch = [near_documents.compressed(near_documents.smallest_hashes(np.union1d(both, x)))[None, :] for x in (a, b)]
    estimate = near_documents.similarity(*sketch, np.array([9000.0]), np.array([9000.0]))[0]
    assert abs(estimate - 0.8) < 0.12


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 120)] + [(50, i) for i in range(30, 49)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(100, 121)} == {100} and {got[i] for i in [*range(30, 49), 50]} == {30} and 7 not in got


def test_near_lines_leave_one_of_each_group(spark):
    line = "The committee will meet again on the first Monday of next month in the main hall"
    rows = [f"{line}.\nunique words here\n---", f"{line}!\n---\n{line}.", None, "", "something else entirely"]
    docs = documents(spark, rows)
    removed = near_lines.duplicate_lines(docs)
    assert {(r.doc_id, r.line, r.kept_id, r.kept_line) for r in removed.collect()} == {(4, 0, 1, 0), (4, 2, 1, 0)}
    got = {r.doc_id: (r.text, r.n_removed) for r in near_lines.without_lines(docs, removed).collect()}
    assert got == {1: (rows[0], 0), 4: ("---", 2), 7: (None, 0), 10: ("", 0), 13: (rows[4], 0)}


def plain_line_groups(docs):
    """All lines to the first line that they are linked with, from all pairs of distinct lines."""
    places = {}
    for doc_id, text in docs:
        for i, line in enumerate((text or "").split("\n")):
            if any(c.isalnum() for c in line):
                places.setdefault(line.lower(), []).append((doc_id, i))
    runs = {x: {x[i : i + 3] for i in range(len(x) - 2)} for x in places}
    top = {x: min(p) for x, p in places.items()}
    for _ in places:
        moved = False
        for a, b in combinations(places, 2):
            if 100 * len(runs[a] & runs[b]) >= 80 * len(runs[a] | runs[b]) > 0 and top[a] != top[b]:
                top[a] = top[b] = min(top[a], top[b])
                moved = True
        if not moved:
            break
    return {(*p, *top[x]) for x, found in places.items() for p in found if p != top[x]}


def test_near_lines_equal_all_pairs_in_two_scripts_and_with_large_ids(spark):
    rng = random.Random(8)
    latin, chinese = [prose(i, 12).replace("\n", " ") for i in range(25)], ["".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(70)) for _ in range(25)]
    lines = [*latin, *chinese, "short", "Short", "", "- - -"]
    for line in [*latin, *chinese]:
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            lines.append(line[:at] + rng.choice("xyz") + line[at + 1 :])
    rng.shuffle(lines)
    rows = [((1 << 40) + rng.randrange(1 << 20) * (1 << 24), "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    rows += [(5, None), (6, "")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, line int").repartition(3)
    got = {(r.doc_id, r.line, r.kept_id, r.kept_line) for r in near_lines.duplicate_lines(frame).collect()}
    assert got == plain_line_groups(rows) != set()
    assert near_lines.duplicate_lines(frame.where("false")).isEmpty()


def test_short_lines_that_differ_inside_are_near(spark):
    rows = [
        "Page 3 of 12 - Annual report of the board\nPrinted on 4 May 2021 in Geneva", "Page 7 of 12 - Annual report of the board",
        "Printed on 9 May 2021 in Geneva\nPrinted by hand on old paper", "Minutes of the annual meeting",
    ]
    removed = near_lines.duplicate_lines(documents(spark, rows)).collect()
    assert {(r.doc_id, r.line, r.kept_id, r.kept_line) for r in removed} == {(4, 0, 1, 0), (7, 0, 1, 1)}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [prose(i, 20 + i % 50) for i in range(400)] + [None, ""]
    docs = documents(spark, rows)
    taken = mixing.repeats(docs)
    first, again = ({r.doc_id: r for r in taken_again.collect()} for taken_again in (taken, mixing.repeats(docs.repartition(3))))
    assert first == again and all(0 <= r.times <= 2 for r in first.values())
    sizes, got, targets = Counter(), Counter(), {}
    for i, text in enumerate(rows):
        source, r = ["big", "big", "b", None, "a"][i % 5], first[3 * i + 1]
        assert r["size"] == len(words(text))
        sizes[source] += r["size"]
        got[source] += r["size"] * r.times
        targets[source] = r.target
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()), rel_tol=1e-9)
    assert all(abs(got[s] - t) <= 40 and t <= 2 * sizes[s] + 1e-6 for s, t in targets.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in first.values())


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(2)
    chances, sizes = np.full(300, 0.37), rng.integers(1, 1000, 300)
    moved = mixing.flight(chances, sizes)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert math.isclose(moved.sum(), chances.sum()) and math.isclose(moved @ sizes, chances @ sizes)


def test_token_files_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = token_files.default_tokenizer()
    rng = random.Random(3)
    odd = ["".join(rng.choices([" ", "  ", "\n", "a", "B!", "'s", "é", "\t", "\x1c", "12", " x", "\r\n"], k=9)) for _ in range(300)]
    rows = [*texts(), *odd]
    token_files.write_tokens(documents(spark, rows), f"{scratch_dir}/tokens", file)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_index(spark, f"{scratch_dir}/tokens").collect()}
    tokenizer, start, expected = Tokenizer.from_file(file), 0, {}
    for i, text in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[3 * i + 1] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected


def test_texts_are_encoded_whole_where_the_tokenizer_may_join_pieces(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = ["Two Words", " lead", None, "a  b\nc d", "Two Words"]
    token_files.write_tokens(documents(spark, rows), f"{scratch_dir}/tokens", file)
    got = {r.doc_id: list(r.ids) for r in token_files.read_tokens(spark, f"{scratch_dir}/tokens", range(20)).collect()}
    tokenizer = Tokenizer.from_file(file)
    assert got == {3 * i + 1: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(rows)}


def test_chosen_documents_are_read_without_the_others(spark, scratch_dir):
    token_files.write_tokens(documents(spark, [f"text {i}" for i in range(6000)]), f"{scratch_dir}/tokens", token_files.default_tokenizer())
    found = token_files.read_tokens(spark, f"{scratch_dir}/tokens", [301, 304, 2])
    assert sorted(r.doc_id for r in found.collect()) == [301, 304]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 2000


def test_archive_stores_each_payload_once_and_restores_records(spark, scratch_dir):
    pages = [(5, "http://a/x", "<p>é</p>"), (2, "http://b/\r\ny", "<p>é</p>"), (9, None, None), (7, "http://c", ""), (8, "http://d", "WARC/1.1\r\n\r\n")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir + "/archive")
    records = web_archive.read_records(spark, scratch_dir + "/archive")
    got = {r.page_id: r for r in records.collect()}
    assert spark.read.parquet(scratch_dir + "/archive/payloads").count() == 3
    for page, _, html in pages:
        payload = (html or "").encode()
        assert bytes(got[page].payload) == payload and got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: (r.record_type, r.refers_to) for p, r in got.items()} == {
        2: ("response", None), 5: ("revisit", 2), 7: ("response", None), 9: ("revisit", 7), 8: ("response", None),
    }
    whole = {r.page_id: bytes(r.record) for r in web_archive.warc_records(records).collect()}
    assert whole[8].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and whole[8].endswith(b"\r\n\r\nWARC/1.1\r\n\r\n\r\n\r\n")
    assert b"\r\nWARC-Date: 2" in whole[8] and b"WARC-Profile: http" in whole[5] and b"WARC-Profile" not in whole[8]


def test_records_of_a_damaged_payload_are_marked_and_not_lost(spark, scratch_dir):
    pages = [(1, "http://a", "good"), (2, "http://b", "bad"), (3, "http://c", "bad"), (4, "http://d", "lost")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/whole")
    spark.read.parquet(f"{scratch_dir}/whole/headers").write.parquet(f"{scratch_dir}/hurt/headers")
    payloads = spark.read.parquet(f"{scratch_dir}/whole/payloads").where("page_id <> 4")
    payloads.selectExpr("page_id", "if(page_id = 2, cast('bat' as binary), payload) payload").write.parquet(f"{scratch_dir}/hurt/payloads")
    got = {r.page_id: (r.damaged, r.payload_bytes) for r in web_archive.read_records(spark, f"{scratch_dir}/hurt").collect()}
    assert got == {1: (False, 4), 2: (True, None), 3: (True, None), 4: (True, None)}


def test_toxicity_on_held_out_documents(spark, data_dir):
    rows = toxicity.document_toxicity(spark, f"{data_dir}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    marked = rows.join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in marked) >= 0.9 * len(marked)


def test_toxicity_knows_rare_telling_words(spark):
    # Made-up words stand in for the telling ones: 50 common words have over 2,000 n-grams before those of the rare ones.
    rng = random.Random(4)
    common, rare = (["".join(rng.choices("bcdfghjkpqwxyz", k=12)) for _ in range(n)] for n in (50, 10))
    toxic = [" ".join([prose(i, 30), *rng.sample(common, 25), *[rare[i % 10]] * (i < 100)]) for i in range(200)]
    clean = [prose(i, 30) for i in range(200)]
    docs = spark.createDataFrame([(i, t, int(i < 200)) for i, t in enumerate(toxic + clean)], "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(i, f"{prose(500 + i, 30)} {w}") for i, w in enumerate([*rare, ""])], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(new, toxicity.train(docs.drop("toxic"), docs.drop("text"))).collect()}
    assert got.pop(10) < 0.5 < min(got.values())


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = documents(spark)
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, empty)).collect()
    assert len(got) == len(texts()) and all(0 <= r.score < 0.5 for r in got)


def test_language_model_counts_and_held_out_gain(spark):
    rows = [*[prose(i % 41, 100 + i) for i in range(200)], *texts()]  # each phrase is in training and in held-out texts
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id % 4 <> 0").collect()}
    counts = Counter(w for i, t in enumerate(rows) if (3 * i + 1) % 4 for w in [*words(t), 0])
    total = sum(counts.values())
    for i, text in enumerate(rows):
        w, r = [*words(text), 0], got[3 * i + 1]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), rel_tol=1e-9)
    # Gain is judged on held-out texts of the kind it learnt from, not on the one long text of new phrases.
    held_out = [r for r in got.values() if r.doc_id % 4 == 0 and r.doc_id <= 600]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.where("false"), "true").count() == 0


def test_language_model_scores_files_that_landed_twice(spark, scratch_dir):
    docs = documents(spark).coalesce(1)
    for _ in range(2):
        docs.write.mode("append").parquet(f"{scratch_dir}/twice")
    got = Counter(r.doc_id for r in language_model.score_texts(spark.read.parquet(f"{scratch_dir}/twice"), "doc_id % 4 <> 0").collect())
    assert got == {3 * i + 1: 2 for i in range(len(texts()))}


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == sizes[-1]


def test_outsiders_of_any_size_are_linked_as_by_comparing_sets():
    rng = random.Random(5)
    sets = [np.array(sorted(rng.sample(range(30), n)), np.uint64) for n in (0, 1, 9, 10, 11, 24, 25, 26, 29, 30, 0)]
    held = near_documents._Outsiders(list(range(len(sets))), [i % 3 for i in range(len(sets))], sets)
    for other in sets[1:-1]:
        mine = set(other.tolist())
        close = {i for i, s in enumerate(sets) if len(s) and i % 3 != 1 and 5 * len(mine & set(s.tolist())) >= 4 * len(mine | set(s.tolist()))}
        assert set(held.linked(other, 1, 80).tolist()) == close

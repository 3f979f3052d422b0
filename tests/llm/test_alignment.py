"""Token alignment against a plain comparison of every token with every other."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus import documents, texts
from dinecard.llm import alignment, pieces

# Made-up texts with white space, marks and special tokens in odd places.
ODD = ["a  b", " lead", "trail  ", "<s> x <|endoftext|> y", "▁ not a space", "x\n y\tz", "é à ñ", "　wide　", "it's 1 2 33", "漢字 かな", "😀 😀", "\x00\x7f a"]


@pytest.fixture(scope="module")
def encoders():
    a_file, b_file = alignment.default_tokenizers()
    a, b = pieces.byte_level_encoder(a_file, True), pieces.sentence_piece_encoder(b_file)
    assert a.cuts and b.cuts
    return a, b


def spans(encoder, ids):
    end, found = 0, []
    for i in ids:
        found.append((i, end, end := end + int(encoder.widths[i])))
    return found


def plain_alignment(encoders, text):
    """Tokens and groups written out, and the id pairs of all links."""
    a, b = encoders
    if not text:
        return 0, 0, "", []
    whole = " " + text
    a_ids, b_ids = a.encode(whole), b.encode(whole)
    if any(e.spelled(np.array(ids, np.int32)) != whole.encode() for e, ids in ((a, a_ids), (b, b_ids))):
        return 0, 0, "", []
    left, right = spans(a, a_ids), spans(b, b_ids)
    links = [(x, y) for x, s, e in left for y, t, f in right if s < f and t < e]
    groups, start = [], 0
    for stop in sorted({e for _, _, e in left} & {e for _, _, e in right}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= stop) for side in (left, right)))
        start = stop
    return len(left), len(right), ";".join(groups), links


def test_measures_equal_a_comparison_of_all_tokens(spark, encoders, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2_000)
    rows = [t[:600] if t else t for t in texts()] + ODD + ODD[:3]
    got = {r.doc_id: r for r in alignment.alignment_measures(documents(spark, rows), *alignment.default_tokenizers()).collect()}
    plain = [plain_alignment(encoders, t) for t in rows]
    held = Counter(pair for *_, links in plain for pair in set(links))
    highest = Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    assert len(got) == len(rows)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        r = got[3 * i + 1]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, len(links)), rows[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert r.n_best == sum(held[p] == highest[p[0]] for p in links)
        assert r.count_sum == sum(held[p] for p in links)


def test_aligned_ids_spell_the_text(spark, encoders):
    rows = [r for r in alignment.align_tokens(documents(spark), *alignment.default_tokenizers()).collect() if r.a_ids]
    for r in rows:
        start = (0, 0)
        for stop in zip(r.a_ends, r.b_ends, strict=True):
            left, right = (e.spelled(np.array(ids[i:j], np.int32)) for e, ids, i, j in zip(encoders, (r.a_ids, r.b_ids), start, stop, strict=True))
            assert left == right
            start = stop
        assert start == (len(r.a_ids), len(r.b_ids))


def test_merge_pieces_find_what_one_merge_finds():
    rng = random.Random(5)
    for size in (1, 2, 3, 7, 50):
        last = rng.randint(60, 90)
        a, b = (np.array(sorted({*rng.sample(range(1, last), rng.randint(0, 40)), last})) for _ in range(2))
        cuts = alignment.merge_cuts(a, b, size)
        assert all(abs(i + j - size * k) <= 1 for k, (i, j) in enumerate(cuts[:-1]))
        parts = [alignment.merge_piece(a, b, *piece) for piece in zip(cuts, cuts[1:])]
        links = {(int(i), int(j)) for p in parts for i, j in zip(p[0], p[1])}
        starts = [np.concatenate([[0], x[:-1]]) for x in (a, b)]
        assert links == {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
        assert sum(len(p[0]) for p in parts) == len(links)
        assert [int(a[i - 1]) for p in parts for i in p[2]] == sorted(set(a.tolist()) & set(b.tolist()))


def test_pieces_are_encoded_as_in_their_text(encoders):
    rng = random.Random(3)
    signs = ["a", "é", " ", " ", "\n", "　", "\xa0", "\x85", "▁", "1", "'s", "漢", "<s>", "<0x41>", "\t", "Z", ".", "…"]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(500)]
    cut, rows = pieces.cut_pieces(pa.array([" " + t for t in made]))
    for encoder in encoders:
        ids, ends, exact = encoder.encode_pieces(cut)
        for i, text in enumerate(made):
            whole = encoder.encode(" " + text)
            assert exact[rows[i] : rows[i + 1]].all() == (encoder.spelled(np.array(whole, np.int32)) == (" " + text).encode())
            if exact[rows[i] : rows[i + 1]].all():
                assert ids[ends[rows[i]] : ends[rows[i + 1]]].tolist() == whole


def test_no_documents_give_no_rows(spark):
    assert alignment.alignment_measures(documents(spark, []), *alignment.default_tokenizers()).isEmpty()


def test_tokenizer_folder_is_read_from_the_environment():
    assert all(os.path.dirname(f) == os.environ["TOKENIZER_DIR"].rstrip("/") for f in alignment.default_tokenizers())

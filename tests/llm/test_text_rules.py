"""Quality rules, license notices and benchmark passages against plain Python readings."""

from __future__ import annotations

from collections import Counter

from corpus import PLAIN_WORD, documents, prose, texts, words

from dinecard.llm import decontamination, licenses, quality


def measured(text: str | None) -> tuple:
    w = [x for x in (text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if x]
    counts = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {j for i in range(len(w) - 2) if counts[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for x in w for c in x), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_a_plain_reading(spark):
    rows = [*texts(), "a b c a b c a", "Same line\nSame line\n\nSame line", "#tag *bold* | a|b <x>", "x " * 400]
    got = {r.doc_id: r for r in quality.ledger(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        r = got[3 * i + 1]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text)


def test_quality_policies_and_ablations(spark):
    junk = " ".join(f"{w}%%%" for w in prose(5, 80).split())
    rows = [prose(1, 100), junk, "too short", None, "again and again " * 40]
    docs = documents(spark, rows)
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    assert quality.keep_good(docs).columns == docs.columns
    assert {r.doc_id for r in quality.keep_good(docs, "base").collect()} == {1, 4}
    costs = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablations(quality.ledger(docs)).collect()}
    assert costs["few_words"] == (2, 2) and costs["many_symbols"] == (1, 1) and costs["long_words"] == (0, 0)
    assert quality.ledger(docs.where("false")).count() == 0


def test_license_labels_places_and_overlaps(spark):
    rows = [
        "Licensed under the Apache License, Version 2.0", "CC-BY-SA 4.0; cc by cc by", None, "",
        "GNU General Public License v3 or later", "the MIT  LICENSE", "accbyc", "SPDX-License-Identifier: BSD-3-Clause",
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    found = [got[3 * i + 1] for i in range(len(rows))]
    assert [r.labels for r in found] == [
        "apache,apache-2.0", "cc-by,cc-by-sa-4.0", "", "", "gpl,gpl-3", "mit", "", "bsd-3-clause,spdx",
    ]
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in found[:3]] == [(8, 1, 3, 3), (9, 3, 0, 7), (0, 0, None, None)]
    assert all(0 <= r.score <= 1 for r in found)
    assert len(licenses.signatures()) > 200


def test_license_names_joined_with_their_versions(spark):
    cases = {
        "under GPLv2": "gpl-2", "GPLv3+": "gpl-3", "gpl3": "gpl-3", "LGPLv2.1 only": "lgpl-2.1", "LGPL21": "lgpl-2.1", "the AGPLv3": "agpl-3",
        "WTFPLv2": "wtfpl-2", "BSD 3-Clause": "bsd-3-clause", "Creative\nCommons Attribution 4.0": "cc-by-4.0", "Unlicence": "unlicense",
        "New BSD License": "bsd", "GPLv4": "",
    }
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, list(cases))).collect()}
    assert [got[3 * i + 1] for i in range(len(cases))] == list(cases.values())


def test_license_wording_without_a_name(spark):
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    cases = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\ndocumentation files": "mit",
        "Permission is hereby granted, free of charge": "mit",
        "Redistribution and use in source and binary\n * forms, with or without modification, are permitted": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        f"{isc}, provided that the above copyright notice appears": "isc", f"{isc}.": "0bsd",
        "The origin of this software must not be misrepresented": "zlib", "Permission to enter is granted": "",
    }
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, list(cases))).collect()}
    assert [got[3 * i + 1] for i in range(len(cases))] == list(cases.values())
    assert [p for p, _, _ in licenses.signatures() if not any(needle in p for needle in licenses.TELLING)] == []


def test_benchmark_passages_match_a_plain_search(spark, monkeypatch):
    passage = prose(1, 120)
    items = [(1, passage), (2, prose(50, 40)), (3, "two words"), (4, None), (5, ""), (6, prose(50, 40))]
    rows = [*texts(), "x " + " ".join(prose(50, 40).split()[5:19]) + " y", "Two, WORDS two words"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns: dict[tuple, set[int]] = {}
    for item, text in items:
        w = words(text, PLAIN_WORD)
        for i in range(max(1, len(w) - 12) if w else 0):
            patterns.setdefault(tuple(w[i : i + 13]), set()).add(item)
    expected = {}
    for i, text in enumerate(rows):
        w, hit, found = words(text, PLAIN_WORD), set(), set()
        for n in {len(p) for p in patterns}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in patterns:
                    hit.update(range(at, at + n))
                    found |= patterns[tuple(w[at : at + n])]
        expected[3 * i + 1] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    docs = documents(spark, rows)
    for block_bytes in (10**6, 10):  # one pass, and one for every item
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        got = decontamination.find_items(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in got} == expected
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in expected.items() if not v[3]}
    assert decontamination.find_items(docs, benchmark.where("false")).where("contaminated").count() == 0


def test_rows_that_share_an_id_keep_their_own_passages(spark, monkeypatch):
    first, second = prose(1, 20), prose(2, 20)
    docs = spark.createDataFrame([(1, first), (1, second), (None, first), (None, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string")
    for block_bytes in (10**6, 10):  # one pass, and one for every item
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        got = decontamination.find_items(docs, benchmark).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.item_ids) for r in got) == sorted(
            [(1, len(words(first, PLAIN_WORD)), [1]), (1, len(words(second, PLAIN_WORD)), [2]), (0, len(words(first, PLAIN_WORD)), [1]), (0, 1, [])]
        )


def test_benchmark_items_without_an_id_still_hit_words(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"a {passage} b"), (2, "nothing here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (7, passage), (None, None), (8, "rare")], "item_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 1):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        got = {r.doc_id: (r.n_hit, list(r.item_ids)) for r in decontamination.find_items(docs, benchmark).collect()}
        assert got == {1: (13, [7]), 2: (0, [])}

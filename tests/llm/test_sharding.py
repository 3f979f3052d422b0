"""Sharding against a ring walked one document at a time."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus import documents
from dinecard.llm import sharding


def shards_of(docs, shards):
    return {r.doc_id: r.shard for r in sharding.assign_shards(docs.select("doc_id"), shards).collect()}


def test_shards_are_level_and_slots_have_no_gaps(spark):
    for n, shards in ((1003, 8), (5, 8), (64, 4), (1, 3)):
        docs = documents(spark, ["same text"] * n)
        rows = sharding.assign_shards(docs, shards).collect()
        assert Counter(r.doc_id for r in rows) == Counter(3 * i + 1 for i in range(n))
        slots = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots.get(s, [])) for s in range(shards)]
        assert sum(sizes) == n and max(sizes) - min(sizes) <= 1


def test_shares_follow_the_ring(spark):
    shards = 3
    wanted = {r.point: r.wanted for r in sharding.ring(spark, shards).collect()}
    assert sorted(wanted) == list(range(sharding.POINTS))
    assert all(sorted(w) == [0, 1, 2] for w in wanted.values())
    # The next shard changes exactly where a node stands.
    changes = sum(wanted[p][0] != wanted[p - 1][0] for p in range(1, sharding.POINTS))
    assert sharding.NODES < changes < shards * sharding.NODES

    counts = {p: 1 + p % 5 for p in range(0, sharding.POINTS, 97)}
    total = sum(counts.values())
    room = {s: total // shards + (s < total % shards) for s in range(shards)}
    asked, expected = [(p, n, 0) for p, n in sorted(counts.items())], Counter()
    while asked:
        left, now = [], dict(room)
        for p, n, _ in asked:
            shard = next(s for s in wanted[p] if now[s])
            take = min(n, room[shard])
            expected[p, shard] += take
            room[shard] -= take
            if n > take:
                left.append((p, n - take, 0))
        asked = left
    given = sharding.share_places(spark.createDataFrame(list(counts.items()), "point long, n long"), shards).collect()
    runs = sorted((r.first, r.point, r.shard) for r in given)
    ends = [r[0] for r in runs[1:]] + [total]
    found = Counter()
    for (first, point, shard), end in zip(runs, ends, strict=True):
        found[point, shard] += end - first
    assert found == +expected


def test_most_documents_keep_their_shard_when_one_is_added(spark):
    docs = documents(spark, ["text"] * 4000)
    before, after = shards_of(docs, 8), shards_of(docs, 9)
    moved = sum(before[d] != after[d] for d in before) / len(before)
    assert 1 / 9 - 0.01 <= moved < 0.3


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    docs = spark.range(900).select(
        F.when(F.col("id") < 600, 7).when(F.col("id") < 800, F.col("id")).alias("doc_id"),
        F.lit("a").alias("point"), F.lit("b").alias("Shard"), F.lit("c").alias("place"), F.lit("d").alias("n"),
    )
    rows = sharding.assign_shards(docs).collect()
    assert len(rows) == 900 and {(r.point, r.place, r.n) for r in rows} == {("a", "c", "d")}
    assert Counter(r.doc_id for r in rows)[7] == 600
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1


@pytest.mark.parametrize("table", ["documents"])
def test_whole_table_and_empty_table(spark, scratch_dir, table):
    documents(spark).write.parquet(f"{scratch_dir}/a/{table}.parquet")
    rows = sharding.document_shards(spark, f"{scratch_dir}/a").collect()
    assert min(r.size for r in rows) == 1 and {r.text_crc32 for r in rows if r.size == 1} == {0}
    documents(spark, []).write.parquet(f"{scratch_dir}/b/{table}.parquet")
    assert sharding.document_shards(spark, f"{scratch_dir}/b").isEmpty()

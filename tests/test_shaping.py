"""Ranking over a whole table agrees with a plain sort, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from dinecard.operators.shaping import global_rank


def test_global_rank_matches_a_sort_with_tied_measures(spark):
    # Many rows share a measure, so the key alone decides their order.
    data = [(f"place-{i:04d}", (i * 7919) % 37, None if i % 50 == 0 else i) for i in range(1500)]
    df = spark.createDataFrame(data, "key string, measure int, extra int").repartition(7)
    ranked = global_rank(df, [F.desc("measure"), F.asc("key")])
    got = {r["key"]: r["rank"] for r in ranked.collect()}
    want = {key: i + 1 for i, (key, _, _) in enumerate(sorted(data, key=lambda t: (-t[1], t[0])))}
    assert got == want
    assert ranked.columns == ["key", "measure", "extra", "rank"]


def test_global_rank_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "key string, measure int")
    ranked = global_rank(df, [F.desc("measure"), F.asc("key")])
    assert ranked.count() == 0
    assert ranked.columns == ["key", "measure", "rank"]

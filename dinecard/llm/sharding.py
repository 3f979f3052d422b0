"""Training shards of equal length from a consistent-hash ring with bounded loads.

Shards stand on a ring many times over, as virtual nodes at hashed points.  A
document belongs to the first node clockwise from the hash of its id.  Hashing alone
would leave some shards fuller than others, so every shard has a fixed number of
places: documents that find their shard full go on clockwise to the next one with
room.  All shards end up with the same number of documents, one more or less, and
most documents keep their shard when the number of shards changes.

Places are given out by point, not by document: a few thousand counts tell how many
documents of each point every shard takes.  Documents themselves are sorted once
along the ring and look up their point's counts.

Odd rows: rows that repeat an id, or have none, are documents of their own and may
lie in different shards.  Equal texts are not kept together.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinecard.llm.frames import free_name, read_table
from dinecard.operators.shaping import global_rank
from dinecard.session import stored

# Points of the ring, and virtual nodes of each shard.
POINTS, NODES = 1 << 14, 256


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """(``point``, ``wanted``): the shards in the order in which they follow clockwise from each point."""
    hashed = F.pmod(F.xxhash64(F.lit("node"), F.pmod("id", F.lit(shards)), F.floor(F.col("id") / shards)), F.lit(POINTS))
    nodes = spark.range(shards * NODES).select(hashed.alias("point"), F.pmod("id", F.lit(shards)).alias("shard")).distinct()
    nodes = nodes.withColumn("node", F.col("point"))
    grid = spark.range(shards * POINTS).select(F.floor(F.col("id") / shards).alias("point"), F.pmod("id", F.lit(shards)).alias("shard"))
    ahead = Window.partitionBy("shard").orderBy(F.desc("point")).rowsBetween(Window.unboundedPreceding, 0)
    around = F.min("node").over(Window.partitionBy("shard")) + POINTS
    following = grid.join(nodes, ["point", "shard"], "left").withColumn("node", F.coalesce(F.min("node").over(ahead), around))
    steps = F.sort_array(F.collect_list(F.struct((F.col("node") - F.col("point")).alias("steps"), "shard")))
    return following.groupBy("point").agg(steps["shard"].alias("wanted"))


def share_places(counts: DataFrame, shards: int) -> DataFrame:
    """Which shard takes which documents of each point: (``point``, ``first``, ``shard``, ``slot``).

    ``counts`` has the number ``n`` of documents at each ``point``.  Documents are
    numbered from 0 along the ring; from number ``first`` on, those of the point go
    to ``shard``, where the first of them gets ``slot``.

    In each round every document asks the next shard that had room.  A round fills
    at least one more shard, so there are at most as many rounds as shards.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    places = {s: total // shards + (s < total % shards) for s in range(shards)}
    taken = dict.fromkeys(places, 0)
    along = Window.orderBy("point").rowsBetween(Window.unboundedPreceding, -1)
    asking = counts.join(ring(counts.sparkSession, shards), "point")
    asking = stored(asking.withColumn("first", F.coalesce(F.sum("n").over(along), F.lit(0))))
    given = []
    while True:
        full = F.array(*[F.lit(s).cast("long") for s in places if taken[s] == places[s]])
        shard = F.element_at(F.array_except("wanted", full), 1) if taken != places else F.lit(0).cast("long")
        before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        free, start = (
            F.element_at(F.create_map(*[F.lit(x) for s in places for x in (s, values[s])]), F.col("shard").cast("int"))
            for values in ({s: places[s] - taken[s] for s in places}, taken)
        )
        answered = asking.withColumn("shard", shard).withColumn("before", before)
        kept = F.least("n", F.greatest(free - F.col("before"), F.lit(0)))
        answered = stored(answered.withColumns({"kept": kept, "slot": start + F.col("before")}))
        given.append(answered.where("kept > 0").select("point", "first", "shard", "slot"))
        for s, n in answered.groupBy("shard").agg(F.sum("kept")).collect():
            taken[s] += n
        if taken == places:
            return reduce(DataFrame.unionByName, given)
        asking = answered.where("n > kept").select("point", "wanted", (F.col("n") - F.col("kept")).alias("n"), (F.col("first") + F.col("kept")).alias("first"))


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place from 0 in the shard.

    All columns are written and sorted along the ring, so pass those that are needed.
    Columns that have the new names already are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    point, row, place, runs = (free_name(docs, name) for name in ("point", "row", "place", "runs"))
    # Numbered rows are stored before they are sorted, so that rows with equal ids have a fixed order.
    rows = docs.select(*kept, F.pmod(F.xxhash64(key), F.lit(POINTS)).alias(point), F.monotonically_increasing_id().alias(row))
    ranked = global_rank(stored(rows), [F.asc(point), F.asc(key), F.asc(row)], place, "long")
    counts = stored(ranked.groupBy(F.col(point).alias("point")).agg(F.count(F.lit(1)).alias("n")))
    shares = F.sort_array(F.collect_list(F.struct("first", "shard", "slot")))
    taken_by = share_places(counts, shards).groupBy(F.col("point").alias(point)).agg(shares.alias(runs))
    # One row for each point of the ring, whatever the number of documents.
    found = ranked.join(F.broadcast(taken_by), point)
    run = F.element_at(F.filter(runs, lambda r: r["first"] < F.col(place)), -1)
    slot = run["slot"] + F.col(place) - 1 - run["first"]
    return found.select(*kept, run["shard"].cast("int").alias("shard"), slot.alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 training shards of equal length, with the size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

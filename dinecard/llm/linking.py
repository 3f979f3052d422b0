"""From band collisions to groups: candidate pairs, exact checks and union-find, all as DataFrames.

A *band* is a key that similar items share with high probability.  Items that
share one are only candidates: every link is confirmed on the full texts.  Many
items can share a band, so pairs are never listed group by group in full.  Each
item is first compared with one centre, a member of its bands that collides with
many others.  Members of one connected group need no more comparisons among
themselves.  Bands that still hold several groups are then compared in blocks:
what lies outside a band's main group with everything in the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinecard.session import stored

# Shingles that one side of a block of comparisons holds, about.
BLOCK = 1 << 18
# Partners of one centre that are compared in the same run of rows.
PARTNERS = 64


def components(links: DataFrame) -> DataFrame:
    """Union-find over links ``a``-``b``: (``node``, ``component``), the smallest id it is connected with.

    Every node points at its smallest neighbour, pointers are followed to their
    end, and links between the groups found so far are joined again, until none
    is left.  Each pass at least halves the groups.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        heads = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("head"))
        heads = stored(heads.select("node", F.least("node", "head").alias("head")))
        while True:
            above = heads.select(F.col("node").alias("head"), F.col("head").alias("above"))
            moved = (F.col("above") < F.col("head")).alias("moved")
            jumped = stored(heads.join(above, "head").select("node", F.col("above").alias("head"), moved))
            heads = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        edges = stored(
            edges.join(heads.toDF("a", "low"), "a")
            .join(heads.toDF("b", "high"), "b")
            .select(F.greatest("low", "high").alias("a"), F.least("low", "high").alias("b"))
            .where("a > b")
            .distinct()
        )
        if found is None:
            found = heads.toDF("node", "component")
        else:
            found = found.join(heads.toDF("component", "top"), "component", "left").select(
                "node", F.coalesce("top", "component").alias("component")
            )
    return found if found is not None else edges.toDF("node", "component")


def shared_bands(bands: DataFrame) -> DataFrame:
    """The rows of (``band``, ``id``) whose band has several members, with their number ``n``."""
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return bands.join(sizes, "band")


def centre_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (``id``, ``centre``): each item with the centres of its bands.

    A band's centre is the member that collides with the most items over all bands.
    """
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    heaviest = F.max(F.struct("weight", (-F.col("id")).alias("key")))["key"]
    centres = members.join(weights, "id").groupBy("band").agg((-heaviest).alias("centre"))
    return members.join(centres, "band").where("id <> centre").select("id", "centre").distinct()


def open_blocks(members: DataFrame, groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """What is left to compare: rows (``main``, ``row``, ``column``, ``id``, ``group``, ``outside``).

    Bands that hold several ``groups`` are gathered by their main group.  Its items
    form the columns of a grid and those outside it the rows, dealt out so that no
    side of a block has many more than BLOCK shingles (``sizes``: ``id``,
    ``n_shingles``).  In a block, rows that are ``outside`` are to be compared with
    the others.
    """
    grouped = members.join(groups.toDF("id", "component"), "id", "left")
    grouped = stored(grouped.select("band", "id", F.coalesce("component", "id").alias("group")))
    counts = grouped.groupBy("band", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = F.max(F.struct("size", (-F.col("group")).alias("key")))["key"]
    mains = counts.groupBy("band").agg((-largest).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rest = grouped.join(mains, "band").select("main", "id", "group").distinct().join(sizes, "id")
    rest = stored(rest.withColumn("outside", F.col("group") != F.col("main")))
    grid = rest.groupBy("main").agg(
        F.ceil(F.sum(F.when(F.col("outside"), F.col("n_shingles"))) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("columns"),
    )
    dealt = rest.join(grid, "main")

    def one(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    outside = dealt.where("outside").select("main", one("rows").alias("row"), each("columns").alias("column"), "id", "group", "outside")
    return outside.union(dealt.select("main", each("rows").alias("row"), one("columns").alias("column"), "id", "group", F.lit(False)))


def connect(
    members: DataFrame, sizes: DataFrame, confirm: Callable[[DataFrame], DataFrame], compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Groups of items linked through shared bands, as (``node``, ``component``).

    ``members`` comes from :func:`shared_bands`.  ``confirm`` gets the pairs of
    :func:`centre_pairs` and returns true links (``id``, ``centre``), of each item
    at least one where it has any; ``compare`` returns all true links between the
    groups in the blocks of :func:`open_blocks`.  Items without a link are not in
    the result.
    """
    links = stored(confirm(centre_pairs(members))).toDF("a", "b")
    groups = components(links)
    more = stored(compare(open_blocks(members, groups, sizes))).toDF("a", "b")
    return groups if more.isEmpty() else components(links.unionByName(more))


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, linked: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The candidate pairs (``id``, ``centre``) that ``linked`` confirms on their full ``texts`` (``id``, ``text``).

    A centre's text is followed by its partners' in the same partition, at most
    about PARTNERS of them; a centre with more is repeated for each such share.
    ``linked`` reads rows (``centre``, ``part``, ``id``, ``partner``, ``text``) in that order.
    """
    counts = pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("n"))
    parted = pairs.join(counts, "centre").select(
        "centre", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PARTNERS)).cast("int").alias("part"), "id", F.lit(True).alias("partner")
    )
    parted = stored(parted)
    heads = parted.select("centre", "part", F.col("centre").alias("id"), F.lit(False).alias("partner")).distinct()
    rows = parted.unionByName(heads).join(texts.hint("merge"), "id").select("centre", "part", "id", "partner", "text")
    runs = rows.repartition("centre", "part").sortWithinPartitions("centre", "part", "partner")
    return runs.mapInArrow(linked, "id long, centre long")

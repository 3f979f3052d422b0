"""Conversations that start alike, as a tree of their shared beginnings.

Chats often repeat a system prompt or whole opening turns.  Each distinct sequence
of first turns is a node; a conversation passes through one node per turn.  The tree
tells where conversations part and how many bytes a cache of shared beginnings saves.

Totals over subtrees are built in bands of a fixed number of depths.  Every node
gives its values to the nodes above it in its own band only.  The totals of whole
bands then move up, from one band's top nodes to those of the next, and are handed
down to the nodes in between.  A band is as high as the square root of the longest
conversation, and neither the passes nor the rows per node exceed that.

Odd rows: turns without a number come first; equal numbers are ordered by role and
text.  A NULL role or text is empty.  Turns without a conversation id are left out.
A turn given twice is two turns.  Without conversations there is no node.  Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinecard.session import stored

# The node that every conversation starts from.  The others are named by a hash of their turns.
TOP = bytes(16)

PREFIXES = "conv_id long, depth long, node binary, above array<binary>, size long, last boolean"


def _name_prefixes(height: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns in order (``conv_id``, ``depth``, ``last``, ``role``, ``text``) to rows of PREFIXES.

    ``above`` lists the nodes over this one: back to the top of its band, or the
    whole band before it if it is a band's top itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, band = TOP, [TOP]
        for batch in batches:
            nodes, above, sizes = [], [], []
            for depth, role, text in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4)), strict=True):
                if depth == 1:
                    node, band = TOP, [TOP]
                node = sha256(b"%b%d:%b%b" % (node, len(role), role, text)).digest()[: len(TOP)]
                nodes.append(node)
                above.append(tuple(band))
                sizes.append(len(text))
                band = [node] if depth % height == 0 else [*band, node]
            columns = [batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), pa.array(above, pa.list_(pa.binary())), pa.array(sizes, pa.int64()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "node", "above", "size", "last"])

    return run


def name_prefixes(turns: DataFrame, height: int) -> DataFrame:
    """One row of PREFIXES for every turn: the node that the conversation has reached with it."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    text = [F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *text)
    rows = rows.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead(F.lit(False), 1, True).over(order)})
    return rows.select("conv_id", "depth", "last", "role", "text").sortWithinPartitions("conv_id", "depth").mapInArrow(_name_prefixes(height), PREFIXES)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (``node``, ``conv_id``) to runs of one node: its first id and all its ids as text."""
    for batch in batches:
        runs = []
        for node, rows in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), lambda r: r[0]):
            ids = [i for _, i in rows]
            runs.append((node, ids[0], ",".join(map(str, ids))))
        nodes, first, text = zip(*runs, strict=True) if runs else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(first, pa.int64()), pa.array(text, pa.string())], ["node", "first", "ids"])


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's runs, which come in order and maybe over several batches."""
    current, digest = None, None
    for batch in batches:
        nodes, sums = [], []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    nodes.append(current)
                    sums.append(digest.hexdigest())
                current, digest = node, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sums, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(``node``, ``ends_sha256``): the SHA-256 of the ascending, comma-joined ids of the conversations that end at a node.

    Ids are joined to long runs where they lie, so the task that hashes a node at
    which very many conversations end reads few rows, and holds one at a time.
    """
    runs = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = stored(runs.mapInArrow(_join_ids, "node binary, first long, ids string"))
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_runs, "node binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], height: int, deepest: int) -> DataFrame:
    """(``node``, *``values``): each value summed over the node and all nodes below it.

    ``nodes`` has ``node``, ``depth``, ``above`` as in PREFIXES, and the values.
    """
    sums = [F.sum(v).alias(v) for v in values]
    tops = (F.col("depth") % height == 0) & (F.col("depth") > 0)
    reached = F.when(tops, F.array("node")).otherwise(F.concat("above", F.array("node")))
    within = stored(nodes.select(F.explode(reached).alias("node"), *values).groupBy("node").agg(*sums))
    if deepest < height:
        return within
    heads = stored(nodes.where(tops).select("node", "depth", "above").join(within, "node"))
    whole, below = within, None
    for depth in range(deepest - deepest % height, 0, -height):
        band = heads.where(F.col("depth") == depth)
        if below is not None:
            more = below.select("node", *[F.col(v).alias(f"more_{v}") for v in values])
            band = band.join(more, "node", "left").withColumns({v: F.col(v) + F.coalesce(F.col(f"more_{v}"), F.lit(0)) for v in values})
        band = stored(band.select("node", "above", *values))
        below = band.groupBy(F.col("above")[0].alias("node")).agg(*sums)
        whole = whole.unionByName(band.select(F.explode("above").alias("node"), *values))
    return whole.groupBy("node").agg(*sums)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the conversations' shared beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    (``conv_id``) may name conversations that have no turn; they end at the top node.

    Per node: ``conv_id`` (the smallest member) and ``depth``, which name it;
    ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves``, nodes
    without children in the subtree; ``saved_tokens``, the bytes of turns in the
    subtree that a shared copy saves; and ``ends_sha256``, a digest of the members that
    end there.
    """
    ids = turns.select(F.col("conv_id").cast("long")).where("conv_id is not null")
    lengths = stored(ids.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")))
    deepest = lengths.agg(F.max("n")).first()[0] or 0
    height = max(8, isqrt(deepest))
    silent = lengths.limit(0).select("conv_id")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = named.join(lengths, "conv_id", "left_anti")
    everyone = lengths.select("conv_id").unionByName(silent)

    prefixes = stored(name_prefixes(turns, height))
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(TOP).alias("node"), F.array().cast("array<binary>").alias("above"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "conv_id", "n_convs"
    )
    nodes = prefixes.groupBy("node", "above", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = stored(nodes.unionByName(top)).withColumn("parent", F.try_element_at("above", F.lit(-1)))

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}))
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"], height, deepest)
    ends = end_digests(prefixes.where("last").select("node", "conv_id").unionByName(silent.select(F.lit(TOP).alias("node"), "conv_id")))

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )

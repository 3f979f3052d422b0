"""Shaping helpers: ranking within an account or over a whole table, and fixed-domain rows without joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinecard.session import stored

ACCOUNT = "account_id"


def sum0(col: Column | str) -> Column:
    """Sum that is 0, not NULL, when every value is NULL or there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def rank_by_measure(df: DataFrame, measure: str, key: str = "location", by: Sequence[str] = (ACCOUNT,)) -> DataFrame:
    """Add ``rank`` 1..n within each ``by`` group: measure descending, ties by key.

    The frames ranked here are already aggregated to one row per (account, key),
    so a window partition holds one account's places, never its raw rows.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(measure), F.asc(key))
    return df.withColumn("rank", F.row_number().over(w))


# monotonically_increasing_id() puts the partition index above this many low bits
# and the row's position within its partition below them.
_POSITION_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name``, the row number 1..n over the whole frame in ``order``, of type ``kind``.

    ``order`` must be a total order (end it with a unique key).  A window with
    no partition key would move every row into one task; instead the rows are
    range-partitioned and sorted on ``order``, numbered within their partition,
    and stored once under the checkpoint folder so that a retried task sees the
    same numbers.  Each partition's offset is the count of rows in the
    partitions before it: one count per partition, a list bounded by the
    partition count, not by the data.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    keyed = stored(ordered.withColumn("__row_key", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__row_key"), _POSITION_BITS)
    keyed = keyed.withColumn("__part", part)
    sizes = sorted((r[0], r[1]) for r in keyed.groupBy("__part").count().collect())
    offsets, seen = [], 0
    for p, n in sizes:
        offsets += [F.lit(p), F.lit(seen)]
        seen += n
    if not offsets:
        return keyed.drop("__row_key", "__part").withColumn(name, F.lit(None).cast(kind))
    position = F.col("__row_key") - F.shiftleft(F.col("__part"), _POSITION_BITS)
    offset = F.element_at(F.create_map(*offsets), F.col("__part"))
    return keyed.withColumn(name, (offset + position + 1).cast(kind)).drop("__row_key", "__part")


def per_member(
    df: DataFrame,
    by: Sequence[str],
    member_col: str,
    members: Sequence[str],
    measures: dict[str, Callable[[Column], Column]],
    order_name: str | None = None,
) -> DataFrame:
    """One aggregation that yields a fixed row per member of a small domain.

    ``measures`` maps an output column to a function of the condition
    ``member_col == member`` returning an aggregate.  Each group gets exactly one
    row per member, even for members it never had (a densify without a join):
    a conditional aggregate per member, then ``inline`` of an array of structs.
    """
    aggs = []
    for i, member in enumerate(members):
        cond = F.col(member_col) == F.lit(member)
        for name, fn in measures.items():
            aggs.append(fn(cond).alias(f"__{name}_{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = []
    for i, member in enumerate(members):
        fields = [F.lit(member).alias(member_col)]
        if order_name:
            fields.append(F.lit(i + 1).alias(order_name))
        fields += [F.col(f"__{name}_{i}").alias(name) for name in measures]
        rows.append(F.struct(*fields))
    return wide.select(*by, F.inline(F.array(*rows)))

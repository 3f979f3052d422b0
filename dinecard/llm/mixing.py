"""Sources mixed to target weights by balanced (cube method) sampling.

Each source gets a target number of words.  Its documents are taken as many full
times as the target holds all of them, and what is left is an inclusion
probability below 1, the same for all documents of the source.  Drawing each
document on its own would miss the target by chance; the cube method keeps it:
probabilities are moved together along directions that change neither the
expected number of documents nor the expected number of words, until they reach
0 or 1.  At most two documents of a share stay undecided.  Those of all shares
are balanced again in larger shares, and the last two of a source are
decided together, as near to their expected words as they can be.

A source is dealt out in shares of about SHARE documents by a hash of the id, so
the largest source is spread over as many tasks as it needs, and each pass leaves
a thousandth of the rows for the next.

Odd rows: a NULL or empty text has size 0 and is taken as 0 words.  A NULL source
is a source of its own, last in order.  Repeated rows are separate documents.  An
empty table gives an empty result.  Other columns are ignored, or kept by
:func:`mix_documents`.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import SPACE_WORD, free_name, read_table
from dinecard.operators.shaping import global_rank
from dinecard.session import stored

# Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
# The mix's size as a share of all words, and the most that a document is repeated.
TOTAL_SHARE, MOST_REPEATS = 1.5, 2
SHARE = 2000


def flight(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, all but two at most, keeping their sum and the expected total size.

    Three undecided units have one direction that keeps both totals.  They move
    along it, one way or the other at random so that each keeps its expected
    value, until one is decided; the next unit takes its place.
    """
    p = chances.astype(float).copy()
    draw = np.random.default_rng(len(p)).random(len(p) + 1).tolist()
    undecided = [i for i in range(len(p)) if 0 < p[i] < 1]
    x = dict(zip(undecided, p[undecided].tolist(), strict=True))
    size = dict(zip(undecided, sizes[undecided].astype(float).tolist(), strict=True))
    active: list[int] = []
    for unit in undecided:
        active.append(unit)
        while len(active) == 3:
            a, b, c = active
            move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
            if not any(move):
                move = (1.0, -1.0, 0.0)
            up = min((1 - x[i]) / m if m > 0 else x[i] / -m for i, m in zip(active, move, strict=True) if m)
            down = min(x[i] / m if m > 0 else (1 - x[i]) / -m for i, m in zip(active, move, strict=True) if m)
            step = up if draw[unit] * (up + down) < down else -down
            draw[unit] = (draw[unit] * 997 + 0.618) % 1
            for i, m in zip(active, move, strict=True):
                x[i] += step * m
                if x[i] < 1e-9 or x[i] > 1 - 1e-9:
                    x[i] = float(round(x[i]))
            active = [i for i in active if 0 < x[i] < 1]
    p[undecided] = list(x.values())
    return p


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the last two units at most: the choice whose size is nearest to what was expected of them."""
    choices = np.array(list(product((0.0, 1.0), repeat=len(chances))))
    return choices[np.abs(choices @ sizes - chances @ sizes).argmin()]


def _moved(group: pd.DataFrame) -> pd.DataFrame:
    # Large documents first, so that those left undecided at the end are small.
    group = group.sort_values(["size", "order", "id"], ascending=[False, True, True], ignore_index=True)
    group["chance"] = flight(group["chance"].to_numpy(), group["size"].to_numpy())
    return group


def _landed(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["size", "order", "id"], ascending=[False, True, True], ignore_index=True)
    group["chance"] = landing(group["chance"].to_numpy(), group["size"].to_numpy().astype(float))
    return group


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each ``source``'s ``target`` words: shares by weight, none above MOST_REPEATS times its size.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  What a capped
    source can't take is shared again among the others, until none is above.
    """
    named = sizes.withColumn("missing", F.col("source").isNull())
    ranked = global_rank(named, [F.asc("missing"), F.asc("source")], "place")
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1)
    ranked = stored(ranked.select(*sizes.columns, weight.cast("double").alias("weight")))
    most = MOST_REPEATS * F.col("source_size")
    goal = ranked.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        free = F.lit(rate) * F.col("weight") < most
        taken, weights = ranked.agg(F.sum(F.when(~free, most)), F.sum(F.when(free, F.col("weight")))).first()
        new = (TOTAL_SHARE * goal - (taken or 0)) / weights if weights else rate
        if new <= rate:
            break
        rate = new
    return ranked.select(*sizes.columns, F.least(most.cast("double"), F.lit(rate) * F.col("weight")).alias("target"))


def repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``key``, ``size`` in words, its source's ``source_size`` and ``target``, and ``times``.

    ``times`` is how often the mix takes the document, 0 to MOST_REPEATS.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE_WORD)).cast("long")
    sized = stored(docs.select(F.col(key).cast("long").alias("id"), F.col(source).alias("source"), words.alias("size")))
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    facts = source_targets(totals).select(
        F.col("source").alias("name"), "source_size", "target", "n", F.floor(ratio).cast("double").alias("full"),
        (ratio - F.floor(ratio)).alias("chance"),
    )
    rows = sized.join(facts, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = stored(rows.withColumns({"order": F.xxhash64("id", "size"), "chance": F.when(F.col("size") > 0, F.col("chance")).otherwise(0.0)}))

    undecided = "chance > 0 and chance < 1"
    decided, rest = [rows.where("chance = 0")], rows.where("chance > 0")
    while True:
        share = F.pmod("order", F.ceil(F.col("n") / SHARE))
        moved = stored(rest.groupBy("source", share).applyInPandas(_moved, rows.schema))
        decided.append(moved.where(f"not ({undecided})"))
        left = moved.where(undecided)
        counts = stored(left.groupBy(F.col("source").alias("name")).agg(F.count(F.lit(1)).alias("m")))
        if counts.where("m > 2").isEmpty():
            break
        rest = left.join(counts, F.col("source").eqNullSafe(F.col("name"))).withColumns({"n": F.col("m"), "order": F.xxhash64("order")})
        rest = rest.select(*rows.columns)
    decided.append(left.groupBy("source").applyInPandas(_landed, rows.schema))
    return reduce(DataFrame.unionByName, decided).select(
        F.col("id").alias(key), "size", "source_size", "target", (F.col("full") + F.col("chance")).cast("long").alias("times")
    )


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    mark, copy = free_name(docs, "__taken"), free_name(docs, "__copy")
    taken = repeats(docs, key, text, source).where("times > 0").groupBy(F.col(key).alias(mark)).agg(F.max("times").cast("int").alias(copy))
    copies = F.explode(F.sequence(F.lit(1), F.col(copy)))
    return docs.join(taken, F.col(key) == F.col(mark)).select(*docs.columns, copies.alias(copy)).drop(copy)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix that weighs its sources 5, 2, 1 in turn."""
    taken = repeats(read_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))

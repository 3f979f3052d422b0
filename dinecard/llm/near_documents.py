"""Near-duplicate documents by HyperMinHash.

A document is the set of its distinct word shingles.  The hashes of that set are
dealt into REGISTERS buckets, and of each bucket's smallest hash only its number
of leading zeros and the next MANTISSA_BITS bits are stored: two bytes a
register.  Runs of equal registers (bands) propose candidates, the share of equal
registers estimates their similarity, less what unrelated registers match by
chance, and each document's likeliest pair is confirmed on full shingle sets.
Links make groups by union-find.  Documents that share a band and are still in
different groups are then compared on their full sets.

Documents with equal sets form one class first, and only its smallest id takes
part in the search, so a text copied any number of times costs one sketch there.

Odd rows: a NULL text, or one without words, has an empty set and is linked with
nothing.  Fewer words than a shingle make one shingle of the whole text.  An
empty table gives an empty result.  Rows that repeat a ``doc_id`` stand for the
same document.  Other columns are ignored, or kept by :func:`keep_one`.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import SPACES, read_table
from dinecard.llm.hashing import mix, seeds, shingle_sets, text_chunks, word_hashes
from dinecard.llm.linking import confirmed_pairs, connect, shared_bands
from dinecard.session import stored

BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Registers to a band.  At similarity 0.8 all 32 bands miss once in 20 million pairs.
BAND = 4
# Candidates are confirmed down to this many standard errors below the threshold.
SLACK = 4

_SEEDS = seeds(REGISTERS, 5000)
SKETCH_SCHEMA = "id long, n_shingles long, digest_a long, digest_b long, sketch binary"


def smallest_hashes(hashes: np.ndarray) -> np.ndarray:
    """Each bucket's smallest hash, its bucket bits shifted out; ``hashes`` are sorted, distinct and not empty.

    A bucket that got no hash takes the smallest of all hashes under a mixing of
    its own, so small sets fill every register and similarity stays comparable
    between sets of any size.
    """
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    out = np.empty(REGISTERS, np.uint64)
    out[bucket[first]] = hashes[first] << np.uint64(BUCKET_BITS)
    if len(first) < REGISTERS:
        empty = np.ones(REGISTERS, bool)
        empty[bucket[first]] = False
        out[empty] = mix(hashes[None, :] ^ _SEEDS[empty][:, None]).min(axis=1)
    return out


def compressed(smallest: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one, as two-byte registers."""
    _, exponent = np.frexp((smallest >> np.uint64(11)).astype(np.float64))  # 53 bits are exact in a double
    zeros = (53 - exponent).astype(np.uint64)
    after = (smallest << zeros) << np.uint64(1)
    return ((zeros << np.uint64(MANTISSA_BITS)) | (after >> np.uint64(64 - MANTISSA_BITS))).astype(np.uint16)


def chance_matches(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of these sizes are equal."""
    zeros = np.arange(54)[:, None]

    def share(n: np.ndarray) -> np.ndarray:
        per_bucket = np.maximum(n / REGISTERS, 1.0)
        return (1 - 0.5 ** (zeros + 1.0)) ** per_bucket - np.where(zeros, (1 - 0.5**zeros) ** per_bucket, 0)

    return (share(n_a) * share(n_b)).sum(axis=0) / (1 << MANTISSA_BITS)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, row by row, less the matches by chance."""
    chance = chance_matches(n_a, n_b)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


# Finds the shingle sets of many texts, given as their bytes and offsets.
Shingler = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


def word_shingles(width: int) -> Shingler:
    """Sets of ``width`` words in a row."""
    return lambda data, offsets: shingle_sets(*word_hashes(data, offsets, SPACES), width)


def _sketcher(shingles: Shingler) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_chunks(batch.column(1)):
                sets = list(shingles(data, offsets))
                full = [s for s in sets if len(s)]
                packed = iter(compressed(np.stack([smallest_hashes(s) for s in full])) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array([next(packed).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["id", "n_shingles", "digest_a", "digest_b", "sketch"],
                )

    return run


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _least(percent: int) -> float:
    """The lowest estimate that a pair at the threshold can be expected to have."""
    threshold = percent / 100
    return threshold - SLACK * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def _near(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of candidate pairs with both sketches, those estimated near the threshold, with the estimate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch.column(i).to_numpy().astype(float) for i in (2, 3))
                estimate = similarity(_registers(batch.column(4)), _registers(batch.column(5)), n_a, n_b)
                found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(estimate)], ["id", "centre", "estimate"])
                yield found.filter(pa.array(estimate >= _least(percent)))

    return run


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many members two sorted sets share."""
    if not len(a) or not len(b):
        return 0
    return np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)


class _Outsiders:
    """Shingle sets of a block's outsiders, which a further set is compared with all at once.

    They are held by size, since sets of too different sizes can't be linked.
    """

    def __init__(self, ids: list[int], groups: list[int], sets: list[np.ndarray]) -> None:
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.ids, self.groups = np.array(ids)[order], np.array(groups)[order]
        self.sizes = np.array([len(sets[i]) for i in order])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.known, self.codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        self.marks = np.zeros(len(self.known), np.uint8)
        self.sorted_sizes = self.sizes.tolist()

    def linked(self, other: np.ndarray, group: int, percent: int) -> np.ndarray:
        """Ids of those in other groups with 100 * |both| >= percent * |either|."""
        low = bisect_left(self.sorted_sizes, max(percent * len(other), 1), key=lambda size: 100 * size)
        high = bisect_right(self.sorted_sizes, 100 * len(other), key=lambda size: percent * size)
        if low >= high:
            return self.ids[:0]
        at = np.searchsorted(self.known, other)
        at = at[self.known.take(at, mode="clip") == other]
        if 100 * len(at) < percent * len(other):
            return self.ids[:0]
        self.marks[at] = 1
        start, end = self.starts[low], self.starts[high]
        both = np.add.reduceat(self.marks[self.codes[start:end]], self.starts[low:high] - start, dtype=np.int64)
        self.marks[at] = 0
        linked = 100 * both >= percent * (self.sizes[low:high] + len(other) - both)
        return self.ids[low:high][linked & (self.groups[low:high] != group)]


def linked_outsiders(shingles: Shingler, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """True links of each block's outsiders, which come first, with its rows of other groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, outsiders = None, ([], [], []), None
        for batch in batches:
            *block, ids, groups, outside = (batch.column(i).to_pylist() for i in range(6))
            blocks = list(zip(*block, strict=True))
            found = []
            for row, data, offsets in text_chunks(batch.column(6)):
                for i, own in enumerate(shingles(data, offsets), row):
                    if blocks[i] != current:
                        current, held, outsiders = blocks[i], ([], [], []), None
                    if outside[i]:
                        for column, value in zip(held, (ids[i], groups[i], own), strict=True):
                            column.append(value)
                        continue
                    if not held[0]:  # outsiders are dealt by hash, so a block can be without any
                        continue
                    outsiders = outsiders or _Outsiders(*held)
                    found += [(ids[i], int(x)) for x in outsiders.linked(own, groups[i], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["id", "centre"])

    return run


def linked_partners(shingles: Shingler, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each centre's partners, those with 100 * |both| >= percent * |either|."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            centres, ids, partner = (batch.column(i).to_pylist() for i in (0, 2, 3))
            found = []
            for row, data, offsets in text_chunks(batch.column(4)):
                for i, other in enumerate(shingles(data, offsets), row):
                    if not partner[i]:
                        own = other
                        continue
                    if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
                        continue
                    both = common(own, other)
                    if both and 100 * both >= percent * (len(own) + len(other) - both):
                        found.append((ids[i], centres[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["id", "centre"]
            )

    return run


def _groups(classes: DataFrame, texts: DataFrame, shingles: Shingler, percent: int) -> DataFrame:
    """Groups (``node``, ``component``) of sketched ``classes``, confirmed on their ``texts``."""
    width = 2 * BAND
    places = F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1))
    keys = F.transform(places, lambda i: F.xxhash64(i, F.substring("sketch", i * width + 1, F.lit(width))))
    members = stored(shared_bands(classes.select("id", F.explode(keys).alias("band"))))
    # Only these few texts and sketches take part in what follows.
    shared = stored(members.select("id").distinct())
    texts = stored(texts.join(shared, "id", "left_semi"))
    sketches = stored(classes.select("id", "n_shingles", "sketch").join(shared, "id", "left_semi"))

    def confirm(pairs: DataFrame) -> DataFrame:
        a = sketches.toDF("id", "n_a", "sketch_a")
        b = sketches.toDF("centre", "n_b", "sketch_b")
        both = pairs.join(a, "id").join(b, "centre").select("id", "centre", "n_a", "n_b", "sketch_a", "sketch_b")
        near = both.mapInArrow(_near(percent), "id long, centre long, estimate double")
        likeliest = near.groupBy("id").agg(F.max(F.struct("estimate", "centre"))["centre"].alias("centre"))
        return confirmed_pairs(stored(likeliest), texts, linked_partners(shingles, percent))

    def compare(blocks: DataFrame) -> DataFrame:
        place = ["main", "row", "column"]
        rows = blocks.join(texts, "id").select(*place, "id", "group", "outside", "text")
        runs = rows.repartition(*place).sortWithinPartitions(*place, F.desc("outside"))
        return runs.mapInArrow(linked_outsiders(shingles, percent), "id long, centre long")

    return connect(members, sketches.select("id", "n_shingles"), confirm, compare)


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``percent`` of their joint shingles of ``width``
    words are common to both; ``component_id`` is the smallest id reachable over
    links, and the document that has it is kept.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    shingles = word_shingles(width)
    sketches = stored(texts.mapInArrow(_sketcher(shingles), SKETCH_SCHEMA))
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same, "sketch").agg(F.min("id").alias("id")))

    groups = _groups(classes, texts, shingles, percent).withColumnRenamed("node", "first_id")
    members = sketches.drop("sketch").join(classes.select(*same, F.col("id").alias("first_id")), same, "left")
    return members.join(groups, "first_id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component", "first_id", "id").alias("component_id"),
        (F.coalesce("component", "first_id", "id") == F.col("id")).alias("kept"),
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged."""
    kept = near_groups(docs, key, text, width, percent).where("kept").select(key)
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, so that training sees each text once."""
    return near_groups(read_table(spark, tables_dir, "documents"), width=2, percent=80)

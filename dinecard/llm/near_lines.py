"""Near-duplicate lines by MinHash over character shingles.

Lines of any document are compared as sets of their runs of WIDTH characters, in
lower case, so lines that differ in one inner character are linked from 29 characters
on.  Texts are split and sketched where they are read: a line becomes a digest of its
characters and BANDS band keys, and no text moves.  Lines that share a band are
candidates; only their texts are fetched, their similarity is taken exactly, and
union-find makes groups.  Of each group one line stays: the first in order of document
and line number.

Unrelated lines of one language share many short runs, and would meet in many bands.
Signatures are therefore made of longer runs, of SKETCHED characters.  Bands find 87 % of
the pairs that are just similar enough, 98 % of those at 0.85 and 99.9 % at 0.9.

Odd rows: a NULL text has no lines.  Lines without a letter or digit (blank ones,
rules) keep a text's shape and are never removed.  Lines shorter than SKETCHED are
linked with equal lines only.  Rows that repeat an id stand for the same document,
and so do those without one.  An empty table gives an empty result.  Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinecard.llm.frames import read_table
from dinecard.llm.hashing import mix, seeds
from dinecard.llm.linking import confirmed_pairs, connect
from dinecard.llm.near_documents import linked_outsiders, linked_partners
from dinecard.session import stored

# Characters in a run, and the share of equal runs that links two lines.
WIDTH, PERCENT = 3, 80
# Characters in a run of the signatures, and how these are banded.
SKETCHED, BANDS, REGISTERS = 6, 12, 4
# Characters that are split and hashed at a time, about.
CHUNK = 1 << 18

LINES = "id long, line int, digest binary, node long, n_shingles long, bands array<long>"
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=1)
def _telling() -> np.ndarray:
    """Which characters are letters or digits."""
    return np.array([chr(i).isalnum() for i in range(0x110000)])


def run_hashes(characters: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` characters from each place on."""
    n = max(len(characters) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + characters[i : n + i]
    return mix(total)


def line_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Each line's distinct runs, sorted, given the lines' UTF-8 bytes and offsets."""
    # All lines are hashed at once, each ended by a line break, which no line contains.
    characters = np.frombuffer(np.insert(data, offsets[1:], 10).tobytes().decode().lower().encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(characters == 10)
    line, places = run_places(np.concatenate([[0], ends[:-1] + 1]), ends, WIDTH)
    runs = run_hashes(characters, WIDTH)[places]
    edges = np.searchsorted(line, np.arange(len(ends) + 1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        runs[start:end].sort()
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
    edges, runs = np.concatenate([[0], np.cumsum(new)])[edges].tolist(), runs[new]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield runs[start:end]


def run_places(starts: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The line and the first character of every run of ``width`` characters inside a line."""
    whole = np.maximum(ends - starts - width + 1, 0)
    return np.repeat(np.arange(len(starts)), whole), np.arange(whole.sum()) + np.repeat(starts - np.cumsum(whole) + whole, whole)


def band_keys(characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """BANDS keys for each line, given by its first character and the end of its characters.

    Every run falls into one register of its line, which keeps the smallest hash.  A
    register without a run takes the value of the next one that has any, moved by the distance.
    """
    hashes, size = run_hashes(characters, SKETCHED), BANDS * REGISTERS
    line, places = run_places(starts, ends, SKETCHED)
    found = hashes[places]
    smallest = np.full(len(starts) * size, _EMPTY)
    np.minimum.at(smallest, line * size + ((found >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64), mix(found))
    smallest = np.concatenate([smallest.reshape(-1, size)] * 2, axis=1)
    filled = np.where(smallest != _EMPTY, np.arange(2 * size), 2 * size)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :size]
    distance = (source - np.arange(size)).astype(np.uint64)
    values = np.take_along_axis(smallest, np.minimum(source, 2 * size - 1), axis=1) + distance * np.uint64(0xBF58476D1CE4E5B9)
    keys = np.tile(seeds(BANDS, 3000), (len(starts), 1))
    for i in range(REGISTERS):
        keys = mix(keys + values[:, i::REGISTERS])
    return keys


def _sketch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (``id``, ``text``) to rows of LINES; equal lines of one task have their bands once."""
    seen: set[bytes] = set()
    for batch in batches:
        texts = batch.column(1).fill_null("")
        edges = np.flatnonzero(np.diff(np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK, prepend=-1)).tolist()
        for start, stop in zip(edges, [*edges[1:], len(texts)], strict=True):
            part = [t.lower() for t in texts.slice(start, stop - start).to_pylist()]
            counts = np.array([t.count("\n") + 1 for t in part])
            joined = "\n".join(part)
            characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            breaks = np.flatnonzero(characters == 10)
            starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(characters)]])
            telling = np.concatenate([[0], np.cumsum(_telling()[characters])])
            kept = np.flatnonzero(telling[ends] > telling[starts])
            lines = joined.split("\n")
            digests = [blake2b(lines[i].encode(), digest_size=16).digest() for i in kept.tolist()]
            new = np.zeros(len(kept), bool)
            for i, digest in enumerate(digests):
                if digest not in seen:
                    seen.add(digest)
                    new[i] = True
            sketched = new & (ends - starts >= SKETCHED)[kept]
            keys = band_keys(characters, starts[kept[sketched]], ends[kept[sketched]])
            offsets = np.concatenate([[0], np.cumsum(sketched * BANDS)])
            ids = np.repeat(batch.column(0).slice(start, stop - start).fill_null(-1).to_numpy(), counts)
            numbers = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[kept]), pa.array(numbers[kept], pa.int32()), pa.array(digests, pa.binary()),
                    pa.array(np.frombuffer(b"".join(digests), np.int64)[::2]), pa.array(np.maximum((ends - starts)[kept] - WIDTH + 1, 0)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["id", "line", "digest", "node", "n_shingles", "bands"],
            )


def near_lines(lines: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups (``node``, ``component``) of linked lines; ``docs`` has ``id`` and ``text``, ``lines`` the columns of LINES."""
    band = Window.partitionBy("band")
    each = lines.select(F.explode("bands").alias("band"), F.col("node").alias("id"))
    shared = each.withColumns({"low": F.min("id").over(band), "high": F.max("id").over(band), "n": F.count(F.lit(1)).over(band)})
    members = stored(shared.where("low < high").select("band", "id", "n").distinct())

    # The texts of these lines only, each from the first document that has it.
    wanted = members.select(F.col("id").alias("node")).distinct()
    places = lines.select("node", "id", "line", "n_shingles").join(wanted, "node", "left_semi")
    places = stored(places.groupBy("node", "n_shingles").agg(F.min(F.struct("id", "line")).alias("place")))
    wanted = places.groupBy(F.col("place.id").alias("id")).agg(F.collect_list(F.struct("node", "place.line")).alias("wanted"))
    found = docs.join(wanted, "id").select(F.split("text", "\n", -1).alias("all"), F.explode("wanted").alias("one"))
    # A document that is there twice gives its lines twice.
    texts = stored(found.select(F.col("one.node").alias("id"), F.get("all", F.col("one.line")).alias("text")).dropDuplicates(["id"]))

    def confirm(pairs: DataFrame) -> DataFrame:
        return confirmed_pairs(stored(pairs), texts, linked_partners(line_sets, percent))

    def compare(blocks: DataFrame) -> DataFrame:
        place = ["main", "row", "column"]
        rows = blocks.join(texts, "id").select(*place, "id", "group", "outside", "text")
        runs = rows.repartition(*place).sortWithinPartitions(*place, F.desc("outside"))
        return runs.mapInArrow(linked_outsiders(line_sets, percent), "id long, centre long")

    return connect(members, places.select(F.col("node").alias("id"), "n_shingles"), confirm, compare)


def duplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per line that is removed: ``key``, ``line`` (from 0), and the line that stays, ``kept_id`` and ``kept_line``."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    lines = stored(docs.mapInArrow(_sketch_lines, LINES))
    groups = near_lines(lines, docs, percent)
    place = F.min(F.struct("id", "line")).alias("first")
    firsts = stored(lines.groupBy("digest", "node").agg(place))
    # Two lines whose digests begin alike have one node; they are linked with equal lines only.
    clear = firsts.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("node")
    grouped = stored(firsts.join(groups.join(clear, "node", "left_semi"), "node"))
    tops = grouped.groupBy("component").agg(F.min("first").alias("top"))
    near = grouped.join(tops, "component").select("digest", "top")
    kept = firsts.join(near, "digest", "left").select("digest", F.coalesce("top", "first").alias("top"))
    found = lines.select("id", "line", "digest").join(kept, "digest").where(F.struct("id", "line") != F.col("top"))
    return found.select(F.col("id").alias(key), "line", F.col("top.id").alias("kept_id"), F.col("top.line").alias("kept_line"))


def without_lines(docs: DataFrame, removed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the text without its removed lines, and their number ``n_removed``."""
    gone = removed.groupBy(key).agg(F.collect_set("line").alias("__gone"))
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("__gone", i))
    return docs.select(key, text).join(gone, key, "left").select(
        key,
        F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with only one line of each group of near-equal lines left in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return without_lines(docs, stored(duplicate_lines(docs)))

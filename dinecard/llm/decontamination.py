"""Benchmark passages found in documents by Wu-Manber multi-pattern search.

Every run of WINDOW words of a benchmark item is a pattern (an item with fewer
words is one pattern).  Texts and patterns are reduced to their words, ASCII
letters lower-cased, with one space around each, and compared as bytes.  The
search looks at the last few bytes of a stretch as long as the shortest pattern:
a shift table tells how far it can move on when no pattern has those bytes near,
and otherwise the patterns that end so there are compared in full.

Patterns are dealt out in blocks of a fixed number of bytes.  Each block's tables
fit into a task whatever the size of the benchmark, and the documents are read
once for each block; a benchmark of usual size is a single block.

Odd rows: a NULL or empty text, document or item, has no words and no hits.
Repeated items count as often as their ``item_id`` differs, repeated documents
each get their own row, and an empty benchmark leaves every document clean.
Other columns are ignored, or kept by :func:`drop_contaminated`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import MARKS, free_name, read_table
from dinecard.session import stored

WINDOW = 13
# A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
# Bytes of benchmark text whose patterns one pass over the documents looks for.
BLOCK_BYTES = 16_000_000

# Bytes compared with the shift table; patterns too short for it get a smaller one.
SUFFIX = 8

_FOLD = bytes(0x20 if c in MARKS else c + 0x20 if 0x41 <= c <= 0x5A else c for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split(b" ") if text else []


def windows(text: str | None, width: int = WINDOW) -> set[bytes]:
    """An item's patterns: its runs of ``width`` words with a space around each word."""
    words = [w for w in plain_words(text) if w]
    runs = (words[i : i + width] for i in range(max(1, len(words) - width + 1)))
    return {b" " + b" ".join(run) + b" " for run in runs if run}


class PatternSearch:
    """Shift and suffix tables for patterns of similar length."""

    def __init__(self, patterns: Iterable[bytes]):
        patterns = list(patterns)
        self.length = min(map(len, patterns))
        self.suffix = min(SUFFIX, self.length)
        self.default = self.length - self.suffix + 1
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for i in range(self.default):
                block = pattern[i : i + self.suffix]
                self.shift[block] = min(self.shift.get(block, self.default), self.default - 1 - i)
            self.ending[pattern[self.default - 1 : self.length]].append(pattern)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every place where a pattern occurs, overlapping ones included."""
        at, last = self.default - 1, len(text) - self.suffix
        shift, default, suffix = self.shift.get, self.default, self.suffix
        while at <= last:
            block = text[at : at + suffix]
            step = shift(block, default)
            if step:
                at += step
                continue
            start = at - default + 1
            for pattern in self.ending[block]:
                if text.startswith(pattern, start):
                    yield start, pattern
            at += 1


def searches(patterns: Iterable[bytes]) -> list[PatternSearch]:
    """One search for each class of lengths, so that short patterns don't shorten the shifts of long ones."""
    by_length = defaultdict(list)
    for pattern in patterns:
        by_length[len(pattern).bit_length()].append(pattern)
    return [PatternSearch(group) for group in by_length.values()]


def _finder(block: dict[bytes, list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each text's number of words, the runs of hit words, and the items found."""

    def scan(text: str | None, tables: list[PatternSearch]) -> tuple[int, list[tuple[int, int]], list[int]]:
        words = b" ".join(w for w in plain_words(text) if w)
        if not words:
            return 0, [], []
        line = b" " + words + b" "
        spans, items = set(), set()
        for table in tables:
            for start, pattern in table.find(line):
                spans.add((start, start + len(pattern) - 1))
                items.update(i for i in block[pattern] if i is not None)
        runs: list[tuple[int, int]] = []
        seen = word = 0
        for start, end in sorted(spans):  # bytes to word numbers, each byte counted once
            word += line.count(b" ", seen, start)
            seen = start
            stop = word + line.count(b" ", start, end)
            if runs and word <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(runs[-1][1], stop))
            else:
                runs.append((word, stop))
        return line.count(b" ") - 1, runs, sorted(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches(block)
        for batch in batches:
            found = [scan(text.as_py(), tables) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"first": a, "stop": b} for a, b in runs] for _, runs, _ in found], _RUNS),
                    pa.array([items for _, _, items in found], pa.list_(pa.int64())),
                ],
                ["key", "n_words", "runs", "items"],
            )

    return run


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))
_FOUND = "key long, n_words long, runs array<struct<first: long, stop: long>>, items array<long>"


def _blocks(benchmark: DataFrame, item: str, text: str, width: int) -> Iterator[dict[bytes, list[int]]]:
    """The patterns and the items that have them, BLOCK_BYTES of item texts at a time."""
    block: dict[bytes, list[int]] = defaultdict(list)
    size = 0
    for row in benchmark.select(F.col(item).cast("long"), text).toLocalIterator():
        if size > BLOCK_BYTES:
            yield block
            block, size = defaultdict(list), 0
        for pattern in windows(row[1], width):
            block[pattern].append(row[0])
        size += len(row[1] or "")
    yield block


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    A word is hit when it lies in any occurrence of a benchmark window, and
    ``item_ids`` are the items that have such a window.  An item without an id can't
    be listed, but its words are hit like any others.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    blocks = _blocks(benchmark, "item_id", "text", width)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = texts.mapInArrow(_finder(first), _FOUND)
    else:
        # Ids can repeat or be NULL, so the passes are put together by a number of each row's own.
        rows = stored(texts.withColumn("row", F.monotonically_increasing_id()))
        numbered = rows.select(F.col("row").alias("key"), "text")
        passes = [stored(numbered.mapInArrow(_finder(block), _FOUND)) for block in (first, second)]
        del first, second
        # Each pass ends before the next block of items is read, so the driver holds few at a time.
        passes += [stored(numbered.mapInArrow(_finder(block), _FOUND)) for block in blocks]
        passes = reduce(DataFrame.union, passes)
        found = passes.groupBy(F.col("key").alias("row")).agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"), F.flatten(F.collect_list("items")).alias("items")
        )
        found = found.join(rows.select("row", "key"), "row").drop("row")
    # Runs of one pass are apart; those of several passes may overlap.
    hit = F.aggregate(
        F.sort_array("runs"),
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda acc, r: F.struct(
            F.greatest(acc["stop"], r["stop"]).alias("stop"),
            (acc["n"] + F.greatest(F.lit(0), r["stop"] - F.greatest(acc["stop"], r["first"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    found = found.select("key", "n_words", hit.alias("n_hit"), F.array_distinct("items").alias("item_ids"))
    return found.select(
        F.col("key").alias(key), "n_words", "n_hit", "item_ids",
        ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged."""
    mark = free_name(docs, "__contaminated")
    bad = find_items(docs, benchmark, key, text, width).where("contaminated").select(F.col(key).alias(mark))
    return docs.join(bad, F.col(key) == F.col(mark), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose passages occur in each document, so that tests stay unseen in training."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), "contaminated",
    )

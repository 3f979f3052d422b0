"""Toxicity scores from a linear model over character n-grams.

A text's features are the distinct character n-grams of its words, each word
with its ends marked.  Every feature is scaled by its naive Bayes log-count ratio,
how much more often toxic texts have it, and a logistic regression over the scaled
features gives the score.  Labels are learnt from a bounded sample
(``SAMPLE`` labelled texts, ``FEATURES`` n-grams); every text is scored whole.

Words repeat, so a task looks up the n-grams of each distinct word once.

Odd rows: a NULL or empty text has no features and gets the score of the model's
intercept.  Repeated rows each get their own score.  Labels of unknown documents
and NULL labels are ignored; without labels of both kinds every score is 0.  An
empty table gives an empty result.  Other columns are never read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import read_table
from dinecard.session import stored

# Labelled texts that are learnt from at most, picked by a hash of their ids.
SAMPLE = 30_000
# N-grams kept for the model: those that tell most, by count and ratio.
FEATURES = 6_000
# How the numbers of a text's n-grams are packed for the fit, and how many texts it unpacks at a time.
PACKED = np.dtype(np.uint16)
BATCH = 500
LENGTHS = (3, 4, 5, 6)
# Distinct words whose features a task remembers.
WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def word_grams(word: str) -> set[str]:
    """The character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return {marked[i : i + n] for n in LENGTHS for i in range(len(marked) - n + 1)}


@dataclass(frozen=True)
class Model:
    """Weights of the known n-grams and the intercept."""

    weights: dict[str, float]
    intercept: float


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of labelled texts (``text``, ``label``): how many of either label have each n-gram."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            for gram in set().union(*map(word_grams, words)):
                counts.setdefault(gram, [0, 0])[label] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), *[pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1)]],
        ["gram", "clean", "toxic"],
    )


def _features(known: dict[str, int]) -> Callable[[str | None], list[int]]:
    """Finds the known n-grams of a text, looking each distinct word up once."""
    words: dict[str, tuple[int, ...]] = {}

    def find(text: str | None) -> list[int]:
        if len(words) > WORDS:
            words.clear()
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            grams = words.get(word)
            if grams is None:
                grams = words[word] = tuple(known[g] for g in word_grams(word) if g in known)
            found.update(grams)
        return sorted(found)

    return find


def _batches(grams: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Packed features of BATCH texts at a time: their rows, all their features, and each text's number of them."""
    for first in range(0, len(grams), BATCH):
        rows = slice(first, first + BATCH)
        yield rows, np.frombuffer(b"".join(grams[rows]), PACKED), np.array([len(g) for g in grams[rows]]) // PACKED.itemsize


def _fit(grams: list[bytes], labels: np.ndarray, ratios: np.ndarray, passes: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression over present features, each with its ratio as value; both labels weigh the same.

    Features stay packed, and a pass unpacks one batch of texts at a time, so
    memory hardly grows beyond the packed sample.
    """
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (labels == 0).sum())
    weights, intercept = np.zeros(len(ratios)), 0.0
    momentum, spread = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, passes + 1):
        scaled, slope = weights * ratios, np.zeros(len(ratios) + 1)
        for rows, columns, sizes in _batches(grams):
            margin, filled = np.full(len(sizes), intercept), sizes > 0
            if len(columns):
                margin[filled] += np.add.reduceat(scaled[columns], (np.cumsum(sizes) - sizes)[filled])
            error = share[rows] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows])
            slope[:-1] += np.bincount(columns, np.repeat(error, sizes), len(ratios))
            slope[-1] += error.sum()
        slope[:-1] = ratios * slope[:-1] + penalty * weights
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.05 * momentum / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights * ratios, float(intercept)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from at most SAMPLE texts of ``docs`` that ``labels`` marks 0 or 1."""
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), F.col(label).cast("int").alias("label"))
    chosen = stored(chosen.orderBy(F.xxhash64("__key"), "__key", "label").limit(SAMPLE))
    # A bounded table, so it can go to every task and the texts stay where they are.
    texts = stored(docs.join(F.broadcast(chosen), F.col(key) == F.col("__key")).select(F.col(text).alias("text"), "label"))
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(totals) < 2:
        return Model({}, -30.0)

    grams = texts.mapInArrow(_count_grams, "gram string, clean long, toxic long")
    grams = grams.groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = (F.col("toxic") + 1) / (totals[1] + 2)
    other = (F.col("clean") + 1) / (totals[0] + 2)
    told = F.abs((rate - other) * F.log(rate / other))
    top = grams.where("clean + toxic >= 3").select("gram", F.log(rate / other).alias("ratio"), told.alias("told"))
    top = top.orderBy(F.desc("told"), "gram").limit(FEATURES).collect()
    known = {r["gram"]: i for i, r in enumerate(top)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _features(known)
        for batch in batches:
            found = pa.array([np.array(find(t), PACKED).tobytes() for t in batch.column(0).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["grams", "label"])

    sample = texts.mapInArrow(rows, "grams binary, label int").toArrow()
    weights, intercept = _fit(sample.column("grams").to_pylist(), sample.column("label").to_numpy(), np.array([r["ratio"] for r in top]))
    return Model({r["gram"]: float(w) for r, w in zip(top, weights, strict=True)}, intercept)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the model's probability that the text is toxic."""
    known = {gram: i for i, gram in enumerate(model.weights)}
    weights, intercept = np.array(list(model.weights.values())), model.intercept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _features(known)
        for batch in batches:
            margins = np.array([weights[find(t)].sum() if known else 0.0 for t in batch.column(1).to_pylist()]) + intercept
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))], ["id", "score"])

    rows = docs.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, score double")
    return rows.withColumnRenamed("id", key)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a fifth of the labels, kept for testing."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

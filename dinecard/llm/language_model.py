"""Log-probabilities of texts under a word bigram model with deleted interpolation.

The probability of a word after its predecessor mixes three maximum-likelihood
estimates: the bigram's, the word's and a uniform one.  The mixture weights depend
on how often the predecessor was seen, in buckets by powers of two, and are
learnt by expectation-maximisation on held-out counts: each tuning document is
scored with its own counts deleted from the model.

Counts of a large corpus don't fit into one task, so texts never look them up
one by one.  Texts are packed into blocks.  A block asks for the counts of its
distinct words and bigrams, one row for each bucket of hashes; each bucket adds up
what all blocks have and answers every block.  The answers meet the block again,
which then scores its texts.  A word that a third of all texts repeat is one entry
per block.  All intermediate tables are Parquet under the checkpoint folder.

Odd rows: a NULL or empty text is its end token alone.  Rows that repeat an id are
scored each on their own.  An empty table gives an empty result; without training
texts every probability is uniform.  Other columns are never read.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import SPACES, read_table
from dinecard.llm.hashing import mix, seeds, text_chunks, word_hashes
from dinecard.session import stored

# Bytes of text in a block.
BLOCK_BYTES = 12_000_000
# One training document in so many also tunes the weights.
TUNING = 8
# Buckets of context counts: 0, 1, 2-3, 4-7 and so on.
CONTEXTS = 40
# Steps to a doubling in which tuning estimates are counted, and passes over those counts.
GRID, PASSES = 8, 60

END, START = seeds(2, 9000)


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, each one's low bytes before its high ones."""
    planes = [(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.dtype.itemsize).T.tobytes()) for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(planes))


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays of :func:`packed`."""
    planes = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    return [np.frombuffer(b, np.uint8).reshape(np.dtype(t).itemsize, -1).T.copy().reshape(-1).view(t) for t, b in planes]


def _small(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _pairs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; texts begin after START."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[offsets[:-1]] = START
    return mix(before * np.uint64(3) + words)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (``id``, ``text``, ``training``, ``tuning``) as blocks; tuning texts have blocks of their own."""
    waiting: dict[bool, list] = {False: [], True: []}
    sizes, part, numbers = {False: 0, True: 0}, TaskContext.get().partitionId(), count()

    def block(tuning: bool) -> pa.RecordBatch:
        ids, training, words = zip(*waiting[tuning], strict=True)
        vocabulary, tokens = np.unique(np.concatenate(words), return_inverse=True)
        body = packed(
            np.array(ids, np.int64), np.array(training, np.uint8), np.array([len(w) for w in words], np.int32), vocabulary, tokens.astype(np.uint32)
        )
        name = f"{part}/{next(numbers)}"
        waiting[tuning], sizes[tuning] = [], 0
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([tuning]), pa.array([body], pa.binary())], ["block", "tuning", "body"])

    for batch in batches:
        ids, training, tuning = (batch.column(i).to_pylist() for i in (0, 2, 3))
        for row, data, offsets in text_chunks(batch.column(1)):
            words, starts = word_hashes(data, offsets, SPACES)
            for i in range(len(starts) - 1):
                kind = bool(tuning[row + i])
                waiting[kind].append((ids[row + i], training[row + i], np.append(words[starts[i] : starts[i + 1]], END)))
                sizes[kind] += int(offsets[i + 1] - offsets[i]) + 64
                if sizes[kind] > BLOCK_BYTES:
                    yield block(kind)
    for kind in (False, True):
        if waiting[kind]:
            yield block(kind)


class Block:
    """The tokens of a block's texts, its distinct words and pairs, and where each token has them."""

    def __init__(self, body: bytes):
        self.ids, training, lengths, self.words, self.tokens = unpacked(body)
        self.training = training.astype(bool)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.of_text = np.repeat(np.arange(len(lengths)), lengths)
        self.pairs, self.pair_at = np.unique(_pairs(self.words[self.tokens], self.offsets), return_inverse=True)

    def keys(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of words (0) or pairs (1) and how often training texts have each."""
        hashes, at = ((self.words, self.tokens), (self.pairs, self.pair_at))[kind]
        return hashes, np.bincount(at[self.training[self.of_text]], minlength=len(hashes))


def _bounds(buckets: int) -> np.ndarray:
    return np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)


def _asker(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's hashes and counts, one row for each bucket; steps between sorted hashes pack better."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, tuning, body in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                block, rows = Block(body), []
                for kind in (0, 1):
                    hashes, counts = block.keys(kind)
                    edges = np.concatenate([[0], np.searchsorted(hashes, _bounds(buckets)), [len(hashes)]])
                    for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        if b > a:
                            steps = np.diff(hashes[a:b], prepend=np.uint64(0))
                            rows.append((kind * buckets + bucket, name, tuning, packed(steps, _small(counts[a:b]))))
                kinds = (pa.int32(), pa.string(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["bucket", "block", "tuning", "counts"]
                )

    return run


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one bucket's hashes, to each block in the order it asked; and the bucket's own totals."""
    rows = [unpacked(c) for c in asked["counts"]]
    hashes = [np.cumsum(steps, dtype=np.uint64) for steps, _ in rows]
    known, at = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(at, np.concatenate([c for _, c in rows]), len(known)).astype(np.int64)
    answers = np.split(totals[at], np.cumsum([len(h) for h in hashes])[:-1])
    out = asked[["bucket", "block", "tuning"]].copy()
    out["answer"] = [packed(_small(a)) for a in answers]
    out["tokens"], out["types"] = 0, 0
    out.iloc[0, [4, 5]] = int(totals.sum()), int((totals > 0).sum())
    return out


def _meeting(rows: pd.DataFrame) -> tuple[Block, np.ndarray, np.ndarray]:
    """A block with the total counts of its words and of its pairs."""
    block = Block(rows.loc[rows["bucket"] < 0, "answer"].iloc[0])
    answers = rows[rows["bucket"] >= 0].sort_values("bucket")
    counts = np.concatenate([unpacked(a)[0].astype(np.int64) for a in answers["answer"]])
    return block, counts[: len(block.words)], counts[len(block.words) :]


def _context_counts(block: Block, words: np.ndarray, n_texts: int) -> np.ndarray:
    """How often each token's predecessor was seen in training; START as often as there are texts."""
    before = np.empty(len(block.tokens), np.int64)
    before[1:] = words[block.tokens[:-1]]
    before[block.offsets[:-1]] = n_texts
    return before


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens: int | np.ndarray, types: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Maximum-likelihood estimates of the bigram and the word, and the uniform one.

    After a word never seen in training, the word's estimate stands for the bigram's.
    """
    by_word = word / np.maximum(tokens, 1)
    return np.where(context > 0, pair / np.maximum(context, 1), by_word), by_word, 1 / (types + 1)


def _buckets(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], CONTEXTS - 1)


def _tuner(tokens: int, types: int, n_texts: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Counts of tuning tokens by context bucket and rounded estimates, their own text's counts deleted."""

    def own(at: np.ndarray, block: Block) -> np.ndarray:
        _, where, counts = np.unique(at.astype(np.int64) + block.of_text * (int(at.max()) + 1), return_inverse=True, return_counts=True)
        return counts[where]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block, words, pairs = _meeting(rows)
        context = _context_counts(block, words, n_texts)
        own_word = own(block.tokens, block)
        own_context = np.ones(len(context), np.int64)
        own_context[1:] = own_word[:-1]
        own_context[block.offsets[:-1]] = 1
        context = context - own_context
        length = np.diff(block.offsets)[block.of_text]
        by_pair, by_word, even = _estimates(
            pairs[block.pair_at] - own(block.pair_at, block), context, words[block.tokens] - own_word, tokens - length, types
        )
        rounded = [np.where(p > 0, np.round(GRID * np.log2(np.maximum(p / even, 1e-30))), -9999).astype(int) for p in (by_pair, by_word)]
        grid = pd.DataFrame({"bucket": _buckets(context), "pair": rounded[0], "word": rounded[1], "n": 1})
        return grid.groupby(["bucket", "pair", "word"], as_index=False)["n"].sum()

    return run


def learn_weights(grid: pd.DataFrame) -> np.ndarray:
    """Mixture weights (bigram, word, uniform) of every context bucket by expectation-maximisation."""
    weights = np.full((CONTEXTS, 3), 1 / 3)
    if not len(grid):
        return weights
    bucket, n = grid["bucket"].to_numpy(), grid["n"].to_numpy(float)
    given = [np.where(grid[c] > -9999, 2.0 ** (grid[c] / GRID), 0.0) for c in ("pair", "word")]
    given = np.stack([*given, np.ones(len(grid))], axis=1)
    for _ in range(PASSES):
        share = weights[bucket] * given
        share *= (n / share.sum(axis=1))[:, None]
        # One token's worth of each estimate keeps every weight above 0.
        total = np.stack([np.bincount(bucket, share[:, i], CONTEXTS) for i in range(3)], axis=1) + 1 / 3
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _scorer(tokens: int, types: int, n_texts: int, weights: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block, words, pairs = _meeting(rows)
        context, word = _context_counts(block, words, n_texts), words[block.tokens]
        by_pair, by_word, even = _estimates(pairs[block.pair_at], context, word, tokens, types)
        mixed = weights[_buckets(context)]
        score = np.log10(mixed[:, 0] * by_pair + mixed[:, 1] * by_word + mixed[:, 2] * even)
        base = np.log10(word + 1) - math.log10(tokens + types + 1)
        starts = block.offsets[:-1]
        return pd.DataFrame(
            {
                "id": block.ids, "n_tokens": np.diff(block.offsets), "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                "train_tokens": tokens, "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts),
            }
        )

    return run


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model of those for which the SQL condition ``training`` holds.

    Columns: ``key``; ``n_tokens`` with the end; ``n_known``, tokens seen in training;
    ``train_tokens``; ``base_score`` under add-one word counts; ``score``.
    """
    tuning = F.expr(training) & (F.pmod(F.xxhash64(F.lit("tuning"), F.col(key)), F.lit(TUNING)) == 0)
    rows = docs.select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
        F.coalesce(F.expr(training), F.lit(False)).alias("training"), F.coalesce(tuning, F.lit(False)).alias("tuning"),
    )
    blocks = stored(rows.mapInArrow(_blocks, "block string, tuning boolean, body binary"))
    n_texts = rows.where("training").count()
    # A bucket gets about as many hashes as a block has.
    buckets = max(4, blocks.count())
    asked = blocks.mapInArrow(_asker(buckets), "bucket int, block string, tuning boolean, counts binary")
    answers = stored(
        asked.groupBy("bucket").applyInPandas(_answer, "bucket int, block string, tuning boolean, answer binary, tokens long, types long")
    )
    tokens, types = answers.where(F.col("bucket") < buckets).agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = tokens or 0, types or 0

    bodies = blocks.select(F.lit(-1).alias("bucket"), "block", "tuning", F.col("body").alias("answer"))
    meeting = bodies.unionByName(answers.drop("tokens", "types"))
    grid = meeting.where("tuning").groupBy("block").applyInPandas(_tuner(tokens, types, n_texts), "bucket int, pair int, word int, n long")
    # The grid has a fixed number of cells, however many texts there are.
    grid = grid.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    scored = meeting.groupBy("block").applyInPandas(
        _scorer(tokens, types, n_texts, learn_weights(grid)),
        "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", key)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, by a model that never saw one document in seven."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scored = score_texts(read_table(spark, tables_dir, "documents"), f"not ({held_out})")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Which tokens of one tokenizer cover which tokens of another, text by text.

Models with different vocabularies can exchange labels, scores or embeddings only
where their tokens meet.  Both tokenizers cut the same bytes, so a text is two
sorted lists of token ends.  Merging them gives the links (pairs of tokens whose
bytes overlap) and the groups (the shortest runs of tokens that begin and end
together).

The lists of many texts are merged as one.  Binary searches along the diagonals of
the merge divide it into pieces of equal work, however long the single texts are.
Every piece finds its links and common ends alone, and a group that reaches over
the edge of a piece is closed by the next common end.

Odd rows: a NULL or empty text, and one that either tokenizer can't spell byte by
byte (it has a character that the model writes as another), has no tokens.
Repeated rows each get a row, and each counts as a document.  An empty table gives
no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import read_table
from dinecard.llm.pieces import PieceEncoder, byte_level_encoder, cut_pieces, sentence_piece_encoder
from dinecard.session import stored

# Token ends that one piece of a merge has, bytes of text that are encoded at a time,
# and bytes of text whose documents look up their pairs together.
PIECE, BATCH_BYTES, BLOCK_BYTES = 1 << 16, 2 << 20, 16 << 20
# A pair of ids is one number: the first tokenizer's id above these low bits.
PAIR_BITS = 32

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, pairs array<long>, times array<int>"
MEASURED = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def merge_cuts(a_ends: np.ndarray, b_ends: np.ndarray, size: int = PIECE) -> list[tuple[int, int]]:
    """Where the merge of two sorted lists falls into pieces of ``size`` ends: positions in both lists.

    Equal ends stay in one piece.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), size)
    low, high = np.maximum(diagonals - len(b_ends), 0), np.minimum(diagonals, len(a_ends))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a_ends[middle] <= b_ends[diagonals[open_] - 1 - middle]
        low[open_[first]], high[open_[~first]] = middle[first] + 1, middle[~first]
    i, j = low, diagonals - low
    inside = np.flatnonzero((i > 0) & (j < len(b_ends)))
    j[inside] += a_ends[i[inside] - 1] == b_ends[j[inside]]
    return [*zip(i.tolist(), j.tolist(), strict=True), (len(a_ends), len(b_ends))]


def merge_piece(a_ends: np.ndarray, b_ends: np.ndarray, start: tuple[int, int], stop: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """What one piece of the merge finds: linked tokens of A and B, and the tokens of A and B after each common end.

    Every stretch between two neighbouring ends lies in one token of either list: one link.
    """
    a, b = a_ends[start[0] : stop[0]], b_ends[start[1] : stop[1]]
    under_a, under_b = start[1] + np.searchsorted(b, a), start[0] + np.searchsorted(a, b)
    common = np.zeros(len(b), bool)
    inside = under_b < stop[0]
    common[inside] = a_ends[under_b[inside]] == b[inside]
    places = np.arange(start[1], stop[1])
    links_a = np.concatenate([np.arange(start[0], stop[0]), under_b[~common]])
    return links_a, np.concatenate([under_a, places[~common]]), under_b[common] + 1, places[common] + 1


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values, kind)).cast(pa.list_(kind))


def align(texts: pa.Array, a: PieceEncoder, b: PieceEncoder) -> list[pa.Array]:
    """The columns of ALIGNED after the id, for a batch of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.if_else(pc.equal(texts, empty), texts, pc.binary_join_element_wise(empty, texts, space))
    pieces, rows = cut_pieces(spaced) if a.cuts and b.cuts else (spaced, np.arange(len(texts) + 1))
    (a_ids, a_at, a_exact), (b_ids, b_at, b_exact) = a.encode_pieces(pieces), b.encode_pieces(pieces)
    wrong = np.flatnonzero(~(a_exact & b_exact))
    if wrong.size:
        inexact = np.zeros(len(texts), bool)
        inexact[np.searchsorted(rows, wrong, "right") - 1] = True
        if pc.any(pc.and_(pa.array(inexact), pc.not_equal(texts, empty))).as_py():
            return align(pc.if_else(pa.array(inexact), empty, texts), a, b)
    a_rows, b_rows = a_at[rows], b_at[rows]

    a_ends, b_ends = np.cumsum(a.widths[a_ids]), np.cumsum(b.widths[b_ids])
    found = [merge_piece(a_ends, b_ends, *piece) for piece in pairwise(merge_cuts(a_ends, b_ends))]
    links_a, links_b, group_a, group_b = (np.concatenate(part) for part in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4

    # Links by document and id pair, each pair once with its number of links.
    row = np.searchsorted(a_rows, links_a, "right") - 1
    b_bits = max(len(b.widths) - 1, 1).bit_length()
    a_bits = max(len(a.widths) - 1, 1).bit_length()
    keys = np.sort((row << (a_bits + b_bits)) | (a_ids[links_a].astype(np.int64) << b_bits) | b_ids[links_b])
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(first, append=len(keys)), keys[first]
    pair_rows = np.searchsorted(keys >> (a_bits + b_bits), np.arange(len(texts) + 1))
    pairs = ((keys >> b_bits & ((1 << a_bits) - 1)) << PAIR_BITS) | (keys & ((1 << b_bits) - 1))

    groups = np.searchsorted(group_a, a_rows, "right")
    n = np.diff(groups)
    return [
        _lists(a_ids, a_rows, pa.int32()), _lists(b_ids, b_rows, pa.int32()),
        _lists(group_a - np.repeat(a_rows[:-1], n), groups, pa.int32()), _lists(group_b - np.repeat(b_rows[:-1], n), groups, pa.int32()),
        _lists(pairs, pair_rows, pa.int64()), _lists(times, pair_rows, pa.int32()),
    ]


def _aligner(a_file: str, b_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_encoder(a_file, True), sentence_piece_encoder(b_file)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            edges = np.flatnonzero(np.diff(size // BATCH_BYTES, prepend=-1)).tolist()
            for start, stop in pairwise([*edges, batch.num_rows]):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *align(part.column(1), a, b)], names)

    return run


def align_tokens(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizers' ids of every text and how they cover each other.

    ``a_file`` is a byte-level tokenizer file, whose text gets a space in front, and
    ``b_file`` a SentencePiece model, which adds that space itself.  ``a_ends`` and
    ``b_ends`` hold, for each group, how many ids of either list lie up to its end.
    ``pairs`` are the text's distinct linked id pairs (A's id above PAIR_BITS low
    bits) and ``times`` how many links each has.
    """
    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(_aligner(a_file, b_file), ALIGNED)


@lru_cache(maxsize=1)
def _marked_numbers(n: int) -> pa.Array:
    """The numbers below ``n`` with a comma, then with a bar, then with a semicolon behind them."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], pa.large_string())


def write_groups(batch: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    """All groups of a batch of ALIGNED as text (``a1,a2|b1;a3|b2,b3;``), and the offsets of its rows."""
    a_ids, b_ids, a_ends, b_ends = (c.flatten().to_numpy() for c in batch.columns[1:5])
    a_rows, b_rows, rows = (np.concatenate([[0], np.cumsum(pc.list_value_length(c).to_numpy())]) for c in batch.columns[1:4])
    n = np.diff(rows)
    a_stops, b_stops = a_ends + np.repeat(a_rows[:-1], n), b_ends + np.repeat(b_rows[:-1], n)
    top = 1 + max(a_ids.max(initial=0), b_ids.max(initial=0))
    numbers = _marked_numbers(1 << int(top).bit_length())
    step = len(numbers) // 3
    a_codes, b_codes = a_ids.astype(np.int64), b_ids.astype(np.int64)
    a_codes[a_stops - 1] += step
    b_codes[b_stops - 1] += 2 * step
    # A group's ids of B stand behind its ids of A, and before those of the next group.
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.repeat(np.concatenate([[0], b_stops[:-1]]), np.diff(a_stops, prepend=0))] = a_codes
    codes[np.arange(len(b_ids)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))] = b_codes
    written = numbers.take(pa.array(codes))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[: len(codes) + 1] if len(codes) else np.zeros(1, np.int64)
    return written.buffers()[2].to_pybytes() if len(codes) else b"", offsets[a_rows + b_rows]


def _measurer(a_file: str, b_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to rows of MEASURED."""
    names = [field.split()[0] for field in MEASURED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in _aligner(a_file, b_file)(batches):
            text, offsets = write_groups(batch)
            sums = [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in pairwise(offsets.tolist())]
            n_a, n_b, n_groups = (pc.list_value_length(c).cast(pa.int64()) for c in batch.columns[1:4])
            n_links = pc.subtract(pc.add(n_a, n_b), n_groups)
            blocks = pa.array(np.full(batch.num_rows, block))
            yield pa.RecordBatch.from_arrays([blocks, batch.column(0), n_a, n_b, n_groups, n_links, pa.array(sums, pa.string()), *batch.columns[5:]], names)
            size += len(text)
            if size > 2 * BLOCK_BYTES:  # written groups are about twice as long as the texts
                block, size = block + 1, 0

    return run


def pair_counts(held: DataFrame) -> DataFrame:
    """(``pair``, ``held``, ``best``) from the ``n`` documents of each block that hold a pair.

    ``best`` marks the pairs that no other pair of the same A id exceeds.
    """
    counts = held.groupBy("pair").agg(F.sum("n").alias("held")).withColumn("a", F.shiftright("pair", PAIR_BITS))
    highest = counts.groupBy("a").agg(F.max("held").alias("highest"))
    return counts.join(highest, "a").select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))


def _weigh(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Sum up the counts of each document's links; ``known`` has the counts of the block's pairs."""
    known = known.sort_by("pair")
    docs = docs.combine_chunks()
    lists = docs.column("pairs").combine_chunks()
    at = np.searchsorted(known.column("pair").to_numpy(), lists.flatten().to_numpy())
    times = docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    columns = [docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    for weights in (known.column("best").to_numpy().astype(np.int64), known.column("held").to_numpy()):
        total = np.concatenate([[0], np.cumsum(times * weights[at])])[ends]
        columns.append(pa.chunked_array([pa.array(np.diff(total))]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return pa.table([*columns, docs.column("groups_sha256")], names)


def alignment_measures(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per document: tokens, groups and links, how common its links are in the whole corpus, and a digest of its groups.

    A pair's count is the number of documents that hold it linked.  Documents look
    their pairs up block by block: a block asks for each of its pairs once.
    """
    measured = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measurer(a_file, b_file), MEASURED))
    each = measured.select("block", F.explode("pairs").alias("pair"))
    held = stored(each.groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n")))
    known = held.select("block", "pair").join(pair_counts(held), "pair")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return measured.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_weigh, columns)


def default_tokenizers() -> tuple[str, str]:
    """A byte-level vocabulary and a SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document."""
    return alignment_measures(read_table(spark, tables_dir, "documents"), *default_tokenizers())

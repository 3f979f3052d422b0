"""Token ids of documents in ORC files, and what can be told from the files alone.

Texts are encoded with a tokenizer file and written in ascending id order.  ORC
stores the ids as run-length encoded integers in stripes that are read in
parallel; its row index and the Bloom filter on the document id let a reader skip
every stripe that can't hold the documents it asks for.

Texts are cut into pieces, of which a worker process encodes each distinct one once,
if the tokenizer file says that it splits texts there anyway; else texts are encoded whole.

Odd rows: a NULL or empty text has the end id alone.  Rows that repeat an id are
all written, next to each other.  An empty table gives no rows.  Other columns
are not written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinecard.llm.frames import read_table
from dinecard.llm.pieces import byte_level_encoder, cut_pieces
from dinecard.session import run_folder, stored

END_ID = 0
# Texts encoded at a time.
ROWS = 3000
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
TOKENS = "part int, doc_id long, place long, ids array<int>"


def _encoder(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = byte_level_encoder(tokenizer_file), 0
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                texts = batch.column(2).fill_null("")
                pieces, rows = cut_pieces(texts) if encoder.cuts else (texts, np.arange(len(texts) + 1))
                ids, ends, _ = encoder.encode_pieces(pieces)
                stops = ends[rows[1:]]
                offsets = np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])
                places = pa.array(np.arange(place, place + batch.num_rows))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.insert(ids, stops, END_ID)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), places, lists], ["part", "doc_id", "place", "ids"])
                place += batch.num_rows

    return run


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and CRC-32 of each document's ids, as little-endian 32-bit numbers."""
    for batch in batches:
        lists = batch.column(3)
        offsets = lists.offsets.to_numpy()
        ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B")
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
            ["part", "doc_id", "place", "n_tokens", "ids_crc32"],
        )


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write (``part``, ``doc_id``, ``place``, ``ids``) in ascending id order.

    ``part`` numbers the ranges of ids and ``place`` the rows within one, so the
    order of all rows is known whatever files a reader takes at a time.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    encoded = ordered.mapInArrow(_encoder(tokenizer_file), TOKENS)
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """(``doc_id``, ``ids``) of the chosen documents; stripes and row groups without any of them are not read."""
    return spark.read.schema(TOKENS).orc(path).where(F.col("doc_id").isin(*doc_ids)).select("doc_id", "ids")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` in the whole run of ids, ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.schema(TOKENS).orc(path)
    # Both the sizes of the parts and the places in them need these few numbers a document.
    rows = stored(files.mapInArrow(_measure, "part int, doc_id long, place long, n_tokens long, ids_crc32 long"))
    before = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # One row per part: its last document tells how many ids the part has.
    parts = rows.groupBy("part").agg(F.max(F.col("within") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(parts, "part").select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def write_and_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' tokens into a new folder under the checkpoint folder; the index read back from it."""
    path = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file)
    return token_index(docs.sparkSession, path)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents for training, with each one's place in the stream of token ids."""
    return write_and_index(read_table(spark, tables_dir, "documents"), default_tokenizer())

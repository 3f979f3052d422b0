"""From raw documents to token files: the corpus pipeline.

Each stage takes the documents that the one before it kept.  :func:`run` writes
every stage's result as Parquet under the checkpoint folder and reads it again for
the next one, so a lost executor costs a re-read and not a re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinecard.llm import decontamination, mixing, near_documents, quality, token_files
from dinecard.llm.frames import read_table
from dinecard.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_documents.keep_one(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't give away benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources at their target weights; a document taken twice is in the result twice."""
    return mixing.mix_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place in them."""
    return token_files.write_and_index(docs, token_files.default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("source mix", mixed_documents),
    ("token files", tokenized_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the index of the token files written."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs

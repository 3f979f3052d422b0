"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Characters that separate words: the ASCII space and U+0009 to U+000D, or every
# ASCII character that is neither a digit nor a letter.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
MARKS = bytes(c for c in range(0x80) if not chr(c).isalnum())


def word_pattern(separators: bytes) -> str:
    """A regular expression for words.

    The separators are listed one by one: Java tests a class of single
    characters with one table lookup, and a class of ranges range by range.
    """
    return "[^" + "".join(f"\\x{c:02X}" for c in separators) + "]+"


SPACE_WORD = word_pattern(SPACES)
PLAIN_WORD = word_pattern(MARKS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base

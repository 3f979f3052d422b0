"""Made-up documents for the tests of the text operators, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE_WORD = re.compile("[^\x20\x09-\x0d]+")
PLAIN_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None, pattern: re.Pattern = SPACE_WORD) -> list[str]:
    return pattern.findall((text or "").translate(LOWER))


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "un", "És", "vo", "ra", "the", "of"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", ".", ",\n"]) for _ in range(n))


def texts() -> list[str | None]:
    """Prose, near and exact copies, one very long text, and texts with nothing to find."""
    base = [prose(i, 120) for i in range(12)]
    near = [" ".join(w if i != 40 + k else "changed" for i, w in enumerate(base[0].split(" "))) for k in range(6)]
    return [*base, *near, base[1], base[1], prose(99, 30_000), None, "", " \n\t ", "word", "Word", "two words", "  é \x1f"]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """``documents`` with columns whose names operators use for themselves."""
    rows = texts() if rows is None else rows
    sources = ["big", "big", "b", None, "a"]
    return spark.createDataFrame(
        [(3 * i + 1, t, "en", sources[i % 5], len(t or ""), i, f"x{i}") for i, t in enumerate(rows)], SCHEMA
    )

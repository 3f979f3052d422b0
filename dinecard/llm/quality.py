"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit in ``fail_bits``
(set when the rule fails) next to the measurements it read.  Which failures
reject a document is a *policy*, a named set of rules, applied to the stored
ledger afterwards: trying another policy, or asking what one rule costs, reads
the ledger and never the texts again.

Everything here is built-in column functions over one scan; no row leaves its
task, so neither a busy source nor a group of copies can pile up anywhere.

Odd rows: a NULL text and an empty text have no words, so all counts are 0 and
the document fails ``few_words``.  Repeated rows are judged each on their own.
An empty table gives an empty ledger.  Other columns of the input are ignored
by :func:`ledger` and kept by :func:`keep_good`, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import SPACE_WORD, free_name, read_table


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements; its place in RULES is its bit and never changes."""

    name: str
    fails: str


# Append only: a stored ledger refers to rules by their position.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines"),
    Rule("shouting", "2 * n_exclaimed > n_words"),
    Rule("long_words", "word_chars > 25 * n_words"),
)

# What each version of the policy enforces.  Versions are never edited, so a
# document's verdict under an old version can always be reproduced.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "shouting", "long_words"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclaimed")


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version enforces."""
    place = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << place[name] for name in POLICIES[policy])


def _measured(docs: DataFrame, text: str) -> tuple[DataFrame, str]:
    """``docs`` with one struct column of MEASURES; the name of that column."""
    box = free_name(docs, "__ledger")
    words, lines, windows, repeats = (f"{box}_{part}" for part in ("words", "lines", "windows", "repeats"))
    low = f"{box}_low"

    # Each step reads the columns before it several times, which keeps the
    # optimizer from inlining a whole text scan into a per-word function.
    content = F.coalesce(F.col(text), F.lit(""))
    cut = docs.withColumns(
        {
            words: F.regexp_extract_all(content, F.lit(SPACE_WORD), F.lit(0)),
            lines: F.filter(F.split(content, "\n", -1), lambda line: line.rlike(SPACE_WORD)),
        }
    )
    # Three-word windows as sorted numbers: the high bits are the hash of the
    # words, the low bits the position, as many as this text's positions need.
    cut = cut.withColumn(low, F.expr(f"shiftleft(1L, length(bin(size({words}))))"))
    cut = cut.withColumn(
        windows,
        F.expr(
            f"""sort_array(transform(
                if(size({words}) < 3, array(), sequence(0, size({words}) - 3)),
                i -> (xxhash64({words}[i], {words}[i + 1], {words}[i + 2]) & -{low}) | i))"""
        ),
    )
    # Equal windows are neighbours in that order; both of each pair are repeated.
    cut = cut.withColumn(
        repeats,
        F.expr(
            f"""sort_array(array_distinct(flatten(transform(
                filter(if(size({windows}) < 2, array(), sequence(1, size({windows}) - 1)),
                       i -> (({windows}[i] ^ {windows}[i - 1]) & -{low}) = 0),
                i -> array({windows}[i - 1] & ({low} - 1), {windows}[i] & ({low} - 1))))))"""
        ),
    )
    # Windows overlap: each adds only the words past the end of the one before.
    covered = F.aggregate(
        F.col(repeats),
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    joined = f"{box}_joined"
    cut = cut.withColumn(joined, F.array_join(F.col(words), " "))
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.length(joined) - F.greatest(F.size(words) - 1, F.lit(0))).cast("long").alias("word_chars"),
        F.regexp_count(F.col(joined), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.regexp_count(F.col(joined), F.lit("!!")).cast("long").alias("n_exclaimed"),
    )
    return cut.withColumn(box, measures).drop(words, lines, low, windows, repeats, joined), box


def _fail_bits(box: str) -> Column:
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        fails = rule.fails
        for name in MEASURES:
            fails = fails.replace(name, f"{box}.{name}")
        bits = bits + F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0))
    return bits.cast("long")


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, every measurement and ``fail_bits``."""
    measured, box = _measured(docs.select(key, text), text)
    return measured.select(key, f"{box}.*", _fail_bits(box).alias("fail_bits"))


def apply_policy(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """A stored ledger with ``kept``: no rule that the policy enforces has failed."""
    return rows.withColumn("kept", F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and that only it rejects.

    The ledger is first counted by its enforced bits, at most one row for each
    combination of rules, so the rest works on a table of fixed size.
    """
    mask = policy_mask(policy)
    counted = rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    enforced = [(1 << i, rule.name) for i, rule in enumerate(RULES) if mask >> i & 1]
    per_rule = F.array(*[F.struct(F.lit(bit).cast("long").alias("bit"), F.lit(name).alias("rule")) for bit, name in enforced])
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        counted.select("bits", "n", F.inline(per_rule))
        .groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, columns unchanged."""
    measured, box = _measured(docs, text)
    # A filter is otherwise moved below the measurements and works them out again
    # for every word; it can't pass a column that depends on the row's place.
    row = free_name(measured, "__row")
    measured = measured.withColumn(row, F.monotonically_increasing_id())
    good = _fail_bits(box).bitwiseAND(F.lit(policy_mask(policy))) == 0
    return measured.where(good & (F.col(row) >= 0)).drop(box, row)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document: its measurements, failure bits, and the verdicts of the base and current policies."""
    rows = apply_policy(ledger(read_table(spark, tables_dir, "documents")))
    base = F.col("fail_bits").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "n_lines", "n_exclaimed", "fail_bits",
    )

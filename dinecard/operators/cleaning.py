"""Cleaning: from raw ledger rows to one typed row per distinct transaction.

Landed rows can arrive more than once (same content, new ``row_id`` and
``loaded_at``).  A transaction is one group of rows equal in every content
column, NULL equal to NULL; it keeps the ``row_id`` of its earliest-loaded copy.

Row-level rules (time parsing, excluded places) depend on content only, so they
are evaluated once per raw row before the de-duplication shuffle and carried
through it as aggregates; rows they reject are dropped right after it.  The
shuffle is keyed on all content columns, which spreads even a very busy account
or place evenly.  Nearly every row is a transaction of its own, so rows are dealt
out first and merged after it: merging each file split beforehand would keep
nearly all of its rows in memory and leave the exchange as large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.functions.parsing import parse_amount, parse_txn_time
from dinecard.sources.tables import LEDGER_CONTENT_COLUMNS

CLEAN_COLUMNS = ["account_id", "txn_id", "txn_time", "event", "location", "amount"]


def is_excluded_location(location: Column, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """True when the place contains an excluded substring; NULL places are not excluded."""
    hit = None
    for part in cfg.excluded_location_parts:
        cond = F.contains(location, F.lit(part))
        hit = cond if hit is None else hit | cond
    return F.coalesce(hit, F.lit(False))


def exclude_locations(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop rows recorded at non-dining places; keep NULL locations.

    Matching is an exact, case-sensitive substring test.  A frame without a
    ``location`` column is returned unchanged.
    """
    if "location" not in df.columns:
        return df
    return df.where(~is_excluded_location(F.col("location"), cfg))


def parse_timestamps(df: DataFrame, column: str = "txn_time") -> DataFrame:
    """Parse the raw time text row by row and drop rows whose time does not parse."""
    return df.withColumn(column, parse_txn_time(F.col(column))).where(F.col(column).isNotNull())


# The earliest-loaded copy of a transaction, ties to the smaller row_id, is found
# with one decimal key: wall-clock microseconds of loaded_at, then the row_id
# shifted to be non-negative.  A minimum over a number aggregates by hashing,
# where a minimum over a struct would sort.
_ROW_SPAN = "100000000000000000000"  # 10^20, more than any shifted row_id
_ROW_SHIFT = "9223372036854775808"  # 2^63
_DAY_MICROS = 86_400_000_000


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, with no time zone involved."""
    day = F.unix_date(F.to_date(ts)).cast("long") * F.lit(_DAY_MICROS)
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return (day + clock + seconds).cast("decimal(38,0)")


def _load_order(loaded_at: Column, row_id: Column) -> Column:
    shifted = row_id.cast("decimal(38,0)") + F.lit(_ROW_SHIFT).cast("decimal(38,0)")
    return (wall_micros(loaded_at) * F.lit(_ROW_SPAN).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def _row_id_of(order: Column) -> Column:
    return (F.pmod(order, F.lit(_ROW_SPAN).cast("decimal(38,0)")) - F.lit(_ROW_SHIFT).cast("decimal(38,0)")).cast("long")


def judge_rows(raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Raw rows with their parsed time and amount and the exclusion flag, parsed once per row."""
    return raw.select(
        *LEDGER_CONTENT_COLUMNS,
        "loaded_at",
        _load_order(F.col("loaded_at"), F.col("row_id")).alias("load_order"),
        parse_txn_time(F.col("txn_time")).alias("parsed_time"),
        parse_amount(F.col("amount")).alias("parsed_amount"),
        is_excluded_location(F.col("location"), cfg).alias("excluded"),
    )


def merge_copies(judged: DataFrame) -> DataFrame:
    """One row per transaction (group of equal content), keeping its earliest-loaded row_id.

    The parsed values are functions of the grouped text, so carrying them with
    ``min`` changes nothing; as aggregate outputs they also keep later filters on
    time or amount from being pushed below the shuffle and re-parsed there.
    Every aggregate has a fixed-width buffer, so rows merge by hashing, as they
    stream in.  A task's memory holds the distinct transactions of one shuffle
    partition, whatever the size of the ledger's files and the number of copies.
    """
    return judged.repartition(*LEDGER_CONTENT_COLUMNS).groupBy(*LEDGER_CONTENT_COLUMNS).agg(
        _row_id_of(F.min("load_order")).alias("txn_id"),
        F.count(F.lit(1)).alias("copies_landed"),
        F.min("loaded_at").alias("first_loaded"),
        F.min("parsed_time").alias("parsed_time"),
        F.min("parsed_amount").alias("parsed_amount"),
        F.bool_or("excluded").alias("excluded"),
    )


def typed_transactions(tx: DataFrame, *more: str) -> DataFrame:
    """The clean table's columns of merged rows, followed by those named in ``more``."""
    return tx.select(
        "account_id",
        "txn_id",
        F.col("parsed_time").alias("txn_time"),
        "event",
        "location",
        F.col("parsed_amount").alias("amount"),
        *more,
    )


def clean_ledger(raw: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed, de-duplicated transactions of every year and event.

    Columns: account_id, txn_id, txn_time (timestamp_ntz), event, location,
    amount decimal(18,2) (NULL when the text is not a decimal; the row stays).
    Rows are judged once, before the de-duplication shuffle.  Copies share their
    place, so rows of excluded places are dropped before it as well.
    """
    tx = merge_copies(judge_rows(exclude_locations(raw, cfg), cfg))
    return typed_transactions(tx.where(F.col("parsed_time").isNotNull()))


def ledger_transactions(raw: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct transaction with its cleaning outcome, before any row is dropped.

    Adds ``copies_landed`` and ``outcome``: 'bad_time', 'excluded' or 'kept'.
    Both the clean table and the audit can be derived from one such pass.
    """
    tx = merge_copies(judge_rows(raw, cfg))
    outcome = (
        F.when(F.col("parsed_time").isNull(), F.lit("bad_time"))
        .when(F.col("excluded"), F.lit("excluded"))
        .otherwise(F.lit("kept"))
    )
    return tx.withColumn("outcome", outcome)


def clean_from_transactions(tx: DataFrame) -> DataFrame:
    """The clean table from :func:`ledger_transactions`."""
    return typed_transactions(tx.where(F.col("outcome") == "kept"))


def cleaning_audit(tx: DataFrame) -> DataFrame:
    """Per account: raw rows, merged copies, and transactions dropped or kept, by reason.

    ``raw_rows = copies + bad_time + excluded + kept`` always holds.
    """
    return tx.groupBy("account_id").agg(
        F.sum("copies_landed").alias("raw_rows"),
        (F.sum("copies_landed") - F.count(F.lit(1))).alias("copies"),
        F.count_if(F.col("outcome") == "bad_time").alias("bad_time"),
        F.count_if(F.col("outcome") == "excluded").alias("excluded"),
        F.count_if(F.col("outcome") == "kept").alias("kept"),
    )


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open wall-clock range of a calendar year, as literals Parquet can push down."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return lo, hi


def filter_year(clean: DataFrame, year: int = DEFAULT_CONFIG.year) -> DataFrame:
    """Transactions of one calendar year, as a range on ``txn_time``."""
    lo, hi = year_bounds(year)
    return clean.where((F.col("txn_time") >= lo) & (F.col("txn_time") < hi))


def is_spending(event: Column, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Exact match on the purchase events; NULL and padded variants are not spending."""
    return F.coalesce(event.isin(*cfg.spending_events), F.lit(False))


def filter_spending(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchases only: top-ups, transfers, refunds and other events are dropped, not netted.

    A plain ``isin`` (NULL events drop out of a filter anyway) is pushed into the
    Parquet reader as an ``In`` filter.
    """
    return df.where(F.col("event").isin(*cfg.spending_events))

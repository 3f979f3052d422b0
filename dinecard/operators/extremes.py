"""The year's notable meals per account: first, earliest breakfast, latest night snack, priciest.

Each record is one aggregate over the account's meal summaries: the minimum (or
maximum) of a struct whose leading fields are the ordering and whose trailing
fields are the meal.  Aggregates combine map-side, so no account's meals are
ever sorted or gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, NO_RECORD_LABEL, ReportConfig
from dinecard.functions.display import amount_text, time_text
from dinecard.operators.shaping import ACCOUNT

RECORD_COLUMNS = ["meal_date", "meal", "first_time", "location", "total_amount"]

# Record names in report order.
RECORD_ITEMS = ("first_meal", "earliest_breakfast", "latest_night_snack", "priciest_meal")


def _payload() -> list[Column]:
    return [
        F.col("meal_date"),
        F.col("meal"),
        F.col("first_time"),
        F.col("first_location").alias("location"),
        F.col("total_amount"),
    ]


def _record_aggregates(cfg: ReportConfig) -> dict[str, Column]:
    first_name, *_, last_name = cfg.meal_names
    breakfast = F.col("meal") == F.lit(first_name)
    night_snack = F.col("meal") == F.lit(last_name)
    return {
        # Smallest start of the year; starts are unique within an account.
        "first_meal": F.min(F.struct(F.col("first_time").alias("k1"), *_payload())),
        # Breakfast with the smallest clock start, ties to the earlier date.
        "earliest_breakfast": F.min(
            F.when(
                breakfast,
                F.struct(F.col("clock_minutes").alias("k1"), F.col("meal_date").alias("k2"), *_payload()),
            )
        ),
        # Night snack with the largest clock start, ties to the later date.
        "latest_night_snack": F.max(
            F.when(
                night_snack,
                F.struct(F.col("clock_minutes").alias("k1"), F.col("meal_date").alias("k2"), *_payload()),
            )
        ),
        # Largest total, ties to the smallest start.
        "priciest_meal": F.min(
            F.struct((-F.col("total_amount")).alias("k1"), F.col("first_time").alias("k2"), *_payload())
        ),
    }


def yearly_records(summary: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per account with a meal and one struct column per record (NULL when none)."""
    aggs = _record_aggregates(cfg)
    return summary.groupBy(ACCOUNT).agg(*[agg.alias(name) for name, agg in aggs.items()])


def pick_record(records: DataFrame, item: str) -> DataFrame:
    """The meals of one record kind; accounts without such a meal are absent."""
    rec = F.col(item)
    return records.where(rec.isNotNull()).select(ACCOUNT, *[rec[c].alias(c) for c in RECORD_COLUMNS])


def yearly_extremes(records: DataFrame) -> DataFrame:
    """Four labelled rows of display strings per account, 'no record' where a record is missing."""
    rows = []
    for order, item in enumerate(RECORD_ITEMS, start=1):
        rec = F.col(item)
        missing = rec.isNull()
        rows.append(
            F.struct(
                F.lit(order).alias("item_order"),
                F.lit(item).alias("item"),
                F.when(missing, F.lit(NO_RECORD_LABEL)).otherwise(rec["location"]).alias("location"),
                F.when(missing, F.lit(NO_RECORD_LABEL)).otherwise(amount_text(rec["total_amount"])).alias("amount"),
                F.when(missing, F.lit(NO_RECORD_LABEL)).otherwise(time_text(rec["first_time"])).alias("time"),
            )
        )
    return records.select(ACCOUNT, F.inline(F.array(*rows)))

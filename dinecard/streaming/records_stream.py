"""Each account's yearly meal records, kept current as ledger rows land.

A record can be lost as well as won: a late swipe may make the latest night snack
start earlier, or a refund may make the priciest meal cheaper.  Every batch
therefore keeps what it knows of each meal it touches, as parts that can be merged:
the first start, the first place and the amount.

A batch merges the parts of its own meals, reading only their months, and lets them
compete with the account's present records.  The winner is right unless it is worse
than the record was before.  Then any other meal of the account may lead, and the
records of those few accounts are found anew among all their meals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinecard.operators import cleaning, extremes, meals
from dinecard.operators.shaping import ACCOUNT, sum0
from dinecard.session import stored
from dinecard.streaming.ledger_stream import LedgerStream, _in_batch_months, month_of

# Records for which the smallest order counts; for the others it is the largest.
SMALLEST_FIRST = {"first_meal": True, "earliest_breakfast": True, "latest_night_snack": False, "priciest_meal": True}


def meal_parts(swipes: DataFrame) -> DataFrame:
    """What some swipes tell of their meals: ``first_time``, ``located`` (the first swipe with a place) and ``total_amount``."""
    located = F.when(F.col("location").isNotNull(), F.struct("txn_time", "txn_id", "location"))
    return swipes.groupBy(*meals.MEAL_KEYS).agg(
        F.min("txn_time").alias("first_time"), F.min(located).alias("located"), sum0("amount").cast(meals.TOTAL_TYPE).alias("total_amount")
    )


def merged_meals(parts: DataFrame) -> DataFrame:
    """Whole meals from their parts, as :func:`dinecard.operators.meals.meal_summary` has them."""
    whole = parts.groupBy(*meals.MEAL_KEYS).agg(
        F.min("first_time").alias("first_time"), F.min("located")["location"].alias("first_location"), F.sum("total_amount").cast(meals.TOTAL_TYPE).alias("total_amount")
    )
    return meals.meal_summary(whole)


def record_meals(records: DataFrame) -> DataFrame:
    """The meals that hold a record, each once, as :func:`merged_meals` returns them."""
    held = F.explode(F.array_distinct(F.array_compact(F.array(*[
        F.when(F.col(item).isNotNull(), F.struct(*[F.col(item)[c].alias(c) for c in extremes.RECORD_COLUMNS])) for item in extremes.RECORD_ITEMS
    ]))))
    rows = records.select(ACCOUNT, held.alias("held")).select(ACCOUNT, "held.*")
    return meals.meal_summary(rows.withColumnRenamed("location", "first_location"))


def _order(side: str, item: str) -> F.Column:
    """What a record of one kind is ranked by."""
    fields = ["k1"] if item == "first_meal" else ["k1", "k2"]
    return F.struct(*[F.col(f"{side}.{item}.{k}") for k in fields])


class RecordStream(LedgerStream):
    """A :class:`LedgerStream` that keeps the yearly records, next to the clean table, instead of its other reports.

    ``out_dir`` holds ``meal_parts/`` and ``records/`` by batch.  A batch that is
    replayed replaces its own folders and reads only those of earlier ones.
    """

    lookup_tables = {
        "keys": LedgerStream.lookup_tables["keys"],
        "meal_parts": (
            "account_id long, meal_date date, meal string, first_time timestamp_ntz, "
            "located struct<txn_time: timestamp_ntz, txn_id: long, location: string>, total_amount decimal(28,2), meal_month int",
            "meal_month",
        ),
    }

    def _write_reports(self, new_clean: DataFrame, batch_id: int) -> None:
        spend = cleaning.filter_spending(cleaning.filter_year(new_clean, self.cfg.year), self.cfg)
        parts = meal_parts(meals.assign_meal_period(spend, self.cfg)).withColumn("meal_month", month_of(F.col("meal_date")))
        parts = stored(parts)
        self._write(parts, "meal_parts", batch_id, partition_by="meal_month")
        columns = [c for c in parts.columns if c != "meal_month"]
        earlier, known = self._earlier("meal_parts", batch_id), self.latest_records(batch_id)
        if earlier is None or known is None:
            self._write(extremes.yearly_records(merged_meals(parts), self.cfg), "records", batch_id)
            return

        touched = parts.select(*meals.MEAL_KEYS)
        before = _in_batch_months(earlier, parts, "meal_month").join(touched, meals.MEAL_KEYS, "left_semi")
        now = merged_meals(parts.select(*columns).unionByName(before.select(*columns)))
        known = stored(known.join(touched.select(ACCOUNT).distinct(), ACCOUNT, "left_semi"))
        rivals = record_meals(known).join(touched, meals.MEAL_KEYS, "left_anti")
        records = stored(extremes.yearly_records(now.unionByName(rivals), self.cfg))

        # A record that got worse may now belong to any meal of its account.
        worse = F.lit(False)
        for item, smallest in SMALLEST_FIRST.items():
            new, old = _order("new", item), _order("old", item)
            worse |= F.col(f"old.{item}").isNotNull() & (new > old if smallest else new < old)
        open_again = stored(records.alias("new").join(known.alias("old"), ACCOUNT).where(worse).select(ACCOUNT))
        everything = parts.select(*columns).unionByName(earlier.select(*columns)).join(open_again, ACCOUNT, "left_semi")
        again = extremes.yearly_records(merged_meals(everything), self.cfg)
        self._write(records.join(open_again, ACCOUNT, "left_anti").unionByName(again), "records", batch_id)

    def latest_records(self, before: int = 1 << 62) -> DataFrame | None:
        """Each account's records after the last batch below ``before`` that touched it; None before the first."""
        if before == 0:
            return None
        written = self.spark.read.parquet(f"{self.out}/records").where(F.col("batch_id") < before)
        last = F.max_by(F.struct(*extremes.RECORD_ITEMS), "batch_id").alias("last")
        return written.groupBy(ACCOUNT).agg(last).select(ACCOUNT, "last.*")

    def yearly_extremes(self) -> DataFrame:
        """Four labelled rows per account, as the batch report has them."""
        return extremes.yearly_extremes(self.latest_records())

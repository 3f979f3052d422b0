"""Keep the cleaned ledger and its running reports current as ledger files land.

Ledger rows arrive as Parquet files in a landing folder, in load order.  A
Structured Streaming query reads the folder and hands every micro-batch to
:meth:`LedgerStream.process_batch`, which

1. parses the rows (as :func:`dinecard.operators.cleaning.clean_ledger`),
2. merges copies inside the batch (earliest-loaded copy wins, ties to the smaller row_id)
   and drops unusable rows,
3. drops transactions already kept by an earlier batch, by an anti-join on a
   content digest against the keys of earlier batches.  A copy carries the same
   transaction time as the first landing, so the keys are stored partitioned by
   transaction month and only the partitions of the batch's own months are read,
   however long after the first landing a copy arrives,
4. appends the new transactions with their digests and, read back from these, their
   keys, their per-place spending and their new meals, each under a folder named by
   the batch id; meals already recorded are found the same way, in the partitions of
   the batch's meal months.

The folders of keys and meals that a batch looks up are merged, 32 at a time, and the
merged ones again, so the number of files that a batch lists grows with the
logarithm of the number of batches.

Every write of batch *n* replaces only batch *n*'s folders and every read looks
only at batches before *n*, so a batch that is replayed after a failure or a
restart leaves the same tables: the stream's checkpoint records which batches
are done, the folders make each batch's effect idempotent.

The running reports are read back as ordinary DataFrames: the clean table is the
union of the batch folders, place totals are the sum of the per-batch
deltas, and meal counts count the recorded meals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.functions.parsing import parse_txn_time
from dinecard.operators import cleaning, meals, spending
from dinecard.operators.shaping import ACCOUNT, rank_by_measure, sum0
from dinecard.sources.tables import LEDGER_CONTENT_COLUMNS, LEDGER_SCHEMA

# Folders of earlier batches that are merged into one.
MERGED = 32


def month_of(date: F.Column) -> F.Column:
    """A date's calendar month as a number such as 202503, the partition key of stored keys and meals."""
    return F.year(date) * 100 + F.month(date)


def _in_batch_months(stored: DataFrame, batch: DataFrame, month_col: str) -> DataFrame:
    """Rows of a month-partitioned stored table whose month occurs in the batch.

    The batch's distinct months are a short list, bounded by the calendar rather
    than by the data; filtering on them lets Spark skip every other month
    partition of the stored table when it plans the read.
    """
    months = [r[0] for r in batch.select(month_col).distinct().collect()]
    return stored.where(F.col(month_col).isin(months))


def content_digest() -> F.Column:
    """SHA-256 of a transaction's content columns, NULLs kept distinct from empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in LEDGER_CONTENT_COLUMNS]), {"ignoreNullFields": "false"}), 256)


class LedgerStream:
    """A restartable stream from a landing folder of ledger files to the cleaned tables.

    ``out_dir`` holds ``clean/``, ``keys/``, ``place_deltas/``, ``meals/`` and the
    stream's ``_checkpoint``; it should be a shared folder (for instance under
    ``spark.checkpoint.dir``) so that lost executors and restarts find it.
    A micro-batch takes ``files_per_trigger`` files, or all that have landed if it is None.
    """

    # Tables that each batch looks up earlier batches in: their columns, and the month that they are stored by.
    lookup_tables = {
        "keys": ("digest string, txn_month int", "txn_month"),
        "meals": ("account_id long, meal_date date, meal string, meal_month int", "meal_month"),
    }

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        out_dir: str,
        cfg: ReportConfig = DEFAULT_CONFIG,
        files_per_trigger: int | None = 1,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.out = out_dir.rstrip("/")
        self.cfg = cfg
        self.files_per_trigger = files_per_trigger

    # ---- running ---------------------------------------------------------

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it processes what has landed and stops."""
        reader = self.spark.readStream.schema(LEDGER_SCHEMA)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        source = reader.parquet(self.landing_dir)
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.out}/_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self) -> None:
        """Process every file landed so far, then return."""
        self.start(available_now=True).awaitTermination()

    # ---- one micro-batch -------------------------------------------------

    def _folder(self, name: str, first: int, batches: int) -> str:
        """Where a table has what ``batches`` batches from ``first`` on wrote."""
        return f"{self.out}/{name}/batch_id={first}" if batches == 1 else f"{self.out}/{name}_merged/{first}-{first + batches - 1}"

    def _folder(self, name: str, first: int, batches: int) -> str:
        """Where a table has what ``batches`` batches from ``first`` on wrote."""
        return f"{self.out}/{name}/batch_id={first}" if batches == 1 else f"{self.out}/{name}_merged/{first}-{first + batches - 1}"

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema, _ = self.lookup_tables[name]
        # Each folder is partitioned by month on its own, so it is a table of its own to Spark.
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(folder) for folder in folders])

    def _earlier(self, name: str, batch_id: int) -> DataFrame | None:
        """What all batches before ``batch_id`` wrote to a lookup table; None before the first.

        Merged folders stand for their batches, so at most MERGED - 1 folders of each
        size are read, however many batches there were.
        """
        folders, first, size = [], 0, 1
        while size * MERGED <= batch_id:
            size *= MERGED
        while first < batch_id:
            while first + size > batch_id:
                size //= MERGED
            folders.append(self._folder(name, first, size))
            first += size
        return self._read(name, folders) if folders else None

    def _merge(self, batch_id: int) -> None:
        """Merge the last MERGED folders of each lookup table into one when they are complete, then merged ones likewise.

        This is the first step of a batch, and nothing reads a merged folder before it
        ends.  If it is stopped, the batch is run again and replaces what was written.
        """
        size = MERGED
        while batch_id and batch_id % size == 0:
            part = size // MERGED
            for name, (_, month) in self.lookup_tables.items():
                rows = self._read(name, [self._folder(name, i, part) for i in range(batch_id - size, batch_id, part)])
                merged = rows.hint("rebalance", F.col(month)).write.mode("overwrite").partitionBy(month)
                merged.parquet(self._folder(name, batch_id - size, size))
            size *= MERGED

    def _write(self, df: DataFrame, name: str, batch_id: int, partition_by: str | None = None) -> None:
        if partition_by:
            # A batch is mostly one month: rebalancing splits a large month over tasks and
            # keeps a small one in a single file.
            writer = df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").partitionBy(partition_by)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(f"{self.out}/{name}/batch_id={batch_id}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._merge(batch_id)
        cfg = self.cfg
        judged = cleaning.judge_rows(batch, cfg)
        # Rows are dropped after the merge: a filter before it would parse each row's time again for every use of it.
        new = (
            cleaning.merge_copies(judged)
            .where(F.col("parsed_time").isNotNull() & ~F.col("excluded"))
            .withColumn("digest", content_digest())
            # The digest stands for the raw text from here on: it need not be kept or shuffled with every row.
            .select("digest", "account_id", "txn_id", "parsed_time", "event", "location", "parsed_amount")
        )
        keys = self._earlier("keys", batch_id)
        if keys is not None:
            # Equal digests mean equal content, the time included, hence the same month.
            months = batch.select(month_of(F.to_date(parse_txn_time(F.col("txn_time")))).alias("txn_month"))
            seen = _in_batch_months(keys, months.where("txn_month is not null"), "txn_month").select("digest")
            new = new.join(seen, "digest", "left_anti")
        # The batch is worked out once, by writing it.  What was written is a few files, so its
        # cached rows have few parts, where those of a shuffle's result have as many as the shuffle.
        self._write(cleaning.typed_transactions(new, "digest"), "clean", batch_id)
        written = self.spark.read.parquet(self._folder("clean", batch_id, 1)).persist()
        try:
            keys = written.select("digest", month_of(F.to_date("txn_time")).alias("txn_month"))
            self._write(keys, "keys", batch_id, partition_by="txn_month")
            self._write_reports(written.select(*cleaning.CLEAN_COLUMNS), batch_id)
        finally:
            written.unpersist()

    def _write_reports(self, new_clean: DataFrame, batch_id: int) -> None:
        cfg = self.cfg
        spend = cleaning.filter_spending(cleaning.filter_year(new_clean, cfg.year), cfg)
        deltas = (
            spend.where(F.col("location").isNotNull())
            .groupBy(ACCOUNT, "location")
            .agg(sum0("amount").alias("total_amount"))
        )
        self._write(deltas, "place_deltas", batch_id)

        swipes = meals.assign_meal_period(spend, cfg)
        month = month_of(F.col("meal_date")).alias("meal_month")
        new_meals = meals.distinct_meals(swipes).select("*", month)
        earlier = self._earlier("meals", batch_id)
        if earlier is not None:
            recorded = _in_batch_months(earlier, swipes.select(month), "meal_month").select(*meals.MEAL_KEYS)
            new_meals = new_meals.join(recorded, meals.MEAL_KEYS, "left_anti")
        self._write(new_meals, "meals", batch_id, partition_by="meal_month")

    # ---- reading the running tables ----------------------------------------

    def clean_table(self) -> DataFrame:
        """The cleaned transactions of every batch so far."""
        return self.spark.read.parquet(f"{self.out}/clean").select(*cleaning.CLEAN_COLUMNS)

    def location_totals(self) -> DataFrame:
        """Each account's spending per place in the report year, ranked, from the batch deltas."""
        deltas = self.spark.read.parquet(f"{self.out}/place_deltas")
        totals = deltas.groupBy(ACCOUNT, "location").agg(
            F.sum("total_amount").cast(spending.TOTAL_TYPE).alias("total_amount")
        )
        return rank_by_measure(totals, "total_amount")

    def location_shares(self) -> DataFrame:
        """Each account's place shares, small places merged, from its current totals."""
        return spending.location_shares(self.location_totals())

    def meal_counts(self) -> DataFrame:
        """Meals per account and period, four rows per account with a meal."""
        recorded = self.spark.read.parquet(f"{self.out}/meals").drop("batch_id", "meal_month")
        return meals.meal_counts(recorded, self.cfg)

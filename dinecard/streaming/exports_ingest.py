"""Keep the export transaction table current as new statement files land, one batch at a time.

Each call of :meth:`IncrementalExportIngest.process` takes a batch of newly
listed files (with their bytes) and

1. records the files it has not seen before (``files/``, the durable log of processed files),
2. recomputes the chosen export of the accounts in the batch from every file
   seen so far, and records the accounts whose choice changed (``choice/``),
3. reads only the newly chosen files (a file not chosen when it lands can never
   be chosen later, because every better file it lost to stays) into ``records/``,
4. adds the batch's unreadable files to ``rejects/``,
5. rewrites, whole, the hash buckets of the transaction table (``table/``) that
   hold an account whose choice changed, from the same buckets of ``records/`` and
   from ``choice/``; buckets of other accounts are neither read nor written,
6. marks the batch as finished (``done/``).

Everything batch *n* writes sits under ``batch_id=n`` (or is a full rewrite of a
bucket derived from those logs), and batch *n* reads only batches before it, so
processing a batch twice, or restarting after a stop at any point, leaves the
same tables.  The number of a batch comes from the finished ones: files of a
batch that was stopped count as not seen, and are given again with the next call.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.sources import exports

LISTING_COLUMNS = ["export_id", "account_id", "path", "modified_at", "size_bytes"]


class IncrementalExportIngest:
    """Batch-by-batch upsert of the export transaction table under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, buckets: int = 64):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.cfg = cfg
        self.buckets = buckets

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.out}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _before(self, name: str, batch_id: int) -> DataFrame | None:
        df = self._read(name)
        return None if df is None else df.where(F.col("batch_id") < batch_id).drop("batch_id")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if "bucket" in df.columns:
            writer = writer.partitionBy("bucket")
        writer.parquet(f"{self.out}/{name}/batch_id={batch_id}")

    def _written(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``df`` written as this batch's part of a table and read back."""
        self._write(df, name, batch_id)
        return self.spark.read.schema(df.schema).parquet(f"{self.out}/{name}/batch_id={batch_id}")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("account_id"), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _current_choice(choice: DataFrame | None) -> DataFrame | None:
        if choice is None:
            return None
        return choice.groupBy("account_id").agg(F.max_by("export_id", "batch_id").alias("export_id"))

    def next_batch(self) -> int:
        """The number after the last finished batch."""
        done = self._read("done")
        return 0 if done is None else done.agg(F.max("batch_id")).first()[0] + 1

    def process(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Apply one batch of landed files, as the next one unless ``batch_id`` says which to repeat."""
        cfg = self.cfg
        batch_id = self.next_batch() if batch_id is None else batch_id
        seen = self._before("files", batch_id)
        fresh = batch if seen is None else batch.join(seen.select("export_id"), "export_id", "left_anti")
        # What a step has written is read back by the next ones; only decoding reads the files' bytes.
        listed = self._written(fresh.select(*LISTING_COLUMNS), "files", batch_id)

        listing = self._read("files").where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = listed.select("account_id").distinct()
        chosen = exports.latest_export(listing.join(touched, "account_id", "left_semi")).select("account_id", "export_id")
        prior = self._read("choice")
        earlier = None if prior is None else self._current_choice(prior.where(F.col("batch_id") < batch_id))
        changed = chosen if earlier is None else chosen.join(earlier, ["account_id", "export_id"], "left_anti")
        changed = self._written(changed, "choice", batch_id)

        # The newly chosen files are among the fresh ones: decode the fresh files once for both.
        grid = exports.stored_grid(fresh)
        new_chosen = listed.join(changed.select("export_id"), "export_id", "left_semi")
        records = exports.file_transactions(new_chosen, cfg, grid).withColumn("bucket", self._bucket())
        self._write(records.repartition("bucket"), "records", batch_id)
        self._write(exports.export_rejects(listed, cfg, grid), "rejects", batch_id)

        self._rebuild_buckets(changed.select("account_id"), batch_id)
        self._write(listed.agg(F.count(F.lit(1)).alias("n_files")), "done", batch_id)

    def _rebuild_buckets(self, changed_accounts: DataFrame, batch_id: int) -> None:
        # At most ``self.buckets`` numbers; as literals they keep Spark from reading the other buckets' records.
        buckets = sorted(r[0] for r in changed_accounts.select(self._bucket().alias("bucket")).distinct().collect())
        written = self._read("records")
        if not buckets or written is None:
            return
        choice = self._read("choice").where(F.col("batch_id") <= batch_id)
        current = self._current_choice(choice.where(self._bucket().isin(buckets)))
        records = written.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id)).drop("batch_id")
        rows = records.join(current, ["account_id", "export_id"], "left_semi")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{self.out}/table")
        )
        # Overwriting by partition leaves buckets alone that have no rows any more.
        filled = {r[0] for r in rows.select("bucket").distinct().collect()}
        for bucket in set(buckets) - filled:
            rows.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{self.out}/table/bucket={bucket}")

    def transactions(self) -> DataFrame:
        """The current transaction table: each account's rows from its chosen export."""
        table = self._read("table")
        if table is None:
            return self.spark.createDataFrame([], "account_id long, export_id long, txn_id long, txn_time timestamp_ntz, event string, location string, amount decimal(18,2)")
        return table.drop("bucket")

    def rejects(self) -> DataFrame:
        """Every file seen so far that cannot be read."""
        return self._read("rejects").drop("batch_id")

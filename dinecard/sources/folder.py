"""A landing folder of statement files with one subfolder per account, named by its id.

The listing reads names, sizes and times alone.  Bytes are read once, and only of
files whose format has a reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.sources.exports import stored_grid

# File names of the formats with a reader, in either letter case.
READABLE = "*.{[cC][sS][vV],[xX][lL][sS][xX]}"


def _file_id(path: Column) -> Column:
    """A number for each path, the same in every read of the folder."""
    return F.xxhash64(path)


# Spark lists files by a job with a task for each of up to this many files.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_files(spark: SparkSession, pattern: str, **options: str) -> DataFrame:
    """Spark's binary file scan of ``pattern``, its files listed by a few tasks for each core.

    A task for each small file takes far longer to start than to list it.
    """
    usual = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.format("binaryFile").options(**options).load(pattern)
    finally:
        spark.conf.set(_LISTING_TASKS, usual)


def empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, dt.datetime]]:
    """(path, modification time) of the files without a byte, which Spark's file scans leave out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [
        (f.getPath().toString(), dt.datetime.fromtimestamp(f.getModificationTime() / 1000, dt.timezone.utc))
        for f in found
        if f.getLen() == 0 and f.isFile()
    ]


def list_statements(spark: SparkSession, folder: str) -> DataFrame:
    """All files of the folder: ``export_id``, ``account_id``, ``path``, ``modified_at``, ``size_bytes``.

    ``account_id`` is NULL for a subfolder that is not named by a number.
    """
    pattern = f"{folder.rstrip('/')}/*/*"
    scanned = scan_files(spark, pattern).select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))
    empty = spark.createDataFrame(empty_files(spark, pattern), "path string, modified_at timestamp").withColumn("size_bytes", F.lit(0).cast("long"))
    account = F.regexp_extract("path", r"/([0-9]{1,18})/[^/]*$", 1)
    return scanned.unionByName(empty).select(
        _file_id(F.col("path")).alias("export_id"), F.when(account != "", account.cast("long")).alias("account_id"), "path", "modified_at", "size_bytes"
    )


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded rows of all CSV files and workbooks, stored once for all that read them."""
    # One listing serves both formats: with many accounts, listing takes as long as reading.
    found = scan_files(spark, f"{folder.rstrip('/')}/*/*", pathGlobFilter=READABLE)
    return stored_grid(found.select(_file_id(F.col("path")).alias("export_id"), "path", "content"))

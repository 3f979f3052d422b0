"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "dinecard", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling switched on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (AQE coalesces small partitions at run time, so erring high is cheap).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is used and set as
    the session's checkpoint dir; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="dinecard-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as Parquet under the shared checkpoint folder, its lineage cut.

    Later plans read the written copy, so several results built from one
    expensive stage do not each recompute it, and a lost executor costs a
    re-read of the copy rather than a re-run of the stage.  Parquet keeps the
    copy columnar and compressed: a reader scans only the columns it uses and
    its filters reach the files.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/dinecard/{name}/{uuid.uuid4().hex}"

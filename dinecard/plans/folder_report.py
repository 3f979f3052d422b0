"""Every account's yearly report straight from a folder of statement files.

The report of one card holder starts from the statement that they downloaded.  This
job does the same for a landing folder with one subfolder per account: it chooses
each account's statement, reads it, and saves the report's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.plans.report import REPORT_TABLES
from dinecard.plans.report_base import ReportBase
from dinecard.session import stored
from dinecard.sources import exports, folder

# The column that names a result row next to its place, in the results that have one.
ITEM_COLUMNS = ("month", "year_month", "meal", "item")
NUMBERS = ("bigint", "double", "decimal")


def write_folder_report(spark: SparkSession, statements: str, out_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Read ``statements``/<account>/<file> and save ``transactions``, ``rejects`` and all report tables.

    Each table lies under its name in ``out_dir`` and replaces the previous run's.
    Files that can't be read, or whose subfolder names no account, are listed in
    ``rejects`` and left out; the other accounts' reports are made.  Returns the
    report tables by name, as read back.
    """
    out = out_dir.rstrip("/")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    listed = stored(folder.list_statements(spark, statements))
    files = listed.where("account_id is not null")
    grid = folder.read_statements(spark, statements)
    nameless = listed.where("account_id is null").select("export_id", "account_id", "path", F.lit("folder names no account").alias("reason"))
    save(exports.export_rejects(files, cfg, grid).unionByName(nameless), "rejects")

    chosen = files.join(exports.latest_export(files).select("export_id"), "export_id", "left_semi")
    transactions = save(exports.file_transactions(chosen, cfg, grid), "transactions")
    base = ReportBase(spark, statements, cfg, clean=transactions).with_stored_year()
    return {name: save(build(base), name) for name, build in REPORT_TABLES.items()}


def result_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables as one: a row for each result row and measure.

    ``section`` is the table's name; ``item``, ``location`` and ``is_other`` tell which
    row it is.  ``metric`` names the measure and ``value`` holds it.  The yearly
    records' measures are labels, which stand in ``text``.
    """
    stacked = None
    for name, table in tables.items():
        labels = name == "yearly_extremes"
        item = next((F.col(c).cast("string") for c in ITEM_COLUMNS if c in table.columns), F.lit(None).cast("string"))
        own = {c: F.col(c) if c in table.columns and not labels else F.lit(None) for c in ("location", "is_other")}
        measures = ["location", "amount", "time"] if labels else [c for c, kind in table.dtypes if kind.startswith(NUMBERS) and c != "account_id"]
        measured = F.array(*[
            F.struct(
                F.lit(c).alias("metric"),
                (F.lit(None) if labels else F.col(c)).cast("double").alias("value"),
                (F.col(c) if labels else F.lit(None)).cast("string").alias("text"),
            )
            for c in measures
        ])
        rows = table.select(
            "account_id", F.lit(name).alias("section"), item.alias("item"), own["location"].cast("string").alias("location"),
            own["is_other"].cast("boolean").alias("is_other"), F.inline(measured),
        )
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked

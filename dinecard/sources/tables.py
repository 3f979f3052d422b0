"""Readers of the landed Parquet tables.

Each reader selects only the columns the reports use, so Parquet column pruning
keeps the scan narrow; filters written on top are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_CONTENT_COLUMNS = [
    "account_id",
    "serial_no",
    "txn_time",
    "event",
    "location",
    "amount",
    "balance",
    "terminal_no",
]
LEDGER_COLUMNS = ["row_id", *LEDGER_CONTENT_COLUMNS, "loaded_at"]


# Landed schemas, given to the reader so that no job infers them from file footers
# and a file that drifts from them fails loudly instead of changing a report.
LEDGER_SCHEMA = (
    "row_id bigint, account_id bigint, serial_no string, txn_time string, event string, "
    "location string, amount string, balance string, terminal_no string, loaded_at timestamp_ntz"
)
ACCOUNTS_SCHEMA = (
    "account_id bigint, card_no string, holder_type string, campus string, opened_on date, "
    "closed_on date, status string"
)
EXPORTS_SCHEMA = (
    "export_id bigint, account_id bigint, path string, modified_at timestamp_ntz, size_bytes bigint, content binary"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw consolidated ledger, every column as landed."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path(tables_dir, "card_ledger")).select(*LEDGER_COLUMNS)


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card account table."""
    return spark.read.schema(ACCOUNTS_SCHEMA).parquet(table_path(tables_dir, "card_accounts"))


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of statement files found in the landing area, with their bytes."""
    return spark.read.schema(EXPORTS_SCHEMA).parquet(table_path(tables_dir, "card_exports")).select(
        "export_id", "account_id", "path", "modified_at", "size_bytes", "content"
    )

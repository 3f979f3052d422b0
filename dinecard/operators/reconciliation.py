"""Compare two records of the same transactions: account statements and the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinecard.operators.shaping import ACCOUNT

TRANSACTION = [ACCOUNT, "txn_minute", "event", "location", "amount"]


def _minute(time: str) -> Column:
    return F.col(time) - F.make_dt_interval(secs=F.date_part(F.lit("second"), F.col(time)))


def reconcile_statements(statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transactions that statements and ledger hold a different number of times.

    Times are compared by the minute, because some have no seconds.  The ledger is
    compared only within the minutes that an account's statement spans.
    """
    ours = statements.withColumn("txn_minute", _minute("txn_time")).select(*TRANSACTION)
    spans = ours.groupBy(ACCOUNT).agg(F.min("txn_minute").alias("first"), F.max("txn_minute").alias("last"))
    theirs = ledger.withColumn("txn_minute", _minute("txn_time")).select(*TRANSACTION)
    theirs = theirs.join(spans, ACCOUNT).where(F.col("txn_minute").between(F.col("first"), F.col("last")))
    both = ours.withColumn("stated", F.lit(True)).unionByName(theirs.select(*TRANSACTION, F.lit(False).alias("stated")))
    counts = both.groupBy(*TRANSACTION).agg(
        F.count_if("stated").alias("statement_rows"), F.count_if(~F.col("stated")).alias("ledger_rows")
    )
    return counts.where("statement_rows <> ledger_rows")

"""Reports over all accounts and the statement check, against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from dinecard.operators import fleet, reconciliation

ACCOUNTS = [(1, "student"), (2, "student"), (3, "student"), (4, "staff"), (7, "student")]
PERIODS = ["breakfast", "lunch", "dinner", "night_snack"]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, "account_id long, holder_type string")


def test_peers_with_ties_unknown_accounts_and_a_lone_account(spark, accounts):
    spent = {1: "10.00", 2: "10.00", 3: "25.50", 4: "1.00", 5: "0.00", 6: "-2.00", 7: "0.00"}
    eaten = {(1, "lunch"): 3, (3, "lunch"): 1, (6, "dinner"): 2}
    totals = spark.createDataFrame([(a, Decimal(v)) for a, v in spent.items()], "account_id long, total_amount decimal(28,2)")
    counts = spark.createDataFrame([(*k, n) for k, n in eaten.items()], "account_id long, meal string, meal_count long")
    got = {(r["account_id"], r["measure"]): tuple(r)[2:] for r in fleet.peer_comparison(totals, counts, accounts).collect()}

    holder = dict(ACCOUNTS)
    want = {}
    for measure in ["spending", *PERIODS]:
        values = {a: Decimal(spent[a]) if measure == "spending" else Decimal(eaten.get((a, measure), 0)) for a in spent}
        for a, v in values.items():
            peers = [values[b] for b in values if b != a and holder.get(b) == holder.get(a)]
            ahead = 100.0 * sum(p < v for p in peers) / len(peers) if peers else None
            want[a, measure] = (holder.get(a), v, len(peers), ahead)
    assert got == want


def test_meal_cost_by_holder_type_weighs_accounts_alike(spark, accounts):
    stats = [(1, "lunch", 2, 1, "10.00"), (2, "lunch", 2, 4, "80.00"), (3, "lunch", 2, 0, "0.00"), (9, "dinner", 3, 2, "0.00")]
    df = spark.createDataFrame(
        [(*s[:4], Decimal(s[4])) for s in stats], "account_id long, meal string, meal_order int, meal_count long, total_amount decimal(28,2)"
    )
    got = {tuple(r) for r in fleet.meal_avg_by_holder_type(df, accounts).collect()}
    assert got == {("student", "lunch", 2, 2, 5, 15.0), (None, "dinner", 3, 1, 2, 0.0)}


def test_statements_and_ledger_are_compared_by_count_within_the_statement_span(spark):
    def t(minute, second=0):
        return dt.datetime(2025, 3, 30, 2, minute, second)

    statement = [(1, t(1), "buy", "A", "12.50"), (1, t(5), "buy", None, None), (1, t(5), "buy", "B", "1.00"), (1, t(5), "buy", "B", "1.00")]
    ledger = [
        (1, t(1, 59), "buy", "A", "12.50"),  # the same minute
        (1, t(5), "buy", None, None),  # missing values are equal
        (1, t(5, 1), "buy", "B", "1.00"),  # once instead of twice
        (1, t(3), "top-up", "A", "5.00"),  # only in the ledger
        (1, t(0, 59), "buy", "A", "5.00"),  # before the statement begins
        (2, t(3), "buy", "A", "5.00"),  # an account without a statement
    ]
    schema = "account_id long, txn_time timestamp_ntz, event string, location string, amount decimal(18,2)"
    frames = [spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4])) for r in rows], schema) for rows in (statement, ledger)]
    got = Counter(map(tuple, reconciliation.reconcile_statements(*frames).collect()))
    assert got == Counter([(1, t(5), "buy", "B", Decimal("1.00"), 2, 1), (1, t(3), "top-up", "A", Decimal("5.00"), 0, 1)])

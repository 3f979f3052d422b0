"""Yearly records from a stream equal the batch report after every slice.  All swipes are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from dinecard.operators import cleaning, extremes, meals
from dinecard.sources.tables import LEDGER_SCHEMA
from dinecard.streaming.records_stream import RecordStream

BUY = "持卡人消费"


def swipe(row_id, account, time, amount, location="东区餐厅"):
    return (row_id, account, f"T{row_id}", time, BUY, location, amount, None, None, dt.datetime(2026, 1, 1))


def batch_report(frame):
    spend = cleaning.filter_spending(cleaning.filter_year(cleaning.clean_ledger(frame)))
    summary = meals.meal_summary(meals.meals(meals.assign_meal_period(spend)))
    return sorted(map(tuple, extremes.yearly_extremes(extremes.yearly_records(summary)).collect()), key=repr)


def streamed(stream):
    return sorted(map(tuple, stream.yearly_extremes().collect()), key=repr)


def value(rows, account, item):
    return next(r for r in rows if r[0] == account and r[2] == item)


def test_late_swipes_take_records_back(spark, scratch_dir):
    slices = [
        [swipe(1, 1, "2025-03-01 21:50:00", "30.00"), swipe(2, 1, "2025-05-01 21:10:00", "50.00"), swipe(3, 2, "2025-03-01 07:00:00", "3.00")],
        [swipe(4, 1, "2025-06-01 20:00:00", "45.00")],
        # The latest night snack now starts earlier, so the one of May leads again.
        [swipe(5, 1, "2025-03-01 19:40:00", "1.00", None)],
        # A negative amount makes May's meal cheaper than June's, which no batch touches.
        [swipe(6, 1, "2025-05-01 21:20:00", "-20.00")],
        # A copy of the first swipe changes nothing; an earlier year isn't in the report.
        [(7, *swipe(1, 1, "2025-03-01 21:50:00", "30.00")[1:]), swipe(8, 2, "2024-03-01 06:40:00", "99.00")],
        [swipe(9, 2, "2025-01-01 06:30:00", None, "北苑餐厅")],
    ]
    stream, seen, found = RecordStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out"), [], []
    for i, rows in enumerate(slices):
        seen += rows
        stream.process_batch(spark.createDataFrame(rows, LEDGER_SCHEMA), i)
        if i == 2:  # the batch is replayed after a restart
            stream = RecordStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out")
            stream.process_batch(spark.createDataFrame(rows, LEDGER_SCHEMA), i)
        found.append(streamed(stream))
        assert found[-1] == batch_report(spark.createDataFrame(seen, LEDGER_SCHEMA)), i
    assert "21:50" in value(found[1], 1, "latest_night_snack")[5] and "21:10" in value(found[2], 1, "latest_night_snack")[5]
    assert [value(f, 1, "priciest_meal")[4] for f in found[2:4]] == ["50.00", "45.00"]


def test_random_swipes_in_any_order(spark, scratch_dir):
    rng, rows = random.Random(11), []
    for i in range(160):
        time = f"2025-0{rng.randint(1, 2)}-0{rng.randint(1, 5)} {rng.choice(['07', '08', '12', '18', '20', '21'])}:{rng.randint(10, 59)}:00"
        rows.append(swipe(i, rng.randint(1, 4), time, f"{rng.randint(-9, 20)}.00", rng.choice(["A", "B", None])))
    stream = RecordStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out")
    for i in range(4):
        stream.process_batch(spark.createDataFrame(rows[40 * i : 40 * (i + 1)], LEDGER_SCHEMA), i)
        assert streamed(stream) == batch_report(spark.createDataFrame(rows[: 40 * (i + 1)], LEDGER_SCHEMA)), i

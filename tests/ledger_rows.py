"""A small hand-made ledger whose rows sit on the rules' boundaries (all values are made up)."""

from __future__ import annotations

import datetime as dt

from dinecard.sources.tables import LEDGER_SCHEMA

BUY = "持卡人消费"  # card-holder purchase
CODE_BUY = "离线码在线消费"  # offline-code purchase
TOP_UP = "充值"

_T0 = dt.datetime(2025, 6, 1)


def _row(row_id, account, time, event, place, amount, loaded_days=0, serial=None):
    return (row_id, account, serial or f"T{row_id:05d}", time, event, place, amount, "0.00", "POS-00001",
            _T0 + dt.timedelta(days=loaded_days, seconds=row_id))


ROWS = [
    _row(1, 1, "2025-03-03 06:30:00", BUY, "A餐厅", "5.00", serial="T-COPY"),
    # Row 2 is a later-landed copy of row 1: equal in everything but row_id and loaded_at.
    (2, 1, "T-COPY", "2025-03-03 06:30:00", BUY, "A餐厅", "5.00", "0.00", "POS-00001", _T0 + dt.timedelta(days=5)),
    _row(3, 1, "2025-03-03 06:29:59", BUY, "A餐厅", "3.00"),
    _row(4, 1, "2025-03-03 12:00:00", BUY, None, "10.00"),
    _row(5, 1, "2025/3/3 12:30", CODE_BUY, "B餐厅", "12.3"),
    _row(6, 1, "2025-03-03 22:29:59", BUY, "C餐厅", "7"),
    _row(7, 1, "2025-03-03 22:30:00", BUY, "C餐厅", "8.00"),
    _row(8, 1, "2025-03-04 09:59:59", BUY, "A餐厅", "4.00"),
    _row(9, 1, "2025-03-04 10:00:00", " " + BUY, "A餐厅", "9.00"),
    _row(10, 1, "2025-03-05 15:00:30", BUY, "教学楼", "2.00"),
    _row(11, 1, "2024-12-31 23:59:59", BUY, "A餐厅", "1.00"),
    _row(12, 1, "2025-01-01 00:00:00", TOP_UP, "圈存机-01", "100.00"),
    _row(13, 1, "待补录", BUY, "A餐厅", "1.00"),
    _row(14, 1, "2025-03-05 18:00:00", BUY, "A餐厅", "6.00元"),
    # Account 2 only tops up in the year.
    _row(20, 2, "2025-05-01 08:00:00", TOP_UP, None, "50"),
    # Account 3: a busy breakfast mix with a real place called 'other'.
    _row(30, 3, "2025-04-01 07:00:00", BUY, "X", "1.00"),
    _row(31, 3, "2025-04-01 07:30:00", BUY, "other", "1.00"),
    _row(32, 3, "2025-04-02 07:00:00", BUY, "X", "1.00"),
    _row(33, 3, "2025-04-02 07:30:00", BUY, "other", "1.00"),
    _row(34, 3, "2025-04-03 07:00:00", BUY, "X", "1.00"),
    _row(35, 3, "2025-04-03 07:30:00", BUY, "other", "1.00"),
    _row(36, 3, "2025-04-04 07:00:00", BUY, "Y", "1.00"),
    _row(37, 3, "2025-04-05 07:00:00", BUY, "Z", "1.00"),
    # Account 4: one place at exactly 3 percent; account 5: one just under.
    _row(40, 4, "2025-02-01 12:00:00", BUY, "P", "97.00"),
    _row(41, 4, "2025-02-02 12:00:00", BUY, "Q", "3.00"),
    _row(50, 5, "2025-02-01 12:00:00", BUY, "P", "97.00"),
    _row(51, 5, "2025-02-02 12:00:00", BUY, "Q", "2.99"),
]


def ledger(spark):
    return spark.createDataFrame(ROWS, LEDGER_SCHEMA)

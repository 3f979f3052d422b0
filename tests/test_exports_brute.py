"""CSV decoding and header detection agree with a plain file-by-file Python reading of the landed exports."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq
import pytest

from dinecard.plans import jobs

KEYWORDS = ("交易时间", "交易事件", "交易金额")


def _is_csv(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return "." in name and name.rsplit(".", 1)[-1].lower() == "csv"


def _decode(content: bytes):
    """Rows of cells (empty field -> None), or None when no encoding decodes the file."""
    for encoding in ("utf-8", "gbk"):
        try:
            text = content.decode(encoding)
        except UnicodeDecodeError:
            continue
        if encoding == "utf-8" and text.startswith("﻿"):
            text = text[1:]
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        return [tuple(c if c != "" else None for c in r) for r in rows]
    return None


def _header_row(rows) -> int:
    for row_no, cells in enumerate(rows[:50]):
        present = [c for c in cells if c is not None]
        if sum(any(kw in c for c in present) for kw in KEYWORDS) >= 2:
            return row_no
    return 0


@pytest.fixture(scope="module")
def expected(data_dir):
    files = pq.read_table(f"{data_dir}/sf0.01/card_exports.parquet", columns=["export_id", "path", "content"]).to_pylist()
    return {f["export_id"]: _decode(f["content"]) for f in files if _is_csv(f["path"])}


def test_decoded_rows_match_a_plain_reading(spark, data_dir, expected):
    got, failed = {}, set()
    for r in jobs.decode_exports(spark, f"{data_dir}/sf0.01").collect():
        if r.error is not None:
            failed.add(r.export_id)
        else:
            got[(r.export_id, r.row_no)] = tuple(r.cells)
    want = {(e, i): cells for e, rows in expected.items() if rows for i, cells in enumerate(rows)}
    assert got == want
    assert failed == {e for e, rows in expected.items() if rows is None}


def test_header_rows_match_a_plain_search(spark, data_dir, expected):
    got = {r.export_id: r.header_row for r in jobs.detect_header(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {e: _header_row(rows) for e, rows in expected.items() if rows}

"""The yearly report from real statement files, one subfolder per account.  All files are made up for the test."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from dinecard.config import DEFAULT_CONFIG
from dinecard.plans import folder_report
from dinecard.plans.report import REPORT_TABLES
from dinecard.sources import folder

BUY = "持卡人消费"
HEADER = "交易时间,交易事件,交易地点,交易金额（元）"


def statement(*records: str) -> bytes:
    return "\n".join(["校园卡交易明细", HEADER, *records]).encode()


def land(root: str, name: str, content: bytes, age: int = 0) -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "wb") as file:
        file.write(content)
    os.utime(f"{root}/{name}", (1_760_000_000 - age, 1_760_000_000 - age))


@pytest.fixture()
def landing(scratch_dir):
    root = f"{scratch_dir}/landing"
    lunch = f"2025-03-01 12:00:00,{BUY},东区餐厅,97.00"
    land(root, "1/new ü%20.CSV", statement(lunch, f"2025-03-01 12:01:00,{BUY},北苑餐厅,2.00", f"2024-03-01 12:00:00,{BUY},东区餐厅,5.00"))
    land(root, "1/old.csv", statement(f"2025-03-01 12:00:00,{BUY},东区餐厅,1000.00"), age=1000)
    land(root, "2/a.csv", statement(lunch), age=1000)
    land(root, "2/latest and empty.csv", b"")
    land(root, "3/scan.pdf", b"%PDF")
    land(root, "4/broken.xlsx", b"not a workbook")
    land(root, "guest/a.csv", statement(lunch))
    land(root, "5/a.csv", statement(lunch, lunch))
    return root


def results(tables):
    return {(r.account_id, r.section, r.item, r.location, r.is_other, r.metric): r.text if r.value is None else r.value for r in folder_report.result_rows(tables).collect()}


def test_listing_has_every_file_with_its_account(spark, landing):
    found = {(r.account_id, r.path.split("/")[-1]): r.size_bytes for r in folder.list_statements(spark, landing).collect()}
    assert len(found) == 8 and found[2, "latest and empty.csv"] == 0 and found[None, "a.csv"] > 0


def test_report_of_every_readable_account(spark, landing, scratch_dir):
    tables = folder_report.write_folder_report(spark, landing, f"{scratch_dir}/out")
    assert list(tables) == list(REPORT_TABLES)
    got = results(tables)
    assert {k[0] for k in got} == {1, 5}  # account 2's latest statement is empty
    assert got[1, "yearly_total", None, None, None, "total_amount"] == 99
    assert got[5, "yearly_total", None, None, None, "total_amount"] == 194  # repeated records all count
    assert got[1, "monthly_totals", "3", None, None, "total_amount"] == 99
    assert got[1, "location_shares", None, "other", True, "total_amount"] == 2
    assert got[1, "meal_counts", "lunch", None, None, "meal_count"] == 1
    assert got[1, "yearly_extremes", "first_meal", None, None, "amount"] == "99.00"
    rejected = {r.path.split("/")[-2] + "/" + r.path.split("/")[-1] for r in spark.read.parquet(f"{scratch_dir}/out/rejects").collect()}
    assert rejected == {"2/latest and empty.csv", "3/scan.pdf", "4/broken.xlsx", "guest/a.csv"}


def test_rerun_with_other_settings_replaces_the_tables(spark, landing, scratch_dir):
    folder_report.write_folder_report(spark, landing, f"{scratch_dir}/out")
    land(landing, "2/newer.csv", statement(f"2024-05-01 08:00:00,{BUY},东区餐厅,3.00"), age=-10)
    got = results(folder_report.write_folder_report(spark, landing, f"{scratch_dir}/out", replace(DEFAULT_CONFIG, year=2024, min_share_pct=0)))
    assert {k[0] for k in got} == {1, 2}
    assert got[2, "yearly_total", None, None, None, "total_amount"] == 3
    assert {r.account_id for r in spark.read.parquet(f"{scratch_dir}/out/yearly_total").collect()} == {1, 2}


def test_the_statement_folder_is_listed_once_for_all_formats(spark, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameReader

    os.makedirs(f"{scratch_dir}/7")
    for name in ("a.csv", "b.CSV", "c.txt"):  # made-up statements
        with open(f"{scratch_dir}/7/{name}", "w") as file:
            file.write("one,two\n")
    loads, load = [], DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", lambda self, *a, **b: loads.append(a) or load(self, *a, **b))
    grid = folder.read_statements(spark, scratch_dir)
    assert [(r["cells"], r["format"]) for r in grid.collect()] == [(["one", "two"], "csv")] * 2
    assert len(loads) == 1


def test_many_files_are_listed_by_few_tasks(spark, scratch_dir):
    for account in range(60):
        land(scratch_dir, f"{account}/a.csv", b"x")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "list many files")
    found = folder.scan_files(spark, f"{scratch_dir}/*/*")
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("listing")]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism < 60
    assert found.count() == 60

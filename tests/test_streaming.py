"""Streams and incremental loads end where the batch jobs end, across restarts and repeated batches."""

from __future__ import annotations

import datetime as dt
import functools
import shutil

import pytest
from pyspark.sql import functions as F

from dinecard.operators import cleaning, meals, spending
from dinecard.streaming import ledger_stream
from dinecard.streaming.ledger_stream import LedgerStream
from ledger_rows import ledger


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ledger_stream_matches_batch_cleaning_across_a_restart(spark, scratch_dir):
    raw = ledger(spark)
    landing = f"{scratch_dir}/landing"
    stream = LedgerStream(spark, landing, f"{scratch_dir}/out")
    cut = F.lit(dt.datetime(2025, 6, 3))
    # The first file holds the first copy of row 1; its later copy lands in the second file.
    raw.where(F.col("loaded_at") < cut).coalesce(1).write.parquet(landing)
    stream.run_available()
    raw.where(F.col("loaded_at") >= cut).coalesce(1).write.mode("append").parquet(landing)
    stream.run_available()
    stream.run_available()  # nothing new: a no-op

    clean = cleaning.clean_ledger(raw)
    assert rows(stream.clean_table().select(*clean.columns)) == rows(clean)
    spend = cleaning.filter_spending(cleaning.filter_year(clean))
    assert rows(stream.location_totals()) == rows(spending.location_totals(spend))
    assert rows(stream.meal_counts()) == rows(meals.meal_counts(meals.meals(meals.assign_meal_period(spend))))


def test_replayed_batch_leaves_the_same_tables(spark, scratch_dir):
    raw = ledger(spark)
    stream = LedgerStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out")
    stream.process_batch(raw.where("row_id < 10"), 0)
    stream.process_batch(raw.where("row_id >= 2"), 1)
    first = rows(stream.clean_table())
    stream.process_batch(raw.where("row_id >= 2"), 1)
    assert rows(stream.clean_table()) == first
    assert stream.clean_table().where("txn_id = 2").count() == 0


def test_small_batch_is_written_as_few_files(spark, scratch_dir):
    # Not one file, and one task in every later step, for each partition of a shuffle.
    stream = LedgerStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out")
    stream.process_batch(ledger(spark), 0)
    assert len(stream.clean_table().inputFiles()) == 1


def test_many_batches_are_looked_up_in_few_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ledger_stream, "MERGED", 2)
    raw = ledger(spark)
    parts = [raw.where(F.col("row_id") % 7 == i) for i in (3, 0, 6, 1, 5, 2, 4)]
    stream, read = LedgerStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out"), []
    lookup = stream._read
    monkeypatch.setattr(stream, "_read", lambda name, folders: read.append(len(folders)) or lookup(name, folders))
    for i, part in enumerate(parts):
        if i == 4:  # stopped after merging, then run again
            stream._merge(i)
        stream.process_batch(part, i)
    assert max(read) <= 3  # one folder each of 4, 2 and 1 batches
    merged = functools.reduce(lambda a, b: a.unionByName(b), parts)
    clean = cleaning.clean_ledger(merged)
    got = stream.clean_table()
    assert got.count() == clean.count()
    spend = cleaning.filter_spending(cleaning.filter_year(clean))
    assert rows(stream.location_totals()) == rows(spending.location_totals(spend))
    assert rows(stream.meal_counts()) == rows(meals.meal_counts(meals.meals(meals.assign_meal_period(spend))))


def test_a_batch_keeps_no_raw_text_that_its_tables_do_not_use(spark, scratch_dir, monkeypatch):
    stream, kept = LedgerStream(spark, f"{scratch_dir}/unused", f"{scratch_dir}/out"), []
    write = stream._write

    def watched(df, name, batch_id, **options):
        plan = df._jdf.queryExecution().withCachedData().toString()
        kept.extend(line for line in plan.splitlines() if "InMemoryRelation" in line)
        write(df, name, batch_id, **options)

    monkeypatch.setattr(stream, "_write", watched)
    raw = ledger(spark)
    stream.process_batch(raw.where("row_id < 10"), 0)
    stream.process_batch(raw.where("row_id >= 2"), 1)
    assert kept and not any(column in line for line in kept for column in ("balance", "terminal_no", "serial_no"))
    assert stream.clean_table().count() == cleaning.clean_ledger(raw).count()

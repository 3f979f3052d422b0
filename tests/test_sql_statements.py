"""Every ledger job agrees with its DuckDB statement on the dirty tables and on sf0.01."""

from __future__ import annotations

import pytest

import oracle
from dinecard.plans import jobs, sql_statements

NAMES = sorted(sql_statements.QUERIES)


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return oracle.duck(f"{data_dir}/odd")


@pytest.fixture(scope="module")
def duck_small(data_dir):
    return oracle.duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, data_dir, duck_odd, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/odd")
    assert oracle.diff(df, duck_odd, sql_statements.QUERIES[name]) is None


@pytest.mark.parametrize("name", ["clean_ledger", "location_shares", "meal_time_profile", "yearly_extremes", "meal_location_mix", "cleaning_audit"])
def test_matches_sql_at_small_scale(spark, data_dir, duck_small, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    assert oracle.diff(df, duck_small, sql_statements.QUERIES[name]) is None

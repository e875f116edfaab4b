"""Staged relations and marts against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tidewell.plans import wellness, wellness_sql

CASES = [
    ("stg_sleep", wellness_sql.STG_SLEEP_SQL),
    ("stg_activity", wellness_sql.STG_ACTIVITY_SQL),
    ("stg_weather", wellness_sql.STG_WEATHER_SQL),
    ("flatten_push_commits", wellness_sql.FLATTEN_PUSH_COMMITS_SQL),
    ("stg_commits", wellness_sql.STG_COMMITS_SQL),
    ("trailing_days", wellness_sql.TRAILING_DAYS_SQL),
    ("longest_sleep_per_day", wellness_sql.LONGEST_SLEEP_PER_DAY_SQL),
    ("commit_counts", wellness_sql.COMMIT_COUNTS_SQL),
    ("daily_health_weather", wellness_sql.DAILY_HEALTH_WEATHER_SQL),
    ("daily_wellness", wellness_sql.DAILY_WELLNESS_SQL),
    ("weekly_summary", wellness_sql.WEEKLY_SUMMARY_SQL),
    ("daily_wellness_activity", wellness_sql.DAILY_WELLNESS_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_small(spark, sf_small, duck_small, name, sql):
    df = getattr(wellness, name)(spark, sf_small)
    assert assert_same(df, duck_small, sql) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd(spark, odd_dir, duck_odd, name, sql):
    df = getattr(wellness, name)(spark, odd_dir)
    assert_same(df, duck_odd, sql)

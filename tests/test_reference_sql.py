"""Report, analytics, quality and event-log jobs against their reference SQL."""

from __future__ import annotations

import math

import pytest

from oracle import assert_same
from tidewell.plans import events, events_sql, quality, quality_sql, reports, reports_sql

CASES = [
    (reports, "daily_vitals", reports_sql.DAILY_VITALS_SQL),
    (reports, "daily_metrics_long", reports_sql.DAILY_METRICS_LONG_SQL),
    (reports, "latest_vitals", reports_sql.LATEST_VITALS_SQL),
    (reports, "weekly_sleep_raw", reports_sql.WEEKLY_SLEEP_RAW_SQL),
    (reports, "weekly_metrics_long", reports_sql.WEEKLY_METRICS_LONG_SQL),
    (reports, "sleep_hours_series", reports_sql.SLEEP_HOURS_SERIES_SQL),
    (reports, "sleep_stages_long", reports_sql.SLEEP_STAGES_LONG_SQL),
    (reports, "commits_per_day", reports_sql.COMMITS_PER_DAY_SQL),
    (reports, "sleep_scatter_pairs", reports_sql.SLEEP_SCATTER_PAIRS_SQL),
    (reports, "dedupe_commits", reports_sql.DEDUPE_COMMITS_SQL),
    (reports, "metric_correlations", reports_sql.METRIC_CORRELATIONS_SQL),
    (reports, "weekly_trend", reports_sql.WEEKLY_TREND_SQL),
    (reports, "commit_time_profile", reports_sql.COMMIT_TIME_PROFILE_SQL),
    (reports, "weather_impact_on_activity", reports_sql.WEATHER_IMPACT_ON_ACTIVITY_SQL),
    (reports, "subject_coverage", reports_sql.SUBJECT_COVERAGE_SQL),
    (reports, "weekly_activity_summary", reports_sql.WEEKLY_ACTIVITY_SUMMARY_SQL),
    (reports, "sleep_regularity", reports_sql.SLEEP_REGULARITY_SQL),
    (reports, "readiness_vs_activity_lag", reports_sql.READINESS_VS_ACTIVITY_LAG_SQL),
    (reports, "sleep_debt", reports_sql.SLEEP_DEBT_SQL),
    (reports, "weekday_sleep_pattern", reports_sql.WEEKDAY_SLEEP_PATTERN_SQL),
    (quality, "check_not_null", quality_sql.CHECK_NOT_NULL_SQL),
    (quality, "check_unique", quality_sql.CHECK_UNIQUE_SQL),
    (quality, "check_sleep_duration", quality_sql.CHECK_SLEEP_DURATION_SQL),
    (quality, "check_activity_score", quality_sql.CHECK_ACTIVITY_SCORE_SQL),
    (quality, "check_sleep_score", quality_sql.CHECK_SLEEP_SCORE_SQL),
    (quality, "check_date_gaps", quality_sql.CHECK_DATE_GAPS_SQL),
    (quality, "check_not_future", quality_sql.CHECK_NOT_FUTURE_SQL),
    (quality, "check_relationships", quality_sql.CHECK_RELATIONSHIPS_SQL),
    (quality, "expect_columns", quality_sql.EXPECT_COLUMNS_SQL),
    (quality, "expect_not_null", quality_sql.EXPECT_NOT_NULL_SQL),
    (quality, "expect_between_mostly", quality_sql.EXPECT_BETWEEN_MOSTLY_SQL),
    (quality, "suite_validation_run", quality_sql.SUITE_VALIDATION_RUN_SQL),
    (quality, "data_test_run", quality_sql.DATA_TEST_RUN_SQL),
    (events, "event_totals", events_sql.EVENT_TOTALS_SQL),
    (events, "last_n_events", events_sql.LAST_N_EVENTS_SQL),
    (events, "last_n_summary", events_sql.LAST_N_SUMMARY_SQL),
    (events, "new_since_cursor", events_sql.NEW_SINCE_CURSOR_SQL),
    (events, "consumer_lag", events_sql.CONSUMER_LAG_SQL),
    (events, "hourly_bpm_profile", events_sql.HOURLY_BPM_PROFILE_SQL),
]

IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_matches_reference_sql_small(spark, sf_small, duck_small, module, name, sql):
    df = getattr(module, name)(spark, sf_small)
    assert_same(df, duck_small, sql)


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_matches_reference_sql_odd(spark, odd_dir, duck_odd, module, name, sql):
    df = getattr(module, name)(spark, odd_dir)
    assert_same(df, duck_odd, sql)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_approximate_sketches_within_bounds(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        'SELECT CAST("timestamp" AT TIME ZONE \'UTC\' AS DATE), count(DISTINCT device_id), '
        'count(*) FROM hr_event_log WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL '
        'GROUP BY 1').fetchall()}
    got = {r.day: (r.devices, r.events)
           for r in events.approx_daily_active_devices(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, (devices, n) in got.items():
        assert n == exact[day][1]
        assert abs(devices - exact[day][0]) <= 0.05 * exact[day][0]
    values = {}
    for device, bpm in con.execute(
            "SELECT device_id, bpm FROM hr_event_log WHERE bpm IS NOT NULL").fetchall():
        values.setdefault(device, []).append(bpm)
    for r in events.approx_device_bpm_quantiles(spark, data_dir).collect():
        ordered = sorted(values[r.device_id])
        n = len(ordered)
        assert r.readings == n
        slack = max(1, int(0.01 * n))
        for q, got_value in ((0.5, r.bpm_p50), (0.9, r.bpm_p90)):
            rank = max(1, min(n, math.ceil(q * n)))
            lo = ordered[max(0, rank - 1 - slack)]
            hi = ordered[min(n - 1, rank - 1 + slack)]
            assert lo <= got_value <= hi, (r.device_id, q, got_value, lo, hi)

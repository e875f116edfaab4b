"""Physical-plan checks: no Python in batch jobs, pruned scans, partial top-k, keyed windows."""

from __future__ import annotations

import pytest

from tidewell.plans import builds, events, quality, reports, wellness

BATCH_JOBS = [
    (wellness, "weekly_summary"), (wellness, "daily_wellness_activity"),
    (wellness, "daily_health_weather"), (reports, "latest_vitals"),
    (reports, "metric_correlations"), (reports, "weekly_trend"), (reports, "subject_coverage"),
    (reports, "commits_per_day_json"), (quality, "check_unique"), (quality, "check_date_gaps"),
    (quality, "suite_validation_run"), (events, "last_n_summary"),
    (events, "approx_device_bpm_quantiles"), (events, "message_lateness"),
    (builds, "load_sleep"), (builds, "load_weather"), (builds, "load_audit"),
    (reports, "sleep_debt"), (reports, "sleep_regularity"), (reports, "weekday_sleep_pattern"),
    (reports, "readiness_vs_activity_lag"), (events, "device_gap_report"),
    (events, "hourly_bpm_profile"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_evaluation(spark, sf_tiny, module, name):
    plan = _plan(getattr(module, name)(spark, sf_tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in plan, (name, marker)


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(reports.weekly_sleep_raw(spark, sf_tiny))
    assert "ReadSchema: struct<subject_id:bigint,day:date,total_sleep_duration:string," \
           "efficiency:string>" in plan


def test_push_filter_reaches_scan(spark, sf_tiny):
    plan = _plan(wellness.flatten_push_commits(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,PushEvent)" in plan


def test_top_one_is_limited_before_the_shuffle(spark, sf_tiny):
    plan = _plan(wellness.longest_sleep_per_day(spark, sf_tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_last_n_per_device_is_limited_before_the_shuffle(spark, sf_tiny):
    from tidewell.operators import events as ops
    from tidewell.sources.tables import read_table
    plan = _plan(ops.last_n_per_device(read_table(spark, sf_tiny, "hr_event_log")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keyed_window_is_hash_partitioned(spark, sf_tiny):
    plan = _plan(quality.check_date_gaps(spark, sf_tiny))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(subject_id" in plan


def test_commit_counts_read_only_the_sha_leaf(spark, sf_tiny):
    plan = _plan(wellness.commit_counts(spark, sf_tiny))
    assert "payload:struct<commits:array<struct<sha:string>>>" in plan
    assert "Generate" not in plan


def test_commit_reports_do_not_read_messages(spark, sf_tiny):
    for job in (reports.dedupe_commits, reports.commit_time_profile, reports.commits_per_day,
                quality.check_not_future):
        plan = _plan(job(spark, sf_tiny))
        assert "message:string" not in plan, job.__name__


def test_fan_out_join_is_inner_plus_anti(spark, sf_tiny):
    plan = _plan(wellness.daily_health_weather(spark, sf_tiny))
    assert "LeftOuter" not in plan
    assert "Inner" in plan and "LeftAnti" in plan


def test_gap_window_runs_on_aggregated_buckets(spark, sf_tiny):
    plan = _plan(events.device_gap_report(spark, sf_tiny))
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:], "the window must sit above the bucket aggregate"


def test_sleep_debt_windows_share_one_shuffle(spark, sf_tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.sleep_debt(spark, sf_tiny))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    window_part = plan[:plan.index("WindowGroupLimit")] if "WindowGroupLimit" in plan else plan
    assert window_part.count("Exchange hashpartitioning(subject_id") == 1

"""Hand-computed cases on small tables built here, plus properties of the marts.

The rows below are made up for the tests: one or two subjects in January 2024.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from tidewell.operators import marts, quality, staging
from tidewell.sources.tables import REPO_EVENTS, SLEEP_RECORDS, WEATHER_OBSERVATIONS

D = dt.date


def _sleep(subject, rows):
    return [(sid, subject, day, "long_sleep", total, None, None, None, eff, None, None, None)
            for sid, day, total, eff in rows]


SLEEP_ROWS = [("s1", D(2024, 1, 6), "27000", "90"), ("s2", D(2024, 1, 6), "1800", "70"),
              ("s3", D(2024, 1, 7), "25200", "80"), ("s4", D(2024, 1, 8), "28800", "101"),
              ("s5", D(2024, 1, 8), "28800", "85"), ("s6", D(2024, 1, 10), "n/a", None)]


def _weather(subject):
    cond = [(1, "Snow", "snow"), (2, "Mist", "mist")]
    return [
        (subject, 1704542400, "Town", (273.15, 270.0, 80.0, 1000.0), (1.0, 10), cond, (5.0,),
         dt.datetime(2024, 1, 6, 13)),
        (subject, 1704715200, "Town", (283.15, 280.0, 60.0, 1000.0), (1.0, 10), [], (5.0,),
         dt.datetime(2024, 1, 8, 13)),
        (subject, 1704801600, "Town", (293.15, 290.0, 40.0, 1000.0), (1.0, 10),
         [(3, "Clear", "clear")], (5.0,), dt.datetime(2024, 1, 9, 13)),
    ]


def _commit(sha):
    return (sha, ("dev@example.test", "Dev"), f"change {sha}", True, f"https://example.test/{sha}")


def _events(subject):
    def event(eid, kind, created, commits):
        payload = None if commits == "none" else (1, "refs/heads/main", 1, commits)
        return (eid, subject, kind, (1, "dev"), (1, "dev/repo"), payload, True, created)
    return [
        event(f"{subject}-e1", "PushEvent", "2024-01-06T23:59:59Z", [_commit("c1"), _commit("c2")]),
        event(f"{subject}-e2", "PushEvent", "2024-01-07T08:00:00Z", None),
        event(f"{subject}-e3", "WatchEvent", "2024-01-07T09:00:00Z", [_commit("c9")]),
        event(f"{subject}-e4", "PushEvent", "2024-01-08T00:00:00Z", [_commit("c2")]),
        event(f"{subject}-e5", "PushEvent", "2024-01-09T10:00:00Z", [_commit("c3")]),
    ]


def _inputs(spark, subjects=(1,)):
    sleep = spark.createDataFrame([r for s in subjects for r in _sleep(s, SLEEP_ROWS)],
                                  SLEEP_RECORDS)
    weather = spark.createDataFrame([r for s in subjects for r in _weather(s)],
                                    WEATHER_OBSERVATIONS)
    events = spark.createDataFrame([r for s in subjects for r in _events(s)], REPO_EVENTS)
    return sleep, weather, events


def _daily(sleep, weather, events):
    stg_sleep = staging.stg_sleep(sleep)
    commits = staging.stg_commits(staging.flatten_push_commits(events))
    return marts.daily_wellness(marts.longest_sleep_per_day(stg_sleep),
                                staging.stg_weather(weather), marts.commit_counts(commits))


def test_daily_and_weekly_marts_by_hand(spark):
    daily = _daily(*_inputs(spark))
    got = sorted((r.day, r.sleep_score, r.sleep_hours, r.temp_f, r.humidity,
                  r.weather_condition, r.commit_count) for r in daily.collect())
    assert [g[0] for g in got] == [D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 8), D(2024, 1, 10)]
    assert got[0][1:3] == (90.0, 7.5) and got[0][3] == pytest.approx(32.0)
    assert got[0][4:] == (80.0, "Snow", 2)
    assert got[1][1:] == (80.0, 7.0, None, None, None, 0)
    assert got[2][1:3] == (101.0, 8.0) and got[2][3] == pytest.approx(50.0)
    assert got[2][4:] == (60.0, None, 1)
    assert got[3][1:] == (None, None, None, None, None, 0)
    weekly = sorted(marts.weekly_summary(daily).collect(), key=lambda r: r.week_start)
    assert [(w.week_start, w.avg_sleep_score, w.avg_sleep_hours, w.total_commits,
             w.days_tracked) for w in weekly] == [
        (D(2024, 1, 1), 85.0, 7.25, 2, 2), (D(2024, 1, 8), 101.0, 8.0, 1, 2)]
    assert weekly[0].avg_temp_f == pytest.approx(32.0)
    assert weekly[1].avg_temp_f == pytest.approx(50.0)


def test_checks_by_hand(spark):
    sleep, weather, events = _inputs(spark)
    stg_sleep = staging.stg_sleep(sleep)
    commits = staging.stg_commits(staging.flatten_push_commits(events))
    daily = _daily(sleep, weather, events)
    repeated = quality.repeated_values(commits, "sha").collect()
    assert [(r.value, r.occurrences) for r in repeated] == [("c2", 2)]
    assert [r.id for r in quality.check_sleep_duration(stg_sleep).collect()] == ["s2"]
    assert [r.day for r in quality.check_sleep_score(daily).collect()] == [D(2024, 1, 8)]
    gaps = quality.check_date_gaps(daily).collect()
    assert [(g.day, g.prev_day) for g in gaps] == [(D(2024, 1, 10), D(2024, 1, 8))]
    relations = {"stg_sleep": stg_sleep,
                 "stg_activity": spark.createDataFrame(
                     [], "subject_id bigint, id string, day date, activity_score int, "
                         "active_calories int, total_calories int, steps int, "
                         "equivalent_walking_distance int, sedentary_time int"),
                 "stg_weather": staging.stg_weather(weather)}
    ranges = {(r.suite, r.column_name): r for r in
              quality.expect_between_mostly(relations).collect()}
    eff = ranges[("sleep", "efficiency")]
    assert (eff.evaluated, eff.in_range, eff.success) == (5, 4, False)
    verdicts = {r.suite: r.status for r in quality.suite_verdicts(relations).collect()}
    assert verdicts == {"sleep": "FAIL", "activity": "SKIP", "weather": "PASS"}
    assert quality.overall_verdict(quality.suite_verdicts(relations)).first().verdict == "FAIL"


def test_keyed_run_equals_separate_runs(spark):
    both = spark_rows(_daily(*_inputs(spark, subjects=(1, 2))))
    one = spark_rows(_daily(*_inputs(spark, subjects=(1,))))
    two = spark_rows(_daily(*_inputs(spark, subjects=(2,))))
    assert both == one + two


def test_repartitioning_changes_nothing(spark, sf_small):
    from tidewell.sources.tables import read_table
    sleep = read_table(spark, sf_small, "sleep_records")
    weather = read_table(spark, sf_small, "weather_observations")
    events = read_table(spark, sf_small, "repo_events")
    base = spark_rows(marts.weekly_summary(_daily(sleep, weather, events)))
    shuffled = spark_rows(marts.weekly_summary(_daily(
        sleep.repartition(7), weather.repartition(5, "dt"), events.repartition(3))))
    assert base == shuffled


def test_weekly_totals_equal_daily_totals(spark, sf_small):
    from tidewell.plans import wellness
    daily = wellness.daily_wellness(spark, sf_small)
    weekly = wellness.weekly_summary(spark, sf_small)
    assert (daily.agg(F.sum("commit_count")).first()[0]
            == weekly.agg(F.sum("total_commits")).first()[0])
    assert daily.count() == weekly.agg(F.sum("days_tracked")).first()[0]


def test_accepted_plus_rejected_plus_tombstones_is_input(spark, odd_dir):
    from tidewell.streaming import decode
    messages = spark.read.parquet(f"{odd_dir}/heart_rate_messages.parquet")
    total = messages.count()
    tombstones = messages.where(F.col("value").isNull()).count()
    assert decode.accepted(messages).count() + decode.rejects(messages).count() + tombstones \
        == total


def test_epoch_seconds_beyond_range_are_null(spark):
    from tidewell.functions.scalars import epoch_seconds_to_instant
    # Made-up epochs: seconds, milliseconds, and a value no instant can hold.
    df = spark.createDataFrame([(1704542400,), (1704542400000,), (9_000_000_000_000_000,)],
                               "dt bigint")
    out = [r[0] for r in df.select(F.unix_seconds(epoch_seconds_to_instant("dt"))).collect()]
    assert out == [1704542400, 1704542400000, None]


def test_series_in_order(spark, sf_small):
    from tidewell.operators.reports import in_order
    from tidewell.plans import wellness
    rows = in_order(wellness.weekly_summary(spark, sf_small), "subject_id", "week_start").collect()
    keys = [(r.subject_id, r.week_start) for r in rows]
    assert keys == sorted(keys)


def test_unkeyed_marts_match_single_subject(spark):
    sleep, weather, events = _inputs(spark)
    commits = staging.stg_commits(staging.flatten_push_commits(events))
    stg_sleep = staging.stg_sleep(sleep)
    stg_weather = staging.stg_weather(weather)
    unkeyed = marts.weekly_summary(
        marts.daily_wellness(marts.longest_sleep_per_day(stg_sleep, keys=()), stg_weather,
                             marts.commit_counts(commits, keys=()), keys=()), keys=())
    keyed = marts.weekly_summary(_daily(sleep, weather, events)).drop("subject_id")
    assert spark_rows(unkeyed) == spark_rows(keyed)
    gaps = quality.check_date_gaps(
        marts.daily_wellness(marts.longest_sleep_per_day(stg_sleep, keys=()), stg_weather,
                             marts.commit_counts(commits, keys=()), keys=()), keys=())
    assert [(g.day, g.prev_day) for g in gaps.collect()] == [(D(2024, 1, 10), D(2024, 1, 8))]

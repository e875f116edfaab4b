"""Feed loads, archives and mart builds: reference SQL and brute-force checks."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from tidewell.plans import builds, builds_sql, wellness_sql

CASES = [
    ("load_sleep", builds_sql.LOAD_SLEEP_SQL),
    ("load_activity", builds_sql.LOAD_ACTIVITY_SQL),
    ("load_repo_events", builds_sql.LOAD_REPO_EVENTS_SQL),
    ("load_audit", builds_sql.LOAD_AUDIT_SQL),
    ("empty_feed_marts", builds_sql.EMPTY_FEED_MARTS_SQL),
    ("archive_raw_json", builds_sql.ARCHIVE_RAW_JSON_SQL),
    ("wellness_marts_build", wellness_sql.WEEKLY_SUMMARY_SQL),
    ("scan_with_fallback", wellness_sql.WEEKLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_small(spark, sf_small, duck_small, name, sql):
    assert_same(getattr(builds, name)(spark, sf_small), duck_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(builds, name)(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_nightly_feed_load_audit_rows(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    audit = builds.nightly_feed_load(spark, data_dir)
    # Error texts are free-form: compare whether an error is present.
    audit = audit.withColumn("error", F.when(F.col("error").isNotNull(), F.lit("skipped")))
    assert_same(audit, con, builds_sql.NIGHTLY_FEED_LOAD_SQL)


def _number_or_none(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _expected_weather(responses):
    """Weather rows computed one response at a time with Python's JSON decoder."""
    out = []
    for r in responses:
        if r.feed != "weather" or r.http_status != 200 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue

        def nums(key, names):
            obj = body.get(key)
            if not isinstance(obj, dict):
                return None
            return tuple(sorted((n, _number_or_none(obj.get(n))) for n in names))

        conds = body.get("weather")
        if isinstance(conds, list):
            conds = tuple(
                tuple(sorted((k, None if not isinstance(c, dict) or c.get(k) is None
                              else (c.get(k) if isinstance(c.get(k), str) else json.dumps(c.get(k))))
                             for k in ("main", "description")))
                for c in conds)
        else:
            conds = None
        dt = body.get("dt")
        dt = int(dt) if isinstance(dt, (int, float)) and not isinstance(dt, bool) else None
        name = body.get("name")
        out.append((r.response_id, dt, name if isinstance(name, str) else None,
                    nums("main", ("temp", "feels_like", "humidity", "pressure")),
                    nums("wind", ("speed",)), conds, nums("clouds", ("all",))))
    return out


@pytest.mark.parametrize("where", ["small", "odd"])
def test_load_weather_matches_python_decoder(spark, sf_small, odd_dir, where):
    data_dir = sf_small if where == "small" else odd_dir
    got = builds.load_weather(spark, data_dir).select(
        "response_id", "dt", "name", "main", "wind", "weather", "clouds")
    responses = spark.read.parquet(f"{data_dir}/api_responses.parquet").collect()
    expected = sorted(_expected_weather(responses), key=lambda t: t[0])
    actual = sorted(spark_rows(got).elements(), key=lambda t: t[0])
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[0] == e[0] and a[1] == e[1] and a[2] == e[2], (a, e)
        for got_struct, want_struct in ((a[3], e[3]), (a[4], e[4]), (a[6], e[6])):
            if want_struct is None:
                assert got_struct is None, (a, e)
                continue
            for (gk, gv), (wk, wv) in zip(got_struct, want_struct):
                assert gk == wk
                assert (gv is None and wv is None) or math.isclose(gv, wv), (a, e)
        assert a[5] == e[5], (a, e)


def test_wellness_marts_build_replaces_on_rerun(spark, sf_tiny):
    first = sorted(spark_rows(builds.wellness_marts_build(spark, sf_tiny)).elements(),
                   key=repr)
    second = sorted(spark_rows(builds.wellness_marts_build(spark, sf_tiny)).elements(),
                    key=repr)
    assert first == second and first


@pytest.mark.parametrize("where", ["small", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, sf_small, odd_dir, duck_small, duck_odd,
                                                 where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert_same(builds.incremental_refresh(spark, data_dir), con,
                builds_sql.INCREMENTAL_REFRESH_SQL)


def test_load_reads_the_responses_once(spark, sf_tiny):
    import tempfile
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    landed = spark.read.parquet(f"{sf_tiny}/api_responses.parquet")
    builds.load_responses(spark, landed.mapInArrow(counted, landed.schema),
                          tempfile.mkdtemp(prefix="load-"))
    assert seen.value == landed.count()


def test_load_writes_only_loaded_responses(spark, odd_dir):
    import tempfile
    from tidewell.sources import store
    landed = spark.read.parquet(f"{odd_dir}/api_responses.parquet")
    warehouse = tempfile.mkdtemp(prefix="load-")
    audit = builds.load_responses(spark, landed, warehouse)
    loaded = {r.response_id for r in audit.where("status = 'loaded'").collect()}
    archive = store.read_current(spark, f"{warehouse}/archive", fmt="json",
                                 schema="response_id bigint, subject_id bigint, feed string, "
                                        "fetched_at timestamp, body string")
    assert {r.response_id for r in archive.collect()} == loaded
    for table in ("sleep_records", "activity_records", "weather_observations", "commits"):
        written = store.read_current(spark, f"{warehouse}/{table}")
        assert {r.response_id for r in written.select("response_id").distinct().collect()} \
            <= loaded
    bodies = {r.response_id: r.body for r in landed.collect()}
    assert all(bodies[r.response_id] == r.body for r in archive.collect())


def test_nightly_chain_reports_every_stage(spark, sf_small):
    from tidewell.plans import nightly
    rows = nightly.nightly_end_to_end(spark, sf_small).collect()
    stages = {r.stage for r in rows}
    assert stages == {"load", "marts", "data_tests", "suites", "validation"}
    failed = any(r.status == "FAIL" for r in rows if r.stage == "suites")
    assert [r.status for r in rows if r.stage == "validation"] == ["FAIL" if failed else "PASS"]
    assert len([r for r in rows if r.stage == "data_tests"]) == 22
    assert {r.item for r in rows if r.stage == "suites"} == {"sleep", "activity", "weather"}
    landed = spark.read.parquet(f"{sf_small}/api_responses.parquet")
    from tidewell.plans.nightly import build_from_loads
    import tempfile
    direct = build_from_loads(spark, landed, tempfile.mkdtemp(prefix="marts-"))
    weekly_rows = [r.value for r in rows if r.stage == "marts"][0]
    assert weekly_rows == direct["weekly_summary"].count()


@pytest.mark.parametrize("where", ["small", "odd"])
def test_commits_per_day_json_matches_python(spark, sf_small, odd_dir, where):
    import datetime as dt
    import re
    from collections import Counter
    from tidewell.plans import reports
    data_dir = sf_small if where == "small" else odd_dir
    stamp = re.compile(r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}"
                       r"(?::[0-9]{2}(?:\.[0-9]+)?)?)(?:Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*$")
    expected = Counter()
    for r in spark.read.parquet(f"{data_dir}/api_responses.parquet").collect():
        if r.feed != "repo_events" or r.http_status != 200 or r.body is None:
            continue
        try:
            events = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(events, list):
            continue
        for e in events:
            if not isinstance(e, dict) or e.get("type") != "PushEvent":
                continue
            payload = e.get("payload")
            commits = payload.get("commits") if isinstance(payload, dict) else None
            created = e.get("created_at")
            day = None
            m = stamp.match(created) if isinstance(created, str) else None
            if m:
                try:
                    day = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}").replace(
                        hour=0, minute=0, second=0, microsecond=0)
                except ValueError:
                    day = None
            expected[day] += len(commits) if isinstance(commits, list) else 0
    got = {r.day: r.commits for r in reports.commits_per_day_json(spark, data_dir).collect()}
    assert got == dict(expected)

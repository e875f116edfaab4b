"""Sources and small helpers on files and frames built here."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from tidewell.functions.rows import first_present_column, select_first_present
from tidewell.sources import store
from tidewell.sources.tables import empty_table, read_json_array


def test_read_json_array_keeps_nesting(spark):
    folder = tempfile.mkdtemp(prefix="arrays-")
    # Two made-up landed documents, each one JSON array of events.
    docs = [[{"type": "PushEvent", "repo": {"name": "a/b"}, "payload": {"commits": [{"sha": "1"}]}},
             {"type": "WatchEvent", "repo": None}],
            [{"type": "PushEvent", "repo": {"name": "c/d"}, "payload": {"commits": []}}]]
    for i, doc in enumerate(docs):
        with open(os.path.join(folder, f"doc-{i}.json"), "w") as f:
            json.dump(doc, f, indent=2)
    schema = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("repo", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("payload", T.StructType([T.StructField(
            "commits", T.ArrayType(T.StructType([T.StructField("sha", T.StringType())])))])),
    ])
    rows = read_json_array(spark, folder, schema).collect()
    assert sorted((r.type, r.repo.name if r.repo else None) for r in rows) == [
        ("PushEvent", "a/b"), ("PushEvent", "c/d"), ("WatchEvent", None)]
    inferred = read_json_array(spark, folder)
    assert "payload" in inferred.columns


def test_first_present_column(spark):
    df = spark.createDataFrame([(1, 2.0)], "sleep_score bigint, avg_sleep_duration double")
    assert first_present_column(df, ["score", "sleep_score"]) == "sleep_score"
    assert first_present_column(df, ["nothing"]) is None
    out = select_first_present(df, {"score": ["readiness_score", "sleep_score"],
                                    "hours": ["avg_sleep_hours"]}).first()
    assert (out.score, out.hours) == (1, None)


def test_store_versions_replace_without_deleting(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    first = store.write_version(spark.range(3).toDF("x"), folder)
    second = store.write_version(spark.range(5).toDF("x"), folder)
    assert store.read_current(spark, folder).count() == 5
    assert os.path.isdir(first) and os.path.isdir(second)
    assert store.version_before(spark, folder, os.path.basename(second)) == first
    named = store.write_version(spark.range(2).toDF("x"), folder + "-named", version="v0001")
    again = store.write_version(spark.range(7).toDF("x"), folder + "-named", version="v0001")
    assert named == again and spark.read.parquet(named).count() == 2


def test_empty_tables_are_typed(spark):
    df = empty_table(spark, "weather_observations")
    assert df.count() == 0
    assert dict(df.dtypes)["weather"].startswith("array<struct<id:bigint")


def test_command_line_lists_every_job():
    from tidewell.__main__ import jobs
    registry = jobs()
    for name in ("weekly_summary", "heart_rate_ingest", "nightly_end_to_end", "data_test_run"):
        assert name in registry
    assert "build_marts" not in registry and "register_views" not in registry


def test_command_line_writes_a_job_result(spark, sf_tiny):
    from tidewell.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "weekly")
    assert main(["weekly_summary", sf_tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0

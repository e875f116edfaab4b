"""Validation against what the stored files hold, and replays of the summary refresh."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidewell.plans import quality
from tidewell.sources import store
from tidewell.sources.tables import HR_EVENT_LOG
from tidewell.streaming import ingest, summaries


def _feeds(spark, source: str, dropped: dict[str, list[str]], without: tuple[str, ...] = ()) -> str:
    """A folder with the three feeds of the suites, less some columns or whole tables."""
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name in ("sleep_records", "activity_records", "weather_observations"):
        if name not in without:
            (spark.read.parquet(f"{source}/{name}.parquet").drop(*dropped.get(name, []))
             .write.parquet(f"{folder}/{name}.parquet"))
    return folder


def test_missing_columns_are_named_and_fail_the_suite(spark, sf_tiny):
    folder = _feeds(spark, sf_tiny, {"sleep_records": ["efficiency", "lowest_heart_rate"],
                                     "weather_observations": ["wind"]})
    found = {r.suite: (r.missing_columns, r.success)
             for r in quality.expect_columns(spark, folder).collect()}
    assert found == {"sleep": (["efficiency", "hr_lowest"], False), "activity": ([], True),
                     "weather": (["wind_speed"], False)}
    suites, overall = quality.validate(spark, folder, tempfile.mkdtemp(prefix="validation-"))
    assert {r.suite: r.status for r in suites.collect()}["sleep"] == "FAIL"
    assert overall.first().verdict == "FAIL"


def test_missing_table_skips_its_suite_only(spark, sf_tiny):
    folder = _feeds(spark, sf_tiny, {}, without=("activity_records",))
    suites, overall = quality.validate(spark, folder, tempfile.mkdtemp(prefix="validation-"))
    status = {r.suite: r.status for r in suites.collect()}
    assert status["activity"] == "SKIP" and status["sleep"] != "SKIP" != status["weather"]
    assert overall.first().skipped == 1


def _refresh(spark, log: str, out: str) -> tuple:
    """Run the summary refresh over all new files; the summary and cursor it leaves."""
    summaries.start_summary_refresh(
        ingest.read_files(spark, os.path.join(log, "*"), HR_EVENT_LOG, 1),
        *[os.path.join(out, name) for name in ("window", "cursor", "summary", "checkpoint")]
    ).awaitTermination()
    return (store.read_current(spark, os.path.join(out, "summary")).first(),
            summaries.read_cursor(spark, os.path.join(out, "cursor")))


def test_replayed_batch_leaves_the_same_summary_and_cursor(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(summaries, "KEPT_VERSIONS", 2)
    events = spark.read.parquet(f"{sf_tiny}/hr_event_log.parquet")
    log, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="refresh-")
    bounds = events.agg(F.percentile("id", [0.25, 0.5, 0.75])).first()[0]
    for part, (low, high) in enumerate(zip([0, *bounds], [*bounds, float("inf")])):
        (events.where((F.col("id") > low) & (F.col("id") <= high)).coalesce(1)
         .write.parquet(os.path.join(log, f"part-{part}")))
    first = _refresh(spark, log, out)
    assert first[0].status == "run" and first[1] == first[0].last_id
    assert len(os.listdir(os.path.join(out, "summary"))) == 2
    # As after a crash between the batch's work and its commit.
    commits = os.path.join(out, "checkpoint", "commits")
    for name in ("3", ".3.crc"):
        os.remove(os.path.join(commits, name))
    assert _refresh(spark, log, out) == first

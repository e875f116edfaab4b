"""Data-quality jobs: declared data tests, expectation suites, referential checks."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import quality, quality_history, staging
from tidewell.plans.builds import build_marts_from, warehouse_dir
from tidewell.plans.common import Raw
from tidewell.session import run_dir
from tidewell.sources import store
from tidewell.sources.tables import empty_table, stored_fields

LOG = logging.getLogger(__name__)


def tested_relations(spark: SparkSession, data_dir: str, warehouse: str) -> dict[str, DataFrame]:
    """The staged relations and marts that the data tests read, written under ``warehouse``.

    Each raw table is read once, however many tests look at what is made of it.
    """
    raw = Raw(spark, data_dir)
    return build_marts_from(spark, {
        "stg_sleep": raw.stg_sleep(),
        "stg_activity": raw.stg_activity(),
        "stg_weather": raw.stg_weather(),
        "stg_commits": raw.stg_commits(("sha",)),
    }, warehouse)


def declared_relations(raw: Raw) -> dict[str, DataFrame]:
    """The same relations unwritten, for single checks, which read few of their columns."""
    return {"stg_sleep": raw.stg_sleep(), "stg_activity": raw.stg_activity(),
            "stg_weather": raw.stg_weather(), "stg_commits": raw.stg_commits(("sha",)),
            "daily_health_weather": raw.daily_health_weather(), "commit_counts": raw.commit_counts(),
            "daily_wellness": raw.daily_wellness(), "weekly_summary": raw.weekly_summary()}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of each declared not-null column."""
    return quality.check_not_null(declared_relations(Raw(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeating within a subject in columns declared unique."""
    return quality.check_unique(declared_relations(Raw(spark, data_dir)))


def check_sleep_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep sessions shorter than an hour or longer than a day."""
    return quality.check_sleep_duration(Raw(spark, data_dir).stg_sleep())


def check_activity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows with a score outside 0 to 100."""
    return quality.check_activity_score(Raw(spark, data_dir).stg_activity())


def check_sleep_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart rows with a sleep score outside 0 to 100."""
    return quality.check_sleep_score(Raw(spark, data_dir).daily_wellness())


def check_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks in each subject's daily series."""
    return quality.check_date_gaps(Raw(spark, data_dir).daily_wellness())


def check_not_future(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Commits later than the run's reference time."""
    return quality.check_not_future(Raw(spark, data_dir).stg_commits(("sha",)), as_of)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject ids of raw feeds missing from the subject registry."""
    raw = Raw(spark, data_dir)
    children = {name: raw.table(name).select("subject_id")
                for name in ("sleep_records", "activity_records", "weather_observations",
                             "repo_events", "api_responses")}
    return quality.check_relationships(children, raw.table("subjects"))


# The raw table and the staging step behind each suite's relation.
STAGED_FROM = {
    "stg_sleep": ("sleep_records", staging.stg_sleep),
    "stg_activity": ("activity_records", staging.stg_activity),
    "stg_weather": ("weather_observations", staging.stg_weather),
}


def suite_relations(raw: Raw) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """Each suite's relation, and the columns whose field its stored table lacks.

    A table that does not exist counts as one without rows, so that its suite is
    skipped and the others still run.
    """
    relations, absent = {}, {}
    for relation, (table, stage) in STAGED_FROM.items():
        fields = stored_fields(raw.spark, raw.data_dir, table)
        source = empty_table(raw.spark, table) if fields is None else raw.table(table)
        relations[relation] = stage(source)
        absent[relation] = [c for c in relations[relation].columns
                            if staging.RENAMED_FIELDS.get(c, c) not in (fields or ())]
    return relations, absent


def expect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns that the stored table behind each suite's relation lacks."""
    relations, absent = suite_relations(Raw(spark, data_dir))
    return quality.expect_columns(relations, absent=absent)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier columns without NULLs, per suite."""
    return quality.expect_not_null(suite_relations(Raw(spark, data_dir))[0])


def expect_between_mostly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible-range expectations, per suite and column."""
    return quality.expect_between_mostly(suite_relations(Raw(spark, data_dir))[0])


def validate(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Verdicts per suite and the overall one, stored as ``suites`` and ``overall``."""
    relations, absent = suite_relations(Raw(spark, data_dir))
    suites = store.replace(quality.suite_verdicts(relations, absent=absent),
                           os.path.join(out_dir, "suites"))
    overall = store.replace(quality.overall_verdict(suites), os.path.join(out_dir, "overall"))
    return suites, overall


def suite_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS, FAIL or SKIP per expectation suite; the overall verdict is stored and logged."""
    suites, overall = validate(spark, data_dir, run_dir(spark, "suite_validation_run"))
    verdict = overall.first()
    LOG.log(logging.ERROR if verdict["verdict"] == "FAIL" else logging.INFO,
            "suites: %s, %d skipped", verdict["verdict"], verdict["skipped"])
    return suites


def run_data_tests(spark: SparkSession, relations: dict[str, DataFrame], out_dir: str,
                   relation: str | None = None, kind: str | None = None,
                   as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Run the declared tests (optionally one relation's or one kind's) and store failures.

    All failing rows are written in one job, partitioned by test name under
    ``out_dir/failures``; the report (one row per test) is counted from them.
    """
    tests = quality.select_tests(quality.declared_tests(as_of), relation, kind)
    failures_dir = os.path.join(out_dir, "failures")
    (quality.failing_rows(relations, tests)
     .write.partitionBy("test_name").parquet(failures_dir))
    failures = spark.read.schema("row string, test_name string").parquet(failures_dir)
    return quality.test_report(failures, tests)


def data_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 declared data tests over the staged relations and marts, failures stored.

    The relations are written once; each test then reads only the columns it
    needs of them.
    """
    out = run_dir(spark, "data_test_run")
    relations = tested_relations(spark, data_dir, os.path.join(out, "marts"))
    return run_data_tests(spark, relations, out)


def quality_over_time(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
                      last_day: dt.date | None = None) -> DataFrame:
    """Check each day of the feeds by itself, keep the results, and tell since when checks fail.

    With bounds, only these days are checked, and the stored results of all others stay.
    """
    raw = Raw(spark, data_dir)
    relations = {"stg_sleep": raw.stg_sleep().withColumn("check_day", F.col("day")),
                 "stg_activity": raw.stg_activity().withColumn("check_day", F.col("day")),
                 "stg_weather": raw.stg_weather().withColumn("check_day", F.to_date("fetched_at"))}
    history = quality_history.record(quality_history.results_by_day(relations),
                                     warehouse_dir(spark, "quality_history", data_dir), first_day, last_day)
    return quality_history.with_failing_since(history)

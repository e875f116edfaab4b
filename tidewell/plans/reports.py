"""Report series and cross-feed analytics, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import analytics, drivers, reports, rhythms
from tidewell.plans.common import Raw
from tidewell.session import run_dir
from tidewell.sources import responses

# Counting commits, checking shas and reading push times needs only the sha leaf.
SHA_ONLY = ("sha",)


def daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency, readiness and average heart rate per raw sleep session."""
    return reports.daily_vitals(Raw(spark, data_dir).table("sleep_records"))


def daily_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vitals in long form."""
    return reports.daily_metrics_long(daily_vitals(spark, data_dir))


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's latest-day vitals, rounded."""
    return reports.latest_vitals(daily_vitals(spark, data_dir))


def weekly_sleep_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sleep hours and efficiency over all raw sessions."""
    return reports.weekly_sleep_raw(Raw(spark, data_dir).stg_sleep())


def weekly_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sleep in long form."""
    return reports.weekly_metrics_long(weekly_sleep_raw(spark, data_dir))


def sleep_hours_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session stage hours and average heart rate."""
    return reports.sleep_hours_series(Raw(spark, data_dir).table("sleep_records"))


def sleep_stages_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep stage hours in long form."""
    return reports.sleep_stages_long(sleep_hours_series(spark, data_dir))


def commits_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per calendar day across all subjects."""
    return reports.commits_per_day(Raw(spark, data_dir).stg_commits(SHA_ONLY))


def commits_per_day_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per day read from the JSON text of landed repository events.

    Each landed push event keeps its JSON text; its time is at ``$.created_at``
    and its commits are the elements of ``$.payload.commits``.
    """
    events = responses.repo_event_json(Raw(spark, data_dir).responses())
    pushes = events.where(F.get_json_object("event_json", "$.type") == F.lit("PushEvent"))
    return reports.commits_per_day_json(pushes, "event_json", "$.created_at",
                                        count_path="$.payload.commits")


def sleep_scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep hours paired with efficiency and average heart rate."""
    return reports.sleep_scatter_pairs(Raw(spark, data_dir).stg_sleep())


def dedupe_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subject and sha with its first push time."""
    return analytics.dedupe_commits(Raw(spark, data_dir).stg_commits(SHA_ONLY))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subject Pearson correlation between daily metrics."""
    return analytics.metric_correlations(Raw(spark, data_dir).daily_wellness_activity())


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subject weekly trends with t statistics."""
    return analytics.weekly_trend(Raw(spark, data_dir).weekly_summary())


def commit_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits by weekday and hour."""
    return analytics.commit_time_profile(Raw(spark, data_dir).stg_commits(SHA_ONLY))


def weather_impact_on_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean steps and activity score per daily weather condition."""
    return analytics.weather_impact_on_activity(Raw(spark, data_dir).daily_wellness_activity())


def subject_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked days per feed for each registered subject."""
    raw = Raw(spark, data_dir)
    return analytics.subject_coverage(raw.table("subjects"), raw.stg_sleep(), raw.stg_activity(),
                                      raw.stg_weather(), raw.commit_counts())


def weekly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity per subject: mean steps and score, active calories, tracked days."""
    return reports.weekly_activity_summary(Raw(spark, data_dir).stg_activity())


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spread of each subject's main-sleep hours."""
    return reports.sleep_regularity(Raw(spark, data_dir).longest_sleep())


def readiness_vs_activity_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: correlation of a day's activity score with the next day's readiness."""
    raw = Raw(spark, data_dir)
    return analytics.readiness_after_activity(raw.table("sleep_records"), raw.stg_activity())


def sleep_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly shortfall against each subject's 28-day median and the running sleep debt."""
    return reports.sleep_debt(Raw(spark, data_dir).longest_sleep())


def weekday_sleep_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean main-sleep hours and efficiency per subject and weekday."""
    return reports.weekday_sleep_pattern(Raw(spark, data_dir).longest_sleep())


def sleep_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How weather, coding and steps each go with a person's sleep score, the others held equal."""
    return drivers.within_subject_regression(Raw(spark, data_dir).daily_wellness_activity())


def work_recovery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's coding streaks and the rest after them, with sleep in both."""
    raw = Raw(spark, data_dir)
    return drivers.work_recovery_cycles(raw.commit_counts(), raw.daily_wellness())


def late_pushes_and_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep after coding late, by the clock hour of the evening's last push."""
    raw = Raw(spark, data_dir)
    return rhythms.late_pushes_and_sleep(raw.longest_sleep(), raw.table("repo_events"), raw.table("subjects"))


def weekly_rhythm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of people whose weeks follow a similar rhythm of sleep and coding."""
    return rhythms.rhythm_groups(Raw(spark, data_dir).daily_wellness(), run_dir(spark, "weekly_rhythm_groups"))

"""Jobs over the staged feeds and the wellness marts.

Each function takes ``(spark, data_dir)``, reads the raw tables of that folder
and returns the relation as a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import marts, staging
from tidewell.plans.common import Raw

DEFAULT_TRAILING_END = dt.date(2025, 11, 30)


def stg_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sleep sessions: strict day, lenient numeric measures."""
    return Raw(spark, data_dir).stg_sleep()


def stg_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily activity: strict day, lenient integer measures."""
    return Raw(spark, data_dir).stg_activity()


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat weather observations with instants and Fahrenheit."""
    return Raw(spark, data_dir).stg_weather()


def flatten_push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commit of each push event."""
    return Raw(spark, data_dir).flat_commits()


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened commits with the push time as a zoneless timestamp."""
    return Raw(spark, data_dir).stg_commits()


def trailing_days(spark: SparkSession, data_dir: str,
                  as_of: dt.date = DEFAULT_TRAILING_END) -> DataFrame:
    """Staged sleep of the seven days ending on ``as_of``."""
    return staging.trailing_days(Raw(spark, data_dir).stg_sleep(), as_of)


def longest_sleep_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject-day's longest sleep session."""
    return Raw(spark, data_dir).longest_sleep()


def daily_health_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest sleep joined to that day's weather observations, fan-out kept."""
    return Raw(spark, data_dir).daily_health_weather()


def commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows per subject and commit date."""
    return Raw(spark, data_dir).commit_counts()


def daily_wellness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wellness mart per subject."""
    return Raw(spark, data_dir).daily_wellness()


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly wellness mart per subject and Monday-start week."""
    return Raw(spark, data_dir).weekly_summary()


def daily_wellness_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wellness mart extended with activity score, steps and calories."""
    return Raw(spark, data_dir).daily_wellness_activity()


def wellness_with_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wellness mart with the heart rate that each person's ring sent on that day."""
    raw = Raw(spark, data_dir)
    return marts.with_heart_rate(raw.daily_wellness(), raw.table("subjects"), raw.table("hr_event_log"))

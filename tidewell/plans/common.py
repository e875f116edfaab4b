"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.functions.rows import spread
from tidewell.operators import marts, staging
from tidewell.session import prepare
from tidewell.sources.tables import read_table


class Raw:
    """Lazy access to the raw tables of one data folder, with staged views."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def responses(self) -> DataFrame:
        """Landed API responses, spread over the cores for body parsing."""
        return spread(self.table("api_responses"))

    # staged relations
    def stg_sleep(self) -> DataFrame:
        return staging.stg_sleep(self.table("sleep_records"))

    def stg_activity(self) -> DataFrame:
        return staging.stg_activity(self.table("activity_records"))

    def stg_weather(self) -> DataFrame:
        return staging.stg_weather(self.table("weather_observations"))

    def flat_commits(self, fields=tuple(staging.COMMIT_FIELDS)) -> DataFrame:
        return staging.flatten_push_commits(self.table("repo_events"), fields)

    def stg_commits(self, fields=tuple(staging.COMMIT_FIELDS)) -> DataFrame:
        """Staged commits; ``fields`` limits the commit fields read (sha is enough
        for counting commits and checking shas)."""
        return staging.stg_commits(self.flat_commits(fields))

    # marts
    def longest_sleep(self) -> DataFrame:
        return marts.longest_sleep_per_day(self.stg_sleep())

    def commit_counts(self) -> DataFrame:
        return marts.commit_counts_from_events(self.table("repo_events"))

    def daily_health_weather(self) -> DataFrame:
        return marts.daily_health_weather(self.longest_sleep(), self.stg_weather())

    def daily_wellness(self) -> DataFrame:
        return marts.daily_wellness(self.longest_sleep(), self.stg_weather(),
                                    self.commit_counts())

    def weekly_summary(self) -> DataFrame:
        return marts.weekly_summary(self.daily_wellness())

    def daily_wellness_activity(self) -> DataFrame:
        return marts.daily_wellness_activity(self.daily_wellness(), self.stg_activity())

"""Staging: raw feeds to flat, typed relations.

Every staging operator is a narrow projection (no shuffle); repeats are kept
so that the quality checks downstream can see them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.scalars import (
    epoch_seconds_to_instant,
    first_element,
    kelvin_to_fahrenheit,
    lenient_double,
    lenient_int,
    lenient_local_timestamp,
)

SLEEP_MEASURES = ("total_sleep_duration", "rem_sleep_duration", "deep_sleep_duration",
                  "efficiency")

STG_SLEEP_COLUMNS = ("subject_id", "id", "day", "total_sleep_duration", "rem_sleep_duration",
                     "deep_sleep_duration", "efficiency", "hr_lowest", "hr_average")

# Raw fields of staged columns that have another name there.
RENAMED_FIELDS = {
    "hr_lowest": "lowest_heart_rate", "hr_average": "average_heart_rate",
    "activity_score": "score",
    "temp_kelvin": "main.temp", "humidity": "main.humidity", "pressure": "main.pressure",
    "wind_speed": "wind.speed",
}

ACTIVITY_MEASURES = ("active_calories", "total_calories", "steps",
                     "equivalent_walking_distance", "sedentary_time")


def stg_sleep(sleep_records: DataFrame) -> DataFrame:
    """Strict day, lenient double measures, heart rates renamed."""
    return sleep_records.select(
        "subject_id", "id", F.col("day").cast("date").alias("day"),
        *[lenient_double(c).alias(c) for c in SLEEP_MEASURES],
        lenient_double("lowest_heart_rate").alias("hr_lowest"),
        lenient_double("average_heart_rate").alias("hr_average"),
    )


def stg_activity(activity_records: DataFrame) -> DataFrame:
    """Strict day, lenient integer measures (half to even), score renamed."""
    return activity_records.select(
        "subject_id", "id", F.col("day").cast("date").alias("day"),
        lenient_int("score").alias("activity_score"),
        *[lenient_int(c).alias(c) for c in ACTIVITY_MEASURES],
    )


def stg_weather(weather_observations: DataFrame) -> DataFrame:
    """Flatten structs, take the first condition, instant from epoch seconds."""
    first = first_element("weather")
    return weather_observations.select(
        "subject_id",
        epoch_seconds_to_instant(F.col("dt")).alias("dt"),
        "fetched_at",
        F.col("main.temp").alias("temp_kelvin"),
        F.col("main.feels_like").alias("feels_like_kelvin"),
        F.col("main.humidity").alias("humidity"),
        F.col("main.pressure").alias("pressure"),
        F.col("wind.speed").alias("wind_speed"),
        first.getField("main").alias("weather_main"),
        first.getField("description").alias("weather_description"),
        F.col("clouds.all").alias("clouds_all"),
        kelvin_to_fahrenheit(F.col("main.temp")).alias("temp_f"),
    )


# Commit fields of a flattened commit row and their paths inside a commit.
COMMIT_FIELDS = {"sha": "sha", "message": "message", "author_name": "author.name",
                 "author_email": "author.email", "url": "url"}


def flatten_push_commits(repo_events: DataFrame,
                         fields: Sequence[str] = tuple(COMMIT_FIELDS)) -> DataFrame:
    """One row per commit of each push event, with the event's repo and time.

    Only ``type = 'PushEvent'`` rows; a NULL payload or a NULL or empty
    commit list yields no rows.  The filter runs before the explode so it is
    pushed into the scan.  Only the commit ``fields`` asked for are exploded
    (as parallel leaf arrays), so the scan reads just those leaves: counting
    commits or checking shas never reads the multi-kilobyte messages.
    """
    pushes = repo_events.where(F.col("type") == F.lit("PushEvent"))
    leaves = F.arrays_zip(*[F.col(f"payload.commits.{COMMIT_FIELDS[f]}").alias(f)
                            for f in fields])
    exploded = pushes.select(
        "subject_id",
        F.col("id").alias("event_id"),
        F.col("repo.name").alias("repo"),
        F.col("created_at").alias("timestamp"),
        F.posexplode(leaves).alias("pos", "commit"))
    return exploded.select(
        "subject_id", "event_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "repo",
        *[F.col(f"commit.{f}").alias(f) for f in fields],
        "timestamp",
    )


STG_COMMIT_COLUMNS = ("subject_id", "sha", "repo", "message", "author_name", "author_email",
                      "committed_at", "url")


def stg_commits(flat_commits: DataFrame) -> DataFrame:
    """Type flattened commits; the push time is read as a zoneless local time.

    Commit fields that were not flattened are left out.
    """
    present = set(flat_commits.columns)
    return flat_commits.select(*[
        lenient_local_timestamp("timestamp").alias("committed_at") if c == "committed_at" else c
        for c in STG_COMMIT_COLUMNS if c == "committed_at" or c in present])


def trailing_days(staged: DataFrame, as_of, days: int = 7,
                  day_col: str = "day") -> DataFrame:
    """Rows whose day lies in the ``days`` days ending on ``as_of``, both ends included."""
    end = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return staged.where(F.col(day_col).between(F.date_sub(end, days - 1), end))

"""Daily and weekly wellness marts.

Plan shape: sleep, weather and commits are each reduced to one row per
``(*keys, day)`` first (a top-1 window that Catalyst turns into a partial
``WindowGroupLimit`` before the shuffle, or a partial aggregate), so that the
two left joins on ``(*keys, day)`` reuse that hash partitioning and only the
weekly roll-up adds a shuffle.  Nothing is broadcast: every side grows with
the number of subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.scalars import seconds_to_hours, week_start

SUBJECT = ("subject_id",)

DAILY_WELLNESS_COLUMNS = ("day", "sleep_score", "sleep_hours", "temp_f", "humidity",
                          "weather_condition", "commit_count")


def _top1(df: DataFrame, partition: Sequence[str], order: Sequence) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def longest_sleep_per_day(stg_sleep: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Each subject-day's longest session; NULL durations rank last, ties go to the smallest id."""
    keys = list(keys)
    best = _top1(stg_sleep, [*keys, "day"],
                 [F.col("total_sleep_duration").desc_nulls_last(), F.col("id").asc_nulls_last()])
    return best.select(*keys, "day", "id", "total_sleep_duration", "rem_sleep_duration",
                       "deep_sleep_duration", "efficiency", "hr_lowest", "hr_average")


def weather_with_day(stg_weather: DataFrame) -> DataFrame:
    """Staged weather with the UTC date of its observation time."""
    return stg_weather.withColumn("day", F.to_date("dt"))


def latest_weather_per_day(stg_weather: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """One observation per subject-day: latest dt, then latest fetch, then warmest,
    most humid, and alphabetically first condition."""
    keys = list(keys)
    return _top1(weather_with_day(stg_weather).where(F.col("day").isNotNull()), [*keys, "day"], [
        F.col("dt").desc_nulls_last(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("temp_f").desc_nulls_last(),
        F.col("humidity").desc_nulls_last(),
        F.col("weather_main").asc_nulls_last(),
    ])


def commit_counts(stg_commits: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Commit rows per subject and commit date; unparsed times form a NULL day."""
    keys = list(keys)
    return (stg_commits
            .groupBy(*keys, F.to_date("committed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("commit_count")))


def commit_counts_from_events(repo_events: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """The same counts as :func:`commit_counts` over staged commits, read from raw events.

    Each push event adds the length of its commit list on the date of its push
    time, so the scan reads one small leaf of the commit structs (their sha)
    instead of whole commits with their messages, and nothing is exploded.
    """
    from tidewell.functions.scalars import lenient_local_timestamp
    keys = list(keys)
    pushes = repo_events.where((F.col("type") == F.lit("PushEvent"))
                               & F.col("payload.commits").isNotNull())
    day = F.to_date(lenient_local_timestamp(F.col("created_at")))
    return (pushes.groupBy(*keys, day.alias("day"))
            .agg(F.sum(F.size(F.col("payload.commits.sha"))).cast("bigint").alias("commit_count"))
            .where(F.col("commit_count") > 0))


def _sleep_measures(longest: DataFrame, keys: list[str]) -> DataFrame:
    return longest.select(
        *keys, "day",
        F.col("efficiency").alias("sleep_score"),
        seconds_to_hours("total_sleep_duration").alias("sleep_hours"),
    )


def daily_health_weather(longest: DataFrame, stg_weather: DataFrame,
                         keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Longest sleep left-joined to every observation of that UTC day (fan-out kept).

    Written as an inner join plus the sleep rows without any observation (an
    anti join against the distinct observed subject-days) rather than as one
    left outer join: the sleep side has one row per subject-day, so the
    fan-out comes from the weather side, and only an inner join lets adaptive
    execution split a subject-day that holds a large share of the observations.
    """
    keys = list(keys)
    weather = weather_with_day(stg_weather).select(*keys, "day", "temp_f", "humidity",
                                                   "weather_main")
    sleep = _sleep_measures(longest, keys)
    matched = sleep.join(weather, [*keys, "day"], "inner")
    observed = weather.select(*keys, "day").distinct()
    unmatched = (sleep.join(observed, [*keys, "day"], "left_anti")
                 .select(*keys, "day", "sleep_score", "sleep_hours",
                         F.lit(None).cast("double").alias("temp_f"),
                         F.lit(None).cast("double").alias("humidity"),
                         F.lit(None).cast("string").alias("weather_main")))
    columns = [*keys, "day", "sleep_score", "sleep_hours", "temp_f", "humidity", "weather_main"]
    return matched.select(*columns).unionByName(unmatched.select(*columns))


def daily_wellness(longest: DataFrame, stg_weather: DataFrame, counts: DataFrame,
                   keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Daily mart: longest sleep, that day's latest observation and the commit count.

    Commits on days without sleep are dropped; days without commits count 0.
    """
    keys = list(keys)
    weather = latest_weather_per_day(stg_weather, keys).select(
        *keys, "day", "temp_f", "humidity", F.col("weather_main").alias("weather_condition"))
    counts = counts.where(F.col("day").isNotNull())
    return (_sleep_measures(longest, keys)
            .join(weather, [*keys, "day"], "left")
            .join(counts, [*keys, "day"], "left")
            .select(*keys, "day", "sleep_score", "sleep_hours", "temp_f", "humidity",
                    "weather_condition",
                    F.coalesce(F.col("commit_count"), F.lit(0).cast("bigint"))
                    .alias("commit_count")))


def weekly_summary(daily: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject and Monday-start week: NULL-skipping means, total commits, tracked days."""
    keys = list(keys)
    return (daily
            .groupBy(*keys, week_start("day").alias("week_start"))
            .agg(F.avg("sleep_score").alias("avg_sleep_score"),
                 F.avg("sleep_hours").alias("avg_sleep_hours"),
                 F.sum("commit_count").cast("bigint").alias("total_commits"),
                 F.avg("temp_f").alias("avg_temp_f"),
                 F.count(F.lit(1)).alias("days_tracked")))


def first_activity_per_day(stg_activity: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """The activity row with the smallest id for each subject-day."""
    keys = list(keys)
    return _top1(stg_activity, [*keys, "day"], [F.col("id").asc_nulls_last()])


def daily_wellness_activity(daily: DataFrame, stg_activity: DataFrame,
                            keys: Sequence[str] = SUBJECT) -> DataFrame:
    """The daily mart plus that subject-day's activity score, steps and active calories."""
    keys = list(keys)
    activity = first_activity_per_day(stg_activity, keys).select(
        *keys, "day", "activity_score", "steps", "active_calories")
    return daily.join(activity, [*keys, "day"], "left")


def with_heart_rate(daily: DataFrame, subjects: DataFrame, events: DataFrame) -> DataFrame:
    """The daily mart plus each person's heart rate on that UTC day, from their ring.

    Events are counted by device and day before they meet any person, so a device that
    sends a large share of them, or that many people share, stays small in the join.
    """
    readings = (events.where(F.col("bpm").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy("device_id", F.to_date("timestamp").alias("day"))
                .agg(F.count(F.lit(1)).alias("readings"), F.sum("bpm").alias("total"),
                     F.min("bpm").alias("min_bpm"), F.max("bpm").alias("max_bpm")))
    worn = subjects.select("subject_id", "device_id").distinct()
    by_subject = (worn.join(readings, "device_id").groupBy("subject_id", "day")
                  .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"),
                       F.min("min_bpm").alias("min_bpm"), F.max("max_bpm").alias("max_bpm")))
    return daily.join(by_subject, ["subject_id", "day"], "left").select(
        *daily.columns, F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"),
        (F.col("total") / F.col("readings")).alias("avg_bpm"), "min_bpm", "max_bpm")

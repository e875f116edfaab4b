"""Report series: the shapes that dashboards and notebooks draw from.

All are projections, unpivots or partial aggregates; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.scalars import (
    lenient_double,
    lenient_local_timestamp,
    round_half_up,
    seconds_to_hours,
    week_start,
)

SUBJECT = ("subject_id",)


def daily_vitals(sleep_records: DataFrame) -> DataFrame:
    """Efficiency, readiness score and average heart rate per raw session, naps kept."""
    return sleep_records.select(
        "subject_id", "id", F.col("day").cast("date").alias("day"),
        lenient_double("efficiency").alias("efficiency"),
        F.col("readiness.score").cast("bigint").alias("readiness_score"),
        lenient_double("average_heart_rate").alias("average_heart_rate"),
    )


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str,
         value: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Unpivot ``values`` into (name, value) rows, NULL values kept.

    ``labels`` renames the value columns in the ``name`` column.
    """
    labels = list(labels or values)
    renamed = df.select(*ids, *[F.col(v).cast("double").alias(lab)
                                for v, lab in zip(values, labels)])
    return renamed.unpivot(list(ids), labels, name, value)


def daily_metrics_long(vitals: DataFrame) -> DataFrame:
    """One row per session and vital, NULLs kept."""
    return melt(vitals, ["subject_id", "id", "day"],
                ["efficiency", "readiness_score", "average_heart_rate"], "metric", "value")


def latest_vitals(vitals: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Each subject's latest-day session (ties to the greatest id), rounded to one decimal.

    A max over a (day, id, ...) struct: partial aggregation map-side, so a
    subject with many sessions never lands whole in one task.
    """
    keys = list(keys)
    latest = vitals.groupBy(*keys).agg(F.max(F.struct(
        "day", "id", "efficiency", "readiness_score", "average_heart_rate")).alias("v"))
    return latest.select(
        *keys, F.col("v.day").alias("day"), F.col("v.id").alias("id"),
        round_half_up(F.col("v.efficiency")).alias("efficiency"),
        round_half_up(F.col("v.readiness_score").cast("double")).alias("readiness_score"),
        round_half_up(F.col("v.average_heart_rate")).alias("average_heart_rate"),
    )


def weekly_sleep_raw(stg_sleep: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Weekly mean hours and efficiency over all sessions, naps and repeats included."""
    keys = list(keys)
    return (stg_sleep
            .groupBy(*keys, week_start("day").alias("week_start"))
            .agg(seconds_to_hours(F.avg("total_sleep_duration")).alias("avg_sleep_hours"),
                 F.avg("efficiency").alias("avg_efficiency"),
                 F.count(F.lit(1)).alias("sessions")))


def weekly_metrics_long(weekly: DataFrame) -> DataFrame:
    """One row per subject, week and weekly sleep metric."""
    return melt(weekly, ["subject_id", "week_start"], ["avg_sleep_hours", "avg_efficiency"],
                "metric", "value")


def sleep_hours_series(sleep_records: DataFrame) -> DataFrame:
    """Per-session stage hours (light sleep included) and average heart rate."""
    return sleep_records.select(
        "subject_id", "id", F.col("day").cast("date").alias("day"),
        seconds_to_hours(lenient_double("total_sleep_duration")).alias("total_hours"),
        seconds_to_hours(lenient_double("deep_sleep_duration")).alias("deep_hours"),
        seconds_to_hours(lenient_double("rem_sleep_duration")).alias("rem_hours"),
        seconds_to_hours(lenient_double("light_sleep_duration")).alias("light_hours"),
        lenient_double("average_heart_rate").alias("average_heart_rate"),
    )


def sleep_stages_long(series: DataFrame) -> DataFrame:
    """One row per session and stage (deep, rem, light), NULL hours kept."""
    return melt(series, ["subject_id", "id", "day"], ["deep_hours", "rem_hours", "light_hours"],
                "stage", "hours", labels=["deep", "rem", "light"])


def commits_per_day(stg_commits: DataFrame, time_col: str = "committed_at") -> DataFrame:
    """Commit rows per day (time truncated to midnight) across all subjects."""
    return (stg_commits
            .groupBy(F.date_trunc("day", F.col(time_col)).cast("timestamp_ntz").alias("day"))
            .agg(F.count(F.lit(1)).alias("commits")))


def commits_per_day_json(df: DataFrame, json_col: str, path: str,
                         count_path: str | None = None) -> DataFrame:
    """Commits per day, reading the time at JSON ``path`` of column ``json_col``.

    Each row counts once, or, with ``count_path``, as many times as the JSON
    array at that path has elements (a push carrying several commits).  The
    time is read like a commit's push time: a zoneless local timestamp.
    """
    when = lenient_local_timestamp(F.get_json_object(F.col(json_col), path))
    weight = (F.lit(1) if count_path is None
              else F.coalesce(F.json_array_length(F.get_json_object(F.col(json_col), count_path)),
                              F.lit(0)))
    return (df.groupBy(F.date_trunc("day", when).cast("timestamp_ntz").alias("day"))
            .agg(F.sum(weight).cast("bigint").alias("commits")))


def sleep_scatter_pairs(stg_sleep: DataFrame) -> DataFrame:
    """Sleep hours paired with efficiency and average heart rate, per session."""
    return (stg_sleep.where(F.col("total_sleep_duration").isNotNull())
            .select("subject_id", "id",
                    seconds_to_hours("total_sleep_duration").alias("sleep_hours"),
                    "efficiency", "hr_average"))


def weekly_activity_summary(stg_activity: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject and Monday-start week: mean steps and score, active calories, days.

    Repeated identical activity rows count once per subject-day: the row with
    the smallest id represents the day, as in the daily activity extension.
    """
    from tidewell.operators.marts import first_activity_per_day
    keys = list(keys)
    daily = first_activity_per_day(stg_activity, keys)
    return (daily.groupBy(*keys, week_start("day").alias("week_start"))
            .agg(F.avg("steps").alias("avg_steps"),
                 F.avg("activity_score").alias("avg_activity_score"),
                 F.sum("active_calories").cast("bigint").alias("total_active_calories"),
                 F.count(F.lit(1)).alias("days_tracked")))


def in_order(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` sorted ascending by ``columns`` with NULLs last, for charts and exports.

    Sorting is a range-partitioned shuffle; apply it only to a series that is
    about to be drawn or exported, never between jobs.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def sleep_regularity(longest: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject and Monday-start week: how steady the main sleep was.

    Nights with a known duration, their mean, sample standard deviation
    (NULL below two nights), shortest and longest, in hours.
    """
    keys = list(keys)
    hours = seconds_to_hours("total_sleep_duration")
    return (longest.where(F.col("total_sleep_duration").isNotNull())
            .groupBy(*keys, week_start("day").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.avg(hours).alias("mean_hours"),
                 F.stddev_samp(hours).alias("stddev_hours"),
                 F.min(hours).alias("shortest_hours"),
                 F.max(hours).alias("longest_hours")))


def sleep_debt(longest: DataFrame, baseline_days: int = 28,
               keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject and night: shortfall against the subject's own recent median, and its sum.

    baseline_hours is the median main-sleep hours over the ``baseline_days``
    calendar days before the night (NULL when there are none); shortfall_hours
    is how far the night fell below it (0 when above); debt_hours is the running
    sum of shortfalls up to the night.  The windows hold one subject's nights,
    one row per day, so they are bounded by the calendar.
    """
    from pyspark.sql import Window
    keys = list(keys)
    nights = longest.where(F.col("total_sleep_duration").isNotNull()).select(
        *keys, "day", seconds_to_hours("total_sleep_duration").alias("sleep_hours"),
        F.unix_date("day").alias("_d"))
    ordered = Window.partitionBy(*keys).orderBy("_d")
    baseline = F.percentile("sleep_hours", 0.5).over(ordered.rangeBetween(-baseline_days, -1))
    with_base = nights.withColumn("baseline_hours", baseline)
    shortfall = F.when(F.col("baseline_hours").isNotNull(),
                       F.greatest(F.col("baseline_hours") - F.col("sleep_hours"), F.lit(0.0)))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (with_base.withColumn("shortfall_hours", shortfall)
            .withColumn("debt_hours",
                        F.sum(F.coalesce(F.col("shortfall_hours"), F.lit(0.0))).over(running))
            .select(*keys, "day", "sleep_hours", "baseline_hours", "shortfall_hours",
                    "debt_hours"))


def weekday_sleep_pattern(longest: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject and weekday (1 = Monday): nights, mean main-sleep hours and efficiency."""
    keys = list(keys)
    return (longest.groupBy(*keys, (F.weekday("day") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("nights"),
                 seconds_to_hours(F.avg("total_sleep_duration")).alias("mean_hours"),
                 F.avg("efficiency").alias("mean_efficiency")))

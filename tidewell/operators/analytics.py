"""Cross-feed analytics over the marts: correlations, trends, timing and coverage.

Every operator is one or two partial aggregations keyed by subject (or by a
small report key such as weekday and hour), so a subject or condition that
holds a large share of rows is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBJECT = ("subject_id",)

CORRELATION_METRICS = ("sleep_score", "sleep_hours", "temp_f", "humidity", "commit_count",
                       "steps")

TREND_METRICS = ("avg_sleep_hours", "avg_sleep_score", "total_commits")
TREND_ORIGIN = dt.date(2025, 9, 1)


def dedupe_commits(stg_commits: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """One row per subject and sha: first push time and how many commit rows carried it."""
    keys = list(keys)
    return (stg_commits.where(F.col("sha").isNotNull())
            .groupBy(*keys, "sha")
            .agg(F.min("committed_at").alias("first_committed_at"),
                 F.count(F.lit(1)).alias("push_rows")))


ROUNDING = 1e-12


def metric_correlations(daily: DataFrame, metrics: Sequence[str] = CORRELATION_METRICS,
                        keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Sample Pearson r per subject for every metric pair, over rows where both are set.

    Every row gives one small row for each pair, and these are combined within
    each task before the shuffle.  (All pairs side by side would take more
    aggregates than Spark generates code for.)  r is NULL below two pairs or
    when either side is constant (zero standard deviation).
    """
    keys = list(keys)

    def pair(metric_x: str, metric_y: str) -> Column:
        x, y = F.col(metric_x).cast("double"), F.col(metric_y).cast("double")
        both = x.isNotNull() & y.isNotNull()
        return F.struct(F.lit(metric_x).alias("metric_x"), F.lit(metric_y).alias("metric_y"),
                        F.when(both, x).alias("x"), F.when(both, y).alias("y"))

    pairs = daily.select(*keys, F.inline(F.array(*[pair(mx, my) for mx, my in combinations(metrics, 2)])))
    r = F.when(F.col("n_pairs") >= 2, F.try_divide(F.col("c"), F.col("sx") * F.col("sy")))
    return (pairs.groupBy(*keys, "metric_x", "metric_y")
            .agg(F.count("x").alias("n_pairs"), F.covar_samp("x", "y").alias("c"),
                 F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
            .select(*keys, "metric_x", "metric_y", "n_pairs", r.alias("r")))


def weekly_trend(weekly: DataFrame, metrics: Sequence[str] = TREND_METRICS,
                 origin: dt.date = TREND_ORIGIN, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Least-squares slope of each weekly metric on week number, with r2 and t statistic.

    Every subject gets a row per metric (n = 0 when the metric is never set);
    x is days from ``origin`` to week_start divided by 7.  slope and r2 are
    NULL below two weeks or for constant x; r2 is NULL for constant y; t_stat
    is NULL below three weeks or for a zero standard error.
    """
    keys = list(keys)
    x = (F.datediff(F.col("week_start"), F.lit(origin)) / F.lit(7.0))
    long = weekly.select(*keys, x.alias("x"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("y"))
        for m in metrics])))
    stats = long.groupBy(*keys, "metric").agg(
        F.count("y").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"))
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    slope = F.when((n >= 2) & (sxx > 0), sxy / sxx)
    r2 = F.when((n >= 2) & (sxx > 0) & (syy > 0), (sxy * sxy) / (sxx * syy))
    rest = syy - F.when(sxx > 0, sxy * sxy / sxx)
    # A perfect fit leaves a residual at the level of rounding, not exactly zero.
    sse = F.when(rest > syy * ROUNDING, rest).otherwise(0.0)
    se = F.sqrt(sse / (n - 2) / sxx)
    t_stat = F.when((n >= 3) & (sxx > 0) & (se > 0), slope / se)
    return stats.select(*keys, "metric", "n", slope.alias("slope"), r2.alias("r2"),
                        t_stat.alias("t_stat"))


def commit_time_profile(stg_commits: DataFrame) -> DataFrame:
    """Commits by weekday (1 = Monday) and hour of the stored clock time."""
    timed = stg_commits.where(F.col("committed_at").isNotNull())
    return (timed.groupBy((F.weekday("committed_at") + 1).alias("weekday"),
                          F.hour("committed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.count_distinct("subject_id").alias("subjects")))


def weather_impact_on_activity(daily_activity: DataFrame) -> DataFrame:
    """Mean steps and activity score per daily weather condition."""
    return (daily_activity.where(F.col("weather_condition").isNotNull())
            .groupBy("weather_condition")
            .agg(F.count(F.lit(1)).alias("subject_days"),
                 F.avg("steps").alias("avg_steps"),
                 F.avg("activity_score").alias("avg_activity_score")))


def subject_coverage(subjects: DataFrame, stg_sleep: DataFrame, stg_activity: DataFrame,
                     stg_weather: DataFrame, counts: DataFrame) -> DataFrame:
    """Tracked days per feed and the first and last tracked day, per registered subject.

    The four feeds are stacked as (subject, feed, day), made distinct (one
    shuffle on the full key, so no subject is a hot partition), then counted per
    subject and joined to the registry.
    """
    feed_days = (
        stg_sleep.select("subject_id", F.lit("sleep").alias("feed"), "day")
        .unionByName(stg_activity.select("subject_id", F.lit("activity").alias("feed"), "day"))
        .unionByName(stg_weather.select("subject_id", F.lit("weather").alias("feed"),
                                        F.to_date("dt").alias("day")))
        .unionByName(counts.select("subject_id", F.lit("commits").alias("feed"), "day"))
        .where(F.col("day").isNotNull() & F.col("subject_id").isNotNull())
        .distinct())
    per_subject = feed_days.groupBy("subject_id").agg(
        *[F.count_if(F.col("feed") == f).alias(f"{name}_days")
          for f, name in (("sleep", "sleep"), ("activity", "activity"),
                          ("weather", "weather"), ("commits", "commit"))],
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    zero = F.lit(0).cast("bigint")
    return (subjects.select("subject_id").join(per_subject, "subject_id", "left")
            .select("subject_id",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("sleep_days", "activity_days", "weather_days", "commit_days")],
                    "first_day", "last_day"))


def readiness_after_activity(sleep_records: DataFrame, stg_activity: DataFrame,
                             keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject: Pearson r between a day's activity score and the next day's readiness.

    The next day's readiness is the readiness score of that day's longest sleep
    session (ties to the smallest id); the day's activity is its first activity
    row by id.  Both sides are one row per subject-day, so the join is 1:1 and
    the correlation is one partial aggregation per subject.  r is NULL below two
    pairs or when either side is constant.
    """
    from tidewell.functions.scalars import lenient_double
    from tidewell.operators.marts import _top1, first_activity_per_day
    keys = list(keys)
    sessions = sleep_records.select(
        *keys, "id", F.col("day").cast("date").alias("day"),
        lenient_double("total_sleep_duration").alias("duration"),
        F.col("readiness.score").cast("double").alias("readiness"))
    longest = _top1(sessions, [*keys, "day"],
                    [F.col("duration").desc_nulls_last(), F.col("id").asc_nulls_last()])
    activity = first_activity_per_day(stg_activity, keys).select(
        *keys, F.date_add("day", 1).alias("day"),
        F.col("activity_score").cast("double").alias("activity"))
    pairs = activity.join(longest.select(*keys, "day", "readiness"), [*keys, "day"], "inner")
    both = F.col("activity").isNotNull() & F.col("readiness").isNotNull()
    x, y = F.when(both, F.col("activity")), F.when(both, F.col("readiness"))
    stats = pairs.groupBy(*keys).agg(F.count_if(both).alias("n_pairs"),
                                     F.covar_samp(x, y).alias("c"),
                                     F.stddev_samp(x).alias("sx"),
                                     F.stddev_samp(y).alias("sy"))
    r = F.when(F.col("n_pairs") >= 2, F.try_divide(F.col("c"), F.col("sx") * F.col("sy")))
    return stats.select(*keys, "n_pairs", r.alias("r"))

"""How coding and sleep share the day and the week: late pushes, and groups of like weeks."""

from __future__ import annotations

import os
from zoneinfo import available_timezones

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.scalars import iso_instant, seconds_to_hours
from tidewell.sources import store

# An evening's pushes: clock hours from noon until just before six in the morning.
EVENING_STARTS, EVENING_ENDS = 12, 6
QUARTER_HOUR = 900
# Since 1973 all zones lie whole quarter hours from UTC; 1973-01-01 in epoch seconds.
EVEN_OFFSETS_SINCE = 94_694_400

GROUPS = 4
# Subjects nearer to another group than to their own, for one that counts as settled.
UNSETTLED = 0.001
NEARER = 1e-6


def last_evening_pushes(repo_events: DataFrame, zones: DataFrame) -> DataFrame:
    """Clock hour of the last push before each night: ``subject_id, day, last_push_hour``.

    ``zones`` has a valid ``time_zone`` for each ``subject_id``; ``day`` is the morning
    after.  Only the last push of each quarter of an hour meets the zones, as no evening
    begins or ends within one, so an account that pushes all day stays small in the join.
    """
    instant = F.col("instant")
    seconds = F.unix_seconds(instant)
    slot = F.when(seconds >= EVEN_OFFSETS_SINCE, F.floor(seconds / QUARTER_HOUR)).otherwise(F.unix_micros(instant))
    pushes = (repo_events.where(F.col("type") == "PushEvent")
              .select("subject_id", iso_instant("created_at").alias("instant"))
              .groupBy("subject_id", slot.alias("slot")).agg(F.max("instant").alias("instant"))
              .where(instant.isNotNull()))
    clock = F.from_utc_timestamp("instant", F.col("time_zone"))
    evening = (F.col("hour") >= EVENING_STARTS) | (F.col("hour") < EVENING_ENDS)
    after = F.date_add(F.to_date("clock"), (F.col("hour") >= EVENING_STARTS).cast("int"))
    return (pushes.join(zones, "subject_id").withColumn("clock", clock).withColumn("hour", F.hour("clock"))
            .where(evening).groupBy("subject_id", after.alias("day"))
            .agg(F.max_by("hour", "instant").alias("last_push_hour")))


def late_pushes_and_sleep(longest: DataFrame, repo_events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sleep by the clock hour of the evening's last push, against each person's usual sleep.

    Nights without a known duration, and people without a valid time zone, are left out.
    """
    zones = subjects.where(F.col("time_zone").isin(*sorted(available_timezones()))).select("subject_id", "time_zone")
    nights = (longest.where(F.col("total_sleep_duration").isNotNull()).join(zones, "subject_id", "left_semi")
              .select("subject_id", "day", seconds_to_hours("total_sleep_duration").alias("hours")))
    usual = nights.groupBy("subject_id").agg(F.avg("hours").alias("usual"))
    return (nights.join(usual, "subject_id")
            .join(last_evening_pushes(repo_events, zones), ["subject_id", "day"], "left")
            .groupBy("last_push_hour")
            .agg(F.count("*").alias("nights"), F.countDistinct("subject_id").alias("subjects"),
                 F.avg("hours").alias("avg_sleep_hours"),
                 # Adding zero makes a rounded -0.0 plain zero.
                 (F.round(F.avg(F.col("hours") - F.col("usual")), 6) + F.lit(0.0)).alias("avg_difference")))


def weekly_rhythms(daily: DataFrame) -> DataFrame:
    """Mean sleep and share of days with commits on each weekday, for subjects with all seven."""
    weekdays = (daily.where(F.abs("sleep_hours") < float("inf"))
                .groupBy("subject_id", F.weekday("day").alias("weekday"))
                .agg(F.avg("sleep_hours").alias("sleep"),
                     F.avg((F.col("commit_count") > 0).cast("double")).alias("work")))
    in_order = F.array_sort(F.collect_list(F.struct("weekday", "sleep", "work")))
    return (weekdays.groupBy("subject_id").agg(in_order.alias("week")).where(F.size("week") == 7)
            .select("subject_id", F.col("week.sleep").alias("sleep_by_weekday"),
                    F.col("week.work").alias("work_by_weekday")))


def _scaled(rhythms: DataFrame) -> DataFrame:
    """Add ``place``: all values with mean 0 and deviation 1; one that is equal for all is 0."""
    rows = rhythms.withColumn("place", F.concat("sleep_by_weekday", "work_by_weekday"))
    values = [F.col("place")[i] for i in range(14)]
    spread = rows.agg(*[f(v).alias(f"{f.__name__}{i}") for i, v in enumerate(values)
                        for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    return rows.withColumn("place", F.array(*[
        F.lit(0.0) if spread[f"min{i}"] == spread[f"max{i}"]
        else (v - F.lit(spread[f"avg{i}"])) / F.lit(spread[f"stddev_pop{i}"]) for i, v in enumerate(values)]))


def _distance(centre: list[float]) -> Column:
    apart = F.zip_with("place", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance and number (from 1) of the nearest centre."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("group_id"))
                                 for i, c in enumerate(centres, 1)]))


def rhythm_groups(daily: DataFrame, folder: str, groups: int = GROUPS) -> DataFrame:
    """Group subjects whose weeks follow a similar rhythm of sleep and coding.

    K-means gives the first centres.  They then move to the means of their members until
    almost nobody is nearer to another group's mean.  A group that runs empty starts again
    at the subject who is farthest from all centres.  Only the centres reach the Spark
    driver; the scaled weeks are stored under ``folder``, for every turn to read.
    """
    rhythms = store.replace(weekly_rhythms(daily), os.path.join(folder, "rhythms"))
    columns = ["subject_id", "group_id", "distance", "sleep_by_weekday", "work_by_weekday"]
    subjects = rhythms.count()
    if not subjects:
        return rhythms.select("subject_id", F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"), *columns[3:])
    rows = store.replace(_scaled(rhythms), os.path.join(folder, "scaled"))
    groups = min(groups, rows.select("place").distinct().limit(groups).count())
    centres = []
    if groups > 1:
        model = KMeans(k=groups, seed=7).fit(rows.select(array_to_vector("place").alias("features")))
        centres = [c.tolist() for c in model.clusterCenters()]
    while True:
        while len(centres) < groups:
            far = _nearest(centres)["distance"] if centres else F.lit(0.0)
            centres.append(rows.select("place", far.alias("far")).orderBy(F.desc("far"), "place").first()["place"])
        grouped = rows.withColumn("group_id", _nearest(centres)["group_id"])
        means = grouped.groupBy("group_id").agg(
            F.array(*[F.avg(F.col("place")[i]) for i in range(14)]).alias("centre")).orderBy("group_id").collect()
        centres = [m["centre"] for m in means]
        if len(centres) < groups:
            continue
        own = F.array(*[_distance(c) for c in centres])[F.col("group_id") - 1]
        grouped = grouped.withColumn("distance", own)
        unsettled = grouped.where(F.col("distance") - _nearest(centres)["distance"] > NEARER).count()
        if unsettled <= UNSETTLED * subjects:
            return grouped.select(*columns)

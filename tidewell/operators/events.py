"""Summaries over the ingested heart-rate event log and consumer offsets.

The last-N window is a global top-N by id: each partition keeps its own N
best rows before a single merge of at most N x partitions rows
(``TakeOrderedAndProject``), so it never sorts the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.scalars import round_half_up

LAST_N = 100


def event_totals(events: DataFrame) -> DataFrame:
    """Total events (NULL bpm included) and mean of the non-NULL bpm."""
    return events.agg(F.count(F.lit(1)).alias("total_events"),
                      F.avg("bpm").cast("double").alias("avg_bpm"))


def last_n_events(events: DataFrame, n: int = LAST_N) -> DataFrame:
    """The n rows with the highest id, across all devices and event types."""
    return events.orderBy(F.col("id").desc_nulls_last()).limit(n)


def window_stats() -> list:
    """Aggregates describing a window of events."""
    return [F.count(F.lit(1)).alias("event_count"),
            round_half_up(F.avg("bpm")).cast("double").alias("avg_bpm"),
            F.max("bpm").alias("max_bpm"),
            F.min("bpm").alias("min_bpm"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest")]


def last_n_summary(events: DataFrame, n: int = LAST_N) -> DataFrame:
    """Status and statistics over the n most recently ingested events.

    An empty log gives one row with status 'empty', count 0 and NULL statistics.
    """
    stats = last_n_events(events, n).agg(*window_stats())
    return stats.select(
        F.when(F.col("event_count") > 0, "ok").otherwise("empty").alias("status"),
        "event_count", "avg_bpm", "max_bpm", "min_bpm", "earliest", "latest")


def last_n_per_device(events: DataFrame, n: int = LAST_N) -> DataFrame:
    """Per device (NULL device one group): statistics over its n highest-id events.

    The rank-then-filter is planned as a partial ``WindowGroupLimit`` before
    the shuffle, so a device holding a large share of the log sends at most n
    rows per partition.
    """
    w = Window.partitionBy("device_id").orderBy(F.col("id").desc_nulls_last())
    recent = events.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return recent.groupBy("device_id").agg(*window_stats(),
                                           F.max("id").alias("last_id"))


def _cursor_columns(top_id, cursor: int) -> list:
    run = top_id.isNotNull() & (top_id > F.lit(cursor))
    return [F.when(run, "run").otherwise("skip").alias("status"),
            F.when(run, F.lit(cursor + 1).cast("bigint")).alias("first_id"),
            F.when(run, top_id).alias("last_id"),
            F.when(run, top_id - F.lit(cursor)).alias("new_count"),
            F.when(run, F.concat(F.lit("streaming-"), top_id.cast("string"))).alias("run_key")]


def new_since_cursor(events: DataFrame, cursor: int = 0) -> DataFrame:
    """The id range ingested after ``cursor``, or a 'skip' row when there is none."""
    return events.agg(F.max("id").alias("m")).select(*_cursor_columns(F.col("m"), cursor))


def summary_refresh(events: DataFrame, cursor: int = 0, n: int = LAST_N) -> DataFrame:
    """Cursor check and, when new events arrived, the last-n summary in one row.

    The highest id of the log is the highest id of its last-n window, so both
    come from one aggregate over the top-n rows.
    """
    stats = last_n_events(events, n).agg(F.max("id").alias("m"), *window_stats())
    run = F.col("m").isNotNull() & (F.col("m") > F.lit(cursor))
    return stats.select(
        *_cursor_columns(F.col("m"), cursor),
        *[F.when(run, F.col(c)).alias(c)
          for c in ("event_count", "avg_bpm", "max_bpm", "min_bpm", "earliest", "latest")])


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Per group and topic: partitions and summed non-negative unread messages."""
    gap = F.coalesce(F.greatest(F.lit(0), F.col("end_offset") - F.col("position")), F.lit(0))
    return (offsets.groupBy("group_id", "topic")
            .agg(F.count(F.lit(1)).alias("partitions"),
                 F.sum(gap).cast("bigint").alias("lag")))


def approx_device_bpm_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile bpm per device (rank error 1/accuracy).

    Quantile sketches merge map-side, so a busy device is never gathered in one
    task; an accuracy of 1000 (0.1% of the readings) is ten times inside a 1%
    rank tolerance while keeping each device's sketch small when there are
    millions of devices.
    """
    with_bpm = events.where(F.col("bpm").isNotNull())
    q = F.percentile_approx("bpm", [0.5, 0.9], accuracy)
    return (with_bpm.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("device_id", "readings",
                    F.col("q")[0].cast("int").alias("bpm_p50"),
                    F.col("q")[1].cast("int").alias("bpm_p90")))


def approx_daily_active_devices(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices and exact event count per UTC day."""
    seen = events.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
    return (seen.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("events")))


def hourly_bpm_profile(events: DataFrame) -> DataFrame:
    """Per device and UTC hour of day: readings with a bpm, their mean, minimum and maximum."""
    readings = events.where(F.col("bpm").isNotNull() & F.col("timestamp").isNotNull())
    return (readings.groupBy("device_id", F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("bpm").alias("avg_bpm"),
                 F.min("bpm").alias("min_bpm"),
                 F.max("bpm").alias("max_bpm")))


def message_lateness(accepted: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per device: accepted messages, how many arrived late, and the worst delay.

    Delay is broker append time minus event time, in seconds; messages without
    an event time are counted but have no delay.
    """
    delay = (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("timestamp"))) / 1e6
    return (accepted.withColumn("_delay", delay)
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late_messages"),
                 F.max("_delay").alias("max_delay_seconds")))


def device_gaps(events: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between a device's consecutive events.

    Events are first reduced to the earliest and latest time per device and
    time bucket of ``min_gap_seconds`` (a partial aggregate, so a device that
    sends a large share of the log is combined map-side).  No gap that long
    fits inside one bucket, so every such gap runs from the latest event of a
    non-empty bucket to the earliest event of the next non-empty bucket of the
    same device; the window that pairs them sees one row per device and
    bucket, bounded by the calendar rather than by event volume.
    """
    seconds = F.unix_micros("timestamp") / F.lit(1_000_000)
    buckets = (events.where(F.col("timestamp").isNotNull())
               .groupBy("device_id", F.floor(seconds / F.lit(min_gap_seconds)).alias("bucket"))
               .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    w = Window.partitionBy("device_id").orderBy("bucket")
    paired = buckets.select("device_id", "first_ts",
                            F.lag("last_ts").over(w).alias("gap_start"))
    gap = (F.unix_micros("first_ts") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (paired.where(F.col("gap_start").isNotNull() & (gap > F.lit(min_gap_seconds)))
            .select("device_id", "gap_start", F.col("first_ts").alias("gap_end"),
                    gap.alias("gap_seconds")))

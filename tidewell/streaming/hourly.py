"""A live table of hourly heart rates, corrected as late readings arrive.

Each micro-batch stores its readings by day, and then counts the hours they fall in anew
from everything stored for these.  So a reading counts however late it is, and once however
often it is sent, without any state that would have to be kept or dropped in time.  Both
tables are kept by batch: a replayed batch is stored once, and small batches are merged.

Hours are kept for each device.  The people who wear it, and their resting rates, are
joined on reading, so that new sleep records count at once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.rows import spread
from tidewell.sources import store
from tidewell.sources.batches import BatchTable
from tidewell.streaming import decode

READING = ("device_id", "timestamp", "bpm")
HOUR = ("device_id", "hour_start")
COUNTS = ("readings", "total", "min_bpm", "max_bpm")


def latest_counts(rows: DataFrame) -> DataFrame:
    """Each hour as the latest batch that touched it left it."""
    latest = F.max(F.struct("batch_id", *COUNTS)).alias("latest")
    return rows.groupBy(*HOUR).agg(latest).select(*HOUR, *[f"latest.{c}" for c in (*COUNTS, "batch_id")])


@dataclass(frozen=True)
class HourlyRates:
    """The readings and hours of one topic, stored under ``root``."""
    spark: SparkSession
    root: str

    def _tables(self) -> tuple[BatchTable, BatchTable]:
        readings = BatchTable(self.spark, os.path.join(self.root, "readings"),
                              "device_id string, timestamp timestamp, bpm int, day date", ("day",),
                              combine=lambda rows: rows.distinct())
        hours = BatchTable(self.spark, os.path.join(self.root, "hours"),
                           "device_id string, hour_start timestamp, readings bigint, total bigint, "
                           "min_bpm int, max_bpm int, batch_id bigint", combine=latest_counts)
        return readings, hours

    def start(self, topic: DataFrame, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        """Follow the topic from where the last run stopped; or only take what is there."""
        readings, hours = self._tables()
        for table in (readings, hours):
            store.make_folder(self.spark, table.root)
        writer = (topic.writeStream.foreachBatch(lambda rows, batch_id: take(rows, batch_id, readings, hours))
                  .option("checkpointLocation", os.path.join(self.root, "_checkpoint")))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def read(self) -> DataFrame:
        """One row for each device and hour with readings."""
        return latest_counts(self._tables()[1].read()).drop("batch_id")


def take(messages: DataFrame, batch_id: int, readings: BatchTable, hours: BatchTable) -> None:
    """Store a batch's readings and count the hours they touch.

    If it fails in between, the replay finds the readings stored and only counts.
    """
    typed = decode.accepted(spread(messages)).select(*READING, F.to_date("timestamp").alias("day"))
    readings.append(typed.dropna().distinct(), batch_id)
    hour = F.date_trunc("hour", "timestamp").alias("hour_start")
    new = readings.read(since=batch_id)
    # Only dates reach the Spark driver; they keep other days' files closed.
    days = [row["day"] for row in new.select("day").distinct().collect()]
    touched = new.select("device_id", hour).distinct()
    known = readings.read().where(F.col("day").isin(days)).select(*READING).distinct()
    counts = known.groupBy("device_id", hour).agg(
        F.count("*").alias("readings"), F.sum("bpm").alias("total"),
        F.min("bpm").alias("min_bpm"), F.max("bpm").alias("max_bpm"))
    hours.append(counts.join(touched, list(HOUR), "left_semi")
                 .withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)


def against_resting(hours: DataFrame, subjects: DataFrame, longest: DataFrame) -> DataFrame:
    """Each person's hours, from all their devices, beside the resting rate of their latest sleep.

    ``longest`` has the main sleep of each subject-day; the latest one up to the hour's date
    that has a lowest heart rate counts.
    """
    worn = subjects.select("subject_id", "device_id").distinct()
    own = (worn.join(hours, "device_id").groupBy("subject_id", "hour_start")
           .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"),
                F.min("min_bpm").alias("min_bpm"), F.max("max_bpm").alias("max_bpm"))
           .withColumn("day", F.to_date("hour_start")))
    rates = longest.where(F.col("hr_lowest").isNotNull()).select("subject_id", "day", "hr_lowest")
    # Rows of one day are peers in this window, so the day's own sleep counts for all its hours.
    so_far = Window.partitionBy("subject_id").orderBy("day")
    return (own.unionByName(rates, allowMissingColumns=True)
            .withColumn("resting_bpm", F.last("hr_lowest", ignorenulls=True).over(so_far))
            .where(F.col("hour_start").isNotNull())
            .withColumn("avg_bpm", F.col("total") / F.col("readings"))
            .select("subject_id", "hour_start", "readings", "avg_bpm", "min_bpm", "max_bpm", "resting_bpm",
                    (F.col("avg_bpm") - F.col("resting_bpm")).alias("above_resting")))

"""The live chain from the heart-rate topic to a summary of each topic partition.

Two steps that can run on schedules of their own:

* the ingest stores typed messages with ids that rise from batch to batch;
* the refresh looks for messages with ids above its cursor, reads only the batches that
  hold them, and brings the stored summaries up to date.

The refresh keeps one row for each topic partition: how many messages there were, the
highest id among them, and the accepted ones with the highest offsets.  Counts, windows
and cursor are one table, replaced in one commit, so a refresh that fails is repeated
from where it began and counts nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.operators.events import LAST_N, window_stats
from tidewell.sources import store
from tidewell.streaming import decode, ingest

STATE_SCHEMA = ("partition int, accepted bigint, rejected bigint, tombstones bigint, last_id bigint, "
                "recent array<struct<offset: bigint, timestamp: timestamp, bpm: int>>")


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """What the last refresh stored; empty before the first one."""
    state = store.read_current(spark, state_dir, schema=STATE_SCHEMA)
    return spark.createDataFrame([], STATE_SCHEMA) if state is None else state


def _seen(messages: DataFrame, n: int) -> DataFrame:
    """New messages in the form of the state: counts, and the ``n`` latest accepted ones."""
    latest = Window.partitionBy("partition").orderBy(F.desc("offset"))
    recent = (messages.where("accepted").select("partition", "offset", "timestamp", "bpm")
              .withColumn("place", F.row_number().over(latest)).where(F.col("place") <= n)
              .groupBy("partition").agg(F.collect_list(F.struct("offset", "timestamp", "bpm")).alias("recent")))
    tombstone = F.col("reason") == decode.TOMBSTONE
    counts = messages.groupBy("partition").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted") & ~tombstone).alias("rejected"),
        F.count_if(~F.col("accepted") & tombstone).alias("tombstones"), F.max("id").alias("last_id"))
    return counts.join(recent, "partition", "left")


def refresh(spark: SparkSession, paths: ingest.IngestPaths, state_dir: str, n: int = LAST_N) -> bool:
    """Take messages above the cursor into the stored state; False if there are none.

    Quietly does nothing while the message table doesn't exist.
    """
    table = ingest.message_table(spark, paths)
    if not table.exists():
        return False
    state = read_state(spark, state_dir)
    cursor = state.agg(F.max("last_id")).first()[0] or 0
    new = table.read(since=cursor >> ingest.PLACE_BITS).where(F.col("id") > cursor)
    if new.isEmpty():
        return False
    newest_first = F.reverse(F.array_sort(F.flatten(F.collect_list("recent"))))
    merged = state.unionByName(_seen(new, n)).groupBy("partition").agg(
        *[F.sum(c).alias(c) for c in ("accepted", "rejected", "tombstones")],
        F.max("last_id").alias("last_id"), F.slice(newest_first, 1, n).alias("recent"))
    store.write_version(merged, state_dir)
    return True


def partition_summaries(state: DataFrame) -> DataFrame:
    """Counts of all messages, and statistics of the window, for each topic partition."""
    counts = ["partition", "accepted", "rejected", "tombstones"]
    statistics = window_stats()[1:]
    return (state.select(*counts, F.explode_outer("recent").alias("m")).select(*counts, "m.*")
            .groupBy(*counts).agg(F.count("offset").alias("event_count"), *statistics))


def run(topic: DataFrame, root: str, n: int = LAST_N) -> DataFrame:
    """Ingest what the topic has since the last run under ``root``, and refresh the summaries."""
    spark = topic.sparkSession
    paths, state_dir = ingest.IngestPaths(root), os.path.join(root, "summaries")
    ingest.start_ingest(topic, paths).awaitTermination()
    refresh(spark, paths, state_dir, n)
    return partition_summaries(read_state(spark, state_dir))

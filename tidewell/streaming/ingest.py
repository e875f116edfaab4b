"""Heart-rate topic ingest with Structured Streaming.

The source is the topic (Kafka) or, offline, a folder of landed message files
with Kafka's columns.  Each micro-batch is typed with
:mod:`tidewell.streaming.decode`; accepted events get ids and are appended to
the event table, rejects go to the reject table with a reason (both are
partitions of one typed-message dataset, so each batch is decoded once).

Ids rise with ingestion: the upper bits are the number of the micro-batch, the
lower ones the message's place in it, which rises with the offset inside a
topic partition.  A cursor over ids therefore never misses a later event.  No
state is shared between batches, so a batch replayed after a restart (same batch
id and offsets, as Structured Streaming guarantees from its offset log) always
produces the same ids.  Batches are stored once and merged as they grow many
(:mod:`tidewell.sources.batches`).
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
from tidewell.sources.tables import HEART_RATE_MESSAGES
from tidewell.streaming import decode

COMMIT_INTERVAL = "5 seconds"
# Input of one micro-batch at most (or one file, if that is larger), so that a
# backlog is drained in steps that each save their progress.
BATCH_BYTES = 32 << 30


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest job keeps its tables and its checkpoint."""
    root: str

    @property
    def messages(self) -> str:
        """Typed messages: events under ``accepted=true``, all others under ``accepted=false``."""
        return os.path.join(self.root, "messages")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def read_topic(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
               kafka_options: dict | None = None) -> DataFrame:
    """The heart-rate topic as a streaming DataFrame with Kafka's columns.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...)
    the Kafka source is used from the earliest offset on first start;
    otherwise ``source`` is a folder of landed message files, or one such file.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    return read_files(spark, source, HEART_RATE_MESSAGES, max_files_per_trigger)


def read_files(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None,
               max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files of a folder, or over one file of a folder.

    A micro-batch takes ``max_files_per_trigger`` files if given, else files of
    ``max_bytes_per_trigger`` together.
    ``source`` can be a path or URI of any file system that Spark knows; one that
    doesn't exist raises ``FileNotFoundError``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if not store.is_folder(spark, source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


# Bits of an id that number the messages of one batch; the batch's number is above
# them.  This leaves room for 10**8 batches of 6 * 10**10 offsets each.
PLACE_BITS = 36


def with_ids(messages: DataFrame, batch_id: int) -> DataFrame:
    """Add ``id``: higher than in any earlier batch, and rising with the offset.

    Topic partitions follow each other: each takes as many places as its range of
    offsets in the batch is long.
    """
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    length = F.col("high") - F.col("low") + 1
    # One row for each topic partition.
    ranges = (messages.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
              .withColumn("_before", F.coalesce(F.sum(length).over(earlier), F.lit(0)) - F.col("low"))
              .select("partition", "_before"))
    place = F.col("_before") + F.col("offset")
    checked = F.when(place < 1 << PLACE_BITS, place).otherwise(
        F.raise_error(F.lit("a batch holds too many offsets to number")))
    return (messages.join(F.broadcast(ranges), "partition")
            .withColumn("id", F.lit(batch_id << PLACE_BITS).cast("bigint") + checked + 1).drop("_before"))


def write_batch(messages: DataFrame, batch_id: int, table: BatchTable) -> None:
    """Type one micro-batch and store its events, rejects and tombstones.

    The batch is decoded once, in a single write.
    """
    typed = decode.with_typed_fields(decode.with_decoded(spread(with_ids(messages, batch_id))))
    table.append(typed.select(
        "partition", "offset", "id", F.col("timestamp_typed").alias("timestamp"),
        "event_type", "bpm", "device_id", F.current_timestamp().alias("ingested_at"),
        "reason", F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("reason").isNull().alias("accepted")), batch_id)


def start_ingest(messages: DataFrame, paths: IngestPaths, available_now: bool = True,
                 interval: str = COMMIT_INTERVAL) -> StreamingQuery:
    """Start the ingest query; progress is checkpointed after every batch.

    ``available_now`` drains what is there and stops; otherwise a batch runs
    every ``interval`` (progress is committed at least that often).
    """
    table = message_table(messages.sparkSession, paths)
    store.make_folder(table.spark, table.root)
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, table))
              .option("checkpointLocation", paths.checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


MESSAGE_COLUMNS = ("partition int, offset bigint, id bigint, timestamp timestamp, "
                   "event_type string, bpm int, device_id string, ingested_at timestamp, "
                   "reason string, batch_id bigint, accepted boolean")


def message_table(spark: SparkSession, paths: IngestPaths) -> BatchTable:
    """All typed messages; it exists from the start of the first ingest."""
    return BatchTable(spark, paths.messages, MESSAGE_COLUMNS, ("accepted",))


def read_events(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The event table: one row per accepted message."""
    return message_table(spark, paths).read().where("accepted").select(
        "partition", "offset", "id", "timestamp", "event_type", "bpm", "device_id",
        "ingested_at")


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The reject table: one row per rejected message, with the reason."""
    rejected = ~F.col("accepted") & (F.col("reason") != decode.TOMBSTONE)
    return message_table(spark, paths).read().where(rejected).select("partition", "offset", "reason")

"""Streaming jobs over the heart-rate topic and the event log.

Each job runs a Structured Streaming query over the landed topic (or event
log) of a data folder with an ``availableNow`` trigger, so it drains what is
there and stops; checkpoints and outputs go to a fresh folder under the
session's shared folder.  The returned DataFrame reads the written output.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.rows import spread
from tidewell.plans.builds import warehouse_dir
from tidewell.plans.common import Raw
from tidewell.session import prepare, run_dir
from tidewell.sources import store
from tidewell.sources.tables import HR_EVENT_LOG, table_path
from tidewell.streaming import chain, decode, hourly, ingest, summaries


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_topic(prepare(spark), table_path(data_dir, "heart_rate_messages"))


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_files(prepare(spark), table_path(data_dir, "hr_event_log"), HR_EVENT_LOG)


def _drain_batches(stream: DataFrame, transform, out: str) -> DataFrame:
    """Run ``transform`` over each micro-batch until the input is drained.

    Each batch is spread over the cores before the per-row work and written
    into its own ``batch_id`` partition, so a replayed batch rewrites only
    itself.
    """
    spark = stream.sparkSession
    data = os.path.join(out, "data")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(spread(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(data))

    (stream.writeStream.foreachBatch(write)
     .option("checkpointLocation", os.path.join(out, "_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    if not store.exists(spark, data):
        return transform(stream.sparkSession.createDataFrame([], stream.schema))
    return spark.read.parquet(data).drop("batch_id")


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode outcome of every message of the topic."""
    return _drain_batches(_topic(spark, data_dir), decode.classify,
                          run_dir(spark, "stream_decode"))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages of the topic with their reason."""
    return _drain_batches(_topic(spark, data_dir), decode.rejects,
                          run_dir(spark, "stream_rejects"))


def run_ingest(spark: SparkSession, source: DataFrame, paths: ingest.IngestPaths) -> None:
    """Run the ingest query until the source is drained."""
    ingest.start_ingest(source, paths).awaitTermination()


def heart_rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the event and reject tables; return the event table."""
    paths = ingest.IngestPaths(run_dir(spark, "heart_rate_ingest"))
    run_ingest(spark, _topic(spark, data_dir), paths)
    return ingest.read_events(spark, paths)


def heart_rate_ingest_restart(spark: SparkSession, data_dir: str,
                              first_run_seconds: float = 120.0) -> DataFrame:
    """Ingest with a stop after the first committed batch and a restart from the checkpoint.

    The restarted query resumes from the checkpoint: batches already committed
    are not read again, and a batch that was interrupted is replayed into its
    own partition with the same ids.
    """
    paths = ingest.IngestPaths(run_dir(spark, "heart_rate_ingest_restart"))
    first = ingest.start_ingest(_topic(spark, data_dir), paths, available_now=False)
    deadline = time.monotonic() + first_run_seconds
    while first.isActive and first.lastProgress is None and time.monotonic() < deadline:
        time.sleep(0.2)
    first.stop()
    run_ingest(spark, _topic(spark, data_dir), paths)
    return ingest.read_events(spark, paths)


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: accepted messages so far and the last non-null bpm."""
    out = run_dir(spark, "stream_running_stats")
    parallelism = spark.sparkContext.defaultParallelism
    accepted = decode.accepted(_topic(spark, data_dir).repartition(parallelism))
    summaries.start_running_stats(accepted, os.path.join(out, "stats"),
                                  os.path.join(out, "_checkpoint")).awaitTermination()
    return summaries.read_running_stats(spark, os.path.join(out, "stats"))


def stream_last_n_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: summary of its 100 most recently ingested events."""
    out = run_dir(spark, "stream_last_n_summary")
    stream = _log_stream(spark, data_dir).repartition(spark.sparkContext.defaultParallelism)
    summaries.start_last_n_per_device(stream, os.path.join(out, "last_n"),
                                      os.path.join(out, "_checkpoint")).awaitTermination()
    return summaries.last_n_device_summary(spark, os.path.join(out, "last_n"))


def streaming_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor check and last-100 summary, run when new events arrive; cursor persisted."""
    out = run_dir(spark, "streaming_summary_refresh")
    summaries.start_summary_refresh(
        _log_stream(spark, data_dir), os.path.join(out, "window"), os.path.join(out, "cursor"),
        os.path.join(out, "summary"), os.path.join(out, "_checkpoint")).awaitTermination()
    summary = store.read_current(spark, os.path.join(out, "summary"))
    if summary is None:
        return summaries.refresh_summary(
            spark.read.schema(HR_EVENT_LOG).parquet(table_path(data_dir, "hr_event_log")),
            os.path.join(out, "cursor"), os.path.join(out, "summary"))
    return summary


def stream_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log as JSON messages to a message folder; return what was written."""
    prepare(spark)
    out = run_dir(spark, "stream_publish_json")
    log = spark.read.schema(HR_EVENT_LOG).parquet(table_path(data_dir, "hr_event_log"))
    summaries.publish(summaries.to_messages(log), os.path.join(out, "messages"))
    return store.read_current(spark, os.path.join(out, "messages")).select(
        "id", "key", F.col("value").cast("string").alias("value"))


def heart_rate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring new messages of the topic to the event table and into each partition's summary.

    Every run resumes where the last one over the same folder stopped.
    """
    return chain.run(_topic(spark, data_dir), warehouse_dir(spark, "heart_rate_chain", data_dir))


def live_heart_rate_vs_resting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring new readings into each person's hourly heart rates, set against their resting rate.

    Every run resumes where the last one over the same folder stopped.
    """
    raw = Raw(spark, data_dir)
    rates = hourly.HourlyRates(spark, warehouse_dir(spark, "hourly_heart_rate", data_dir))
    rates.start(_topic(spark, data_dir)).awaitTermination()
    return hourly.against_resting(rates.read(), raw.table("subjects"), raw.longest_sleep())

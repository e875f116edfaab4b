"""Stateful streaming summaries over the heart-rate topic and the event log.

* Running stats per device: a streaming aggregation (Spark keeps the state in
  its checkpointed state store); count and last non-null bpm by
  (partition, offset) combine map-side, so a busy device is not one hot task.
* Last-N per device: each task first drops all but a device's N latest events,
  so a busy device is not one hot task; a stateful operator then keeps at most N
  (id, time, bpm) rows per device in the checkpointed state store and emits the device's
  summary when it receives events.
* Both store each batch's updates in a table that keeps only a device's latest row
  whenever it merges batches, so a read doesn't slow down with their number.
* Cursor refresh: when the newest id passes the stored cursor, summarise the
  last N events and advance the cursor, at most once per trigger interval.
"""

from __future__ import annotations

import decimal
import heapq
import os
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.operators import events as event_ops
from tidewell.sources import store
from tidewell.sources.batches import BatchTable
from tidewell.sources.tables import HR_EVENT_LOG

REFRESH_INTERVAL = "30 seconds"


def running_stats(accepted: DataFrame) -> DataFrame:
    """Per device: accepted messages and the bpm of the latest one carrying a bpm."""
    position = F.when(F.col("bpm").isNotNull(), F.struct("partition", "offset"))
    return (accepted.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("consumed"),
                 F.max_by("bpm", position).alias("_last"))
            .select("device_id", "consumed",
                    F.coalesce(F.col("_last"), F.lit(0)).cast("int").alias("last_bpm")))


RUNNING_STATS_COLUMNS = "device_id string, consumed bigint, last_bpm int"


def _latest_per_device(updates: DataFrame) -> DataFrame:
    """Each device's row from the latest batch that updated it."""
    rest = [c for c in updates.columns if c != "device_id"]
    return (updates.groupBy("device_id").agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("s"))
            .select("device_id", "s.*"))


def _latest_table(spark: SparkSession, table_dir: str, columns: str) -> BatchTable:
    return BatchTable(spark, table_dir, columns + ", batch_id bigint", combine=_latest_per_device)


def _appending(table: BatchTable):
    """A batch function that stores the updates of each micro-batch."""
    def write(updates: DataFrame, batch_id: int) -> None:
        table.append(updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
    return write


def start_running_stats(accepted: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = True,
                        interval: str = "5 seconds") -> StreamingQuery:
    """Keep the running stats; each trigger writes only the devices it changed.

    Update mode: the output per trigger grows with the devices that sent
    messages, not with all devices.
    """
    table = _latest_table(accepted.sparkSession, table_dir, RUNNING_STATS_COLUMNS)
    writer = (running_stats(accepted).writeStream.outputMode("update")
              .foreachBatch(_appending(table)).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def read_running_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current running stats: each device's row from the latest batch that changed it."""
    table = _latest_table(spark, table_dir, RUNNING_STATS_COLUMNS)
    return _latest_per_device(table.read()).drop("batch_id")


LAST_N_STATE = "ids array<bigint>, ts array<bigint>, bpm array<int>"

LAST_N_OUTPUT = ("device_id string, event_count bigint, avg_bpm double, max_bpm int, "
                 "min_bpm int, earliest_us bigint, latest_us bigint, last_id bigint")


def _round_half_up(value: float, digits: int = 1) -> float:
    step = decimal.Decimal(1).scaleb(-digits)
    return float(decimal.Decimal(repr(value)).quantize(step, rounding=decimal.ROUND_HALF_UP))


def latest_of_each_device(n: int, least: int = 50_000):
    """A function over a task's Arrow batches that keeps the n highest ids of each device.

    Rows are held until they are at least ``least`` and twice those kept before,
    then cut down, so each row is sorted a few times at most.
    """
    def cut(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).sort_by([("id", "descending")])
        place = rows.select(["device_id"]).to_pandas().groupby("device_id", dropna=False).cumcount()
        return rows.filter(pa.array(place < n)).to_batches()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, least
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= limit:
                held = cut(held)
                size = sum(b.num_rows for b in held)
                limit = max(least, 2 * size)
        if held:
            yield from cut(held)

    return keep


def _last_n_state_function(n: int):
    """Per device: merge new events into at most n kept rows and summarise them."""
    def numbers(column: pd.Series) -> list[int | None]:
        return [None if pd.isna(v) else int(v) for v in column.tolist()]

    def update(key, batches, state):
        rows = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            rows += zip(*(numbers(batch[c]) for c in ("id", "ts", "bpm")))
            rows = heapq.nlargest(n, rows, key=lambda row: row[0])
        ids, ts, bpm = map(list, zip(*rows))
        state.update((ids, ts, bpm))
        known_bpm = [v for v in bpm if v is not None]
        known_ts = [v for v in ts if v is not None]
        yield pd.DataFrame([{
            "device_id": key[0],
            "event_count": len(ids),
            "avg_bpm": _round_half_up(sum(known_bpm) / len(known_bpm)) if known_bpm else None,
            "max_bpm": max(known_bpm) if known_bpm else None,
            "min_bpm": min(known_bpm) if known_bpm else None,
            "earliest_us": min(known_ts) if known_ts else None,
            "latest_us": max(known_ts) if known_ts else None,
            "last_id": max(ids),
        }])
    return update


def last_n_updates(log_stream: DataFrame, n: int = event_ops.LAST_N) -> DataFrame:
    """Per-device summary rows, emitted for the devices that received events in a batch.

    At most n rows of a device leave each task, and its state is at most n
    (id, time, bpm) triples in Spark's checkpointed state store.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    events = log_stream.select("device_id", "id", F.unix_micros("timestamp").alias("ts"), "bpm")
    latest = events.mapInArrow(latest_of_each_device(n), events.schema)
    return latest.groupBy("device_id").applyInPandasWithState(
        _last_n_state_function(n), LAST_N_OUTPUT, LAST_N_STATE, "update",
        GroupStateTimeout.NoTimeout)


def start_last_n_per_device(log_stream: DataFrame, table_dir: str, checkpoint: str,
                            n: int = event_ops.LAST_N, available_now: bool = True,
                            interval: str = REFRESH_INTERVAL) -> StreamingQuery:
    """Keep per-device last-n summaries; each batch stores those that it updated."""
    table = _latest_table(log_stream.sparkSession, table_dir, LAST_N_OUTPUT)
    writer = (last_n_updates(log_stream, n).writeStream.outputMode("update")
              .foreachBatch(_appending(table)).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def last_n_device_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current summary per device: its row from the latest batch that updated it."""
    latest = _latest_per_device(_latest_table(spark, table_dir, LAST_N_OUTPUT).read())
    return latest.select(
        "device_id", "event_count", "avg_bpm", "max_bpm", "min_bpm",
        F.timestamp_micros("earliest_us").alias("earliest"),
        F.timestamp_micros("latest_us").alias("latest"), "last_id")


# --- cursor refresh ---------------------------------------------------------

CURSOR_SCHEMA = "cursor bigint"
# Versions of the window, summary and cursor that stay readable while newer ones arrive.
KEPT_VERSIONS = 20


def read_cursor(spark: SparkSession, cursor_dir: str, before: str | None = None) -> int:
    """The stored cursor (highest id already summarised), 0 when none.

    With ``before``, the cursor as it was before that version.
    """
    path = (store.current_version(spark, cursor_dir) if before is None
            else store.version_before(spark, cursor_dir, before))
    if path is None:
        return 0
    row = spark.read.schema(CURSOR_SCHEMA).parquet(path).first()
    return int(row["cursor"]) if row and row["cursor"] is not None else 0


def refresh_summary(events: DataFrame, cursor_dir: str, out_dir: str,
                    n: int = event_ops.LAST_N, version: str | None = None) -> DataFrame:
    """Check the cursor, summarise the last n events when new ones arrived, advance the cursor.

    The result row is written under ``out_dir`` and returned read back; the
    next cursor is ``last_id`` on a run and unchanged on a skip.  With
    ``version``, summary and cursor are stored under that name and start from
    the cursor before it, so repeating a refresh gives the same summary and
    cursor again.
    """
    spark = events.sparkSession
    cursor = read_cursor(spark, cursor_dir, version)
    result = spark.read.parquet(store.write_version(
        event_ops.summary_refresh(events, cursor, n), out_dir, version=version))
    row = result.select("status", "last_id").first()
    if row["status"] == "run" or version is not None:
        reached = int(row["last_id"]) if row["status"] == "run" else cursor
        store.write_version(spark.createDataFrame([(reached,)], CURSOR_SCHEMA), cursor_dir,
                            version=version)
    return result


def start_summary_refresh(log_stream: DataFrame, window_dir: str, cursor_dir: str, out_dir: str,
                          checkpoint: str, n: int = event_ops.LAST_N,
                          available_now: bool = True,
                          interval: str = REFRESH_INTERVAL) -> StreamingQuery:
    """Refresh the summary whenever new events arrive, at most once per ``interval``.

    The last n events are kept as a small table: each batch's window is the n
    highest ids of the previous window and the batch's new rows, so a trigger
    reads its own rows plus n, never the whole log.  Windows, summaries and
    cursors are versions named after the batch and built from the version
    before it, so a replayed batch gives the same three again.  Of the versions
    that this query has written, the last ``KEPT_VERSIONS`` stay.
    """
    spark = log_stream.sparkSession
    tables = (window_dir, cursor_dir, out_dir)
    own_versions: deque[str] = deque()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = f"v{batch_id:020d}"
        new = not any(store.exists(spark, os.path.join(t, version)) for t in tables)
        earlier = store.version_before(spark, window_dir, version)
        rows = batch.select(*HR_EVENT_LOG.fieldNames())
        if earlier is not None:
            rows = spark.read.schema(HR_EVENT_LOG).parquet(earlier).unionByName(rows)
        window = spark.read.parquet(
            store.write_version(event_ops.last_n_events(rows, n), window_dir, version=version))
        refresh_summary(window, cursor_dir, out_dir, n, version)
        if new:
            own_versions.append(version)
        while len(own_versions) > KEPT_VERSIONS:
            expired = own_versions.popleft()
            for table in tables:
                store.drop_version(spark, table, expired)

    writer = (log_stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


# --- publishing -------------------------------------------------------------

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def to_messages(events: DataFrame) -> DataFrame:
    """(id, key, value): each event as a UTF-8 JSON heart-rate message keyed by device.

    The session time zone must be UTC so that the 'Z' suffix is true.
    """
    payload = F.struct(
        F.date_format("timestamp", ISO_UTC).alias("timestamp"),
        F.col("event_type").alias("event_type"),
        F.col("bpm").cast("int").alias("bpm"),
        F.col("device_id").alias("device_id"))
    return events.select(
        "id",
        F.col("device_id").cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, target: str | None = None,
            kafka_options: dict | None = None) -> None:
    """Write messages to Kafka (all replicas acknowledge) or to a message folder."""
    if kafka_options:
        writer = messages.select("key", F.col("value").cast("binary").alias("value")).write
        writer = writer.format("kafka").option("kafka.acks", "all")
        for key, value in kafka_options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    store.write_version(messages, target)

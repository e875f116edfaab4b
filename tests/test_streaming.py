"""Heart-rate topic decoding, ingest with restarts, and streaming summaries."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from tidewell.plans import events_sql, streams
from tidewell.sources.tables import HEART_RATE_MESSAGES
from tidewell.streaming import decode, ingest, summaries

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _reject_constant(name):
    raise ValueError(name)


def python_decode(value):
    """(outcome, reason, fields) for one message value, with Python's JSON decoder."""
    if value is None:
        return "tombstone", None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", "not_utf8", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", "not_json", None
    if not isinstance(obj, dict):
        return "not_object", "not_object", None
    ts = obj.get("timestamp")
    ts_val = None
    if ts is not None:
        if not isinstance(ts, str):
            return "object", "bad_timestamp", None
        try:
            ts_val = dt.datetime.fromisoformat(ts.strip())
        except ValueError:
            return "object", "bad_timestamp", None
        if ts_val.tzinfo is None:
            ts_val = ts_val.replace(tzinfo=dt.timezone.utc)
        ts_val = int(ts_val.timestamp() * 1_000_000)
    bpm = obj.get("bpm")
    bpm_val = None
    if bpm is not None:
        if isinstance(bpm, bool):
            return "object", "bad_bpm", None
        if isinstance(bpm, (int, float)):
            bpm = repr(bpm)
        if not isinstance(bpm, str) or not NUMBER.match(bpm):
            return "object", "bad_bpm", None
        rounded = decimal.Decimal(NUMBER.match(bpm).group(1)).quantize(
            decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN)
        if not INT_MIN <= rounded <= INT_MAX:
            return "object", "bad_bpm", None
        bpm_val = int(rounded)

    def text_of(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    return "object", None, (ts_val, text_of(obj.get("event_type")), bpm_val,
                            text_of(obj.get("device_id")))


def _expected(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/heart_rate_messages.parquet").select(
        "partition", "offset", "value").collect()
    return {(r.partition, r.offset): python_decode(r.value) for r in rows}


@pytest.mark.parametrize("where", ["small", "odd"])
def test_decode_matches_python_decoder(spark, sf_small, odd_dir, where):
    data_dir = sf_small if where == "small" else odd_dir
    expected = _expected(spark, data_dir)
    got = {(r.partition, r.offset): r.outcome
           for r in streams.stream_decode(spark, data_dir).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    rejected = {(r.partition, r.offset): r.reason
                for r in streams.stream_rejects(spark, data_dir).collect()}
    assert rejected == {k: v[1] for k, v in expected.items() if v[1] is not None}


@pytest.mark.parametrize("where", ["small", "odd"])
def test_ingest_matches_python_decoder(spark, sf_small, odd_dir, where):
    data_dir = sf_small if where == "small" else odd_dir
    expected = {k: v[2] for k, v in _expected(spark, data_dir).items()
                if v[0] == "object" and v[1] is None}
    events = streams.heart_rate_ingest(spark, data_dir)
    rows = events.select("partition", "offset", "id", F.unix_micros("timestamp").alias("ts"),
                         "event_type", "bpm", "device_id").collect()
    got = {(r.partition, r.offset): (r.ts, r.event_type, r.bpm, r.device_id) for r in rows}
    assert got == expected
    ids = [r.id for r in rows]
    assert all(i > 0 for i in ids) and len(set(ids)) == len(ids)
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r.partition, []).append((r.offset, r.id))
    for pairs in by_partition.values():
        pairs.sort()
        assert all(a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


# Messages made up for the test: one device, offsets 0-10, covering every outcome.
FIXTURE_MESSAGES = [
    (0, b'{"timestamp": "2024-01-06T08:00:00Z", "event_type": "hr", "bpm": 70, "device_id": "d1"}'),
    (1, b'{bad'),
    (2, None),
    (3, b'[1]'),
    (4, b'{"timestamp": "2024-01-06T08:01:00Z", "event_type": "hr", "bpm": "75", "device_id": "d1"}'),
    (5, b'{}'),
    (6, b'{"timestamp": "2024-01-06T08:02:00Z", "bpm": "fast", "device_id": "d1"}'),
    (7, b'\xff'),
    (8, b'{"timestamp": "2024-01-01T00:00:00+02:00", "event_type": "hr", "bpm": 81.0, '
        b'"device_id": "d1"}'),
    (9, b'{"timestamp": "2024-01-06T08:04:00Z", "event_type": "hr", "device_id": "d1"}'),
    (10, b'{"bpm": 60} x'),
]


def _write_topic(spark, folder, messages, files):
    """Write made-up messages as several Parquet files of one topic partition."""
    rows = [(b"d1", v, "hr", 0, off, dt.datetime(2024, 1, 6, 9) + dt.timedelta(seconds=off), 0)
            for off, v in messages]
    per_file = math.ceil(len(rows) / files)
    for i in range(files):
        chunk = rows[i * per_file:(i + 1) * per_file]
        spark.createDataFrame(chunk, HEART_RATE_MESSAGES).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))
    return folder


def test_fixture_outcomes_and_summary(spark):
    folder = _write_topic(spark, tempfile.mkdtemp(prefix="topic-"), FIXTURE_MESSAGES, 1)
    paths = ingest.IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    ingest.start_ingest(ingest.read_topic(spark, os.path.join(folder, "*")), paths).awaitTermination()
    events = ingest.read_events(spark, paths).orderBy("offset").collect()
    assert [e.offset for e in events] == [0, 4, 5, 8, 9]
    assert [e.bpm for e in events] == [70, 75, None, 81, None]
    rejects = {r.offset: r.reason for r in ingest.read_rejects(spark, paths).collect()}
    assert rejects == {1: "not_json", 3: "not_object", 6: "bad_bpm", 7: "not_utf8",
                       10: "not_json"}
    log = ingest.read_events(spark, paths).drop("partition", "offset")
    from tidewell.operators import events as ev
    s = ev.last_n_summary(log).first()
    assert (s.status, s.event_count, s.avg_bpm, s.max_bpm, s.min_bpm) == ("ok", 5, 75.3, 81, 70)
    s2 = ev.last_n_summary(log, n=2).first()
    assert (s2.event_count, s2.avg_bpm) == (2, 81.0)
    stats = summaries.running_stats(decode.accepted(
        spark.read.parquet(os.path.join(folder, "*")))).collect()
    assert {r.device_id: (r.consumed, r.last_bpm) for r in stats} == {"d1": (4, 81), None: (1, 0)}


def test_restart_equals_uninterrupted_run(spark, sf_small):
    messages = [(r.offset, r.value) for r in spark.read.parquet(
        f"{sf_small}/heart_rate_messages.parquet").where("partition = 0")
        .orderBy("offset").limit(3000).collect()]
    folder = _write_topic(spark, tempfile.mkdtemp(prefix="topic-"), messages, 6)
    source = os.path.join(folder, "*")

    whole = ingest.IngestPaths(tempfile.mkdtemp(prefix="whole-"))
    ingest.start_ingest(ingest.read_topic(spark, source, 1), whole).awaitTermination()

    restarted = ingest.IngestPaths(tempfile.mkdtemp(prefix="restart-"))
    first = ingest.start_ingest(ingest.read_topic(spark, source, 1), restarted,
                                available_now=False, interval="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress is None
                                      or first.lastProgress.get("batchId", -1) < 1):
        time.sleep(0.2)
    first.stop()
    ingest.start_ingest(ingest.read_topic(spark, source, 1), restarted).awaitTermination()

    cols = ["partition", "offset", "timestamp", "event_type", "bpm", "device_id"]
    a = ingest.read_events(spark, whole)
    b = ingest.read_events(spark, restarted)
    assert spark_rows(a.select(cols)) == spark_rows(b.select(cols))
    assert b.select("id").distinct().count() == b.count()
    assert spark_rows(ingest.read_rejects(spark, whole)) == spark_rows(
        ingest.read_rejects(spark, restarted))


@pytest.mark.parametrize("where", ["small", "odd"])
def test_running_stats_matches_python(spark, sf_small, odd_dir, where):
    data_dir = sf_small if where == "small" else odd_dir
    expected = {}
    rows = spark.read.parquet(f"{data_dir}/heart_rate_messages.parquet").select(
        "partition", "offset", "value").orderBy("partition", "offset").collect()
    for r in rows:
        outcome, reason, fields = python_decode(r.value)
        if outcome != "object" or reason is not None:
            continue
        device, bpm = fields[3], fields[2]
        consumed, last = expected.get(device, (0, 0))
        expected[device] = (consumed + 1, bpm if bpm is not None else last)
    got = {r.device_id: (r.consumed, r.last_bpm)
           for r in streams.stream_running_stats(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("where", ["small", "odd"])
def test_last_n_per_device_matches_sql(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert_same(streams.stream_last_n_summary(spark, data_dir), con,
                events_sql.STREAM_LAST_N_SUMMARY_SQL)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_summary_refresh_matches_sql_then_skips(spark, sf_small, odd_dir, duck_small, duck_odd,
                                                where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert_same(streams.streaming_summary_refresh(spark, data_dir), con,
                events_sql.STREAMING_SUMMARY_REFRESH_SQL)
    log = spark.read.parquet(f"{data_dir}/hr_event_log.parquet")
    cursor_dir = tempfile.mkdtemp(prefix="cursor-")
    first = summaries.refresh_summary(log, cursor_dir, tempfile.mkdtemp(prefix="s-")).first()
    second = summaries.refresh_summary(log, cursor_dir, tempfile.mkdtemp(prefix="s-")).first()
    assert first.status == "run" and second.status == "skip"
    assert summaries.read_cursor(spark, cursor_dir) == first.last_id


def test_publish_round_trip(spark, sf_small):
    published = streams.stream_publish_json(spark, sf_small)
    log = spark.read.parquet(f"{sf_small}/hr_event_log.parquet")
    as_messages = published.select(
        F.lit(0).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.col("value").cast("binary").alias("value"))
    decoded = decode.accepted(as_messages).select(
        F.col("offset").alias("id"), "timestamp", "event_type", "bpm", "device_id")
    assert spark_rows(decoded) == spark_rows(
        log.select("id", "timestamp", "event_type", "bpm", "device_id"))
    keys = published.join(log, "id").where(
        ~F.col("key").eqNullSafe(F.col("device_id").cast("binary"))).count()
    assert keys == 0


@pytest.mark.parametrize("where", ["small", "odd"])
def test_message_lateness_matches_python(spark, sf_small, odd_dir, where):
    from tidewell.plans import events as event_jobs
    data_dir = sf_small if where == "small" else odd_dir
    rows = spark.read.parquet(f"{data_dir}/heart_rate_messages.parquet").select(
        "value", F.unix_micros("timestamp").alias("broker")).collect()
    expected = {}
    for r in rows:
        outcome, reason, fields = python_decode(r.value)
        if outcome != "object" or reason is not None:
            continue
        delay = None if fields[0] is None else (r.broker - fields[0]) / 1e6
        n, late, worst = expected.get(fields[3], (0, 0, None))
        worst = delay if worst is None or (delay is not None and delay > worst) else worst
        expected[fields[3]] = (n + 1, late + (delay is not None and delay > 3600), worst)
    got = {r.device_id: (r.messages, r.late_messages, r.max_delay_seconds)
           for r in event_jobs.message_lateness(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for device, (n, late, worst) in expected.items():
        assert got[device][:2] == (n, late)
        assert (worst is None and got[device][2] is None) or math.isclose(got[device][2], worst)


def test_last_n_state_survives_restart(spark, sf_small):
    from tidewell.operators import events as ops
    from tidewell.sources.tables import HR_EVENT_LOG
    log = spark.read.parquet(f"{sf_small}/hr_event_log.parquet")
    folder = tempfile.mkdtemp(prefix="log-")
    rows = log.orderBy("id").collect()
    step = math.ceil(len(rows) / 4)
    for i in range(4):
        spark.createDataFrame(rows[i * step:(i + 1) * step], HR_EVENT_LOG).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{i}"))
    out = tempfile.mkdtemp(prefix="lastn-")
    table, checkpoint = os.path.join(out, "t"), os.path.join(out, "c")

    def stream():
        return ingest.read_files(spark, os.path.join(folder, "*"), HR_EVENT_LOG, 1)

    first = summaries.start_last_n_per_device(stream(), table, checkpoint, available_now=False,
                                              interval="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress is None
                                      or first.lastProgress.get("batchId", -1) < 1):
        time.sleep(0.2)
    first.stop()
    summaries.start_last_n_per_device(stream(), table, checkpoint).awaitTermination()
    got = summaries.last_n_device_summary(spark, table)
    assert spark_rows(got) == spark_rows(ops.last_n_per_device(log))


def test_each_task_sends_at_most_n_rows_of_a_device():
    import pyarrow as pa
    # Ids above 2**53, which floating point numbers cannot tell apart.
    ids = [(1 << 60) + i for i in range(1000)]
    rows = pa.table({"device_id": [None if i % 7 == 0 else f"d{i % 3 // 2}" for i in range(1000)],
                     "id": ids})
    kept = pa.Table.from_batches(
        summaries.latest_of_each_device(5, least=40)(iter(rows.to_batches(max_chunksize=30))))
    expected = {}
    for row in rows.to_pylist():
        expected.setdefault(row["device_id"], []).append(row["id"])
    got = {}
    for row in kept.to_pylist():
        got.setdefault(row["device_id"], []).append(row["id"])
    assert {d: sorted(v) for d, v in got.items()} == {d: sorted(v)[-5:] for d, v in expected.items()}
    assert list(summaries.latest_of_each_device(5)(iter([]))) == []


def test_backlog_is_drained_in_bounded_batches(spark):
    folder = _write_topic(spark, tempfile.mkdtemp(prefix="topic-"), FIXTURE_MESSAGES, 4)
    paths = ingest.IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    source = ingest.read_files(spark, os.path.join(folder, "*"), HEART_RATE_MESSAGES,
                               max_bytes_per_trigger=1)
    ingest.start_ingest(source, paths).awaitTermination()
    batches = spark.read.parquet(paths.messages).select("batch_id").distinct().count()
    assert batches == 4
    assert ingest.read_events(spark, paths).count() == 5


def test_ingest_of_an_empty_topic_creates_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="empty-topic-")
    spark.createDataFrame([], HEART_RATE_MESSAGES).write.parquet(os.path.join(folder, "part-0"))
    paths = ingest.IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    ingest.start_ingest(ingest.read_topic(spark, os.path.join(folder, "*")), paths) \
        .awaitTermination()
    assert ingest.read_events(spark, paths).count() == 0
    assert ingest.read_rejects(spark, paths).count() == 0


def test_running_stats_across_batches_and_restart(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/heart_rate_messages.parquet").where(
        "partition = 1").orderBy("offset").limit(2000).collect()
    folder = _write_topic(spark, tempfile.mkdtemp(prefix="topic-"),
                          [(r.offset, r.value) for r in rows], 4)
    expected = {}
    for r in rows:
        outcome, reason, fields = python_decode(r.value)
        if outcome == "object" and reason is None:
            n, last = expected.get(fields[3], (0, 0))
            expected[fields[3]] = (n + 1, fields[2] if fields[2] is not None else last)
    out = tempfile.mkdtemp(prefix="stats-")
    table, checkpoint = os.path.join(out, "t"), os.path.join(out, "c")

    def accepted():
        return decode.accepted(ingest.read_topic(spark, os.path.join(folder, "*"), 1))

    first = summaries.start_running_stats(accepted(), table, checkpoint, available_now=False,
                                          interval="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress is None
                                      or first.lastProgress.get("batchId", -1) < 1):
        time.sleep(0.2)
    first.stop()
    summaries.start_running_stats(accepted(), table, checkpoint).awaitTermination()
    got = {r.device_id: (r.consumed, r.last_bpm)
           for r in summaries.read_running_stats(spark, table).collect()}
    assert got == expected


def test_summary_refresh_over_several_batches_equals_batch(spark, sf_small, duck_small):
    from tidewell.sources.tables import HR_EVENT_LOG
    log = spark.read.parquet(f"{sf_small}/hr_event_log.parquet")
    folder = tempfile.mkdtemp(prefix="log-")
    rows = log.orderBy("id").collect()
    step = math.ceil(len(rows) / 3)
    for i in range(3):
        spark.createDataFrame(rows[i * step:(i + 1) * step], HR_EVENT_LOG).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{i}"))
    out = tempfile.mkdtemp(prefix="refresh-")
    summaries.start_summary_refresh(
        ingest.read_files(spark, os.path.join(folder, "*"), HR_EVENT_LOG, 1),
        os.path.join(out, "w"), os.path.join(out, "c"), os.path.join(out, "s"),
        os.path.join(out, "k")).awaitTermination()
    from tidewell.sources import store
    got = store.read_current(spark, os.path.join(out, "s"))
    # The last refresh covers the ids after the cursor left by the second batch.
    previous = max(r.id for r in rows[:2 * step])
    first = got.first()
    assert (first.first_id, first.new_count) == (previous + 1, first.last_id - previous)
    stats = ("status", "last_id", "run_key", "event_count", "avg_bpm", "max_bpm", "min_bpm",
             "earliest", "latest")
    assert_same(got.select(*stats), duck_small,
                f"SELECT {', '.join(stats)} FROM ({events_sql.STREAMING_SUMMARY_REFRESH_SQL})")
    assert summaries.read_cursor(spark, os.path.join(out, "c")) == max(r.id for r in rows)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_device_gaps_match_brute_force(spark, sf_small, odd_dir, where):
    from tidewell.plans import events as event_jobs
    data_dir = sf_small if where == "small" else odd_dir
    rows = spark.read.parquet(f"{data_dir}/hr_event_log.parquet").select(
        "device_id", F.unix_micros("timestamp").alias("ts")).where("ts IS NOT NULL").collect()
    by_device = {}
    for r in rows:
        by_device.setdefault(r.device_id, []).append(r.ts)
    expected = set()
    for device, stamps in by_device.items():
        stamps.sort()
        for a, b in zip(stamps, stamps[1:]):
            if (b - a) / 1e6 > 3600:
                expected.add((device, a, b))
    got = {(r.device_id, r.s, r.e) for r in event_jobs.device_gap_report(spark, data_dir).select(
        "device_id", F.unix_micros("gap_start").alias("s"), F.unix_micros("gap_end").alias("e"))
        .collect()}
    assert got == expected and expected

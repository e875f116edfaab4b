"""Streams over folders named in several ways, ids across batches, and accepted times."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tidewell.sources.tables import HEART_RATE_MESSAGES
from tidewell.streaming import decode, ingest


def messages(spark, rows):
    """Made-up heart-rate messages from (partition, offset, timestamp text)."""
    made = [(p, o, f'{{"timestamp": "{t}", "bpm": 70, "device_id": "d"}}') for p, o, t in rows]
    frame = spark.createDataFrame(made, "partition int, offset bigint, text string")
    columns = {"value": F.encode("text", "UTF-8"), "partition": F.col("partition"), "offset": F.col("offset")}
    return frame.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in HEART_RATE_MESSAGES.fields])


def drained(spark, source, root):
    paths = ingest.IngestPaths(root)
    ingest.start_ingest(ingest.read_topic(spark, source), paths).awaitTermination()
    return ingest.read_events(spark, paths)


def test_file_folder_and_uri_give_the_same_events(spark, tmp_path):
    folder = str(tmp_path / "topic.parquet")
    messages(spark, [(0, i, "2024-01-06T10:00:00Z") for i in range(20)]).coalesce(1).write.parquet(folder)
    name = next(n for n in os.listdir(folder) if n.startswith("part-"))
    sources = [folder, f"file://{folder}", os.path.join(folder, name), f"file://{folder}/{name}"]
    for i, source in enumerate(sources):
        assert drained(spark, source, str(tmp_path / f"out{i}")).count() == 20
    with pytest.raises(FileNotFoundError):
        ingest.read_topic(spark, str(tmp_path / "missing.parquet"))


def test_ids_rise_from_batch_to_batch_over_uneven_partitions(spark, tmp_path):
    folder, root = str(tmp_path / "topic"), str(tmp_path / "out")
    when = "2024-01-06T10:00:00Z"
    first = [(0, i, when) for i in range(5_000_000, 5_000_030)] + [(9000, i, when) for i in range(7)]
    messages(spark, first).write.parquet(folder)
    before = {(r.partition, r.offset): r.id for r in drained(spark, folder, root).collect()}
    time.sleep(1.1)
    messages(spark, [(9000, i, when) for i in range(7, 12)]).write.mode("append").parquet(folder)
    after = {(r.partition, r.offset): r.id for r in drained(spark, folder, root).collect()}
    assert len(before) == 37 and len(after) == 42 and before.items() <= after.items()
    assert min(i for place, i in after.items() if place not in before) > max(before.values())
    assert len(set(after.values())) == 42
    for partition in (0, 9000):
        ids = [i for (p, _), i in sorted(after.items()) if p == partition]
        assert ids == sorted(ids)


def test_only_full_date_times_are_accepted(spark):
    good = ["2024-01-06T10:00:00Z", "2024-01-06T10:00:00.123+02:00", "2024-01-06 10:00:00"]
    bad = ["12:30", "8:5", "2024-1-6", "2024-01-06T10:00:00 Europe/Paris", "2024-13-06T10:00:00Z", ""]
    rows = messages(spark, [(0, i, t) for i, t in enumerate(good + bad)])
    reasons = {r.offset: r.reason for r in decode.typed_messages(rows).collect()}
    assert [reasons[i] for i in range(len(good))] == [None] * len(good)
    assert {reasons[i] for i in range(len(good), len(good + bad))} == {decode.BAD_TIMESTAMP}

"""Tables of many batches, and the chain from the topic to each partition's summary."""

from __future__ import annotations

import os
import statistics
import tempfile
import time

from pyspark.sql import functions as F

from oracle import spark_rows
from tidewell.plans import streams
from tidewell.sources import batches
from tidewell.streaming import chain, decode, ingest


def test_many_batches_stay_in_few_folders(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    root = tempfile.mkdtemp(prefix="batches-")

    def rows(batch):
        return spark.createDataFrame([(batch, batch % 2 == 0)], "value long, even boolean").coalesce(1)

    table = batches.BatchTable(spark, root, "value long, even boolean", ("even",))
    assert table.folders() == [] and table.read().count() == 0
    for batch in range(14):
        table.append(rows(batch), batch)
        assert [r.value for r in table.read().orderBy("value").collect()] == list(range(batch + 1))
    assert [f[:3] for f in table.folders()] == [(0, 8, 2), (9, 11, 1), (12, 12, 0), (13, 13, 0)]
    assert len(os.listdir(root)) < 14
    # A batch that comes again, also from a new writer, changes nothing.
    again = batches.BatchTable(spark, root, "value long, even boolean", ("even",))
    for batch in (3, 13):
        again.append(rows(100), batch)
    assert again.read().count() == 14
    assert {r.value for r in again.read(since=12).collect()} == {12, 13}
    # A merge that was not committed doesn't count.
    os.makedirs(os.path.join(root, "batches=000000000000-000000000013-3"))
    assert again.read().count() == 14


def test_merges_can_combine_rows(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    table = batches.BatchTable(spark, tempfile.mkdtemp(prefix="batches-"), "value long",
                               combine=lambda rows: rows.agg(F.max("value").alias("value")))
    for batch in range(4):
        table.append(spark.range(batch, batch + 5).toDF("value"), batch)
    assert [r.value for r in table.read().collect()] == [7]


def plain_summary(accepted, n):
    """Statistics of the n highest offsets of each partition, from accepted rows."""
    found = {}
    for partition in {r.partition for r in accepted}:
        window = sorted((r for r in accepted if r.partition == partition), key=lambda r: -r.offset)[:n]
        bpm = [r.bpm for r in window if r.bpm is not None]
        times = [r.timestamp for r in window if r.timestamp is not None]
        found[partition] = (len(window), statistics.fmean(bpm) if bpm else None, max(bpm, default=None),
                            min(bpm, default=None), min(times, default=None), max(times, default=None))
    return found


def test_resumed_runs_equal_one_run(spark, sf_small):
    messages = spark.read.parquet(f"{sf_small}/heart_rate_messages.parquet")
    topic, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="chain-")
    state_dir, paths = os.path.join(root, "summaries"), ingest.IngestPaths(root)
    assert chain.refresh(spark, paths, state_dir) is False
    # Partition 1 only starts in the second run; offsets arrive in order.
    parts = [F.col("offset") % 2 < 0, (F.col("partition") != 1), (F.col("partition") == 1)]
    half = messages.groupBy("partition").agg(F.expr("percentile_approx(offset, 0.5)").alias("half"))
    messages = messages.join(half, "partition")
    late = F.col("offset") > F.col("half")
    cursors = []
    for wanted in (parts[1] & ~late, parts[2] & ~late, late, parts[0]):
        messages.where(wanted).drop("half").select(*spark.read.parquet(
            f"{sf_small}/heart_rate_messages.parquet").columns).coalesce(2).write.mode("append").parquet(f"{topic}/t.parquet")
        found = chain.run(ingest.read_topic(spark, f"{topic}/t.parquet"), root)
        cursors.append(chain.read_state(spark, state_dir).agg(F.max("last_id")).first()[0])
        assert chain.refresh(spark, paths, state_dir) is False
        time.sleep(1.1)
    assert cursors[0] < cursors[1] < cursors[2] == cursors[3]
    assert spark_rows(found) == spark_rows(streams.heart_rate_end_to_end(spark, sf_small))
    accepted = decode.accepted(messages.drop("half")).collect()
    expected = plain_summary(accepted, 100)
    tombstones = {r.partition: r.n for r in messages.groupBy("partition").agg(F.count_if(F.col("value").isNull()).alias("n")).collect()}
    rejects = [r.partition for r in decode.rejects(messages.drop("half")).collect()]
    for row in found.collect():
        count, mean, *rest = expected[row.partition]
        assert (row.event_count, row.max_bpm, row.min_bpm, row.earliest, row.latest) == (count, *rest)
        assert abs(row.avg_bpm - mean) <= 0.05 + 1e-9
        assert row.accepted == sum(r.partition == row.partition for r in accepted)
        assert (row.rejected, row.tombstones) == (rejects.count(row.partition), tombstones[row.partition])


def test_partitions_without_events_have_empty_windows(spark):
    state = spark.createDataFrame([(3, 0, 1, 2, 9, None)], chain.STATE_SCHEMA)
    assert tuple(chain.partition_summaries(state).first()) == (3, 0, 1, 2, 0, None, None, None, None, None)

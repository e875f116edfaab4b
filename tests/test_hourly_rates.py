"""Live hourly heart rates: late and resent readings, stops, and the resting rate beside them."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from tidewell.plans import streams
from tidewell.plans.common import Raw
from tidewell.sources.tables import HEART_RATE_MESSAGES
from tidewell.streaming import decode, hourly, ingest


@pytest.mark.parametrize("where", ["small", "odd"])
def test_equals_plain_computation(spark, sf_small, odd_dir, where):
    data_dir = sf_small if where == "small" else odd_dir
    raw = Raw(spark, data_dir)
    readings = {(r.device_id, r.hour, r.timestamp, r.bpm) for r in decode.accepted(raw.table("heart_rate_messages"))
                .withColumn("hour", F.date_trunc("hour", "timestamp")).collect()
                if None not in (r.device_id, r.timestamp, r.bpm)}
    by_hour = defaultdict(list)
    for device, hour, _, bpm in readings:
        by_hour[device, hour].append(bpm)
    rates = defaultdict(list)
    for r in raw.longest_sleep().where("hr_lowest is not null").collect():
        rates[r.subject_id].append((r.day, r.hr_lowest))
    expected = {}
    for s in raw.table("subjects").collect():
        for (device, hour), bpm in by_hour.items():
            if device == s.device_id:
                resting = max((x for x in rates[s.subject_id] if x[0] <= hour.date()), default=(None, None))[1]
                average = sum(bpm) / len(bpm)
                expected[s.subject_id, hour] = (len(bpm), average, min(bpm), max(bpm), resting,
                                                None if resting is None else average - resting)
    found = {(r.subject_id, r.hour_start): tuple(r)[2:] for r in streams.live_heart_rate_vs_resting(spark, data_dir).collect()}
    assert found == expected and len(found) > 10


def test_batches_order_and_resent_messages_change_nothing(spark, sf_tiny):
    messages = spark.read.schema(HEART_RATE_MESSAGES).parquet(f"{sf_tiny}/heart_rate_messages.parquet")
    whole = hourly.HourlyRates(spark, tempfile.mkdtemp(prefix="hours-"))
    topic = tempfile.mkdtemp(prefix="topic-")
    messages.coalesce(1).write.mode("append").parquet(topic)
    whole.start(ingest.read_topic(spark, topic)).awaitTermination()
    # The same messages in twelve batches of mixed hours, some of them twice, with a stop halfway.
    parts = hourly.HourlyRates(spark, tempfile.mkdtemp(prefix="hours-"))
    topic = tempfile.mkdtemp(prefix="topic-")
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(12))
    for run in (range(5), range(5, 12)):
        for i in run:
            messages.where(part.isin(i, 3)).coalesce(1).write.mode("append").parquet(topic)
        parts.start(ingest.read_topic(spark, topic, max_files_per_trigger=1)).awaitTermination()
    assert spark_rows(parts.read()) == spark_rows(whole.read())
    # Small batches have been merged.
    folders = [f for f in os.listdir(os.path.join(parts.root, "hours")) if f.endswith("-1")]
    assert len(folders) == 1


def test_a_replay_after_a_stop_between_the_two_tables(spark, sf_tiny):
    messages = spark.read.schema(HEART_RATE_MESSAGES).parquet(f"{sf_tiny}/heart_rate_messages.parquet")
    rates = hourly.HourlyRates(spark, tempfile.mkdtemp(prefix="hours-"))
    readings, hours = rates._tables()

    class Stopped(Exception):
        pass

    class Broken:
        def append(self, rows, batch_id):
            raise Stopped

    with pytest.raises(Stopped):
        hourly.take(messages, 0, readings, Broken())
    hourly.take(messages, 0, readings, hours)
    assert rates.read().agg(F.sum("readings")).first()[0] == readings.read().count() > 0

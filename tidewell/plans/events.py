"""Jobs over the heart-rate event log and the consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import events
from tidewell.plans.common import Raw


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).table("hr_event_log")


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of ingested events and their mean bpm."""
    return events.event_totals(_log(spark, data_dir))


def last_n_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recently ingested events."""
    return events.last_n_events(_log(spark, data_dir))


def last_n_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over the 100 most recently ingested events."""
    return events.last_n_summary(_log(spark, data_dir))


def new_since_cursor(spark: SparkSession, data_dir: str, cursor: int = 0) -> DataFrame:
    """The id range ingested after the cursor."""
    return events.new_since_cursor(_log(spark, data_dir), cursor)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread messages per consumer group and topic."""
    return events.consumer_lag(Raw(spark, data_dir).table("topic_offsets"))


def approx_device_bpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile bpm per device."""
    return events.approx_device_bpm_quantiles(_log(spark, data_dir))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per day."""
    return events.approx_daily_active_devices(_log(spark, data_dir))


def hourly_bpm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum bpm per device and hour of day."""
    return events.hourly_bpm_profile(_log(spark, data_dir))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving heart-rate messages per device (broker time after event time)."""
    from tidewell.functions.rows import spread
    from tidewell.streaming import decode
    messages = spread(Raw(spark, data_dir).table("heart_rate_messages"))
    return events.message_lateness(decode.accepted_with_broker_time(messages))


def device_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than an hour between a device's consecutive heart-rate events."""
    return events.device_gaps(_log(spark, data_dir))

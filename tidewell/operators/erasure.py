"""Erase what is stored about people who have withdrawn.

Rows about a person are found by their id, readings by the device.  A device that someone
who stays also has is kept with its readings.  Each table is written anew; the caller then
retires the old ones, as nothing here deletes a table that was handed in.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.sources import store
from tidewell.streaming import decode

BY_SUBJECT = ("subjects", "sleep_records", "activity_records", "weather_observations", "repo_events",
              "api_responses")
TABLES = (*BY_SUBJECT, "hr_event_log", "heart_rate_messages")


def erase(tables: Mapping[str, DataFrame], folder: str, status: str = "withdrawn") -> dict[str, DataFrame]:
    """The tables without the rows of people with this ``status``, written under ``folder``.

    Who and which devices go is written first, so that Spark can split the joins where one
    person or device holds much of a table.
    """
    def put(name: str, rows: DataFrame) -> DataFrame:
        return store.replace(rows, os.path.join(folder, name))

    def without(rows: DataFrame, gone: DataFrame, column: str) -> DataFrame:
        return rows.join(gone, column, "left_anti").select(*rows.columns)

    subjects = tables["subjects"]
    people = put("erased_subjects", subjects.where(F.col("status") == status).select("subject_id").distinct())
    theirs = subjects.join(people, "subject_id", "left_semi").select("device_id").distinct()
    devices = put("erased_devices", without(theirs.where(F.col("device_id").isNotNull()),
                                            without(subjects, people, "subject_id").select("device_id"), "device_id"))
    kept = {name: put(name, without(tables[name], people, "subject_id")) for name in BY_SUBJECT}
    kept["hr_event_log"] = put("hr_event_log", without(tables["hr_event_log"], devices, "device_id"))

    messages = tables["heart_rate_messages"]
    keyed = without(messages, devices.select(F.col("device_id").cast("binary").alias("key")), "key")
    named = decode.with_typed_fields(decode.with_decoded(keyed))
    kept["heart_rate_messages"] = put("heart_rate_messages",
                                      without(named, devices, "device_id").select(*messages.columns))
    return kept


def report(tables: Mapping[str, DataFrame], kept: Mapping[str, DataFrame]) -> DataFrame:
    """Rows erased and kept for each table; both are counted from the files' own statistics."""
    rows = []
    for name in TABLES:
        left = kept[name].count()
        rows.append((name, tables[name].count() - left, left))
    return kept["subjects"].sparkSession.createDataFrame(
        rows, "table_name string, rows_erased bigint, rows_kept bigint")

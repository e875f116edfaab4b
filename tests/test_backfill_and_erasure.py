"""Rebuilding a range of days of the marts, and erasing people who have withdrawn."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from tidewell.operators import erasure, marts
from tidewell.plans import builds, builds_sql
from tidewell.plans.common import Raw
from tidewell.streaming import decode


@pytest.mark.parametrize("where", ["small", "odd"])
def test_backfill_equals_reference_sql(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert assert_same(builds.mart_day_backfill(spark, data_dir), con, builds_sql.MART_DAY_BACKFILL_SQL) > 0


def test_erasure_by_person_and_device(spark, sf_small):
    raw = Raw(spark, sf_small)
    tables = {name: raw.table(name) for name in erasure.TABLES}
    worn = tables["subjects"].where("device_id is not null")
    gone = worn.join(tables["api_responses"], "subject_id", "left_semi").orderBy("subject_id").first()
    stays, shared = worn.where(F.col("subject_id") != gone.subject_id).orderBy("subject_id").take(2)
    # Made up for the test: one person withdraws, and so does one whose device somebody else has, too.
    own = F.when(F.col("subject_id") == shared.subject_id, stays.device_id).otherwise(F.col("device_id"))
    status = F.when(F.col("subject_id").isin(gone.subject_id, shared.subject_id), "withdrawn").otherwise(F.col("status"))
    tables["subjects"] = tables["subjects"].withColumn("device_id", own).withColumn("status", status)
    kept = erasure.erase(tables, tempfile.mkdtemp(prefix="erased-"))
    report = {r.table_name: r for r in erasure.report(tables, kept).collect()}
    assert set(report) == set(tables)
    for name, table in tables.items():
        rows = table
        if name in erasure.BY_SUBJECT:
            left = table.where(~F.col("subject_id").isin(gone.subject_id, shared.subject_id))
        elif name == "hr_event_log":
            left = table.where(~F.col("device_id").eqNullSafe(gone.device_id))
        else:
            rows = decode.with_typed_fields(decode.with_decoded(table))
            theirs = (F.col("key").eqNullSafe(F.lit(gone.device_id).cast("binary"))
                      | F.col("device_id").eqNullSafe(gone.device_id))
            left = rows.where(~theirs).select(*table.columns)
        assert kept[name].schema == table.schema
        assert spark_rows(kept[name]) == spark_rows(left), name
        assert report[name].rows_erased + report[name].rows_kept == table.count()
        assert report[name].rows_erased > 0, name
    again = erasure.report(kept, erasure.erase(kept, tempfile.mkdtemp(prefix="erased-")))
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_erasure_job_reports_every_table(spark, odd_dir):
    rows = builds.withdrawn_subject_erasure(spark, odd_dir).collect()
    assert [(r.table_name, r.rows_erased) for r in rows] == [(name, 0) for name in erasure.TABLES]

"""Quality by day: reference SQL, and a history in which only the checked days change."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from tidewell.operators.quality import Suite
from tidewell.plans import quality, quality_sql


@pytest.mark.parametrize("where", ["small", "odd"])
def test_equals_reference_sql_and_whole_table_checks(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    found = quality.quality_over_time(spark, data_dir)
    assert assert_same(found, con, quality_sql.QUALITY_OVER_TIME_SQL) > 0
    totals = found.groupBy("suite", "rule", "column_name").agg(F.sum("checked"), F.sum("unexpected"))
    nulls = quality.expect_not_null(spark, data_dir).select(
        "suite", F.lit("not_null"), "column_name", "element_count", "unexpected_count")
    ranges = quality.expect_between_mostly(spark, data_dir).select(
        "suite", F.lit("between"), "column_name", "evaluated", F.col("evaluated") - F.col("in_range"))
    assert spark_rows(totals) == spark_rows(nulls.union(ranges))
    again = quality.quality_over_time(spark, data_dir, dt.date(2025, 10, 1), dt.date(2025, 10, 7))
    assert spark_rows(again) == spark_rows(found)

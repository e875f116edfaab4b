"""Sleep drivers, recovery cycles and heart rate beside the mart, against plain computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidewell.operators import drivers, marts
from tidewell.plans import reports, reports_sql, wellness, wellness_sql


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [(wellness.wellness_with_heart_rate, wellness_sql.WELLNESS_WITH_HEART_RATE_SQL),
                                     (reports.work_recovery_cycles, reports_sql.WORK_RECOVERY_CYCLES_SQL)],
                         ids=["heart rate", "cycles"])
def test_equals_reference_sql(spark, sf_small, odd_dir, duck_small, duck_odd, where, job, sql):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert_same(job(spark, data_dir), con, sql)


def test_regression_equals_least_squares(spark, sf_small):
    daily = wellness.daily_wellness_activity(spark, sf_small)
    found = {r.predictor: r for r in drivers.within_subject_regression(daily).collect()}
    names = ["sleep_score", *drivers.PREDICTORS]
    rows = daily.toPandas().dropna(subset=names)
    values = rows[names].astype(float)
    centred = (values - values.groupby(rows.subject_id).transform("mean")).to_numpy()
    y, x = centred[:, 0], centred[:, 1:]
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    subjects = rows.subject_id.nunique()
    variance = ((y - x @ slopes) ** 2).sum() / (len(rows) - subjects - 4)
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    for i, name in enumerate(drivers.PREDICTORS):
        row = found[name]
        assert (row.n, row.subjects) == (len(rows), subjects)
        assert np.allclose([row.coefficient, row.std_error, row.t_stat], [slopes[i], errors[i], slopes[i] / errors[i]])
    # Differences between people play no part.
    one = rows.subject_id.iloc[0]
    shifted = daily.withColumn("sleep_score", F.col("sleep_score") + F.when(F.col("subject_id") == one, 30).otherwise(0))
    for row in drivers.within_subject_regression(shifted).collect():
        assert np.isclose(row.coefficient, found[row.predictor].coefficient, rtol=1e-6)


def test_undetermined_regressions_have_no_slopes(spark):
    schema = "subject_id long, sleep_score double, temp_f double, humidity double, commit_count long, steps int"
    rows = [(1, float(i % 5), float(i), float(i * i % 7), i % 3, 2 * i) for i in range(12)]
    for table, n in ((rows, 12), (rows[:5], 5), ([], 0), ([(1, float("inf"), 1.0, 1.0, 1, 1)], 0)):
        found = drivers.within_subject_regression(spark.createDataFrame(table, schema)).collect()
        assert len(found) == 4 and {(r.n, r.coefficient, r.std_error, r.t_stat) for r in found} == {(n, None, None, None)}


def test_cycles_keep_all_commits_and_split_at_rest(spark):
    def day(n):
        return dt.date(2025, 6, n)
    counts = spark.createDataFrame([(1, day(n), 2) for n in (3, 4, 8)] + [(2, day(5), 1), (2, None, 9)],
                                   "subject_id long, day date, commit_count long")
    daily = spark.createDataFrame([(1, day(2), 10.0), (1, day(3), 60.0), (1, day(4), None), (1, day(5), 80.0),
                                   (1, day(7), 90.0), (1, day(9), 50.0)], "subject_id long, day date, sleep_score double")
    found = drivers.work_recovery_cycles(counts, daily).orderBy("subject_id", "work_start").collect()
    assert [tuple(r) for r in found] == [(1, day(3), day(4), 2, 4, 3, 60.0, 85.0), (1, day(8), day(8), 1, 2, None, None, None),
                                         (2, day(5), day(5), 1, 1, None, None, None)]


def test_a_device_worn_by_two_people_counts_for_both(spark):
    day = dt.date(2025, 6, 3)
    daily = spark.createDataFrame([(1, day), (2, day), (3, day)], "subject_id long, day date")
    subjects = spark.createDataFrame([(1, "ring"), (2, "ring"), (2, "spare"), (2, "ring"), (3, None)],
                                     "subject_id long, device_id string")
    at = dt.datetime(2025, 6, 3, 23, 59)
    events = spark.createDataFrame([("ring", at, 60), ("ring", at, 0), ("ring", at, None), ("ring", None, 70), (None, at, 50),
                                    ("spare", at, 90), ("ring", at + dt.timedelta(minutes=2), 99)],
                                   "device_id string, timestamp timestamp, bpm int")
    found = marts.with_heart_rate(daily, subjects, events).orderBy("subject_id").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 30.0, 0, 60), (3, 50.0, 0, 90), (0, None, None, None)]

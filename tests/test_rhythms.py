"""Late pushes and weekly rhythms: reference SQL, clock changes, and what makes a grouping right."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from oracle import assert_same
from tidewell.operators import rhythms
from tidewell.plans import reports, reports_sql


@pytest.mark.parametrize("where", ["small", "odd"])
def test_late_pushes_equal_reference_sql(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert assert_same(reports.late_pushes_and_sleep(spark, data_dir), con, reports_sql.LATE_PUSHES_AND_SLEEP_SQL) > 5


def test_evenings_by_local_clock(spark):
    # Made-up pushes around the edges of an evening and the end of summer time in Berlin.
    pushes = [(1, "2025-10-25T09:59:59Z"), (1, "2025-10-25T10:00:00Z"),  # 11:59:59 and 12:00 on the clock
              (1, "2025-10-26T02:30:00+02:00"), (1, "2025-10-26T01:10:00"),  # 02:30, then 02:10 an hour later
              (1, "2025-10-26T05:00:00Z"),  # 06:00: no evening's
              (2, "2025-10-26T05:59:59.999Z"), (2, "2025-10-27T12:00:00Z"), (2, None), (2, "yesterday"), (2, "2025-10-28")]
    events = spark.createDataFrame([(s, "PushEvent", at) for s, at in pushes] + [(1, "WatchEvent", "2025-10-26T03:00:00Z")],
                                   "subject_id long, type string, created_at string")
    zones = spark.createDataFrame([(1, "Europe/Berlin"), (2, "UTC")], "subject_id long, time_zone string")
    found = {(r.subject_id, str(r.day), r.last_push_hour) for r in rhythms.last_evening_pushes(events, zones).collect()}
    assert found == {(1, "2025-10-26", 2), (2, "2025-10-26", 5), (2, "2025-10-28", 12)}


def grouping(df):
    rows = df.collect()
    values = np.array([[*r.sleep_by_weekday, *r.work_by_weekday] for r in rows])
    spread = values.std(axis=0)
    spread[values.min(axis=0) == values.max(axis=0)] = np.inf
    scaled = (values - values.mean(axis=0)) / spread
    groups = np.array([r.group_id for r in rows])
    assert sorted(set(groups)) == list(range(1, groups.max() + 1))
    centres = np.array([scaled[groups == g].mean(axis=0) for g in range(1, groups.max() + 1)])
    distances = np.linalg.norm(scaled[:, None] - centres, axis=2)
    own = distances[np.arange(len(rows)), groups - 1]
    assert np.allclose(own, [r.distance for r in rows], atol=1e-9)
    assert (own - distances.min(axis=1) > 1e-6).sum() <= len(rows) / 1000
    return rows, groups


def test_everyone_is_nearest_to_their_own_group(spark, sf_small):
    rows, groups = grouping(reports.weekly_rhythm_groups(spark, sf_small))
    assert groups.max() == 4
    hours = defaultdict(list)
    for r in reports.Raw(spark, sf_small).daily_wellness().collect():
        if r.sleep_hours is not None:
            hours[r.subject_id, r.day.weekday()].append((r.sleep_hours, r.commit_count > 0))
    for r in rows:
        for weekday in range(7):
            assert np.allclose([r.sleep_by_weekday[weekday], r.work_by_weekday[weekday]],
                               np.mean(hours[r.subject_id, weekday], axis=0))


@pytest.mark.parametrize("kinds", [0, 1, 3, 9])
def test_no_more_groups_than_distinct_weeks(spark, kinds):
    week = [dt.date(2025, 3, 3) + dt.timedelta(days=i) for i in range(7)]
    days = [(s, day, 6.0 + 0.3 * (s % kinds), s % kinds % 2) for s in range(4 * kinds) for day in week]
    days += [(99, week[0], 8.0, 1), *((98, day, float("nan"), 1) for day in week)]
    daily = spark.createDataFrame(days, "subject_id long, day date, sleep_hours double, commit_count long")
    found = rhythms.rhythm_groups(daily, tempfile.mkdtemp(prefix="rhythms-"))
    if not kinds:
        assert found.count() == 0
        return
    rows, groups = grouping(found)
    assert len(rows) == 4 * kinds and groups.max() == min(kinds, 4)

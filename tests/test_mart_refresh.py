"""Incremental marts: any division into runs equals one full rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from oracle import assert_same
from tidewell.operators import marts
from tidewell.plans import builds, builds_sql


@pytest.mark.parametrize("where", ["small", "odd"])
def test_marts_equal_reference_sql(spark, sf_small, odd_dir, duck_small, duck_odd, where):
    data_dir, con = (sf_small, duck_small) if where == "small" else (odd_dir, duck_odd)
    assert_same(builds.incremental_marts_refresh(spark, data_dir), con, builds_sql.INCREMENTAL_MARTS_REFRESH_SQL)


def sleep_body(record: str, day: str, hours: int) -> str:
    return f'{{"data": [{{"id": "{record}", "day": "{day}", "total_sleep_duration": {hours * 3600}, "efficiency": 80}}]}}'

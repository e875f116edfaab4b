"""Lenient parsing expressions against a plain-Python reading of generated text."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewell.functions.scalars import lenient_double, lenient_int, lenient_local_timestamp

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
STAMP = re.compile(r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]"
                   r"([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)"
                   r"(?:Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*$")


def python_double(text):
    m = NUMBER.match(text) if text is not None else None
    return float(m.group(1)) if m else None


def python_int(text):
    m = NUMBER.match(text) if text is not None else None
    if not m:
        return None
    try:
        value = decimal.Decimal(m.group(1))
        if abs(value) >= decimal.Decimal(10) ** 29:
            return None
        rounded = value.quantize(decimal.Decimal("1e-9"), rounding=decimal.ROUND_HALF_UP)
        whole = int(rounded.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))
    except decimal.InvalidOperation:
        return None
    return whole if -(2 ** 31) <= whole < 2 ** 31 else None


def python_stamp(text):
    m = STAMP.match(text) if text is not None else None
    if not m:
        return None
    clock = m.group(2)
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{clock}")
    except ValueError:
        return None


numbers = st.one_of(
    st.integers(-10 ** 12, 10 ** 12).map(str),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9).map(repr),
    st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=2, allow_nan=False).map(str),
    st.sampled_from(["8.5", "9.5", "-2.5", "1e3", "1E+2", ".5", "5.", "+7", "  42  ", "\t3\n"]),
)
junk = st.sampled_from(["", " ", "n/a", "--", "7O", "NaN", "Infinity", "1,5", "0x10", "1e", "e5",
                        "fast", "72 bpm", "1.2.3"])
texts = st.lists(st.one_of(numbers, junk, st.none(), st.text(max_size=6)), min_size=1,
                 max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=texts)
def test_lenient_numbers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", lenient_double("t").alias("d"), lenient_int("t").alias("i")).collect()
    for r in rows:
        assert r.d == python_double(r.t), r.t
        assert r.i == python_int(r.t), r.t


stamps = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
        lambda d: d.isoformat(timespec="seconds")),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S") + "Z"),
    st.sampled_from(["2025-10-01T12:00:00+02:00", "2025-10-32T25:61:00Z", "2025-02-29T10:00:00Z",
                     "2024-02-29T10:00:00.123456Z", "2025-10-01", "sometime", "", None,
                     "2025-10-01T12:00", " 2025-10-01T12:00:00Z ", "2025-10-01T24:00:00"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=st.lists(stamps, min_size=1, max_size=30))
def test_local_timestamps_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", lenient_local_timestamp("t").alias("ts")).collect()
    for r in rows:
        assert r.ts == python_stamp(r.t), r.t

"""Data-quality checks: declared data tests and expectation suites.

A data test passes when it finds no failing rows.  Expectations are rules
evaluated in one aggregation per relation; a suite's verdict is PASS, FAIL or
SKIP (no rows).  Nothing is collected except the per-relation column lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBJECT = ("subject_id",)

DEFAULT_AS_OF = dt.datetime(2025, 12, 1, 0, 0, 0)

# Declared not-null columns per relation.
NOT_NULL = (
    ("stg_sleep", "id"), ("stg_sleep", "day"),
    ("stg_activity", "id"), ("stg_activity", "day"),
    ("stg_weather", "dt"),
    ("stg_commits", "sha"), ("stg_commits", "committed_at"),
    ("daily_health_weather", "day"),
    ("daily_wellness", "day"),
    ("weekly_summary", "week_start"),
)

# Declared unique columns per relation (unique within a subject).
UNIQUE = (
    ("stg_sleep", "id"), ("stg_activity", "id"), ("stg_weather", "dt"),
    ("stg_commits", "sha"), ("daily_health_weather", "day"), ("daily_wellness", "day"),
    ("weekly_summary", "week_start"),
)


# --- row-returning checks -------------------------------------------------

def check_sleep_duration(stg_sleep: DataFrame, low: float = 3600.0,
                         high: float = 86400.0) -> DataFrame:
    """Sessions (naps included) whose duration lies outside [low, high] seconds."""
    d = F.col("total_sleep_duration")
    return (stg_sleep.where(d.isNotNull() & ((d < low) | (d > high)))
            .select("subject_id", "id", "day", "total_sleep_duration"))


def check_activity_score(stg_activity: DataFrame) -> DataFrame:
    """Activity rows whose score lies outside 0 to 100."""
    s = F.col("activity_score")
    return (stg_activity.where(s.isNotNull() & ((s < 0) | (s > 100)))
            .select("subject_id", "id", "day", "activity_score"))


def check_sleep_score(daily: DataFrame) -> DataFrame:
    """Daily mart rows whose sleep score lies outside 0 to 100."""
    s = F.col("sleep_score")
    return (daily.where(s.isNotNull() & ((s < 0) | (s > 100)))
            .select("subject_id", "day", "sleep_score"))


def check_date_gaps(daily: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Rows not exactly one day after the subject's previous tracked day.

    The window holds one subject's daily series, which is bounded by the
    calendar (one row per day), never by event volume.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_last())
    prev = daily.select(*keys, "day", F.lag("day").over(w).alias("prev_day"))
    return prev.where(F.col("prev_day").isNotNull()
                      & ~F.col("day").eqNullSafe(F.date_add(F.col("prev_day"), 1)))


def check_not_future(stg_commits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Commits whose time lies after ``as_of`` (a zoneless local time)."""
    limit = F.lit(as_of).cast("timestamp_ntz")
    c = F.col("committed_at")
    return (stg_commits.where(c.isNotNull() & (c > limit))
            .select("subject_id", "sha", "repo", "committed_at"))


def null_rows(relation: DataFrame, columns: Iterable[str]) -> DataFrame:
    """(column_name, null_rows) for each column, in one pass over the relation."""
    columns = list(columns)
    counts = relation.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                            for i, c in enumerate(columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(columns)])))


def value_text(relation: DataFrame, column: str) -> F.Column:
    """A checked value as text: dates as YYYY-MM-DD, instants as epoch seconds."""
    dtype = relation.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.TimestampType):
        return F.unix_seconds(c).cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def repeated_values(relation: DataFrame, column: str,
                    keys: Sequence[str] = SUBJECT) -> DataFrame:
    """(subject, value, occurrences) for non-NULL values on more than one row."""
    keys = list(keys)
    return (relation.where(F.col(column).isNotNull())
            .groupBy(*keys, value_text(relation, column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(relations: Mapping[str, DataFrame],
                   checks: Sequence[tuple[str, str]] = NOT_NULL) -> DataFrame:
    """NULL counts of every declared not-null column."""
    out = None
    for rel in dict.fromkeys(r for r, _ in checks):
        cols = [c for r, c in checks if r == rel]
        part = null_rows(relations[rel], cols).select(
            F.lit(rel).alias("relation"), "column_name", "null_rows")
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(relations: Mapping[str, DataFrame],
                 checks: Sequence[tuple[str, str]] = UNIQUE) -> DataFrame:
    """Values of declared unique columns that repeat within a subject."""
    out = None
    for rel, col in checks:
        part = repeated_values(relations[rel], col).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
            "subject_id", "value", "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


# --- declared data tests --------------------------------------------------

@dataclass(frozen=True)
class DataTest:
    """One declared test: its name, the relation it reads, its kind, and its failing rows."""
    name: str
    relation: str
    kind: str
    failing: Callable[[Mapping[str, DataFrame]], DataFrame]


def declared_tests(as_of=DEFAULT_AS_OF) -> list[DataTest]:
    tests: list[DataTest] = []
    for rel, col in NOT_NULL:
        tests.append(DataTest(
            f"not_null_{rel}_{col}", rel, "not_null",
            lambda r, rel=rel, col=col: r[rel].where(F.col(col).isNull())))
    for rel, col in UNIQUE:
        tests.append(DataTest(
            f"unique_{rel}_{col}", rel, "unique",
            lambda r, rel=rel, col=col: repeated_values(r[rel], col)))
    tests += [
        DataTest("check_sleep_duration", "stg_sleep", "assertion",
                 lambda r: check_sleep_duration(r["stg_sleep"])),
        DataTest("check_activity_score", "stg_activity", "assertion",
                 lambda r: check_activity_score(r["stg_activity"])),
        DataTest("check_sleep_score", "daily_wellness", "assertion",
                 lambda r: check_sleep_score(r["daily_wellness"])),
        DataTest("check_date_gaps", "daily_wellness", "assertion",
                 lambda r: check_date_gaps(r["daily_wellness"])),
        DataTest("check_not_future", "stg_commits", "assertion",
                 lambda r: check_not_future(r["stg_commits"], as_of)),
    ]
    return tests


def select_tests(tests: Sequence[DataTest], relation: str | None = None,
                 kind: str | None = None) -> list[DataTest]:
    """Tests of one relation and/or one kind ('not_null', 'unique', 'assertion')."""
    return [t for t in tests
            if (relation is None or t.relation == relation) and (kind is None or t.kind == kind)]


def failing_rows(relations: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """(test_name, row) for every failing row of every test, the row as JSON text."""
    out = None
    for t in tests:
        bad = t.failing(relations)
        part = bad.select(F.lit(t.name).alias("test_name"),
                          F.to_json(F.struct(*bad.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def test_report(failures: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """(test_name, failures, status) for each test from its failing rows."""
    spark = failures.sparkSession
    names = spark.createDataFrame([(t.name,) for t in tests], "test_name string")
    counts = failures.groupBy("test_name").agg(F.count(F.lit(1)).alias("failures"))
    return (names.join(counts, "test_name", "left")
            .select("test_name",
                    F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def data_test_report(relations: Mapping[str, DataFrame],
                     tests: Sequence[DataTest]) -> DataFrame:
    """(test_name, failures, status) for each test, without storing the failing rows."""
    return test_report(failing_rows(relations, tests), tests)


# --- expectation suites ---------------------------------------------------

@dataclass(frozen=True)
class Suite:
    name: str
    relation: str
    required_columns: tuple[str, ...]
    not_null: tuple[str, ...]
    ranges: tuple[tuple[str, float, float], ...]
    mostly: float = 0.95

    @property
    def size(self) -> int:
        return 1 + len(self.not_null) + len(self.ranges)


# Expectation suites: required columns, not-null identifiers and plausible ranges.
SUITES = (
    Suite("sleep", "stg_sleep",
          ("id", "day", "total_sleep_duration", "rem_sleep_duration", "deep_sleep_duration",
           "efficiency", "hr_lowest", "hr_average"),
          ("id", "day"),
          (("efficiency", 0, 100), ("hr_lowest", 30, 120), ("hr_average", 40, 140),
           ("total_sleep_duration", 0, 86400))),
    Suite("activity", "stg_activity",
          ("id", "day", "activity_score", "active_calories", "total_calories", "steps",
           "sedentary_time"),
          ("id", "day"),
          (("activity_score", 0, 100), ("steps", 0, 100000), ("active_calories", 0, 10000))),
    Suite("weather", "stg_weather",
          ("dt", "temp_kelvin", "humidity", "pressure", "wind_speed"),
          ("dt",),
          (("temp_kelvin", 200, 340), ("humidity", 0, 100), ("pressure", 870, 1084),
           ("wind_speed", 0, 200))),
)


def missing_columns(suite: Suite, relation: DataFrame,
                    absent: Mapping[str, Iterable[str]]) -> list[str]:
    """Required columns that the relation lacks or that ``absent`` lists for it, sorted."""
    present = set(relation.columns) - set(absent.get(suite.relation, ()))
    return sorted(set(suite.required_columns) - present)


def expect_columns(relations: Mapping[str, DataFrame], suites: Sequence[Suite] = SUITES,
                   absent: Mapping[str, Iterable[str]] = MappingProxyType({})) -> DataFrame:
    """Required columns missing from each suite's relation (extras allowed).

    ``absent`` names columns that a relation has only as NULLs, because the
    stored table behind it lacks their field.
    """
    spark = next(iter(relations.values())).sparkSession
    rows = []
    for s in suites:
        missing = missing_columns(s, relations[s.relation], absent)
        rows.append((s.name, missing, not missing))
    schema = "suite string, missing_columns array<string>, success boolean"
    return spark.createDataFrame(rows, schema)


def expect_not_null(relations: Mapping[str, DataFrame],
                    suites: Sequence[Suite] = SUITES) -> DataFrame:
    """Element and NULL counts of each suite's identifier columns, one pass per relation."""
    out = None
    for s in suites:
        rel = relations[s.relation]
        agg = rel.agg(F.count(F.lit(1)).alias("element_count"),
                      *[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                        for i, c in enumerate(s.not_null)])
        part = agg.select(F.lit(s.name).alias("suite"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.col("element_count").alias("element_count"),
                     F.col(f"n{i}").alias("unexpected_count"))
            for i, c in enumerate(s.not_null)])))
        part = part.withColumn("success", F.col("unexpected_count") == 0)
        out = part if out is None else out.unionByName(part)
    return out


def expect_between_mostly(relations: Mapping[str, DataFrame],
                          suites: Sequence[Suite] = SUITES) -> DataFrame:
    """Share of non-NULL values inside each inclusive range, against ``mostly``."""
    out = None
    for s in suites:
        rel = relations[s.relation]
        aggs = []
        for i, (c, lo, hi) in enumerate(s.ranges):
            aggs += [F.count(F.col(c)).alias(f"e{i}"),
                     F.count_if(F.col(c).between(lo, hi)).alias(f"k{i}")]
        agg = rel.agg(*aggs)
        part = agg.select(F.lit(s.name).alias("suite"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.lit(float(lo)).alias("min_value"), F.lit(float(hi)).alias("max_value"),
                     F.col(f"e{i}").alias("evaluated"), F.col(f"k{i}").alias("in_range"))
            for i, (c, lo, hi) in enumerate(s.ranges)])))
        part = part.withColumn(
            "success", (F.col("evaluated") == 0)
            | (F.col("in_range") / F.col("evaluated") >= F.lit(s.mostly)))
        out = part if out is None else out.unionByName(part)
    return out


def suite_verdicts(relations: Mapping[str, DataFrame], suites: Sequence[Suite] = SUITES,
                   absent: Mapping[str, Iterable[str]] = MappingProxyType({})) -> DataFrame:
    """PASS, FAIL or SKIP per suite with evaluated, passed and failed expectation counts.

    Each suite is one aggregation over its relation: the row count, the NULL
    counts and the in-range counts together; the verdicts are derived from
    that single row.  ``absent`` is as in :func:`expect_columns`.
    """
    out = None
    for s in suites:
        rel = relations[s.relation]
        columns_ok = not missing_columns(s, rel, absent)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        checks = [F.lit(columns_ok)]
        for i, c in enumerate(s.not_null):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            checks.append(F.col(f"n{i}") == 0)
        for i, (c, lo, hi) in enumerate(s.ranges):
            aggs += [F.count(F.col(c)).alias(f"e{i}"),
                     F.count_if(F.col(c).between(lo, hi)).alias(f"k{i}")]
            checks.append((F.col(f"e{i}") == 0)
                          | (F.col(f"k{i}") / F.col(f"e{i}") >= F.lit(s.mostly)))
        passed = sum((F.when(c, 1).otherwise(0) for c in checks[1:]),
                     F.when(checks[0], 1).otherwise(0))
        row = rel.agg(*aggs).select(
            F.lit(s.name).alias("suite"), "row_count",
            passed.cast("bigint").alias("ok"))
        empty = F.col("row_count") == 0
        zero = F.lit(0).cast("bigint")
        part = row.select(
            "suite", "row_count",
            F.when(empty, zero).otherwise(F.lit(s.size).cast("bigint")).alias("evaluated"),
            F.when(empty, zero).otherwise(F.col("ok")).alias("passed"),
            F.when(empty, zero).otherwise(F.lit(s.size) - F.col("ok")).cast("bigint")
            .alias("failed"),
            F.when(empty, "SKIP").when(F.col("ok") == s.size, "PASS").otherwise("FAIL")
            .alias("status"))
        out = part if out is None else out.unionByName(part)
    return out


def overall_verdict(verdicts: DataFrame) -> DataFrame:
    """One row: FAIL when any suite failed, else PASS (skipped suites do not fail the run)."""
    return verdicts.agg(
        F.when(F.bool_or(F.col("status") == "FAIL"), "FAIL").otherwise("PASS").alias("verdict"),
        F.count_if(F.col("status") == "SKIP").alias("skipped"))


def check_relationships(children: Mapping[str, DataFrame], parent: DataFrame,
                        key: str = "subject_id", parent_key: str = "subject_id") -> DataFrame:
    """Child keys absent from the parent, with the child's row count per key.

    Each child is first counted per key (partial aggregation, so a hot key
    costs one row per partition), then anti-joined to the parent's keys.
    """
    parent_keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    out = None
    for name, child in children.items():
        counted = (child.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("orphan_rows")))
        part = counted.join(parent_keys, key, "left_anti").select(
            F.lit(name).alias("child_table"), F.col(key).alias("subject_id"), "orphan_rows")
        out = part if out is None else out.unionByName(part)
    return out

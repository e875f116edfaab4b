"""Publication of the marts: only behind a passing verdict, both at once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from tidewell.plans import publish, publish_sql


def copied(spark, source: str, changes: dict) -> str:
    """A folder with the tables of ``source``, some of them changed; None leaves a table out."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("sleep_records", "activity_records", "weather_observations", "repo_events"):
        change = changes.get(name, lambda df: df)
        if change is not None:
            change(spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_equals_reference_sql(spark, sf_small, duck_small):
    assert_same(publish.validated_publish(spark, sf_small), duck_small, publish_sql.VALIDATED_PUBLISH_SQL)


def test_failed_and_empty_builds_leave_the_published_marts(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="marts-")

    def run(changes, **options):
        return publish.publish_if_valid(spark, copied(spark, sf_tiny, changes), root, **options).first()

    def served():
        marts = [publish.published_mart(spark, root, name) for name in ("daily_wellness", "weekly_summary")]
        return [None if mart is None else spark_rows(mart) for mart in marts]

    # Made up for the test: no sleep has an id, or efficiencies far beyond 100.
    broken = {"sleep_records": lambda df: df.withColumn("id", F.lit(None).cast("string"))}
    assert run(broken).published is False and served() == [None, None]
    first = run({"weather_observations": None})
    assert (first.overall, first.exit_code, first.skipped, first.published) == ("PASS", 0, ["weather"], True)
    before = served()
    assert sum(before[0].values()) == first.daily_rows and sum(before[1].values()) == first.weekly_rows
    failed = run({"sleep_records": lambda df: df.withColumn("efficiency", F.lit("900"))})
    assert (failed.overall, failed.exit_code, failed.failed, failed.published) == ("FAIL", 1, ["sleep"], False)
    assert failed.daily_rows > 0 and served() == before
    nothing = run({"sleep_records": lambda df: df.limit(0), "activity_records": None})
    assert (nothing.overall, nothing.skipped, nothing.daily_rows) == ("PASS", ["activity", "sleep"], 0)
    assert nothing.published is False and served() == before

    def missing_definition():
        raise OSError("no such file")
    undefined = run({}, suites=publish.SUITES | {"steps": missing_definition})
    assert (undefined.failed, undefined.published) == (["steps"], False) and served() == before
    assert run({}).published is True and served() != before


def test_unreadable_tables_are_skipped(spark, sf_tiny):
    folder = copied(spark, sf_tiny, {"activity_records": None})
    # Made up for the test: a file that is no Parquet.
    with open(os.path.join(folder, "activity_records.parquet"), "w") as file:
        file.write("not a table")
    row = publish.publish_if_valid(spark, folder, tempfile.mkdtemp(prefix="marts-")).first()
    assert row.skipped == ["activity"] and row.published is True

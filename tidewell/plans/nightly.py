"""The nightly chain: load landed responses, rebuild the marts, test and validate.

1. Load every landed API response into raw tables (skipped responses change
   nothing) and keep one audit row per response.
2. Turn the loaded records into staged relations: the latest copy of each
   sleep and activity record (windows overlap, so a record recurs in several
   responses), weather rows as loaded, commits of push events once per
   (event, position).
3. Build and write the daily and weekly marts from them.
4. Run the declared data tests (failing rows stored) and the expectation suites,
   and give one overall verdict: FAIL if any suite failed.

The result has one row per step outcome: (stage, item, status, value).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import incremental, quality, staging
from tidewell.plans.builds import build_marts_from, load_responses
from tidewell.plans.common import Raw
from tidewell.plans.quality import run_data_tests
from tidewell.session import prepare, run_dir
from tidewell.sources import responses, store


def _latest_records(loaded: DataFrame) -> DataFrame:
    """The latest loaded copy of each record id, with its day as a date."""
    rows = loaded.where(F.col("id").isNotNull())
    latest = incremental.latest_per_id(rows)
    return latest.withColumn(
        "day", F.when(F.col("day").rlike(incremental.ISO_DATE), F.col("day").try_cast("date")))


def staged_from_loaded(sleep: DataFrame, activity: DataFrame, weather: DataFrame,
                       commits: DataFrame) -> dict[str, DataFrame]:
    """Staged relations built from loaded raw tables (one row per loaded record)."""
    return {
        "stg_sleep": staging.stg_sleep(_latest_records(sleep)),
        "stg_activity": staging.stg_activity(_latest_records(activity)),
        "stg_weather": staging.stg_weather(weather),
        "stg_commits": staging.stg_commits(
            commits.dropDuplicates(["subject_id", "event_id", "position"])),
    }


def staged_from_loads(landed: DataFrame) -> dict[str, DataFrame]:
    """Staged relations built directly from landed responses."""
    return staged_from_loaded(responses.load_sleep(landed), responses.load_activity(landed),
                              responses.load_weather(landed),
                              responses.landed_push_commits(landed))


def build_from_loads(spark: SparkSession, landed: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Write the staged relations and marts built from landed responses."""
    return build_marts_from(spark, staged_from_loads(landed), warehouse)


def nightly_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly chain over the landed responses of a data folder."""
    prepare(spark)
    root = run_dir(spark, "nightly_end_to_end")
    landed = Raw(spark, data_dir).responses()
    raw_dir = os.path.join(root, "raw")
    audit = load_responses(spark, landed, raw_dir)
    # Build from the raw tables the load just wrote, so bodies are parsed once.
    loaded = {name: store.read_current(spark, os.path.join(raw_dir, name))
              for name in ("sleep_records", "activity_records", "weather_observations",
                           "commits")}
    staged = staged_from_loaded(loaded["sleep_records"], loaded["activity_records"],
                                loaded["weather_observations"], loaded["commits"])
    relations = build_marts_from(spark, staged, os.path.join(root, "marts"))
    tests = run_data_tests(spark, relations, os.path.join(root, "tests"))
    suites = store.replace(quality.suite_verdicts(relations), os.path.join(root, "suites"))
    load_rows = (audit.groupBy("feed", "status").agg(F.count(F.lit(1)).alias("value"))
                 .select(F.lit("load").alias("stage"), F.col("feed").alias("item"),
                         "status", "value"))
    mart_rows = relations["weekly_summary"].agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("marts").alias("stage"), F.lit("weekly_summary").alias("item"),
        F.lit("built").alias("status"), "value")
    test_rows = tests.select(F.lit("data_tests").alias("stage"), F.col("test_name").alias("item"),
                             "status", F.col("failures").alias("value"))
    suite_rows = suites.select(F.lit("suites").alias("stage"), F.col("suite").alias("item"),
                               "status", F.col("failed").alias("value"))
    overall_rows = quality.overall_verdict(suites).select(
        F.lit("validation").alias("stage"), F.lit("overall").alias("item"),
        F.col("verdict").alias("status"), F.col("skipped").alias("value"))
    return (load_rows.unionByName(mart_rows).unionByName(test_rows).unionByName(suite_rows)
            .unionByName(overall_rows))

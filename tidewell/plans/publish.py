"""Publishing the marts behind a validation verdict.

New marts are built in a folder of their own.  The published ones are whatever folder a
small table names, so both marts change together, in one commit, and only after every
expectation suite that has data has passed.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import quality, staging
from tidewell.plans.builds import build_marts_from, warehouse_dir
from tidewell.plans.common import Raw
from tidewell.plans.quality import suite_relations
from tidewell.session import run_dir
from tidewell.sources import store
from tidewell.sources.tables import READ_ERRORS, empty_table, stored_fields

LOG = logging.getLogger(__name__)

# Each suite's definition is loaded when it is needed, so one that fails harms no other.
SUITES: Mapping[str, Callable[[], quality.Suite]] = {s.name: lambda s=s: s for s in quality.SUITES}

RESULT = ("overall string, exit_code int, passed array<string>, failed array<string>, "
          "skipped array<string>, daily_rows bigint, weekly_rows bigint, published boolean")


def suite_statuses(relations: Mapping[str, DataFrame], absent: Mapping[str, list[str]],
                   suites: Mapping[str, Callable[[], quality.Suite]] = SUITES) -> dict[str, str]:
    """PASS, FAIL or SKIP by suite; each suite runs whatever becomes of the others.

    A definition that can't be loaded fails; data that can't be read is skipped.
    """
    found = {}
    for name, load in suites.items():
        try:
            suite = load()
        except Exception:
            LOG.exception("suite %s: its definition can't be loaded", name)
            found[name] = "FAIL"
            continue
        try:
            found[name] = quality.suite_verdicts(relations, [suite], absent).first()["status"]
        except READ_ERRORS:
            LOG.exception("suite %s: its data can't be read", name)
            found[name] = "SKIP"
        LOG.log(logging.ERROR if found[name] == "FAIL" else logging.INFO, "suite %s: %s", name, found[name])
    return found


def published_mart(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A published mart, ``daily_wellness`` or ``weekly_summary``; None before the first publication."""
    current = store.read_current(spark, os.path.join(root, "published"), schema="folder string")
    return None if current is None else store.read_current(spark, os.path.join(current.first()["folder"], name))


def publish_if_valid(spark: SparkSession, data_dir: str, root: str,
                     suites: Mapping[str, Callable[[], quality.Suite]] = SUITES) -> DataFrame:
    """Build the marts, validate the staged data, and publish under ``root`` if all is well.

    One row with the overall verdict, its exit code for a scheduler, the suites by
    status, and whether the new marts were published.  Raw tables that are missing or
    unreadable count as empty; marts without a day are never published.
    """
    raw = Raw(spark, data_dir)

    def table(name: str) -> DataFrame:
        present = stored_fields(spark, data_dir, name) is not None
        return raw.table(name) if present else empty_table(spark, name)

    folder = run_dir(spark, "validated_publish")
    built = build_marts_from(spark, {
        "stg_sleep": staging.stg_sleep(table("sleep_records")),
        "stg_weather": staging.stg_weather(table("weather_observations")),
        "stg_commits": staging.stg_commits(staging.flatten_push_commits(table("repo_events"), ("sha",))),
    }, folder)
    relations, absent = suite_relations(raw)
    statuses = suite_statuses(relations | {name: built[name] for name in relations if name in built}, absent, suites)
    by_status = {status: sorted(name for name, s in statuses.items() if s == status)
                 for status in ("PASS", "FAIL", "SKIP")}
    overall = "FAIL" if by_status["FAIL"] else "PASS"
    daily_rows, weekly_rows = built["daily_wellness"].count(), built["weekly_summary"].count()
    publish = overall == "PASS" and daily_rows > 0
    if publish:
        store.write_version(spark.createDataFrame([(folder,)], "folder string").coalesce(1),
                            os.path.join(root, "published"))
    LOG.log(logging.INFO if publish else logging.ERROR, "marts: %s, %spublished", overall, "" if publish else "not ")
    return spark.createDataFrame([(overall, int(overall == "FAIL"), by_status["PASS"], by_status["FAIL"],
                                   by_status["SKIP"], daily_rows, weekly_rows, publish)], RESULT)


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new marts of a data folder if its staged data passes every suite."""
    return publish_if_valid(spark, data_dir, warehouse_dir(spark, "published_marts", data_dir))

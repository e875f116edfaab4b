"""Jobs that write tables: feed loads, archives and the wellness mart build.

Written tables live under the shared folder of the session (see
:func:`tidewell.session.shared_dir`) or under a folder the caller names, as
replaceable versions (:mod:`tidewell.sources.store`).  Each layer is written
once and read back, so later layers scan Parquet instead of recomputing the
lineage, and a lost executor only recomputes from the last written layer.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.rows import spread
from tidewell.operators import erasure, incremental, mart_refresh, marts, staging
from tidewell.plans.common import Raw
from tidewell.session import prepare, run_dir, shared_dir
from tidewell.sources import landing, responses, store
from tidewell.sources.tables import SLEEP_RECORDS, empty_table


def warehouse_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job's tables over one data folder (a path or a URI)."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), job, key)


def build_marts_from(spark: SparkSession, staged: dict[str, DataFrame],
                     warehouse: str) -> dict[str, DataFrame]:
    """Write the staged relations and the marts built from them under ``warehouse``.

    Each layer is written and read back before the next is built, so later
    layers scan Parquet and a lost executor recomputes from the last layer.
    Returns every written relation.  Rerunning writes new versions that
    replace the earlier ones.
    """
    def put(name: str, df: DataFrame) -> DataFrame:
        return store.replace(df, os.path.join(warehouse, name))

    out = {name: put(name, df) for name, df in staged.items()}
    longest = marts.longest_sleep_per_day(out["stg_sleep"])
    out["daily_health_weather"] = put(
        "daily_health_weather", marts.daily_health_weather(longest, out["stg_weather"]))
    out["commit_counts"] = put("commit_counts", marts.commit_counts(out["stg_commits"]))
    out["daily_wellness"] = put(
        "daily_wellness", marts.daily_wellness(longest, out["stg_weather"], out["commit_counts"]))
    out["weekly_summary"] = put("weekly_summary", marts.weekly_summary(out["daily_wellness"]))
    return out


def build_marts(spark: SparkSession, data_dir: str, warehouse: str) -> dict[str, DataFrame]:
    """Stage the raw sleep, weather and commit feeds and build the marts under ``warehouse``."""
    raw = Raw(spark, data_dir)
    return build_marts_from(spark, {"stg_sleep": raw.stg_sleep(),
                                    "stg_weather": raw.stg_weather(),
                                    "stg_commits": raw.stg_commits()}, warehouse)


def wellness_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write staged tables and marts; return the written weekly mart."""
    prepare(spark)
    return build_marts(spark, data_dir, warehouse_dir(spark, "wellness_marts", data_dir))[
        "weekly_summary"]


def scan_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weekly mart when it exists and has rows, else computed from raw."""
    prepare(spark)
    stored = store.read_current(spark, os.path.join(
        warehouse_dir(spark, "wellness_marts", data_dir), "weekly_summary"))
    return serve_or_compute(stored, lambda: Raw(spark, data_dir).weekly_summary())


def serve_or_compute(stored: DataFrame | None, compute) -> DataFrame:
    """``stored`` unless it is missing or empty (a one-row probe), else ``compute()``."""
    if stored is not None and not stored.isEmpty():
        return stored
    return compute()


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Expose the raw tables, staged relations and marts as temporary views."""
    raw = Raw(spark, data_dir)
    relations = {
        "subjects": raw.table("subjects"),
        "stg_sleep": raw.stg_sleep(), "stg_activity": raw.stg_activity(),
        "stg_weather": raw.stg_weather(), "stg_commits": raw.stg_commits(),
        "longest_sleep_per_day": raw.longest_sleep(),
        "daily_health_weather": raw.daily_health_weather(),
        "commit_counts": raw.commit_counts(), "daily_wellness": raw.daily_wellness(),
        "weekly_summary": raw.weekly_summary(),
        "daily_wellness_activity": raw.daily_wellness_activity(),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)


# An example of ad-hoc SQL over the views: weekly sleep and commits by enrolment status.
WEEKLY_BY_STATUS_SQL = """
SELECT s.status, w.week_start,
       count(*) AS subject_weeks,
       avg(w.avg_sleep_hours) AS mean_sleep_hours,
       sum(w.total_commits) AS commits
FROM weekly_summary w JOIN subjects s ON s.subject_id = w.subject_id
GROUP BY s.status, w.week_start
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and run an ad-hoc query over them."""
    register_views(spark, data_dir)
    return spark.sql(WEEKLY_BY_STATUS_SQL)


def empty_feed_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart when the weather and repository-event feeds are empty."""
    raw = Raw(spark, data_dir)
    weather = staging.stg_weather(empty_table(spark, "weather_observations"))
    commits = staging.stg_commits(staging.flatten_push_commits(empty_table(spark, "repo_events")))
    return marts.daily_wellness(raw.longest_sleep(), weather, marts.commit_counts(commits))


def archive_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw sleep records as JSON lines and read the archive back."""
    raw = Raw(spark, data_dir)
    target = os.path.join(warehouse_dir(spark, "archive", data_dir), "sleep_records")
    return store.replace(raw.table("sleep_records"), target, fmt="json", schema=SLEEP_RECORDS)


# --- landed responses ------------------------------------------------------

def load_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sleep records unwrapped from landed responses."""
    return responses.load_sleep(Raw(spark, data_dir).responses())


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity records unwrapped from landed responses."""
    return responses.load_activity(Raw(spark, data_dir).responses())


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather rows from landed responses."""
    return responses.load_weather(Raw(spark, data_dir).responses())


def load_repo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository events from landed responses."""
    return responses.load_repo_events(Raw(spark, data_dir).responses())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outcomes per feed and fetch day."""
    status = responses.load_status(Raw(spark, data_dir).responses())
    return responses.load_audit(status)


def load_responses(spark: SparkSession, landed: DataFrame, warehouse: str) -> DataFrame:
    """Load landed responses into the raw tables under ``warehouse``; return the audit rows.

    The responses are read and their bodies parsed once, into a table split by the
    feed they load as; everything else derives from it.  Skipped responses
    contribute nothing to any raw table.  Raw records are partitioned by subject
    and day, so that no task holds a busy subject whole.
    """
    landed = responses.stored_parsed(landed, os.path.join(warehouse, "parsed"))

    def loaded(feed: str) -> DataFrame:
        return landed.where(F.col("loads_as") == feed)

    def put(name: str, df: DataFrame, fmt: str = "parquet") -> None:
        store.write_version(df, os.path.join(warehouse, name), fmt)

    put("sleep_records", responses.load_sleep(loaded("sleep")).repartition("subject_id", "day"))
    put("activity_records",
        responses.load_activity(loaded("daily_activity")).repartition("subject_id", "day"))
    put("weather_observations", responses.load_weather(loaded("weather")))
    put("commits", responses.landed_push_commits(loaded("repo_events")))
    status = responses.load_status(landed)
    put("archive", responses.loaded_bodies(landed), fmt="json")
    audit = status.select("response_id", "subject_id", "feed", "status", "record_count",
                          "date_range", "error")
    return store.replace(audit, os.path.join(warehouse, "load_audit"))


def nightly_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed response into the raw tables and return one audit row each."""
    prepare(spark)
    landed = Raw(spark, data_dir).responses()
    return load_responses(spark, landed, run_dir(spark, "nightly_feed_load"))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sleep loads that landed since the last run into the stored table.

    The table is kept from run to run.  Only new or changed files are opened, and only
    new responses are parsed; they are applied month by month (in fetch order) as
    merges by record id.  If applied
    responses have changed or are gone, the table is built anew.  The result
    equals one full rebuild from all loads.
    """
    root = warehouse_dir(spark, "incremental_refresh", data_dir)
    new = landing.new_responses(Raw(spark, data_dir).table("api_responses"), root, ("sleep",))
    loads = responses.load_sleep(spread(new.responses))
    incremental.apply_loads_by_month(spark, incremental.typed_loads(loads), new.build)
    new.mark_applied()
    return incremental.read_table(spark, new.build)


def incremental_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored marts up to date with the responses that landed since the last run.

    Only new or changed files are opened and only new responses are parsed.  Tables and
    marts are rewritten for the days and weeks that these touch; the result equals one
    full rebuild from all responses.  Returns the daily mart; the weekly one is stored
    beside it.
    """
    root = warehouse_dir(spark, "incremental_marts", data_dir)
    new = landing.new_responses(Raw(spark, data_dir).table("api_responses"), root, mart_refresh.FEEDS)
    stored = mart_refresh.StoredMarts(spark, new.build)
    stored.apply(spread(new.responses))
    new.mark_applied()
    return stored.daily.read()


# The backfill's example: responses fetched from this time on came after the stored marts.
BACKFILL_CUTOFF = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)
BACKFILL_DAYS = (dt.date(2025, 10, 14), dt.date(2025, 10, 22))


def mart_day_backfill(spark: SparkSession, data_dir: str, cutoff: dt.datetime = BACKFILL_CUTOFF,
                      first_day: dt.date = BACKFILL_DAYS[0], last_day: dt.date = BACKFILL_DAYS[1]) -> DataFrame:
    """Marts as of ``cutoff``, with a range of days rebuilt from all responses since.

    Returns the daily mart; the weekly one is stored beside it, with the weeks of the range
    computed anew.
    """
    landed = Raw(spark, data_dir).responses().where(F.col("feed").isin(*mart_refresh.FEEDS))
    stored = mart_refresh.StoredMarts(spark, run_dir(spark, "mart_day_backfill"))
    late = F.col("fetched_at") >= F.lit(cutoff)
    stored.apply(landed.where(~late))
    stored.take_in(landed.where(late))
    stored.backfill(first_day, last_day)
    return stored.daily.read()


def withdrawn_subject_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables without the people who have withdrawn, and rebuild the marts from these.

    Returns the rows erased from and kept in each table.
    """
    raw, folder = Raw(spark, data_dir), run_dir(spark, "withdrawn_subject_erasure")
    tables = {name: raw.table(name) for name in erasure.TABLES}
    kept = erasure.erase(tables, folder)
    build_marts_from(spark, {
        "stg_sleep": staging.stg_sleep(kept["sleep_records"]),
        "stg_weather": staging.stg_weather(kept["weather_observations"]),
        "stg_commits": staging.stg_commits(staging.flatten_push_commits(kept["repo_events"])),
    }, os.path.join(folder, "marts"))
    return erasure.report(tables, kept)

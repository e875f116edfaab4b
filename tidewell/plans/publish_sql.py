"""Reference SQL (DuckDB dialect) for the validated publication of the marts."""

from __future__ import annotations

from tidewell.plans.quality_sql import SUITE_VALIDATION_RUN_SQL
from tidewell.plans.wellness_sql import DAILY_WELLNESS_SQL, WEEKLY_SUMMARY_SQL


def _named(status: str) -> str:
    return f"coalesce(list(suite ORDER BY suite) FILTER (status = '{status}'), [])"


VALIDATED_PUBLISH_SQL = f"""WITH verdicts AS ({SUITE_VALIDATION_RUN_SQL}),
suites AS (
  SELECT {_named('PASS')} AS passed, {_named('FAIL')} AS failed, {_named('SKIP')} AS skipped FROM verdicts),
marts AS (SELECT (SELECT count(*) FROM ({DAILY_WELLNESS_SQL})) AS daily_rows,
                 (SELECT count(*) FROM ({WEEKLY_SUMMARY_SQL})) AS weekly_rows)
SELECT CASE WHEN len(failed) > 0 THEN 'FAIL' ELSE 'PASS' END AS overall,
  CAST(len(failed) > 0 AS INTEGER) AS exit_code, passed, failed, skipped, daily_rows, weekly_rows,
  len(failed) = 0 AND daily_rows > 0 AS published
FROM suites, marts"""

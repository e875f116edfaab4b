"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tidewell.plans.quality`."""

from __future__ import annotations

from tidewell.operators.quality import NOT_NULL, SUITES, UNIQUE
from tidewell.plans.wellness_sql import (
    DAILY_CHAIN,
    STG_ACTIVITY_CTE,
    STG_SLEEP_CTE,
    STG_WEATHER_CTE,
    WEEKLY_CTE,
)

DHW_CTE = """daily_health_weather AS (
  SELECT l.subject_id, l.day, l.efficiency AS sleep_score,
    l.total_sleep_duration / 3600.0 AS sleep_hours, w.temp_f, w.humidity, w.weather_main
  FROM longest l LEFT JOIN stg_weather w ON w.subject_id = l.subject_id AND w.utc_day = l.day)"""

ALL_RELATIONS = f"{DAILY_CHAIN}, {WEEKLY_CTE}, {STG_ACTIVITY_CTE}, {DHW_CTE}"

SUITE_RELATIONS = f"{STG_SLEEP_CTE}, {STG_ACTIVITY_CTE}, {STG_WEATHER_CTE}"

CHECK_NOT_NULL_SQL = f"WITH {ALL_RELATIONS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM {rel}"
    for rel, col in NOT_NULL)


def _value_text(rel: str, col: str) -> str:
    if (rel, col) == ("stg_weather", "dt"):
        return "CAST(CAST(floor(epoch(dt)) AS BIGINT) AS VARCHAR)"
    if col in ("day", "week_start"):
        return f"strftime({col}, '%Y-%m-%d')"
    return f"CAST({col} AS VARCHAR)"


def _repeats(rel: str, col: str) -> str:
    return (f"SELECT subject_id, {_value_text(rel, col)} AS value, count(*) AS occurrences "
            f"FROM {rel} WHERE {col} IS NOT NULL GROUP BY ALL HAVING count(*) > 1")


CHECK_UNIQUE_SQL = f"WITH {ALL_RELATIONS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, subject_id, value, occurrences "
    f"FROM ({_repeats(rel, col)})"
    for rel, col in UNIQUE)

CHECK_SLEEP_DURATION_BODY = """SELECT subject_id, id, day, total_sleep_duration FROM stg_sleep
WHERE total_sleep_duration IS NOT NULL
  AND (total_sleep_duration < 3600 OR total_sleep_duration > 86400)"""

CHECK_ACTIVITY_SCORE_BODY = """SELECT subject_id, id, day, activity_score FROM stg_activity
WHERE activity_score IS NOT NULL AND (activity_score < 0 OR activity_score > 100)"""

CHECK_SLEEP_SCORE_BODY = """SELECT subject_id, day, sleep_score FROM daily_wellness
WHERE sleep_score IS NOT NULL AND (sleep_score < 0 OR sleep_score > 100)"""

CHECK_DATE_GAPS_BODY = """SELECT subject_id, day, prev_day FROM (
  SELECT subject_id, day, lag(day) OVER (PARTITION BY subject_id ORDER BY day) AS prev_day
  FROM daily_wellness)
WHERE prev_day IS NOT NULL AND day IS DISTINCT FROM prev_day + INTERVAL 1 DAY"""

CHECK_NOT_FUTURE_BODY = """SELECT subject_id, sha, repo, committed_at FROM stg_commits
WHERE committed_at IS NOT NULL AND committed_at > TIMESTAMP '2025-12-01 00:00:00'"""

CHECK_SLEEP_DURATION_SQL = f"WITH {STG_SLEEP_CTE} {CHECK_SLEEP_DURATION_BODY}"
CHECK_ACTIVITY_SCORE_SQL = f"WITH {STG_ACTIVITY_CTE} {CHECK_ACTIVITY_SCORE_BODY}"
CHECK_SLEEP_SCORE_SQL = f"WITH {DAILY_CHAIN} {CHECK_SLEEP_SCORE_BODY}"
CHECK_DATE_GAPS_SQL = f"WITH {DAILY_CHAIN} {CHECK_DATE_GAPS_BODY}"
CHECK_NOT_FUTURE_SQL = f"WITH {ALL_RELATIONS} {CHECK_NOT_FUTURE_BODY}"

_CHILDREN = ("sleep_records", "activity_records", "weather_observations", "repo_events",
             "api_responses")

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS child_table, c.subject_id, count(*) AS orphan_rows FROM {t} c "
    f"WHERE c.subject_id IS NOT NULL AND c.subject_id NOT IN "
    f"(SELECT subject_id FROM subjects WHERE subject_id IS NOT NULL) GROUP BY c.subject_id"
    for t in _CHILDREN)

EXPECT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS suite, CAST([] AS VARCHAR[]) AS missing_columns, true AS success"
    for s in SUITES)

EXPECT_NOT_NULL_BODY = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS suite, '{c}' AS column_name, count(*) AS element_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS unexpected_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS success FROM {s.relation}"
    for s in SUITES for c in s.not_null)

EXPECT_NOT_NULL_SQL = f"WITH {SUITE_RELATIONS}\n{EXPECT_NOT_NULL_BODY}"

EXPECT_BETWEEN_MOSTLY_BODY = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS suite, '{c}' AS column_name, CAST({lo} AS DOUBLE) AS min_value, "
    f"CAST({hi} AS DOUBLE) AS max_value, count({c}) AS evaluated, "
    f"count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}) AS in_range, "
    f"count({c}) = 0 OR count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}) / count({c}) "
    f">= {s.mostly} AS success FROM {s.relation}"
    for s in SUITES for c, lo, hi in s.ranges)

EXPECT_BETWEEN_MOSTLY_SQL = f"WITH {SUITE_RELATIONS}\n{EXPECT_BETWEEN_MOSTLY_BODY}"

SUITE_VALIDATION_RUN_SQL = f"""WITH {SUITE_RELATIONS},
nn AS ({EXPECT_NOT_NULL_BODY}),
rng AS ({EXPECT_BETWEEN_MOSTLY_BODY}),
results AS (
  SELECT suite, success FROM nn UNION ALL SELECT suite, success FROM rng
  UNION ALL SELECT 'sleep', true UNION ALL SELECT 'activity', true UNION ALL SELECT 'weather', true),
tallies AS (SELECT suite, count(*) FILTER (WHERE success) AS ok,
                   count(*) FILTER (WHERE NOT success) AS bad FROM results GROUP BY suite),
sizes AS (SELECT 'sleep' AS suite, count(*) AS row_count FROM stg_sleep
  UNION ALL SELECT 'activity', count(*) FROM stg_activity
  UNION ALL SELECT 'weather', count(*) FROM stg_weather)
SELECT z.suite, z.row_count,
  CASE WHEN z.row_count = 0 THEN 0 ELSE t.ok + t.bad END AS evaluated,
  CASE WHEN z.row_count = 0 THEN 0 ELSE t.ok END AS passed,
  CASE WHEN z.row_count = 0 THEN 0 ELSE t.bad END AS failed,
  CASE WHEN z.row_count = 0 THEN 'SKIP' WHEN t.bad = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM sizes z JOIN tallies t ON t.suite = z.suite"""

_TEST_COUNTS = (
    [(f"not_null_{rel}_{col}", f"SELECT count(*) FROM {rel} WHERE {col} IS NULL")
     for rel, col in NOT_NULL]
    + [(f"unique_{rel}_{col}", f"SELECT count(*) FROM ({_repeats(rel, col)})")
       for rel, col in UNIQUE]
    + [("check_sleep_duration", f"SELECT count(*) FROM ({CHECK_SLEEP_DURATION_BODY})"),
       ("check_activity_score", f"SELECT count(*) FROM ({CHECK_ACTIVITY_SCORE_BODY})"),
       ("check_sleep_score", f"SELECT count(*) FROM ({CHECK_SLEEP_SCORE_BODY})"),
       ("check_date_gaps", f"SELECT count(*) FROM ({CHECK_DATE_GAPS_BODY})"),
       ("check_not_future", f"SELECT count(*) FROM ({CHECK_NOT_FUTURE_BODY})")])

DATA_TEST_RUN_SQL = f"""WITH {ALL_RELATIONS},
counts AS ({chr(10).join(('UNION ALL ' if i else '') + f"SELECT '{n}' AS test_name, ({q}) AS failures"
                          for i, (n, q) in enumerate(_TEST_COUNTS))})
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts"""


def _daily_rule(suite, rule: str, column: str, checked: str, unexpected: str, share: float) -> str:
    day = "CAST(fetched_at AS DATE)" if suite.relation == "stg_weather" else "day"
    return (f"SELECT '{suite.name}' AS suite, '{rule}' AS rule, '{column}' AS column_name, {day} AS check_day, "
            f"{checked} AS checked, count(*) FILTER (WHERE {unexpected}) AS unexpected, "
            f"{checked} = 0 OR 1 - unexpected / {checked} >= {share} AS success FROM {suite.relation} GROUP BY {day}")


_DAILY_RULES = [_daily_rule(s, "not_null", c, "count(*)", f"{c} IS NULL", 1) for s in SUITES for c in s.not_null]
_DAILY_RULES += [_daily_rule(s, "between", c, f"count({c})", f"{c} NOT BETWEEN {low} AND {high}", s.mostly)
                 for s in SUITES for c, low, high in s.ranges]

# A series of failures begins with the first one after the last success.
QUALITY_OVER_TIME_SQL = f"""WITH {SUITE_RELATIONS}, results AS ({" UNION ALL ".join(_DAILY_RULES)})
SELECT *, CASE WHEN NOT success THEN (
    SELECT min(f.check_day) FROM results f
    WHERE (f.suite, f.rule, f.column_name) = (r.suite, r.rule, r.column_name) AND f.check_day <= r.check_day
      AND f.check_day > coalesce((
        SELECT max(g.check_day) FROM results g
        WHERE (g.suite, g.rule, g.column_name) = (r.suite, r.rule, r.column_name)
          AND g.success AND g.check_day < r.check_day), DATE '0001-01-01')) END AS failing_since
FROM results r"""

"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tidewell.plans.reports`."""

from __future__ import annotations

from itertools import combinations

from tidewell.operators.analytics import CORRELATION_METRICS, TREND_METRICS
from tidewell.plans.wellness_sql import (
    COMMIT_COUNTS_CTE,
    DAILY_CHAIN,
    DAILY_WELLNESS_ACTIVITY_CTE,
    FLAT_COMMITS_CTE,
    LONGEST_CTE,
    STG_ACTIVITY_CTE,
    STG_COMMITS_CTE,
    STG_SLEEP_CTE,
    STG_WEATHER_CTE,
    WEEKLY_CTE,
    _dbl,
)

DAILY_VITALS_CTE = f"""daily_vitals AS (
  SELECT subject_id, id, CAST(day AS DATE) AS day, {_dbl('efficiency')} AS efficiency,
    CAST(readiness.score AS BIGINT) AS readiness_score,
    {_dbl('average_heart_rate')} AS average_heart_rate
  FROM sleep_records)"""

DAILY_VITALS_SQL = f"WITH {DAILY_VITALS_CTE} SELECT * FROM daily_vitals"

DAILY_METRICS_LONG_SQL = f"""WITH {DAILY_VITALS_CTE}
SELECT subject_id, id, day, 'efficiency' AS metric, CAST(efficiency AS DOUBLE) AS value
FROM daily_vitals
UNION ALL SELECT subject_id, id, day, 'readiness_score', CAST(readiness_score AS DOUBLE)
FROM daily_vitals
UNION ALL SELECT subject_id, id, day, 'average_heart_rate', CAST(average_heart_rate AS DOUBLE)
FROM daily_vitals"""


def _round1(c: str) -> str:
    return f"CAST(round(CAST({c} AS DECIMAL(38,12)), 1) AS DOUBLE)"


LATEST_VITALS_SQL = f"""WITH {DAILY_VITALS_CTE}
SELECT subject_id, day, id, {_round1('efficiency')} AS efficiency,
  {_round1('readiness_score')} AS readiness_score,
  {_round1('average_heart_rate')} AS average_heart_rate
FROM (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY day DESC, id DESC) AS rn
      FROM daily_vitals) WHERE rn = 1"""

WEEKLY_SLEEP_RAW_CTE = """weekly_sleep_raw AS (
  SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
    avg(total_sleep_duration) / 3600.0 AS avg_sleep_hours,
    avg(efficiency) AS avg_efficiency, count(*) AS sessions
  FROM stg_sleep GROUP BY ALL)"""

WEEKLY_SLEEP_RAW_SQL = f"WITH {STG_SLEEP_CTE}, {WEEKLY_SLEEP_RAW_CTE} SELECT * FROM weekly_sleep_raw"

WEEKLY_METRICS_LONG_SQL = f"""WITH {STG_SLEEP_CTE}, {WEEKLY_SLEEP_RAW_CTE}
SELECT subject_id, week_start, 'avg_sleep_hours' AS metric, avg_sleep_hours AS value
FROM weekly_sleep_raw
UNION ALL SELECT subject_id, week_start, 'avg_efficiency', avg_efficiency FROM weekly_sleep_raw"""

SLEEP_HOURS_SERIES_CTE = f"""sleep_hours_series AS (
  SELECT subject_id, id, CAST(day AS DATE) AS day,
    {_dbl('total_sleep_duration')} / 3600.0 AS total_hours,
    {_dbl('deep_sleep_duration')} / 3600.0 AS deep_hours,
    {_dbl('rem_sleep_duration')} / 3600.0 AS rem_hours,
    {_dbl('light_sleep_duration')} / 3600.0 AS light_hours,
    {_dbl('average_heart_rate')} AS average_heart_rate
  FROM sleep_records)"""

SLEEP_HOURS_SERIES_SQL = f"WITH {SLEEP_HOURS_SERIES_CTE} SELECT * FROM sleep_hours_series"

SLEEP_STAGES_LONG_SQL = f"""WITH {SLEEP_HOURS_SERIES_CTE}
SELECT subject_id, id, day, 'deep' AS stage, deep_hours AS hours FROM sleep_hours_series
UNION ALL SELECT subject_id, id, day, 'rem', rem_hours FROM sleep_hours_series
UNION ALL SELECT subject_id, id, day, 'light', light_hours FROM sleep_hours_series"""

COMMITS_PER_DAY_SQL = f"""WITH {FLAT_COMMITS_CTE}, {STG_COMMITS_CTE}
SELECT date_trunc('day', committed_at) AS day, count(*) AS commits FROM stg_commits GROUP BY 1"""

SLEEP_SCATTER_PAIRS_SQL = f"""WITH {STG_SLEEP_CTE}
SELECT subject_id, id, total_sleep_duration / 3600.0 AS sleep_hours, efficiency, hr_average
FROM stg_sleep WHERE total_sleep_duration IS NOT NULL"""

DEDUPE_COMMITS_SQL = f"""WITH {FLAT_COMMITS_CTE}, {STG_COMMITS_CTE}
SELECT subject_id, sha, min(committed_at) AS first_committed_at, count(*) AS push_rows
FROM stg_commits WHERE sha IS NOT NULL GROUP BY subject_id, sha"""

DAILY_ACTIVITY_CHAIN = f"{DAILY_CHAIN}, {STG_ACTIVITY_CTE}, {DAILY_WELLNESS_ACTIVITY_CTE}"


def _pair_sql(mx: str, my: str) -> str:
    both = f"{mx} IS NOT NULL AND {my} IS NOT NULL"
    x, y = f"CAST({mx} AS DOUBLE)", f"CAST({my} AS DOUBLE)"
    return f"""SELECT subject_id, '{mx}' AS metric_x, '{my}' AS metric_y,
  count(*) FILTER (WHERE {both}) AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2
        AND stddev_samp({x}) FILTER (WHERE {both}) > 0
        AND stddev_samp({y}) FILTER (WHERE {both}) > 0
       THEN covar_samp({x}, {y}) FILTER (WHERE {both})
            / (stddev_samp({x}) FILTER (WHERE {both}) * stddev_samp({y}) FILTER (WHERE {both}))
  END AS r
FROM daily_wellness_activity GROUP BY subject_id"""


METRIC_CORRELATIONS_SQL = (f"WITH {DAILY_ACTIVITY_CHAIN}\n"
                           + "\nUNION ALL\n".join(_pair_sql(a, b)
                                                  for a, b in combinations(CORRELATION_METRICS, 2)))

_TREND_LONG = "\nUNION ALL\n".join(
    f"SELECT subject_id, datediff('day', DATE '2025-09-01', week_start) / 7.0 AS x, "
    f"'{m}' AS metric, CAST({m} AS DOUBLE) AS y FROM weekly_summary"
    for m in TREND_METRICS)

WEEKLY_TREND_SQL = f"""WITH {DAILY_CHAIN}, {WEEKLY_CTE},
trend_points AS ({_TREND_LONG}),
trend_stats AS (
  SELECT subject_id, metric, count(y) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
    regr_sxy(y, x) AS sxy
  FROM trend_points GROUP BY subject_id, metric)
SELECT subject_id, metric, n,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
  CASE WHEN n >= 3 AND sxx > 0
        AND sqrt(greatest(0.0, syy - sxy * sxy / sxx) / (n - 2) / sxx) > 0
       THEN (sxy / sxx) / sqrt(greatest(0.0, syy - sxy * sxy / sxx) / (n - 2) / sxx) END AS t_stat
FROM trend_stats"""

COMMIT_TIME_PROFILE_SQL = f"""WITH {FLAT_COMMITS_CTE}, {STG_COMMITS_CTE}
SELECT CAST(isodow(committed_at) AS INTEGER) AS weekday, CAST(hour(committed_at) AS INTEGER) AS hour,
  count(*) AS commits, count(DISTINCT subject_id) AS subjects
FROM stg_commits WHERE committed_at IS NOT NULL GROUP BY 1, 2"""

WEATHER_IMPACT_ON_ACTIVITY_SQL = f"""WITH {DAILY_ACTIVITY_CHAIN}
SELECT weather_condition, count(*) AS subject_days, avg(steps) AS avg_steps,
  avg(activity_score) AS avg_activity_score
FROM daily_wellness_activity WHERE weather_condition IS NOT NULL GROUP BY 1"""

SUBJECT_COVERAGE_SQL = f"""WITH {STG_SLEEP_CTE}, {STG_ACTIVITY_CTE}, {STG_WEATHER_CTE},
{FLAT_COMMITS_CTE}, {STG_COMMITS_CTE}, {COMMIT_COUNTS_CTE},
feed_days AS (
  SELECT DISTINCT subject_id, feed, day FROM (
    SELECT subject_id, 'sleep' AS feed, day FROM stg_sleep
    UNION ALL SELECT subject_id, 'activity', day FROM stg_activity
    UNION ALL SELECT subject_id, 'weather', utc_day FROM stg_weather
    UNION ALL SELECT subject_id, 'commits', day FROM commit_counts)
  WHERE day IS NOT NULL AND subject_id IS NOT NULL),
per_subject AS (
  SELECT subject_id,
    count(*) FILTER (WHERE feed = 'sleep') AS sleep_days,
    count(*) FILTER (WHERE feed = 'activity') AS activity_days,
    count(*) FILTER (WHERE feed = 'weather') AS weather_days,
    count(*) FILTER (WHERE feed = 'commits') AS commit_days,
    min(day) AS first_day, max(day) AS last_day
  FROM feed_days GROUP BY subject_id)
SELECT s.subject_id, coalesce(p.sleep_days, 0) AS sleep_days,
  coalesce(p.activity_days, 0) AS activity_days, coalesce(p.weather_days, 0) AS weather_days,
  coalesce(p.commit_days, 0) AS commit_days, p.first_day, p.last_day
FROM subjects s LEFT JOIN per_subject p ON p.subject_id = s.subject_id"""

WEEKLY_ACTIVITY_SUMMARY_SQL = f"""WITH {STG_ACTIVITY_CTE},
first_activity AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY id) AS rn
    FROM stg_activity) WHERE rn = 1)
SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
  avg(steps) AS avg_steps, avg(activity_score) AS avg_activity_score,
  CAST(sum(active_calories) AS BIGINT) AS total_active_calories, count(*) AS days_tracked
FROM first_activity GROUP BY ALL"""

SLEEP_REGULARITY_SQL = f"""WITH {STG_SLEEP_CTE}, {LONGEST_CTE}
SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS nights,
  avg(total_sleep_duration / 3600.0) AS mean_hours,
  stddev_samp(total_sleep_duration / 3600.0) AS stddev_hours,
  min(total_sleep_duration / 3600.0) AS shortest_hours,
  max(total_sleep_duration / 3600.0) AS longest_hours
FROM longest WHERE total_sleep_duration IS NOT NULL GROUP BY ALL"""

READINESS_VS_ACTIVITY_LAG_SQL = f"""WITH {STG_ACTIVITY_CTE},
sessions AS (
  SELECT subject_id, id, CAST(day AS DATE) AS day, {_dbl('total_sleep_duration')} AS duration,
    CAST(readiness.score AS DOUBLE) AS readiness
  FROM sleep_records),
longest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, day
      ORDER BY duration DESC NULLS LAST, id ASC) AS rn FROM sessions) WHERE rn = 1),
activity AS (
  SELECT subject_id, CAST(day + INTERVAL 1 DAY AS DATE) AS day,
    CAST(activity_score AS DOUBLE) AS activity
  FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY id) AS rn
        FROM stg_activity) WHERE rn = 1),
pairs AS (
  SELECT a.subject_id, a.activity, l.readiness FROM activity a
  JOIN longest l ON l.subject_id = a.subject_id AND l.day = a.day)
SELECT subject_id,
  count(*) FILTER (WHERE activity IS NOT NULL AND readiness IS NOT NULL) AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE activity IS NOT NULL AND readiness IS NOT NULL) >= 2
        AND stddev_samp(activity) FILTER (WHERE activity IS NOT NULL AND readiness IS NOT NULL) > 0
        AND stddev_samp(readiness) FILTER (WHERE activity IS NOT NULL AND readiness IS NOT NULL) > 0
       THEN covar_samp(activity, readiness)
            / (stddev_samp(activity) FILTER (WHERE activity IS NOT NULL AND readiness IS NOT NULL)
               * stddev_samp(readiness) FILTER (WHERE activity IS NOT NULL AND readiness IS NOT NULL))
  END AS r
FROM pairs GROUP BY subject_id"""

SLEEP_DEBT_SQL = f"""WITH {STG_SLEEP_CTE}, {LONGEST_CTE},
nights AS (
  SELECT subject_id, day, total_sleep_duration / 3600.0 AS sleep_hours FROM longest
  WHERE total_sleep_duration IS NOT NULL),
based AS (
  SELECT *, median(sleep_hours) OVER (PARTITION BY subject_id ORDER BY day
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline_hours
  FROM nights),
short AS (
  SELECT *, CASE WHEN baseline_hours IS NOT NULL
                 THEN greatest(baseline_hours - sleep_hours, 0.0) END AS shortfall_hours
  FROM based)
SELECT subject_id, day, sleep_hours, baseline_hours, shortfall_hours,
  sum(coalesce(shortfall_hours, 0.0)) OVER (PARTITION BY subject_id ORDER BY day
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS debt_hours
FROM short"""

WEEKDAY_SLEEP_PATTERN_SQL = f"""WITH {STG_SLEEP_CTE}, {LONGEST_CTE}
SELECT subject_id, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS nights,
  avg(total_sleep_duration) / 3600.0 AS mean_hours, avg(efficiency) AS mean_efficiency
FROM longest GROUP BY ALL"""

# Consecutive days have the same distance from their place among a subject's working days.
WORK_RECOVERY_CYCLES_SQL = f"""WITH {DAILY_CHAIN},
streaks AS (
  SELECT subject_id, min(day) AS work_start, max(day) AS work_end, count(*) AS work_days,
    CAST(sum(commit_count) AS BIGINT) AS commits
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY day) AS INTEGER) AS run
        FROM commit_counts WHERE day IS NOT NULL)
  GROUP BY subject_id, run),
cycles AS (SELECT *, lead(work_start) OVER (PARTITION BY subject_id ORDER BY work_start) AS following FROM streaks)
SELECT subject_id, work_start, work_end, work_days, commits,
  CAST(following - work_end - 1 AS BIGINT) AS rest_days,
  (SELECT avg(sleep_score) FROM daily_wellness d WHERE d.subject_id = c.subject_id
     AND d.day BETWEEN work_start AND work_end) AS work_sleep_score,
  (SELECT avg(sleep_score) FROM daily_wellness d WHERE d.subject_id = c.subject_id
     AND d.day > work_end AND d.day < following) AS rest_sleep_score
FROM cycles c"""


LATE_PUSHES_AND_SLEEP_SQL = f"""WITH {STG_SLEEP_CTE}, {LONGEST_CTE},
nights AS (
  SELECT subject_id, day, time_zone, total_sleep_duration / 3600.0 AS hours,
    avg(total_sleep_duration / 3600.0) OVER (PARTITION BY subject_id) AS usual
  FROM longest JOIN subjects USING (subject_id)
  WHERE total_sleep_duration IS NOT NULL AND time_zone IN (SELECT name FROM pg_timezone_names())),
pushes AS (
  SELECT subject_id, TRY_CAST(created_at AS TIMESTAMPTZ) AS pushed FROM repo_events WHERE type = 'PushEvent'),
last_pushes AS (
  SELECT subject_id, day, arg_max(hour(timezone(time_zone, pushed)), pushed) AS last_push_hour
  FROM nights JOIN pushes USING (subject_id)
  WHERE timezone(time_zone, pushed) >= day - INTERVAL 12 HOUR AND timezone(time_zone, pushed) < day + INTERVAL 6 HOUR
  GROUP BY ALL)
SELECT CAST(last_push_hour AS INTEGER) AS last_push_hour, count(*) AS nights, count(DISTINCT subject_id) AS subjects,
  avg(hours) AS avg_sleep_hours, round(avg(hours - usual), 6) AS avg_difference
FROM nights LEFT JOIN last_pushes USING (subject_id, day) GROUP BY ALL"""

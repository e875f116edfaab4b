"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tidewell.plans.landed`."""

from __future__ import annotations

from tidewell.plans.builds_sql import _LOADABLE, LOAD_ACTIVITY_SQL, LOAD_SLEEP_SQL
from tidewell.plans.wellness_sql import _dbl

_DAY = ("CASE WHEN regexp_matches(day, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
        "THEN TRY_CAST(day AS DATE) END")
_VALUES = ("subject_id, day, total_sleep_duration, rem_sleep_duration, deep_sleep_duration, "
           "light_sleep_duration, efficiency, hr_lowest, hr_average, readiness_score")

SLEEP_RECORD_HISTORY_SQL = f"""WITH loads AS ({LOAD_SLEEP_SQL}),
typed AS (
  SELECT id, subject_id, {_DAY} AS day,
    {_dbl('total_sleep_duration')} AS total_sleep_duration, {_dbl('rem_sleep_duration')} AS rem_sleep_duration,
    {_dbl('deep_sleep_duration')} AS deep_sleep_duration, {_dbl('light_sleep_duration')} AS light_sleep_duration,
    {_dbl('efficiency')} AS efficiency, {_dbl('lowest_heart_rate')} AS hr_lowest,
    {_dbl('average_heart_rate')} AS hr_average, {_dbl('readiness_score')} AS readiness_score,
    fetched_at, row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, position) AS n
  FROM loads WHERE id IS NOT NULL),
changes AS (
  SELECT t.*, coalesce(({_VALUES.replace('subject_id', 't.subject_id', 1).replace(', ', ', t.')})
      IS DISTINCT FROM ({_VALUES.replace('subject_id', 'p.subject_id', 1).replace(', ', ', p.')}), true)
      OR p.id IS NULL AS starts
  FROM typed t LEFT JOIN typed p ON p.id = t.id AND p.n = t.n - 1),
versions AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY id ORDER BY n) AS version FROM changes)
SELECT a.id, CAST(a.version AS INTEGER) AS version, {_VALUES.replace('subject_id', 'a.subject_id', 1).replace(', ', ', a.')},
  a.fetched_at AS valid_from,
  (SELECT min(b.fetched_at) FROM versions b WHERE b.id = a.id AND b.version = a.version + 1 AND b.starts) AS valid_to,
  (SELECT count(*) FROM versions b WHERE b.id = a.id AND b.version = a.version) AS loads
FROM versions a WHERE a.starts"""

MISSING_DAY_CAUSES_SQL = f"""WITH {_LOADABLE},
requests AS (
  SELECT subject_id, feed, response_id, http_status, requested_start AS s, requested_end AS e,
    CASE WHEN ok THEN coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END AS answered
  FROM responses WHERE feed IN ('sleep', 'daily_activity') AND requested_start IS NOT NULL
    AND requested_end IS NOT NULL),
due AS (
  SELECT subject_id, feed, CAST(unnest(generate_series(min(s), max(e), INTERVAL 1 DAY)) AS DATE) AS day
  FROM requests GROUP BY subject_id, feed),
recorded AS (
  SELECT subject_id, 'sleep' AS feed, {_DAY} AS day FROM ({LOAD_SLEEP_SQL})
  UNION SELECT subject_id, 'daily_activity', {_DAY} FROM ({LOAD_ACTIVITY_SQL})),
missing AS (
  SELECT d.*, EXISTS (SELECT 1 FROM requests r WHERE r.subject_id = d.subject_id AND r.feed = d.feed
      AND d.day BETWEEN r.s AND r.e AND r.answered) AS answered
  FROM due d ANTI JOIN recorded c ON c.subject_id = d.subject_id AND c.feed = d.feed AND c.day = d.day),
runs AS (
  SELECT subject_id, feed, answered, min(day) AS first_day, max(day) AS last_day, count(*) AS days
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY subject_id, feed, answered ORDER BY day) AS INTEGER) AS run
        FROM missing) GROUP BY subject_id, feed, answered, run)
SELECT m.subject_id, m.feed, first_day, last_day, days, m.answered,
  count(DISTINCT r.response_id) AS failed_requests,
  coalesce(list_sort(list(DISTINCT r.http_status) FILTER (r.http_status IS NOT NULL)), []) AS error_statuses
FROM runs m LEFT JOIN requests r ON r.subject_id = m.subject_id AND r.feed = m.feed AND NOT r.answered
  AND r.s <= m.last_day AND r.e >= m.first_day AND r.s <= r.e
GROUP BY ALL"""

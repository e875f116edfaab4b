"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tidewell.plans.builds`."""

from __future__ import annotations

from tidewell.plans.wellness_sql import (
    _TS,
    DAILY_WELLNESS_CTE,
    LATEST_WEATHER_CTE,
    LONGEST_CTE,
    STG_SLEEP_CTE,
    STG_WEATHER_CTE,
    _dbl,
)
from tidewell.sources.responses import ACTIVITY_FIELDS, SLEEP_FIELDS

EMPTY_FEED_MARTS_SQL = f"""WITH {STG_SLEEP_CTE}, {LONGEST_CTE}
SELECT subject_id, day, efficiency AS sleep_score, total_sleep_duration / 3600.0 AS sleep_hours,
  CAST(NULL AS DOUBLE) AS temp_f, CAST(NULL AS DOUBLE) AS humidity,
  CAST(NULL AS VARCHAR) AS weather_condition, CAST(0 AS BIGINT) AS commit_count
FROM longest"""

ARCHIVE_RAW_JSON_SQL = "SELECT * FROM sleep_records"

# Responses whose body is complete JSON of the feed's shape.
_LOADABLE = """responses AS (
  SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
      THEN json_type(body) = CASE feed WHEN 'repo_events' THEN 'ARRAY' ELSE 'OBJECT' END
      ELSE false END AS ok
  FROM api_responses)"""


def _data_elements(feed: str) -> str:
    return f"""elements AS (
  SELECT response_id, subject_id, fetched_at, CAST(i + 1 AS INTEGER) AS position,
    json_extract(body, '$.data[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i
        FROM responses
        WHERE ok AND feed = '{feed}' AND json_type(body, '$.data') = 'ARRAY'))"""


def _fields(fields) -> str:
    return ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in fields)


LOAD_SLEEP_SQL = f"""WITH {_LOADABLE}, {_data_elements('sleep')}
SELECT response_id, subject_id, fetched_at, position, {_fields(SLEEP_FIELDS)},
  json_extract_string(e, '$.readiness.score') AS readiness_score
FROM elements WHERE json_type(e) = 'OBJECT'"""

LOAD_ACTIVITY_SQL = f"""WITH {_LOADABLE}, {_data_elements('daily_activity')}
SELECT response_id, subject_id, fetched_at, position, {_fields(ACTIVITY_FIELDS)}
FROM elements WHERE json_type(e) = 'OBJECT'"""

LOAD_REPO_EVENTS_SQL = f"""WITH {_LOADABLE},
elements AS (
  SELECT response_id, subject_id, CAST(i + 1 AS INTEGER) AS position,
    json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
        FROM responses WHERE ok AND feed = 'repo_events'))
SELECT response_id, subject_id, position,
  json_extract_string(e, '$.id') AS event_id, json_extract_string(e, '$.type') AS type,
  json_extract_string(e, '$.created_at') AS created_at,
  json_extract_string(e, '$.repo.name') AS repo_name,
  CASE WHEN json_type(e, '$.payload.commits') = 'ARRAY'
       THEN CAST(json_array_length(e, '$.payload.commits') AS INTEGER) END AS commit_count
FROM elements WHERE json_type(e) = 'OBJECT'"""

_RECORD_COUNT = """CASE
  WHEN feed IN ('sleep', 'daily_activity') THEN
    CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN
      CAST(len(list_filter(json_extract(body, '$.data[*]'), lambda x: json_type(x) = 'OBJECT'))
           AS BIGINT)
    ELSE 0 END
  WHEN feed = 'weather' THEN 1
  WHEN feed = 'repo_events' THEN coalesce(CAST(list_sum(list_transform(
      list_filter(json_extract(body, '$[*]'),
                  lambda x: json_type(x) = 'OBJECT'
                            AND json_extract_string(x, '$.type') = 'PushEvent'),
      lambda x: CASE WHEN json_type(x, '$.payload.commits') = 'ARRAY'
                     THEN json_array_length(x, '$.payload.commits') ELSE 0 END)) AS BIGINT), 0)
END"""

NIGHTLY_FEED_LOAD_SQL = f"""WITH {_LOADABLE}
SELECT response_id, subject_id, feed,
  CASE WHEN ok THEN 'loaded' ELSE 'skipped_api_error' END AS status,
  CASE WHEN ok THEN {_RECORD_COUNT} END AS record_count,
  CASE WHEN requested_start IS NOT NULL AND requested_end IS NOT NULL
       THEN strftime(requested_start, '%Y-%m-%d') || ' to ' || strftime(requested_end, '%Y-%m-%d')
  END AS date_range,
  CASE WHEN ok THEN NULL ELSE 'skipped' END AS error
FROM responses"""

LOAD_AUDIT_SQL = f"""WITH status AS ({NIGHTLY_FEED_LOAD_SQL.replace('SELECT response_id, subject_id, feed,', 'SELECT response_id, subject_id, feed, fetched_at,', 1)})
SELECT feed, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, count(*) AS responses,
  count(*) FILTER (WHERE status = 'loaded') AS loaded,
  count(*) FILTER (WHERE status = 'skipped_api_error') AS skipped,
  CAST(coalesce(sum(record_count) FILTER (WHERE status = 'loaded'), 0) AS BIGINT) AS records,
  count(DISTINCT subject_id) FILTER (WHERE status = 'loaded') AS subjects
FROM status GROUP BY ALL"""

INCREMENTAL_REFRESH_SQL = f"""WITH {_LOADABLE}, {_data_elements('sleep')},
loads AS (
  SELECT response_id, subject_id, fetched_at, position, {_fields(SLEEP_FIELDS)}
  FROM elements WHERE json_type(e) = 'OBJECT'),
typed AS (
  SELECT id, subject_id,
    CASE WHEN regexp_matches(day, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST(day AS DATE) END AS day,
    {_dbl('total_sleep_duration')} AS total_sleep_duration,
    {_dbl('rem_sleep_duration')} AS rem_sleep_duration,
    {_dbl('deep_sleep_duration')} AS deep_sleep_duration,
    {_dbl('efficiency')} AS efficiency,
    {_dbl('lowest_heart_rate')} AS hr_lowest,
    {_dbl('average_heart_rate')} AS hr_average,
    response_id, fetched_at, position
  FROM loads WHERE id IS NOT NULL)
SELECT id, subject_id, day, total_sleep_duration, rem_sleep_duration, deep_sleep_duration,
  efficiency, hr_lowest, hr_average, response_id
FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn FROM typed)
WHERE rn = 1"""

# The daily mart over the latest row of every landed record.
_DOUBLES = ("CASE WHEN json_type(body, '$.{0}.{1}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            "THEN CAST(json_extract_string(body, '$.{0}.{1}') AS DOUBLE) END")


def _struct(name: str, fields: tuple[str, ...]) -> str:
    members = ", ".join(f"'{f}': {_DOUBLES.format(name, f)}" for f in fields)
    return f"CASE WHEN json_type(body, '$.{name}') = 'OBJECT' THEN {{{members}}} END AS {name}"


INCREMENTAL_MARTS_REFRESH_SQL = f"""WITH latest_sleep AS ({INCREMENTAL_REFRESH_SQL}),
stg_sleep AS (SELECT * FROM latest_sleep WHERE day IS NOT NULL),
{_LOADABLE},
weather_observations AS (
  SELECT subject_id, fetched_at, TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) AS dt,
    {_struct('main', ('temp', 'feels_like', 'humidity', 'pressure'))},
    {_struct('wind', ('speed',))}, {_struct('clouds', ('all',))},
    list_transform(CAST(json_extract(body, '$.weather[*]') AS JSON[]),
      lambda w: {{'main': json_extract_string(w, '$.main'),
                 'description': json_extract_string(w, '$.description')}}) AS weather
  FROM responses WHERE ok AND feed = 'weather'),
{STG_WEATHER_CTE}, {LONGEST_CTE}, {LATEST_WEATHER_CTE},
loaded_events AS ({LOAD_REPO_EVENTS_SQL}),
latest_events AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY event_id
      ORDER BY r.fetched_at DESC, response_id DESC, position DESC) AS rn
    FROM loaded_events e JOIN api_responses r USING (response_id) WHERE event_id IS NOT NULL)
  WHERE rn = 1 AND type = 'PushEvent'),
commit_counts AS (
  SELECT subject_id, CAST(sum(coalesce(commit_count, 0)) AS BIGINT) AS commit_count,
    CASE WHEN regexp_matches(created_at, {_TS})
         THEN TRY_CAST(regexp_extract(created_at, {_TS}, 1) AS DATE) END AS day
  FROM latest_events GROUP BY ALL),
{DAILY_WELLNESS_CTE}
SELECT * FROM daily_wellness"""

# The marts as of the cutoff, but with the days of the range as a full rebuild gives them.
_EARLY_MARTS_SQL = INCREMENTAL_MARTS_REFRESH_SQL.replace(
    "api_responses", "(SELECT * FROM api_responses WHERE fetched_at < TIMESTAMPTZ '2025-10-15 00:00:00+00')")
_IN_RANGE = "day BETWEEN DATE '2025-10-14' AND DATE '2025-10-22'"
MART_DAY_BACKFILL_SQL = f"""SELECT * FROM ({INCREMENTAL_MARTS_REFRESH_SQL}) WHERE {_IN_RANGE}
UNION ALL SELECT * FROM ({_EARLY_MARTS_SQL}) WHERE NOT {_IN_RANGE}"""

"""Reference SQL (DuckDB dialect) for the staged relations and the marts.

Each constant states, over the raw tables registered as views under their own
names, what the like-named job in :mod:`tidewell.plans.wellness` returns.  The
tests run both and compare.  Shared pieces are common table expressions.
"""

from __future__ import annotations

# Number text with optional white space, sign, point and exponent (group 1 is the number).
_NUM = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$'"
# ISO-8601 date-time with optional 'Z' or offset (groups 1 and 2: date and clock time).
_TS = (r"'^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]"
       r"([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)"
       r"(?:Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*$'")


def _dbl(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_NUM}) "
            f"THEN TRY_CAST(regexp_extract({c}, {_NUM}, 1) AS DOUBLE) END")


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_NUM}) THEN TRY_CAST(round_even("
            f"TRY_CAST(regexp_extract({c}, {_NUM}, 1) AS DECIMAL(38,9)), 0) AS INTEGER) END")


STG_SLEEP_CTE = f"""stg_sleep AS (
  SELECT subject_id, id, CAST(day AS DATE) AS day,
    {_dbl('total_sleep_duration')} AS total_sleep_duration,
    {_dbl('rem_sleep_duration')} AS rem_sleep_duration,
    {_dbl('deep_sleep_duration')} AS deep_sleep_duration,
    {_dbl('efficiency')} AS efficiency,
    {_dbl('lowest_heart_rate')} AS hr_lowest,
    {_dbl('average_heart_rate')} AS hr_average
  FROM sleep_records)"""

STG_ACTIVITY_CTE = f"""stg_activity AS (
  SELECT subject_id, id, CAST(day AS DATE) AS day,
    {_int('score')} AS activity_score,
    {_int('active_calories')} AS active_calories,
    {_int('total_calories')} AS total_calories,
    {_int('steps')} AS steps,
    {_int('equivalent_walking_distance')} AS equivalent_walking_distance,
    {_int('sedentary_time')} AS sedentary_time
  FROM activity_records)"""

STG_WEATHER_CTE = """stg_weather AS (
  SELECT subject_id, to_timestamp(dt) AS dt, fetched_at,
    main.temp AS temp_kelvin, main.feels_like AS feels_like_kelvin,
    main.humidity AS humidity, main.pressure AS pressure,
    wind.speed AS wind_speed,
    weather[1].main AS weather_main, weather[1].description AS weather_description,
    clouds."all" AS clouds_all,
    (main.temp - 273.15) * 9.0 / 5.0 + 32.0 AS temp_f,
    CAST(timezone('UTC', to_timestamp(dt)) AS DATE) AS utc_day
  FROM weather_observations)"""

FLAT_COMMITS_CTE = """flat_commits AS (
  SELECT subject_id, id AS event_id, CAST(c.pos AS INTEGER) AS position,
    repo_name AS repo, c.commit.sha AS sha, c.commit.message AS message,
    c.commit.author.name AS author_name, c.commit.author.email AS author_email,
    c.commit.url AS url, created_at AS "timestamp"
  FROM (
    SELECT subject_id, id, repo.name AS repo_name, created_at,
      unnest(list_transform(payload.commits, lambda x, i: {'pos': i, 'commit': x})) AS c
    FROM repo_events
    WHERE type = 'PushEvent' AND payload.commits IS NOT NULL))"""

STG_COMMITS_CTE = f"""stg_commits AS (
  SELECT subject_id, sha, repo, message, author_name, author_email,
    CASE WHEN regexp_matches("timestamp", {_TS}) THEN TRY_CAST(
      regexp_extract("timestamp", {_TS}, 1) || ' ' || regexp_extract("timestamp", {_TS}, 2)
      AS TIMESTAMP) END AS committed_at,
    url
  FROM flat_commits)"""

LONGEST_CTE = """longest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, day
      ORDER BY total_sleep_duration DESC NULLS LAST, id ASC) AS rn
    FROM stg_sleep) WHERE rn = 1)"""

COMMIT_COUNTS_CTE = """commit_counts AS (
  SELECT subject_id, CAST(committed_at AS DATE) AS day, count(*) AS commit_count
  FROM stg_commits GROUP BY ALL)"""

LATEST_WEATHER_CTE = """latest_weather AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, utc_day
      ORDER BY dt DESC NULLS LAST, fetched_at DESC NULLS LAST, temp_f DESC NULLS LAST,
               humidity DESC NULLS LAST, weather_main ASC NULLS LAST) AS rn
    FROM stg_weather WHERE utc_day IS NOT NULL) WHERE rn = 1)"""

DAILY_WELLNESS_CTE = """daily_wellness AS (
  SELECT l.subject_id, l.day, l.efficiency AS sleep_score,
    l.total_sleep_duration / 3600.0 AS sleep_hours,
    w.temp_f, w.humidity, w.weather_main AS weather_condition,
    coalesce(c.commit_count, 0) AS commit_count
  FROM longest l
  LEFT JOIN latest_weather w ON w.subject_id = l.subject_id AND w.utc_day = l.day
  LEFT JOIN commit_counts c ON c.subject_id = l.subject_id AND c.day = l.day)"""

DAILY_CHAIN = ",\n".join([STG_SLEEP_CTE, STG_WEATHER_CTE, FLAT_COMMITS_CTE, STG_COMMITS_CTE,
                          LONGEST_CTE, COMMIT_COUNTS_CTE, LATEST_WEATHER_CTE,
                          DAILY_WELLNESS_CTE])

WEEKLY_CTE = """weekly_summary AS (
  SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
    avg(sleep_score) AS avg_sleep_score, avg(sleep_hours) AS avg_sleep_hours,
    CAST(sum(commit_count) AS BIGINT) AS total_commits, avg(temp_f) AS avg_temp_f,
    count(*) AS days_tracked
  FROM daily_wellness GROUP BY ALL)"""

STG_SLEEP_SQL = f"WITH {STG_SLEEP_CTE} SELECT * FROM stg_sleep"

STG_ACTIVITY_SQL = f"WITH {STG_ACTIVITY_CTE} SELECT * FROM stg_activity"

STG_WEATHER_SQL = f"WITH {STG_WEATHER_CTE} SELECT * EXCLUDE (utc_day) FROM stg_weather"

FLATTEN_PUSH_COMMITS_SQL = f"WITH {FLAT_COMMITS_CTE} SELECT * FROM flat_commits"

STG_COMMITS_SQL = f"WITH {FLAT_COMMITS_CTE}, {STG_COMMITS_CTE} SELECT * FROM stg_commits"

TRAILING_DAYS_SQL = (f"WITH {STG_SLEEP_CTE} SELECT * FROM stg_sleep "
                     "WHERE day BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'")

LONGEST_SLEEP_PER_DAY_SQL = (f"WITH {STG_SLEEP_CTE}, {LONGEST_CTE} "
                             "SELECT subject_id, day, id, total_sleep_duration, rem_sleep_duration, "
                             "deep_sleep_duration, efficiency, hr_lowest, hr_average FROM longest")

COMMIT_COUNTS_SQL = (f"WITH {FLAT_COMMITS_CTE}, {STG_COMMITS_CTE}, {COMMIT_COUNTS_CTE} "
                     "SELECT * FROM commit_counts")

DAILY_HEALTH_WEATHER_SQL = f"""WITH {STG_SLEEP_CTE}, {STG_WEATHER_CTE}, {LONGEST_CTE}
SELECT l.subject_id, l.day, l.efficiency AS sleep_score,
  l.total_sleep_duration / 3600.0 AS sleep_hours, w.temp_f, w.humidity, w.weather_main
FROM longest l LEFT JOIN stg_weather w ON w.subject_id = l.subject_id AND w.utc_day = l.day"""

DAILY_WELLNESS_SQL = f"WITH {DAILY_CHAIN} SELECT * FROM daily_wellness"

WEEKLY_SUMMARY_SQL = f"WITH {DAILY_CHAIN}, {WEEKLY_CTE} SELECT * FROM weekly_summary"

DAILY_WELLNESS_ACTIVITY_CTE = """daily_wellness_activity AS (
  SELECT d.*, a.activity_score, a.steps, a.active_calories
  FROM daily_wellness d LEFT JOIN (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY id) AS rn
      FROM stg_activity) WHERE rn = 1) a
  ON a.subject_id = d.subject_id AND a.day = d.day)"""

DAILY_WELLNESS_ACTIVITY_SQL = (f"WITH {DAILY_CHAIN}, {STG_ACTIVITY_CTE}, "
                               f"{DAILY_WELLNESS_ACTIVITY_CTE} "
                               "SELECT * FROM daily_wellness_activity")

WELLNESS_WITH_HEART_RATE_SQL = f"""WITH {DAILY_CHAIN},
heart AS (
  SELECT s.subject_id, CAST(timezone('UTC', e."timestamp") AS DATE) AS day, count(*) AS readings,
    avg(bpm) AS avg_bpm, min(bpm) AS min_bpm, max(bpm) AS max_bpm
  FROM (SELECT DISTINCT subject_id, device_id FROM subjects) s JOIN hr_event_log e USING (device_id)
  WHERE bpm IS NOT NULL AND e."timestamp" IS NOT NULL GROUP BY ALL)
SELECT d.*, coalesce(readings, 0) AS readings, avg_bpm, min_bpm, max_bpm
FROM daily_wellness d LEFT JOIN heart h ON h.subject_id = d.subject_id AND h.day = d.day"""

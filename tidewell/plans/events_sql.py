"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tidewell.plans.events`."""

from __future__ import annotations

EVENT_TOTALS_SQL = """SELECT count(*) AS total_events, CAST(avg(bpm) AS DOUBLE) AS avg_bpm
FROM hr_event_log"""

LAST_N_EVENTS_SQL = "SELECT * FROM hr_event_log ORDER BY id DESC LIMIT 100"

_WINDOW_STATS = """count(*) AS event_count,
  CAST(round(CAST(avg(bpm) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_bpm,
  max(bpm) AS max_bpm, min(bpm) AS min_bpm, min("timestamp") AS earliest,
  max("timestamp") AS latest"""

LAST_N_SUMMARY_SQL = f"""SELECT CASE WHEN count(*) > 0 THEN 'ok' ELSE 'empty' END AS status,
  {_WINDOW_STATS}
FROM (SELECT * FROM hr_event_log ORDER BY id DESC LIMIT 100)"""

NEW_SINCE_CURSOR_SQL = """SELECT CASE WHEN m > 0 THEN 'run' ELSE 'skip' END AS status,
  CASE WHEN m > 0 THEN CAST(1 AS BIGINT) END AS first_id,
  CASE WHEN m > 0 THEN m END AS last_id,
  CASE WHEN m > 0 THEN m END AS new_count,
  CASE WHEN m > 0 THEN 'streaming-' || CAST(m AS VARCHAR) END AS run_key
FROM (SELECT max(id) AS m FROM hr_event_log)"""

CONSUMER_LAG_SQL = """SELECT group_id, topic, count(*) AS partitions,
  CAST(coalesce(sum(coalesce(greatest(0, end_offset - position), 0)), 0) AS BIGINT) AS lag
FROM topic_offsets GROUP BY group_id, topic"""

STREAMING_SUMMARY_REFRESH_SQL = f"""WITH s AS (
  SELECT max(id) AS m, {_WINDOW_STATS}
  FROM (SELECT * FROM hr_event_log ORDER BY id DESC LIMIT 100))
SELECT CASE WHEN m > 0 THEN 'run' ELSE 'skip' END AS status,
  CASE WHEN m > 0 THEN CAST(1 AS BIGINT) END AS first_id,
  CASE WHEN m > 0 THEN m END AS last_id,
  CASE WHEN m > 0 THEN m END AS new_count,
  CASE WHEN m > 0 THEN 'streaming-' || CAST(m AS VARCHAR) END AS run_key,
  CASE WHEN m > 0 THEN event_count END AS event_count,
  CASE WHEN m > 0 THEN avg_bpm END AS avg_bpm,
  CASE WHEN m > 0 THEN max_bpm END AS max_bpm,
  CASE WHEN m > 0 THEN min_bpm END AS min_bpm,
  CASE WHEN m > 0 THEN earliest END AS earliest,
  CASE WHEN m > 0 THEN latest END AS latest
FROM s"""

STREAM_LAST_N_SUMMARY_SQL = f"""SELECT device_id, {_WINDOW_STATS}, max(id) AS last_id
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY id DESC) AS rn
      FROM hr_event_log) WHERE rn <= 100 GROUP BY device_id"""

HOURLY_BPM_PROFILE_SQL = """SELECT device_id, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
  count(*) AS readings, avg(bpm) AS avg_bpm, min(bpm) AS min_bpm, max(bpm) AS max_bpm
FROM hr_event_log WHERE bpm IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""

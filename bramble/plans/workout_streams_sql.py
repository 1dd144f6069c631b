"""DuckDB statements that state what the streaming workout jobs return over a whole feed."""

from __future__ import annotations

from bramble.plans.workouts_sql import EXERCISE_SUMMARY_SQL

# Landed events: one copy per (session_id, seq), valid events only, with their UTC date.
SET_EVENTS_INGEST_SQL = """
SELECT user_id, session_id, seq, ts, action, exercise, set_id, weight, reps,
       CAST(ts AS DATE) AS event_date
FROM (SELECT DISTINCT ON (session_id, seq) * FROM set_events)
WHERE action IN ('start', 'add', 'edit', 'toggle', 'delete', 'finish')
  AND (action NOT IN ('add', 'edit', 'toggle', 'delete') OR (set_id IS NOT NULL AND exercise IS NOT NULL))
"""

# Streamed summaries of finished sessions equal the batch summary over the whole feed.
STREAM_SESSION_STATE_SQL = EXERCISE_SUMMARY_SQL

# Activity sessions: a user's add events at most 30 minutes apart, in ts order, form one session.
STREAM_SESSION_TOTALS_SQL = r"""
WITH adds AS (SELECT * FROM (SELECT DISTINCT ON (session_id, seq) * FROM set_events) WHERE action = 'add'),
parsed AS (
  SELECT user_id, ts,
    CASE WHEN weight IS NULL OR weight = '' THEN 0
         WHEN regexp_matches(regexp_replace(weight, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(weight, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS BIGINT) END AS pw,
    CASE WHEN reps IS NULL OR reps = '' THEN 0
         WHEN regexp_matches(regexp_replace(reps, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(reps, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS BIGINT) END AS pr
  FROM adds
),
vals AS (
  SELECT user_id, ts, CASE WHEN pw IS NOT NULL AND pr IS NOT NULL THEN pw ELSE 0 END AS w,
                      CASE WHEN pw IS NOT NULL AND pr IS NOT NULL THEN pr ELSE 0 END AS r
  FROM parsed
),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000
                 THEN 1 ELSE 0 END AS new_session
  FROM vals
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_sec,
       count(*) AS n_sets, CAST(greatest(max(w), 0) AS BIGINT) AS max_weight, CAST(sum(w * r) AS BIGINT) AS volume
FROM numbered GROUP BY user_id, sid
"""

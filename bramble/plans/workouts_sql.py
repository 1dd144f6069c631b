"""DuckDB statements that state what the workout jobs return, over the raw tables."""

from __future__ import annotations

EXERCISE_CATALOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY b.b_bId, e.e_itemName, e.e_exerciseId) AS INTEGER) AS position,
       e.e_exerciseId, e.e_itemName, b.b_name AS body_part
FROM exercises e JOIN body_parts b ON e.e_bId = b.b_bId
"""

EXERCISES_BY_BODY_PART_SQL = f"""
WITH c AS ({EXERCISE_CATALOG_SQL})
SELECT body_part, list(e_itemName ORDER BY position) AS exercise_names, CAST(count(*) AS INTEGER) AS n_exercises
FROM c GROUP BY body_part
"""

EXERCISES_IN_BODY_PARTS_SQL = f"""
WITH c AS ({EXERCISE_CATALOG_SQL}) SELECT * FROM c WHERE body_part IN ('Legs', 'Core')
"""

PERSONAL_BESTS_SQL = """
WITH b AS (SELECT r.r_userId AS user_id, e.e_itemName AS exercise_name, max(r.r_weight) AS max_weight
           FROM records r JOIN exercises e ON r.r_exerciseId = e.e_exerciseId GROUP BY ALL)
SELECT user_id, exercise_name, max_weight,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY max_weight DESC, exercise_name) AS INTEGER) AS position
FROM b
"""

TRAINING_BALANCE_SQL = """
WITH j AS (SELECT r_userId AS user_id, CAST(date_trunc('month', r_logDate) AS DATE) AS month, b_bId, r_weight * r_reps AS v
           FROM records JOIN exercises ON r_exerciseId = e_exerciseId JOIN body_parts ON e_bId = b_bId),
g AS (SELECT m.user_id, m.month, b.b_bId AS body_part_id, b.b_name AS body_part,
             (SELECT count(*) FROM j WHERE (j.user_id, j.month, j.b_bId) = (m.user_id, m.month, b.b_bId)) AS sets,
             (SELECT coalesce(sum(v), 0) FROM j WHERE (j.user_id, j.month, j.b_bId) = (m.user_id, m.month, b.b_bId)) AS volume,
             (SELECT sum(v) FROM j WHERE (j.user_id, j.month) = (m.user_id, m.month)) AS total,
             (SELECT max(month) FROM j WHERE j.user_id = m.user_id AND j.b_bId = b.b_bId AND j.month <= m.month) AS last
      FROM (SELECT DISTINCT user_id, month FROM j) m, body_parts b)
SELECT user_id, month, body_part_id, body_part, sets, volume,
       CASE WHEN total <> 0 THEN 100 * CAST(volume AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CAST(date_diff('month', last, month) AS INTEGER) AS idle_months
FROM g
"""

EXERCISE_SUGGESTIONS_SQL = """
WITH t AS (SELECT DISTINCT r_userId AS u, e_exerciseId AS e FROM records JOIN exercises ON r_exerciseId = e_exerciseId),
n AS (SELECT e, count(*) AS n FROM t GROUP BY e),
o AS (SELECT a.e AS a, b.e AS b, count(*) AS both_n FROM t a JOIN t b ON a.u = b.u AND a.e <> b.e GROUP BY ALL),
j AS (SELECT a, b, both_n / (x.n + y.n - both_n) AS overlap FROM o JOIN n x ON x.e = a JOIN n y ON y.e = b),
m AS (SELECT u, count(*) AS trained FROM t GROUP BY u),
s AS (SELECT t.u, j.b AS e, round(sum(overlap) / any_value(trained), 9) AS score
      FROM t JOIN m ON m.u = t.u JOIN j ON j.a = t.e ANTI JOIN t k ON k.u = t.u AND k.e = j.b GROUP BY t.u, j.b),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY score DESC, e) AS position FROM s WHERE score > 0)
SELECT u AS user_id, CAST(position AS INTEGER) AS position, e AS exercise_id, e_itemName AS exercise_name, score
FROM r JOIN exercises ON e = e_exerciseId WHERE position <= 5
"""

RECORDS_FETCH_SQL = "SELECT r_logId, r_exerciseId, r_weight, r_reps FROM records WHERE r_userId = 1 AND r_setNumber = 1"

_EV = "ev AS (SELECT DISTINCT ON (session_id, seq) * FROM set_events)"

_CURRENT = f"""
{_EV},
su AS (SELECT session_id, arg_min(user_id, seq) AS user_id FROM ev GROUP BY session_id),
ps AS (
  SELECT session_id, set_id,
         min(seq) FILTER (WHERE action = 'add') AS add_seq,
         arg_min({{'e': exercise}}, seq) FILTER (WHERE action = 'add') AS ex,
         arg_max({{'w': weight, 'r': reps}}, seq) FILTER (WHERE action IN ('add', 'edit')) AS v,
         count_if(action = 'toggle') AS toggles,
         coalesce(bool_or(action = 'delete'), false) AS deleted
  FROM ev WHERE set_id IS NOT NULL GROUP BY session_id, set_id
),
cur AS (
  SELECT ps.session_id, ps.set_id, su.user_id, ps.ex.e AS exercise,
         CAST(row_number() OVER (PARTITION BY ps.session_id, ps.ex.e ORDER BY ps.add_seq, ps.set_id) AS INTEGER) AS set_number,
         ps.v.w AS weight, ps.v.r AS reps, ps.toggles % 2 = 1 AS done
  FROM ps JOIN su USING (session_id) WHERE ps.add_seq IS NOT NULL AND NOT ps.deleted
)"""

CURRENT_SETS_SQL = f"WITH {_CURRENT}\nSELECT * FROM cur"

_PARSE = r"""
parsed AS (
  SELECT *,
    CASE WHEN weight IS NULL OR weight = '' THEN 0
         WHEN regexp_matches(regexp_replace(weight, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(weight, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS BIGINT) END AS pw,
    CASE WHEN reps IS NULL OR reps = '' THEN 0
         WHEN regexp_matches(regexp_replace(reps, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(reps, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS BIGINT) END AS pr
  FROM done_sets
),
vals AS (
  SELECT *, CASE WHEN pw IS NOT NULL AND pr IS NOT NULL THEN pw ELSE 0 END AS w,
            CASE WHEN pw IS NOT NULL AND pr IS NOT NULL THEN pr ELSE 0 END AS r
  FROM parsed
)"""

_EXERCISE_SUMMARY = f"""
{_CURRENT},
fin AS (SELECT DISTINCT session_id FROM ev WHERE action = 'finish'),
done_sets AS (SELECT * FROM cur WHERE done AND session_id IN (SELECT session_id FROM fin)),
{_PARSE},
exs AS (
  SELECT session_id, min(user_id) AS user_id, exercise, count(*) AS sets,
         CAST(greatest(max(w), 0) AS BIGINT) AS max_weight, CAST(sum(w * r) AS BIGINT) AS volume
  FROM vals GROUP BY session_id, exercise
)"""

EXERCISE_SUMMARY_SQL = f"WITH {_EXERCISE_SUMMARY}\nSELECT session_id, user_id, exercise, sets, max_weight, volume FROM exs"

_REST = f"""
rfin AS (SELECT session_id, min(seq) AS fseq, arg_min(ts, seq) AS fts FROM ev WHERE action = 'finish' GROUP BY session_id),
tog AS (SELECT *, count(*) OVER (PARTITION BY session_id, set_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
        FROM ev WHERE action = 'toggle'),
marks AS (SELECT tog.session_id, tog.seq, tog.ts, rfin.fts FROM tog LEFT JOIN rfin USING (session_id)
          WHERE tog.n % 2 = 1 AND (rfin.fseq IS NULL OR tog.seq < rfin.fseq)),
marks2 AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY session_id ORDER BY seq), fts) AS e FROM marks),
rest AS (SELECT session_id, count(*) AS n_marks,
                CAST(floor(sum(CASE WHEN e IS NULL THEN 120000000
                                    ELSE greatest(0, least(120000000, epoch_us(e) - epoch_us(ts))) END) / 1000000) AS BIGINT)
                  AS rest_sec
         FROM marks2 GROUP BY session_id)"""

REST_INTERVALS_SQL = f"WITH {_EV},\n{_REST}\nSELECT * FROM rest"


def _label(s: str) -> str:
    return (f"CASE WHEN {s} < 3600 THEN CAST(CAST(floor({s} / 60) AS BIGINT) AS VARCHAR) || 'm ' || "
            f"CAST((({s} % 60) + 60) % 60 AS VARCHAR) || 's' "
            f"ELSE CAST(CAST(floor({s} / 3600) AS BIGINT) AS VARCHAR) || 'h ' || "
            f"CAST(CAST(floor(((({s} % 3600) + 3600) % 3600) / 60) AS BIGINT) AS VARCHAR) || 'm ' || "
            f"CAST((({s} % 60) + 60) % 60 AS VARCHAR) || 's' END")


_SESSIONS = f"""
{_EXERCISE_SUMMARY},
{_REST},
bounds AS (SELECT session_id, arg_min(user_id, seq) AS user_id,
                  min(ts) FILTER (WHERE action = 'start') AS start_ts, max(ts) FILTER (WHERE action = 'finish') AS finish_ts
           FROM ev GROUP BY session_id),
vol AS (SELECT session_id, sum(volume) AS volume FROM exs GROUP BY session_id),
s0 AS (SELECT b.session_id, b.user_id, CAST(v.volume AS BIGINT) AS volume,
              CAST(floor((epoch_us(b.finish_ts) - epoch_us(b.start_ts)) / 1000000) AS BIGINT) AS duration_sec,
              CAST(coalesce(rest.rest_sec, 0) AS BIGINT) AS rest_sec, b.finish_ts
       FROM bounds b JOIN vol v USING (session_id) LEFT JOIN rest USING (session_id)
       WHERE b.start_ts IS NOT NULL AND b.finish_ts IS NOT NULL),
s1 AS (SELECT *, CAST(greatest(0, duration_sec - rest_sec) AS BIGINT) AS active_sec FROM s0)"""

SESSION_SUMMARY_SQL = f"""WITH {_SESSIONS}
SELECT session_id, user_id, volume, duration_sec, rest_sec, active_sec,
       {_label('duration_sec')} AS duration_label, {_label('rest_sec')} AS rest_label,
       {_label('active_sec')} AS active_label
FROM s1"""

USER_TRAINING_TOTALS_SQL = f"""WITH {_SESSIONS}
SELECT user_id, count(*) AS sessions, CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec, CAST(sum(rest_sec) AS BIGINT) AS total_rest_sec,
       CAST(sum(active_sec) AS BIGINT) AS total_active_sec, min(finish_ts) AS first_finish, max(finish_ts) AS last_finish
FROM s1 GROUP BY user_id"""

TRAINING_LOG_BOOK_SQL = """
WITH d AS (SELECT r_userId AS user_id, e_itemName AS exercise_name, r_logDate AS log_date, count(*) AS sets,
                  CAST(sum(r_reps) AS BIGINT) AS reps, max(r_weight) AS max_weight,
                  CAST(sum(r_weight * r_reps) AS DECIMAL(26,2)) AS volume
           FROM records JOIN exercises ON r_exerciseId = e_exerciseId GROUP BY ALL)
SELECT *, best_before IS NULL OR max_weight > best_before AS is_record
FROM (SELECT d.*, (SELECT max(log_date) FROM d p WHERE p.user_id = d.user_id AND p.exercise_name = d.exercise_name
                     AND p.log_date < d.log_date) AS previous_date,
             (SELECT max(max_weight) FROM d p WHERE p.user_id = d.user_id AND p.exercise_name = d.exercise_name
                AND p.log_date < d.log_date) AS best_before FROM d)"""

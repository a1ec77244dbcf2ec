"""Reference SQL (DuckDB) for the tables kept current by the streams, stated as
what they hold once the whole enrollments table has arrived."""

from __future__ import annotations

from libretto.operators.measures_sql import DENORMALIZE_EXAM_FACTS_SQL
from libretto.sql_fragments import SESSIONS_CLEAN

CURRENT_OUTCOMES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY session_id, student_id
      ORDER BY recorded_at DESC NULLS LAST, passed DESC NULLS LAST, failed DESC NULLS LAST,
               grade DESC NULLS LAST, enrolled DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY session_id, student_id) AS n_versions
  FROM enrollments WHERE student_id IS NOT NULL
)
SELECT session_id, student_id, enrolled, passed, failed, grade, recorded_at,
       CAST(n_versions AS BIGINT) AS n_versions
FROM ranked WHERE rn = 1
"""

STREAMING_OUTCOME_UPSERT_SQL = f"""
SELECT session_id, student_id, enrolled, passed, failed, grade, recorded_at
FROM ({CURRENT_OUTCOMES_SQL})
"""

STREAMING_SIGNUP_COUNTS_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT s.program_id, CAST(date_trunc('month', s.exam_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS signups
FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
GROUP BY 1, 2
"""

STREAMING_LATE_REGISTRATIONS_SQL = f"""
WITH {SESSIONS_CLEAN},
delays AS (
  SELECT e.session_id, e.student_id, e.recorded_at, s.exam_date,
         CAST(CAST(e.recorded_at AS DATE) - s.exam_date AS BIGINT) AS delay_days
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE e.recorded_at IS NOT NULL AND s.exam_date IS NOT NULL
)
SELECT session_id, student_id, recorded_at, exam_date, delay_days,
       CASE WHEN delay_days < 0 THEN 'early' ELSE 'late' END AS reason
FROM delays WHERE delay_days > 90 OR delay_days < 0
"""

REGISTRATION_ROUNDS_SQL = """
WITH gaps AS (
  SELECT *, lag(recorded_at) OVER (PARTITION BY session_id ORDER BY recorded_at) AS previous
  FROM enrollments WHERE recorded_at IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (previous IS NULL OR recorded_at >= previous + INTERVAL 168 HOURS)
              OVER (PARTITION BY session_id ORDER BY recorded_at) AS round
  FROM gaps
)
SELECT session_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS n_registered, count(*) FILTER (passed = 1) AS n_passed,
       count(*) FILTER (failed = 1) AS n_failed
FROM numbered GROUP BY session_id, round
"""

REFERENCE_SQL = {
    "registration_rounds": REGISTRATION_ROUNDS_SQL,
    "current_outcomes": CURRENT_OUTCOMES_SQL,
    "streaming_outcome_upsert": STREAMING_OUTCOME_UPSERT_SQL,
    "streaming_signup_counts": STREAMING_SIGNUP_COUNTS_SQL,
    "streaming_late_registrations": STREAMING_LATE_REGISTRATIONS_SQL,
    "incremental_denormalize": DENORMALIZE_EXAM_FACTS_SQL,
}

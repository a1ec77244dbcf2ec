"""Reference SQL (DuckDB) for the data-quality reports in ``quality.py``."""

from __future__ import annotations

from libretto.sql_fragments import FACTS_CLEAN, SESSIONS_CLEAN

_SESSION_SHAPE = r"'\d{1,2}/\d{1,2}/\d{4}'"
_WIDE_SHAPE = r"'(?s)\d\d\D\d\d\D\d\d(\D.*)?'"
_ISO_SHAPE = r"'\d{4}-\d{2}-\d{2}'"

EXAM_DATE_QUARANTINE_SQL = f"""
WITH {SESSIONS_CLEAN}, {FACTS_CLEAN}
SELECT 'exam_sessions' AS source, session_id AS record_id, exam_date_raw AS raw_text,
       CASE WHEN exam_date_raw IS NULL OR exam_date_raw = '' THEN 'missing'
            WHEN regexp_full_match(exam_date_raw, {_SESSION_SHAPE}) THEN 'invalid_day'
            ELSE 'bad_format' END AS reason
FROM sessions_clean WHERE exam_date IS NULL
UNION ALL
SELECT 'exam_facts', student_id, exam_date_raw,
       CASE WHEN exam_date_raw IS NULL OR exam_date_raw = '' THEN 'missing'
            WHEN regexp_full_match(exam_date_raw, {_WIDE_SHAPE})
              OR regexp_full_match(exam_date_raw, {_ISO_SHAPE}) THEN 'invalid_day'
            ELSE 'bad_format' END
FROM facts_clean WHERE exam_date IS NULL
"""

STAR_INTEGRITY_REPORT_SQL = """
SELECT 'enrollment_unknown_session' AS check_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT session_id) AS BIGINT) AS n_distinct
FROM enrollments WHERE session_id NOT IN (SELECT session_id FROM exam_sessions)
UNION ALL
SELECT 'enrollment_unknown_student', count(*), count(DISTINCT student_id)
FROM enrollments WHERE student_id IS NOT NULL
  AND student_id NOT IN (SELECT student_id FROM students)
UNION ALL
SELECT 'enrollment_null_student', count(*), 0 FROM enrollments WHERE student_id IS NULL
UNION ALL
SELECT 'session_unknown_program', count(*), count(DISTINCT program_id)
FROM exam_sessions WHERE program_id NOT IN (SELECT program_id FROM programs)
UNION ALL
SELECT 'session_unknown_activity', count(*), count(DISTINCT activity_id)
FROM exam_sessions WHERE activity_id NOT IN (SELECT activity_id FROM activities)
"""

DUPLICATE_ENROLLMENT_REPORT_SQL = """
SELECT session_id, student_id, enrolled, passed, failed, grade, recorded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM enrollments
GROUP BY session_id, student_id, enrolled, passed, failed, grade, recorded_at
HAVING count(*) >= 2
"""

OUTCOME_FLAG_CHECK_SQL = """
SELECT session_id, student_id, 'both_outcomes' AS issue FROM enrollments
WHERE passed = 1 AND failed = 1
UNION ALL
SELECT session_id, student_id, 'missing_outcome' FROM enrollments
WHERE passed IS NULL OR failed IS NULL
UNION ALL
SELECT session_id, student_id, 'pass_grade_out_of_range' FROM enrollments
WHERE passed = 1 AND grade IS NOT NULL AND grade NOT BETWEEN 18 AND 30
UNION ALL
SELECT session_id, student_id, 'fail_grade_out_of_range' FROM enrollments
WHERE failed = 1 AND grade IS NOT NULL AND grade NOT BETWEEN 0 AND 17
UNION ALL
SELECT session_id, student_id, 'grade_without_outcome' FROM enrollments
WHERE grade IS NOT NULL AND passed = 0 AND failed = 0
"""

EXAM_DATE_FORMAT_PROFILE_SQL = rf"""
WITH {SESSIONS_CLEAN}, {FACTS_CLEAN}
SELECT 'exam_sessions' AS source,
       regexp_replace(regexp_replace(exam_date_raw, '[0-9]', '9', 'g'), '\pL', 'a', 'g') AS shape,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(exam_date) AS BIGINT) AS n_parsed
FROM sessions_clean GROUP BY 2
UNION ALL
SELECT 'exam_facts',
       regexp_replace(regexp_replace(exam_date_raw, '[0-9]', '9', 'g'), '\pL', 'a', 'g'),
       count(*), count(exam_date)
FROM facts_clean GROUP BY 2
"""

LAYOUT_PARITY_CHECK_SQL = f"""
WITH {SESSIONS_CLEAN}, {FACTS_CLEAN},
star AS (
  SELECT CAST(year(s.exam_date) AS BIGINT) AS exam_year, p.program_name,
         count(e.student_id) AS n
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  JOIN programs p ON s.program_id = p.program_id GROUP BY 1, 2
), wide AS (
  SELECT CAST(year(exam_date) AS BIGINT) AS exam_year, program_name, count(student_id) AS n
  FROM facts_clean GROUP BY 1, 2
)
SELECT coalesce(star.exam_year, wide.exam_year) AS exam_year,
       CASE WHEN star.n IS NOT NULL THEN star.program_name ELSE wide.program_name END
         AS program_name,
       CAST(coalesce(star.n, 0) AS BIGINT) AS star_enrollments,
       CAST(coalesce(wide.n, 0) AS BIGINT) AS wide_enrollments,
       CAST(coalesce(star.n, 0) - coalesce(wide.n, 0) AS BIGINT) AS difference
FROM star FULL OUTER JOIN wide
  ON star.exam_year IS NOT DISTINCT FROM wide.exam_year
 AND star.program_name IS NOT DISTINCT FROM wide.program_name
"""

REFERENCE_SQL = {
    "exam_date_quarantine": EXAM_DATE_QUARANTINE_SQL,
    "star_integrity_report": STAR_INTEGRITY_REPORT_SQL,
    "duplicate_enrollment_report": DUPLICATE_ENROLLMENT_REPORT_SQL,
    "outcome_flag_check": OUTCOME_FLAG_CHECK_SQL,
    "exam_date_format_profile": EXAM_DATE_FORMAT_PROFILE_SQL,
    "layout_parity_check": LAYOUT_PARITY_CHECK_SQL,
}

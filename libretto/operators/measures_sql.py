"""Reference SQL (DuckDB) for the preparation steps and shared measures."""

from __future__ import annotations

from libretto.sql_fragments import FACTS_CLEAN, SESSIONS_CLEAN, half_up

CLEAN_SESSION_DATES_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT session_id, program_id, activity_id, exam_date_raw, exam_date FROM sessions_clean
"""

CLEAN_WIDE_DATES_SQL = f"""
WITH {FACTS_CLEAN}
SELECT * FROM facts_clean
"""

DENORMALIZE_EXAM_FACTS_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT st.student_id, st.nationality, st.gender, p.program_id, p.program_name, p.degree_type,
       a.activity_id, a.activity_name, s.exam_date_raw, s.exam_date,
       e.enrolled, e.passed, e.failed, e.grade
FROM enrollments e
JOIN sessions_clean s ON e.session_id = s.session_id
JOIN programs p ON s.program_id = p.program_id
JOIN activities a ON s.activity_id = a.activity_id
JOIN students st ON e.student_id = st.student_id
"""

LOAD_STAR_TABLES_SQL = """
SELECT 'programs' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT program_id) AS BIGINT) AS n_keys FROM programs
UNION ALL SELECT 'activities', count(*), count(DISTINCT activity_id) FROM activities
UNION ALL SELECT 'students', count(*), count(DISTINCT student_id) FROM students
UNION ALL SELECT 'exam_sessions', count(*), count(DISTINCT session_id) FROM exam_sessions
UNION ALL SELECT 'enrollments', count(*), count(DISTINCT session_id) FROM enrollments
"""

LOAD_WIDE_TABLE_SQL = """
SELECT student_id, nationality, gender, program_id, program_name, degree_type, activity_id,
       activity_name, exam_date_raw, enrolled, passed, failed, grade
FROM exam_facts
"""

ENROLLMENT_SESSIONS_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT e.session_id, e.student_id, e.enrolled, e.passed, e.failed, e.grade,
       s.program_id, s.activity_id, s.exam_date
FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
"""

GRADED_PASSES_SQL = ENROLLMENT_SESSIONS_SQL + "WHERE e.passed = 1 AND e.grade IS NOT NULL\n"

ATTEMPTS_SQL = ENROLLMENT_SESSIONS_SQL + "WHERE e.passed = 1 OR e.failed = 1\n"

ACADEMIC_YEAR_SESSIONS_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT session_id, program_id, activity_id, exam_date_raw, exam_date FROM sessions_clean
WHERE exam_date >= DATE '2016-10-01' AND exam_date < DATE '2017-11-01'
"""

PASS_RATES_SQL = f"""
WITH {SESSIONS_CLEAN},
in_window AS (
  SELECT p.program_name, a.activity_name, e.passed, e.enrolled
  FROM enrollments e
  JOIN sessions_clean s ON e.session_id = s.session_id
  JOIN programs p ON s.program_id = p.program_id
  JOIN activities a ON s.activity_id = a.activity_id
  WHERE s.exam_date >= DATE '2016-10-01' AND s.exam_date < DATE '2017-11-01'
)
SELECT program_name, activity_name, CAST(count(activity_name) AS BIGINT) AS n_rows,
       CAST(sum(passed) AS BIGINT) AS n_passed, CAST(count(enrolled) AS BIGINT) AS n_enrolled,
       {half_up('sum(passed)', 'count(enrolled)', 3)} AS pass_rate
FROM in_window GROUP BY program_name, activity_name
"""

EXAM_CALENDAR_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT DISTINCT exam_date, activity_id, program_id FROM sessions_clean
"""

OVERLAP_DAYS_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT program_id, exam_date, CAST(count(DISTINCT activity_id) AS BIGINT) AS n_activities
FROM (SELECT DISTINCT exam_date, activity_id, program_id FROM sessions_clean)
GROUP BY program_id, exam_date HAVING count(DISTINCT activity_id) >= 2
"""

ACTIVITY_GRADES_SQL = """
SELECT s.program_id, s.activity_id, CAST(count(*) AS BIGINT) AS n_graded,
       avg(e.grade) AS avg_grade
FROM enrollments e JOIN exam_sessions s ON e.session_id = s.session_id
WHERE e.passed = 1 AND e.grade IS NOT NULL
GROUP BY s.program_id, s.activity_id
"""

ELIGIBLE_PROGRAMS_SQL = """
SELECT program_id, CAST(count(DISTINCT activity_id) AS BIGINT) AS n_activities
FROM exam_sessions GROUP BY program_id HAVING count(DISTINCT activity_id) >= 6
"""

ACTIVITY_SPAN_SQL = f"""
WITH {SESSIONS_CLEAN},
attempt_rows AS (
  SELECT e.student_id, s.exam_date, s.program_id
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE e.student_id IS NOT NULL AND (e.passed = 1 OR e.failed = 1)
), latest AS (
  SELECT student_id, program_id, row_number() OVER (
      PARTITION BY student_id ORDER BY exam_date DESC NULLS LAST, program_id DESC) AS rn
  FROM attempt_rows
)
SELECT a.student_id, min(a.exam_date) AS first_date, max(a.exam_date) AS last_date,
       CAST(max(a.exam_date) - min(a.exam_date) AS BIGINT) AS active_days,
       any_value(l.program_id) AS program_id
FROM attempt_rows a JOIN latest l ON a.student_id = l.student_id AND l.rn = 1
GROUP BY a.student_id
"""

_NAMED_ROWS = """
WITH named_rows AS (
  SELECT e.session_id, e.student_id, e.passed, e.failed, e.grade, p.program_name, a.activity_name
  FROM enrollments e
  JOIN exam_sessions s ON e.session_id = s.session_id
  JOIN programs p ON s.program_id = p.program_id
  JOIN activities a ON s.activity_id = a.activity_id
), passers AS (
  SELECT DISTINCT student_id FROM named_rows
  WHERE passed = 1 AND grade IS NOT NULL AND student_id IS NOT NULL
)"""

FAILURES_OF_PASSERS_SQL = _NAMED_ROWS + """
SELECT session_id, student_id, program_name, activity_name FROM named_rows
WHERE failed = 1 AND student_id IN (SELECT student_id FROM passers)
"""

FAILURES_PER_STUDENT_SQL = _NAMED_ROWS + """
SELECT program_name, activity_name, student_id, CAST(count(*) AS BIGINT) AS failures
FROM named_rows
WHERE failed = 1 AND student_id IN (SELECT student_id FROM passers)
GROUP BY program_name, activity_name, student_id
"""

TOP_K_PER_GROUP_SQL = """
WITH means AS (
  SELECT s.program_id, s.activity_id, sum(e.grade)::DOUBLE / count(*) AS avg_grade
  FROM enrollments e JOIN exam_sessions s ON e.session_id = s.session_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL
  GROUP BY s.program_id, s.activity_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY program_id ORDER BY avg_grade DESC, activity_id) AS INTEGER) AS rank
  FROM means
)
SELECT program_id, activity_id, avg_grade, rank FROM ranked WHERE rank <= 3
"""

REFERENCE_SQL = {
    "clean_session_dates": CLEAN_SESSION_DATES_SQL,
    "clean_wide_dates": CLEAN_WIDE_DATES_SQL,
    "persist_cleaned_sessions": CLEAN_SESSION_DATES_SQL,
    "denormalize_exam_facts": DENORMALIZE_EXAM_FACTS_SQL,
    "load_star_tables": LOAD_STAR_TABLES_SQL,
    "load_wide_table": LOAD_WIDE_TABLE_SQL,
    "enrollment_sessions": ENROLLMENT_SESSIONS_SQL,
    "graded_passes": GRADED_PASSES_SQL,
    "attempts": ATTEMPTS_SQL,
    "academic_year_sessions": ACADEMIC_YEAR_SESSIONS_SQL,
    "pass_rates": PASS_RATES_SQL,
    "exam_calendar": EXAM_CALENDAR_SQL,
    "overlap_days": OVERLAP_DAYS_SQL,
    "activity_grades": ACTIVITY_GRADES_SQL,
    "eligible_programs": ELIGIBLE_PROGRAMS_SQL,
    "activity_span": ACTIVITY_SPAN_SQL,
    "failures_of_passers": FAILURES_OF_PASSERS_SQL,
    "failures_per_student": FAILURES_PER_STUDENT_SQL,
    "top_k_per_group": TOP_K_PER_GROUP_SQL,
}

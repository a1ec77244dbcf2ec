"""Reference SQL (DuckDB) for the student analyses in ``students.py``."""

from __future__ import annotations

from libretto.sql_fragments import SESSIONS_CLEAN, half_up

_ATTEMPTS = f"""
WITH {SESSIONS_CLEAN},
att AS (
  SELECT e.*, s.program_id, s.activity_id, s.exam_date
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE (e.passed = 1 OR e.failed = 1) AND e.student_id IS NOT NULL AND s.exam_date IS NOT NULL
)"""

STUDENT_CAREER_SUMMARY_SQL = f"""
WITH {SESSIONS_CLEAN},
rows AS (
  SELECT e.*, s.program_id, s.exam_date,
         coalesce(e.passed = 1, false) OR coalesce(e.failed = 1, false) AS is_attempt,
         coalesce(e.passed = 1, false) AND e.grade IS NOT NULL AS is_graded
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE e.student_id IS NOT NULL
)
SELECT student_id, CAST(count(*) AS BIGINT) AS n_signups,
       CAST(count(*) FILTER (WHERE is_attempt) AS BIGINT) AS n_attempts,
       CAST(count(*) FILTER (WHERE passed = 1) AS BIGINT) AS n_passes,
       CAST(count(*) FILTER (WHERE is_graded) AS BIGINT) AS n_graded,
       avg(grade) FILTER (WHERE is_graded) AS avg_grade,
       CAST(count(DISTINCT program_id) AS BIGINT) AS n_programs,
       min(exam_date) FILTER (WHERE is_attempt) AS first_date,
       max(exam_date) FILTER (WHERE is_attempt) AS last_date
FROM rows GROUP BY student_id
"""

ATTEMPTS_BEFORE_FIRST_PASS_SQL = _ATTEMPTS + """,
firsts AS (
  SELECT student_id, program_id, activity_id, min(exam_date) AS first_pass_date
  FROM att WHERE passed = 1 GROUP BY student_id, program_id, activity_id
)
SELECT f.student_id, f.program_id, f.activity_id, f.first_pass_date,
       CAST(count(DISTINCT CASE WHEN a.failed = 1 AND a.exam_date < f.first_pass_date
                                THEN a.session_id END) AS BIGINT) AS failures_before
FROM firsts f JOIN att a
  ON a.student_id = f.student_id AND a.program_id = f.program_id
 AND a.activity_id = f.activity_id
GROUP BY f.student_id, f.program_id, f.activity_id, f.first_pass_date
"""

TRIAL_AND_ERROR_BY_DATE_SQL = _ATTEMPTS + f""",
firsts AS (
  SELECT student_id, program_id, activity_id, min(exam_date) AS first_pass_date
  FROM att WHERE passed = 1 GROUP BY student_id, program_id, activity_id
), per_student AS (
  SELECT f.student_id, f.program_id, f.activity_id,
         count(DISTINCT CASE WHEN a.failed = 1 AND a.exam_date < f.first_pass_date
                             THEN a.session_id END) AS failures_before
  FROM firsts f JOIN att a
    ON a.student_id = f.student_id AND a.program_id = f.program_id
   AND a.activity_id = f.activity_id
  GROUP BY f.student_id, f.program_id, f.activity_id
), means AS (
  SELECT x.program_id, p.program_name, x.activity_id, c.activity_name,
         count(*) AS n_students, sum(failures_before) AS total
  FROM per_student x JOIN programs p ON x.program_id = p.program_id
  JOIN activities c ON x.activity_id = c.activity_id
  GROUP BY x.program_id, p.program_name, x.activity_id, c.activity_name
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY program_id ORDER BY total::DOUBLE / n_students DESC, activity_id) AS rn
  FROM means
)
SELECT program_id, program_name, activity_id, activity_name, CAST(n_students AS BIGINT) AS n_students,
       {half_up('total', 'n_students', 3)} AS avg_failures_before
FROM ranked WHERE rn <= 3
"""

STUDENT_SAME_DAY_CONFLICTS_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT e.student_id, s.exam_date, CAST(count(DISTINCT s.activity_id) AS BIGINT) AS n_activities,
       CAST(count(*) AS BIGINT) AS n_signups
FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
WHERE e.student_id IS NOT NULL AND s.exam_date IS NOT NULL AND s.activity_id IS NOT NULL
GROUP BY e.student_id, s.exam_date HAVING count(DISTINCT s.activity_id) >= 2
"""

COHORT_ACTIVITY_BY_YEAR_SQL = _ATTEMPTS + """,
years AS (SELECT DISTINCT student_id, CAST(year(exam_date) AS BIGINT) AS exam_year FROM att),
cohorts AS (SELECT student_id, min(exam_year) AS cohort_year FROM years GROUP BY student_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT c.cohort_year, y.exam_year, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_students,
       count(*)::DOUBLE / s.cohort_size AS active_share
FROM years y JOIN cohorts c ON y.student_id = c.student_id
JOIN sizes s ON c.cohort_year = s.cohort_year
GROUP BY c.cohort_year, y.exam_year, s.cohort_size
"""

TOP_STUDENTS_BY_PROGRAM_SQL = """
WITH per_student AS (
  SELECT s.program_id, e.student_id, count(*) AS n_graded, avg(e.grade) AS avg_grade
  FROM enrollments e JOIN exam_sessions s ON e.session_id = s.session_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL AND e.student_id IS NOT NULL
    AND s.program_id IS NOT NULL
  GROUP BY s.program_id, e.student_id HAVING count(*) >= 4
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY program_id ORDER BY avg_grade DESC, n_graded DESC, student_id) AS rn
  FROM per_student
)
SELECT program_id, student_id, CAST(n_graded AS BIGINT) AS n_graded, avg_grade,
       CAST(rn AS INTEGER) AS rank
FROM ranked WHERE rn <= 10
"""

PROGRAM_SWITCHERS_SQL = _ATTEMPTS + """,
firsts AS (
  SELECT student_id, program_id, row_number() OVER (
      PARTITION BY student_id ORDER BY exam_date, program_id) AS rn_first,
         row_number() OVER (
      PARTITION BY student_id ORDER BY exam_date DESC, program_id DESC) AS rn_last
  FROM att WHERE program_id IS NOT NULL
)
SELECT a.student_id, CAST(count(DISTINCT a.program_id) AS BIGINT) AS n_programs,
       any_value(f.program_id) AS first_program_id, any_value(l.program_id) AS last_program_id
FROM att a
JOIN firsts f ON f.student_id = a.student_id AND f.rn_first = 1
JOIN firsts l ON l.student_id = a.student_id AND l.rn_last = 1
WHERE a.program_id IS NOT NULL
GROUP BY a.student_id HAVING count(DISTINCT a.program_id) >= 2
"""

REFERENCE_SQL = {
    "student_career_summary": STUDENT_CAREER_SUMMARY_SQL,
    "attempts_before_first_pass": ATTEMPTS_BEFORE_FIRST_PASS_SQL,
    "trial_and_error_by_date": TRIAL_AND_ERROR_BY_DATE_SQL,
    "student_same_day_conflicts": STUDENT_SAME_DAY_CONFLICTS_SQL,
    "cohort_activity_by_year": COHORT_ACTIVITY_BY_YEAR_SQL,
    "top_students_by_program": TOP_STUDENTS_BY_PROGRAM_SQL,
    "program_switchers": PROGRAM_SWITCHERS_SQL,
}

TIME_TO_DEGREE_PROGRESS_SQL = f"""
WITH {SESSIONS_CLEAN},
sat AS (
  SELECT e.student_id, s.program_id, s.activity_id, s.exam_date, e.passed
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE (e.passed = 1 OR e.failed = 1) AND e.student_id IS NOT NULL AND s.exam_date IS NOT NULL
), first_pass AS (
  SELECT student_id, program_id, activity_id, min(exam_date) AS day
  FROM sat WHERE passed = 1 GROUP BY 1, 2, 3
), days AS (
  SELECT student_id, program_id, exam_date, count(*) AS n_attempts,
         count(CASE WHEN passed = 1 THEN 1 END) AS n_passes
  FROM sat GROUP BY 1, 2, 3
), progress AS (
  SELECT d.*,
         (SELECT count(*) FROM first_pass f
           WHERE f.student_id = d.student_id AND f.program_id = d.program_id
             AND f.day <= d.exam_date) AS courses_passed,
         (SELECT sum(x.n_attempts) FROM days x
           WHERE x.student_id = d.student_id AND x.program_id = d.program_id
             AND x.exam_date <= d.exam_date) AS cum_attempts,
         (SELECT sum(x.n_passes) FROM days x
           WHERE x.student_id = d.student_id AND x.program_id = d.program_id
             AND x.exam_date <= d.exam_date) AS cum_passes,
         (SELECT min(x.exam_date) FROM days x
           WHERE x.student_id = d.student_id AND x.program_id = d.program_id) AS first_day
  FROM days d
)
SELECT student_id, program_id, exam_date,
       CAST(date_diff('day', first_day, exam_date) AS INTEGER) AS days_since_first,
       CAST(n_attempts AS BIGINT) AS n_attempts, CAST(n_passes AS BIGINT) AS n_passes,
       CAST(cum_attempts AS BIGINT) AS cum_attempts, CAST(cum_passes AS BIGINT) AS cum_passes,
       CAST(courses_passed AS BIGINT) AS courses_passed
FROM progress
"""

REFERENCE_SQL["time_to_degree_progress"] = TIME_TO_DEGREE_PROGRESS_SQL

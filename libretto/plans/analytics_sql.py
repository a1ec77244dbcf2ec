"""Reference SQL (DuckDB) for the analyses in ``analytics.py``."""

from __future__ import annotations

from libretto.sql_fragments import SESSIONS_CLEAN, academic_year, half_up, ratio

_JOINED_FOUR = f"""
WITH {SESSIONS_CLEAN},
joined AS (
  SELECT e.*, s.program_id, s.activity_id, s.exam_date, p.program_name, p.degree_type,
         a.activity_name, {academic_year('s.exam_date')} AS academic_year
  FROM enrollments e
  JOIN sessions_clean s ON e.session_id = s.session_id
  JOIN programs p ON s.program_id = p.program_id
  JOIN activities a ON s.activity_id = a.activity_id
  WHERE s.exam_date IS NOT NULL
)"""

PASS_RATE_BY_ACADEMIC_YEAR_SQL = _JOINED_FOUR + f"""
SELECT academic_year, program_name, activity_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(passed) AS BIGINT) AS n_passed, CAST(count(enrolled) AS BIGINT) AS n_enrolled,
       {ratio('sum(passed)', 'count(enrolled)')} AS pass_rate
FROM joined GROUP BY academic_year, program_name, activity_name
"""

HARDEST_EXAMS_BY_ACADEMIC_YEAR_SQL = _JOINED_FOUR + f""",
grouped AS (
  SELECT academic_year, program_name, activity_name, count(*) AS n_rows,
         sum(passed) AS n_passed, count(enrolled) AS n_enrolled
  FROM joined WHERE activity_name IS NOT NULL
  GROUP BY academic_year, program_name, activity_name
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY academic_year, program_name
      ORDER BY {ratio('n_passed', 'n_enrolled')} ASC NULLS FIRST, activity_name) AS rn
  FROM grouped WHERE n_rows >= 10
)
SELECT academic_year, program_name, activity_name, CAST(n_passed AS BIGINT) AS n_passed,
       CAST(n_enrolled AS BIGINT) AS n_enrolled,
       {half_up('n_passed', 'n_enrolled', 3)} AS pass_rate, CAST(rn AS INTEGER) AS rank
FROM ranked WHERE rn <= 10
"""

_DATED_SIGNUPS = f"""
WITH {SESSIONS_CLEAN},
dated AS (
  SELECT e.*, s.program_id, s.activity_id, s.exam_date,
         {academic_year('s.exam_date')} AS academic_year
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE s.exam_date IS NOT NULL
)"""

ACTIVITY_PASS_RATE_TREND_SQL = _DATED_SIGNUPS + f""",
rates AS (
  SELECT program_id, activity_id, academic_year,
         {ratio('sum(passed)', 'count(enrolled)')} AS pass_rate
  FROM dated GROUP BY program_id, activity_id, academic_year
)
SELECT r.program_id, r.activity_id, r.academic_year, r.pass_rate,
       p.pass_rate AS prev_pass_rate, r.pass_rate - p.pass_rate AS change
FROM rates r LEFT JOIN rates p
  ON r.program_id = p.program_id AND r.activity_id = p.activity_id
 AND p.academic_year = r.academic_year - 1
"""

PASS_RATE_BY_DEGREE_TYPE_YEAR_SQL = _DATED_SIGNUPS + f"""
SELECT p.degree_type, d.academic_year, CAST(sum(d.passed) AS BIGINT) AS n_passed,
       CAST(count(d.enrolled) AS BIGINT) AS n_enrolled,
       {ratio('sum(d.passed)', 'count(d.enrolled)')} AS pass_rate
FROM dated d JOIN programs p ON d.program_id = p.program_id
GROUP BY p.degree_type, d.academic_year
"""

PASS_RATE_BY_NATIONALITY_SQL = f"""
SELECT st.nationality, p.degree_type, CAST(count(DISTINCT st.student_id) AS BIGINT) AS n_students,
       CAST(sum(e.passed) AS BIGINT) AS n_passed, CAST(count(e.enrolled) AS BIGINT) AS n_enrolled,
       {ratio('sum(e.passed)', 'count(e.enrolled)')} AS pass_rate,
       avg(CASE WHEN e.passed = 1 AND e.grade IS NOT NULL THEN e.grade END) AS avg_grade
FROM enrollments e
JOIN exam_sessions s ON e.session_id = s.session_id
JOIN programs p ON s.program_id = p.program_id
JOIN students st ON e.student_id = st.student_id
GROUP BY st.nationality, p.degree_type
"""

MONTHLY_SIGNUPS_WITH_CHANGE_SQL = _DATED_SIGNUPS + """,
counts AS (
  SELECT program_id, CAST(date_trunc('month', exam_date) AS DATE) AS month, count(*) AS signups
  FROM dated WHERE program_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.program_id, c.month, CAST(c.signups AS BIGINT) AS signups,
       CAST(coalesce(p.signups, 0) AS BIGINT) AS prev_signups,
       CAST(c.signups - coalesce(p.signups, 0) AS BIGINT) AS change
FROM counts c LEFT JOIN counts p
  ON c.program_id = p.program_id AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

EXAM_DAY_LOAD_SQL = f"""
WITH {SESSIONS_CLEAN},
days AS (
  SELECT exam_date, count(DISTINCT session_id) AS n_sittings,
         count(DISTINCT program_id) AS n_programs
  FROM sessions_clean WHERE exam_date IS NOT NULL GROUP BY exam_date
), load AS (
  SELECT s.exam_date, count(*) AS n_signups, count(DISTINCT e.student_id) AS n_students
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE s.exam_date IS NOT NULL GROUP BY s.exam_date
)
SELECT d.exam_date, CAST(d.n_sittings AS BIGINT) AS n_sittings,
       CAST(d.n_programs AS BIGINT) AS n_programs,
       CAST(coalesce(l.n_signups, 0) AS BIGINT) AS n_signups,
       CAST(coalesce(l.n_students, 0) AS BIGINT) AS n_students
FROM days d LEFT JOIN load l ON d.exam_date = l.exam_date
"""

EMPTY_SITTINGS_SQL = f"""
SELECT program_id, CAST(count(DISTINCT session_id) AS BIGINT) AS n_sittings,
       CAST(count(DISTINCT CASE WHEN session_id NOT IN (SELECT session_id FROM enrollments)
                                THEN session_id END) AS BIGINT) AS n_empty,
       {ratio("count(DISTINCT CASE WHEN session_id NOT IN (SELECT session_id FROM enrollments) THEN session_id END)", "count(DISTINCT session_id)")} AS empty_share
FROM exam_sessions WHERE program_id IS NOT NULL GROUP BY program_id
"""

SPLIT_SITTING_CALENDAR_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT program_id, activity_id, exam_date, CAST(count(DISTINCT session_id) AS BIGINT) AS n_sittings,
       list_sort(list(DISTINCT session_id)) AS session_ids
FROM sessions_clean WHERE exam_date IS NOT NULL
GROUP BY program_id, activity_id, exam_date HAVING count(DISTINCT session_id) >= 2
"""

GRADE_DISTRIBUTION_BY_ACTIVITY_SQL = """
WITH counts AS (
  SELECT s.program_id, s.activity_id, e.grade, count(*) AS n
  FROM enrollments e JOIN exam_sessions s ON e.session_id = s.session_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL
  GROUP BY s.program_id, s.activity_id, e.grade
)
SELECT program_id, activity_id, grade, CAST(n AS BIGINT) AS n,
       n::DOUBLE / sum(n) OVER (PARTITION BY program_id, activity_id) AS share
FROM counts
"""

GRADE_QUARTILES_BY_PROGRAM_SQL = """
WITH g AS (
  SELECT s.program_id, e.grade,
         row_number() OVER (PARTITION BY s.program_id ORDER BY e.grade) AS r,
         count(*) OVER (PARTITION BY s.program_id) AS n
  FROM enrollments e JOIN exam_sessions s ON e.session_id = s.session_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL AND s.program_id IS NOT NULL
)
SELECT program_id, CAST(max(n) AS BIGINT) AS n_graded, min(grade) AS min_grade,
       min(CASE WHEN 4 * r >= n THEN grade END) AS q1_grade,
       min(CASE WHEN 2 * r >= n THEN grade END) AS median_grade,
       min(CASE WHEN 4 * r >= 3 * n THEN grade END) AS q3_grade,
       max(grade) AS max_grade
FROM g GROUP BY program_id
"""

OUTLIER_SITTINGS_SQL = """
WITH g AS (
  SELECT e.session_id, s.program_id, s.activity_id, e.grade
  FROM enrollments e JOIN exam_sessions s ON e.session_id = s.session_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL
), course AS (
  SELECT program_id, activity_id, avg(grade) AS course_mean, stddev_pop(grade) AS course_sd
  FROM g GROUP BY program_id, activity_id
), sitting AS (
  SELECT session_id, program_id, activity_id, count(*) AS n_graded, avg(grade) AS sitting_mean
  FROM g GROUP BY session_id, program_id, activity_id HAVING count(*) >= 5
)
SELECT s.session_id, s.program_id, s.activity_id, CAST(s.n_graded AS BIGINT) AS n_graded,
       s.sitting_mean, c.course_mean, c.course_sd,
       (s.sitting_mean - c.course_mean) / c.course_sd AS z
FROM sitting s JOIN course c ON s.program_id = c.program_id AND s.activity_id = c.activity_id
WHERE c.course_sd > 0 AND abs(s.sitting_mean - c.course_mean) > c.course_sd
"""

_GRADED_STAR = """
WITH rows AS (
  SELECT st.nationality, st.gender, p.degree_type, e.grade, s.exam_date_raw, s.session_id
  FROM enrollments e
  JOIN exam_sessions s ON e.session_id = s.session_id
  JOIN programs p ON s.program_id = p.program_id
  JOIN students st ON e.student_id = st.student_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL
)"""

GRADES_ROLLUP_BY_NATIONALITY_GENDER_DEGREE_SQL = _GRADED_STAR + """
SELECT nationality, gender, degree_type,
       CAST(grouping(nationality) + grouping(gender) + grouping(degree_type) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS n, avg(grade) AS avg_grade
FROM rows GROUP BY ROLLUP (nationality, gender, degree_type)
"""

GENDER_GRADE_GAP_BY_DEGREE_SQL = f"""
WITH {SESSIONS_CLEAN},
rows AS (
  SELECT st.gender, p.degree_type, e.grade, CAST(year(s.exam_date) AS BIGINT) AS exam_year
  FROM enrollments e
  JOIN sessions_clean s ON e.session_id = s.session_id
  JOIN programs p ON s.program_id = p.program_id
  JOIN students st ON e.student_id = st.student_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL AND s.exam_date IS NOT NULL
)
SELECT degree_type, exam_year,
       CAST(count(CASE WHEN gender = 'F' THEN 1 END) AS BIGINT) AS n_f,
       avg(CASE WHEN gender = 'F' THEN grade END) AS avg_grade_f,
       CAST(count(CASE WHEN gender = 'M' THEN 1 END) AS BIGINT) AS n_m,
       avg(CASE WHEN gender = 'M' THEN grade END) AS avg_grade_m,
       avg(CASE WHEN gender = 'F' THEN grade END) - avg(CASE WHEN gender = 'M' THEN grade END) AS gap
FROM rows GROUP BY degree_type, exam_year
"""

REFERENCE_SQL = {
    "pass_rate_by_academic_year": PASS_RATE_BY_ACADEMIC_YEAR_SQL,
    "hardest_exams_by_academic_year": HARDEST_EXAMS_BY_ACADEMIC_YEAR_SQL,
    "activity_pass_rate_trend": ACTIVITY_PASS_RATE_TREND_SQL,
    "pass_rate_by_degree_type_year": PASS_RATE_BY_DEGREE_TYPE_YEAR_SQL,
    "pass_rate_by_nationality": PASS_RATE_BY_NATIONALITY_SQL,
    "monthly_signups_with_change": MONTHLY_SIGNUPS_WITH_CHANGE_SQL,
    "exam_day_load": EXAM_DAY_LOAD_SQL,
    "empty_sittings": EMPTY_SITTINGS_SQL,
    "split_sitting_calendar": SPLIT_SITTING_CALENDAR_SQL,
    "grade_distribution_by_activity": GRADE_DISTRIBUTION_BY_ACTIVITY_SQL,
    "grade_quartiles_by_program": GRADE_QUARTILES_BY_PROGRAM_SQL,
    "outlier_sittings": OUTLIER_SITTINGS_SQL,
    "grades_rollup_by_nationality_gender_degree": GRADES_ROLLUP_BY_NATIONALITY_GENDER_DEGREE_SQL,
    "gender_grade_gap_by_degree": GENDER_GRADE_GAP_BY_DEGREE_SQL,
}

EXAM_PERIOD_LOAD_SQL = f"""
WITH {SESSIONS_CLEAN},
periods AS (
  SELECT session_id, {academic_year('exam_date')} AS academic_year,
         CASE WHEN month(exam_date) IN (1, 2) THEN 'winter'
              WHEN month(exam_date) IN (6, 7) THEN 'summer'
              WHEN month(exam_date) = 9 THEN 'september' ELSE 'other' END AS exam_period
  FROM sessions_clean WHERE exam_date IS NOT NULL
), sittings AS (
  SELECT academic_year, exam_period, count(*) AS n_sittings FROM periods GROUP BY 1, 2
), signups AS (
  SELECT p.academic_year, p.exam_period, count(*) AS n_signups, sum(e.passed) AS n_passed,
         count(e.enrolled) AS n_enrolled
  FROM enrollments e JOIN periods p ON e.session_id = p.session_id GROUP BY 1, 2
)
SELECT s.academic_year, s.exam_period, CAST(s.n_sittings AS BIGINT) AS n_sittings,
       CAST(coalesce(u.n_signups, 0) AS BIGINT) AS n_signups,
       CAST(u.n_passed AS BIGINT) AS n_passed,
       CAST(coalesce(u.n_enrolled, 0) AS BIGINT) AS n_enrolled,
       {ratio('u.n_passed', 'coalesce(u.n_enrolled, 0)')} AS pass_rate
FROM sittings s LEFT JOIN signups u
  ON s.academic_year = u.academic_year AND s.exam_period = u.exam_period
"""

RETAKE_SUCCESS_BY_ATTEMPT_SQL = f"""
WITH {SESSIONS_CLEAN},
sat AS (
  SELECT e.student_id, s.program_id, s.activity_id, e.session_id, s.exam_date,
         max(CASE WHEN e.passed = 1 THEN 1 ELSE 0 END) AS passed
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE (e.passed = 1 OR e.failed = 1) AND e.student_id IS NOT NULL AND s.exam_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, program_id, activity_id
                               ORDER BY exam_date, session_id) AS attempt_number
  FROM sat
)
SELECT program_id, CAST(attempt_number AS INTEGER) AS attempt_number,
       CAST(count(*) AS BIGINT) AS n_attempts, CAST(sum(passed) AS BIGINT) AS n_passed,
       sum(passed)::DOUBLE / count(*) AS pass_rate
FROM numbered GROUP BY 1, 2
"""

REFERENCE_SQL["exam_period_load"] = EXAM_PERIOD_LOAD_SQL
REFERENCE_SQL["retake_success_by_attempt"] = RETAKE_SUCCESS_BY_ATTEMPT_SQL

COURSE_GRADE_INFLATION_SQL = f"""
WITH {SESSIONS_CLEAN},
graded AS (
  SELECT s.program_id, s.activity_id, {academic_year('s.exam_date')}::HUGEINT AS y,
         e.grade::HUGEINT AS g
  FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
  WHERE e.passed = 1 AND e.grade IS NOT NULL AND s.exam_date IS NOT NULL
), yearly AS (
  SELECT program_id, activity_id, y, sum(g)::DOUBLE / count(*) AS avg_grade
  FROM graded GROUP BY 1, 2, 3
), course AS (
  SELECT program_id, activity_id, count(*)::HUGEINT AS n, sum(y) AS sx, sum(g) AS sy,
         sum(y * g) AS sxy, sum(y * y) AS sxx, count(DISTINCT y) AS n_years,
         min(y) AS first_year, max(y) AS last_year
  FROM graded GROUP BY 1, 2
)
SELECT c.program_id, c.activity_id, CAST(c.n_years AS BIGINT) AS n_years,
       CAST(c.first_year AS BIGINT) AS first_year, CAST(c.last_year AS BIGINT) AS last_year,
       CAST(c.n AS BIGINT) AS n_graded, f.avg_grade AS first_avg_grade,
       l.avg_grade AS last_avg_grade,
       CASE WHEN c.n_years >= 2
            THEN (c.n * c.sxy - c.sx * c.sy)::DOUBLE / (c.n * c.sxx - c.sx * c.sx)::DOUBLE
       END AS grade_slope
FROM course c
JOIN yearly f ON f.program_id = c.program_id AND f.activity_id = c.activity_id
             AND f.y = c.first_year
JOIN yearly l ON l.program_id = c.program_id AND l.activity_id = c.activity_id
             AND l.y = c.last_year
"""

REFERENCE_SQL["course_grade_inflation"] = COURSE_GRADE_INFLATION_SQL

NO_SHOW_RATE_SQL = f"""
WITH {SESSIONS_CLEAN}
SELECT s.program_id, s.activity_id, {academic_year('s.exam_date')} AS academic_year,
       CAST(count(CASE WHEN e.enrolled = 1 THEN 1 END) AS BIGINT) AS n_enrolled,
       CAST(count(CASE WHEN e.enrolled = 1 AND e.passed = 0 AND e.failed = 0 THEN 1 END)
            AS BIGINT) AS n_no_show,
       CAST(count(CASE WHEN e.enrolled = 1 AND e.passed IS NULL AND e.failed IS NULL THEN 1 END)
            AS BIGINT) AS n_unknown,
       {ratio("count(CASE WHEN e.enrolled = 1 AND e.passed = 0 AND e.failed = 0 THEN 1 END)",
              "count(CASE WHEN e.enrolled = 1 THEN 1 END)")} AS no_show_rate
FROM enrollments e JOIN sessions_clean s ON e.session_id = s.session_id
WHERE s.exam_date IS NOT NULL
GROUP BY 1, 2, 3
"""

REFERENCE_SQL["no_show_rate"] = NO_SHOW_RATE_SQL

"""Building blocks for the reference SQL that tests run in DuckDB.

Each computed table in the library has, where its result can be stated in
SQL, a reference query beside its Spark code. The queries read the exam
tables registered as views under their own names and restate the result
plainly (no pre-aggregation, no fused steps), so that comparing both checks
the Spark plans' rewrites as well as their semantics.
"""

from __future__ import annotations

# Sittings with their date: D/M/YYYY text, or NULL.
SESSIONS_CLEAN = r"""sessions_clean AS (
  SELECT session_id, program_id, activity_id, exam_date_raw,
         CASE WHEN regexp_full_match(exam_date_raw, '\d{1,2}/\d{1,2}/\d{4}')
              THEN TRY_CAST(split_part(exam_date_raw, '/', 3) || '-'
                            || lpad(split_part(exam_date_raw, '/', 2), 2, '0') || '-'
                            || lpad(split_part(exam_date_raw, '/', 1), 2, '0') AS DATE)
         END AS exam_date
  FROM exam_sessions)"""

# Wide rows with their date: DD?MM?YY (year 20YY), else exact ISO, else NULL.
FACTS_CLEAN = r"""facts_clean AS (
  SELECT *,
         CASE WHEN regexp_full_match(exam_date_raw, '(?s)\d\d\D\d\d\D\d\d(\D.*)?')
              THEN TRY_CAST('20' || regexp_extract(exam_date_raw, '^(\d\d)\D(\d\d)\D(\d\d)', 3)
                            || '-' || regexp_extract(exam_date_raw, '^(\d\d)\D(\d\d)\D(\d\d)', 2)
                            || '-' || regexp_extract(exam_date_raw, '^(\d\d)\D(\d\d)\D(\d\d)', 1)
                            AS DATE)
              WHEN regexp_full_match(exam_date_raw, '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(exam_date_raw AS DATE)
         END AS exam_date
  FROM exam_facts)"""


def half_up(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half up on integers (both non-negative)."""
    scale = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN "
            f"((({num})::HUGEINT * {2 * scale} + ({den})) // (2 * ({den})::HUGEINT))::DOUBLE"
            f" / {scale} END")


def ratio(num: str, den: str) -> str:
    """SQL for the unrounded ``num / den``; NULL when ``den`` is 0."""
    return f"(({num})::DOUBLE / NULLIF(({den}), 0))"


def academic_year(day: str) -> str:
    return (f"CAST(CASE WHEN month({day}) >= 10 THEN year({day}) "
            f"ELSE year({day}) - 1 END AS BIGINT)")

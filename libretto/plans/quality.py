"""Data-quality reports: sizes, broken references, repeats, contradictions, bad dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.functions.dates import (session_date, session_date_problem, text_shape,
                                      wide_date, wide_date_problem)
from libretto.functions.outcomes import is_one
from libretto.plans import reports
from libretto.sources.schemas import ENROLLMENTS, KEYS, STAR_TABLES
from libretto.sources.tables import StarTables


def star_table_sizes(star: StarTables) -> DataFrame:
    """One row per star table: all rows and distinct non-NULL key values."""
    frames = {"programs": star.programs, "activities": star.activities,
              "students": star.students, "exam_sessions": star.sessions,
              "enrollments": star.enrollments}
    parts = [frames[name].agg(F.lit(name).alias("table_name"),
                              F.count(F.lit(1)).alias("n_rows"),
                              F.count_distinct(KEYS[name]).alias("n_keys"))
             for name in STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


def exam_date_quarantine(sessions: DataFrame, facts: DataFrame) -> DataFrame:
    """Every sitting and wide row whose date text gives no date, with the reason."""
    bad_sessions = (sessions.where(session_date("exam_date_raw").isNull())
                    .select(F.lit("exam_sessions").alias("source"),
                            F.col("session_id").alias("record_id"),
                            F.col("exam_date_raw").alias("raw_text"),
                            session_date_problem("exam_date_raw").alias("reason")))
    bad_facts = (facts.where(wide_date("exam_date_raw").isNull())
                 .select(F.lit("exam_facts").alias("source"),
                         F.col("student_id").alias("record_id"),
                         F.col("exam_date_raw").alias("raw_text"),
                         wide_date_problem("exam_date_raw").alias("reason")))
    return bad_sessions.unionByName(bad_facts)


def star_integrity_report(star: StarTables) -> DataFrame:
    """Broken references of the star, one row per check (zeros when clean).

    Sign-ups are reduced to one row per referenced key before the anti-joins,
    so each check shuffles distinct keys, not sign-ups.
    """
    by_session = star.enrollments.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    by_student = (star.enrollments.where(F.col("student_id").isNotNull())
                  .groupBy("student_id").agg(F.count(F.lit(1)).alias("n")))

    def orphans(counts: DataFrame, key: str, parent: DataFrame, check: str) -> DataFrame:
        missing = counts.join(parent.select(key).where(F.col(key).isNotNull()), key, "left_anti")
        return missing.agg(F.lit(check).alias("check_name"),
                           F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                           F.count(key).alias("n_distinct"))

    sessions = star.sessions.select("session_id", "program_id", "activity_id")
    session_programs = sessions.groupBy("program_id").agg(F.count(F.lit(1)).alias("n"))
    session_activities = sessions.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n"))
    null_students = star.enrollments.agg(
        F.lit("enrollment_null_student").alias("check_name"),
        F.count_if(F.col("student_id").isNull()).alias("n_rows"),
        F.lit(0).cast("long").alias("n_distinct"))
    parts = [
        orphans(by_session, "session_id", star.sessions, "enrollment_unknown_session"),
        orphans(by_student, "student_id", star.students, "enrollment_unknown_student"),
        null_students,
        orphans(session_programs, "program_id", star.programs, "session_unknown_program"),
        orphans(session_activities, "activity_id", star.activities, "session_unknown_activity"),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_enrollment_report(enrollments: DataFrame) -> DataFrame:
    """Enrollment rows stored more than once (NULLs equal), with their copy count."""
    cols = [f.name for f in ENROLLMENTS.fields]
    return (enrollments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                       .where(F.col("copies") >= 2))


def _is_zero(name: str):
    return F.coalesce(F.col(name) == 0, F.lit(False))


def outcome_flag_check(enrollments: DataFrame) -> DataFrame:
    """Sign-ups whose outcome fields contradict each other or leave the grade scale,
    once per broken rule."""
    passed, failed, grade = is_one("passed"), is_one("failed"), F.col("grade")
    rules = [
        ("both_outcomes", passed & failed),
        ("missing_outcome", F.col("passed").isNull() | F.col("failed").isNull()),
        ("pass_grade_out_of_range", passed & grade.isNotNull() & ~grade.between(18, 30)),
        ("fail_grade_out_of_range", failed & grade.isNotNull() & ~grade.between(0, 17)),
        ("grade_without_outcome", grade.isNotNull() & _is_zero("passed") & _is_zero("failed")),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return (enrollments.select("session_id", "student_id", F.explode(issues).alias("issue")))


def exam_date_format_profile(sessions: DataFrame, facts: DataFrame) -> DataFrame:
    """Shapes of raw date text per source, with how many rows of each parse."""
    def profile(df: DataFrame, source: str, parsed) -> DataFrame:
        return (df.select(text_shape("exam_date_raw").alias("shape"),
                          parsed("exam_date_raw").isNotNull().alias("ok"))
                  .groupBy("shape")
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("ok").alias("n_parsed"))
                  .select(F.lit(source).alias("source"), "shape", "n_rows", "n_parsed"))
    return profile(sessions, "exam_sessions", session_date).unionByName(
        profile(facts, "exam_facts", wide_date))


def layout_parity_check(star: StarTables, facts: DataFrame) -> DataFrame:
    """Yearly sign-ups per program name from both layouts, side by side."""
    s = reports.enrollment_year_counts_star(star).select(
        "exam_year", "program_name", F.col("enrollments").alias("star_enrollments"))
    w = reports.enrollment_year_counts_wide(facts).select(
        F.col("exam_year").alias("w_year"), F.col("program_name").alias("w_name"),
        F.col("enrollments").alias("wide_enrollments"))
    cond = (F.col("exam_year").eqNullSafe(F.col("w_year"))
            & F.col("program_name").eqNullSafe(F.col("w_name")))
    both = s.join(w, cond, "full_outer")
    star_n = F.coalesce("star_enrollments", F.lit(0)).cast("long")
    wide_n = F.coalesce("wide_enrollments", F.lit(0)).cast("long")
    return both.select(
        F.when(F.col("star_enrollments").isNotNull(), F.col("exam_year"))
         .otherwise(F.col("w_year")).alias("exam_year"),
        F.when(F.col("star_enrollments").isNotNull(), F.col("program_name"))
         .otherwise(F.col("w_name")).alias("program_name"),
        star_n.alias("star_enrollments"), wide_n.alias("wide_enrollments"),
        (star_n - wide_n).alias("difference"))

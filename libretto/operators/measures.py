"""Intermediate tables shared by the reports.

Most reports group by attributes of the sitting (program, course, day), not
of the sign-up. Those first reduce sign-ups to one row per sitting and only
then join the sittings, so the join and its shuffle see one row per sitting
instead of one per sign-up, and a very large sitting is folded into a single
row by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.functions.numeric import ratio, ratio_half_up
from libretto.functions.outcomes import attempt, failure, graded_pass, is_one
from libretto.operators.prepare import by_student, dated_sessions, join_sittings
from libretto.operators.ranking import top_k_per_group
from libretto.sources.tables import StarTables

ACADEMIC_YEAR_START = dt.date(2016, 10, 1)
ACADEMIC_YEAR_END = dt.date(2017, 11, 1)

ENROLLMENT_SESSION_COLUMNS = ["session_id", "student_id", "enrolled", "passed", "failed",
                              "grade", "program_id", "activity_id", "exam_date"]


# ---------------------------------------------------------------- sign-up rows

def enrollment_sessions(star: StarTables) -> DataFrame:
    """Sign-ups with their sitting's program, course and cleaned date (inner join)."""
    sessions = dated_sessions(star.sessions).select(
        "session_id", "program_id", "activity_id", "exam_date")
    return join_sittings(star.enrollments, sessions).select(*ENROLLMENT_SESSION_COLUMNS)


def graded_passes(star: StarTables) -> DataFrame:
    """Sign-ups that are graded passes, with their sitting's attributes."""
    return _with_sitting(star, star.enrollments.where(graded_pass()))


def attempts(star: StarTables) -> DataFrame:
    """Sign-ups where the student sat the exam, with their sitting's attributes."""
    return _with_sitting(star, star.enrollments.where(attempt()))


def _with_sitting(star: StarTables, enrollments: DataFrame) -> DataFrame:
    sessions = dated_sessions(star.sessions).select(
        "session_id", "program_id", "activity_id", "exam_date")
    return join_sittings(enrollments, sessions).select(*ENROLLMENT_SESSION_COLUMNS)


# ------------------------------------------------------------ sitting summaries

def sitting_outcomes(enrollments: DataFrame) -> DataFrame:
    """One row per sitting: sign-up rows, non-NULL students, passes, markers, graded passes.

    Unreferenced columns are pruned by the optimizer, so callers pay only for
    the sums they use. Outcomes that were stored before are returned as they are.
    """
    if "n_rows" in enrollments.columns:
        return enrollments
    g = graded_pass()
    grade = F.col("grade").cast("long")
    return enrollments.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("student_id").alias("n_students"),
        F.sum("passed").alias("n_passed"),
        F.count("enrolled").alias("n_enrolled"),
        F.count_if(g).alias("n_graded"),
        F.sum(F.when(g, grade)).alias("sum_grade"),
        F.sum(F.when(g, grade * grade)).alias("sum_sq_grade"),
    )


def sitting_grades(enrollments: DataFrame) -> DataFrame:
    """Graded passes per sitting: count, sum and sum of squares of grades.

    They are taken from stored outcomes of sittings if these are given.
    """
    if "n_rows" in enrollments.columns:
        return (enrollments.where(F.col("n_graded") > 0)
                .select("session_id", "n_graded", "sum_grade", "sum_sq_grade"))
    grade = F.col("grade").cast("long")
    return (enrollments.where(graded_pass())
                       .groupBy("session_id")
                       .agg(F.count(F.lit(1)).alias("n_graded"),
                            F.sum(grade).alias("sum_grade"),
                            F.sum(grade * grade).alias("sum_sq_grade")))


def academic_year_sessions(sessions: DataFrame, start: dt.date = ACADEMIC_YEAR_START,
                           end: dt.date = ACADEMIC_YEAR_END) -> DataFrame:
    """Sittings dated in ``[start, end)``; NULL dates excluded."""
    d = F.col("exam_date")
    return (dated_sessions(sessions)
            .where((d >= F.lit(start)) & (d < F.lit(end)))
            .select("session_id", "program_id", "activity_id", "exam_date_raw", "exam_date"))


def pass_rates(star: StarTables, start: dt.date = ACADEMIC_YEAR_START,
               end: dt.date = ACADEMIC_YEAR_END) -> DataFrame:
    """Passes, sign-ups and pass rate per program name and course name in the window.

    ``n_rows`` counts joined rows whose course name is not NULL (the support
    of the hardest-exams ranking); ``rate`` is the unrounded ratio used to rank.
    """
    per_sitting = sitting_outcomes(star.enrollments).select(
        "session_id", "n_rows", "n_passed", "n_enrolled")
    sessions = academic_year_sessions(star.sessions, start, end).select(
        "session_id", "program_id", "activity_id")
    programs = star.programs.select("program_id", "program_name")
    activities = star.activities.select("activity_id", "activity_name")
    joined = (per_sitting.join(sessions, "session_id")
                         .join(programs, "program_id")
                         .join(activities, "activity_id"))
    return _rate_groups(joined)


def _rate_groups(rows: DataFrame) -> DataFrame:
    """Group rows carrying n_rows/n_passed/n_enrolled by program and course name."""
    named = F.col("activity_name").isNotNull()
    return (rows.groupBy("program_name", "activity_name")
                .agg(F.sum(F.when(named, F.col("n_rows")).otherwise(F.lit(0))).alias("n_rows"),
                     F.sum("n_passed").alias("n_passed"),
                     F.sum("n_enrolled").alias("n_enrolled"))
                .withColumn("rate", ratio("n_passed", "n_enrolled"))
                .withColumn("pass_rate", ratio_half_up("n_passed", "n_enrolled", 3)))


# ------------------------------------------------------------------- calendar

def exam_calendar(sessions: DataFrame) -> DataFrame:
    """Distinct (day, course, program) entries of the sitting calendar."""
    return dated_sessions(sessions).select("exam_date", "activity_id", "program_id").distinct()


def overlap_days(sessions: DataFrame) -> DataFrame:
    """(program, day) pairs with two or more distinct courses; the NULL day is one value."""
    return (dated_sessions(sessions)
            .groupBy("program_id", "exam_date")
            .agg(F.count_distinct("activity_id").alias("n_activities"))
            .where(F.col("n_activities") >= 2))


def program_day_counts(calendar_rows: DataFrame) -> DataFrame:
    """Per program: overlap days (NULL day included) and distinct non-NULL exam days."""
    per_day = (calendar_rows.groupBy("program_id", "exam_date")
                            .agg(F.count_distinct("activity_id").alias("n_activities")))
    return (per_day.groupBy("program_id")
                   .agg(F.count_if(F.col("n_activities") >= 2).alias("overlap_days"),
                        F.count("exam_date").alias("exam_days")))


# ---------------------------------------------------------------- grades

def activity_grades(star: StarTables) -> DataFrame:
    """Mean graded-pass grade per program code and course code of the sitting."""
    per_sitting = sitting_grades(star.enrollments).select("session_id", "n_graded", "sum_grade")
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "activity_id")
    return _course_means(per_sitting.join(sessions, "session_id"))


def _course_means(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("program_id", "activity_id")
                .agg(F.sum("n_graded").alias("n_graded"), F.sum("sum_grade").alias("sum_grade"))
                .withColumn("avg_grade", ratio("sum_grade", "n_graded")))


def wide_activity_grades(facts: DataFrame) -> DataFrame:
    """Mean graded-pass grade per program code and course code of the wide table."""
    rows = (facts.where(graded_pass())
                 .select("program_id", "activity_id", F.lit(1).alias("n_graded"),
                         F.col("grade").cast("long").alias("sum_grade")))
    return _course_means(rows)


def eligible_programs(rows: DataFrame, min_activities: int = 6) -> DataFrame:
    """Programs whose rows carry at least ``min_activities`` distinct courses."""
    return (rows.groupBy("program_id")
                .agg(F.count_distinct("activity_id").alias("n_activities"))
                .where(F.col("n_activities") >= min_activities))


def top_grades(grades: DataFrame, k: int = 3, highest: bool = True) -> DataFrame:
    """The ``k`` best (or worst) courses per program by unrounded mean, ties by course code."""
    mean = F.col("avg_grade").desc() if highest else F.col("avg_grade").asc()
    return top_k_per_group(grades, ["program_id"], [mean, F.col("activity_id").asc()], k)


# ------------------------------------------------------------- student spans

def student_attempt_summary(rows: DataFrame) -> DataFrame:
    """Per student over attempt rows carrying ``exam_date`` and ``program_id``:
    graded-pass count and grade sum, first and last non-NULL date, and the
    program of the latest attempt (latest date, then highest program; NULL
    dates rank lowest, as they do inside a struct comparison)."""
    g = graded_pass()
    # One partitioning by student serves both steps. The first one hashes; only its few
    # rows per student are compared as structs, which Spark has to sort for.
    per_program = (rows.where(attempt() & F.col("student_id").isNotNull())
                   .transform(by_student).groupBy("student_id", "program_id")
                   .agg(F.count_if(g).alias("n_graded"),
                        F.sum(F.when(g, F.col("grade").cast("long"))).alias("sum_grade"),
                        F.min("exam_date").alias("first_date"), F.max("exam_date").alias("last_date")))
    return (per_program.groupBy("student_id")
            .agg(F.sum("n_graded").alias("n_graded"), F.sum("sum_grade").alias("sum_grade"),
                 F.min("first_date").alias("first_date"),
                 F.max(F.struct("last_date", "program_id")).alias("latest"))
            .select("student_id", "n_graded", "sum_grade", "first_date", "latest.last_date",
                    "latest.program_id")
            .withColumn("active_days", F.datediff("last_date", "first_date").cast("long")))


def activity_span(star: StarTables) -> DataFrame:
    """Per student: first and last attempt day, days between, program of the latest attempt."""
    rows = star.enrollments.where(attempt() & F.col("student_id").isNotNull())
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "exam_date")
    summary = student_attempt_summary(join_sittings(rows, sessions))
    return summary.select("student_id", "first_date", "last_date", "active_days", "program_id")


# ---------------------------------------------------------------- failures

def named_outcomes(star: StarTables) -> DataFrame:
    """Failed or graded-pass sign-ups of known students, joined to sitting,
    program and course names."""
    flags = star.enrollments.where(F.col("student_id").isNotNull() & (failure() | graded_pass()))
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "activity_id")
    programs = star.programs.select("program_id", "program_name")
    activities = star.activities.select("activity_id", "activity_name")
    return (flags.join(sessions, "session_id")
                 .join(programs, "program_id")
                 .join(activities, "activity_id")
                 .select("session_id", "student_id", "program_name", "activity_name",
                         is_one("failed").alias("is_failure"),
                         (is_one("passed") & F.col("grade").isNotNull()).alias("is_graded_pass")))


def failure_counts(rows: DataFrame) -> DataFrame:
    """Failures per (program name, course name, student) for students who have
    a graded pass in any row.

    Rows are hash-partitioned by student once. The per-group reduction and a
    window over each student's groups (does any of them hold a graded pass?)
    both key on the student, so they run inside those partitions without
    another shuffle or a self-join. A student's groups are few, bounded by
    the course list, so no window partition grows with the data. Names are
    shuffled with failures only, as it doesn't matter which exams were passed.
    """
    names = [F.when(F.col("is_failure"), F.col(c)).alias(c) for c in ("program_name", "activity_name")]
    per_group = (rows.select("student_id", *names, "is_failure", "is_graded_pass").repartition("student_id")
                     .groupBy("program_name", "activity_name", "student_id")
                     .agg(F.count_if("is_failure").alias("failures"),
                          F.max(F.col("is_graded_pass").cast("int")).alias("has_pass")))
    student_passed = F.max("has_pass").over(Window.partitionBy("student_id"))
    return (per_group.withColumn("student_passed", student_passed)
                     .where((F.col("failures") > 0) & (F.col("student_passed") == 1))
                     .select("program_name", "activity_name", "student_id", "failures"))


def failures_of_passers(star: StarTables) -> DataFrame:
    """Failed sign-ups (rows, repeats kept) of students with a graded pass anywhere.

    Rows are hash-partitioned by student and a window over each student's
    rows says whether any is a graded pass, so the rows are read and
    shuffled once, with no self-join. A student's rows are few.
    """
    rows = named_outcomes(star).repartition("student_id")
    student_passed = F.max(F.col("is_graded_pass").cast("int")).over(
        Window.partitionBy("student_id"))
    return (rows.withColumn("student_passed", student_passed)
                .where(F.col("is_failure") & (F.col("student_passed") == 1))
                .select("session_id", "student_id", "program_name", "activity_name"))


def failures_per_student(star: StarTables) -> DataFrame:
    """Failures per program name, course name and student, for students with a graded pass."""
    return failure_counts(named_outcomes(star))


def trial_and_error_rank(counts: DataFrame, k: int = 3) -> DataFrame:
    """Mean failures per failing student per (program, course), top ``k`` per program."""
    means = (counts.groupBy("program_name", "activity_name")
                   .agg(F.sum("failures").alias("sum_failures"),
                        F.count(F.lit(1)).alias("n_students"))
                   .withColumn("mean", ratio("sum_failures", "n_students")))
    ranked = top_k_per_group(means, ["program_name"],
                             [F.col("mean").desc(), F.col("activity_name").asc_nulls_first()], k)
    return (ranked.orderBy(F.col("program_name").asc_nulls_first(), F.col("rank"))
                  .select("program_name", "activity_name",
                          ratio_half_up("sum_failures", "n_students", 3).alias("avg_failures")))

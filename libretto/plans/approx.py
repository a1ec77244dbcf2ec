"""Approximate aggregates for very large data, built on mergeable sketches.

Sketches are built per sitting, where the sign-ups already sit together, and
merged after the (much smaller) join to the sittings. Each task therefore
holds one sketch per sitting it sees, and the final merge per group is
bounded by the sketch size, not by the number of sign-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.functions.dates import exam_year
from libretto.functions.outcomes import graded_pass
from libretto.operators.measures import sitting_outcomes
from libretto.operators.prepare import dated_sessions
from libretto.operators.ranking import top_k_per_group
from libretto.sources.tables import StarTables

# HyperLogLog precision: 2^14 registers, relative standard error about 0.8%,
# so a 5% tolerance is over six standard errors.
HLL_LG_CONFIG_K = 14

# KLL sketch size: normalized rank error well under 1% of the group size.
KLL_K = 2000


def approx_distinct_students_by_program_year(star: StarTables) -> DataFrame:
    """Estimated distinct students per program and exam year (within a few percent)."""
    sketches = (star.enrollments.where(F.col("student_id").isNotNull())
                .groupBy("session_id")
                .agg(F.hll_sketch_agg("student_id", HLL_LG_CONFIG_K).alias("sketch")))
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "exam_date")
    return (sketches.join(sessions, "session_id")
            .groupBy("program_id", exam_year("exam_date").alias("exam_year"))
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("program_id", "exam_year",
                    F.hll_sketch_estimate("sketch").alias("n_students")))


def approx_grade_quantiles_by_program(star: StarTables) -> DataFrame:
    """Estimated quartiles and median of passing grades per program, exact counts."""
    grades = (star.enrollments.where(graded_pass())
              .groupBy("session_id")
              .agg(F.kll_sketch_agg_bigint(F.col("grade").cast("long"), KLL_K).alias("sketch"),
                   F.count(F.lit(1)).alias("n")))
    sessions = star.sessions.where(F.col("program_id").isNotNull()).select("session_id",
                                                                         "program_id")
    merged = (grades.join(sessions, "session_id").groupBy("program_id")
              .agg(F.kll_merge_agg_bigint("sketch", KLL_K).alias("sketch"),
                   F.sum("n").alias("n_graded")))

    def quantile(p: float):
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("double")

    return merged.select("program_id", "n_graded", quantile(0.25).alias("q1_grade"),
                         quantile(0.5).alias("median_grade"), quantile(0.75).alias("q3_grade"))


def approx_top_courses_by_signups(star: StarTables, k: int = 20) -> DataFrame:
    """Per exam year, the ``k`` (program, course) pairs with most sign-ups.

    The counts are exact: the number of (year, program, course) groups is
    bounded by the fixed program and course lists and the calendar span, so
    a hash aggregation holds bounded state however many sign-ups arrive, and
    no sketch error is needed to stay within the memory bound.
    """
    per_sitting = sitting_outcomes(star.enrollments).select("session_id", "n_rows")
    sessions = (dated_sessions(star.sessions).where(F.col("exam_date").isNotNull())
                .select("session_id", "program_id", "activity_id", "exam_date"))
    counts = (per_sitting.join(sessions, "session_id")
              .groupBy(exam_year("exam_date").alias("exam_year"), "program_id", "activity_id")
              .agg(F.sum("n_rows").alias("signups")))
    ranked = top_k_per_group(counts, ["exam_year"],
                             [F.col("signups").desc(), F.col("program_id").asc(),
                              F.col("activity_id").asc()], k)
    return ranked.select("exam_year", "program_id", "activity_id", "signups")

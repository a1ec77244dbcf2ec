"""Exam records for research, without student numbers and without rare people."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.functions.dates import academic_year
from libretto.operators.prepare import dated_facts

GROUP = ["nationality", "gender", "program_id"]


def research_extract(facts: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Wide exam rows with a pseudonym per student, for groups of at least ``k`` students.

    Rows whose nationality, gender and program are shared by fewer students are left
    out. ``student_key`` is a digest of the student number and ``secret``: without the
    secret nobody can try out student numbers. Exam dates are reduced to the academic year.
    """
    students = facts.where(F.col("student_id").isNotNull()).select(*GROUP, "student_id").distinct()
    common = (students.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
              .select(*[F.col(c).alias(f"of_{c}") for c in GROUP]))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in GROUP])
    inner = F.sha2(F.concat(F.lit(secret), F.lit(":"), F.col("student_id").cast("string")), 256)
    return dated_facts(facts).join(common, same, "left_semi").select(
        # Hashed twice with the secret, as in an HMAC.
        F.sha2(F.concat(F.lit(secret), inner), 256).alias("student_key"),
        *GROUP[:2], "program_id", "program_name", "degree_type", "activity_id", "activity_name",
        academic_year("exam_date").alias("academic_year"), "enrolled", "passed", "failed", "grade")

"""The five star tables, built from the wide table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.operators.prepare import dated_facts
from libretto.session import shared_dir
from libretto.sources.schemas import KEYS, SCHEMAS
from libretto.sources.tables import conform, table_path

SITTING = ["program_id", "activity_id", "exam_date"]


def _entities(facts: DataFrame, name: str) -> DataFrame:
    """One row per code with its most frequent attributes; ``combinations`` counts the different ones."""
    key, columns = KEYS[name], SCHEMAS[name].names
    others = [c for c in columns if c != key]
    found = facts.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    # Among equally frequent ones the greatest is taken, so that a repeated run gives the same table.
    best = F.max(F.struct("n", *others)).alias("best")
    return (found.groupBy(key).agg(best, F.count(F.lit(1)).alias("combinations"))
            .select(key, *[f"best.{c}" for c in others], "combinations"))


def star_from_wide(facts: DataFrame, folder: str) -> DataFrame:
    """Write programs, activities, students, sittings and sign-ups of the wide table to ``folder``.

    ``load_star`` reads them from there, so all star reports run on them. A sitting is a
    program, course and date; rows without a readable date share one. Each wide row becomes
    a sign-up, repeats and unknown students included. When a code comes with different
    names, the most frequent ones are taken. Returns ``table_name, n_rows, n_conflicts``, where
    conflicts are the codes with different names.
    """
    spark, facts = facts.sparkSession, dated_facts(facts)
    shared_dir(spark)

    def written(table: DataFrame, name: str) -> DataFrame:
        conform(table, SCHEMAS[name], name).write.parquet(table_path(folder, name))
        return spark.read.parquet(table_path(folder, name))

    reports = []
    for name in ("programs", "activities", "students"):
        table = _entities(facts, name).checkpoint()
        written(table, name)
        reports.append(table.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("combinations") > 1).alias("n_conflicts"))
                       .select(F.lit(name).alias("table_name"), "n_rows", "n_conflicts"))
    # Numbers given by Spark may differ when a task is repeated, so sign-ups use the written ones.
    sessions = written(facts.select(*SITTING).distinct().select(
        F.monotonically_increasing_id().alias("session_id"), "program_id", "activity_id",
        F.date_format("exam_date", "d/M/yyyy").alias("exam_date_raw")), "exam_sessions")
    day = F.date_format(facts["exam_date"], "d/M/yyyy")
    same = (facts["program_id"].eqNullSafe(sessions["program_id"])
            & facts["activity_id"].eqNullSafe(sessions["activity_id"])
            & day.eqNullSafe(sessions["exam_date_raw"]))
    signups = facts.join(sessions, same).select(
        "session_id", "student_id", "enrolled", "passed", "failed", "grade",
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"))
    for name, table in (("exam_sessions", sessions), ("enrollments", written(signups, "enrollments"))):
        reports.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(0).cast("long").alias("n_conflicts")))
    return reduce(DataFrame.unionByName, reports)

"""Current outcome per sitting and student, from repeated and late registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libretto.operators.prepare import by_student

OUTCOME_KEY = ["session_id", "student_id"]
OUTCOME_VALUES = ["enrolled", "passed", "failed", "grade", "recorded_at"]
#: A sitting's round of registration is over when nothing was recorded for so long.
ROUND_GAP = "interval 7 days"


def outcome_version() -> Column:
    """The order in which registrations supersede each other.

    Latest ``recorded_at`` wins; among equal times the highest ``passed``, then
    ``failed``, then ``grade`` (then ``enrolled``, so the order is total). In
    a struct comparison NULL fields rank lowest, which is the rule for a
    missing timestamp or flag.
    """
    return F.struct("recorded_at", "passed", "failed", "grade", "enrolled")


def _unpack(col: str) -> list[Column]:
    return [F.col(f"{col}.{name}").alias(name) for name in OUTCOME_VALUES]


def current_outcomes(enrollments: DataFrame) -> DataFrame:
    """One row per (sitting, known student): the winning registration and how
    many registrations the key has, repeats included.

    Spark sorts to compare structs. The rows are partitioned by key first, so
    they are sorted once instead of on both sides of the shuffle.
    """
    reduced = (enrollments.where(F.col("student_id").isNotNull())
               .repartition(*OUTCOME_KEY).groupBy(*OUTCOME_KEY)
               .agg(F.max(outcome_version()).alias("v"),
                    F.count(F.lit(1)).alias("n_versions")))
    return reduced.select(*OUTCOME_KEY, *[c for c in _unpack("v")], "n_versions").select(
        "session_id", "student_id", "enrolled", "passed", "failed", "grade", "recorded_at",
        "n_versions")


def merge_outcomes(stored: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Merge arriving registrations into a stored current-outcomes table.

    Arrivals are first reduced to their own winner per key; a stored row is
    replaced only when the arriving winner ranks strictly higher, so older,
    equal and repeated arrivals change nothing and merging the same batch
    twice gives the same table.

    Spark sorts arrivals to compare their versions, so they are spread over many small
    partitions first.
    """
    incoming = (by_student(arrivals.where(F.col("student_id").isNotNull()), "session_id")
                .groupBy(*OUTCOME_KEY).agg(F.max(outcome_version()).alias("new")))
    if stored is None:
        merged = incoming.select(*OUTCOME_KEY, F.col("new").alias("v"))
    else:
        current = stored.select(*OUTCOME_KEY, outcome_version().alias("old"))
        merged = (current.join(incoming, OUTCOME_KEY, "full_outer")
                  .select(*OUTCOME_KEY, F.greatest("old", "new").alias("v")))
    return merged.select(*OUTCOME_KEY, *_unpack("v"))


def outcome_history(enrollments: DataFrame) -> DataFrame:
    """Each outcome of a sitting and known student with the period in which it was on record.

    ``valid_from`` is when it was recorded, NULL for the outcome on record from the start,
    and ``valid_to`` when the next one replaced it, NULL for the present one. Of several
    registrations recorded at one time the winning one counts, and repeats change nothing.
    """
    winners = (enrollments.where(F.col("student_id").isNotNull()).repartition(*OUTCOME_KEY)
               .groupBy(*OUTCOME_KEY, F.col("recorded_at").alias("valid_from"))
               .agg(F.max(outcome_version()).alias("v")))
    later = F.lead("valid_from").over(Window.partitionBy(*OUTCOME_KEY).orderBy(F.asc_nulls_first("valid_from")))
    return winners.select(*OUTCOME_KEY, "valid_from", later.alias("valid_to"),
                          "v.enrolled", "v.passed", "v.failed", "v.grade")


def outcomes_on_record(history: DataFrame, moment: Column) -> DataFrame:
    """The outcomes of ``outcome_history`` that were on record at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def merge_rounds(stored: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Merge arriving registrations into the rounds of registration of each sitting.

    A round ends when nothing is recorded for ``ROUND_GAP``. Late rows count like others and
    may join two rounds. Rows of one day always share a round, so they are added up first,
    and a sitting is never more than a row per day and one per stored round.
    """
    totals = {"n_registered": F.count(F.lit(1)), "n_passed": F.count_if(F.col("passed") == 1),
              "n_failed": F.count_if(F.col("failed") == 1)}
    spans = (arrivals.where(F.col("recorded_at").isNotNull())
             .groupBy("session_id", F.to_date("recorded_at").alias("day"))
             .agg(F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"),
                  *[total.alias(name) for name, total in totals.items()]).drop("day"))
    if stored is not None:
        spans = spans.unionByName(stored)
    in_order = Window.partitionBy("session_id").orderBy("started_at", "ended_at")
    quiet_since = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("started_at") < quiet_since + F.expr(ROUND_GAP), 0).otherwise(1)
    return (spans.withColumn("opens", opens)
            .withColumn("round", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("session_id", "round")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 *[F.sum(name).alias(name) for name in totals]).drop("round"))

"""Tables kept current while registrations arrive, with Structured Streaming.

Every stream reads the enrollments table as files land (a file source, so
its checkpoint records exactly which files were processed), joins the
static dimension tables as they are at each micro-batch, and writes with
exactly-once semantics:

- append-only outputs use the Parquet file sink, whose commit log makes a
  replayed batch invisible to readers;
- outputs that replace rows go through ``foreachBatch`` into a published
  table (see ``libretto.sources.sinks``). Each batch is merged into the table
  as the batch before it left it, and written to new folders. So a batch that
  is repeated after a failure gives the same table again, and the published
  one stays readable meanwhile.

No stream keeps state of its own, so adaptive execution is free to split the
partition of a very large sitting.

A restart with the same checkpoint resumes after the last committed batch:
nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libretto.operators.prepare import dated_sessions, denormalize
from libretto.plans.registrations import merge_outcomes, merge_rounds
from libretto.sources.schemas import DENORMALIZED
from libretto.sources.sinks import (PART, latest_parts, publish, publish_parts, read_parts,
                                    read_published)
from libretto.sources.tables import load_star, read_table, refuse_changed_files, stream_table

LATE_AFTER_DAYS = 90
OUTCOME_PARTS = 64


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a scheduled incremental run)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _arrivals(spark: SparkSession, data_dir: str, checkpoint: str,
              max_files_per_trigger: int | None) -> DataFrame:
    refuse_changed_files(spark, data_dir, "enrollments", checkpoint)
    return stream_table(spark, data_dir, "enrollments", max_files_per_trigger)


def signup_counts(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sign-up counts per program and exam month, late arrivals included.

    Each batch is reduced to one row per sitting before it meets the sittings,
    and its counts are added to the published ones. That table has one row per
    program and month, whatever the volume, and no row is dropped for lateness.
    """
    sessions = dated_sessions(read_table(spark, data_dir, "exam_sessions")).select(
        "session_id", "program_id", F.trunc("exam_date", "month").alias("month"))

    def counts(rows: DataFrame) -> DataFrame:
        per_sitting = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("signups"))
        return (per_sitting.join(sessions, "session_id")
                .groupBy("program_id", "month").agg(F.sum("signups").alias("signups")))

    def add(batch: DataFrame, batch_id: int) -> None:
        total = counts(batch)
        stored = read_parts(spark, latest_parts(spark, output, before=batch_id))
        if stored is not None:
            total = (total.unionByName(stored).groupBy("program_id", "month")
                     .agg(F.sum("signups").alias("signups")))
        publish(total, output, batch_id)

    arrivals = _arrivals(spark, data_dir, checkpoint, max_files_per_trigger)
    _run(arrivals.writeStream.foreachBatch(add), checkpoint)
    if not latest_parts(spark, output):
        return counts(read_table(spark, data_dir, "enrollments").where(F.lit(False)))
    return read_published(spark, output)


def late_registrations(spark: SparkSession, data_dir: str, output: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Registrations recorded over 90 days after their sitting ('late') or before it ('early')."""
    arrivals = _arrivals(spark, data_dir, checkpoint, max_files_per_trigger)
    sessions = dated_sessions(read_table(spark, data_dir, "exam_sessions")).select(
        "session_id", "exam_date")
    delay = F.datediff(F.to_date("recorded_at"), F.col("exam_date")).cast("long")
    flagged = (arrivals.join(sessions, "session_id")
               .where(F.col("recorded_at").isNotNull() & F.col("exam_date").isNotNull())
               .withColumn("delay_days", delay)
               .where((F.col("delay_days") > LATE_AFTER_DAYS) | (F.col("delay_days") < 0))
               .select("session_id", "student_id", "recorded_at", "exam_date", "delay_days",
                       F.when(F.col("delay_days") < 0, F.lit("early"))
                        .otherwise(F.lit("late")).alias("reason")))
    _run(flagged.writeStream.format("parquet").option("path", output).outputMode("append"),
         checkpoint)
    return spark.read.parquet(output)


def _merged_by_sitting(merge: Callable[[DataFrame | None, DataFrame], DataFrame], spark: SparkSession,
                       data_dir: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None) -> DataFrame:
    """Merge each batch of registrations into a table with rows per sitting.

    The table is split by sitting into a fixed number of parts, and a batch rewrites
    only those that hold its sittings.
    """
    part = F.pmod(F.xxhash64("session_id"), F.lit(OUTCOME_PARTS)).cast("int")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        parts = latest_parts(spark, output, before=batch_id)
        touched = {r[PART] for r in batch.select(part.alias(PART)).distinct().collect()}
        stored = read_parts(spark, {n: path for n, path in parts.items() if n in touched})
        merged = merge(stored, batch).withColumn(PART, part)
        # A large part is written by several tasks, which sort only their own rows of it.
        publish_parts(merged.hint("rebalance", F.col(PART)), output, parts, batch_id)

    arrivals = _arrivals(spark, data_dir, checkpoint, max_files_per_trigger)
    _run(arrivals.writeStream.foreachBatch(merge_batch), checkpoint)
    if not latest_parts(spark, output):
        return merge(None, read_table(spark, data_dir, "enrollments").where(F.lit(False)))
    return read_published(spark, output)


def outcome_upsert(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each batch of registrations into the current-outcomes table by key."""
    return _merged_by_sitting(merge_outcomes, spark, data_dir, output, checkpoint, max_files_per_trigger)


def registration_rounds(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sitting's rounds of registration, extended or joined as registrations arrive.

    A watermark would drop late rows, so the rounds are kept in a table and not in the
    stream's state.
    """
    return _merged_by_sitting(merge_rounds, spark, data_dir, output, checkpoint, max_files_per_trigger)


def incremental_denormalize(spark: SparkSession, data_dir: str, output: str,
                            checkpoint: str, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """Append the wide rows of enrollment files not processed by earlier runs."""
    star = load_star(spark, data_dir)
    arrivals = _arrivals(spark, data_dir, checkpoint, max_files_per_trigger)
    wide = denormalize(star.with_enrollments(arrivals))
    _run(wide.writeStream.format("parquet").option("path", output).outputMode("append"),
         checkpoint)
    return spark.read.schema(DENORMALIZED).parquet(output)

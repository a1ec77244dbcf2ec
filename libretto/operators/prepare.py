"""Preparing the tables: date cleaning and the wide sign-up table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.functions.dates import session_date, wide_date
from libretto.sources.schemas import DENORMALIZED, EXAM_FACTS, EXAM_SESSIONS
from libretto.sources.tables import StarTables


def clean_session_dates(sessions: DataFrame) -> DataFrame:
    """Every sitting with ``exam_date`` parsed from its ``D/M/YYYY`` text.

    Keeps all rows and the raw text; rerunning on its own output recomputes
    the same date, so the step is idempotent.
    """
    cols = [F.col(f.name) for f in EXAM_SESSIONS.fields]
    return sessions.select(*cols, session_date("exam_date_raw").alias("exam_date"))


def clean_wide_dates(facts: DataFrame) -> DataFrame:
    """Every wide row with ``exam_date`` parsed from its ``DD?MM?YY`` or ISO text."""
    cols = [F.col(f.name) for f in EXAM_FACTS.fields]
    return facts.select(*cols, wide_date("exam_date_raw").alias("exam_date"))


def dated_sessions(sessions: DataFrame) -> DataFrame:
    """Sittings with a date column: the stored one if present, else parsed now.

    Reading a persisted cleaned table keeps its ``exam_date`` so that date
    filters reach the Parquet scan.
    """
    return sessions if "exam_date" in sessions.columns else clean_session_dates(sessions)


def dated_facts(facts: DataFrame) -> DataFrame:
    """Wide rows with a date column: the stored one if present, else parsed now."""
    return facts if "exam_date" in facts.columns else clean_wide_dates(facts)


def join_sittings(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner-join sign-ups to their sittings.

    Each task keeps only its sittings in memory, which are few beside their sign-ups, and
    the sign-ups pass by unsorted. A small table of sittings is sent to every task instead,
    which the hint would prevent.
    """
    size = sessions._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    most = sessions.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return rows.join(sessions.hint("shuffle_hash") if size > most else sessions, "session_id")


def by_student(rows: DataFrame, *others: str) -> DataFrame:
    """Partition rows by student, or by student and ``others``, for all groupings that follow.

    The session's full number of shuffle partitions is kept. Adaptive execution would merge
    them by their compressed size, and the groups of such a task take many times that memory.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "student_id", *others)


def denormalize(star: StarTables) -> DataFrame:
    """The wide sign-up table: one row per enrollment that matches a sitting,
    the sitting's program and course, and a known student.

    Repeated enrollment rows stay repeated. Sittings and students grow with the
    data and are shuffle-joined once they are large, with adaptive execution
    splitting the partitions of very large sittings.
    """
    sessions = dated_sessions(star.sessions).select(
        "session_id", "program_id", "activity_id", "exam_date_raw", "exam_date")
    programs = star.programs.select("program_id", "program_name", "degree_type")
    activities = star.activities.select("activity_id", "activity_name")
    students = star.students.select("student_id", "nationality", "gender")
    enrollments = star.enrollments.select(
        "session_id", "student_id", "enrolled", "passed", "failed", "grade")
    # Names come last, so that the sign-ups are shuffled without them.
    joined = (enrollments.join(sessions, "session_id")
                         .join(students, "student_id")
                         .join(programs, "program_id")
                         .join(activities, "activity_id"))
    return joined.select(*[f.name for f in DENORMALIZED.fields])

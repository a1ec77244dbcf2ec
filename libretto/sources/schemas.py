"""Declared schemas of the exam tables.

Every column is nullable; keys are listed separately because the star
tables promise unique, filled keys while the sign-up tables do not.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROGRAMS = _schema(("program_id", LongType()), ("program_name", StringType()),
                   ("degree_type", StringType()))

ACTIVITIES = _schema(("activity_id", LongType()), ("activity_name", StringType()))

STUDENTS = _schema(("student_id", LongType()), ("nationality", StringType()),
                   ("gender", StringType()))

EXAM_SESSIONS = _schema(("session_id", LongType()), ("program_id", LongType()),
                        ("activity_id", LongType()), ("exam_date_raw", StringType()))

ENROLLMENTS = _schema(("session_id", LongType()), ("student_id", LongType()),
                      ("enrolled", IntegerType()), ("passed", IntegerType()),
                      ("failed", IntegerType()), ("grade", IntegerType()),
                      ("recorded_at", TimestampNTZType()))

EXAM_FACTS = _schema(("student_id", LongType()), ("nationality", StringType()),
                     ("gender", StringType()), ("program_id", LongType()),
                     ("program_name", StringType()), ("degree_type", StringType()),
                     ("activity_id", LongType()), ("activity_name", StringType()),
                     ("exam_date_raw", StringType()), ("enrolled", IntegerType()),
                     ("passed", IntegerType()), ("failed", IntegerType()),
                     ("grade", IntegerType()))

# The wide table as built from the star carries the cleaned date as well.
DENORMALIZED = _schema(("student_id", LongType()), ("nationality", StringType()),
                       ("gender", StringType()), ("program_id", LongType()),
                       ("program_name", StringType()), ("degree_type", StringType()),
                       ("activity_id", LongType()), ("activity_name", StringType()),
                       ("exam_date_raw", StringType()), ("exam_date", DateType()),
                       ("enrolled", IntegerType()), ("passed", IntegerType()),
                       ("failed", IntegerType()), ("grade", IntegerType()))

SCHEMAS: dict[str, StructType] = {
    "programs": PROGRAMS,
    "activities": ACTIVITIES,
    "students": STUDENTS,
    "exam_sessions": EXAM_SESSIONS,
    "enrollments": ENROLLMENTS,
    "exam_facts": EXAM_FACTS,
}

# The column whose distinct values identify a table's entities.
KEYS: dict[str, str] = {
    "programs": "program_id",
    "activities": "activity_id",
    "students": "student_id",
    "exam_sessions": "session_id",
    "enrollments": "session_id",
}

STAR_TABLES = ("programs", "activities", "students", "exam_sessions", "enrollments")

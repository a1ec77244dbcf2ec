"""Exam planning: which courses of a program can share an exam day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.functions.dates import academic_year
from libretto.operators.measures import enrollment_sessions
from libretto.operators.prepare import by_student
from libretto.sources.tables import StarTables

# Courses come in rank order. Each takes the lowest slot that no clashing course
# before it has; `slots` maps the courses placed so far to theirs.
LOWEST_FREE_SLOT = """
aggregate(courses, cast(map() as map<struct<activity_id:bigint>,int>), (slots, each) -> map_concat(slots, map(
  each.course,
  array_min(array_except(sequence(1, size(slots) + 1),
                         transform(each.clashes, other -> slots[other]))))))
"""


def clash_free_timetable(star: StarTables) -> DataFrame:
    """Per academic year and program, a day slot for each course without clashes.

    Two courses clash if a student signed up for both in that program and year. Courses
    with more students choose first. Sign-ups are reduced to one row per student and
    course before a student's own courses are paired up; the slots are then dealt in
    one row per program and year, which holds as many courses as the program has. A
    missing program or course code counts as a code of its own.
    """
    # Inside a struct, missing codes equal each other.
    taken = (enrollment_sessions(star)
             .where(F.col("student_id").isNotNull() & F.col("exam_date").isNotNull())
             .select(F.struct(academic_year("exam_date").alias("academic_year"), "program_id").alias("group"),
                     F.struct("activity_id").alias("course"), "student_id")
             .transform(by_student, "group").distinct())
    size = taken.groupBy("group", "course").agg(F.count(F.lit(1)).alias("n_students"))
    own = taken.groupBy("group", "student_id").agg(F.collect_list("course").alias("own"))
    clashes = (own.where(F.size("own") > 1)
               .select("group", "own", F.explode("own").alias("course"))
               .select("group", "course", F.explode("own").alias("other")).distinct()
               .where(~F.col("course").eqNullSafe(F.col("other")))
               .groupBy("group", "course").agg(F.collect_list("other").alias("clashes")))
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("n_students"), "course"))
    none = F.array().cast("array<struct<activity_id:bigint>>")
    slots = (size.join(clashes, ["group", "course"], "left").withColumn("rank", rank)
             .groupBy("group").agg(F.array_sort(F.collect_list(F.struct(
                 "rank", "course", "n_students",
                 F.coalesce("clashes", none).alias("clashes")))).alias("courses"))
             .withColumn("slots", F.expr(LOWEST_FREE_SLOT)))
    return (slots.select("group", "slots", F.explode("courses").alias("each"))
            .select("group.*", "each.course.activity_id", "each.n_students",
                    F.col("slots")[F.col("each.course")].alias("day_slot")))

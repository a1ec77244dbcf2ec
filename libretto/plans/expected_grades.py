"""Which grades students can expect in the courses still ahead of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libretto.operators.measures import activity_span, attempts
from libretto.operators.prepare import by_student
from libretto.session import shared_dir
from libretto.sources.tables import StarTables

TESTED_DAYS = 365
#: A student or course is taken as average until its own grades outweigh so many average ones.
AVERAGE_GRADES = 5
#: The middle of the passing grades, 18 to 30. It is expected where no grade is known at all.
MIDDLE = 24.0
#: Grades are summed up in millionths, so the order of rows can't change a sum.
UNIT = 1_000_000


def _expect(wanted: DataFrame, grades: DataFrame) -> DataFrame:
    """Add ``expected_grade`` to pairs of student and course, from ``grades`` alone.

    ``grades`` has one row per student and course with ``n`` grades and their ``total``. The
    expected grade is the course's usual one plus what the student mostly gets beyond it.
    """
    n, total = grades.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else MIDDLE
    usual = (F.sum("total") + AVERAGE_GRADES * mean) / (F.sum("n") + AVERAGE_GRADES)
    courses = grades.groupBy("activity_id").agg(F.round(usual * UNIT).cast("long").alias("usual"))
    beyond = F.sum(F.col("total") * UNIT - F.col("n") * F.col("usual"))
    students = (grades.join(courses, "activity_id").groupBy("student_id")
                .agg((beyond / (F.sum("n") + AVERAGE_GRADES)).alias("beyond")))
    expected = (F.coalesce("usual", F.lit(mean * UNIT)) + F.coalesce("beyond", F.lit(0.0))) / UNIT
    return (wanted.join(courses, "activity_id", "left").join(students, "student_id", "left")
            .select("student_id", "activity_id", "actual_grade", expected.alias("expected_grade")))


def course_grades(graded: DataFrame, old: Column) -> DataFrame:
    """Per student and course all grades, the ``old`` ones, and the highest of the first day.

    One number orders grades by day, then from high to low. Spark would sort all rows to
    compare structs.
    """
    grade = F.col("grade").cast("long")
    return (by_student(graded.where("activity_id is not null")
                       .select("student_id", "activity_id", "exam_date", "grade"))
            .groupBy("student_id", "activity_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(grade).alias("total"),
                 F.count_if(old).alias("n_old"), F.sum(F.when(old, grade)).alias("total_old"),
                 F.min("exam_date").alias("first_date"),
                 F.min_by("grade", F.unix_date("exam_date") * F.lit(1 << 33) - grade).alias("first_grade")))


def expected_grades(star: StarTables) -> DataFrame:
    """The grade each student can expect in the courses of their program not yet passed.

    The first passes of the past year are forecast too, from older grades only, and stand
    beside the real grades (``actual_grade``) to show how good the forecast is. A course
    belongs to a program if anyone of it has passed with a grade.
    """
    shared_dir(star.enrollments.sparkSession)
    passes = attempts(star).where("student_id is not null and passed = 1")
    dated = F.col("grade").isNotNull() & F.col("exam_date").isNotNull()
    graded = passes.where(dated)
    latest = graded.agg(F.max("exam_date")).first()[0]
    until = F.date_sub(F.lit(latest).cast("date"), TESTED_DAYS)
    old = F.col("exam_date") <= until
    pairs = course_grades(graded, old).checkpoint()
    tested = pairs.where(F.col("first_date") > until).select(
        "student_id", "activity_id", F.col("first_grade").alias("actual_grade"))
    known = pairs.where("n_old > 0").select("student_id", "activity_id", F.col("n_old").alias("n"),
                                            F.col("total_old").alias("total"))
    # Programs and courses are fixed lists, so a program's courses fit into one row.
    programs = (graded.where("activity_id is not null").groupBy("program_id")
                .agg(F.collect_set("activity_id").alias("courses")))
    done = by_student(passes.select("student_id", "activity_id")).groupBy("student_id").agg(F.collect_set("activity_id").alias("done"))
    ahead = F.array_except("courses", F.coalesce("done", F.array().cast("array<bigint>")))
    open_courses = (activity_span(star).select("student_id", "program_id").join(programs, "program_id")
                    .join(done, "student_id", "left")
                    .select("student_id", F.explode(ahead).alias("activity_id"),
                            F.lit(None).cast("int").alias("actual_grade")))
    return _expect(tested, known).unionByName(_expect(open_courses, pairs))

"""The nine exam reports, each over the star tables and over the wide table.

Star reports join only the tables their question needs, so each drops only
the orphan rows of those joins. Wide reports read the one wide table. Both
take dates as the cleaning steps define them. Output ratios are rounded half
up on exact integers; rankings use the unrounded value and a tie-breaker so
the rows kept at a cut are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.functions.dates import exam_year
from libretto.functions.numeric import ratio, ratio_half_up
from libretto.functions.outcomes import failure, graded_pass, is_one
from libretto.operators.measures import (ACADEMIC_YEAR_END, ACADEMIC_YEAR_START,
                                         _rate_groups, activity_grades, eligible_programs,
                                         failure_counts, named_outcomes, pass_rates,
                                         program_day_counts, sitting_outcomes,
                                         student_attempt_summary, top_grades,
                                         trial_and_error_rank, wide_activity_grades)
from libretto.operators.prepare import dated_facts, dated_sessions, join_sittings
from libretto.operators.ranking import top_k_per_group
from libretto.sources.tables import StarTables


def _programs(star: StarTables, *cols: str) -> DataFrame:
    return star.programs.select("program_id", *cols)


def _activities(star: StarTables) -> DataFrame:
    return star.activities.select("activity_id", "activity_name")


# ------------------------------------------------------- 1. sign-ups by year

def enrollment_year_counts_star(star: StarTables) -> DataFrame:
    """Sign-ups (rows with a student) per exam year and program name, unsorted."""
    per_sitting = sitting_outcomes(star.enrollments).select("session_id", "n_students")
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "exam_date")
    joined = per_sitting.join(sessions, "session_id").join(_programs(star, "program_name"),
                                                           "program_id")
    return (joined.groupBy(exam_year("exam_date").alias("exam_year"), "program_name")
                  .agg(F.sum("n_students").alias("enrollments")))


def enrollment_year_counts_wide(facts: DataFrame) -> DataFrame:
    """Sign-ups (rows with a student) per exam year and program name, wide table, unsorted."""
    return (dated_facts(facts)
            .groupBy(exam_year("exam_date").alias("exam_year"), "program_name")
            .agg(F.count("student_id").alias("enrollments")))


def _by_year(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("exam_year").asc_nulls_first(),
                          F.col("program_name").asc_nulls_first())


def enrollments_by_year_star(star: StarTables) -> DataFrame:
    """Sign-ups per exam year and program name, sorted by year (NULL first)."""
    return _by_year(enrollment_year_counts_star(star))


def enrollments_by_year_wide(facts: DataFrame) -> DataFrame:
    """Sign-ups per exam year and program name over the wide table, sorted by year."""
    return _by_year(enrollment_year_counts_wide(facts))


# ------------------------------------------------------- 2. hardest exams

def _hardest(groups: DataFrame, min_rows: int, k: int) -> DataFrame:
    supported = groups.where(F.col("n_rows") >= min_rows)
    ranked = top_k_per_group(supported, ["program_name"],
                             [F.col("rate").asc_nulls_first(),
                              F.col("activity_name").asc_nulls_first()], k)
    return (ranked.orderBy(F.col("program_name").asc_nulls_first(), "rank")
                  .select("program_name", "activity_name", "n_passed", "n_enrolled", "pass_rate"))


def hardest_exams_star(star: StarTables, start: dt.date = ACADEMIC_YEAR_START,
                       end: dt.date = ACADEMIC_YEAR_END, min_rows: int = 10,
                       k: int = 10) -> DataFrame:
    """Per program name, the ``k`` courses with the lowest pass rate in ``[start, end)``."""
    return _hardest(pass_rates(star, start, end), min_rows, k)


def hardest_exams_wide(facts: DataFrame, start: dt.date = ACADEMIC_YEAR_START,
                       end: dt.date = ACADEMIC_YEAR_END, min_rows: int = 10,
                       k: int = 10) -> DataFrame:
    """Per program name, the ``k`` courses with the lowest pass rate, wide table."""
    d = F.col("exam_date")
    rows = (dated_facts(facts).where((d >= F.lit(start)) & (d < F.lit(end)))
            .select("program_name", "activity_name", F.lit(1).alias("n_rows"),
                    F.col("passed").cast("long").alias("n_passed"),
                    F.col("enrolled").isNotNull().cast("long").alias("n_enrolled")))
    return _hardest(_rate_groups(rows), min_rows, k)


# ------------------------------------------------------- 3. commitment rate

def _commitment(per_program: DataFrame) -> DataFrame:
    return (per_program.where(F.col("overlap_days") > 0)
            .withColumn("commitment_rate", ratio_half_up("overlap_days", "exam_days", 3)))


def commitment_rate_star(star: StarTables) -> DataFrame:
    """Per program code: share of exam days with two or more courses, from all sittings."""
    calendar = dated_sessions(star.sessions).select("program_id", "activity_id", "exam_date")
    per_program = _commitment(program_day_counts(calendar))
    named = per_program.join(_programs(star, "program_name"), "program_id")
    return (named.orderBy(F.col("commitment_rate").desc_nulls_last(), "program_id")
                 .select("program_name", "overlap_days", "exam_days", "commitment_rate"))


def commitment_rate_wide(facts: DataFrame) -> DataFrame:
    """Per program name: the commitment rate of its lowest qualifying program code."""
    rows = dated_facts(facts).where(F.col("program_id").isNotNull())
    per_program = _commitment(
        program_day_counts(rows.select("program_id", "activity_id", "exam_date")))
    names = rows.select("program_id", "program_name").distinct()
    lowest = (names.join(per_program, "program_id")
                   .groupBy("program_name")
                   .agg(F.min(F.struct("program_id", "overlap_days", "exam_days",
                                       "commitment_rate")).alias("m")))
    return (lowest.select("program_name", "m.overlap_days", "m.exam_days", "m.commitment_rate")
                  .orderBy(F.col("commitment_rate").desc_nulls_last(),
                           F.col("program_name").asc_nulls_first()))


# ------------------------------------------------------- 4. grade rankings

def grade_ranking_star(star: StarTables, highest: bool = True, k: int = 3,
                       min_activities: int = 6) -> DataFrame:
    """Per program with enough scheduled courses, the ``k`` courses with the
    highest (or lowest) mean passing grade; names attached after ranking."""
    eligible = eligible_programs(dated_sessions(star.sessions), min_activities)
    grades = activity_grades(star).join(eligible.select("program_id"), "program_id", "left_semi")
    ranked = top_grades(grades, k, highest)
    named = ranked.join(_programs(star, "program_name"), "program_id").join(
        _activities(star), "activity_id")
    return (named.orderBy("program_id", "rank")
                 .select("program_name", "activity_name",
                         ratio_half_up("sum_grade", "n_graded", 3).alias("avg_grade")))


def grade_ranking_wide(facts: DataFrame, highest: bool = True, k: int = 3,
                       min_activities: int = 6) -> DataFrame:
    """Per program code with enough courses in the wide table, the ``k`` course
    codes with the highest (or lowest) unrounded mean passing grade.

    One aggregation per (program, course) over all rows yields both the
    graded-pass sums and, as a window count over the program's courses, the
    number of distinct courses that decides eligibility.
    """
    g = graded_pass()
    courses = (facts.groupBy("program_id", "activity_id")
               .agg(F.count_if(g).alias("n_graded"),
                    F.sum(F.when(g, F.col("grade").cast("long"))).alias("sum_grade")))
    n_courses = F.count("activity_id").over(Window.partitionBy("program_id"))
    grades = (courses.withColumn("n_activities", n_courses)
              .where((F.col("n_activities") >= min_activities) & (F.col("n_graded") > 0))
              .withColumn("avg_grade", ratio("sum_grade", "n_graded")))
    return (top_grades(grades, k, highest).orderBy("program_id", "rank")
            .select("program_id", "activity_id", "avg_grade"))


def highest_grades_star(star: StarTables, k: int = 3, min_activities: int = 6) -> DataFrame:
    return grade_ranking_star(star, True, k, min_activities)


def lowest_grades_star(star: StarTables, k: int = 3, min_activities: int = 6) -> DataFrame:
    return grade_ranking_star(star, False, k, min_activities)


def highest_grades_wide(facts: DataFrame, k: int = 3, min_activities: int = 6) -> DataFrame:
    return grade_ranking_wide(facts, True, k, min_activities)


def lowest_grades_wide(facts: DataFrame, k: int = 3, min_activities: int = 6) -> DataFrame:
    return grade_ranking_wide(facts, False, k, min_activities)


# ------------------------------------------------------- 5. student pace

def student_pace_rows(star: StarTables, min_passes: int = 4) -> DataFrame:
    """Fast-and-furious students with program name, mean grade, active days and
    the unrounded pace (grade sum over passes times days)."""
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "exam_date")
    summary = student_attempt_summary(join_sittings(star.enrollments, sessions))
    qualified = summary.where((F.col("n_graded") >= min_passes) & (F.col("active_days") > 0))
    named = qualified.join(_programs(star, "program_name"), "program_id")
    return (named.withColumn("avg_grade", ratio("sum_grade", "n_graded"))
                 .withColumn("pace_exact", ratio(F.col("sum_grade"),
                                                 F.col("n_graded") * F.col("active_days")))
                 .withColumn("pace", ratio_half_up(F.col("sum_grade"),
                                                   F.col("n_graded") * F.col("active_days"), 3)))


def _summed_once(students: DataFrame) -> DataFrame:
    """The given students, shuffled once more before they are sorted.

    Sorting first takes a sample of its input. Both now read these few rows from the
    shuffle, where each would sum up all attempts again.
    """
    return students.repartition("program_name", "student_id")


def student_pace_star(star: StarTables, min_passes: int = 4) -> DataFrame:
    """Students with at least ``min_passes`` graded passes: mean grade over the
    days between first and last attempt, with the program of the latest attempt."""
    return (_summed_once(student_pace_rows(star, min_passes))
            .orderBy(F.col("program_name").asc_nulls_first(), F.col("pace").desc_nulls_last(),
                     "student_id")
            .select("program_name", "student_id", "avg_grade", "active_days", "pace"))


def student_pace_wide(facts: DataFrame, min_passes: int = 4) -> DataFrame:
    """The pace list over the wide table, unrounded, once per program name the
    student's program carries, with ``multiplicity`` the wide rows of that
    program and name (the copies a join back to the wide table would make)."""
    rows = dated_facts(facts)
    summary = student_attempt_summary(rows)
    qualified = (summary.where((F.col("n_graded") >= min_passes) & (F.col("active_days") > 0))
                        .withColumn("avg_grade", ratio("sum_grade", "n_graded"))
                        .withColumn("pace", ratio(F.col("avg_grade"), F.col("active_days"))))
    names = (rows.groupBy("program_id", "program_name")
                 .agg(F.count(F.lit(1)).alias("multiplicity")))
    return (_summed_once(qualified.join(names, "program_id"))
            .orderBy(F.col("program_name").asc_nulls_first(), F.col("pace").desc_nulls_last(),
                     "student_id")
            .select("program_name", "student_id", "avg_grade", "active_days", "pace",
                    "multiplicity"))


# ------------------------------------------------------- 6. trial and error

def trial_and_error_star(star: StarTables, k: int = 3) -> DataFrame:
    """Per program name, the ``k`` courses with most failures per failing
    student, among students with a graded pass in any exam."""
    return trial_and_error_rank(failure_counts(named_outcomes(star)), k)


def trial_and_error_wide(facts: DataFrame, k: int = 3) -> DataFrame:
    """Trial and error over the wide table."""
    rows = (facts.where(F.col("student_id").isNotNull() & (failure() | graded_pass()))
                 .select("student_id", "program_name", "activity_name",
                         is_one("failed").alias("is_failure"),
                         (is_one("passed") & F.col("grade").isNotNull()).alias("is_graded_pass")))
    return trial_and_error_rank(failure_counts(rows), k)


# ------------------------------------------------------- 7a. nationality

def _nationality_means(per_student: DataFrame) -> DataFrame:
    return (per_student.groupBy("nationality")
            .agg(F.count("student_id").alias("n_students"),
                 F.sum("sum_grade").alias("sum_grade"), F.sum("n_grades").alias("n_grades"))
            .select("nationality", "n_students",
                    ratio_half_up("sum_grade", "n_grades", 3).alias("avg_grade")))


def grades_by_nationality_star(star: StarTables) -> DataFrame:
    """Mean of all recorded grades (failing ones included) and distinct
    students per nationality; sign-ups without a sitting are dropped."""
    graded = (star.enrollments.where(F.col("grade").isNotNull() & F.col("student_id").isNotNull())
                  .select("session_id", "student_id", "grade")
                  .join(star.sessions.select("session_id"), "session_id", "left_semi"))
    per_student = (graded.groupBy("student_id")
                         .agg(F.sum(F.col("grade").cast("long")).alias("sum_grade"),
                              F.count(F.lit(1)).alias("n_grades"))
                         .join(star.students.select("student_id", "nationality"), "student_id"))
    return _nationality_means(per_student)


def grades_by_nationality_wide(facts: DataFrame) -> DataFrame:
    """Mean of all recorded grades and distinct students per nationality, wide table."""
    per_student = (facts.where(F.col("grade").isNotNull())
                        .groupBy("nationality", "student_id")
                        .agg(F.sum(F.col("grade").cast("long")).alias("sum_grade"),
                             F.count(F.lit(1)).alias("n_grades")))
    return _nationality_means(per_student)


# ------------------------------------------------------- 7b. gender by month

def _monthly(cells: DataFrame, places: int) -> DataFrame:
    month = F.col("month_start")
    return (cells.groupBy(month, "gender", "degree_type")
            .agg(F.sum("n").alias("n"), F.sum("sum_grade").alias("sum_grade"))
            .orderBy(F.year(month).asc_nulls_first(), F.col("degree_type").asc_nulls_first(),
                     month.asc_nulls_first(), F.col("gender").asc_nulls_first())
            .select(F.date_format(month, "MM/yyyy").alias("exam_month"), "gender",
                    "degree_type", ratio_half_up("sum_grade", "n", places).alias("avg_grade")))


def monthly_grades_by_gender_star(star: StarTables) -> DataFrame:
    """Mean passing grade per exam month, student gender and degree type."""
    passes = (star.enrollments.where(graded_pass())
              .select("session_id", "student_id", F.col("grade").cast("long").alias("grade"))
              .join(star.students.select("student_id", "gender"), "student_id"))
    per_sitting = (passes.groupBy("session_id", "gender")
                         .agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("sum_grade")))
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "exam_date")
    cells = (per_sitting.join(sessions, "session_id")
                        .join(_programs(star, "degree_type"), "program_id")
                        .withColumn("month_start", F.trunc("exam_date", "month")))
    return _monthly(cells, 3)


def monthly_grades_by_gender_wide(facts: DataFrame) -> DataFrame:
    """Mean passing grade per exam month, gender and degree type, to two places."""
    cells = (dated_facts(facts).where(graded_pass())
             .select(F.trunc("exam_date", "month").alias("month_start"), "gender", "degree_type",
                     F.lit(1).alias("n"), F.col("grade").cast("long").alias("sum_grade")))
    return _monthly(cells, 2)


STAR_REPORTS = {
    "enrollments_by_year_star": enrollments_by_year_star,
    "hardest_exams_star": hardest_exams_star,
    "commitment_rate_star": commitment_rate_star,
    "highest_grades_star": highest_grades_star,
    "lowest_grades_star": lowest_grades_star,
    "student_pace_star": student_pace_star,
    "trial_and_error_star": trial_and_error_star,
    "grades_by_nationality_star": grades_by_nationality_star,
    "monthly_grades_by_gender_star": monthly_grades_by_gender_star,
}

# These need sign-ups only as sums over each sitting, so stored outcomes of sittings will do.
SITTING_REPORTS = {"enrollments_by_year_star", "hardest_exams_star", "highest_grades_star",
                   "lowest_grades_star"}

WIDE_REPORTS = {
    "enrollments_by_year_wide": enrollments_by_year_wide,
    "hardest_exams_wide": hardest_exams_wide,
    "commitment_rate_wide": commitment_rate_wide,
    "highest_grades_wide": highest_grades_wide,
    "lowest_grades_wide": lowest_grades_wide,
    "student_pace_wide": student_pace_wide,
    "trial_and_error_wide": trial_and_error_wide,
    "grades_by_nationality_wide": grades_by_nationality_wide,
    "monthly_grades_by_gender_wide": monthly_grades_by_gender_wide,
}

"""Student-level analyses: careers, retakes, conflicts, cohorts, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.functions.dates import academic_year, exam_year
from libretto.functions.numeric import ratio, ratio_half_up
from libretto.functions.outcomes import attempt, graded_pass, is_one
from libretto.operators.measures import enrollment_sessions
from libretto.operators.order_stats import nearest_rank
from libretto.operators.prepare import by_student, dated_sessions, join_sittings
from libretto.operators.ranking import top_k_per_group
from libretto.plans.registrations import current_outcomes
from libretto.plans.reports import student_pace_rows
from libretto.session import shared_dir
from libretto.sources.tables import StarTables


def _attempt_rows(star: StarTables) -> DataFrame:
    """Attempts of known students on dated sittings, with program and course."""
    sessions = (dated_sessions(star.sessions).where(F.col("exam_date").isNotNull())
                .select("session_id", "program_id", "activity_id", "exam_date"))
    return (star.enrollments.where(attempt() & F.col("student_id").isNotNull())
            .transform(join_sittings, sessions))


def student_career_summary(star: StarTables) -> DataFrame:
    """One row per student: sign-ups, attempts, passes, mean grade, programs, first
    and last attempt day.

    Rows are first reduced per (student, program), which also yields the
    distinct program count without a separate distinct aggregation. Sign-ups
    are hash-partitioned by student once, so both reductions run inside those
    partitions.
    """
    rows = (enrollment_sessions(star).where(F.col("student_id").isNotNull())
            .repartition("student_id"))
    a, g = attempt(), graded_pass()
    attempt_day = F.when(a, F.col("exam_date"))
    per_program = (rows.groupBy("student_id", "program_id")
                   .agg(F.count(F.lit(1)).alias("n_signups"), F.count_if(a).alias("n_attempts"),
                        F.count_if(is_one("passed")).alias("n_passes"),
                        F.count_if(g).alias("n_graded"),
                        F.sum(F.when(g, F.col("grade").cast("long"))).alias("sum_grade"),
                        F.min(attempt_day).alias("first_date"),
                        F.max(attempt_day).alias("last_date")))
    return (per_program.groupBy("student_id")
            .agg(F.sum("n_signups").alias("n_signups"), F.sum("n_attempts").alias("n_attempts"),
                 F.sum("n_passes").alias("n_passes"), F.sum("n_graded").alias("n_graded"),
                 F.sum("sum_grade").alias("sum_grade"), F.count("program_id").alias("n_programs"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
            .select("student_id", "n_signups", "n_attempts", "n_passes", "n_graded",
                    ratio("sum_grade", "n_graded").alias("avg_grade"), "n_programs",
                    "first_date", "last_date"))


def attempts_before_first_pass(star: StarTables) -> DataFrame:
    """Per student and course: the first pass day and the distinct failed
    sittings dated strictly before it.

    Attempts are reduced to one row per sitting first, so the window over a
    (student, course) sees at most one row per sitting of that course. The
    attempts are hash-partitioned by student once, which serves the
    reduction, the window and the final count without another shuffle.
    """
    per_sitting = (_attempt_rows(star)
                   .select("student_id", "program_id", "activity_id", "session_id",
                           "exam_date", "passed", "failed")
                   .transform(by_student)
                   .groupBy("student_id", "program_id", "activity_id", "session_id", "exam_date")
                   .agg(F.max(is_one("passed").cast("int")).alias("has_pass"),
                        F.max(is_one("failed").cast("int")).alias("has_fail")))
    course = Window.partitionBy("student_id", "program_id", "activity_id")
    first_pass = F.min(F.when(F.col("has_pass") == 1, F.col("exam_date"))).over(course)
    marked = per_sitting.withColumn("first_pass_date", first_pass).where(
        F.col("first_pass_date").isNotNull())
    before = (F.col("has_fail") == 1) & (F.col("exam_date") < F.col("first_pass_date"))
    return (marked.groupBy("student_id", "program_id", "activity_id")
            .agg(F.min("first_pass_date").alias("first_pass_date"),
                 F.count_if(before).alias("failures_before")))


def trial_and_error_by_date(star: StarTables, k: int = 3) -> DataFrame:
    """Per program, the ``k`` courses with most failed sittings before a first pass."""
    programs = star.programs.select("program_id", "program_name")
    activities = star.activities.select("activity_id", "activity_name")
    named = (attempts_before_first_pass(star).join(programs, "program_id")
             .join(activities, "activity_id"))
    means = (named.groupBy("program_id", "program_name", "activity_id", "activity_name")
             .agg(F.count(F.lit(1)).alias("n_students"),
                  F.sum("failures_before").alias("total"))
             .withColumn("mean", ratio("total", "n_students")))
    ranked = top_k_per_group(means, ["program_id"],
                             [F.col("mean").desc(), F.col("activity_id").asc()], k)
    return ranked.select("program_id", "program_name", "activity_id", "activity_name",
                         "n_students",
                         ratio_half_up("total", "n_students", 3).alias("avg_failures_before"))


def student_same_day_conflicts(star: StarTables) -> DataFrame:
    """Students signed up to two or more different courses on one day.

    Sign-ups are hash-partitioned by (student, day) once; both the per-course
    and the per-day counts key on it, so they need no further shuffle, and one
    student's sign-ups on one day are few.
    """
    rows = (enrollment_sessions(star)
            .where(F.col("student_id").isNotNull() & F.col("exam_date").isNotNull()
                   & F.col("activity_id").isNotNull())
            .select("student_id", "exam_date", "activity_id")
            .transform(by_student, "exam_date"))
    per_course = (rows.groupBy("student_id", "exam_date", "activity_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_course.groupBy("student_id", "exam_date")
            .agg(F.count(F.lit(1)).alias("n_activities"), F.sum("n").alias("n_signups"))
            .where(F.col("n_activities") >= 2))


def cohort_activity_by_year(star: StarTables) -> DataFrame:
    """Cohorts by year of first attempt, and how many members sit exams each later year.

    A student's attempt years are bounded by the fixed calendar span, so
    collecting them per student stays small however many attempts there are.
    Every student is active in their own cohort year, so a cohort's size is
    its count in that year, read with a window over the few (cohort, year)
    rows instead of a second pass over the attempts.
    """
    years = (_attempt_rows(star).groupBy("student_id")
             .agg(F.collect_set(exam_year("exam_date")).alias("years")))
    active = years.select(F.array_min("years").alias("cohort_year"),
                          F.explode("years").alias("exam_year"))
    counts = active.groupBy("cohort_year", "exam_year").agg(
        F.count(F.lit(1)).alias("active_students"))
    own_year = F.when(F.col("exam_year") == F.col("cohort_year"), F.col("active_students"))
    cohort_size = F.max(own_year).over(Window.partitionBy("cohort_year"))
    return (counts.withColumn("cohort_size", cohort_size)
            .select("cohort_year", "exam_year", "cohort_size", "active_students",
                    ratio("active_students", "cohort_size").alias("active_share")))


def top_students_by_program(star: StarTables, min_passes: int = 4, k: int = 10) -> DataFrame:
    """Per program, the ``k`` students with the highest mean grade in its exams."""
    sessions = star.sessions.where(F.col("program_id").isNotNull()).select("session_id",
                                                                         "program_id")
    per_student = (star.enrollments.where(graded_pass() & F.col("student_id").isNotNull())
                   .join(sessions, "session_id")
                   .groupBy("program_id", "student_id")
                   .agg(F.count(F.lit(1)).alias("n_graded"),
                        F.sum(F.col("grade").cast("long")).alias("sum_grade"))
                   .where(F.col("n_graded") >= min_passes)
                   .withColumn("avg_grade", ratio("sum_grade", "n_graded")))
    ranked = top_k_per_group(per_student, ["program_id"],
                             [F.col("avg_grade").desc(), F.col("n_graded").desc(),
                              F.col("student_id").asc()], k)
    return ranked.select("program_id", "student_id", "n_graded", "avg_grade",
                         F.col("rank").cast("int").alias("rank"))


def program_switchers(star: StarTables) -> DataFrame:
    """Students whose attempts span two or more programs, with first and latest program.

    Attempts are hash-partitioned by student once; the per-program and the
    per-student reductions both run inside those partitions.
    """
    rows = (_attempt_rows(star).where(F.col("program_id").isNotNull())
            .select("student_id", "program_id", "exam_date").transform(by_student))
    per_program = (rows.groupBy("student_id", "program_id")
                   .agg(F.min("exam_date").alias("first_day"), F.max("exam_date").alias("last_day")))
    return (per_program.groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("n_programs"),
                 F.min(F.struct("first_day", "program_id"))["program_id"]
                  .alias("first_program_id"),
                 F.max(F.struct("last_day", "program_id"))["program_id"]
                  .alias("last_program_id"))
            .where(F.col("n_programs") >= 2))


def fast_furious_distribution(star: StarTables) -> DataFrame:
    """Per program name: how many fast-and-furious students and how their pace spreads.

    The median is exact (nearest rank) but found without sorting a whole
    program's students in one task: see ``operators.order_stats``. That
    operator reads the pace table several times, so the table (one row per
    student) is computed once and kept with a reliable checkpoint instead of
    re-reading and re-shuffling every sign-up on each pass.
    """
    shared_dir(star.enrollments.sparkSession)
    pace = (student_pace_rows(star).select("program_name", F.col("pace_exact").alias("pace"))
            .checkpoint())
    spread = (pace.groupBy("program_name")
              .agg(F.count(F.lit(1)).alias("n_students"), F.avg("pace").alias("avg_pace"),
                   F.min("pace").alias("min_pace"), F.max("pace").alias("max_pace")))
    median = nearest_rank(pace, ["program_name"], "pace", 1, 2).withColumnRenamed(
        "pace", "median_pace").withColumnRenamed("program_name", "median_program")
    return (spread.join(median, spread.program_name.eqNullSafe(median.median_program))
            .select("program_name", "n_students", "avg_pace", "min_pace", "median_pace",
                    "max_pace"))


def time_to_degree_progress(star: StarTables) -> DataFrame:
    """Per student and program, progress over time since the first attempt.

    One row per (student, program, day with an attempt): days since the
    student's first attempt in the program, the day's attempts and passes,
    and running totals of attempts, passes and distinct courses passed (a
    course counts on the day of its first pass). Attempts are reduced per
    (student, program, course, day) first; the running window then sees one
    row per exam day of one student in one program, a number bounded by the
    exam calendar however large the data grows.

    All steps group or window by keys that start with (student, program), so
    one hash partitioning on those two columns serves every later step and the
    attempts are shuffled once; a student's rows are few, so no partition
    runs hot.
    """
    rows = (_attempt_rows(star).select("student_id", "program_id", "activity_id", "exam_date",
                                       "passed")
            .transform(by_student, "program_id"))
    per_course_day = (rows.groupBy("student_id", "program_id", "activity_id", "exam_date")
                      .agg(F.count(F.lit(1)).alias("n_attempts"),
                           F.count_if(is_one("passed")).alias("n_passes")))
    first_pass = F.min(F.when(F.col("n_passes") > 0, F.col("exam_date"))).over(
        Window.partitionBy("student_id", "program_id", "activity_id"))
    flagged = per_course_day.withColumn(
        "new_course", (F.col("exam_date") == first_pass).cast("int"))
    per_day = (flagged.groupBy("student_id", "program_id", "exam_date")
               .agg(F.sum("n_attempts").alias("n_attempts"), F.sum("n_passes").alias("n_passes"),
                    F.coalesce(F.sum("new_course"), F.lit(0)).alias("n_new_courses")))
    student = Window.partitionBy("student_id", "program_id")
    running = student.orderBy("exam_date").rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    return per_day.select(
        "student_id", "program_id", "exam_date",
        F.datediff("exam_date", F.min("exam_date").over(student)).alias("days_since_first"),
        "n_attempts", "n_passes",
        F.sum("n_attempts").over(running).alias("cum_attempts"),
        F.sum("n_passes").over(running).alias("cum_passes"),
        F.sum("n_new_courses").over(running).alias("courses_passed"))


def participant_pass_rate(star: StarTables) -> DataFrame:
    """Per academic year, program and course name: who passed among those who sat.

    No-shows don't count, so they don't make a course look harder than it is. Each
    student counts once a year, as passed if any attempt was.
    """
    names = (_attempt_rows(star).withColumn("academic_year", academic_year("exam_date"))
             .join(star.programs.select("program_id", "program_name"), "program_id")
             .join(star.activities.select("activity_id", "activity_name"), "activity_id"))
    group = ["academic_year", "program_name", "activity_name"]
    per_student = by_student(names).groupBy(*group, "student_id").agg(F.max(is_one("passed")).alias("has_passed"))
    return (per_student.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_sat"), F.count_if("has_passed").alias("n_passed"))
            .withColumn("pass_rate", ratio_half_up("n_passed", "n_sat", 3)))


def course_prerequisite_effect(star: StarTables, min_students: int = 10) -> DataFrame:
    """Per ordered pair of courses: first-try pass rates with and without the first passed.

    Students are 'with' if they passed the first course on a day before their first try
    at the second. Only these are paired up, from each student's own courses; those
    'without' are the other students of the second course.
    """
    per_day = (_attempt_rows(star).transform(by_student)
               .groupBy("student_id", "activity_id", "exam_date")
               .agg(F.max(is_one("passed")).alias("passed")))
    courses = per_day.groupBy("student_id", "activity_id").agg(
        F.min("exam_date").alias("first_try"), F.min_by("passed", "exam_date").alias("passed_first"),
        F.min(F.when(F.col("passed"), F.col("exam_date"))).alias("first_pass"))
    taken = courses.groupBy("student_id").agg(
        F.collect_list(F.struct("activity_id", "first_try", "passed_first", "first_pass")).alias("taken"))
    pairs = (taken.select("taken", F.explode("taken").alias("second"))
             .select("second", F.explode(F.filter(
                 "taken", lambda first: first.first_pass < F.col("second.first_try"))).alias("first")))
    with_first = (pairs.groupBy(F.col("first.activity_id").alias("first_activity_id"),
                                F.col("second.activity_id").alias("second_activity_id"))
                  .agg(F.count(F.lit(1)).alias("n_with"),
                       F.count_if("second.passed_first").alias("passed_with"))
                  .where(F.col("n_with") >= min_students))
    totals = courses.groupBy(F.col("activity_id").alias("second_activity_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("passed_first").alias("n_passed"))
    n_without = F.col("n") - F.col("n_with")
    return with_first.join(totals, "second_activity_id").select(
        "first_activity_id", "second_activity_id", "n_with",
        ratio("passed_with", "n_with").alias("pass_rate_with"), n_without.alias("n_without"),
        ratio(F.col("n_passed") - F.col("passed_with"), n_without).alias("pass_rate_without"))


def student_transcripts(star: StarTables) -> DataFrame:
    """Per student the exams passed, in order of date, and their mean grade.

    Each course counts once, with its earliest pass among the outcomes now on record.
    Students without passes have an empty list.
    """
    sessions = dated_sessions(star.sessions).select("session_id", "program_id", "activity_id", "exam_date")
    undated = F.col("exam_date").isNull()
    passes = (current_outcomes(star.enrollments).where(is_one("passed")).join(sessions, "session_id")
              .repartition("student_id").groupBy("student_id", "activity_id")
              .agg(F.min_by(F.struct("program_id", "exam_date", "grade"),
                            F.struct(undated, "exam_date", "session_id")).alias("first"))
              .join(star.activities.select("activity_id", "activity_name"), "activity_id", "left")
              .select("student_id", "activity_id", "activity_name", "first.*"))
    exam = ["activity_id", "activity_name", "program_id", "exam_date", "grade"]
    exams = passes.groupBy("student_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(
            undated.alias("undated"), F.col("exam_date").alias("day"), F.col("activity_id").alias("course"),
            F.struct(*exam).alias("exam")))), lambda e: e.exam).alias("exams"),
        F.avg("grade").alias("avg_grade"))
    none = F.array().cast("array<struct<activity_id:bigint,activity_name:string,program_id:bigint,"
                          "exam_date:date,grade:int>>")
    return (star.students.select("student_id").join(exams, "student_id", "left")
            .withColumn("exams", F.coalesce("exams", none))
            .select("student_id", "exams", F.size("exams").cast("long").alias("n_exams"), "avg_grade"))

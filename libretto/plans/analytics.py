"""Course, program and university-level analyses beyond the core reports.

All of them follow the same plan shape as the reports: sign-ups are reduced
per sitting (or per sitting and student attribute) before the sittings are
joined, and windows
run only over already-aggregated rows whose count per partition is bounded
by the fixed program, course and calendar lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.functions.dates import academic_year, exam_year
from libretto.functions.numeric import ratio, ratio_half_up
from libretto.functions.outcomes import attempt, graded_pass, is_one
from libretto.operators.measures import sitting_grades, sitting_outcomes
from libretto.operators.prepare import by_student, dated_sessions, join_sittings
from libretto.operators.ranking import top_k_per_group
from libretto.sources.tables import StarTables


def _dated(star: StarTables) -> DataFrame:
    return (dated_sessions(star.sessions).where(F.col("exam_date").isNotNull())
            .select("session_id", "program_id", "activity_id", "exam_date"))


def _programs(star: StarTables, *cols: str) -> DataFrame:
    return star.programs.select("program_id", *cols)


def _activities(star: StarTables) -> DataFrame:
    return star.activities.select("activity_id", "activity_name")


# ------------------------------------------------------- pass rates over time

def pass_rate_by_academic_year(star: StarTables) -> DataFrame:
    """Pass rate of every course per program name and academic year (unrounded)."""
    per_sitting = sitting_outcomes(star.enrollments).select(
        "session_id", "n_rows", "n_passed", "n_enrolled")
    sessions = _dated(star).withColumn("academic_year", academic_year("exam_date"))
    joined = (per_sitting.join(sessions, "session_id")
                         .join(_programs(star, "program_name"), "program_id")
                         .join(_activities(star), "activity_id"))
    return (joined.groupBy("academic_year", "program_name", "activity_name")
                  .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_passed").alias("n_passed"),
                       F.sum("n_enrolled").alias("n_enrolled"))
                  .withColumn("pass_rate", ratio("n_passed", "n_enrolled")))


def hardest_exams_by_academic_year(star: StarTables, min_rows: int = 10,
                                   k: int = 10) -> DataFrame:
    """The hardest-exams ranking run for every academic year."""
    rates = pass_rate_by_academic_year(star).where(
        F.col("activity_name").isNotNull() & (F.col("n_rows") >= min_rows))
    ranked = top_k_per_group(rates, ["academic_year", "program_name"],
                             [F.col("pass_rate").asc_nulls_first(),
                              F.col("activity_name").asc()], k)
    return ranked.select("academic_year", "program_name", "activity_name", "n_passed",
                         "n_enrolled",
                         ratio_half_up("n_passed", "n_enrolled", 3).alias("pass_rate"),
                         F.col("rank").cast("int").alias("rank"))


def activity_pass_rate_trend(star: StarTables) -> DataFrame:
    """Per course code and academic year, its pass rate beside the previous year's.

    The previous year's rate comes from a window over the course's yearly
    rows (bounded by the calendar), taken only when that row is exactly one
    year earlier.
    """
    per_sitting = sitting_outcomes(star.enrollments).select("session_id", "n_passed", "n_enrolled")
    sessions = _dated(star).withColumn("academic_year", academic_year("exam_date"))
    rates = (per_sitting.join(sessions, "session_id")
             .groupBy("program_id", "activity_id", "academic_year")
             .agg(F.sum("n_passed").alias("n_passed"), F.sum("n_enrolled").alias("n_enrolled"))
             .select("program_id", "activity_id", "academic_year",
                     ratio("n_passed", "n_enrolled").alias("pass_rate")))
    before = Window.partitionBy("program_id", "activity_id").orderBy("academic_year")
    adjacent = F.lag("academic_year").over(before) == F.col("academic_year") - 1
    return (rates.withColumn("prev_pass_rate", F.when(adjacent, F.lag("pass_rate").over(before)))
                 .withColumn("change", F.col("pass_rate") - F.col("prev_pass_rate")))


def pass_rate_by_degree_type_year(star: StarTables) -> DataFrame:
    """Share of sign-ups passed per degree type and academic year."""
    per_sitting = sitting_outcomes(star.enrollments).select("session_id", "n_passed", "n_enrolled")
    sessions = _dated(star).withColumn("academic_year", academic_year("exam_date"))
    joined = (per_sitting.join(sessions, "session_id")
                         .join(_programs(star, "degree_type"), "program_id"))
    return (joined.groupBy("degree_type", "academic_year")
                  .agg(F.sum("n_passed").alias("n_passed"), F.sum("n_enrolled").alias("n_enrolled"))
                  .withColumn("pass_rate", ratio("n_passed", "n_enrolled")))


def pass_rate_by_nationality(star: StarTables) -> DataFrame:
    """Pass rate and mean passing grade per student nationality and degree type."""
    g = graded_pass()
    sessions = star.sessions.select("session_id", "program_id")
    per_student = (star.enrollments.join(sessions, "session_id")
                   .join(_programs(star, "degree_type"), "program_id")
                   .groupBy("student_id", "degree_type")
                   .agg(F.sum("passed").alias("n_passed"),
                        F.count("enrolled").alias("n_enrolled"),
                        F.count_if(g).alias("n_graded"),
                        F.sum(F.when(g, F.col("grade").cast("long"))).alias("sum_grade")))
    named = per_student.join(star.students.select("student_id", "nationality"), "student_id")
    return (named.groupBy("nationality", "degree_type")
                 .agg(F.count("student_id").alias("n_students"),
                      F.sum("n_passed").alias("n_passed"), F.sum("n_enrolled").alias("n_enrolled"),
                      F.sum("n_graded").alias("n_graded"), F.sum("sum_grade").alias("sum_grade"))
                 .select("nationality", "degree_type", "n_students", "n_passed", "n_enrolled",
                         ratio("n_passed", "n_enrolled").alias("pass_rate"),
                         ratio("sum_grade", "n_graded").alias("avg_grade")))


# ------------------------------------------------------- calendar and load

def monthly_signups_with_change(star: StarTables) -> DataFrame:
    """Sign-ups per program and exam month, with the previous calendar month's count.

    The previous month comes from the row before in a window over the
    program's monthly counts (bounded by the calendar), taken only when it is
    exactly one month earlier, so the monthly counts are computed once.
    """
    per_sitting = sitting_outcomes(star.enrollments).select("session_id", "n_rows")
    sessions = _dated(star).where(F.col("program_id").isNotNull())
    counts = (per_sitting.join(sessions, "session_id")
              .groupBy("program_id", F.trunc("exam_date", "month").alias("month"))
              .agg(F.sum("n_rows").alias("signups")))
    before = Window.partitionBy("program_id").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    prev = F.when(adjacent, F.lag("signups").over(before)).otherwise(F.lit(0))
    return (counts.select("program_id", "month", "signups", prev.alias("prev_signups"))
                  .withColumn("change", F.col("signups") - F.col("prev_signups")))


def exam_day_load(star: StarTables) -> DataFrame:
    """Per exam day: sittings, programs, sign-ups and distinct students."""
    sessions = _dated(star)
    days = (sessions.groupBy("exam_date")
            .agg(F.count_distinct("session_id").alias("n_sittings"),
                 F.count_distinct("program_id").alias("n_programs")))
    # The day is attached per sign-up and the rows grouped by (day, student):
    # the group key spreads even a very large sitting over its students.
    per_student_day = (star.enrollments.select("session_id", "student_id")
                       .join(sessions.select("session_id", "exam_date"), "session_id")
                       .groupBy("exam_date", "student_id").agg(F.count(F.lit(1)).alias("n")))
    load = (per_student_day.groupBy("exam_date")
            .agg(F.sum("n").alias("n_signups"), F.count("student_id").alias("n_students")))
    return (days.join(load, "exam_date", "left")
                .select("exam_date", "n_sittings", "n_programs",
                        F.coalesce("n_signups", F.lit(0)).cast("long").alias("n_signups"),
                        F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students")))


def empty_sittings(star: StarTables) -> DataFrame:
    """Per program: scheduled sittings and those nobody signed up for."""
    used = star.enrollments.select("session_id").distinct().withColumn("used", F.lit(True))
    sessions = star.sessions.where(F.col("program_id").isNotNull()).select("program_id",
                                                                         "session_id")
    marked = sessions.join(used, "session_id", "left")
    return (marked.groupBy("program_id")
            .agg(F.count_distinct("session_id").alias("n_sittings"),
                 F.count_distinct(F.when(F.col("used").isNull(), F.col("session_id")))
                  .alias("n_empty"))
            .withColumn("empty_share", ratio("n_empty", "n_sittings")))


def split_sitting_calendar(star: StarTables) -> DataFrame:
    """Calendar entries held as two or more sittings, with their codes."""
    return (_dated(star).groupBy("program_id", "activity_id", "exam_date")
            .agg(F.count_distinct("session_id").alias("n_sittings"),
                 F.array_sort(F.collect_set("session_id")).alias("session_ids"))
            .where(F.col("n_sittings") >= 2))


# ------------------------------------------------------- grade distributions

def grade_distribution_by_activity(star: StarTables) -> DataFrame:
    """Histogram of passing grades per program and course code."""
    per_grade = (star.enrollments.where(graded_pass())
                 .groupBy("session_id", "grade").agg(F.count(F.lit(1)).alias("n")))
    sessions = star.sessions.select("session_id", "program_id", "activity_id")
    counts = (per_grade.join(sessions, "session_id")
              .groupBy("program_id", "activity_id", "grade").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("program_id", "activity_id"))
    return counts.withColumn("share", F.col("n") / total)


def grade_quartiles_by_program(star: StarTables) -> DataFrame:
    """Exact nearest-rank quartiles of passing grades per program code.

    Grades are counted per (program, grade) first, so the cumulative counts
    run over one row per distinct grade, however many passes a program has.
    """
    per_grade = (star.enrollments.where(graded_pass())
                 .groupBy("session_id", "grade").agg(F.count(F.lit(1)).alias("n")))
    sessions = star.sessions.where(F.col("program_id").isNotNull()).select("session_id",
                                                                         "program_id")
    hist = (per_grade.join(sessions, "session_id")
            .groupBy("program_id", "grade").agg(F.sum("n").alias("n")))
    by_program = Window.partitionBy("program_id")
    running = by_program.orderBy("grade").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("program_id", "grade", F.sum("n").over(running).alias("cum"),
                      F.sum("n").over(by_program).alias("total"))

    def nearest_rank(num: int, den: int):
        return F.min(F.when(F.col("cum") * den >= F.col("total") * num, F.col("grade")))

    return (cum.groupBy("program_id")
            .agg(F.max("total").alias("n_graded"), F.min("grade").alias("min_grade"),
                 nearest_rank(1, 4).alias("q1_grade"), nearest_rank(1, 2).alias("median_grade"),
                 nearest_rank(3, 4).alias("q3_grade"), F.max("grade").alias("max_grade")))


def outlier_sittings(star: StarTables, min_graded: int = 5) -> DataFrame:
    """Sittings whose mean passing grade is more than one population standard
    deviation away from their course's mean.

    Course statistics come from per-sitting sums of grades and squared
    grades, which are exact integers, so the variance is computed without
    cancellation error. Their products outgrow 64 bits in a large course and are
    taken as decimals. Course totals are window sums over the course's sitting rows, so the
    per-sitting sums are computed once and need no join back.
    """
    per_sitting = sitting_grades(star.enrollments)
    sessions = star.sessions.select("session_id", "program_id", "activity_id")
    course = Window.partitionBy("program_id", "activity_id")
    cn, cs, css = (F.sum(c).over(course).cast("decimal(19,0)")
                   for c in ("n_graded", "sum_grade", "sum_sq_grade"))
    rows = (per_sitting.join(sessions, "session_id")
            .select("session_id", "program_id", "activity_id", "n_graded", "sum_grade",
                    (cs.cast("double") / cn.cast("double")).alias("course_mean"),
                    F.sqrt((cn * css - cs * cs).cast("double") / (cn * cn).cast("double"))
                    .alias("course_sd")))
    sittings = (rows.where(F.col("n_graded") >= min_graded)
                .withColumn("sitting_mean", F.col("sum_grade") / F.col("n_graded")))
    diff = F.col("sitting_mean") - F.col("course_mean")
    return (sittings.where((F.col("course_sd") > 0) & (F.abs(diff) > F.col("course_sd")))
            .select("session_id", "program_id", "activity_id", "n_graded", "sitting_mean",
                    "course_mean", "course_sd", (diff / F.col("course_sd")).alias("z")))


def _graded_by_student_attrs(star: StarTables, *attrs: str) -> DataFrame:
    """Graded passes of known students, reduced per sitting and student attributes."""
    passes = (star.enrollments.where(graded_pass())
              .select("session_id", "student_id", F.col("grade").cast("long").alias("grade"))
              .join(star.students.select("student_id", *attrs), "student_id"))
    return (passes.groupBy("session_id", *attrs)
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("sum_grade")))


def grades_rollup_by_nationality_gender_degree(star: StarTables) -> DataFrame:
    """Mean passing grade by nationality, gender and degree type, with subtotals.

    Rows are reduced to one per (nationality, gender, degree type) first; the
    rollup then expands only that small table.
    """
    per_sitting = _graded_by_student_attrs(star, "nationality", "gender")
    cells = (per_sitting.join(star.sessions.select("session_id", "program_id"), "session_id")
             .join(_programs(star, "degree_type"), "program_id")
             .groupBy("nationality", "gender", "degree_type")
             .agg(F.sum("n").alias("n"), F.sum("sum_grade").alias("sum_grade")))
    level = (F.grouping("nationality") + F.grouping("gender")
             + F.grouping("degree_type")).cast("int")
    return (cells.rollup("nationality", "gender", "degree_type")
            .agg(level.alias("level"), F.sum("n").alias("n"),
                 F.sum("sum_grade").alias("sum_grade"))
            .select("nationality", "gender", "degree_type", "level", "n",
                    ratio("sum_grade", "n").alias("avg_grade")))


def gender_grade_gap_by_degree(star: StarTables) -> DataFrame:
    """Women's and men's mean passing grade per degree type and exam year."""
    per_sitting = _graded_by_student_attrs(star, "gender")
    cells = (per_sitting.join(_dated(star).select("session_id", "program_id", "exam_date"),
                              "session_id")
             .join(_programs(star, "degree_type"), "program_id"))

    def of(gender: str, col: str):
        return F.sum(F.when(F.col("gender") == gender, F.col(col)))

    agg = (cells.groupBy("degree_type", exam_year("exam_date").alias("exam_year"))
           .agg(F.coalesce(of("F", "n"), F.lit(0)).alias("n_f"),
                of("F", "sum_grade").alias("sum_f"),
                F.coalesce(of("M", "n"), F.lit(0)).alias("n_m"),
                of("M", "sum_grade").alias("sum_m")))
    f_mean, m_mean = ratio("sum_f", "n_f"), ratio("sum_m", "n_m")
    return agg.select("degree_type", "exam_year", "n_f", f_mean.alias("avg_grade_f"), "n_m",
                      m_mean.alias("avg_grade_m"), (f_mean - m_mean).alias("gap"))


# ------------------------------------------------------- added analyses

def exam_period(day: str = "exam_date"):
    """The exam period of a day: winter (January, February), summer (June, July),
    september, or other."""
    month = F.month(day)
    return (F.when(month.isin(1, 2), F.lit("winter"))
             .when(month.isin(6, 7), F.lit("summer"))
             .when(month == 9, F.lit("september"))
             .otherwise(F.lit("other")))


def exam_period_load(star: StarTables) -> DataFrame:
    """Per academic year and exam period: sittings, sign-ups, passes and pass rate,
    to plan rooms and staff for each period."""
    per_sitting = sitting_outcomes(star.enrollments).select(
        "session_id", "n_rows", "n_passed", "n_enrolled")
    sessions = _dated(star).select("session_id", academic_year("exam_date").alias("academic_year"),
                                   exam_period().alias("exam_period"))
    return (sessions.join(per_sitting, "session_id", "left")
            .groupBy("academic_year", "exam_period")
            .agg(F.count(F.lit(1)).alias("n_sittings"),
                 F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_signups"),
                 F.sum("n_passed").alias("n_passed"),
                 F.coalesce(F.sum("n_enrolled"), F.lit(0)).alias("n_enrolled"))
            .withColumn("pass_rate", ratio("n_passed", "n_enrolled")))


def retake_success_by_attempt(star: StarTables) -> DataFrame:
    """Per program and attempt number (first, second ... sitting of the same
    course by the same student), how many attempts and how many passed.

    Attempts are reduced to one row per (student, course, sitting) first;
    a student's sittings of one course are few, so the numbering window is
    small whatever the data volume. Partitioning the attempts by student once
    serves both the reduction and the numbering window.
    """
    sessions = _dated(star)
    per_sitting = (star.enrollments.where(attempt() & F.col("student_id").isNotNull())
                   .select("session_id", "student_id", "passed")
                   .transform(join_sittings, sessions)
                   .transform(by_student)
                   .groupBy("student_id", "program_id", "activity_id", "session_id", "exam_date")
                   .agg(F.max(is_one("passed").cast("int")).alias("passed")))
    order = (Window.partitionBy("student_id", "program_id", "activity_id")
             .orderBy("exam_date", "session_id"))
    numbered = per_sitting.withColumn("attempt_number", F.row_number().over(order))
    return (numbered.groupBy("program_id", "attempt_number")
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.sum("passed").alias("n_passed"))
            .withColumn("pass_rate", ratio("n_passed", "n_attempts")))


def course_grade_inflation(star: StarTables) -> DataFrame:
    """Per program and course code, how passing grades move across academic
    years, to spot drifting grading standards.

    Returns the years with graded passes, the first and last year's mean
    grade, and the trend: the least-squares slope of passing grade against
    academic year over every graded pass (grade points per year; NULL with a
    single year). Years with more passes weigh more. The slope is taken from
    exact integer sums (count, sums of year, grade, year x grade, year
    squared), so it does not depend on the order in which partial sums
    arrive. Graded passes are reduced per sitting first, so the per-year
    groups are built from one row per sitting.
    """
    per_sitting = sitting_grades(star.enrollments).select("session_id", "n_graded", "sum_grade")
    sessions = _dated(star).select("session_id", "program_id", "activity_id",
                                   academic_year("exam_date").alias("academic_year"))
    yearly = (per_sitting.join(sessions, "session_id")
              .groupBy("program_id", "activity_id", "academic_year")
              .agg(F.sum("n_graded").alias("n_graded"), F.sum("sum_grade").alias("sum_grade"))
              .withColumn("avg_grade", ratio("sum_grade", "n_graded")))
    exact = "decimal(38,0)"
    year, n, total = (F.col(c).cast(exact) for c in ("academic_year", "n_graded", "sum_grade"))
    sums = (yearly.groupBy("program_id", "activity_id")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.min("academic_year").alias("first_year"),
                 F.max("academic_year").alias("last_year"),
                 F.sum("n_graded").alias("n_graded"),
                 F.min_by("avg_grade", "academic_year").alias("first_avg_grade"),
                 F.max_by("avg_grade", "academic_year").alias("last_avg_grade"),
                 F.sum(n * year).alias("_sx"), F.sum("sum_grade").cast(exact).alias("_sy"),
                 F.sum(year * total).alias("_sxy"), F.sum(n * year * year).alias("_sxx")))
    cnt = F.col("n_graded").cast(exact)
    covariance = cnt * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    variance = cnt * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = covariance.cast("double") / variance.cast("double")
    return sums.select("program_id", "activity_id", "n_years", "first_year", "last_year",
                       "n_graded", "first_avg_grade", "last_avg_grade",
                       F.when(F.col("n_years") >= 2, slope).alias("grade_slope"))


def no_show_rate(star: StarTables) -> DataFrame:
    """Per program and course code and academic year: sign-ups marked enrolled,
    how many of them the student did not sit (neither passed nor failed), how
    many have no recorded outcome at all, and the no-show share, to size rooms
    and invigilation for the students who actually come.

    Sign-ups are reduced per sitting before the sittings are joined, so a
    very large sitting is one row before any shuffle.
    """
    enrolled = F.col("enrolled") == 1
    no_show = enrolled & (F.col("passed") == 0) & (F.col("failed") == 0)
    unknown = enrolled & F.col("passed").isNull() & F.col("failed").isNull()
    per_sitting = star.enrollments.groupBy("session_id").agg(
        F.count_if(enrolled).alias("n_enrolled"), F.count_if(no_show).alias("n_no_show"),
        F.count_if(unknown).alias("n_unknown"))
    sessions = _dated(star).select("session_id", "program_id", "activity_id",
                                   academic_year("exam_date").alias("academic_year"))
    return (per_sitting.join(sessions, "session_id")
            .groupBy("program_id", "activity_id", "academic_year")
            .agg(F.sum("n_enrolled").alias("n_enrolled"), F.sum("n_no_show").alias("n_no_show"),
                 F.sum("n_unknown").alias("n_unknown"))
            .withColumn("no_show_rate", ratio("n_no_show", "n_enrolled")))


def registration_delay_by_program(star: StarTables) -> DataFrame:
    """Per program and academic year, how many days outcomes take to be registered.

    Rows are counted per delay first, so the exact quantiles come from a window over
    as many rows as there are different delays.
    """
    sessions = _dated(star).select("session_id", "program_id", "exam_date",
                                   academic_year("exam_date").alias("academic_year"))
    group = ["program_id", "academic_year"]
    delays = (star.enrollments.where(F.col("recorded_at").isNotNull())
              .groupBy("session_id", F.to_date("recorded_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
              .join(sessions, "session_id")
              .groupBy(*group, F.datediff("day", "exam_date").cast("long").alias("delay"))
              .agg(F.sum("n").alias("n")))
    whole = Window.partitionBy(*group)
    ranked = (delays.withColumn("upto", F.sum("n").over(whole.orderBy("delay")))
              .withColumn("total", F.sum("n").over(whole)))

    def quantile(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay")))

    late = F.coalesce(F.sum(F.when(F.col("delay") > 90, F.col("n"))), F.lit(0))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("n_registered"), quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"), quantile(99).alias("p99_days"),
        ratio(late, F.sum("n")).alias("share_over_90"))

"""One entry point per result: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the exam tables (``programs.parquet``,
``exam_sessions.parquet`` ...). Jobs that must persist something (cleaned
tables, stream outputs, report tables) write under the shared folder named
by ``spark.checkpoint.dir``, in a sub-folder derived from ``data_dir`` so that
different inputs never share outputs, and return what reads back.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libretto.operators import measures, prepare
from libretto.plans import reports
from libretto.session import run_id, work_path
from libretto.sources.sinks import publish_and_read
from libretto.sources.tables import ChangedFiles, load_star, load_wide, read_table
from libretto.streaming import registrations as streams


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, "tables", dataset_tag(data_dir), name)


def checkpoint_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, "streams", dataset_tag(data_dir), name)


# ------------------------------------------------------------- preparation

def clean_session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings with their parsed date, written as a new table and read back."""
    cleaned = prepare.clean_session_dates(read_table(spark, data_dir, "exam_sessions"))
    return publish_and_read(cleaned, output_location(spark, data_dir, "exam_sessions_clean"))


def clean_wide_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows with their parsed date, written as a new table and read back."""
    cleaned = prepare.clean_wide_dates(load_wide(spark, data_dir))
    return publish_and_read(cleaned, output_location(spark, data_dir, "exam_facts_clean"))


def persist_cleaned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sittings, atomically replacing the previous copy, as read back."""
    cleaned = prepare.clean_session_dates(read_table(spark, data_dir, "exam_sessions"))
    return publish_and_read(cleaned, output_location(spark, data_dir, "sessions_persisted"))


def denormalize_exam_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sign-up table built from the star, written and read back."""
    wide = prepare.denormalize(load_star(spark, data_dir))
    return publish_and_read(wide, output_location(spark, data_dir, "exam_facts_denormalized"))


def load_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and distinct key count of each star table."""
    from libretto.plans.quality import star_table_sizes
    return star_table_sizes(load_star(spark, data_dir))


def load_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table under its declared schema."""
    return load_wide(spark, data_dir)


# ------------------------------------------------------------- intermediates

def enrollment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.enrollment_sessions(load_star(spark, data_dir))


def graded_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.graded_passes(load_star(spark, data_dir))


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.attempts(load_star(spark, data_dir))


def academic_year_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.academic_year_sessions(read_table(spark, data_dir, "exam_sessions"))


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.pass_rates(load_star(spark, data_dir)).select(
        "program_name", "activity_name", "n_rows", "n_passed", "n_enrolled", "pass_rate")


def exam_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.exam_calendar(read_table(spark, data_dir, "exam_sessions"))


def overlap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.overlap_days(read_table(spark, data_dir, "exam_sessions"))


def activity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.activity_grades(load_star(spark, data_dir)).select(
        "program_id", "activity_id", "n_graded", "avg_grade")


def eligible_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.eligible_programs(read_table(spark, data_dir, "exam_sessions"))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.activity_span(load_star(spark, data_dir))


def failures_of_passers(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.failures_of_passers(load_star(spark, data_dir))


def failures_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.failures_per_student(load_star(spark, data_dir))


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest course means per program code, with their rank."""
    ranked = measures.top_grades(measures.activity_grades(load_star(spark, data_dir)), 3, True)
    return ranked.select("program_id", "activity_id", "avg_grade",
                         F.col("rank").cast("int").alias("rank"))


# ------------------------------------------------------------------ reports

def enrollments_by_year_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrollments_by_year_star(load_star(spark, data_dir))


def enrollments_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrollments_by_year_wide(load_wide(spark, data_dir))


def hardest_exams_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hardest_exams_star(load_star(spark, data_dir))


def hardest_exams_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hardest_exams_wide(load_wide(spark, data_dir))


def commitment_rate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.commitment_rate_star(load_star(spark, data_dir))


def commitment_rate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.commitment_rate_wide(load_wide(spark, data_dir))


def highest_grades_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_grades_star(load_star(spark, data_dir))


def lowest_grades_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lowest_grades_star(load_star(spark, data_dir))


def highest_grades_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_grades_wide(load_wide(spark, data_dir))


def lowest_grades_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lowest_grades_wide(load_wide(spark, data_dir))


def student_pace_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_pace_star(load_star(spark, data_dir))


def student_pace_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_pace_wide(load_wide(spark, data_dir))


def trial_and_error_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trial_and_error_star(load_star(spark, data_dir))


def trial_and_error_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trial_and_error_wide(load_wide(spark, data_dir))


def grades_by_nationality_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grades_by_nationality_star(load_star(spark, data_dir))


def grades_by_nationality_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grades_by_nationality_wide(load_wide(spark, data_dir))


def monthly_grades_by_gender_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_grades_by_gender_star(load_star(spark, data_dir))


def monthly_grades_by_gender_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_grades_by_gender_wide(load_wide(spark, data_dir))


# ------------------------------------------------------------------ quality

def exam_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose date text cannot be read, written to their own table and read back."""
    from libretto.plans import quality
    bad = quality.exam_date_quarantine(read_table(spark, data_dir, "exam_sessions"),
                                       load_wide(spark, data_dir))
    return publish_and_read(bad, output_location(spark, data_dir, "exam_date_quarantine"))


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import quality
    return quality.star_integrity_report(load_star(spark, data_dir))


def duplicate_enrollment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import quality
    return quality.duplicate_enrollment_report(read_table(spark, data_dir, "enrollments"))


def outcome_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import quality
    return quality.outcome_flag_check(read_table(spark, data_dir, "enrollments"))


def exam_date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import quality
    return quality.exam_date_format_profile(read_table(spark, data_dir, "exam_sessions"),
                                            load_wide(spark, data_dir))


def layout_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import quality
    return quality.layout_parity_check(load_star(spark, data_dir), load_wide(spark, data_dir))


# ------------------------------------------------------------------ analyses

def pass_rate_by_academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.pass_rate_by_academic_year(load_star(spark, data_dir))

def hardest_exams_by_academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.hardest_exams_by_academic_year(load_star(spark, data_dir))

def activity_pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.activity_pass_rate_trend(load_star(spark, data_dir))

def pass_rate_by_degree_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.pass_rate_by_degree_type_year(load_star(spark, data_dir))

def pass_rate_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.pass_rate_by_nationality(load_star(spark, data_dir))

def monthly_signups_with_change(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.monthly_signups_with_change(load_star(spark, data_dir))

def exam_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.exam_day_load(load_star(spark, data_dir))

def empty_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.empty_sittings(load_star(spark, data_dir))

def split_sitting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.split_sitting_calendar(load_star(spark, data_dir))

def grade_distribution_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.grade_distribution_by_activity(load_star(spark, data_dir))

def grade_quartiles_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.grade_quartiles_by_program(load_star(spark, data_dir))

def outlier_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.outlier_sittings(load_star(spark, data_dir))

def grades_rollup_by_nationality_gender_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.grades_rollup_by_nationality_gender_degree(load_star(spark, data_dir))

def gender_grade_gap_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.gender_grade_gap_by_degree(load_star(spark, data_dir))


# ------------------------------------------------------------------ students

def student_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.student_career_summary(load_star(spark, data_dir))

def attempts_before_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.attempts_before_first_pass(load_star(spark, data_dir))

def trial_and_error_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.trial_and_error_by_date(load_star(spark, data_dir))

def student_same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.student_same_day_conflicts(load_star(spark, data_dir))

def cohort_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.cohort_activity_by_year(load_star(spark, data_dir))

def top_students_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.top_students_by_program(load_star(spark, data_dir))

def program_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.program_switchers(load_star(spark, data_dir))

def fast_furious_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.fast_furious_distribution(load_star(spark, data_dir))


# ------------------------------------------------------------------ sketches and graph

def approx_distinct_students_by_program_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import approx
    return approx.approx_distinct_students_by_program_year(load_star(spark, data_dir))


def approx_grade_quantiles_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import approx
    return approx.approx_grade_quantiles_by_program(load_star(spark, data_dir))


def approx_top_courses_by_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import approx
    return approx.approx_top_courses_by_signups(load_star(spark, data_dir))


def course_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import graph
    return graph.course_transition_counts(load_star(spark, data_dir))


def course_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course importance in the course-order graph (weighted PageRank)."""
    from libretto.plans import graph
    edges = publish_and_read(graph.course_transition_counts(load_star(spark, data_dir)),
                             output_location(spark, data_dir, "course_transitions"))
    return graph.course_transition_rank(spark, edges)


# ------------------------------------------------------------------ registrations and streams

def current_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current outcome per sitting and student, written and read back."""
    from libretto.plans import registrations
    outcomes = registrations.current_outcomes(read_table(spark, data_dir, "enrollments"))
    return publish_and_read(outcomes, output_location(spark, data_dir, "current_outcomes"))


def _kept_current(stream: Callable[..., DataFrame], spark: SparkSession, data_dir: str,
                  name: str) -> DataFrame:
    """Bring a streamed table up to date.

    If files that it was built from have been rewritten, it is built anew elsewhere.
    """
    for attempt in count():
        own = f"{name}-{attempt}" if attempt else name
        try:
            return stream(spark, data_dir, output_location(spark, data_dir, own),
                          checkpoint_location(spark, data_dir, own))
        except ChangedFiles:
            continue


def streaming_signup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per program and exam month, with those that arrived since the last run."""
    return _kept_current(streams.signup_counts, spark, data_dir, "signup_counts")


def streaming_late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes registered too late or before the sitting, with those newly arrived."""
    return _kept_current(streams.late_registrations, spark, data_dir, "late_registrations")


def streaming_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current outcome per sitting and student, with newly arrived ones merged in."""
    return _kept_current(streams.outcome_upsert, spark, data_dir, "outcomes_upserted")


def incremental_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sign-up table, with the rows that arrived since the last run."""
    return _kept_current(streams.incremental_denormalize, spark, data_dir, "exam_facts_incremental")


def participant_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rates among the students who sat the exam."""
    from libretto.plans import students
    return students.participant_pass_rate(load_star(spark, data_dir))


def registration_delay_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each program takes to register outcomes."""
    from libretto.plans import analytics
    return analytics.registration_delay_by_program(load_star(spark, data_dir))


def course_prerequisite_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether students pass a course more often after passing another one."""
    from libretto.plans import students
    return students.course_prerequisite_effect(load_star(spark, data_dir))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's transcript, written as a table and read back."""
    from libretto.plans import students
    return publish_and_read(students.student_transcripts(load_star(spark, data_dir)),
                            output_location(spark, data_dir, "transcripts"))


def clash_free_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which courses of a program can be examined on the same day."""
    from libretto.plans import planning
    return planning.clash_free_timetable(load_star(spark, data_dir))


def research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A research table under new pseudonyms, written and read back.

    The secret behind the pseudonyms is made for this run and not kept.
    """
    from libretto.plans import research
    extract = research.research_extract(load_wide(spark, data_dir), secret=secrets.token_hex(32))
    return publish_and_read(extract, output_location(spark, data_dir, "research_extract"))


def ability_adjusted_course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean course grades that allow for how strong the students are."""
    from libretto.plans import course_effects
    return course_effects.ability_adjusted_course_grades(load_star(spark, data_dir))


def exam_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full reporting run; returns each report's name and row count."""
    from libretto.plans import batch
    return batch.run_exam_reports(spark, data_dir, output_location(spark, data_dir, "reporting"))


# ------------------------------------------------------------------ models

def pass_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import models
    return models.pass_probability_model(load_star(spark, data_dir))


def student_grade_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import models
    return models.student_grade_clusters(load_star(spark, data_dir))


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import models
    return models.dropout_risk_model(load_star(spark, data_dir))


def exam_period_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.exam_period_load(load_star(spark, data_dir))


def retake_success_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.retake_success_by_attempt(load_star(spark, data_dir))


def course_grade_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.course_grade_inflation(load_star(spark, data_dir))


def time_to_degree_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import students
    return students.time_to_degree_progress(load_star(spark, data_dir))


def no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from libretto.plans import analytics
    return analytics.no_show_rate(load_star(spark, data_dir))


# ------------------------------------------------------- forecasts and study paths

def signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sign-ups per program and month, for the past year and the coming one."""
    from libretto.plans import forecast
    return forecast.signup_forecast(load_star(spark, data_dir))


def outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome with the period in which it was on record, written as a table."""
    from libretto.plans import registrations
    history = registrations.outcome_history(read_table(spark, data_dir, "enrollments"))
    return publish_and_read(history, output_location(spark, data_dir, "outcome_history"))


def time_to_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each course's students that has passed within so many days."""
    from libretto.plans import progress
    return progress.time_to_first_pass(load_star(spark, data_dir))


def courses_failed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of courses that the same students fail."""
    from libretto.plans import progress
    return progress.courses_failed_together(load_star(spark, data_dir))


def common_study_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which many students pass three or more courses."""
    from libretto.plans import progress
    return progress.common_study_paths(load_star(spark, data_dir))


def expected_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grades that students can expect in the courses still ahead of them."""
    from libretto.plans import expected_grades as plan
    return plan.expected_grades(load_star(spark, data_dir))


def pass_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady pass rate in the history of each course."""
    from libretto.plans import shifts
    return shifts.pass_rate_shifts(load_star(spark, data_dir))


def registration_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of registration per sitting, with the outcomes that arrived since the last run."""
    return _kept_current(streams.registration_rounds, spark, data_dir, "registration_rounds")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that probably differ only in spelling, for people to merge."""
    from libretto.plans import spelling
    return spelling.spelling_variants([read_table(spark, data_dir, name) for name in (
        "programs", "activities", "students", "exam_facts")])


def star_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five star tables from the wide one, in a new folder for each run."""
    from libretto.operators import normalize
    return normalize.star_from_wide(load_wide(spark, data_dir),
                                    f"{output_location(spark, data_dir, 'star_from_wide')}/{run_id()}")

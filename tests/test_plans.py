"""Plan shape and determinism: the properties that matter at scale."""

from __future__ import annotations

import pytest

from conftest import as_multiset
from libretto import jobs
from libretto.operators import measures
from libretto.plans import registrations, reports
from libretto.sources.sinks import publish_and_read
from libretto.operators.prepare import clean_session_dates
from libretto.sources.tables import load_star

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")

PLANNED = ["hardest_exams_star", "hardest_exams_wide", "highest_grades_star",
           "lowest_grades_wide", "trial_and_error_star", "student_pace_star",
           "commitment_rate_wide", "monthly_grades_by_gender_star", "grades_by_nationality_star",
           "failures_per_student", "exam_day_load", "student_career_summary",
           "attempts_before_first_pass", "grade_quartiles_by_program", "top_students_by_program",
           "grades_rollup_by_nationality_gender_degree", "approx_distinct_students_by_program_year",
           "layout_parity_check", "star_integrity_report"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cross_products_or_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["hardest_exams_star", "highest_grades_wide",
                                  "top_students_by_program", "trial_and_error_wide"])
def test_rankings_cut_before_the_shuffle(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in text


def test_dimensions_are_broadcast(spark, sf001):
    text = plan_text(jobs.hardest_exams_star(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_date_window_reaches_persisted_sessions_scan(spark, sf001, tmp_path):
    star = load_star(spark, sf001)
    stored = publish_and_read(clean_session_dates(star.sessions), str(tmp_path / "sessions"))
    df = reports.hardest_exams_star(star.with_sessions(stored))
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(exam_date), GreaterThanOrEqual(exam_date" in formatted


def test_enrollments_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.enrollments_by_year_star(spark, sf001))
    assert "ReadSchema: struct<session_id:bigint,student_id:bigint>" in text


@pytest.mark.parametrize("name", ["student_pace_star", "student_pace_wide"])
def test_sorting_students_does_not_sum_up_their_attempts_twice(spark, sf001, name):
    exchanges = [line for line in plan_text(getattr(jobs, name)(spark, sf001)).splitlines()
                 if " Exchange " in line]
    assert "rangepartitioning" in exchanges[0]
    assert "hashpartitioning(program_name" in exchanges[1]


def test_failures_are_counted_by_name_and_passes_by_student(spark):
    # Made-up outcomes: student 1 passes, 2 doesn't, 3 fails and passes exams without a name.
    rows = spark.createDataFrame(
        [(1, "Law", "A", True, False), (1, "Law", "A", True, False), (1, "Law", "B", False, True),
         (2, "Law", "A", True, False), (3, None, None, True, False), (3, None, None, False, True),
         (3, "Law", None, True, False), (4, "Law", "B", False, True)],
        "student_id long, program_name string, activity_name string, is_failure boolean, is_graded_pass boolean")
    counts = measures.failure_counts(rows)
    assert as_multiset([tuple(r) for r in counts.collect()]) == as_multiset(
        [("Law", "A", 1, 2), (None, None, 3, 1), ("Law", None, 3, 1)])
    shuffled = plan_text(counts).split(" Exchange ")[1]
    assert "CASE WHEN is_failure" in shuffled


@pytest.mark.parametrize("name", ["hardest_exams_star", "trial_and_error_star",
                                  "student_pace_star", "top_students_by_program",
                                  "commitment_rate_wide"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = as_multiset(getattr(jobs, name)(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = as_multiset(getattr(jobs, name)(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert few == many


def test_report_orders(spark, sf001):
    years = [r["exam_year"] for r in jobs.enrollments_by_year_star(spark, sf001).collect()]
    known = [y for y in years if y is not None]
    assert years[:len(years) - len(known)] == [None] * (len(years) - len(known))
    assert years[len(years) - len(known):] == sorted(known)
    pace = jobs.student_pace_star(spark, sf001).collect()
    keys = [(r["program_name"] or "", -r["pace"]) for r in pace]
    assert keys == sorted(keys)
    rates = [r["commitment_rate"] for r in jobs.commitment_rate_star(spark, sf001).collect()]
    non_null = [r for r in rates if r is not None]
    assert non_null == sorted(non_null, reverse=True)


def test_rank_cut_sizes_and_scores(spark, sf001):
    for name, k in [("hardest_exams_star", 10), ("trial_and_error_star", 3)]:
        df = getattr(jobs, name)(spark, sf001)
        counts = df.groupBy("program_name").count().collect()
        assert max(r["count"] for r in counts) <= k
    scores = [r["avg_failures"] for r in jobs.trial_and_error_wide(spark, sf001).collect()]
    assert min(scores) >= 1.0


@pytest.mark.parametrize("name", ["time_to_degree_progress", "failures_per_student",
                                  "failures_of_passers", "attempts_before_first_pass",
                                  "retake_success_by_attempt", "course_transition_counts",
                                  "student_same_day_conflicts", "student_career_summary",
                                  "program_switchers"])
def test_student_chains_shuffle_sign_ups_once(spark, sf001, name):
    """Every step after the partitioning by student reuses it: one exchange
    keyed on the student, and no other exchange below it."""
    text = plan_text(getattr(jobs, name)(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    keyed = [line for line in exchanges if "hashpartitioning(student_id" in line]
    assert len(keyed) == 1, exchanges
    depth = keyed[0].index("Exchange")
    assert all(line.index("Exchange") <= depth for line in exchanges), exchanges


@pytest.mark.parametrize("name,key", [("current_outcomes", "session_id"), ("activity_span", "student_id")])
def test_sign_ups_are_sorted_once_at_most(spark, sf001, name, key):
    """Comparing structs makes Spark sort, but not before the shuffle and again after it."""
    star = load_star(spark, sf001)
    df = (registrations.current_outcomes(star.enrollments) if name == "current_outcomes"
          else measures.activity_span(star))
    sorts = [line for line in plan_text(df).splitlines() if f"Sort [{key}" in line]
    assert len(sorts) <= 1, sorts

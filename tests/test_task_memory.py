"""Tasks that join and group sign-ups neither sort them nor take more of them as the tables grow."""

import pytest
from pyspark.sql import functions as F

from libretto import jobs
from libretto.operators.measures import attempts
from libretto.operators.prepare import by_student, denormalize
from libretto.plans.expected_grades import course_grades
from libretto.plans.registrations import merge_outcomes
from libretto.sources.tables import load_star

#: Jobs that join sign-ups to sittings, and whether they then group them by student.
JOBS = {
    "time_to_degree_progress": True,
    "student_same_day_conflicts": True,
    "pass_rate_shifts": True,
    "course_prerequisite_effect": True,
    "participant_pass_rate": True,
    "attempts_before_first_pass": True,
    "trial_and_error_by_date": True,
    "student_pace_star": True,
    "retake_success_by_attempt": True,
    "enrollment_sessions": False,
    "attempts": False,
    "program_switchers": True,
    "activity_span": True,
    "clash_free_timetable": True,
}


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_sign_ups_are_joined_unsorted_and_widely_spread(spark, sf0001, large_tables, job):
    found = plan(getattr(jobs, job)(spark, sf0001))
    assert "ShuffledHashJoin [session_id" in found and "SortMergeJoin [session_id" not in found
    assert ("REPARTITION_BY_NUM" in found) == JOBS[job]


def test_small_partitions_of_students_are_not_merged(spark):
    rows = by_student(spark.range(1000).withColumnRenamed("id", "student_id"))
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sign_ups_are_shuffled_without_names(spark, sf0001, large_tables):
    found = plan(denormalize(load_star(spark, sf0001)))
    assert max(found.index("Join [program_id"), found.index("Join [activity_id")) < found.index("Join [student_id")


def test_arriving_outcomes_are_widely_spread_before_they_are_sorted(spark, sf0001):
    found = plan(merge_outcomes(None, load_star(spark, sf0001).enrollments))
    assert "SortAggregate" in found.split("REPARTITION_BY_NUM")[0]
    assert "SortAggregate" not in found.split("REPARTITION_BY_NUM")[1]


def test_grades_of_a_course_are_not_sorted(spark, sf0001):
    found = plan(course_grades(attempts(load_star(spark, sf0001)), F.lit(True)))
    assert "HashAggregate" in found and "SortAggregate" not in found and "REPARTITION_BY_NUM" in found

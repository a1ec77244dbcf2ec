"""Every report on a tiny hand-built dataset whose results were worked out by hand.

Thirteen sittings and eighteen sign-ups cover the window edges, a NULL and
an empty date, namesake programs, an ungraded pass, a failing grade, a
sign-up marker of 0 and one of NULL, and a student who passes elsewhere.
"""

from __future__ import annotations

import pytest

from libretto.operators.prepare import denormalize
from libretto.plans import reports
from libretto.sources.schemas import ACTIVITIES, ENROLLMENTS, EXAM_SESSIONS, PROGRAMS, STUDENTS
from libretto.sources.tables import StarTables

PROGRAM_ROWS = [(1, "Physics", "bachelor"), (2, "Law", "single_cycle"), (3, "Physics", "master")]
ACTIVITY_ROWS = [(1, "Algebra"), (2, "Biology"), (3, "Chemistry"), (4, "Drawing"),
                 (5, "Economics"), (6, "French")]
STUDENT_ROWS = [(1, "IT", "F"), (2, "IT", "M"), (3, "FR", "F"), (4, None, "M"), (5, "IT", "M")]
SESSION_ROWS = [(1, 1, 1, "30/9/2016"), (2, 1, 1, "1/10/2016"), (3, 1, 1, "31/10/2017"),
                (4, 1, 1, "01/11/2017"), (5, 1, 2, "1/10/2016"), (6, 1, 3, "5/3/2017"),
                (7, 1, 4, "05/03/2017"), (8, 1, 5, "10/6/2017"), (9, 1, 6, "10/6/2017"),
                (10, 2, 1, "15/1/2017"), (11, 2, 1, "15/1/2017"), (12, 3, 2, "n/a"),
                (13, 3, 3, "")]
ENROLLMENT_ROWS = [
    (1, 1, 1, 0, 1, None), (2, 1, 1, 0, 1, 15), (3, 1, 1, 1, 0, 24), (5, 1, 1, 1, 0, 30),
    (6, 1, 1, 1, 0, 27), (7, 1, 1, 1, 0, 27), (2, 2, 1, 0, 1, None), (3, 2, 1, 0, 1, None),
    (4, 2, 1, 0, 1, None), (8, 2, 1, 1, 0, 18), (2, 3, 1, 0, 1, None), (3, 3, 1, 1, 0, None),
    (2, 4, 0, 0, 0, None), (3, 4, None, 0, 0, None), (10, 4, 1, 1, 0, 20),
    (2, 5, 1, 0, 0, None), (3, 5, 1, 1, 0, 29), (12, 5, 1, 1, 0, 22)]


@pytest.fixture(scope="module")
def star(spark) -> StarTables:
    enrollments = [row + (None,) for row in ENROLLMENT_ROWS]
    return StarTables(
        programs=spark.createDataFrame(PROGRAM_ROWS, PROGRAMS),
        activities=spark.createDataFrame(ACTIVITY_ROWS, ACTIVITIES),
        students=spark.createDataFrame(STUDENT_ROWS, STUDENTS),
        sessions=spark.createDataFrame(SESSION_ROWS, EXAM_SESSIONS),
        enrollments=spark.createDataFrame(enrollments, ENROLLMENTS))


@pytest.fixture(scope="module")
def wide(star):
    return denormalize(star).cache()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_enrollments_by_year(star, wide):
    expected = [(None, "Physics", 1), (2016, "Physics", 7), (2017, "Law", 1),
                (2017, "Physics", 9)]
    assert rows(reports.enrollments_by_year_star(star)) == expected
    assert rows(reports.enrollments_by_year_wide(wide)) == expected


def test_hardest_exams(star, wide):
    expected = [("Physics", "Algebra", 3, 9, 0.333)]
    assert rows(reports.hardest_exams_star(star)) == expected
    assert rows(reports.hardest_exams_wide(wide)) == expected


def test_commitment_rate(star, wide):
    assert sorted(rows(reports.commitment_rate_star(star)), key=str) == sorted(
        [("Physics", 3, 6, 0.5), ("Physics", 1, 0, None)], key=str)
    assert rows(reports.commitment_rate_wide(wide)) == [("Physics", 2, 6, 0.333)]


def test_grade_rankings(star, wide):
    assert rows(reports.highest_grades_star(star)) == [
        ("Physics", "Biology", 30.0), ("Physics", "Chemistry", 27.0), ("Physics", "Drawing", 27.0)]
    assert rows(reports.lowest_grades_star(star)) == [
        ("Physics", "Economics", 18.0), ("Physics", "Algebra", 26.5),
        ("Physics", "Chemistry", 27.0)]
    assert rows(reports.highest_grades_wide(wide)) == []
    assert rows(reports.highest_grades_wide(wide, min_activities=5)) == [
        (1, 2, 30.0), (1, 3, 27.0), (1, 4, 27.0)]
    assert rows(reports.lowest_grades_wide(wide, min_activities=5)) == [
        (1, 5, 18.0), (1, 1, 26.5), (1, 3, 27.0)]


def test_student_pace(star, wide):
    assert rows(reports.student_pace_star(star)) == [("Physics", 1, 27.0, 396, 0.068)]
    assert rows(reports.student_pace_wide(wide)) == [("Physics", 1, 27.0, 396, 27 / 396, 16)]


def test_trial_and_error(star, wide):
    expected = [("Physics", "Algebra", 2.5)]
    assert rows(reports.trial_and_error_star(star)) == expected
    assert rows(reports.trial_and_error_wide(wide)) == expected


def test_grades_by_nationality(star, wide):
    expected = sorted([("IT", 3, 24.0), (None, 1, 20.0)], key=str)
    assert sorted(rows(reports.grades_by_nationality_star(star)), key=str) == expected
    assert sorted(rows(reports.grades_by_nationality_wide(wide)), key=str) == expected


def test_monthly_grades_by_gender_in_order(star, wide):
    expected = [(None, "M", "master", 22.0), ("10/2016", "F", "bachelor", 30.0),
                ("03/2017", "F", "bachelor", 27.0), ("06/2017", "M", "bachelor", 18.0),
                ("10/2017", "F", "bachelor", 24.0), ("10/2017", "M", "bachelor", 29.0),
                ("01/2017", "M", "single_cycle", 20.0)]
    assert rows(reports.monthly_grades_by_gender_star(star)) == expected
    assert rows(reports.monthly_grades_by_gender_wide(wide)) == expected


def test_hardest_exams_edge_groups(spark):
    """A 9-row group is dropped; a 10-row group whose markers are all NULL has
    a NULL rate and ranks first."""
    programs = spark.createDataFrame([(1, "P", "bachelor")], PROGRAMS)
    activities = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], ACTIVITIES)
    students = spark.createDataFrame([(i, "IT", "F") for i in range(1, 11)], STUDENTS)
    sessions = spark.createDataFrame([(1, 1, 1, "1/3/2017"), (2, 1, 2, "1/3/2017"),
                                      (3, 1, 3, "2/3/2017")], EXAM_SESSIONS)
    signups = ([(1, i, None, 0, 1, None, None) for i in range(1, 11)]
               + [(2, i, 1, 1, 0, 25, None) for i in range(1, 10)]
               + [(3, i, 1, i % 2, 1 - i % 2, None, None) for i in range(1, 11)])
    star = StarTables(programs, activities, students, sessions,
                      spark.createDataFrame(signups, ENROLLMENTS))
    assert rows(reports.hardest_exams_star(star)) == [("P", "A", 0, 0, None),
                                                      ("P", "C", 5, 10, 0.5)]


def test_pace_follows_latest_program_and_ignores_short_spans(spark):
    """A student who changes program is reported under the latest attempt's
    program; four passes on one day give no pace."""
    programs = spark.createDataFrame([(1, "First", "bachelor"), (2, "Second", "master")],
                                     PROGRAMS)
    activities = spark.createDataFrame([(1, "A")], ACTIVITIES)
    students = spark.createDataFrame([(1, "IT", "F"), (2, "IT", "M")], STUDENTS)
    sessions = spark.createDataFrame([(1, 1, 1, "1/2/2017"), (2, 2, 1, "1/3/2017"),
                                      (3, 1, 1, "5/5/2017")], EXAM_SESSIONS)
    signups = ([(1, 1, 1, 1, 0, 20, None)] * 2 + [(2, 1, 1, 1, 0, 30, None)] * 2
               + [(3, 2, 1, 1, 0, 25, None)] * 4)
    star = StarTables(programs, activities, students, sessions,
                      spark.createDataFrame(signups, ENROLLMENTS))
    assert rows(reports.student_pace_star(star)) == [("Second", 1, 25.0, 28, 0.893)]

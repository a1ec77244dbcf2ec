"""Degree progress and course grade trends on hand-built rows worked out by hand.

Six sittings and ten sign-ups cover a repeated row, a NULL student, an
unreadable date, a no-show, a re-pass of a course already passed and two
courses passed on one day.
"""

from __future__ import annotations

import datetime as dt

import pytest

from libretto.plans.analytics import course_grade_inflation
from libretto.plans.students import time_to_degree_progress
from libretto.sources.schemas import ACTIVITIES, ENROLLMENTS, EXAM_SESSIONS, PROGRAMS, STUDENTS
from libretto.sources.tables import StarTables

SESSION_ROWS = [(1, 1, 1, "10/1/2017"), (2, 1, 1, "10/6/2017"), (3, 1, 2, "10/6/2017"),
                (4, 1, 1, "10/1/2018"), (5, 1, 3, "n/a"), (6, 1, 1, "10/1/2019")]
# (session, student, enrolled, passed, failed, grade)
ENROLLMENT_ROWS = [
    (1, 1, 1, 0, 1, 12), (2, 1, 1, 1, 0, 24), (3, 1, 1, 1, 0, 28), (3, 1, 1, 1, 0, 28),
    (4, 1, 1, 1, 0, 30), (5, 1, 1, 1, 0, 25),
    (1, 2, 1, 1, 0, 20), (4, 2, 1, 0, 0, None), (6, 2, 1, 0, 1, 10),
    (2, None, 1, 1, 0, 30)]


@pytest.fixture(scope="module")
def star(spark) -> StarTables:
    return StarTables(
        programs=spark.createDataFrame([(1, "Physics", "bachelor")], PROGRAMS),
        activities=spark.createDataFrame([(1, "Algebra"), (2, "Biology"), (3, "Chemistry")],
                                         ACTIVITIES),
        students=spark.createDataFrame([(1, "ITALIA", "F"), (2, "ITALIA", "M")], STUDENTS),
        sessions=spark.createDataFrame(SESSION_ROWS, EXAM_SESSIONS),
        enrollments=spark.createDataFrame([r + (None,) for r in ENROLLMENT_ROWS], ENROLLMENTS))


def test_progress_counts_courses_once_and_skips_no_shows(star):
    got = sorted(tuple(r) for r in time_to_degree_progress(star).collect())
    d = dt.date
    assert got == [
        # student, program, day, days since first, attempts, passes, running
        # attempts, running passes, distinct courses passed so far
        (1, 1, d(2017, 1, 10), 0, 1, 0, 1, 0, 0),
        (1, 1, d(2017, 6, 10), 151, 3, 3, 4, 3, 2),
        (1, 1, d(2018, 1, 10), 365, 1, 1, 5, 4, 2),
        (2, 1, d(2017, 1, 10), 0, 1, 1, 1, 1, 1),
        (2, 1, d(2019, 1, 10), 730, 1, 0, 2, 1, 1),
    ]


def test_grade_trend_weighs_every_graded_pass(star):
    got = {(r.program_id, r.activity_id): r for r in course_grade_inflation(star).collect()}
    assert set(got) == {(1, 1), (1, 2)}
    algebra = got[(1, 1)]
    assert (algebra.n_years, algebra.first_year, algebra.last_year, algebra.n_graded) == (
        2, 2016, 2017, 4)
    assert algebra.first_avg_grade == pytest.approx(74 / 3)
    assert algebra.last_avg_grade == 30.0
    # points (2016, 20), (2016, 24), (2016, 30), (2017, 30): slope 16/3 exactly
    assert algebra.grade_slope == 16 / 3
    biology = got[(1, 2)]
    assert (biology.n_years, biology.n_graded, biology.first_avg_grade) == (1, 2, 28.0)
    assert biology.grade_slope is None

"""Participation, registration delays, prerequisites and transcripts against plain recounts."""

from __future__ import annotations

import datetime as dt

import pytest

from libretto.plans.analytics import outlier_sittings, registration_delay_by_program
from libretto.plans.students import (course_prerequisite_effect, participant_pass_rate,
                                     student_transcripts)
from libretto.sources.schemas import EXAM_SESSIONS
from made_up_exams import BY_SESSION, COURSES, DAYS, NAMES, ROWS, star_tables, year


@pytest.fixture(scope="module")
def star(spark):
    return star_tables(spark)


def attempts():
    for session, student, _, passed, failed, *_ in ROWS:
        if student and (passed == 1 or failed == 1) and DAYS.get(session):
            yield student, BY_SESSION[session][1], BY_SESSION[session][2], DAYS[session], passed == 1


def test_participants(star):
    groups: dict = {}
    for student, program, course, day, passed in attempts():
        if course in COURSES:
            own = groups.setdefault((year(day), NAMES[program], COURSES[course]), {})
            own[student] = own.get(student, False) or passed
    expected = {k: (len(v), sum(v.values())) for k, v in groups.items()}
    found = participant_pass_rate(star).collect()
    assert {tuple(r[:3]): tuple(r[3:5]) for r in found} == expected
    assert all(abs(r.pass_rate - r.n_passed / r.n_sat) <= 0.00051 for r in found)


def test_registration_delay(star):
    groups: dict = {}
    for session, *_, at in ROWS:
        if at and DAYS.get(session):
            groups.setdefault((BY_SESSION[session][1], year(DAYS[session])), []).append(
                (at.date() - DAYS[session]).days)
    expected = {}
    for key, delays in groups.items():
        delays.sort()
        quantiles = [delays[-(-len(delays) * p // 100) - 1] for p in (50, 90, 99)]
        expected[key] = (len(delays), *quantiles, pytest.approx(sum(d > 90 for d in delays) / len(delays)))
    assert {tuple(r[:2]): tuple(r[2:]) for r in registration_delay_by_program(star).collect()} == expected


def test_prerequisites(star):
    tries: dict = {}
    for student, _, course, day, passed in attempts():
        days = tries.setdefault(student, {}).setdefault(course, {})
        days[day] = days.get(day, False) or passed
    expected = {}
    for first in range(1, 7):
        for second in range(1, 7):
            sides = {True: [], False: []}
            for own in tries.values():
                if second in own:
                    start = min(own[second])
                    sides[any(p and d < start for d, p in own.get(first, {}).items())].append(
                        own[second][start])
            if len(sides[True]) >= 3:
                expected[first, second] = tuple(x for s in (True, False) for x in (
                    len(sides[s]), pytest.approx(sum(sides[s]) / len(sides[s])) if sides[s] else None))
    found = course_prerequisite_effect(star, min_students=3).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected
    assert len(expected) > 5


def test_transcripts(star):
    current: dict = {}
    for session, student, enrolled, passed, failed, grade, at in ROWS:
        rank = [(x is not None, x or 0) for x in (passed, failed, grade, enrolled)]
        version = ((at is not None, at or dt.datetime.min), *rank)
        if student and version >= current.get((session, student), (version,))[0]:
            current[session, student] = (version, passed, grade)
    expected = {i: {} for i in range(1, 45)}
    for (session, student), (_, passed, grade) in current.items():
        if passed == 1 and session in BY_SESSION:
            _, program, course, _ = BY_SESSION[session]
            day = DAYS[session]
            order = (day is None, day or dt.date.min, session)
            own = expected[student]
            if course not in own or order < own[course][0]:
                own[course] = (order, (course, COURSES.get(course), program, day, grade))
    for row in student_transcripts(star).collect():
        exams = [e for _, e in sorted(expected.pop(row.student_id).values(),
                                      key=lambda x: (x[0][:2], x[1][0]))]
        grades = [e[4] for e in exams if e[4] is not None]
        assert [tuple(e) for e in row.exams] == exams and row.n_exams == len(exams)
        assert row.avg_grade == (pytest.approx(sum(grades) / len(grades)) if grades else None)
    assert not expected


def test_outliers_of_a_very_large_course(spark, star, monkeypatch):
    from libretto.plans import analytics

    # Per-sitting totals of a course with two billion graded passes.
    totals = [(0, 10**9, 25 * 10**9, 626 * 10**9), (1, 10**9, 25 * 10**9, 626 * 10**9), (2, 10, 180, 3240)]
    monkeypatch.setattr(analytics, "sitting_grades", lambda _: spark.createDataFrame(
        totals, "session_id long, n_graded long, sum_grade long, sum_sq_grade long"))
    one = star.with_sessions(spark.createDataFrame([(i, 1, 1, "1/1/2017") for i in range(3)], EXAM_SESSIONS))
    row, = outlier_sittings(one).collect()
    assert row.session_id == 2 and row.z == pytest.approx(-7, abs=0.01)

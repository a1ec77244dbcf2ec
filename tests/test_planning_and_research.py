"""Timetables, research extracts and adjusted grades against direct computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from made_up_exams import BY_SESSION, DAYS, ROWS, star_tables, year

from libretto.plans.course_effects import ability_adjusted_course_grades
from libretto.plans.planning import clash_free_timetable
from libretto.plans.research import research_extract
from libretto.sources.schemas import EXAM_FACTS, EXAM_SESSIONS


@pytest.fixture(scope="module")
def star(spark):
    return star_tables(spark)


def test_timetable_slots(star):
    takers = defaultdict(set)
    for session, student, *_ in ROWS:
        if student and DAYS.get(session):
            _, program, course, _ = BY_SESSION[session]
            takers[year(DAYS[session]), program, course].add(student)
    expected = {}
    for key in sorted(takers, key=lambda k: (*k[:2], -len(takers[k]), k[2])):
        used = {slot for other, (_, slot) in expected.items()
                if other[:2] == key[:2] and takers[other] & takers[key]}
        expected[key] = (len(takers[key]), min(set(range(1, 99)) - used))
    assert {tuple(r[:3]): tuple(r[3:]) for r in clash_free_timetable(star).collect()} == expected
    assert max(slot for _, slot in expected.values()) > 2


def test_research_extract(spark):
    # Made-up rows: six students of one kind, four of another, and unknown ones.
    people = [(i, "ITALIA", "F") for i in range(6)] + [(i, None, "M") for i in range(10, 14)]
    people += [(None, None, "M"), (None, "ITALIA", "F"), (0, "ITALIA", "F")]
    facts = spark.createDataFrame([(*p, 1, "Law", "bachelor", 7, "A", "15/10/17", 1, 1, 0, 30)
                                   for p in people], EXAM_FACTS)
    found = research_extract(facts, secret="made up").collect()
    assert Counter((r.nationality, r.gender, r.academic_year) for r in found) == {("ITALIA", "F", 2017): 8}
    keys = Counter(r.student_key for r in found)
    assert sorted(keys.values()) == [1, 1, 1, 1, 1, 1, 2] and keys[None] == 1
    assert not set(keys) & {r.student_key for r in research_extract(facts, secret="other").collect()} - {None}


def test_adjusted_grades_solve_the_least_squares(star):
    rows = [(student, BY_SESSION[session][1:3], grade) for session, student, _, passed, _, grade, _ in ROWS
            if student and passed == 1 and grade is not None and session in BY_SESSION]
    students = {s: i for i, s in enumerate(sorted({r[0] for r in rows}))}
    courses = {c: len(students) + i for i, c in enumerate(sorted({r[1] for r in rows}))}
    grades = np.array([r[2] for r in rows], dtype=float)
    n = len(students) + len(courses)
    design = np.zeros((len(rows) + n, n))
    for i, (s, c, _) in enumerate(rows):
        design[i, students[s]] = design[i, courses[c]] = 1
    design[len(rows):] = np.eye(n)
    best = np.linalg.lstsq(design, np.concatenate([grades - grades.mean(), np.zeros(n)]), rcond=None)[0]
    found = ability_adjusted_course_grades(star).collect()
    assert len(found) == len(courses)
    for r in found:
        course = (r.program_id, r.activity_id)
        own = [g for _, c, g in rows if c == course]
        assert (r.n_graded, r.avg_grade) == (len(own), pytest.approx(np.mean(own)))
        assert r.adjusted_grade == pytest.approx(grades.mean() + best[courses[course]], abs=1e-7)
    with pytest.raises(RuntimeError, match="not settled"):
        ability_adjusted_course_grades(star, tolerance=0)


def test_adjusted_grades_bring_back_no_pairs_of_courses(star, monkeypatch):
    sizes, collect = [], DataFrame.collect

    def counted(frame):
        rows = collect(frame)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(DataFrame, "collect", counted)
    n_courses = len(ability_adjusted_course_grades(star).collect())
    assert max(sizes) == n_courses


def test_missing_codes_are_codes_of_their_own(spark, star):
    # Made-up sittings: the same exams with course 3 and program 2 left blank, or numbered 0.
    def without(blank):
        rows = [(i, blank if p == 2 else p, blank if a == 3 else a, day) for i, p, a, day in BY_SESSION.values()]
        return star.with_sessions(spark.createDataFrame(rows, EXAM_SESSIONS))

    def found(result):
        return Counter(tuple(round(v or 0, 7) for v in r) for r in result.collect())

    for job in (clash_free_timetable, ability_adjusted_course_grades):
        assert found(job(without(None))) == found(job(without(0)))

"""Data-quality reports and current outcomes on a few made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from libretto.plans import quality
from libretto.plans.registrations import current_outcomes
from libretto.sources.schemas import (ACTIVITIES, ENROLLMENTS, EXAM_FACTS, EXAM_SESSIONS, PROGRAMS,
                                      STUDENTS)
from libretto.sources.tables import StarTables

MAY, JUNE = dt.datetime(2017, 5, 1), dt.datetime(2017, 6, 1)
SESSIONS = [(1, 1, 1, "10/1/2017"), (2, 9, 1, "31/2/2017"), (3, 9, 8, None), (4, 1, 1, "2017-01-10")]
# session, student, enrolled, passed, failed, grade, recorded
SIGNUPS = [
    (1, 1, 1, 0, 1, 12, MAY), (1, 1, 1, 1, 0, 24, JUNE), (1, 1, 1, 1, 0, 24, JUNE),
    (1, 2, 1, 1, 1, 31, None), (1, 2, 1, 0, 0, None, None), (7, 2, 1, None, 0, None, MAY),
    (7, 5, 1, 0, 0, 20, MAY), (2, None, 1, 0, 1, 18, MAY), (2, None, 1, 0, 1, 18, MAY)]
FACTS = [(1, "ITALIA", "F", 1, "Law", "bachelor", 1, "A", raw, 1, 1, 0, 30)
         for raw in ("10/01/17", "30/02/17", "n/a", None)]


@pytest.fixture(scope="module")
def tables(spark):
    star = StarTables(
        programs=spark.createDataFrame([(1, "Law", "bachelor")], PROGRAMS),
        activities=spark.createDataFrame([(1, "A")], ACTIVITIES),
        students=spark.createDataFrame([(1, "ITALIA", "F"), (2, None, None)], STUDENTS),
        sessions=spark.createDataFrame(SESSIONS, EXAM_SESSIONS),
        enrollments=spark.createDataFrame(SIGNUPS, ENROLLMENTS))
    return star, spark.createDataFrame(FACTS, EXAM_FACTS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sizes_and_broken_references(tables):
    star, _ = tables
    assert rows(quality.star_table_sizes(star)) == [
        ("activities", 1, 1), ("enrollments", 9, 3), ("exam_sessions", 4, 4), ("programs", 1, 1),
        ("students", 2, 2)]
    assert rows(quality.star_integrity_report(star)) == [
        ("enrollment_null_student", 2, 0), ("enrollment_unknown_session", 2, 1),
        ("enrollment_unknown_student", 1, 1), ("session_unknown_activity", 1, 1),
        ("session_unknown_program", 2, 1)]


def test_repeats_and_contradictions(tables):
    star, _ = tables
    assert rows(quality.duplicate_enrollment_report(star.enrollments)) == sorted(
        [(*SIGNUPS[1], 2), (*SIGNUPS[7], 2)], key=str)
    assert rows(quality.outcome_flag_check(star.enrollments)) == sorted([
        (1, 2, "both_outcomes"), (1, 2, "pass_grade_out_of_range"), (1, 2, "fail_grade_out_of_range"),
        (7, 2, "missing_outcome"), (7, 5, "grade_without_outcome"),
        (2, None, "fail_grade_out_of_range"), (2, None, "fail_grade_out_of_range")], key=str)


def test_unreadable_dates(tables):
    star, facts = tables
    found = [(r.source, r.record_id, r.raw_text)
             for r in quality.exam_date_quarantine(star.sessions, facts).collect()]
    assert sorted(found, key=str) == sorted([
        ("exam_sessions", 2, "31/2/2017"), ("exam_sessions", 3, None), ("exam_sessions", 4, "2017-01-10"),
        ("exam_facts", 1, "30/02/17"), ("exam_facts", 1, "n/a"), ("exam_facts", 1, None)], key=str)
    assert rows(quality.exam_date_format_profile(star.sessions, facts)) == sorted([
        ("exam_sessions", "99/9/9999", 2, 1), ("exam_sessions", None, 1, 0),
        ("exam_sessions", "9999-99-99", 1, 0), ("exam_facts", "99/99/99", 2, 1),
        ("exam_facts", "a/a", 1, 0), ("exam_facts", None, 1, 0)], key=str)


def test_latest_registration_wins(tables):
    star, _ = tables
    # Without times, the one with the higher `passed` wins. Unknown students have no outcome.
    assert rows(current_outcomes(star.enrollments)) == sorted([
        (1, 1, 1, 1, 0, 24, JUNE, 3), (1, 2, 1, 1, 1, 31, None, 2), (7, 2, 1, None, 0, None, MAY, 1),
        (7, 5, 1, 0, 0, 20, MAY, 1)], key=str)

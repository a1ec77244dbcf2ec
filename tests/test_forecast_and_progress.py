"""Forecasts, outcome periods and study paths against plain recounts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from libretto import jobs
from libretto.plans.forecast import signup_forecast
from libretto.plans.registrations import current_outcomes, outcome_history, outcomes_on_record
from libretto.sources.schemas import ENROLLMENTS
from libretto.sources.tables import load_star
from made_up_exams import BY_SESSION, DAYS, ROWS, star_tables


@pytest.fixture(scope="module")
def star(spark):
    return star_tables(spark)


def attempts(dated=True):
    for session, student, _, passed, failed, *_ in ROWS:
        if student and (passed == 1 or failed == 1) and session in BY_SESSION and (DAYS[session] or not dated):
            yield student, BY_SESSION[session][1], BY_SESSION[session][2], DAYS[session], passed == 1, failed == 1


def test_forecast_beats_last_year_and_knows_nothing_later(spark, sf001):
    star = load_star(spark, sf001)
    rows = signup_forecast(star).collect()
    assert len({(r.program_id, r.month) for r in rows}) == len(rows)
    months = sorted({r.month for r in rows})
    assert len(months) == 24 and all(r.expected_signups >= 0 for r in rows)
    counts = Counter({(r.program_id, r.m): r["count"] for r in jobs.enrollment_sessions(spark, sf001).groupBy(
        "program_id", F.trunc("exam_date", "month").alias("m")).count().collect()})
    tested = [r for r in rows if r.month <= months[11]]
    assert all(r.actual_signups == counts[r.program_id, r.month] for r in tested)
    assert all(r.actual_signups is None for r in rows if r.month > months[11])
    last_year = {r: counts[r.program_id, r.month.replace(year=r.month.year - 1)] for r in tested}
    assert sum((r.expected_signups - r.actual_signups) ** 2 for r in tested) <= sum(
        (n - r.actual_signups) ** 2 for r, n in last_year.items())
    # Three times the sign-ups of the tested year must not change what was expected of it.
    late = star.enrollments.join(jobs.clean_session_dates(spark, sf001).where(
        F.col("exam_date") >= F.lit(months[0])).select("session_id"), "session_id", "left_semi")
    again = signup_forecast(star.with_enrollments(star.enrollments.unionAll(late).unionAll(late)))
    expected = {(r.program_id, r.month): r.expected_signups for r in tested}
    assert {(r.program_id, r.month): r.expected_signups for r in again.collect() if r.month <= months[11]} == expected


def test_forecast_without_sittings(star):
    assert signup_forecast(star.with_enrollments(star.enrollments.limit(0))).collect() == []


def test_history_shows_what_was_on_record(spark):
    rows = spark.createDataFrame(ROWS, ENROLLMENTS)
    history = outcome_history(rows).cache()
    assert history.select("session_id", "student_id", "valid_from").distinct().count() == history.count()
    columns = ["session_id", "student_id", "passed", "failed", "grade"]
    for moment in (dt.datetime(2015, 1, 1), dt.datetime(2017, 6, 3, 12), dt.datetime(2017, 9, 1), dt.datetime(2030, 1, 1)):
        at = F.lit(moment).cast("timestamp_ntz")
        known = current_outcomes(rows.where(F.col("recorded_at").isNull() | (F.col("recorded_at") <= at)))
        assert Counter(map(tuple, outcomes_on_record(history, at).select(columns).collect())) == Counter(
            map(tuple, known.select(columns).collect()))

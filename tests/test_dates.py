"""Exam-date parsing: which texts become which days, and why others do not."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from libretto.functions.dates import (academic_year, session_date, session_date_problem,
                                      text_shape, wide_date, wide_date_problem)
from libretto.operators.prepare import clean_session_dates
from libretto.sources.schemas import EXAM_SESSIONS

D = dt.date(2017, 3, 5)

SESSION_CASES = [
    ("5/3/2017", D, None), ("05/03/2017", D, None), ("2017-03-05", None, "bad_format"),
    ("n/a", None, "bad_format"), ("5/13/2017", None, "invalid_day"),
    ("31/2/2017", None, "invalid_day"), ("05/03/17", None, "bad_format"),
    ("05/03/2017 09:30", None, "bad_format"), (" 5/3/2017 ", None, "bad_format"),
    ("005/3/2017", None, "bad_format"), ("5/3/2017\n", None, "bad_format"),
    ("", None, "missing"), (None, None, "missing"),
]

WIDE_CASES = [
    ("05/03/17", D, None), ("05-03-17 09:30", D, None), ("05.03.17", D, None),
    ("2017-03-05", D, None), ("05/03/99", dt.date(2099, 3, 5), None),
    ("30/02/17", None, "invalid_day"), ("05/03/2017", None, "bad_format"),
    ("n/a", None, "bad_format"), ("5/3/17", None, "bad_format"), (None, None, "missing"),
    ("", None, "missing"),
]


def _evaluate(spark, cases, parse, problem):
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    out = df.select("raw", parse("raw").alias("day"), problem("raw").alias("why")).collect()
    return {r["raw"]: (r["day"], r["why"]) for r in out}


@pytest.mark.parametrize("cases,parse,problem", [
    (SESSION_CASES, session_date, session_date_problem),
    (WIDE_CASES, wide_date, wide_date_problem),
])
def test_date_cases(spark, cases, parse, problem):
    got = _evaluate(spark, cases, parse, problem)
    for raw, day, why in cases:
        assert got[raw] == (day, why), raw


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    rows = [(i, 1, 1, c[0]) for i, c in enumerate(SESSION_CASES)]
    sessions = spark.createDataFrame(rows, EXAM_SESSIONS)
    once = clean_session_dates(sessions)
    twice = clean_session_dates(once)
    assert once.count() == len(rows)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()),
                                                                  key=str)


def test_academic_year_and_shape(spark):
    df = spark.createDataFrame([(dt.date(2016, 10, 1),), (dt.date(2017, 9, 30),),
                                (dt.date(2017, 10, 1),)], "d date")
    assert [r[0] for r in df.select(academic_year("d")).collect()] == [2016, 2016, 2017]
    shapes = spark.createDataFrame([("05/03/17 ore 9",), (None,)], "t string")
    assert [r[0] for r in shapes.select(text_shape("t")).collect()] == ["99/99/99 aaa 9", None]
    assert F is not None

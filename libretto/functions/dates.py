"""Exam-date parsing as column expressions.

Both sources store the day of a sitting as text. These expressions turn it
into a ``DATE`` without user code: a regular-expression shape guard decides
which text is read at all, and ``try_to_date`` rejects days that do not
exist. Anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sittings: day and month of one or two digits, four-digit year, single
# slashes, nothing before or after ("5/3/2017", "05/03/2017").
SESSION_DATE_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"

# Wide rows: DD?MM?YY with any single non-digit separator, optionally followed
# by a non-digit and anything ("05/03/17", "05-03-17 09:30"); the year is 20YY.
WIDE_DATE_SHAPE = r"(?s)^(\d\d)\D(\d\d)\D(\d\d)(\D.*)?\z"

# Wide rows may also hold an ISO day ("2017-03-05").
ISO_DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(year: Column, month: Column, day: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")


def _parts(raw: Column, shape: str) -> list[Column]:
    return [F.regexp_extract(raw, shape, i) for i in (1, 2, 3)]


def session_date(raw: Column | str) -> Column:
    """The sitting's day from ``D/M/YYYY`` text, NULL unless it is a real day."""
    raw = _as_col(raw)
    day, month, year = _parts(raw, SESSION_DATE_SHAPE)
    return F.when(raw.rlike(SESSION_DATE_SHAPE), _day(year, month, day))


def wide_date(raw: Column | str) -> Column:
    """The wide row's day from ``DD?MM?YY`` (year 20YY) or ISO text."""
    raw = _as_col(raw)
    day, month, short_year = _parts(raw, WIDE_DATE_SHAPE)
    iso_year, iso_month, iso_day = _parts(raw, ISO_DATE_SHAPE)
    return (F.when(raw.rlike(WIDE_DATE_SHAPE),
                   _day(F.concat(F.lit("20"), short_year), month, day))
             .when(raw.rlike(ISO_DATE_SHAPE), _day(iso_year, iso_month, iso_day)))


def _reason(raw: Column, parsed: Column, has_shape: Column) -> Column:
    return (F.when(raw.isNull() | (raw == ""), F.lit("missing"))
             .when(parsed.isNotNull(), F.lit(None).cast("string"))
             .when(has_shape, F.lit("invalid_day"))
             .otherwise(F.lit("bad_format")))


def session_date_problem(raw: Column | str) -> Column:
    """Why a sitting's date text gives no date: missing, invalid_day, bad_format; NULL if it parses."""
    raw = _as_col(raw)
    return _reason(raw, session_date(raw), raw.rlike(SESSION_DATE_SHAPE))


def wide_date_problem(raw: Column | str) -> Column:
    """Why a wide row's date text gives no date; NULL if it parses."""
    raw = _as_col(raw)
    return _reason(raw, wide_date(raw),
                   raw.rlike(WIDE_DATE_SHAPE) | raw.rlike(ISO_DATE_SHAPE))


def academic_year(day: Column | str) -> Column:
    """The academic year starting in October: October 2016 to September 2017 is 2016."""
    day = _as_col(day)
    year = F.year(day).cast("long")
    return F.when(F.month(day) >= 10, year).otherwise(year - 1)


def exam_year(day: Column | str) -> Column:
    return F.year(_as_col(day)).cast("long")


def text_shape(raw: Column | str) -> Column:
    """The shape of a text: each ASCII digit becomes '9' and each letter 'a'."""
    raw = _as_col(raw)
    return F.regexp_replace(F.regexp_replace(raw, "[0-9]", "9"), r"\p{L}", "a")

"""A made-up exam history for tests that recount its results."""

from __future__ import annotations

import datetime as dt
import random

from libretto.sources.schemas import ACTIVITIES, ENROLLMENTS, EXAM_SESSIONS, PROGRAMS, STUDENTS
from libretto.sources.tables import StarTables

# Made-up tables: two programs with one name, undated sittings, unknown courses,
# no-shows, repeated rows and outcomes registered early or late.
RNG = random.Random(12)
SESSIONS = [(i, RNG.randint(1, 3), RNG.randint(1, 6), RNG.choice([
    "n/a", *[f"{RNG.randint(1, 28)}/{RNG.randint(1, 12)}/{y}" for y in (2016, 2017, 2017, 2018)]]))
    for i in range(60)]
DAYS = {s[0]: None if s[3] == "n/a" else dt.datetime.strptime(s[3], "%d/%m/%Y").date() for s in SESSIONS}


def _signup():
    session, outcome = RNG.randrange(62), RNG.choice([(1, 0), (1, 0), (0, 1), (0, 0), (None, None)])
    day = DAYS.get(session) or dt.date(2017, 1, 1)
    at = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=RNG.choice([-2, 1, 5, 5, 30, 91, 400]))
    return (session, RNG.choice([None, *range(1, 40)]), 1, *outcome,
            RNG.choice([None, 18, 25, 30]) if outcome[0] else None, RNG.choice([None, at, at, at]))


ROWS = [_signup() for _ in range(900)]
ROWS += ROWS[:50]
NAMES = {1: "Law", 2: "Law", 3: None}
COURSES = {1: "A", 2: "B", 3: "B", 4: None, 5: "E"}
BY_SESSION = {s[0]: s for s in SESSIONS}


def year(day):
    return day.year - (day.month < 10)


def star_tables(spark) -> StarTables:
    return StarTables(
        programs=spark.createDataFrame([(i, n, "bachelor") for i, n in NAMES.items()], PROGRAMS),
        activities=spark.createDataFrame(list(COURSES.items()), ACTIVITIES),
        students=spark.createDataFrame([(i, "ITALIA", "F") for i in range(1, 45)], STUDENTS),
        sessions=spark.createDataFrame(SESSIONS, EXAM_SESSIONS),
        enrollments=spark.createDataFrame(ROWS, ENROLLMENTS))

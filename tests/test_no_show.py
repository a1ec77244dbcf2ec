"""No-show counts on hand-built sign-ups with every combination of odd flags."""

from __future__ import annotations

from libretto.plans.analytics import no_show_rate
from libretto.sources.schemas import ACTIVITIES, ENROLLMENTS, EXAM_SESSIONS, PROGRAMS, STUDENTS
from libretto.sources.tables import StarTables

# (session, student, enrolled, passed, failed, grade)
ENROLLMENT_ROWS = [
    (1, 1, 1, 0, 0, None),       # did not sit
    (1, 2, 1, 0, 0, None),       # did not sit
    (1, 3, 1, 1, 0, 27),         # passed
    (1, 4, 1, None, None, None),  # outcome not recorded
    (1, 5, 0, 0, 0, None),       # not enrolled: ignored
    (1, 6, None, 0, 0, None),    # enrolment unknown: ignored
    (2, 1, 1, 1, 1, 25),         # contradictory flags: sat
    (2, 2, 1, 0, None, None),    # one flag missing: neither no-show nor unknown
    (3, 1, 1, 0, 0, None),       # sitting with an unreadable date: left out
    (9, 1, 1, 0, 0, None),       # unknown sitting: left out
]


def test_no_show_counts(spark):
    star = StarTables(
        programs=spark.createDataFrame([(1, "Physics", "bachelor")], PROGRAMS),
        activities=spark.createDataFrame([(1, "Algebra")], ACTIVITIES),
        students=spark.createDataFrame([(i, "ITALIA", "F") for i in range(1, 7)], STUDENTS),
        sessions=spark.createDataFrame([(1, 1, 1, "20/1/2017"), (2, 1, 1, "20/10/2017"),
                                        (3, 1, 1, "31/2/2017")], EXAM_SESSIONS),
        enrollments=spark.createDataFrame([r + (None,) for r in ENROLLMENT_ROWS], ENROLLMENTS))
    got = sorted(tuple(r) for r in no_show_rate(star).collect())
    assert got == [(1, 1, 2016, 4, 2, 1, 0.5), (1, 1, 2017, 2, 0, 0, 0.0)]

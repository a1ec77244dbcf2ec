"""When the pass rate of a course changed for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.operators.measures import attempts
from libretto.operators.prepare import by_student
from libretto.sources.tables import StarTables

COURSE = ["program_id", "activity_id"]
#: A further period must improve the fit by so many times the logarithm of the course's students.
PENALTY = 3
#: Costs closer than this are equal but for rounding.
ROUNDING = 1e-9
RESULT = ("program_id long, activity_id long, period_start date, period_end date, n_sat long, "
          "n_passed long, pass_rate double")


def _misfit(n: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """How badly one common pass rate explains the outcomes: -2 times its log-likelihood."""
    total = np.zeros(len(n))
    for part in (passed, n - passed):
        some = part > 0
        total[some] -= 2 * part[some] * np.log(part[some] / n[some])
    return total


def steady_periods(n: np.ndarray, passed: np.ndarray) -> list[int]:
    """Where the periods of steady pass rate start, given the students and passes of each date.

    The division has the lowest total cost. Ties go to fewer periods, then to earlier
    changes. The best division up to a date extends the best one up to some earlier date,
    so each pair of dates is looked at once.
    """
    n_until = np.concatenate([[0], np.cumsum(n)])
    passed_until = np.concatenate([[0], np.cumsum(passed)])
    penalty = PENALTY * np.log(n_until[-1])
    cost, starts = np.zeros(len(n) + 1), [()]
    for end in range(1, len(n) + 1):
        totals = cost[:end] + penalty + _misfit(n_until[end] - n_until[:end],
                                                passed_until[end] - passed_until[:end])
        equal = np.flatnonzero(totals <= totals.min() + ROUNDING * (1 + abs(totals.min())))
        best = min(((*starts[i], int(i)) for i in equal), key=lambda s: (len(s), s))
        cost[end] = totals[best[-1]]
        starts.append(best)
    return list(starts[-1])


def _course_periods(dates: pa.Table) -> pa.Table:
    dates = dates.sort_by("exam_date")
    n, passed = (dates.column(c).to_numpy() for c in ("n", "passed"))
    starts = steady_periods(n, passed)
    ends = [*starts[1:], len(n)]
    n_sat, n_passed = np.add.reduceat(n, starts), np.add.reduceat(passed, starts)
    first, last = dates.take(starts), dates.take([e - 1 for e in ends])
    return pa.table({
        "program_id": first["program_id"], "activity_id": first["activity_id"],
        "period_start": first["exam_date"], "period_end": last["exam_date"],
        "n_sat": n_sat, "n_passed": n_passed, "pass_rate": n_passed / n_sat})


def pass_rate_shifts(star: StarTables) -> DataFrame:
    """Each course's history, divided into periods of steady pass rate.

    A student counts once per course and date, as passed if any row of that day says so.
    Spark reduces the attempts to one row per course and exam date. Only these short
    series, which the calendar bounds, are searched for changes.
    """
    known = attempts(star).where("student_id is not null and exam_date is not null")
    students = (by_student(known).groupBy(*COURSE, "exam_date", "student_id")
                .agg(F.max(F.when(F.col("passed") == 1, 1).otherwise(0)).alias("passed")))
    dates = (students.groupBy(*COURSE, "exam_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("passed").alias("passed")))
    return dates.groupBy(*COURSE).applyInArrow(_course_periods, RESULT)

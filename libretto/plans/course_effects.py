"""Course grades corrected for the strength of the students who took the course."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.functions.outcomes import graded_pass
from libretto.operators.prepare import join_sittings
from libretto.session import shared_dir
from libretto.sources.tables import StarTables

TOLERANCE = 1e-9
#: The steps needed depend on how many grades a student has, not on how many students there are.
MOST_STEPS = 1000
#: Closer than this, only rounding is left.
ROUNDING = 1e-13
RESULT = "program_id long, activity_id long, n_graded long, avg_grade double, adjusted_grade double"


def _through_students(batches: Iterator[pa.RecordBatch], effects: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What each course's students take over from the effects of all their courses."""
    shares = np.zeros(len(effects))
    for batch in batches:
        if not len(batch):
            continue
        lists = batch.column("courses")
        sizes = np.diff(lists.offsets.to_numpy())
        place, n = (lists.flatten().field(i).to_numpy() for i in range(2))
        student = np.repeat(np.arange(len(sizes)), sizes)
        taken = np.bincount(student, n * effects[place], len(sizes)) / batch.column("weight").to_numpy()
        shares += np.bincount(place, n * taken[student], len(effects))
    some = np.flatnonzero(shares)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(shares[some])], ["place", "share"])


def _by_place(shares: DataFrame, size: int) -> np.ndarray:
    found = np.zeros(size)
    for r in shares.groupBy("place").agg(F.sum("share").alias("share")).collect():
        found[r.place] = r.share
    return found


def ability_adjusted_course_grades(star: StarTables, tolerance: float = TOLERANCE) -> DataFrame:
    """Each course's mean passing grade beside one that allows for its students.

    A grade is taken as the overall mean plus a student effect plus a course effect. The
    effects minimize the squared error plus their own squares. For given course effects
    the best student effects are plain sums, which leaves one equation per course. These
    are solved by conjugate gradients: each step is one pass over the students, and only
    one number per course comes back, never one per pair of courses. A missing program or
    course code counts as a code of its own.
    """
    spark = star.enrollments.sparkSession
    shared_dir(spark)
    sessions = star.sessions.select("session_id", "program_id", "activity_id")
    rows = join_sittings(star.enrollments.where(graded_pass() & F.col("student_id").isNotNull())
                         .select("session_id", "student_id", "grade"), sessions)
    cells = (rows.groupBy("student_id", "program_id", "activity_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("grade").cast("long")).alias("total"))
             .checkpoint())
    courses = (cells.groupBy("program_id", "activity_id")
               .agg(F.sum("n").alias("n_graded"), F.sum("total").alias("total"))
               .orderBy("program_id", "activity_id").collect())
    if not courses:
        return spark.createDataFrame([], RESULT)
    count = np.array([c.n_graded for c in courses], dtype=float)
    total = np.array([c.total for c in courses], dtype=float)
    mean = float(total.sum() / count.sum())
    places = spark.createDataFrame([(c.program_id, c.activity_id, i) for i, c in enumerate(courses)],
                                   "program_id long, activity_id long, place long")
    same = cells.program_id.eqNullSafe(places.program_id) & cells.activity_id.eqNullSafe(places.activity_id)
    own = (cells.join(F.broadcast(places), same).groupBy("student_id")
           .agg(F.collect_list(F.struct("place", "n")).alias("courses"), (F.sum("n") + 1).alias("weight"),
                (F.sum("total") - F.sum("n") * mean).alias("surplus"))
           .drop("student_id").checkpoint())
    from_grades = own.select(F.inline("courses"), "weight", "surplus").select(
        "place", (F.col("n") * F.col("surplus") / F.col("weight")).alias("share"))
    wanted = total - count * mean - _by_place(from_grades, len(courses))

    def equations(effects: np.ndarray) -> np.ndarray:
        shares = own.select("courses", "weight").mapInArrow(
            partial(_through_students, effects=effects), "place long, share double")
        return (count + 1) * effects - _by_place(shares, len(courses))

    effects = _solved(equations, wanted, count + 1, tolerance)
    return spark.createDataFrame(
        [(c.program_id, c.activity_id, c.n_graded, c.total / c.n_graded, float(mean + e))
         for c, e in zip(courses, effects, strict=True)], RESULT)


def _solved(equations: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, scale: np.ndarray,
            tolerance: float) -> np.ndarray:
    """Conjugate gradients, with each equation divided by its ``scale``."""
    effects, left = np.zeros(len(wanted)), wanted.copy()
    step = left / scale
    size = left @ step
    for _ in range(MOST_STEPS):
        if np.abs(left / scale).max() <= max(tolerance / 100, ROUNDING):
            break
        change = equations(step)
        length = size / (step @ change)
        effects, left = effects + length * step, left - length * change
        size, before = left @ (left / scale), size
        step = left / scale + size / before * step
    if not np.abs((equations(effects) - wanted) / scale).max() < tolerance:
        raise RuntimeError(f"course effects have not settled within {tolerance}")
    return effects

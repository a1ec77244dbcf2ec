"""Sketch accuracy against exact answers, and the course graph against a brute-force solve."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from libretto import jobs
from libretto.functions.dates import exam_year
from libretto.operators.measures import enrollment_sessions, graded_passes
from libretto.plans import graph
from libretto.sources.schemas import ACTIVITIES, ENROLLMENTS, EXAM_SESSIONS, PROGRAMS, STUDENTS
from libretto.sources.tables import StarTables, load_star


def test_distinct_students_within_five_percent(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in
              jobs.approx_distinct_students_by_program_year(spark, sf001).collect()}
    exact_df = (enrollment_sessions(load_star(spark, sf001))
                .where(F.col("student_id").isNotNull())
                .groupBy("program_id", exam_year("exam_date").alias("y"))
                .agg(F.count_distinct("student_id")))
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_grade_quantiles_within_rank_tolerance(spark, sf001):
    approx = jobs.approx_grade_quantiles_by_program(spark, sf001).collect()
    grades = defaultdict(list)
    for r in graded_passes(load_star(spark, sf001)).select("program_id", "grade").collect():
        if r[0] is not None:
            grades[r[0]].append(r[1])
    assert {r["program_id"] for r in approx} == set(grades)
    for r in approx:
        values = np.sort(np.array(grades[r["program_id"]]))
        n = len(values)
        assert r["n_graded"] == n
        for p, col in [(0.25, "q1_grade"), (0.5, "median_grade"), (0.75, "q3_grade")]:
            low = np.searchsorted(values, r[col], side="left")
            high = np.searchsorted(values, r[col], side="right")
            assert low - 0.01 * n <= p * n <= high + 0.01 * n, (r["program_id"], p)


def test_top_courses_match_exact_counts(spark, sf001):
    top = jobs.approx_top_courses_by_signups(spark, sf001).collect()
    exact = (enrollment_sessions(load_star(spark, sf001))
             .where(F.col("exam_date").isNotNull())
             .groupBy(exam_year("exam_date").alias("y"), "program_id", "activity_id").count()
             .collect())
    by_year = defaultdict(list)
    for r in exact:
        by_year[r[0]].append((r[3], r[1], r[2]))
    for y, rows in by_year.items():
        rows.sort(key=lambda t: (-t[0], t[1], t[2]))
        expected = [(y, p, a, n) for n, p, a in rows[:20]]
        got = sorted([tuple(r) for r in top if r[0] == y], key=lambda t: (-t[3], t[1], t[2]))
        assert got == expected


def _tiny_graph_star(spark) -> StarTables:
    """Three students pass courses in a known order (made-up rows)."""
    programs = spark.createDataFrame([(1, "P", "bachelor")], PROGRAMS)
    activities = spark.createDataFrame([(a, f"C{a}") for a in (10, 20, 30, 40)], ACTIVITIES)
    students = spark.createDataFrame([(s, "IT", "F") for s in (1, 2, 3)], STUDENTS)
    sessions = spark.createDataFrame(
        [(1, 1, 10, "1/1/2017"), (2, 1, 20, "1/2/2017"), (3, 1, 30, "1/3/2017"),
         (4, 1, 40, "1/3/2017"), (5, 1, 10, "1/4/2017")], EXAM_SESSIONS)
    rows = [(1, 1, 1, 1, 0, 25, None), (2, 1, 1, 1, 0, 26, None), (3, 1, 1, 1, 0, 27, None),
            (2, 2, 1, 1, 0, 20, None), (4, 2, 1, 1, 0, 21, None), (5, 2, 1, 1, 0, 22, None),
            (3, 3, 1, 1, 0, 30, None), (4, 3, 1, 1, 0, 30, None), (5, 3, 1, 0, 1, 10, None)]
    return StarTables(programs, activities, students, sessions,
                      spark.createDataFrame(rows, ENROLLMENTS))


def test_transitions_follow_first_pass_order(spark):
    edges = {(r[0], r[1]): r[2]
             for r in graph.course_transition_counts(_tiny_graph_star(spark)).collect()}
    # student 1: 10 -> 20 -> 30; student 2: 20 -> 40 -> 10; student 3: 30 -> 40
    assert edges == {(10, 20): 1, (20, 30): 1, (20, 40): 1, (40, 10): 1, (30, 40): 1}


def test_pagerank_matches_power_iteration(spark, sf001):
    edges_df = jobs.course_transition_counts(spark, sf001)
    ranked = {r[0]: r[1] for r in graph.course_transition_rank(spark, edges_df).collect()}
    edges = edges_df.collect()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for src, dst, w in edges:
        weights[index[src], index[dst]] += w
    out = weights.sum(axis=1)
    transition = np.divide(weights, out[:, None], out=np.zeros_like(weights),
                           where=out[:, None] > 0)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = score[out == 0].sum()
        score = 0.15 / n + 0.85 * (score @ transition + dangling / n)
    assert abs(sum(ranked.values()) - 1.0) < 1e-9
    for node, i in index.items():
        assert abs(ranked[node] - score[i]) < 1e-9

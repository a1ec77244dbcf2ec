"""Pass-rate changes, expected grades, spellings and the star built from the wide table."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import odd_dir
from libretto import jobs
from libretto.operators.normalize import star_from_wide
from libretto.operators.prepare import clean_wide_dates, denormalize
from libretto.plans.expected_grades import expected_grades
from libretto.plans.shifts import pass_rate_shifts, steady_periods
from libretto.plans.spelling import spelling_variants
from libretto.sources.schemas import ENROLLMENTS, EXAM_FACTS, EXAM_SESSIONS
from libretto.sources.tables import StarTables, load_star
from made_up_exams import star_tables


def best_division(n, passed):
    """The division with the lowest cost among all there are."""
    def cost(starts):
        total = 0.0
        for a, b in zip(starts, [*starts[1:], len(n)], strict=True):
            k, p = sum(n[a:b]), sum(passed[a:b])
            total += 3 * log(sum(n)) - 2 * sum(x * log(x / k) for x in (p, k - p) if x)
        return round(total, 7)
    every = [[0, *changes] for size in range(len(n)) for changes in combinations(range(1, len(n)), size)]
    return min(every, key=lambda starts: (cost(starts), len(starts), starts))


def test_steady_periods_match_all_divisions():
    rng, found = random.Random(4), Counter()
    for _ in range(150):
        n = [rng.choice([1, 5, 40, 40]) for _ in range(rng.randint(1, 9))]
        passed = [rng.choice([0, k, k // 2, rng.randint(0, k)]) for k in n]
        starts = steady_periods(np.array(n), np.array(passed))
        assert starts == best_division(n, passed)
        found[len(starts)] += 1
    assert len(found) > 3
    # The one date in the middle fits either side equally well.
    assert steady_periods(np.array([40, 2, 40]), np.array([0, 1, 40])) == [0, 1]


def test_pass_rate_shifts_finds_a_planted_change(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=30 * i) for i in range(20)]
    sessions = [(100 * course + i, 1, course, f"{d.day}/{d.month}/{d.year}") for course in (1, 2) for i, d in enumerate(days)]
    rows = [(100 * course + i, student, 1, ok := int(student % 10 < (8 if course == 1 and i >= 12 else 4)), 1 - ok, None, None)
            for course in (1, 2) for i in range(20) for student in range(30)]
    rows += rows[::3] + [(100, None, 1, 1, 0, None, None)]
    star = StarTables(sessions=spark.createDataFrame(sessions, EXAM_SESSIONS), enrollments=spark.createDataFrame(rows, ENROLLMENTS))
    assert sorted(map(tuple, pass_rate_shifts(star).collect())) == [
        (1, 1, days[0], days[11], 360, 144, 0.4), (1, 1, days[12], days[19], 240, 192, 0.8),
        (1, 2, days[0], days[19], 600, 240, 0.4)]
    assert pass_rate_shifts(star.with_enrollments(star.enrollments.limit(0))).collect() == []


def test_expected_grades_beat_the_course_mean(spark, sf001):
    star = load_star(spark, sf001)
    rows = expected_grades(star).collect()
    assert len({(r.student_id, r.activity_id) for r in rows}) == len(rows)
    assert all(r.expected_grade is not None for r in rows)
    passes = jobs.graded_passes(spark, sf001).where("student_id is not null and exam_date is not null").collect()
    limit = max(r.exam_date for r in passes) - dt.timedelta(days=365)
    old, first = defaultdict(list), {}
    for r in passes:
        if r.exam_date <= limit:
            old[r.activity_id].append(r.grade)
        key = r.student_id, r.activity_id
        first[key] = min(first.get(key, (r.exam_date, -r.grade)), (r.exam_date, -r.grade))
    tested = {(r.student_id, r.activity_id): r for r in rows if r.actual_grade is not None}
    assert {k: r.actual_grade for k, r in tested.items()} == {k: -g for k, (day, g) in first.items() if day > limit}
    mean = sum(map(sum, old.values())) / sum(map(len, old.values()))
    usual = {course: sum(g) / len(g) for course, g in old.items()}
    assert sum((r.expected_grade - r.actual_grade) ** 2 for r in tested.values()) < 0.95 * sum(
        (usual.get(r.activity_id, mean) - r.actual_grade) ** 2 for r in tested.values())
    # Better grades in the tested year must not change what was expected of it.
    late = jobs.clean_session_dates(spark, sf001).where(F.col("exam_date") > F.lit(limit)).select("session_id", F.lit(True).alias("late"))
    changed = (star.enrollments.join(late, "session_id", "left")
               .withColumn("grade", F.when(F.col("late") & F.col("grade").isNotNull(), 30).otherwise(F.col("grade"))).drop("late"))
    again = expected_grades(star.with_enrollments(changed)).where("actual_grade is not null").collect()
    assert {(r.student_id, r.activity_id): r.expected_grade for r in again} == {k: r.expected_grade for k, r in tested.items()}


def test_expected_grades_of_open_courses(spark):
    star = star_tables(spark)
    known = jobs.measures.attempts(star).where("student_id is not null").collect()
    passed = {(r.student_id, r.activity_id) for r in known if r.passed == 1}
    courses = defaultdict(set)
    for r in known:
        if r.passed == 1 and r.grade and r.exam_date:
            courses[r.program_id].add(r.activity_id)
    expected = {(r.student_id, course) for r in jobs.measures.activity_span(star).collect()
                for course in courses[r.program_id] if (r.student_id, course) not in passed}
    found = [(r.student_id, r.activity_id) for r in expected_grades(star).where("actual_grade is null").collect()]
    assert expected and sorted(found) == sorted(expected)
    assert expected_grades(star.with_enrollments(star.enrollments.limit(0))).collect() == []


def fold(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(c if c.isalnum() else " " for c in plain.lower()).split())


def one_letter_off(a, b):
    letters = set(a + b)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in edits


def test_spelling_variants_match_all_pairs(spark):
    # Made-up course names with deliberate slips.
    names = ["Analisi matematica", "ANALISI  MATEMATICA ", "Analisi matematcia", "Analisi matematicca", "Análisi matemática",
             "Analisi matemtica", "Analisi 1", "Analisi 2", "Analsii 1", "Fisica", "Fisicaa", "Fsiica", "isica", "Fisco", "Diritto",
             "Dritto", "diritto!", "Diritto diritto", "Dirito diritto", "Diritto dirito", "Test", "Tests", "--", "", "...", None,
             "abcde", "bcdea", "aabcde", "abcdee", "Mate5atica", "Matematica", "Matematica A"]
    table = spark.createDataFrame([(n, n) for n in names + names[:4]], "activity_name string, nationality string")
    more = spark.createDataFrame([("Fisica",)], "activity_name string")
    counts, expected = Counter(names + names[:4]), set()
    for a, b in combinations(sorted(n for n in names if n is not None), 2):
        x, y = fold(a).split(), fold(b).split()
        differ = [(v, w) for v, w in zip(x, y, strict=False) if v != w]
        kind = None
        if x == y and x:
            kind = "form"
        elif len(x) == len(y) and len(differ) == 1 and one_letter_off(*differ[0]):
            kind = "typo" if all(len(w) >= 5 and w.isalpha() for w in differ[0]) else None
        if kind:
            for field, extra in (("activity_name", 1), ("nationality", 0)):
                expected.add((field, a, b, kind, *(counts[n] + extra * (n == "Fisica") for n in (a, b))))
    found = list(map(tuple, spelling_variants([table, more]).collect()))
    assert len(found) == len(set(found)) and len(found) > 40
    assert set(found) == expected


def test_star_from_wide_restores_the_wide_table(spark, tmp_path):
    # Made-up sign-ups: one program has two names, and dates come in both formats or not at all.
    rows = [(i % 7 or None, "ITALIA" if i % 7 else None, "F", 1 + i % 2, "Law" if i % 2 else "Art", "master", 5 + i % 3, f"Course {i % 3}",
             ["05/03/17", "2017-03-05", "06-03-17 09:30", "soon", None][i % 5], 1, i % 2, 1 - i % 2, 20 + i % 9) for i in range(200)]
    facts = spark.createDataFrame(rows + rows[:9], EXAM_FACTS)
    report = {r.table_name: (r.n_rows, r.n_conflicts) for r in star_from_wide(facts, str(tmp_path / "a")).collect()}
    assert report == {"programs": (2, 0), "activities": (3, 0), "students": (6, 0), "exam_sessions": (18, 0), "enrollments": (209, 0)}
    columns = [c for c in clean_wide_dates(facts).columns if c != "exam_date_raw"]
    again = denormalize(load_star(spark, str(tmp_path / "a"))).select(columns)
    assert Counter(map(tuple, again.collect())) == Counter(
        map(tuple, clean_wide_dates(facts).where("student_id is not null").select(columns).collect()))
    renamed = facts.withColumn("program_name", F.when(F.col("student_id") == 3, "Old name").otherwise(F.col("program_name")))
    report = {r.table_name: r.n_conflicts for r in star_from_wide(renamed, str(tmp_path / "b")).collect()}
    assert report["programs"] == 2 and report["activities"] == 0
    assert {r.program_name for r in load_star(spark, str(tmp_path / "b")).programs.collect()} == {"Law", "Art"}


@pytest.mark.parametrize("job", ["expected_grades", "pass_rate_shifts", "spelling_variants", "star_from_wide"])
def test_runs_on_odd_rows(spark, job):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no copy of the tables with odd rows next to the test data")
    assert getattr(jobs, job)(spark, folder).count() > 0

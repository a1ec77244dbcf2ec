"""The reporting run writes what the reports return, and recovers from a failure."""

from __future__ import annotations

import pytest

from conftest import as_multiset
from libretto.operators.measures import sitting_outcomes
from libretto.operators.prepare import clean_wide_dates
from libretto.plans import batch
from libretto.plans.graph import course_transition_rank
from libretto.plans.reports import SITTING_REPORTS, STAR_REPORTS, WIDE_REPORTS
from libretto.sources import tables
from libretto.sources.sinks import read_published
from libretto.sources.tables import load_star, load_wide, read_table
from made_up_exams import star_tables


def _rows(df):
    return as_multiset([tuple(r) for r in df.collect()])


def test_every_report_table_holds_its_report(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    counts = {r.report_name: r.n_rows for r in batch.run_exam_reports(spark, sf0001, root).collect()}
    star, facts = load_star(spark, sf0001), clean_wide_dates(load_wide(spark, sf0001))
    expected = {name: _rows(report(star)) for name, report in STAR_REPORTS.items()}
    expected |= {name: _rows(report(facts)) for name, report in WIDE_REPORTS.items()}

    def published():
        return {name: _rows(read_published(spark, f"{root}/reports/{name}")) for name in expected}

    assert published() == expected
    assert counts == {name: len(rows) for name, rows in expected.items()}
    assert len(expected) == 18

    # A run in which one report fails leaves complete tables, and the next run succeeds.
    broken = {**STAR_REPORTS, next(iter(STAR_REPORTS)): lambda star: 1 / 0}
    monkeypatch.setattr(batch, "STAR_REPORTS", broken)
    with pytest.raises(ZeroDivisionError):
        batch.run_exam_reports(spark, sf0001, root)
    assert published() == expected
    monkeypatch.setattr(batch, "STAR_REPORTS", STAR_REPORTS)
    batch.run_exam_reports(spark, sf0001, root)
    assert published() == expected


def test_reports_that_start_together_share_open_tables(spark, sf0001, tmp_path, monkeypatch):
    opened = []

    def counting(spark, root, name, *schema):
        opened.append(name)
        return read_table(spark, root, name, *schema)

    monkeypatch.setattr(tables, "read_table", counting)
    monkeypatch.setattr(batch, "STAR_REPORTS", {
        f"sign_ups_{n}": lambda star: star.enrollments.join(star.students, "student_id").limit(1) for n in range(8)})
    monkeypatch.setattr(batch, "WIDE_REPORTS", {})
    assert batch.run_exam_reports(spark, sf0001, str(tmp_path)).count() == 8
    assert sorted(opened) == ["activities", "enrollments", "exam_facts", "exam_sessions", "programs", "students"]


def test_stored_outcomes_of_sittings_give_the_same_reports(spark):
    star = star_tables(spark)
    stored = star.with_enrollments(sitting_outcomes(star.enrollments))
    small = {"enrollments_by_year_star": {}, "hardest_exams_star": {"min_rows": 1},
             "highest_grades_star": {"min_activities": 1}, "lowest_grades_star": {"min_activities": 1}}
    assert small.keys() == SITTING_REPORTS
    for name, limits in small.items():
        expected = _rows(STAR_REPORTS[name](star, **limits))
        assert expected and _rows(STAR_REPORTS[name](stored, **limits)) == expected


def test_unsettled_course_ranks_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 1), (1, 3, 1)],
                                  "from_activity_id long, to_activity_id long, n long")
    assert course_transition_rank(spark, edges).count() == 3
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        course_transition_rank(spark, edges, max_iterations=2)

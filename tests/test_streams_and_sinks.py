"""Streams resumed across runs as files arrive, atomic publishing, and strict reading."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import as_multiset
from libretto import jobs
from libretto.operators.prepare import dated_sessions, denormalize
from libretto.plans.registrations import current_outcomes, merge_rounds
from libretto.sources.schemas import ENROLLMENTS, PROGRAMS
from libretto.sources.sinks import latest_parts, publish, read_published
from libretto.sources.tables import ChangedFiles, SchemaMismatch, load_star, read_table
from libretto.streaming import registrations

DIMENSIONS = ("programs", "activities", "students", "exam_sessions")


@pytest.fixture()
def landing(spark, sf0001, tmp_path):
    """A data folder whose enrollments arrive as three files, in recorded order."""
    data = tmp_path / "data"
    data.mkdir()
    for name in DIMENSIONS:
        shutil.copy(Path(sf0001) / f"{name}.parquet", data / f"{name}.parquet")
    enrollments = read_table(spark, sf0001, "enrollments")
    order = Window.orderBy(F.col("recorded_at").asc_nulls_first(), "session_id", "student_id")
    numbered = enrollments.withColumn("part", F.ntile(3).over(order))
    chunks = []
    for part in (1, 2, 3):
        out = tmp_path / f"chunk{part}"
        numbered.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(out))
        chunks.append(glob.glob(str(out / "*.parquet"))[0])
    (data / "enrollments.parquet").mkdir()

    def arrive(part: int) -> None:
        shutil.copy(chunks[part - 1], data / "enrollments.parquet" / f"part-{part}.parquet")

    return data, arrive, tmp_path


def _locations(tmp_path, name):
    return str(tmp_path / "out" / name), str(tmp_path / "ckpt" / name)


def _rows(df):
    return as_multiset([tuple(r) for r in df.collect()])


def test_signup_counts_resume_without_loss_or_double_counting(spark, landing):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "counts")

    def expected():
        sessions = dated_sessions(read_table(spark, str(data), "exam_sessions")).select(
            "session_id", "program_id", F.trunc("exam_date", "month").alias("month"))
        return _rows(read_table(spark, str(data), "enrollments").join(sessions, "session_id")
                     .groupBy("program_id", "month").count())

    arrive(1)
    arrive(2)
    assert _rows(registrations.signup_counts(spark, str(data), out, ckpt, 1)) == expected()
    arrive(3)
    assert _rows(registrations.signup_counts(spark, str(data), out, ckpt, 1)) == expected()
    assert _rows(registrations.signup_counts(spark, str(data), out, ckpt, 1)) == expected()


def test_outcome_upsert_equals_current_outcomes_whatever_the_batches(spark, landing):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "upsert")
    arrive(1)
    registrations.outcome_upsert(spark, str(data), out, ckpt, 1)
    arrive(2)
    arrive(3)
    merged = registrations.outcome_upsert(spark, str(data), out, ckpt, 1)
    batch = current_outcomes(read_table(spark, str(data), "enrollments")).drop("n_versions")
    assert _rows(merged) == _rows(batch)


def test_incremental_denormalize_adds_each_row_once(spark, landing):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "wide")
    arrive(1)
    registrations.incremental_denormalize(spark, str(data), out, ckpt)
    arrive(2)
    arrive(3)
    registrations.incremental_denormalize(spark, str(data), out, ckpt)
    wide = registrations.incremental_denormalize(spark, str(data), out, ckpt)
    assert _rows(wide) == _rows(denormalize(load_star(spark, str(data))))


def test_late_registrations_append_once(spark, landing):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "late")
    for part in (1, 2, 3):
        arrive(part)
        flagged = registrations.late_registrations(spark, str(data), out, ckpt)
    sessions = dated_sessions(read_table(spark, str(data), "exam_sessions"))
    delay = F.datediff(F.to_date("recorded_at"), F.col("exam_date"))
    expected = (read_table(spark, str(data), "enrollments").join(sessions, "session_id")
                .where(delay.isNotNull() & ((delay > 90) | (delay < 0))))
    assert flagged.count() == expected.count()
    assert set(r[0] for r in flagged.select("reason").distinct().collect()) <= {"late", "early"}


def test_publish_replaces_whole_and_ignores_uncommitted(spark, tmp_path):
    location = str(tmp_path / "table")
    publish(spark.range(5), location)
    spark.range(100).write.parquet(location + "/snapshot=unfinished")
    assert read_published(spark, location).count() == 5
    publish(spark.range(7), location)
    assert read_published(spark, location).count() == 7
    assert latest_parts(spark, str(tmp_path / "missing")) == {}


def test_reading_fails_on_missing_declared_column(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "program_id").write.parquet(
        str(tmp_path / "programs.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "programs")


def test_flags_stored_as_text_become_integers(spark, tmp_path):
    # made-up rows: a flag and a grade stored as text, one unreadable
    rows = [(1, 1, "1", "1", "0", "28", None), (1, 2, "1", "x", "0", "", None)]
    spark.createDataFrame(rows, "session_id long, student_id long, enrolled string, "
                          "passed string, failed string, grade string, recorded_at timestamp_ntz"
                          ).write.parquet(str(tmp_path / "enrollments.parquet"))
    got = sorted(tuple(r) for r in read_table(spark, str(tmp_path), "enrollments").collect())
    assert got == [(1, 1, 1, 1, 0, 28, None), (1, 2, 1, None, 0, None, None)]


STREAMS = [registrations.signup_counts, registrations.late_registrations,
           registrations.outcome_upsert, registrations.incremental_denormalize]


@pytest.mark.parametrize("stream", STREAMS)
def test_old_files_count_and_rewritten_ones_are_refused(spark, landing, stream):
    data, arrive, tmp = landing
    arrive(1)
    stream(spark, str(data), *_locations(tmp, "aged"))
    arrive(2)
    # A file that arrives now with a time of long ago.
    os.utime(data / "enrollments.parquet" / "part-2.parquet", (10**9, 10**9))
    aged = stream(spark, str(data), *_locations(tmp, "aged"))
    assert _rows(aged) == _rows(stream(spark, str(data), *_locations(tmp, "fresh")))
    part = data / "enrollments.parquet" / "part-1.parquet"
    arrive(3)
    shutil.copy(data / "enrollments.parquet" / "part-3.parquet", part)
    os.utime(part, (2 * 10**9, 2 * 10**9))
    with pytest.raises(ChangedFiles, match="part-1"):
        stream(spark, str(data), *_locations(tmp, "aged"))


@pytest.mark.parametrize("stream", [registrations.signup_counts, registrations.outcome_upsert])
def test_a_repeated_batch_leaves_the_table_readable(spark, landing, stream, monkeypatch):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "retry")
    arrive(1)
    first = _rows(stream(spark, str(data), out, ckpt))
    arrive(2)
    # The second batch publishes its table, then stops before the stream notes it.
    name = "publish_parts" if stream is registrations.outcome_upsert else "publish"
    real = getattr(registrations, name)

    def stops_after(*args):
        real(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(registrations, name, stops_after)
    with pytest.raises(Exception, match="stopped"):
        stream(spark, str(data), out, ckpt)
    second = _rows(read_published(spark, out))
    # Then its repetition stops before it has published anything.
    monkeypatch.setattr(registrations, name, lambda *args: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        stream(spark, str(data), out, ckpt)
    assert _rows(read_published(spark, out)) == second != first
    monkeypatch.setattr(registrations, name, real)
    assert _rows(stream(spark, str(data), out, ckpt)) == second
    assert _rows(stream(spark, str(data), *_locations(tmp, "whole"))) == second


def test_upsert_rewrites_only_parts_with_new_registrations(spark, landing):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "parts")
    arrive(1)
    registrations.outcome_upsert(spark, str(data), out, ckpt)
    before = latest_parts(spark, out)
    one = spark.read.parquet(str(data / "enrollments.parquet")).limit(1)
    one.coalesce(1).write.mode("append").parquet(str(data / "enrollments.parquet"))
    registrations.outcome_upsert(spark, str(data), out, ckpt)
    after = latest_parts(spark, out)
    assert sum(after[n] != before.get(n) for n in after) == 1 < len(after)


def test_one_incomplete_file_of_several_is_refused(spark, landing):
    data, arrive, tmp = landing
    arrive(1)
    arrive(2)
    path = str(data / "enrollments.parquet")
    spark.read.parquet(path).limit(5).drop("grade").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="grade"):
        jobs.current_outcomes(spark, str(data))
    for stream in STREAMS:
        with pytest.raises(SchemaMismatch, match="grade"):
            stream(spark, str(data), *_locations(tmp, stream.__name__))


def test_extreme_values_are_no_missing_columns(spark, tmp_path):
    # made-up rows with the values that stand in for missing columns
    rows = spark.createDataFrame([(-9223372036854775807, "\U0010ffff", None)], PROGRAMS)
    for _ in range(2):
        rows.write.mode("append").parquet(str(tmp_path / "programs.parquet"))
    assert read_table(spark, str(tmp_path), "programs").count() == 2


def test_registration_rounds_extend_and_join_with_late_files(spark, landing, sf0001):
    data, arrive, tmp = landing
    out, ckpt = _locations(tmp, "rounds")
    whole = _rows(merge_rounds(None, read_table(spark, sf0001, "enrollments")))
    counts = []
    for part in (3, 1, 2):
        arrive(part)
        rounds = registrations.registration_rounds(spark, str(data), out, ckpt)
        counts.append(rounds.agg(F.sum("n_registered")).first()[0])
    assert counts == sorted(set(counts))
    assert _rows(rounds) == whole
    assert _rows(registrations.registration_rounds(spark, str(data), out, ckpt)) == whole


def test_rounds_join_when_the_gap_between_them_is_filled(spark):
    def rows(*days):
        return spark.createDataFrame([(1, 2, 1, 1, 0, 20, dt.datetime(2020, 1, day)) for day in days], ENROLLMENTS)
    apart = merge_rounds(None, rows(1, 8, 20))
    assert sorted(r.started_at.day for r in apart.collect()) == [1, 8, 20]
    joined = merge_rounds(merge_rounds(apart, rows(7)), rows(14))
    assert [(r.started_at.day, r.ended_at.day, r.n_registered) for r in joined.collect()] == [(1, 20, 5)]

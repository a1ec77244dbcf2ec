"""Learned views of exam histories with Spark ML: pass chances, student
profiles and dropout risk.

Features come from each student's and course's history strictly before the
day being scored, so nothing from the day itself or later leaks in.
Student histories are running windows over one student's attempts, which
are few; course histories run over rows already reduced to one per
(course, day), so a course's window partition is bounded by the number of
exam days however many sign-ups the course has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libretto.functions.outcomes import attempt, graded_pass, is_one
from libretto.operators.prepare import dated_sessions
from libretto.session import shared_dir
from libretto.sources.tables import StarTables

HELD_OUT_DAYS = 365
TRAIN_DAYS = 365
SEED = 42
PASS_INPUTS = ["student_rate", "course_rate", "student_grade", "course_grade"]


def _signup_rows(star: StarTables) -> DataFrame:
    """Sign-ups of known students on dated sittings; ``label`` is NULL without an outcome."""
    sessions = (dated_sessions(star.sessions).where(F.col("exam_date").isNotNull())
                .select("session_id", "program_id", "activity_id", "exam_date"))
    return (star.enrollments.where(F.col("student_id").isNotNull())
            .select("session_id", "student_id",
                    F.when(attempt(), is_one("passed").cast("int")).alias("label"),
                    F.when(graded_pass(), F.col("grade")).alias("pass_grade"))
            .join(sessions, "session_id"))


def _attempt_rows(star: StarTables) -> DataFrame:
    return _signup_rows(star).where(F.col("label").isNotNull())


def _history(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Attempts, passes and passing-grade totals per key strictly before each
    day the key has rows."""
    per_day = rows.groupBy(*keys, "exam_date").agg(
        F.count("label").alias("n"), F.sum("label").alias("p"),
        F.count("pass_grade").alias("g"), F.sum("pass_grade").alias("s"))
    before = (Window.partitionBy(*keys).orderBy("exam_date")
              .rowsBetween(Window.unboundedPreceding, -1))

    def prior(col: str):
        return F.coalesce(F.sum(col).over(before), F.lit(0))

    return per_day.select(*keys, "exam_date", prior("n").alias(f"{prefix}_attempts"),
                          prior("p").alias(f"{prefix}_passes"),
                          prior("g").alias(f"{prefix}_graded"),
                          prior("s").alias(f"{prefix}_grade_sum"))


def _prior_mean_grade(prefix: str, default: float = 24.0) -> Column:
    """Mean prior passing grade, shrunk toward ``default`` when history is short."""
    return ((F.col(f"{prefix}_grade_sum") + default * 2.0)
            / (F.col(f"{prefix}_graded") + 2.0))


def _smoothed(passes: str, attempts: str) -> Column:
    return (F.col(passes) + 1.0) / (F.col(attempts) + 2.0)


def _prior_totals(window: Window, prefix: str) -> list[Column]:
    """Attempts, passes and passing-grade totals over ``window`` (earlier days)."""
    return [F.count("label").over(window).alias(f"{prefix}_attempts"),
            F.coalesce(F.sum("label").over(window), F.lit(0)).alias(f"{prefix}_passes"),
            F.count("pass_grade").over(window).alias(f"{prefix}_graded"),
            F.coalesce(F.sum("pass_grade").over(window), F.lit(0))
             .alias(f"{prefix}_grade_sum")]


def pass_features(star: StarTables) -> DataFrame:
    """One row per sign-up with history features and the outcome, if there is one yet.

    Student and retake histories are range windows over the day number
    (earlier days only) inside one hash partitioning by student, so they need
    no further shuffle and no join back; a student's attempts are few. The
    course history is reduced per (course, day) first, since one course can
    hold a large share of all attempts, and joined back on (course, day); that
    table is bounded by the course list and the calendar.
    """
    rows = (_signup_rows(star).withColumn("day", F.unix_date("exam_date"))
            .repartition("student_id"))
    earlier = (Window.unboundedPreceding, -1)
    student = Window.partitionBy("student_id").orderBy("day").rangeBetween(*earlier)
    retake = (Window.partitionBy("student_id", "program_id", "activity_id").orderBy("day")
              .rangeBetween(*earlier))
    with_student = rows.select("*", *_prior_totals(student, "student"),
                               *_prior_totals(retake, "retake"))
    course = _history(rows, ["program_id", "activity_id"], "course")
    programs = star.programs.select("program_id", "degree_type")
    students = star.students.select("student_id", "gender")
    return (with_student.join(students, "student_id", "left")
            .join(course, ["program_id", "activity_id", "exam_date"])
            .join(programs, "program_id", "left")
            .select("session_id", "student_id", "program_id", "activity_id", "exam_date",
                    "label", "student_attempts", "retake_attempts",
                    _smoothed("student_passes", "student_attempts").alias("student_rate"),
                    _smoothed("course_passes", "course_attempts").alias("course_rate"),
                    _prior_mean_grade("student").alias("student_grade"),
                    _prior_mean_grade("course").alias("course_grade"),
                    F.coalesce("degree_type", F.lit("unknown")).alias("degree_type"),
                    F.coalesce("gender", F.lit("unknown")).alias("gender")))


def pass_probability_model(star: StarTables, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """The chance of passing for every sign-up of the last ``held_out_days`` days.

    A logistic model learns from the attempts before them. Sign-ups without an outcome,
    such as those for coming sittings, are scored too; their ``passed`` is NULL.
    """
    # Fitting passes over the training rows many times; a reliable checkpoint
    # computes the windowed history once and cuts its lineage.
    shared_dir(star.enrollments.sparkSession)
    features = pass_features(star).checkpoint()
    split = F.date_sub(F.lit(features.agg(F.max("exam_date")).first()[0]), held_out_days)
    # Only the year before: rows of long ago have hardly any history to learn from.
    train = features.where((F.col("exam_date") < split) & F.col("label").isNotNull()
                           & (F.col("exam_date") >= F.date_sub(split, TRAIN_DAYS)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PASS_INPUTS, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(features.where(F.col("exam_date") >= split))
    return scored.select("session_id", "student_id", "program_id", "activity_id", "exam_date",
                         *PASS_INPUTS, vector_to_array("probability")[1].alias("pass_probability"),
                         F.col("label").alias("passed"))


def pass_model_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored attempts (held-out accuracy)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="pass_probability",
                                              labelCol="passed", metricName="areaUnderROC")
    return evaluator.evaluate(scored.where("passed is not null")
                              .withColumn("passed", F.col("passed").cast("double")))


# ------------------------------------------------------------------ profiles

def student_profiles(star: StarTables) -> DataFrame:
    """Per student with a graded pass: mean grade, failure rate and pace
    (graded passes per year of activity)."""
    sessions = (dated_sessions(star.sessions).where(F.col("exam_date").isNotNull())
                .select("session_id", "exam_date"))
    g = graded_pass()
    rows = (star.enrollments.where(attempt() & F.col("student_id").isNotNull())
            .join(sessions, "session_id"))
    per_student = (rows.groupBy("student_id")
                   .agg(F.count(F.lit(1)).alias("n_attempts"),
                        F.count_if(is_one("failed")).alias("n_failed"),
                        F.count_if(g).alias("n_graded"),
                        F.sum(F.when(g, F.col("grade"))).alias("sum_grade"),
                        F.datediff(F.max("exam_date"), F.min("exam_date")).alias("days")))
    return (per_student.where(F.col("n_graded") > 0)
            .select("student_id",
                    (F.col("sum_grade") / F.col("n_graded")).alias("avg_grade"),
                    (F.col("n_failed") / F.col("n_attempts")).alias("failure_rate"),
                    (F.col("n_graded") * 365.0 / F.greatest(F.col("days"), F.lit(30)))
                    .alias("pace")))


def student_grade_clusters(star: StarTables, k: int = 4) -> DataFrame:
    """Students grouped into ``k`` profiles by grade level, pace and failure rate
    (standardized features, k-means)."""
    shared_dir(star.enrollments.sparkSession)
    profiles = student_profiles(star).checkpoint()
    assembled = VectorAssembler(inputCols=["avg_grade", "failure_rate", "pace"],
                                outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(scaled)
    return (model.transform(scaled)
            .select("student_id", F.col("cluster").cast("int").alias("cluster"), "avg_grade",
                    "failure_rate", "pace", vector_to_array("features").alias("scaled")))


# ------------------------------------------------------------------ dropout

def _snapshot(rows: DataFrame, as_of: Column, horizon_days: int) -> DataFrame:
    """Per student active in the year before ``as_of``: history features, and
    whether they sit any exam in the ``horizon_days`` after it."""
    before = F.col("exam_date") <= as_of
    after = (F.col("exam_date") > as_of) & (F.col("exam_date") <= F.date_add(as_of, horizon_days))
    recent = F.col("exam_date") > F.date_sub(as_of, 365)
    return (rows.groupBy("student_id")
            .agg(F.count_if(before).alias("n_attempts"),
                 F.count_if(before & (F.col("label") == 1)).alias("n_passes"),
                 F.count_if(before & recent).alias("recent_attempts"),
                 F.max(F.when(before, F.col("exam_date"))).alias("last_day"),
                 F.min(F.when(before, F.col("exam_date"))).alias("first_day"),
                 F.count_if(after).alias("later_attempts"))
            .where(F.col("recent_attempts") > 0)
            .select("student_id", "n_attempts", "recent_attempts",
                    _smoothed("n_passes", "n_attempts").alias("pass_rate"),
                    F.datediff(as_of, F.col("last_day")).alias("days_idle"),
                    F.datediff(F.col("last_day"), F.col("first_day")).alias("span_days"),
                    (F.col("later_attempts") == 0).cast("int").alias("dropped")))


def dropout_risk_model(star: StarTables, horizon_days: int = 365) -> DataFrame:
    """Chance that each recently active student sits no exam in the next year.

    ``as_of`` tells two groups of rows apart. Those as of the last exam day are the
    students to look after now. Those as of one horizon earlier carry in
    ``dropped_next_year`` what happened since, to judge the model by. It learns
    from the state one more horizon back.
    """
    shared_dir(star.enrollments.sparkSession)
    rows = _attempt_rows(star)
    last_day = rows.agg(F.max("exam_date")).first()[0]
    train_as_of = F.lit(last_day - dt.timedelta(days=2 * horizon_days))
    score_as_of = F.lit(last_day - dt.timedelta(days=horizon_days))
    train = _snapshot(rows, train_as_of, horizon_days).checkpoint()
    known = _snapshot(rows, score_as_of, horizon_days).withColumn("as_of", score_as_of)
    now = _snapshot(rows, F.lit(last_day), horizon_days).withColumn("as_of", F.lit(last_day))
    scored_rows = known.unionByName(now.withColumn("dropped", F.lit(None).cast("int")))
    assembler = VectorAssembler(inputCols=["n_attempts", "recent_attempts", "pass_rate",
                                           "days_idle", "span_days"], outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(
        labelCol="dropped", featuresCol="features", maxIter=50, regParam=0.01)]).fit(train)
    return (model.transform(scored_rows)
            .select("student_id", "as_of", "n_attempts", "recent_attempts", "pass_rate", "days_idle",
                    vector_to_array("probability")[1].alias("dropout_risk"),
                    F.col("dropped").alias("dropped_next_year")))

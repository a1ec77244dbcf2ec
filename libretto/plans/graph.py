"""The course-order graph: which course students pass next, and course importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from libretto.functions.outcomes import graded_pass
from libretto.operators.prepare import dated_sessions
from libretto.session import shared_dir
from libretto.sources.tables import StarTables

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 200
CHECKPOINT_EVERY = 5


def course_transition_counts(star: StarTables) -> DataFrame:
    """Edges (from course, to course) with how many students passed them in that order.

    Each student's first pass per course is found by aggregation, so the
    per-student window that links consecutive courses sees one row per
    course the student passed, a number bounded by the course list. Passes
    are hash-partitioned by student once, which serves both steps.
    """
    sessions = (dated_sessions(star.sessions).where(F.col("exam_date").isNotNull()
                                                     & F.col("activity_id").isNotNull())
                .select("session_id", "activity_id", "exam_date"))
    firsts = (star.enrollments.where(graded_pass() & F.col("student_id").isNotNull())
              .select("session_id", "student_id")
              .join(sessions, "session_id")
              .repartition("student_id")
              .groupBy("student_id", "activity_id")
              .agg(F.min("exam_date").alias("first_pass")))
    order = Window.partitionBy("student_id").orderBy("first_pass", "activity_id")
    links = firsts.select(F.col("activity_id").alias("from_activity_id"),
                          F.lead("activity_id").over(order).alias("to_activity_id"))
    return (links.where(F.col("to_activity_id").isNotNull())
            .groupBy("from_activity_id", "to_activity_id").agg(F.count(F.lit(1)).alias("n")))


def course_transition_rank(spark: SparkSession, edges: DataFrame,
                           damping: float = DAMPING, tolerance: float = TOLERANCE,
                           max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Weighted PageRank of the course-order graph, iterated until the scores settle.

    Each iteration is a join of scores to normalized edges and a group-by on
    the target node; mass from nodes without out-edges is spread evenly.
    Lineage is cut with a reliable checkpoint (to ``spark.checkpoint.dir``)
    every few iterations, so a lost executor recomputes at most those steps.
    The only values brought to the Spark driver per iteration are two scalars: the
    score mass of nodes without out-edges and the total change.
    """
    shared_dir(spark)
    edges = edges.select(F.col("from_activity_id").alias("src"),
                         F.col("to_activity_id").alias("dst"), F.col("n").cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("n").alias("w"))
    ids = (edges.select(F.col("src").alias("activity_id"))
           .union(edges.select(F.col("dst").alias("activity_id"))).distinct())
    nodes = (ids.join(out_weight.select(F.col("src").alias("activity_id"),
                                        F.lit(False).alias("has_out")), "activity_id", "left")
             .select("activity_id", F.col("has_out").isNull().alias("is_dangling"))).checkpoint()
    stats = nodes.agg(F.count(F.lit(1)), F.count_if("is_dangling")).first()
    n_nodes, n_dangling = stats[0], stats[1]
    if n_nodes == 0:
        return nodes.select("activity_id", F.lit(0.0).alias("score"))
    weights = (edges.join(out_weight, "src")
               .select("src", "dst", (F.col("n") / F.col("w")).alias("p"))).checkpoint()
    scores = nodes.withColumn("score", F.lit(1.0 / n_nodes)).checkpoint()
    dangling = n_dangling / n_nodes
    base = (1.0 - damping) / n_nodes
    for iteration in range(1, max_iterations + 1):
        flow = (scores.join(weights, scores.activity_id == weights.src)
                .groupBy(F.col("dst").alias("activity_id"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("inflow")))
        spread = base + damping * dangling / n_nodes
        updated = (nodes.join(flow, "activity_id", "left")
                   .select("activity_id", "is_dangling",
                           (F.lit(spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                           .alias("score")))
        updated = updated.checkpoint() if iteration % CHECKPOINT_EVERY == 0 else updated.cache()
        old = scores.select("activity_id", F.col("score").alias("old"))
        change, dangling = (updated.join(old, "activity_id")
                            .agg(F.sum(F.abs(F.col("score") - F.col("old"))),
                                 F.coalesce(F.sum(F.when(F.col("is_dangling"), F.col("score"))),
                                            F.lit(0.0)))
                            .first())
        scores.unpersist()
        scores = updated
        if change < tolerance:
            return scores.select("activity_id", "score")
    raise RuntimeError(f"scores still change by {change:.3g} after {max_iterations} iterations; "
                       "allow more iterations or a larger tolerance")

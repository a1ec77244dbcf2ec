"""From crawled documents to token shards, in five stages.

Each stage takes what its predecessor kept. Its result is written as Parquet before the
next one reads it, so a run that loses machines repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libretto.llm.decontamination import find_benchmark_items
from libretto.llm.mixing import balanced_weights, mix_sources
from libretto.llm.queries import BALANCE, held_out, table, tokens_in_order
from libretto.llm.simhash import simhash_groups
from libretto.llm.toxicity import fit_toxicity, score_toxicity
from libretto.session import run_id, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic.

    A null text is judged like an empty one, and repeated rows are judged alike.
    """
    model = fit_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates.

    Repeated rows count as one document. Those without an id can't be told apart and stay.
    """
    groups = simhash_groups(docs, shingle=4, distance=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionAll(docs.where("doc_id is null")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Those without an id stay."""
    leaks = find_benchmark_items(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in an order that interleaves sources in their target weights.

    Each document is used, and those of small sources again until all sources end together.
    A null source is a source of its own, and repeated rows are documents of their own.
    """
    return (mix_sources(docs, balanced_weights(docs, BALANCE)).orderBy("position")
            .select("document.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; returns the index of their sequences.

    Null and empty texts have no tokens, and repeated rows are written as often as they occur.
    """
    return tokens_in_order(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("training order", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir`` and return the last one's result."""
    docs, own = table(spark, sf_dir, "documents"), run_id()
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, "pipeline", own, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

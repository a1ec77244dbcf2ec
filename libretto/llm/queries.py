"""Each operator applied to its whole table in a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libretto.llm.alignment import align_tokens
from libretto.llm.decontamination import find_benchmark_items
from libretto.llm.lines import remove_repeated_lines
from libretto.llm.mixing import balanced_weights, mix_sources
from libretto.llm.packing import pack_documents
from libretto.llm.passages import remove_repeated_passages
from libretto.llm.quality import judge_quality
from libretto.llm.simhash import simhash_groups
from libretto.llm.suffixes import passages_by_document, shared_passages
from libretto.llm.toxicity import fit_toxicity, score_toxicity
from libretto.llm.training_order import write_training_order
from libretto.llm.warc import header_field, read_archive, referred_page, write_archive
from libretto.session import run_id, work_path

#: 1 would keep the sources' own proportions, 0 would make all sources equal.
BALANCE = 0.9


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by SimHash of its four-word shingles."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle=4, distance=4)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a new web archive under the shared folder and read it back."""
    path = work_path(spark, "archives", run_id())
    write_archive(table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), referred_page().alias("refers_to"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of documents, with large sources held back a little."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, balanced_weights(docs, BALANCE)).select(
        "position", "epoch", "document.doc_id", "document.source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_benchmark_items(table(spark, data_dir, "documents"),
                                table(spark, data_dir, "benchmark"))


def held_out() -> Column:
    """A fifth of all documents, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("document.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are of usual quality for their language and source, and why."""
    return judge_quality(table(spark, data_dir, "documents"))


def documents_with_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages of 50 words or more that others hold too."""
    return passages_by_document(shared_passages(table(spark, data_dir, "documents")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the blocks of lines that occur earlier in the corpus."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and list the sequences."""
    return tokens_in_order(spark, table(spark, data_dir, "documents"))


def tokens_in_order(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write documents as token shards under the shared folder.

    The environment variable TOKENIZER_DIR names the folder of the rank file.
    """
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return write_training_order(documents, ranks, work_path(spark, "training", run_id()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of a document lies in sequences of 4096 tokens, with a checksum of its ids.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer's file.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    return pack_documents(table(spark, data_dir, "documents"), tokenizer,
                          work_path(spark, "packing", run_id()), end=2).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, with a digest of their groups.

    The environment variable TOKENIZER_DIR names the folder of the tokenizers' files.
    """
    files = [Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(table(spark, data_dir, "documents"), *files, work_path(spark, "alignment", run_id())).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))

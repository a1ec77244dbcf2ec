"""Passages that several documents share, found with a sparse suffix array.

A full suffix array has an entry for each word of the corpus. This one keeps only the
suffixes that start at positions chosen by their content. Two documents that share a
passage keep a suffix inside it at the same place, and once all suffixes are sorted
these two mostly stand side by side. So each suffix is compared with its neighbours alone,
and a match is extended word by word to the right and to the left.

Others may stand between the two if they share only the right part of the passage, and so
may the border of a partition. The order shows where this is possible. The passages in
question there are found by their digests instead, so none is missed.

Documents with equal texts share all of their words, which needs no search. One of them
stays in it for the sake of other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.llm.joins import join_groups
from libretto.llm.text import Texts, minimisers, pieces, rolling
from libretto.session import run_id, work_path

LENGTH = 50
PHRASE = 8
#: Of so many consecutive positions at least one is kept.
SPARSE = 32
KEY = ["doc_id", "version"]
MATCH = ["doc_id", "start", "end", "other_id"]
FOUND = "doc_id long, start int, end int, other_id long, passage binary"
SUFFIX = "doc_id long, position int, suffix binary, before binary"


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = Texts(piece.column("text"))
        hashes = texts.word_hashes()
        rows, at, phrases = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.uint64)]
        for i, (a, b) in enumerate(zip(texts.first, texts.first[1:], strict=False)):
            own = rolling(hashes[a:b], PHRASE)
            at.append(minimisers(own, SPARSE))
            phrases.append(own[at[-1]])
            rows.append(np.full(len(at[-1]), i))
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c).take(pa.array(np.concatenate(rows))) for c in KEY),
             pa.array(np.concatenate(at).astype(np.int32)),
             pa.array(np.concatenate(phrases).view(np.int64))], [*KEY, "position", "phrase"])


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = Texts(piece.column("text"))
        rows, at, after, before = [], [], [], []
        for i, positions in enumerate(piece.column("positions")):
            for p in positions.as_py():
                rows.append(i)
                at.append(p)
                after.append(texts.joined(i, p, p + length))
                before.append(texts.joined(i, max(0, p - SPARSE), p))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()),
             pa.array(after, pa.binary()), pa.array(before, pa.binary())],
            ["doc_id", "position", "suffix", "before"])


def common(a: list[bytes], b: list[bytes]) -> int:
    """How many words two lists have in common at their start."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _neighbours(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Matches with the nearest suffixes of other documents, and digests of open passages.

    A passage of ``length`` words is open if a suffix further away, or in another
    partition, may hold it too. Of neighbours that hold it, the outermost give its digest.
    """
    # What lies beyond a partition may share any right part.
    edge = (-1, length, None)
    previous = other = None
    waiting: list[tuple] = []
    found: list[tuple] = []

    def compare(a: tuple, b: tuple) -> tuple:
        return common(a[3], b[3]), common(a[2], b[2]), a[0]

    def settle(row: tuple, near: list[tuple], beside: list[tuple]) -> None:
        doc_id, position, suffix, before = row
        found.extend((doc_id, position - left, position + right, holder, None)
                     for left, right, holder in near if left + right >= length)
        least = length - min(len(suffix), max(right for _, right, _ in near))
        for n in range(least, min(SPARSE, len(before) + 1)):
            holder = next((x[2] for x in near if x[0] >= n and x[1] >= length - n), None)
            if holder is None or any(left < n and right >= length - n for left, right, _ in beside):
                words = b" ".join([*before[:n][::-1], *suffix[:length - n]])
                found.append((doc_id, position - n, position - n + length, holder,
                              blake2b(words, digest_size=16).digest()))

    for batch in batches:
        for row in zip(batch.column("doc_id").to_pylist(), batch.column("position").to_pylist(),
                       (x.split() for x in batch.column("suffix").to_pylist()),
                       (x.split()[::-1] for x in batch.column("before").to_pylist()), strict=True):
            near = beside = edge
            if previous is not None:
                beside = compare(previous, row)
                waiting[-1][2].append(beside)
                if previous[0] != row[0]:
                    # Suffixes of one document in a row all have this one as their next neighbour.
                    for held, nearest, adjacent in waiting:
                        settle(held, [*nearest, (*compare(held, row)[:2], row[0])], adjacent)
                    other, near, waiting = previous, beside, []
                elif other is not None:
                    near = compare(other, row)
            waiting.append((row, [near], [beside]))
            previous = row
        yield _rows(found)
        found.clear()
    if waiting:
        waiting[-1][2].append(edge)
    for held, nearest, adjacent in waiting:
        settle(held, [*nearest, edge], adjacent)
    yield _rows(found)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [()] * 5
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*MATCH, "passage"])


def shared_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Passages of at least ``length`` words that a document shares with another one.

    Returns ``doc_id, start, end, other_id``: words ``start`` to ``end`` (not included)
    also occur in the document ``other_id``. Each shared word is in a row, whatever the
    partitions. Long passages appear as several overlapping rows, and of many documents
    with one passage each names some others, not all.

    ``length`` must be at least 40 words, so that each passage holds a kept suffix.
    Null and short texts share nothing. Rows without ``doc_id`` are left out, and rows
    that repeat a ``doc_id`` are one document to each other. Other columns are ignored.
    """
    if length < SPARSE + PHRASE:
        raise ValueError(f"length must be at least {SPARSE + PHRASE}")
    spark = documents.sparkSession
    path = work_path(spark, "suffixes", run_id())
    docs = (documents.where("doc_id is not null")
            .select("doc_id", "text", F.xxhash64("text").alias("version")))
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    whole = docs.select(*KEY, F.unhex(F.sha2("text", 256)).alias("digest"), n_words.alias("end")).where(F.col("end") >= length)
    equal = (whole.groupBy("digest").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
             .where("least < most"))
    copies = join_groups(whole, equal, ["digest"]).select(
        *KEY, F.lit(0).alias("start"), "end", F.expr("if(doc_id = least, most, least)").alias("other_id")).checkpoint()
    kept = docs.mapInArrow(_positions, "doc_id long, version long, position int, phrase long")
    # A suffix whose first words occur in no other document has no match.
    recurring = (kept.groupBy("phrase").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                 .where("least < most").select("phrase"))
    positions = join_groups(kept, recurring, ["phrase"]).groupBy(KEY).agg(
        F.collect_set("position").alias("positions")).join(copies.where("doc_id > other_id"), KEY, "left_anti")
    order = ["suffix", "before", "doc_id", "position"]
    (docs.join(positions, KEY).mapInArrow(partial(_suffixes, length=length), SUFFIX)
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(partial(_neighbours, length=length), FOUND)
     .write.option("compression", "zstd").parquet(path))
    found = spark.read.schema(FOUND).parquet(path)
    still_open = found.where("passage is not null")
    held = (still_open.groupBy("passage")
            .agg(F.min(F.least("doc_id", "other_id")).alias("least"),
                 F.max(F.greatest("doc_id", "other_id")).alias("most")).where("least < most"))
    # Those with an `other_id` have their match already.
    apart = join_groups(still_open.where("other_id is null").drop("other_id"), held, ["passage"]).withColumn(
        "other_id", F.expr("if(doc_id = least, most, least)"))
    return (found.where("passage is null").select(*MATCH).unionAll(apart.select(*MATCH))
            .unionAll(copies.select(*MATCH)).distinct())


def passages_by_document(matches: DataFrame) -> DataFrame:
    """Overlapping matches merged: ``doc_id, n_shared, passages, other_ids`` per document.

    ``passages`` lists ``start, end`` in order, ``n_shared`` counts their words, and
    ``other_ids`` are the documents they were matched with.
    """
    merged = """
        aggregate(array_sort(collect_set(struct(start, end))), cast(array() as array<struct<start:int,end:int>>),
          (done, next) -> if(size(done) > 0 and next.start <= element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(named_struct(
              'start', element_at(done, -1).start, 'end', greatest(next.end, element_at(done, -1).end)))),
            concat(done, array(next))))"""
    return (matches.groupBy("doc_id").agg(F.expr(merged).alias("passages"), F.array_sort(
        F.collect_set("other_id")).alias("other_ids"))
        .select("doc_id", F.expr("aggregate(passages, 0L, (n, p) -> n + p.end - p.start)").alias("n_shared"),
                "passages", "other_ids"))

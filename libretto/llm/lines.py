"""Removal of blocks of lines that occur earlier in the corpus.

A block has two or more lines with a word. Each line with a word forms a pair with the
next such line. Every pair gets a digest, and the lines of each pair that an earlier place
already holds are removed. No repeated block is missed, whatever its length and wherever it
stands. A block also goes if its pairs occur earlier in different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.llm.joins import join_groups
from libretto.llm.text import pieces

KEY = ["doc_id", "version"]


def pairs(lines: list[str]) -> list[tuple[int, int]]:
    """First and last line of each two neighbouring lines with a word; blank ones may lie between."""
    full = [i for i, line in enumerate(lines) if line.strip()]
    return list(zip(full, full[1:], strict=False))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        rows, starts, ends, digests = [], [], [], []
        for i, text in enumerate(piece.column("text")):
            lines = (text.as_py() or "").split("\n")
            for a, b in pairs(lines):
                rows.append(i)
                starts.append(a)
                ends.append(b)
                # 128 bits of a cryptographic hash: equal digests mean equal lines.
                digests.append(blake2b("\n".join(lines[a:b + 1]).encode(), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c).take(pa.array(rows, pa.int64())) for c in KEY),
             pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
            [*KEY, "start", "end", "digest"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        kept, counts, removed = [], [], []
        for text, repeats in zip(piece.column("text"), piece.column("repeats"), strict=True):
            lines = (text.as_py() or "").split("\n")
            gone = {i for r in repeats.as_py() or () for i in range(r["start"], r["end"] + 1)}
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
            counts.append(len(lines))
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64())], ["doc_id", "text", "n_lines", "n_removed"])


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove every block of two or more lines that occurs earlier in the corpus.

    The order is that of ``doc_id``, and within a document that of its lines. Blank lines
    inside a block belong to it but don't count as its lines. A line that recurs without
    its neighbours stays. Returns ``doc_id, text, n_lines, n_removed``, one row per input
    row; ``text`` keeps the other lines as they are.

    A null text is one empty line. Rows without ``doc_id`` stay whole and take no part.
    Rows that are equal in ``doc_id`` and ``text`` keep the same lines. Other columns are
    ignored.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    without_id, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    found = docs.mapInArrow(_digests, "doc_id long, version long, start int, end int, digest binary")
    place = F.struct("doc_id", "version", "start", "end")
    first = (found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first <> last").drop("last"))
    # Of three equal lines in a row, the second pair shares a line with the first and is no repeat of it.
    later = "doc_id <> first.doc_id or version <> first.version or start > first.end"
    repeats = (join_groups(found, first, ["digest"]).where(later)
               .groupBy(KEY).agg(F.collect_set(F.struct("start", "end")).alias("repeats")))
    return (docs.join(repeats, KEY, "left").unionByName(without_id, allowMissingColumns=True)
            .mapInArrow(_without, "doc_id long, text string, n_lines long, n_removed long"))

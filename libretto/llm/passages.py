"""Removal of passages that an earlier document already holds.

Whole copies of an earlier text are set aside first, since all of their passages are
repeats. Three steps find the others without comparing documents in pairs:

1. Each document names short phrases chosen by their content, so two documents
   that share a passage name a phrase inside it. Phrases that recur in several
   documents are confirmed by grouping on their text.
2. Documents stream past Aho-Corasick automata. There is one automaton per block
   of documents, and it holds the recurring phrases of that block only, so no
   automaton grows with the corpus. It locates every occurrence of each phrase.
3. Around the located phrases, every run of ``window`` words is hashed (64 bits)
   and grouped to find the earliest document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.llm.joins import join_groups
from libretto.llm.text import Texts, minimisers, pieces, rolling, sliding

WINDOW = 50
PHRASE = 6
KEY = ["doc_id", "version"]


def _phrases(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = Texts(piece.column("text"))
        hashes = texts.word_hashes()
        rows, found = [], []
        for i, (a, b) in enumerate(zip(texts.first, texts.first[1:], strict=False)):
            if b - a >= window:
                at = minimisers(rolling(hashes[a:b], PHRASE), window - PHRASE + 1)
                own = {texts.joined(i, p, p + PHRASE) for p in at}
                found += own
                rows += [i] * len(own)
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c).take(pa.array(rows, pa.int64())) for c in KEY),
             pa.array(found, pa.binary())], [*KEY, "phrase"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        automaton = ahocorasick.Automaton()
        for phrase in set(piece.column("phrases").flatten().to_pylist()):
            automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase) + 1)
        automaton.make_automaton()
        texts = Texts(piece.column("text"))
        hashes = texts.word_hashes()
        lengths = texts.ends - texts.starts + 1
        rows, values, starts = [], [], []
        for i, (a, b) in enumerate(zip(texts.first, texts.first[1:], strict=False)):
            # Read byte by byte, so that positions are byte positions.
            line = f" {texts.joined(i).decode('latin-1')} "
            ends = np.fromiter((end - size for end, size in automaton.iter(line)), np.int64)
            at = np.searchsorted(np.cumsum(lengths[a:b]), ends, side="right")
            own = rolling(hashes[a:b], PHRASE)
            located = np.full(len(own), np.iinfo(np.uint64).max)
            located[at] = own[at]
            # A run can recur only if the phrase that its content selects does.
            width = window - PHRASE + 1
            chosen = np.flatnonzero(sliding(located, width) == sliding(own, width))
            values.append(rolling(hashes[a:b], window)[chosen])
            starts.append(chosen)
            rows.append(np.full(len(chosen), i))
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c).take(pa.array(np.concatenate(rows))) for c in KEY),
             pa.array(np.concatenate(values).view(np.int64)),
             pa.array(np.concatenate(starts).astype(np.int32))], [*KEY, "passage", "start"])


def _removed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        kept, sizes, removed = [], [], []
        for text, copy, starts in zip(piece.column("text"), piece.column("copy"),
                                      piece.column("starts"), strict=True):
            own = words = (text.as_py() or "").encode().split()
            if copy.as_py() and len(words) >= window:
                own = []
            elif starts.is_valid:
                at = starts.values.to_numpy()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                own = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            kept.append(b" ".join(own))
            sizes.append(len(words))
            removed.append(len(words) - len(own))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
             pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word in a run of ``window`` words that also starts in an earlier document.

    Earlier means a smaller ``doc_id``. Runs are judged on the input texts, not on
    what is left of them. Returns ``doc_id, text, n_words, n_removed``, one row per
    input row; ``text`` holds the kept words, one space apart.

    A null or empty text has no words. A row without ``doc_id`` is neither cut nor
    makes another row lose words. Rows that repeat a ``doc_id`` are one document to
    each other. Other columns are ignored.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    without_id, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    key = "doc_id long, version long"
    originals = (docs.groupBy("version", F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id"))
                 .select(*KEY, F.lit(False).alias("copy")))
    distinct = docs.join(originals.select(KEY), KEY)
    phrases = distinct.select(*KEY, "text").mapInArrow(partial(_phrases, window=window), f"{key}, phrase binary")
    several = [F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")]
    recurring = phrases.groupBy("phrase").agg(*several).where("earliest < latest")
    wanted = (join_groups(phrases, recurring.select("phrase"), ["phrase"])
              .groupBy(KEY).agg(F.collect_set("phrase").alias("phrases")))
    windows = docs.join(wanted, KEY).mapInArrow(
        partial(_windows, window=window), f"{key}, passage long, start int")
    first = windows.groupBy("passage").agg(*several).where("earliest < latest").drop("latest")
    repeats = (join_groups(windows, first, ["passage"]).where("earliest < doc_id")
               .groupBy(KEY).agg(F.collect_set("start").alias("starts")))
    cuts = (docs.join(originals, KEY, "left").join(repeats, KEY, "left")
            .withColumn("copy", F.coalesce("copy", F.lit(True)))
            .unionByName(without_id, allowMissingColumns=True))
    return cuts.mapInArrow(
        partial(_removed, window=window),
        "doc_id long, text string, n_words long, n_removed long")

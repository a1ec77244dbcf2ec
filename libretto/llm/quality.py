"""Quality rules whose thresholds follow from the texts themselves.

What is unusual differs between languages and sources, so each rule's limits come from
the distribution of its measure there. The distributions are kept as quantile sketches.
These can be merged, so limits for a whole language and for all documents come at no
extra cost. A source's own limits count the more, the more documents it has, and those of
its language fill up the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libretto.llm.text import BLANK, Texts, pieces, rolling
from libretto.session import shared_dir

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BLANKS = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: Measures and how far beyond the usual range a text may always be.
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.2),
    "word_length": ("word_chars / n_words", 1.0),
    "repeated_lines": ("n_dup_lines / n_lines", 0.2),
    "repeated_words": ("n_repeat_words / n_words", 0.2),
}
#: Limits lie so many times the distance between the quartiles outside of them.
REACH = 3.0
#: With so many documents a source's own limits count half.
ENOUGH = 20


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a run of three that the text holds more than once."""
    runs = rolling(hashes, 3)
    _, kind, count = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(count[kind] > 1)
    inside = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        inside[at + shift] = True
    return int(inside.sum())


def repeated_lines(text: str) -> tuple[int, int]:
    """How many lines have a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = Texts(piece.column("text"))
        hashes = texts.word_hashes()

        def per_text(chosen: np.ndarray, texts: Texts = texts) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(chosen)])[texts.offsets])

        letters = ~BLANK[texts.data] & (texts.data & 0xC0 != 0x80)
        lines = [repeated_lines(t.as_py() or "") for t in piece.column("text")]
        repeats = [repeated_words(hashes[a:b]) for a, b in zip(texts.first, texts.first[1:], strict=False)]
        columns = [np.diff(texts.first), per_text(letters), per_text(SYMBOLS[texts.data]),
                   [n for _, n in lines], repeats, [n for n, _ in lines]]
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c) for c in ("doc_id", "lang", "source")),
             *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "lang", "source", *COUNTS])


def _counted(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "lang", "source", "text").mapInArrow(
        _counts, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Texts that no distribution needs to judge: short ones and mostly repeated ones."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _limits(counts: DataFrame) -> DataFrame:
    """The lowest and highest usual value of each measure, per language and source."""
    sketches = counts.where(~base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.expr(measure)).alias(name) for name, (measure, _) in MEASURES.items()])

    def merged() -> list[Column]:
        return [F.kll_merge_agg_double(name).alias(f"wide_{name}") for name in MEASURES]

    overall = sketches.agg(F.count("*").alias("n_groups"), *merged()).first()
    languages = sketches.groupBy("lang").agg(F.sum("n").alias("wide_n"), *merged())
    both = sketches.join(languages.withColumnRenamed("lang", "wide_lang"),
                         F.col("lang").eqNullSafe(F.col("wide_lang")))
    own, wide = (F.col(n) / (F.col(n) + ENOUGH) for n in ("n", "wide_n"))
    limits = []
    for name, (_, slack) in MEASURES.items():
        shares = [(F.col(name), own), (F.col(f"wide_{name}"), (1 - own) * wide),
                  (F.lit(overall[f"wide_{name}"]) if overall.n_groups else F.col(name), (1 - own) * (1 - wide))]
        low, high = (sum(share * F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for sketch, share in shares)
                     for q in (0.25, 0.75))
        limits += [(low - REACH * (high - low) - slack).alias(f"least_{name}"),
                   (high + REACH * (high - low) + slack).alias(f"most_{name}")]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Count what makes a text poor, and keep the texts that are usual where they come from.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``, one row per input row.
    Words are separated by ASCII blanks. ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words in runs
    of three that occur twice or more. A text fails outright with under 50 words or if over
    half of its words are such repeats. The others are kept if every measure is within the
    limits of their language and source.

    A null text is empty. Null languages and sources are groups of their own. Repeated rows
    are judged one by one, and other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    counts = _counted(documents).checkpoint()
    usual = " and ".join(f"{measure} between least_{name} and most_{name}"
                         for name, (measure, _) in MEASURES.items())
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    failed = base_failed()
    return (counts.join(_limits(counts), same, "left").select(
        "doc_id", *COUNTS[:-1], failed.alias("base_failed"),
        F.when(failed, False).otherwise(F.coalesce(F.expr(usual), F.lit(False))).alias("kept"), COUNTS[-1]))

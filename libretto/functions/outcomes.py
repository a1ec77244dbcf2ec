"""Predicates over a sign-up's outcome flags.

Flags are 0/1 integers that may be NULL, and a NULL flag never counts as 1.
The predicates are plain comparisons: where a flag is NULL they are NULL,
which ``where``, ``count_if`` and ``when`` all treat as false. Plain
comparisons, unlike wrapped ones, are pushed down to the Parquet scan.
Use ``is_one`` where a definite TRUE/FALSE value is stored or negated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one(name: str) -> Column:
    """TRUE when the flag is 1, FALSE otherwise (NULL included)."""
    return F.coalesce(F.col(name) == 1, F.lit(False))


def graded_pass() -> Column:
    """Passed with a recorded grade."""
    return (F.col("passed") == 1) & F.col("grade").isNotNull()


def attempt() -> Column:
    """The student sat the exam: passed or failed, graded or not."""
    return (F.col("passed") == 1) | (F.col("failed") == 1)


def failure() -> Column:
    return F.col("failed") == 1

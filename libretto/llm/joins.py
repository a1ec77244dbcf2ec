"""A join that stays even when one key is very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Inner-join ``rows`` to ``groups``, which has at most one row per key.

    Adaptive execution splits the rows of a very common key over several tasks, but only
    if both sides were shuffled for the join itself. ``groups`` mostly comes from a
    grouping by the same keys, and Spark would reuse that shuffle. One more key, made from
    the others, calls for a shuffle of its own.
    """
    half = F.pmod(F.xxhash64(*keys), F.lit(2))
    return (rows.withColumn("_half", half).join(groups.withColumn("_half", half), [*keys, "_half"])
            .drop("_half"))

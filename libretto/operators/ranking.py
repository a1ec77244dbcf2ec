"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group under ``order``, numbered 1..k.

    ``order`` must be a total order within a group (end it with a unique
    column) so the rows kept at the cut are deterministic. The filter on
    ``row_number`` lets Spark plan a partial top-k (``WindowGroupLimit``) before
    the shuffle, so a very large group sends at most ``k`` rows per task.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= k))

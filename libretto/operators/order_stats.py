"""Exact nearest-rank quantiles per group without sorting whole groups.

A window ordered within a group sorts the entire group in one task, which
does not survive a group holding a large share of all rows. So equal values
are counted first, and the values of each group are dealt to slices between
approximate quantiles. Exact counts per slice tell which one holds the wanted
rank, and only the values in that slice are ordered. The approximate quantiles
decide how large the slices are, never which value is found.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 200


def nearest_rank(df: DataFrame, by: Sequence[str], value: str, num: int, den: int,
                 slices: int = SLICES) -> DataFrame:
    """Per group, the smallest ``value`` v with ``count(value <= v) >= n * num / den``.

    Returns the group columns and ``value``. NULL values are ignored; NULL
    group keys form their own group.
    """
    keys = [f"_g{i}" for i in range(len(by))]

    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(and_, [a[k].eqNullSafe(b[f"{k}_"]) for k in keys])

    def renamed(frame: DataFrame) -> DataFrame:
        return frame.withColumnsRenamed({k: f"{k}_" for k in keys})

    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*[F.col(b).alias(k) for b, k in zip(by, keys, strict=True)],
                        F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
    cuts = renamed(counted.groupBy(*keys).agg(F.percentile_approx(
        "_value", [i / slices for i in range(1, slices)], 10 * slices).alias("_cuts")))
    sliced = (counted.join(cuts, same(counted, cuts))
              .select(*keys, "_value", "_n", F.size(F.filter(
                  "_cuts", lambda cut: cut < F.col("_value"))).alias("_slice")))
    group = Window.partitionBy(*keys)
    # At most `slices` rows per group.
    totals = (sliced.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_in"))
              .withColumn("_upto", F.sum("_in").over(group.orderBy("_slice")))
              .withColumn("_rank", F.call_function(
                  "div", F.sum("_in").over(group) * num + (den - 1), F.lit(den)))
              .where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_in") < F.col("_rank")))
              .select(*keys, F.col("_slice").alias("_wanted"),
                      (F.col("_rank") - F.col("_upto") + F.col("_in")).alias("_place")))
    totals = renamed(totals)
    return (sliced.join(totals, same(sliced, totals) & (F.col("_slice") == F.col("_wanted")))
            .withColumn("_upto", F.sum("_n").over(group.orderBy("_value")))
            .where((F.col("_upto") >= F.col("_place")) & (F.col("_upto") - F.col("_n") < F.col("_place")))
            .select(*[F.col(k).alias(b) for b, k in zip(by, keys, strict=True)],
                    F.col("_value").alias(value)))

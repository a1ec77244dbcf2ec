"""Exact nearest-rank quantiles, checked by brute force on made-up values."""

from __future__ import annotations

import math
import random

import pytest

from libretto.operators.order_stats import nearest_rank


@pytest.mark.parametrize("slices", [2, 200])
@pytest.mark.parametrize("num,den", [(1, 2), (1, 4), (3, 4), (1, 1)])
def test_nearest_rank_matches_sorting(spark, num, den, slices):
    rng = random.Random(7)
    # made-up values: one large group, a NULL group,
    # a one-row group, many ties, and NULL values that are ignored
    rows = ([("big", float(rng.randint(0, 300))) for _ in range(30000)]
            + [(None, float(rng.randint(0, 50))) for _ in range(500)]
            + [("ties", 7.0)] * 20000 + [("ties", float(i)) for i in range(20)]
            + [("one", 4.5), ("one", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in nearest_rank(df, ["g"], "v", num, den, slices=slices).collect()}
    expected = {}
    for group in {r[0] for r in rows}:
        values = sorted(v for g, v in rows if g == group and v is not None)
        expected[group] = values[math.ceil(len(values) * num / den) - 1]
    assert got == expected

"""Source mixing: the proportions of every prefix."""

import heapq
import random
from collections import Counter

import pytest

from libretto.llm.mixing import balanced_weights, earliest_deadline_first, mix_sources

SCHEMA = "doc_id long, source string, position long, document string"


def test_each_prefix_follows_the_weights(spark):
    sizes = {"hot": 900, "a": 200, "b": 77, None: 30, "": 5, "=": 1}
    rows = [(i, s, 7, "x") for s, n in sizes.items() for i in range(n)] + [(None, "a", None, None)] * 2
    weights = {"hot": 3.0, "a": 2.0, "b": 2.5, None: 0.7, "": 1.0, "=": 0.01}
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        list(weights.items()), "source string, weight double"))
    found = sorted(mixed.collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(len(found)))
    total, seen = sum(weights.values()), Counter()
    for t, row in enumerate(found, 1):
        seen[row.document.source] += 1
        assert all(abs(seen[s] - t * w / total) < 1 for s, w in weights.items())
    once = Counter(tuple(r.document) for r in found if r.epoch == 0)
    assert once == Counter(rows)
    for s, n in {**sizes, "a": 202}.items():
        used = Counter((r.document.doc_id, r.epoch) for r in found if r.document.source == s)
        assert max(e for _, e in used) == (seen[s] - 1) // n


def test_schedule_matches_a_queue(spark):
    rng = random.Random(4)
    blocks = [(f"s{i % 7}", i, r := rng.randrange(50), r + rng.randint(1, 30)) for i in range(45)]
    waiting, expected = [], []
    for slot in range(70):
        for origin, block, release, deadline in blocks:
            if release == slot:
                heapq.heappush(waiting, (deadline, origin, block))
        expected.append((slot, *(heapq.heappop(waiting)[1:] if waiting else (None, None))))
    found = earliest_deadline_first(spark.createDataFrame(
        blocks, "origin string, block long, release long, deadline long"), 70).collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("slots", [10, 64, 300])
def test_prefixes_stay_within_a_block(spark, slots):
    sizes = {"a": 1500, "b": 700, "c": 333, **{f"small{i}": 1 + i % 9 for i in range(60)}}
    rows = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    found = sorted(mix_sources(rows, balanced_weights(rows, 0.9), slots).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(len(found)))
    assert {tuple(r.document) for r in found} == {(i, s) for s, n in sizes.items() for i in range(n)}
    block, total, seen = -(-len(found) // slots), sum(n ** 0.9 for n in sizes.values()), Counter()
    assert block > 1
    for t, row in enumerate(found, 1):
        seen[row.document.source] += 1
        assert all(abs(seen[s] - t * n ** 0.9 / total) < block for s, n in sizes.items())


def test_sources_without_weight_are_left_out(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "doc_id long, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", None), ("d", 5.0)],
                                    "source string, weight double")
    assert {r.document.doc_id for r in mix_sources(rows, weights).collect()} == {1}


def test_very_small_source_is_not_inflated(spark):
    sizes = {"a": 30000, "b": 20000, "tiny": 2}
    rows = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)],
                                 "doc_id long, source string")
    found = sorted(mix_sources(rows, balanced_weights(rows, 0.9)).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(len(found)))
    total, seen = sum(n ** 0.9 for n in sizes.values()), Counter()
    for t, row in enumerate(found, 1):
        seen[row.document.source] += 1
        assert all(abs(seen[s] - t * n ** 0.9 / total) < 1 for s, n in sizes.items())


def test_thousands_of_sources(spark):
    rows = spark.createDataFrame([(i, str(i % 3000)) for i in range(4500)], "doc_id long, source string")
    found = mix_sources(rows, balanced_weights(rows, 1)).collect()
    assert sorted(r.position for r in found) == list(range(len(found)))
    assert {r.document.doc_id for r in found} == set(range(4500))


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, source string")
    assert mix_sources(rows, balanced_weights(rows, 0.5)).collect() == []

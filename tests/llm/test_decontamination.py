"""Benchmark search against exact containment of every pair."""

import random
import re

from libretto.llm import decontamination
from libretto.llm.decontamination import find_benchmark_items

DOCS = "doc_id long, text string, item_id string, containment string"


def shingles(text):
    words = re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", " ", text or "").lower().split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_finds_what_all_pairs_hold(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 4000)
    rng = random.Random(5)

    def words(n):
        return [rng.choice(["ü", "A", "b", "zz"]) + str(rng.randrange(3000)) for _ in range(n)]

    items = [(i, " ".join(words(n))) for i, n in enumerate([1, 4, 5, 6, 9, 14, 20, 33, 59, 150, 700] * 3)]
    items += [(50, None), (51, ""), (None, items[8][1]), (3, items[3][1])]
    rows = [(None, items[7][1], "x", "x"), (900, None, "x", "x"), (901, " ", "x", "x"),
            (902, re.sub("[a-z]", lambda m: m[0].upper(), items[1][1]), "x", "x"), (903, "word", "x", "x")]
    for i in range(120):
        text = words(rng.choice([0, 3, 60, 900, 9000]))
        for _ in range(rng.randrange(3)):
            own = rng.choice(items)[1]
            own = (own or "").replace(" ", rng.choice([" ", ", ", "\n"])).split(" ")
            if rng.random() < 0.3 and len(own) > 30:
                own[rng.randrange(len(own))] = "edited"
            at = rng.randint(0, len(text))
            text[at:at] = own[:rng.choice([len(own), len(own), len(own) // 2])]
        rows.append((i, " ".join(text), "x", "x"))
    rows += rows[-3:]
    expected = []
    for doc_id, text, *_ in rows:
        have = shingles(text)
        for item_id, item in items:
            own = shingles(item)
            if own and len(own & have) >= 0.8 * len(own):
                expected.append((doc_id, item_id, len(own & have) / len(own)))
    found = find_benchmark_items(spark.createDataFrame(rows, DOCS),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert len(expected) > 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items).collect() == []
    assert find_benchmark_items(docs.limit(0), docs.toDF("item_id", "text")).collect() == []

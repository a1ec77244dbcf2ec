"""Shared passages against planted ones and a direct check of each match."""

import random

import pytest

from libretto.llm.suffixes import passages_by_document, shared_passages

SCHEMA = "doc_id long, text string, start string, suffix string"


def test_finds_planted_passages_and_nothing_else(spark):
    rng = random.Random(8)

    def words(n):
        return [rng.choice("éabcdef") + str(rng.randrange(5000)) for _ in range(n)]

    passages = [words(n) for n in (49, 50, 51, 60, 80, 300)]
    rows, held = [(None, " ".join(passages[5]), "x", "x"), (900, None, "x", "x"), (901, "", "x", "x")], {}
    for i in range(150):
        text, at = words(rng.randint(0, 200)), rng.randrange(8)
        if at < len(passages):
            held[i] = passages[at]
            text += [*passages[at], *words(rng.randint(0, 200))]
        rows.append((i, " ".join(text), "x", "x"))
    rows += rows[-2:] + [(1000 + i, rows[-1][1], "x", "x") for i in range(30)]
    texts = {r[0]: (r[1] or "").split() for r in rows}
    held |= {i: t for i, t in texts.items() if t == texts[149]}
    # Many partitions, so that neighbours are often apart.
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = shared_passages(spark.createDataFrame(rows, SCHEMA)).cache()
        matches, by_document = found.collect(), passages_by_document(found).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for m in matches:
        own = " ".join(texts[m.doc_id][m.start:m.end])
        assert m.end - m.start >= 50 and m.doc_id != m.other_id
        assert f" {own} " in f" {' '.join(texts[m.other_id])} "
    merged = {r.doc_id: r for r in by_document}
    assert set(merged) == {i for i, p in held.items() if len(p) >= 50}
    for i, r in merged.items():
        assert r.n_shared == len(held[i]) and len(r.passages) == 1


def assert_all_shared_words_found(spark, texts, partitions):
    """Compare with every run of 50 words in every text."""
    words, holders = {i: t.split() for i, t in texts.items()}, {}
    for i, own in words.items():
        for a in range(len(own) - 49):
            holders.setdefault(tuple(own[a:a + 50]), set()).add(i)
    expected = {(i, a + k) for i, own in words.items() for a in range(len(own) - 49)
                if len(holders[tuple(own[a:a + 50])]) > 1 for k in range(50)}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for m in found:
        own = " ".join(words[m.doc_id][m.start:m.end])
        assert m.doc_id != m.other_id and f" {own} " in f" {' '.join(words[m.other_id])} "
    assert {(m.doc_id, k) for m in found for k in range(m.start, m.end)} == expected
    assert expected


def test_common_phrase_at_the_end_of_a_shared_passage(spark):
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    texts = {}
    for own in (10, 12, 15, 20, 25, 30) * 3:
        phrase, passage = words(40), words(own)
        for i in range(20):
            start = passage if i % 7 == 0 else words(own)
            texts[len(texts)] = " ".join([*words(20), *start, *phrase, *words(30)])
    assert_all_shared_words_found(spark, texts, 8)


def test_texts_that_repeat_themselves_over_many_partitions(spark):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    texts = {}
    for i in range(30):
        passage = words(50)
        texts[i] = " ".join(passage)
        texts[100 + i] = " ".join(w for _ in range(30) for w in [*passage, *words(40)])
    assert_all_shared_words_found(spark, texts, 16)


def test_short_lengths_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shared_passages(empty).collect() == []
    with pytest.raises(ValueError, match="at least 40"):
        shared_passages(empty, length=20)

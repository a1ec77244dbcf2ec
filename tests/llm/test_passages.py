"""Passage removal against a direct search over every window."""

import random

import pytest

from libretto.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, phrase string"


def brute_force(rows, window):
    first = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                run = tuple(words[i:i + window])
                first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        gone = {j for i in range(len(words) - window + 1) if doc_id is not None
                and first[tuple(words[i:i + window])] < doc_id for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, kept, len(words), len(gone)))
    return out


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("window,vocabulary", [(50, 400), (12, 3)])
def test_matches_direct_search(spark, window, vocabulary):
    rng = random.Random(window)

    def words(n):
        return [rng.choice("éabcdefghij") * rng.randint(1, 3) + str(rng.randrange(vocabulary))
                for _ in range(n)]

    shared = [words(n) for n in (window - 1, window, window + 1, 3 * window)]
    rows = [(None, " ".join(shared[3]), "x"), (900, None, None), (901, "", "x"), (902, " \t\n", "x"),
            (903, "one word", "x"), (3, " ".join(words(4000) + shared[1]), "x")]
    for i in range(60):
        text = words(rng.randint(0, 80))
        for passage in rng.sample(shared, 2):
            at = rng.randint(0, len(text))
            text[at:at] = passage
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text), "x"))
    rows += rows[-3:] + [(100 + i, rows[-1][1], "x") for i in range(40)]
    rng.shuffle(rows)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert ordered(found) == ordered(brute_force(rows, window))
    assert sum(r.n_removed for r in found) > 1000


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []

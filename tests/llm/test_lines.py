"""Line removal against a direct walk through all lines, and planted blocks by length."""

import random

import pytest

from libretto.llm.lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, lines string, start string"


def test_matches_direct_walk(spark):
    rng = random.Random(9)
    blocks = [[f"bloc é {b} line {i}" for i in range(rng.randint(2, 20))] for b in range(9)]
    blocks[0][1:1] = ["", " "]
    rows = [(None, "\n".join(blocks[0]), "x", "x"), (900, None, "x", "x"), (901, "", "x", "x"),
            (902, "\n\n \n", "x", "x"), (903, "\n\n \n", "x", "x"), (904, "a\na\na", "x", "x"),
            (905, "b\nb\nb\nb\nb", "x", "x")]
    for i in range(80):
        lines = [f"own {rng.random()}" for _ in range(rng.randrange(12))]
        for block in rng.sample(blocks, rng.randrange(3)):
            at = rng.randint(0, len(lines))
            lines[at:at] = block
        rows.append((i, "\n".join(lines), "x", "x"))
    rows += rows[-2:] + [(1000 + i, rows[-1][1], "x", "x") for i in range(30)]
    seen, expected, removed = {}, [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        lines, gone = (text or "").split("\n"), set()
        full = [i for i, line in enumerate(lines) if line.strip()] if doc_id is not None else []
        for a, b in zip(full, full[1:], strict=False):
            owner, end = seen.setdefault("\n".join(lines[a:b + 1]), (doc_id, b))
            if owner != doc_id or a > end:
                gone |= set(range(a, b + 1))
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        expected.append((doc_id, kept, len(lines), len(gone)))
        removed += len(gone)
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert removed > 300
    kept = {r.doc_id: r.text for r in found}
    assert kept[904] == "a\na\na" and kept[905] == "b\nb"


@pytest.mark.parametrize("length", [2, 3, 5, 10, 20])
def test_removes_every_planted_block(spark, length):
    rows, own = [], {}
    for i in range(60):
        block = [f"block {i} line {k}" for k in range(length)]
        for doc_id in (i, 100 + i):
            before, after = ([f"own {doc_id} {side} {k}" for k in range(1 + i % 4)] for side in "ab")
            rows.append((doc_id, "\n".join([*before, *block, *after]), "x", "x"))
            own[doc_id] = "\n".join([*before, *(block if doc_id < 100 else []), *after])
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == own


def test_single_lines_stay(spark):
    rows = [(i, f"own {i}\n\nshared\n\nmore {i}", "x", "x") for i in range(5)]
    assert {r.n_removed for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []

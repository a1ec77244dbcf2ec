"""Packing: every token in its place, little padding, and the tightest fit."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from libretto.llm.packing import OpenWindows, best_fit, pack_documents

SCHEMA = "doc_id long, text string, tokens string, sequence_id long"


@pytest.fixture(scope="module")
def tokenizer() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()


def check(rows, result, tokenizer, length) -> dict:
    """Compare each document with its own tokenizing; returns how full each sequence is."""
    plain = Tokenizer.from_buffer(tokenizer)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in result:
        documents[r.doc_id].append((r.start, r.length, r.doc_tokens, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, copies in Counter(r[0] for r in rows).items():
        text = next(r[1] for r in rows if r[0] == doc_id)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected = [(a, len(ids[a:a + length]), len(ids), ids[a:a + length]) for a in range(0, len(ids), length)]
        assert sorted(documents.pop(doc_id)) == sorted(expected * copies)
    assert not documents
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return {s: sum(n for _, n in places) for s, places in sequences.items()}


def test_every_token_lies_in_one_place(spark, tokenizer):
    draw = random.Random(3)
    words = ["Tree", "tree,", "naïve", "J̌", "日本。", "don't", "3.5", "<|endoftext|>", "x\ny", "..", "\x1c", "ΑΣ."]
    # Made-up texts, some of them longer than a sequence.
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 20, 90]))), "x", 7) for i in range(400)]
    rows += [(500, None, None, None), (501, "", "", 0), (502, " \n\t ", "", 0), rows[7], rows[7],
             (None, "no id", "", 1), (503, "long " * 300_000, "", 1)]
    result = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), tokenizer,
                            f"{spark.sparkContext.getCheckpointDir()}/packing-places", end=2, length=64).collect()
    filled = check(rows, result, tokenizer, 64)
    # All but a few sequences are full, though seven tasks packed them.
    assert len(filled) <= -(-sum(filled.values()) // 64) + 2


def test_empty_table(spark, tokenizer):
    rows = spark.createDataFrame([], "doc_id long, text string")
    path = f"{spark.sparkContext.getCheckpointDir()}/packing-empty"
    assert pack_documents(rows, tokenizer, path, end=2).collect() == []


def test_tightest_window_is_found():
    draw, tree, rooms = random.Random(5), OpenWindows(100), {}
    for window in range(3000):
        if draw.random() < 0.55:
            rooms[window] = draw.randint(1, 100)
            tree.put(window, rooms[window])
        else:
            size = draw.randint(1, 100)
            least = min((r for r in rooms.values() if r >= size), default=None)
            found = tree.take(size)
            assert (found and found[1]) == least
            if found:
                assert rooms.pop(found[0]) == least


def test_best_fit_equals_a_plain_search():
    draw = random.Random(9)
    sizes = np.array([draw.randint(1, 50) for _ in range(500)])
    windows, offsets = best_fit(sizes, 50)
    rooms = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(50)
            fitting = [len(rooms) - 1]
        rooms[min(fitting, key=rooms.__getitem__)] -= size
    assert sorted(50 - np.bincount(windows, sizes)) == sorted(rooms)
    assert (offsets + sizes <= 50).all()

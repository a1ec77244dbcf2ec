"""The conversation trie against one built turn by turn."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from libretto.llm.conversations import conversation_trie, ends_digests

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def plain_trie(rows, others=()) -> Counter:
    """All nodes of the trie by comparing every conversation's first turns."""
    turns = defaultdict(list)
    for c in others:
        turns[c] = []
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(turns):
        path = tuple((role, text) for _, _, role, text in sorted(turns[conv_id]))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv_id, d == len(path)))
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * words
    return Counter((convs[0][0], len(path), members[path[:-1]][0][0] if path else None, len(convs), children[path],
                    leaves[path], saved[path],
                    sha256(",".join(str(c) for c, end in convs if end).encode()).hexdigest())
                   for path, convs in members.items())


def found_trie(spark, rows, others=None, **options) -> Counter:
    more = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA), more, **options)
    nodes = trie.nodes.join(ends_digests(trie.ends), "node", "left").fillna(sha256(b"").hexdigest(), ["ends_sha256"])
    return Counter(map(tuple, nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                           "saved_tokens", "ends_sha256").collect()))


@pytest.mark.parametrize("height", [2, 3, 16])
def test_equals_a_trie_built_turn_by_turn(spark, height):
    draw = random.Random(height)
    # Made-up turns, few enough for conversations to share long openings.
    rows = [(c, t, draw.choice(["user", "user", "assistant"]), draw.choice(["hello", "hello", "hello  you\n", ""]),
             "x", None) for c in range(120) for t in range(draw.choice([1, 2, 4, 9, 20]))]
    rows += [(200, t, "user", f"turn {t % 3}", None, None) for t in range(70)]
    rows += [(c, t, r, x, None, None) for c in (201, 202) for t, r, x in [
        (None, "user", "first"), (1, None, "a b"), (1, None, "a b"), (1, "", None), (2, None, None)]]
    rows += [(None, 1, "user", "no conversation", None, None)] * 3
    rows += [(203, 1, "ab", "c", None, None), (204, 1, "a", "bc", None, None), (205, 1, "user", "w " * 500_000, None, None)]
    others = [3, 300, 301, None]
    assert found_trie(spark, rows, others, height=height) == plain_trie(rows, [300, 301])


def test_without_conversations(spark):
    assert not found_trie(spark, [])
    assert found_trie(spark, [], [7]) == plain_trie([], [7])

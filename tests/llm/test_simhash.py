"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from libretto.llm.components import connected_components
from libretto.llm.simhash import fingerprint, simhash_groups, trie_self_join


def reach(nodes, linked):
    """The least node that each one can reach, by repeated search."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 300, 70_000):
        text = " ".join(rng.choice(["É", "Ab", "cd", "XYZ", "q\n"]) + str(rng.randrange(9))
                        for _ in range(n))
        assert fingerprint(text) == slow_fingerprint(text)
    assert fingerprint(None) == 0


def test_trie_join_matches_all_pairs():
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)}
    for v in list(values)[:150]:
        for _ in range(rng.randrange(4)):
            v ^= sum(1 << k for k in rng.sample(range(64), rng.randint(1, 5)))
            values.add(v)
    values = np.array(sorted(values), dtype=np.uint64)
    for shared in (1, 12):
        found = trie_self_join(values, shared, 4)
        near = [(i, j) for i in range(len(values)) for j in range(i)
                if int(values[i] ^ values[j]).bit_count() <= 4
                and values[i] >> np.uint64(64 - shared) == values[j] >> np.uint64(64 - shared)]
        assert len(near) > 50
        assert found.tolist() == list(reach(range(len(values)), near).values())


def test_components_of_long_paths(spark):
    rng = random.Random(3)
    order = rng.sample(range(-500, 500), 400)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False) if (a + b) % 17] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = reach({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found} == {
        n: root for n, root in expected.items() if n != root}


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(None, "alone without id", 1), (80, None, 1), (70, "", 1), (71, " \n", 1), (5, "word", 1)]
    for i in range(100, 130):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 40, 400]))]
        for j in range(rng.randrange(6)):
            rows.append((i + 100 * j, " ".join(words), 1))
            words[rng.randrange(len(words))] = "changed"
    rows += rows[-2:] + [(2000 + i, rows[-1][1], 1) for i in range(30)]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, component int"))
    prints = [slow_fingerprint(r[1]) for r in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i)
            if (prints[i] ^ prints[j]).bit_count() <= 4]
    root, least = reach(range(len(rows)), near), {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root[i]] = min(r[0], least.get(root[i], r[0]))
    expected = [(r[0], f"{prints[i]:016x}", least.get(root[i])) for i, r in enumerate(rows)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert len(set(root.values())) < len(rows) - 40


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []

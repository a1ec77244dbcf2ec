"""Near-duplicate documents: texts whose SimHash fingerprints differ in few bits.

Equal fingerprints are merged first, so a group of copies is one row from then
on, however large it is. Of two fingerprints that differ in at most ``distance``
bits, cut into ``distance + 1`` blocks, at least one block is equal. Each task gets
the fingerprints that agree in one block and joins their binary trie with itself:
it walks down pairs of nodes together, adds up the bits in which they differ, and
drops a pair once the sum exceeds the distance. Links leave the task as one row per
fingerprint, not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.llm.components import connected_components
from libretto.llm.text import pieces
from libretto.session import shared_dir

SHINGLE = 4
DISTANCE = 4
SEED = 42
ROWS = 1 << 16
PAIRS = 1 << 18
#: The bits of a byte, each in a byte of its own.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(begins), ROWS):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in
                           zip(begins[at:at + ROWS], ends[at:at + ROWS], strict=True)], ">u8")
        bits = SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        total += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(begins)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = [fingerprint(text.as_py(), shingle) for text in piece.column("text")]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
            ["doc_id", "fingerprint"])


class Forest:
    """Groups of linked positions; each group is named by its least position."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def trie_self_join(values: np.ndarray, shared: int, distance: int) -> np.ndarray:
    """For each value the position of the least one that it is linked to.

    ``values`` are distinct and ascending. Only those that agree in their first
    ``shared`` bits are compared. A node of the trie is a range of positions.
    """
    forest = Forest(len(values))
    heads = values >> np.uint64(64 - shared)
    low = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
    high = np.append(low[1:], len(values))
    depth_first = [(63 - shared, np.stack([low, high, low, high, np.zeros_like(low)]))]

    def cut(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        above = ((values[low] >> np.uint64(bit)) | np.uint64(1)) << np.uint64(bit)
        return np.clip(np.searchsorted(values, above), low, high)

    while depth_first:
        bit, nodes = depth_first.pop()
        if nodes.shape[1] > PAIRS:
            half = nodes.shape[1] // 2
            depth_first += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, a_end, b, b_end, differ = nodes
        # Two single leaves need no further steps: count their differing bits at once.
        leaf = (a != b) & (a_end - a == 1) & (b_end - b == 1)
        near = np.bitwise_count(values[a[leaf]] ^ values[b[leaf]]) <= distance
        forest.link(a[leaf][near], b[leaf][near])
        a, a_end, b, b_end, differ = nodes[:, ~leaf & ((a != b) | (a_end - a > 1))]
        if not len(a):
            continue
        a_cut, b_cut, other = cut(a, a_end, bit), cut(b, b_end, bit), a != b
        below = np.concatenate([
            np.stack([a, a_cut, b, b_cut, differ]),
            np.stack([a_cut, a_end, b_cut, b_end, differ]),
            np.stack([a, a_cut, b_cut, b_end, differ + 1]),
            np.stack([a_cut, a_end, b, b_cut, differ + 1])[:, other]], axis=1)
        below = below[:, (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= distance)]
        if below.shape[1]:
            depth_first.append((bit - 1, below))
    return forest.root


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    width = 64 // (distance + 1)
    head = np.uint64(64 - width)

    def joined(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for turn in np.unique(rows[0]):
            values = np.unique(rows[1][rows[0] == turn])
            root = trie_self_join(values, width, distance)
            linked = root != np.arange(len(values))
            back = (values >> turn) | (values << (np.uint64(64) - turn)) if turn else values
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[linked].view(np.int64)), pa.array(back[root[linked]].view(np.int64))],
                ["a", "b"])

    held = np.zeros((2, 0), dtype=np.uint64)
    for batch in batches:
        held = np.concatenate([held, np.stack(
            [batch.column(c).to_numpy().astype(np.int64).view(np.uint64)
             for c in ("turn", "turned")])], axis=1)
        # The last group may go on in the next batch.
        last = (held[0] == held[0][-1]) & (held[1] >> head == held[1][-1] >> head)
        whole = held.shape[1] - int(last.sum())
        if whole >= ROWS:
            yield from joined(held[:, :whole])
            held = held[:, whole:]
    yield from joined(held)


def simhash_groups(documents: DataFrame, shingle: int = SHINGLE,
                   distance: int = DISTANCE) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it is in.

    Words are lower-cased (A-Z only) and taken in runs of ``shingle``, repeats
    included. A bit of the fingerprint is 1 if it is set in over half of the runs'
    XXH64 hashes. Returns ``doc_id, fingerprint, component_id``, one row per input
    row: 16 hexadecimal digits, and the least ``doc_id`` that can be reached over
    links of at most ``distance`` bits.

    A null or empty text has the fingerprint 0 and is linked like any other. Rows
    without ``doc_id`` link others but never name a group; ``component_id`` is null
    if the whole group has no ``doc_id``. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    marked = documents.select("doc_id", "text").mapInArrow(
        partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    width = 64 // (distance + 1)
    turned = F.explode(F.array(*[
        F.struct(F.lit(n).cast("long").alias("turn"), F.expr(
            f"shiftleft(fingerprint, {n}) | shiftrightunsigned(fingerprint, {64 - n})"
            if n else "fingerprint").alias("turned"))
        for n in range(0, (distance + 1) * width, width)]))
    links = (distinct.select(turned.alias("t")).select("t.*")
             .withColumn("head", F.expr(f"shiftrightunsigned(turned, {64 - width})"))
             .repartition("turn", "head").sortWithinPartitions("turn", "head")
             .mapInArrow(partial(_links, distance=distance), "a long, b long"))
    groups = (distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"),
                            "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    names = groups.join(named, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")

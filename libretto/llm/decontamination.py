"""Search for short benchmark items inside documents of any length.

A whole document is far larger than a test item, so their MinHash signatures would
hardly ever agree. Items are therefore partitioned by size, in powers of two, and each
partition sees a document as stretches of twice its own size. Signatures are computed
once for the smallest stretches and combined for the larger ones. A stretch that
shares any signature value with an item makes the document a candidate, which is then
checked by the item's exact word shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.llm.text import Texts, pieces, rolling

SHINGLE = 5
CONTAINMENT = 0.8
#: Signature values. The least similar stretch that still holds 80 % of an item shares
#: 19 % of all shingles with it, and is missed with a chance of 0.81 ** 48 = 0.00004.
HASHES = 48
BLOCK_CHARS = 4 << 20
#: Case and ASCII punctuation don't count.
FOLD = np.array([ord(c) if (c := chr(b).lower()).isalnum() or b > 127 else 32
                 for b in range(128)] + list(range(128, 256)), dtype=np.uint8)
FACTORS = np.random.default_rng(7).integers(1 << 31, size=HASHES, dtype=np.uint32) * 2 + 1


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts, and how many each text has."""
    hashes, words = texts.word_hashes(), np.diff(texts.first)
    values = np.zeros(len(hashes), dtype=np.uint64)
    whole = rolling(hashes, SHINGLE)
    values[:len(whole)] = whole
    counts = np.where(words >= SHINGLE, words - SHINGLE + 1, np.minimum(words, 1))
    for i in np.flatnonzero((words > 0) & (words < SHINGLE)):
        values[texts.first[i]] = rolling(hashes[texts.first[i]:texts.first[i + 1]], words[i])[0]
    inside = np.arange(len(values)) - np.repeat(texts.first[:-1], words)
    return (values[inside < np.repeat(counts, words)] >> np.uint64(32)).astype(np.uint32), counts


def _blocks(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` start if none may reach into the next text; blocks per text."""
    blocks = -(-counts // size)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(np.cumsum(counts) - counts, blocks) + number * size, blocks


class Items:
    """Test items by size, with the signature values that lead to them."""

    def __init__(self, rows: list[tuple[int | None, str]]):
        texts = Texts(pa.array([text for _, text in rows], pa.string()), FOLD)
        values, counts = _shingles(texts)
        begins = np.cumsum(counts) - counts
        self.ids, self.shingles = [], []
        self.found: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i in np.flatnonzero(counts):
            words = texts.joined(i).split()
            self.shingles.append({b" %s " % b" ".join(words[j:j + SHINGLE]) for j in range(counts[i])})
            own = values[begins[i]:begins[i] + counts[i]]
            size = 1 << (len(self.shingles[-1]) - 1).bit_length()
            for k, least in enumerate((own[:, None] * FACTORS).min(axis=0).tolist()):
                self.found[size][k << 32 | least].append(len(self.ids))
            self.ids.append(rows[i][0])
        self.found = {size: dict(found) for size, found in sorted(self.found.items())}

    def candidates(self, texts: Texts) -> set[tuple[int, int]]:
        """Pairs of a text and an item that share a signature value in some stretch."""
        pairs: set[tuple[int, int]] = set()
        values, counts = _shingles(texts)
        if not self.found or not len(values):
            return pairs
        size = min(self.found)
        starts, counts = _blocks(counts, size)
        least = np.stack([np.minimum.reduceat(values * f, starts) for f in FACTORS])
        while True:
            owner = np.repeat(np.arange(len(counts)), counts)
            if size in self.found:
                stretch = least.copy()
                stretch[:, :-1] = np.where(owner[:-1] == owner[1:],
                                           np.minimum(least[:, :-1], least[:, 1:]), least[:, :-1])
                keys = np.array(sorted(self.found[size]))
                for k in range(HASHES):
                    own = keys[keys >> 32 == k] & 0xFFFFFFFF
                    near = np.zeros(1 << 16, dtype=bool)
                    near[own >> 16] = True
                    for at in np.flatnonzero(near[stretch[k] >> 16]):
                        pairs.update((int(owner[at]), item) for item in
                                     self.found[size].get(k << 32 | int(stretch[k, at]), ()))
            if size >= max(self.found):
                return pairs
            starts, counts = _blocks(counts, 2)
            least = np.minimum.reduceat(least, starts, axis=1)
            size *= 2


def _search(batches: Iterator[pa.RecordBatch], items: Items,
            containment: float) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = Texts(piece.column("text"), FOLD)
        rows, ids, shares = [], [], []
        line, last = b"", None
        for text, item in sorted(items.candidates(texts)):
            if text != last:
                line, last = b" %s " % texts.joined(text), text
            shingles = items.shingles[item]
            share = sum(s in line for s in shingles) / len(shingles)
            if share >= containment:
                rows.append(text)
                ids.append(items.ids[item])
                shares.append(share)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()),
             pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame,
                         containment: float = CONTAINMENT) -> DataFrame:
    """Documents that hold at least ``containment`` of a benchmark item's word shingles.

    Shingles have five words; a text with fewer is one shingle. Case and ASCII
    punctuation are ignored. Returns ``doc_id, item_id, containment``, one row for each
    document and item found. The benchmark is read in blocks of about four million
    characters, and each block searches all documents.

    Null texts and texts without words neither hold an item nor are one. Null ids are
    returned as they are, repeated rows are found one by one, and other columns are
    ignored.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(documents.select("doc_id", "text").mapInArrow(
            partial(_search, items=Items([tuple(r) for r in rows]), containment=containment),
            "doc_id long, item_id long, containment double"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out

"""Words, word hashes and word-sequence hashes of Arrow text columns.

A word is a run of characters other than the space and the five ASCII control
blanks, so it can be found on UTF-8 bytes. Everything here works on numpy views
of a whole piece of a record batch; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20
PIECE_BYTES = 8 << 20


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


FORWARD = powers(BASE, CHUNK + 1)
BACKWARD = powers(pow(BASE, -1, 1 << 64), CHUNK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """The words of a run of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are their byte positions in ``data``. ``fold`` replaces each byte by
    another one first, to make letters or blanks equal.
    """

    def __init__(self, column: pa.Array, fold: np.ndarray | None = None):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:][:len(column) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        self.data = (np.frombuffer(data, dtype=np.uint8)[low:high] if high > low
                     else np.zeros(0, dtype=np.uint8))
        if fold is not None:
            self.data = fold[self.data]
        self.offsets = offsets - low
        inside = ~BLANK[self.data]
        cuts = self.offsets[self.offsets < len(inside)]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        cuts = self.offsets[self.offsets > 0] - 1
        finishes[cuts] = inside[cuts]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for equal words in any text."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + CHUNK, side="right")))
            if self.ends[to - 1] - low > CHUNK:
                out[at] = xxhash.xxh64_intdigest(self.data[low:self.ends[at]].tobytes())
            else:
                part = self.data[low:self.ends[to - 1]].astype(np.uint64) + np.uint64(1)
                sums = np.zeros(len(part) + 1, dtype=np.uint64)
                np.cumsum(part * FORWARD[:len(part)], out=sums[1:])
                begin, end = self.starts[at:to] - low, self.ends[at:to] - low
                out[at:to] = mix((sums[end] - sums[begin]) * BACKWARD[begin])
            at = to
        return out

    def joined(self, text: int, begin: int = 0, end: int | None = None) -> bytes:
        """Words ``begin`` to ``end`` of one text, one space apart."""
        first, last = self.first[text], self.first[text + 1]
        last = last if end is None else min(last, first + end)
        first += begin
        if first >= last:
            return b""
        return b" ".join(self.data[self.starts[first]:self.ends[last - 1]].tobytes().split())


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive values."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    done, out, part, size = 0, None, values, 1
    while True:
        if length & size:
            out = part if out is None else (
                out[:len(part) - done] + part[done:] * np.uint64(pow(BASE, done, 1 << 64)))
            done += size
        if done == length:
            return mix(out[:len(values) - length + 1])
        part = part[:-size] + part[size:] * np.uint64(pow(BASE, size, 1 << 64))
        size *= 2


def sliding(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` consecutive values."""
    size, part = 1, values
    while size * 2 <= width:
        part = best(part[:-size], part[size:])
        size *= 2
    return best(part[:len(values) - width + 1], part[width - size:]) if width > size else part


def minimisers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some ``width`` consecutive ones.

    The choice depends on the content alone: equal stretches of at least
    ``width`` values have an equal chosen position.
    """
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    least = sliding(values, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(sliding(around, width, np.maximum) == values)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that only a single long text makes a piece larger than ``limit``."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False),
                          dtype=np.int64)
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to

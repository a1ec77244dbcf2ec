"""Documents packed into token sequences of one length, with little padding.

A document longer than a sequence is first cut into full ones. What is left of it, and
every shorter document, goes whole into the open sequence that it fills best, the longest
first. A segment tree over the room that is left finds that sequence.

Each task packs what it has read whenever that reaches a fixed number of tokens, so its
memory is bounded and no text moves between machines. Sequences that stay open at the end
of such a group are packed once more with those of other groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from libretto.llm.text import pieces

LENGTH = 4096
#: A task packs documents together until they have so many tokens.
GROUP = 1 << 22
#: A sequence with more than this share of padding stays open for a second packing.
SLACK = 1 / 256
#: The ids of so many distinct words are remembered within a task.
WORDS = 1 << 19
TOKENS = np.dtype("<u4")
PIECE = "doc_id long, start long, length long, doc_tokens long, tokens binary"
PLACE = "sequence_id long, offset long, is_open boolean"


class WordTokens:
    """Token ids of whole texts, with each distinct word tokenized once.

    This suits tokenizers that drop white space, ignore case and end a word where
    punctuation follows.
    """

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, TOKENS)

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.numbers) > WORDS:
            self.forget()
        texts = pc.replace_substring_regex(texts.fill_null(""), r"([\pL\pN])([.,;:!?])", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        numbers, known = self.numbers, len(self.numbers)
        # Lower case is left to the tokenizer where letters may change with it, and in its special tokens.
        own = np.array([numbers.setdefault(w.lower() if w.isascii() and "|" not in w else w, len(numbers))
                        for w in words.dictionary.to_pylist()], np.int64)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            list(islice(numbers, known, None)), add_special_tokens=False)]
        ends = self.first[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)
        self.first = np.concatenate([self.first, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), TOKENS)])
        inside = own[words.indices.to_numpy()]
        cuts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return [self.ids[spread(self.first, inside[a:b])] for a, b in pairwise(cuts)]


def spread(first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The positions ``first[i]`` to ``first[i + 1]`` of each chosen ``i``, one after the other."""
    sizes = first[chosen + 1] - first[chosen]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[chosen] - ends + sizes, sizes)


@lru_cache(maxsize=1)
def word_tokens(tokenizer: bytes) -> WordTokens:
    return WordTokens(tokenizer)


class OpenWindows:
    """Windows by the room left in them: a segment tree that counts them for ranges of room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Take out the window with the least room that is enough for ``size``."""
        node = self.leaves + size
        if not self.counts[node]:
            # Up to the first range to the right that has a window, then down to its least one.
            while node & 1 or not self.counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset there of each size, by best fit in decreasing order."""
    windows, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    still_open, n = OpenWindows(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = still_open.take(size)
        if found is None:
            found, n = (n, length), n + 1
        window, room = found
        windows[i], offsets[i] = window, length - room
        if room > size:
            still_open.put(window, room - size)
    return windows, offsets


class Group:
    """Pieces of documents that are packed together."""

    def __init__(self, turn: int, length: int):
        self.length, self.number = length, (2 * TaskContext.get().partitionId() + turn) << 32
        self.rows: list[tuple] = []
        self.size = 0

    def add(self, doc_id: int | None, start: int, doc_tokens: int, tokens: np.ndarray) -> None:
        self.rows.append((doc_id, start, len(tokens), doc_tokens, tokens))
        self.size += len(tokens)

    def packed(self) -> pa.RecordBatch:
        """All pieces with their places, in the order of these."""
        doc_ids, starts, lengths, doc_tokens, tokens = zip(*self.rows, strict=True)
        lengths = np.array(lengths)
        windows, offsets = best_fit(lengths, self.length)
        room = self.length - np.bincount(windows, lengths).astype(np.int64)
        order = np.lexsort([offsets, windows])
        columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths),
                   pa.array(doc_tokens, pa.int64()), pa.array([t.tobytes() for t in tokens], pa.binary()),
                   pa.array(self.number + windows), pa.array(offsets),
                   pa.array(room[windows] > self.length * SLACK)]
        self.number += len(room)
        self.rows, self.size = [], 0
        return pa.RecordBatch.from_arrays(
            columns, ["doc_id", "start", "length", "doc_tokens", "tokens", "sequence_id", "offset", "is_open"]
        ).take(pa.array(order))


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer: bytes, end: int,
               length: int) -> Iterator[pa.RecordBatch]:
    group, mark = Group(0, length), np.array([end], TOKENS)
    for piece in pieces(batches):
        tokens = word_tokens(tokenizer).of(piece.column("text"))
        for doc_id, ids in zip(piece.column("doc_id").to_pylist(), tokens, strict=True):
            ids = np.concatenate([ids, mark])
            for start in range(0, len(ids), length):
                group.add(doc_id, start, len(ids), ids[start:start + length])
            if group.size >= GROUP:
                yield group.packed()
    if group.rows:
        yield group.packed()


def _again(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    group = Group(1, length)
    for batch in batches:
        for row in batch.to_pylist():
            group.add(row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["tokens"], TOKENS))
            if group.size >= GROUP:
                yield group.packed()
    if group.rows:
        yield group.packed()


def pack_documents(documents: DataFrame, tokenizer: bytes, path: str, end: int,
                   length: int = LENGTH) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file, see ``WordTokens`` for its kind,
    and ``end`` the id that closes each document. Returns a row for each piece of a document:
    ``doc_id, start, length, doc_tokens`` say which of its tokens the piece has and how many
    there are, ``sequence_id, offset`` where it lies, and ``tokens`` are its ids as unsigned
    32-bit numbers, lowest byte first. Offsets in a sequence count from 0 without gaps.

    A null or empty text has only its closing id. A null ``doc_id`` stays null, repeated rows
    are packed as often as they occur, and other columns are ignored. The tokens are kept
    in a new folder ``path``.
    """
    spark = documents.sparkSession
    schema = f"{PIECE}, {PLACE}"
    (documents.select("doc_id", "text")
     .mapInArrow(partial(_tokenized, tokenizer=tokenizer, end=end, length=length), schema)
     .write.option("compression", "zstd").parquet(f"{path}/pieces"))
    packed = spark.read.schema(schema).parquet(f"{path}/pieces")
    still_open = packed.where("is_open")
    size = still_open.agg(F.sum("length")).first()[0] or 0
    again = (still_open.repartition(size // GROUP + 1, "sequence_id")
             .sortWithinPartitions("sequence_id", "offset")
             .mapInArrow(partial(_again, length=length), schema))
    return packed.where("not is_open").unionByName(again).drop("is_open")

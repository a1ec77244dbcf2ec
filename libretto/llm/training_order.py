"""Token sequences on storage in the order in which training reads them.

Texts become token ids, packed into sequences of one length. A keyed permutation gives
every sequence its place in the training order without a sort over random numbers: a
Feistel network permutes the smallest power of four that is large enough, and a place
beyond the last sequence is permuted again until it falls inside. Sequences then go to
shards by ranges of places. A shard is a plain binary file with one record of fixed size
per sequence, so a reader that stops can go on from a byte position that it computes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.llm.text import mix

LENGTH = 2048
PER_SHARD = 4096
ROUNDS = 6
DICTIONARY_BYTES = 112_640
#: With more shards than this, a task writes several of them, one after the other.
MOST_RANGES = 20_000
#: How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
           r"""|\s++$|\s+(?!\S)|\s""")
#: The tokenizer fails on about a million blanks in a row, so longer runs than this are cut.
MOST_BLANKS = 100_000
LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{MOST_BLANKS + 1},}}")
#: So many sequences are unpacked at once, so that a task's memory doesn't depend on how many it writes.
UNPACKED = 128
PACKED = "part int, number long, doc_ids array<long>, n_tokens int, tokens binary"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: a base64 token and its id on each line."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """The token ids of a whole text, which may hold any number of blanks in a row."""
    cuts = [at for run in LONG_BLANKS.finditer(text) for at in range(*run.span(), MOST_BLANKS)]
    return np.concatenate([np.array(tokenizer.encode_ordinary(text[a:b]), np.uint32)
                           for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)])


def token_type(ranks: bytes) -> np.dtype:
    """Two bytes a token if all ids and the end mark fit, else four."""
    return np.dtype("<u2" if encoding(ranks).n_vocab < 1 << 16 else "<u4")


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. size - 1``, applied to some of its places."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = places.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for turn in range(ROUNDS):
            salt = np.uint64(((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & low)
        out[walking] = left << half | right
        walking = out >= size
    return out.astype(np.int64)


def _dictionary(documents: DataFrame, ranks: bytes, length: int) -> bytes:
    """What compressed sequences have in common, so that each one need not say it again.

    It is made from a few texts of ordinary length. They decide how small the sequences
    get on their way to the shards, not what is written.
    """
    rows = documents.where("length(text) between 1 and 20000").select("text").limit(1000).collect()
    if not rows:
        return b""
    tokens = np.concatenate([encoding(ranks).encode_to_numpy(r.text) for r in rows]).astype(token_type(ranks))
    samples = [tokens[i:i + length].tobytes() for i in range(0, len(tokens), length)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples
        return b""


def _packed(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int,
            dictionary: bytes) -> Iterator[pa.RecordBatch]:
    tokenizer, kind = encoding(ranks), token_type(ranks)
    end = np.array([tokenizer.n_vocab], dtype=kind)
    part, number = TaskContext.get().partitionId(), 0
    press = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary))
    held, ids, size = [], [], 0

    def sequences(whole: int) -> pa.RecordBatch:
        """Take the first ``whole`` sequences from what is held."""
        nonlocal held, ids, number
        tokens, ends = np.concatenate(held), np.cumsum([len(h) for h in held])
        starts = np.arange(whole) * length
        stops = np.minimum(starts + length, len(tokens))
        owners = [ids[a:b + 1] for a, b in zip(np.searchsorted(ends, starts, side="right"),
                                               np.searchsorted(ends, stops), strict=True)]
        rows = [press.compress(tokens[a:b].tobytes()) for a, b in zip(starts, stops, strict=True)]
        cut = whole * length
        left = int(np.searchsorted(ends, cut, side="right"))
        ids = ids[left:]
        held = np.split(tokens[cut:], ends[left:-1] - cut) if ids else []
        number += whole
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * whole, pa.int32()), pa.array(range(number - whole, number), pa.int64()),
             pa.array(owners, pa.list_(pa.int64())), pa.array(stops - starts, pa.int32()),
             pa.array(rows, pa.binary())], ["part", "number", "doc_ids", "n_tokens", "tokens"])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            if text := text.as_py():
                held.append(np.concatenate([encode(tokenizer, text).astype(kind), end]))
                ids.append(doc_id)
                size += len(held[-1])
                if size >= 64 * length:
                    yield sequences(size // length)
                    size %= length
    if size:
        yield sequences(-(-size // length))


def _records(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int,
             dictionary: bytes) -> Iterator[pa.RecordBatch]:
    kind = token_type(ranks)
    press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    padding = np.full(length, encoding(ranks).n_vocab, dtype=kind).tobytes()
    for batch in batches:
        for few in (batch.slice(at, UNPACKED) for at in range(0, len(batch), UNPACKED)):
            rows = [press.decompress(t) for t in few.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [few.column("shard"), pa.array([r + padding[len(r):] for r in rows], pa.binary())],
                ["shard", "record"])


def write_training_order(documents: DataFrame, ranks: bytes, path: str, key: int = 0,
                         length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """Tokenize ``documents`` and write their sequences below ``path`` in training order.

    ``ranks`` is the content of a tokenizer's rank file. Texts follow one another in
    sequences of ``length`` tokens, each text with an end mark, the first id that the
    vocabulary leaves free. The last sequence of each task is filled up with end marks.
    ``path/shards/shard=N`` holds the places from ``N * per_shard``; see ``read_shard``.

    Returns ``slot, shard, record, n_tokens, doc_ids``: the place of each sequence in the
    order, where it is stored, and the documents that it holds tokens of. Null and empty
    texts have no tokens. A null ``doc_id`` is listed as null, repeated rows are written
    as often as they occur, and other columns are ignored.
    """
    spark = documents.sparkSession
    form = {"ranks": ranks, "length": length, "dictionary": _dictionary(documents, ranks, length)}
    (documents.select("doc_id", "text").mapInArrow(partial(_packed, **form), PACKED)
     .write.option("compression", "none").parquet(f"{path}/sequences"))
    packed = spark.read.schema(PACKED).parquet(f"{path}/sequences")
    # One row for each task that packed sequences.
    parts = packed.groupBy("part").agg(F.count("*").alias("n"))
    size = parts.agg(F.sum("n")).first()[0] or 0
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    @F.pandas_udf("long")
    def place(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    slots = (packed.join(F.broadcast(before), "part")
             .withColumn("slot", place(F.col("before") + F.col("number")))
             .withColumn("shard", F.expr(f"slot div {per_shard}")))
    ranges = min(max(1, -(-size // per_shard)), MOST_RANGES)
    (slots.select("shard", "slot", "tokens").repartitionByRange(ranges, "shard")
     .sortWithinPartitions("shard", "slot")
     .mapInArrow(partial(_records, **form), "shard long, record binary")
     # The text writer puts the bytes out as they are, with a line end after each record.
     .select("shard", F.col("record").cast("string"))
     .write.partitionBy("shard").text(f"{path}/shards"))
    return slots.select("slot", "shard", F.expr(f"slot % {per_shard}").alias("record"),
                        "n_tokens", "doc_ids")


def read_shard(data: bytes, ranks: bytes, length: int = LENGTH, start: int = 0) -> np.ndarray:
    """The token ids of a shard file's records from ``start`` on, one row per sequence."""
    record = np.dtype([("tokens", token_type(ranks), length), ("line_end", "S1")])
    return np.frombuffer(data, dtype=record, offset=start * record.itemsize)["tokens"]

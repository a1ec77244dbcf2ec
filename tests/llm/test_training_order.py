"""Training order: the permutation, and an exact round trip through the shards."""

import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard

from libretto.llm.training_order import (UNPACKED, _records, encode, encoding, permuted, read_shard,
                                         write_training_order)

# A small vocabulary made up for the test: all single bytes and two merges.
RANKS = b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(
    [bytes([b]) for b in range(256)] + [b"ab", b" ab"]))
SCHEMA = "doc_id long, text string, slot string, tokens string"


def test_permutation():
    for size in (1, 2, 3, 5, 64, 65, 1000, 4097):
        found = permuted(np.arange(size), size, key=3)
        assert sorted(found) == list(range(size))
    assert (permuted(np.arange(1000), 1000, 3) != permuted(np.arange(1000), 1000, 4)).mean() > 0.9
    assert abs(np.corrcoef(np.arange(4097), found)[0, 1]) < 0.1


def test_round_trip(spark, tmp_path):
    rows = [(i, f"ab {i} é\n" * (i % 9), "x", "x") for i in range(60)]
    rows += [(None, "no id", "x", "x"), (70, None, "x", "x"), (71, "long " * 3000, "x", "x"), rows[5]]
    index = write_training_order(spark.createDataFrame(rows, SCHEMA), RANKS, f"{tmp_path}/out",
                                 key=1, length=16, per_shard=50).collect()
    index.sort(key=lambda r: r.slot)
    assert [r.slot for r in index] == list(range(len(index)))
    assert all((r.shard, r.record) == divmod(r.slot, 50) for r in index)
    sequences = []
    for shard in range(index[-1].shard + 1):
        file, = tmp_path.glob(f"out/shards/shard={shard}/*.txt")
        tokens = read_shard(file.read_bytes(), RANKS, length=16)
        assert (read_shard(file.read_bytes(), RANKS, 16, start=1) == tokens[1:]).all()
        sequences += list(tokens)
    assert len(sequences) == len(index)
    # Back in the order in which they were packed, the sequences give the texts.
    packed = {(r.part, r.number): r for r in spark.read.parquet(f"{tmp_path}/out/sequences").collect()}
    places = permuted(np.arange(len(index)), len(index), 1)
    parts: dict[int, list[int]] = {}
    holders = Counter()
    for (part, number), place in zip(sorted(packed), places, strict=True):
        row = packed[part, number]
        parts.setdefault(part, []).extend(sequences[place][:row.n_tokens])
        assert (sequences[place][row.n_tokens:] == 258).all()
        assert index[place].doc_ids == row.doc_ids
        pieces = bytes(encoding(RANKS).decode_bytes([t for t in sequences[place][:row.n_tokens] if t < 258]))
        for i in set(row.doc_ids):
            holders[i] += 1
            assert i != 71 or b"long"[:1] in pieces or b"g" in pieces
    texts = []
    for tokens in parts.values():
        ends = np.flatnonzero(np.array(tokens) == 258)
        for a, b in zip([-1, *ends], ends, strict=False):
            texts.append(encoding(RANKS).decode(tokens[a + 1:b]))
    assert Counter(texts) == Counter(r[1] for r in rows if r[1])
    assert set(holders) == {r[0] for r in rows if r[1]}
    assert holders[71] >= 15_000 // 16


def test_long_runs_of_blanks(spark, tmp_path):
    texts = ["ab" + " " * 2_000_000 + "ab", "\n" * 1_000_001, " \n" * 600_000 + "a b"]
    for text in texts:
        assert encoding(RANKS).decode(encode(encoding(RANKS), text).tolist()) == text
    rows = spark.createDataFrame([(0, texts[0])], "doc_id long, text string").coalesce(1)
    index = write_training_order(rows, RANKS, f"{tmp_path}/out", length=1 << 20).orderBy("slot").collect()
    tokens = {r.slot: t[:r.n_tokens] for r, t in zip(index, read_shard(b"".join(
        f.read_bytes() for f in tmp_path.glob("out/shards/shard=0/*.txt")), RANKS, 1 << 20), strict=True)}
    order = permuted(np.arange(len(index)), len(index), 0)
    assert encoding(RANKS).decode(np.concatenate([tokens[i] for i in order])[:-1].tolist()) == texts[0]


def test_sequences_are_unpacked_a_few_at_a_time():
    n = 10 * UNPACKED + 3
    tokens = [np.full(16, i % 256, "<u2").tobytes() for i in range(n)]
    batch = pa.record_batch({"shard": pa.array(range(n), pa.int64()),
                             "tokens": pa.array(map(zstandard.ZstdCompressor().compress, tokens), pa.binary())})
    found = list(_records(iter([batch]), RANKS, length=16, dictionary=b""))
    assert max(map(len, found)) <= 128
    assert [(r["shard"], r["record"]) for part in found for r in part.to_pylist()] == list(enumerate(tokens))


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert write_training_order(empty, RANKS, f"{tmp_path}/out").collect() == []

"""Token alignment against whole texts encoded at once and compared byte by byte."""

import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from libretto.llm.alignment import BLOCK_BYTES, Aligner, align_tokens, byte_level_alphabet

SCHEMA = "doc_id long, text string, groups string, known string"


@pytest.fixture(scope="module")
def files() -> tuple[bytes, bytes]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


def plain_groups(text, a, b) -> list:
    if not text:
        return []
    alphabet = byte_level_alphabet()
    tokens = [[(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
              [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
               for i in b.encode(text) for p in [b.id_to_piece(i)]]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
        return []
    ends = []
    for side in tokens:
        at, found = 0, []
        for i, token in side:
            at += len(token)
            found.append((at, i))
        ends.append(found)
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [tuple([i for e, i in side if low < e <= high] for side in ends)
            for low, high in zip([0, *cuts], cuts, strict=False)]


def plain_alignment(rows, files) -> Counter:
    a, b = Tokenizer.from_buffer(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    groups = [plain_groups(text, a, b) for _, text, *_ in rows]
    links = [[pair for x, y in g for pair in product(x, y)] for g in groups]
    n_docs = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in n_docs.items():
        best[x] = max(best[x], n)
    return Counter(
        (row[0], ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g),
         sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found),
         sum(n_docs[p] == best[p[0]] for p in found), sum(n_docs[p] for p in found))
        for row, g, found in zip(rows, groups, links, strict=True))


def aligned(spark, rows, files, name, partitions=3) -> Counter:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return Counter(map(tuple, align_tokens(docs, *files, f"{spark.sparkContext.getCheckpointDir()}/{name}").collect()))


def test_equals_whole_texts_compared_byte_by_byte(spark, files):
    draw = random.Random(11)
    # Made-up texts of words that take several tokens, or several tokens for one character.
    words = ["the", "Unterhaltung,", "naïve", "日本語", "\U0001D11E\U0001D11Ex", "éa", "<s>", "<|endoftext|>", "<0x0A>",
             "\x00", "\x1c", "don't", "3.14159", "x\ny", "\n", "\r\n);\r\n", " ", "　z", "", "", "\t", "👩‍👩‍👧"]
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 30]))), None, "x") for i in range(150)]
    rows += [(200, None, None, None), (201, "", "", ""), (202, " ", "", ""), (203, "a ", "", ""), (204, "  a  ", "", ""),
             (205, "a ▁ b", "", ""), (206, "a▁b the", "", ""), rows[3], rows[3], (None, "no id", "", "")]
    assert aligned(spark, rows, files, "alignment-odd") == plain_alignment(rows, files)


def test_equals_whole_texts_of_the_tables(spark, files, sf0001):
    rows = [(r.doc_id, r.text, None, None) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert aligned(spark, rows, files, "alignment-tables") == plain_alignment(rows, files)


def test_token_ids_are_enough(files):
    """Asking the tokenizers for spans too would take about as long again."""
    align = Aligner(*files)
    piece_model = align.b
    align.b = SimpleNamespace(encode=lambda text: piece_model.encode(text))
    words, = align.number(pa.array(["naïve 日本語 the"]))
    assert len(words) == 3 and (align.parts["groups"][words] > 0).all()


def test_very_long_text_and_empty_table(spark, files):
    assert not aligned(spark, [], files, "alignment-empty")
    (row, n), = aligned(spark, [(1, "tree " * 400_000, None, None)], files, "alignment-long").items()
    assert n == 1 and row[2:5] == (400_001, 400_001, 400_001)


def test_blocks_are_stored_in_small_row_groups(spark, files):
    text = " ".join(f"w{i % 300}" for i in range(BLOCK_BYTES // 5))
    docs = spark.range(24, numPartitions=1).selectExpr("id as doc_id", f"'{text}' as text")
    path = f"{spark.sparkContext.getCheckpointDir()}/alignment-row-groups"
    align_tokens(docs, *files, path)
    (stored,) = Path(path.removeprefix("file:"), "blocks").glob("*.parquet")
    footer = pq.ParquetFile(stored).metadata
    assert footer.num_rows == 24
    assert max(footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)) <= 16 << 20

"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers encode each text. Every byte offset at which tokens of both end is a cut.
The tokens between two cuts form a group, and each pair across the tokenizers within a
group is a link. How many documents hold a link tells which token of one vocabulary
corresponds to which of the other.

Texts count only if the bytes of their tokens, put together, are the text again. So the sizes
of the tokens say where each one ends, also where one character takes several tokens.

No token reaches from one word into the next, so each task aligns a distinct word once.
What documents and links have in common goes through blocks of documents: a block counts
its own links, and gets back the corpus-wide counts of these alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from libretto.llm.joins import join_groups
from libretto.llm.packing import spread
from libretto.llm.text import pieces

#: Texts are cut at the first space after a character that isn't blank. A last space stays.
WORD_END = re.compile(r"(?<=\S) (?!\Z)")
#: Texts without these can be cut at every space.
LONGER_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\pZ]( |\z)|^ "
BLOCK_BYTES = 4 << 20
#: Parquet writes and Spark reads a whole row group at once. With so few blocks in each, a task's memory
#: stays the same however many blocks it has.
FEW_BLOCKS = {"parquet.block.row.count.limit": 3}
#: So many distinct words are encoded at once.
BATCH = 2000
#: A task remembers about so many aligned words.
WORDS = 1 << 18
#: A task hands on documents whenever they have so many words together.
OUTPUT_WORDS = 1 << 18
#: The parts of a block are lists of whole numbers, see ``packed``.
PARTS = ["sizes", "words", "groups", "group_a", "group_b", "ids_a", "ids_b"]
BLOCK = (f"block long, doc_ids array<long>, {', '.join(f'{p} binary' for p in PARTS)}, "
         "links array<struct<a:int,b:int,n_docs:long>>")
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = f"doc_id long, groups string, {', '.join(f'{c} long' for c in COUNTS)}"


def byte_level_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread(self.first, ids)]


class Aligner:
    """Aligns words, each with the space before it, and remembers the result."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        self.a, self.b = Tokenizer.from_buffer(byte_level), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        alphabet, vocabulary = byte_level_alphabet(), self.a.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(alphabet.get(c, 0) for c in token)
        self.bytes_a = TokenBytes(tokens)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = TokenBytes([bytes.fromhex(n[3:5]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                                   for i, n in enumerate(names)])
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        # Groups of each word, tokens of each group, and the tokens. A word with -1 groups can't be aligned.
        self.parts = {p: np.zeros(0, np.int32) for p in PARTS[2:]}

    def number(self, texts: pa.Array) -> list[np.ndarray]:
        """The numbers of each text's words. Words not seen before are aligned."""
        texts = texts.fill_null("")
        longer = pc.or_(pc.match_substring_regex(texts, LONGER_BLANK), pc.equal(texts, ""))
        known, found, held = len(self.numbers), [], []
        words: list[np.ndarray] = [None] * len(texts)
        for chosen in (pc.invert(longer), longer):
            own = texts.filter(chosen)
            lists = pc.split_pattern(own, " ") if chosen is not longer else pa.array(
                [WORD_END.split(t) if t else [] for t in own.to_pylist()], pa.list_(pa.string()))
            for i, numbers in zip(np.flatnonzero(chosen.to_numpy(zero_copy_only=False)), self._numbers(lists),
                                  strict=True):
                words[i] = numbers
        for word in islice(self.numbers, known, None):
            # Only a text's last word can end with a blank, which must not meet the next word.
            if word[-1].isspace():
                found += [*self._aligned(held), *self._aligned([word])]
                held = []
            else:
                held.append(word)
                if len(held) == BATCH:
                    found += self._aligned(held)
                    held = []
        found += self._aligned(held)
        self.parts = {p: np.concatenate([self.parts[p], *(f[p] for f in found)], dtype=np.int32)
                      for p in PARTS[2:]}
        return words

    def _numbers(self, lists: pa.ListArray) -> list[np.ndarray]:
        words = lists.flatten().dictionary_encode()
        own = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words.dictionary.to_pylist()], np.int64)
        inside, cuts = own[words.indices.to_numpy()], lists.offsets.to_numpy()
        return [inside[a:b] for a, b in pairwise(cuts - cuts[0])]

    def _aligned(self, words: list[str]) -> list[dict[str, np.ndarray]]:
        if not words:
            return []
        text = " ".join(words)
        data = np.frombuffer(b" " + text.encode(), np.uint8)
        character = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        # The fast encoding leaves out the spans, which cost as much as the tokens and aren't needed.
        ids_a = np.array(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.int64)
        ids_b = np.array(self.b.encode(text), np.int64)
        if not (np.array_equal(self.bytes_a.joined(ids_a), data) and np.array_equal(self.bytes_b.joined(ids_b), data)):
            if len(words) > 1:
                half = len(words) // 2
                return [*self._aligned(words[:half]), *self._aligned(words[half:])]
            return [{p: np.array([-1] if p == "groups" else [], np.int32) for p in PARTS[2:]}]
        ends_a, ends_b = np.cumsum(self.bytes_a.sizes[ids_a]), np.cumsum(self.bytes_b.sizes[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        word_ends = character[np.cumsum([len(w) + 1 for w in words])]
        upto = np.searchsorted(cuts, word_ends, side="right")
        if not np.array_equal(cuts[upto - 1], word_ends):
            raise ValueError("a token reaches from one word into the next")
        return [{"groups": np.diff(upto, prepend=0), "ids_a": ids_a, "ids_b": ids_b,
                 "group_a": np.bincount(np.searchsorted(cuts, ends_a), minlength=len(cuts)),
                 "group_b": np.bincount(np.searchsorted(cuts, ends_b), minlength=len(cuts))}]

    def only(self, chosen: np.ndarray) -> dict[str, np.ndarray]:
        """The parts of the chosen words."""
        groups = np.maximum(self.parts["groups"], 0)
        at = spread(starts(groups), chosen)
        out = {"groups": self.parts["groups"][chosen]}
        for side in "ab":
            sizes = self.parts[f"group_{side}"]
            out[f"group_{side}"] = sizes[at]
            out[f"ids_{side}"] = self.parts[f"ids_{side}"][spread(starts(sizes), at)]
        return out


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest one needs, and first how many that are."""
    size = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([size]) + values.astype(f"<u{size}").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def links_of(parts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All links of a block's words in order, as one number each, and where each word's begin."""
    n_a, n_b = parts["group_a"].astype(np.int64), parts["group_b"].astype(np.int64)
    first = starts(n_a * n_b)
    group = np.repeat(np.arange(len(n_a)), n_a * n_b)
    within = np.arange(first[-1]) - first[group]
    a = parts["ids_a"][starts(n_a)[group] + within // n_b[group]].astype(np.int64)
    b = parts["ids_b"][starts(n_b)[group] + within % n_b[group]]
    return a << 32 | b, first[starts(np.maximum(parts["groups"], 0))]


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_level, piece_model)


def _blocks(batches: Iterator[pa.RecordBatch], byte_level: bytes, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    align, number = aligner(byte_level, piece_model), TaskContext.get().partitionId() << 32
    for piece in pieces(batches, limit=BLOCK_BYTES):
        if len(align.numbers) > WORDS:
            align.forget()
        words = align.number(piece.column("text"))
        # A text is aligned whole or not at all.
        words = [w if (align.parts["groups"][w] >= 0).all() else w[:0] for w in words]
        chosen, inside = np.unique(np.concatenate(words), return_inverse=True)
        parts = align.only(chosen)
        keys, first = links_of(parts)
        links, of_word = np.unique(keys, return_inverse=True)
        n_docs, held, at = np.zeros(len(links), np.int64), np.zeros(len(links), bool), 0
        for w in words:
            own = of_word[spread(first, inside[at:at + len(w)])]
            held[own] = True
            n_docs += held
            held[own] = False
            at += len(w)
        parts |= {"sizes": np.array([len(w) for w in words]), "words": inside}
        pairs = pa.StructArray.from_arrays([pa.array((links >> 32).astype(np.int32)),
                                            pa.array(links.astype(np.int32)), pa.array(n_docs)], ["a", "b", "n_docs"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays([0, len(piece)], piece.column("doc_id").cast(pa.int64())),
             *(pa.array([packed(parts[p])], pa.binary()) for p in PARTS),
             pa.ListArray.from_arrays([0, len(links)], pairs)], ["block", "doc_ids", *PARTS, "links"])
        number += 1


def _spelled(parts: dict[str, np.ndarray]) -> list[str]:
    """The groups of each word, such as ``17,4|9;5|3,8``."""
    out, at = [], {"a": 0, "b": 0}
    ids = {side: list(map(str, parts[f"ids_{side}"].tolist())) for side in "ab"}
    for n_a, n_b in zip(parts["group_a"].tolist(), parts["group_b"].tolist(), strict=True):
        a, b = at["a"], at["b"]
        out.append(f"{','.join(ids['a'][a:a + n_a])}|{','.join(ids['b'][b:b + n_b])}")
        at["a"], at["b"] = a + n_a, b + n_b
    first = starts(np.maximum(parts["groups"], 0)).tolist()
    return [";".join(out[i:j]) for i, j in zip(first, first[1:], strict=False)]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            parts = {p: unpacked(batch.column(p)[row].as_py()) for p in PARTS}
            known = batch.column("known")[row].values
            keys, first = links_of(parts)
            per_link = np.zeros((2, len(keys)), np.int64)
            if len(keys):
                a, b, n_docs, best = (known.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                pairs = a.astype(np.int64) << 32 | b
                order = np.argsort(pairs)
                at = order[np.searchsorted(pairs, keys, sorter=order)]
                per_link = np.array([best[at], n_docs[at]], np.int64)
            groups = np.maximum(parts["groups"], 0)
            of_groups = starts(groups)
            per_word = [*(np.diff(starts(parts[f"group_{side}"])[of_groups]) for side in "ab"), groups, np.diff(first),
                        *(np.diff(starts(n)[first]) for n in per_link)]
            names, words, doc = _spelled(parts), parts["words"], starts(parts["sizes"])
            counts = [np.diff(starts(n[words])[doc]) for n in per_word]
            doc_ids, begin = batch.column("doc_ids")[row].values, 0
            while begin < len(doc_ids):
                end = max(begin + 1, int(np.searchsorted(doc, doc[begin] + OUTPUT_WORDS, side="right")) - 1)
                texts = [";".join([names[w] for w in words[i:j].tolist()])
                         for i, j in zip(doc[begin:end], doc[begin + 1:end + 1], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[begin:end], pa.array(texts, pa.string()), *(pa.array(c[begin:end]) for c in counts)],
                    ["doc_id", "groups", *COUNTS])
                begin = end


def align_tokens(documents: DataFrame, byte_level: bytes, piece_model: bytes, path: str) -> DataFrame:
    """Align the tokens of two tokenizers in each document.

    ``byte_level`` is the content of a byte-level tokenizer's JSON file (A), ``piece_model``
    that of a piece model with byte fallback (B). Both see the text after one space, and
    special tokens in it are plain text. Returns one row per input row: ``doc_id``; ``groups``,
    such as ``17,4|9;5|3,8`` for the token ids of A and B in each group; ``n_a, n_b,
    n_groups, n_links``; ``n_best``, the links that no other of the same token of A exceeds
    in documents; and ``count_sum``, the documents of all links added up.

    Null and empty texts have no tokens, nor do texts that one of the tokenizers can't give
    back unchanged. Repeated rows count as documents of their own, a null ``doc_id`` stays
    null, and other columns are ignored. Aligned words are kept in a new folder ``path``.
    """
    spark = documents.sparkSession
    (documents.select("doc_id", "text")
     .mapInArrow(partial(_blocks, byte_level=byte_level, piece_model=piece_model), BLOCK)
     .write.options(compression="zstd", **FEW_BLOCKS).parquet(f"{path}/blocks"))
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    links = blocks.select("block", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))
    # A token of A has at most as many links as B has tokens.
    counts = counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))
    known = (join_groups(links.drop("n_docs"), counts, ["a", "b"]).groupBy("block")
             .agg(F.collect_list(F.struct("a", "b", "n_docs", "is_best")).alias("known")))
    return (blocks.drop("links").join(known, "block", "left")
            .withColumn("known", F.coalesce("known", F.array())).mapInArrow(_documents, ALIGNED))

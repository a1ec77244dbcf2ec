"""A trie of conversations: which openings they share, and what lies below each one.

Each distinct sequence of first turns is a node, named by a hash over the turns that lead
to it. What a node sums over its subtree has to travel up to the root. Step by step that
would take a round for every turn of the longest conversation, and all at once each node
would become as many rows as it has ancestors. So depths are cut into bands of fixed
height, and nodes first send their values to the ancestors in their own band alone. The
top nodes of all bands then form a lower trie, which is summed up in the same way. At last
each top node passes its total to the nodes between itself and the next one above. With
bands of 16, conversations of 4000 turns take three levels, and no node more than 16 rows
in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.llm.joins import join_groups
from libretto.session import shared_dir

HEIGHT = 16
ROOT = b""
TOTALS = ["n_leaves", "saved_tokens"]
STEP = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                  ("words", pa.int64()), ("above", pa.list_(pa.list_(pa.binary()))), ("is_end", pa.bool_())])
STEP_DDL = ("conv_id long, depth long, node binary, parent binary, words long, "
            "above array<array<binary>>, is_end boolean")


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes`` has a row per node, ``ends`` names the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class Path:
    """The way of one conversation through the trie.

    ``held[0]`` has the nodes since the top of the present band, with that top, ``held[1]``
    the tops since that of the present band of bands, and so on. No more is remembered.
    """

    def __init__(self, conv_id: int, height: int):
        self.conv_id, self.height = conv_id, height
        self.held = [[ROOT]]
        self.step = (conv_id, 0, ROOT, None, 0, [])

    def advance(self, role: str, text: str, words: int) -> None:
        parent, depth = self.step[2], self.step[1] + 1
        named = role.encode()
        node = blake2b(b"%b%d:%b%b" % (parent, len(named), named, text.encode()), digest_size=16).digest()
        above, level, place = [], 0, depth
        while place % self.height == 0:
            above.append(self.held[level][1:])
            self.held[level] = [node]
            level, place = level + 1, place // self.height
            if level == len(self.held):
                self.held.append([ROOT])
        above.append(self.held[level][:])
        self.held[level].append(node)
        self.step = (self.conv_id, depth, node, parent, words, above)


def _steps(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """A row for each node that a conversation passes, from rows in the order of its turns."""
    path = None
    for batch in batches:
        found = []
        for conv_id, is_turn, role, text, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if path is None or conv_id != path.conv_id:
                if path:
                    found.append((*path.step, True))
                path = Path(conv_id, height)
            if is_turn:
                found.append((*path.step, False))
                path.advance(role, text, words)
        yield _rows(found, STEP)
    if path:
        yield _rows([(*path.step, True)], STEP)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def _subtrees(nodes: DataFrame, level: int, levels: int) -> DataFrame:
    """Add up ``TOTALS`` over the subtree of each node, a top of bands below ``level``."""
    sums = [F.first("above", ignorenulls=True).alias("above"), *(F.sum(c).alias(c) for c in TOTALS)]

    def sent(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(F.col("above")[level]).alias("node"),
                           F.lit(None).cast("array<array<binary>>").alias("above"), *TOTALS)

    inside = F.size("above") == level + 1
    nodes = nodes.select("node", "above", *TOTALS)
    within = nodes.unionAll(sent(nodes.where(inside))).groupBy("node").agg(*sums)
    if level + 1 == levels:
        return within
    within = within.checkpoint()
    tops = _subtrees(within.where(~inside), level + 1, levels).checkpoint()
    return within.where(inside).unionAll(sent(tops)).groupBy("node").agg(*sums).unionAll(tops)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      height: int = HEIGHT) -> ConversationTrie:
    """Merge conversations (``conv_id, turn, role, text``) that open with the same turns.

    The result's ``nodes`` are all distinct sequences of first turns, from the root, which has
    none: ``node, depth, conv_id`` (the smallest of its conversations), ``parent,
    parent_conv_id`` (null for the root), ``n_convs`` that start with it, ``n_children,
    n_leaves`` (nodes of its subtree without children) and ``saved_tokens``: how many words
    the subtree needs less than if each conversation stood alone. ``ends`` has
    ``node, conv_id``, one row per conversation.

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text is
    empty, repeated rows are turns of their own, and rows without ``conv_id`` are left out.
    ``conversations`` may name more of them by ``conv_id``, which have no turns unless
    ``turns`` has some. Other columns are ignored. Without conversations there are no nodes.
    """
    shared_dir(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", role, text,
                        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(),
                                allowMissingColumns=True)
    steps = (rows.where("conv_id is not null").repartition("conv_id")
             .sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text")
             .select("conv_id", "is_turn", "role", "text", F.coalesce("words", F.lit(0)).alias("words"))
             .mapInArrow(partial(_steps, height=height), STEP_DDL).checkpoint())
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.bool_and("is_end").cast("long").alias("n_leaves"),
        ((F.count("*") - 1) * F.min("words")).alias("saved_tokens"),
        F.first("above").alias("above")).checkpoint()
    levels = nodes.agg(F.max(F.size("above"))).first()[0] or 1
    # The root is the top of every band.
    endless = F.array_repeat(F.array().cast("array<binary>"), levels + 1)
    totals = _subtrees(nodes.withColumn("above", F.when(F.col("parent").isNull(), endless)
                                        .otherwise(F.col("above"))), 0, levels)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    complete = (nodes.drop("above", *TOTALS).join(totals.drop("above"), "node")
                .join(children, "node", "left").fillna(0, ["n_children"]))
    # Very many conversations may have the same parent, the root above all.
    parents = join_groups(nodes.where("parent is not null").select("node", "parent"),
                          nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
                          ["parent"]).drop("parent")
    return ConversationTrie(complete.join(parents, "node", "left"),
                            steps.where("is_end").select("node", "conv_id"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    last, digest = None, None
    for batch in batches:
        found = []
        for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == last:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                found.append((last, digest.hexdigest()))
            last, digest = node, sha256(b"%d" % conv_id)
        yield _rows(found, schema)
    if digest:
        yield _rows([(last, digest.hexdigest())], schema)


def ends_digests(ends: DataFrame) -> DataFrame:
    """One SHA-256 per node over the ids of the conversations that end there.

    The ids are decimal, in ascending order, with commas between them. They pass through
    the hash one by one, so a node at which very many conversations end takes no memory.
    """
    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))

"""The tree of shared beginnings of conversations, built as a burst trie.

Every distinct beginning of a conversation is a node. Conversations start in
one container below the root. A container with too many turns bursts: what all
its conversations share becomes a head of the trie, and the rest is dealt to
new containers by the next turn. Containers that remain are small enough for
one task, which sorts the conversations and sweeps them once into nodes. Heads
take their totals from the containers below them.

Equal conversations are counted before they are dealt, so a conversation that
makes up a third of the table is one entry. A conversation is held as one row
of 32-character turn ids, never as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import staged

# A container bursts above this many turns, as long as it holds two different conversations.
CONTAINER_TURNS = 100_000
NODES_PER_BATCH = 10_000
WORD = "[^\\x20\\x09-\\x0D]+"

NODE_COLUMNS = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence_id",
]
SWEPT = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, sequence_id string, head string"
)


@dataclass
class PrefixTrie:
    """``nodes`` has one row per beginning; ``members`` names each conversation's ``sequence_id``.

    A node is known by its smallest conversation and its depth. Its
    ``sequence_id`` is null unless conversations end there.
    """

    nodes: DataFrame
    members: DataFrame


def prefix_trie(
    conversations: DataFrame, conv_ids: DataFrame | None = None, container_turns: int = CONTAINER_TURNS
) -> PrefixTrie:
    """The trie of ``conv_id, turn, role, text``.

    Turns are ordered by number, null first; those of equal number keep a fixed
    order, repeated rows are repeated turns, and a null role or text is empty.
    ``conv_ids`` names further conversations that may have no turns; they end
    at the root. Rows without ``conv_id`` belong to no conversation. Empty
    tables have no nodes, not even a root.
    """
    members = staged(_sequences(conversations, conv_ids), "trie_members")
    copies = members.groupBy("sequence_id").agg(
        F.count("*").alias("convs"),
        F.min("conv_id").alias("conv_id"),
        F.any_value(F.struct("path", "words")).alias("turns"),
    )
    rows = copies.select(
        "sequence_id", "convs", "conv_id", "turns.path", "turns.words",
        F.lit("").alias("container"), F.lit(0).alias("start"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(None).cast("string").alias("head"),
    )
    containers, rounds = _burst(staged(rows, "trie_rows"), container_turns)
    swept = staged(_sweep(containers), "trie_swept")
    return PrefixTrie(_with_heads(swept, rounds), members.select("conv_id", "sequence_id"))


def _sequences(conversations: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Each conversation's turn ids and word counts in order, after one entry for the root."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn"), turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"),
    )
    if conv_ids is not None:
        turns = turns.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")), True)
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    return ordered.select(
        "conv_id",
        F.md5(F.array_join("t.id", "")).alias("sequence_id"),
        F.concat(F.array(F.lit("")), F.col("t.id")).alias("path"),
        F.concat(F.array(F.lit(0)), F.col("t.words")).alias("words"),
    )


def _shared_turns(low: Column, high: Column) -> Column:
    """How many turns the smallest and largest sequence begin with, which all between them share."""
    differs = F.array_position(F.zip_with(low, high, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(low)).otherwise(differs - 1).cast("int")


def _burst(rows: DataFrame, container_turns: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers that fit one task, and the heads of each round of bursts."""
    settled, rounds = None, []
    while True:
        sizes = rows.groupBy("container").agg(F.sum(F.size("path") - F.col("start")).alias("turns"), F.count("*").alias("n"))
        large = staged(sizes.where((F.col("turns") > container_turns) & (F.col("n") > 1)).select("container"), "trie_large")
        if large.isEmpty():
            return rows if settled is None else settled.unionByName(rows), rounds
        kept = rows.join(large, "container", "left_anti")
        settled = kept if settled is None else settled.unionByName(kept)
        bursting = rows.join(large, "container", "left_semi")
        heads = staged(_heads(bursting), "trie_heads")
        rounds.append(heads)
        to = heads.select("container", "shared", F.col("conv_id").alias("head_conv_id"))
        deeper = bursting.join(to, "container").where(F.size("path") > F.col("shared"))
        next_turn = F.element_at("path", F.col("shared") + 1)
        rows = staged(
            deeper.select(
                "sequence_id", "convs", "conv_id", "path", "words",
                F.md5(F.concat("container", F.lit(" "), next_turn)).alias("container"),
                F.col("shared").alias("start"),
                F.col("head_conv_id").alias("parent_conv_id"),
                F.col("container").alias("head"),
            ),
            "trie_rows",
        )


def _heads(bursting: DataFrame) -> DataFrame:
    """One row per bursting container: the turns that all its conversations share."""
    ends = bursting.groupBy("container", "start", "parent_conv_id", "head").agg(
        F.sum("convs").alias("convs"),
        F.min("conv_id").alias("conv_id"),
        F.min(F.struct("path", "words", "sequence_id")).alias("low"),
        F.max("path").alias("high"),
    )
    return ends.withColumn("shared", _shared_turns(F.col("low.path"), F.col("high"))).select(
        "container", "start", "parent_conv_id", "head", "convs", "conv_id", "shared",
        F.slice("low.words", F.col("start") + 1, F.col("shared") - F.col("start")).alias("words"),
        F.when(F.size("low.path") == F.col("shared"), F.col("low.sequence_id")).alias("sequence_id"),
    )


def _sweep(containers: DataFrame) -> DataFrame:
    """The nodes of every container; ``head`` is set for those right below a head."""

    def sweep_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        nodes = []
        for _, members in groupby(rows, key=attrgetter("container")):
            nodes += _container_nodes(members)
            if len(nodes) >= NODES_PER_BATCH:
                yield _frame(nodes)
                nodes = []
        yield _frame(nodes)

    ordered = containers.repartition("container").sortWithinPartitions("container", "path")
    return ordered.mapInPandas(sweep_all, SWEPT)


def _frame(nodes: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(nodes, columns=[*NODE_COLUMNS, "head"])
    return frame.astype({"parent_conv_id": "Int64"})


class _Node:
    __slots__ = ("depth", "parent", "words", "conv_id", "convs", "children", "leaves", "saved", "sequence_id")

    def __init__(self, depth: int, parent: _Node | None, words: int):
        self.depth, self.parent, self.words = depth, parent, words
        self.conv_id = self.sequence_id = None
        self.convs = self.children = self.leaves = self.saved = 0

    def count(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs

    def close(self) -> None:
        """Adds up the node, whose subtree is complete, and reports to its parent."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words
        if self.parent is not None:
            self.parent.count(self.conv_id, self.convs)
            self.parent.children += 1
            self.parent.leaves += self.leaves
            self.parent.saved += self.saved


def _container_nodes(members: Iterator[tuple]) -> list[tuple]:
    """Sweeps sorted sequences: what a sequence doesn't share with the one before it is new."""
    nodes, branch, before = [], [], []
    for row in members:
        path, start = row.path, row.start
        shared = start
        while shared < min(len(path), len(before)) and path[shared] == before[shared]:
            shared += 1
        while len(branch) > shared - start:
            branch.pop().close()
        for depth in range(shared, len(path)):
            branch.append(_Node(depth, branch[-1] if branch else None, int(row.words[depth])))
            nodes.append(branch[-1])
        branch[-1].count(row.conv_id, row.convs)
        branch[-1].sequence_id = row.sequence_id
        before = path
    while branch:
        branch.pop().close()
    above = None if pd.isna(row.parent_conv_id) else int(row.parent_conv_id)
    return [
        (n.conv_id, n.depth, n.parent.conv_id if n.parent else above, n.convs, n.children, n.leaves, n.saved,
         n.sequence_id, None if n.parent else row.head)
        for n in nodes
    ]


def _with_heads(swept: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """All nodes: those of the containers and, deepest first, those of the heads above them."""
    nodes = swept
    reports = swept.where("head is not null").select("head", "n_leaves", "saved_tokens")
    for heads in reversed(rounds):
        totals = reports.groupBy(F.col("head").alias("container")).agg(
            F.count("*").alias("children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
        )
        chain = heads.join(totals, "container").select("*", F.posexplode("words").alias("place", "own_words"))
        last = F.col("place") == F.size("words") - 1
        below = F.aggregate(
            F.slice("words", F.col("place") + 1, F.size("words")), F.lit(0).cast("long"), lambda total, w: total + w
        )
        chain = staged(
            chain.select(
                "conv_id",
                (F.col("start") + F.col("place")).cast("long").alias("depth"),
                F.when(F.col("place") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                F.col("convs").alias("n_convs"),
                F.when(last, F.col("children")).otherwise(F.lit(1)).cast("long").alias("n_children"),
                "n_leaves",
                (F.col("saved") + (F.col("convs") - 1) * below).alias("saved_tokens"),
                F.when(last, F.col("sequence_id")).alias("sequence_id"),
                F.when(F.col("place") == 0, F.col("head")).alias("head"),
            ),
            "trie_chain",
        )
        nodes = nodes.unionByName(chain)
        reports = reports.unionByName(chain.where("head is not null").select("head", "n_leaves", "saved_tokens"))
    return nodes.select(*NODE_COLUMNS)

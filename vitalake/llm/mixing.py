"""Mixing sources to target weights by merging their blocks pair by pair.

Each source's documents are cut into blocks. The two lightest sources are merged
into one stream, that stream and the next lightest again, until one is left. In
every merge the first part has had ``round(n * share)`` of the first ``n``
blocks. A block's slot follows from its number by whole-number arithmetic along
its source's merges, so no schedule is stored however long the table is, and a
source's distance from its target does not grow with it: about one block at most.

When a source runs out, the others go on from that slot in the same proportions
to each other, so every document is placed exactly once.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import orderable_columns

#: Weights are whole shares of so many slots; the rounding stays below one block for two billion blocks.
CYCLE_SLOTS = 2**30
BLOCK_DOCS = 16
RANK_BUCKETS = 4096


def merge_paths(quotas: dict) -> dict[str, list[dict]]:
    """Each source's merges from the first to the last: its part's ``quota`` of ``total``, and if it is the first part."""
    paths: dict[str, list[dict]] = {s: [] for s in quotas}
    heap = [(q, i, [s]) for i, (s, q) in enumerate(sorted(quotas.items()))]
    heapq.heapify(heap)
    while len(heap) > 1:
        parts = heapq.heappop(heap), heapq.heappop(heap)
        total = parts[0][0] + parts[1][0]
        for part, leads in zip(parts, (True, False)):
            for s in part[2]:
                paths[s].append({"quota": part[0], "total": total, "leads": leads})
        heapq.heappush(heap, (total, len(quotas) + parts[0][1], parts[0][2] + parts[1][2]))
    return paths


def block_slot(block: int, path: list[dict]) -> int:
    """The slot of a source's block, both counted from 0."""
    for m in path:
        ahead = (2 * block + 1) * m["total"] - m["leads"]
        block = ahead // (2 * m["quota"])
    return block


def blocks_before(slot: int, path: list[dict]) -> int:
    """How many of a source's blocks lie before the slot."""
    for m in reversed(path):
        lead = m["quota"] if m["leads"] else m["total"] - m["quota"]
        led = (2 * lead * slot + m["total"]) // (2 * m["total"])
        slot = led if m["leads"] else slot - led
    return slot


def cycle_quotas(weights: dict, slots: int) -> dict:
    """The weights as whole shares of about ``slots``: each at least one, by largest remainder."""
    total = sum(weights.values())
    exact = {s: w * slots / total for s, w in weights.items()}
    quotas = {s: max(1, int(x)) for s, x in exact.items()}
    spare = slots - sum(quotas.values())
    for s in sorted(exact, key=lambda s: int(exact[s]) - exact[s])[: max(0, spare)]:
        quotas[s] += 1
    return quotas


def mixing_phases(blocks: dict, weights: dict, slots: int) -> list[dict]:
    """Stretches of the order, each up to the slot where a source runs out: at most one per source.

    ``blocks`` counts each source's blocks. Every phase lists, per source, its
    merges and the range of blocks it places.
    """
    left, phases, start = {s: n for s, n in blocks.items() if n}, [], 0
    while left:
        paths = merge_paths(cycle_quotas({s: weights[s] for s in left}, slots))
        length = min(block_slot(n - 1, paths[s]) for s, n in left.items()) + 1
        placed = {s: blocks_before(length, paths[s]) for s in left}
        sources = [
            {"source": s, "path": paths[s], "first": blocks[s] - left[s], "last": blocks[s] - left[s] + placed[s]}
            for s in sorted(left)
        ]
        phases.append({"start": start, "sources": sources})
        start += length
        left = {s: n - placed[s] for s, n in left.items() if n > placed[s]}
    return phases


def _ranges(spark: SparkSession, phases: list[dict]) -> DataFrame:
    """Each source's block range and merges in each phase."""
    schema = (
        "array<struct<start:bigint,sources:array<struct<source:string,first:bigint,last:bigint,"
        "path:array<struct<quota:bigint,total:bigint,leads:boolean>>>>>>"
    )
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(phases)), schema)))
    return plan.select("start", F.inline("sources")).where("first < last")


def _slot(block: Column, path: Column) -> Column:
    """``block_slot`` as an expression."""

    def merged(at: Column, m: Column) -> Column:
        ahead = (2 * at + 1) * m["total"] - m["leads"].cast("bigint")
        return F.call_function("div", ahead, 2 * m["quota"])

    return F.aggregate(path, block, merged)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    cycle_slots: int = CYCLE_SLOTS,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """The documents with ``mix_block`` and ``mix_position``, their place in the mixed order.

    Columns that already have these names are replaced.

    ``weights`` gives sources their share of the blocks; a source without a
    positive weight counts with the smallest one given, so no row is lost.
    By default a source weighs the square root of its document count, which
    lifts small sources and holds a dominant one back. Null is a source of its
    own. Within a source documents come in a fixed shuffled order. Positions
    are unique; they skip numbers only where a source's last block is not
    full. An empty table gives an empty result.

    Only one count per source reaches the Spark driver.
    """
    place = {"mix_block": "__block", "mix_position": "__position"}
    others = [c for c in docs.columns if c not in place]
    return _placed(docs, weights, cycle_slots, block_docs).select(
        *others, *[F.col(hidden).alias(name) for name, hidden in place.items()]
    )


def _placed(docs: DataFrame, weights: dict[str, float] | None, cycle_slots: int, block_docs: int) -> DataFrame:
    """The documents with ``__block`` and ``__position``."""
    key = F.to_json(F.struct("source"))  # never null, so null sources join like any other
    counts = {r["k"]: (r["source"], r["n"]) for r in docs.groupBy(key.alias("k"), "source").agg(
        F.count("*").alias("n")).collect()}
    if weights is None:
        share = {k: n**0.5 for k, (_, n) in counts.items()}
    else:
        given = {s: w for s, w in weights.items() if w and w > 0}
        share = {k: given.get(s, min(given.values(), default=1.0)) for k, (s, _) in counts.items()}
    phases = mixing_phases({k: -(-n // block_docs) for k, (_, n) in counts.items()}, share, cycle_slots)
    ranges = _ranges(docs.sparkSession, phases)

    rows = docs.withColumns({"__key": key, "__bucket": F.pmod(F.xxhash64("doc_id"), F.lit(RANK_BUCKETS))})
    before = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("__key", "__bucket")
        .agg(F.count("*").alias("__n"))
        .select("__key", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy("__key", "__bucket").orderBy("doc_id", F.xxhash64(*orderable_columns(docs)))
    ranked = (
        rows.withColumn("__place", F.row_number().over(within) - 1)
        .join(offsets, ["__key", "__bucket"])
        .withColumn("__rank", F.col("__before") + F.col("__place"))
        .withColumn("__block", F.expr(f"__rank div {block_docs}"))
    )
    ranges = ranges.select(*[F.col(c).alias(f"__{c}") for c in ranges.columns])
    block, first = F.col("__block"), F.col("__first")
    # The ranges are bounded by the square of the number of sources.
    placed = ranked.join(
        F.broadcast(ranges),
        (F.col("__key") == F.col("__source")) & (block >= first) & (block < F.col("__last")),
    )
    slot = F.col("__start") + _slot(block - first, F.col("__path"))
    position = slot * block_docs + F.col("__rank") % block_docs
    return placed.select(*docs.columns, "__block", position.alias("__position"))


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents sorted into the mixed order, in the columns of ``docs``."""
    return _placed(docs, weights, CYCLE_SLOTS, BLOCK_DOCS).orderBy("__position").select(*docs.columns)

"""Packing documents into fixed-length sequences as a cutting-stock problem.

Documents are cut into pieces of at most one sequence. The histogram of piece
lengths, whose size does not depend on the data, goes to a linear program over
patterns (how many pieces of each length share a sequence). Column generation
prices new patterns with a knapsack recursion until none improves the program;
the patterns are rounded down and the few pieces left over are packed greedily.
Pieces are ranked within their length and take the slots of their length in
that order, which is a join with the small slot table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import staged, text_or_empty
from vitalake.llm.tokens import text_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
LENGTH_STEP = 8
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, ids_crc32 bigint, "
    "size_class int, part int, part_rank bigint"
)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The knapsack filling of greatest value: its value and how often it takes each size."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value = values[:fits] + best[room - sizes[:fits]]
        i = int(value.argmax())
        best[room], taken[room] = value[i], i
        if best[room - 1] > best[room]:
            best[room], taken[room] = best[room - 1], -1
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), counts


def greedy_pattern(left: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The largest pieces still wanted that fit together."""
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for i in np.flatnonzero(left > 0)[::-1]:
        counts[i] = min(np.ceil(left[i]), room // sizes[i])
        room -= counts[i] * sizes[i]
    return counts


def _repeats(left: np.ndarray, counts: np.ndarray) -> tuple[float, int]:
    """How often ``left`` allows the pattern, and the size that then runs out."""
    allowed = np.where(counts > 0, left / np.maximum(counts, 1), np.inf)
    return allowed.min(), int(allowed.argmin())


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Their product, without the thread pool that numpy's own product would start."""
    return (matrix * vector).sum(axis=1)


def _exchange(inverse: np.ndarray, change: np.ndarray, i: int) -> np.ndarray:
    """The inverse after column ``i`` of the basis is replaced; ``change`` is the new one in the old basis."""
    row = inverse[i] / change[i]
    inverse = inverse - change[:, None] * row
    inverse[i] = row
    return inverse


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Patterns with their number of sequences that together hold exactly ``demand`` pieces.

    ``sizes`` ascend. Patterns count the pieces of each size in one sequence.
    The linear program starts from greedy patterns and ends within 0.1 % of its
    lower bound.
    """
    if not len(sizes):
        return []
    wanted = demand + np.sqrt(np.arange(2, len(sizes) + 2)) * 1e-3 % 0.01  # no two sizes run out together
    left, patterns, inverse = wanted.copy(), np.zeros((len(sizes),) * 2, np.int64), np.eye(len(sizes))
    while (left > 0).any():
        counts = greedy_pattern(left, sizes, capacity)
        n, i = _repeats(left, counts)
        left = np.maximum(left - n * counts, 0)
        left[i] = 0
        patterns[i], inverse = counts, _exchange(inverse, _times(inverse, counts), i)
    bound = (sizes * wanted).sum() / capacity
    for _ in range(10 * len(sizes)):
        used = _times(inverse, wanted)
        value, counts = best_pattern(inverse.sum(axis=0), sizes, capacity)
        bound = max(bound, used.sum() / value)
        if value <= 1 + 1e-6 or used.sum() <= 1.001 * bound:
            break
        change = _times(inverse, counts)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        i = int(ratio.argmin())
        patterns[i], inverse = counts, _exchange(inverse, change, i)

    plan, left = [], demand.copy()
    for n, counts in zip(np.floor(_times(inverse, wanted)), patterns):
        n = min(int(n), int(_repeats(left, counts)[0]))
        if n > 0:
            plan.append((n, counts))
            left = left - n * counts
    while left.any():
        counts = greedy_pattern(left, sizes, capacity)
        n = int(_repeats(left, counts)[0])
        plan.append((n, counts))
        left = left - n * counts
    return plan


def cut_pieces(docs: DataFrame, end_id: int, sequence_tokens: int, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of at most one sequence."""
    path = tokenizer or tokenizer_file()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(path)
        part, ranks = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                ids = np.append(ids, encoder.dtype.type(end_id))
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    size = -(-len(piece) // LENGTH_STEP)
                    rank = ranks[size] = ranks.get(size, -1) + 1
                    crc = zlib.crc32(piece.astype("<u4"))
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), crc, size, part, rank))
            pieces = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])
            yield pieces.astype({"doc_id": "Int64"})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(cut, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Every piece of every document with its sequence and offset there.

    Returns ``doc_id, start, length, doc_tokens, ids, ids_crc32, sequence_id,
    offset``; ``ids`` are the stored token bytes, and ``ids_crc32`` covers them in
    4 bytes each. Offsets in a sequence are gapless from 0; what a sequence
    lacks to its full length is padding. Null text counts as empty and yields
    the end id alone. Repeated rows and rows without an id are packed like any
    other. An empty table gives an empty result. ``sequence_tokens`` must be a
    multiple of the length step, 8.
    """
    spark = docs.sparkSession
    pieces = staged(cut_pieces(docs, end_id, sequence_tokens, tokenizer), "pieces")
    counts = pieces.groupBy("part", "size_class").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "size_class", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    histogram = sorted(map(tuple, counts.groupBy("size_class").agg(F.sum("n")).collect()))
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots, first_slot, sequence = [], dict.fromkeys(sizes.tolist(), 0), 0
    for n, pattern in cutting_patterns(sizes, demand, sequence_tokens // LENGTH_STEP):
        for size, copies in zip(sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist()):
            slots.append((size, first_slot[size], first_slot[size] + n * copies, copies, sequence))
            first_slot[size] += n * copies
        sequence += n
    slots = spark.createDataFrame(slots, "slot_class int, first bigint, last bigint, copies bigint, sequence bigint")

    rank = F.col("rank")
    placed = (
        pieces.join(offsets, ["part", "size_class"])
        .withColumn("rank", F.col("before") + F.col("part_rank"))
        .join(  # a few rows per length class, whatever the number of documents
            F.broadcast(slots),
            (F.col("size_class") == F.col("slot_class")) & (rank >= F.col("first")) & (rank < F.col("last")),
        )
        .withColumn("sequence_id", F.expr("sequence + (rank - first) div copies"))
    )
    ahead = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size_class"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "ids_crc32",
        "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
    )

"""Comparing the members of large groups block by block.

A group of any size is spread over tasks that hold two blocks each; pairs are
compared inside the tasks and never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(members: DataFrame, key: str, id_column: str, block: int) -> DataFrame:
    """Deals each group's members into blocks of about ``block`` rows and lets every two blocks meet.

    A member appears once in every pair of blocks that holds its own; ``cell``
    names the pair, ``own`` the member's block and ``alone`` a block that meets
    itself. Groups of one are left out.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / block)
    return (
        members.join(sizes, key)
        .withColumns({"parts": parts, "own": F.pmod(F.xxhash64(id_column), parts)})
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("alone", F.col("own") == F.col("other"))
        .drop("members", "parts", "other", key)
    )


def per_cell(
    rows: DataFrame, work: Callable[[pd.DataFrame], tuple[np.ndarray, ...]], columns: tuple[str, ...] = ("a", "b")
) -> DataFrame:
    """Runs ``work`` on the rows of each cell of two or more, many small cells in one task.

    ``work`` returns one array of whole numbers per output column.
    """

    schema = ", ".join(f"{c} bigint" for c in columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cells = rest["cell"].to_numpy()
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            if len(starts) > 1:
                yield links(rest, starts)
                rest = rest.iloc[starts[-1] :].reset_index(drop=True)
        if rest is not None and len(rest):
            yield links(rest, np.array([0, len(rest)]))

    def links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        found = [work(rows.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:]) if b - a > 1]
        found = [np.concatenate(x) for x in zip(*found)] or [[]] * len(columns)
        return pd.DataFrame(dict(zip(columns, found)), dtype="int64")

    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, schema)

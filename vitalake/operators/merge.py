"""Keyed upsert of a batch into a table, without a transactional table format.

Plain Parquet has no ``MERGE INTO``, so the merged table is computed as a
DataFrame and written as the table's next version:

* rows whose key the batch does not carry are kept unchanged (anti-join);
* batch rows take all their values, NULLs included; a matched key keeps the
  table's creation time and gets ``updated = now``, a new key gets
  ``created = now`` and ``updated = NULL``.

Both joins put the table on one side and only the batch's keys on the other,
so adaptive execution can broadcast the keys of a small batch and the large
table is scanned without a shuffle; a large batch falls back to sort-merge.
There is no delete clause.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.expressions import audit_timestamp


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    columns: list[str],
    now: _dt.datetime | None = None,
    created: str = "ingestion_date",
    updated: str = "update_date",
) -> DataFrame:
    """The whole table after merging ``updates`` on ``key``; one row per key.

    ``updates`` must hold one row per key and every column of ``columns``
    except the two audit columns, which the merge sets.
    """
    stamp = audit_timestamp(now)
    batch_keys = updates.select(key)
    matched = (
        target.select(key, F.col(created).alias("_kept_created"))
        .join(batch_keys, key, "left_semi")
        .withColumn("_matched", F.lit(True))
    )
    merged = (
        updates.join(matched, key, "left")
        .withColumn(created, F.when(F.col("_matched"), F.col("_kept_created")).otherwise(stamp))
        .withColumn(updated, F.when(F.col("_matched"), stamp))
        .select(*columns)
    )
    untouched = target.join(batch_keys, key, "left_anti").select(*columns)
    return untouched.unionByName(merged)

"""Exact deduplication by a 128-bit content hash with a byte comparison inside each group.

Rows are dealt by the hash of their text; Spark's grouping then compares the
texts byte for byte, so two different texts that share a hash stay apart.
Copies are combined before the shuffle: a text that fills a third of the
table travels once per task, not once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import orderable_columns, text_or_empty


def content_hash(text: Column) -> Column:
    """128 bits of the text's content (MD5), as 16 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """One row per document with the copy that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Null text counts
    as empty. The largest ``doc_id`` of equal texts stays; among rows that repeat
    both id and text exactly one is marked as kept. Rows without an id come
    last: one of them stays only when no copy has an id. An empty table gives
    an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    keyed = texts.withColumn("hash", hash_of(F.col("text")))
    groups = (
        keyed.groupBy("hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    )
    rows = (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .groupBy("doc_id", "text_sha256")
        .agg(F.count("*").alias("repeats"))
    )
    return (
        rows.join(groups, "text_sha256")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """The documents without exact copies, in the columns of ``docs``.

    Of equal texts (null counts as empty) the whole row with the largest
    ``doc_id`` stays; ties on the id are settled by the other columns, so the
    choice is the same on every run. Map columns are kept but settle no ties.
    """
    ordered = orderable_columns(docs)
    others = [c for c in ordered if c not in ("doc_id", "text")]
    unordered = [c for c in docs.columns if c not in ordered]
    rest = F.struct(*unordered) if unordered else F.lit(None)
    row = F.struct("doc_id", *others, F.col("text").isNull().alias("__empty"))
    kept = (
        docs.select(row.alias("row"), rest.alias("rest"), text_or_empty().alias("text"))
        .groupBy(hash_of(F.col("text")).alias("hash"), "text")
        .agg(F.max("row").alias("row"), *([F.max_by("rest", "row").alias("rest")] if unordered else []))
    )
    text = F.when(~F.col("row")["__empty"], F.col("text")).alias("text")

    def column(name: str) -> Column:
        return text if name == "text" else F.col("rest" if name in unordered else "row")[name].alias(name)

    return kept.select(*map(column, docs.columns))

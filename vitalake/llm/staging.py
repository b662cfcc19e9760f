"""Intermediate tables shared by all executors.

A table that later steps read more than once is written below the cluster's
shared folder and read back, so a lost executor costs a re-read of files and
never a recomputation of the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.sources.tables import new_work_dir, source_table, write_table


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and returns it read back."""
    return write_table(df, new_work_dir(df.sparkSession, name))


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "documents")


def orderable_columns(df: DataFrame) -> list[str]:
    """The columns that Spark can sort and hash: all but those that hold maps or variants."""
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    return [name for name, kind in types.items() if "map<" not in kind and "variant" not in kind]


def text_or_empty(column: str = "text"):
    """The whole text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))

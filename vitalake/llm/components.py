"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are tied to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``id, component_id``.

    ``links`` has two id columns; direction, repeats and links of a node to
    itself do not matter. The smallest nodes themselves and nodes without links
    have no row. Every round is written to the shared folder, and the number
    of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    ordered = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, before = staged(ordered.distinct(), "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        edges, before = staged(_small_star(_large_star(edges)), "components"), state

"""A Spark session configured the way the lake's jobs expect.

Jobs read and write instants in UTC and rely on adaptive execution to size
shuffles, broadcast small join sides after measuring them and split skewed
partitions. The values given here are set on the builder; ``conf`` overrides
them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-patient streaming state (running sums, dedup keys) lives in RocksDB
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def lake_session(app_name: str = "vitalake", conf: dict[str, str] | None = None) -> SparkSession:
    """Builds or reuses the session with the lake's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

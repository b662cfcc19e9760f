"""Reading and writing the lake's tables.

Tables are folders of Parquet files. Jobs never replace data they did not
write: each batch job writes the table's next version to a fresh folder and
returns a DataFrame read back from it, which also cuts the lineage so that a
lost executor only recomputes from the written files. Append-only tables fed
by streams keep one sub-folder per micro-batch, so a retried batch rewrites
its own folder instead of adding rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.readings import filter_patients


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads ``<source_dir>/<name>.parquet``, the layout of the lake's landed tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def table_glob(source_dir: str, name: str) -> str:
    """A path that names the landed table ``<name>.parquet`` whether it is one file or a folder.

    File streams cannot follow a single file given literally; as a glob the
    path matches exactly that table in either layout.
    """
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads an under-split scan over the cluster before CPU-heavy parsing.

    A table stored as one large row group is read by a single task, which
    would then parse every document alone. When the scan yields fewer tasks
    than the cluster has cores, rows are dealt round-robin to that many
    partitions, at most ``spark.sql.shuffle.partitions`` so that a small
    table on a large cluster is not cut into thousands of slivers. A scan
    that is already split (the normal case for a large table) is returned
    unchanged, with no shuffle added.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = min_partitions or min(spark.sparkContext.defaultParallelism, shuffle)
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A table by catalog name, or by folder when the argument is a path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, stream checkpoints and intermediate tables live below it, so
    every executor sees them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/vitalake/{job}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Writes a DataFrame as Parquet and returns it read back from the files.

    By default the folder must not exist yet: jobs write each table version
    to a fresh folder and never replace data they did not write.
    ``cluster_by`` sorts rows within each file (no shuffle), so Parquet
    statistics on those columns let key filters skip row groups.
    """
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_appended_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads an append-only table whose batches sit in sub-folders.

    ``mergeSchema`` reconciles batches written before and after new columns
    were added: older rows read NULL in them. With a ``schema``, a table that
    has received no batch yet reads as empty.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    if schema is None:
        return reader.parquet(path)
    return _or_empty(spark, lambda: reader.schema(schema).parquet(path), schema)


def read_or_empty(
    spark: SparkSession, path: str, schema, read: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """A table read with a known schema; empty when nothing has been written there yet.

    ``read`` reads formats other than Parquet.
    """
    return _or_empty(spark, lambda: (read or spark.read.schema(schema).parquet)(path), schema)


def _or_empty(spark: SparkSession, read, schema) -> DataFrame:
    try:
        return read()
    except AnalysisException:
        return spark.createDataFrame([], schema)


def patient_bucket(patient_id, buckets: int):
    """The hash bucket of a patient id, ``pmod(xxhash64(id), buckets)``."""
    return F.pmod(F.xxhash64(patient_id), F.lit(buckets))


def read_patient_buckets(
    spark: SparkSession, path: str, ids: DataFrame, buckets: int, schema, key: str = "patient_id"
) -> DataFrame:
    """Rows of the requested patients from a table split into ``patient_bucket`` folders.

    The buckets of the requested ids (at most ``buckets`` values) are computed
    by Spark and only those folders are listed and read; the rows are then
    restricted to the ids themselves (a short id list as a scan filter).
    """
    wanted = ids.select(F.col("id").alias(key)).distinct()
    hit = sorted(r[0] for r in wanted.select(patient_bucket(key, buckets)).distinct().collect())
    if not hit:
        return spark.createDataFrame([], schema)
    folders = f"{path.rstrip('/')}/*/patient_bucket={{{','.join(str(b) for b in hit)}}}"
    rows = _or_empty(
        spark,
        lambda: spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(folders),
        schema,
    )
    return filter_patients(rows, ids, key=key)


def read_evolved_table(spark: SparkSession, path: str) -> DataFrame:
    """An append-only table whose later appends added columns; older rows show NULL."""
    return read_appended_table(spark, path)


def ensure_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema,
    partition_by: list[str] | None = None,
) -> None:
    """Registers an external Parquet table at ``path`` if the catalog lacks it."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")


def repoint_table(spark: SparkSession, name: str, path: str) -> None:
    """Points a catalog table at a freshly written version folder."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

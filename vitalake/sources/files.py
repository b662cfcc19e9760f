"""Landing source patient files in the bronze zone, unchanged.

Landing never looks inside a file: bytes and length are copied as they are,
and each file is addressed by the UTC date of its modification time and its
file name. The bronze table is partitioned by year, month and day, so readers
of one day prune every other folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.expressions import file_name, landing_path, utc_date
from vitalake.sources.tables import read_or_empty, read_table_if_present

BRONZE_PARTITIONS = ["year", "month", "day"]


def land_raw_files(files: DataFrame) -> DataFrame:
    """Source files with their bronze address; one row per source path."""
    day = utc_date("modification_time")
    return files.select(
        "path",
        landing_path(file_name("path"), "modification_time").alias("bronze_path"),
        file_name("path").alias("file_name"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        "length",
        "content",
        "modification_time",
    )


def write_bronze(landed: DataFrame, bronze_dir: str) -> DataFrame:
    """Appends the files not landed before to the bronze table, one folder per UTC day.

    A file already in bronze (same path and modification time) is skipped, so
    landing the same input twice leaves the same rows and nothing is ever
    deleted. The check joins on the landing day first, letting dynamic
    partition pruning read only the days the batch touches. Rows are
    clustered by day before the write so that each task writes few folders,
    and a day with much data is split over several tasks.
    """
    spark = landed.sparkSession
    existing = read_table_if_present(spark, bronze_dir)
    new = landed
    if existing is not None:
        seen = existing.select(*BRONZE_PARTITIONS, "path", "modification_time")
        new = landed.join(seen, [*BRONZE_PARTITIONS, "path", "modification_time"], "left_anti")
    new.hint("rebalance", *BRONZE_PARTITIONS).write.mode("append").partitionBy(*BRONZE_PARTITIONS).parquet(bronze_dir)
    return read_or_empty(spark, bronze_dir, landed.schema)


def read_binary_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Files of a folder tree as ``path, modification_time, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def bronze_daily_inventory(files: DataFrame) -> DataFrame:
    """Files, bytes and empty files landed per UTC day."""
    return files.groupBy(utc_date("modification_time").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
    )



def read_json_documents(
    spark: SparkSession, path: str, schema, multi_line: bool = True, corrupt_column: str | None = None
) -> DataFrame:
    """JSON documents under a folder tree with a fixed schema; undeclared fields are ignored.

    ``multi_line`` reads one pretty-printed document (or array of documents)
    per file; set it False for JSON Lines, where multi-line reading would keep
    only each file's first record. With ``corrupt_column`` the raw text of an
    unparseable record is kept there (the column is added to the schema).
    """
    reader = spark.read.option("multiLine", str(multi_line).lower()).option("recursiveFileLookup", "true")
    if corrupt_column:
        schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).json(path)

"""Streaming ingestion: new patient files to bronze, observation messages to silver."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake import schemas
from vitalake.operators.observations import MESSAGE_KEY, classify_messages, flatten_observation
from vitalake.sources.files import BRONZE_PARTITIONS, land_raw_files
from vitalake.sources.tables import patient_bucket
from vitalake.streaming.io import resume_stream, stream_folder, write_batch

# How long after a message was read its copies are still recognised.
DEDUP_WINDOW = "7 days"


def patient_file_stream(
    spark: SparkSession,
    source: str,
    source_format: str = "binaryFile",
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Newly arrived patient files as ``path, modification_time, length, content``.

    ``binaryFile`` follows a folder of real files, oldest first (it skips
    empty files); ``parquet`` follows a folder of tables of file rows.
    """
    if source_format == "binaryFile":
        raw = (
            spark.readStream.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("latestFirst", "false")
            .option("pathGlobFilter", glob or "*")
            .load(source)
        )
        return raw.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    return stream_folder(spark, source, schemas.PATIENT_FILE, glob=glob, fmt=source_format, recursive=recursive)


def ingest_new_patient_files(
    spark: SparkSession,
    source: str,
    bronze_dir: str,
    checkpoint: str,
    source_format: str = "binaryFile",
    glob: str | None = None,
    trigger: dict | None = None,
    recursive: bool = False,
) -> StreamingQuery:
    """Lands each new file once in the bronze table, partitioned by UTC day.

    The file sink commits each micro-batch in its own log, so a restart on the
    same checkpoint neither loses nor repeats a file.
    """
    files = patient_file_stream(spark, source, source_format, glob, recursive)
    landed = land_raw_files(files).drop("modification_time")
    writer = (
        landed.writeStream.format("parquet")
        .option("path", bronze_dir)
        .partitionBy(*BRONZE_PARTITIONS)
        .outputMode("append")
    )
    return resume_stream(writer, checkpoint, trigger)


def decoded_message_stream(events: DataFrame, dedup_window: str = DEDUP_WINDOW) -> DataFrame:
    """Messages decoded and classified, each delivered ``(partition, sequence)`` once.

    Keys are kept for ``dedup_window`` of reading time. The watermark follows
    the time at which messages are read, not their arrival, so a message from
    a partition that lags by hours is never late and never dropped. Copies
    are removed before decoding: the deduplication shuffle spreads the
    messages over all shuffle partitions, so the JSON is parsed in parallel
    after it rather than in the source's tasks.
    """
    read = events.withColumn("read_time", F.current_timestamp()).withWatermark("read_time", dedup_window)
    deduped = read.dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return classify_messages(
        deduped,
        keep=["partition", "sequence_number", "enqueued_time", "body"],
        schema=schemas.OBSERVATION_READING_FIELDS,
    )


def accepted_readings(decoded: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Accepted messages as silver readings; ``ingestion_date`` is ``now``, by default processing time."""
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_KEY, *flatten_observation("msg", now))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their reason and raw body, for the quarantine table."""
    return decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "enqueued_time", "reason", "body")


def run_observation_stream(
    events: DataFrame,
    silver_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    writer: str = "inbound",
    trigger: dict | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Decodes inbound messages, appends accepted readings to silver and rejects to quarantine.

    Each micro-batch is persisted once and split in two; both halves go to
    folders named by the batch id, so a retried batch overwrites its own
    output. The readings carry ``partition`` and ``sequence_number`` beyond
    the stored columns, which the silver table takes as added columns.

    With ``buckets``, each batch folder is split into ``patient_bucket=<k>``
    folders by a hash of the patient id (a folder per patient would not
    scale), so readers of a few patients open only their buckets (see
    ``sources.tables.read_patient_buckets``).
    """
    decoded = decoded_message_stream(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # sorted by patient within each file, so row-group statistics let
            # per-patient reads skip most of the table
            readings = accepted_readings(batch)
            partition_by = None
            if buckets:
                readings = readings.withColumn("patient_bucket", patient_bucket("patient_id", buckets))
                partition_by = ["patient_bucket"]
            readings = readings.sortWithinPartitions("patient_id", "ingestion_date")
            write_batch(readings, f"{silver_dir}/{writer}-{batch_id:012d}", partition_by)
            write_batch(rejected_messages(batch), f"{quarantine_dir}/{writer}-{batch_id:012d}")
        finally:
            batch.unpersist()

    return resume_stream(decoded.writeStream.foreachBatch(write), checkpoint, trigger)

"""Following stored readings and publishing the enriched outbound feed.

The readings table is append-only, so its change feed is the stream of its
files: every existing row first, then each appended one, all inserts.

The enriched feed joins each new reading to the patient table as it is at
that micro-batch. A stream joined to a static DataFrame would keep the
patient files it listed at start-up and miss patients merged in later, so
the patient table is re-read inside ``foreachBatch`` for every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalake import schemas
from vitalake.operators.readings import encode_messages, enrich_with_names, filter_patients
from vitalake.streaming.io import resume_stream, stream_folder, write_batch

OUTBOUND_PARTITIONS = 4
# Sequence numbers of one outbound batch start at batch_id * this stride (2**42),
# above any monotonically_increasing_id of at most 511 Spark partitions.
SEQUENCE_STRIDE = 1 << 42
MAX_NUMBERING_PARTITIONS = 511


def read_change_feed(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType = schemas.SILVER_OBSERVATION,
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A table's existing rows, then each appended row, marked ``_change_type = 'insert'``."""
    rows = stream_folder(spark, table_path, schema, glob=glob, recursive=recursive)
    return rows.withColumn("_change_type", F.lit("insert"))


def outbound_envelope(enriched: DataFrame, batch_id: int, partitions: int = OUTBOUND_PARTITIONS) -> DataFrame:
    """Feed rows with a JSON body and the transport envelope a broker would assign.

    Messages of one patient share a transport partition (hash of the patient
    id) and arrive now. Sequence numbers grow with ingestion order: the batch
    is range-partitioned by ingestion time and numbered with
    ``monotonically_increasing_id`` (Spark partition index in the high bits),
    so numbering runs in parallel instead of one task per transport
    partition; numbers are increasing, not dense, and a later batch's numbers
    are higher.
    """
    part = F.pmod(F.xxhash64("patient_id"), F.lit(partitions)).cast("string")
    rows = enriched.select(*schemas.FEED_FIELDS)
    if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= MAX_NUMBERING_PARTITIONS:
        # no explicit count: adaptive execution may merge the ranges of a small batch
        ranged = rows.repartitionByRange("ingestion_date", "patient_id")
    else:
        ranged = rows.repartitionByRange(MAX_NUMBERING_PARTITIONS, "ingestion_date", "patient_id")
    ordered = ranged.sortWithinPartitions("ingestion_date", "patient_id")
    body = encode_messages(ordered, keep=list(schemas.FEED_FIELDS))
    return body.select(
        *schemas.FEED_FIELDS,
        F.col("body").cast("binary").alias("body"),
        part.alias("partition"),
        (F.lit(batch_id).cast("long") * F.lit(SEQUENCE_STRIDE) + F.monotonically_increasing_id()).alias(
            "sequence_number"
        ),
        F.current_timestamp().alias("enqueued_time"),
    )


def publish_enriched_feed(
    readings: DataFrame,
    read_patients: Callable[[], DataFrame],
    outbound_dir: str,
    checkpoint: str,
    writer: str = "enriched",
    partitions: int = OUTBOUND_PARTITIONS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enriches each new reading with its patient's name and publishes it as JSON.

    ``read_patients`` is called once per micro-batch, so patients added after
    the query started are joined from then on. Readings of unknown patients
    are not published. Each batch is written to its own folder, overwriting
    on retry, so a restart neither loses nor repeats a message.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # only the batch's patients are read: a short id list reaches the scan as a filter
            patients = filter_patients(read_patients(), batch.select(F.col("patient_id").alias("id")))
            out = outbound_envelope(enrich_with_names(batch, patients), batch_id, partitions)
            write_batch(out, f"{outbound_dir}/{writer}-{batch_id:012d}")
        finally:
            batch.unpersist()

    return resume_stream(readings.writeStream.foreachBatch(write), checkpoint, trigger)

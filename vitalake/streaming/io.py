"""Stream sources and sinks.

Sources are file folders here and a message broker elsewhere: ``format`` and
``options`` pass straight through to ``readStream``. Every query has its own
checkpoint, so a restarted query resumes where it stopped.

``foreachBatch`` sinks are at-least-once: a batch retried after a failure is
handed over again with the same id. Each batch therefore overwrites its own
folder, named by writer and batch id, which makes the retry harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalake import schemas
from vitalake.sources.lake import Lake

DEFAULT_TRIGGER = {"availableNow": True}
# A backlog of any length is worked off in micro-batches of at most this size.
FILES_PER_BATCH = 1000
MESSAGES_PER_BATCH = 50_000_000


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int = FILES_PER_BATCH,
    recursive: bool = False,
) -> DataFrame:
    """Files of a folder as a stream: existing files first, then each new one, oldest first."""
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("latestFirst", "false")
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder)


def read_message_stream(
    spark: SparkSession,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    schema: T.StructType = schemas.MESSAGE,
) -> DataFrame:
    """An unbounded source of messages as ``partition, sequence_number, body, enqueued_time``.

    File formats read the message envelope as stored; a Kafka source maps
    ``value``, ``partition``, ``offset`` and ``timestamp`` onto it. Micro-batches
    are bounded unless ``options`` sets another bound.
    """
    bound = {"maxOffsetsPerTrigger": MESSAGES_PER_BATCH} if fmt == "kafka" else {"maxFilesPerTrigger": FILES_PER_BATCH}
    reader = spark.readStream.format(fmt).options(**{**bound, **(options or {})})
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("string").alias("partition"),
            F.col("offset").alias("sequence_number"),
            F.col("value").alias("body"),
            F.col("timestamp").alias("enqueued_time"),
        )
    raw = reader.schema(schema).load(path)
    return raw.select("partition", "sequence_number", "body", "enqueued_time")


def with_checkpoint(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> DataStreamWriter:
    """Attaches the query's own checkpoint and trigger; a restart on it resumes the query."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))


def resume_stream(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts or restarts a query on its checkpoint."""
    return with_checkpoint(writer, checkpoint, trigger).start()


def write_batch(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch's output to its own folder.

    The folder is named by the writing query and the batch id, so only a
    retry of that same batch ever writes there again; the retry replaces the
    earlier attempt's files instead of adding its rows a second time.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder)


def batch_folder_sink(
    path: str,
    writer: str,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    partition_by: list[str] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``<path>/<writer>-<n>``, overwriting."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        write_batch(out, f"{path}/{writer}-{batch_id:012d}", partition_by)

    return write


def append_stream(
    df: DataFrame,
    table_path: str,
    checkpoint: str,
    writer: str = "stream",
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously appends a stream to an append-only table, one folder per micro-batch."""
    sink = batch_folder_sink(table_path, writer, partition_by=partition_by)
    return resume_stream(df.writeStream.foreachBatch(sink), checkpoint, trigger)


def publish_messages(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Sends rows carrying a ``body`` to an outbound stream.

    A Parquet folder or the console here; a broker such as Kafka by format
    and options elsewhere (its sink expects ``value``, so ``body`` is renamed).
    """
    if fmt == "kafka":
        df = df.withColumnRenamed("body", "value")
    writer = df.writeStream.format(fmt).options(**(options or {})).outputMode("append")
    if path:
        writer = writer.option("path", path)
    return resume_stream(writer, checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Waits for an available-now query to finish and surfaces its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {query.exception()}")
    return query


def follow_into_lake(
    lake: Lake, name: str, source: DataFrame, store: Callable[[DataFrame, str], None], output_mode: str = "append"
) -> None:
    """Hands each new micro-batch to ``store``, which records it in the ledger under the given name.

    A batch that is in the ledger is never stored again.
    """

    def store_once(batch: DataFrame, batch_id: int) -> None:
        work = f"{name}-{batch_id:012d}"
        if not lake.done(work):
            store(batch, work)

    writer = source.writeStream.foreachBatch(store_once).outputMode(output_mode)
    run_to_end(resume_stream(writer, f"{lake.root}/checkpoints/{name}"))


def stream_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Registers streams and tables as temporary views and queries them with SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

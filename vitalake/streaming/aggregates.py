"""Running per-patient pressure summaries over the inbound stream.

``run_patient_average_stream`` keeps count and means per patient in Spark's
state store (update mode): each micro-batch emits only the patients it
touched, with their new totals, and the state survives restarts in the
checkpoint.

``run_gold_maintenance_stream`` keeps the gold table current as readings
arrive: the same kind of state, fed by the stored readings and the inbound
messages together, emits the touched patients' new means each micro-batch;
gold is read as the newest means per patient joined to the patient table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake import schemas
from vitalake.functions.expressions import pressure_value
from vitalake.sources.tables import read_appended_table, write_table
from vitalake.streaming.ingest import accepted_readings, decoded_message_stream
from vitalake.streaming.io import batch_folder_sink, resume_stream


def run_patient_average_stream(
    events: DataFrame, updates_dir: str, checkpoint: str, writer: str = "averages", trigger: dict | None = None
) -> StreamingQuery:
    """Streams each touched patient's reading count and mean pressures to an update log."""
    readings = accepted_readings(decoded_message_stream(events))
    running = readings.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(pressure_value("systolic_pressure_value")).alias("avg_systolic_pressure"),
        F.avg(pressure_value("diastolic_pressure_value")).alias("avg_diastolic_pressure"),
    )
    sink = batch_folder_sink(updates_dir, writer, prepare=lambda b, i: b.withColumn("batch_id", F.lit(i)))
    return resume_stream(running.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def latest_per_key(updates: DataFrame, key: str, version: str = "batch_id") -> DataFrame:
    """The newest update of each key from an update log (an aggregate, not a window)."""
    cols = [c for c in updates.columns if c not in (key, version)]
    return (
        updates.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(version)).alias("u"))
        .select(key, "u.*")
    )


def run_gold_maintenance_stream(
    stored_readings: DataFrame,
    events: DataFrame,
    gold_dir: str,
    checkpoint: str,
    writer: str = "gold",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps gold current as readings arrive, writing only the patients each batch touches.

    ``stored_readings`` streams the stored readings table (its existing rows
    first) and ``events`` the inbound messages; both feed one streaming
    aggregate whose state holds, per patient, the sums and counts of usable
    pressures and the time the patient first got a reading. Each micro-batch
    writes the means of the patients it touched to
    ``<gold_dir>/<writer>-<batch>``. ``read_gold`` folds these deltas into the
    current table (latest row per id) and adds the demographics, so no batch
    rewrites gold, rescans earlier readings or freezes a patient's record.
    """
    inbound = accepted_readings(decoded_message_stream(events)).select(*schemas.SILVER_OBSERVATION_COLUMNS)
    readings = (
        stored_readings.select(*schemas.SILVER_OBSERVATION_COLUMNS)
        .unionByName(inbound)
        .withColumn("_batch_time", F.current_timestamp())
    )
    s = pressure_value("systolic_pressure_value")
    d = pressure_value("diastolic_pressure_value")
    totals = readings.groupBy(F.col("patient_id").alias("id")).agg(
        F.sum(s).alias("sum_systolic"),
        F.count(s).alias("n_systolic"),
        F.sum(d).alias("sum_diastolic"),
        F.count(d).alias("n_diastolic"),
        F.min("_batch_time").alias("first_seen"),
    )

    def means(batch: DataFrame, batch_id: int) -> DataFrame:
        now = F.current_timestamp()
        return batch.select(
            "id",
            F.try_divide("sum_systolic", "n_systolic").alias("avg_systolic_pressure"),
            F.try_divide("sum_diastolic", "n_diastolic").alias("avg_diastolic_pressure"),
            F.when(F.col("first_seen") < now, now).alias("update_date"),
            F.col("first_seen").alias("ingestion_date"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    sink = batch_folder_sink(gold_dir, writer, prepare=means)
    return resume_stream(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def read_gold(spark: SparkSession, gold_dir: str, patients: DataFrame) -> DataFrame:
    """The current gold table: each patient's newest means with the demographics ``patients`` holds now.

    A renamed patient shows the new name, and one added after their readings
    arrived appears, without a new reading.
    """
    deltas = read_appended_table(spark, gold_dir, schemas.GOLD_DELTA)
    demographics = patients.select("id", *schemas.GOLD_DEMOGRAPHIC_COLUMNS)
    return latest_per_key(deltas, "id").join(demographics, "id").select(*schemas.GOLD_COLUMNS)


def compact_gold(spark: SparkSession, gold_dir: str, patients: DataFrame, out_dir: str) -> DataFrame:
    """Writes the current gold table, folded from the stream's deltas, to a fresh folder.

    The folded table is clustered by id. Nothing is removed: whoever owns
    ``gold_dir`` retires the old deltas once readers use the compacted copy.
    """
    return write_table(read_gold(spark, gold_dir, patients), out_dir, cluster_by=["id"])

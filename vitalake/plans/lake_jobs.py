"""Jobs that write to a lake and can be run on it again.

Each takes ``(spark, source_dir)`` and, where a lake outlives the run,
``lake_dir``: the same folder continues where the last run ended, none starts a
new lake on the stored tables.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.bands import alerting
from vitalake.operators import patients as P
from vitalake.operators.observations import MESSAGE_KEY, classify_messages, distinct_by_key, flatten_observation
from vitalake.operators.readings import encode_messages
from vitalake.plans.lake_run import GOLD, PATIENTS, READINGS
from vitalake.plans.message_jobs import FLATTEN_OBSERVATIONS_SQL, MESSAGES_CTE
from vitalake.plans.patient_batch import upsert_patients, utc_now
from vitalake.plans.patient_jobs import DOCUMENTS_CTE, LATEST_CTE
from vitalake.plans.sqltext import ALERT
from vitalake.sources.lake import Lake, open_lake
from vitalake.sources.tables import ensure_table, new_work_dir, source_table, table_glob, write_table
from vitalake.streaming.feed import read_change_feed
from vitalake.streaming.io import follow_into_lake, stream_sql

QUARANTINE = "quarantined_records"
WAITING_ALERTS, CAUGHT_UP_ALERTS = "waiting_alerts", "caught_up_alerts"
REJECTED, MERGED, SUPERSEDED = "rejected", "merged", "superseded"
TABLE_SCHEMAS = {PATIENTS: schemas.SILVER_PATIENT, READINGS: schemas.SILVER_OBSERVATION, GOLD: schemas.GOLD}


def _lake(spark: SparkSession, source_dir: str, lake_dir: str | None, job: str, tables: list[str]) -> Lake:
    stored = {t: f"{source_dir.rstrip('/')}/{t}.parquet" for t in tables}
    return open_lake(spark, lake_dir or new_work_dir(spark, job), stored)


# Tables by name


def lake_database(source_dir: str) -> str:
    """The catalog database of the lake whose tables lie in a folder."""
    return "lake_" + hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]


def lake_table_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registers the lake's tables in its own database and reports each one's size and freshness.

    Tables that are registered already stay as they are; all are read by name.
    """
    database = lake_database(source_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    reports = []
    for name, schema in TABLE_SCHEMAS.items():
        ensure_table(spark, f"{database}.{name}", f"{source_dir.rstrip('/')}/{name}.parquet", schema)
        written = [F.max(c) for c in ("ingestion_date", "update_date") if c in schema.names]
        reports.append(
            spark.table(f"{database}.{name}").agg(
                F.count("*").alias("row_count"),
                F.count_distinct("patient_id" if name == READINGS else "id").alias("patients"),
                (F.greatest(*written) if len(written) > 1 else written[0]).alias("last_written"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# Quarantined records


def quarantine_reprocessing(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Checks all quarantined records anew, merges those that now pass and tells what became of each."""
    tables = [QUARANTINE, PATIENTS, READINGS]
    return reprocess_quarantine(_lake(spark, source_dir, lake_dir, "quarantine", tables), utc_now())


def reprocess_quarantine(lake: Lake, now: _dt.datetime) -> DataFrame:
    """One row per quarantined document: merged, superseded by a later record, or rejected again.

    Accepted readings are appended and the latest document of each patient is
    merged, unless the patient's row was written after it arrived. Rejected
    documents stay in quarantine with their new reason, one by one if they came
    in an array. All tables change in one step.
    """
    work = f"quarantine-{uuid.uuid4().hex[:12]}"
    folder = lake.new_folder(work)
    records = lake.read(QUARANTINE, schemas.QUARANTINED_RECORD)
    patients = lake.read(PATIENTS, schemas.SILVER_PATIENT)

    files = records.where("source = 'patient_file'").select(
        F.struct("quarantine_id", "element").alias("path"), F.col("received_time").alias("modification_time"), "content"
    )
    documents = write_table(P.classify_documents(files), f"{folder}/documents")
    valid = P.valid_from(documents)
    written = patients.select("id", F.coalesce("update_date", "ingestion_date").alias("written"))
    latest = P.dedupe_documents(valid).join(written, "id", "left")
    merged = latest.where("written is null or written <= modification_time").drop("written", "versions")
    merged = write_table(merged, f"{folder}/merged_documents")
    winners = merged.select("path", F.coalesce("element", F.lit(-1)).alias("place"), F.lit(MERGED).alias("outcome"))
    judged = documents.withColumn("place", F.coalesce("element", F.lit(-1))).join(winners, ["path", "place"], "left")
    document_rows = judged.select(
        "path.quarantine_id",
        F.coalesce("path.element", "element").alias("element"),
        F.col("element").alias("place"),
        F.lit("patient_file").alias("source"),
        F.when(F.col("reason").isNull(), F.col("doc.id")).alias("record_id"),
        F.when(F.col("reason").isNotNull(), REJECTED).otherwise(F.coalesce("outcome", F.lit(SUPERSEDED))).alias("outcome"),
        "reason",
    )

    bodies = records.where("source = 'observation_message'").select("quarantine_id", F.col("content").alias("body"))
    messages = classify_messages(bodies, ["quarantine_id"], schemas.OBSERVATION_READING_FIELDS)
    messages = write_table(
        messages.select("quarantine_id", "reason", *flatten_observation("msg", now)), f"{folder}/messages"
    )
    accepted = F.col("reason").isNull()
    message_rows = messages.select(
        "quarantine_id",
        F.lit(None).cast("int").alias("element"),
        F.lit(None).cast("int").alias("place"),
        F.lit("observation_message").alias("source"),
        F.when(accepted, F.col("id")).alias("record_id"),
        F.when(accepted, MERGED).otherwise(REJECTED).alias("outcome"),
        "reason",
    )
    outcomes = write_table(document_rows.unionByName(message_rows), f"{folder}/outcomes")

    write_table(upsert_patients(patients, merged, now, folder), f"{folder}/patients", cluster_by=["id"])
    write_table(messages.where(accepted).select(*schemas.SILVER_OBSERVATION_COLUMNS), f"{folder}/readings")
    write_table(_still_quarantined(records, outcomes, now), f"{folder}/quarantine")
    lake.record(
        work,
        replaced={PATIENTS: f"{folder}/patients", QUARANTINE: f"{folder}/quarantine"},
        appended={READINGS: f"{folder}/readings"},
    )
    return outcomes.drop("place")


def _still_quarantined(records: DataFrame, outcomes: DataFrame, now: _dt.datetime) -> DataFrame:
    """Rejected documents with their new reason; one out of an array has only its own text."""
    rejected = outcomes.where(F.col("outcome") == REJECTED).select(
        "quarantine_id", F.col("element").alias("own_element"), "place", F.col("reason").alias("new_reason")
    )
    own_text = F.get(F.from_json(F.col("content").cast("string"), "array<string>"), F.col("place"))
    own_text = F.when(own_text.startswith("{"), own_text).otherwise("{}")  # no other element is a document
    stored_element = F.col("element").isNull() | F.col("element").eqNullSafe(F.col("own_element"))
    return records.join(rejected, "quarantine_id").where(stored_element).select(
        "quarantine_id",
        "source",
        "received_time",
        F.lit(now).alias("quarantined_time"),
        F.col("new_reason").alias("reason"),
        F.when(F.col("place").isNull(), F.col("content")).otherwise(own_text.cast("binary")).alias("content"),
        F.col("own_element").alias("element"),
    )


# Alerts of patients who were unknown when they arrived


def catch_up_alerts(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Publishes alerts that were held back until their patient's file landed; returns all published ones."""
    lake = _lake(spark, source_dir, lake_dir, "catch-up", [PATIENTS])
    publish_late_alerts(
        lake,
        source_table(spark, source_dir, "observation_events"),
        source_table(spark, source_dir, "patient_files"),
        lake.read(PATIENTS, schemas.SILVER_PATIENT),
    )
    return lake.read(CAUGHT_UP_ALERTS, schemas.CAUGHT_UP_ALERT).drop("body")


def publish_late_alerts(lake: Lake, messages: DataFrame, files: DataFrame, patients: DataFrame) -> None:
    """Publishes alerting readings whose patient became known after they arrived, each one once.

    ``messages`` and ``files`` are those that are new, or all; ``patients`` is
    the patient table before the files are merged. Alerts of patients who are
    still unknown wait in the lake for a later run.
    """
    work = f"late-alerts-{uuid.uuid4().hex[:12]}"
    folder = lake.new_folder(work)
    classified = classify_messages(
        messages, [*MESSAGE_KEY, "enqueued_time"], schemas.OBSERVATION_READING_FIELDS
    ).where("reason is null")
    readings = classified.select(*MESSAGE_KEY, "enqueued_time", *flatten_observation("msg"))
    alerts = readings.where(alerting("systolic_interpretation", "diastolic_interpretation"))
    unknown = alerts.join(patients.select(F.col("id").alias("patient_id")), "patient_id", "left_anti")
    columns = schemas.WAITING_ALERT.names
    waiting = lake.read(WAITING_ALERTS, schemas.WAITING_ALERT).unionByName(unknown.select(*columns))
    published = lake.read(CAUGHT_UP_ALERTS, schemas.CAUGHT_UP_ALERT).select(*MESSAGE_KEY)
    waiting = distinct_by_key(waiting, MESSAGE_KEY).join(published, MESSAGE_KEY, "left_anti")
    waiting = write_table(waiting.select(*columns), f"{folder}/checked")

    valid = P.valid_documents(files)
    order = F.struct("modification_time", "path", "element")
    _, family_name, given_name, *_ = P.flatten_patient("doc")
    known = valid.groupBy(F.col("id").alias("patient_id")).agg(
        F.min("modification_time").alias("known_since"), F.max_by(F.struct(family_name, given_name), order).alias("name")
    )
    late = waiting.join(known, "patient_id").where(F.col("known_since") > F.col("enqueued_time"))
    rows = late.select("*", "name.*").select(*[c for c in schemas.CAUGHT_UP_ALERT.names if c != "body"])
    write_table(encode_messages(rows, keep=rows.columns), f"{folder}/published")
    write_table(waiting.join(known, "patient_id", "left_anti").select(*columns), f"{folder}/waiting")
    lake.record(
        work, replaced={WAITING_ALERTS: f"{folder}/waiting"}, appended={CAUGHT_UP_ALERTS: f"{folder}/published"}
    )


# SQL over the stream of readings

ALERTS_BY_STATE_SQL = """
SELECT state, count(*) AS readings,
       count_if(lower(trim(systolic_interpretation)) IN ('critical high', 'critical low', 'abnormal')
                OR lower(trim(diastolic_interpretation)) IN ('critical high', 'critical low', 'abnormal')) AS alerts,
       max(o.ingestion_date) AS last_reading
FROM temp_observations o JOIN silver_patients p ON o.patient_id = p.id
GROUP BY state
"""


def live_alerts_by_state(
    spark: SparkSession,
    source_dir: str,
    sql: str = ALERTS_BY_STATE_SQL,
    lake_dir: str | None = None,
    output_mode: str = "complete",
) -> DataFrame:
    """Runs SQL over stored readings as the stream ``temp_observations`` and over ``silver_patients``.

    Text that aggregates returns its current result (mode ``complete``), other
    text all rows it found so far (``append``). The same ``lake_dir`` continues
    with the readings that are new.
    """
    lake = open_lake(spark, lake_dir or new_work_dir(spark, "live-alerts"), {})
    readings = read_change_feed(spark, table_glob(source_dir, READINGS)).drop("_change_type")
    patients = source_table(spark, source_dir, PATIENTS)
    found = stream_sql(spark, sql, temp_observations=readings, silver_patients=patients)

    def store(batch: DataFrame, work: str) -> None:
        folder = lake.new_folder(work)
        write_table(batch, folder)
        lake.record(work, **{"replaced" if output_mode == "complete" else "appended": {"result": folder}})

    follow_into_lake(lake, "sql", found, store, output_mode)
    return lake.read("result", found.schema)


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

LAKE_TABLE_STATUS_SQL = """
SELECT 'silver_patients' AS table_name, count(*) AS row_count, count(DISTINCT id) AS patients,
       greatest(max(ingestion_date), max(update_date)) AS last_written
FROM silver_patients
UNION ALL
SELECT 'silver_observations', count(*), count(DISTINCT patient_id), max(ingestion_date) FROM silver_observations
UNION ALL
SELECT 'gold_patient_observations', count(*), count(DISTINCT id), greatest(max(ingestion_date), max(update_date))
FROM gold_patient_observations
"""

LIVE_ALERTS_BY_STATE_SQL = "WITH temp_observations AS (SELECT * FROM silver_observations)" + ALERTS_BY_STATE_SQL

CATCH_UP_ALERTS_SQL = f"""
WITH {DOCUMENTS_CTE}, {LATEST_CTE},
readings AS ({FLATTEN_OBSERVATIONS_SQL.replace("TIMESTAMPTZ '$now'", "NULL")}),
arrivals AS (SELECT DISTINCT partition, sequence_number, enqueued_time FROM observation_events),
known AS (SELECT id, min(modification_time) AS known_since FROM v GROUP BY id)
SELECT partition, sequence_number, patient_id, latest.family_name, latest.given_name, systolic_pressure_value,
       systolic_interpretation, diastolic_pressure_value, diastolic_interpretation, enqueued_time, known_since
FROM readings JOIN arrivals USING (partition, sequence_number)
JOIN known ON known.id = patient_id JOIN latest ON latest.id = patient_id
WHERE {ALERT} AND known_since > enqueued_time AND patient_id NOT IN (SELECT id FROM silver_patients)
"""

QUARANTINE_REPROCESSING_SQL = f"""
WITH patient_files AS (
  SELECT quarantine_id AS path, received_time AS modification_time, content FROM quarantined_records
  WHERE source = 'patient_file'),
observation_events AS (
  SELECT '' AS partition, quarantine_id AS sequence_number, received_time AS enqueued_time, content AS body
  FROM quarantined_records WHERE source = 'observation_message'),
{DOCUMENTS_CTE}, {MESSAGES_CTE},
ranked AS (
  SELECT r.*, s.id IS NOT NULL AS newer, row_number() OVER (
           PARTITION BY r.id, r.reason ORDER BY modification_time DESC, path DESC, element DESC NULLS LAST) AS place
  FROM r LEFT JOIN silver_patients s ON s.id = r.id AND coalesce(update_date, ingestion_date) > modification_time)
SELECT path AS quarantine_id, CAST(NULL AS INTEGER) AS element, 'patient_file' AS source,
       CAST(NULL AS VARCHAR) AS record_id, 'rejected' AS outcome, 'corrupt' AS reason
FROM k WHERE kind = 'corrupt'
UNION ALL
SELECT path, element, 'patient_file', CASE WHEN reason IS NULL THEN id END,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN newer OR place > 1 THEN 'superseded' ELSE 'merged' END, reason
FROM ranked
UNION ALL
SELECT sequence_number, NULL, 'observation_message',
       CASE WHEN reason IS NULL THEN split_part(json_extract_string(t, '$.identifier[0].value'), ':', 3) END,
       CASE WHEN reason IS NULL THEN 'merged' ELSE 'rejected' END, reason
FROM c
"""

"""The whole platform on one lasting lake.

A run takes in what arrived since the last one: first new messages become
stored readings, then new patient files are merged and gold is refreshed for
their patients. Stream checkpoints remember which landed files were read and
the lake's ledger which micro-batches are stored, so a run that was stopped
goes on where it ended, without loss or repeats.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.observations import MESSAGE_KEY, classify_messages, distinct_by_key
from vitalake.plans.patient_batch import refresh_gold, stage_patient_batch, upsert_patients, utc_now
from vitalake.sources.files import land_raw_files, write_bronze
from vitalake.sources.lake import Lake
from vitalake.sources.tables import write_table
from vitalake.streaming.ingest import accepted_readings, rejected_messages
from vitalake.streaming.io import follow_into_lake, read_message_stream, stream_folder

PATIENTS, READINGS, GOLD = "silver_patients", "silver_observations", "gold_patient_observations"
REJECTED_DOCUMENTS, REJECTED_MESSAGES = "rejected_documents", "rejected_messages"
# All files that wait form one batch, in which the latest version of a patient wins.
ALL_FILES = 2**31 - 1


def run_lake(lake: Lake, message_folder: str, file_folder: str, now: _dt.datetime | None = None) -> None:
    """One run: stores new messages, then merges new patient files, both stamped ``now``.

    The folders hold Parquet tables of messages and of files that only grow.
    """
    now = now or utc_now()
    messages = read_message_stream(lake.spark, "parquet", message_folder)
    follow_into_lake(lake, "messages", messages, lambda batch, work: store_messages(lake, batch, work, now))
    files = stream_folder(lake.spark, file_folder, schemas.PATIENT_FILE, max_files_per_trigger=ALL_FILES)
    follow_into_lake(lake, "files", files, lambda batch, work: store_patient_files(lake, batch, work, now))


def unread_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Each message once, without those that are stored or rejected already.

    Copies have their message's number, so only stored numbers from the
    batch's smallest one on are read. The first batch has none to look up.
    """
    distinct = distinct_by_key(messages, MESSAGE_KEY)
    if not (lake.folders(READINGS) or lake.folders(REJECTED_MESSAGES)):
        return distinct
    smallest = messages.agg(F.min("sequence_number")).first()[0]
    stored = lake.read(READINGS, schemas.INBOUND_READING).select(*MESSAGE_KEY)
    rejected = lake.read(REJECTED_MESSAGES, schemas.REJECTED_MESSAGE).select(*MESSAGE_KEY)
    known = stored.unionByName(rejected).where(F.col("sequence_number") >= F.lit(smallest))
    return distinct.join(known, MESSAGE_KEY, "left_anti")


def store_messages(lake: Lake, messages: DataFrame, work: str, now: _dt.datetime) -> None:
    """Appends accepted messages to the readings and keeps the others with their reason."""
    folder = lake.new_folder(work)
    decoded = classify_messages(
        unread_messages(lake, messages),
        keep=[*MESSAGE_KEY, "enqueued_time", "body"],
        schema=schemas.OBSERVATION_READING_FIELDS,
    )
    # only rejected messages are stored with their body
    decoded = decoded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).persist()
    try:
        readings = accepted_readings(decoded, now)
        write_table(readings, f"{folder}/readings", cluster_by=["patient_id"])
        write_table(rejected_messages(decoded), f"{folder}/rejected")
    finally:
        decoded.unpersist()
    lake.record(work, appended={READINGS: f"{folder}/readings", REJECTED_MESSAGES: f"{folder}/rejected"})


def store_patient_files(lake: Lake, files: DataFrame, work: str, now: _dt.datetime) -> None:
    """Lands the files, merges their valid documents and refreshes their patients' gold rows."""
    folder = lake.new_folder(work)
    write_bronze(land_raw_files(files), f"{lake.root}/bronze/patient")
    batch = stage_patient_batch(files, folder)
    merged = upsert_patients(lake.read(PATIENTS, schemas.SILVER_PATIENT), batch.valid, now, folder)
    patients = write_table(merged, f"{folder}/patients", cluster_by=["id"])
    readings, gold = lake.read(READINGS, schemas.SILVER_OBSERVATION), lake.read(GOLD, schemas.GOLD)
    refreshed = refresh_gold(patients, readings, gold, batch.changed_ids, now, folder)
    write_table(refreshed, f"{folder}/gold", cluster_by=["id"])
    lake.record(
        work,
        replaced={PATIENTS: f"{folder}/patients", GOLD: f"{folder}/gold"},
        appended={REJECTED_DOCUMENTS: f"{folder}/quarantine/patient_documents"},
    )

"""Streaming jobs over a folder of landed tables.

Each job follows a landed table as a stream (a glob path names the table,
whether it is one file or a folder), runs until everything available has been
processed, and returns its sink read back. Checkpoints, sinks and state live
in a fresh folder below ``spark.checkpoint.dir``. Jobs that take a ``lake_dir``
continue there where their last run on that folder ended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.feed import recent_alerts
from vitalake.operators.readings import latest_instant
from vitalake.plans.lake_run import READINGS, store_messages
from vitalake.plans.message_jobs import FEED_CTE, MESSAGES_CTE
from vitalake.plans.patient_batch import utc_now
from vitalake.plans.sqltext import ALERT, num
from vitalake.sources.lake import Lake, open_lake
from vitalake.sources.tables import (
    new_work_dir,
    read_appended_table,
    read_or_empty,
    read_table_if_present,
    source_table,
    table_glob,
)
from vitalake.streaming import aggregates as AG
from vitalake.streaming import alerts as AL
from vitalake.streaming import feed as FE
from vitalake.streaming import ingest as IN
from vitalake.streaming.io import follow_into_lake, read_message_stream, run_to_end


def _table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_message_stream(spark, "parquet", table_glob(source_dir, name))


def ingest_new_patient_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands each patient file once in bronze; returns the bronze rows."""
    work = new_work_dir(spark, "ingest-files")
    query = IN.ingest_new_patient_files(
        spark,
        table_glob(source_dir, "patient_files"),
        f"{work}/bronze/patient",
        f"{work}/checkpoints/ingest",
        source_format="parquet",
    )
    run_to_end(query)
    bronze = read_or_empty(spark, f"{work}/bronze/patient", schemas.BRONZE_FILE)
    return bronze.select("path", "bronze_path", "length", "content")


def _inbound_lake(spark: SparkSession, source_dir: str, lake_dir: str | None, job: str) -> Lake:
    """A lake with the readings of all inbound messages; each message is stored once, however late its copies come."""
    lake = open_lake(spark, lake_dir or new_work_dir(spark, job), {})
    events = _table_stream(spark, source_dir, "observation_events")
    now = utc_now()
    follow_into_lake(lake, "messages", events, lambda batch, work: store_messages(lake, batch, work, now))
    return lake


def observation_stream_to_silver(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Appends accepted inbound messages to silver_observations; returns the appended rows.

    The same ``lake_dir`` continues with the messages that are new.
    """
    return _inbound_lake(spark, source_dir, lake_dir, "inbound").read(READINGS, schemas.INBOUND_READING)


def read_evolved_observations(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """silver_observations after the inbound stream appended rows with two new columns.

    The stored readings stay where they are and are read together with the
    stream's appends, which add ``partition`` and ``sequence_number``; the
    older rows read NULL in them.
    """
    appended = _inbound_lake(spark, source_dir, lake_dir, "evolved").read(READINGS, schemas.INBOUND_READING)
    stored = source_table(spark, source_dir, "silver_observations")
    return stored.unionByName(appended, allowMissingColumns=True)


def read_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored reading once, as inserts, through a checkpointed stream."""
    work = new_work_dir(spark, "change-feed")
    feed = FE.read_change_feed(spark, table_glob(source_dir, "silver_observations"))
    query = (
        feed.writeStream.format("parquet")
        .option("path", f"{work}/sink")
        .option("checkpointLocation", f"{work}/checkpoints/change-feed")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_or_empty(spark, f"{work}/sink", schemas.CHANGE_FEED)


def _publish(spark: SparkSession, source_dir: str, work: str) -> str:
    outbound = f"{work}/outbound"
    readings = FE.read_change_feed(spark, table_glob(source_dir, "silver_observations"))
    run_to_end(
        FE.publish_enriched_feed(
            readings,
            lambda: source_table(spark, source_dir, "silver_patients"),
            outbound,
            f"{work}/checkpoints/publish",
        )
    )
    return outbound


def publish_enriched_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes every stored reading of a known patient, with names, as JSON messages."""
    work = new_work_dir(spark, "publish")
    outbound = _publish(spark, source_dir, work)
    return read_appended_table(spark, outbound, schemas.PUBLISHED_FEED).select(*schemas.FEED_FIELDS)


def alert_stream_end_to_end(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Stored readings to the enriched feed, then that feed to its critical alerts of the last five minutes.

    All alerts are stored; the minutes count back from ``as_of``, by default the latest alert.
    The second stream follows the first one's output folder, so the two stages
    are coupled only through storage and each resumes from its own checkpoint.
    """
    work = new_work_dir(spark, "alerts-e2e")
    outbound = _publish(spark, source_dir, work)
    if read_table_if_present(spark, outbound, schemas.PUBLISHED_FEED) is None:
        # nothing was published, so there is nothing to alert on
        return spark.createDataFrame([], schemas.ALERT)
    feed = read_message_stream(spark, "parquet", outbound, {"recursiveFileLookup": "true"})
    run_to_end(AL.run_alert_stream(feed, f"{work}/alerts", f"{work}/checkpoints/alerts"))
    alerts = read_or_empty(spark, f"{work}/alerts", schemas.ALERT)
    return recent_alerts(alerts, F.lit(as_of or latest_instant(alerts, "event_time")).cast("timestamp"))


def alert_counts_per_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerting feed readings and patients per five-minute window of adjusted time."""
    work = new_work_dir(spark, "alert-windows")
    run_to_end(
        AL.run_alert_window_stream(
            _table_stream(spark, source_dir, "outbound_events"), f"{work}/partials", f"{work}/checkpoints/windows"
        )
    )
    return AL.alert_window_totals(read_appended_table(spark, f"{work}/partials", schemas.ALERT_WINDOW_PARTIAL))


def streaming_patient_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's running reading count and mean pressures over the inbound stream."""
    work = new_work_dir(spark, "averages")
    run_to_end(
        AG.run_patient_average_stream(
            _table_stream(spark, source_dir, "observation_events"), f"{work}/updates", f"{work}/checkpoints/averages"
        )
    )
    updates = read_appended_table(spark, f"{work}/updates", schemas.PATIENT_AVERAGE_UPDATE)
    return AG.latest_per_key(updates, "patient_id").select(
        "patient_id", "readings", "avg_systolic_pressure", "avg_diastolic_pressure"
    )


def streaming_gold_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold kept current as inbound readings stream in; equals a full rebuild at the end."""
    work = new_work_dir(spark, "gold-stream")
    stored = FE.read_change_feed(spark, table_glob(source_dir, "silver_observations"))
    run_to_end(
        AG.run_gold_maintenance_stream(
            stored,
            _table_stream(spark, source_dir, "observation_events"),
            f"{work}/gold",
            f"{work}/checkpoints/gold",
        )
    )
    return AG.read_gold(spark, f"{work}/gold", source_table(spark, source_dir, "silver_patients"))


# Reference SQL (DuckDB) for the window counts, over the landed outbound feed.

ALERT_COUNTS_PER_WINDOW_SQL = f"""
WITH {FEED_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, t2) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, t2) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS alerts, count(DISTINCT patient_id) AS patients
FROM a WHERE {ALERT} GROUP BY 1, 2
"""

INGEST_NEW_PATIENT_FILES_SQL = """
SELECT path,
       'bronze/patient/' || strftime(timezone('UTC', modification_time), '%Y/%m/%d') || '/'
         || regexp_extract(path, '([^/]*)$', 1) AS bronze_path,
       length, content
FROM patient_files
"""

READ_CHANGE_FEED_SQL = "SELECT *, 'insert' AS _change_type FROM silver_observations"

PUBLISH_ENRICHED_FEED_SQL = """
SELECT o.patient_id, p.family_name, p.given_name, o.systolic_pressure_value, o.systolic_interpretation,
       o.diastolic_pressure_value, o.diastolic_interpretation, o.ingestion_date
FROM silver_observations o JOIN silver_patients p ON p.id = o.patient_id
"""

STREAMING_PATIENT_AVERAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT split_part(json_extract_string(t, '$.subject.reference'), '/', 2) AS patient_id, count(*) AS readings,
       avg({num("json_extract_string(t, '$.component[0].valueQuantity.value')")}) AS avg_systolic_pressure,
       avg({num("json_extract_string(t, '$.component[1].valueQuantity.value')")}) AS avg_diastolic_pressure
FROM c WHERE reason IS NULL GROUP BY 1
"""


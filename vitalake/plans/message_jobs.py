"""Batch jobs over the inbound observation messages and the outbound feed."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import feed as FD
from vitalake.operators import observations as O
from vitalake.plans.patient_batch import utc_now
from vitalake.plans.sqltext import ALERT, iso_instant, is_object, num, text_of
from vitalake.sources.tables import new_work_dir, source_table, spread, write_table

log = logging.getLogger(__name__)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(source_table(spark, source_dir, "observation_events"))


def _outbound(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(source_table(spark, source_dir, "outbound_events"))


def read_message_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inbound source as body, arrival time, partition and sequence, once per message."""
    return O.normalize_messages(source_table(spark, source_dir, "observation_events"))


def flatten_observations(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Every accepted message as one 15-column silver reading, keyed by its message."""
    return O.flatten_observations(_events(spark, source_dir), now or utc_now())


def validate_observation_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected messages with their reason, written to a quarantine table."""
    rejected = O.validate_observation_messages(_events(spark, source_dir))[1]
    return write_table(rejected, f"{new_work_dir(spark, 'validate-messages')}/quarantine/observation_messages")


def observation_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per partition and rejection reason, plus accepted ones."""
    return O.observation_reject_summary(_events(spark, source_dir))


def resent_message_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations delivered more than once under different sequence numbers."""
    return O.resent_message_report(_events(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partition: timed messages, late ones and the worst delay."""
    return O.late_arrival_report(_events(spark, source_dir))


def approx_distinct_patients_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and approximate distinct patients per UTC arrival day."""
    return O.approx_distinct_patients_per_day(_events(spark, source_dir))


def inbound_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partition: accepted inbound messages, and how many reached the stored readings."""
    return O.inbound_reconciliation(_events(spark, source_dir), source_table(spark, source_dir, "silver_observations"))


def adjust_late_arrivals(spark: SparkSession, source_dir: str, seconds: int = FD.LATE_ARRIVAL_SECONDS) -> DataFrame:
    """Feed events with their time moved up when older than the tolerance on arrival."""
    rows = FD.adjust_late_arrivals(FD.timed_feed(_outbound(spark, source_dir)), seconds=seconds)
    return rows.select(
        *FD.KEY,
        F.col("t0").alias("event_time"),
        F.col("enqueued_time").alias("arrival_ts"),
        F.col("t1").alias("adjusted_time"),
    )


def _staged_timed_feed(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The decoded feed rows with a usable event time, written once as a staging table.

    The out-of-order scan reads its input in two branches; reading the staged
    rows parses each message body once instead of once per branch.
    """
    timed = FD.timed_feed(_outbound(spark, source_dir))
    return write_table(timed, f"{new_work_dir(spark, job)}/staging/timed_feed")


def adjust_out_of_order(spark: SparkSession, source_dir: str, seconds: int = FD.OUT_OF_ORDER_SECONDS) -> DataFrame:
    """Feed events moved forward when too far behind earlier events of their partition."""
    timed = _staged_timed_feed(spark, source_dir, "out-of-order")
    rows = FD.adjust_out_of_order(FD.adjust_late_arrivals(timed), seconds=seconds)
    return rows.select(*FD.KEY, F.col("t1").alias("late_adjusted_time"), F.col("t2").alias("adjusted_time"))


def drop_unwritable_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows converted to the sink's types; rows that cannot take them are skipped.

    The number of skipped rows is recorded in the ``unwritable_rows``
    observation of the written table's job.
    """
    rows, metrics = FD.writable_feed(_outbound(spark, source_dir))
    written = write_table(rows, f"{new_work_dir(spark, 'typed-feed')}/sink/typed_feed")
    counts = metrics.get
    log.info("typed feed: %s rows read, %s unwritable rows dropped", counts.get("rows"), counts.get("dropped"))
    return written


def recent_critical_alerts(
    spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None, minutes: int = FD.ALERT_HORIZON_MINUTES
) -> DataFrame:
    """Critical or abnormal feed readings of the last five minutes, after both adjustments.

    ``as_of`` defaults to the latest arrival in the feed.
    """
    outbound = _outbound(spark, source_dir)
    if as_of is None:
        as_of = outbound.agg(F.max("enqueued_time").alias("m")).first()["m"]
    timed = _staged_timed_feed(spark, source_dir, "recent-alerts")
    rows = FD.adjust_out_of_order(FD.adjust_late_arrivals(timed))
    return FD.recent_alert_rows(rows, F.lit(as_of).cast("timestamp"), minutes)


# Reference SQL (DuckDB) stating what the jobs above return, over the landed tables.

MESSAGES_CTE = f"""
m AS (SELECT DISTINCT partition, sequence_number, enqueued_time, {text_of('body')} AS t FROM observation_events),
c AS (
  SELECT partition, sequence_number, enqueued_time, t,
    CASE WHEN NOT {is_object('t')} THEN 'corrupt'
         WHEN json_extract_string(t, '$.resourceType') IS DISTINCT FROM 'Observation' THEN 'wrong_resource_type'
         WHEN coalesce(split_part(json_extract_string(t, '$.identifier[0].value'), ':', 3), '') = ''
           THEN 'missing_id'
         WHEN coalesce(split_part(json_extract_string(t, '$.subject.reference'), '/', 2), '') = ''
           THEN 'missing_patient'
    END AS reason
  FROM m)"""

READ_MESSAGE_STREAM_SQL = """
SELECT DISTINCT partition, sequence_number AS sequence, body, enqueued_time AS arrival_ts FROM observation_events
"""

VALIDATE_OBSERVATION_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT partition, sequence_number, reason FROM c WHERE reason IS NOT NULL
"""

OBSERVATION_REJECT_SUMMARY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT partition, coalesce(reason, 'accepted') AS reason, count(*) AS messages FROM c GROUP BY 1, 2
"""

RESENT_MESSAGE_REPORT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT split_part(json_extract_string(t, '$.identifier[0].value'), ':', 3) AS id, count(*) AS copies,
       min(enqueued_time) AS first_arrival, max(enqueued_time) AS last_arrival
FROM c WHERE reason IS NULL GROUP BY 1 HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT partition, sequence_number, enqueued_time, {text_of('body')} AS t FROM observation_events),
d AS (
  SELECT partition,
         (epoch_us(enqueued_time) - epoch_us({iso_instant("json_extract_string(t, '$.effectiveDateTime')")}))
           / 1000000.0 AS delay
  FROM m WHERE {is_object('t')})
SELECT partition, count(*) AS timed, count(CASE WHEN delay > 60 THEN 1 END) AS late,
       max(delay) AS max_delay_seconds
FROM d WHERE delay IS NOT NULL GROUP BY partition
"""

FEED_CTE = f"""
f AS (
  SELECT partition, sequence_number, enqueued_time, t,
         json_extract_string(t, '$.patient_id') AS patient_id,
         json_extract_string(t, '$.family_name') AS family_name,
         json_extract_string(t, '$.given_name') AS given_name,
         json_extract_string(t, '$.systolic_pressure_value') AS systolic_pressure_value,
         json_extract_string(t, '$.systolic_interpretation') AS systolic_interpretation,
         json_extract_string(t, '$.diastolic_pressure_value') AS diastolic_pressure_value,
         json_extract_string(t, '$.diastolic_interpretation') AS diastolic_interpretation,
         {iso_instant("json_extract_string(t, '$.ingestion_date')")} AS t0
  FROM (SELECT *, {text_of('body')} AS t FROM outbound_events)
  WHERE {is_object('t')}),
k AS (SELECT *, greatest(t0, enqueued_time - INTERVAL 60 SECOND) AS t1 FROM f WHERE t0 IS NOT NULL),
a AS (
  SELECT *, CASE WHEN m IS NULL THEN t1 ELSE greatest(t1, m - INTERVAL 50 SECOND) END AS t2
  FROM (SELECT *, max(t1) OVER (PARTITION BY partition ORDER BY sequence_number
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM k))"""

ADJUST_LATE_ARRIVALS_SQL = f"""
WITH {FEED_CTE}
SELECT partition, sequence_number, t0 AS event_time, enqueued_time AS arrival_ts, t1 AS adjusted_time FROM k
"""

ADJUST_OUT_OF_ORDER_SQL = f"""
WITH {FEED_CTE}
SELECT partition, sequence_number, t1 AS late_adjusted_time, t2 AS adjusted_time FROM a
"""

RECENT_CRITICAL_ALERTS_SQL = f"""
WITH {FEED_CTE}
SELECT partition, sequence_number, patient_id, family_name, given_name, systolic_pressure_value,
       systolic_interpretation, diastolic_pressure_value, diastolic_interpretation,
       t0 AS ingestion_date, t2 AS event_time
FROM a
WHERE {ALERT}
  AND t2 > (SELECT max(enqueued_time) FROM outbound_events) - INTERVAL 5 MINUTE
  AND t2 <= (SELECT max(enqueued_time) FROM outbound_events)
"""

DROP_UNWRITABLE_ROWS_SQL = f"""
WITH {FEED_CTE}
SELECT partition, sequence_number, patient_id, family_name, given_name,
       {num('systolic_pressure_value')} AS systolic_pressure_value, systolic_interpretation,
       {num('diastolic_pressure_value')} AS diastolic_pressure_value, diastolic_interpretation,
       t0 AS ingestion_date
FROM f
WHERE t0 IS NOT NULL
  AND (systolic_pressure_value IS NULL OR {num('systolic_pressure_value')} IS NOT NULL)
  AND (diastolic_pressure_value IS NULL OR {num('diastolic_pressure_value')} IS NOT NULL)
"""

# Reference SQL with a $now placeholder for the instant a run stamps on its audit columns.
FLATTEN_OBSERVATIONS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT partition, sequence_number,
       split_part(json_extract_string(t, '$.identifier[0].value'), ':', 3) AS id,
       json_extract_string(t, '$.status') AS status,
       json_extract_string(t, '$.category[0].coding[0].code') AS category_code,
       json_extract_string(t, '$.code.coding[0].code') AS code,
       split_part(json_extract_string(t, '$.subject.reference'), '/', 2) AS patient_id,
       json_extract_string(t, '$.resourceType') AS resource_type,
       CASE WHEN regexp_matches(json_extract_string(t, '$.effectiveDateTime'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(substr(json_extract_string(t, '$.effectiveDateTime'), 1, 10) AS DATE) END AS effective_date,
       json_extract_string(t, '$.performer[0].reference') AS practitioner,
       json_extract_string(t, '$.component[0].valueQuantity.value') AS systolic_pressure_value,
       json_extract_string(t, '$.component[0].valueQuantity.unit') AS systolic_pressure_unit,
       json_extract_string(t, '$.component[0].interpretation[0].coding[0].display') AS systolic_interpretation,
       json_extract_string(t, '$.component[1].valueQuantity.value') AS diastolic_pressure_value,
       json_extract_string(t, '$.component[1].valueQuantity.unit') AS diastolic_pressure_unit,
       json_extract_string(t, '$.component[1].interpretation[0].coding[0].display') AS diastolic_interpretation,
       TIMESTAMPTZ '$now' AS ingestion_date
FROM c WHERE reason IS NULL
"""

INBOUND_RECONCILIATION_SQL = f"""
WITH {MESSAGES_CTE},
a AS (SELECT partition, split_part(json_extract_string(t, '$.identifier[0].value'), ':', 3) AS id
      FROM c WHERE reason IS NULL),
s AS (SELECT DISTINCT id FROM silver_observations)
SELECT partition, count(*) AS accepted, count(s.id) AS stored, count(*) - count(s.id) AS missing
FROM a LEFT JOIN s ON s.id = a.id GROUP BY partition
"""


"""Jobs over stored readings, patients and gold, reading a folder of landed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitalake import schemas
from vitalake.operators import readings as R
from vitalake.operators import reports as RP
from vitalake.operators.export import export_fhir
from vitalake.operators.merge import upsert
from vitalake.plans.patient_batch import utc_now
from vitalake.plans.sqltext import ALERT, DIASTOLIC, SYSTOLIC, band, label_code, num, utc_day
from vitalake.sources.tables import new_work_dir, source_table, write_table


def _obs(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "silver_observations")


def _patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "silver_patients")


def _gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "gold_patient_observations")


def readings_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation id, patient id and both pressures as stored."""
    return R.select_readings(_obs(spark, source_dir))


def classify_systolic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-band systolic code and label from each reading's value."""
    return R.classify_systolic(_obs(spark, source_dir))


def classify_diastolic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-band diastolic code and label from each reading's value."""
    return R.classify_diastolic(_obs(spark, source_dir))


def reading_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored readings labelled critical or abnormal."""
    return R.filter_alerts(_obs(spark, source_dir))


def recent_readings(
    spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None, minutes: int = 5
) -> DataFrame:
    """Stored readings ingested in the five minutes up to ``as_of``."""
    return R.filter_recent(_obs(spark, source_dir), "ingestion_date", as_of, minutes)


def join_patient_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored reading with its patient's current record."""
    return R.join_patient_observations(_patients(spark, source_dir), _obs(spark, source_dir))


def patient_pressure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's mean pressures with demographics."""
    return R.patient_pressure_summary(_patients(spark, source_dir), _obs(spark, source_dir))


def gold_full_rebuild(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Gold recomputed for every patient from the silver tables, written as a new version."""
    gold = R.gold_full_rebuild(_patients(spark, source_dir), _obs(spark, source_dir), now or utc_now())
    return write_table(gold, f"{new_work_dir(spark, 'gold-rebuild')}/gold/patient_observations", cluster_by=["id"])


def upsert_pressure_summaries(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Fresh summaries of all patients merged into the existing gold table."""
    summary = R.patient_pressure_summary(_patients(spark, source_dir), _obs(spark, source_dir))
    out = new_work_dir(spark, "gold-upsert")
    updates = write_table(summary, f"{out}/staging/pressure_summaries")  # the merge reads them three times
    merged = upsert(_gold(spark, source_dir), updates, "id", schemas.GOLD_COLUMNS, now or utc_now())
    return write_table(merged, f"{out}/gold/patient_observations", cluster_by=["id"])


def gold_top_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` gold rows by patient id: a top-k, so no global sort of gold."""
    return R.preview_top(_gold(spark, source_dir).select(*schemas.GOLD_COLUMNS), n, "id")


def enriched_alert_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerting readings of known patients, with names."""
    return R.enriched_alert_feed(_obs(spark, source_dir), _patients(spark, source_dir))


def alert_counts_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings, alerts and last alert per known patient."""
    return RP.alert_counts_per_patient(_patients(spark, source_dir), _obs(spark, source_dir))


def band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings per component and value band."""
    return RP.band_distribution(_obs(spark, source_dir))


def label_value_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings whose stored label disagrees with their value's band."""
    return RP.label_value_mismatch(_obs(spark, source_dir))


def latest_reading_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's most recently ingested reading."""
    return RP.latest_reading_per_patient(_obs(spark, source_dir))


def readings_without_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of patient ids absent from the patient table."""
    return RP.readings_without_patient(_obs(spark, source_dir), _patients(spark, source_dir))


def patients_without_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients without any stored reading."""
    return RP.patients_without_readings(_patients(spark, source_dir), _obs(spark, source_dir))


def daily_reading_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings, patients and alerts per UTC day of ingestion."""
    return RP.daily_reading_counts(_obs(spark, source_dir))


def daily_patient_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and mean pressures per patient and UTC day."""
    return RP.daily_patient_means(_obs(spark, source_dir))


def approx_pressure_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50 and p90 pressures per patient."""
    return RP.approx_pressure_percentiles(_obs(spark, source_dir))


def nonstandard_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings whose unit is not mmHg, per component and unit."""
    return RP.nonstandard_units(_obs(spark, source_dir))


def gold_summary_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and mean patient averages per state and gender."""
    return RP.gold_summary_by_state(_gold(spark, source_dir))


def patient_reading_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: readings, ids, unusable values and time span."""
    return RP.patient_reading_activity(_obs(spark, source_dir))


def repeated_stored_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation ids stored more than once."""
    return RP.repeated_stored_readings(_obs(spark, source_dir))


def stale_gold_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known patients whose gold row is missing or older than their stored readings."""
    return RP.stale_gold_report(_patients(spark, source_dir), _obs(spark, source_dir), _gold(spark, source_dir))


def encode_observation_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored reading packed as one JSON message body."""
    return R.encode_observation_messages(_obs(spark, source_dir))


def export_observations_fhir(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored readings as FHIR blood-pressure Observation documents."""
    return export_fhir(_obs(spark, source_dir))


# Reference SQL (DuckDB) stating what the jobs above return, over the landed tables.

_SYS = num("systolic_pressure_value")
_DIA = num("diastolic_pressure_value")

READINGS_LOOKUP_SQL = """
SELECT id, patient_id, systolic_pressure_value, diastolic_pressure_value FROM silver_observations
"""

CLASSIFY_SYSTOLIC_SQL = f"""
WITH v AS (SELECT id, patient_id, ingestion_date, {_SYS} AS systolic_value FROM silver_observations)
SELECT *, {band('systolic_value', SYSTOLIC, 0)} AS systolic_code, {band('systolic_value', SYSTOLIC, 1)} AS systolic_label
FROM v
"""

CLASSIFY_DIASTOLIC_SQL = f"""
WITH v AS (SELECT id, patient_id, ingestion_date, {_DIA} AS diastolic_value FROM silver_observations)
SELECT *, {band('diastolic_value', DIASTOLIC, 0)} AS diastolic_code,
       {band('diastolic_value', DIASTOLIC, 1)} AS diastolic_label
FROM v
"""

READING_ALERTS_SQL = f"SELECT * FROM silver_observations WHERE {ALERT}"

RECENT_READINGS_SQL = """
SELECT * FROM silver_observations
WHERE ingestion_date > (SELECT max(ingestion_date) FROM silver_observations) - INTERVAL 5 MINUTE
  AND ingestion_date <= (SELECT max(ingestion_date) FROM silver_observations)
"""

JOIN_PATIENT_OBSERVATIONS_SQL = """
SELECT p.id, p.family_name, p.given_name, p.gender, p.birth_date, o.id AS observation_id, o.effective_date,
       o.systolic_pressure_value, o.systolic_interpretation, o.diastolic_pressure_value,
       o.diastolic_interpretation, o.ingestion_date
FROM silver_patients p JOIN silver_observations o ON p.id = o.patient_id
"""

PATIENT_PRESSURE_SUMMARY_SQL = f"""
WITH m AS (
  SELECT patient_id, avg({_SYS}) AS avg_systolic_pressure, avg({_DIA}) AS avg_diastolic_pressure
  FROM silver_observations GROUP BY patient_id)
SELECT p.id, m.avg_systolic_pressure, m.avg_diastolic_pressure, p.family_name, p.given_name, p.work_phone,
       p.mobile_phone, p.gender, p.birth_date, p.active, p.city, p.district, p.line, p.postal_code, p.state
FROM silver_patients p JOIN m ON p.id = m.patient_id
"""

GOLD_TOP_PREVIEW_SQL = """
SELECT id, avg_systolic_pressure, avg_diastolic_pressure, family_name, given_name, work_phone, mobile_phone,
       gender, birth_date, active, city, district, line, postal_code, state, update_date, ingestion_date
FROM gold_patient_observations ORDER BY id LIMIT 100
"""

ENRICHED_ALERT_FEED_SQL = f"""
SELECT o.patient_id, p.family_name, p.given_name, o.systolic_pressure_value, o.systolic_interpretation,
       o.diastolic_pressure_value, o.diastolic_interpretation, o.ingestion_date
FROM silver_observations o JOIN silver_patients p ON p.id = o.patient_id
WHERE {ALERT}
"""

ALERT_COUNTS_PER_PATIENT_SQL = f"""
SELECT p.id, count(o.patient_id) AS readings,
       count(CASE WHEN o.patient_id IS NOT NULL AND {ALERT} THEN 1 END) AS alerts,
       max(CASE WHEN {ALERT} THEN o.ingestion_date END) AS last_alert
FROM silver_patients p LEFT JOIN silver_observations o ON p.id = o.patient_id
GROUP BY p.id
"""

BAND_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT 'systolic' AS component, {band(_SYS, SYSTOLIC, 0)} AS code FROM silver_observations
  UNION ALL
  SELECT 'diastolic', {band(_DIA, DIASTOLIC, 0)} FROM silver_observations)
SELECT component, code, count(*) AS readings,
       count(*) / (SELECT count(*) FROM silver_observations) AS share
FROM c GROUP BY component, code
"""

LABEL_VALUE_MISMATCH_SQL = f"""
WITH c AS (
  SELECT id, ingestion_date, 'systolic' AS component, {_SYS} AS value,
         {band(_SYS, SYSTOLIC, 0)} AS expected_code, systolic_interpretation AS stored_label,
         {label_code('systolic_interpretation', SYSTOLIC)} AS stored_code
  FROM silver_observations
  UNION ALL
  SELECT id, ingestion_date, 'diastolic', {_DIA}, {band(_DIA, DIASTOLIC, 0)}, diastolic_interpretation,
         {label_code('diastolic_interpretation', DIASTOLIC)}
  FROM silver_observations)
SELECT id, ingestion_date, component, value, expected_code, stored_label
FROM c WHERE value IS NOT NULL AND stored_code IS DISTINCT FROM expected_code
"""

LATEST_READING_PER_PATIENT_SQL = """
SELECT patient_id, id, ingestion_date, systolic_pressure_value, diastolic_pressure_value,
       systolic_interpretation, diastolic_interpretation
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ingestion_date DESC, id DESC) AS rn
      FROM silver_observations)
WHERE rn = 1
"""

READINGS_WITHOUT_PATIENT_SQL = """
SELECT patient_id, count(*) AS readings, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen
FROM silver_observations o
WHERE NOT EXISTS (SELECT 1 FROM silver_patients p WHERE p.id = o.patient_id)
GROUP BY patient_id
"""

PATIENTS_WITHOUT_READINGS_SQL = """
SELECT id, family_name, given_name, active, ingestion_date FROM silver_patients p
WHERE NOT EXISTS (SELECT 1 FROM silver_observations o WHERE o.patient_id = p.id)
"""

DAILY_READING_COUNTS_SQL = f"""
SELECT {utc_day('ingestion_date')} AS day, count(*) AS readings, count(DISTINCT patient_id) AS patients,
       count(CASE WHEN {ALERT} THEN 1 END) AS alerts
FROM silver_observations GROUP BY 1
"""

NONSTANDARD_UNITS_SQL = """
WITH c AS (
  SELECT 'systolic' AS component, systolic_pressure_unit AS unit, patient_id FROM silver_observations
  UNION ALL
  SELECT 'diastolic', diastolic_pressure_unit, patient_id FROM silver_observations)
SELECT component, unit, count(*) AS readings, count(DISTINCT patient_id) AS patients
FROM c WHERE unit IS DISTINCT FROM 'mmHg' GROUP BY component, unit
"""

GOLD_SUMMARY_BY_STATE_SQL = """
SELECT state, gender, count(*) AS patients, avg(avg_systolic_pressure) AS mean_systolic,
       avg(avg_diastolic_pressure) AS mean_diastolic
FROM gold_patient_observations GROUP BY state, gender
"""

PATIENT_READING_ACTIVITY_SQL = f"""
SELECT patient_id, count(*) AS readings, count(DISTINCT id) AS distinct_ids,
       count(CASE WHEN {_SYS} IS NULL OR {_DIA} IS NULL THEN 1 END) AS unusable,
       min(ingestion_date) AS first_ingested, max(ingestion_date) AS last_ingested
FROM silver_observations GROUP BY patient_id
"""

REPEATED_STORED_READINGS_SQL = """
SELECT id, count(*) AS copies,
       CASE WHEN count(DISTINCT patient_id) = 1 AND count(patient_id) = count(*) THEN min(patient_id) END
         AS patient_id,
       min(ingestion_date) AS first_ingested, max(ingestion_date) AS last_ingested
FROM silver_observations GROUP BY id HAVING count(*) >= 2
"""

STALE_GOLD_REPORT_SQL = f"""
WITH g AS (SELECT id, coalesce(update_date, ingestion_date) AS gold_refreshed,
                  avg_systolic_pressure AS stored_avg_systolic, avg_diastolic_pressure AS stored_avg_diastolic
           FROM gold_patient_observations),
f AS (SELECT o.patient_id AS id, avg({_SYS}) AS fresh_avg_systolic, avg({_DIA}) AS fresh_avg_diastolic,
             count(CASE WHEN o.ingestion_date > g.gold_refreshed THEN 1 END) AS readings_since_refresh,
             max(g.gold_refreshed) AS gold_refreshed
      FROM silver_observations o LEFT JOIN g ON g.id = o.patient_id
      WHERE o.patient_id IN (SELECT id FROM silver_patients)
      GROUP BY o.patient_id),
j AS (SELECT f.*, g.id IS NULL AS missing_from_gold, g.stored_avg_systolic, g.stored_avg_diastolic
      FROM f LEFT JOIN g ON g.id = f.id)
SELECT id, missing_from_gold, gold_refreshed, readings_since_refresh, stored_avg_systolic, fresh_avg_systolic,
       stored_avg_diastolic, fresh_avg_diastolic
FROM j
WHERE missing_from_gold OR readings_since_refresh > 0
   OR (CASE WHEN stored_avg_systolic IS NULL OR fresh_avg_systolic IS NULL
            THEN stored_avg_systolic IS DISTINCT FROM fresh_avg_systolic
            ELSE abs(stored_avg_systolic - fresh_avg_systolic) > 1e-9 * greatest(1.0, abs(fresh_avg_systolic)) END)
   OR (CASE WHEN stored_avg_diastolic IS NULL OR fresh_avg_diastolic IS NULL
            THEN stored_avg_diastolic IS DISTINCT FROM fresh_avg_diastolic
            ELSE abs(stored_avg_diastolic - fresh_avg_diastolic) > 1e-9 * greatest(1.0, abs(fresh_avg_diastolic)) END)
"""

# Reference SQL with a $now placeholder for the instant a run stamps on its audit columns.
GOLD_FULL_REBUILD_SQL = f"""
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS update_date, TIMESTAMPTZ '$now' AS ingestion_date
FROM ({PATIENT_PRESSURE_SUMMARY_SQL})
"""

UPSERT_PRESSURE_SUMMARIES_SQL = f"""
WITH fresh AS ({PATIENT_PRESSURE_SUMMARY_SQL})
SELECT * FROM gold_patient_observations WHERE id NOT IN (SELECT id FROM fresh)
UNION ALL
SELECT f.*, CASE WHEN g.id IS NOT NULL THEN TIMESTAMPTZ '$now' END AS update_date,
       CASE WHEN g.id IS NOT NULL THEN g.ingestion_date ELSE TIMESTAMPTZ '$now' END AS ingestion_date
FROM fresh f LEFT JOIN gold_patient_observations g ON g.id = f.id
"""

DAILY_PATIENT_MEANS_SQL = f"""
SELECT patient_id, {utc_day('ingestion_date')} AS day, count(*) AS readings,
       avg({_SYS}) AS avg_systolic_pressure, avg({_DIA}) AS avg_diastolic_pressure
FROM silver_observations GROUP BY 1, 2
"""


"""Jobs over time: versions of patient and gold rows, unusual readings and alert episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalake import schemas
from vitalake.operators import history, monitoring
from vitalake.operators.patients import valid_documents
from vitalake.plans.patient_jobs import DOCUMENTS_CTE, LATEST_CTE
from vitalake.plans.sqltext import ALERT, num
from vitalake.sources.tables import new_work_dir, source_table


def unusual_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored readings far from what the same patient's earlier ones lead one to expect."""
    return monitoring.unusual_readings(source_table(spark, source_dir, "silver_observations"))


def alert_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's alerts grouped into episodes without a pause of more than a day."""
    return monitoring.alert_episodes(source_table(spark, source_dir, "silver_observations"))


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of each patient's record, from the stored row through all landed documents."""
    valid = valid_documents(source_table(spark, source_dir, "patient_files"))
    folder = new_work_dir(spark, "patient-history")
    return history.patient_history(source_table(spark, source_dir, "silver_patients"), valid, folder)


def gold_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each patient's gold row and what it changed."""
    replaced, current = (source_table(spark, source_dir, t) for t in ("gold_patient_history", "gold_patient_observations"))
    return history.gold_change_history(replaced, current, new_work_dir(spark, "gold-history"))


# Reference SQL (DuckDB) for the jobs above.

UNUSUAL_READINGS_SQL = f"""
WITH o AS (
  SELECT patient_id, id, ingestion_date, 'systolic' AS component, {num("systolic_pressure_value")} AS value
  FROM silver_observations
  UNION ALL
  SELECT patient_id, id, ingestion_date, 'diastolic', {num("diastolic_pressure_value")} FROM silver_observations),
b AS (
  SELECT *, count(*) OVER w AS earlier, avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_deviation
  FROM (SELECT *, epoch_us(ingestion_date) AS time FROM o WHERE patient_id <> '' AND value IS NOT NULL)
  WINDOW w AS (PARTITION BY patient_id, component ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT patient_id, id, ingestion_date, component, value, earlier, baseline_mean, baseline_deviation
FROM b WHERE earlier >= 10 AND abs(value - baseline_mean) > 2 * baseline_deviation
"""

ALERT_EPISODES_SQL = f"""
WITH a AS (
  SELECT patient_id, id, min(ingestion_date) AS t FROM silver_observations
  WHERE {ALERT} AND patient_id <> '' GROUP BY patient_id, id),
g AS (SELECT *, lag(t) OVER (PARTITION BY patient_id ORDER BY t, id) AS before FROM a),
e AS (
  SELECT *, sum(CASE WHEN t - before <= INTERVAL 24 HOURS THEN 0 ELSE 1 END)
              OVER (PARTITION BY patient_id ORDER BY t, id) AS episode
  FROM g)
SELECT patient_id, min(t) AS episode_start, max(t) AS episode_end, count(*) AS alerts
FROM e GROUP BY patient_id, episode
"""

_PATIENT_DATA = ", ".join(schemas.PATIENT_DATA_COLUMNS)

PATIENT_HISTORY_SQL = f"""
WITH {DOCUMENTS_CTE}, {LATEST_CTE},
s AS (
  SELECT id, 0 AS landed, coalesce(update_date, ingestion_date) AS valid_from, {_PATIENT_DATA} FROM silver_patients
  UNION ALL
  SELECT id, 1, modification_time, {_PATIENT_DATA} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, modification_time ORDER BY path DESC, element DESC NULLS LAST) AS copy FROM flat)
  WHERE copy = 1),
c AS (
  SELECT *, row({_PATIENT_DATA}) AS data, lag(row({_PATIENT_DATA})) OVER w AS before, row_number() OVER w AS place
  FROM s WINDOW w AS (PARTITION BY id ORDER BY landed, valid_from)),
kept AS (SELECT * FROM c WHERE place = 1 OR data IS DISTINCT FROM before)
SELECT id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to, {_PATIENT_DATA}
FROM kept WINDOW w AS (PARTITION BY id ORDER BY landed, valid_from)
"""

_GOLD_DATA = sorted(c for c in schemas.SUMMARY_COLUMNS if c != "id")

GOLD_CHANGE_HISTORY_SQL = f"""
WITH g AS (
  SELECT DISTINCT id, false AS is_current, written_time, written_by, {", ".join(_GOLD_DATA)} FROM gold_patient_history
  UNION ALL
  SELECT id, true, coalesce(update_date, ingestion_date), NULL, {", ".join(_GOLD_DATA)} FROM gold_patient_observations)
SELECT id, row_number() OVER w AS version, written_time, lead(written_time) OVER w AS superseded_time, written_by,
       is_current, avg_systolic_pressure, avg_diastolic_pressure,
       CASE WHEN row_number() OVER w > 1 THEN list_filter(
         [{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _GOLD_DATA)}],
         lambda x: x IS NOT NULL) END AS changed_columns
FROM g WINDOW w AS (PARTITION BY id ORDER BY is_current, written_time)
"""

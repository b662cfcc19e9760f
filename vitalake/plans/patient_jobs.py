"""Patient-file jobs over a folder of landed tables.

Each job takes the Spark session and the folder holding the lake's landed
tables (``patient_files``, ``silver_patients``, ``silver_observations``,
``gold_patient_observations``, each as ``<name>.parquet``). Jobs that write
put their tables in a fresh folder below ``spark.checkpoint.dir`` and return
the result read back from the written files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators import patients as P
from vitalake.plans.patient_batch import (
    patients_in_batch as _patients_in_batch,
    refresh_gold,
    run_patient_batch,
    stage_patient_batch,
    upsert_patients,
    utc_now,
)
from vitalake.plans.sqltext import num, text_of, utc_day
from vitalake.sources.files import bronze_daily_inventory as _inventory
from vitalake.sources.files import land_raw_files, write_bronze
from vitalake.sources.tables import new_work_dir, source_table, spread, write_table


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(source_table(spark, source_dir, "patient_files"))


def land_patient_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands every source file unchanged in a bronze table partitioned by UTC day."""
    bronze = write_bronze(land_raw_files(_files(spark, source_dir)), f"{new_work_dir(spark, 'land')}/bronze/patient")
    return bronze.select("path", "bronze_path", "file_name", "year", "month", "day", "length", "content")


def read_patient_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files as Patient documents with the fixed schema."""
    return P.read_patient_documents(_files(spark, source_dir))


def validate_patient_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes unusable files and documents, with reasons, to a quarantine table."""
    rejected = P.validate_patient_files(_files(spark, source_dir))[1]
    return write_table(rejected, f"{new_work_dir(spark, 'validate')}/quarantine/patient_documents")


def flatten_patient_files(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Every valid document as flat silver columns, no deduplication."""
    return P.flatten_patient_files(_files(spark, source_dir), now or utc_now())


def dedupe_patient_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surviving document per patient id, with its number of versions."""
    return P.dedupe_patient_batch(_files(spark, source_dir)).drop("doc")


def changed_patient_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ids of valid documents, handed to the gold refresh."""
    return P.changed_patient_ids(_files(spark, source_dir))


def patients_in_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current silver rows of the patients a batch names."""
    return _patients_in_batch(source_table(spark, source_dir, "silver_patients"), _files(spark, source_dir))


def patient_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-by-column changes a batch would make to existing patients."""
    batch = P.patient_batch_updates(_files(spark, source_dir), utc_now())
    return P.patient_changes(source_table(spark, source_dir, "silver_patients"), batch)


def duplicate_patient_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of byte-identical landed files."""
    return P.duplicate_files(_files(spark, source_dir))


def patient_file_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids delivered in more than one valid document."""
    return P.patient_file_versions(_files(spark, source_dir))


def bronze_daily_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and bytes landed per UTC day."""
    return _inventory(_files(spark, source_dir))


def patient_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and files per rejection reason of a batch, plus accepted ones."""
    return P.patient_reject_summary(_files(spark, source_dir))


def patient_contact_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current patients with no work and no mobile phone."""
    return P.contact_gaps(source_table(spark, source_dir, "silver_patients"))


def patient_files_to_silver(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Merges the batch of landed files into silver_patients; returns the whole table.

    Rejected documents go to a quarantine table and the batch's ids to a
    staging table for the gold refresh.
    """
    now = now or utc_now()
    out = new_work_dir(spark, "patients-to-silver")
    staged = stage_patient_batch(_files(spark, source_dir), out)
    merged = upsert_patients(source_table(spark, source_dir, "silver_patients"), staged.valid, now, out)
    return write_table(merged, f"{out}/silver/patients", cluster_by=["id"])


def refresh_gold_for_batch(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Gold after refreshing the patients touched by the batch; the whole table."""
    now = now or utc_now()
    out = new_work_dir(spark, "refresh-gold")
    staged = stage_patient_batch(_files(spark, source_dir), out)
    silver = write_table(
        upsert_patients(source_table(spark, source_dir, "silver_patients"), staged.valid, now, out),
        f"{out}/silver/patients",
        cluster_by=["id"],
    )
    gold = refresh_gold(
        silver,
        source_table(spark, source_dir, "silver_observations"),
        source_table(spark, source_dir, "gold_patient_observations"),
        staged.changed_ids,
        now,
        out,
    )
    return write_table(gold, f"{out}/gold/patient_observations", cluster_by=["id"])


def patient_batch_job(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """The end-to-end patient batch; returns silver_patients after the merge."""
    result = run_patient_batch(
        _files(spark, source_dir),
        source_table(spark, source_dir, "silver_patients"),
        source_table(spark, source_dir, "silver_observations"),
        source_table(spark, source_dir, "gold_patient_observations"),
        new_work_dir(spark, "patient-batch"),
        now or utc_now(),
    )
    return result.silver_patients


# Reference SQL (DuckDB) stating what the jobs above return, over the landed tables.

DOCUMENTS_CTE = f"""
k AS (
  SELECT path, modification_time, t,
         CASE json_type(t) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'corrupt' END AS kind
  FROM (SELECT path, modification_time, {text_of('content')} AS t FROM patient_files)),
e AS (SELECT path, modification_time, t, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS i FROM k WHERE kind = 'array'),
d AS (
  SELECT path, modification_time, CAST(NULL AS INTEGER) AS element, t AS doc FROM k WHERE kind = 'object'
  UNION ALL
  SELECT path, modification_time, CAST(i AS INTEGER), json_extract(t, '$[' || i || ']') FROM e),
r AS (
  SELECT *, json_extract_string(doc, '$.id') AS id,
         CASE WHEN json_extract_string(doc, '$.resourceType') IS DISTINCT FROM 'Patient' THEN 'wrong_resource_type'
              WHEN coalesce(json_extract_string(doc, '$.id'), '') = '' THEN 'missing_id' END AS reason
  FROM d),
v AS (SELECT * FROM r WHERE reason IS NULL)"""

VALIDATE_PATIENT_FILES_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT path, CAST(NULL AS INTEGER) AS element, 'corrupt' AS reason FROM k WHERE kind = 'corrupt'
UNION ALL
SELECT path, element, reason FROM r WHERE reason IS NOT NULL
"""

CHANGED_PATIENT_IDS_SQL = f"WITH {DOCUMENTS_CTE} SELECT DISTINCT id FROM v"

DEDUPE_PATIENT_BATCH_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT id, path, element, modification_time, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY modification_time DESC, path DESC, element DESC NULLS LAST)
           AS rn
  FROM v)
WHERE rn = 1
"""

PATIENT_FILE_VERSIONS_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT id, count(*) AS documents, count(DISTINCT path) AS files, min(modification_time) AS first_landed,
       max(modification_time) AS last_landed
FROM v GROUP BY id HAVING count(*) >= 2
"""

PATIENTS_IN_BATCH_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT * FROM silver_patients WHERE id IN (SELECT id FROM v)
"""

DUPLICATE_PATIENT_FILES_SQL = """
SELECT min(path) AS first_path, count(*) AS copies, list(path ORDER BY path) AS paths, any_value(length) AS length
FROM patient_files GROUP BY content HAVING count(*) >= 2
"""

BRONZE_DAILY_INVENTORY_SQL = f"""
SELECT {utc_day('modification_time')} AS landing_date, count(*) AS files, sum(length) AS bytes,
       count(CASE WHEN length = 0 THEN 1 END) AS empty_files
FROM patient_files GROUP BY 1
"""

PATIENT_CONTACT_GAPS_SQL = """
SELECT id, family_name, given_name, active FROM silver_patients
WHERE coalesce(trim(work_phone), '') = '' AND coalesce(trim(mobile_phone), '') = ''
"""

LAND_PATIENT_FILES_SQL = """
SELECT path,
       'bronze/patient/' || strftime(timezone('UTC', modification_time), '%Y/%m/%d') || '/'
         || regexp_extract(path, '([^/]*)$', 1) AS bronze_path,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CAST(year(timezone('UTC', modification_time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', modification_time)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', modification_time)) AS INTEGER) AS day,
       length, content
FROM patient_files
"""

# The silver columns of each valid document, by position, as the flattening defines them.
LATEST_CTE = """
flat AS (
  SELECT path, modification_time, element, id,
         json_extract_string(doc, '$.resourceType') AS resource_type,
         json_extract_string(doc, '$.name[0].family') AS family_name,
         CASE WHEN json_type(doc, '$.name[0].given') = 'ARRAY'
              THEN array_to_string(list_filter(json_extract_string(doc, '$.name[0].given[*]'), lambda x: x IS NOT NULL), ' ')
         END AS given_name,
         json_extract_string(doc, '$.telecom[1].value') AS work_phone,
         json_extract_string(doc, '$.telecom[2].value') AS mobile_phone,
         json_extract_string(doc, '$.gender') AS gender,
         CASE WHEN json_type(doc, '$.active') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.active') AS BOOLEAN) END
           AS active,
         json_extract_string(doc, '$.address[0].city') AS city,
         json_extract_string(doc, '$.address[0].district') AS district,
         json_extract_string(doc, '$.address[0].state') AS state,
         json_extract_string(doc, '$.address[0].line[0]') AS line,
         json_extract_string(doc, '$.address[0].postalCode') AS postal_code,
         CASE WHEN regexp_matches(json_extract_string(doc, '$.birthDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(json_extract_string(doc, '$.birthDate') AS DATE) END AS birth_date
  FROM v),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modification_time DESC, path DESC, element DESC NULLS LAST)
      AS rn
    FROM flat)
  WHERE rn = 1)"""

_DATA_COLUMNS = (
    "resource_type, family_name, given_name, work_phone, mobile_phone, gender, active, city, district, state, "
    "line, postal_code, birth_date"
)

# Reference SQL with a $now placeholder for the instant a run stamps on its audit columns.
FLATTEN_PATIENT_FILES_SQL = f"""
WITH {DOCUMENTS_CTE}, {LATEST_CTE}
SELECT path, resource_type, family_name, given_name, work_phone, mobile_phone, gender, active, id, city, district,
       state, line, postal_code, birth_date, TIMESTAMPTZ '$now' AS ingestion_date
FROM flat
"""

_MERGED_SILVER = f"""
m AS (SELECT l.*, s.ingestion_date AS kept, s.id IS NOT NULL AS matched
      FROM latest l LEFT JOIN silver_patients s ON s.id = l.id),
merged AS (
  SELECT * FROM silver_patients WHERE id NOT IN (SELECT id FROM latest)
  UNION ALL
  SELECT id, {_DATA_COLUMNS},
         CASE WHEN matched THEN kept ELSE TIMESTAMPTZ '$now' END AS ingestion_date,
         CASE WHEN matched THEN TIMESTAMPTZ '$now' END AS update_date
  FROM m)"""

PATIENT_FILES_TO_SILVER_SQL = f"WITH {DOCUMENTS_CTE}, {LATEST_CTE}, {_MERGED_SILVER} SELECT * FROM merged"

REFRESH_GOLD_FOR_BATCH_SQL = f"""
WITH {DOCUMENTS_CTE}, {LATEST_CTE}, {_MERGED_SILVER},
means AS (
  SELECT patient_id AS id, avg({num('systolic_pressure_value')}) AS avg_systolic_pressure,
         avg({num('diastolic_pressure_value')}) AS avg_diastolic_pressure
  FROM silver_observations WHERE patient_id IN (SELECT id FROM v) GROUP BY patient_id),
fresh AS (
  SELECT s.id, means.avg_systolic_pressure, means.avg_diastolic_pressure, s.family_name, s.given_name,
         s.work_phone, s.mobile_phone, s.gender, s.birth_date, s.active, s.city, s.district, s.line,
         s.postal_code, s.state
  FROM merged s JOIN means ON means.id = s.id WHERE s.id IN (SELECT id FROM v))
SELECT * FROM gold_patient_observations WHERE id NOT IN (SELECT id FROM fresh)
UNION ALL
SELECT f.*, CASE WHEN g.id IS NOT NULL THEN TIMESTAMPTZ '$now' END AS update_date,
       CASE WHEN g.id IS NOT NULL THEN g.ingestion_date ELSE TIMESTAMPTZ '$now' END AS ingestion_date
FROM fresh f LEFT JOIN gold_patient_observations g ON g.id = f.id
"""

PATIENT_CHANGES_SQL = f"""
WITH {DOCUMENTS_CTE}, {LATEST_CTE},
pairs AS (
  SELECT l.id, c.column_name, c.old_value, c.new_value
  FROM latest l JOIN silver_patients s ON s.id = l.id,
  LATERAL (VALUES
    ('resource_type', s.resource_type, l.resource_type),
    ('family_name', s.family_name, l.family_name),
    ('given_name', s.given_name, l.given_name),
    ('work_phone', s.work_phone, l.work_phone),
    ('mobile_phone', s.mobile_phone, l.mobile_phone),
    ('gender', s.gender, l.gender),
    ('active', CAST(s.active AS VARCHAR), CAST(l.active AS VARCHAR)),
    ('city', s.city, l.city),
    ('district', s.district, l.district),
    ('state', s.state, l.state),
    ('line', s.line, l.line),
    ('postal_code', s.postal_code, l.postal_code),
    ('birth_date', CAST(s.birth_date AS VARCHAR), CAST(l.birth_date AS VARCHAR))
  ) AS c(column_name, old_value, new_value))
SELECT id, column_name, old_value, new_value FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""

PATIENT_REJECT_SUMMARY_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT reason, count(*) AS documents, count(DISTINCT path) AS files FROM (
  SELECT path, 'corrupt' AS reason FROM k WHERE kind = 'corrupt'
  UNION ALL
  SELECT path, coalesce(reason, 'accepted') FROM r)
GROUP BY reason
"""


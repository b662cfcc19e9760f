"""The patient batch: land files, validate, deduplicate, flatten, upsert silver, refresh gold.

All files pending at the start of a run form one batch handled by one writer,
so merges never race. Every stage writes its output as a table and the next
stage reads it back: a lost executor then recomputes from the last written
table instead of from the raw files, and nothing passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalake import schemas
from vitalake.operators import patients as P
from vitalake.operators.merge import upsert
from vitalake.operators.readings import filter_patients, pressure_means
from vitalake.sources.files import land_raw_files, write_bronze
from vitalake.sources.tables import write_table


def utc_now() -> _dt.datetime:
    """The run's clock: one instant shared by every audit column a run writes."""
    return _dt.datetime.now(_dt.timezone.utc)


def upsert_patients(target: DataFrame, valid: DataFrame, now: _dt.datetime, lake_dir: str) -> DataFrame:
    """silver_patients after merging the latest of the batch's valid documents per id.

    The updates are written below ``lake_dir`` first, as the merge reads them three times.
    """
    updates = write_table(P.batch_updates(valid, now), f"{lake_dir}/staging/patient_updates")
    return upsert(target, updates, "id", schemas.SILVER_PATIENT_COLUMNS, now)


@dataclass
class StagedBatch:
    documents: DataFrame
    rejected: DataFrame
    changed_ids: DataFrame

    @property
    def valid(self) -> DataFrame:
        return P.valid_from(self.documents)


def stage_patient_batch(files: DataFrame, lake_dir: str) -> StagedBatch:
    """Parses the batch's files once and writes the documents, the quarantine and the id list.

    ``staging/patient_documents`` holds every document with its rejection
    reason; the later steps read it instead of parsing the files again.
    """
    documents = write_table(P.classify_documents(files), f"{lake_dir}/staging/patient_documents")
    rejected = write_table(P.rejected_documents(documents), f"{lake_dir}/quarantine/patient_documents")
    changed = write_table(
        P.valid_from(documents).select("id").distinct(), f"{lake_dir}/staging/changed_patient_ids"
    )
    return StagedBatch(documents, rejected, changed)


def refresh_gold(
    silver_patients: DataFrame,
    silver_observations: DataFrame,
    gold: DataFrame,
    ids: DataFrame,
    now: _dt.datetime,
    lake_dir: str,
) -> DataFrame:
    """Gold after merging fresh summaries of the given patient ids.

    Only readings of those ids are aggregated. Ids without readings or absent
    from silver leave gold unchanged. The summaries are written below
    ``lake_dir`` first, as the merge reads them three times.
    """
    readings = filter_patients(silver_observations, ids, key="patient_id")
    patients = filter_patients(silver_patients, ids)
    summary = pressure_means(readings).join(patients, "id", "inner").select(*schemas.SUMMARY_COLUMNS)
    updates = write_table(summary, f"{lake_dir}/staging/pressure_summaries")
    return upsert(gold, updates, "id", schemas.GOLD_COLUMNS, now)


@dataclass
class PatientBatchResult:
    bronze: DataFrame
    rejected: DataFrame
    silver_patients: DataFrame
    changed_ids: DataFrame
    gold: DataFrame


def run_patient_batch(
    files: DataFrame,
    silver_patients: DataFrame,
    silver_observations: DataFrame,
    gold: DataFrame,
    lake_dir: str,
    now: _dt.datetime | None = None,
) -> PatientBatchResult:
    """Runs the whole patient batch and writes every table below ``lake_dir``.

    Tables: ``bronze/patient`` (partitioned by landing day),
    ``quarantine/patient_documents``, ``silver/patients``,
    ``staging/changed_patient_ids`` and ``gold/patient_observations``.
    ``lake_dir`` must not hold these tables yet (a run never replaces data);
    rerunning into a fresh folder with the same ``now`` gives the same tables.
    """
    now = now or utc_now()
    bronze = write_bronze(land_raw_files(files), f"{lake_dir}/bronze/patient")
    staged = stage_patient_batch(bronze.select("path", "modification_time", "length", "content"), lake_dir)
    silver = write_table(
        upsert_patients(silver_patients, staged.valid, now, lake_dir), f"{lake_dir}/silver/patients", cluster_by=["id"]
    )
    new_gold = write_table(
        refresh_gold(silver, silver_observations, gold, staged.changed_ids, now, lake_dir),
        f"{lake_dir}/gold/patient_observations",
        cluster_by=["id"],
    )
    return PatientBatchResult(bronze, staged.rejected, silver, staged.changed_ids, new_gold)


def patients_in_batch(silver_patients: DataFrame, files: DataFrame) -> DataFrame:
    """Current rows of the patients named by valid documents of a batch."""
    return filter_patients(silver_patients, P.changed_patient_ids(files))


__all__ = [
    "PatientBatchResult",
    "StagedBatch",
    "stage_patient_batch",
    "patients_in_batch",
    "refresh_gold",
    "run_patient_batch",
    "upsert_patients",
    "utc_now",
]

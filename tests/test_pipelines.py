"""The patient batch end to end: idempotent reruns, only affected ids change, gold semantics."""

import datetime as dt

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import patients as P
from vitalake.operators.merge import upsert
from vitalake.operators.readings import patient_pressure_summary
from vitalake.plans.patient_batch import run_patient_batch

NOW = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 3, 10, 12, 0, tzinfo=dt.timezone.utc)


def _tables(spark, sf):
    names = ("patient_files", "silver_patients", "silver_observations", "gold_patient_observations")
    return tuple(spark.read.parquet(f"{sf}/{name}.parquet") for name in names)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_patient_batch_is_idempotent_and_touches_only_batch_ids(spark, sf001, tmp_path):
    files, silver, readings, gold = _tables(spark, sf001)
    first = run_patient_batch(files, silver, readings, gold, str(tmp_path / "a"), NOW)
    second = run_patient_batch(files, silver, readings, gold, str(tmp_path / "b"), NOW)
    assert _same(first.silver_patients, second.silver_patients)
    assert _same(first.gold, second.gold)
    assert _same(first.rejected, P.validate_patient_files(files)[1])

    ids = first.changed_ids
    assert first.silver_patients.groupBy("id").count().where("count > 1").count() == 0
    untouched_silver = silver.join(ids, "id", "left_anti")
    assert _same(first.silver_patients.join(ids, "id", "left_anti"), untouched_silver)
    untouched_gold = gold.join(ids, "id", "left_anti")
    assert _same(first.gold.join(ids, "id", "left_anti"), untouched_gold)

    # matched silver rows keep their ingestion time and are stamped with now
    kept = first.silver_patients.join(silver.select("id", F.col("ingestion_date").alias("old")), "id")
    touched = kept.join(ids, "id", "left_semi")
    assert touched.where(F.col("ingestion_date") != F.col("old")).count() == 0
    assert touched.where(F.col("update_date") != F.lit(NOW)).count() == 0
    new_ids = first.silver_patients.join(silver, "id", "left_anti")
    assert new_ids.where(F.col("update_date").isNotNull() | (F.col("ingestion_date") != F.lit(NOW))).count() == 0

    # bronze keeps every source file byte for byte
    assert _same(first.bronze.select("path", "content", "length"), files.select("path", "content", "length"))


def test_upsert_rerun_changes_only_update_date(spark, sf001):
    _, silver, readings, gold = _tables(spark, sf001)
    summary = patient_pressure_summary(silver, readings)
    once = upsert(gold, summary, "id", schemas.GOLD_COLUMNS, NOW).cache()
    twice = upsert(once, summary, "id", schemas.GOLD_COLUMNS, LATER)
    assert _same(once.drop("update_date"), twice.drop("update_date"))
    changed = twice.join(summary.select("id"), "id", "left_semi")
    assert changed.where(F.col("update_date") != F.lit(LATER)).count() == 0
    once.unpersist()


def test_landing_twice_leaves_the_same_rows(spark, sf001, tmp_path):
    from vitalake.sources.files import land_raw_files, write_bronze

    files = spark.read.parquet(f"{sf001}/patient_files.parquet")
    bronze = str(tmp_path / "bronze")
    first = write_bronze(land_raw_files(files), bronze).count()
    again = write_bronze(land_raw_files(files), bronze)
    assert first == again.count() == files.count()
    assert again.select("path").distinct().count() == files.count()


def test_empty_inputs_change_nothing(spark, sf0001, tmp_path):
    from vitalake.plans import message_jobs, patient_jobs, stream_jobs

    source = str(tmp_path / "landed")
    for name in ("patient_files", "observation_events", "outbound_events"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{source}/{name}.parquet")
    for name in ("silver_patients", "silver_observations", "gold_patient_observations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    silver = spark.read.parquet(f"{source}/silver_patients.parquet")
    gold = spark.read.parquet(f"{source}/gold_patient_observations.parquet")

    assert _same(patient_jobs.patient_batch_job(spark, source, now=NOW), silver)
    assert _same(patient_jobs.refresh_gold_for_batch(spark, source, now=NOW), gold)
    assert patient_jobs.land_patient_files(spark, source).count() == 0
    assert message_jobs.flatten_observations(spark, source, now=NOW).count() == 0
    for job in (
        stream_jobs.ingest_new_patient_files,
        stream_jobs.observation_stream_to_silver,
        stream_jobs.alert_counts_per_window,
        stream_jobs.streaming_patient_averages,
    ):
        assert job(spark, source).count() == 0
    stored = spark.read.parquet(f"{source}/silver_observations.parquet")
    assert stream_jobs.read_change_feed(spark, source).count() == stored.count()
    assert stream_jobs.read_evolved_observations(spark, source).count() == stored.count()


def test_stream_jobs_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    from vitalake.plans import stream_jobs

    source = str(tmp_path / "landed")
    for name in ("patient_files", "observation_events", "silver_observations", "silver_patients", "outbound_events"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{source}/{name}.parquet")
    for job in (
        stream_jobs.ingest_new_patient_files,
        stream_jobs.read_change_feed,
        stream_jobs.publish_enriched_feed,
        stream_jobs.alert_counts_per_window,
        stream_jobs.streaming_patient_averages,
    ):
        assert job(spark, source).count() == job(spark, sf0001).count() > 0

"""Each job's result equals its reference SQL run by DuckDB over the same landed tables."""

import datetime as dt

import pytest

from vitalake.plans import history_jobs, lake_jobs, message_jobs, patient_jobs, reading_jobs, stream_jobs
from vitalake.testing import compare

CASES = {
    "readings_lookup": (reading_jobs.readings_lookup, reading_jobs.READINGS_LOOKUP_SQL),
    "classify_systolic": (reading_jobs.classify_systolic, reading_jobs.CLASSIFY_SYSTOLIC_SQL),
    "classify_diastolic": (reading_jobs.classify_diastolic, reading_jobs.CLASSIFY_DIASTOLIC_SQL),
    "reading_alerts": (reading_jobs.reading_alerts, reading_jobs.READING_ALERTS_SQL),
    "recent_readings": (reading_jobs.recent_readings, reading_jobs.RECENT_READINGS_SQL),
    "join_patient_observations": (reading_jobs.join_patient_observations, reading_jobs.JOIN_PATIENT_OBSERVATIONS_SQL),
    "patient_pressure_summary": (reading_jobs.patient_pressure_summary, reading_jobs.PATIENT_PRESSURE_SUMMARY_SQL),
    "gold_top_preview": (reading_jobs.gold_top_preview, reading_jobs.GOLD_TOP_PREVIEW_SQL),
    "enriched_alert_feed": (reading_jobs.enriched_alert_feed, reading_jobs.ENRICHED_ALERT_FEED_SQL),
    "alert_counts_per_patient": (reading_jobs.alert_counts_per_patient, reading_jobs.ALERT_COUNTS_PER_PATIENT_SQL),
    "band_distribution": (reading_jobs.band_distribution, reading_jobs.BAND_DISTRIBUTION_SQL),
    "label_value_mismatch": (reading_jobs.label_value_mismatch, reading_jobs.LABEL_VALUE_MISMATCH_SQL),
    "latest_reading_per_patient": (
        reading_jobs.latest_reading_per_patient,
        reading_jobs.LATEST_READING_PER_PATIENT_SQL,
    ),
    "readings_without_patient": (reading_jobs.readings_without_patient, reading_jobs.READINGS_WITHOUT_PATIENT_SQL),
    "patients_without_readings": (reading_jobs.patients_without_readings, reading_jobs.PATIENTS_WITHOUT_READINGS_SQL),
    "daily_reading_counts": (reading_jobs.daily_reading_counts, reading_jobs.DAILY_READING_COUNTS_SQL),
    "nonstandard_units": (reading_jobs.nonstandard_units, reading_jobs.NONSTANDARD_UNITS_SQL),
    "gold_summary_by_state": (reading_jobs.gold_summary_by_state, reading_jobs.GOLD_SUMMARY_BY_STATE_SQL),
    "patient_reading_activity": (reading_jobs.patient_reading_activity, reading_jobs.PATIENT_READING_ACTIVITY_SQL),
    "repeated_stored_readings": (reading_jobs.repeated_stored_readings, reading_jobs.REPEATED_STORED_READINGS_SQL),
    "stale_gold_report": (reading_jobs.stale_gold_report, reading_jobs.STALE_GOLD_REPORT_SQL),
    "daily_patient_means": (reading_jobs.daily_patient_means, reading_jobs.DAILY_PATIENT_MEANS_SQL),
    "patient_reject_summary": (patient_jobs.patient_reject_summary, patient_jobs.PATIENT_REJECT_SUMMARY_SQL),
    "inbound_reconciliation": (message_jobs.inbound_reconciliation, message_jobs.INBOUND_RECONCILIATION_SQL),
    "validate_patient_files": (patient_jobs.validate_patient_files, patient_jobs.VALIDATE_PATIENT_FILES_SQL),
    "changed_patient_ids": (patient_jobs.changed_patient_ids, patient_jobs.CHANGED_PATIENT_IDS_SQL),
    "dedupe_patient_batch": (patient_jobs.dedupe_patient_batch, patient_jobs.DEDUPE_PATIENT_BATCH_SQL),
    "patient_file_versions": (patient_jobs.patient_file_versions, patient_jobs.PATIENT_FILE_VERSIONS_SQL),
    "patients_in_batch": (patient_jobs.patients_in_batch, patient_jobs.PATIENTS_IN_BATCH_SQL),
    "duplicate_patient_files": (patient_jobs.duplicate_patient_files, patient_jobs.DUPLICATE_PATIENT_FILES_SQL),
    "bronze_daily_inventory": (patient_jobs.bronze_daily_inventory, patient_jobs.BRONZE_DAILY_INVENTORY_SQL),
    "patient_contact_gaps": (patient_jobs.patient_contact_gaps, patient_jobs.PATIENT_CONTACT_GAPS_SQL),
    "read_message_stream": (message_jobs.read_message_stream, message_jobs.READ_MESSAGE_STREAM_SQL),
    "validate_observation_messages": (
        message_jobs.validate_observation_messages,
        message_jobs.VALIDATE_OBSERVATION_MESSAGES_SQL,
    ),
    "observation_reject_summary": (
        message_jobs.observation_reject_summary,
        message_jobs.OBSERVATION_REJECT_SUMMARY_SQL,
    ),
    "resent_message_report": (message_jobs.resent_message_report, message_jobs.RESENT_MESSAGE_REPORT_SQL),
    "late_arrival_report": (message_jobs.late_arrival_report, message_jobs.LATE_ARRIVAL_REPORT_SQL),
    "adjust_late_arrivals": (message_jobs.adjust_late_arrivals, message_jobs.ADJUST_LATE_ARRIVALS_SQL),
    "adjust_out_of_order": (message_jobs.adjust_out_of_order, message_jobs.ADJUST_OUT_OF_ORDER_SQL),
    "recent_critical_alerts": (message_jobs.recent_critical_alerts, message_jobs.RECENT_CRITICAL_ALERTS_SQL),
    "drop_unwritable_rows": (message_jobs.drop_unwritable_rows, message_jobs.DROP_UNWRITABLE_ROWS_SQL),
    "alert_counts_per_window": (stream_jobs.alert_counts_per_window, stream_jobs.ALERT_COUNTS_PER_WINDOW_SQL),
    "patient_changes": (patient_jobs.patient_changes, patient_jobs.PATIENT_CHANGES_SQL),
    "land_patient_files": (patient_jobs.land_patient_files, patient_jobs.LAND_PATIENT_FILES_SQL),
    "ingest_new_patient_files": (stream_jobs.ingest_new_patient_files, stream_jobs.INGEST_NEW_PATIENT_FILES_SQL),
    "read_change_feed": (stream_jobs.read_change_feed, stream_jobs.READ_CHANGE_FEED_SQL),
    "publish_enriched_feed": (stream_jobs.publish_enriched_feed, stream_jobs.PUBLISH_ENRICHED_FEED_SQL),
    "streaming_patient_averages": (
        stream_jobs.streaming_patient_averages,
        stream_jobs.STREAMING_PATIENT_AVERAGES_SQL,
    ),
    "lake_table_status": (lake_jobs.lake_table_status, lake_jobs.LAKE_TABLE_STATUS_SQL),
    "live_alerts_by_state": (lake_jobs.live_alerts_by_state, lake_jobs.LIVE_ALERTS_BY_STATE_SQL),
    "catch_up_alerts": (lake_jobs.catch_up_alerts, lake_jobs.CATCH_UP_ALERTS_SQL),
    "quarantine_reprocessing": (lake_jobs.quarantine_reprocessing, lake_jobs.QUARANTINE_REPROCESSING_SQL),
    "unusual_readings": (history_jobs.unusual_readings, history_jobs.UNUSUAL_READINGS_SQL),
    "alert_episodes": (history_jobs.alert_episodes, history_jobs.ALERT_EPISODES_SQL),
    "patient_history": (history_jobs.patient_history, history_jobs.PATIENT_HISTORY_SQL),
    "gold_change_history": (history_jobs.gold_change_history, history_jobs.GOLD_CHANGE_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    ok, report = compare(job(spark, sf001), sf001, sql)
    assert ok, report


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    job, sql = CASES[name]
    ok, report = compare(job(spark, odd), odd, sql)
    assert ok, report


def test_recent_alerts_nonempty_at_larger_scale(spark, data_root):
    import os

    sf = os.path.join(data_root, "sf0.1")
    ok, report = compare(message_jobs.recent_critical_alerts(spark, sf), sf, message_jobs.RECENT_CRITICAL_ALERTS_SQL)
    assert ok, report
    assert message_jobs.recent_critical_alerts(spark, sf).count() > 0


NOW = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
NOW_SQL = "2026-03-09 12:00:00+00"

# Jobs that stamp audit columns with the run's instant: both sides get the same one.
STAMPED = {
    "flatten_patient_files": (patient_jobs.flatten_patient_files, patient_jobs.FLATTEN_PATIENT_FILES_SQL),
    "patient_files_to_silver": (patient_jobs.patient_files_to_silver, patient_jobs.PATIENT_FILES_TO_SILVER_SQL),
    "patient_batch_job": (patient_jobs.patient_batch_job, patient_jobs.PATIENT_FILES_TO_SILVER_SQL),
    "refresh_gold_for_batch": (patient_jobs.refresh_gold_for_batch, patient_jobs.REFRESH_GOLD_FOR_BATCH_SQL),
    "gold_full_rebuild": (reading_jobs.gold_full_rebuild, reading_jobs.GOLD_FULL_REBUILD_SQL),
    "upsert_pressure_summaries": (reading_jobs.upsert_pressure_summaries, reading_jobs.UPSERT_PRESSURE_SUMMARIES_SQL),
    "flatten_observations": (message_jobs.flatten_observations, message_jobs.FLATTEN_OBSERVATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STAMPED))
def test_stamped_job_matches_reference_sql(spark, data_root, name, folder):
    import os

    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    job, sql = STAMPED[name]
    ok, report = compare(job(spark, source, now=NOW), source, sql.replace("$now", NOW_SQL))
    assert ok, report


"""The jobs that write to a lake, run on it again."""

import json

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.expressions import is_json_object, is_one_json_value
from vitalake.plans import lake_jobs
from vitalake.plans.lake_run import PATIENTS, READINGS
from vitalake.sources.lake import Lake
from vitalake.sources.tables import source_table
from vitalake.testing import normalise


def test_text_after_a_json_value_is_noticed(spark):
    # deliberately broken texts, made up for the test
    good = ['{"a": 1}', ' {"a": [1, {"b": "]}"}]}\n', "{}"]
    bad = ['{"a":1}] junk', '{"a":1},"end":1', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":', "", None, "5"]
    arrays = ["[]", '[{"a": 1}, 2]']
    bad_arrays = ["[1] junk", "[1]]", "[1],[2]", "[1"]
    df = spark.createDataFrame([(t,) for t in good + bad + arrays + bad_arrays], "t string")
    found = df.select("t", is_json_object("t").alias("o"), is_one_json_value("t").alias("v")).collect()
    assert [r.t for r in found if r.o] == good
    assert [r.t for r in found if r.v] == [*good, "5", *arrays]


def test_second_reprocessing_merges_nothing(spark, sf001, tmp_path):
    first = lake_jobs.quarantine_reprocessing(spark, sf001, str(tmp_path)).collect()
    tables = [(READINGS, schemas.SILVER_OBSERVATION), (PATIENTS, schemas.SILVER_PATIENT)]
    lake = Lake(spark, str(tmp_path))
    before = [normalise(map(tuple, lake.read(*t).collect())) for t in tables]
    stored = source_table(spark, sf001, READINGS).count()
    merged_messages = sum(r.outcome == "merged" and r.source == "observation_message" for r in first)
    assert sum(before[0].values()) == stored + merged_messages
    merged_patients = {r.record_id for r in first if r.outcome == "merged" and r.source == "patient_file"}
    assert merged_patients <= {r.id for r in lake.read(*tables[1]).select("id").collect()}

    second = lake_jobs.quarantine_reprocessing(spark, sf001, str(tmp_path)).collect()
    assert sorted(map(str, second)) == sorted(str(r) for r in first if r.outcome == "rejected")
    lake = Lake(spark, str(tmp_path))
    assert [normalise(map(tuple, lake.read(*t).collect())) for t in tables] == before


def test_one_rejected_document_of_an_array_stays(spark, sf0001, tmp_path):
    content = json.dumps([{"resourceType": "Patient", "id": "new"}, {"resourceType": "Group", "id": "g"}, 5])
    rows = spark.sql("SELECT 7L AS quarantine_id, 'patient_file' AS source, timestamp'2026-03-08' AS received_time,"
                     " timestamp'2026-03-08' AS quarantined_time, 'old' AS reason").withColumn(
        "content", F.lit(content).cast("binary"))
    rows.write.parquet(f"{tmp_path}/quarantined_records.parquet")
    for t in (PATIENTS, READINGS):
        source_table(spark, sf0001, t).write.parquet(f"{tmp_path}/{t}.parquet")
    expected = {(0, "new", "merged", None), (1, None, "rejected", "wrong_resource_type"),
                (2, None, "rejected", "wrong_resource_type")}
    for _ in range(3):
        found = lake_jobs.quarantine_reprocessing(spark, str(tmp_path), f"{tmp_path}/lake")
        assert {(r.element, r.record_id, r.outcome, r.reason) for r in found.collect()} == expected
        expected = {e for e in expected if e[2] == "rejected"}


def test_late_alerts_wait_and_are_published_once(spark, sf001, tmp_path):
    events, files = source_table(spark, sf001, "observation_events"), source_table(spark, sf001, "patient_files")
    all_at_once = lake_jobs.catch_up_alerts(spark, sf001, f"{tmp_path}/whole")
    expected = sorted(map(str, all_at_once.collect()))
    assert sorted(map(str, lake_jobs.catch_up_alerts(spark, sf001, f"{tmp_path}/whole").collect())) == expected

    lake = lake_jobs.open_lake(spark, f"{tmp_path}/parts", {})
    patients = source_table(spark, sf001, PATIENTS)
    lake_jobs.publish_late_alerts(lake, events, files.limit(0), patients)  # nobody is known yet
    published = lake.read(lake_jobs.CAUGHT_UP_ALERTS, schemas.CAUGHT_UP_ALERT)
    assert published.count() == 0
    lake_jobs.publish_late_alerts(lake, events.limit(0), files, patients)
    published = lake.read(lake_jobs.CAUGHT_UP_ALERTS, schemas.CAUGHT_UP_ALERT)
    assert sorted(map(str, published.drop("body").collect())) == expected
    body = json.loads(published.first()["body"])
    assert body["patient_id"] and body["known_since"].endswith("Z")


def test_sql_over_the_stream_continues(spark, sf0001, tmp_path):
    source_table(spark, sf0001, PATIENTS).write.parquet(f"{tmp_path}/{PATIENTS}.parquet")
    readings = source_table(spark, sf0001, READINGS)
    whole = readings.count()
    text = "SELECT o.id FROM temp_observations o JOIN silver_patients p ON o.patient_id = p.id"
    for part in (0, 1):
        readings.where(F.pmod(F.hash("id"), F.lit(2)) == part).write.mode("append").parquet(
            f"{tmp_path}/{READINGS}.parquet"
        )
        counted = lake_jobs.live_alerts_by_state(spark, str(tmp_path), lake_dir=f"{tmp_path}/lake")
        joined = lake_jobs.live_alerts_by_state(spark, str(tmp_path), text, f"{tmp_path}/other", "append")
        paired = joined.count()
        assert counted.agg(F.sum("readings")).first()[0] == paired
    assert source_table(spark, str(tmp_path), READINGS).count() == whole and paired > 0
    assert normalise(map(tuple, counted.collect())) == normalise(
        map(tuple, lake_jobs.live_alerts_by_state(spark, sf0001).collect())
    )


def test_tables_are_registered_once(spark, sf0001, sf001):
    before = lake_jobs.lake_table_status(spark, sf0001).collect()
    assert lake_jobs.lake_table_status(spark, sf001).collect() != before
    assert lake_jobs.lake_table_status(spark, sf0001).collect() == before
    database = lake_jobs.lake_database(sf0001)
    assert spark.sql(f"SELECT count(*) FROM {database}.{PATIENTS}").first()[0] == before[0].row_count

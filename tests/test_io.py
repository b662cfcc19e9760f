"""Building blocks for tables and streams: catalog tables, append and publish sinks, stream SQL."""

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.sources.tables import ensure_table, read_evolved_table, repoint_table
from vitalake.streaming.feed import read_change_feed
from vitalake.streaming.io import append_stream, publish_messages, run_to_end, stream_sql


def test_catalog_table_created_then_repointed(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    first, second = str(tmp_path / "v1"), str(tmp_path / "v2")
    readings.limit(10).write.parquet(first)
    readings.limit(25).write.parquet(second)
    ensure_table(spark, "readings_catalog_test", first, schemas.SILVER_OBSERVATION)
    assert spark.table("readings_catalog_test").count() == 10
    repoint_table(spark, "readings_catalog_test", second)
    assert spark.table("readings_catalog_test").count() == 25
    spark.sql("DROP TABLE readings_catalog_test")


def test_append_and_publish_sinks_with_stream_sql(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    readings.write.parquet(str(tmp_path / "table" / "part-001"))
    stream = read_change_feed(spark, str(tmp_path / "table"), recursive=True)
    alerts = stream_sql(
        spark,
        "SELECT id, patient_id, to_json(struct(*)) AS body FROM readings_view "
        "WHERE lower(trim(systolic_interpretation)) IN ('critical high', 'critical low', 'abnormal')",
        readings_view=stream,
    )
    run_to_end(append_stream(alerts.drop("body"), str(tmp_path / "appended"), str(tmp_path / "ck1")))
    run_to_end(publish_messages(alerts, str(tmp_path / "ck2"), fmt="parquet", path=str(tmp_path / "published")))
    expected = readings.where(F.lower(F.trim("systolic_interpretation")).isin("critical high", "critical low", "abnormal"))
    appended = read_evolved_table(spark, str(tmp_path / "appended"))
    published = spark.read.parquet(str(tmp_path / "published"))
    assert appended.count() == published.count() == expected.count()
    assert published.where(F.col("body").isNull()).count() == 0

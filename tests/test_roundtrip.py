"""Exact round trips: readings to FHIR and back, readings to feed JSON and back."""

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import observations as O
from vitalake.operators.export import export_fhir
from vitalake.operators.readings import encode_observation_messages


def test_fhir_export_decodes_back_to_the_same_rows(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    # rows the decoder can carry back unchanged: usable ids and patients
    usable = stored.where((F.col("id") != "") & ~F.col("id").contains(":") & (F.col("patient_id") != "") & ~F.col("patient_id").contains("/"))
    exported = export_fhir(usable).select(F.col("body").cast("binary").alias("body"), "id")
    decoded = O.decode_messages(exported, keep=["id"])
    flat = decoded.select(*O.flatten_observation("msg")).drop("ingestion_date")
    expected = usable.drop("ingestion_date")
    assert decoded.where(~F.col("is_object")).count() == 0
    assert flat.exceptAll(expected).count() == 0
    assert expected.exceptAll(flat).count() == 0


def test_encoded_messages_parse_back(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    encoded = encode_observation_messages(stored)
    parsed = encoded.select(F.from_json("body", schemas.SILVER_OBSERVATION, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}).alias("r")).select("r.*")
    truncated = stored.withColumn("ingestion_date", F.date_trunc("millisecond", "ingestion_date"))
    assert parsed.exceptAll(truncated).count() == 0
    assert truncated.exceptAll(parsed).count() == 0
    sample = encoded.first().body
    assert sample.startswith("{") and '"ingestion_date":"' in sample and sample.split('"ingestion_date":"')[1][23] == "Z"

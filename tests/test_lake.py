import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.observations import flatten_observations
from vitalake.plans.lake_run import (
    GOLD,
    PATIENTS,
    READINGS,
    REJECTED_DOCUMENTS,
    REJECTED_MESSAGES,
    run_lake,
    store_messages,
    unread_messages,
)
from vitalake.plans.patient_batch import run_patient_batch
from vitalake.sources.lake import Lake, open_lake
from vitalake.sources.tables import source_table
from vitalake.testing import normalise


def rows(df):
    return normalise(map(tuple, df.collect()))


def midnight(day):
    return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)


def test_runs_build_on_each_other_and_survive_a_stop(spark, sf0001, tmp_path, monkeypatch):
    stored = {t: f"{sf0001}/{t}.parquet" for t in (PATIENTS, READINGS, GOLD)}
    messages, files = source_table(spark, sf0001, "observation_events"), source_table(spark, sf0001, "patient_files")
    landing = f"{tmp_path}/messages", f"{tmp_path}/files"
    lake = open_lake(spark, f"{tmp_path}/lake", stored)
    patients, gold = source_table(spark, sf0001, PATIENTS), source_table(spark, sf0001, GOLD)
    readings = source_table(spark, sf0001, READINGS)
    for start, end in ((1, 4), (4, 7), (7, 12)):
        new_messages, new_files = (
            t.where((F.col(c) >= F.lit(midnight(start))) & (F.col(c) < F.lit(midnight(end))))
            for t, c in ((messages, "enqueued_time"), (files, "modification_time"))
        )
        old = messages.where(F.col("enqueued_time") < F.lit(midnight(start))).limit(20)  # delivered once more
        new_messages.union(old).write.mode("append").parquet(landing[0])
        new_files.write.mode("append").parquet(landing[1])
        if start == 4:  # stopped after the patient table was written, before the ledger entry
            with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped"):
                broken.setattr(Lake, "record", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
                run_lake(lake, *landing, now=midnight(end))
            lake = open_lake(spark, f"{tmp_path}/lake", {})
        run_lake(lake, *landing, now=midnight(end))
        flat = flatten_observations(new_messages, midnight(end)).select(*schemas.SILVER_OBSERVATION_COLUMNS)
        readings = readings.unionByName(flat)
        batch = run_patient_batch(new_files, patients, readings, gold, f"{tmp_path}/once-{start}", midnight(end))
        patients, gold = batch.silver_patients, batch.gold
    assert rows(lake.read(READINGS, schemas.SILVER_OBSERVATION)) == rows(readings)
    assert rows(lake.read(PATIENTS, schemas.SILVER_PATIENT)) == rows(patients)
    assert rows(lake.read(GOLD, schemas.GOLD)) == rows(gold)
    assert lake.read(REJECTED_MESSAGES, schemas.REJECTED_MESSAGE).count() > 0
    assert len(lake.folders(REJECTED_DOCUMENTS)) == 3

    entries = len(lake.ledger)
    run_lake(Lake(spark, lake.root), *landing, now=midnight(20))
    assert len(Lake(spark, lake.root).ledger) == entries


def test_first_messages_are_read_once(spark, sf0001, tmp_path):
    """The first batch has no stored numbers to look up; later ones leave out what is stored or rejected."""
    messages = source_table(spark, sf0001, "observation_events").drop("offset")
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    batch = spark.createDataFrame(messages.rdd.mapPartitions(counted), messages.schema)
    lake = open_lake(spark, str(tmp_path / "lake"), {})
    keys = messages.select("partition", "sequence_number").distinct().count()
    assert unread_messages(lake, batch).count() == keys
    assert reads.value == messages.count()

    store_messages(lake, messages, "messages-0", midnight(1))
    stored, rejected = lake.read(READINGS, schemas.INBOUND_READING), lake.read(REJECTED_MESSAGES, schemas.REJECTED_MESSAGE)
    assert stored.count() + rejected.count() == keys
    bodies = messages.select("partition", "sequence_number", "body").distinct()
    assert rejected.join(bodies.withColumnRenamed("body", "sent"), ["partition", "sequence_number"]).where(
        "not body <=> sent"
    ).count() == 0
    assert unread_messages(lake, messages).count() == 0


def test_ledger_replaces_and_appends(spark, tmp_path):
    def table(name, value):
        spark.createDataFrame([(value,)], "x long").write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    schema = spark.createDataFrame([], "x long, added string").schema
    lake = open_lake(spark, str(tmp_path / "lake"), {"a": table("a1", 1), "b": table("b1", 10)})
    assert lake.read("none", schema).count() == 0
    lake.record("more", appended={"a": table("a2", 2)})
    lake.record("new", replaced={"b": table("b2", 20)}, appended={"a": table("a3", 3)})
    lake.record("nothing")
    again = open_lake(spark, lake.root, {"a": "ignored"})
    assert again.ledger == lake.ledger and again.done("nothing") and not again.done("other")
    assert sorted(r.x for r in again.read("a", schema).collect()) == [1, 2, 3]
    assert [tuple(r) for r in again.read("b", schema).collect()] == [(20, None)]

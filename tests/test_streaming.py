"""Streaming jobs: restart on a checkpoint, batch equals stream, late patients joined."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalake import schemas
from vitalake.operators import feed as FD
from vitalake.operators import observations as O
from vitalake.functions import pressure_value
from vitalake.operators.readings import gold_full_rebuild
from vitalake.streaming import aggregates as AG
from vitalake.streaming import alerts as AL
from vitalake.streaming import feed as FE
from vitalake.streaming import ingest as IN
from vitalake.streaming.io import read_message_stream, run_to_end
from vitalake.sources.tables import read_appended_table


def arrivals(df, parts, order=("enqueued_time", "partition", "sequence_number")):
    """Cuts a table into ``parts`` slices in arrival order, to be written as they arrive."""
    ranked = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_slot") == i).drop("_slot") for i in range(1, parts + 1)]


def arrive(folder, slices, start=1):
    for i, part in enumerate(slices, start):
        part.write.parquet(f"{folder}/part-{i:03d}")


def test_observation_stream_restarts_without_loss_or_repeats(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/observation_events.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    slices = arrivals(events, 3)
    opts = {"recursiveFileLookup": "true"}

    def run():
        stream = read_message_stream(spark, "parquet", src, opts)
        run_to_end(IN.run_observation_stream(stream, f"{work}/silver", f"{work}/q", f"{work}/ck"))

    # the first run sees two of three parts, the restart on the same checkpoint the third
    arrive(src, slices[:2])
    run()
    arrive(src, slices[2:], start=3)
    run()
    streamed = read_appended_table(spark, f"{work}/silver").drop("ingestion_date")
    batch = O.flatten_observations(events).drop("ingestion_date")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    rejected = read_appended_table(spark, f"{work}/q").select("partition", "sequence_number", "reason")
    assert rejected.exceptAll(O.validate_observation_messages(events)[1]).count() == 0


def test_messages_of_a_lagging_partition_are_kept(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/observation_events.parquet").dropDuplicates(["partition", "sequence_number"])
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    newest, oldest = (events.orderBy(o).limit(40) for o in (F.desc("enqueued_time"), F.asc("enqueued_time")))
    for i, part in enumerate((newest, oldest, newest), 1):  # the oldest arrive days late, then copies
        arrive(src, [part], start=i)
        stream = read_message_stream(spark, "parquet", src, {"recursiveFileLookup": "true"})
        run_to_end(IN.run_observation_stream(stream, f"{work}/silver", f"{work}/q", f"{work}/ck"))
    stored = [read_appended_table(spark, f"{work}/{t}").select("partition", "sequence_number") for t in ("silver", "q")]
    assert stored[0].count() + stored[1].count() == 80


def test_out_of_order_stream_equals_batch(spark, sf001, tmp_path):
    outbound = spark.read.parquet(f"{sf001}/outbound_events.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    arrive(src, arrivals(outbound, 4))
    feed = read_message_stream(spark, "parquet", src, {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    adjusted = AL.adjusted_feed_stream(feed).select("partition", "sequence_number", "t1", "t2")
    q = adjusted.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start()
    run_to_end(q)
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2
    streamed = spark.read.parquet(f"{work}/out")
    batch = FD.adjusted_feed(outbound).select("partition", "sequence_number", "t1", "t2")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_change_feed_and_publish_join_patients_added_later(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    patients = spark.read.parquet(f"{sf001}/silver_patients.parquet")
    src, pat, work = str(tmp_path / "readings"), str(tmp_path / "patients"), str(tmp_path / "work")
    late = patients.orderBy("id").limit(20)
    early = patients.join(late.select("id"), "id", "left_anti")
    early.write.parquet(f"{pat}/v1")
    first_half, second_half = arrivals(readings, 2, order=("ingestion_date", "id"))
    arrive(src, [first_half])

    def run():
        stream = FE.read_change_feed(spark, src, recursive=True)
        run_to_end(FE.publish_enriched_feed(stream, lambda: read_appended_table(spark, pat), f"{work}/out", f"{work}/ck"))

    run()
    late.write.parquet(f"{pat}/v2")
    arrive(src, [second_half], start=2)
    run()
    out = read_appended_table(spark, f"{work}/out")
    assert out.groupBy("partition", "sequence_number").count().where("count > 1").count() == 0
    expected = FE.enrich_with_names(second_half, patients).select(*schemas.FEED_FIELDS)
    expected = expected.unionByName(FE.enrich_with_names(first_half, early).select(*schemas.FEED_FIELDS))
    got = out.select(*schemas.FEED_FIELDS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    body = out.select(F.from_json(F.col("body").cast("string"), schemas.FEED).alias("b")).select("b.*")
    assert body.where(F.col("patient_id").isNull()).count() == 0


def test_streaming_averages_and_gold_equal_batch(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/observation_events.parquet")
    stored = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    patients = spark.read.parquet(f"{sf001}/silver_patients.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    arrive(src, arrivals(events, 3))
    opts = {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}
    run_to_end(AG.run_patient_average_stream(read_message_stream(spark, "parquet", src, opts), f"{work}/upd", f"{work}/ck1"))
    running = AG.latest_per_key(read_appended_table(spark, f"{work}/upd"), "patient_id")
    readings = O.flatten_observations(events)
    expected = readings.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(pressure_value("systolic_pressure_value")).alias("s"),
        F.avg(pressure_value("diastolic_pressure_value")).alias("d"),
    )
    got = {r.patient_id: (r.readings, r.avg_systolic_pressure, r.avg_diastolic_pressure) for r in running.collect()}
    want = {r.patient_id: (r.readings, r.s, r.d) for r in expected.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        for x, y in zip(got[k][1:], want[k][1:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9 * max(1.0, abs(y))

    stored_dir = str(tmp_path / "stored")
    arrive(stored_dir, arrivals(stored, 2, order=("ingestion_date", "id")))
    stored_stream = FE.read_change_feed(spark, stored_dir, recursive=True)
    run_to_end(
        AG.run_gold_maintenance_stream(
            stored_stream, read_message_stream(spark, "parquet", src, opts), f"{work}/gold", f"{work}/ck2"
        )
    )
    # made up: every patient is renamed after the readings arrived
    patients = patients.withColumn("family_name", F.concat(F.lit("New "), "family_name"))
    gold = AG.read_gold(spark, f"{work}/gold", patients)
    compacted = AG.compact_gold(spark, f"{work}/gold", patients, f"{work}/gold-compacted")
    assert compacted.exceptAll(gold).count() == 0 and gold.exceptAll(compacted).count() == 0
    assert gold.where(F.col("update_date").isNotNull()).count() > 0
    assert gold.where(F.col("update_date") <= F.col("ingestion_date")).count() == 0
    assert len([p for p in spark.read.parquet(f"{work}/gold/*").select("batch_id").distinct().collect()]) >= 2
    rebuilt = gold_full_rebuild(patients, stored.unionByName(readings.drop("partition", "sequence_number")))
    demographics = ["id", *schemas.GOLD_DEMOGRAPHIC_COLUMNS]
    assert gold.select(demographics).exceptAll(rebuilt.select(demographics)).count() == 0
    keys = ["id", "avg_systolic_pressure", "avg_diastolic_pressure"]
    a = {r.id: (r.avg_systolic_pressure, r.avg_diastolic_pressure) for r in gold.select(keys).collect()}
    b = {r.id: (r.avg_systolic_pressure, r.avg_diastolic_pressure) for r in rebuilt.select(keys).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or abs(x - y) < 1e-9 * max(1.0, abs(y))


def test_patient_files_stream_lands_each_file_once(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/patient_files.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    slices = arrivals(files, 2, order=("modification_time", "path"))

    def run():
        run_to_end(IN.ingest_new_patient_files(spark, src, f"{work}/bronze", f"{work}/ck", source_format="parquet", recursive=True))

    arrive(src, slices[:1])
    run()
    arrive(src, slices[1:], start=2)
    run()
    landed = spark.read.parquet(f"{work}/bronze")
    assert landed.count() == files.count() == landed.select("path").distinct().count()
    assert landed.join(files, ["path", "content", "length"]).count() == files.count()


def test_change_feed_sink_resumes_without_repeats(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    src, work = str(tmp_path / "table"), str(tmp_path / "work")
    slices = arrivals(readings, 3, order=("ingestion_date", "id"))

    def run():
        feed = FE.read_change_feed(spark, src, recursive=True)
        query = (
            feed.writeStream.format("parquet")
            .option("path", f"{work}/sink")
            .option("checkpointLocation", f"{work}/ck")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)

    arrive(src, slices[:1])
    run()
    run()
    arrive(src, slices[1:], start=2)
    run()
    out = spark.read.parquet(f"{work}/sink")
    assert out.where(F.col("_change_type") != "insert").count() == 0
    got = out.drop("_change_type")
    assert got.exceptAll(readings).count() == 0 and readings.exceptAll(got).count() == 0


def test_evolved_read_and_end_to_end_alert_stream(spark, sf001):
    from vitalake.operators.readings import enriched_alert_feed
    from vitalake.plans import stream_jobs

    evolved = stream_jobs.read_evolved_observations(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/silver_observations.parquet")
    events = spark.read.parquet(f"{sf001}/observation_events.parquet")
    assert {"partition", "sequence_number"} <= set(evolved.columns)
    old = evolved.where(F.col("partition").isNull())
    assert old.count() == stored.count()
    assert evolved.where(F.col("partition").isNotNull()).count() == O.flatten_observations(events).count()

    # every published reading arrives now, so the live horizon keeps all alerting ones
    alerts = stream_jobs.alert_stream_end_to_end(spark, sf001)
    patients = spark.read.parquet(f"{sf001}/silver_patients.parquet")
    # the feed's JSON carries ingestion_date to the millisecond
    expected = enriched_alert_feed(stored, patients).withColumn(
        "ingestion_date", F.date_trunc("millisecond", "ingestion_date")
    )
    got = alerts.select(*schemas.FEED_FIELDS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(minutes=10)
    assert stream_jobs.alert_stream_end_to_end(spark, sf001, as_of=later).count() == 0  # stored, no longer recent


def test_out_of_order_state_survives_a_restart(spark, sf001, tmp_path):
    outbound = spark.read.parquet(f"{sf001}/outbound_events.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    slices = arrivals(outbound, 3)

    def run():
        feed = read_message_stream(spark, "parquet", src, {"recursiveFileLookup": "true"})
        adjusted = AL.adjusted_feed_stream(feed).select("partition", "sequence_number", "t1", "t2")
        query = (
            adjusted.writeStream.format("parquet")
            .option("path", f"{work}/out")
            .option("checkpointLocation", f"{work}/ck")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)

    arrive(src, slices[:1])
    run()
    arrive(src, slices[1:], start=2)
    run()
    streamed = spark.read.parquet(f"{work}/out")
    batch = FD.adjusted_feed(outbound).select("partition", "sequence_number", "t1", "t2")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_window_counts_over_many_micro_batches_equal_batch(spark, sf001, tmp_path):
    outbound = spark.read.parquet(f"{sf001}/outbound_events.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    arrive(src, arrivals(outbound, 4))
    feed = read_message_stream(spark, "parquet", src, {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    query = run_to_end(AL.run_alert_window_stream(feed, f"{work}/partials", f"{work}/ck"))
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 4
    streamed = AL.alert_window_totals(read_appended_table(spark, f"{work}/partials", schemas.ALERT_WINDOW_PARTIAL))
    batch = FD.alert_counts_per_window(FD.adjusted_feed(outbound))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_running_averages_state_survives_a_restart(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/observation_events.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    slices = arrivals(events, 2)

    def run():
        stream = read_message_stream(spark, "parquet", src, {"recursiveFileLookup": "true"})
        run_to_end(AG.run_patient_average_stream(stream, f"{work}/updates", f"{work}/ck"))

    arrive(src, slices[:1])
    run()
    arrive(src, slices[1:], start=2)
    run()
    running = AG.latest_per_key(read_appended_table(spark, f"{work}/updates", schemas.PATIENT_AVERAGE_UPDATE), "patient_id")
    readings = O.flatten_observations(events)
    want = {
        r.patient_id: r.n
        for r in readings.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert {r.patient_id: r.readings for r in running.collect()} == want


def test_bucketed_readings_open_only_the_requested_patients(spark, sf001, tmp_path):
    import os

    from vitalake.sources.tables import read_patient_buckets

    events = spark.read.parquet(f"{sf001}/observation_events.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    arrive(src, arrivals(events, 2))
    stream = read_message_stream(spark, "parquet", src, {"recursiveFileLookup": "true"})
    run_to_end(IN.run_observation_stream(stream, f"{work}/silver", f"{work}/q", f"{work}/ck", buckets=8))
    batch_folders = [d for d in os.listdir(f"{work}/silver") if not d.startswith((".", "_"))]
    assert all(
        all(b.startswith("patient_bucket=") for b in os.listdir(f"{work}/silver/{d}") if not b.startswith((".", "_")))
        for d in batch_folders
    )
    every = read_appended_table(spark, f"{work}/silver", schemas.INBOUND_READING)
    assert every.count() == O.flatten_observations(events).count()
    wanted = every.select(F.col("patient_id").alias("id")).distinct().orderBy("id").limit(3)
    got = read_patient_buckets(spark, f"{work}/silver", wanted, 8, schemas.INBOUND_READING)
    expected = every.join(wanted.withColumnRenamed("id", "patient_id"), "patient_id", "left_semi")
    assert got.count() == expected.count() > 0
    assert got.select(schemas.INBOUND_READING.fieldNames()).exceptAll(expected.select(schemas.INBOUND_READING.fieldNames())).count() == 0

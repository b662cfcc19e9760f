"""Outbound feed: late-arrival and out-of-order tolerances, drop policy, recent alerts."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalake import schemas
from vitalake.operators import feed as FD

BASE = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def iso(t):
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def feed_row(part, seq, event, arrival, sys_label="Normal", dia_label="Normal", sys_value="120", **extra):
    # made-up feed message for the test
    body = {
        "patient_id": "p1",
        "family_name": "Doe",
        "given_name": "Ann",
        "systolic_pressure_value": sys_value,
        "systolic_interpretation": sys_label,
        "diastolic_pressure_value": "80",
        "diastolic_interpretation": dia_label,
        "ingestion_date": iso(event) if event is not None else None,
    }
    body.update(extra)
    text = json.dumps({k: v for k, v in body.items() if v is not None})
    return (bytearray(text.encode()), part, str(seq), seq, arrival)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_late_arrival_tolerance_is_sixty_seconds(spark):
    arrival = BASE
    rows = [
        feed_row("0", 1, arrival - dt.timedelta(seconds=60), arrival),
        feed_row("0", 2, arrival - dt.timedelta(seconds=61), arrival),
    ]
    out = {r.sequence_number: r for r in FD.adjust_late_arrivals(FD.timed_feed(feed_df(spark, rows))).collect()}
    assert out[1].t1 == out[1].t0
    assert (out[2].t1 - out[2].t0) == dt.timedelta(seconds=1)


def test_out_of_order_example(spark):
    times = [BASE + dt.timedelta(seconds=s) for s in (100, 50, 49)]
    rows = [feed_row("0", i, t, t) for i, t in enumerate(times)]
    out = FD.adjusted_feed(feed_df(spark, rows)).orderBy("sequence_number").collect()
    assert [int((r.t2 - BASE.replace(tzinfo=None)).total_seconds()) for r in out] == [100, 50, 50]


def test_two_level_scan_equals_a_plain_running_max(spark):
    rnd = random.Random(7)
    rows = []
    for part in ("0", "1", "2"):
        for seq in range(300):
            rows.append((part, seq * 3 + rnd.randint(0, 2), BASE + dt.timedelta(seconds=rnd.randint(0, 900))))
    df = spark.createDataFrame(rows, "partition string, sequence_number long, t1 timestamp").dropDuplicates(
        ["partition", "sequence_number"]
    )
    scanned = FD.adjust_out_of_order(df, range_rows=64)
    w = Window.partitionBy("partition").orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("t2", F.greatest("t1", F.max("t1").over(w) - F.expr("INTERVAL 50 SECONDS")))
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, plain.collect()))


def test_unreadable_rows_are_dropped_and_counted(spark):
    rows = [
        feed_row("0", 1, BASE, BASE),
        feed_row("0", 2, None, BASE),
        feed_row("0", 3, BASE, BASE, ingestion_date="2026-03-02"),
        feed_row("0", 4, BASE, BASE, sys_value="n/a"),
        feed_row("0", 5, BASE, BASE, sys_value=" 131 "),
        (bytearray(b'{"patient_id": "p'), "0", "6", 6, BASE),
    ]
    df = feed_df(spark, rows)
    assert sorted(r.sequence_number for r in FD.timed_feed(df).collect()) == [1, 4, 5]
    writable, metrics = FD.writable_feed(df)
    got = {r.sequence_number: r.systolic_pressure_value for r in writable.collect()}
    assert got == {1: 120.0, 5: 131.0}
    assert metrics.get == {"rows": 6, "dropped": 4}


def test_recent_alert_window_boundaries(spark):
    as_of = BASE
    rows = [
        feed_row("0", 1, as_of - dt.timedelta(minutes=5), as_of - dt.timedelta(minutes=5), sys_label="Critical high"),
        feed_row("0", 2, as_of, as_of, sys_label="critical LOW "),
        feed_row("0", 3, as_of - dt.timedelta(minutes=1), as_of - dt.timedelta(minutes=1), sys_label="High", dia_label="Low"),
        feed_row("1", 1, as_of + dt.timedelta(seconds=1), as_of + dt.timedelta(seconds=1), dia_label="Abnormal"),
    ]
    out = FD.recent_critical_alerts(feed_df(spark, rows), as_of=as_of).collect()
    assert [(r.partition, r.sequence_number, r.systolic_interpretation) for r in out] == [("0", 2, "critical LOW ")]

"""Histories and monitoring of patients who hold a large share of all rows."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.history import RANGE, gold_change_history, in_ranges, with_neighbours
from vitalake.operators.monitoring import alert_episodes, unusual_readings

START = dt.datetime(2026, 3, 1)


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_neighbours_across_ranges(spark, tmp_path, many_ranges):
    rows = [("hot", i, i * 10) for i in range(400)] + [(f"p{i}", t, t) for i in range(200) for t in range(i % 4)]
    ranged = in_ranges(spark.createDataFrame(rows, "id string, t long, v long"), "id", ["t"], str(tmp_path / "r"))
    assert ranged.where("id = 'hot'").select(RANGE).distinct().count() > 2
    found = {(r.id, r.t): r for r in with_neighbours(ranged, "id", ["t"], ["v"]).collect()}
    assert len(found) == len(rows)
    for id_, t, _ in rows:
        r = found[id_, t]
        before, after = found.get((id_, t - 1)), found.get((id_, t + 1))
        assert r.place == t + 1
        assert (r.before and r.before.v) == (before and before.v)
        assert (r.after and r.after.v) == (after and after.v)


def test_gold_versions_of_a_hot_patient(spark, tmp_path, many_ranges):
    one = spark.range(300).select(F.lit("hot").alias("id"), (F.lit(START) + F.make_dt_interval(mins="id")).alias("t"), "id")
    gold = one.select(
        F.lit("hot").alias("id"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.GOLD.fields if f.name not in ("id", "city")],
        F.floor(one["t"].cast("long") / 120).cast("string").alias("city"),
        one["t"].alias("written_time"),
        F.lit("batch").alias("written_by"),
    )
    current = gold.limit(1).withColumns({"ingestion_date": F.lit(START), "city": F.lit("new")})
    found = gold_change_history(gold.unionByName(gold), current, str(tmp_path / "g")).orderBy("version").collect()
    assert [r.version for r in found] == list(range(1, 302))
    assert found[0].changed_columns is None and found[-1].is_current and found[-1].superseded_time is None
    assert [r.changed_columns for r in found[1:]] == [["city"] if i % 2 == 0 else [] for i in range(1, 300)] + [["city"]]
    assert all(a.superseded_time == b.written_time for a, b in zip(found, found[1:]))


def readings(spark, rows):
    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.SILVER_OBSERVATION.fields}
    given = spark.createDataFrame(
        rows, "id string, patient_id string, ingestion_date timestamp, systolic_pressure_value string, systolic_interpretation string"
    )
    return given.select(*[given[c] if c in given.columns else columns[c].alias(c) for c in columns])


def test_unusual_readings_equal_brute_force(spark):
    draw = random.Random(2)
    times = [START + dt.timedelta(hours=draw.randrange(200)) for _ in range(400)]
    rows = [(str(i), "hot", t, str(draw.gauss(120, 10)), None) for i, t in enumerate(times)]
    rows += [("same", "flat", START + dt.timedelta(hours=h), "100", None) for h in range(30)]
    rows += [("jump", "flat", START + dt.timedelta(hours=31), "100.5", None), ("odd", "", START, "1", None)]
    expected = {("jump", 30)}
    for i, _, t, value, _ in rows[:400]:
        earlier = [float(r[3]) for r in rows[:400] if r[2] < t]
        if len(earlier) >= 10 and abs(float(value) - statistics.fmean(earlier)) > 2 * statistics.stdev(earlier):
            expected.add((i, len(earlier)))
    assert {(r.id, r.earlier) for r in unusual_readings(readings(spark, rows)).collect()} == expected


def test_a_pause_of_exactly_the_gap_joins(spark):
    hours = [0, 24, 48, 72 + 1 / 3600, 73, 200]
    rows = [(str(i), "p", START + dt.timedelta(hours=h), None, " Critical HIGH ") for i, h in enumerate(hours)]
    rows += [("0", "p", START + dt.timedelta(hours=90), None, "abnormal"), ("n", "p", START, None, "High")]
    found = alert_episodes(readings(spark, rows)).orderBy("episode_start").collect()
    spans = [((r.episode_start - START).total_seconds(), (r.episode_end - START).total_seconds(), r.alerts) for r in found]
    assert spans == [(0, 48 * 3600, 3), (72 * 3600 + 1, 73 * 3600, 2), (200 * 3600, 200 * 3600, 1)]

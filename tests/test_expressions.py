"""Edge cases of the scalar expressions: dates, numbers, tokens, bands, alerts, instants."""

import datetime as dt

from pyspark.sql import functions as F

from vitalake.functions import (
    DIASTOLIC,
    SYSTOLIC,
    alerting,
    iso_instant,
    join_given_names,
    landing_path,
    leading_date,
    observation_id,
    parse_strict_date,
    patient_reference_id,
    pressure_value,
    utc_date,
)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_birth_date(spark):
    got = _one_col(spark, ["1980", "1980-02-30", "1980-2-3", "1980-02-03", "1980-02-03T00:00:00", None], parse_strict_date)
    assert got == [None, None, None, dt.date(1980, 2, 3), None, None]


def test_leading_effective_date_keeps_written_day(spark):
    got = _one_col(
        spark,
        ["2020-01-01T23:30:00-05:00", "2026-03-02", "02/03/2026 10:00", None, "2026-02-30T00:00:00Z"],
        leading_date,
    )
    assert got == [dt.date(2020, 1, 1), dt.date(2026, 3, 2), None, None, None]


def test_pressure_value_ignores_non_finite_and_text(spark):
    got = _one_col(spark, ["120", " 130 ", "120.5", "n/a", "NaN", "Infinity", "-inf", "", None], pressure_value)
    assert got == [120.0, 130.0, 120.5, None, None, None, None, None, None]


def test_reference_tokens(spark):
    ids = _one_col(spark, ["urn:uuid:a:b", "urn:uuid:a", "a", "urn:uuid:", None], observation_id)
    assert ids == ["a", "a", None, "", None]
    refs = _one_col(spark, ["Patient/a/_history/2", "Patient/a", "a", "http://x/fhir/Patient/a", None], patient_reference_id)
    assert refs == ["a", "a", None, "", None]


def test_given_names_join(spark):
    df = spark.createDataFrame([(["A", None, "B"],), ([],), (None,)], "g array<string>")
    assert [r[0] for r in df.select(join_given_names("g")).collect()] == ["A B", "", None]


def test_systolic_and_diastolic_bands(spark):
    sys_values = [100.0, 101.0, 110.0, 111.0, 140.0, 141.0, 200.0, 201.0, 270.0, 271.0, None]
    dia_values = [60.0, 61.0, 80.0, 81.0, 120.0, 121.0, 180.0, 181.0, 230.0, 231.0, None]
    expected = ["LL", "L", "L", "N", "N", "H", "H", "HH", "HH", "A", None]
    assert _one_col(spark, sys_values, SYSTOLIC.code, "double") == expected
    assert _one_col(spark, dia_values, DIASTOLIC.code, "double") == expected
    assert _one_col(spark, [271.0, 99.0], SYSTOLIC.label, "double") == ["Abnormal", "Critical Low"]


def test_alert_rule_either_component_ignoring_case(spark):
    df = spark.createDataFrame(
        [("Normal", "Critical Low"), ("High", "Low"), (" ABNORMAL ", None), (None, None), ("critical HIGH", "Normal")],
        "s string, d string",
    )
    assert [r[0] for r in df.select(alerting("s", "d")).collect()] == [True, False, True, False, True]


def test_iso_instant_requires_a_zone(spark):
    got = _one_col(
        spark,
        ["2026-03-02T00:14:18.118Z", "2026-03-02T01:14:18+01:00", "2026-03-02", "2026-03-02 00:14:18", "not-a-time", None],
        iso_instant,
    )
    assert got[0].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 0, 14, 18, 118000)
    assert got[1].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 0, 14, 18)
    assert got[2:] == [None, None, None, None]


def test_landing_path_uses_utc_day_whatever_the_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("p.json", ts)], "f string, t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(landing_path("f", "t").alias("p"), utc_date("t").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.p == "bronze/patient/2026/03/02/p.json"
    assert row.d == dt.date(2026, 3, 2)


def test_recent_readings_window_boundaries(spark):
    from vitalake.operators.readings import filter_recent

    as_of = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
    times = {
        "five_minutes_old": as_of - dt.timedelta(minutes=5),
        "just_inside": as_of - dt.timedelta(minutes=5) + dt.timedelta(microseconds=1),
        "at_as_of": as_of,
        "after": as_of + dt.timedelta(seconds=1),
    }
    df = spark.createDataFrame(list(times.items()), "id string, ingestion_date timestamp")
    assert sorted(r.id for r in filter_recent(df, as_of=as_of).collect()) == ["at_as_of", "just_inside"]
    # without as_of the latest ingestion is the end of the window
    assert sorted(r.id for r in filter_recent(df).collect()) == ["after", "at_as_of"]


def test_only_decimal_numbers_are_pressures(spark):
    from vitalake.functions.expressions import pressure_value

    texts = ["120.5", " 130 ", "+1e2", ".5", "120d", "0x1p3", "1f", "NaN", "Infinity", "1e999", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(pressure_value("x")).collect()] == [120.5, 130.0, 100.0, 0.5] + [None] * 8


def test_text_after_a_json_object_is_rejected(spark):
    from vitalake.functions.expressions import is_json_object

    texts = ['{"a": 1}', ' {"a": {"b": []}} ', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "[1]", "1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [bool(r[0]) for r in df.select(is_json_object("x")).collect()] == [True, True] + [False] * 7


def test_json_is_parsed_once(spark):
    """Made-up texts, most of them damaged: the check alone tells which ones have a parsed object."""
    from vitalake.functions.expressions import parse_json_object, project_once

    good = ["{}", '{"a": 1}', ' \t{"a": {"b": 2}}\n', '{"a": 1, "a": 2}']
    bad = [None, "", " ", "{", '{"a": 1', '{"a": 1}}', '{"a": 1} {}', '{"a": 1}] [', "\x0b{}", "null", "[{}]", "{a: 1}"]
    df = spark.createDataFrame([(t,) for t in good + bad], "x string")
    parsed, ok = parse_json_object("x", spark.createDataFrame([], "a string").schema)
    found = project_once(df, ["x"], parsed=parsed, ok=ok)
    assert [r.ok for r in found.collect()] == [True] * len(good) + [False] * len(bad)
    assert found.where("ok and parsed is null").count() == 0
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

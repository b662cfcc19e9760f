"""Inbound messages: rejection reasons, copies, flattening and reports."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import observations as O

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)


def observation(oid="urn:uuid:o1", subject="Patient/p1", systolic="120", diastolic="80", **extra):
    # made-up blood-pressure message for the test
    comps = [
        {
            "code": {"coding": [{"code": "8480-6"}]},
            "valueQuantity": {"value": systolic, "unit": "mmHg"},
            "interpretation": [{"coding": [{"code": "N", "display": "Normal"}]}],
        }
    ]
    if diastolic is not None:
        comps.append(
            {
                "code": {"coding": [{"code": "8462-4"}]},
                "valueQuantity": {"value": diastolic, "unit": "mmHg"},
                "interpretation": [{"coding": [{"code": "L", "display": "Low"}]}],
            }
        )
    doc = {
        "resourceType": "Observation",
        "status": "final",
        "identifier": [{"system": "urn:ietf:rfc:3986", "value": oid}],
        "category": [{"coding": [{"code": "vital-signs"}]}],
        "code": {"coding": [{"code": "85354-9"}]},
        "subject": {"reference": subject},
        "effectiveDateTime": "2026-03-02T09:59:00+05:00",
        "performer": [{"reference": "Practitioner/7"}],
        "component": comps,
    }
    doc.update(extra)
    return json.dumps(doc)


def events_df(spark, bodies):
    rows = [
        (bytearray(b.encode()) if b is not None else bytearray(), part, str(seq), seq, T0 + dt.timedelta(seconds=seq))
        for part, seq, b in bodies
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_rejection_reasons_in_order(spark):
    events = events_df(
        spark,
        [
            ("0", 1, observation()),
            ("0", 2, ""),
            ("0", 3, '{"resourceType":"Observation"'),
            ("0", 4, "[1, 2]"),
            ("0", 5, observation(resourceType="observation")),
            ("0", 6, observation(oid="o1")),
            ("0", 7, observation(oid="urn:uuid:")),
            ("0", 8, observation(subject="http://server/fhir/Patient/p1")),
            ("0", 9, observation(subject=None)),
            ("0", 9, observation(subject=None)),
        ],
    )
    accepted, rejected = O.validate_observation_messages(events)
    got = sorted((r.sequence_number, r.reason) for r in rejected.collect())
    assert got == [
        (2, "corrupt"),
        (3, "corrupt"),
        (4, "corrupt"),
        (5, "wrong_resource_type"),
        (6, "missing_id"),
        (7, "missing_id"),
        (8, "missing_patient"),
        (9, "missing_patient"),
    ]
    assert [r.sequence_number for r in accepted.collect()] == [1]


def test_flatten_one_row_per_message_and_missing_component(spark):
    events = events_df(
        spark,
        [
            ("0", 1, observation(oid="urn:uuid:a:9", subject="Patient/p1/_history/2")),
            ("0", 1, observation(oid="urn:uuid:a:9", subject="Patient/p1/_history/2")),
            ("1", 1, observation(oid="urn:uuid:b", diastolic=None, systolic=" 130 ")),
            ("1", 2, observation(oid="urn:uuid:b", diastolic=None, systolic=" 130 ")),
        ],
    )
    rows = sorted(O.flatten_observations(events, NOW).collect(), key=lambda r: (r.partition, r.sequence_number))
    assert len(rows) == 3
    first = rows[0]
    assert (first.id, first.patient_id, first.effective_date) == ("a", "p1", dt.date(2026, 3, 2))
    assert (first.category_code, first.code, first.practitioner) == ("vital-signs", "85354-9", "Practitioner/7")
    assert (first.systolic_pressure_value, first.systolic_interpretation) == ("120", "Normal")
    assert (first.diastolic_pressure_value, first.diastolic_pressure_unit) == ("80", "mmHg")
    assert rows[1].systolic_pressure_value == " 130 "
    assert (rows[1].diastolic_pressure_value, rows[1].diastolic_interpretation) == (None, None)


def test_resent_messages_and_reject_summary(spark):
    events = events_df(
        spark,
        [("0", 1, observation(oid="urn:uuid:x")), ("0", 5, observation(oid="urn:uuid:x")), ("0", 6, ""), ("0", 6, "")],
    )
    resent = O.resent_message_report(events).collect()
    assert [(r.id, r.copies) for r in resent] == [("x", 2)]
    summary = sorted((r.reason, r.messages) for r in O.observation_reject_summary(events).collect())
    assert summary == [("accepted", 2), ("corrupt", 1)]


def test_late_arrival_report_reads_offsets(spark):
    on_time = observation(effectiveDateTime="2026-03-02T10:00:00Z")
    late = observation(effectiveDateTime="2026-03-02T10:00:00+01:00")
    date_only = observation(effectiveDateTime="2026-03-02")
    events = events_df(spark, [("0", 30, on_time), ("0", 61, late), ("0", 62, date_only)])
    row = O.late_arrival_report(events).first()
    assert (row.timed, row.late, row.max_delay_seconds) == (2, 1, 3661.0)


def test_messages_of_one_large_piece_are_dealt_before_copies_are_found(spark):
    """Made-up bodies: no task sorts more than its share of the source's single partition."""
    rows = [(str(i % 2), i, bytearray(b"body%d" % i), T0) for i in range(400)]
    schema = "partition string, sequence_number bigint, body binary, enqueued_time timestamp"
    events = spark.createDataFrame(rows + rows[:50], schema).coalesce(1)
    sizes = [r["count"] for r in O.normalize_messages(events).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 100

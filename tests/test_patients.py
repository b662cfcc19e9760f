"""Patient documents: parsing, validation reasons, deduplication, flattening and the upsert."""

import datetime as dt
import json

from vitalake import schemas
from vitalake.operators import patients as P
from vitalake.operators.merge import upsert

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)


def patient(pid, family="Doe", given=("Ann",), phones=("w-1", "m-1"), **extra):
    # made-up patient for the test
    doc = {
        "resourceType": "Patient",
        "id": pid,
        "active": True,
        "gender": "female",
        "birthDate": "1980-02-03",
        "name": [{"use": "official", "family": family, "given": list(given)}, {"use": "usual", "given": ["Annie"]}],
        "telecom": [{"use": "home"}] + [{"value": p} for p in phones],
        "address": [{"city": "Town", "district": "007", "state": "S", "postalCode": "01234", "line": ["1 Main St"]}],
        "contact": [{"relationship": "ignored"}],
    }
    doc.update(extra)
    return doc


def utc(t):
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def files_df(spark, files):
    rows = [
        (path, T0 + dt.timedelta(minutes=minute), len(body.encode()), bytearray(body.encode()))
        for path, minute, body in files
    ]
    return spark.createDataFrame(rows, schemas.PATIENT_FILE)


def test_validation_reasons_and_array_files(spark):
    files = files_df(
        spark,
        [
            ("a.json", 0, json.dumps(patient("p1"), indent=2)),
            ("b.json", 0, ""),
            ("c.json", 0, '{"resourceType": "Patient", "id": '),
            ("d.json", 0, json.dumps([patient("p2"), {"resourceType": "Practitioner", "id": "x"}, patient("")])),
            ("e.json", 0, json.dumps({"resourceType": "Patient"})),
            ("f.json", 0, json.dumps([1, None, patient("p3")])),
        ],
    )
    valid, rejected = P.validate_patient_files(files)
    got = sorted((r.path, r.element, r.reason) for r in rejected.collect())
    assert got == sorted(
        [
            ("b.json", None, "corrupt"),
            ("c.json", None, "corrupt"),
            ("d.json", 1, "wrong_resource_type"),
            ("d.json", 2, "missing_id"),
            ("e.json", None, "missing_id"),
            ("f.json", 0, "wrong_resource_type"),
            ("f.json", 1, "wrong_resource_type"),
        ]
    )
    got_valid = sorted((r.path, r.element, r.id) for r in valid.collect())
    assert got_valid == [("a.json", None, "p1"), ("d.json", 0, "p2"), ("f.json", 2, "p3")]


def test_latest_file_wins_with_full_tie_break(spark):
    files = files_df(
        spark,
        [
            ("a.json", 0, json.dumps(patient("p1", family="Old"))),
            ("b.json", 5, json.dumps(patient("p1", family="New"))),
            ("c.json", 5, json.dumps([patient("p2", family="First"), patient("p2", family="Second")])),
            ("b2.json", 5, json.dumps(patient("p2", family="Other"))),
        ],
    )
    rows = {r.id: r for r in P.dedupe_patient_batch(files).collect()}
    assert rows["p1"].path == "b.json" and rows["p1"].versions == 2
    assert (rows["p2"].path, rows["p2"].element, rows["p2"].versions) == ("c.json", 1, 3)
    assert rows["p2"].doc.name[0].family == "Second"


def test_flatten_picks_by_position_and_tolerates_short_arrays(spark):
    short = {"resourceType": "Patient", "id": "p9", "name": [], "telecom": [{"use": "home"}], "birthDate": "1980"}
    files = files_df(spark, [("a.json", 0, json.dumps(patient("p1", given=(" Ann", None, "Lee")))), ("s.json", 0, json.dumps(short))])
    rows = {r.id: r for r in P.flatten_patient_files(files, NOW).collect()}
    full = rows["p1"]
    assert (full.family_name, full.given_name, full.work_phone, full.mobile_phone) == ("Doe", " Ann Lee", "w-1", "m-1")
    assert (full.city, full.district, full.postal_code, full.line) == ("Town", "007", "01234", "1 Main St")
    assert full.birth_date == dt.date(1980, 2, 3)
    s = rows["p9"]
    assert (s.family_name, s.given_name, s.work_phone, s.mobile_phone, s.city, s.birth_date) == (None,) * 6


def _silver(spark, rows):
    cols = schemas.SILVER_PATIENT_COLUMNS
    schema = (
        "id string, resource_type string, family_name string, given_name string, work_phone string, "
        "mobile_phone string, gender string, active boolean, city string, district string, state string, "
        "line string, postal_code string, birth_date date, ingestion_date timestamp, update_date timestamp"
    )
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def test_upsert_updates_inserts_and_keeps_others(spark):
    old = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    target = _silver(
        spark,
        [
            {"id": "a", "family_name": "A", "work_phone": "1", "ingestion_date": old},
            {"id": "b", "family_name": "B", "work_phone": "2", "ingestion_date": old},
            {"id": "c", "family_name": "C", "ingestion_date": old},
        ],
    )
    updates = _silver(
        spark,
        [
            {"id": "a", "family_name": "A2", "work_phone": None},
            {"id": "b", "family_name": "B", "work_phone": "2"},
            {"id": "n", "family_name": "N"},
        ],
    ).drop("update_date")
    merged = {r.id: r for r in upsert(target, updates, "id", schemas.SILVER_PATIENT_COLUMNS, NOW).collect()}
    assert sorted(merged) == ["a", "b", "c", "n"]
    assert merged["a"].family_name == "A2" and merged["a"].work_phone is None
    assert utc(merged["a"].ingestion_date) == old and utc(merged["a"].update_date) == NOW
    assert utc(merged["b"].update_date) == NOW
    assert merged["c"].update_date is None and merged["c"].family_name == "C"
    assert utc(merged["n"].ingestion_date) == NOW and merged["n"].update_date is None


def test_empty_batch_changes_nothing(spark):
    old = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    target = _silver(spark, [{"id": "a", "family_name": "A", "ingestion_date": old}])
    empty = target.limit(0).drop("update_date")
    merged = upsert(target, empty, "id", schemas.SILVER_PATIENT_COLUMNS, NOW)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, target.collect()))


def test_patient_changes_reports_differing_columns(spark):
    old = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    current = _silver(spark, [{"id": "p1", "resource_type": "Patient", "family_name": "Doe", "active": True, "ingestion_date": old}])
    files = files_df(spark, [("a.json", 0, json.dumps(patient("p1", family="Doe")))])
    batch = P.patient_batch_updates(files, NOW)
    changes = {r.column_name: (r.old_value, r.new_value) for r in P.patient_changes(current, batch).collect()}
    assert "family_name" not in changes and "active" not in changes
    assert changes["birth_date"] == (None, "1980-02-03")
    assert changes["work_phone"] == (None, "w-1")


def test_duplicate_files_group_by_bytes(spark):
    body = json.dumps(patient("p1"))
    files = files_df(spark, [("z.json", 0, body), ("a.JSON", 1, body), ("m.json", 2, body + " "), ("e1", 0, ""), ("e2", 0, "")])
    rows = sorted((r.first_path, r.copies, tuple(r.paths), r.length) for r in P.duplicate_files(files).collect())
    assert rows == [("a.JSON", 2, ("a.JSON", "z.json"), len(body)), ("e1", 2, ("e1", "e2"), 0)]


def test_contact_gaps_treat_blank_as_missing(spark):
    df = _silver(spark, [{"id": "a", "work_phone": " ", "mobile_phone": None}, {"id": "b", "work_phone": "1"}])
    assert [r.id for r in P.contact_gaps(df).collect()] == ["a"]


def test_read_json_documents_from_files(spark, tmp_path):
    folder = tmp_path / "landing" / "patient"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(json.dumps(patient("p1"), indent=2))
    (folder / "b.JSON").write_text(json.dumps([patient("p2"), patient("p3")], indent=2))
    (folder / "c.json").write_text('{"resourceType": "Patient", "id": ')
    from vitalake.sources.files import read_json_documents

    docs = read_json_documents(spark, str(tmp_path / "landing"), schemas.PATIENT, corrupt_column="_corrupt")
    rows = docs.collect()
    assert sorted(r.id for r in rows if r.id) == ["p1", "p2", "p3"]
    assert sum(1 for r in rows if r._corrupt is not None) == 1


def test_filter_patients_by_list_or_frame(spark):
    df = _silver(spark, [{"id": "a"}, {"id": "b"}, {"id": "c"}])
    from vitalake.operators.readings import filter_patients

    assert sorted(r.id for r in filter_patients(df, ["a", "c"]).collect()) == ["a", "c"]
    ids = spark.createDataFrame([("b",), ("b",), ("z",)], "id string")
    assert [r.id for r in filter_patients(df, ids).collect()] == ["b"]


def test_document_reader_keeps_text_order_and_nulls(spark):
    odd = patient("p7", given=("  Lee", None, ""))
    odd["active"] = "yes"  # made-up wrong JSON type for the test
    odd["telecom"] = [{"use": "home"}, {"value": "w-7", "rank": 1}]
    files = files_df(
        spark,
        [
            ("o.json", 0, json.dumps(odd, ensure_ascii=False)),
            ("a.json", 1, json.dumps([patient("p8"), {"resourceType": "Observation", "id": "x"}])),
            ("e.json", 2, ""),
            ("t.json", 3, "[]"),
        ],
    )
    rows = {(r.path, r.element): r for r in P.read_patient_documents(files).collect()}
    assert sorted(rows) == [("a.json", 0), ("a.json", 1), ("o.json", None)]
    o = rows[("o.json", None)]
    assert o.name[0].given == ["  Lee", None, ""]
    assert o.active is None and o.gender == "female"
    assert [t.value for t in o.telecom] == [None, "w-7"]
    assert rows[("a.json", 1)].resourceType == "Observation"


def test_filter_patients_joins_ids_of_a_table(spark):
    import contextlib
    import io

    from vitalake.operators.readings import filter_patients

    df = _silver(spark, [{"id": "a"}, {"id": "b"}, {"id": "c"}])
    joined = filter_patients(df, spark.createDataFrame([("a",), ("c",)], "id string"))
    assert sorted(r.id for r in joined.collect()) == ["a", "c"]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain()
    assert "LeftSemi" in out.getvalue()

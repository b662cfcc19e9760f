"""Patient documents: parse landed files, validate, deduplicate and flatten.

A landed file holds one pretty-printed FHIR Patient object, or a JSON array of
them. Every step is a narrow projection except deduplication, which is one
partially aggregated ``groupBy(id)``: a patient delivered in many files never
lands whole in one task or on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.functions.expressions import (
    audit_timestamp,
    is_one_json_value,
    join_given_names,
    nested_get,
    parse_json_object,
    parse_strict_date,
)

CORRUPT = "corrupt"
WRONG_RESOURCE_TYPE = "wrong_resource_type"
MISSING_ID = "missing_id"

_ENTRY = T.StructType([T.StructField("element", T.IntegerType()), T.StructField("doc", schemas.PATIENT)])


def parse_patient_files(files: DataFrame) -> DataFrame:
    """One row per document, plus one row per unusable file.

    Keeps ``path`` and ``modification_time`` and adds ``element`` (zero-based
    position in an array file, NULL for an object file), ``doc`` (the Patient
    struct, undeclared fields dropped, fields of another JSON type NULL) and
    ``corrupt`` (True for an empty or unparseable file, whose ``doc`` is NULL).
    """
    text = F.col("content").cast("string")
    head = F.regexp_extract(text, r"^\s*(\S)", 1)
    obj, obj_ok = parse_json_object(text, schemas.PATIENT)
    # Array files are read as element texts first, so an element that is not
    # an object fails alone instead of voiding the whole file.
    arr = F.from_json(text, T.ArrayType(T.StringType()))
    arr_ok = is_one_json_value(text) & arr.isNotNull()
    entries = (
        F.when(
            (head == "{") & obj_ok,
            F.array(F.struct(F.lit(None).cast("int").alias("element"), obj.dropFields("_corrupt").alias("doc"))),
        )
        .when(
            (head == "[") & arr_ok,
            F.transform(
                arr,
                lambda d, i: F.struct(i.cast("int").alias("element"), F.from_json(d, schemas.PATIENT).alias("doc")),
            ),
        )
        .cast(T.ArrayType(_ENTRY))
    )
    return (
        files.select("path", "modification_time", entries.alias("entries"))
        .withColumn("corrupt", F.col("entries").isNull())
        .select("path", "modification_time", "corrupt", F.explode_outer("entries").alias("e"))
        .select("path", "modification_time", "corrupt", "e.element", "e.doc")
        # an empty array file holds no document and is not corrupt
        .where(F.col("corrupt") | F.col("doc").isNotNull() | F.col("element").isNotNull())
    )


def rejection_reason(corrupt: Column, doc: Column) -> Column:
    """First failing check of a document, NULL when it is valid."""
    return (
        F.when(corrupt, F.lit(CORRUPT))
        .when(~F.coalesce(doc.getField("resourceType") == "Patient", F.lit(False)), F.lit(WRONG_RESOURCE_TYPE))
        .when(F.coalesce(doc.getField("id"), F.lit("")) == "", F.lit(MISSING_ID))
    )


def read_patient_documents(files: DataFrame) -> DataFrame:
    """Landed files as Patient documents with the fixed schema; no validation."""
    return parse_patient_files(files).where(~F.col("corrupt")).select(
        "path", "element", *[F.col("doc").getField(f.name).alias(f.name) for f in schemas.PATIENT.fields]
    )


def classify_documents(files: DataFrame) -> DataFrame:
    """Parsed documents with a ``reason`` column, NULL for valid ones.

    One parse of the landed files serves every later step; a batch job writes
    this table once and derives the quarantine, the id list and the updates
    from it.
    """
    parsed = parse_patient_files(files)
    return parsed.withColumn("reason", rejection_reason(F.col("corrupt"), F.col("doc")))


def rejected_documents(classified: DataFrame) -> DataFrame:
    """Unusable files and documents with their reason, from classified documents."""
    return classified.where(F.col("reason").isNotNull()).select("path", "element", "reason")


def valid_from(classified: DataFrame) -> DataFrame:
    """Valid documents with their id, from classified documents."""
    return classified.where(F.col("reason").isNull()).select(
        "path", "modification_time", "element", "doc", F.col("doc.id").alias("id")
    )


def validate_patient_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits documents into ``(valid, rejected)``.

    ``rejected`` has one row per unusable file (element NULL, reason 'corrupt')
    or per document failing a check: 'wrong_resource_type', then 'missing_id'.
    ``valid`` keeps path, modification_time, element and doc.
    """
    classified = classify_documents(files)
    return valid_from(classified), rejected_documents(classified)


def valid_documents(files: DataFrame) -> DataFrame:
    return valid_from(classify_documents(files))


def changed_patient_ids(files: DataFrame) -> DataFrame:
    """Distinct ids carried by valid documents, whether or not anything changed."""
    return valid_documents(files).select("id").distinct()


def dedupe_by_key(docs: DataFrame, key: str, order_by: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order_by`` (a full tie-break).

    ``max_by`` over a struct is an ordinary aggregate, so it is combined on the
    map side: a key repeated in a third of all rows still shuffles one partial
    row per task.
    """
    winner = F.max_by(F.struct(*keep), F.struct(*order_by))
    return (
        docs.groupBy(key)
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
        .select(key, "w.*", "versions")
    )


def dedupe_documents(valid: DataFrame) -> DataFrame:
    """Per id the latest landed valid document: modification_time, then path, then element."""
    return dedupe_by_key(
        valid,
        "id",
        ["modification_time", "path", "element"],
        ["path", "element", "modification_time", "doc"],
    )


def dedupe_patient_batch(files: DataFrame) -> DataFrame:
    """Per id the latest landed valid document, with the number of valid versions."""
    return dedupe_documents(valid_documents(files))


def patient_file_versions(files: DataFrame) -> DataFrame:
    """Ids delivered in two or more valid documents, with the span of landing times."""
    return (
        valid_documents(files)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("path").alias("files"),
            F.min("modification_time").alias("first_landed"),
            F.max("modification_time").alias("last_landed"),
        )
        .where(F.col("documents") >= 2)
    )


def flatten_patient(doc: Column | str, now: _dt.datetime | None = None) -> list[Column]:
    """The silver patient columns of a Patient struct, picked by position.

    Phones are the 2nd and 3rd telecom entries and the address is the first,
    as the source systems send them; a short or missing array gives NULL.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    return [
        d.getField("resourceType").alias("resource_type"),
        nested_get(d, "name", 0, "family").alias("family_name"),
        join_given_names(nested_get(d, "name", 0, "given")).alias("given_name"),
        nested_get(d, "telecom", 1, "value").alias("work_phone"),
        nested_get(d, "telecom", 2, "value").alias("mobile_phone"),
        d.getField("gender").alias("gender"),
        d.getField("active").alias("active"),
        d.getField("id").alias("id"),
        nested_get(d, "address", 0, "city").alias("city"),
        nested_get(d, "address", 0, "district").alias("district"),
        nested_get(d, "address", 0, "state").alias("state"),
        nested_get(d, "address", 0, "line", 0).alias("line"),
        nested_get(d, "address", 0, "postalCode").alias("postal_code"),
        parse_strict_date(d.getField("birthDate")).alias("birth_date"),
        audit_timestamp(now).alias("ingestion_date"),
    ]


def flatten_patient_files(files: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Every valid document as the 15 flat silver columns, plus its file's path."""
    return valid_documents(files).select("path", *flatten_patient("doc", now))


def batch_updates(valid: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """The deduplicated, flattened batch in silver column order, ready to merge."""
    cols = flatten_patient("doc", now)
    return dedupe_documents(valid).select(*cols).select(*schemas.SILVER_PATIENT_COLUMNS[:15])


def patient_batch_updates(files: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """``batch_updates`` straight from landed files."""
    return batch_updates(valid_documents(files), now)


def patient_changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Column-by-column differences between current rows and a flattened batch.

    One row per id present in both and per overwritten data column whose
    values differ (NULL against a value counts), with both values as text.
    """
    cols = schemas.PATIENT_DATA_COLUMNS
    old = current.select("id", *[F.col(c).alias(f"old_{c}") for c in cols])
    new = batch.select("id", *[F.col(c).alias(f"new_{c}") for c in cols])
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(F.col(f"old_{c}")).alias("old_value"),
                _as_text(F.col(f"new_{c}")).alias("new_value"),
                (~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))).alias("differs"),
            )
            for c in cols
        ]
    )
    return (
        old.join(new, "id", "inner")
        .select("id", F.explode(pairs).alias("p"))
        .where("p.differs")
        .select("id", "p.column_name", "p.old_value", "p.new_value")
    )


def _as_text(c: Column) -> Column:
    return c.cast("string")


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of two or more byte-identical files, whatever their names.

    Files are grouped by a 256-bit digest of their bytes with the length, so
    the shuffle carries a fixed-size key rather than the content itself.
    """
    return (
        files.select("path", "length", F.sha2(F.col("content"), 256).alias("digest"))
        .groupBy("digest", "length")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
        .select(F.col("paths")[0].alias("first_path"), "copies", "paths", "length")
    )


def contact_gaps(patients: DataFrame) -> DataFrame:
    """Patients with neither a work nor a mobile phone (NULL or blank)."""

    def missing(c: str) -> Column:
        return F.coalesce(F.trim(F.col(c)), F.lit("")) == ""

    return patients.where(missing("work_phone") & missing("mobile_phone")).select(
        "id", "family_name", "given_name", "active"
    )


def patient_reject_summary(files: DataFrame) -> DataFrame:
    """Documents and files per rejection reason, with 'accepted' for valid documents.

    An unusable file counts as one document of reason 'corrupt'.
    """
    classified = classify_documents(files).select("path", F.coalesce("reason", F.lit("accepted")).alias("reason"))
    return classified.groupBy("reason").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("path").alias("files")
    )

"""Inbound observation messages: decode, validate, flatten and report.

A message is one UTF-8 FHIR Observation in a binary ``body``; the transport
delivers some messages twice under the same ``(partition, sequence_number)``.
Messages are decoded first and deduplicated afterwards, so the shuffle that
removes copies carries the narrow flattened row instead of the raw body.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.functions.expressions import (
    audit_timestamp,
    body_text,
    iso_instant,
    leading_date,
    nested_get,
    observation_id,
    parse_json_object,
    patient_reference_id,
    pressure_value,
    project_once,
    utc_date,
)

CORRUPT = "corrupt"
WRONG_RESOURCE_TYPE = "wrong_resource_type"
MISSING_ID = "missing_id"
MISSING_PATIENT = "missing_patient"
ACCEPTED = "accepted"

MESSAGE_KEY = ["partition", "sequence_number"]


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for rows whose copies are identical.

    A keyed aggregate keeping any copy: combined on the map side like
    ``dropDuplicates``, and it composes with later set operations
    (``exceptAll``) on which a deduplicated plan fails in Spark 4.1.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.any_value(F.struct(*rest)).alias("_row")).select(*keys, "_row.*")


def normalize_messages(events: DataFrame) -> DataFrame:
    """Inbound source rows as ``partition, sequence, body, arrival_ts``, one per message.

    Finding copies sorts the rows with their bodies. They are first dealt over
    all shuffle partitions, since one piece of the source, or adaptively merged
    partitions, which are sized by compressed bytes, may be too large for that.
    """
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return distinct_by_key(events.repartition(partitions, *MESSAGE_KEY), MESSAGE_KEY).select(
        "partition",
        F.col("sequence_number").alias("sequence"),
        "body",
        F.col("enqueued_time").alias("arrival_ts"),
    )


def decode_messages(events: DataFrame, schema: T.StructType = schemas.OBSERVATION, keep: list[str] | None = None) -> DataFrame:
    """Adds ``msg`` (the body parsed with ``schema``) and ``is_object``.

    ``is_object`` is False for an empty body and for anything but one
    well-formed JSON object; such rows have a NULL or partial ``msg``.
    """
    parsed, ok = parse_json_object(body_text("body"), schema)
    keep = keep if keep is not None else [c for c in events.columns if c != "body"]
    return project_once(events, keep, msg=parsed, is_object=ok)


def _reference_fields(msg: Column) -> tuple[Column, Column]:
    return (
        observation_id(nested_get(msg, "identifier", 0, "value")),
        patient_reference_id(nested_get(msg, "subject", "reference")),
    )


def rejection_reason(msg: Column, is_object: Column) -> Column:
    """First failing check of a decoded message, NULL when it is accepted."""
    obs_id, patient = _reference_fields(msg)
    return (
        F.when(~is_object, F.lit(CORRUPT))
        .when(~F.coalesce(msg.getField("resourceType") == "Observation", F.lit(False)), F.lit(WRONG_RESOURCE_TYPE))
        .when(F.coalesce(obs_id, F.lit("")) == "", F.lit(MISSING_ID))
        .when(F.coalesce(patient, F.lit("")) == "", F.lit(MISSING_PATIENT))
    )


# The fields the acceptance checks read; jobs that only classify parse no more.
VALIDATION_FIELDS = schemas.prune(schemas.OBSERVATION, ["resourceType", "identifier.value", "subject.reference"])


def classify_messages(
    events: DataFrame, keep: list[str] | None = None, schema: T.StructType = schemas.OBSERVATION
) -> DataFrame:
    """Decoded messages with ``reason`` (NULL when accepted); copies not yet removed."""
    decoded = decode_messages(events, schema, keep=keep)
    return decoded.withColumn("reason", rejection_reason(F.col("msg"), F.col("is_object")))


def flatten_observation(msg: Column | str, now: _dt.datetime | None = None) -> list[Column]:
    """The 15 silver reading columns of a decoded Observation, by position.

    Component 0 is systolic and component 1 diastolic, as the senders order
    them; pressures stay text exactly as received.
    """
    m = F.col(msg) if isinstance(msg, str) else msg
    obs_id, patient = _reference_fields(m)
    cols = [
        obs_id.alias("id"),
        m.getField("status").alias("status"),
        nested_get(m, "category", 0, "coding", 0, "code").alias("category_code"),
        nested_get(m, "code", "coding", 0, "code").alias("code"),
        patient.alias("patient_id"),
        m.getField("resourceType").alias("resource_type"),
        leading_date(m.getField("effectiveDateTime")).alias("effective_date"),
        nested_get(m, "performer", 0, "reference").alias("practitioner"),
    ]
    for i, name in enumerate(("systolic", "diastolic")):
        comp = nested_get(m, "component", i)
        cols += [
            nested_get(comp, "valueQuantity", "value").alias(f"{name}_pressure_value"),
            nested_get(comp, "valueQuantity", "unit").alias(f"{name}_pressure_unit"),
            nested_get(comp, "interpretation", 0, "coding", 0, "display").alias(f"{name}_interpretation"),
        ]
    cols.append(audit_timestamp(now).alias("ingestion_date"))
    return cols


def validate_observation_messages(
    events: DataFrame, schema: T.StructType = VALIDATION_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Splits distinct messages into ``(accepted, rejected)``.

    ``accepted`` keeps the message key, ``enqueued_time`` and the decoded
    ``msg`` (parsed with ``schema``, by default only the fields the checks
    read); ``rejected`` has ``partition, sequence_number, reason``.
    """
    classified = classify_messages(events, keep=["partition", "sequence_number", "enqueued_time"], schema=schema)
    accepted = classified.where(F.col("reason").isNull()).drop("reason", "is_object")
    rejected = classified.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason")
    return distinct_by_key(accepted, MESSAGE_KEY), distinct_by_key(rejected, MESSAGE_KEY)


def flatten_observations(events: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Every accepted message as one silver reading, keyed by its message."""
    classified = classify_messages(
        events, keep=["partition", "sequence_number"], schema=schemas.OBSERVATION_READING_FIELDS
    )
    flat = classified.where(F.col("reason").isNull()).select(*MESSAGE_KEY, *flatten_observation("msg", now))
    return distinct_by_key(flat, MESSAGE_KEY)


def observation_reject_summary(events: DataFrame) -> DataFrame:
    """Messages per partition and rejection reason, with 'accepted' for the rest."""
    reasons = classify_messages(events, keep=["partition", "sequence_number"], schema=VALIDATION_FIELDS).select(
        *MESSAGE_KEY, F.coalesce("reason", F.lit(ACCEPTED)).alias("reason")
    )
    return (
        distinct_by_key(reasons, MESSAGE_KEY)
        .groupBy("partition", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def resent_message_report(events: DataFrame) -> DataFrame:
    """Observation ids carried by two or more distinct accepted messages."""
    classified = classify_messages(
        events, keep=["partition", "sequence_number", "enqueued_time"], schema=VALIDATION_FIELDS
    )
    accepted = classified.where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, "enqueued_time", observation_id(nested_get("msg", "identifier", 0, "value")).alias("id")
    )
    return (
        distinct_by_key(accepted, MESSAGE_KEY)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("enqueued_time").alias("first_arrival"),
            F.max("enqueued_time").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


_EFFECTIVE_ONLY = T.StructType([T.StructField("effectiveDateTime", T.StringType())])
_SUBJECT_ONLY = T.StructType([T.StructField("subject", schemas.REFERENCE)])


def late_arrival_report(events: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Per partition: messages with a zoned effective time, how many arrived late, worst delay."""
    decoded = decode_messages(events, _EFFECTIVE_ONLY, keep=[*MESSAGE_KEY, "enqueued_time"])
    effective = iso_instant(F.col("msg.effectiveDateTime"))
    delay = (F.unix_micros("enqueued_time") - F.unix_micros(effective)) / F.lit(1_000_000.0)
    timed = decoded.where("is_object").select(*MESSAGE_KEY, delay.alias("delay")).where("delay is not null")
    return (
        distinct_by_key(timed, MESSAGE_KEY)  # after decoding, so no message body is shuffled
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("timed"),
            F.count_if(F.col("delay") > tolerance_seconds).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def approx_distinct_patients_per_day(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC arrival day: exact rows and approximate distinct subject references.

    HyperLogLog++ keeps a fixed-size sketch per day, merged across tasks, so a
    day of any size costs the same memory.
    """
    decoded = decode_messages(events, _SUBJECT_ONLY, keep=["enqueued_time"])
    ref = F.when(F.col("is_object"), F.col("msg.subject.reference"))
    return decoded.groupBy(utc_date("enqueued_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct(ref, rsd).alias("patients"),
    )


def inbound_reconciliation(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Per partition: accepted messages, how many of their readings are stored, how many are not.

    A message counts as stored when a stored reading carries its observation
    id. Stored ids are reduced to distinct values before the join, so the
    join sees each id once however often it was appended.
    """
    classified = classify_messages(events, keep=MESSAGE_KEY, schema=VALIDATION_FIELDS)
    accepted = distinct_by_key(
        classified.where(F.col("reason").isNull()).select(
            *MESSAGE_KEY, observation_id(nested_get("msg", "identifier", 0, "value")).alias("id")
        ),
        MESSAGE_KEY,
    )
    ids = stored.select("id").distinct().withColumn("_stored", F.lit(True))
    return (
        accepted.join(ids, "id", "left")
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count_if(F.col("_stored").isNotNull()).alias("stored"),
            F.count_if(F.col("_stored").isNull()).alias("missing"),
        )
    )

"""Schemas of the lake's documents, messages and tables.

Input documents follow a subset of FHIR R4: only the declared fields are read,
anything else in a document is ignored. Every field is nullable because the
sources do not enforce FHIR's cardinalities.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

PERIOD = T.StructType([T.StructField("start", S), T.StructField("end", S)])

PATIENT = T.StructType(
    [
        T.StructField("resourceType", S),
        T.StructField("id", S),
        T.StructField("active", T.BooleanType()),
        T.StructField("gender", S),
        T.StructField("birthDate", S),
        T.StructField(
            "name",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("use", S),
                        T.StructField("family", S),
                        T.StructField("given", T.ArrayType(S)),
                        T.StructField("period", PERIOD),
                    ]
                )
            ),
        ),
        T.StructField(
            "telecom",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("use", S),
                        T.StructField("value", S),
                        T.StructField("system", S),
                        T.StructField("rank", T.IntegerType()),
                        T.StructField("period", PERIOD),
                    ]
                )
            ),
        ),
        T.StructField(
            "address",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("city", S),
                        T.StructField("district", S),
                        T.StructField("postalCode", S),
                        T.StructField("state", S),
                        T.StructField("type", S),
                        T.StructField("use", S),
                        T.StructField("line", T.ArrayType(S)),
                    ]
                )
            ),
        ),
    ]
)

CODING = T.StructType(
    [T.StructField("system", S), T.StructField("code", S), T.StructField("display", S)]
)
CONCEPT = T.StructType([T.StructField("coding", T.ArrayType(CODING)), T.StructField("text", S)])
QUANTITY = T.StructType(
    [
        T.StructField("value", S),
        T.StructField("unit", S),
        T.StructField("system", S),
        T.StructField("code", S),
    ]
)
REFERENCE = T.StructType([T.StructField("reference", S)])

OBSERVATION = T.StructType(
    [
        T.StructField("resourceType", S),
        T.StructField("status", S),
        T.StructField(
            "identifier",
            T.ArrayType(T.StructType([T.StructField("system", S), T.StructField("value", S)])),
        ),
        T.StructField("category", T.ArrayType(CONCEPT)),
        T.StructField("code", CONCEPT),
        T.StructField("subject", REFERENCE),
        T.StructField("effectiveDateTime", S),
        T.StructField("performer", T.ArrayType(REFERENCE)),
        T.StructField(
            "component",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("code", CONCEPT),
                        T.StructField("valueQuantity", QUANTITY),
                        T.StructField("interpretation", T.ArrayType(CONCEPT)),
                    ]
                )
            ),
        ),
    ]
)


def prune(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The part of ``schema`` on the given dotted paths; arrays are looked through.

    Parsing with a pruned schema builds only the fields a job reads, which
    makes ``from_json`` markedly cheaper on documents with many unused fields.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path.split("."):
            node = node.setdefault(name, {})

    def keep(data_type: T.DataType, node: dict) -> T.DataType:
        if isinstance(data_type, T.ArrayType):
            return T.ArrayType(keep(data_type.elementType, node), data_type.containsNull)
        if isinstance(data_type, T.StructType) and node:
            kept = [f for f in data_type.fields if f.name in node]
            return T.StructType([T.StructField(f.name, keep(f.dataType, node[f.name]), f.nullable) for f in kept])
        return data_type

    return keep(schema, tree)


# The Observation fields the flattening into silver readings reads.
OBSERVATION_READING_FIELDS = prune(
    OBSERVATION,
    [
        "resourceType",
        "status",
        "identifier.value",
        "category.coding.code",
        "code.coding.code",
        "subject.reference",
        "effectiveDateTime",
        "performer.reference",
        "component.valueQuantity.value",
        "component.valueQuantity.unit",
        "component.interpretation.coding.display",
    ],
)

# Fields of one enriched reading on the outbound feed, all sent as JSON text.
FEED_FIELDS = [
    "patient_id",
    "family_name",
    "given_name",
    "systolic_pressure_value",
    "systolic_interpretation",
    "diastolic_pressure_value",
    "diastolic_interpretation",
    "ingestion_date",
]
FEED = T.StructType([T.StructField(f, S) for f in FEED_FIELDS])

# Column order of the silver and gold tables.
SILVER_PATIENT_COLUMNS = [
    "id",
    "resource_type",
    "family_name",
    "given_name",
    "work_phone",
    "mobile_phone",
    "gender",
    "active",
    "city",
    "district",
    "state",
    "line",
    "postal_code",
    "birth_date",
    "ingestion_date",
    "update_date",
]

# Patient columns a batch overwrites when it updates an existing id.
PATIENT_DATA_COLUMNS = SILVER_PATIENT_COLUMNS[1:14]

SILVER_OBSERVATION_COLUMNS = [
    "id",
    "status",
    "category_code",
    "code",
    "patient_id",
    "resource_type",
    "effective_date",
    "practitioner",
    "systolic_pressure_value",
    "systolic_pressure_unit",
    "systolic_interpretation",
    "diastolic_pressure_value",
    "diastolic_pressure_unit",
    "diastolic_interpretation",
    "ingestion_date",
]

SILVER_OBSERVATION = T.StructType(
    [
        T.StructField(
            c,
            T.DateType()
            if c == "effective_date"
            else T.TimestampType()
            if c == "ingestion_date"
            else S,
        )
        for c in SILVER_OBSERVATION_COLUMNS
    ]
)

# Demographics copied from silver into each gold row, in gold's column order.
GOLD_DEMOGRAPHIC_COLUMNS = [
    "family_name",
    "given_name",
    "work_phone",
    "mobile_phone",
    "gender",
    "birth_date",
    "active",
    "city",
    "district",
    "line",
    "postal_code",
    "state",
]

SUMMARY_COLUMNS = ["id", "avg_systolic_pressure", "avg_diastolic_pressure"] + GOLD_DEMOGRAPHIC_COLUMNS

GOLD_COLUMNS = SUMMARY_COLUMNS + ["update_date", "ingestion_date"]

# Raw message envelope shared by the inbound and outbound streams.
MESSAGE = T.StructType(
    [
        T.StructField("body", T.BinaryType()),
        T.StructField("partition", S),
        T.StructField("offset", S),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
    ]
)

PATIENT_FILE = T.StructType(
    [
        T.StructField("path", S),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_TS, _DATE, _LONG, _DOUBLE, _BOOL = T.TimestampType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType()

# Types of the patient columns shared by silver and gold.
_PATIENT_TYPES = {"active": _BOOL, "birth_date": _DATE, "ingestion_date": _TS, "update_date": _TS}

SILVER_PATIENT = _struct([(c, _PATIENT_TYPES.get(c, S)) for c in SILVER_PATIENT_COLUMNS])

GOLD = _struct(
    [(c, _DOUBLE if c.startswith("avg_") else _PATIENT_TYPES.get(c, S)) for c in GOLD_COLUMNS]
)

# A stored reading appended by the inbound stream, with its message key.
INBOUND_READING = _struct([("partition", S), ("sequence_number", _LONG)] + [(f.name, f.dataType) for f in SILVER_OBSERVATION.fields])

# A message that was turned away, with the first check it failed.
REJECTED_MESSAGE = _struct(
    [("partition", S), ("sequence_number", _LONG), ("enqueued_time", _TS), ("reason", S), ("body", T.BinaryType())]
)

# What was turned away earlier, one row per file or message; an element is one document of an array file.
QUARANTINED_RECORD = _struct(
    [("quarantine_id", _LONG), ("source", S), ("received_time", _TS), ("quarantined_time", _TS), ("reason", S),
     ("content", T.BinaryType()), ("element", T.IntegerType())]
)

_ALERT_READING = ["systolic_pressure_value", "systolic_interpretation", "diastolic_pressure_value", "diastolic_interpretation"]

# An alerting reading whose patient is not known yet.
WAITING_ALERT = _struct(
    [("partition", S), ("sequence_number", _LONG), ("patient_id", S), *((c, S) for c in _ALERT_READING), ("enqueued_time", _TS)]
)

# An alert published once its patient became known, with its message.
CAUGHT_UP_ALERT = _struct(
    [("partition", S), ("sequence_number", _LONG), ("patient_id", S), ("family_name", S), ("given_name", S),
     *((c, S) for c in _ALERT_READING), ("enqueued_time", _TS), ("known_since", _TS), ("body", S)]
)

# One row of the change feed of the readings table.
CHANGE_FEED = _struct([(f.name, f.dataType) for f in SILVER_OBSERVATION.fields] + [("_change_type", S)])

# One enriched reading as published: the eight fields typed, the JSON body and its envelope.
PUBLISHED_FEED = _struct(
    [(f, _TS if f == "ingestion_date" else S) for f in FEED_FIELDS]
    + [("body", T.BinaryType()), ("partition", S), ("sequence_number", _LONG), ("enqueued_time", _TS)]
)

# One recent critical reading reported by the alert consumer.
ALERT = _struct(
    [("partition", S), ("sequence_number", _LONG)]
    + [(f, S) for f in FEED_FIELDS if f != "ingestion_date"]
    + [("ingestion_date", _TS), ("event_time", _TS)]
)

# Partial alert counts per window and patient, one set per micro-batch.
ALERT_WINDOW_PARTIAL = _struct([("window_start", _TS), ("window_end", _TS), ("patient_id", S), ("alerts", _LONG)])

# Running per-patient means emitted by the averaging stream, with the emitting batch.
PATIENT_AVERAGE_UPDATE = _struct(
    [("patient_id", S), ("readings", _LONG), ("avg_systolic_pressure", _DOUBLE), ("avg_diastolic_pressure", _DOUBLE), ("batch_id", _LONG)]
)

# Gold rows written by the gold stream, with the emitting batch.
GOLD_DELTA = _struct(
    [(f.name, f.dataType) for f in GOLD.fields if f.name not in GOLD_DEMOGRAPHIC_COLUMNS] + [("batch_id", _LONG)]
)

# A landed patient file in the bronze table.
BRONZE_FILE = _struct(
    [("path", S), ("bronze_path", S), ("file_name", S), ("year", T.IntegerType()), ("month", T.IntegerType()),
     ("day", T.IntegerType()), ("length", _LONG), ("content", T.BinaryType()), ("modification_time", _TS)]
)


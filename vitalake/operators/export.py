"""Stored readings back to FHIR: the inverse of decoding and flattening messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code systems written into exported Observation documents.
LOINC = "http://loinc.org"
IDENTIFIER_SYSTEM = "urn:ietf:rfc:3986"
# LOINC codes of the two blood-pressure components, systolic then diastolic.
COMPONENT_CODES = (("systolic", "8480-6"), ("diastolic", "8462-4"))


def export_fhir(obs: DataFrame) -> DataFrame:
    """Builds an Observation document per reading; the inverse of decoding and flattening.

    NULL values are left out of the JSON, and pressures are written as the
    text they were stored as.
    """

    def coding(**fields) -> Column:
        return F.array(F.struct(*[v.alias(k) for k, v in fields.items()]))

    def component(name: str, loinc: str) -> Column:
        return F.struct(
            F.struct(coding(system=F.lit(LOINC), code=F.lit(loinc)).alias("coding")).alias("code"),
            F.struct(
                F.col(f"{name}_pressure_value").alias("value"),
                F.col(f"{name}_pressure_unit").alias("unit"),
            ).alias("valueQuantity"),
            F.array(F.struct(coding(display=F.col(f"{name}_interpretation")).alias("coding"))).alias(
                "interpretation"
            ),
        )

    doc = F.struct(
        F.lit("Observation").alias("resourceType"),
        F.col("status").alias("status"),
        F.array(
            F.struct(F.lit(IDENTIFIER_SYSTEM).alias("system"), F.concat(F.lit("urn:uuid:"), "id").alias("value"))
        ).alias("identifier"),
        F.array(F.struct(coding(code=F.col("category_code")).alias("coding"))).alias("category"),
        F.struct(coding(system=F.lit(LOINC), code=F.col("code")).alias("coding")).alias("code"),
        F.struct(F.concat(F.lit("Patient/"), "patient_id").alias("reference")).alias("subject"),
        F.date_format("effective_date", "yyyy-MM-dd").alias("effectiveDateTime"),
        F.array(F.struct(F.col("practitioner").alias("reference"))).alias("performer"),
        F.array(*[component(n, c) for n, c in COMPONENT_CODES]).alias("component"),
    )
    return obs.select("id", F.to_json(doc).alias("body"))


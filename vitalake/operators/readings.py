"""Operators over stored readings (silver_observations) and the patient tables.

Grouping by patient is always aggregate-first: partial aggregation on the map
side means a patient holding a third of all readings contributes one partial
row per task to the shuffle. Joins to the patient table come after the
aggregate, on one row per patient. Joins that must keep every reading (the
enriched feeds) rely on adaptive execution: the patient side is broadcast when
its measured size allows it, and the skew-join rule splits a hot patient's
partition otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.bands import DIASTOLIC, SYSTOLIC, Bands, alerting
from vitalake.functions.expressions import audit_timestamp, pressure_value

COMPONENTS = ("systolic", "diastolic")
BANDS = {"systolic": SYSTOLIC, "diastolic": DIASTOLIC}


def is_alerting_reading() -> Column:
    return alerting("systolic_interpretation", "diastolic_interpretation")


def select_readings(obs: DataFrame) -> DataFrame:
    """Lookup view: observation id, patient id and both pressures as stored."""
    return obs.select("id", "patient_id", "systolic_pressure_value", "diastolic_pressure_value")


def classify(obs: DataFrame, component: str, bands: Bands | None = None) -> DataFrame:
    """Adds a band code and label computed from one component's numeric value.

    The stored interpretation plays no part; a value that is not a finite
    number gives NULL code and label.
    """
    bands = bands or BANDS[component]
    value = pressure_value(f"{component}_pressure_value")
    return obs.select("id", "patient_id", "ingestion_date", value.alias(f"{component}_value")).select(
        "*",
        bands.code(F.col(f"{component}_value")).alias(f"{component}_code"),
        bands.label(F.col(f"{component}_value")).alias(f"{component}_label"),
    )


def classify_systolic(obs: DataFrame, bands: Bands = SYSTOLIC) -> DataFrame:
    return classify(obs, "systolic", bands)


def classify_diastolic(obs: DataFrame, bands: Bands = DIASTOLIC) -> DataFrame:
    return classify(obs, "diastolic", bands)


def filter_patients(df: DataFrame, ids, key: str = "id") -> DataFrame:
    """Rows of the requested patients: a list of ids, or a DataFrame with an ``id`` column.

    A given list becomes an ``IN`` filter. Ids in a DataFrame are never
    collected: they are applied as a semi-join, which adaptive execution
    broadcasts when it measures them small.
    """
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col("id").alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(ids)))


def filter_alerts(df: DataFrame) -> DataFrame:
    """Readings whose systolic or diastolic label is critical or abnormal."""
    return df.where(is_alerting_reading())


def latest_instant(df: DataFrame, ts: str) -> _dt.datetime | None:
    """The greatest value of a timestamp column: one aggregate row to the driver."""
    return df.agg(F.max(ts).alias("m")).first()["m"]


def filter_recent(
    df: DataFrame, ts: str = "ingestion_date", as_of: _dt.datetime | None = None, minutes: int = 5
) -> DataFrame:
    """Rows with ``as_of - minutes < ts <= as_of``; ``as_of`` defaults to the latest ``ts``."""
    if as_of is None:
        as_of = latest_instant(df, ts)
        if as_of is None:
            return df.limit(0)
    end = F.lit(as_of).cast("timestamp")
    return df.where((F.col(ts) > end - F.expr(f"INTERVAL {int(minutes)} MINUTES")) & (F.col(ts) <= end))


def join_patient_observations(patients: DataFrame, obs: DataFrame) -> DataFrame:
    """Each stored reading with its patient's current record; exact id match."""
    p = patients.select("id", "family_name", "given_name", "gender", "birth_date")
    o = obs.select(
        F.col("patient_id").alias("id"),
        F.col("id").alias("observation_id"),
        "effective_date",
        "systolic_pressure_value",
        "systolic_interpretation",
        "diastolic_pressure_value",
        "diastolic_interpretation",
        "ingestion_date",
    )
    return p.join(o, "id", "inner").select(
        "id",
        "family_name",
        "given_name",
        "gender",
        "birth_date",
        "observation_id",
        "effective_date",
        "systolic_pressure_value",
        "systolic_interpretation",
        "diastolic_pressure_value",
        "diastolic_interpretation",
        "ingestion_date",
    )


def enrich_with_names(obs: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings with the patient's two name columns, in the outbound feed's shape."""
    names = patients.select(F.col("id").alias("patient_id"), "family_name", "given_name")
    return obs.join(names, "patient_id", "inner").select(*schemas.FEED_FIELDS)


def enriched_alert_feed(obs: DataFrame, patients: DataFrame) -> DataFrame:
    """Alerting readings of known patients, with the patient's name."""
    return enrich_with_names(filter_alerts(obs), patients)


def pressure_means(obs: DataFrame) -> DataFrame:
    """Per patient: mean systolic and diastolic over all readings, repeats counted."""
    return obs.groupBy(F.col("patient_id").alias("id")).agg(
        F.avg(pressure_value("systolic_pressure_value")).alias("avg_systolic_pressure"),
        F.avg(pressure_value("diastolic_pressure_value")).alias("avg_diastolic_pressure"),
    )


def patient_pressure_summary(patients: DataFrame, obs: DataFrame) -> DataFrame:
    """All-time mean pressures of each patient with readings, with demographics.

    Aggregates the readings first and joins one row per patient afterwards.
    """
    return pressure_means(obs).join(patients, "id", "inner").select(*schemas.SUMMARY_COLUMNS)


def preview_top(df: DataFrame, n: int = 100, order_by: str | list[str] = "id") -> DataFrame:
    """The first ``n`` rows in a fixed order: a top-k, planned as per-partition tops merged, not a global sort."""
    cols = [order_by] if isinstance(order_by, str) else order_by
    return df.orderBy(*cols).limit(n)


def gold_rows(summary: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Summary rows as freshly inserted gold rows."""
    return summary.select(
        *schemas.SUMMARY_COLUMNS,
        F.lit(None).cast("timestamp").alias("update_date"),
        audit_timestamp(now).alias("ingestion_date"),
    )


def gold_full_rebuild(patients: DataFrame, obs: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    return gold_rows(patient_pressure_summary(patients, obs), now)


def encode_messages(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Packs every column into one JSON ``body``; NULL fields are omitted.

    Dates are written ``yyyy-MM-dd`` and timestamps as UTC ISO-8601 with
    milliseconds and 'Z'.
    """
    options = {
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
        "timeZone": "UTC",
    }
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)
    return df.select(*(keep or []), body.alias("body"))


def encode_observation_messages(obs: DataFrame) -> DataFrame:
    """Each stored reading as one JSON message body, its id alongside."""
    return encode_messages(obs.select(*schemas.SILVER_OBSERVATION_COLUMNS), keep=["id"])

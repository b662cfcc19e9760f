"""Scalar column functions: parsing, tokens, dates, pressures, bands and alerts."""

from vitalake.functions.bands import ALERT_LABELS, DIASTOLIC, SYSTOLIC, Bands, alerting, is_alert_label
from vitalake.functions.expressions import (
    audit_timestamp,
    body_text,
    file_name,
    iso_instant,
    is_json_object,
    join_given_names,
    landing_path,
    leading_date,
    nested_get,
    observation_id,
    parse_json_object,
    parse_strict_date,
    patient_reference_id,
    pressure_value,
    token,
    utc_date,
)

__all__ = [
    "ALERT_LABELS",
    "DIASTOLIC",
    "SYSTOLIC",
    "Bands",
    "alerting",
    "audit_timestamp",
    "body_text",
    "file_name",
    "is_alert_label",
    "is_json_object",
    "iso_instant",
    "join_given_names",
    "landing_path",
    "leading_date",
    "nested_get",
    "observation_id",
    "parse_json_object",
    "parse_strict_date",
    "patient_reference_id",
    "pressure_value",
    "token",
    "utc_date",
]

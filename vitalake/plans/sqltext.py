"""SQL fragments for the reference queries that state the jobs' results in DuckDB SQL.

The reference queries run over the landed tables registered as views under
their own names; tests compare each job's result with its query's result.
"""

from __future__ import annotations

from vitalake.functions.bands import ALERT_LABELS, DIASTOLIC, SYSTOLIC, Bands
from vitalake.functions.expressions import ISO_INSTANT_PATTERN


def num(col: str) -> str:
    """A stored pressure as a finite number, else NULL."""
    x = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def is_alert_label(col: str) -> str:
    labels = ", ".join(f"'{a}'" for a in ALERT_LABELS)
    return f"coalesce(lower(trim({col})) IN ({labels}), false)"


ALERT = f"({is_alert_label('systolic_interpretation')} OR {is_alert_label('diastolic_interpretation')})"


def band(value: str, bands: Bands, part: int) -> str:
    whens = " ".join(f"WHEN {value} > {b[2]} THEN '{b[part]}'" for b in bands.upper)
    return f"(CASE WHEN {value} IS NULL THEN NULL {whens} ELSE '{bands.floor[part]}' END)"


def label_code(label: str, bands: Bands) -> str:
    pairs = [(b[0], b[1]) for b in bands.upper] + [bands.floor]
    whens = " ".join(f"WHEN lower(trim({label})) = '{name.lower()}' THEN '{code}'" for code, name in pairs)
    return f"(CASE {whens} END)"


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def iso_instant(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, '{ISO_INSTANT_PATTERN}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def text_of(blob: str) -> str:
    """A UTF-8 payload as JSON text; NULL unless it is well-formed JSON."""
    t = f"try(decode({blob}))"
    return f"(CASE WHEN coalesce(json_valid({t}), false) THEN {t} END)"


def is_object(text: str) -> str:
    return f"coalesce(json_type({text}) = 'OBJECT', false)"


__all__ = ["ALERT", "DIASTOLIC", "SYSTOLIC", "band", "iso_instant", "is_object", "label_code", "num", "text_of", "utc_day"]

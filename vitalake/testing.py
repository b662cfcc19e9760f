"""Comparing a job's result with reference SQL run by DuckDB over the same tables.

Used by the test suite: results are compared as multisets of rows, with
timestamps normalised to UTC and floating-point values to a relative
tolerance, since summation order differs between engines.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

TABLES = (
    "patient_files",
    "observation_events",
    "silver_patients",
    "silver_observations",
    "gold_patient_observations",
    "outbound_events",
    "gold_patient_history",
    "quarantined_records",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs SQL with each landed table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def compare(df, source_dir: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """True when the job's rows equal the SQL's rows; otherwise a short difference report."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(source_dir, sql)
    if scols != dcols:
        return False, f"columns differ: {scols} vs {dcols}"
    a, b = normalise(srows, digits), normalise(drows, digits)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"spark {len(srows)} rows, sql {len(drows)} rows; only spark {only_s}; only sql {only_d}"

"""Column expressions shared by the batch and streaming jobs.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time carrying an explicit zone: 'Z' or a numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"
STRICT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
LEADING_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_get(c: Column | str, *path: str | int) -> Column:
    """Walks struct fields (str) and zero-based array positions (int).

    A missing field or an index past the end gives NULL instead of an error.
    """
    out = _col(c)
    for step in path:
        out = F.get(out, step) if isinstance(step, int) else out.getField(step)
    return out


def join_given_names(c: Column | str) -> Column:
    """Given names joined by one space; NULL items are skipped and [] gives ''."""
    return F.array_join(_col(c), " ")


def parse_strict_date(c: Column | str) -> Column:
    """A date only from exactly ``yyyy-MM-dd``; '1980', '1980-2-3', '1980-02-30' give NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def leading_date(c: Column | str) -> Column:
    """The leading ``yyyy-MM-dd`` of a date or date-time as written, offset ignored."""
    c = _col(c)
    return F.when(
        c.rlike(LEADING_DATE_PATTERN),
        F.try_to_date(F.regexp_extract(c, LEADING_DATE_PATTERN, 1), "yyyy-MM-dd"),
    )


def iso_instant(c: Column | str) -> Column:
    """An ISO-8601 date-time with 'Z' or a numeric offset, read as that instant."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def audit_timestamp(now: _dt.datetime | None = None) -> Column:
    """Processing time for audit columns: the given instant, else the query's current time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def body_text(c: Column | str) -> Column:
    """Binary message payload as UTF-8 text."""
    return _col(c).cast("string")


DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def pressure_value(c: Column | str) -> Column:
    """A pressure as stored (text) to a number.

    The text is trimmed of spaces; anything that is not a finite decimal number,
    such as 'n/a', '', 'NaN', '120d' or '0x1p3', gives NULL so that it never
    reaches a mean or a band comparison.
    """
    text = F.trim(_col(c))
    x = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def file_name(path: Column | str) -> Column:
    """The last '/'-separated segment of a path, case kept."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def landing_path(name: Column | str, ts: Column | str, zone: str = "bronze/patient") -> Column:
    """``<zone>/yyyy/MM/dd/<name>`` from the UTC date of ``ts``."""
    return F.concat_ws("/", F.lit(zone), F.date_format(utc_date(ts), "yyyy/MM/dd"), _col(name))


def token(c: Column | str, separator: str, index: int) -> Column:
    """Zero-based token of a split string; NULL when there are fewer tokens."""
    return F.get(F.split(_col(c), _regex_literal(separator)), index)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def observation_id(c: Column | str) -> Column:
    """Third ':'-separated token of an identifier: 'urn:uuid:X' gives 'X'."""
    return token(c, ":", 2)


def patient_reference_id(c: Column | str) -> Column:
    """Second '/'-separated token of a reference: 'Patient/X/_history/2' gives 'X'."""
    return token(c, "/", 1)


def is_one_json_value(text: Column | str) -> Column:
    """True when the text is one well-formed JSON value and nothing else.

    JSON functions stop after the first value. What follows it is noticed only
    by reading on, so the text is read once as an array's only element, which
    shows a second value, and once as an object's first field, which shows
    anything that closes the array early.
    """
    text = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    ends = F.get_json_object(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "$.end") == "1"
    return F.coalesce(alone & ends, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object (not an array or scalar) and nothing else."""
    text = _col(text)
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_one_json_value(text)


def parse_json_object(text: Column | str, schema) -> tuple[Column, Column]:
    """Parses text with a fixed schema and tells whether it is a JSON object.

    Returns ``(parsed, ok)``. Fields of another JSON type come back NULL while
    the rest of the object is kept. The schema parse stops after the first
    object, so a schema-free check looks for anything that follows it. Any text
    that passes the check has a parsed value, so ``ok`` doesn't read it: a
    generator would parse the text a second time for that.
    """
    text = _col(text)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(text, with_corrupt, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    return parsed, is_json_object(text)


def project_once(df: DataFrame, keep: list, **computed: Column) -> DataFrame:
    """Selects ``keep`` plus expensive ``computed`` columns, each evaluated once per row.

    The computed columns come out of a one-row ``inline`` generator. The
    optimizer never pushes a filter on generated columns beneath the
    generator, so a later ``where`` on a parsed field reads the parsed value
    instead of inlining (and re-running) the parse inside the filter, below
    any repartition that spreads the work.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in computed.items()]))))


def normalized_label(c: Column | str) -> Column:
    """An interpretation label compared ignoring case and surrounding spaces."""
    return F.lower(F.trim(_col(c)))

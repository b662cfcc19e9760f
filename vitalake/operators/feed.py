"""The outbound feed of enriched readings, as the alert consumer sees it.

Each message body is a JSON object with the eight feed fields; its
``ingestion_date`` is the event time. Two tolerances adjust event times before
the alert rules run:

* late arrival: ``t1 = greatest(t0, arrival - 60 s)``, stateless;
* out of order: ``t2 = greatest(t1, m - 50 s)`` where ``m`` is the largest
  ``t1`` of earlier rows of the same transport partition in sequence order.

The out-of-order rule is a running maximum per partition. A transport
partition can hold a large share of all rows, so the batch form never sorts a
whole partition in one task: it cuts each partition into sequence ranges,
takes each range's maximum, carries the maximum of earlier ranges forward over
the (small) table of ranges, and finishes with a running maximum inside each
range: a two-level parallel prefix scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalake import schemas
from vitalake.functions.bands import alerting
from vitalake.functions.expressions import body_text, iso_instant, parse_json_object, pressure_value, project_once

KEY = ["partition", "sequence_number"]
LATE_ARRIVAL_SECONDS = 60
OUT_OF_ORDER_SECONDS = 50
ALERT_HORIZON_MINUTES = 5
# Rows per sequence range in the batch out-of-order scan; bounds one task's window.
SEQUENCE_RANGE = 1 << 20


def _seconds(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} SECONDS")


def decode_feed(outbound: DataFrame) -> DataFrame:
    """Feed messages with the eight fields as text, ``is_object`` and event time ``t0``.

    ``t0`` is ``ingestion_date`` read as an ISO-8601 instant with 'Z' or a
    numeric offset, NULL when missing or unreadable.
    """
    parsed, ok = parse_json_object(body_text("body"), schemas.FEED)
    decoded = project_once(outbound, ["partition", "sequence_number", "enqueued_time"], msg=parsed, is_object=ok)
    return decoded.select(
        "partition",
        "sequence_number",
        "enqueued_time",
        *[F.col("msg").getField(f).alias(f) for f in schemas.FEED_FIELDS],
        "is_object",
    ).withColumn("t0", F.when(F.col("is_object"), iso_instant("ingestion_date")))


def timed_feed(outbound: DataFrame) -> DataFrame:
    """Decoded feed rows that have a usable event time; the others are dropped."""
    return decode_feed(outbound).where(F.col("is_object") & F.col("t0").isNotNull())


def adjust_late_arrivals(
    df: DataFrame,
    event_ts: str = "t0",
    arrival_ts: str = "enqueued_time",
    seconds: int = LATE_ARRIVAL_SECONDS,
    out: str = "t1",
) -> DataFrame:
    """Moves events older than ``seconds`` on arrival up to ``arrival - seconds``; none is dropped."""
    return df.withColumn(out, F.greatest(F.col(event_ts), F.col(arrival_ts) - _seconds(seconds)))


def adjust_out_of_order(
    df: DataFrame,
    key: str = "partition",
    ts: str = "t1",
    sequence: str = "sequence_number",
    seconds: int = OUT_OF_ORDER_SECONDS,
    out: str = "t2",
    range_rows: int = SEQUENCE_RANGE,
) -> DataFrame:
    """``out = greatest(ts, m - seconds)``, ``m`` the largest ``ts`` of earlier rows of the key.

    Rows must be unique in ``(key, sequence)``. Runs as a two-level prefix
    maximum so that no task holds more than ``range_rows`` rows of one key.
    """
    ranged = df.withColumn("_range", F.floor(F.col(sequence) / F.lit(range_rows)))
    earlier_ranges = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_prefix = (
        ranged.groupBy(key, "_range")
        .agg(F.max(ts).alias("_range_max"))
        .select(key, "_range", F.max("_range_max").over(earlier_ranges).alias("_before_range"))
    )
    earlier_rows = Window.partitionBy(key, "_range").orderBy(sequence).rowsBetween(Window.unboundedPreceding, -1)
    m = F.greatest(F.col("_before_range"), F.col("_before_row"))
    return (
        ranged.withColumn("_before_row", F.max(ts).over(earlier_rows))
        .join(range_prefix, [key, "_range"], "left")
        .withColumn(out, F.greatest(F.col(ts), m - _seconds(seconds)))
        .drop("_range", "_before_row", "_before_range")
    )


def adjusted_feed(outbound: DataFrame, late_seconds: int = LATE_ARRIVAL_SECONDS, order_seconds: int = OUT_OF_ORDER_SECONDS) -> DataFrame:
    """Timed feed rows with ``t1`` and ``t2``."""
    return adjust_out_of_order(adjust_late_arrivals(timed_feed(outbound), seconds=late_seconds), seconds=order_seconds)


def is_alert() -> Column:
    return alerting("systolic_interpretation", "diastolic_interpretation")


def recent_critical_alerts(
    outbound: DataFrame,
    as_of: _dt.datetime | None = None,
    minutes: int = ALERT_HORIZON_MINUTES,
) -> DataFrame:
    """Alerting feed rows whose adjusted time lies in ``(as_of - minutes, as_of]``.

    ``as_of`` defaults to the latest arrival in the feed.
    """
    if as_of is None:
        as_of = outbound.agg(F.max("enqueued_time").alias("m")).first()["m"]
    end = F.lit(as_of).cast("timestamp")
    rows = adjusted_feed(outbound)
    return recent_alert_rows(rows, end, minutes)


def recent_alert_rows(rows: DataFrame, end: Column, minutes: int = ALERT_HORIZON_MINUTES) -> DataFrame:
    """Shapes adjusted rows into alert output, keeping recent alerting ones."""
    return recent_alerts(alert_rows(rows), end, minutes)


def recent_alerts(alerts: DataFrame, end: Column, minutes: int = ALERT_HORIZON_MINUTES) -> DataFrame:
    """Alerts whose event time lies in the last ``minutes`` before ``end``."""
    start = end - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return alerts.where((F.col("event_time") > start) & (F.col("event_time") <= end))


def alert_rows(rows: DataFrame) -> DataFrame:
    """Shapes adjusted rows into alert output, keeping the alerting ones."""
    return rows.where(is_alert()).select(
        *KEY,
        *[F.col(f) for f in schemas.FEED_FIELDS if f != "ingestion_date"],
        F.col("t0").alias("ingestion_date"),
        F.col("t2").alias("event_time"),
    )


def alert_counts_per_window(rows: DataFrame, minutes: int = ALERT_HORIZON_MINUTES) -> DataFrame:
    """Alerting rows and distinct patients per epoch-aligned tumbling window of ``t2``."""
    return (
        rows.where(is_alert())
        .groupBy(F.window("t2", f"{int(minutes)} minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("patient_id").alias("patients"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "alerts", "patients")
    )


def writable_feed(outbound: DataFrame) -> tuple[DataFrame, Observation]:
    """Decodes the feed into the sink's types and drops rows that cannot take them.

    A row is unwritable when its body is not a JSON object, its
    ``ingestion_date`` is not an ISO-8601 instant, or a present pressure is
    not a finite number after trimming. Returns the writable rows and an
    ``Observation`` whose ``rows`` and ``dropped`` metrics fill in once the
    result has been computed.
    """
    decoded = decode_feed(outbound)
    sys_v = pressure_value("systolic_pressure_value")
    dia_v = pressure_value("diastolic_pressure_value")
    writable = (
        F.col("is_object")
        & F.col("t0").isNotNull()
        & (F.col("systolic_pressure_value").isNull() | sys_v.isNotNull())
        & (F.col("diastolic_pressure_value").isNull() | dia_v.isNotNull())
    )
    flagged = decoded.withColumn("_writable", F.coalesce(writable, F.lit(False)))
    metrics = Observation("unwritable_rows")
    observed = flagged.observe(
        metrics, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_writable")).alias("dropped")
    )
    out = observed.where("_writable").select(
        *KEY,
        "patient_id",
        "family_name",
        "given_name",
        sys_v.alias("systolic_pressure_value"),
        "systolic_interpretation",
        dia_v.alias("diastolic_pressure_value"),
        "diastolic_interpretation",
        F.col("t0").alias("ingestion_date"),
    )
    return out, metrics

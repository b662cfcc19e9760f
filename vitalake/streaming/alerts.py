"""The alert consumer as a stream: adjust event times, keep recent critical readings.

Late arrival is stateless. Out-of-order adjustment needs, per transport
partition, the largest late-adjusted time seen so far: one timestamp of state
per partition, held by ``applyInPandasWithState`` and kept in the query's
checkpoint, so a restarted query continues with the same state. Within a
micro-batch a partition's rows are ordered by sequence number before the
running maximum is taken, so the result does not depend on how the stream is
cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalake.operators import feed as FD
from vitalake.streaming.io import resume_stream, write_batch


def _out_of_order_step(seconds: int, sequence: str):
    tolerance = seconds * 1_000_000

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(sequence, kind="stable")
        t1 = pdf["_t1_us"].astype("float64")
        before = t1.cummax().shift(1)
        if state.exists:
            prior = float(state.get[0])
            before = before.fillna(prior).clip(lower=prior)
        t2 = np.where(before.isna(), t1, np.maximum(t1, before - tolerance))
        latest = t1.max() if not state.exists else max(t1.max(), float(state.get[0]))
        state.update((int(latest),))
        pdf["_t2_us"] = t2.astype("int64")
        yield pdf

    return step


def adjust_out_of_order_stream(
    df: DataFrame,
    key: str = "partition",
    ts: str = "t1",
    sequence: str = "sequence_number",
    seconds: int = FD.OUT_OF_ORDER_SECONDS,
    out: str = "t2",
) -> DataFrame:
    """Streaming form of ``operators.feed.adjust_out_of_order``, with state per key."""
    with_us = df.withColumn("_t1_us", F.unix_micros(ts))
    out_schema = T.StructType(list(with_us.schema.fields) + [T.StructField("_t2_us", T.LongType())])
    adjusted = with_us.groupBy(key).applyInPandasWithState(
        _out_of_order_step(seconds, sequence),
        out_schema,
        T.StructType([T.StructField("max_t1_us", T.LongType())]),
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return adjusted.withColumn(out, F.timestamp_micros("_t2_us")).drop("_t1_us", "_t2_us")


def adjusted_feed_stream(feed: DataFrame) -> DataFrame:
    """Feed messages with event time, both adjustments and the drop of unreadable rows.

    Rows without a JSON-object body or a readable event time are dropped and
    counted in the query's ``unreadable_feed_rows`` metrics; the stream goes on.
    """
    decoded = FD.decode_feed(feed)
    readable = F.col("is_object") & F.col("t0").isNotNull()
    counted = decoded.observe(
        "unreadable_feed_rows", F.count(F.lit(1)).alias("rows"), F.count_if(~readable).alias("dropped")
    )
    return adjust_out_of_order_stream(FD.adjust_late_arrivals(counted.where(readable)))


def run_alert_stream(
    feed: DataFrame,
    alerts_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Writes every critical or abnormal reading of the feed to an alert table.

    What counts as recent is decided when the table is read (see
    ``operators.feed.recent_alerts``), so a stream that starts late or falls
    behind loses no alert.
    """
    alerts = FD.alert_rows(adjusted_feed_stream(feed))
    writer = alerts.writeStream.format("parquet").option("path", alerts_dir).outputMode("append")
    return resume_stream(writer, checkpoint, trigger)


def run_alert_window_stream(
    feed: DataFrame,
    partials_dir: str,
    checkpoint: str,
    minutes: int = FD.ALERT_HORIZON_MINUTES,
    writer: str = "windows",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Counts alerting rows per tumbling window of adjusted time, for a live dashboard.

    Each micro-batch adds ``(window, patient, alerts)`` partial counts to a
    table instead of holding windows in state, so no watermark ever closes a
    window and no late row is lost; ``alert_window_totals`` folds the
    partials into counts and distinct patients per window.
    """
    rows = adjusted_feed_stream(feed).where(FD.is_alert())

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.window("t2", f"{int(minutes)} minutes").alias("w"), "patient_id").agg(
            F.count(F.lit(1)).alias("alerts")
        )
        counts = partial.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "patient_id", "alerts"
        )
        write_batch(counts, f"{partials_dir}/{writer}-{batch_id:012d}")

    return resume_stream(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def alert_window_totals(partials: DataFrame) -> DataFrame:
    """Alerts and distinct patients per window from the partial counts."""
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("alerts").cast("long").alias("alerts"), F.count_distinct("patient_id").alias("patients")
    )

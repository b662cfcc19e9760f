"""Watching each patient's readings over time: unusual values and lasting alerts.

Time is cut into slots. Readings are summed up per patient and slot before
patients are looked at as a whole, so the work on a patient with a large share
of all readings is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.expressions import pressure_value
from vitalake.operators.readings import COMPONENTS, filter_alerts

DAY = 86_400_000_000  # microseconds
MIN_EARLIER = 10
# Squares are summed around a usual pressure, which keeps small variances exact.
USUAL_PRESSURE = 100.0


def unusual_readings(obs: DataFrame, limit: float = 2.0, min_earlier: int = MIN_EARLIER) -> DataFrame:
    """Values further than ``limit`` standard deviations from the mean of the patient's earlier ones.

    Systolic and diastolic values are judged apart, each by all values with a
    smaller ``ingestion_date``, of which there must be ``min_earlier``.
    """
    components = F.array(
        *[F.struct(F.lit(c).alias("component"), pressure_value(f"{c}_pressure_value").alias("value")) for c in COMPONENTS]
    )
    time = F.unix_micros("ingestion_date")
    values = (
        obs.where("patient_id <> ''")
        .select("patient_id", "id", "ingestion_date", F.inline(components))
        .where("value is not null")
        .withColumns({"time": time, "slot": F.floor(time / DAY), "off": F.col("value") - USUAL_PRESSURE})
    )
    series = ["patient_id", "component"]
    sums = {"n": F.count("*"), "total": F.sum("off"), "squares": F.sum(F.col("off") * F.col("off"))}
    slots = values.groupBy(*series, "slot").agg(*[total.alias(name) for name, total in sums.items()])
    before_slot = Window.partitionBy(*series).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*series, "slot", *[F.sum(name).over(before_slot).alias(f"slots_{name}") for name in sums])
    in_slot = Window.partitionBy(*series, "slot").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    known = values.withColumns({name: total.over(in_slot) for name, total in sums.items()}).join(slots, [*series, "slot"])
    n, total, squares = (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(f"slots_{c}", F.lit(0)) for c in sums)
    judged = known.select(
        *series, "id", "ingestion_date", "value", n.alias("earlier"), total.alias("total"), squares.alias("squares")
    ).where(F.col("earlier") >= max(min_earlier, 2))
    variance = (F.col("squares") - F.col("total") * F.col("total") / F.col("earlier")) / (F.col("earlier") - 1)
    return (
        judged.withColumn("baseline_mean", F.col("total") / F.col("earlier") + USUAL_PRESSURE)
        .withColumn("baseline_deviation", F.sqrt(F.greatest(variance, F.lit(0.0))))
        .where(F.abs(F.col("value") - F.col("baseline_mean")) > limit * F.col("baseline_deviation"))
        .select(
            "patient_id", "id", "ingestion_date", "component", "value", "earlier", "baseline_mean", "baseline_deviation"
        )
    )


def alert_episodes(obs: DataFrame, max_gap: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Alerts of a patient that follow each other within ``max_gap``, as one row each.

    Copies of a reading are one alert, at their earliest time. Slots are as
    long as the gap, so all alerts of one slot belong together and only slots
    are compared in order.
    """
    gap = max_gap // _dt.timedelta(microseconds=1)
    alerts = (
        filter_alerts(obs.where("patient_id <> ''"))
        .groupBy("patient_id", "id")
        .agg(F.min("ingestion_date").alias("time"))
        .withColumn("slot", F.floor(F.unix_micros("time") / gap))
    )
    slots = alerts.groupBy("patient_id", "slot").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count("*").alias("alerts")
    )
    order = Window.partitionBy("patient_id").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    starts = F.when(pause <= gap, 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(order))
    return (
        numbered.groupBy("patient_id", "episode")
        .agg(F.min("start").alias("episode_start"), F.max("end").alias("episode_end"), F.sum("alerts").alias("alerts"))
        .drop("episode")
    )

"""Reports over stored readings, the patient table and gold.

Every report groups by patient, day or band with partial aggregation on the
map side, then joins at most one row per patient; none collects a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalake.functions.bands import DIASTOLIC, SYSTOLIC
from vitalake.functions.expressions import pressure_value, utc_date
from vitalake.operators.readings import COMPONENTS, is_alerting_reading


def alert_counts_per_patient(patients: DataFrame, obs: DataFrame) -> DataFrame:
    """Per known patient: readings, alerting readings and the last alert's ingestion."""
    alert = is_alerting_reading()
    per_patient = obs.groupBy(F.col("patient_id").alias("id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(alert).alias("alerts"),
        F.max(F.when(alert, F.col("ingestion_date"))).alias("last_alert"),
    )
    return patients.select("id").join(per_patient, "id", "left").select(
        "id",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        "last_alert",
    )


def _per_component(obs: DataFrame, extra: list[str]) -> DataFrame:
    """One row per reading and component: value as stored, its unit and label."""
    parts = [
        F.struct(
            F.lit(c).alias("component"),
            F.col(f"{c}_pressure_value").alias("raw_value"),
            F.col(f"{c}_pressure_unit").alias("unit"),
            F.col(f"{c}_interpretation").alias("stored_label"),
        )
        for c in COMPONENTS
    ]
    return obs.select(*extra, F.inline(F.array(*parts)))


def _band_code(component: Column, value: Column) -> Column:
    return F.when(component == "systolic", SYSTOLIC.code(value)).otherwise(DIASTOLIC.code(value))


def band_distribution(obs: DataFrame) -> DataFrame:
    """Readings per component and band code computed from the value; NULL code for no number."""
    counts = (
        _per_component(obs, [])
        .select("component", _band_code(F.col("component"), pressure_value("raw_value")).alias("code"))
        .groupBy("component", "code")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    # Every reading gives one row per component, so a component's total is the table's row count.
    total = F.sum("readings").over(Window.partitionBy("component"))
    return counts.select("component", "code", "readings", (F.col("readings") / total).alias("share"))


def label_value_mismatch(obs: DataFrame) -> DataFrame:
    """Rows and components whose stored label is missing, unknown or not the value's band."""
    rows = _per_component(obs, ["id", "ingestion_date"]).select(
        "id", "ingestion_date", "component", pressure_value("raw_value").alias("value"), "stored_label"
    )
    expected = _band_code(F.col("component"), F.col("value"))
    stored = F.when(F.col("component") == "systolic", SYSTOLIC.code_of_label(F.col("stored_label"))).otherwise(
        DIASTOLIC.code_of_label(F.col("stored_label"))
    )
    return (
        rows.where(F.col("value").isNotNull())
        .select("*", expected.alias("expected_code"), stored.alias("_stored_code"))
        .where(~F.col("expected_code").eqNullSafe(F.col("_stored_code")))
        .select("id", "ingestion_date", "component", "value", "expected_code", "stored_label")
    )


def latest_reading_per_patient(obs: DataFrame) -> DataFrame:
    """Each patient's reading with the greatest ingestion_date, ties to the greatest id."""
    keep = [
        "id",
        "ingestion_date",
        "systolic_pressure_value",
        "diastolic_pressure_value",
        "systolic_interpretation",
        "diastolic_interpretation",
    ]
    return (
        obs.groupBy("patient_id")
        .agg(F.max_by(F.struct(*keep), F.struct("ingestion_date", "id")).alias("r"))
        .select("patient_id", "r.*")
    )


def readings_without_patient(obs: DataFrame, patients: DataFrame) -> DataFrame:
    """Per unknown patient_id: readings and the first and last ingestion."""
    per_patient = obs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
    )
    known = patients.select(F.col("id").alias("patient_id"))
    return per_patient.join(known, "patient_id", "left_anti")


def patients_without_readings(patients: DataFrame, obs: DataFrame) -> DataFrame:
    """Patients of the current table without any stored reading."""
    measured = obs.select(F.col("patient_id").alias("id")).distinct()
    return patients.join(measured, "id", "left_anti").select(
        "id", "family_name", "given_name", "active", "ingestion_date"
    )


def daily_reading_counts(obs: DataFrame) -> DataFrame:
    """Per UTC day of ingestion: readings, distinct patients, alerting readings."""
    return obs.groupBy(utc_date("ingestion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(is_alerting_reading()).alias("alerts"),
    )


def daily_patient_means(obs: DataFrame) -> DataFrame:
    """Per patient and UTC day of ingestion: readings and mean pressures, a trend series."""
    return obs.groupBy("patient_id", utc_date("ingestion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(pressure_value("systolic_pressure_value")).alias("avg_systolic_pressure"),
        F.avg(pressure_value("diastolic_pressure_value")).alias("avg_diastolic_pressure"),
    )


def approx_pressure_percentiles(obs: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per patient: approximate p50 and p90 of each component, exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot patient
    is summarised on the map side; its rank error is at most ``n / accuracy``
    (0.1 % by default, ten times inside a 1 % target) and the sketch's size
    grows with ``accuracy``, not with the patient's readings.
    """
    sys_v = pressure_value("systolic_pressure_value")
    dia_v = pressure_value("diastolic_pressure_value")
    q = F.array(F.lit(0.5), F.lit(0.9))
    return (
        obs.select("patient_id", sys_v.alias("s"), dia_v.alias("d"))
        .where(F.col("s").isNotNull() | F.col("d").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count("s").alias("n_systolic"),
            F.count("d").alias("n_diastolic"),
            F.percentile_approx("s", q, accuracy).alias("sq"),
            F.percentile_approx("d", q, accuracy).alias("dq"),
        )
        .select(
            "patient_id",
            "n_systolic",
            "n_diastolic",
            F.get("sq", 0).alias("systolic_p50"),
            F.get("sq", 1).alias("systolic_p90"),
            F.get("dq", 0).alias("diastolic_p50"),
            F.get("dq", 1).alias("diastolic_p90"),
        )
    )


def nonstandard_units(obs: DataFrame, standard: str = "mmHg") -> DataFrame:
    """Per component and unit other than exactly ``standard`` (NULL included)."""
    return (
        _per_component(obs, ["patient_id"])
        .where(~F.col("unit").eqNullSafe(F.lit(standard)))
        .groupBy("component", "unit")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("patient_id").alias("patients"))
    )


def gold_summary_by_state(gold: DataFrame) -> DataFrame:
    """Patients and unweighted mean of patient averages per state and gender."""
    return gold.groupBy("state", "gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("avg_systolic_pressure").alias("mean_systolic"),
        F.avg("avg_diastolic_pressure").alias("mean_diastolic"),
    )


def patient_reading_activity(obs: DataFrame) -> DataFrame:
    """Per patient: readings, distinct observation ids, unusable readings and time span."""
    unusable = pressure_value("systolic_pressure_value").isNull() | pressure_value(
        "diastolic_pressure_value"
    ).isNull()
    return obs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(unusable).alias("unusable"),
        F.min("ingestion_date").alias("first_ingested"),
        F.max("ingestion_date").alias("last_ingested"),
    )


def repeated_stored_readings(obs: DataFrame) -> DataFrame:
    """Observation ids stored in two or more rows."""
    return (
        obs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("patient_id").alias("_lo"),
            F.max("patient_id").alias("_hi"),
            F.count("patient_id").alias("_n"),
            F.min("ingestion_date").alias("first_ingested"),
            F.max("ingestion_date").alias("last_ingested"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "id",
            "copies",
            F.when((F.col("_lo") == F.col("_hi")) & (F.col("_n") == F.col("copies")), F.col("_lo")).alias(
                "patient_id"
            ),
            "first_ingested",
            "last_ingested",
        )
    )


def stale_gold_report(patients: DataFrame, obs: DataFrame, gold: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Known patients with readings whose gold row is missing or out of date.

    Gold is refreshed when a patient's files arrive, so readings stored since
    then are not in its averages. Per patient of ``patients`` with readings:
    the gold row's last refresh (``update_date``, else ``ingestion_date``),
    the readings ingested after it, and stored against fresh means. A row is
    reported when gold lacks the patient, a reading arrived after the
    refresh, or a mean differs by more than ``tolerance`` (relative).
    """
    refreshed = gold.select(
        F.col("id").alias("patient_id"),
        F.coalesce("update_date", "ingestion_date").alias("gold_refreshed"),
    )
    fresh = (
        obs.join(refreshed, "patient_id", "left")
        .groupBy(F.col("patient_id").alias("id"))
        .agg(
            F.avg(pressure_value("systolic_pressure_value")).alias("fresh_avg_systolic"),
            F.avg(pressure_value("diastolic_pressure_value")).alias("fresh_avg_diastolic"),
            F.count_if(F.col("ingestion_date") > F.col("gold_refreshed")).alias("readings_since_refresh"),
            F.max("gold_refreshed").alias("gold_refreshed"),
        )
        .join(patients.select("id"), "id", "left_semi")
    )
    stored = gold.select(
        "id",
        F.col("avg_systolic_pressure").alias("stored_avg_systolic"),
        F.col("avg_diastolic_pressure").alias("stored_avg_diastolic"),
        F.lit(True).alias("_in_gold"),
    )

    def differs(a: str, b: str) -> Column:
        x, y = F.col(a), F.col(b)
        far = F.abs(x - y) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(y))
        return F.when(x.isNull() | y.isNull(), ~x.eqNullSafe(y)).otherwise(far)

    joined = fresh.join(stored, "id", "left").withColumn("missing_from_gold", F.col("_in_gold").isNull())
    stale = (
        F.col("missing_from_gold")
        | (F.col("readings_since_refresh") > 0)
        | differs("stored_avg_systolic", "fresh_avg_systolic")
        | differs("stored_avg_diastolic", "fresh_avg_diastolic")
    )
    return joined.where(stale).select(
        "id",
        "missing_from_gold",
        "gold_refreshed",
        "readings_since_refresh",
        "stored_avg_systolic",
        "fresh_avg_systolic",
        "stored_avg_diastolic",
        "fresh_avg_diastolic",
    )

"""Versions of records in order: what came before, what came next, what changed.

One record can hold a large share of all versions, so no version chain is
handled whole by one task: rows are sorted into ranges first, and only the ends
of neighbouring ranges are compared across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.patients import dedupe_by_key, flatten_patient
from vitalake.sources.tables import write_table

RANGE = "_range"


def in_ranges(rows: DataFrame, key: str, order: list[str], folder: str) -> DataFrame:
    """Writes the rows sorted by key and order, with the range that each one fell into."""
    ranged = rows.repartitionByRange(key, *order).withColumn(RANGE, F.spark_partition_id())
    return write_table(ranged, folder)  # written, as ranges may differ when they are computed anew


def with_neighbours(ranged: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Adds ``place`` (from 1 per key) and ``before`` and ``after``, the ``values`` of the rows next to it."""
    within = Window.partitionBy(key, RANGE).orderBy(*order)
    value, position = F.struct(*values), F.struct(*order)
    ends = ranged.groupBy(key, RANGE).agg(
        F.count("*").alias("rows"), F.min_by(value, position).alias("first"), F.max_by(value, position).alias("last")
    )
    ranges = Window.partitionBy(key).orderBy(RANGE)
    ends = ends.select(
        key,
        RANGE,
        "rows",
        F.coalesce(F.sum("rows").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lag("last").over(ranges).alias("range_before"),
        F.lead("first").over(ranges).alias("range_after"),
    )
    local = ranged.withColumns(
        {
            "place": F.row_number().over(within).cast("long"),
            "before": F.lag(value).over(within),
            "after": F.lead(value).over(within),
        }
    )
    return (
        local.join(ends, [key, RANGE])
        .withColumn("before", F.when(F.col("place") == 1, F.col("range_before")).otherwise(F.col("before")))
        .withColumn("after", F.when(F.col("place") == F.col("rows"), F.col("range_after")).otherwise(F.col("after")))
        .withColumn("place", F.col("place") + F.col("earlier"))
        .drop("rows", "earlier", "range_before", "range_after")
    )


def patient_history(patients: DataFrame, valid: DataFrame, folder: str) -> DataFrame:
    """Every state of each patient's record with its period of validity.

    The stored row comes first, then each valid document by landing time.
    States that change nothing are left out. ``folder`` takes the sorted states.
    """
    data = schemas.PATIENT_DATA_COLUMNS
    stored = patients.select(
        "id", F.lit(0).alias("landed"), F.coalesce("update_date", "ingestion_date").alias("valid_from"), *data
    )
    latest = dedupe_by_key(
        valid.withColumn("version_key", F.struct("id", "modification_time")),
        "version_key",
        ["path", "element"],
        ["doc"],
    )
    documents = latest.select(F.col("version_key.modification_time").alias("valid_from"), *flatten_patient("doc"))
    states = stored.unionByName(documents.select("id", F.lit(1).alias("landed"), "valid_from", *data))
    order = ["landed", "valid_from"]
    compared = with_neighbours(in_ranges(states, "id", order, folder), "id", order, data)
    changed = compared.where((F.col("place") == 1) | ~F.col("before").eqNullSafe(F.struct(*data)))
    kept = with_neighbours(changed.drop("place", "before", "after"), "id", order, ["valid_from"])
    return kept.select(
        "id", F.col("place").alias("version"), "valid_from", F.col("after.valid_from").alias("valid_to"), *data
    )


def _changed(columns: list[str]) -> Column:
    """The names of the given columns that differ between the row and the one ``before``."""
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(columns)]
    return F.array_compact(F.array(*names))


def gold_change_history(replaced: DataFrame, current: DataFrame, folder: str) -> DataFrame:
    """Every version of each gold row, from when to when it stood and which columns it changed.

    ``replaced`` may hold copies of a version; ``folder`` takes the sorted versions.
    """
    data = [c for c in schemas.SUMMARY_COLUMNS if c != "id"]
    rest = [c for c in replaced.columns if c not in ("id", "written_time")]
    versions = (
        replaced.groupBy("id", "written_time").agg(F.any_value(F.struct(*rest)).alias("row"))
        .select("id", F.lit(False).alias("is_current"), "written_time", "row.written_by", *[f"row.{c}" for c in data])
    )
    latest = current.select(
        "id",
        F.lit(True).alias("is_current"),
        F.coalesce("update_date", "ingestion_date").alias("written_time"),
        F.lit(None).cast("string").alias("written_by"),
        *data,
    )
    order = ["is_current", "written_time"]
    ranged = in_ranges(versions.unionByName(latest), "id", order, folder)
    return with_neighbours(ranged, "id", order, ["written_time", *data]).select(
        "id",
        F.col("place").alias("version"),
        "written_time",
        F.col("after.written_time").alias("superseded_time"),
        "written_by",
        "is_current",
        "avg_systolic_pressure",
        "avg_diastolic_pressure",
        F.when(F.col("place") > 1, _changed(data)).alias("changed_columns"),
    )

"""Late corrections to single fields of records: winner per (record, field), merge into records, orphans.

A correction names its field by the raw header name (any case, padded, with or without accents); it is matched
by cleaning it like a header. The winner per (record, field) is the latest ``submitted_at``, then the largest
``correction_id``; identical resubmitted rows count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.names import clean_name_col

WINNER_COLUMNS = ("record_id", "column", "correction_id", "new_value", "submitted_at")


def distinct_corrections(corrections: DataFrame) -> DataFrame:
    """One row per correction: a resubmission repeats the whole row under the same ``correction_id``."""
    return corrections.dropDuplicates(["correction_id"])


def clean_column_names(corrections: DataFrame, record_columns: Sequence[str]) -> DataFrame:
    """Distinct raw ``column_name`` spellings with the record column each names (unknown names left out).

    Only the few distinct spellings go through the Python cleaning function; the result joins back to the
    corrections, so Python never touches the correction rows themselves.
    """
    names = corrections.select("column_name").distinct()
    cleaned = names.withColumn("column", clean_name_col("column_name"))
    return cleaned.where(F.col("column").isin(list(record_columns)))


def resolve_corrections(corrections: DataFrame, record_columns: Sequence[str]) -> DataFrame:
    """The winning correction per (record_id, column) and how many other corrections it superseded.

    The winner is a ``max`` over a struct led by (submitted_at, correction_id): with partial
    results per task before the shuffle.
    """
    usable = distinct_corrections(corrections).join(
        clean_column_names(corrections, record_columns), "column_name"
    )
    best = F.max(F.struct("submitted_at", "correction_id", "new_value"))
    return (
        usable.groupBy("record_id", "column")
        .agg(best.alias("w"), (F.count(F.lit(1)) - 1).alias("superseded"))
        .select(
            "record_id",
            "column",
            F.col("w.correction_id").alias("correction_id"),
            F.col("w.new_value").alias("new_value"),
            F.col("w.submitted_at").alias("submitted_at"),
            "superseded",
        )
    )


def apply_corrections(raw: DataFrame, winners: DataFrame, key: str = "id_vinculo") -> DataFrame:
    """Replace corrected fields of raw records with the winning text (NULL kept as NULL).

    Corrections are gathered into one map per record before the join, so the join carries one small row per
    corrected record; records without corrections pass through unchanged and orphan corrections change nothing.
    """
    per_record = winners.groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "new_value"))).alias("__fixes")
    )
    joined = raw.join(per_record, raw[key] == per_record["record_id"], "left").drop("record_id")
    fixes = F.col("__fixes")
    replaced = {
        c: F.when(F.coalesce(F.map_contains_key(fixes, F.lit(c)), F.lit(False)), fixes[c]).otherwise(F.col(c))
        for c in raw.columns
        if c != key and dict(raw.dtypes)[c] == "string"
    }
    return joined.withColumns(replaced).drop("__fixes")


def orphan_corrections(corrections: DataFrame, record_ids: DataFrame, key: str = "id_vinculo") -> DataFrame:
    """Corrections whose record id matches no landed record, one row per correction with its copy count."""
    per_correction = corrections.groupBy("correction_id").agg(
        F.first("record_id").alias("record_id"),
        F.first("column_name").alias("column_name"),
        F.first("submitted_at").alias("submitted_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    ids = record_ids.select(F.col(key).alias("record_id")).distinct()
    return per_correction.join(ids, "record_id", "left_anti").select(
        "correction_id", "record_id", "column_name", "submitted_at", "copies"
    )

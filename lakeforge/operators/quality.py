"""Field-level validation of landed text: which converted fields fail, and per-column missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.config import PAY_COLUMNS
from lakeforge.functions.values import decimal_comma, int_of_text, lenient_int

# Text in the termination month field meaning "not terminated"; it is not a conversion failure.
NOT_APPLICABLE_MONTH = "{ñ cls}"

# Columns the bronze load converts, with the conversion applied to each.
CHECKED_CONVERSIONS = {
    "municipio": int_of_text,
    "motivo_desligamento": int_of_text,
    "mes_desligamento": lenient_int,
    **{c: decimal_comma for c in PAY_COLUMNS},
}


def failed_field(column: str) -> Column:
    """True when the field has text but its converted value is NULL."""
    text = F.col(column)
    failed = text.isNotNull() & CHECKED_CONVERSIONS[column](column).isNull()
    if column == "mes_desligamento":
        failed = failed & (text != F.lit(NOT_APPLICABLE_MONTH))
    return failed


def failed_field_count(columns: Sequence[str] | None = None) -> Column:
    """Number of failing checked fields in a row."""
    cols = list(columns or CHECKED_CONVERSIONS)
    return sum((F.when(failed_field(c), 1).otherwise(0) for c in cols), F.lit(0))


def field_failures(raw: DataFrame, keys: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per failing field: the row keys, ``column_name`` and the unchanged ``raw_value``.

    Each row is checked in place and only failures leave the task, as ``(keys, column, text)`` rows.
    """
    present = [c for c in CHECKED_CONVERSIONS if c in raw.columns]
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), failed_field(c).alias("failed"))
            for c in present
        ]
    )
    return (
        raw.select(*keys, F.inline(entries))
        .where(F.col("failed"))
        .select(*keys, "column_name", "raw_value")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL fields, blank fields (empty or white space only) and their share of all rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
        blank = F.count(F.when(F.col(c).rlike(r"^\s*$"), 1)) if c in string_cols else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b{i}"))
    wide = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"b{i}").alias("blanks"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return wide.select("__rows", rows).select(
        "column_name",
        "position",
        "nulls",
        "blanks",
        F.when(F.col("__rows") > 0, (F.col("nulls") + F.col("blanks")) / F.col("__rows"))
        .otherwise(F.lit(0.0))
        .alias("null_rate"),
    )

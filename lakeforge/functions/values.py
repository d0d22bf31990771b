"""Text-to-value conversions for raw register fields.

Every conversion yields NULL for text it cannot read, whatever the session's ANSI setting, because each one
ends in ``try_cast``. The rules:

* ``int_of_text``: the integer the text denotes (surrounding white space allowed), else NULL.
* ``lenient_int``: the leading integer of ``digits`` or ``digits.digits`` (so ``7.0`` is 7), else NULL.
* ``decimal_comma``: every comma becomes a dot, then the decimal number, else NULL. Thousands separators are
  not understood, so ``1.234,56`` is NULL while `` 1234,5 `` is 1234.5.
* ``code_prefix``: the integer of the first ``n`` characters of a code's text (state from municipality).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEADING_INT = r"^\s*(\d+)(\.\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_of_text(c) -> Column:
    """Integer the text denotes, else NULL (``12``, `` 12 ``, ``+12`` -> 12; ``12.0``, ``abc`` -> NULL)."""
    return _col(c).cast("string").try_cast("int")


def lenient_int(c) -> Column:
    """Leading integer of ``digits`` or ``digits.digits`` with optional surrounding spaces, else NULL."""
    return F.regexp_extract(_col(c).cast("string"), _LEADING_INT, 1).try_cast("int")


def decimal_comma(c) -> Column:
    """Decimal-comma text to double: commas become dots, surrounding spaces are ignored, else NULL.

    Text with letters is no number, also where a cast would take it (``NaN``, ``Infinity``, ``1d``). ``replace`` is
    used rather than ``translate``: the same result at about a third of the cost per value.
    """
    text = _col(c).cast("string")
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(F.lower(text) == F.upper(text), number)


def code_prefix(c, n: int = 2) -> Column:
    """Integer of the first ``n`` characters of the code's text (``355030`` -> 35), else NULL."""
    return F.substring(_col(c).cast("string"), 1, n).try_cast("int")


def with_constant(df: DataFrame, name: str, value, dtype: str) -> DataFrame:
    """Add a typed constant column (``ano = 2020``)."""
    return df.withColumn(name, F.lit(value).cast(dtype))


def parse_decimal_comma(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Convert decimal-comma text columns to doubles in place, in one projection."""
    return df.withColumns({c: decimal_comma(c) for c in cols})


def replace_columns(df: DataFrame, new_columns: Mapping[str, Column], drop: Iterable[str] = ()) -> DataFrame:
    """Append converted columns under new names and drop the originals, in one projection."""
    return df.withColumns(dict(new_columns)).drop(*drop)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Equality filter that coerces the literal to the column's type, so ``Row = '2'`` works on a bigint."""
    dtype = df.schema[col].dataType.simpleString()
    return df.where(F.col(col) == F.lit(value).try_cast(dtype))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))

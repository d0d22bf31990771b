"""Cleaning raw header names into column names.

A raw header such as ``Vl Remun Média (SM)`` becomes ``vl_remun_media_sm``. The steps, in order:

1. spaces and dots become ``_``, then everything is lower-cased;
2. surrounding white space is trimmed;
3. every character that is not a Unicode letter, digit or ``_`` becomes ``_``;
4. leading and trailing ``_`` are stripped;
5. with ``collapse="once"``, ``__`` becomes ``_`` in one left-to-right pass (a run of n becomes ceil(n/2));
6. the name is decomposed (NFKD) and combining marks are dropped.

The result is not always ASCII (``ß`` survives) and a second pass can change it (``a - b`` -> ``a__b`` -> ``a_b``).
Renaming happens by position (``toDF``), so raw names holding dots never go through column resolution.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The cleaning functions run inside Python workers (Arrow-batched UDFs); shipping them by value means executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLLAPSE_MODES = ("once", "none")


def _snake(raw: str) -> str:
    return raw.replace(" ", "_").replace(".", "_").lower()


def _word_chars_only(text: str) -> str:
    return "".join(ch if ch == "_" or ch.isalnum() else "_" for ch in text)


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))


def sanitize_name(name: str, collapse: str = "once") -> str:
    """Steps 2-6 above, on a name that has already been snake-cased."""
    if collapse not in COLLAPSE_MODES:
        raise ValueError(f"collapse must be one of {COLLAPSE_MODES}, got {collapse!r}")
    text = _word_chars_only(name.strip()).strip("_")
    if collapse == "once":
        text = text.replace("__", "_")
    return _strip_marks(text)


def clean_name(raw: str, collapse: str = "once") -> str:
    """The cleaned column name of one raw header name (all six steps)."""
    return sanitize_name(_snake(raw), collapse)


def clean_names(raw_names, collapse: str = "once") -> list[str]:
    """Clean a whole header; raises ValueError when a name cleans to nothing or two names collide."""
    cleaned = [clean_name(r, collapse) for r in raw_names]
    _check_unique(raw_names, cleaned)
    return cleaned


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Spaces and dots in column names become ``_``; names are lower-cased."""
    return df.toDF(*[_snake(c) for c in df.columns])


def sanitize_columns(df: DataFrame, collapse: str = "once") -> DataFrame:
    """Apply the remaining cleaning steps to every column name; fails on empty or colliding names."""
    names = [sanitize_name(c, collapse) for c in df.columns]
    _check_unique(df.columns, names)
    return df.toDF(*names)


def _check_unique(raw_names, cleaned) -> None:
    seen: dict[str, str] = {}
    for raw, name in zip(raw_names, cleaned):
        if not name:
            raise ValueError(f"column {raw!r} cleans to an empty name")
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both clean to {name!r}")
        seen[name] = raw


def _clean_series(values, collapse: str):
    return pd.Series([None if v is None else clean_name(v, collapse) for v in values], dtype=object)


def clean_name_col(c, collapse: str = "once"):
    """Column version of ``clean_name`` (Arrow-batched; used on header and correction names, never per record)."""
    @F.pandas_udf("string")
    def _clean(s: pd.Series) -> pd.Series:
        return _clean_series(s, collapse)

    return _clean(F.col(c) if isinstance(c, str) else c)


def clean_header_col(c, sep: str = ";", collapse: str = "once"):
    """Split a header line on ``sep`` and clean every name; NULL header gives NULL."""
    @F.pandas_udf("array<string>")
    def _clean_header(s: pd.Series) -> pd.Series:
        return pd.Series(
            [None if v is None else [clean_name(x, collapse) for x in v.split(sep)] for v in s], dtype=object
        )

    return _clean_header(F.col(c) if isinstance(c, str) else c)


def nfc_trim_col(c):
    """Unicode NFC form of the text with surrounding white space removed (case and inner spaces kept)."""
    @F.pandas_udf("string")
    def _nfc(s: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else unicodedata.normalize("NFC", v).strip() for v in s], dtype=object)

    return _nfc(F.col(c) if isinstance(c, str) else c)

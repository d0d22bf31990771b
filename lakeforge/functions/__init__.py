"""Column-level helpers: text-to-value conversions and column-name cleaning."""

from lakeforge.functions.names import clean_name, clean_names, sanitize_columns, snake_case_columns
from lakeforge.functions.values import (
    code_prefix,
    decimal_comma,
    filter_equals,
    int_of_text,
    lenient_int,
    parse_decimal_comma,
    replace_columns,
    with_constant,
)

__all__ = [
    "clean_name",
    "clean_names",
    "sanitize_columns",
    "snake_case_columns",
    "code_prefix",
    "decimal_comma",
    "filter_equals",
    "int_of_text",
    "lenient_int",
    "parse_decimal_comma",
    "replace_columns",
    "with_constant",
]

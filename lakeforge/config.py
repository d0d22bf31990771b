"""Frozen settings objects: how landing text is laid out, and what an ingest job does with it."""

from __future__ import annotations

from dataclasses import dataclass

# Charset aliases that older Spark versions accepted but Spark 4 rejects, mapped to their canonical names.
_CHARSET_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1", "utf8": "UTF-8"}


@dataclass(frozen=True)
class Dialect:
    """Layout of a delimited text file: separator, charset and whether the first line is a header.

    Under a pinned schema, columns bind by position and header names are not compared, so a file whose columns
    are reordered is read silently misaligned. ``check_header=True`` makes the reader compare each file's header
    with the schema and fail on a mismatch (names compare without regard to case).
    """

    sep: str = ";"
    encoding: str = "ISO-8859-1"
    header: bool = True
    check_header: bool = False

    @property
    def charset(self) -> str:
        return _CHARSET_ALIASES.get(self.encoding.lower(), self.encoding)

    def reader_options(self) -> dict[str, str]:
        # Whitespace is significant in the raw text (pay fields may be padded), so neither trim option is used,
        # and an empty field reads as NULL.
        return {
            "sep": self.sep,
            "encoding": self.charset,
            "header": str(self.header).lower(),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE",
            "enforceSchema": str(not self.check_header).lower(),
        }


# Monthly pay columns of the employment register, January to November, by cleaned name.
MONTHLY_PAY_COLUMNS = (
    "vl_rem_janeiro_sc",
    "vl_rem_fevereiro_sc",
    "vl_rem_marco_sc",
    "vl_rem_abril_sc",
    "vl_rem_maio_sc",
    "vl_rem_junho_sc",
    "vl_rem_julho_sc",
    "vl_rem_agosto_sc",
    "vl_rem_setembro_sc",
    "vl_rem_outubro_sc",
    "vl_rem_novembro_sc",
)

# All fifteen pay columns in file order: December and mean pay (nominal and in minimum wages), then the months.
PAY_COLUMNS = (
    "vl_remun_dezembro_nom",
    "vl_remun_dezembro_sm",
    "vl_remun_media_nom",
    "vl_remun_media_sm",
) + MONTHLY_PAY_COLUMNS


@dataclass(frozen=True)
class IngestSpec:
    """What a bronze load does: where to read and write, which columns to convert and how to partition.

    ``landing_dir`` (also a list of files) and ``table_dir`` are URIs; the sample file pins the schema for the whole folder.
    ``collapse`` picks the naming variant ("once" merges one level of doubled underscores, "none" keeps them);
    with "none", converted columns whose name only the "once" variant gives are converted under that name and
    appended after the partition keys. ``file_glob`` selects the data files of a folder that also holds others.
    """

    landing_dir: str | list[str]
    table_dir: str
    sample_path: str
    dialect: Dialect = Dialect()
    year: int = 2020
    year_column: str = "ano"
    state_column: str = "uf"
    source_column: str = "file_name"
    code_column: str = "municipio"
    strict_int_columns: tuple[str, ...] = ("municipio", "motivo_desligamento")
    lenient_int_columns: tuple[str, ...] = ("mes_desligamento",)
    pay_columns: tuple[str, ...] = PAY_COLUMNS
    collapse: str = "once"
    file_glob: str | None = None
    fmt: str = "parquet"
    overwrite_mode: str = "static"

    @property
    def partition_by(self) -> tuple[str, str]:
        return (self.year_column, self.state_column)

    @property
    def text_columns(self) -> tuple[str, ...]:
        """Columns read as raw text because the load converts them itself."""
        return self.strict_int_columns + self.lenient_int_columns + self.pay_columns

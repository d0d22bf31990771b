"""Reading the landing tables and small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.records import parse_records
from lakeforge.workspace import run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employment_raw")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with the bronze load's conversions applied (repeats kept)."""
    return parse_records(raw_records(spark, tables_dir))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back, for jobs that pass over it many times."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def strip_ws(c) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def age_band(age: Column) -> Column:
    """1 to 7 for ages up to 17, 24, 29, 39, 49, 64 and over; 0 for NULL."""
    band = F.when(age.isNull(), 0)
    for number, oldest in enumerate((17, 24, 29, 39, 49, 64), start=1):
        band = band.when(age <= oldest, number)
    return band.otherwise(7)


def stack(*entries: Column) -> Column:
    """Turn one wide row into several rows: each entry is a struct, all with the same fields."""
    return F.inline(F.array(*entries))


# DuckDB SQL: the landed rows with the bronze conversions, as a CTE named ``parsed`` (used by the SQL that states results for the tests).
_INT = "TRY_CAST(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN trim({c}) END AS INTEGER)"
_DEC = "TRY_CAST(trim(replace({c}, ',', '.')) AS DOUBLE)"
_PAY = (
    "vl_remun_dezembro_nom", "vl_remun_dezembro_sm", "vl_remun_media_nom", "vl_remun_media_sm",
    "vl_rem_janeiro_sc", "vl_rem_fevereiro_sc", "vl_rem_marco_sc", "vl_rem_abril_sc", "vl_rem_maio_sc",
    "vl_rem_junho_sc", "vl_rem_julho_sc", "vl_rem_agosto_sc", "vl_rem_setembro_sc", "vl_rem_outubro_sc",
    "vl_rem_novembro_sc",
)
_CODES = (
    "mes_admissao", "vinculo_ativo_31_12", "tipo_vinculo", "sexo_trabalhador", "idade", "raca_cor",
    "escolaridade_apos_2005", "qtd_hora_contr", "tamanho_estabelecimento", "ind_trab_intermitente",
)
PARSED_RECORDS_CTE = (
    "parsed AS (SELECT * REPLACE ("
    + ", ".join(
        [_INT.format(c=c) + f" AS {c}" for c in ("municipio", "motivo_desligamento") + _CODES]
        + ["TRY_CAST(regexp_extract(mes_desligamento, '^\\s*([0-9]+)(\\.[0-9]+)?\\s*$', 1) AS INTEGER)"
           " AS mes_desligamento"]
        + [_DEC.format(c=c) + f" AS {c}" for c in _PAY]
    )
    + "), TRY_CAST(substr(municipio, 1, 2) AS INTEGER) AS uf, "
    + _DEC.format(c="tempo_emprego")
    + " AS tenure FROM employment_raw)"
)

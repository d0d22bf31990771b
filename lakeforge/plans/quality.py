"""Delivery quality: per-file scorecards, lineage, late files, missing values, failed fields and headers.

Per-file results aggregate the landed rows by ``source_file`` with map-side partial counts; distinct counts per
file are computed on (file, key) pairs first, so a file holding a third of all rows is spread over many tasks.
The landing file list and the code lists are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.names import clean_header_col, clean_name_col
from lakeforge.operators.quality import failed_field_count, field_failures, null_profile
from lakeforge.operators.records import parse_records
from lakeforge.plans.common import count_if, raw_records, read_table
from lakeforge.workspace import run_dir

# Delivery deadline for the register year's files: 2021-04-30 00:00:00 UTC, as seconds since the epoch.
DELIVERY_DEADLINE_EPOCH = 1619740800

# Landing file that pins the schema: the first (by path) file named like this.
SAMPLE_FILE_PATTERN = r"^emp_norte_.*\.txt\.gz$"


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: NULL and blank fields and the share of rows missing a value."""
    return null_profile(raw_records(spark, tables_dir))


def quarantine_unparseable_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Field values that fail conversion, one row per (file, line, column), written to a quarantine table.

    The load itself is unaffected: failed fields simply convert to NULL there.
    """
    out_dir = out_dir or run_dir(spark, "quarantine_unparseable_fields")
    failures = field_failures(raw_records(spark, tables_dir)).dropDuplicates(["source_file", "line_no", "column_name"])
    failures.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def file_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, repeated lines, failed fields, unknown municipality and reason codes."""
    raw = raw_records(spark, tables_dir)
    parsed = parse_records(raw.withColumn("__failed", failed_field_count()))
    towns = read_table(spark, tables_dir, "municipalities").select(
        F.col("municipality_code").alias("municipio"), F.lit(True).alias("__town")
    )
    reasons = read_table(spark, tables_dir, "termination_reasons").select(
        F.col("reason_code").alias("motivo_desligamento"), F.lit(True).alias("__reason")
    )
    flagged = parsed.join(towns, "municipio", "left").join(
        reasons, "motivo_desligamento", "left"
    )
    town, reason = F.col("municipio"), F.col("motivo_desligamento")
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
        F.sum("__failed").cast("bigint").alias("failed_fields"),
        count_if(town.isNotNull() & F.col("__town").isNull()).alias("unknown_municipality"),
        count_if(reason.isNotNull() & F.col("__reason").isNull()).alias("unknown_reason"),
        count_if(reason.isNull()).alias("missing_reason"),
    )


def file_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines and distinct records delivered, repeated line numbers, landing time, kind."""
    raw = raw_records(spark, tables_dir)
    per_line = raw.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    lines = per_line.groupBy("source_file").agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_lines")
    )
    ids = raw.groupBy("source_file").agg(F.count_distinct("id_vinculo").alias("distinct_records"))
    files = read_table(spark, tables_dir, "landing_files").select(
        F.col("file_path"), "kind", "landed_at"
    )
    per_file = lines.join(ids, "source_file").withColumnRenamed("source_file", "file_path")
    out = files.join(per_file, "file_path", "left")
    return out.select(
        "file_path",
        "kind",
        "landed_at",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
    )


def late_file_report(spark: SparkSession, tables_dir: str, deadline_epoch: int = DELIVERY_DEADLINE_EPOCH) -> DataFrame:
    """Data files landed after the deadline, with whole days late and their line counts."""
    deadline = F.timestamp_seconds(F.lit(deadline_epoch))
    files = (
        read_table(spark, tables_dir, "landing_files")
        .where((F.col("kind") == "data") & (F.col("landed_at") > deadline))
        .select("file_path", "landed_at")
    )
    late_us = F.unix_micros(F.col("landed_at")) - F.lit(deadline_epoch * 1_000_000)
    lines = raw_records(spark, tables_dir).groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return files.join(lines, "file_path", "left").select(
        "file_path",
        "landed_at",
        F.floor(late_us / F.lit(86_400_000_000)).cast("int").alias("days_late"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def _data_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").where(F.col("kind") == "data")


def _check_headers(named: DataFrame) -> None:
    """Fail when a header has an empty or duplicated clean name (checks a handful of rows per file)."""
    bad = (
        named.groupBy("file_path", "clean")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | (F.col("clean") == ""))
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise ValueError(f"header of {row['file_path']} has empty or colliding clean name {row['clean']!r}")


def header_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw header name seen in the data files with its clean name under both naming variants."""
    names = _data_headers(spark, tables_dir).select(
        "file_path", F.explode(F.split("header_line", ";", -1)).alias("raw_name")
    )
    for collapse, suffix in (("once", ""), ("none", "_uncollapsed")):
        _check_headers(names.withColumn("clean", clean_name_col("raw_name", collapse)))
    distinct = names.select("raw_name").distinct()
    return distinct.select(
        "raw_name",
        clean_name_col("raw_name", "once").alias("clean_name"),
        clean_name_col("raw_name", "none").alias("clean_name_uncollapsed"),
    )


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data file's header against the sample file's: same text, same clean names, differing positions."""
    data = _data_headers(spark, tables_dir)
    # The sample header is one line of text; it is read once and used as a literal.
    sample = (
        data.where(F.col("file_name").rlike(SAMPLE_FILE_PATTERN))
        .agg(F.min_by("header_line", "file_path").alias("h"))
        .first()
    )
    if sample is None or sample["h"] is None:
        raise ValueError("no sample data file found to compare headers with")
    ref_header = F.lit(sample["h"])
    mine, ref = F.split("header_line", ";", -1), F.split(ref_header, ";", -1)
    differing = F.aggregate(
        F.zip_with(mine, ref, lambda x, y: F.when(x.eqNullSafe(y), 0).otherwise(1)), F.lit(0), lambda a, v: a + v
    )
    clean_mine = clean_header_col("header_line")
    clean_ref = clean_header_col(ref_header)
    has = F.col("header_line").isNotNull()
    return data.select(
        "file_path",
        F.when(has, F.col("header_line") == ref_header).otherwise(F.lit(False)).alias("same_text"),
        F.when(has, clean_mine == clean_ref).otherwise(F.lit(False)).alias("same_names"),
        F.when(has, differing).cast("int").alias("differing_fields"),
    )


# DuckDB SQL stating what each report above returns, over the landing tables as views (used by the tests).
LATE_FILE_REPORT_SQL = """
SELECT f.file_path, f.landed_at,
       CAST(floor((epoch_us(f.landed_at) - 1619740800000000) / 86400000000) AS INTEGER) AS days_late,
       (SELECT COUNT(*) FROM employment_raw r WHERE r.source_file = f.file_path) AS lines
FROM landing_files f
WHERE f.kind = 'data' AND f.landed_at > TIMESTAMPTZ '2021-04-30 00:00:00+00'
"""

FILE_LINEAGE_SUMMARY_SQL = """
WITH l AS (SELECT source_file, line_no, COUNT(*) AS n FROM employment_raw GROUP BY ALL),
s AS (SELECT source_file, SUM(n) AS lines, SUM(CASE WHEN n > 1 THEN n ELSE 0 END) AS repeated_lines
      FROM l GROUP BY source_file),
d AS (SELECT source_file, COUNT(DISTINCT id_vinculo) AS distinct_records FROM employment_raw GROUP BY source_file)
SELECT f.file_path, f.kind, f.landed_at, COALESCE(s.lines, 0) AS lines,
       COALESCE(d.distinct_records, 0) AS distinct_records, COALESCE(s.repeated_lines, 0) AS repeated_lines
FROM landing_files f LEFT JOIN s ON s.source_file = f.file_path LEFT JOIN d ON d.source_file = f.file_path
"""

# Columns of the landed rows, in table order (for the SQL below).
_RAW_COLUMNS = (
    ("id_vinculo", False), ("municipio", True), ("motivo_desligamento", True), ("mes_desligamento", True),
    ("mes_admissao", True), ("vinculo_ativo_31_12", True), ("tipo_vinculo", True), ("cbo_ocupacao_2002", True),
    ("cnae_2_0_classe", True), ("sexo_trabalhador", True), ("idade", True), ("raca_cor", True),
    ("escolaridade_apos_2005", True), ("qtd_hora_contr", True), ("tempo_emprego", True),
    ("tamanho_estabelecimento", True), ("vl_remun_dezembro_nom", True), ("vl_remun_dezembro_sm", True),
    ("vl_remun_media_nom", True), ("vl_remun_media_sm", True), ("vl_rem_janeiro_sc", True),
    ("vl_rem_fevereiro_sc", True), ("vl_rem_marco_sc", True), ("vl_rem_abril_sc", True), ("vl_rem_maio_sc", True),
    ("vl_rem_junho_sc", True), ("vl_rem_julho_sc", True), ("vl_rem_agosto_sc", True), ("vl_rem_setembro_sc", True),
    ("vl_rem_outubro_sc", True), ("vl_rem_novembro_sc", True), ("ind_trab_intermitente", True),
    ("source_file", True), ("line_no", False),
)

COLUMN_NULL_PROFILE_SQL = "WITH t AS (SELECT COUNT(*) AS n FROM employment_raw)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blanks, " if text else "0 AS blanks, ")
    + f"CASE WHEN (SELECT n FROM t) > 0 THEN (COUNT(*) FILTER (WHERE {c} IS NULL)"
    + (f" + COUNT(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "")
    + ") / (SELECT n FROM t) ELSE 0.0 END AS null_rate FROM employment_raw"
    for i, (c, text) in enumerate(_RAW_COLUMNS, start=1)
)

_CHECKED_SQL = {
    "municipio": "TRY_CAST(CASE WHEN regexp_full_match(municipio, '\\s*[+-]?[0-9]+\\s*') THEN trim(municipio) END AS INTEGER)",
    "motivo_desligamento": "TRY_CAST(CASE WHEN regexp_full_match(motivo_desligamento, '\\s*[+-]?[0-9]+\\s*') "
    "THEN trim(motivo_desligamento) END AS INTEGER)",
    "mes_desligamento": "CASE WHEN mes_desligamento = '{ñ cls}' THEN 0 ELSE TRY_CAST(regexp_extract(mes_desligamento, "
    "'^\\s*([0-9]+)(\\.[0-9]+)?\\s*$', 1) AS INTEGER) END",
    **{c: f"TRY_CAST(trim(replace({c}, ',', '.')) AS DOUBLE)" for c, _ in _RAW_COLUMNS if c.startswith("vl_")},
}

QUARANTINE_UNPARSEABLE_FIELDS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT source_file, line_no, '{c}' AS column_name, {c} AS raw_value FROM employment_raw "
    f"WHERE {c} IS NOT NULL AND ({expr}) IS NULL"
    for c, expr in _CHECKED_SQL.items()
) + "\n)"

FILE_QUALITY_SCORECARD_SQL = """
WITH p AS (
  SELECT source_file, line_no,
         """ + " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND ({expr}) IS NULL THEN 1 ELSE 0 END" for c, expr in _CHECKED_SQL.items()
) + """ AS failed,
         """ + _CHECKED_SQL["municipio"] + """ AS m,
         """ + _CHECKED_SQL["motivo_desligamento"] + """ AS r
  FROM employment_raw)
SELECT source_file, COUNT(*) AS lines, COUNT(*) - COUNT(DISTINCT line_no) AS repeated_lines,
       SUM(failed) AS failed_fields,
       COUNT(*) FILTER (WHERE m IS NOT NULL AND m NOT IN (SELECT municipality_code FROM municipalities))
       AS unknown_municipality,
       COUNT(*) FILTER (WHERE r IS NOT NULL AND r NOT IN (SELECT reason_code FROM termination_reasons))
       AS unknown_reason,
       COUNT(*) FILTER (WHERE r IS NULL) AS missing_reason
FROM p GROUP BY source_file
"""


def _clean_sql(expr: str, collapse: bool = True) -> str:
    """Header-name cleaning in DuckDB SQL (accents stripped last); ``collapse`` merges one level of '__'."""
    spaced = f"trim(lower(replace(replace({expr}, ' ', '_'), '.', '_')))"
    words = f"regexp_replace(regexp_replace({spaced}, '[^\\p{{L}}\\p{{N}}_]', '_', 'g'), '^_+|_+$', '', 'g')"
    merged = f"replace({words}, '__', '_')" if collapse else words
    return f"strip_accents({merged})"


HEADER_NAME_MAP_SQL = f"""
WITH n AS (SELECT DISTINCT unnest(string_split(header_line, ';')) AS raw_name
           FROM landing_files WHERE kind = 'data' AND header_line IS NOT NULL)
SELECT raw_name, {_clean_sql("raw_name")} AS clean_name, {_clean_sql("raw_name", False)} AS clean_name_uncollapsed
FROM n
"""

HEADER_DRIFT_REPORT_SQL = f"""
WITH d AS (SELECT * FROM landing_files WHERE kind = 'data'),
ref AS (SELECT header_line AS h FROM d WHERE regexp_full_match(file_name, 'emp_norte_.*\\.txt\\.gz')
        ORDER BY file_path LIMIT 1),
s AS (SELECT file_path, header_line, string_split(header_line, ';') AS a,
             (SELECT string_split(h, ';') FROM ref) AS b, (SELECT h FROM ref) AS h FROM d)
SELECT file_path,
       COALESCE(header_line = h, false) AS same_text,
       COALESCE(list_transform(a, lambda x: {_clean_sql("x")}) = list_transform(b, lambda x: {_clean_sql("x")}), false)
       AS same_names,
       CAST(CASE WHEN header_line IS NOT NULL THEN
            len(list_filter(range(1, greatest(len(a), len(b)) + 1), lambda i: a[i] IS DISTINCT FROM b[i])) END
            AS INTEGER) AS differing_fields
FROM s
"""

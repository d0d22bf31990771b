"""Record-level jobs: repeats, current row per record, late corrections and the silver table.

Each job that writes takes an output folder; without one it writes a new folder under the session's shared
checkpoint folder (``lakeforge.workspace``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.config import MONTHLY_PAY_COLUMNS
from lakeforge.operators.corrections import apply_corrections, orphan_corrections as find_orphans, resolve_corrections
from lakeforge.functions.values import utc_date
from lakeforge.operators.frequency import preview
from lakeforge.operators.records import (
    content_columns,
    content_digest,
    dedupe_copies,
    latest_declaration,
    parse_records,
)
from lakeforge.operators.tables import register_table, write_partitioned
from lakeforge.plans.common import PARSED_RECORDS_CTE, ratio, raw_records, read_table, strip_ws
from lakeforge.workspace import run_dir

# Raw text columns behind RECORD_VIEW (uf derives from municipio).
RECORD_TEXT = (
    "municipio", "motivo_desligamento", "mes_desligamento", "vl_remun_dezembro_nom", "vl_remun_media_nom",
)

RECORD_VIEW = (
    "id_vinculo",
    "motivo_desligamento",
    "mes_desligamento",
    "municipio",
    "uf",
    "vl_remun_dezembro_nom",
    "vl_remun_media_nom",
)


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids on two or more landing lines: lines, distinct contents, distinct files, conflicting flag.

    Exact copies first collapse map-side in an (id, content digest, file) aggregation, so only a digest per
    line crosses the network; the id-level step then counts distinct contents and files per id.
    """
    raw = raw_records(spark, tables_dir)
    per_copy = raw.groupBy(F.col("id_vinculo"), content_digest(raw).alias("content"), F.col("source_file")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_copy.groupBy("id_vinculo")
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct("content").alias("contents"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("contents") > 1)
    )


def dedupe_landing_copies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct record content with its number of copies, written as a table and read back."""
    out_dir = out_dir or run_dir(spark, "dedupe_landing_copies")
    needed = ["id_vinculo", "municipio", "motivo_desligamento", "mes_desligamento",
              "vl_remun_dezembro_nom", "vl_remun_media_nom"]
    deduped = parse_records(dedupe_copies(raw_records(spark, tables_dir), keep=needed))
    cols = ["id_vinculo", "municipio", "uf", "motivo_desligamento", "mes_desligamento",
            "vl_remun_dezembro_nom", "vl_remun_media_nom", "copies"]
    deduped.select(*cols).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def latest_declaration_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record id: the declaration in the latest-landed file, then the highest line."""
    latest = latest_declaration(
        raw_records(spark, tables_dir), read_table(spark, tables_dir, "landing_files"), keep=list(RECORD_TEXT)
    )
    return parse_records(latest).select(*RECORD_VIEW)


def _winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_records(spark, tables_dir)
    return resolve_corrections(read_table(spark, tables_dir, "employment_corrections"), content_columns(raw))


def corrections_latest_per_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning correction per (record, field) with the number of corrections it superseded."""
    return _winners(spark, tables_dir)


def orphan_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that refer to no landed record, for return to their senders."""
    return find_orphans(read_table(spark, tables_dir, "employment_corrections"), raw_records(spark, tables_dir))


def upsert_late_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the winning corrections into every landed row and write the merged table in place of the old one.

    The merge is recomputed from the landed rows and all corrections, so rerunning it with the same
    corrections writes the same table. Orphan corrections are written beside it as a report.
    """
    out_dir = out_dir or run_dir(spark, "upsert_late_corrections")
    raw = raw_records(spark, tables_dir)
    merged = parse_records(apply_corrections(raw, _winners(spark, tables_dir)))
    merged.write.mode("overwrite").parquet(f"{out_dir}/records")
    find_orphans(read_table(spark, tables_dir, "employment_corrections"), raw).write.mode("overwrite").parquet(
        f"{out_dir}/orphan_corrections"
    )
    cols = list(RECORD_VIEW) + ["vinculo_ativo_31_12", "idade"]
    return spark.read.parquet(f"{out_dir}/records").select(*cols)


def publish_silver_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table_name: str = "silver_employment_records"
) -> DataFrame:
    """The silver table: latest declaration per record with late corrections applied, by year and state."""
    out_dir = out_dir or run_dir(spark, "publish_silver_records")
    # Only the published fields travel through the choice of declaration; corrections to other fields cannot
    # change the published row, so only corrections of these fields are merged.
    latest = latest_declaration(
        raw_records(spark, tables_dir), read_table(spark, tables_dir, "landing_files"), keep=list(RECORD_TEXT)
    )
    winners = resolve_corrections(read_table(spark, tables_dir, "employment_corrections"), RECORD_TEXT)
    current = parse_records(apply_corrections(latest, winners))
    silver = current.select(*RECORD_VIEW, F.lit(2020).cast("int").alias("ano"))
    write_partitioned(silver, out_dir, ["ano", "uf"])
    register_table(spark, table_name, out_dir, ["ano", "uf"])
    return spark.table(table_name).select(*RECORD_VIEW, "ano")


def preview_rows(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The ``rows`` cleaned records with the smallest ids, ascending (a distributed top-k, not a full sort)."""
    recs = parse_records(raw_records(spark, tables_dir))
    cols = ["id_vinculo", "municipio", "uf", "motivo_desligamento", "mes_desligamento", "vl_remun_media_nom"]
    return preview(recs.select(*cols), rows, [F.col("id_vinculo").asc()])


def approx_distinct_records(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct record ids, for a quick duplicate rate."""
    out = raw_records(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id_vinculo", rsd).alias("distinct_ids_estimate")
    )
    return out.withColumn("duplicate_rate_estimate", 1 - ratio(F.col("distinct_ids_estimate"), F.col("rows")))


def approx_distinct_occupations_by_state(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct occupation codes per state (fixed-size sketch per state)."""
    recs = parse_records(raw_records(spark, tables_dir))
    return (
        recs.where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(F.approx_count_distinct(strip_ws("cbo_ocupacao_2002"), rsd).alias("distinct_occupations_estimate"))
    )


# DuckDB SQL stating what the jobs above return, over the landing tables as views (used by the tests).
_CONTENT_SQL = "id_vinculo, " + ", ".join(
    [
        "municipio", "motivo_desligamento", "mes_desligamento", "mes_admissao", "vinculo_ativo_31_12",
        "tipo_vinculo", "cbo_ocupacao_2002", "cnae_2_0_classe", "sexo_trabalhador", "idade", "raca_cor",
        "escolaridade_apos_2005", "qtd_hora_contr", "tempo_emprego", "tamanho_estabelecimento",
        "vl_remun_dezembro_nom", "vl_remun_dezembro_sm", "vl_remun_media_nom", "vl_remun_media_sm",
        "vl_rem_janeiro_sc", "vl_rem_fevereiro_sc", "vl_rem_marco_sc", "vl_rem_abril_sc", "vl_rem_maio_sc",
        "vl_rem_junho_sc", "vl_rem_julho_sc", "vl_rem_agosto_sc", "vl_rem_setembro_sc", "vl_rem_outubro_sc",
        "vl_rem_novembro_sc", "ind_trab_intermitente",
    ]
)

DUPLICATE_RECORD_REPORT_SQL = f"""
WITH c AS (SELECT id_vinculo, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files FROM employment_raw
           GROUP BY id_vinculo HAVING COUNT(*) >= 2),
d AS (SELECT id_vinculo, COUNT(*) AS contents FROM (SELECT DISTINCT {_CONTENT_SQL} FROM employment_raw)
      GROUP BY id_vinculo)
SELECT c.id_vinculo, rows, contents, files, contents > 1 AS conflicting FROM c JOIN d USING (id_vinculo)
"""

ORPHAN_CORRECTIONS_SQL = """
SELECT correction_id, ANY_VALUE(record_id) AS record_id, ANY_VALUE(column_name) AS column_name,
       ANY_VALUE(submitted_at) AS submitted_at, COUNT(*) AS copies
FROM employment_corrections
WHERE record_id NOT IN (SELECT id_vinculo FROM employment_raw)
GROUP BY correction_id
"""

APPROX_DISTINCT_RECORDS_EXACT_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT id_vinculo) AS distinct_ids FROM employment_raw
"""


def correction_channel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections per channel and month of submission: distinct corrections, resubmitted copies, and how many
    lost to a later correction of the same record and field."""
    corrections = read_table(spark, tables_dir, "employment_corrections")
    raw = raw_records(spark, tables_dir)
    winners = resolve_corrections(corrections, content_columns(raw)).select(
        "correction_id", F.lit(True).alias("won")
    )
    per_correction = corrections.groupBy("correction_id", "channel", "submitted_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    month = F.date_format(utc_date("submitted_at"), "yyyy-MM")
    return (
        per_correction.join(winners, "correction_id", "left")
        .groupBy("channel", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("corrections"),
            (F.sum("copies") - F.count(F.lit(1))).alias("resubmitted_copies"),
            F.count(F.when(F.col("won").isNull(), 1)).alias("superseded_or_unmatched"),
        )
    )

_PARSED_VIEW_SQL = (
    "id_vinculo, "
    "TRY_CAST(CASE WHEN regexp_full_match(municipio, '\\s*[+-]?[0-9]+\\s*') THEN trim(municipio) END AS INTEGER) "
    "AS municipio, TRY_CAST(substr(municipio, 1, 2) AS INTEGER) AS uf, "
    "TRY_CAST(CASE WHEN regexp_full_match(motivo_desligamento, '\\s*[+-]?[0-9]+\\s*') THEN trim(motivo_desligamento) "
    "END AS INTEGER) AS motivo_desligamento, "
    "TRY_CAST(regexp_extract(mes_desligamento, '^\\s*([0-9]+)(\\.[0-9]+)?\\s*$', 1) AS INTEGER) AS mes_desligamento, "
    "TRY_CAST(trim(replace(vl_remun_dezembro_nom, ',', '.')) AS DOUBLE) AS vl_remun_dezembro_nom, "
    "TRY_CAST(trim(replace(vl_remun_media_nom, ',', '.')) AS DOUBLE) AS vl_remun_media_nom"
)

DEDUPE_LANDING_COPIES_SQL = f"""
SELECT {_PARSED_VIEW_SQL}, copies
FROM (SELECT {_CONTENT_SQL}, COUNT(*) AS copies FROM employment_raw GROUP BY ALL)
"""

LATEST_DECLARATION_PER_RECORD_SQL = f"""
WITH ranked AS (
  SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.id_vinculo
                                 ORDER BY f.landed_at DESC NULLS LAST, r.line_no DESC) AS k
  FROM employment_raw r LEFT JOIN landing_files f ON r.source_file = f.file_path)
SELECT id_vinculo, motivo_desligamento, mes_desligamento, municipio, uf, vl_remun_dezembro_nom, vl_remun_media_nom
FROM (SELECT {_PARSED_VIEW_SQL} FROM ranked WHERE k = 1)
"""

# Header-style cleaning of a correction's column name, in DuckDB (accents stripped last).
_CLEAN_COLUMN_SQL = (
    "strip_accents(replace(regexp_replace(regexp_replace(trim(lower(replace(replace(column_name, ' ', '_'), "
    "'.', '_'))), '[^\\p{L}\\p{N}_]', '_', 'g'), '^_+|_+$', '', 'g'), '__', '_'))"
)

CORRECTIONS_LATEST_PER_FIELD_SQL = f"""
WITH c AS (SELECT DISTINCT ON (correction_id) * FROM employment_corrections),
named AS (SELECT record_id, {_CLEAN_COLUMN_SQL} AS "column", correction_id, new_value, submitted_at FROM c),
usable AS (SELECT * FROM named WHERE "column" IN ({", ".join(f"'{c}'" for c in _CONTENT_SQL.split(", "))})),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id, "column"
                                        ORDER BY submitted_at DESC, correction_id DESC) AS k,
                  COUNT(*) OVER (PARTITION BY record_id, "column") - 1 AS superseded
           FROM usable)
SELECT record_id, "column", correction_id, new_value, submitted_at, superseded FROM ranked WHERE k = 1
"""

_MERGED_FIELDS = ("motivo_desligamento", "mes_desligamento", "municipio", "vl_remun_dezembro_nom",
                  "vl_remun_media_nom", "vinculo_ativo_31_12", "idade")


def _fixes_sql(fields=_MERGED_FIELDS) -> str:
    return (
        "fixes AS (SELECT record_id, "
        + ", ".join(
            f"BOOL_OR(\"column\" = '{c}') AS has_{c}, ANY_VALUE(new_value) FILTER (WHERE \"column\" = '{c}') AS new_{c}"
            for c in fields
        )
        + f" FROM ({CORRECTIONS_LATEST_PER_FIELD_SQL}) GROUP BY record_id)"
    )


_FIXES_SQL = _fixes_sql()


def _merged_sql(source: str, fields=_MERGED_FIELDS) -> str:
    fields = ", ".join(f"CASE WHEN f.has_{c} THEN f.new_{c} ELSE s.{c} END AS {c}" for c in fields)
    return f"merged AS (SELECT s.id_vinculo, {fields} FROM {source} s LEFT JOIN fixes f ON s.id_vinculo = f.record_id)"


UPSERT_LATE_CORRECTIONS_SQL = f"""
WITH {_FIXES_SQL},
{_merged_sql("employment_raw")}
SELECT id_vinculo, motivo_desligamento, mes_desligamento, municipio, uf, vl_remun_dezembro_nom, vl_remun_media_nom,
       TRY_CAST(CASE WHEN regexp_full_match(vinculo_ativo_31_12, '\\s*[+-]?[0-9]+\\s*') THEN trim(vinculo_ativo_31_12)
                END AS INTEGER) AS vinculo_ativo_31_12,
       TRY_CAST(CASE WHEN regexp_full_match(idade, '\\s*[+-]?[0-9]+\\s*') THEN trim(idade) END AS INTEGER) AS idade
FROM (SELECT {_PARSED_VIEW_SQL}, vinculo_ativo_31_12, idade FROM merged)
"""

PUBLISH_SILVER_RECORDS_SQL = f"""
WITH {_FIXES_SQL},
latest AS (
  SELECT * FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.id_vinculo
                                   ORDER BY f.landed_at DESC NULLS LAST, r.line_no DESC) AS k
    FROM employment_raw r LEFT JOIN landing_files f ON r.source_file = f.file_path) WHERE k = 1),
{_merged_sql("latest")}
SELECT id_vinculo, motivo_desligamento, mes_desligamento, municipio, uf, vl_remun_dezembro_nom, vl_remun_media_nom,
       2020 AS ano
FROM (SELECT {_PARSED_VIEW_SQL} FROM merged)
"""

_PAY_BY_MONTH = (*MONTHLY_PAY_COLUMNS, "vl_remun_dezembro_nom")  # January to December


def contradictory_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records whose fields contradict each other after all corrections, one row per record and broken ``rule``.

    The latest declaration of each record is judged. Only the fields that the rules read travel through the choice of
    declaration and the corrections. A missing value breaks a rule only where the rule asks for it.
    """
    out_dir = out_dir or run_dir(spark, "contradictory_records")
    fields = ["motivo_desligamento", "mes_desligamento", "mes_admissao", "vinculo_ativo_31_12", *_PAY_BY_MONTH]
    latest = latest_declaration(raw_records(spark, tables_dir), read_table(spark, tables_dir, "landing_files"),
                                keep=["source_file", *fields])
    winners = resolve_corrections(read_table(spark, tables_dir, "employment_corrections"), fields)
    current = parse_records(apply_corrections(latest.drop("source_file", "line_no"), winners))
    reason, left, hired, active = (F.col(c) for c in fields[:4])
    outside = [(F.col(pay) > 0) & (F.coalesce(hired > month, F.lit(False)) | F.coalesce(left < month, F.lit(False)))
               for month, pay in enumerate(_PAY_BY_MONTH, start=1)]
    rules = {
        "active_but_ended": (reason != 0) & (active == 1),
        "inactive_but_not_ended": (reason == 0) & (active == 0),
        "ended_without_month": (reason != 0) & left.isNull(),
        "month_without_end": (reason == 0) & left.isNotNull(),
        "ended_before_hired": left < hired,
        "paid_outside_employment": reduce(or_, (F.coalesce(broken, F.lit(False)) for broken in outside)),
    }
    broken = F.array_compact(F.array(*(F.when(condition, F.lit(rule)) for rule, condition in rules.items())))
    current.select("id_vinculo", F.explode(broken).alias("rule")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


_RULE_FIELDS = [c for c in _CONTENT_SQL.split(", ") if c != "id_vinculo"]

CONTRADICTORY_RECORDS_SQL = f"""
WITH {_fixes_sql(_RULE_FIELDS)},
latest AS (
  SELECT r.* FROM employment_raw r LEFT JOIN landing_files f ON r.source_file = f.file_path
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.id_vinculo ORDER BY f.landed_at DESC NULLS LAST, r.line_no DESC, source_file DESC) = 1),
{_merged_sql("latest", _RULE_FIELDS)},
{PARSED_RECORDS_CTE.replace("FROM employment_raw", "FROM merged")}
SELECT id_vinculo, 'active_but_ended' AS rule FROM parsed WHERE motivo_desligamento <> 0 AND vinculo_ativo_31_12 = 1
UNION ALL SELECT id_vinculo, 'inactive_but_not_ended' FROM parsed WHERE motivo_desligamento = 0 AND vinculo_ativo_31_12 = 0
UNION ALL SELECT id_vinculo, 'ended_without_month' FROM parsed WHERE motivo_desligamento <> 0 AND mes_desligamento IS NULL
UNION ALL SELECT id_vinculo, 'month_without_end' FROM parsed WHERE motivo_desligamento = 0 AND mes_desligamento IS NOT NULL
UNION ALL SELECT id_vinculo, 'ended_before_hired' FROM parsed WHERE mes_desligamento < mes_admissao
UNION ALL SELECT id_vinculo, 'paid_outside_employment' FROM parsed
WHERE {" OR ".join(f"({pay} > 0 AND ({m} < mes_admissao OR {m} > mes_desligamento))" for m, pay in enumerate(_PAY_BY_MONTH, start=1))}
"""

CORRECTION_CHANNEL_PROFILE_SQL = f"""
WITH w AS (SELECT correction_id FROM ({CORRECTIONS_LATEST_PER_FIELD_SQL})),
per AS (SELECT correction_id, channel, submitted_at, COUNT(*) AS copies FROM employment_corrections GROUP BY ALL)
SELECT channel, strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, COUNT(*) AS corrections,
       SUM(copies) - COUNT(*) AS resubmitted_copies,
       COUNT(*) FILTER (WHERE correction_id NOT IN (SELECT correction_id FROM w)) AS superseded_or_unmatched
FROM per GROUP BY 1, 2
"""

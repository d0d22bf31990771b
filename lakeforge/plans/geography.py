"""States and municipalities: turnover, headcount, rankings and the municipality code list checks.

The hot municipality (about a tenth of all rows) and the hot state (about a third) only ever meet hash
aggregations, which combine partial counts per task before the shuffle. Joins with the code list happen after
aggregation, on one row per municipality, and the code list (5,570 rows, fixed) is broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.names import nfc_trim_col
from lakeforge.operators.frequency import top_k
from lakeforge.operators.records import is_terminated
from lakeforge.plans.common import PARSED_RECORDS_CTE, count_if, ratio, raw_records, read_table, records, stack, strip_ws
from lakeforge.workspace import run_dir


def _municipality_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "municipalities").select(
        F.col("municipality_code").alias("municipio"),
        nfc_trim_col("name").alias("name"),
        "state_abbr",
        "region",
    )


def turnover_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state (NULL state included): records, terminations, active on 31 December, termination rate."""
    return (
        records(spark, tables_dir)
        .groupBy("uf")
        .agg(
            F.count(F.lit(1)).alias("records"),
            count_if(is_terminated()).alias("terminated"),
            count_if(F.col("vinculo_ativo_31_12") == 1).alias("active_dec31"),
        )
        .withColumn("termination_rate", ratio(F.col("terminated"), F.col("records")))
    )


def records_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, terminations and distinct municipalities per macro-region; NULL region for unlisted codes."""
    per_code = (
        records(spark, tables_dir)
        .groupBy("municipio")
        .agg(F.count(F.lit(1)).alias("records"), count_if(is_terminated()).alias("terminated"))
    )
    codes = read_table(spark, tables_dir, "municipalities").select(
        F.col("municipality_code").alias("municipio"), "region"
    )
    joined = per_code.join(codes, "municipio", "left")
    return joined.groupBy("region").agg(
        F.sum("records").alias("records"),
        F.sum("terminated").alias("terminated"),
        F.count_distinct(F.when(F.col("region").isNotNull(), F.col("municipio"))).alias("municipalities"),
    )


def active_december_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationships active on 31 December per municipality, with its listed name and state."""
    active = (
        records(spark, tables_dir)
        .where((F.col("vinculo_ativo_31_12") == 1) & F.col("municipio").isNotNull())
        .groupBy("municipio")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    names = _municipality_names(spark, tables_dir).select("municipio", "name", "state_abbr")
    return active.join(names, "municipio", "left").select("municipio", "name", "state_abbr", "active")


def heavy_hitter_municipalities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` municipalities with most records and their share of all rows (NULL municipality only counts)."""
    recs = records(spark, tables_dir).select("municipio")
    total = recs.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = recs.where(F.col("municipio").isNotNull()).groupBy("municipio").agg(F.count(F.lit(1)).alias("records"))
    top = top_k(counts, [F.col("records").desc(), F.col("municipio").asc()], k, "position")
    return top.select("position", "municipio", "records", (F.col("records") / total).alias("share"))


def state_employment_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by records (ties share a rank) with their share of all rows, NULL state in the total only."""
    per_state = records(spark, tables_dir).groupBy("uf").agg(F.count(F.lit(1)).alias("records"))
    total = per_state.agg(F.sum("records").cast("double")).scalar()
    # uf is the integer of two characters, so at most about a hundred rows reach this window.
    w = Window.orderBy(F.col("records").desc())
    return (
        per_state.where(F.col("uf").isNotNull())
        .select("uf", "records", (F.col("records") / total).alias("share"), F.rank().over(w).alias("rank"))
    )


def municipality_turnover_ranking(
    spark: SparkSession, tables_dir: str, min_records: int = 200, k: int = 10
) -> DataFrame:
    """Municipalities with the highest termination rate among those with at least ``min_records`` rows."""
    per_code = (
        records(spark, tables_dir)
        .where(F.col("municipio").isNotNull())
        .groupBy("municipio")
        .agg(F.count(F.lit(1)).alias("records"), count_if(is_terminated()).alias("terminated"))
        .where(F.col("records") >= min_records)
        .withColumn("rate", F.col("terminated") / F.col("records"))
    )
    order = [F.col("rate").desc(), F.col("records").desc(), F.col("municipio").asc()]
    top = top_k(per_code, order, k, "position")
    names = _municipality_names(spark, tables_dir).select("municipio", "name")
    return top.join(names, "municipio", "left").select(
        "position", "municipio", "name", "records", "terminated", "rate"
    )


def unmatched_municipality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes (raw text) that are not integers or not in the code list, with row counts."""
    per_text = (
        raw_records(spark, tables_dir)
        .where(F.col("municipio").isNotNull())
        .groupBy(F.col("municipio").alias("raw_code"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("municipio", F.col("raw_code").try_cast("int"))
    )
    listed = read_table(spark, tables_dir, "municipalities")
    codes = listed.select(F.col("municipality_code").alias("municipio"))
    unmatched = per_text.join(codes, "municipio", "left_anti")
    states = listed.select(F.col("state_code").cast("string").alias("state_text")).distinct()
    flagged = unmatched.join(
        states.withColumn("state_listed", F.lit(True)),
        F.substring("raw_code", 1, 2) == F.col("state_text"),
        "left",
    )
    return flagged.select(
        "raw_code", "municipio", F.coalesce("state_listed", F.lit(False)).alias("state_listed"), "rows"
    )


def monthly_headcount_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationships in force at the end of each month, per state, in one aggregation pass."""
    hired, reason, ended = F.col("mes_admissao"), F.col("motivo_desligamento"), F.col("mes_desligamento")
    kept = records(spark, tables_dir).where(F.col("uf").isNotNull() & hired.isNotNull())

    def in_force(m: int):
        return (hired <= m) & ((reason == 0) | ended.isNull() | (ended > m))

    wide = kept.groupBy("uf").agg(*[count_if(in_force(m)).alias(f"h{m}") for m in range(1, 13)])
    return wide.select(
        "uf", stack(*[F.struct(F.lit(m).alias("month"), F.col(f"h{m}").alias("headcount")) for m in range(1, 13)])
    )


# DuckDB SQL stating what each report above returns, over the landing tables as views (used by the tests).
TURNOVER_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT uf, COUNT(*) AS records, COUNT(*) FILTER (WHERE motivo_desligamento <> 0) AS terminated,
       COUNT(*) FILTER (WHERE vinculo_ativo_31_12 = 1) AS active_dec31,
       (COUNT(*) FILTER (WHERE motivo_desligamento <> 0)) / COUNT(*) AS termination_rate
FROM parsed GROUP BY uf
"""

RECORDS_BY_REGION_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT m.region, COUNT(*) AS records, COUNT(*) FILTER (WHERE p.motivo_desligamento <> 0) AS terminated,
       COUNT(DISTINCT m.municipality_code) AS municipalities
FROM parsed p LEFT JOIN municipalities m ON p.municipio = m.municipality_code
GROUP BY m.region
"""

HEAVY_HITTER_MUNICIPALITIES_SQL = f"""
WITH {PARSED_RECORDS_CTE},
c AS (SELECT municipio, COUNT(*) AS records FROM parsed WHERE municipio IS NOT NULL GROUP BY municipio)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY records DESC, municipio) AS INTEGER) AS position, municipio, records,
       records / (SELECT COUNT(*) FROM employment_raw) AS share
FROM c ORDER BY records DESC, municipio LIMIT 20
"""

STATE_EMPLOYMENT_RANK_SQL = f"""
WITH {PARSED_RECORDS_CTE},
c AS (SELECT uf, COUNT(*) AS records FROM parsed GROUP BY uf)
SELECT uf, records, records / (SELECT COUNT(*) FROM employment_raw) AS share,
       CAST(RANK() OVER (ORDER BY records DESC) AS INTEGER) AS rank
FROM c WHERE uf IS NOT NULL
"""

ACTIVE_DECEMBER_BY_MUNICIPALITY_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT p.municipio, trim(nfc_normalize(m.name)) AS name, m.state_abbr, COUNT(*) AS active
FROM parsed p LEFT JOIN municipalities m ON p.municipio = m.municipality_code
WHERE p.vinculo_ativo_31_12 = 1 AND p.municipio IS NOT NULL
GROUP BY ALL
"""

MUNICIPALITY_TURNOVER_RANKING_SQL = f"""
WITH {PARSED_RECORDS_CTE},
c AS (SELECT municipio, COUNT(*) AS records, COUNT(*) FILTER (WHERE motivo_desligamento <> 0) AS terminated
      FROM parsed WHERE municipio IS NOT NULL GROUP BY municipio HAVING COUNT(*) >= 200),
r AS (SELECT *, terminated / records AS rate FROM c)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate DESC, records DESC, r.municipio) AS INTEGER) AS position,
       r.municipio, trim(nfc_normalize(m.name)) AS name, records, terminated, rate
FROM r LEFT JOIN municipalities m ON r.municipio = m.municipality_code
ORDER BY rate DESC, records DESC, r.municipio LIMIT 10
"""

UNMATCHED_MUNICIPALITY_CODES_SQL = """
WITH c AS (SELECT municipio AS raw_code, COUNT(*) AS rows FROM employment_raw
           WHERE municipio IS NOT NULL GROUP BY municipio),
p AS (SELECT raw_code, rows,
             TRY_CAST(CASE WHEN regexp_full_match(raw_code, '\\s*[+-]?[0-9]+\\s*') THEN trim(raw_code) END AS INTEGER)
             AS municipio
      FROM c)
SELECT raw_code, municipio,
       substr(raw_code, 1, 2) IN (SELECT CAST(state_code AS VARCHAR) FROM municipalities) AS state_listed, rows
FROM p WHERE municipio IS NULL OR municipio NOT IN (SELECT municipality_code FROM municipalities)
"""

MONTHLY_HEADCOUNT_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE},
k AS (SELECT * FROM parsed WHERE uf IS NOT NULL AND mes_admissao IS NOT NULL)
SELECT s.uf, m.month,
       COUNT(k.uf) AS headcount
FROM (SELECT DISTINCT uf FROM k) s CROSS JOIN range(1, 13) AS m(month)
LEFT JOIN k ON k.uf = s.uf AND k.mes_admissao <= m.month
           AND (k.motivo_desligamento = 0 OR k.mes_desligamento IS NULL OR k.mes_desligamento > m.month)
GROUP BY s.uf, m.month
"""


def intermittent_work_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: records, intermittent relationships, their share and mean monthly pay of those paid."""
    pay, flag = F.col("vl_remun_media_nom"), F.col("ind_trab_intermitente") == 1
    return (
        records(spark, tables_dir)
        .where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(
            F.count(F.lit(1)).alias("records"),
            count_if(flag).alias("intermittent"),
            F.avg(F.when(flag & (pay > 0), pay)).alias("mean_pay_intermittent"),
            F.avg(F.when(~flag & (pay > 0), pay)).alias("mean_pay_other"),
        )
        .withColumn("intermittent_share", F.col("intermittent") / F.col("records"))
    )


INTERMITTENT_WORK_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT uf, COUNT(*) AS records, COUNT(*) FILTER (WHERE ind_trab_intermitente = 1) AS intermittent,
       AVG(vl_remun_media_nom) FILTER (WHERE ind_trab_intermitente = 1 AND vl_remun_media_nom > 0)
       AS mean_pay_intermittent,
       AVG(vl_remun_media_nom) FILTER (WHERE NOT (ind_trab_intermitente = 1) AND vl_remun_media_nom > 0)
       AS mean_pay_other,
       (COUNT(*) FILTER (WHERE ind_trab_intermitente = 1)) / COUNT(*) AS intermittent_share
FROM parsed WHERE uf IS NOT NULL GROUP BY uf
"""


SUMMARY_LEVELS = {0: "uf_division", 1: "uf", 2: "division", 3: "total"}  # by GROUPING_ID(uf, division)


def activity_state_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employment, turnover and pay by economic activity and state with all subtotals, written as a table.

    Records are summed once, by state and division; the subtotals add up those few sums. ``level`` names what a row is
    split by, so a group of records without a state or division is told from a subtotal.
    """
    out_dir = out_dir or run_dir(spark, "activity_state_cube")
    pay = F.col("vl_remun_media_nom")
    sums = (
        records(spark, tables_dir)
        .withColumn("division", F.nullif(F.left(strip_ws("cnae_2_0_classe"), F.lit(2)), F.lit("")))
        .groupBy("uf", "division")
        .agg(F.count("*").alias("records"), count_if(is_terminated()).alias("terminated"),
             F.coalesce(F.sum("vl_remun_dezembro_nom"), F.lit(0.0)).alias("december_pay"),
             F.sum(F.when(pay > 0, pay)).alias("pay"), count_if(pay > 0).alias("paid"))
    )
    level = F.element_at(F.create_map(*(F.lit(v) for item in SUMMARY_LEVELS.items() for v in item)), F.grouping_id().cast("int"))
    cube = sums.cube("uf", "division").agg(
        level.alias("level"), *(F.sum(c).alias(c) for c in ("records", "terminated", "december_pay", "pay", "paid")))
    cube.where("records > 0").select(
        "level", "uf", "division", "records", "terminated", "december_pay", ratio(F.col("pay"), F.col("paid")).alias("mean_pay")
    ).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


ACTIVITY_STATE_CUBE_SQL = f"""
WITH {PARSED_RECORDS_CTE},
p AS (SELECT *, nullif(left(regexp_replace(cnae_2_0_classe, '^\\s+|\\s+$', '', 'g'), 2), '') AS division FROM parsed)
SELECT CASE GROUPING_ID(uf, division) WHEN 0 THEN 'uf_division' WHEN 1 THEN 'uf' WHEN 2 THEN 'division' ELSE 'total' END AS level,
       uf, division, COUNT(*) AS records, COUNT(*) FILTER (WHERE motivo_desligamento <> 0) AS terminated,
       COALESCE(SUM(vl_remun_dezembro_nom), 0) AS december_pay, AVG(vl_remun_media_nom) FILTER (WHERE vl_remun_media_nom > 0) AS mean_pay
FROM p GROUP BY CUBE (uf, division) HAVING COUNT(*) > 0
"""

"""Termination reasons: counts, rankings, the business question and cross-tables.

All counting is one hash aggregation over the landed rows (partial counts on the map side, so a dominant reason
such as 0 never piles up in one task); ranking then runs on one row per reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.frequency import (
    BUSINESS_QUESTION_SQL,
    frequency_order,
    nth_most_frequent,
    query_view,
    rank_rows,
    top_k,
    value_counts,
)
from lakeforge.operators.records import is_terminated, latest_declaration, parse_records
from lakeforge.plans.common import PARSED_RECORDS_CTE, count_if, ratio, read_table, records, stack, strip_ws

REASON = "motivo_desligamento"


def termination_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per termination reason (NULL is a group): all rows, and rows with a reason."""
    return value_counts(records(spark, tables_dir), REASON)


def termination_reason_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reason numbered by frequency: non-NULL count descending, then reason, NULL group last."""
    counts = value_counts(records(spark, tables_dir), REASON)
    ranked = rank_rows(counts, frequency_order(REASON), "position")
    return ranked.select("position", REASON, F.col("rows").alias("total"))


def top_termination_reasons(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reasons in ranking order."""
    counts = value_counts(records(spark, tables_dir), REASON)
    top = top_k(counts, frequency_order(REASON), k, "position")
    return top.select(F.col("position").cast("bigint"), REASON, F.col("rows").alias("total")).orderBy("position")


def second_most_frequent_termination_reason(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The business question: the n-th (second) most frequent termination reason, its rank and row count."""
    return nth_most_frequent(records(spark, tables_dir).select(REASON), REASON, n)


def reference_question_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business question as SQL over the view ``vw_df``, keeping the SQL's own two-row limit."""
    return query_view(spark, records(spark, tables_dir), "vw_df", BUSINESS_QUESTION_SQL)


def nth_most_frequent_occupation(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The same ranking over occupation codes (text kept, leading zeros significant)."""
    occ = records(spark, tables_dir).select(strip_ws("cbo_ocupacao_2002").alias("occupation"))
    return nth_most_frequent(occ, "occupation", n)


def terminations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminations per month 1..12 (months without any give 0), in one pass without a shuffle of rows."""
    month = F.col("mes_desligamento")
    wide = records(spark, tables_dir).agg(*[count_if(month == m).alias(f"t{m}") for m in range(1, 13)])
    return wide.select(
        stack(*[F.struct(F.lit(m).alias("month"), F.col(f"t{m}").alias("terminations")) for m in range(1, 13)])
    )


def hires_and_terminations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires, terminations, net change and running net change per month of the year."""
    hired, ended = F.col("mes_admissao"), F.col("mes_desligamento")
    aggs = []
    for m in range(1, 13):
        aggs += [count_if(hired == m).alias(f"h{m}"), count_if(ended == m).alias(f"t{m}")]
    wide = records(spark, tables_dir).agg(*aggs)
    rows = wide.select(
        stack(
            *[
                F.struct(F.lit(m).alias("month"), F.col(f"h{m}").alias("hires"), F.col(f"t{m}").alias("terminations"))
                for m in range(1, 13)
            ]
        )
    )
    # Twelve rows: the running sum window is bounded by construction.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("net", F.col("hires") - F.col("terminations"))
        .withColumn("cumulative_net", F.sum("net").over(running))
        .select("month", "hires", "terminations", "net", "cumulative_net")
    )


def termination_reason_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminated rows per reason and month of termination, one column per month."""
    month = F.col("mes_desligamento")
    terminated = records(spark, tables_dir).where(is_terminated())
    months = [count_if(month == m).alias(f"m{m:02d}") for m in range(1, 13)]
    no_month = count_if(month.isNull() | (month < 1) | (month > 12)).alias("no_month")
    return terminated.groupBy(REASON).agg(*months, no_month, F.count(F.lit(1)).alias("total"))


def tenure_by_termination_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum tenure in months per reason (tenure is decimal-comma text; junk reads as NULL)."""
    return (
        records(spark, tables_dir)
        .groupBy(REASON)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("tenure").alias("with_tenure"),
            F.avg("tenure").alias("mean_tenure"),
            F.max("tenure").alias("max_tenure"),
        )
    )


def termination_reasons_described(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason counts with the code list's description and category; ``known`` flags listed codes."""
    counts = records(spark, tables_dir).where(F.col(REASON).isNotNull()).groupBy(REASON).agg(
        F.count(F.lit(1)).alias("rows")
    )
    reasons = read_table(spark, tables_dir, "termination_reasons").select(
        F.col("reason_code").alias(REASON),
        strip_ws("description").alias("description"),
        F.col("category"),
        F.lit(True).alias("known"),
    )
    joined = counts.join(reasons, REASON, "left")
    return joined.select(REASON, "description", "category", F.coalesce("known", F.lit(False)).alias("known"), "rows")


def top_termination_reasons_by_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per state, the ``k`` most frequent reasons among terminated relationships."""
    counts = (
        records(spark, tables_dir)
        .where(F.col("uf").isNotNull() & is_terminated())
        .groupBy("uf", REASON)
        .agg(F.count(F.lit(1)).alias("total"))
    )
    # One row per (state, reason) reaches the window, partitioned by state.
    w = Window.partitionBy("uf").orderBy(F.col("total").desc(), F.col(REASON).asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("uf", "position", REASON, "total")
    )


def age_band_terminations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and termination rate per age band (0 = unknown age, 1..7 = up to 17 .. 65 and over)."""
    age = F.col("idade")
    bands = {
        0: age.isNull(),
        1: age <= 17,
        2: age.between(18, 24),
        3: age.between(25, 29),
        4: age.between(30, 39),
        5: age.between(40, 49),
        6: age.between(50, 64),
        7: age >= 65,
    }
    term = is_terminated()
    aggs = []
    for b, cond in bands.items():
        aggs += [count_if(cond).alias(f"r{b}"), count_if(cond & term).alias(f"t{b}")]
    wide = records(spark, tables_dir).agg(*aggs)
    rows = wide.select(
        stack(
            *[
                F.struct(F.lit(b).alias("band"), F.col(f"r{b}").alias("records"), F.col(f"t{b}").alias("terminated"))
                for b in bands
            ]
        )
    )
    return rows.withColumn("termination_rate", ratio(F.col("terminated"), F.col("records")))


def establishment_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per establishment size band: records, terminations, termination rate and mean pay of paid rows."""
    pay = F.col("vl_remun_media_nom")
    return (
        records(spark, tables_dir)
        .groupBy(F.col("tamanho_estabelecimento").alias("size"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            count_if(is_terminated()).alias("terminated"),
            F.avg(F.when(pay > 0, pay)).alias("mean_pay"),
        )
        .withColumn("termination_rate", ratio(F.col("terminated"), F.col("records")))
        .select("size", "records", "terminated", "termination_rate", "mean_pay")
    )


# DuckDB SQL stating what each report above returns, over the landing tables as views (used by the tests).
TERMINATION_REASON_COUNTS_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT motivo_desligamento, COUNT(*) AS rows, COUNT(motivo_desligamento) AS non_null
FROM parsed GROUP BY motivo_desligamento
"""

SECOND_MOST_FREQUENT_TERMINATION_REASON_SQL = f"""
WITH {PARSED_RECORDS_CTE},
counts AS (SELECT motivo_desligamento, COUNT(*) AS total, COUNT(motivo_desligamento) AS nn
           FROM parsed GROUP BY motivo_desligamento),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY nn DESC, motivo_desligamento ASC NULLS LAST) AS "Row",
                  motivo_desligamento, total FROM counts)
SELECT CAST("Row" AS BIGINT) AS "Row", motivo_desligamento, total FROM ranked WHERE "Row" = 2
"""

BUSINESS_QUESTION_DUCKDB_SQL = f"""
WITH {PARSED_RECORDS_CTE},
per_reason AS (SELECT motivo_desligamento, count(*) AS total, count(motivo_desligamento) AS known FROM parsed GROUP BY ALL),
numbered AS (SELECT *, rank() OVER (ORDER BY known DESC, motivo_desligamento NULLS LAST) AS place FROM per_reason),
largest AS (FROM numbered ORDER BY total DESC, place LIMIT 2)
SELECT place AS "Row", motivo_desligamento, total FROM largest WHERE place = 2
"""

TERMINATION_REASON_RANKING_SQL = f"""
WITH {PARSED_RECORDS_CTE},
counts AS (SELECT motivo_desligamento, COUNT(*) AS total, COUNT(motivo_desligamento) AS nn
           FROM parsed GROUP BY motivo_desligamento)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY nn DESC, motivo_desligamento ASC NULLS LAST) AS BIGINT) AS position,
       motivo_desligamento, total
FROM counts
"""

TOP_TERMINATION_REASONS_SQL = f"""
SELECT * FROM ({TERMINATION_REASON_RANKING_SQL}) WHERE position <= 5
"""

TERMINATIONS_BY_MONTH_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT m.month, COUNT(p.mes_desligamento) AS terminations
FROM range(1, 13) AS m(month) LEFT JOIN parsed p ON p.mes_desligamento = m.month
GROUP BY m.month
"""

HIRES_AND_TERMINATIONS_BY_MONTH_SQL = f"""
WITH {PARSED_RECORDS_CTE},
h AS (SELECT m.month, COUNT(p.mes_admissao) AS hires
      FROM range(1, 13) AS m(month) LEFT JOIN parsed p ON p.mes_admissao = m.month GROUP BY m.month),
t AS (SELECT m.month, COUNT(p.mes_desligamento) AS terminations
      FROM range(1, 13) AS m(month) LEFT JOIN parsed p ON p.mes_desligamento = m.month GROUP BY m.month)
SELECT h.month, hires, terminations, hires - terminations AS net,
       SUM(hires - terminations) OVER (ORDER BY h.month) AS cumulative_net
FROM h JOIN t USING (month)
"""

TERMINATION_REASON_MONTH_PIVOT_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT motivo_desligamento,
       {", ".join(f"COUNT(*) FILTER (WHERE mes_desligamento = {m}) AS m{m:02d}" for m in range(1, 13))},
       COUNT(*) FILTER (WHERE mes_desligamento IS NULL OR mes_desligamento NOT BETWEEN 1 AND 12) AS no_month,
       COUNT(*) AS total
FROM parsed WHERE motivo_desligamento IS NOT NULL AND motivo_desligamento <> 0
GROUP BY motivo_desligamento
"""

TENURE_BY_TERMINATION_REASON_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT motivo_desligamento, COUNT(*) AS records, COUNT(tenure) AS with_tenure,
       AVG(tenure) AS mean_tenure, MAX(tenure) AS max_tenure
FROM parsed GROUP BY motivo_desligamento
"""

TERMINATION_REASONS_DESCRIBED_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT p.motivo_desligamento, trim(t.description) AS description, t.category,
       t.reason_code IS NOT NULL AS known, COUNT(*) AS rows
FROM parsed p LEFT JOIN termination_reasons t ON p.motivo_desligamento = t.reason_code
WHERE p.motivo_desligamento IS NOT NULL
GROUP BY ALL
"""

TOP_TERMINATION_REASONS_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE},
c AS (SELECT uf, motivo_desligamento, COUNT(*) AS total FROM parsed
      WHERE uf IS NOT NULL AND motivo_desligamento IS NOT NULL AND motivo_desligamento <> 0
      GROUP BY uf, motivo_desligamento)
SELECT * FROM (
  SELECT uf, CAST(ROW_NUMBER() OVER (PARTITION BY uf ORDER BY total DESC, motivo_desligamento) AS INTEGER)
         AS position, motivo_desligamento, total FROM c)
WHERE position <= 3
"""

AGE_BAND_TERMINATIONS_SQL = f"""
WITH {PARSED_RECORDS_CTE},
b AS (SELECT CASE WHEN idade IS NULL THEN 0 WHEN idade <= 17 THEN 1 WHEN idade <= 24 THEN 2
                  WHEN idade <= 29 THEN 3 WHEN idade <= 39 THEN 4 WHEN idade <= 49 THEN 5
                  WHEN idade <= 64 THEN 6 ELSE 7 END AS band,
             motivo_desligamento IS NOT NULL AND motivo_desligamento <> 0 AS term FROM parsed)
SELECT g.band, COUNT(b.band) AS records, COUNT(*) FILTER (WHERE b.term) AS terminated,
       CASE WHEN COUNT(b.band) > 0 THEN (COUNT(*) FILTER (WHERE b.term)) / COUNT(b.band) END AS termination_rate
FROM range(0, 8) AS g(band) LEFT JOIN b ON b.band = g.band GROUP BY g.band
"""

ESTABLISHMENT_SIZE_PROFILE_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT tamanho_estabelecimento AS size, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE motivo_desligamento <> 0) AS terminated,
       (COUNT(*) FILTER (WHERE motivo_desligamento <> 0)) / COUNT(*) AS termination_rate,
       AVG(vl_remun_media_nom) FILTER (WHERE vl_remun_media_nom > 0) AS mean_pay
FROM parsed GROUP BY tamanho_estabelecimento
"""


def occupation_turnover_ranking(
    spark: SparkSession, tables_dir: str, min_records: int = 100, k: int = 10
) -> DataFrame:
    """Occupations with the highest termination rate among those with at least ``min_records`` rows."""
    per_occ = (
        records(spark, tables_dir)
        .withColumn("occupation", strip_ws("cbo_ocupacao_2002"))
        .where(F.col("occupation").isNotNull())
        .groupBy("occupation")
        .agg(F.count(F.lit(1)).alias("records"), count_if(is_terminated()).alias("terminated"))
        .where(F.col("records") >= min_records)
        .withColumn("rate", F.col("terminated") / F.col("records"))
    )
    order = [F.col("rate").desc(), F.col("records").desc(), F.col("occupation").asc()]
    return top_k(per_occ, order, k, "position").select("position", "occupation", "records", "terminated", "rate")


OCCUPATION_TURNOVER_RANKING_SQL = f"""
WITH {PARSED_RECORDS_CTE},
c AS (SELECT trim(cbo_ocupacao_2002) AS occupation, COUNT(*) AS records,
             COUNT(*) FILTER (WHERE motivo_desligamento <> 0) AS terminated
      FROM parsed WHERE cbo_ocupacao_2002 IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 100)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY terminated / records DESC, records DESC, occupation) AS INTEGER) AS position,
       occupation, records, terminated, terminated / records AS rate
FROM c ORDER BY terminated / records DESC, records DESC, occupation LIMIT 10
"""


def hire_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the people hired in each month, how many are still employed at the end of that and every later month.

    Records are counted once, by month of hiring and of leaving (13: stayed all year); the 78 rows follow from those
    counts.
    """
    left = F.when((F.col("motivo_desligamento") == 0) | F.col("mes_desligamento").isNull(), 13).otherwise(F.col("mes_desligamento"))
    counts = records(spark, tables_dir).where(F.col("mes_admissao").between(1, 12)).groupBy(
        F.col("mes_admissao").alias("hired_month"), left.alias("left_month")).agg(F.count("*").alias("n"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("hired_month"))
    months = months.select("hired_month", F.explode(F.sequence("hired_month", F.lit(12))).alias("month"))
    return (
        months.join(counts, "hired_month", "left").groupBy("hired_month", "month")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("hires"),
             F.coalesce(F.sum(F.when(F.col("left_month") > F.col("month"), F.col("n"))), F.lit(0)).alias("remaining"))
        .withColumn("retention", ratio(F.col("remaining"), F.col("hires")))
    )


HIRE_COHORT_RETENTION_SQL = f"""
WITH {PARSED_RECORDS_CTE},
m AS (SELECT h.range::INTEGER AS hired_month, m.range::INTEGER AS month FROM range(1, 13) h, range(1, 13) m WHERE m.range >= h.range)
SELECT hired_month, month, COUNT(p.id_vinculo) AS hires,
       COUNT(p.id_vinculo) FILTER (WHERE motivo_desligamento = 0 OR mes_desligamento IS NULL OR mes_desligamento > month) AS remaining,
       remaining / nullif(hires, 0) AS retention
FROM m LEFT JOIN parsed p ON p.mes_admissao = m.hired_month GROUP BY 1, 2
"""


def employment_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long employment relationships last, by sex: the Kaplan-Meier estimate by month of tenure.

    Relationships still running count as lasting at least their tenure, and those hired before the year are only at
    risk from the tenure at which the year began, as earlier ends were not recorded. Of each record the latest
    declaration counts. Records are counted by the months at which they enter and leave; the curve, one row per sex and
    month with an end, follows from those counts.
    """
    fields = ["source_file", "motivo_desligamento", "mes_desligamento", "mes_admissao", "sexo_trabalhador", "tempo_emprego"]
    latest = latest_declaration(read_table(spark, tables_dir, "employment_raw"), read_table(spark, tables_dir, "landing_files"), keep=fields)
    ended, hired = F.col("motivo_desligamento") != 0, F.col("mes_admissao")
    seen = parse_records(latest).select(
        F.col("sexo_trabalhador").alias("sex"), F.floor("tenure").cast("bigint").alias("month"), ended.alias("ended"), hired.alias("hired"),
        F.when(ended, F.col("mes_desligamento")).otherwise(F.when(~ended, 12)).alias("last")).dropna()
    seen = seen.where("sex IN (1, 2) AND month >= 0 AND hired BETWEEN 0 AND 12")
    start = F.when(F.col("hired") == 0, F.greatest(F.lit(0), F.col("month") - F.col("last"))).otherwise(0).cast("bigint")
    counts = seen.groupBy("sex", start.alias("start"), "month").agg(F.count("*").alias("n"), count_if(F.col("ended")).alias("ended"))
    changes = counts.select("sex", stack(
        F.struct(F.col("start").alias("month"), F.col("n").alias("change"), F.lit(0).cast("bigint").alias("ended")),
        F.struct(F.col("month"), F.lit(0).cast("bigint").alias("change"), F.col("ended")),
        F.struct((F.col("month") + 1).alias("month"), (-F.col("n")).alias("change"), F.lit(0).cast("bigint").alias("ended"))))
    by_month = Window.partitionBy("sex").orderBy("month")  # a row per month of tenure, not per record
    curve = changes.groupBy("sex", "month").agg(F.sum("change").alias("change"), F.sum("ended").alias("ended"))
    curve = curve.withColumn("at_risk", F.sum("change").over(by_month)).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_month)
    return curve.select("sex", "month", "at_risk", "ended", survival.alias("survival"))


EMPLOYMENT_DURATION_CURVE_SQL = f"""
WITH latest AS (
  SELECT r.* FROM employment_raw r LEFT JOIN landing_files f ON r.source_file = f.file_path
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.id_vinculo ORDER BY f.landed_at DESC NULLS LAST, r.line_no DESC, source_file DESC) = 1),
{PARSED_RECORDS_CTE.replace("FROM employment_raw", "FROM latest")},
p AS (SELECT sexo_trabalhador AS sex, floor(tenure)::BIGINT AS tenure, motivo_desligamento <> 0 AS ended, mes_admissao AS hired,
             CASE WHEN motivo_desligamento <> 0 THEN mes_desligamento ELSE 12 END AS last
      FROM parsed WHERE motivo_desligamento IS NOT NULL AND sexo_trabalhador IN (1, 2) AND mes_admissao BETWEEN 0 AND 12 AND floor(tenure) >= 0),
q AS (SELECT *, CASE WHEN hired = 0 THEN greatest(0, tenure - last) ELSE 0 END AS start FROM p WHERE last IS NOT NULL),
e AS (SELECT sex, tenure AS month, COUNT(*) AS ended FROM q WHERE ended GROUP BY 1, 2),
r AS (SELECT e.sex, e.month, e.ended, COUNT(*) AS at_risk FROM e JOIN q ON q.sex = e.sex AND e.month BETWEEN q.start AND q.tenure GROUP BY ALL)
SELECT sex, month, at_risk, ended, (SELECT product(1 - b.ended / b.at_risk) FROM r b WHERE b.sex = r.sex AND b.month <= r.month) AS survival
FROM r
"""

"""Pay reports over the fifteen decimal-comma pay columns.

Monthly pay is stored wide (eleven ``vl_rem_<month>_sc`` columns, December as ``vl_remun_dezembro_nom``). The
reports aggregate the wide columns in one pass with conditional aggregates and only then turn the small result
long, instead of exploding every record into twelve rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.config import MONTHLY_PAY_COLUMNS, PAY_COLUMNS
from lakeforge.functions.values import decimal_comma
from lakeforge.operators.frequency import top_k
from lakeforge.operators.regression import least_squares
from lakeforge.plans.common import PARSED_RECORDS_CTE, age_band, count_if, ratio, raw_records, records, stack, strip_ws

# Pay column of each month of the register's year: January..November, then December's nominal pay.
MONTH_PAY_COLUMNS = MONTHLY_PAY_COLUMNS + ("vl_remun_dezembro_nom",)

# Upper limits of the pay bands, in minimum wages; band 12 is everything above 20.
PAY_BAND_LIMITS = (0.5, 1, 1.5, 2, 3, 4, 5, 7, 10, 15, 20)

MIN_WAGE_2020 = 1045.00


def _month_aggs():
    aggs = []
    for m, c in enumerate(MONTH_PAY_COLUMNS, start=1):
        aggs += [F.coalesce(F.sum(c), F.lit(0.0)).alias(f"s{m}"), count_if(F.col(c) > 0).alias(f"p{m}")]
    return aggs


def _month_rows():
    return stack(
        *[
            F.struct(F.lit(m).alias("month"), F.col(f"s{m}").alias("total_pay"), F.col(f"p{m}").alias("paid_records"))
            for m in range(1, 13)
        ]
    )


def monthly_pay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total pay, paid records and mean pay of paid records for each month of the year."""
    wide = records(spark, tables_dir).agg(*_month_aggs())
    return wide.select(_month_rows()).withColumn(
        "mean_paid", F.when(F.col("paid_records") > 0, F.col("total_pay") / F.col("paid_records"))
    )


def monthly_pay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay totals and paid records per state and month (every present state gets all twelve months)."""
    wide = records(spark, tables_dir).where(F.col("uf").isNotNull()).groupBy("uf").agg(*_month_aggs())
    return wide.select("uf", _month_rows())


def pay_month_over_month_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of total pay from the previous month, per state, for months 2..12."""
    monthly = monthly_pay_by_state(spark, tables_dir)
    w = Window.partitionBy("uf").orderBy("month")
    return (
        monthly.withColumn("previous_pay", F.lag("total_pay").over(w))
        .where(F.col("month") >= 2)
        .withColumn("change", F.col("total_pay") - F.col("previous_pay"))
        .withColumn("change_ratio", F.when(F.col("previous_pay") != 0, F.col("change") / F.col("previous_pay")))
        .select("uf", "month", "total_pay", "previous_pay", "change", "change_ratio")
    )


def average_pay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly pay per state over rows with pay, nominal and in minimum wages."""
    nom, sm = F.col("vl_remun_media_nom"), F.col("vl_remun_media_sm")
    return (
        records(spark, tables_dir)
        .where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(
            count_if(nom > 0).alias("paid_records"),
            F.avg(F.when(nom > 0, nom)).alias("mean_pay"),
            F.avg(F.when(sm > 0, sm)).alias("mean_pay_sm"),
        )
    )


def annual_pay_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay over the year (eleven months plus December) and record count per occupation code."""
    annual = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in MONTH_PAY_COLUMNS), F.lit(0.0))
    return (
        records(spark, tables_dir)
        .groupBy(strip_ws("cbo_ocupacao_2002").alias("occupation"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(annual).alias("annual_pay"))
        .withColumn("mean_annual_pay", F.col("annual_pay") / F.col("records"))
    )


def top_paying_occupations(spark: SparkSession, tables_dir: str, min_records: int = 30, k: int = 10) -> DataFrame:
    """Occupations with the highest mean monthly pay among those with at least ``min_records`` paid rows."""
    pay = F.col("vl_remun_media_nom")
    per_occ = (
        records(spark, tables_dir)
        .withColumn("occupation", strip_ws("cbo_ocupacao_2002"))
        .where(F.col("occupation").isNotNull() & (pay > 0))
        .groupBy("occupation")
        .agg(F.count(F.lit(1)).alias("paid"), F.avg(pay).alias("mean_pay"))
        .where(F.col("paid") >= min_records)
    )
    top = top_k(per_occ, [F.col("mean_pay").desc(), F.col("occupation").asc()], k, "position")
    return top.select("position", "occupation", "paid", "mean_pay")


def gender_pay_ratio_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, mean monthly pay of women and of men over paid rows, and the women-to-men ratio."""
    pay, sex = F.col("vl_remun_media_nom"), F.col("sexo_trabalhador")
    out = (
        records(spark, tables_dir)
        .where(F.col("uf").isNotNull() & (pay > 0))
        .groupBy("uf")
        .agg(
            count_if(sex == 1).alias("men"),
            count_if(sex == 2).alias("women"),
            F.avg(F.when(sex == 1, pay)).alias("mean_pay_men"),
            F.avg(F.when(sex == 2, pay)).alias("mean_pay_women"),
        )
    )
    return out.withColumn("ratio", F.col("mean_pay_women") / F.col("mean_pay_men"))


def pay_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per pay band in minimum wages; band 0 holds missing and non-positive pay."""
    v = F.col("vl_remun_media_sm")
    bounds = (0.0,) + tuple(float(x) for x in PAY_BAND_LIMITS)
    conds = {0: v.isNull() | (v <= 0)}
    for b in range(1, len(bounds)):
        conds[b] = (v > bounds[b - 1]) & (v <= bounds[b])
    conds[len(bounds)] = v > bounds[-1]
    wide = records(spark, tables_dir).agg(*[count_if(c).alias(f"b{b}") for b, c in conds.items()])

    def entry(b: int):
        lower = F.lit(bounds[b - 1]) if b >= 1 else F.lit(None)
        upper = F.lit(bounds[b]) if 1 <= b < len(bounds) else F.lit(None)
        return F.struct(
            F.lit(b).alias("band"),
            lower.cast("double").alias("lower"),
            upper.cast("double").alias("upper"),
            F.col(f"b{b}").alias("records"),
        )

    return wide.select(stack(*[entry(b) for b in conds]))


def pay_parse_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pay column: fields present, parsed, failed to parse, and zero."""
    raw = raw_records(spark, tables_dir)
    aggs = []
    for i, c in enumerate(PAY_COLUMNS):
        value = decimal_comma(c)
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            F.count(value).alias(f"p{i}"),
            count_if(value == 0).alias(f"z{i}"),
        ]
    wide = raw.agg(*aggs)
    rows = wide.select(
        stack(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("present"),
                    F.col(f"p{i}").alias("parsed"),
                    F.col(f"z{i}").alias("zero"),
                )
                for i, c in enumerate(PAY_COLUMNS)
            ]
        )
    )
    return rows.select("column_name", "present", "parsed", (F.col("present") - F.col("parsed")).alias("failed"), "zero")


def december_minimum_wage_check(spark: SparkSession, tables_dir: str, min_wage: float = MIN_WAGE_2020) -> DataFrame:
    """Per state, rows whose December pay in minimum wages disagrees with nominal pay by more than 0.01."""
    nom, sm = F.col("vl_remun_dezembro_nom"), F.col("vl_remun_dezembro_sm")
    bad = F.abs(nom / F.lit(min_wage) - sm) > 0.01
    return (
        records(spark, tables_dir)
        .where(F.col("uf").isNotNull() & nom.isNotNull() & sm.isNotNull())
        .groupBy("uf")
        .agg(F.count(F.lit(1)).alias("checked"), count_if(bad).alias("inconsistent"))
    )


def pay_quantiles_by_state(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of mean monthly pay per state (values taken from the data).

    ``percentile_approx`` keeps a bounded quantile summary per state and merges partial summaries, so a state
    with a third of all rows costs the same memory as a small one; its rank error is at most n / accuracy.
    """
    pay = F.col("vl_remun_media_nom")
    q = F.percentile_approx(pay, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        records(spark, tables_dir)
        .where(F.col("uf").isNotNull() & (pay > 0))
        .groupBy("uf")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("uf", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])
    )


# DuckDB SQL stating what each report above returns, over the landing tables as views (used by the tests).
_MONTHS_SQL = ", ".join(
    f"({m}, {c})" for m, c in enumerate(MONTH_PAY_COLUMNS, start=1)
)

MONTHLY_PAY_TOTALS_SQL = f"""
WITH {PARSED_RECORDS_CTE},
long AS (SELECT m, v FROM parsed, LATERAL (VALUES {_MONTHS_SQL}) AS t(m, v))
SELECT m AS month, COALESCE(SUM(v), 0) AS total_pay, COUNT(*) FILTER (WHERE v > 0) AS paid_records,
       CASE WHEN COUNT(*) FILTER (WHERE v > 0) > 0 THEN COALESCE(SUM(v), 0) / COUNT(*) FILTER (WHERE v > 0) END
       AS mean_paid
FROM long GROUP BY m
"""

MONTHLY_PAY_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE},
long AS (SELECT uf, m, v FROM parsed, LATERAL (VALUES {_MONTHS_SQL}) AS t(m, v) WHERE uf IS NOT NULL)
SELECT uf, m AS month, COALESCE(SUM(v), 0) AS total_pay, COUNT(*) FILTER (WHERE v > 0) AS paid_records
FROM long GROUP BY uf, m
"""

PAY_MONTH_OVER_MONTH_BY_STATE_SQL = f"""
WITH s AS ({MONTHLY_PAY_BY_STATE_SQL}),
l AS (SELECT uf, month, total_pay, LAG(total_pay) OVER (PARTITION BY uf ORDER BY month) AS previous_pay FROM s)
SELECT uf, month, total_pay, previous_pay, total_pay - previous_pay AS change,
       CASE WHEN previous_pay <> 0 THEN (total_pay - previous_pay) / previous_pay END AS change_ratio
FROM l WHERE month >= 2
"""

AVERAGE_PAY_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT uf, COUNT(*) FILTER (WHERE vl_remun_media_nom > 0) AS paid_records,
       AVG(vl_remun_media_nom) FILTER (WHERE vl_remun_media_nom > 0) AS mean_pay,
       AVG(vl_remun_media_sm) FILTER (WHERE vl_remun_media_sm > 0) AS mean_pay_sm
FROM parsed WHERE uf IS NOT NULL GROUP BY uf
"""

ANNUAL_PAY_BY_OCCUPATION_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT trim(cbo_ocupacao_2002) AS occupation, COUNT(*) AS records,
       SUM({" + ".join(f"COALESCE({c}, 0)" for c in MONTH_PAY_COLUMNS)}) AS annual_pay,
       SUM({" + ".join(f"COALESCE({c}, 0)" for c in MONTH_PAY_COLUMNS)}) / COUNT(*) AS mean_annual_pay
FROM parsed GROUP BY 1
"""

TOP_PAYING_OCCUPATIONS_SQL = f"""
WITH {PARSED_RECORDS_CTE},
c AS (SELECT trim(cbo_ocupacao_2002) AS occupation, COUNT(*) AS paid, AVG(vl_remun_media_nom) AS mean_pay
      FROM parsed WHERE cbo_ocupacao_2002 IS NOT NULL AND vl_remun_media_nom > 0 GROUP BY 1 HAVING COUNT(*) >= 30)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_pay DESC, occupation) AS INTEGER) AS position, occupation, paid, mean_pay
FROM c ORDER BY mean_pay DESC, occupation LIMIT 10
"""

GENDER_PAY_RATIO_BY_STATE_SQL = f"""
WITH {PARSED_RECORDS_CTE},
g AS (SELECT uf, COUNT(*) FILTER (WHERE sexo_trabalhador = 1) AS men, COUNT(*) FILTER (WHERE sexo_trabalhador = 2) AS women,
             AVG(vl_remun_media_nom) FILTER (WHERE sexo_trabalhador = 1) AS mean_pay_men,
             AVG(vl_remun_media_nom) FILTER (WHERE sexo_trabalhador = 2) AS mean_pay_women
      FROM parsed WHERE uf IS NOT NULL AND vl_remun_media_nom > 0 GROUP BY uf)
SELECT *, mean_pay_women / mean_pay_men AS ratio FROM g
"""

PAY_BAND_DISTRIBUTION_SQL = f"""
WITH {PARSED_RECORDS_CTE},
limits AS (SELECT * FROM (VALUES (0, NULL, NULL), (1, 0.0, 0.5), (2, 0.5, 1.0), (3, 1.0, 1.5), (4, 1.5, 2.0),
           (5, 2.0, 3.0), (6, 3.0, 4.0), (7, 4.0, 5.0), (8, 5.0, 7.0), (9, 7.0, 10.0), (10, 10.0, 15.0),
           (11, 15.0, 20.0), (12, 20.0, NULL)) AS t(band, lower, upper)),
b AS (SELECT CASE WHEN vl_remun_media_sm IS NULL OR vl_remun_media_sm <= 0 THEN 0
                  ELSE (SELECT MIN(band) FROM limits WHERE band > 0 AND (upper IS NULL OR vl_remun_media_sm <= upper))
             END AS band FROM parsed)
SELECT l.band, CAST(l.lower AS DOUBLE) AS lower, CAST(l.upper AS DOUBLE) AS upper, COUNT(b.band) AS records
FROM limits l LEFT JOIN b ON b.band = l.band GROUP BY ALL
"""

DECEMBER_MINIMUM_WAGE_CHECK_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT uf, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE abs(vl_remun_dezembro_nom / 1045.00 - vl_remun_dezembro_sm) > 0.01) AS inconsistent
FROM parsed WHERE uf IS NOT NULL AND vl_remun_dezembro_nom IS NOT NULL AND vl_remun_dezembro_sm IS NOT NULL
GROUP BY uf
"""


def pay_growth_by_occupation(spark: SparkSession, tables_dir: str, min_records: int = 30) -> DataFrame:
    """Per occupation, mean January and November pay over relationships paid in both months, and the growth."""
    jan, nov = F.col("vl_rem_janeiro_sc"), F.col("vl_rem_novembro_sc")
    return (
        records(spark, tables_dir)
        .withColumn("occupation", strip_ws("cbo_ocupacao_2002"))
        .where(F.col("occupation").isNotNull() & (jan > 0) & (nov > 0))
        .groupBy("occupation")
        .agg(F.count(F.lit(1)).alias("paid_both"), F.avg(jan).alias("mean_january"), F.avg(nov).alias("mean_november"))
        .where(F.col("paid_both") >= min_records)
        .withColumn("growth", F.col("mean_november") / F.col("mean_january") - 1)
    )


def schooling_pay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schooling level and sex (1 male, 2 female): paid records and mean monthly pay."""
    pay, sex = F.col("vl_remun_media_nom"), F.col("sexo_trabalhador")
    return (
        records(spark, tables_dir)
        .where((pay > 0) & sex.isin(1, 2))
        .groupBy(F.col("escolaridade_apos_2005").alias("schooling"), sex.alias("sex"))
        .agg(F.count(F.lit(1)).alias("paid_records"), F.avg(pay).alias("mean_pay"))
    )


PAY_GROWTH_BY_OCCUPATION_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT trim(cbo_ocupacao_2002) AS occupation, COUNT(*) AS paid_both, AVG(vl_rem_janeiro_sc) AS mean_january,
       AVG(vl_rem_novembro_sc) AS mean_november, AVG(vl_rem_novembro_sc) / AVG(vl_rem_janeiro_sc) - 1 AS growth
FROM parsed
WHERE cbo_ocupacao_2002 IS NOT NULL AND vl_rem_janeiro_sc > 0 AND vl_rem_novembro_sc > 0
GROUP BY 1 HAVING COUNT(*) >= 30
"""

SCHOOLING_PAY_PROFILE_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT escolaridade_apos_2005 AS schooling, sexo_trabalhador AS sex, COUNT(*) AS paid_records,
       AVG(vl_remun_media_nom) AS mean_pay
FROM parsed WHERE vl_remun_media_nom > 0 AND sexo_trabalhador IN (1, 2)
GROUP BY 1, 2
"""

PAY_PARSE_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS present, COUNT(TRY_CAST(trim(replace({c}, ',', '.')) AS DOUBLE)) "
    f"AS parsed, COUNT({c}) - COUNT(TRY_CAST(trim(replace({c}, ',', '.')) AS DOUBLE)) AS failed, "
    f"COUNT(*) FILTER (WHERE TRY_CAST(trim(replace({c}, ',', '.')) AS DOUBLE) = 0) AS zero FROM employment_raw"
    for c in PAY_COLUMNS
)


def wage_equation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the logarithm of mean monthly pay depends on sex, age, schooling, hours and state together.

    One row per term with its coefficient and standard error: a coefficient is the difference in pay, in logarithms,
    with all other terms held equal. States are compared with the one of the smallest code. Records without positive
    pay, state, sex, age, schooling or hours are left out.
    """
    whole = {"age": "idade", "schooling": "escolaridade_apos_2005", "hours": "qtd_hora_contr"}
    used = records(spark, tables_dir).where((F.col("vl_remun_media_nom") > 0) & F.col("sexo_trabalhador").isin(1, 2)).select(
        "uf", F.log("vl_remun_media_nom").alias("log_pay"), (F.col("sexo_trabalhador") == 2).cast("int").alias("woman"),
        *(F.col(column).alias(term) for term, column in whole.items())).dropna()
    used = used.withColumn("age_squared", F.col("age") * F.col("age"))
    found = least_squares(used, "log_pay", ["woman", "age", "age_squared", "schooling", "hours"], "uf")
    return spark.createDataFrame(found, "term string, coefficient double, std_error double, rows bigint")


def age_pay_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly pay per age band (0: unknown, 1 to 7: up to 17 .. 65 and over) and sex (1 male, 2 female); bands
    without paid records have a row too."""
    pay = F.col("vl_remun_media_nom")
    means = records(spark, tables_dir).where(pay > 0).groupBy(age_band(F.col("idade")).alias("band"), F.col("sexo_trabalhador").alias("sex")).agg(
        F.count("*").alias("paid_records"), F.avg(pay).alias("mean_pay"))
    groups = spark.range(16).select((F.col("id") % 8).cast("int").alias("band"), (F.floor(F.col("id") / 8) + 1).cast("int").alias("sex"))
    return groups.join(means, ["band", "sex"], "left").select("band", "sex", F.coalesce("paid_records", F.lit(0)).alias("paid_records"), "mean_pay")


AGE_PAY_CURVE_SQL = f"""
WITH {PARSED_RECORDS_CTE},
b AS (SELECT CASE WHEN idade IS NULL THEN 0 WHEN idade <= 17 THEN 1 WHEN idade <= 24 THEN 2 WHEN idade <= 29 THEN 3 WHEN idade <= 39 THEN 4
                  WHEN idade <= 49 THEN 5 WHEN idade <= 64 THEN 6 ELSE 7 END AS band, sexo_trabalhador AS sex, vl_remun_media_nom AS pay
      FROM parsed WHERE vl_remun_media_nom > 0)
SELECT g.band, s.sex, COUNT(pay) AS paid_records, AVG(pay) AS mean_pay
FROM range(0, 8) AS g(band), range(1, 3) AS s(sex) LEFT JOIN b ON b.band = g.band AND b.sex = s.sex GROUP BY 1, 2
"""

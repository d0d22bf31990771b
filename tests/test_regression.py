"""Least squares against numpy's solution."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.operators.regression import least_squares
from lakeforge.plans import pay


def reference(x, y):
    weights, *_ = np.linalg.lstsq(x, y, rcond=None)
    rest = y - x @ weights
    return weights, np.sqrt(rest @ rest / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))


def test_coefficients_and_errors_match_numpy(spark):
    rng = np.random.default_rng(3)
    age, hours, group = rng.integers(18, 80, 3000), rng.integers(10, 45, 3000), rng.choice([11, 35, 52], 3000)
    y = 7 + 0.03 * age - 0.0002 * age**2 + 0.01 * hours + 0.2 * (group == 35) + rng.normal(0, 0.4, 3000)
    x = np.stack([np.ones(3000), age, age**2, hours, group == 35, group == 52], axis=1).astype(float)
    weights, errors = reference(x, y)
    rows = list(zip(*(c.tolist() for c in (y, age, age**2, hours, group))))
    df = spark.createDataFrame(rows, "y double, age int, age_squared int, hours int, g int")
    got = least_squares(df, "y", ["age", "age_squared", "hours"], "g")
    assert [r[0] for r in got] == ["intercept", "age", "age_squared", "hours", "g_35", "g_52"]
    np.testing.assert_allclose([r[1] for r in got], weights, rtol=1e-6)
    np.testing.assert_allclose([r[2] for r in got], errors, rtol=1e-6)
    assert got == least_squares(df.orderBy("y").repartition(7), "y", ["age", "age_squared", "hours"], "g")
    with pytest.raises(ValueError, match="twice"):
        least_squares(df.withColumn("twice", 2 * F.col("age") - F.col("hours")), "y", ["age", "hours", "twice"], "g")
    with pytest.raises(ValueError, match="no rows"):
        least_squares(df.limit(0), "y", ["age"], "g")


def test_wage_equation_leaves_incomplete_records_out(spark, sf001):
    got = {r.term: r for r in pay.wage_equation(spark, sf001).collect()}
    whole = ["sexo_trabalhador", "idade", "escolaridade_apos_2005", "qtd_hora_contr", "uf"]
    used = pay.records(spark, sf001).where("vl_remun_media_nom > 0").select("vl_remun_media_nom", *whole).toPandas().dropna()
    used = used[used.sexo_trabalhador.isin([1, 2])].astype(float)
    states = sorted(used.uf.unique())[1:]
    x = np.stack([np.ones(len(used)), used.sexo_trabalhador == 2, used.idade, used.idade**2, used.escolaridade_apos_2005,
                  used.qtd_hora_contr, *(used.uf == s for s in states)], axis=1).astype(float)
    weights, errors = reference(x, np.log(used.vl_remun_media_nom.to_numpy()))
    names = ["intercept", "woman", "age", "age_squared", "schooling", "hours", *(f"uf_{int(s)}" for s in states)]
    assert set(got) == set(names) and {r.rows for r in got.values()} == {len(used)}
    np.testing.assert_allclose([got[n].coefficient for n in names], weights, rtol=1e-5, atol=1e-9)
    np.testing.assert_allclose([got[n].std_error for n in names], errors, rtol=1e-5)

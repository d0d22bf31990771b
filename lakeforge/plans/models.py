"""Learning jobs with Spark ML: a termination classifier and municipality clusters.

Both train distributed estimators on features computed with DataFrame expressions. The classifier trains on
every labelled row except the held-out test rows; the clustering first aggregates to one row per municipality.
Training passes over its input many times, so the features are stored first and the raw records are read once.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.config import MONTHLY_PAY_COLUMNS
from lakeforge.functions.names import nfc_trim_col
from lakeforge.operators.records import is_terminated
from lakeforge.plans.common import count_if, read_table, records, stored, strip_ws
from lakeforge.workspace import run_dir

log = logging.getLogger("lakeforge")

# Attributes the classifier may use: never the reason, termination month, year-end flag, December or mean pay,
# or tenure, which would give the answer away.
CODED_FEATURES = (
    "uf", "tipo_vinculo", "sexo_trabalhador", "idade", "raca_cor", "escolaridade_apos_2005", "qtd_hora_contr",
    "tamanho_estabelecimento", "ind_trab_intermitente", "mes_admissao",
)


def classifier_features(recs: DataFrame) -> DataFrame:
    """Numeric features: coded attributes, occupation and activity codes, monthly pay and its shape."""
    pays = [F.coalesce(F.col(c), F.lit(0.0)) for c in MONTHLY_PAY_COLUMNS]
    paid = [F.when(p > 0, 1).otherwise(0) for p in pays]
    last_paid = F.greatest(*[F.when(p > 0, F.lit(i + 1)).otherwise(F.lit(0)) for i, p in enumerate(pays)])
    first_paid = F.least(*[F.when(p > 0, F.lit(i + 1)).otherwise(F.lit(99)) for i, p in enumerate(pays)])
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in CODED_FEATURES}
    cols.update({f"pay_{i + 1}": p for i, p in enumerate(pays)})
    cols["months_paid"] = sum(paid).cast("double")
    cols["last_paid_month"] = last_paid.cast("double")
    cols["first_paid_month"] = first_paid.cast("double")
    cols["pay_nov_over_jan"] = F.when(pays[0] > 0, pays[-1] / pays[0]).otherwise(F.lit(-1.0))
    cols["occupation"] = F.coalesce(strip_ws("cbo_ocupacao_2002").try_cast("double"), F.lit(-1.0))
    cols["activity"] = F.coalesce(F.col("cnae_2_0_classe").try_cast("double"), F.lit(-1.0))
    return recs.withColumns(cols), list(cols)


def spread(df: DataFrame, key: str, rows_per_task: int = 250_000) -> DataFrame:
    """``df`` dealt out by ``key`` to so many tasks that each gets about ``rows_per_task`` rows at most.

    Training keeps its rows in memory, where they take many times their size in a file.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, key)


def termination_classifier(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, test_modulus: int = 5
) -> DataFrame:
    """Predict whether a relationship ended during the year; test rows are ids divisible by ``test_modulus``."""
    model_dir = model_dir or run_dir(spark, "termination_classifier")
    recs = records(spark, tables_dir).where(F.col("motivo_desligamento").isNotNull())
    labelled = recs.withColumn("label", (F.col("motivo_desligamento") != 0).cast("int"))
    feats, names = classifier_features(labelled)
    feats = stored(feats.select("id_vinculo", "label", *names), "termination_features")
    is_test = (F.col("id_vinculo") % test_modulus) == 0
    train, test = feats.where(~is_test), feats.where(is_test)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=15, maxDepth=4, seed=7),
    ])
    model = pipeline.fit(spread(train, "id_vinculo"))
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(test).select(
        "id_vinculo", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"), "rawPrediction",
    )
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    log.info("termination classifier: test area under ROC = %.4f", auc)
    spark.createDataFrame([(float(auc),)], "test_area_under_roc double").write.mode("overwrite").json(
        f"{model_dir}/metrics"
    )
    return scored.drop("rawPrediction")


def municipality_pay_clusters(
    spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 11, max_rounds: int = 10_000
) -> DataFrame:
    """Cluster municipalities by pay level, turnover and workforce profile with k-means until it settles.

    Raises when the centres still move after ``max_rounds`` rounds, rather than return unsettled clusters.
    """
    pay = F.col("vl_remun_media_nom")
    profile = (
        records(spark, tables_dir)
        .where(F.col("municipio").isNotNull())
        .groupBy("municipio")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg(F.when(pay > 0, pay)).alias("mean_pay"),
            (count_if(is_terminated()) / F.count(F.lit(1))).alias("termination_rate"),
            (count_if(F.col("sexo_trabalhador") == 2) / F.count(F.lit(1))).alias("female_share"),
            F.avg("idade").alias("mean_age"),
            F.avg(F.col("escolaridade_apos_2005")).alias("mean_schooling"),
        )
        .na.fill({"mean_pay": 0.0, "mean_age": 0.0, "mean_schooling": 0.0})
        .withColumn("log_mean_pay", F.log1p("mean_pay"))
        .withColumn("log_records", F.log1p("records"))
    )
    profile = stored(profile, "municipality_profile")
    inputs = ["log_mean_pay", "termination_rate", "female_share", "mean_age", "mean_schooling", "log_records"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_rounds, tol=1e-6, featuresCol="features", predictionCol="cluster"),
    ])
    fitted = pipeline.fit(profile)
    summary = fitted.stages[-1].summary
    if summary.numIter >= max_rounds:
        raise RuntimeError(f"k-means has not settled after {max_rounds} rounds")
    log.info("municipality clusters: settled after %d rounds, sizes %s", summary.numIter, summary.clusterSizes)
    clustered = fitted.transform(profile)
    names = read_table(spark, tables_dir, "municipalities").select(
        F.col("municipality_code").alias("municipio"), nfc_trim_col("name").alias("name"), "state_abbr"
    )
    return clustered.join(names, "municipio", "left").select(
        "municipio", "name", "state_abbr", "cluster", "records", "mean_pay", "termination_rate",
        "female_share", "mean_age",
    )

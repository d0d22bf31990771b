"""Learning jobs: held-out quality of the classifier and stable, complete clustering."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lakeforge.plans import models


def test_classifier_scores_only_held_out_rows_with_good_auc(spark, sf001, scratch):
    scored = models.termination_classifier(spark, sf001, model_dir=os.path.join(scratch, "model"))
    assert scored.where((F.col("id_vinculo") % 5) != 0).count() == 0
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.75
    saved = spark.read.json(os.path.join(scratch, "model", "metrics")).first().test_area_under_roc
    assert abs(saved - auc) < 1e-9


def test_clusters_cover_every_municipality_and_settle(spark, sf001):
    first = {r.municipio: r.cluster for r in models.municipality_pay_clusters(spark, sf001).collect()}
    again = {r.municipio: r.cluster for r in models.municipality_pay_clusters(spark, sf001).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "employment_raw.parquet"))
    listed = raw.select(F.col("municipio").try_cast("int").alias("m")).where(F.col("m").isNotNull()).distinct()
    assert set(first) == {r.m for r in listed.collect()}
    assert first == again
    assert len(set(first.values())) == 6


def test_unsettled_clusters_are_refused(spark, sf001):
    with pytest.raises(RuntimeError, match="not settled"):
        models.municipality_pay_clusters(spark, sf001, max_rounds=1)


def test_training_rows_are_spread_over_tasks_by_their_number(spark):
    one = spark.range(4000).coalesce(1)
    sizes = models.spread(one, "id", rows_per_task=100).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 40 and max(r["count"] for r in sizes) < 200 and sum(r["count"] for r in sizes) == 4000

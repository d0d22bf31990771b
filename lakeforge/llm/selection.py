"""Choosing the documents most like a target corpus by importance resampling.

Two generative models of hashed byte n-grams, one of the target texts and one of all texts, give each document an
importance weight: how much likelier the target is to produce it. Documents are then drawn without replacement in
proportion to their weights, by adding Gumbel noise to the logarithms and keeping the highest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.tables import broadcast_if_small, running_totals, saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Length of the n-grams in bytes, and the buckets they are hashed to.
NGRAM, BUCKETS = 3, 1 << 15


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams inside the texts, and the offsets of the texts in them."""
    data, ends = arrays.utf8(texts)
    code = np.zeros(max(len(data) - NGRAM + 1, 0), np.uint32)
    for k in range(NGRAM):
        code = code * np.uint32(257) + data[k : len(data) - NGRAM + 1 + k]
    buckets = (code * np.uint32(2654435761)) >> np.uint32(32 - 15)
    # n-grams that run from one text into the next belong to neither
    counts = np.maximum(np.diff(ends) - NGRAM + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(ends[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return buckets[at], offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            totals += np.bincount(_ngrams(batch.column("text")[start:stop])[0], minlength=BUCKETS)
    some = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["bucket", "n"])


def ngram_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each n-gram bucket over all texts of ``docs`` (add-one smoothed)."""
    counts = docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, totals = counts.toPandas(), np.ones(BUCKETS)  # at most one row per bucket
    totals[found["bucket"]] += found["n"]
    return np.log(totals / totals.sum())


def _weigh(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.chunks(batch.column("text")):
                buckets, offsets = _ngrams(batch.column("text")[start:stop])
                sums = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.array(sums[offsets[1:]] - sums[offsets[:-1]])],
                    names=["doc_id", "log_weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` without replacement, in proportion to how much likelier the texts of
    ``target`` make them: ``doc_id`` and ``log_weight`` of those drawn.

    Both models count every text they are given. Null and empty texts have weight 1 (``log_weight`` 0). The noise is
    a hash of ``doc_id`` and ``seed``, so reruns agree; rows without ``doc_id`` are never drawn, and rows that repeat
    one are drawn together as far as the number drawn allows. An empty table gives an empty result.
    """
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ratio = ngram_model(target) - ngram_model(known)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = saved(
        known.mapInArrow(_weigh(ratio), "doc_id long, log_weight double")
        .withColumn("order", -(F.col("log_weight") - F.log(-F.log(uniform))))
        .withColumn("one", F.lit(1).cast("long"))
        .withColumn("all", F.lit(0)),
        "selection-weights",
    )
    drawn = round(share * weighed.count())
    return running_totals(weighed, "all", ["order", "doc_id"], "one", "place", "selection-order").where(
        F.col("place") <= drawn).select("doc_id", "log_weight")


def documents_like_the_good_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample ``documents`` towards those labelled good; as large a share is drawn as is good among the labelled."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality IN (0, 1)")
    good = labels.where("quality = 1").select("doc_id")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(docs, docs.join(broadcast_if_small(good, 16), "doc_id", "left_semi"), share)

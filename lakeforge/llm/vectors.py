"""Searches of a query set against all vectors, in blocks.

Vectors are dealt by hash into blocks of bounded size, queries into blocks of their own, and every pair of blocks is
one independent task that returns its best rows; a query's best over all blocks are then picked. No task holds more
than one block of each, however common a single vector is.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors and queries per block at most (on average); small tables still get ``LEAST_BLOCKS`` blocks of vectors.
BLOCK_VECTORS, BLOCK_QUERIES, LEAST_BLOCKS = 20_000, 5_000, 16

#: Takes query ids, query vectors, ids and vectors; returns query positions, vector positions and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows whose vector has only finite components."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where("vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0").where(~bad).select(
        F.col("vec_id").cast("long"), vector.alias("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and their vectors as rows."""
    ids, at = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    flat = table.column("vector").combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(flat), -1)[at] if len(flat) else np.zeros((0, 1))


def search_in_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, score: str,
                     descending: bool) -> DataFrame:
    """The ``k`` best vectors per query as ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (of type ``score``),
    ties to the smaller ``vec_id``. Only vectors of equal length are compared; repeated ids count once."""
    parts = max(LEAST_BLOCKS, -(-vectors.count() // BLOCK_VECTORS))
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    number = F.xxhash64("vec_id")
    length = F.size("vector").alias("length")
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    dealt = vectors.select("*", length, F.pmod(number, F.lit(parts)).cast("int").alias("part"), every_group)
    asked = queries.select("*", length, F.pmod(number, F.lit(groups)).cast("int").alias("group"), every_part)

    def run(questions: pa.Table, rows: pa.Table) -> pa.Table:
        asked_ids, asked_vectors = _matrix(questions)
        ids, found = _matrix(rows)
        empty = np.zeros(0, np.int64)
        of, at, scores = search(asked_ids, asked_vectors, ids, found) if len(ids) and len(asked_ids) else (empty,) * 3
        return pa.table({"query_id": asked_ids[of].astype(np.int64), "vec_id": ids[at].astype(np.int64),
                         "score": scores.astype(np.float64 if score == "double" else np.int64)})

    keys = ["length", "part", "group"]
    best = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(
        run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if descending else F.asc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        return near[np.lexsort((ids[near], scores[near]))[:k]]
    return np.lexsort((ids, scores))

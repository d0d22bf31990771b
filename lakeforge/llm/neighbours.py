"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a vector by 10 random projections, cut into steps. A query visits its own bucket and 99 perturbed
ones per table, in order of their estimated chance of holding neighbours (perturbing the projections that lie
closest to a step's edge first). Candidates of all tables are merged and ranked by their exact distance. Queries whose
buckets hold too few vectors, such as those far from all others, are compared with every vector.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.tables import saved
from lakeforge.llm.vectors import best_of, search_in_blocks, usable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES, PROJECTIONS, PROBES = 32, 10, 100
#: Width of a step, in units of the vectors' spread.
STEP = 2.0
#: Vectors sampled to measure the spread.
SAMPLE = 2_000


def probing_order(projections: int, probes: int) -> list[list[int]]:
    """Sets of perturbations by expected cost. Perturbation j < ``projections`` moves across the j-th nearest edge of
    all, later ones across the farther edges; both edges of one projection never go together."""
    m = projections
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m, 0, -1)]
    costs, chosen, heap = near + far, [[]], [(near[0], [0])]
    while heap and len(chosen) < probes:
        cost, moves = heapq.heappop(heap)
        if not any(2 * m - 1 - j in moves for j in moves):
            chosen.append(moves)
        last = moves[-1]
        if last + 1 < 2 * m:
            step = costs[last + 1]
            heapq.heappush(heap, (cost + step, [*moves, last + 1]))
            heapq.heappush(heap, (cost + step - costs[last], [*moves[:-1], last + 1]))
    return chosen


def _ranked(asked_ids, asked, ids, vectors, k, seen):
    """The ``k`` nearest of the vectors that each query has ``seen``, without itself."""
    of, at, scores = [], [], []
    for i, query in enumerate(asked):
        near = np.flatnonzero(seen[i] & (ids != asked_ids[i]))
        gaps = np.sqrt(np.square(vectors[near] - query).sum(axis=1))
        best = best_of(gaps, ids[near], k)
        of.append(np.full(len(best), i))
        at.append(near[best])
        scores.append(gaps[best])
    return np.concatenate(of), np.concatenate(at), np.concatenate(scores)


def _probed(spread: float, k: int):
    def search(asked_ids, asked, ids, vectors):
        rng = np.random.default_rng(17)
        order = probing_order(PROJECTIONS, PROBES)
        width, rows = STEP * spread, np.arange(len(asked))[:, None]
        seen = np.zeros((len(asked), len(vectors)), bool)
        for _ in range(TABLES):
            lines = rng.normal(size=(vectors.shape[1], PROJECTIONS)) / width
            shifts = rng.uniform(size=PROJECTIONS)
            weights = rng.integers(1, 1 << 62, PROJECTIONS)
            codes = np.floor(vectors @ lines + shifts).astype(np.int64) @ weights
            by_code = np.argsort(codes)
            codes = codes[by_code]
            places = asked @ lines + shifts
            cells = np.floor(places)
            inside = places - cells
            edges = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1)
            # What crossing each edge, nearest first, adds to the bucket's code.
            moves = np.concatenate([-weights, weights])[edges]
            own = cells.astype(np.int64) @ weights
            probes = np.stack([own + moves[:, p].sum(axis=1) for p in order], axis=1)
            low, high = np.searchsorted(codes, probes), np.searchsorted(codes, probes, side="right")
            sizes = (high - low).reshape(-1)
            spots = np.repeat(low.reshape(-1) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            seen[np.repeat(np.broadcast_to(rows, low.shape).reshape(-1), sizes), by_code[spots]] = True
        return _ranked(asked_ids, asked, ids, vectors, k, seen)

    return search


def _compared_with_all(k: int):
    def search(asked_ids, asked, ids, vectors):
        return _ranked(asked_ids, asked, ids, vectors, k, np.broadcast_to(True, (len(asked), len(vectors))))

    return search


def nearest(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of ``table`` to each row of ``queries`` (both ``vec_id``, ``embedding``), without the
    row of the same ``vec_id``: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance), ties to the
    smaller ``vec_id``.

    About 0.98 of the true neighbours are found among unit vectors in random directions, more where vectors cluster.
    Every query gets ``k`` rows, or all other vectors of its length if there are fewer.
    Vectors that are null, empty, all zero or hold a null or non-finite component take no part. The spread that
    scales the hash functions comes from ``SAMPLE`` vectors; every vector is indexed.
    """
    some = "exists(vector, x -> x <> 0)"
    vectors, asked = usable(table).where(some), usable(queries).where(some)
    sample = [row.vector for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    length = max(map(len, sample), default=1)
    sample = np.array([v for v in sample if len(v) == length]).reshape(-1, length)
    spread = float(np.sqrt(np.square(sample - sample.mean(axis=0)).sum(axis=1).mean())) if len(sample) else 1.0
    found = saved(search_in_blocks(vectors, asked, _probed(spread or 1.0, k), k, "double", descending=False), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    lacking = saved(asked.join(full, "vec_id", "left_anti"), "neighbours-lacking")
    if lacking.isEmpty():
        return found
    rest = search_in_blocks(vectors, lacking, _compared_with_all(k), k, "double", descending=False)
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every row whose ``vec_id`` is divisible by 100."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(table, table.where("vec_id % 100 = 0"))

"""Exact highest inner products by a dual-tree search over cover trees.

One cover tree holds queries and data together. Two nodes are compared only if their centres and covering radii
allow an inner product that reaches the worst k-th score of the query node's queries; what remains is scored leaf
against leaf with one matrix product. Scores are sums of whole numbers and exact below 2**53.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.vectors import best_of, search_in_blocks, usable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points below which a node is not split further.
LEAF = 128


@dataclass
class Node:
    """Points within ``radius`` of ``centre``: positions of its queries and of its data."""

    centre: np.ndarray
    length: float
    radius: float
    queries: np.ndarray
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, queries: int, members: np.ndarray | None = None) -> Node:
    """A tree over ``points``, of which the first ``queries`` are queries. Children cover half their parent's radius;
    a node stays a leaf if its points are too far apart for that to group them."""
    members = np.arange(len(points)) if members is None else members
    centre = points[members[0]]
    gaps = np.sqrt(np.square(points[members] - centre).sum(axis=1))
    node = Node(centre, float(np.sqrt(centre @ centre)), float(gaps.max()),
                members[members < queries], members[members >= queries] - queries)
    if len(members) <= LEAF or node.radius == 0:
        return node
    groups, left = [], members
    while len(left):
        near = np.square(points[left] - points[left[0]]).sum(axis=1) <= (node.radius / 2) ** 2
        groups.append(left[near])
        left = left[~near]
        if len(groups) > len(members) // 16:
            return node
    node.children = [cover_tree(points, queries, group) for group in groups]
    return node


def _dual_tree(k: int):
    def search(asked_ids, asked, ids, vectors):
        root = cover_tree(np.concatenate([asked, vectors]), len(asked))
        worst = np.full(len(asked), -np.inf)
        none = np.zeros(0, np.int64)
        best = [(none, none.astype(float)) for _ in asked]

        def bound(q: Node, r: Node) -> float:
            most = q.centre @ r.centre + q.radius * r.length + r.radius * q.length + q.radius * r.radius
            return most + 1e-9 * (abs(most) + q.length * r.length)

        stack = [(root, root)]
        while stack:
            q, r = stack.pop()
            if not len(q.queries) or not len(r.rows) or bound(q, r) < worst[q.queries].min():
                continue
            if q.children or r.children:
                pairs = [(a, b) for a in q.children or [q] for b in r.children or [r]]
                stack.extend(sorted(pairs, key=lambda pair: bound(*pair)))  # the most promising is next
                continue
            scores = asked[q.queries] @ vectors[r.rows].T
            for i, own in zip(q.queries, scores):
                near = np.flatnonzero((own >= worst[i]) & (ids[r.rows] != asked_ids[i]))
                at = np.concatenate([best[i][0], r.rows[near]])
                value = np.concatenate([best[i][1], own[near]])
                keep = best_of(-value, ids[at], k)
                best[i] = at[keep], value[keep]
                if len(keep) == k:
                    worst[i] = value[keep[-1]]
        of = np.repeat(np.arange(len(asked)), [len(at) for at, _ in best])
        return of, np.concatenate([at for at, _ in best]), np.concatenate([value for _, value in best])

    return search


def highest_products(table: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors of ``table`` with the highest inner product with each row of ``queries`` (both ``vec_id``,
    ``embedding``), without the row of the same ``vec_id``: ``query_id``, ``rank``, ``vec_id``, ``score``, ties to
    the smaller ``vec_id``.

    Components x count as floor(``scale`` * x). Vectors that are null, empty or hold a null or non-finite component
    take no part.
    """
    def whole(df: DataFrame) -> DataFrame:
        return usable(df).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * float(scale)).cast("double")))

    return search_in_blocks(whole(table), whole(queries), _dual_tree(k), k, "long", descending=True)


def highest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 ``embeddings`` with the highest score for every row whose ``vec_id`` is divisible by 20."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return highest_products(table, table.where("vec_id % 20 = 0"))

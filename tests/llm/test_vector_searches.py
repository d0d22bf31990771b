"""Vector searches compared with brute force, with odd vectors among them."""

import numpy as np
import pytest

from lakeforge.llm.neighbours import nearest
from lakeforge.llm.top_scores import highest_products

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    found = np.concatenate([rng.normal(size=(700, 16)), np.repeat(rng.normal(size=(1, 16)), 200, axis=0),
                            rng.normal(size=(20, 1, 16)).repeat(15, axis=1).reshape(-1, 16)
                            + 0.01 * rng.normal(size=(300, 16))])
    return found.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(5000, None), (5020, []), (5040, [None] * 16), (5060, [float("nan")] * 16), (5080, [float("inf")] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(4)


def best(scores, own, k):
    order = [int(i) for i in np.lexsort((np.arange(len(scores)), scores)) if i != own]
    return order[:k]


def test_highest_products_are_exact(table, vectors):
    whole = np.floor(64 * vectors.astype(float))
    got = {}
    for r in highest_products(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: [(i, int(whole[q] @ whole[i])) for i in best(-(whole @ whole[q]), q, 20)]
                   for q in range(0, len(vectors), 20)}


def test_nearest_vectors_are_found(table, vectors):
    exact = vectors.astype(float)
    hits = total = 0
    got = {}
    for r in nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(np.sqrt(np.square(exact[r.query_id] - exact[r.vec_id]).sum()), rel=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, len(vectors), 20):
        want = best(np.sqrt(np.square(exact - exact[q]).sum(axis=1)), q, 10)
        hits, total = hits + len(set(want) & set(got[q])), total + len(want)
    assert hits >= 0.9 * total


def test_every_query_gets_all_the_neighbours_there_are(spark):
    rng = np.random.default_rng(2)
    few = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(8, 16)))]
    far = [(100 + i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 12)) * np.where(np.arange(200) < 5, 9, 1)[:, None])]
    table = spark.createDataFrame(few + far, SCHEMA)
    got = {}
    for r in nearest(table, table.where("vec_id < 105")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for rows, queries in ((few, range(8)), (far, range(100, 105))):
        exact = np.array([v for _, v in rows], np.float32).astype(float)
        for q in queries:
            own = q - rows[0][0]
            want = [i + rows[0][0] for i in best(np.sqrt(np.square(exact - exact[own]).sum(axis=1)), own, 10)]
            assert len(got[q]) == len(want) and (q >= 100 or got[q] == want)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(empty, empty).count() == 0 and highest_products(empty, empty).count() == 0

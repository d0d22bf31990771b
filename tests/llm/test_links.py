"""Linking of similar items on small made-up inputs."""

import os

import numpy as np

from lakeforge.llm import arrays
from lakeforge.llm.links import connected_components
from lakeforge.llm.tables import Versions


def test_close_pairs_equal_a_comparison_of_sets():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = [np.concatenate([base[rng.random(60) < 0.93], rng.integers(0, 1 << 63, int(rng.integers(0, 6)), dtype=np.uint64)])
            for _ in range(40)] + [np.zeros(0, np.uint64)] * 2 + [np.repeat(base[:1], 5), base[:1]]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    left, right = (side.reshape(-1) for side in np.indices((len(sets), len(sets))))
    plain = [set(s.tolist()) for s in sets]
    wanted = [bool(plain[i] & plain[j]) and 100 * len(plain[i] & plain[j]) >= 80 * len(plain[i] | plain[j])
              for i, j in zip(left, right)]
    assert arrays.close_pairs((np.concatenate(sets), offsets), left, right, 80).tolist() == wanted
    assert 100 < sum(wanted) < len(wanted) - 100


def test_least_linked_follows_chains():
    nodes, least = arrays.least_linked(np.array([5, 9, 7, 30]), np.array([9, 7, 3, 20]))
    assert dict(zip(nodes.tolist(), least.tolist())) == {5: 3, 7: 3, 9: 3, 30: 20}


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_a_new_version_deletes_only_the_last_one(spark, tmp_path):
    other = str(tmp_path / "other")
    spark.range(3).write.parquet(other)
    versions = Versions("versions")
    first = versions.save(spark.read.parquet(other))
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    second = versions.save(first.selectExpr("id + 1 AS id"))
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]
    assert not os.path.exists(folder) and spark.read.parquet(other).count() == 3

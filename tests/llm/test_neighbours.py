"""Neighbour search at the shipped settings against a search through all vectors."""

import numpy as np
import pytest

from barforge.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, block string"


def made_up(clustered, rows=6000, width=32):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((rows, width))
    if clustered:
        vectors = random.standard_normal((60, width))[random.integers(0, 60, rows)] + 0.1 * vectors
    return vectors.astype(np.float32)


def ranked(vectors, query, count):
    scores = (vectors * vectors[query]).sum(axis=1)
    return [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:count], scores


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_over_several_blocks(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 2500)
    vectors = made_up(clustered)
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], VECTORS)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    hits, exact = 0, vectors.astype(float)
    for query, near in found.sort_values("rank").groupby("query_id"):
        best, scores = ranked(exact, query, 20)
        assert near["rank"].tolist() == list(range(1, 21)) and near["score"].tolist() == scores[near["vec_id"]].tolist()
        hits += len(set(best) & set(near["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits / (60 * 20) >= 0.95


def test_clustered_vectors_need_few_scores():
    vectors = made_up(True).astype(float)
    forest = neighbours.Forest.build(np.arange(len(vectors)), vectors)
    scored = [n for *_, n in forest.search(np.arange(50), vectors[:50], 20)]
    assert len(scored) == 50 and np.mean(scored) < len(vectors) / 4


def test_vectors_without_clusters_are_compared_few_times(monkeypatch):
    vectors, looks, nearest = made_up(False).astype(float), [], neighbours.Forest._nearest
    monkeypatch.setattr(neighbours.Forest, "_nearest", lambda *args: looks.append(1) or nearest(*args))
    forest = neighbours.Forest.build(np.arange(len(vectors)), vectors)
    found = list(forest.search(np.arange(300), vectors[:300], 20))
    assert sorted(q for q, *_ in found) == list(range(300)) and len(looks) < 12 * 300


def test_ties_and_odd_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 16)).astype(np.float32)
    vectors[100:] = vectors[100]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, []), (304, [None] * 16), (400, [1.0, 2.0])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*r, "x") for r in odd]
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").toPandas()
    assert found[found.query_id == 200].vec_id.tolist() == ranked(vectors.astype(float), 200, 5)[0]
    assert set(found.query_id) == {0, 100, 200}
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0

"""Hard negatives against a search through all rows."""

import numpy as np
import pytest

from barforge.llm import hard_negatives
from barforge.llm.multi_index import MultiIndex
from tests.llm.tables import write_tables

ROWS = "vec_id long, embedding array<float>, label int, width string, block int, limits string"


def all_rows(rows):
    """The expected result by scoring every pair in Python's own whole numbers."""
    used = {}
    for vec_id, vector, label in rows:
        if label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        used[vec_id] = label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]
    out = set()
    for anchor, (own, query) in used.items():
        if anchor % 100:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), i, label)
            for i, (label, v) in used.items() if i != anchor and len(v) == len(query)
        )
        for positive, i in [(-s, i) for s, i, label in ranked if label == own][:5]:
            hard = [(-s, j) for s, j, label in ranked if label != own and 80 * positive <= -100 * s <= 100 * positive]
            out |= {(anchor, i, rank, j, positive, s) for rank, (s, j) in enumerate(hard[:5], 1)}
    return out


def mined(spark, folder, rows):
    write_tables(spark, folder, embeddings=([(*r, "clash", 1, "clash") for r in rows], ROWS))
    found = [tuple(r) for r in hard_negatives.mine_embeddings(spark, folder).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("clustered", [True, False])
def test_result_equals_a_search_through_all_rows(spark, scratch, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    random = np.random.default_rng(5)
    centres = random.standard_normal((12, 16))
    vectors = random.standard_normal((1200, 16)) * (0.1 if clustered else 1) + clustered * centres[random.integers(0, 12, 1200)]
    rows = [(i, v.tolist(), int(random.integers(0, 10))) for i, v in enumerate(vectors)]
    assert mined(spark, scratch, rows) == all_rows(rows)


def test_odd_rows(spark, scratch):
    random = np.random.default_rng(6)
    rows = [(i, [0.5, 0.25, 0.125], i % 3) for i in range(250)]
    rows += [(300, None, 1), (400, [None, 1.0, 1.0], 1), (500, [float("nan")] * 3, 1), (600, [1.0, 1.0, 1.0], None)]
    rows += [(700, [0.0] * 3, 1), (800, [], 2), (801, [], 2), (802, [], 3), (900, [-1.0, 0.0, 0.0], 4), (901, [float("inf")] * 3, 4)]
    rows += [(1000 + i, random.standard_normal(5).tolist(), i % 4) for i in range(150)]
    assert mined(spark, scratch, rows) == all_rows(rows)


def test_no_rows(spark, scratch):
    assert mined(spark, scratch, []) == set()


def test_clustered_vectors_need_few_cells():
    random = np.random.default_rng(7)
    centres = random.integers(-200, 200, (8, 32))
    values = centres[random.integers(0, 8, 4000)] + random.integers(-3, 4, (4000, 32))
    index = MultiIndex.build(np.arange(4000), np.zeros(4000, int), values)
    bounds = [bound for bound, _ in index.cells(values[0])]
    best = np.sort(values @ values[0])[-5]
    assert bounds == sorted(bounds, reverse=True)
    assert sum(bound >= best for bound in bounds) < len(bounds) / 2
    for bound, rows in index.cells(values[0]):
        assert (index.values[rows] @ values[0]).max() <= bound

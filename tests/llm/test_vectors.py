"""Vector searches against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from velolake.llm import nearest, top_products


@pytest.fixture(scope="module")
def table(spark):
    """Made-up vectors: clusters, one very common vector, ties, null, zero and broken ones."""
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((8, 12))
    rows = [(i, (centres[i % 8] + 0.4 * draw.standard_normal(12)).tolist()) for i in range(1200)]
    rows += [(i, [0.5] * 12) for i in range(1200, 1500)]
    rows += [(1500, None), (1520, [0.0] * 12), (1540, [float("nan")] * 12), (1560, [1.0] * 11 + [None]), (1580, [1.0, 2.0]), (1600, [float("inf")] * 12)]
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, block string, bound int")


def vectors(table, zero):
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect() if r["vec_id"] < 1500 or zero and r["vec_id"] == 1520]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)


def test_nearest_recall(table):
    ids, data = vectors(table, zero=False)
    found = nearest.nearest(table, "id % 50 = 0", 10).toPandas()
    hits, asked = 0, ids[ids % 50 == 0]
    assert set(found.query_id) == set(asked.tolist())
    for query in asked:
        apart = np.sqrt(((data - data[ids == query]) ** 2).sum(1))
        apart[ids == query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert own.score.tolist() == pytest.approx([apart[ids == i][0] for i in own.vec_id], abs=1e-12)
        hits += len(set(own.vec_id) & set(ids[np.lexsort((ids, apart))[:10]].tolist()))
    assert hits / (10 * len(asked)) >= 0.95


def test_stopping_test_leaves_vectors_out():
    draw = np.random.default_rng(2)
    data, weights = draw.standard_normal((4000, 64)), draw.standard_normal((64, nearest.DIMENSIONS))
    ids, limit = np.arange(len(data)), nearest.chi_square(0.95, nearest.DIMENSIONS)
    measured = hits = 0
    for query in range(40):
        others, apart = ids != query, np.sqrt(((data - data[query]) ** 2).sum(1))
        projected = (((data - data[query]) @ weights) ** 2).sum(1)
        found, _, rows = nearest.verify(data[query], projected[others], data[others], ids[others], 10, np.inf, limit)
        measured += rows
        hits += len(set(found) & set(np.argsort(np.where(others, apart, np.inf))[:10]))
    assert measured < 0.75 * 40 * len(data)
    assert hits >= 0.9 * 400


def test_products_are_exact(table):
    ids, data = vectors(table, zero=True)
    data = np.floor(64 * data).astype(np.int64)
    found = top_products.highest_products(table, "id % 20 = 0", 15).toPandas()
    asked = ids[ids % 20 == 0]
    assert set(found.query_id) == set(asked.tolist())
    for query in asked:
        score, others = data @ data[ids == query][0], ids != query
        best = np.lexsort((ids[others], -score[others]))[:15]
        own = found[found.query_id == query].sort_values("rank")
        assert list(zip(own.vec_id, own.score)) == list(zip(ids[others][best], score[others][best]))


def test_few_and_no_vectors(table):
    few = table.filter("vec_id < 4")
    assert nearest.nearest(few, "id = 0", 10).count() == top_products.highest_products(few, "id = 0", 10).count() == 3
    none = table.limit(0)
    assert nearest.nearest(none, "id = 0", 10).count() == top_products.highest_products(none, "id = 0", 10).count() == 0


def test_chi_square():
    assert nearest.chi_square(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert nearest.chi_square(0.99, 16) == pytest.approx(32.0, abs=1e-2)

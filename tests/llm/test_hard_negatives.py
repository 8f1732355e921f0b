"""Hard negatives against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from velolake.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters that labels share, one very common vector, ties, and rows that take no part."""
    draw = np.random.default_rng(9)
    centres = draw.standard_normal((12, 10))
    rows = [(i, (centres[i % 12] + 0.3 * draw.standard_normal(10)).tolist(), i // 12 % 3) for i in range(900)]
    rows += [(i, [0.5] * 10, i % 2) for i in range(900, 1200)]
    rows += [(1200, [1.0] * 10, None), (1210, None, 1), (1220, [float("nan")] * 10, 1), (1230, [None] * 10, 1), (1240, [-9.0] * 10, 7), (1250, [0.0] * 10, 2)]
    return [(i, v, label, "x", 1) for i, v, label in rows]


def expected(rows, every, positives=5, negatives=10):
    rows = [r for r in rows if r[2] is not None and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    data = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(np.float64)).astype(np.int64)
    found = []
    for a in np.flatnonzero(ids % every == 0):
        score = data @ data[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
            found += [(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits, 1)]
    return sorted(tuple(int(x) for x in f) for f in found)


@pytest.mark.parametrize("cell_rows", [8, 1 << 10])
def test_equals_all_pairs(spark, monkeypatch, rows, cell_rows):
    monkeypatch.setattr(hn, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hn, "FIRST_ROWS", 40)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 64)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "id % 30 = 0")
    assert sorted(map(tuple, found.collect())) == expected(rows, 30)


def test_visits_fall_and_leave_out_only_what_cannot_fit(monkeypatch, rows):
    """Every row in a window lies in a visited cell, and clustered vectors leave cells unvisited."""
    data = np.floor(256 * np.array([r[1] for r in rows[:900]]))
    codes = hn.codebook(data[:, :5], 10), hn.codebook(data[:, 5:], 10)
    own = [hn.nearest_code(half, c) for half, c in zip((data[:, :5], data[:, 5:]), codes)]
    radii = tuple(np.array([np.linalg.norm(half[o == i] - c[i], axis=1).max(initial=0) for i in range(len(c))]) for half, o, c in zip((data[:, :5], data[:, 5:]), own, codes))
    held = np.zeros((10, 10), int)
    np.add.at(held, tuple(own), 1)
    cells, visited = hn.Cells(codes, radii, held, held, held), 0
    for anchor in data[:40]:
        scores = data @ anchor
        low, high = np.sort(scores)[[-30, -10]]
        seen = list(cells.visits(anchor, np.array([low]), np.array([high])))
        assert {(own[0][i], own[1][i]) for i in np.flatnonzero((scores >= low) & (scores <= high))} <= set(seen)
        visited += len(seen)
    assert visited < 0.6 * 40 * (held > 0).sum()


def test_repeated_few_and_no_rows(spark, rows):
    table = spark.createDataFrame(rows[:2] * 2 + [(77, rows[0][1], 2, "x", 1)], SCHEMA)
    found = hn.hard_negatives(table, "id = 0").collect()
    assert {r["anchor_id"] for r in found} <= {0}
    assert hn.hard_negatives(spark.createDataFrame(rows[:1], SCHEMA), "id = 0").count() == 0
    assert hn.hard_negatives(table.limit(0), "id = 0").count() == 0

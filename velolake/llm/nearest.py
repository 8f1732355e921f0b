"""Approximate nearest neighbours by stable random projections and kd-trees.

Each vector is projected to a few dimensions with Gaussian weights. The square of a projected
distance, divided by that of the true one, then follows a chi-square distribution, whatever the
vectors. A kd-tree over the projections splits the table into blocks and each block into
leaves. A query takes projected neighbours one after another and measures their vectors exactly,
until the test holds: a vector nearer than its k-th would, with the chosen
confidence, have been met already. The few blocks around a query come first; the k-th distance
found there decides which of the others it has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.vectors import block_count, matrix, ranked, search, usable

DIMENSIONS = 32
LEAF_ROWS = 64
#: Blocks that a query visits first, to bound the distance of its k-th neighbour.
FIRST_BLOCKS = 4
SAMPLE_ROWS = 20_000
FOUND = "query_id long, vec_id long, score double"


def chi_square(confidence: float, dimensions: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays under with the given confidence."""

    def under(x: float) -> float:
        term = total = 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 100.0 * dimensions
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if under(middle) < confidence else (low, middle)
    return high


def _split(points: np.ndarray, parts: int) -> tuple | None:
    """A kd-tree with the given number of leaves: (axis, place, left, right), cut in proportion along the widest axis."""
    if parts < 2:
        return None
    axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
    place = float(np.quantile(points[:, axis], (parts // 2) / parts)) if len(points) else 0.0
    right = points[:, axis] > place
    return axis, place, _split(points[~right], parts // 2), _split(points[right], parts - parts // 2)


def _leaves(tree: tuple | None, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of each leaf, from left to right."""
    if tree is None:
        yield rows
    else:
        axis, place, left, right = tree
        beyond = points[rows, axis] > place
        yield from _leaves(left, points, rows[~beyond])
        yield from _leaves(right, points, rows[beyond])


def _regions(tree: tuple | None, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if tree is None:
        yield low, high
    else:
        axis, place, left, right = tree
        edge = np.arange(len(low)) == axis
        yield from _regions(left, low, np.where(edge, np.minimum(high, place), high))
        yield from _regions(right, np.where(edge, np.maximum(low, place), low), high)


def _apart(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)


def verify(vector: np.ndarray, projected: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, bound: float, limit: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and distances of the k nearest vectors found within ``bound``, and how many were measured.

    ``projected`` holds the squared projected distances; rows are measured in their order, in growing steps,
    until the next one is beyond ``limit`` times the square of the k-th distance so far.
    """
    order, at, step = np.argsort(projected), 0, 4 * k
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    while at < len(order) and projected[order[at]] <= limit * bound * bound + 1e-9:
        taken = order[at : at + step]
        taken = taken[projected[taken] <= limit * bound * bound + 1e-9]
        best = np.concatenate([best, np.sqrt(((vectors[taken] - vector) ** 2).sum(1))])
        best_ids = np.concatenate([best_ids, ids[taken]])
        first = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[first], best[first]
        bound = min(bound, best[-1]) if len(best) == k else bound
        at, step = at + len(taken), 2 * step
    return best_ids[best <= bound], best[best <= bound], at


def nearest(table: DataFrame, queries: str, k: int, vec_id: str = "vec_id", embedding: str = "embedding", confidence: float = 0.95) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the k nearest found for each query.

    Queries are the usable rows that meet the SQL condition ``queries`` on column ``id``; every other
    usable row is a candidate. Ties go to the smaller id. The blocks are fitted on a sample of
    about ``SAMPLE_ROWS`` vectors; all vectors are indexed. Null, zero and broken vectors take no part.
    """
    rows = usable(table, vec_id, embedding, zero=False).checkpoint()
    total = rows.count()
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.filter(draw * total < SAMPLE_ROWS).select("vector").toArrow()
    length = len(sample["vector"][0]) if len(sample) else 1
    weights = np.random.default_rng(11).standard_normal((length, DIMENSIONS))
    tree = _split(matrix(sample["vector"]) @ weights if len(sample) else np.zeros((0, DIMENSIONS)), block_count(total))
    low, high = (np.array(x) for x in zip(*_regions(tree, np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))))
    limit = chi_square(confidence, DIMENSIONS)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, block = matrix(batch.column("vector")) @ weights, np.zeros(len(batch), np.int32)
            for i, own in enumerate(_leaves(tree, points, np.arange(len(batch)))):
                block[own] = i
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(block)], ["id", "vector", "region"])

    placed = rows.mapInArrow(locate, "id long, vector array<double>, region int").checkpoint()
    # Equal vectors share a region however many they are; a crowded region becomes several blocks.
    crowd = {r["region"]: r["count"] for r in placed.groupBy("region").count().collect()}
    usual = max(1, 2 * total // len(low))
    parts = np.array([max(1, -(-crowd.get(i, 0) // usual)) for i in range(len(low))])
    first = np.cumsum(parts) - parts
    spread = F.array(*map(F.lit, parts.tolist())), F.array(*map(F.lit, first.tolist()))
    blocks = placed.withColumn("block", F.get(spread[1], "region") + F.pmod(F.xxhash64("id"), F.get(spread[0], "region"))).drop("region")

    def measure(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(data) and len(asked):
            ids, vectors = data["id"].to_numpy(), matrix(data["vector"])
            points, own = vectors @ weights, _split(vectors @ weights, -(-len(ids) // LEAF_ROWS))
            leaves = [x for x in _leaves(own, points, np.arange(len(ids))) if len(x)]
            lowest, highest = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
            for query, vector, bound in zip(asked["query_id"].to_numpy(), matrix(asked["query_vector"]), asked["query_bound"].to_numpy()):
                point = vector @ weights
                near = np.concatenate([leaves[i] for i in np.flatnonzero(_apart(point, lowest, highest) <= limit * bound * bound + 1e-9)] or [np.zeros(0, np.int64)])
                near = near[ids[near] != query]
                best_ids, best, _ = verify(vector, ((points[near] - point) ** 2).sum(1), vectors[near], ids[near], k, bound, limit)
                found.append((np.full(len(best), query), best_ids, best))
        columns = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table(dict(zip(["query_id", "vec_id", "score"], (pa.array(np.concatenate(c)) for c in columns))))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks to visit: the closest for a query without a bound, later all others within it."""
        for batch in batches:
            reached = []
            for vector, bound, seen in zip(matrix(batch.column("vector")), batch.column("bound").to_numpy(), batch.column("seen").to_pylist()):
                apart = _apart(vector @ weights, low, high)
                regions = np.argsort(apart)[:FIRST_BLOCKS] if seen is None else np.flatnonzero(apart <= limit * bound * bound + 1e-9)
                reached.append(np.setdiff1d(np.concatenate([np.arange(first[i], first[i] + parts[i]) for i in regions] or [first[:0]]), seen or []).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "vector", "bound")), pa.array(reached, pa.list_(pa.int64()))], ["id", "vector", "bound", "seen"])

    def visit(asked: DataFrame) -> DataFrame:
        return search(blocks, asked.select("id", "vector", "bound", F.explode("seen").alias("block")), measure, FOUND)

    routed, endless = "id long, vector array<double>, bound double, seen array<long>", F.lit(float("inf"))
    asked = rows.filter(queries).select("id", "vector", endless.alias("bound"), F.lit(None).cast("array<long>").alias("seen"))
    asked = asked.mapInArrow(route, routed).checkpoint()
    start = visit(asked).checkpoint()
    # At most k rows of each first block: the k-th of them all is the bound.
    bounds = start.groupBy(F.col("query_id").alias("id")).agg(F.get(F.sort_array(F.collect_list("score")), F.lit(k - 1)).alias("bound"))
    rest = asked.drop("bound").join(bounds, "id", "left").select("id", "vector", F.coalesce("bound", endless).alias("bound"), "seen")
    found = start.unionByName(visit(rest.mapInArrow(route, routed).checkpoint()))
    return ranked(found, [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")

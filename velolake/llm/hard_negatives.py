"""Hard negatives from an inverted multi-index.

Vectors are cut into two halves, each with a codebook of its own; a pair of codes is a cell. For an
anchor, the product with a code, plus or less the anchor's length times the code's radius,
bounds the half scores of all vectors of that code. A heap visits the cells by falling sum of both
halves' upper bounds, without listing all pairs of codes.

A search asks for the best rows in windows of scores. It runs in two steps: first the cells at
the top of the heap that hold some rows, whose scores raise each window's lower end, then every other cell
that can still hold a row for a window. What is left out is proven not to belong, so results are
exact. Positives are searched in one open window, negatives in a window for each positive.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.vectors import matrix, search, usable

SAMPLE_ROWS = 1 << 14
CELL_ROWS, MOST_CODES = 1 << 10, 256
#: Rows of a cell that one task compares; a larger cell is split.
BLOCK_ROWS = 1 << 12
#: The first step of a search visits cells until they hold this many rows.
FIRST_ROWS = 1 << 11
SCORES = 1 << 21
BEYOND = 1e300


@dataclass(frozen=True)
class Cells:
    """``codes`` and ``radii`` of both halves; ``rows`` of each cell, and the numbers of its first block and of its blocks."""

    codes: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    rows: np.ndarray
    first: np.ndarray
    blocks: np.ndarray

    def visits(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cells that can hold a row with a score in one of the windows, by falling upper bound."""
        half, upper, lower = self.codes[0].shape[1], [], []
        for own, codes, radii in zip((anchor[:half], anchor[half:]), self.codes, self.radii):
            middle, reach = codes @ own, np.linalg.norm(own) * radii + 1e-6
            upper.append(middle + reach)
            lower.append(middle - reach)
        one, two = (np.argsort(-u, kind="stable") for u in upper)
        heap = [(-upper[0][one[0]] - upper[1][two[0]], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < least.min():
                return
            if j + 1 < len(two):
                heapq.heappush(heap, (-upper[0][one[i]] - upper[1][two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-upper[0][one[i + 1]] - upper[1][two[0]], i + 1, 0))
            cell = one[i], two[j]
            if self.rows[cell] and ((least <= -bound) & (most >= lower[0][one[i]] + lower[1][two[j]])).any():
                yield cell

    def first_visits(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[tuple[int, int]]:
        seen, held = [], 0
        for cell in self.visits(anchor, least, most):
            seen.append(cell)
            held += self.rows[cell]
            if held >= FIRST_ROWS:
                break
        return seen


def codebook(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``count`` clusters of the points by Lloyd's algorithm."""
    centres = points[np.random.default_rng(5).permutation(len(points))[:count]]
    for _ in range(rounds):
        own = nearest_code(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], 1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_code(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(1) - 2 * points @ codes.T).argmin(1)


def index_cells(rows: DataFrame) -> tuple[DataFrame, Cells | None]:
    """The rows with the ``block`` that they are searched in, and the index. ``rows`` has ``id``, ``row``, ``label`` and ``vector``.

    Codebooks are fitted on at most ``SAMPLE_ROWS`` rows; every row gets its cell, and radii and sizes cover all rows.
    """
    total = rows.count()
    if not total:
        return rows.withColumn("block", F.lit(0).cast("long")), None
    drawn = rows.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < F.lit(SAMPLE_ROWS / total * (1 << 30))).select("vector")
    sample = matrix(drawn.limit(SAMPLE_ROWS).toArrow()["vector"]) if drawn.head(1) else matrix(rows.select("vector").limit(1).toArrow()["vector"])
    half, count = sample.shape[1] // 2, int(np.clip(np.sqrt(total / CELL_ROWS), 1, MOST_CODES))
    codes = codebook(sample[:, :half], count), codebook(sample[:, half:], count)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            for half_vectors, name, own in zip((vectors[:, :half], vectors[:, half:]), "ab", codes):
                code = nearest_code(half_vectors, own)
                batch = batch.append_column(f"code_{name}", pa.array(code.astype(np.int32)))
                batch = batch.append_column(f"radius_{name}", pa.array(np.linalg.norm(half_vectors - own[code], axis=1)))
            yield batch

    schema = "id long, row long, label string, vector array<double>, code_a int, radius_a double, code_b int, radius_b double"
    placed = rows.select("id", "row", "label", "vector").mapInArrow(assign, schema).checkpoint()
    # At most MOST_CODES squared rows.
    sizes = placed.groupBy("code_a", "code_b").agg(F.count("*").alias("rows"), F.max("radius_a").alias("a"), F.max("radius_b").alias("b")).toPandas()
    held, radii = np.zeros((len(codes[0]), len(codes[1])), np.int64), (np.zeros(len(codes[0])), np.zeros(len(codes[1])))
    held[sizes.code_a, sizes.code_b] = sizes["rows"]
    np.maximum.at(radii[0], sizes.code_a, sizes.a)
    np.maximum.at(radii[1], sizes.code_b, sizes.b)
    blocks = -(-held // BLOCK_ROWS)
    first = (np.cumsum(blocks) - blocks.ravel()).reshape(blocks.shape)
    cells = Cells(codes, radii, held, first, blocks)
    places = rows.sparkSession.createDataFrame([(int(a), int(b), int(first[a, b]), int(blocks[a, b])) for a, b in zip(*np.nonzero(held))], "code_a int, code_b int, first long, blocks long")
    block = F.col("first") + F.pmod(F.xxhash64("row"), F.col("blocks"))
    return placed.join(F.broadcast(places), ["code_a", "code_b"]).select("id", "row", "label", "vector", block.alias("block")), cells


def best_in_windows(index: DataFrame, cells: Cells, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor: ``query_id`` (the anchor's ``row``), ``window``, ``rank``, ``id``, ``row`` and ``score``.

    ``asked`` has ``id`` (the row number), ``own`` (the vector's id), ``label``, ``vector``, and as many ``least`` and
    ``most`` scores for every anchor. Only rows of the anchor's label count, or only those of others.
    """
    columns = [c for c in asked.columns if c != "block"]

    def visit(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, least, most, before = (matrix(batch.column(c)) if len(batch) else np.zeros((0, 1)) for c in ("vector", "least", "most", "before"))
                for i in range(len(batch)):
                    cells_now = cells.first_visits(vectors[i], before[i], most[i])
                    if not first:
                        seen = set(cells_now)
                        cells_now = [c for c in cells.visits(vectors[i], least[i], most[i]) if c not in seen]
                    blocks = [b for c in cells_now for b in range(cells.first[c], cells.first[c] + cells.blocks[c])]
                    if blocks:
                        yield batch.take(pa.array(np.full(len(blocks), i))).append_column("block", pa.array(blocks, pa.int64()))

        return run

    def score(data: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0),)]
        if len(data) and len(queries):
            data = data.sort_by([("id", "ascending"), ("row", "ascending")])
            ids, numbers, labels, vectors = data["id"].to_numpy(), data["row"].to_numpy(), data["label"].to_numpy(), matrix(data["vector"])
            step = max(1, SCORES // len(ids))
            for at in range(0, len(queries), step):
                part = queries.slice(at, step)
                scores = matrix(part["query_vector"]) @ vectors.T
                fits = (part["query_label"].to_numpy()[:, None] == labels) == same_label
                fits &= part["query_own"].to_numpy()[:, None] != ids
                least, most = matrix(part["query_least"]), matrix(part["query_most"])
                for window in range(least.shape[1]):
                    own = np.where(fits & (scores >= least[:, window, None]) & (scores <= most[:, window, None]), scores, -np.inf)
                    if len(ids) > k:
                        own[own < np.partition(own, len(ids) - k, axis=1)[:, len(ids) - k, None]] = -np.inf
                    query, row = np.nonzero(own > -np.inf)
                    order = np.lexsort((row, -own[query, row], query))
                    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
                    query, row = query[order], row[order]
                    found.append((part["query_id"].to_numpy()[query], np.full(len(row), window), ids[row], numbers[row], own[query, row]))
        return pa.table(dict(zip(["query", "window", "id", "row", "score"], (pa.array(np.concatenate(c)) for c in zip(*found)))))

    def step(rows: DataFrame, first: bool) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
        sent = rows.mapInArrow(visit(first), f"{fields}, block long").checkpoint()
        return search(index, sent, score, "query long, window long, id long, row long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    asked = asked.select(*columns, F.col("least").alias("before")).checkpoint()
    some = best(step(asked, True)).checkpoint()
    reached = some.filter(F.col("rank") == k).groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached"))
    raised = F.transform("least", lambda x, i: F.greatest(x, F.coalesce(F.col("reached")[i.cast("long")], x)))
    rest = asked.join(reached, asked["id"] == reached["query"], "left").select(*columns, "before", raised.alias("raised")).drop("least").withColumnRenamed("raised", "least")
    return best(some.drop("rank").unionByName(step(rest, False)))


def hard_negatives(
    table: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: float = 256.0,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The positives of an anchor are the rows of its label with the highest inner products. For each
    one, the negatives are the best rows of other labels whose score is from ``least`` to ``most`` percent of the positive's.
    Component x counts as floor(scale * x). Anchors are the usable rows that meet the SQL condition
    ``anchors`` on column ``id``. Ties go to the smaller id. Rows without a label and with null or
    broken vectors take no part; rows that repeat an id count each, but never for an anchor of that id.
    """
    rows = usable(table, vec_id, embedding, keep=[F.col(label).cast("string").alias("label")]).filter("label IS NOT NULL")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))).withColumn("row", F.monotonically_increasing_id())
    index, cells = index_cells(rows.checkpoint())
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if cells is None:
        return table.sparkSession.createDataFrame([], result)
    index = index.checkpoint()
    open_end = lambda x: F.array(F.lit(x))
    asked = index.filter(anchors).select(F.col("row").alias("id"), F.col("id").alias("own"), "label", "vector", open_end(-BEYOND).alias("least"), open_end(BEYOND).alias("most"))
    near = best_in_windows(index, cells, asked, True, positives).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")).checkpoint()

    # As many windows for every anchor; those without a positive hold no score.
    share = lambda percent, none: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("near", i)["score"] * percent / 100, F.lit(none)))
    windows = asked.drop("least", "most").join(near, F.col("id") == F.col("query")).select("id", "own", "label", "vector", share(least, BEYOND).alias("least"), share(most, -BEYOND).alias("most"))
    found = best_in_windows(index, cells, windows, False, negatives).select("query", "window", "rank", F.col("id").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
    positive = F.get("near", F.col("window").cast("int"))
    named = asked.select(F.col("id").alias("query"), F.col("own").alias("anchor_id"))
    return found.join(near, "query").join(named, "query").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].cast("long").alias("positive_score"), "negative_score"
    )

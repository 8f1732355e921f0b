"""Exact search for the highest inner products with an impact-ordered index.

A vector's components become integers, its impacts. Each block of rows keeps its postings (row,
component, impact) in segments of falling impact: first those of the highest power of two. A
search adds up one segment after the other for all queries at once. What the segments still
to come can add to a row is at most the length of the rest of its vector times that of the
query. So the search stops only when that proves that few rows can be among the best, and
those are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.vectors import block_count, matrix, ranked, search, usable

#: Rows of a block that are scored again at the latest, in units of k.
FEW = 4
SUMS = 1 << 21


def _segments(impacts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Segments by falling impact as matrices (zero where a row has no posting), each with the lengths of what is left after it."""
    level = np.frexp(np.abs(impacts))[1]
    segments = []
    for top in np.unique(level[level > 0])[::-1]:
        rest = np.where(level < top, impacts, 0)
        segments.append((np.where(level == top, impacts, 0), np.sqrt((rest**2).sum(1))))
    return segments


def highest_products(table: DataFrame, queries: str, k: int, scale: float = 64.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k rows with the highest integer inner product for each query.

    Component x counts as floor(scale * x). Queries are the usable rows that meet the SQL condition
    ``queries`` on column ``id``; every other usable row is a candidate. Ties go to the smaller
    id. Null and broken vectors take no part. Products must stay below 2**53.
    """
    rows = usable(table, vec_id, embedding).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))).checkpoint()
    count = block_count(rows.count())
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))

    def score(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(data) and len(asked):
            ids, impacts = data["id"].to_numpy(), matrix(data["vector"])
            order = np.argsort(ids, kind="stable")
            ids, impacts = ids[order], impacts[order]
            segments = _segments(impacts)
            names, wanted = asked["query_id"].to_numpy(), matrix(asked["query_vector"])
            for at in range(0, len(names), max(1, SUMS // len(ids))):
                query, vectors = names[at : at + max(1, SUMS // len(ids))], wanted[at : at + max(1, SUMS // len(ids))]
                sums, length = np.zeros((len(query), len(ids))), np.sqrt((vectors**2).sum(1))
                sums[query[:, None] == ids] = -np.inf
                possible = np.isfinite(sums)
                for segment, left in segments:
                    sums += vectors @ segment.T
                    doubt = np.outer(length, left) * (1 + 1e-9)
                    if len(ids) > k:
                        sure = np.partition(sums - doubt, len(ids) - k, axis=1)[:, len(ids) - k]
                        possible = np.isfinite(sums) & (sums + doubt >= sure[:, None])
                    if possible.sum() <= FEW * k * len(query):
                        break
                which, row = np.nonzero(possible)
                exact = np.einsum("ij,ij->i", vectors[which], impacts[row]).astype(np.int64)
                best = np.lexsort((ids[row], -exact, which))
                place = np.arange(len(best)) - np.searchsorted(which[best], which[best])
                best = best[place < k]
                found.append((query[which[best]], ids[row[best]], exact[best]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], (pa.array(np.concatenate(c)) for c in zip(*found)))))

    everywhere = rows.filter(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
    found = search(blocks, everywhere, score, "query_id long, vec_id long, score long")
    return ranked(found, [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")

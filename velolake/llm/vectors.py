"""Tables of vectors, and searches of them in blocks of rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import checkpoint_root

#: Queries that a task holds at once; more are searched in several tasks.
QUERY_GROUP = 1 << 15
LEAST_BLOCKS, BLOCK_ROWS = 24, 1 << 13


def usable(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", zero: bool = True, keep: Sequence[Column] = ()) -> DataFrame:
    """``id`` and ``vector`` (doubles), and the columns of ``keep``, of rows whose vector is whole: not null, every component finite, not all zero unless ``zero``.

    Vectors of another length than the commonest (the longer, if two are) and rows without an id are left out.
    """
    rows = table.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"), *keep).filter("id IS NOT NULL")
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("vector") == (common["length"] if common else 0)).filter(F.size("vector") > 0)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, a row for each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def block_count(rows: int) -> int:
    return max(LEAST_BLOCKS, -(-rows // BLOCK_ROWS))


def search(blocks: DataFrame, queries: DataFrame, function, schema: str) -> DataFrame:
    """Runs ``function(rows, queries)`` for each block (column ``block``) and the queries sent to it, in groups of bounded size.

    The queries' columns come with ``query_`` before their names.
    """
    checkpoint_root(blocks.sparkSession)
    groups = max(1, -(-queries.select("id").distinct().count() // QUERY_GROUP))
    own = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    own = own.select(*[F.col(c).alias(f"query_{c}") for c in own.columns])
    rows = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    return rows.groupBy("block", "group").cogroup(own.groupBy("query_block", "query_group")).applyInArrow(function, schema)


def ranked(found: DataFrame, best: list, k: int) -> DataFrame:
    """The first k rows of each query in the order given, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(*best)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

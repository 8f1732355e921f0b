"""Connected components of a graph given by its links, in few rounds however long its chains are, and lookups by group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.session import checkpoint_root

#: Groups with more than this part of all rows, so fewer groups than this, are sent to all tasks.
HOT_PART = 4096


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node in ``links`` (``a``, ``b``, neither null).

    Two steps alternate until no link changes: each node hands its larger neighbours, then
    its smaller ones, to the smallest node that it knows. The links end as one star for each
    component. Minima are combined before the shuffle and joined back, so a node with
    very many links is no single task's work.
    """
    checkpoint_root(links.sparkSession)

    def kept(stars: DataFrame) -> DataFrame:
        return stars.filter("a <> b").distinct().checkpoint()

    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        stars = kept(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        smaller = stars.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = kept(smaller.unionByName(least.select("a", F.col("least").alias("b"))))
        before, now = now, state(stars)
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))


def with_groups(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with the other columns of their group; ``groups`` has one row for each group, and its number of ``rows``.

    Rows of a very large group are matched where they are, instead of meeting in one task. Rows whose
    group is missing are left out.
    """
    checkpoint_root(rows.sparkSession)
    groups = groups.checkpoint()
    total = groups.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    is_hot = F.col("rows") * HOT_PART > total
    hot, cold = groups.filter(is_hot).drop("rows"), groups.filter(~is_hot).drop("rows")
    large = rows.join(F.broadcast(hot), on)
    return large.unionByName(rows.join(F.broadcast(hot.select(on)), on, "left_anti").join(cold, on))

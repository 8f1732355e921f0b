"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the vertex table as a DataFrame and advance it with a join
against the edges and an aggregation per vertex. Lineage is cut with a
reliable checkpoint every few rounds, so a lost executor recomputes at most
those rounds and plans stay shallow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.session import checkpoint_root


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_rounds: int = 1000) -> DataFrame:
    """PageRank with dangling mass spread evenly.

    ``nodes``: column ``id``; ``edges``: ``src``, ``dst``, ``w`` (weights summed per
    pair). Raises when ``max_rounds`` don't suffice. Iterates r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling/N)
    until the L1 change of a round falls below ``tol``. Each round is checkpointed,
    and the round's dangling mass and change come back as two numbers.
    Returns ``id``, ``score``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "id", "left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score"))
             .checkpoint(eager=True))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0))).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (links.join(ranks.select(F.col("id").alias("src"), "score"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("p") * F.col("score")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.select("id", "has_out", F.col("score").alias("old")).join(contrib, "id", "left")
                   .select("id", "has_out", "old",
                           (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"))
                   .checkpoint(eager=True))
        stats = updated.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("change"),
                            F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0)).alias("dangling")).first()
        ranks = updated.select("id", "has_out", "score")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is None or stats["change"] < tol:
            return ranks.select("id", "score")
    raise RuntimeError(f"PageRank still changes by {stats['change']} after {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``nodes``: ``id``; ``edges``: undirected ``a``, ``b``. Each round every vertex
    takes the smallest label among itself and its neighbours, then that label's own
    label, which halves the way left; rounds stop when no label changes. Returns ``id``, ``component``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .distinct().checkpoint(eager=True))
    labels = nodes.select("id", F.col("id").alias("component")).checkpoint(eager=True)
    while True:
        offered = (both.join(labels.select(F.col("id").alias("src"), F.col("component").alias("l")), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("l").alias("offer")))
        updated = (labels.join(offered, "id", "left")
                   .select("id", F.least("component", F.coalesce("offer", "component")).alias("component"),
                           (F.coalesce("offer", "component") < F.col("component")).alias("moved"))
                   .checkpoint(eager=True))
        labels = updated.select("id", "component")
        if updated.where("moved").isEmpty():
            return labels
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = labels.join(onward, "component").select("id", F.least("component", "next").alias("component")).checkpoint(eager=True)

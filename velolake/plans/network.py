"""Station network jobs: flow importance and communities of the trip graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.operators import graph, trips
from velolake.session import checkpoint_root, prepare
from velolake.sources import tables


def _routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pair of stations (``src``, ``dst``, either may be null): all that the graph needs of the feed, parsed once."""
    prepare(spark)
    checkpoint_root(spark)
    return (trips.distinct_trips(tables.trip_lines(spark, source_dir))
            .groupBy(F.col("startstationid").alias("src"), F.col("endstationid").alias("dst"))
            .agg(F.count(F.lit(1)).alias("trips")).checkpoint(eager=True))


def _stations(routes: DataFrame) -> DataFrame:
    return routes.select(F.explode(F.array("src", "dst")).alias("id")).where("id IS NOT NULL").distinct()


def station_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stationary score of a random walk over trips (PageRank, damping 0.85): each
    trip adds weight 1 to its directed edge, round trips are self-loops."""
    routes = _routes(spark, source_dir)
    edges = routes.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst", F.col("trips").cast("double").alias("w"))
    scores = graph.pagerank(_stations(routes), edges)
    # One row per station (thousands), ranked in a single ordered pass.
    w = Window.orderBy(F.col("score").desc(), F.col("id"))
    return scores.select(F.col("id").alias("station_id"), "score", F.row_number().over(w).cast("int").alias("rank"))


def station_communities(spark: SparkSession, source_dir: str, min_trips: int = 20) -> DataFrame:
    """Connected communities of stations linked by at least ``min_trips`` trips
    between them (both directions added)."""
    routes = _routes(spark, source_dir)
    pairs = (routes.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.sum("trips").alias("trips")).where(F.col("trips") >= min_trips))
    labels = graph.connected_components(_stations(routes), pairs.select("a", "b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("station_id"), "component", "size") \
        .withColumnRenamed("component", "community")

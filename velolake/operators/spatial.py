"""Exact k-nearest neighbours on the sphere without comparing all pairs.

Points are placed on a 3-D grid of their positions on the sphere (metres).
Any point within great-circle distance D of a point lies within chord length
D of it, so in its own or one of the 26 adjacent cells of size D. A point is
settled at cell size D when at least k others lie within D: its k nearest are
then all among those candidates, ties included. Unsettled points retry with
the cell size doubled; once the cell size exceeds the sphere's diameter every
point is a candidate, so every point settles. Only unsettled points move on,
and each round compares a point with its neighbourhood, never with all points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake import config
from velolake.functions.parsing import great_circle_m
from velolake.session import checkpoint_root

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _xyz(lat: str, lon: str):
    r = F.lit(config.EARTH_RADIUS_M)
    la, lo = F.radians(lat), F.radians(lon)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def nearest(points: DataFrame, k: int = 3, start_m: float = 250.0) -> DataFrame:
    """``points``: one row per (id, lat, lon). Returns id, rank, neighbour_id, distance_m."""
    spark: SparkSession = points.sparkSession
    x, y, z = _xyz("lat", "lon")
    pts = points.select("id", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                                  for dx, dy, dz in _OFFSETS]))
    checkpoint_root(spark)
    # Every round reads the points again.
    pts = pts.checkpoint(eager=True)
    pending = pts
    size = start_m
    settled_parts = []
    diameter = 2.0 * config.EARTH_RADIUS_M
    while True:
        final = size > diameter

        def cells(df: DataFrame, s: float = size) -> DataFrame:
            return df.select("*", *[F.floor(F.col(c) / s).cast("long").alias(f"c{c}") for c in ("x", "y", "z")])

        probes = (cells(pending).select("*", offsets.alias("o")).select("*", "o.*")
                  .select(F.col("id").alias("qid"), F.col("lat").alias("qlat"), F.col("lon").alias("qlon"),
                          (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                          (F.col("cz") + F.col("dz")).alias("cz")))
        others = cells(pts).select(F.col("id").alias("nid"), F.col("lat").alias("nlat"),
                                   F.col("lon").alias("nlon"), "cx", "cy", "cz")
        pairs = (probes.join(others, ["cx", "cy", "cz"]).where(F.col("qid") != F.col("nid"))
                 .select("qid", "nid", great_circle_m(F.col("qlat"), F.col("qlon"),
                                                      F.col("nlat"), F.col("nlon")).alias("d")))
        w = Window.partitionBy("qid").orderBy("d", "nid")
        ranked = pairs.select("*", F.row_number().over(w).alias("rank"),
                              F.sum(F.when(F.col("d") <= size, 1).otherwise(0))
                              .over(Window.partitionBy("qid")).alias("within"))
        top = ranked.where(F.col("rank") <= k)
        if final:
            settled = top
        else:
            settled = top.where(F.col("within") >= k)
        settled = settled.select(F.col("qid").alias("id"), F.col("rank").cast("int").alias("rank"),
                                 F.col("nid").alias("neighbour_id"), F.col("d").alias("distance_m"))
        settled = settled.checkpoint(eager=True)
        settled_parts.append(settled)
        if final:
            break
        done = settled.select("id").distinct()
        pending = pending.join(done, "id", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= 2.0
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out

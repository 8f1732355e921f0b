"""Ridership figures that stay right as files keep landing: active bikes from stored sketches, and restated monthly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake import config
from velolake.operators import merge, trips
from velolake.plans.ingestion import first_landings
from velolake.session import checkpoint_root, lake_for, prepare
from velolake.sources import tables

#: Registers of a sketch, as a power of two: a standard error of 0.8 %.
SKETCH_BITS = 14
_SKETCHES = "file_name string, day date, lines bigint, bikes binary"


def bike_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """``day`` and ``bikes``: for each trip file and start day, a HyperLogLog sketch of the bikes ridden.

    The sketches are kept in the lake. Only files that are new, or have another number of lines
    than when they were read, are parsed. Sketches are united, never added up, so trips that
    several files hold count once, and a run that was stopped can simply run again."""
    prepare(spark)
    checkpoint_root(spark)
    path = f"{lake_for(spark, source_dir)}/{config.PRODUCT}/_state/bike_sketches"
    lines = tables.trip_lines(spark, source_dir)
    stored = merge.stored_rows(spark, path, spark.createDataFrame([], _SKETCHES).schema)
    sizes = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    new = sizes.join(stored.where("day IS NULL").select("file_name", "lines"), ["file_name", "lines"], "left_anti").checkpoint(eager=True)
    good = trips.good_trips(lines.join(new.select("file_name"), "file_name", "left_semi")).where("bikeid IS NOT NULL AND starttime IS NOT NULL")
    found = good.groupBy("file_name", F.to_date("starttime").alias("day")).agg(F.hll_sketch_agg("bikeid", F.lit(SKETCH_BITS)).alias("bikes"))
    # A row without a day says that a file was read, also when it holds no trip.
    read = new.select("file_name", F.lit(None).cast("date").alias("day"), "lines", F.lit(None).cast("binary").alias("bikes"))
    batch = found.join(new, "file_name").select(read.columns).unionByName(read)
    # The larger number of lines wins: a file that was read before all of it had landed is replaced.
    merge.merge_into(spark, batch.withColumn(merge.VERSION, F.struct("lines")), path, ["file_name", "day"], buckets=16)
    return merge.read_keyed(spark, path).where("day IS NOT NULL").select("day", "bikes")


def _united(one: Column, other: Column) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def active_bikes_rolling(spark: SparkSession, source_dir: str, spans: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """How many different bikes were ridden in the days up to each day, for every span of days.

    Sketches of 1, 2, 4, ... days are united from two of half the length. Any span is covered by two of
    these that may overlap, so the work hardly depends on its length. The series has one row a day."""
    days = bike_sketches(spark, source_dir).groupBy("day").agg(F.hll_union_agg("bikes").alias("bikes")).checkpoint()
    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    series = ends.select(F.explode(F.sequence("first", "last")).alias("day")).join(days, "day", "left").select("day", F.col("bikes").alias("held"))
    by_day, length, found = Window.orderBy("day"), 1, []
    for span in sorted(spans):
        while 2 * length <= span:
            series = series.withColumn("held", _united(F.col("held"), F.lag("held", length).over(by_day)))
            length *= 2
        bikes = F.hll_sketch_estimate(_united(F.col("held"), F.lag("held", span - length).over(by_day)))
        series = series.withColumn(f"span_{span}", F.coalesce(bikes, F.lit(0)))
        found.append(F.struct(F.lit(span).alias("span_days"), F.col(f"span_{span}").alias("bikes")))
    return series.select("day", F.inline(F.array(*found)))


def approx_distinct_bikes_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct bikes per month, estimated from the stored sketches."""
    months = bike_sketches(spark, source_dir).groupBy(F.date_format("day", "yyyyMM").alias("month"))
    return months.agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bikes"))


def monthly_ridership_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's trip count grew with every day on which files landed.

    A trip counts from the first landing of any file that holds a copy of it."""
    prepare(spark)
    landed = first_landings(tables.landings(spark, source_dir))
    good = trips.good_trips(tables.trip_lines(spark, source_dir)).where("starttime IS NOT NULL").join(landed, "file_name")
    known = good.groupBy(*config.TRIP_FIELDS).agg(F.to_date(F.min("first_landed_at")).alias("landed_on"))
    added = known.groupBy(F.date_format("starttime", "yyyyMM").alias("month"), "landed_on").agg(F.count("*").alias("trips_added"))
    month = Window.partitionBy("month")
    so_far = F.sum("trips_added").over(month.orderBy("landed_on"))
    return added.select("*", so_far.alias("trips_known"), (so_far / F.sum("trips_added").over(month)).alias("share_known"))

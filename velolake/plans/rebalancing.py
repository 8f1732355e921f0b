"""Bikes at stations against the trips between them: reconciliation of counts and plans for moving bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.operators import asof, stations, status, trips
from velolake.plans.station_analytics import snapshot_station_id
from velolake.session import checkpoint_root, prepare
from velolake.sources import tables


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good station rows with a station number, a time and a bike count."""
    rows = stations.station_rows(tables.station_docs(spark, source_dir))
    return (rows.select(snapshot_station_id(F.col("uid")).alias("station_id"), "timestamp", "free_bikes", "empty_slots")
            .where("station_id IS NOT NULL AND timestamp IS NOT NULL AND free_bikes IS NOT NULL"))


def station_inventory_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in bikes between consecutive snapshots of a station beside the trips in between.

    ``unexplained`` bikes were moved by staff, lost, or ridden on trips that are missing. Trips
    are counted per station and moment before they are matched with snapshots, so a busy
    station costs one row per moment.
    """
    prepare(spark)
    checkpoint_root(spark)
    counts = (_snapshots(spark, source_dir).groupBy("station_id", "timestamp").agg(F.max("free_bikes").alias("bikes"))
              .checkpoint(eager=True))
    order = Window.partitionBy("station_id").orderBy("timestamp")
    pairs = counts.select("station_id", F.col("timestamp").alias("from_at"), F.lead("timestamp").over(order).alias("to_at"),
                          F.col("bikes").alias("bikes_before"), F.lead("bikes").over(order).alias("bikes_after")).where("to_at IS NOT NULL")
    ends = trips.station_sides(trips.distinct_trips(tables.trip_lines(spark, source_dir))).where("station_id IS NOT NULL AND at IS NOT NULL")
    starts = F.col("side") == "start"
    moments = (ends.groupBy("station_id", "at").agg(F.count(F.when(starts, 1)).alias("departures"), F.count(F.when(~starts, 1)).alias("arrivals"))
               .checkpoint(eager=True))
    # A moment belongs to the last snapshot before it, one at the same time excluded.
    key = F.col("station_id").cast("string")
    matched = asof.asof_join(moments, counts, key, F.timestamp_micros(F.unix_micros("at") - 1), key, F.col("timestamp"), ["bikes"])
    between = (matched.select("station_id", F.col("match.at").alias("from_at"), "departures", "arrivals").where("from_at IS NOT NULL")
               .groupBy("station_id", "from_at").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))
    out = pairs.join(between, ["station_id", "from_at"], "left").fillna(0, ["departures", "arrivals"])
    unexplained = F.col("bikes_after") - F.col("bikes_before") - F.col("arrivals") + F.col("departures")
    return out.select("station_id", "from_at", "to_at", "bikes_before", "bikes_after", "departures", "arrivals",
                      unexplained.cast("bigint").alias("unexplained"))


def station_rebalancing_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes to add to or take from each station per hour of the day after the last trip.

    Expected riding is the mean of the same weekday so far. Hour by hour the smallest change
    keeps the station between empty and full.
    """
    prepare(spark)
    checkpoint_root(spark)
    ends = trips.station_sides(trips.distinct_trips(tables.trip_lines(spark, source_dir))).where("at IS NOT NULL")
    hourly = (ends.groupBy("side", "station_id", F.to_date("at").alias("day"), F.hour("at").alias("hour"))
              .agg(F.count("*").alias("trips")).checkpoint(eager=True))
    started = hourly.where("side = 'start'")
    last = started.agg(F.max("day")).first()[0]
    plan_day = F.date_add(F.lit(last).cast("date"), 1)
    # At most one row for each day of the feed.
    days = started.where(F.weekday("day") == F.weekday(plan_day)).select("day").distinct()
    number = max(1, days.count())
    riding = (hourly.join(days, "day").groupBy("station_id", "hour")
              .agg((F.sum(F.when(F.col("side") == "start", F.col("trips")).otherwise(0)) / number).alias("out"),
                   (F.sum(F.when(F.col("side") == "end", F.col("trips")).otherwise(0)) / number).alias("in"))
              .groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("out", "in")))).alias("riding")))
    state = (_snapshots(spark, source_dir).where("empty_slots IS NOT NULL").groupBy("station_id")
             .agg(F.max(F.col("free_bikes") + F.col("empty_slots")).cast("int").alias("capacity"),
                  F.max(F.struct("timestamp", "free_bikes"))["free_bikes"].cast("double").alias("stock")))

    def expected(hour, which: str):
        return F.coalesce(F.col("riding")[hour][which], F.lit(0.0))

    def step(plan, hour):
        free = plan["stock"] + expected(hour, "in") - expected(hour, "out")
        kept = F.greatest(F.lit(0.0), F.least(free, F.col("capacity").cast("double")))
        change = F.when(F.abs(kept - free) < 1e-6, 0.0).otherwise(kept - free)
        row = F.struct(hour.alias("hour"), expected(hour, "out").alias("out"), expected(hour, "in").alias("in"), change.alias("adjustment"))
        return F.struct(kept.alias("stock"), F.concat(plan["hours"], F.array(row)).alias("hours"))

    nothing = F.array().cast("array<struct<hour:int,out:double,in:double,adjustment:double>>")
    hours = F.aggregate(F.sequence(F.lit(0), F.lit(23)), F.struct(F.col("stock").alias("stock"), nothing.alias("hours")), step)["hours"]
    planned = state.join(riding, "station_id", "left").where(F.lit(last is not None)).select("station_id", "capacity", F.explode(hours).alias("h"))
    at = F.timestamp_seconds(F.unix_seconds(plan_day.cast("timestamp")) + F.col("h.hour") * 3600)
    return planned.select("station_id", at.alias("hour"), F.col("h.out").alias("expected_departures"), F.col("h.in").alias("expected_arrivals"),
                          "capacity", F.col("h.adjustment").alias("adjustment"))


def lost_rides_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides lost in hours in which every report of a station showed no bikes.

    Expected are the mean departures of the station in the same hour of the same weekday, over all dates
    of the feed on which it wasn't empty then. Trips and reports are counted by hour first, so nothing else is joined.
    """
    prepare(spark)
    checkpoint_root(spark)
    started = trips.distinct_trips(tables.trip_lines(spark, source_dir)).where("startstationid IS NOT NULL AND starttime IS NOT NULL")
    rides = (started.groupBy(F.col("startstationid").alias("station_id"), F.date_trunc("hour", "starttime").alias("hour"))
             .agg(F.count("*").alias("departures")).checkpoint(eager=True))
    first, last = rides.agg(F.to_date(F.min("hour")), F.to_date(F.max("hour"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    reports = status.good_status(tables.status_lines(spark, source_dir)).where("station_id IS NOT NULL AND last_reported IS NOT NULL")
    empty = (reports.groupBy("station_id", F.date_trunc("hour", "last_reported").alias("hour")).agg(F.max("num_bikes_available").alias("most"))
             .where((F.col("most") <= 0) & F.to_date("hour").between(first, last))
             .join(rides, ["station_id", "hour"], "left").select("station_id", "hour", F.coalesce("departures", F.lit(0)).alias("departures"))
             .checkpoint(eager=True))
    slot = ["station_id", F.weekday("hour").alias("weekday"), F.hour("hour").alias("time")]
    usual = rides.groupBy(*slot).agg(F.sum("departures").alias("all_rides"))
    short = empty.groupBy(*slot).agg(F.sum("departures").alias("empty_rides"), F.count("*").alias("empty_dates"))
    # Dates of a weekday from the first to the last.
    after = F.pmod(F.col("weekday") - F.weekday(first), F.lit(7))
    dates = F.floor((F.datediff(last, first) - after + 7) / 7)
    stocked = dates - F.col("empty_dates")
    means = short.join(usual, ["station_id", "weekday", "time"], "left").select(
        "station_id", "weekday", "time",
        F.when(stocked > 0, (F.coalesce("all_rides", F.lit(0)) - F.col("empty_rides")) / stocked).alias("expected_departures"))
    found = empty.withColumns({"weekday": F.weekday("hour"), "time": F.hour("hour")}).join(means, ["station_id", "weekday", "time"])
    lost = F.when(F.col("expected_departures").isNotNull(), F.greatest(F.lit(0.0), F.col("expected_departures") - F.col("departures")))
    return found.select("station_id", "hour", "departures", "expected_departures", lost.alias("lost_rides"))

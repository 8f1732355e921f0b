"""Demand, route, rider and bike analytics over distinct well-formed trips.

Every job starts from the raw trip lines, so its work grows with the feed.
Aggregations are plain ``groupBy`` with map-side partial aggregation, which
is what keeps the hot station (about a tenth of all trips) from landing whole
in one task: each map task sends one partial row per key, not its trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake import config
from velolake.functions.parsing import csv_options, great_circle_m, month_of, parse_csv, period_of_path
from velolake.operators import sequences, trips
from velolake.session import checkpoint_root, prepare
from velolake.sources import tables


def _distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return trips.distinct_trips(tables.trip_lines(spark, source_dir))


def _good(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return trips.good_trips(tables.trip_lines(spark, source_dir))


def dedupe_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct well-formed trips: exact copies delivered more than once are removed."""
    return _distinct(spark, source_dir)


def duplicate_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed trips delivered more than once, with copy and file counts."""
    good = _good(spark, source_dir)
    return (good.groupBy(*config.TRIP_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
            .where(F.col("copies") > 1))


def daily_station_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips leaving each station per day, with their total duration."""
    return departures_by_day(_distinct(spark, source_dir))


def departures_by_day(distinct: DataFrame) -> DataFrame:
    return (distinct.where(F.col("startstationid").isNotNull() & F.col("starttime").isNotNull())
            .groupBy(F.col("startstationid").alias("station_id"), F.to_date("starttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.coalesce(F.sum("tripduration"), F.lit(0)).cast("bigint").alias("total_duration")))


def station_net_flow_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals minus departures per station: both ends of each trip in one
    pass, then one aggregation."""
    ends = trips.station_sides(_distinct(spark, source_dir))
    ends = ends.where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
    start = F.col("side") == "start"
    return (ends.groupBy("station_id", F.to_date("at").alias("day"))
            .agg(F.sum(F.when(start, 1).otherwise(0)).cast("bigint").alias("departures"),
                 F.sum(F.when(start, 0).otherwise(1)).cast("bigint").alias("arrivals"))
            .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def route_counts(distinct: DataFrame) -> DataFrame:
    return (distinct.where(F.col("startstationid").isNotNull() & F.col("endstationid").isNotNull()
                           & F.col("starttime").isNotNull())
            .groupBy(month_of("starttime").alias("month"), F.col("startstationid").alias("start_station"),
                     F.col("endstationid").alias("end_station"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration")))


def route_counts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean duration per origin-destination pair per month."""
    return route_counts(_distinct(spark, source_dir))


def top_routes_per_month(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes of each month. Spark applies the rank limit per
    partition before the shuffle (window group limit), so only candidates move."""
    routes = route_counts(_distinct(spark, source_dir))
    w = Window.partitionBy("month").orderBy(F.col("trips").desc(), "start_station", "end_station")
    return (routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("month", "rank", "start_station", "end_station", "trips"))


def round_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trips from each station that return to it."""
    d = _distinct(spark, source_dir).where(F.col("startstationid").isNotNull() & F.col("endstationid").isNotNull())
    return (d.groupBy(F.col("startstationid").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.when(F.col("endstationid") == F.col("startstationid"), 1).otherwise(0))
                 .cast("bigint").alias("round_trips"))
            .withColumn("round_share", F.col("round_trips") / F.col("trips")))


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures by weekday (1 = Monday) and hour, with each cell's share of the station."""
    d = _distinct(spark, source_dir).where(F.col("startstationid").isNotNull() & F.col("starttime").isNotNull())
    cells = (d.groupBy(F.col("startstationid").alias("station_id"),
                       (F.weekday("starttime") + 1).alias("weekday"), F.hour("starttime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("departures")))
    # At most 168 cells per station reach this window.
    total = F.sum("departures").over(Window.partitionBy("station_id"))
    return cells.withColumn("share", F.col("departures") / total)


def rider_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips by rider type, gender and age band."""
    d = _distinct(spark, source_dir).where(F.col("starttime").isNotNull())
    age = F.year("starttime") - F.col("birthyear")
    band = (F.when(F.col("birthyear").isNull(), "unknown").when(age < 25, "<25").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").otherwise("55+"))
    return (d.groupBy(month_of("starttime").alias("month"), "usertype", "gender", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("trips")))


def duration_percentiles_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile (value at rank ceil(p*n)) per start station.

    Durations are first counted per (station, duration), so the ordered window
    sees one row per distinct duration rather than one per trip; a hot station
    costs its number of distinct durations, not its number of trips.
    """
    d = _distinct(spark, source_dir).where(F.col("startstationid").isNotNull() & F.col("tripduration").isNotNull())
    counts = d.groupBy(F.col("startstationid").alias("station_id"), "tripduration").agg(F.count(F.lit(1)).alias("c"))
    by_station = Window.partitionBy("station_id")
    running = by_station.orderBy("tripduration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("station_id", "tripduration", F.sum("c").over(running).alias("cum"),
                           F.sum("c").over(by_station).alias("n"))

    def at(p: float) -> Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p)), F.col("tripduration")))

    return ranked.groupBy("station_id").agg(
        F.first("n").cast("bigint").alias("trips"), at(0.5).alias("p50"), at(0.9).alias("p90"),
        F.max("tripduration").alias("max_duration"))


BIKE_ORDER = ["starttime", "stoptime", "tripduration", "startstationid", "endstationid"]


def _bike_trips(spark: SparkSession, source_dir: str, *required: str) -> DataFrame:
    """Distinct trips of bikes with the given columns non-null, projected to the
    ordering columns and checkpointed once (the sequence operator reads it twice)."""
    d = _distinct(spark, source_dir)
    for c in ("bikeid", *required):
        d = d.where(F.col(c).isNotNull())
    checkpoint_root(spark)
    return d.select("bikeid", *BIKE_ORDER).checkpoint(eager=True)


def bike_rebalancing_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """A bike's next trip starting away from where its previous trip ended."""
    d = _bike_trips(spark, source_dir, "starttime", "startstationid", "endstationid")
    pairs = sequences.with_previous(d, "bikeid", BIKE_ORDER, ["endstationid", "stoptime"],
                                    bucket=F.to_date("starttime"))
    return (pairs.where(F.col("prev_endstationid").isNotNull()
                        & (F.col("prev_endstationid") != F.col("startstationid")))
            .select("bikeid", F.col("prev_endstationid").alias("from_station"),
                    F.col("startstationid").alias("to_station"),
                    F.col("prev_stoptime").alias("dropped_at"), F.col("starttime").alias("picked_at")))


def bike_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and ride seconds per bike per day."""
    d = _distinct(spark, source_dir).where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
    return (d.groupBy("bikeid", F.to_date("starttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("tripduration"), F.lit(0)).cast("bigint").alias("ride_seconds")))


def bike_longest_idle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bike's longest gap between a trip's stop and its next start."""
    d = _bike_trips(spark, source_dir, "starttime", "stoptime")
    pairs = sequences.with_previous(d, "bikeid", BIKE_ORDER, ["stoptime"], bucket=F.to_date("starttime"))
    gap = F.unix_seconds("starttime") - F.unix_seconds("prev_stoptime")
    # Greatest gap first, then the earliest stop where such a gap begins.
    best = F.max(F.when(F.col("prev_stoptime").isNotNull(),
                        F.struct(gap.alias("gap"), (-F.unix_micros("prev_stoptime")).alias("neg_at"))))
    return (pairs.groupBy("bikeid")
            .agg(F.count(F.lit(1)).alias("trips"), best.alias("best"))
            .select("bikeid", "trips", F.col("best.gap").cast("bigint").alias("max_idle_seconds"),
                    F.timestamp_micros(-F.col("best.neg_at")).alias("idle_after")))


def trip_speed_outliers(spark: SparkSession, source_dir: str, max_kmh: float = 40.0) -> DataFrame:
    """Trips whose straight-line speed between stations is implausible for a bicycle."""
    d = _distinct(spark, source_dir).where(
        (F.col("tripduration") > 0) & F.col("startstationlatitude").isNotNull()
        & F.col("startstationlongitude").isNotNull() & F.col("endstationlatitude").isNotNull()
        & F.col("endstationlongitude").isNotNull())
    dist = great_circle_m(F.col("startstationlatitude"), F.col("startstationlongitude"),
                          F.col("endstationlatitude"), F.col("endstationlongitude"))
    out = d.select("bikeid", "starttime", "startstationid", "endstationid", dist.alias("distance_m"),
                   "tripduration")
    out = out.withColumn("speed_kmh", F.col("distance_m") / F.col("tripduration") * 3.6)
    return out.where(F.col("speed_kmh") > max_kmh).drop("tripduration")


def trip_time_inconsistencies(spark: SparkSession, source_dir: str, tolerance_s: int = 120) -> DataFrame:
    """Well-formed trips that stop before they start, or whose duration disagrees with their times."""
    g = _good(spark, source_dir).where(
        F.col("tripduration").isNotNull() & F.col("starttime").isNotNull() & F.col("stoptime").isNotNull())
    gap = F.unix_seconds("stoptime") - F.unix_seconds("starttime")
    issue = (F.when(gap < 0, "stop_before_start")
             .when(F.abs(F.col("tripduration") - gap) > tolerance_s, "duration_mismatch"))
    return (g.select("file_name", "line_no", "tripduration", gap.alias("gap_seconds"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def late_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed trips delivered in a file for another month than the one they started in."""
    g = _good(spark, source_dir).where(F.col("starttime").isNotNull())
    out = g.select("file_name", "line_no", period_of_path("file_name").alias("file_period"),
                   month_of("starttime").alias("trip_period"), "starttime")
    return out.where(F.col("file_period").isNotNull() & (F.col("file_period") != F.col("trip_period")))


def top_start_stations(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest departure stations and their share of all counted trips."""
    d = _distinct(spark, source_dir).where(F.col("startstationid").isNotNull())
    counts = d.groupBy(F.col("startstationid").alias("station_id")).agg(F.count(F.lit(1)).alias("departures"))
    total = counts.agg(F.sum("departures")).scalar()
    top = counts.orderBy(F.col("departures").desc(), "station_id").limit(n)
    w = Window.orderBy(F.col("departures").desc(), "station_id")
    return top.select(F.row_number().over(w).alias("rank"), "station_id", "departures",
                      (F.col("departures") / total).alias("share"))


def station_dimension_from_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's usual name and position, and trips started and ended there.

    Both trip ends are counted per (station, name, position) in one pass; that
    small table is checkpointed and the name, position and counts are read from it.
    """
    obs = trips.station_sides(_distinct(spark, source_dir)).where(F.col("station_id").isNotNull())
    checkpoint_root(spark)
    combos = (obs.groupBy("station_id", "name", "lat", "lon")
              .agg(F.count(F.lit(1)).alias("c"),
                   F.sum(F.when(F.col("side") == "start", 1).otherwise(0)).alias("started"),
                   F.sum(F.when(F.col("side") == "end", 1).otherwise(0)).alias("ended"))
              .checkpoint(eager=True))
    names = (combos.where(F.col("name").isNotNull()).groupBy("station_id", "name").agg(F.sum("c").alias("c"))
             .groupBy("station_id")
             .agg(F.min_by("name", F.struct((-F.col("c")).alias("k"), F.col("name"))).alias("name")))
    spots = (combos.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .groupBy("station_id", "lat", "lon").agg(F.sum("c").alias("c"))
             .groupBy("station_id")
             .agg(F.min_by(F.struct("lat", "lon"), F.struct((-F.col("c")).alias("k"), "lat", "lon")).alias("p")))
    counts = combos.groupBy("station_id").agg(F.sum("started").cast("bigint").alias("trips_started"),
                                              F.sum("ended").cast("bigint").alias("trips_ended"))
    return (counts.join(names, "station_id", "left").join(spots, "station_id", "left")
            .select("station_id", "name", F.col("p.lat").alias("latitude"), F.col("p.lon").alias("longitude"),
                    "trips_started", "trips_ended"))


def station_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station ids that trips report with more than one name or position."""
    obs = trips.station_sides(_good(spark, source_dir)).where(F.col("station_id").isNotNull())
    pos = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    out = obs.groupBy("station_id").agg(F.array_sort(F.collect_set("name")).alias("names"),
                                       F.count_distinct(pos).alias("positions"))
    return out.where((F.size("names") > 1) | (F.col("positions") > 1))


def trip_fault_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every malformed trip record with the first thing wrong with it."""
    prepare(spark)
    return trips.trip_faults(tables.trip_lines(spark, source_dir)).select("file_name", "line_no", "fault", "field_count")


def trip_error_counts_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip file: lines, blank lines, good and bad records, and the bad share.
    One pass: every line is classified (header, blank, good, bad) and counted."""
    prepare(spark)
    lines = tables.trip_lines(spark, source_dir)
    header = F.col("line_no") == 1
    blank = ~header & (F.col("line") == "")
    record = ~header & ~blank
    parsed = parse_csv("line", trips.default_trip_schema(), csv_options())
    classified = lines.select("file_name", header.alias("h"), blank.alias("b"), record.alias("r"),
                              F.when(record, parsed).alias("p"))
    bad = F.col("r") & F.col(f"p.{config.CORRUPT_COLUMN}").isNotNull()

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    out = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), count_if(F.col("b")).alias("blank_lines"),
        count_if(F.col("r") & ~bad).alias("good_records"), count_if(bad).alias("bad_records"))
    total = F.col("good_records") + F.col("bad_records")
    return out.select("file_name", period_of_path("file_name").alias("period"), "lines", "blank_lines",
                      "good_records", "bad_records",
                      F.when(total > 0, F.col("bad_records") / total).alias("bad_share"))


def approx_duration_quantiles_monthly(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Monthly duration quantiles from mergeable sketches (rank error about 1/accuracy)."""
    d = _distinct(spark, source_dir).where(F.col("tripduration").isNotNull() & F.col("starttime").isNotNull())
    q = F.percentile_approx("tripduration", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy(month_of("starttime").alias("month")).agg(q.alias("q"))
            .select("month", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def approx_heavy_start_stations(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Start stations carrying at least ``share`` of all trips, in one pass over the trips:
    per-station counts are combined map-side, and the total is summed from those counts."""
    d = _distinct(spark, source_dir).where(F.col("startstationid").isNotNull())
    counts = d.groupBy(F.col("startstationid").alias("station_id")).agg(F.count(F.lit(1)).alias("departures_estimate"))
    # The total is summed over the per-station counts (one row per station) in the
    # same pass, not by a second scan of the trips.
    total = F.sum("departures_estimate").over(Window.partitionBy())
    return (counts.select("*", total.alias("_n")).where(F.col("departures_estimate") >= F.lit(share) * F.col("_n"))
            .drop("_n"))


def sample_trips_monthly(spark: SparkSession, source_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample of distinct trips. Inclusion is decided by a seeded
    hash of the whole trip, so it does not depend on partitioning or row order."""
    d = _distinct(spark, source_dir).where(F.col("starttime").isNotNull())
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in config.TRIP_FIELDS]), F.lit(scale))
    return (d.where(u < F.lit(int(fraction * scale)))
            .select(month_of("starttime").alias("month"), "bikeid", "starttime", "stoptime",
                    "startstationid", "endstationid", "tripduration"))


def trip_duration_anomalies_by_route(spark: SparkSession, source_dir: str, limit: float = 3.5) -> DataFrame:
    """Trips whose duration lies far outside the usual range of their route and month, by robust z-score.

    Medians are taken over counted durations, so a busy route costs one row per distinct duration.
    """
    checkpoint_root(spark)
    group = ["startstationid", "endstationid", "month"]
    d = (_distinct(spark, source_dir).withColumn("month", month_of("starttime")).select("bikeid", "starttime", *group, "tripduration")
         .dropna(subset=[*group, "tripduration"]).checkpoint(eager=True))
    durations = d.groupBy(*group, "tripduration").agg(F.count("*").alias("n"))
    usual = durations.groupBy(*group).agg(F.percentile("tripduration", F.lit(0.5), F.col("n")).alias("median_duration"), F.sum("n").alias("trips"))
    off = F.abs(F.col("tripduration") - F.col("median_duration"))
    spread = durations.join(usual, group).groupBy(*group, "median_duration", "trips").agg(F.percentile(off, F.lit(0.5), F.col("n")).alias("spread"))
    z = F.lit(0.6745) * (F.col("tripduration") - F.col("median_duration")) / F.col("spread")
    return (d.join(spread.where("spread > 0"), group).withColumn("robust_z", z).where(F.abs("robust_z") > limit)
            .select("bikeid", "starttime", "startstationid", "endstationid", "tripduration", "median_duration", "robust_z", "trips"))


def fleet_in_use_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes out during each day, and at its busiest moment.

    Overlapping trips of a bike are joined first, so it counts once. Changes are summed per
    moment before they are put in order, so a day costs one row per moment.
    """
    # Repeated records join the same outing, so they needn't be dropped first.
    d = _good(spark, source_dir).where("bikeid IS NOT NULL AND stoptime > starttime").select("bikeid", "starttime", "stoptime")
    order = Window.partitionBy("bikeid").orderBy("starttime", "stoptime")
    reached = F.max("stoptime").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("starttime") <= reached, 0).otherwise(1)
    outings = (d.withColumn("begins", begins).withColumn("outing", F.sum("begins").over(order)).groupBy("bikeid", "outing")
               .agg(F.min("starttime").alias("from_at"), F.max("stoptime").alias("to_at")))
    last = F.to_date(F.timestamp_micros(F.unix_micros("to_at") - 1))
    checkpoint_root(spark)
    days = (outings.select("*", F.explode(F.sequence(F.to_date("from_at"), last)).alias("day"))
            .select("day", "bikeid", F.greatest("from_at", F.col("day").cast("timestamp")).alias("from_at"),
                    F.least("to_at", F.date_add("day", 1).cast("timestamp")).alias("to_at")).checkpoint(eager=True))
    changes = (days.select("day", F.inline(F.array(F.struct(F.col("from_at").alias("at"), F.lit(1).alias("change")),
                                                   F.struct(F.col("to_at").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("day", "at").agg(F.sum("change").alias("change")))
    out = changes.select("day", "at", F.sum("change").over(Window.partitionBy("day").orderBy("at")).alias("bikes"))
    peaks = out.groupBy("day").agg(F.max(F.struct("bikes", (-F.unix_micros("at")).alias("early"))).alias("p"))
    return (days.groupBy("day").agg(F.countDistinct("bikeid").alias("bikes_used")).join(peaks, "day")
            .select("day", "bikes_used", F.col("p.bikes").alias("peak_bikes"), F.timestamp_micros(-F.col("p.early")).alias("peak_at")))

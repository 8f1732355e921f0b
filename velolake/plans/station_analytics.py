"""Station state, history, availability and reconciliation jobs over snapshot documents
(and trips where they meet)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake import config
from velolake.functions.parsing import great_circle_m, whole_json
from velolake.operators import asof, merge, sequences, spatial, stations, trips
from velolake.plans.trip_analytics import departures_by_day
from velolake.session import checkpoint_root, lake_for, prepare
from velolake.sources import tables

DATA = config.STATION_FIELDS


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good flattened station rows with lineage (doc_id, file_name, fetched_at, pos)."""
    prepare(spark)
    return stations.station_rows(tables.station_docs(spark, source_dir))


def _station_version() -> Column:
    # Greatest timestamp wins (null is oldest), then later fetch, greater doc id, later position.
    return F.struct(F.col("timestamp"), F.col("fetched_at"), F.col("doc_id"), F.col("pos"))


def latest_state(rows: DataFrame) -> DataFrame:
    r = rows.where(F.col("id").isNotNull()).select(*DATA, _station_version().alias(merge.VERSION))
    return merge.latest_per_key(r, ["id"]).select(*DATA)


def station_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every station: its most recent observation, kept in a keyed
    table that later snapshot batches are merged into."""
    rows = _rows(spark, source_dir).where(F.col("id").isNotNull())
    batch = rows.select(*DATA, _station_version().alias(merge.VERSION))
    path = f"{lake_for(spark, source_dir)}/{config.PRODUCT}/{config.CANONICAL}/station_state"
    merge.merge_into(spark, batch, path, ["id"])
    return merge.read_keyed(spark, path).select(*DATA)


def station_versions(rows: DataFrame) -> DataFrame:
    """Versions of each station's attributes: maximal runs of equal (name, address,
    latitude, longitude) in time order, with valid_from / valid_to."""
    r = rows.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "id", "name", "address", "latitude", "longitude", "timestamp")
    order = ["timestamp", "name", "address", "latitude", "longitude"]
    attrs = F.struct("name", "address", "latitude", "longitude")
    checkpoint_root(rows.sparkSession)
    marked = sequences.runs(r.checkpoint(eager=True), "id", order, attrs, bucket=F.to_date("timestamp"))
    versions = (marked.groupBy("id", "run_id")
                .agg(F.min_by(F.struct("name", "address", "latitude", "longitude"), "_pos").alias("a"),
                     F.min("timestamp").alias("valid_from")))
    w = Window.partitionBy("id").orderBy("run_id")
    return versions.select(
        "id", "a.name", "a.address", "a.latitude", "a.longitude", "valid_from",
        F.lead("valid_from").over(w).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def station_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned station history: a new version whenever name, address or position
    changes; the previous current version is closed at the next version's start.

    The documents of a run are merged into what earlier runs saw, so a delivery may hold only
    new documents, and late ones take their place. Only stations with new observations get
    their versions derived again, from the observations stored for them."""
    rows = _rows(spark, source_dir)
    seen = (rows.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
            .select("id", "timestamp", "name", "address", "latitude", "longitude").distinct())
    checkpoint_root(spark)
    base = f"{lake_for(spark, source_dir)}/{config.PRODUCT}/{config.CANONICAL}"
    path, stored = f"{base}/station_history", merge.stored_rows(spark, f"{base}/station_observations", seen.schema)
    new = seen.subtract(stored).checkpoint(eager=True)
    touched = new.select("id").distinct()
    history = station_versions(new.unionByName(stored.join(touched, "id", "left_semi")))
    # A station's versions are one row of the table: they replace all stored ones, so a
    # late document never leaves an old current version behind.
    version = F.struct(*[c for c in history.columns if c != "id"])
    batch = (history.groupBy("id").agg(F.collect_list(version).alias("versions"))
             .withColumn(merge.VERSION, F.struct(F.current_timestamp().alias("v"))))
    merge.merge_into(spark, batch, path, ["id"])
    # Observations are stored last: after a stop before this point, the next run finds them new again.
    merge.merge_into(spark, new.withColumn(merge.VERSION, F.struct(F.lit(0).alias("v"))), f"{base}/station_observations",
                     seen.columns, buckets=4, period=F.date_format("timestamp", "yyyyMM"))
    return merge.read_keyed(spark, path).select("id", F.explode("versions").alias("v")).select(
        "id", *[f"v.{c}" for c in ("name", "address", "latitude", "longitude", "valid_from", "valid_to", "is_current")])


def station_availability_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and clock hour: samples, mean and minimum free bikes, empty samples."""
    r = _rows(spark, source_dir).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return (r.groupBy("id", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("free_bikes").alias("avg_free_bikes"),
                 F.min("free_bikes").alias("min_free_bikes"),
                 F.sum(F.when(F.col("free_bikes") == 0, 1).otherwise(0)).cast("bigint").alias("empty_samples")))


def _episodes(r: DataFrame, flag: Column, extra_aggs: list[Column]) -> DataFrame:
    order = [*DATA]
    order.remove("timestamp")
    checkpoint_root(r.sparkSession)
    # The rows are read twice (per-day sort and per-day summary): checkpoint them once.
    marked = sequences.runs(r.checkpoint(eager=True), "id", ["timestamp", *order], flag,
                            bucket=F.to_date("timestamp"))
    return (marked.where(F.col("_in"))
            .groupBy("id", "run_id")
            .agg(F.min("timestamp").alias("began_at"), F.max("timestamp").alias("last_seen"),
                 F.max_by("_next_at", "_pos").alias("ended_at"), F.count(F.lit(1)).alias("samples"),
                 *extra_aggs))


def station_empty_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximal runs of consecutive empty snapshots per station."""
    r = (_rows(spark, source_dir).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
         .select(*DATA).distinct().where(F.col("free_bikes").isNotNull()))
    ep = _episodes(r, F.col("free_bikes") == 0, [])
    return ep.select("id", "began_at", F.col("last_seen").alias("last_seen_empty"), "ended_at", "samples")


def station_outage_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intervals when a station stopped renting or returning bikes."""
    r = (_rows(spark, source_dir).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
         .select(*DATA).distinct())
    out = F.coalesce((F.col("renting") == 0) | (F.col("returning") == 0), F.lit(False))
    ep = _episodes(r, out, [F.max(F.coalesce(F.col("renting") == 0, F.lit(False))).alias("no_renting"),
                            F.max(F.coalesce(F.col("returning") == 0, F.lit(False))).alias("no_returning")])
    return ep.select("id", "began_at", F.col("last_seen").alias("last_seen_out"), "ended_at",
                     "no_renting", "no_returning")


def station_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dock capacity per station: most bikes plus free slots ever reported."""
    r = _rows(spark, source_dir).where(F.col("id").isNotNull() & F.col("free_bikes").isNotNull()
                                       & F.col("empty_slots").isNotNull())
    # Latest timestamp first (null oldest), then the smallest name.
    key = F.struct(F.coalesce(-F.unix_micros("timestamp"), F.lit(2**62)).alias("t"),
                   F.col("name").isNull().alias("n"), F.col("name"))
    return (r.groupBy("id").agg((F.max(F.col("free_bikes") + F.col("empty_slots"))).cast("int").alias("capacity"),
                                F.count(F.lit(1)).alias("observations"), F.min(key).alias("k"))
            .select("id", "capacity", "observations", F.col("k.name").alias("name")))


def stale_station_updates(spark: SparkSession, source_dir: str, max_lag_s: int = 3600) -> DataFrame:
    """Snapshot rows whose station update time lags the snapshot by more than an hour."""
    r = _rows(spark, source_dir).where(F.col("last_updated").isNotNull() & F.col("timestamp").isNotNull())
    lag = F.unix_seconds("timestamp") - F.unix_timestamp("last_updated")
    return (r.select("doc_id", "id", "uid", "timestamp", lag.cast("bigint").alias("lag_seconds"))
            .where(F.col("lag_seconds") > max_lag_s))


def station_doc_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed snapshot documents with size and lineage for re-delivery requests."""
    prepare(spark)
    parsed = stations.parse_docs(tables.station_docs(spark, source_dir))
    bad = parsed.where(F.col("bad"))
    return bad.select("doc_id", "file_name", "fetched_at", F.length("body").cast("int").alias("body_chars"),
                      whole_json(F.col("body")).alias("parses_as_json"))


def snapshot_station_id(uid: Column) -> Column:
    """Station id of a snapshot uid whose trimmed text is a 32-bit decimal integer."""
    t = F.trim(uid)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def station_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sighting of each station in trips and in snapshots."""
    prepare(spark)
    # Repeated records change no first or last sighting.
    d = trips.good_trips(tables.trip_lines(spark, source_dir))
    sightings = trips.station_sides(d).where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
    trip_side = sightings.groupBy("station_id").agg(F.min("at").alias("first_trip_at"), F.max("at").alias("last_trip_at"))
    snaps = _rows(spark, source_dir).where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull())
    snap_side = (snaps.select(snapshot_station_id(F.col("uid")).alias("station_id"), "timestamp")
                 .where(F.col("station_id").isNotNull())
                 .groupBy("station_id").agg(F.min("timestamp").alias("first_snapshot_at"),
                                            F.max("timestamp").alias("last_snapshot_at")))
    return trip_side.join(snap_side, "station_id", "full_outer")


def station_coordinate_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance between station positions reported in trips and in snapshots. Both
    sides are reduced to distinct positions per station before they meet, so the
    join pairs a handful of positions per station, not trips with snapshots."""
    prepare(spark)
    g = trips.good_trips(tables.trip_lines(spark, source_dir))
    trip_pos = (trips.station_sides(g)
                .select(F.col("station_id").alias("sid"), F.col("lat").alias("tlat"), F.col("lon").alias("tlon"))
                .where(F.col("sid").isNotNull() & F.col("tlat").isNotNull() & F.col("tlon").isNotNull())
                .distinct().withColumn("key", F.col("sid").cast("string")))
    snap_pos = (_rows(spark, source_dir)
                .where(F.col("uid").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .select(F.trim("uid").alias("key"), F.col("latitude").alias("slat"), F.col("longitude").alias("slon"))
                .distinct())
    pairs = trip_pos.join(snap_pos, "key")
    dist = great_circle_m(F.col("tlat"), F.col("tlon"), F.col("slat"), F.col("slon"))
    return (pairs.groupBy(F.col("sid").alias("station_id"))
            .agg(F.max(dist).alias("max_distance_m"), F.avg(dist).alias("mean_distance_m")))


def demand_vs_supply_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily departures per station beside the mean bikes it had available that day."""
    prepare(spark)
    dep = departures_by_day(trips.distinct_trips(tables.trip_lines(spark, source_dir)))
    snaps = _rows(spark, source_dir).where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull()
                                           & F.col("free_bikes").isNotNull())
    key = F.trim("uid")
    # Only uids that are the decimal text of an integer can equal a station id's text.
    sid = F.when(key == key.try_cast("int").cast("string"), key.try_cast("int"))
    supply = (snaps.select(sid.alias("station_id"), F.to_date("timestamp").alias("day"), "free_bikes")
              .where(F.col("station_id").isNotNull())
              .groupBy("station_id", "day").agg(F.avg("free_bikes").alias("avg_free_bikes")))
    return (dep.select("station_id", "day", "departures").join(supply, ["station_id", "day"], "full_outer")
            .select("station_id", "day", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
                    "avg_free_bikes"))


def trips_with_station_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip with the availability its start station last reported before departure."""
    prepare(spark)
    checkpoint_root(spark)
    # The as-of join reads each side twice; both are projected and checkpointed once.
    d = (trips.distinct_trips(tables.trip_lines(spark, source_dir))
         .where(F.col("startstationid").isNotNull() & F.col("starttime").isNotNull())
         .select("bikeid", "starttime", "startstationid").checkpoint(eager=True))
    snaps = (_rows(spark, source_dir).where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull())
             .select("uid", "timestamp", "free_bikes", "empty_slots").checkpoint(eager=True))
    joined = asof.asof_join(
        d, snaps, F.col("startstationid").cast("string"), F.col("starttime"),
        F.trim("uid"), F.col("timestamp"), ["free_bikes", "empty_slots"],
        tiebreak=[F.col("free_bikes"), F.col("empty_slots")])
    return joined.select("bikeid", "starttime", "startstationid", F.col("match.at").alias("snapshot_at"),
                         F.col("match.free_bikes").alias("free_bikes"),
                         F.col("match.empty_slots").alias("empty_slots"))


def nearest_stations(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Each station's three nearest neighbours by great-circle distance."""
    state = latest_state(_rows(spark, source_dir))
    pts = state.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return spatial.nearest(pts, k)

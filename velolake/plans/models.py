"""Learned and statistical models over trips and stations, trained with Spark MLlib
or plain aggregates so training scales with the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake import config, sinks
from velolake.functions.parsing import great_circle_m
from velolake.operators import stations, trips
from velolake.plans.station_analytics import latest_state
from velolake.plans.trip_analytics import departures_by_day
from velolake.session import checkpoint_root, lake_for, prepare
from velolake.sources import tables


def station_zones_kmeans(spark: SparkSession, source_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Service zones: k-means over the 3-D unit-sphere positions of stations' latest
    state, so distances are faithful anywhere on the globe."""
    prepare(spark)
    state = latest_state(stations.station_rows(tables.station_docs(spark, source_dir)))
    pts = state.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "name", "latitude", "longitude")
    la, lo = F.radians("latitude"), F.radians("longitude")
    pts = pts.select("*", (F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"), F.sin(la).alias("z"))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts).cache()
    n = features.count()
    if n == 0:
        return pts.select("id", "name", "latitude", "longitude", F.lit(None).cast("int").alias("zone"),
                          F.lit(None).cast("double").alias("center_latitude"),
                          F.lit(None).cast("double").alias("center_longitude"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="zone").fit(features)
    assigned = model.transform(features)
    centers = assigned.groupBy("zone").agg(F.avg("latitude").alias("center_latitude"),
                                           F.avg("longitude").alias("center_longitude"))
    out = assigned.join(centers, "zone").select("id", "name", "latitude", "longitude",
                                               F.col("zone").cast("int").alias("zone"),
                                               "center_latitude", "center_longitude")
    features.unpersist()
    return out


FEATURES = ["tripduration", "log_duration", "hour", "weekday", "weekend", "month", "distance_m",
            "round_trip", "speed_kmh", "start_station", "end_station"]


def trip_features(d: DataFrame) -> DataFrame:
    """Features available for every trip (no rider attributes): time, duration,
    distance, speed and stations."""
    dist = great_circle_m(F.col("startstationlatitude"), F.col("startstationlongitude"),
                          F.col("endstationlatitude"), F.col("endstationlongitude"))
    dur = F.col("tripduration").cast("double")
    return d.select(
        "*",
        F.coalesce(dur, F.lit(-1.0)).alias("f_tripduration"),
        F.coalesce(F.log1p(F.greatest(dur, F.lit(0.0))), F.lit(-1.0)).alias("f_log_duration"),
        F.coalesce(F.hour("starttime"), F.lit(-1)).cast("double").alias("f_hour"),
        F.coalesce(F.weekday("starttime"), F.lit(-1)).cast("double").alias("f_weekday"),
        F.coalesce((F.weekday("starttime") >= 5).cast("double"), F.lit(-1.0)).alias("f_weekend"),
        F.coalesce(F.month("starttime"), F.lit(-1)).cast("double").alias("f_month"),
        F.coalesce(dist, F.lit(-1.0)).alias("f_distance_m"),
        F.coalesce((F.col("startstationid") == F.col("endstationid")).cast("double"), F.lit(-1.0)).alias("f_round_trip"),
        F.coalesce(F.when(dur > 0, dist / dur * 3.6), F.lit(-1.0)).alias("f_speed_kmh"),
        F.coalesce(F.col("startstationid"), F.lit(-1)).cast("double").alias("f_start_station"),
        F.coalesce(F.col("endstationid"), F.lit(-1)).cast("double").alias("f_end_station"),
    )


def predict_usertype(spark: SparkSession, source_dir: str, seed: int = 11) -> DataFrame:
    """Subscriber or customer from trip features with gradient-boosted trees. Trips of
    bikes with bikeid % 5 = 0 are held out; predictions are returned for them.

    A trip is a customer's when the model's probability reaches the threshold that is
    right most often on a validation part of the training trips; of equally good
    thresholds the middle one counts."""
    prepare(spark)
    checkpoint_root(spark)
    d = trips.distinct_trips(tables.trip_lines(spark, source_dir))
    label = F.trim("usertype")
    labelled = (d.where(label.isin("Subscriber", "Customer"))
                .withColumn("label", (label == "Customer").cast("double")))
    part = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ("bikeid", "starttime", "stoptime")]), F.lit(5))
    inputs = [f"f_{c}" for c in FEATURES]
    # Fitting, validation and scoring all read the features: parsed once, projected, kept.
    data = trip_features(labelled).select(
        "bikeid", "starttime", label.alias("usertype"), "label", *inputs,
        F.coalesce(F.pmod(F.col("bikeid"), F.lit(5)) == 0, F.lit(False)).alias("held"),
        (part == 0).alias("validation")).checkpoint(eager=True)
    train = data.where("NOT held")
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=5, seed=seed, maxBins=64)
    model = Pipeline(stages=[assembler, gbt]).fit(train.where("NOT validation"))
    p = vector_to_array("probability")[1]
    thresholds = [0.02 * i for i in range(1, 51)]
    right = [F.sum(F.when((F.col("p") >= t) == (F.col("label") == 1), 1).otherwise(0)) for t in thresholds]
    hits = model.transform(train.where("validation")).select("label", p.alias("p")).agg(*right).first()
    best = [t for h, t in zip(hits, thresholds) if h == max(hits)] if hits[0] is not None else thresholds
    threshold = best[len(best) // 2]
    return model.transform(data.where("held")).select(
        "bikeid", "starttime", "usertype", F.when(p >= threshold, "Customer").otherwise("Subscriber").alias("predicted"),
        p.alias("p_customer"))


def forecast_station_departures(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Next-day departures per station: the mean of the same weekday over the last
    four weeks blended evenly with the mean of the last seven days; days without
    trips count as zero. Also reports the mean absolute error of the same rule
    when it is replayed on each of the last ``days`` observed days."""
    prepare(spark)
    checkpoint_root(spark)
    # One row per station and day; checkpointed once, since every branch below reads it.
    daily = departures_by_day(trips.distinct_trips(tables.trip_lines(spark, source_dir))).checkpoint(eager=True)
    span = daily.groupBy("station_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # Dense calendar per station (days in the span, not trips), zero-filled.
    calendar = span.select("station_id", F.explode(F.sequence("first", F.date_add("last", 1))).alias("day"))
    series = (calendar.join(daily.select("station_id", "day", "departures"), ["station_id", "day"], "left")
              .select("station_id", "day", F.coalesce("departures", F.lit(0)).cast("double").alias("y")))
    w = Window.partitionBy("station_id").orderBy("day")
    wd = Window.partitionBy("station_id", F.weekday("day")).orderBy("day")
    feats = series.select(
        "station_id", "day", "y",
        F.avg("y").over(w.rowsBetween(-7, -1)).alias("last7"),
        F.avg("y").over(wd.rowsBetween(-4, -1)).alias("weekday4"))
    pred = F.coalesce(0.5 * F.col("last7") + 0.5 * F.col("weekday4"), F.col("last7"), F.col("weekday4"))
    scored = feats.select("station_id", "day", "y", pred.alias("forecast"))
    last = span.select("station_id", F.date_add("last", 1).alias("forecast_day"))
    nxt = scored.join(last, (scored.station_id == last.station_id) & (scored.day == last.forecast_day)) \
        .select(scored.station_id, "forecast_day", F.col("forecast").alias("forecast_departures"))
    recent = (scored.join(span, "station_id")
              .where((F.col("day") <= F.col("last")) & (F.col("day") > F.date_sub("last", days))
                     & F.col("forecast").isNotNull())
              .groupBy("station_id").agg(F.avg(F.abs(F.col("y") - F.col("forecast"))).alias("backtest_mae")))
    return nxt.join(recent, "station_id", "left")


def time_reached_by(rows: DataFrame, percent: int) -> int | None:
    """The least time, in microseconds, that at least ``percent`` of the rows don't exceed.

    Rows are counted by day, then by second within one day, then by time within one second,
    so the counts that are brought together don't grow with the rows."""
    total, before, at = rows.count(), 0, None
    for unit in ("DAY", "SECOND", "MICROSECOND"):
        start = F.unix_micros(F.date_trunc(unit, "timestamp"))
        for r in rows.groupBy(start.alias("at")).count().orderBy("at").collect():
            at = r["at"]
            if 100 * (before + r["count"]) >= percent * total:
                break
            before += r["count"]
        rows = rows.where(start == at)
    return at


def _empty_chances(wanted: DataFrame, counts: DataFrame, strength: float) -> DataFrame:
    """``wanted`` (id, hour, more) with ``p_empty``: how often the station was empty, times how much more
    often than usual stations are in that hour. Both are drawn to the overall share as if
    ``strength`` further rows had it, so a station never seen gets the share of its hour."""
    seen, empty = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("empty"), F.lit(0))).first()
    share = empty / seen if seen else 0.0
    for key in ("id", "hour"):
        rate = (F.sum("empty") + strength * share) / (F.sum("seen") + strength)
        wanted = wanted.join(counts.groupBy(key).agg(rate.alias(f"by_{key}")), key, "left")
    both = F.coalesce("by_id", F.lit(share)) * F.coalesce("by_hour", F.lit(share)) / F.lit(share or 1.0)
    return wanted.withColumn("p_empty", F.least(F.lit(1.0), both)).drop("by_id", "by_hour")


def stockout_chances(rows: DataFrame, strengths: Sequence[float] = (100.0, 1000.0, 10_000.0)) -> tuple[DataFrame, DataFrame]:
    """Chances that stations are empty, from rows of ``id``, ``timestamp`` and ``free_bikes``.

    Returns the latest fifth of the rows, predicted from the others, and the 24 hours after the last row
    for every station, predicted from all. The strength is the one with the least error on the latest
    fifth of the rows learned from. Only counts by station and hour of the day are compared."""
    cut = time_reached_by(rows, 80)
    tuned = time_reached_by(rows.where(F.unix_micros("timestamp") <= F.lit(cut)), 80)
    at = F.unix_micros("timestamp")
    part = F.when(at <= F.lit(tuned), 0).when(at <= F.lit(cut), 1).otherwise(2)
    counts = (rows.groupBy("id", F.hour("timestamp").alias("hour"), part.alias("part"))
              .agg(F.count("*").alias("seen"), F.count_if(F.col("free_bikes") == 0).alias("empty")).checkpoint(eager=True))

    def error(strength: float) -> float:
        p = F.col("p_empty")
        judged = _empty_chances(counts.where("part = 1"), counts.where("part = 0"), strength)
        return judged.agg(F.sum(F.col("seen") * p * p - 2 * p * F.col("empty"))).first()[0] or 0.0

    best = min(reversed(strengths), key=error)
    held = rows.where(at > F.lit(cut)).select("id", "timestamp", (F.col("free_bikes") == 0).alias("was_empty"), F.hour("timestamp").alias("hour"))
    last = rows.agg(F.unix_seconds(F.date_trunc("hour", F.max("timestamp")))).first()[0]
    ahead = counts.select("id").distinct().select("id", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("later"))
    ahead = ahead.select("id", F.timestamp_seconds(F.lit(last or 0) + 3600 * F.col("later")).alias("at")).withColumn("hour", F.hour("at"))
    return (_empty_chances(held, counts.where("part < 2"), best).select("id", "timestamp", "was_empty", "p_empty"),
            _empty_chances(ahead, counts, best).select("id", "at", "p_empty"))


def predict_station_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each station of the latest fifth of the snapshots was to have no bikes, judged by what was known before.

    Each station's chances for the next 24 hours are written to the lake as ``stockout_chances``."""
    prepare(spark)
    checkpoint_root(spark)
    rows = stations.station_rows(tables.station_docs(spark, source_dir)).select("id", "timestamp", "free_bikes")
    judged, ahead = stockout_chances(rows.dropna().checkpoint(eager=True))
    sinks.write_parquet(ahead, sinks.dataset_path(lake_for(spark, source_dir), config.PRODUCT, config.CANONICAL, "stockout_chances"))
    return judged

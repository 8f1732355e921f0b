"""Profiles of the published datasets, and repair of garbled names in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.plans import ingestion
from velolake.session import checkpoint_root, lake_for, prepare

#: Characters that Windows-1252 has at bytes 0x80 to 0x9F, and the characters numbered like these bytes.
_HIGH = {b: bytes([b]).decode("cp1252", "ignore") for b in range(0x80, 0xA0)}
_FROM, _TO = "".join(_HIGH.values()), "".join(chr(b) for b, c in _HIGH.items() if c)


def profile(rows: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, different values, rows of the commonest value, and the range of numbers, times and text lengths.

    Values are counted by column and value first, so a value that most rows share costs one row per task.
    """

    def cell(field: T.StructField) -> Column:
        value, kind = F.col(field.name), field.dataType
        number = value.cast("double") if isinstance(kind, (T.IntegerType, T.DoubleType)) else F.lit(None).cast("double")
        at = value.cast("timestamp") if isinstance(kind, (T.TimestampType, T.DateType)) else F.lit(None).cast("timestamp")
        text = F.lit(None).cast("string") if isinstance(kind, (T.IntegerType, T.DoubleType, T.TimestampType, T.DateType)) else value.cast("string")
        length = F.length(value) if isinstance(kind, T.StringType) else F.lit(None).cast("int")
        return F.struct(F.lit(field.name).alias("column_name"), number.alias("number"), at.alias("at"), text.alias("text"), length.alias("length"))

    cells = rows.select(F.explode(F.array(*map(cell, rows.schema.fields))).alias("c")).select("c.*")
    values = cells.groupBy(*cells.columns).agg(F.count("*").alias("rows"))
    known = F.coalesce(F.col("number").isNotNull() | F.col("at").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    found = values.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("rows"))).alias("nulls"), F.count_if(known).alias("distinct_values"),
        F.max(F.when(known, F.col("rows"))).alias("top_count"), F.min("number").alias("least_number"), F.max("number").alias("greatest_number"),
        F.min("at").alias("least_time"), F.max("at").alias("greatest_time"), F.max("length").cast("bigint").alias("longest_text"))
    names = rows.sparkSession.createDataFrame([(c,) for c in rows.columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["row_count", "nulls", "distinct_values", "top_count"])


def profile_canonical_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, ranges and dominant values of every column of the three canonical datasets."""
    datasets = {"trips": (ingestion.ingest_trips_csv, config.TRIP_FIELDS), "stations": (ingestion.ingest_station_snapshots, config.STATION_FIELDS),
                "status": (ingestion.ingest_status_lines, config.STATUS_FIELDS)}
    profiles = [profile(job(spark, source_dir).select(*fields)).select(F.lit(name).alias("dataset"), "*") for name, (job, fields) in datasets.items()]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def _decoded(text: Column) -> Column:
    """The text whose UTF-8 bytes were read as Windows-1252, or null where these aren't the bytes of any other text."""
    narrow = F.translate(text, _FROM, _TO)
    garbled = text.rlike(r"[^\x00-\x7F]") & ~narrow.rlike(r"[^\x00-\xFF]")
    return F.when(garbled, F.try_validate_utf8(F.encode(narrow, "ISO-8859-1").cast("string")))


def repaired_name(text: Column) -> Column:
    """The text with its encoding repaired, however often it was garbled; null where it isn't garbled."""
    # Each garbling at least doubles the characters outside ASCII, so the length bounds how often it happened.
    times = F.sequence(F.lit(1), F.ceil(F.log2(F.length(text) + F.lit(1))).cast("int"))
    return F.when(_decoded(text).isNotNull(), F.aggregate(times, text, lambda found, _: F.coalesce(_decoded(found), found)))


def repair_garbled_station_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every garbled station name with its repair and how often it occurs.

    Trips and station rows are also published with repaired names, as datasets ``trips_renamed`` and ``stations_renamed``.
    """
    prepare(spark)
    checkpoint_root(spark)
    root, found = lake_for(spark, source_dir), []
    for job, name, columns in ((ingestion.trip_dataset, "trips", ["startstationname", "endstationname"]), (ingestion.station_dataset, "stations", ["name"])):
        rows = spark.read.parquet(job(spark, source_dir)[0])
        ingestion.publish_zones(rows.withColumns({c: F.coalesce(repaired_name(F.col(c)), c) for c in columns}), root, config.PRODUCT, f"{name}_renamed")
        found.append(rows.select(F.explode(F.array(*columns)).alias("name")).groupBy("name").agg(F.count("*").alias("occurrences")))
    names = found[0].unionByName(found[1]).groupBy("name").agg(F.sum("occurrences").alias("occurrences"))
    return names.select("name", repaired_name(F.col("name")).alias("repaired"), "occurrences").where("repaired IS NOT NULL")

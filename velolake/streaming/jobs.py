"""Structured Streaming versions of the ingestion and upkeep jobs.

Sources are landing folders that receive Parquet files in the shape of the raw
tables (one delivered file or document batch per landed file); each trigger
takes ``files_per_trigger`` new files. Progress lives in the checkpoint, so a
restarted query resumes where it stopped.

Exactly-once sinks:
* ``foreachBatch`` jobs write each micro-batch into its own ``_batch=<id>``
  partition with overwrite, so replaying a batch after a failure replaces its
  own output and nothing else;
* keyed tables are merged with versions (``operators.merge``), which makes
  replays idempotent;
* plain appends use Spark's file sink and its commit log.

Each ``run_*`` function processes everything available, then returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.operators import merge, quarantine, sequences, stations, status, trips
from velolake.plans.ingestion import staged_zones
from velolake.session import checkpoint_root

TRIP_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
STATUS_LINES_SCHEMA = TRIP_LINES_SCHEMA
STATION_DOCS_SCHEMA = "doc_id bigint, file_name string, fetched_at timestamp, body string"
BATCH = "_batch"


def landing_stream(spark: SparkSession, folder: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """New Parquet files in ``folder`` as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows into its own partition."""
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH)


def _split_sink(canonical: str, error: str, before):
    def sink(batch: DataFrame, batch_id: int) -> None:
        with staged_zones(before(batch), canonical) as (good, bad):
            write_batch(good, canonical, batch_id)
            write_batch(bad, error, batch_id)
    return sink


# ----------------------------------------------------------------------------- trip files

def run_trip_files(spark: SparkSession, landing: str, canonical: str, error: str, checkpoint: str,
                   schema: T.StructType | None = None, files_per_trigger: int = 1) -> None:
    """Parse landed trip files and split good and bad records as the batch job does.

    A line counts once, by file and line number, however often and in how many parts its
    file lands; the lines seen are state in the checkpoint.
    """
    def before(batch: DataFrame) -> DataFrame:
        return trips.trip_records(batch, schema).select(*config.TRIP_FIELDS, config.CORRUPT_COLUMN, "file_name", "line_no")

    stream = landing_stream(spark, landing, TRIP_LINES_SCHEMA, files_per_trigger).dropDuplicates(["file_name", "line_no"])
    q = (stream.writeStream.foreachBatch(_split_sink(canonical, error, before))
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def run_trip_file_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_trigger: int = 1) -> None:
    """Running good and bad record counts per trip file, upserted into a keyed table."""
    stream = landing_stream(spark, landing, TRIP_LINES_SCHEMA, files_per_trigger)
    recs = trips.trip_records(stream)
    counts = recs.groupBy("file_name").agg(
        F.sum(F.when(F.col(config.CORRUPT_COLUMN).isNull(), 1).otherwise(0)).cast("bigint").alias("good_records"),
        F.sum(F.when(F.col(config.CORRUPT_COLUMN).isNotNull(), 1).otherwise(0)).cast("bigint").alias("bad_records"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_into(spark, batch.withColumn(merge.VERSION, F.struct(F.lit(batch_id).alias("b"))),
                         table, ["file_name"], buckets=16)

    q = (counts.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def run_daily_departures(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_trigger: int = 1) -> None:
    """Daily departures per station over distinct good trips, kept current as files
    stream in. Copies are dropped against every trip seen so far (the state lives
    in the checkpoint), however late they arrive."""
    stream = landing_stream(spark, landing, TRIP_LINES_SCHEMA, files_per_trigger)
    good = quarantine.filter_good(trips.trip_records(stream)).select(*config.TRIP_FIELDS)
    distinct = good.dropDuplicates(config.TRIP_FIELDS)
    daily = (distinct.where(F.col("startstationid").isNotNull() & F.col("starttime").isNotNull())
             .groupBy(F.col("startstationid").alias("station_id"), F.to_date("starttime").alias("day"))
             .agg(F.count(F.lit(1)).alias("departures"),
                  F.coalesce(F.sum("tripduration"), F.lit(0)).cast("bigint").alias("total_duration")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_into(spark, batch.withColumn(merge.VERSION, F.struct(F.lit(batch_id).alias("b"))),
                         table, ["station_id", "day"], buckets=16)

    q = (daily.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


# ----------------------------------------------------------------------------- station snapshots

def run_station_snapshots(spark: SparkSession, landing: str, canonical: str, error: str, checkpoint: str,
                          schema: T.StructType | None = None, files_per_trigger: int = 1) -> None:
    """Flatten snapshot documents as they land; bad documents quarantined whole."""
    stream = landing_stream(spark, landing, STATION_DOCS_SCHEMA, files_per_trigger)

    def before(batch: DataFrame) -> DataFrame:
        return stations.zone_rows(stations.parse_docs(batch, schema))

    q = (stream.writeStream.foreachBatch(_split_sink(canonical, error, before))
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def run_station_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_trigger: int = 1) -> None:
    """Keep each station's latest snapshot state current. The version (timestamp,
    fetch time, document, position) decides, so an older arrival never overwrites
    a newer state."""
    stream = landing_stream(spark, landing, STATION_DOCS_SCHEMA, files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = stations.station_rows(batch).where(F.col("id").isNotNull())
        version = F.struct(F.col("timestamp"), F.col("fetched_at"), F.col("doc_id"), F.col("pos"))
        merge.merge_into(spark, rows.select(*config.STATION_FIELDS, version.alias(merge.VERSION)), table, ["id"],
                         buckets=16)

    q = (stream.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


# ----------------------------------------------------------------------------- status feed

def run_status_lines(spark: SparkSession, landing: str, canonical: str, error: str, checkpoint: str,
                     schema: T.StructType | None = None, files_per_trigger: int = 1) -> None:
    """Parse landed status lines and split good and bad records as the batch job does."""
    stream = landing_stream(spark, landing, STATUS_LINES_SCHEMA, files_per_trigger)

    def before(batch: DataFrame) -> DataFrame:
        recs = status.status_records(batch, schema)
        return recs.select(*config.STATUS_FIELDS, config.CORRUPT_COLUMN, "file_name", "line_no")

    q = (stream.writeStream.foreachBatch(_split_sink(canonical, error, before))
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def run_status_dedupe(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_trigger: int = 1) -> None:
    """Drop re-sent status reports: one record per (station_id, last_reported), the
    first to arrive, and of one batch the one with the smallest line id. Records missing
    either key are all kept."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = quarantine.filter_good(status.status_records(batch)).select(*config.STATUS_FIELDS, "line_id")
        keyed = F.col("station_id").isNotNull() & F.col("last_reported").isNotNull()
        rows = rows.withColumn("own_line", F.when(~keyed, F.col("line_id")))
        # The greatest version wins, so earlier batches and lines count for more.
        version = F.struct(F.lit(-batch_id).alias("batch"), (-F.col("line_id")).alias("line"))
        merge.merge_into(spark, rows.withColumn(merge.VERSION, version), table, ["station_id", "last_reported", "own_line"],
                         buckets=16)

    q = (landing_stream(spark, landing, STATUS_LINES_SCHEMA, files_per_trigger).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def run_status_hourly(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_trigger: int = 1) -> None:
    """Hourly availability per station in tumbling event-time windows. Window state is
    kept without a watermark, so a late record still updates its window; updated
    windows are merged into a keyed table."""
    stream = landing_stream(spark, landing, STATUS_LINES_SCHEMA, files_per_trigger)
    good = quarantine.filter_good(status.status_records(stream)).where(
        F.col("station_id").isNotNull() & F.col("last_reported").isNotNull())
    hourly = (good.groupBy("station_id", F.window("last_reported", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("reports"), F.min("num_bikes_available").alias("min_bikes"),
                   F.max("num_bikes_available").alias("max_bikes"), F.avg("num_bikes_available").alias("avg_bikes"))
              .select("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "reports", "min_bikes", "max_bikes", "avg_bikes"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_into(spark, batch.withColumn(merge.VERSION, F.struct(F.lit(batch_id).alias("b"))),
                         table, ["station_id", "window_start"], buckets=16)

    q = (hourly.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def station_days(reports: DataFrame) -> DataFrame:
    """One row per station and day: the bikes of its first and last report, and the alerts that follow from the day alone,
    which are those of reports without bikes right after one with some."""
    order = ["last_reported", "file_name", "line_no"]
    day = reports.withColumn("day", F.to_date("last_reported"))
    seen = sequences.with_previous(day, ["station_id", "day"], order, ["num_bikes_available"])
    found = (F.col("num_bikes_available") == 0) & (F.col("prev_num_bikes_available") > 0)
    alert = F.struct(F.col("last_reported").alias("empty_at"), F.col("prev_num_bikes_available").alias("previous_bikes"))
    report = F.struct(*order, "num_bikes_available")
    return (seen.groupBy("station_id", "day")
            .agg(F.min(report).alias("first"), F.max(report).alias("last"), F.collect_list(F.when(found, alert)).alias("alerts"))
            .select("station_id", "day", F.col("first.last_reported").alias("first_at"), F.col("first.num_bikes_available").alias("first_bikes"),
                    F.col("last.num_bikes_available").alias("last_bikes"), "alerts"))


def run_empty_station_alerts(spark: SparkSession, landing: str, reports: str, days: str, checkpoint: str,
                             files_per_trigger: int = 1) -> None:
    """Alert when a station's available bikes drop to zero, whatever order reports arrive in.

    Reports are kept in a keyed table by month, and a summary of every station's day in another. A late
    report can add, move or take back an alert, so a batch summarises the days that it touches again. It
    reads only their months, however long a station has been reporting. ``read_alerts`` joins the days up."""
    keys = ["station_id", "last_reported", "file_name", "line_no"]
    month = F.date_format("last_reported", "yyyyMM")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        good = quarantine.filter_good(status.status_records(batch)).where(
            F.col("station_id").isNotNull() & F.col("last_reported").isNotNull() & F.col("num_bikes_available").isNotNull())
        good = good.select(*keys, "num_bikes_available").checkpoint(eager=True)
        version = F.struct(F.lit(batch_id).alias("batch"))
        merge.merge_into(spark, good.withColumn(merge.VERSION, version), reports, keys, buckets=4, period=month)
        # One value for each month of the batch, which prunes the partitions that are read.
        months = [r[0] for r in good.select(month).distinct().collect()]
        touched = good.select("station_id", F.to_date("last_reported").alias("day")).distinct()
        stored = spark.read.parquet(reports).where(F.col(merge.PERIOD).cast("string").isin(months)).select(good.columns) if months else good
        again = stored.withColumn("day", F.to_date("last_reported")).join(touched, ["station_id", "day"], "left_semi").select(good.columns)
        merge.merge_into(spark, station_days(again).withColumn(merge.VERSION, version), days, ["station_id", "day"], buckets=4,
                         period=F.date_format("day", "yyyyMM"))

    checkpoint_root(spark)
    q = (landing_stream(spark, landing, STATUS_LINES_SCHEMA, files_per_trigger).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start())
    _run(q)


def read_alerts(spark: SparkSession, days: str) -> DataFrame:
    """``station_id``, ``empty_at`` and ``previous_bikes``, one row per alert. A day's first report is compared with the
    last one of the station's latest earlier day; a station's very first report alerts if it shows no bikes."""
    seen = sequences.with_previous(merge.read_keyed(spark, days), "station_id", ["day"], ["last_bikes"])
    opens = (F.col("first_bikes") == 0) & (F.col("prev_last_bikes").isNull() | (F.col("prev_last_bikes") > 0))
    first = F.struct(F.col("first_at").alias("empty_at"), F.col("prev_last_bikes").alias("previous_bikes"))
    every = F.concat("alerts", F.when(opens, F.array(first)).otherwise(F.array().cast("array<struct<empty_at:timestamp,previous_bikes:int>>")))
    return seen.select("station_id", F.explode(every).alias("a")).select("station_id", "a.*")

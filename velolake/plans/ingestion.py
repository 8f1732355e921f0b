"""Ingestion jobs: raw feeds to canonical and error datasets in the lake.

Each job loads its schema from the lake, parses every input record once into a
new version of the canonical and error zones, makes both current at one moment, and
returns the canonical dataset read back, so callers see what was published rather
than a re-parse. A job that stops midway leaves the published data as it was.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config, sinks
from velolake.functions.parsing import period_of_path
from velolake.operators import merge, quarantine, stations, status, trips
from velolake.session import checkpoint_root, lake_for, prepare
from velolake.sinks import versions
from velolake.sources import schemas, tables

TRIP_COLUMNS = [*config.TRIP_FIELDS, config.CORRUPT_COLUMN]
STATION_COLUMNS = [*config.STATION_FIELDS, config.CORRUPT_COLUMN]
STATUS_COLUMNS = [*config.STATUS_FIELDS, config.CORRUPT_COLUMN]
# Files whose header verdicts are broadcast: a few MB.
MOST_BROADCAST_FILES = 50_000
# Partition of an incremental dataset: one for each window of landing times.
WINDOW = "landing_window"


ZONE = "_zone"


@contextmanager
def staged_zones(records: DataFrame, root: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Good and bad records read back from a staging folder that is gone afterwards."""
    spark = records.sparkSession
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    zone = F.when(F.col(config.CORRUPT_COLUMN).isNull(), config.CANONICAL).otherwise(config.ERROR)
    try:
        records.withColumn(ZONE, zone).write.partitionBy(ZONE).parquet(staging)
        schema = T.StructType([*records.schema.fields, T.StructField(ZONE, T.StringType())])
        rows = spark.read.schema(schema).parquet(staging)
        yield tuple(rows.where(F.col(ZONE) == z).drop(ZONE) for z in (config.CANONICAL, config.ERROR))
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def zone_paths(root: str, product: str, name: str) -> tuple[str, str]:
    return (sinks.dataset_path(root, product, config.CANONICAL, name),
            sinks.dataset_path(root, product, config.ERROR, f"{name}_err"))


def published(spark: SparkSession, root: str, product: str, name: str) -> tuple[str, str]:
    """Folders of the current canonical and error zones of a dataset that is replaced as a whole."""
    path = versions.versioned_path(root, product, name)
    return tuple(versions.folders(spark, path, zone)[0] for zone in versions.ZONES)


def publish_zones(records: DataFrame, root: str, product: str, name: str) -> tuple[str, str]:
    """Replace the good and the bad records of a dataset by a new version; returns the folders of both zones."""
    versions.publish(records, versions.versioned_path(root, product, name))
    return published(records.sparkSession, root, product, name)


def replace_zone_partitions(records: DataFrame, root: str, product: str, name: str, column: str, values: Iterable[str]) -> tuple[str, str]:
    """Replace exactly the partitions in ``values`` of ``canonical/{name}`` and ``error/{name}_err``."""
    paths = zone_paths(root, product, name)
    with staged_zones(records, root) as zones:
        for rows, path in zip(zones, paths):
            sinks.replace_partitions(rows, path, column, values)
    return paths


# ----------------------------------------------------------------------------- trips

def trip_dataset(spark: SparkSession, source_dir: str, root: str | None = None, name: str = "trips",
                 timestamp_pattern: str = config.TRIP_TIMESTAMP_PATTERN) -> tuple[str, str]:
    """Parse trip lines against the stored trip schema and publish both zones.
    Rows keep their lineage (file_name, line_no) beside the trip columns."""
    prepare(spark)
    root = root or lake_for(spark, source_dir)
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    recs = trips.trip_records(tables.trip_lines(spark, source_dir), schema, timestamp_pattern)
    return publish_zones(recs.select(*TRIP_COLUMNS, "file_name", "line_no"), root, config.PRODUCT, name)


def ingest_trips_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip CSV lines to canonical trips; malformed records quarantined with their text."""
    canonical, _ = trip_dataset(spark, source_dir)
    return spark.read.parquet(canonical).select(*TRIP_COLUMNS)


def trip_lines_parse_from_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip lines parsed in place (no files rendered): one row per record line."""
    prepare(spark)
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    return trips.trip_records(tables.trip_lines(spark, source_dir), schema).select("line_id", *TRIP_COLUMNS)


def preview_good_trips(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` well-formed trips by bike, start, stop, duration and stations."""
    prepare(spark)
    good = trips.good_trips(tables.trip_lines(spark, source_dir)).select(*config.TRIP_FIELDS)
    order = ["bikeid", "starttime", "stoptime", "tripduration", "startstationid", "endstationid"]
    return quarantine.preview(good, order, n)


# ----------------------------------------------------------------------------- stations

def station_dataset(spark: SparkSession, source_dir: str, root: str | None = None, name: str = "stations",
                    timestamp_pattern: str | Sequence[str] = config.STATION_TIMESTAMP_PATTERN) -> tuple[str, str]:
    """Judge each snapshot document whole, flatten good ones, publish both zones."""
    prepare(spark)
    root = root or lake_for(spark, source_dir)
    schema = schemas.load_schema_from(spark, source_dir, config.STATION_SCHEMA_FILE)
    rows = stations.zone_rows(stations.parse_docs(tables.station_docs(spark, source_dir), schema, timestamp_pattern))
    return publish_zones(rows, root, config.PRODUCT, name)


def ingest_station_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot documents to one 13-column row per station; bad documents quarantined whole."""
    canonical, _ = station_dataset(spark, source_dir)
    return spark.read.parquet(canonical).select(*STATION_COLUMNS)


# ----------------------------------------------------------------------------- status

def status_dataset(spark: SparkSession, source_dir: str, root: str | None = None, name: str = "status",
                   timestamp_pattern: str = config.STATUS_TIMESTAMP_PATTERN) -> tuple[str, str]:
    prepare(spark)
    root = root or lake_for(spark, source_dir)
    schema = schemas.load_schema_from(spark, source_dir, config.STATUS_SCHEMA_FILE)
    recs = status.status_records(tables.status_lines(spark, source_dir), schema, timestamp_pattern)
    return publish_zones(recs.select(*STATUS_COLUMNS, "file_name", "line_no"), root, config.PRODUCT, name)


def ingest_status_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status JSON Lines to canonical status records; malformed lines quarantined."""
    canonical, _ = status_dataset(spark, source_dir)
    return spark.read.parquet(canonical).select(*STATUS_COLUMNS)


# ----------------------------------------------------------------------------- all feeds

def _zone_counts(spark: SparkSession, datasets: dict[str, tuple[str, str]]) -> DataFrame:
    parts = []
    for dataset, (canonical, error) in datasets.items():
        for zone, path in ((config.CANONICAL, canonical), (config.ERROR, error)):
            parts.append(spark.read.parquet(path).groupBy().count()
                         .select(F.lit(dataset).alias("dataset"), F.lit(zone).alias("zone"),
                                 F.col("count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_ingestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest trips, station snapshots and status records in one run; one row per
    dataset and zone with the row count the published dataset holds."""
    prepare(spark)
    root = lake_for(spark, source_dir)
    # Schemas are read from the lake before any scan; a bad schema stops the run
    # before anything is written.
    for name in (config.TRIP_SCHEMA_FILE, config.STATION_SCHEMA_FILE, config.STATUS_SCHEMA_FILE):
        schemas.load_schema_from(spark, source_dir, name)
    datasets = {
        "trips": trip_dataset(spark, source_dir, root),
        "stations": station_dataset(spark, source_dir, root),
        "status": status_dataset(spark, source_dir, root),
    }
    return _zone_counts(spark, datasets)


def publish_catalog_tables(spark: SparkSession, source_dir: str, database: str = "bike_data") -> DataFrame:
    """Publish canonical and error datasets of all feeds as external catalog tables
    (trips, trips_err, stations, ...) and as session views of the same names."""
    prepare(spark)
    sinks.check_identifier(database)
    root = lake_for(spark, source_dir)
    datasets = {
        "trips": trip_dataset(spark, source_dir, root),
        "stations": station_dataset(spark, source_dir, root),
        "status": status_dataset(spark, source_dir, root),
    }
    parts = []
    for dataset, (canonical, error) in datasets.items():
        for zone, path, table in ((config.CANONICAL, canonical, dataset), (config.ERROR, error, f"{dataset}_err")):
            qualified = sinks.register_table(spark, path, database, table)
            sinks.register_view(spark, table, spark.table(qualified))
            parts.append(spark.table(qualified).groupBy().count().select(
                F.lit(table).alias("table_name"), F.lit(zone).alias("zone"), F.col("count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------------------- schemas and headers

def load_schema_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every stored schema document: accepted, field count, corrupt column appended."""
    return schemas.schema_checks(tables.schema_files(spark, source_dir))


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file: the names in its header line, lower-cased, without quotes and white space."""
    headers = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"))
    names = F.transform(F.split("header", ",", -1), lambda x: F.lower(F.regexp_replace(x, r'(?U)["\s]', "")))
    return headers.select("file_name", names.alias("names"))


def header_checks(lines: DataFrame) -> DataFrame:
    """One row per file: header_ok and first_mismatch against the 15 trip field names."""
    expected = F.array(*[F.lit(n) for n in config.TRIP_FIELDS])
    n_expected = len(config.TRIP_FIELDS)
    with_names = header_names(lines)
    n = F.size("names")
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(n_expected)))
    differs = F.filter(positions, lambda i: (i > n) | (i > n_expected)
                       | (F.element_at("names", i) != F.element_at(expected, i)))
    first = F.element_at(differs, 1)
    return with_names.select(
        "file_name",
        (F.size(differs) == 0).alias("header_ok"),
        F.when(F.size(differs) > 0, first).cast("int").alias("first_mismatch"),
    )


def check_trip_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch trip files whose header columns are reordered and would bind wrongly."""
    return header_checks(tables.trip_lines(spark, source_dir))


def ingest_trips_strict_headers(spark: SparkSession, source_dir: str, name: str = "trips_strict") -> DataFrame:
    """Ingest only files whose header matches the schema; every record of a failing
    file goes to the error zone with its line, and the failing files are reported."""
    prepare(spark)
    root = lake_for(spark, source_dir)
    lines = tables.trip_lines(spark, source_dir)
    checkpoint_root(spark)
    checks = header_checks(lines).checkpoint(eager=True)
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    # One verdict per file: sent to all tasks while that is small, so that lines stay where they are.
    verdicts = checks.select("file_name", "header_ok")
    judged = lines.join(F.broadcast(verdicts) if verdicts.count() <= MOST_BROADCAST_FILES else verdicts, "file_name")
    recs = trips.trip_records(judged, schema, keep=["header_ok", "line"])
    recs = recs.withColumn(config.CORRUPT_COLUMN,
                           F.when(F.col("header_ok"), F.col(config.CORRUPT_COLUMN))
                           .otherwise(F.coalesce(F.col(config.CORRUPT_COLUMN), F.col("line"))))
    canonical, _ = publish_zones(recs.select(*TRIP_COLUMNS, "file_name", "line_no"), root, config.PRODUCT, name)
    sinks.write_parquet(checks.where(~F.col("header_ok")),
                        sinks.dataset_path(root, config.PRODUCT, config.ERROR, f"{name}_rejected_files"))
    return spark.read.parquet(canonical).select(*TRIP_COLUMNS)


# ----------------------------------------------------------------------------- partitioned layouts

def ingest_trips_by_period(spark: SparkSession, source_dir: str, periods: Sequence[str] | None = None,
                           name: str = "trips_by_period") -> DataFrame:
    """Ingest trip files into canonical and error datasets partitioned by the file's
    ``yyyyMM`` period. Exactly the periods of this run are replaced, in both zones, so
    rerunning a period leaves one copy, nothing of the last run, and other periods
    untouched. ``periods`` limits the run to those periods (default: all that have files)."""
    prepare(spark)
    root = lake_for(spark, source_dir)
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    lines = tables.trip_lines(spark, source_dir).withColumn("period", period_of_path("file_name"))
    if periods is None:
        periods = [r[0] for r in lines.where("period IS NOT NULL").select("period").distinct().collect()]
    recs = trips.trip_records(lines.where(F.col("period").isin(list(periods))), schema, keep=["period"])
    canonical, _ = replace_zone_partitions(recs.select(*TRIP_COLUMNS, "file_name", "line_no", "period"), root,
                                           config.PRODUCT, name, "period", periods)
    return read_partitioned(spark, canonical, "period").select(*TRIP_COLUMNS, "period")


def read_partitioned(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a dataset partitioned by a text column, keeping the column as text."""
    sample = spark.read.option("basePath", path).parquet(path)
    fields = [f for f in sample.schema.fields if f.name != column]
    schema = T.StructType(fields + [T.StructField(column, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def trips_partitioned_by_start_month(spark: SparkSession, source_dir: str, months: Sequence[str] | None = None,
                                     name: str = "trips_by_start_month") -> DataFrame:
    """Distinct canonical trips laid out by the month they started, so late-delivered
    trips land in their true month. Writing some months replaces exactly those
    months' partitions; writing all replaces the dataset."""
    prepare(spark)
    root = lake_for(spark, source_dir)
    d = trips.distinct_trips(tables.trip_lines(spark, source_dir))
    d = d.withColumn("start_month", F.date_format("starttime", "yyyyMM"))
    path = sinks.dataset_path(root, config.PRODUCT, config.CANONICAL, name)
    if months is None:
        sinks.write_parquet(d.hint("rebalance", "start_month"), path, partition_by=["start_month"])
    else:
        checkpoint_root(spark)
        chosen = d.where(F.col("start_month").isin(list(months))).checkpoint(eager=True)
        sinks.replace_partitions(chosen, path, "start_month", months)
    return read_partitioned(spark, path, "start_month").select(*config.TRIP_FIELDS, "start_month")


# ----------------------------------------------------------------------------- repair and increments

def reprocess_quarantined_trips(spark: SparkSession, source_dir: str,
                                extra_pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Re-parse quarantined trips with an extra accepted timestamp pattern. Records that
    now parse are appended to the canonical dataset (once, keyed by file and line)
    and removed from the error dataset; the recovered rows are returned."""
    canonical, error = trip_dataset(spark, source_dir)
    good, bad = spark.read.parquet(canonical), spark.read.parquet(error)
    recovered = trips.reparse_with_patterns(
        bad.select("file_name", "line_no", F.col(config.CORRUPT_COLUMN).alias("line")),
        [config.TRIP_TIMESTAMP_PATTERN, extra_pattern])
    checkpoint_root(spark)
    recovered = recovered.checkpoint(eager=True)
    keys = ["file_name", "line_no"]
    moved = recovered.select(*config.TRIP_FIELDS, F.lit(None).cast("string").alias(config.CORRUPT_COLUMN), *keys)
    records = good.unionByName(moved).unionByName(bad.join(recovered.select(*keys), keys, "left_anti").select(good.columns))
    publish_zones(records, lake_for(spark, source_dir), config.PRODUCT, "trips")
    return recovered.select(*config.TRIP_FIELDS, "file_name", "line_no")


def publish_trip_versions(spark: SparkSession, source_dir: str, periods: Sequence[str] | None = None, run: str = "first",
                          name: str = "trips_by_delivery") -> DataFrame:
    """Publish each period's delivery of trip files as a version of its own, and count what every version holds.

    A version has the records of the one before, with those of its period added or replaced. Periods
    that ``run`` has published are left out; another ``run`` publishes them again. ``periods`` limits the run."""
    prepare(spark)
    path = versions.versioned_path(lake_for(spark, source_dir), config.PRODUCT, name)
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    lines = tables.trip_lines(spark, source_dir).withColumn("delivery", F.coalesce(period_of_path("file_name"), F.lit("")))
    found = sorted(r[0] for r in lines.select("delivery").distinct().collect())
    chosen = [p for p in found if periods is None or p in periods]
    recs = trips.trip_records(lines.where(F.col("delivery").isin(chosen)), schema, keep=["delivery"])
    versions.publish(recs.select(*TRIP_COLUMNS, "file_name", "line_no", "delivery"), path, chosen, F.col("delivery"), run)
    return version_counts(spark, path)


def version_counts(spark: SparkSession, path: str) -> DataFrame:
    """``version``, ``period``, ``canonical_rows``, ``error_rows`` and ``is_current`` of every version, counted by reading it back."""
    entries = versions.log(spark, path)
    counts = None
    for number, period in sorted({(e["version"], e["delivery"]) for e in entries}):
        held = [versions.read(spark, path, zone, number, T.StructType([T.StructField(config.CORRUPT_COLUMN, T.StringType())])) for zone in versions.ZONES]
        rows = held[0].select(F.lit(1).alias("good")).unionByName(held[1].select(F.lit(0).alias("good")))
        own = rows.agg(F.count_if(F.col("good") == 1).alias("canonical_rows"), F.count_if(F.col("good") == 0).alias("error_rows"))
        own = own.select(F.lit(number).alias("version"), F.lit(period).alias("period"), "*", F.lit(number == entries[-1]["version"]).alias("is_current"))
        counts = own if counts is None else counts.unionByName(own)
    if counts is None:
        return spark.createDataFrame([], "version int, period string, canonical_rows long, error_rows long, is_current boolean")
    return counts


def repair_reordered_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips of files whose header holds the schema's names in another order, with every field in the column that the header names.

    The rows of these files are replaced in a new version of the trips, in both zones; those of
    all other files stay as they are. Files are read once for each order found among them."""
    canonical, error = trip_dataset(spark, source_dir)
    lines = tables.trip_lines(spark, source_dir)
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    names = F.array(*[F.lit(n) for n in config.TRIP_FIELDS])
    checkpoint_root(spark)
    reordered = header_names(lines).where((F.array_sort("names") == F.array_sort(names)) & (F.col("names") != names)).checkpoint(eager=True)
    columns = [*TRIP_COLUMNS, "file_name", "line_no", "line_id"]
    repaired = spark.createDataFrame([], T.StructType([*spark.read.parquet(canonical).schema.fields, T.StructField("line_id", T.LongType())])).select(columns)
    for (order,) in reordered.select("names").distinct().collect():
        own = lines.join(reordered.where(F.col("names") == F.array(*[F.lit(n) for n in order])).select("file_name"), "file_name", "left_semi")
        by_name = T.StructType([*[schema[n] for n in order], *[f for f in schema.fields if f.name not in order]])
        repaired = repaired.unionByName(trips.trip_records(own, by_name).select(columns))
    repaired = repaired.checkpoint(eager=True)
    others = [spark.read.parquet(zone).join(reordered.select("file_name"), "file_name", "left_anti") for zone in (canonical, error)]
    publish_zones(others[0].unionByName(others[1]).unionByName(repaired.drop("line_id")), lake_for(spark, source_dir), config.PRODUCT, "trips")
    return quarantine.filter_good(repaired).select("line_id", "file_name", *config.TRIP_FIELDS)


def first_landings(landing_rows: DataFrame, product: str | None = None) -> DataFrame:
    """Earliest landing per file (re-deliveries never move a file later)."""
    rows = landing_rows if product is None else landing_rows.where(F.col("product") == product)
    return rows.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))


def ingest_new_landings(spark: SparkSession, source_dir: str, cutoff_after: str = "1900-01-01 00:00:00",
                        cutoff_upto: str = "9999-12-31 23:59:59", name: str = "trips_incremental") -> DataFrame:
    """Ingest trip files whose first landing lies in (cutoff_after, cutoff_upto].

    Good records of the taken files are returned. Each window has its own partition of the
    canonical and error datasets, which a rerun replaces, and takes only files that
    the processed-files log doesn't give to another window."""
    prepare(spark)
    root = lake_for(spark, source_dir)
    first = first_landings(tables.landings(spark, source_dir))
    taken = first.where((F.col("first_landed_at") > F.to_timestamp(F.lit(cutoff_after)))
                        & (F.col("first_landed_at") <= F.to_timestamp(F.lit(cutoff_upto))))
    lines = tables.trip_lines(spark, source_dir).join(taken.select("file_name"), "file_name", "left_semi")
    schema = schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE)
    recs = trips.trip_records(lines, schema).select(*TRIP_COLUMNS, "file_name", "line_no")
    log_path = sinks.dataset_path(root, config.PRODUCT, "_state", f"{name}_processed_files")
    window = hashlib.sha1(f"{cutoff_after}|{cutoff_upto}".encode()).hexdigest()[:12]
    others = sinks.partition_values(spark, log_path, WINDOW) - {window}
    new_recs, new_files = recs, taken
    if others:
        done = read_partitioned(spark, log_path, WINDOW).where(F.col(WINDOW) != window).select("file_name")
        new_recs, new_files = (df.join(done, "file_name", "left_anti") for df in (recs, taken))
    with staged_zones(new_recs.select(recs.columns), root) as zones:
        for rows, path in zip(zones, zone_paths(root, config.PRODUCT, name)):
            sinks.write_parquet(rows, f"{path}/{WINDOW}={window}")
    # The log is written last: a stop before this point leaves a window that the rerun writes anew.
    sinks.write_parquet(new_files.select("file_name", "first_landed_at", F.to_timestamp(F.lit(cutoff_upto)).alias("cutoff_upto")),
                        f"{log_path}/{WINDOW}={window}")
    return quarantine.filter_good(recs).select(*config.TRIP_FIELDS, "file_name")


def upsert_trips(spark: SparkSession, source_dir: str, name: str = "trips_current", buckets: int = 16) -> DataFrame:
    """Merge delivered trip files into a canonical trip table keyed by (bikeid, starttime).

    Files apply in order of first landing (files never landed last, then by name),
    records within a file by line number; the last applied record of a key wins.
    The landings known at the merge decide, for stored records too, so the merge is
    idempotent and a file that lands late or again falls into its place."""
    prepare(spark)
    root = lake_for(spark, source_dir)
    first = first_landings(tables.landings(spark, source_dir))
    good = trips.good_trips(tables.trip_lines(spark, source_dir)).where(
        F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())

    def versioned(rows: DataFrame) -> DataFrame:
        order = F.struct(F.col("first_landed_at").isNull(), "first_landed_at", "file_name", "line_no")
        return rows.join(first, "file_name", "left").withColumn(merge.VERSION, order).drop("first_landed_at")

    path = sinks.dataset_path(root, config.PRODUCT, config.CANONICAL, name)
    # Start month first, then a key bucket: a delivery rewrites only the months it touches.
    merge.merge_into(spark, good.select(*config.TRIP_FIELDS, "file_name", "line_no"), path, ["bikeid", "starttime"],
                     buckets=buckets, period=F.date_format("starttime", "yyyyMM"), versioned=versioned)
    return merge.read_keyed(spark, path).select(*config.TRIP_FIELDS)


def landing_manifest_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the landing manifest with the files present in the three feeds."""
    prepare(spark)
    present = (tables.trip_lines(spark, source_dir).select("file_name")
               .unionByName(tables.station_docs(spark, source_dir).select("file_name"))
               .unionByName(tables.status_lines(spark, source_dir).select("file_name"))
               .distinct().withColumn("present", F.lit(True)))
    announced = tables.landings(spark, source_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    out = announced.join(present, "file_name", "full_outer").select(
        "file_name", F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        "first_landed_at", "last_landed_at", F.coalesce("present", F.lit(False)).alias("present"))
    status_col = (F.when((F.col("landings") > 0) & ~F.col("present"), "missing")
                  .when(F.col("present") & (F.col("landings") == 0), "unannounced")
                  .when(F.col("present") & (F.col("landings") > 1), "redelivered").otherwise("ok"))
    return out.withColumn("status", status_col)


# Independent statement in DuckDB SQL of landing_manifest_check, over the raw tables.
LANDING_MANIFEST_SQL = """
WITH present AS (
    SELECT DISTINCT file_name FROM (
        SELECT file_name FROM trip_lines
        UNION ALL SELECT file_name FROM station_docs
        UNION ALL SELECT file_name FROM status_lines)),
announced AS (
    SELECT file_name, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM landings GROUP BY file_name)
SELECT coalesce(a.file_name, p.file_name) AS file_name,
       coalesce(a.landings, 0) AS landings,
       a.first_landed_at, a.last_landed_at,
       p.file_name IS NOT NULL AS present,
       CASE WHEN coalesce(a.landings, 0) > 0 AND p.file_name IS NULL THEN 'missing'
            WHEN p.file_name IS NOT NULL AND coalesce(a.landings, 0) = 0 THEN 'unannounced'
            WHEN p.file_name IS NOT NULL AND a.landings > 1 THEN 'redelivered'
            ELSE 'ok' END AS status
FROM announced a FULL OUTER JOIN present p ON a.file_name = p.file_name
"""

# Independent statement in DuckDB SQL of check_trip_headers: the first line of each file,
# split on commas, quotes and white space removed, lower-cased, against the 15 field names.
TRIP_HEADER_CHECK_SQL = """
WITH headers AS (
    SELECT file_name, arg_min(line, line_no) AS header FROM trip_lines GROUP BY file_name),
named AS (
    SELECT file_name,
           list_transform(string_split(header, ','), lambda x: lower(regexp_replace(x, '["\\s]', '', 'g'))) AS names
    FROM headers),
compared AS (
    SELECT file_name, names,
           list_transform(range(1, greatest(len(names), 15) + 1),
                          lambda i: (i > len(names) OR i > 15 OR names[i] <> ['tripduration', 'starttime', 'stoptime',
                                'startstationid', 'startstationname', 'startstationlatitude', 'startstationlongitude',
                                'endstationid', 'endstationname', 'endstationlatitude', 'endstationlongitude',
                                'bikeid', 'usertype', 'birthyear', 'gender'][i])) AS differs
    FROM named)
SELECT file_name,
       NOT list_bool_or(differs) AS header_ok,
       CASE WHEN list_bool_or(differs) THEN list_position(differs, true) END::INTEGER AS first_mismatch
FROM compared
"""

"""Single ingestion steps as jobs over the raw tables, for inspecting what each
step of a feed's ingestion produces on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake import config
from velolake.operators import quarantine, reshape, stations, status, trips
from velolake.session import prepare
from velolake.sources import schemas, tables


def good_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records that parsed, with their lineage (the good side of the split)."""
    prepare(spark)
    recs = trips.trip_records(tables.trip_lines(spark, source_dir),
                              schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE))
    return quarantine.filter_good(recs)


def bad_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records that did not parse, each with its exact line in ``Corrupted``."""
    prepare(spark)
    recs = trips.trip_records(tables.trip_lines(spark, source_dir),
                              schemas.load_schema_from(spark, source_dir, config.TRIP_SCHEMA_FILE))
    return quarantine.filter_bad(recs).select("line_id", "file_name", "line_no", config.CORRUPT_COLUMN)


def _good_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    schema = schemas.load_schema_from(spark, source_dir, config.STATION_SCHEMA_FILE)
    parsed = stations.parse_docs(tables.station_docs(spark, source_dir), schema)
    return parsed.where(~F.col("bad")).select("doc_id", F.col("doc.stations").alias("stations"))


def station_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per element of every good snapshot document (array exploded)."""
    return reshape.explode_array(_good_docs(spark, source_dir), "stations", "station", keep=["doc_id"], position="pos")


def station_element_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploded elements with the element's fields as columns (``extra`` still nested)."""
    return reshape.expand_struct(station_elements(spark, source_dir), "station", keep=["doc_id", "pos"])


def station_element_hoisted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element fields with the nested ``extra`` fields moved to the front, unprefixed."""
    return reshape.hoist_struct(station_element_fields(spark, source_dir), "extra")


def station_rows_with_update_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hoisted rows with ``last_updated`` replaced by its UTC text, placed first."""
    rows = station_element_hoisted(spark, source_dir)
    return reshape.replace_column(rows, "last_updated", reshape.epoch_to_string("last_updated"))


def status_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report times and service dates of status lines: the raw text beside the
    value parsed with the feed's patterns (null when the line is bad)."""
    prepare(spark)
    lines = tables.status_lines(spark, source_dir)
    recs = status.status_records(lines, keep=["line"])
    return recs.select(
        "line_id",
        F.get_json_object("line", "$.last_reported").alias("last_reported_text"), "last_reported",
        F.get_json_object("line", "$.service_date").alias("service_date_text"), "service_date",
        F.col(config.CORRUPT_COLUMN).isNull().alias("good"))

"""Readers for raw feeds landed as real files (CSV with a header, JSON Lines, one
JSON document per file).

Files are read as text and parsed by the same column rules as raw tables, so a
record gets the same verdict wherever it comes from. Every record is returned, with
``Corrupted`` holding the raw text of a malformed one, plus the file it came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.functions.parsing import csv_options, once, parse_csv, parse_json

# Never occurs in a text file, so a whole line is one field.
_NO_SEPARATOR = "\x00"


def delivered_name() -> Column:
    """The path of a scanned file; for a delivery stored in parts below ``file_name=...``, that name."""
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"/file_name=([^/]*)/", 1)
    return F.when(name != "", F.url_decode(F.url_decode(name))).otherwise(path)


def names(spark: SparkSession, uri: str) -> DataFrame:
    """``file_name`` of every file below a folder that isn't empty."""
    return spark.read.text(uri, recursiveFileLookup=True).select(delivered_name().alias("file_name")).distinct()


_BLANK = r"^[\x00-\x20]*$"


def text_lines(spark: SparkSession, uri: str, header: bool = False) -> DataFrame:
    """``line`` and ``file_name`` of every non-empty line below a folder, without each file's first line if it is a ``header``."""
    raw = spark.read.text(uri, recursiveFileLookup=True).select(F.col("value").alias("line"), delivered_name().alias("file_name"),
                                                                F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    text, names = raw.where("line <> ''"), ["line", "file_name"]
    if not header:
        return text.select(names)
    # The CSV reader leaves out headers, also in split files, but blank lines too; those are records here.
    lines = spark.read.csv(uri, schema="line string", header=True, sep=_NO_SEPARATOR, quote="", maxCharsPerColumn=-1,
                           recursiveFileLookup=True).select("line", delivered_name().alias("file_name"), F.col("_metadata.file_path").alias("path"))
    # It takes the first line that isn't blank for the header. Files that begin with a blank one are rare; their lines are put in order instead.
    placed = raw.withColumn("place", F.monotonically_increasing_id())
    first = placed.where("start = 0").groupBy("path").agg(F.min_by("line", "place").alias("first"))
    headless = first.where(F.col("first").rlike(_BLANK)).select("path")
    order = Window.partitionBy("path").orderBy("start", "place")
    own = placed.join(headless, "path", "left_semi").withColumn("number", F.row_number().over(order)).where("number > 1 AND line <> ''")
    others = lines.select(*names, "path").unionByName(text.where(F.col("line").rlike(_BLANK)).select(*names, "path")).join(headless, "path", "left_anti")
    return others.select(names).unionByName(own.select(names))


def documents(spark: SparkSession, uri: str) -> DataFrame:
    """``body`` and ``file_name`` of every file below a folder (a file cannot be split, so one task reads it)."""
    return (spark.read.text(uri, wholetext=True, recursiveFileLookup=True)
            .select(F.col("value").alias("body"), delivered_name().alias("file_name")))


def _records(rows: DataFrame, parsed) -> DataFrame:
    return rows.select("file_name", once(parsed.alias("r"))).select("r.*", "file_name")


def scan_csv(spark: SparkSession, uri: str, schema: T.StructType,
             timestamp_pattern: str = config.TRIP_TIMESTAMP_PATTERN,
             date_pattern: str = config.CSV_DATE_PATTERN) -> DataFrame:
    """CSV files with a header line; columns bind by position."""
    return _records(text_lines(spark, uri, header=True), parse_csv("line", schema, csv_options(timestamp_pattern, date_pattern)))


def scan_json_lines(spark: SparkSession, uri: str, schema: T.StructType,
                    timestamp_pattern: str = config.STATUS_TIMESTAMP_PATTERN,
                    date_pattern: str = config.STATUS_DATE_PATTERN) -> DataFrame:
    """One JSON object per line."""
    return _records(text_lines(spark, uri), parse_json("line", schema, timestamp_pattern, date_pattern))


def scan_json_document(spark: SparkSession, uri: str, schema: T.StructType,
                       timestamp_pattern: str | Sequence[str] = config.STATION_TIMESTAMP_PATTERN) -> DataFrame:
    """One JSON document per file."""
    return _records(documents(spark, uri), parse_json("body", schema, timestamp_pattern))

"""Landed raw tables: one Parquet dataset per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet``; projections and filters prune the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def trip_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_lines")


def station_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "station_docs")


def status_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "status_lines")


def landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landings")


def schema_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "schema_files")

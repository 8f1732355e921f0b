"""Parquet datasets, catalog tables and session views in the lake.

Address of a dataset: ``{root}/{product}/{zone}/{name}``. Writes replace the
dataset by default; with partition columns and ``dynamic=True`` only the
partitions present in the new data are replaced (Spark stages the output and
swaps partitions at commit, so a failed job leaves the old ones in place).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def dataset_path(root: str, product: str, zone: str, name: str) -> str:
    return f"{root.rstrip('/')}/{product}/{zone}/{name}"


def check_identifier(name: str) -> str:
    """Table, view and database names must be plain identifiers."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  dynamic: bool = False, mode: str = "overwrite") -> str:
    """Write a Parquet dataset at ``path``."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of the first partition column that a dataset holds; empty when there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName().split("=", 1)[1] for f in fs.globStatus(folder(f"{path}/{column}=*")) or []}


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable[str]) -> str:
    """Replace exactly the partitions named in ``values``; one without new rows is left empty."""
    spark, values = df.sparkSession, set(values)
    rows = df.where(F.col(column).isin(sorted(values)))
    write_parquet(rows.hint("rebalance", column), path, [column], dynamic=True)
    new = {r[0] for r in rows.select(column).distinct().collect()}
    nothing = spark.createDataFrame([], df.drop(column).schema)
    for value in (values & partition_values(spark, path, column)) - new:
        write_parquet(nothing, f"{path}/{column}={value}")
    return path


def write_table(spark: SparkSession, df: DataFrame, path: str, database: str, name: str) -> str:
    """Write Parquet at an explicit path and register it as external table
    ``database.name``, replacing any earlier table of that name; the database is
    created when missing."""
    check_identifier(database)
    check_identifier(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(table)
    return table


def register_table(spark: SparkSession, path: str, database: str, name: str,
                   partitioned: bool = False) -> str:
    """Register an existing Parquet folder as external table ``database.name`` (the data stays where it is).

    A table of that name with the same columns is pointed to the folder in one step; another one is replaced."""
    check_identifier(database)
    check_identifier(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    if not partitioned and spark.catalog.tableExists(f"{database}.{name}") and spark.table(table).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
        return table
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def register_view(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Make a DataFrame queryable by name in this session."""
    check_identifier(name)
    df.createOrReplaceTempView(name)
    return name

"""Keyed tables kept current by merging batches into them.

A keyed table is a Parquet dataset partitioned by a hash bucket of its key.
Each row carries a version (an orderable struct); for every key the row with
the greatest version wins. A merge reads only the buckets the batch touches,
keeps the winner per key from old and new rows, and replaces those buckets
through dynamic partition overwrite, leaving other buckets untouched. Because
the winner depends only on versions, applying a batch twice, or batches in
any order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.session import checkpoint_root

BUCKET = "_bucket"
PERIOD = "_period"
VERSION = "_version"


def bucket_of(keys: Sequence[str], buckets: int):
    """Bucket of a key, named with their number (``16-3``), so a table tells how it is bucketed."""
    return F.concat(F.lit(f"{buckets}-"), F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("string"))


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str = VERSION) -> DataFrame:
    """One row per key: the row with the greatest version. Runs as an aggregate with
    map-side partial results, so a hot key costs one partial row per map task."""
    others = [c for c in rows.columns if c not in keys and c != version]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return (rows.groupBy(*keys).agg(best.alias("_row"), F.max(version).alias(version))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others], version))


def _bucket_counts(spark: SparkSession, path: str) -> set[str]:
    """Numbers of buckets that the stored partitions were written for; empty before the first merge."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f for level in (f"{BUCKET}=*", f"{PERIOD}=*/{BUCKET}=*") for f in fs.globStatus(folder(f"{path}/{level}")) or []]
    return {f.getPath().getName().removeprefix(f"{BUCKET}=").split("-")[0] for f in found}


def merge_into(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
               version: str = VERSION, buckets: int = 64, period: Column | None = None,
               versioned: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Merge ``batch`` (keys, data columns, version) into the keyed table at ``path``.

    ``period``, an expression over the key columns such as the month of a key
    time, adds a leading partition level: a batch that touches a few periods
    rewrites only those periods' buckets. Another number of ``buckets`` than before
    rebuckets the whole table. ``versioned`` adds the version to stored rows and batch alike,
    for versions that depend on more than the row; they are then not stored.
    """
    parts = [PERIOD, BUCKET] if period is not None else [BUCKET]
    add = versioned or (lambda df: df)

    def place(df: DataFrame) -> DataFrame:
        df = df.withColumn(BUCKET, bucket_of(keys, buckets))
        return df.withColumn(PERIOD, period) if period is not None else df

    def stored(df: DataFrame) -> DataFrame:
        df = place(latest_per_key(add(df), keys, version))
        return df.drop(version) if versioned else df

    incoming = stored(batch)
    counts = _bucket_counts(spark, path)
    rebucket = bool(counts - {str(buckets)})
    if counts:
        current = spark.read.schema(incoming.schema).parquet(path)
        if not rebucket:
            # Distinct partition values of the batch: at most (periods in the batch) x
            # ``buckets`` rows, which is what makes this broadcast safe.
            touched = incoming.select(*parts).distinct()
            current = current.join(F.broadcast(touched), parts, "left_semi")
        merged = stored(current.unionByName(incoming).drop(*parts))
    else:
        merged = incoming
    # Cut lineage before replacing the partitions this plan reads from.
    checkpoint_root(spark)
    merged = merged.checkpoint(eager=True)
    # A bucket too large for one task is written by several.
    (merged.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts)
     .option("partitionOverwriteMode", "static" if rebucket else "dynamic").parquet(path))
    return path


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop(BUCKET, PERIOD)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The data columns of a keyed table; no rows before its first merge."""
    if not _bucket_counts(spark, path):
        return spark.createDataFrame([], schema)
    return read_keyed(spark, path, schema).select(schema.fieldNames())

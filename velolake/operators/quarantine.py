"""Good/bad split of parsed records, and reproducible previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake import config


def filter_good(df: DataFrame, corrupt_column: str = config.CORRUPT_COLUMN) -> DataFrame:
    """Records that parsed: the corrupt column is null."""
    return df.where(F.col(corrupt_column).isNull())


def filter_bad(df: DataFrame, corrupt_column: str = config.CORRUPT_COLUMN) -> DataFrame:
    """Records that did not parse: the corrupt column holds the raw text."""
    return df.where(F.col(corrupt_column).isNotNull())


def split(df: DataFrame, corrupt_column: str = config.CORRUPT_COLUMN) -> tuple[DataFrame, DataFrame]:
    return filter_good(df, corrupt_column), filter_bad(df, corrupt_column)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in ascending order of ``order_by`` (nulls first), then of every
    other column, so that the preview is the same on every run. Spark plans this as a
    top-k per partition followed by one small merge.
    """
    rest = [c for c in df.columns if c not in order_by]
    keys = [F.col(c).asc_nulls_first() for c in list(order_by) + rest]
    return df.orderBy(*keys).limit(n)

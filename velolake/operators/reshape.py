"""Reshaping of nested records: explode, expand, hoist, replace, epoch conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, array_col: str, alias: str, keep: Sequence[str] = (),
                  position: str | None = None) -> DataFrame:
    """One row per array element; a null or empty array gives no rows, a null element a null struct.
    With ``position``, also the 0-based index of the element in its array."""
    carried = [F.col(c) for c in keep]
    if position is None:
        return df.select(*carried, F.explode(array_col).alias(alias))
    return df.select(*carried, F.posexplode(array_col).alias(position, alias))


def expand_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each field of a struct becomes a column; named parent columns are carried along."""
    return df.select(f"{struct_col}.*", *keep)


def hoist_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Move a nested struct's fields to the front, unprefixed, and drop the struct."""
    others = [F.col(c) for c in df.columns if c != struct_col]
    return df.select(f"{struct_col}.*", *others)


def replace_column(df: DataFrame, name: str, derive: Column) -> DataFrame:
    """Put ``derive`` (an expression over the old column) first under ``name`` and drop the original."""
    others = [F.col(c) for c in df.columns if c != name]
    return df.select(derive.alias(name), *others)


def epoch_to_string(col: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in the session time zone."""
    return F.from_unixtime(F.col(col) if isinstance(col, str) else col)

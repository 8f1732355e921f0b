"""Ordered sequences per key: previous row, runs of equal values, islands.

These are window operators partitioned by an entity key (bike, station).
Rows are sorted inside each key, so the cost of a key is the sort of its own
rows; Spark's window buffer spills to disk, so a very long key is slow but
does not fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(key: str | Sequence[str], order: Sequence[str]) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def with_previous(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  carry: Sequence[str], prefix: str = "prev_", bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the key.

    With ``bucket`` (an expression non-decreasing in the order, such as the day of
    the first order column) the work is partitioned by (key, bucket), so one key
    with a huge share of the rows is spread over its buckets. The first row of a
    bucket takes its previous row from the last row of the key's latest earlier
    bucket, found over one summary row per (key, bucket).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if bucket is None:
        w = ordered(keys, order)
        return df.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry])
    inner = ordered([*keys, "_bucket"], order)
    x = df.select("*", bucket.alias("_bucket"))
    x = x.select("*", F.row_number().over(inner).alias("_rn"),
                 *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in carry])
    # Last row of each (key, bucket): greatest order, nulls first as in the sort.
    last = (x.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")))
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(by_key).alias("_carry"))
    joined = x.join(carried, [*keys, "_bucket"])
    prev = [F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for c in carry]
    return joined.select(*df.columns, *prev)


def runs(df: DataFrame, key: str | Sequence[str], order: Sequence[str], flag: Column,
         run_col: str = "run_id", bucket: Column | None = None) -> DataFrame:
    """Number maximal runs of consecutive rows sharing the value of ``flag`` per key.

    Each row gets ``flag`` as ``_in``, its position ``_pos`` and ``run_id``, constant
    within a run; the next row's first order column is carried as ``_next_at`` to
    close runs. With ``bucket`` (non-decreasing in the order, such as the day of
    the first order column) rows are sorted per (key, bucket) only; each bucket's
    first row is compared with the previous bucket's last row, and run numbers and
    positions continue from offsets summed over one summary row per bucket.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first_order = order[0]
    if bucket is None:
        w = ordered(keys, order)
        marked = df.select("*", flag.alias("_in"), F.lead(first_order).over(w).alias("_next_at"),
                           F.row_number().over(w).alias("_pos"))
        changed = F.when(F.lag("_in").over(w).eqNullSafe(F.col("_in")), 0).otherwise(1)
        marked = marked.select("*", changed.alias("_change"))
        run_window = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return marked.select("*", F.sum("_change").over(run_window).alias(run_col)).drop("_change")

    inner = ordered([*keys, "_bucket"], order)
    x = df.select("*", flag.alias("_in"), bucket.alias("_bucket"))
    x = x.select("*", F.row_number().over(inner).alias("_rn"), F.lag("_in").over(inner).alias("_prev_in"),
                 F.lead(first_order).over(inner).alias("_lead_at"))
    local = F.when((F.col("_rn") == 1) | F.col("_prev_in").eqNullSafe(F.col("_in")), 0).otherwise(1)
    x = x.select("*", local.alias("_lc"))
    x = x.select("*", F.sum("_lc").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_lcum"))
    summary = x.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("_in", "_rn").alias("_last_in"),
        F.min_by("_in", "_rn").alias("_first_in"), F.min_by(first_order, "_rn").alias("_first_at"),
        F.sum("_lc").alias("_changes"))
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    has_prev = F.lag("_n").over(by_key).isNotNull()
    first_change = F.when(has_prev & F.lag("_last_in").over(by_key).eqNullSafe(F.col("_first_in")), 0).otherwise(1)
    carry = summary.select(*keys, "_bucket", "_n", "_changes", first_change.alias("_fc"),
                           F.lead("_first_at").over(by_key).alias("_next_bucket_at"))
    carry = carry.select(*keys, "_bucket", "_fc", "_next_bucket_at",
                         F.coalesce(F.sum(F.col("_changes") + F.col("_fc")).over(before), F.lit(0)).alias("_offset"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"))
    joined = x.join(carry, [*keys, "_bucket"])
    return joined.select(
        *df.columns, "_in",
        F.coalesce(F.col("_lead_at"), F.col("_next_bucket_at")).alias("_next_at"),
        (F.col("_rows_before") + F.col("_rn")).alias("_pos"),
        (F.col("_offset") + F.col("_fc") + F.col("_lcum")).alias(run_col))

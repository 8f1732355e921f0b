"""As-of join: attach to each left row the latest right row of the same key at or
before its time.

The work is partitioned by (key, day) rather than by key alone, so a hot key
(a station with a tenth of all trips) is spread over its days. Each left day
first receives a carry-in: the latest right row of any earlier day, found over
the small table of per-(key, day) last rows. Inside a (key, day), left and
right rows are ordered by time with right rows first on ties, and a running
``last(..., ignorenulls)`` picks the match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, left_key: Column, left_time: Column,
              right_key: Column, right_time: Column, right_cols: Sequence[str],
              tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Left rows (all columns) plus ``match`` = struct(time, right_cols) of the latest
    right row with equal key and time <= left time (null when none). Among right
    rows sharing a time, the greatest ``tiebreak`` wins."""
    tb = F.struct(*[c.alias(f"t{i}") for i, c in enumerate(tiebreak)]) if tiebreak else F.lit(None).cast("int")
    payload = F.struct(right_time.alias("at"), *[F.col(c) for c in right_cols])
    r = right.where(right_key.isNotNull() & right_time.isNotNull()).select(
        right_key.alias("_k"), F.to_date(right_time).alias("_b"), right_time.alias("_t"),
        tb.alias("_tb"), payload.alias("_p"))
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    lrows = left.where(left_key.isNotNull() & left_time.isNotNull()).select(
        left_key.alias("_k"), F.to_date(left_time).alias("_b"), left_time.alias("_t"), left_struct.alias("_l"))

    # Latest right row per (key, day), then carried forward to every later left day.
    day_last = (r.groupBy("_k", "_b").agg(F.max(F.struct("_t", "_tb", "_p")).alias("_m"))
                .select("_k", "_b", F.col("_m._p").alias("_p"), F.lit(1).alias("_kind")))
    left_days = lrows.select("_k", "_b").distinct().select(
        "_k", "_b", F.lit(None).cast(r.schema["_p"].dataType).alias("_p"), F.lit(0).alias("_kind"))
    by_key = (Window.partitionBy("_k").orderBy("_b", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (left_days.unionByName(day_last)
             .select("_k", "_b", "_kind", F.last("_p", ignorenulls=True).over(by_key).alias("_p"))
             .where(F.col("_kind") == 0)
             .select("_k", "_b", F.lit(None).cast("timestamp").alias("_t"), F.lit(0).alias("_kind"),
                     F.lit(None).cast(r.schema["_tb"].dataType).alias("_tb"), "_p",
                     F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l")))

    rights = r.select("_k", "_b", "_t", F.lit(1).alias("_kind"), "_tb", "_p",
                      F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"))
    lefts = lrows.select("_k", "_b", "_t", F.lit(2).alias("_kind"),
                         F.lit(None).cast(r.schema["_tb"].dataType).alias("_tb"),
                         F.lit(None).cast(r.schema["_p"].dataType).alias("_p"), "_l")
    by_day = (Window.partitionBy("_k", "_b")
              .orderBy(F.col("_t").asc_nulls_first(), "_kind", F.col("_tb").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = carry.unionByName(rights).unionByName(lefts)
    matched = (events.select("_kind", "_l", F.last("_p", ignorenulls=True).over(by_day).alias("match"))
               .where(F.col("_kind") == 2))
    return matched.select("_l.*", "match")

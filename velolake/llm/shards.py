"""Sharding by balanced label propagation: linked documents gather in one shard while all shards stay even.

Every document starts in a shard by lot. Documents with equal texts are linked. In each round a
group of linked documents is drawn to the shard that holds most of them, among those with room for all.
A shard admits as many groups as it has room for; the others are drawn again in the next round.
Larger groups move before smaller ones, since they find room less easily. Only a group that no shard has
room for is split. Documents without links fill what room is left.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import checkpoint_root

#: Rows with equal texts agree in these.
ALIKE = ["mark", "text_crc32", "size"]
CELL_ROWS = 1 << 13
#: Groups of one round differ in size by at most this factor.
SIZE_STEP = 4
#: Groups with more than this part of all rows, so at most as many groups, are sent to all tasks instead of gathered in one.
HOT_PART = 4096


def numbered(rows: DataFrame, group: list[str], order: Column, to: str = "number", weight: Column | None = None) -> DataFrame:
    """Numbers the rows of each group from 0, without gaps, by a pseudo-random order from 0 to 1.

    With a ``weight`` the number is the total weight of the rows before. A group is dealt into
    cells of about ``CELL_ROWS`` along that order; only the cells' sizes are put in order, so no group
    is one task's work.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_rows"))
    cell = [*group, "_cell"]
    # Dealt out by cell, or a large group would stay in the one task that joined it with its size.
    dealt = (
        rows.withColumns({"_order": order, "_weight": F.lit(1) if weight is None else weight}).join(sizes, group)
        .withColumn("_cell", F.floor(F.col("_order") * F.ceil(F.col("_rows") / CELL_ROWS))).repartition(*cell)
    )

    def before(value: str, window) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    bases = dealt.groupBy(*cell).agg(F.sum("_weight").alias("_size")).select(*cell, before("_size", Window.partitionBy(*group).orderBy("_cell")).alias("_base"))
    within = before("_weight", Window.partitionBy(*cell).orderBy("_order", *[c for c in rows.columns if c not in group and c != "held"]))
    return dealt.withColumn("_within", within).join(bases, cell).select(*rows.columns, (F.col("_base") + F.col("_within")).alias(to))


def _lot(*parts) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _filling(room: list[int]) -> Column:
    """The shard for each ``number`` when shards are filled one after the other."""
    ends = F.array(*[F.lit(end) for end in accumulate(room)])
    return F.size(F.filter(ends, lambda end: end <= F.col("number")))


def pack(sizes: list[int], room: np.ndarray) -> list[list[tuple[int, int]]]:
    """Shard and number of rows of each part of every group; takes the places from ``room``.

    ``sizes`` come in descending order. A group stays whole in the fullest shard that has room for
    it. Where none has, it fills the emptiest shard and goes on with the rest.
    """
    found = []
    for left in sizes:
        parts = []
        while left:
            fits = np.flatnonzero(room >= left)
            shard = int(fits[room[fits].argmin()] if len(fits) else room.argmax())
            parts.append((shard, min(left, int(room[shard]))))
            room[shard] -= parts[-1][1]
            left -= parts[-1][1]
        found.append(parts)
    return found


def propagate(groups: DataFrame, room: np.ndarray) -> DataFrame:
    """``shards`` that each group moves to, and the running totals (``ends``) of its rows in them.

    ``groups`` has the columns ``ALIKE``, ``rows``, and ``held``: how many rows each shard holds. What
    the groups take is taken from ``room``, which must suffice for all. Only numbers for each
    shard, and the groups to be split, come to the driver; fewer groups than shards can exceed all room.
    """
    spark = groups.sparkSession
    step = F.floor(F.log(float(SIZE_STEP), F.col("rows"))).cast("int")
    moved, split, turn = [], [], 0
    for size, most in groups.groupBy(step.alias("step")).agg(F.max("rows")).orderBy(F.desc("step")).collect():
        waiting = groups.filter(step == size)
        while most:
            while most > room.max():
                bound = int(room.max())
                large = waiting.filter(F.col("rows") > bound).orderBy(F.desc("rows"), *ALIKE).collect()
                waiting, most = waiting.filter(F.col("rows") <= bound), bound
                if not large:
                    break
                for group, parts in zip(large, pack([g["rows"] for g in large], room)):
                    split.append((*[group[c] for c in ALIKE], group["rows"], [k for k, _ in parts], list(accumulate(n for _, n in parts))))
            turn += 1
            free = F.array(*[F.lit(int(n)) for n in room])
            # Most linked documents first; equal shards by lot.
            draw = F.transform(free, lambda n, k: F.when(n >= F.col("rows"), F.struct(F.coalesce(F.col("held")[k], F.lit(0)).alias("links"), F.xxhash64("mark", k).alias("lot"), k.alias("shard"))))
            drawn = waiting.select(*ALIKE, "rows", "held", F.array_max(draw)["shard"].alias("shard"))
            asked = numbered(drawn, ["shard"], _lot("mark", F.lit(turn)), "before", F.col("rows"))
            asked = asked.withColumn("admitted", F.col("before") + F.col("rows") <= F.get(free, "shard")).checkpoint()
            most = 0
            for row in asked.groupBy("shard", "admitted").agg(F.sum("rows").alias("rows"), F.max("rows").alias("most")).collect():
                if row["admitted"]:
                    room[row["shard"]] -= row["rows"]
                else:
                    most = max(most, row["most"])
            moved.append(asked.filter("admitted").select(*ALIKE, "rows", F.array("shard").alias("shards"), F.array("rows").alias("ends")))
            waiting = asked.filter("NOT admitted").select(*ALIKE, "rows", "held")
    parts = spark.createDataFrame(split, "mark long, text_crc32 long, size long, rows long, shards array<int>, ends array<long>")
    return reduce(DataFrame.unionByName, moved, parts)


def shard_documents(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0, without gaps) of every row.

    Shards hold equally many rows, one more or less. Rows with equal texts are linked and
    share a shard; only a group that no shard has room for is split, into as few parts as the room allows. A
    null text counts as empty. ``size`` is the text's UTF-8 bytes and 16 more.
    """
    checkpoint_root(docs.sparkSession)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.monotonically_increasing_id().alias("key"), F.col(doc_id).alias("doc_id"), (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("mark"),
    ).checkpoint()
    total = rows.count()
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    start = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("start")
    held = F.map_from_entries(F.collect_list(F.struct("start", "n"))).alias("held")
    groups = rows.groupBy(*ALIKE, start).agg(F.count("*").alias("n")).groupBy(*ALIKE).agg(F.sum("n").alias("rows"), held).filter("rows > 1").checkpoint()
    homes = propagate(groups, room).checkpoint()
    is_hot = (F.col("rows") * HOT_PART > total) | (F.size("shards") > 1)
    tagged = rows.join(F.broadcast(homes.filter(is_hot).drop("rows")), ALIKE, "left")
    split = numbered(tagged.filter("size(shards) > 1"), ALIKE, _lot("key", F.lit("part")))
    others = tagged.filter("shards IS NULL").drop("shards", "ends").join(homes.filter(~is_hot).select(*ALIKE, F.col("shards")[0].alias("shard")), ALIKE, "left").checkpoint()
    single = numbered(others.filter("shard IS NULL").withColumn("all", F.lit(0)), ["all"], _lot("key", F.lit("deal")))
    columns = ["key", "doc_id", "size", "text_crc32", "shard"]
    placed = (
        tagged.filter("size(shards) = 1").withColumn("shard", F.col("shards")[0]).select(columns)
        .unionByName(split.withColumn("shard", F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("number"))))).select(columns))
        .unionByName(others.filter("shard IS NOT NULL").select(columns))
        .unionByName(single.withColumn("shard", _filling(room.tolist())).select(columns))
        .checkpoint()
    )
    return numbered(placed, ["shard"], _lot("key", F.lit("slot")), to="slot").drop("key")

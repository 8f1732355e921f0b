"""Merkle manifest of a dataset: one hash for all rows, and for each row the proof that it belongs to it.

Each row's hash is a leaf. Leaves of a group (such as a source) stand in order of their ids; runs
of ``width`` neighbours are hashed into parents until one node, the group's subroot, remains.
The subroots, in order of their groups, give the root in the same way.

A level is a table of nodes with their places. Each node finds its siblings by equijoins of the
table with itself on their places, and the first node of every run emits the parent. From the top
down every node then takes over its parent's path, so a row's path costs one join a level,
and levels shrink by ``width``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import checkpoint_root

DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"
#: Rows of a partition of the upper levels, which would else keep as many partitions as the leaves.
PART_ROWS = 1 << 16


def leaf(*fields: Column | str) -> Column:
    """Hash of a row's fields: each is ``-`` if null, else its length in UTF-8 bytes, a colon and the value as text."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf gives with the siblings on its path. It equals the manifest's root only for the row that was listed."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, lambda own, run: F.sha2(F.concat(run["before"], own, run["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """Hash of all siblings on a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` in its group from 0, and the group's ``nodes``. Only the sizes of range partitions are put in order in one task."""
    parts = rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    own, before = Window.partitionBy(group), Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    sizes = sizes.select(group, "_part", F.sum("_rows").over(own).alias("nodes"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return parts.withColumn("_within", within).join(sizes, [group, "_part"]).withColumn("place", F.col("_base") + F.col("_within")).drop("_part", "_base", "_within")


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Adds the digests of a node's siblings in their order: ``before`` it and ``after`` it in its run."""
    slot, found = F.col("place") % width, nodes
    for shift in range(1, width):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if width == 2 else F.col("place") - slot + (slot + shift) % width
        other = nodes.select("group", F.col("place").alias("_sibling"), F.col("digest").alias(f"_{shift}"))
        found = found.withColumn("_sibling", sibling).join(other, ["group", "_sibling"], "left").drop("_sibling")
    digests = {shift: F.coalesce(F.col(f"_{shift}"), F.lit("")) for shift in range(1, width)}
    before = F.concat(*[F.when(slot + shift >= width, d).otherwise("") for shift, d in digests.items()])
    after = F.concat(*[F.when(slot + shift < width, d).otherwise("") for shift, d in digests.items()])
    return found.select(*nodes.columns, before.alias("before"), after.alias("after"))


def _written(nodes: DataFrame, rows: int) -> DataFrame:
    """The nodes written as a table and read back, in files that suit their number.

    A checkpoint would keep Spark's size estimates, which multiply with every join and soon take longer to compute than the tree.
    """
    path = f"{checkpoint_root(nodes.sparkSession)}/manifest-{uuid.uuid4().hex}"
    nodes.coalesce(max(1, -(-rows // PART_ROWS))).write.parquet(path)
    return nodes.sparkSession.read.schema(nodes.schema).parquet(path)


def _levels(leaves: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all groups' trees from the leaves up, and ``group``, ``height`` and ``digest`` of each top node.

    ``leaves`` has ``group``, ``place``, ``nodes`` (of the group) and ``digest``; its other columns stay in the first level.
    """
    most, rows, groups = leaves.agg(F.coalesce(F.max("nodes"), F.lit(0)), F.count("*"), F.count_if(F.col("place") == 0)).first()
    top = lambda nodes, height: nodes.filter("nodes = 1").select("group", F.lit(height).alias("height"), "digest")
    nodes, levels, tops = leaves, [], top(leaves, 0)
    while width ** len(levels) < most:
        levels.append(_written(_with_siblings(nodes.filter("nodes > 1"), width), rows // width ** len(levels) + groups))
        first = levels[-1].filter(F.col("place") % width == 0)
        nodes = first.select(
            "group", F.floor(F.col("place") / width).alias("place"), F.ceil(F.col("nodes") / width).alias("nodes"), F.sha2(F.concat("digest", "after"), 256).alias("digest")
        )
        tops = tops.unionByName(top(nodes, len(levels)))
    return levels, _written(tops, groups)


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """The leaves with their ``path``, and with the other columns of ``tops``, which has ``group``, ``height`` and the ``path`` above each top node."""
    carried = [c for c in tops.columns if c not in ("group", "height", "path")]
    rows, groups = leaves.count(), tops.count()
    ended = lambda height: tops.filter(F.col("height") == height).select("group", F.lit(0).cast("long").alias("up"), "path", *carried)
    parents = None
    for height in range(len(levels), 0, -1):
        parents = ended(height) if parents is None else parents.unionByName(ended(height))
        own = leaves.columns if height == 1 else ["group", F.col("place").alias("up")]
        nodes = levels[height - 1].withColumn("up", F.floor(F.col("place") / width)).join(parents, ["group", "up"])
        parents = nodes.select(*own, F.concat(F.array(F.struct("before", "after")), "path").alias("path"), *carried)
        if height > 1:
            parents = _written(parents, rows // width ** (height - 1) + groups)
    alone = leaves.filter("nodes = 1").join(ended(0), "group").select(*leaves.columns, "path", *carried)
    return alone if parents is None else parents.unionByName(alone)


def manifest(docs: DataFrame, fields: Sequence[str] = DOCUMENT, group: str = "source", order: str = "doc_id", width: int = 3, keep: Sequence[Column] = ()) -> DataFrame:
    """``doc_id`` (the column ``order``), ``leaf``, ``subroot``, ``root`` and ``path`` of every row, and the columns of ``keep``.

    ``path`` has a run for each level up to the root: the siblings ``before`` and ``after`` the node in
    it. A received row is checked with ``folded_root(leaf(...), "path")``. Rows ascend by ``order``, null
    first, rows with one id by their leaf. Groups ascend by their text in UTF-8, null first; rows
    without a group form one. Equal rows are leaves of their own. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    rows = docs.select(named.alias("group"), F.col(order).alias("id"), leaf(*fields).alias("digest"), F.monotonically_increasing_id().alias("row"), *[k.alias(f"_kept{i}") for i, k in enumerate(keep)])
    leaves = _placed(rows.checkpoint(), "group", ["id", "digest", "row"]).drop("row").checkpoint()
    levels, subroots = _levels(leaves, width)

    whole = _placed(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "height", "digest"), "group", ["name"]).withColumnRenamed("height", "below").checkpoint()
    upper, root = _levels(whole, width)
    crown = _with_paths(whole, upper, root.select("group", "height", F.array().cast(_PATH).alias("path")), width)
    tops = crown.select(F.col("name").alias("group"), F.col("below").alias("height"), F.col("digest").alias("subroot"), "path").checkpoint()

    found = root.select("digest").first()
    kept = [F.col(f"_kept{i}").alias(name) for i, name in enumerate(docs.select(*keep).columns)] if keep else []
    return _with_paths(leaves, levels, tops, width).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(found[0] if found else None).cast("string").alias("root"), "path", *kept
    )

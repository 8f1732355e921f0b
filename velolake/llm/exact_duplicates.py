"""Exact duplicates by progressive refinement, with DataFrame operations only.

Texts that are equal but for white space have the same length and begin alike. So documents
are told apart by length first, then by a hash of their beginning, and only texts that both
leave together are hashed in full. Texts are never shuffled: each step scans them where they are and
looks up which keys are shared in a table of bounded size, sent to all tasks. Keys are folded
into ``CELLS`` numbers for that. Two keys in one cell cost a needless hash, never a wrong group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.session import checkpoint_root

CELLS = 1 << 20
BEGINNING = 64
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """A text without its white space; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _cell(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(CELLS))


def _shared(cells: DataFrame) -> DataFrame:
    """The cells that hold more than one row: ``CELLS`` at most."""
    return F.broadcast(cells.groupBy("cell").count().filter("count > 1").select("cell"))


def exact_duplicates(docs: DataFrame, all_digests: bool = False, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Rows whose texts are equal without white space form a group. The one with the longest original text
    (in code points) stays, of several the smallest id, a null id last; ``keep_id`` is its id. Of
    rows that are equal in all this exactly one stays. A null text counts as empty.
    ``text_sha256`` is the hash of the normalised text. Where no other text could be equal it
    is null, unless ``all_digests`` asks for it.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("original"), normalised(F.col(text)).alias("text"))
    length, beginning = F.octet_length("text"), F.substring("text", 1, BEGINNING)
    by_length = _shared(texts.select(_cell(length).alias("cell")))
    alike = texts.withColumn("cell", _cell(length)).join(by_length, "cell", "left_semi")
    by_beginning = _shared(alike.select(_cell(length, beginning).alias("cell"))).withColumn("shared", F.lit(True))

    full = F.sha2("text", 256)
    rows = (
        texts.withColumn("cell", _cell(length, beginning)).join(by_beginning, "cell", "left")
        .select(
            "doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce(F.length("original"), F.lit(0)).alias("chars"),
            F.coalesce("shared", F.lit(False)).alias("shared"), (full if all_digests else F.when(F.col("shared"), full)).alias("text_sha256"),
        )
        .checkpoint()
    )
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"))
    candidates = rows.filter("shared")
    # Written out, so that the join below can split a text with very many copies.
    groups = candidates.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best.alias("best")).filter("group_size > 1").checkpoint()
    single = F.col("best").isNull()
    members = candidates.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (single | (F.col("row") == F.col("best.row"))).alias("kept"), "text_sha256",
    )
    others = rows.filter("NOT shared").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return members.unionByName(others)

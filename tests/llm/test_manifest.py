"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from velolake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes, width):
    """Top of a tree, and the siblings of each leaf from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % width
            siblings[i] += [nodes[k] for k in range(run, min(run + width, len(nodes))) if k != place]
        nodes, at = [sha(*nodes[k : k + width]) for k in range(0, len(nodes), width)], [place // width for place in at]
    return nodes[0], siblings


def expected(rows, width):
    groups = {}
    for row in rows:
        groups.setdefault(b"" if row[1] is None else b"=" + row[1].encode(), []).append(((row[0] is not None, row[0] or 0), leaf_of(row)))
    trees = {g: (sorted(own), *climb([d for _, d in sorted(own)], width)) for g, own in sorted(groups.items())}
    root, upper = climb([top for _, top, _ in trees.values()], width)
    return sorted((i[1], d, top, root, sha(*own, *above)) for (leaves, top, siblings), above in zip(trees.values(), upper) for (i, d), own in zip(leaves, siblings))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, single ones, no source, null fields, repeated rows and ids."""
    draw = random.Random(3)
    sources = ["large"] * 85 + ["nine"] * 9 + ["ten"] * 10 + [None] * 4 + ["", "é", "Z", "-"]
    rows = [(i, s, draw.choice(["en", None]), draw.choice([5, None]), draw.choice(["a\nb", "", None, "ü 1"]), 1, "x") for i, s in enumerate(sources)]
    return rows + [rows[0]] * 3 + [(None, "large", None, None, None, 1, "x")] * 2 + [(7, "large", "en", 1, "other", 1, "x")]


@pytest.mark.parametrize("width", [2, 3, 4])
def test_equals_plain_python(spark, rows, width):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = manifest.manifest(table, width=width, keep=[F.col("place").alias("place")])
    found = found.withColumn("proof", manifest.proof_digest("path")).withColumn("folded", manifest.folded_root("leaf", "path")).collect()
    assert sorted((r["doc_id"] or 0, r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == expected(rows, width)
    assert all(r["folded"] == r["root"] and r["place"] == 1 for r in found)


def test_changed_rows_are_found(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.when(F.col("doc_id") % 3 == 0, "changed").otherwise(F.col("text")))
    received = manifest.leaf("doc_id", "source", "lang", "n_chars", "received").alias("received")
    found = manifest.manifest(table, keep=[received, F.equal_null("received", "text").alias("same")])
    checked = found.select("same", (manifest.folded_root("received", "path") == F.col("root")).alias("verified")).collect()
    assert {(r["same"], r["verified"]) for r in checked} == {(True, True), (False, False)}


def test_one_row_and_none(spark, rows):
    table = spark.createDataFrame(rows[:1], SCHEMA)
    (row,) = manifest.manifest(table).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf_of(rows[0]) and row["path"] == []
    assert manifest.manifest(table.limit(0)).count() == 0

"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from velolake.llm import exact_duplicates

# Made-up texts: copies with other white space, long common beginnings, odd spaces that count, and empty ones.
LONG = "the same beginning " * 40
TEXTS = [
    "a b c", "abc", "a\tb\nc ", "abd", "ab c", None, "", " \n", "é té", "été", LONG + "x", LONG + "y", LONG + " x",
    *["hot copy"] * 60, *["hot  copy"] * 5, *[f"own text {i}" for i in range(50)],
]


def digest(text):
    return hashlib.sha256("".join(c for c in text or "" if c not in " \t\n\x0b\f\r").encode()).hexdigest()


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(digest(text), []).append((-len(text or ""), i))
    keep = {d: min(own)[1] for d, own in groups.items()}
    return {i: (keep[digest(t)], len(groups[digest(t)]), keep[digest(t)] == i, digest(t)) for i, t in rows}


@pytest.mark.parametrize("cells", [1 << 20, 3])
def test_groups_equal_plain_python(spark, monkeypatch, cells):
    monkeypatch.setattr(exact_duplicates, "CELLS", cells)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, cell int, text_sha256 string").repartition(5)
    found = exact_duplicates.exact_duplicates(table, all_digests=True).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == expected(rows)


def test_texts_that_stand_alone_are_not_hashed(spark):
    table = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "something of another length")], "doc_id long, text string")
    found = {r["doc_id"]: r["text_sha256"] for r in exact_duplicates.exact_duplicates(table).collect()}
    assert found == {1: digest("ab"), 2: digest("ab"), 3: None}


def test_repeated_rows_null_ids_and_no_rows(spark):
    table = spark.createDataFrame([(4, "x y"), (4, "x y"), (None, "x y"), (None, "alone")], "doc_id long, text string")
    found = exact_duplicates.exact_duplicates(table).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [(0, 0, 1, True), (0, 4, 3, False), (4, 4, 3, False), (4, 4, 3, True)]
    assert exact_duplicates.exact_duplicates(table.limit(0)).count() == 0

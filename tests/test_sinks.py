"""Sinks: catalog tables and views, identifier checks, partition replacement."""

from __future__ import annotations

import os
import tempfile

import pytest

from velolake import sinks


def test_table_and_view(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    table = sinks.write_table(spark, df, os.path.join(folder, "t1"), "sink_tests", "t1")
    assert spark.table(table).count() == 2
    sinks.write_table(spark, df.limit(1), os.path.join(folder, "t1"), "sink_tests", "t1")
    assert spark.table(table).count() == 1
    sinks.register_view(spark, "t1_view", spark.table(table))
    assert spark.sql("SELECT count(*) FROM t1_view").first()[0] == 1
    registered = sinks.register_table(spark, os.path.join(folder, "t1"), "sink_tests", "t2")
    assert spark.table(registered).count() == 1


@pytest.mark.parametrize("name", ["a/b", "bad-name", "", "1abc", "x y"])
def test_rejects_names_that_are_not_identifiers(name):
    with pytest.raises(ValueError):
        sinks.check_identifier(name)


def test_dynamic_overwrite_keeps_other_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "parts")
    first = spark.createDataFrame([(1, "201306"), (2, "201307")], "k int, period string")
    sinks.write_parquet(first, path, partition_by=["period"], dynamic=True)
    sinks.write_parquet(spark.createDataFrame([(3, "201307")], "k int, period string"), path,
                        partition_by=["period"], dynamic=True)
    got = sorted((r["k"], str(r["period"])) for r in spark.read.parquet(path).collect())
    assert got == [(1, "201306"), (3, "201307")]

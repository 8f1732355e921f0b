"""Queries stated in DuckDB SQL agree with the Spark jobs over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from velolake.plans import ingestion


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("trip_lines", "station_docs", "status_lines", "landings", "schema_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return sorted(con.execute(sql).fetchall(), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_manifest_matches_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert spark_rows(ingestion.landing_manifest_check(spark, folder)) == duck(folder, ingestion.LANDING_MANIFEST_SQL)


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_headers_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert spark_rows(ingestion.check_trip_headers(spark, folder)) == duck(folder, ingestion.TRIP_HEADER_CHECK_SQL)

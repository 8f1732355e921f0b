"""Preview, strict-header ingestion and catalog publishing."""

from __future__ import annotations

from tests import brute
from velolake import config
from velolake.plans import ingestion

FIELDS = brute.rules.TRIP_FIELDS


def _key(r):
    order = ["bikeid", "starttime", "stoptime", "tripduration", "startstationid", "endstationid"]
    rest = [c for c in FIELDS if c not in order]
    return tuple((0, 0) if r[c] is None else (1, r[c]) for c in order + rest)


def test_preview_is_first_twenty(spark, odd):
    want = [tuple(r[c] for c in FIELDS) for r in sorted(brute.good_trips(odd), key=_key)[:20]]
    got = [tuple(r[c] for c in FIELDS) for r in ingestion.preview_good_trips(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _header_ok(header: str) -> bool:
    names = ["".join(ch for ch in n.replace('"', "") if not ch.isspace()).lower() for n in header.split(",")]
    return names == FIELDS


def test_strict_headers_reject_whole_files(spark, small):
    headers = {r["file_name"]: r["line"] for r in brute.records(small, "trip_lines") if r["line_no"] == 1}
    passing = {f for f, h in headers.items() if _header_ok(h)}
    assert passing != set(headers)  # the table holds a file with swapped columns
    want = sorted((tuple(r[c] for c in FIELDS) for r in brute.good_trips(small) if r["file_name"] in passing),
                  key=repr)
    got = sorted((tuple(r[c] for c in FIELDS) for r in ingestion.ingest_trips_strict_headers(spark, small).collect()),
                 key=repr)
    assert got == want


def test_catalog_tables(spark, small):
    rows = {r["table_name"]: (r["zone"], r["row_count"]) for r in ingestion.publish_catalog_tables(spark, small).collect()}
    assert set(rows) == {"trips", "trips_err", "stations", "stations_err", "status", "status_err"}
    recs = brute.trip_records(small)
    assert rows["trips"] == (config.CANONICAL, sum(r["good"] for r in recs))
    assert rows["trips_err"] == (config.ERROR, sum(not r["good"] for r in recs))
    assert spark.sql("SELECT count(*) FROM trips").first()[0] == rows["trips"][1]
    assert rows["stations_err"][1] == len(brute.bad_docs(small))

"""Trip CSV verdicts and values against the brute-force rules."""

from __future__ import annotations

import pandas as pd
import pytest

from tests import rules
from velolake import config
from velolake.operators import trips
from velolake.plans import ingestion
from velolake.sources import tables

# Made-up lines covering the CSV rules (padding, NULL, quoting, counts, types).
EDGE_LINES = [
    "323,6/1/13 0:24,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,100013,Subscriber,1989,1",
    " 132 ,6/1/13 17:24,6/1/13 17:30,10016,\"Quay St, South\",47.35,8.54,10002,\"\",47.35,8.47,7, Customer ,NULL,0",
    "812.0,6/1/13 0:24,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,100013,Subscriber,1989,1",
    "323,6/1/13 0:24,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,4294967296,Subscriber,1989,1",
    "323,2013-06-01 00:24:00,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,1989,1",
    "323,2/30/13 0:24,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,1989,1",
    "323,6/1/13 0:24,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,1989",
    "323,6/1/13 0:24,6/1/13 0:30,10016,Falcon,47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,1989,1,x",
    "323,6/1/13 0:24,6/1/13 0:30,10016,\"Say \"\"hi\"\"\",47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,n/a,1",
    "323,6/1/13 0:24,6/1/13 0:30,10016,\"Say \"\"hi\"\"\",47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,,1",
    "323,not-a-time,6/1/13 0:30,10016,x,47.35,8.54,10002,y,47.35,8.47,1,Customer,NULL,2",
    "NULL,6/1/13 0:24,,,,,,,,,,,,,",
    *(f"323,6/1/13 0:24,6/1/13 0:30,10016,Falcon,{x},8.54,10002,Pier,47.35,8.47,100013,Subscriber,1989,1"
      for x in ("40.7d", "0x1p3", "NaN", "Infinity", "1f", "-.5", "4e1", '""')),
    '323,6/1/13 0:24,6/1/13 0:30,10016,"Falcon,47.35,8.54,10002,Pier,47.35,8.47,1,Subscriber,1989,1',
    ',,,,,,,,,,,,,,',
    ',"a,b","c',
]


def lines_frame(spark, texts, file_name="trips/201306/made-up.csv"):
    rows = [(i + 1, file_name, i + 2, t) for i, t in enumerate(texts)]
    rows.append((0, file_name, 1, ",".join(config.TRIP_FIELDS)))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def _normal(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def check_against_rules(records, lines_by_id):
    got = {r["line_id"]: r for r in records.collect()}
    assert set(got) == set(lines_by_id)
    for line_id, text in lines_by_id.items():
        good, values, _, _ = rules.parse_trip(text)
        row = got[line_id]
        assert (row[config.CORRUPT_COLUMN] is None) == good, text
        if good:
            assert [_normal(row[f]) for f in config.TRIP_FIELDS] == values, text
        else:
            assert row[config.CORRUPT_COLUMN] == text


def test_edge_lines_follow_rules(spark):
    df = lines_frame(spark, EDGE_LINES)
    recs = trips.trip_records(df)
    check_against_rules(recs, {i + 1: t for i, t in enumerate(EDGE_LINES)})


@pytest.mark.parametrize("which", ["small", "odd"])
def test_table_lines_follow_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    lines = tables.trip_lines(spark, folder)
    recs = trips.trip_records(lines)
    raw = {r["line_id"]: r["line"] for r in lines.where("line_no <> 1 and line <> ''").select("line_id", "line").collect()}
    check_against_rules(recs, raw)


def test_verdict_does_not_depend_on_selected_columns(spark, small):
    recs = trips.trip_records(tables.trip_lines(spark, small))
    full = recs.where(f"{config.CORRUPT_COLUMN} is null").count()
    narrow = recs.select("line_id", config.CORRUPT_COLUMN).where(f"{config.CORRUPT_COLUMN} is null").count()
    one = recs.where(f"{config.CORRUPT_COLUMN} is null").select("bikeid").count()
    assert full == narrow == one
    assert recs.where(f"{config.CORRUPT_COLUMN} is not null").count() + full == recs.count()


def test_fault_classes_match_rules(spark):
    df = lines_frame(spark, EDGE_LINES)
    faults = {r["line_id"]: (r["fault"], r["field_count"]) for r in trips.trip_faults(df).collect()}
    for i, text in enumerate(EDGE_LINES):
        good, _, count, first = rules.parse_trip(text)
        if good:
            assert i + 1 not in faults
        else:
            assert faults[i + 1] == (first, count), text


def test_ingest_publishes_both_zones(spark, small):
    out = ingestion.ingest_trips_csv(spark, small)
    assert out.columns == [*config.TRIP_FIELDS, config.CORRUPT_COLUMN]
    assert out.where(f"{config.CORRUPT_COLUMN} is not null").count() == 0
    published = out.count()
    counts = {(r["dataset"], r["zone"]): r["row_count"] for r in ingestion.run_all_ingestion(spark, small).collect()}
    recs = trips.trip_records(tables.trip_lines(spark, small))
    assert counts[("trips", "canonical")] + counts[("trips", "error")] == recs.count()
    assert counts[("trips", "canonical")] == published
    assert len(counts) == 6


def test_rerun_gives_same_output(spark, small):
    first = sorted(map(tuple, ingestion.ingest_trips_csv(spark, small).collect()), key=repr)
    second = sorted(map(tuple, ingestion.ingest_trips_csv(spark, small).collect()), key=repr)
    assert first == second


def test_parse_plan_has_no_shuffle_or_python(spark, small):
    recs = trips.trip_records(tables.trip_lines(spark, small))
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan

"""Station document and status line verdicts against the brute-force rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import types as T

from tests import brute, rules
from velolake import config
from velolake.functions import parsing
from velolake.operators import stations, status
from velolake.plans import ingestion, station_analytics
from velolake.sources import schemas, tables


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and pd.isna(x):
        return None
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    if x is pd.NaT:
        return None
    return x


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_station_rows_follow_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    got = stations.station_rows(tables.station_docs(spark, folder)).select(
        "doc_id", "pos", *config.STATION_FIELDS).collect()
    want = brute.station_rows(folder)
    got_rows = sorted((r["doc_id"], r["pos"], *[_v(r[c]) for c in config.STATION_FIELDS]) for r in got)
    want_rows = sorted((int(r.doc_id), int(r.pos), *[_v(getattr(r, c)) for c in brute.STATION_COLS])
                       for r in want.itertuples(index=False))
    assert got_rows == want_rows


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_bad_documents_are_one_row_each(spark, which, request):
    folder = request.getfixturevalue(which)
    faults = station_analytics.station_doc_faults(spark, folder).collect()
    assert {r["doc_id"] for r in faults} == brute.bad_docs(folder)
    docs = brute.table(folder, "station_docs").set_index("doc_id")
    for r in faults:
        assert r["body_chars"] == len(docs.loc[r["doc_id"], "body"])


# Made-up snapshot documents: whole, null element, null extra, empty, truncated, wrong type.
DOCS = [
    '{"stations": [{"id": "a", "free_bikes": 3, "extra": {"uid": "1", "last_updated": 1371242067},'
    ' "timestamp": "2013-06-14T20:34:54.5Z"}, null, {"id": "b", "extra": null}]}',
    '{"stations": []}',
    '{}',
    '{"stations": [{"id": "c", "free_bikes": 2',
    '{"stations": [{"id": "d", "free_bikes": "many"}, {"id": "e"}]}',
    '{"stations": [{"id": "f", "timestamp": "2013-06-14 20:34:54+0100", "name": "NULL"}]}',
]


def test_document_rules_on_made_up_documents(spark):
    rows = [(i, f"stations/201306/doc-{i}.json", dt.datetime(2013, 6, 14), body) for i, body in enumerate(DOCS)]
    docs = spark.createDataFrame(rows, "doc_id long, file_name string, fetched_at timestamp, body string")
    parsed = stations.parse_docs(docs)
    flat = stations.flatten_good(parsed)
    errors = stations.error_rows(parsed, stations.columns_of(flat))
    assert sorted(r["doc_id"] for r in errors.collect()) == [3, 4]
    assert all(r[config.CORRUPT_COLUMN] == DOCS[r["doc_id"]] for r in errors.collect())
    got = {(r["doc_id"], r["pos"]): r for r in flat.collect()}
    assert set(got) == {(0, 0), (0, 1), (0, 2), (5, 0)}
    assert got[(0, 0)]["last_updated"] == "2013-06-14 20:34:27"
    assert got[(0, 1)]["id"] is None
    assert got[(5, 0)]["name"] == "NULL"
    assert got[(5, 0)]["timestamp"] == dt.datetime(2013, 6, 14, 19, 34, 54)


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_status_lines_follow_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {r["line_id"]: r for r in status.status_records(tables.status_lines(spark, folder)).collect()}
    want = brute.status_records(folder)
    assert set(got) == set(want["line_id"])
    for r in want.itertuples(index=False):
        row = got[r.line_id]
        assert (row[config.CORRUPT_COLUMN] is None) == r.good, r.line
        if r.good:
            assert [row[c] for c in config.STATUS_FIELDS] == [_v(getattr(r, c)) for c in config.STATUS_FIELDS]
        else:
            assert row[config.CORRUPT_COLUMN] == r.line


# Made-up status lines and documents that are almost right.
GOOD_STATUS = '"num_bikes_available": 3, "last_reported": "1/4/2017 9:05:00 AM"'
STATUS = [
    "{%s}" % GOOD_STATUS, " {%s} " % GOOD_STATUS, "{%s} junk" % GOOD_STATUS, "{%s}{%s}" % (GOOD_STATUS, GOOD_STATUS),
    "{%s}}" % GOOD_STATUS, "{%s},{}" % GOOD_STATUS, "[{%s}]" % GOOD_STATUS, "{'station_id': 1}", '{"last_reported": 1483600000}',
    '{"station_id": 1.0}', '{"station_id": "1"}', '{"service_date": {"a": 1}}', "{}", "null", "7", "{", " ",
]
VALUES = [
    ("timestamp", '"2017-01-01 10:00:00"'), ("timestamp", '"2017-01-0110:00:00"'), ("timestamp", '"2017-01-01 T10:00:00"'),
    ("timestamp", "1483264800"), ("timestamp", '"2017-01-01T10:00:00.25+0130"'), ("latitude", '"NaN"'), ("latitude", "NaN"),
    ("latitude", "7"), ("id", "12"), ("id", '{"a": 1}'), ("id", "true"), ("name", "[1]"), ("name", "null"), ("name", '"\\u00e9 \\"q\\""'),
]


def test_almost_right_status_lines(spark):
    lines = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(STATUS)], "line_id long, file_name string, line_no long, line string")
    for r in status.status_records(lines, keep=["line"]).collect():
        good, values = rules.parse_status(r["line"])
        assert (r[config.CORRUPT_COLUMN] is None) == good, r["line"]
        if good:
            assert [r[c] for c in config.STATUS_FIELDS] == values


def test_almost_right_documents(spark):
    bodies = ['{"stations": [{"%s": %s}]}' % v for v in VALUES] + ['{"stations": []} x', '{"stations": {}}', '{"stations": [3]}']
    docs = spark.createDataFrame([(i, "f", dt.datetime(2017, 1, 1), b) for i, b in enumerate(bodies)],
                                 "doc_id long, file_name string, fetched_at timestamp, body string")
    parsed = stations.parse_docs(docs)
    rows = {r["doc_id"]: r for r in stations.flatten_good(parsed).collect()}
    for r in parsed.select("doc_id", "body", "bad").collect():
        good, want = rules.parse_station_doc(r["body"])
        assert r["bad"] == (not good), r["body"]
        if good and want:
            assert [_v(rows[r["doc_id"]][c]) for c in config.STATION_FIELDS] == want[0]


def test_schema_checks(spark, small):
    got = {r["schema_id"]: r for r in ingestion.load_schema_files(spark, small).collect()}
    for r in brute.table(small, "schema_files").itertuples(index=False):
        try:
            schema = schemas.schema_from_json(r.body)
        except schemas.SchemaError:
            assert got[r.schema_id]["accepted"] is False
            assert got[r.schema_id]["field_count"] is None
            continue
        appended = config.CORRUPT_COLUMN not in schema.fieldNames()
        assert got[r.schema_id]["accepted"] is True
        assert got[r.schema_id]["corrupt_appended"] == appended
        assert got[r.schema_id]["field_count"] == len(schema.fields) + int(appended)


def test_non_struct_schema_is_rejected():
    with pytest.raises(schemas.SchemaError):
        schemas.schema_from_json('{"type": "array", "elementType": "string", "containsNull": true}')
    with pytest.raises(schemas.SchemaError):
        schemas.schema_from_json('{"type": "struct", "fields": [')


def test_rules_module_sanity():
    assert rules.split_csv('a,"b,c",""') == [("a", False), ("b,c", True), ("", True)]


def test_text_after_a_flat_object_is_malformed(spark):
    # Made-up lines: whole objects, some with braces in text, and objects with something after them.
    good = ['{"a": "x"}', ' {"a": "x"} ', '{"a": "}"}', '{"a": "{"}', '{}', '{"a": null}\t']
    bad = ['{"a": "x"} y', '{"a": "x"}}', '{"a": "x"}{}', '[{"a": "x"}', '[{"a": "x"}]', '{"a": "x}', '{"a": "x"', 'x {"a": "x"}', '}', '']
    schema = T.StructType([T.StructField("a", T.StringType())])
    parsed = parsing.parse_json("line", schema, "yyyy")
    rows = spark.createDataFrame([(line,) for line in good + bad], "line string").select("line", parsed["Corrupted"].alias("corrupt")).collect()
    assert [r["line"] for r in rows if r["corrupt"] is None] == good

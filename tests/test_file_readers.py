"""Readers of landed files agree with the column parsers on the same records."""

from __future__ import annotations

import os
import tempfile

from velolake import config
from velolake.operators import stations, status, trips
from velolake.sources import files, tables
from velolake.sources.schemas import read_schema_file


def test_csv_files_match_column_parse(spark, small):
    folder = tempfile.mkdtemp(prefix="trip-files-")
    lines = tables.trip_lines(spark, small).orderBy("file_name", "line_no").collect()
    by_file: dict[str, list[str]] = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for i, (name, texts) in enumerate(sorted(by_file.items())):
        with open(os.path.join(folder, f"file-{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(texts))
    # Made-up lines that a file reader could treat otherwise than a column.
    more = [" ", "a,b", '"', "'", "\\,x"]
    with open(os.path.join(folder, "more.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(["header", "", *more, ""]))
    got = files.scan_csv(spark, folder, trips.default_trip_schema()).drop("file_name")
    extra = spark.createDataFrame([(0, "more", i + 2, x) for i, x in enumerate(more)], "line_id long, file_name string, line_no long, line string")
    want = trips.trip_records(tables.trip_lines(spark, small).unionByName(extra)).select(got.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_only_line_one_is_the_header(spark, tmp_path):
    # Made-up files whose first line is empty, blank, or all that there is.
    texts = {"named": "header\nA,1\n \nB,2", "empty": "\nA,1\n\nB,2\n", "blank": " \nA,1\n \nB,2", "twice": "\n\nA,1", "short": "header", "none": "", "feed": "\n"}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    found = {}
    for r in files.text_lines(spark, str(tmp_path), header=True).collect():
        found.setdefault(os.path.basename(r["file_name"])[:-4], []).append(r["line"])
    want = {name: [line for line in text.split("\n")[1:] if line] for name, text in texts.items()}
    assert {name: sorted(own) for name, own in found.items()} == {name: sorted(own) for name, own in want.items() if own}


def test_json_lines_match_column_parse(spark, small):
    folder = tempfile.mkdtemp(prefix="status-files-")
    lines = [r["line"] for r in tables.status_lines(spark, small).orderBy("line_id").collect() if r["line"]]
    with open(os.path.join(folder, "feed.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    got = files.scan_json_lines(spark, folder, status.default_status_schema()).drop("file_name")
    want = status.status_records(tables.status_lines(spark, small)).select(got.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_schema_file_and_document_reader(spark, small):
    folder = tempfile.mkdtemp(prefix="docs-")
    body = tables.schema_files(spark, small).where("file_name = 'raw/stationdataschema.json'").first()["body"]
    with open(os.path.join(folder, "schema.json"), "w", encoding="utf-8") as fh:
        fh.write(body)
    schema = read_schema_file(spark, os.path.join(folder, "schema.json"))
    assert schema.fieldNames()[-1] == config.CORRUPT_COLUMN
    docs = os.path.join(folder, "docs")
    os.makedirs(docs)
    for r in tables.station_docs(spark, small).collect():
        with open(os.path.join(docs, f"doc-{r['doc_id']}.json"), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    bad = files.scan_json_document(spark, docs, schema).where(f"{config.CORRUPT_COLUMN} is not null")
    want = stations.parse_docs(tables.station_docs(spark, small), schema).where("bad")
    assert sorted(r[0] for r in bad.select(config.CORRUPT_COLUMN).collect()) == sorted(r[0] for r in want.select("body").collect())

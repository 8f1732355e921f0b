"""Published and keyed tables after their inputs change between two runs, and after a job fails midway."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.test_trip_parsing import EDGE_LINES
from velolake import config, sinks
from velolake.operators import graph, merge
from velolake.plans import ingestion, models, station_analytics
from velolake.sources import schemas

TRIP = "60,{start},6/1/13 9:00,1,{name},1,1,2,b,1,1,{bike},Subscriber,1980,1"


@pytest.fixture
def source(spark, small, tmp_path):
    """A made-up landing folder: ``write(table, rows)`` replaces a table, or reads it from the small one without rows."""
    kinds = {"trip_lines": "line_id long, file_name string, line_no long, line string",
             "landings": "landing_id long, file_name string, product string, period string, landed_at timestamp",
             "station_docs": "doc_id long, file_name string, fetched_at timestamp, body string"}

    def write(table, rows):
        spark.createDataFrame(rows, kinds[table]).write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")
        spark.catalog.refreshByPath(str(tmp_path))
        return str(tmp_path)

    spark.read.parquet(f"{small}/schema_files.parquet").write.parquet(f"{tmp_path}/schema_files.parquet")
    return write


def lines(**files):
    """Trip files ``name=[lines]``, each with a header."""
    rows = [(name.replace("_", "/"), n, line) for name, own in files.items() for n, line in enumerate(["header", *own], 1)]
    return [(i, f"trips/{name}.csv", n, line) for i, (name, n, line) in enumerate(rows)]


def doc(i, at, name):
    station = {"id": "s", "name": name, "timestamp": f"2013-06-{at:02d}T10:00:00Z"}
    return i, f"stations/201306/{i}.json", dt.datetime(2013, 6, at), json.dumps({"stations": [station]})


def test_late_document_leaves_one_current_version(spark, source):
    folder = source("station_docs", [doc(1, 1, "a"), doc(3, 9, "c")])
    assert station_analytics.station_history_scd2(spark, folder).count() == 2
    folder = source("station_docs", [doc(1, 1, "a"), doc(2, 5, "b"), doc(3, 9, "c"), doc(4, 12, "b")])
    found = {(r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"])
             for r in station_analytics.station_history_scd2(spark, folder).collect()}
    assert found == {("a", 1, 5, False), ("b", 5, 9, False), ("c", 9, 12, False), ("b", 12, None, True)}


def test_history_of_separate_deliveries(spark, source, monkeypatch):
    """Deliveries that hold only their own documents give the history of all documents, also after a stop."""
    docs = [doc(1, 1, "a"), doc(2, 5, "b"), doc(3, 9, "c"), doc(4, 12, "b"), doc(5, 14, None), doc(6, 9, "c")]
    found = lambda folder: sorted(((r["name"] or "", r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"])
                                   for r in station_analytics.station_history_scd2(spark, folder).collect()), key=repr)
    folder = source("station_docs", docs[:1] + docs[2:3])
    assert found(folder) == [("a", 1, 9, False), ("c", 9, None, True)]
    source("station_docs", docs[3:5])
    merge_into = merge.merge_into

    def stop(spark, batch, path, *args, **more):
        if path.endswith("station_observations"):
            raise RuntimeError("stopped")
        return merge_into(spark, batch, path, *args, **more)

    with monkeypatch.context() as patch:
        patch.setattr(merge, "merge_into", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            station_analytics.station_history_scd2(spark, folder)
    assert len(found(folder)) == 4
    source("station_docs", docs[1:2] + docs[5:])
    want = [("", 14, None, True), ("a", 1, 5, False), ("b", 12, 14, False), ("b", 5, 9, False), ("c", 9, 12, False)]
    assert found(folder) == found(folder) == want


def test_late_landing_takes_its_place(spark, source):
    a, b = (TRIP.format(start="6/1/13 8:00", name=n, bike=7) for n in "ab")
    folder = source("trip_lines", lines(a=[a], b=[b]))
    landed = [(1, "trips/b.csv", "trips", "201306", dt.datetime(2013, 6, 5))]
    source("landings", landed)
    name = lambda: [r["startstationname"] for r in ingestion.upsert_trips(spark, folder).collect()]
    assert name() == ["a"]
    source("landings", [*landed, (2, "trips/a.csv", "trips", "201306", dt.datetime(2013, 6, 2))])
    assert name() == ["b"]


def test_corrected_files_leave_nothing_behind(spark, source):
    good, bad = TRIP.format(start="6/1/13 8:00", name="x", bike=1), "broken"
    other = TRIP.format(start="7/1/13 8:00", name="x", bike=1)
    folder = source("trip_lines", lines(**{"201306_a": [bad, other], "201307_a": [other]}))
    assert ingestion.ingest_trips_by_period(spark, folder).count() == 2
    assert ingestion.trips_partitioned_by_start_month(spark, folder).count() == 1
    source("trip_lines", lines(**{"201306_a": [good, good], "201307_a": [bad]}))
    assert ingestion.ingest_trips_by_period(spark, folder, ["201306"]).count() == 3
    error = sinks.dataset_path(ingestion.lake_for(spark, folder), config.PRODUCT, config.ERROR, "trips_by_period_err")
    assert ingestion.read_partitioned(spark, error, "period").count() == 0
    months = lambda chosen: sorted(r["start_month"] for r in ingestion.trips_partitioned_by_start_month(spark, folder, chosen).collect())
    assert months(["201306"]) == ["201306", "201307"]
    assert months(["201307"]) == ["201306"]


def test_new_landings_repeat_nothing(spark, source, monkeypatch):
    trips = [TRIP.format(start="6/1/13 8:00", name="x", bike=i) for i in range(3)]
    folder = source("trip_lines", lines(a=trips[:1], b=trips[1:]))
    source("landings", [(1, "trips/a.csv", "trips", "201306", dt.datetime(2013, 6, 1)), (2, "trips/b.csv", "trips", "201306", dt.datetime(2013, 6, 9))])
    path = ingestion.zone_paths(ingestion.lake_for(spark, folder), config.PRODUCT, "trips_incremental")[0]
    write = sinks.write_parquet

    def stop(df, to, *args, **more):
        if "_processed_files" in to:
            raise RuntimeError("stopped")
        return write(df, to, *args, **more)

    monkeypatch.setattr(sinks, "write_parquet", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingestion.ingest_new_landings(spark, folder, cutoff_upto="2013-06-05 00:00:00")
    monkeypatch.setattr(sinks, "write_parquet", write)
    for _ in range(2):
        assert ingestion.ingest_new_landings(spark, folder, cutoff_upto="2013-06-05 00:00:00").count() == 1
        assert ingestion.ingest_new_landings(spark, folder, "2013-06-05 00:00:00").count() == 2
        spark.catalog.refreshByPath(path)
        assert spark.read.parquet(path).count() == 3


def test_failed_parse_keeps_the_published_zones(spark, source):
    folder = source("trip_lines", lines(a=EDGE_LINES))
    before = sorted(ingestion.ingest_trips_csv(spark, folder).collect(), key=repr)
    paths = lambda: ingestion.published(spark, ingestion.lake_for(spark, folder), config.PRODUCT, "trips")
    broken = spark.read.parquet(paths()[0]).withColumn("gender", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        ingestion.publish_zones(broken, ingestion.lake_for(spark, folder), config.PRODUCT, "trips")
    assert sorted(spark.read.parquet(paths()[0]).select(*ingestion.TRIP_COLUMNS).collect(), key=repr) == before
    source("trip_lines", lines(a=EDGE_LINES[:1]))
    assert ingestion.ingest_trips_csv(spark, folder).count() == 1
    assert spark.read.parquet(paths()[1]).count() == 0


def test_other_bucket_counts_keep_keys_single(spark, tmp_path):
    def rows(version):
        return spark.range(40).select(F.col("id").alias("key"), F.lit(version).alias("value"), F.struct(F.lit(version).alias("v")).alias(merge.VERSION))

    for version, buckets in ((1, 4), (2, 16), (3, 16), (4, 2)):
        merge.merge_into(spark, rows(version).where(f"key % {version} = 0"), str(tmp_path / "t"), ["key"], buckets=buckets)
        spark.catalog.refreshByPath(str(tmp_path / "t"))
    found = {r["key"]: r["value"] for r in merge.read_keyed(spark, str(tmp_path / "t")).collect()}
    assert merge.read_keyed(spark, str(tmp_path / "t")).count() == 40
    assert found == {k: max(v for v in (1, 2, 3, 4) if k % v == 0) for k in range(40)}


def test_unfinished_ranks_are_an_error(spark):
    nodes, edges = spark.range(3), spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        graph.pagerank(nodes, edges, max_rounds=2)


def test_user_type_is_predicted_where_features_tell(spark, source):
    """Made-up trips: customers ride long."""
    rides = [f"{3000 + i % 7 if i % 3 == 0 else 300 + i},6/{i % 28 + 1}/13 8:{i % 60:02d},6/1/13 9:00,1,a,1,1,2,b,1,1,{i % 50},{'Customer' if i % 3 == 0 else 'Subscriber'},,"
             for i in range(600)]
    found = models.predict_usertype(spark, source("trip_lines", lines(a=rides))).collect()
    assert len(found) == 120 and [r for r in found if r["predicted"] != r["usertype"]] == []


def test_schema_documents_that_are_almost_right(spark):
    field = '{"name": "a", "type": "%s", "nullable": true, "metadata": {}}'
    bodies = ['{"type": "struct", "fields": [%s]}' % (field % "long"), '{"fields": [%s]}' % (field % "long"),
              '{"type": "struct", "fields": [%s]} x' % (field % "long"), '{"type": "struct", "fields": [%s]}' % (field % "number"), "[]"]
    table = spark.createDataFrame(list(enumerate(bodies)), "schema_id long, body string").withColumn("file_name", F.lit("f"))
    found = {r["schema_id"]: (r["accepted"], r["field_count"], r["corrupt_appended"]) for r in schemas.schema_checks(table).collect()}
    assert found == {0: (True, 2, True), **{i: (False, None, None) for i in range(1, 5)}}

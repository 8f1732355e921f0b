"""Figures over files that keep landing, and repaired column orders, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from tests import brute
from tests.test_state_across_runs import TRIP, lines, source
from velolake import config
from velolake.operators import trips
from velolake.plans import ingestion, ridership


def rolling(good, spans):
    """Bikes in the days up to each day, counted one by one."""
    days = collections.defaultdict(set)
    for r in good:
        if r["bikeid"] is not None and r["starttime"] is not None:
            days[r["starttime"].date()].add(r["bikeid"])
    first, last = min(days), max(days)
    every = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    return {(d, n): len(set().union(*[days.get(d - dt.timedelta(i), set()) for i in range(n)])) for d in every for n in spans}


def test_active_bikes(spark, small):
    want = rolling(brute.good_trips(small), [7, 28, 365])
    rows = ridership.active_bikes_rolling(spark, small).collect()
    assert {(r["day"], r["span_days"]): r["bikes"] for r in rows} == {k: pytest.approx(n, rel=0.05) for k, n in want.items()}
    assert len(rows) == len(want)


def test_sketches_take_only_new_files(spark, source, monkeypatch):
    trip = lambda day, bike: TRIP.format(start=f"6/{day}/13 8:00", name="x", bike=bike)
    files = {"a": [trip(1, 1), trip(1, 2)], "b": [trip(1, 2), trip(3, 3)], "c": ["broken"]}
    folder = source("trip_lines", lines(a=files["a"]))
    count = lambda spans: sorted(tuple(r) for r in ridership.active_bikes_rolling(spark, folder, spans).collect())
    assert count([1]) == [(dt.date(2013, 6, 1), 1, 2)]
    source("trip_lines", lines(**files))
    parsed, good_trips = [], trips.good_trips

    def watched(chosen):
        parsed.append({r["file_name"] for r in chosen.select("file_name").distinct().collect()})
        return good_trips(chosen)

    monkeypatch.setattr(trips, "good_trips", watched)
    want = [(dt.date(2013, 6, 1), 1, 2), (dt.date(2013, 6, 1), 3, 2), (dt.date(2013, 6, 2), 1, 0), (dt.date(2013, 6, 2), 3, 2), (dt.date(2013, 6, 3), 1, 1), (dt.date(2013, 6, 3), 3, 3)]
    assert count([1, 3]) == count([3, 1]) == want
    assert parsed == [{"trips/b.csv", "trips/c.csv"}, set()]


def test_restatements(spark, small):
    landed = {}
    for r in brute.records(small, "landings"):
        landed[r["file_name"]] = min(r["landed_at"], landed.get(r["file_name"], r["landed_at"]))
    known = {}
    for r in brute.good_trips(small):
        if r["starttime"] is not None and r["file_name"] in landed:
            key = tuple(r[c] for c in config.TRIP_FIELDS)
            known[key] = min(landed[r["file_name"]].date(), known.get(key, dt.date.max))
    added = collections.Counter((f"{k[1]:%Y%m}", day) for k, day in known.items())
    total = collections.Counter()
    for (month, _), n in added.items():
        total[month] += n
    rows = {(r["month"], r["landed_on"]): r for r in ridership.monthly_ridership_restatements(spark, small).collect()}
    assert {k: r["trips_added"] for k, r in rows.items()} == added
    for (month, day), r in rows.items():
        so_far = sum(n for (m, d), n in added.items() if m == month and d <= day)
        assert (r["trips_known"], r["share_known"]) == (so_far, pytest.approx(so_far / total[month]))


def test_reordered_files(spark, source):
    names = list(config.TRIP_FIELDS)
    swapped = names[:13] + [names[14], names[13]]
    row = "60,6/1/13 8:00,6/1/13 9:00,1,x,1,1,2,b,1,1,7,Subscriber,{},{}"
    rows = lines(right=[row.format(1980, 1)], swapped=[row.format(1, 1980), row.format("n/a", 1980), row.format(2, "n/a")], missing=[row.format(5, 6)])
    header = {"trips/right.csv": names, "trips/swapped.csv": [f'"{n.upper()}"' for n in swapped], "trips/missing.csv": [*names[:14], "other"]}
    folder = source("trip_lines", [(i, f, n, ",".join(header[f]) if n == 1 else line) for i, f, n, line in rows])
    for _ in range(2):
        found = ingestion.repair_reordered_trip_files(spark, folder).collect()
        assert [(r["file_name"], r["birthyear"], r["gender"]) for r in found] == [("trips/swapped.csv", 1980, 1)]
        good, bad = (spark.read.parquet(p) for p in ingestion.published(spark, ingestion.lake_for(spark, folder), config.PRODUCT, "trips"))
        assert sorted((r["file_name"], r["birthyear"], r["gender"]) for r in good.collect()) == [
            ("trips/missing.csv", 5, 6), ("trips/right.csv", 1980, 1), ("trips/swapped.csv", 1980, 1)]
        assert sorted(r["Corrupted"] for r in bad.collect()) == sorted([row.format("n/a", 1980), row.format(2, "n/a")])

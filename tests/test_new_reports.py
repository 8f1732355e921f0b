"""Fleet use, duration anomalies, feed latency, reconciliation, rebalancing and drift against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import statistics

import pytest

from tests import brute, rules
from velolake.plans import rebalancing, trip_analytics

F = rules.TRIP_FIELDS


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def trips(folder):
    return [dict(zip(F, t)) for t in brute.distinct_trips(folder)]


def plain(t):
    return None if t is None or t != t else getattr(t, "to_pydatetime", lambda: t)()


def test_fleet_in_use(spark, folder):
    out, day = collections.defaultdict(list), dt.timedelta(days=1)
    for t in trips(folder):
        if t["bikeid"] is not None and t["starttime"] and t["stoptime"] and t["stoptime"] > t["starttime"]:
            at = t["starttime"].replace(hour=0, minute=0)
            while at < t["stoptime"]:
                out[at].append((max(at, t["starttime"]), min(at + day, t["stoptime"]), t["bikeid"]))
                at += day
    want = set()
    for at, spans in out.items():
        counts = {m: len({b for s, e, b in spans if s <= m < e}) for m in {s for s, *_ in spans}}
        peak = max(counts.values())
        want.add((at.date(), len({b for *_, b in spans}), peak, min(m for m, n in counts.items() if n == peak)))
    assert {tuple(r) for r in trip_analytics.fleet_in_use_daily(spark, folder).collect()} == want


def test_duration_anomalies(spark, folder):
    groups = collections.defaultdict(list)
    for t in trips(folder):
        if None not in (t["startstationid"], t["endstationid"], t["starttime"], t["tripduration"]):
            groups[t["startstationid"], t["endstationid"], t["starttime"].strftime("%Y%m")].append(t)
    want = []
    for own in groups.values():
        middle = statistics.median(t["tripduration"] for t in own)
        spread = statistics.median(abs(t["tripduration"] - middle) for t in own)
        for t in own:
            if spread and abs(z := 0.6745 * (t["tripduration"] - middle) / spread) > 3.5:
                want.append((t["bikeid"], t["starttime"], t["startstationid"], t["endstationid"], t["tripduration"], middle, round(z, 6), len(own)))
    got = [(*r[:6], round(r["robust_z"], 6), r["trips"]) for r in trip_analytics.trip_duration_anomalies_by_route(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def snapshots(folder):
    for r in brute.station_rows(folder).itertuples(index=False):
        uid = (r.uid or "").strip() if isinstance(r.uid, str) else ""
        if uid.lstrip("+-").isdigit() and plain(r.timestamp) and r.free_bikes == r.free_bikes:
            yield int(uid), plain(r.timestamp), int(r.free_bikes), None if r.empty_slots != r.empty_slots else int(r.empty_slots)


def test_inventory(spark, folder):
    counts = collections.defaultdict(dict)
    for station, at, bikes, _ in snapshots(folder):
        counts[station][at] = max(bikes, counts[station].get(at, bikes))
    starts, ends = collections.defaultdict(list), collections.defaultdict(list)
    for t in trips(folder):
        starts[t["startstationid"]].append(t["starttime"])
        ends[t["endstationid"]].append(t["stoptime"])
    want = set()
    for station, own in counts.items():
        times = sorted(own)
        for a, b in zip(times, times[1:]):
            gone, come = (sum(t is not None and a < t <= b for t in x[station]) for x in (starts, ends))
            want.add((station, a, b, own[a], own[b], gone, come, own[b] - own[a] - come + gone))
    assert {tuple(r) for r in rebalancing.station_inventory_reconciliation(spark, folder).collect()} == want


def test_rebalancing(spark, folder):
    all_trips = trips(folder)
    plan = max(t["starttime"] for t in all_trips if t["starttime"]).replace(hour=0, minute=0) + dt.timedelta(days=1)
    days = {t["starttime"].date() for t in all_trips if t["starttime"] and t["starttime"].weekday() == plan.weekday()}
    rides = collections.Counter()
    for t in all_trips:
        for side in ("start", "end"):
            at = t["starttime" if side == "start" else "stoptime"]
            if at and at.date() in days:
                rides[side, t[f"{side}stationid"], at.hour] += 1
    capacity, latest = {}, {}
    for station, at, bikes, slots in snapshots(folder):
        if slots is not None:
            capacity[station] = max(capacity.get(station, 0), bikes + slots)
            latest[station] = max(latest.get(station, (at, bikes)), (at, bikes))
    got = {(r["station_id"], r["hour"]): r for r in rebalancing.station_rebalancing_targets(spark, folder).collect()}
    assert len(got) == 24 * len(capacity)
    for station, (_, stock) in latest.items():
        for hour in range(24):
            row = got[station, plan + dt.timedelta(hours=hour)]
            gone, come = (rides[side, station, hour] / max(1, len(days)) for side in ("start", "end"))
            free = stock + come - gone
            stock = min(max(free, 0), capacity[station])
            assert row["capacity"] == capacity[station]
            assert [row["expected_departures"], row["expected_arrivals"], row["adjustment"]] == pytest.approx([gone, come, stock - free], abs=1e-6)

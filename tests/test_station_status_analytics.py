"""Station, status and ingestion-variant jobs against brute-force results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import brute
from velolake.plans import ingestion, station_analytics as sa

TABLES = ["small", "odd", "medium"]
COLS = brute.STATION_COLS


@pytest.fixture(params=TABLES)
def folder(request):
    return request.getfixturevalue(request.param)


def _n(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(df, cols):
    return sorted((tuple(_n(r[c]) for c in cols) for r in df.collect()), key=repr)


def station_rows(folder):
    return [{k: _n(v) for k, v in r.items()} for r in brute.station_rows(folder).to_dict("records")]


def _tkey(t):
    return (0, dt.datetime.min) if t is None else (1, t)


def test_latest_state(spark, folder):
    best = {}
    for r in station_rows(folder):
        if r["id"] is None:
            continue
        k = (_tkey(r["timestamp"]), r["fetched_at"], r["doc_id"], r["pos"])
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r)
    want = sorted((tuple(r[c] for c in COLS) for _, r in best.values()), key=repr)
    assert rows(sa.station_latest_state(spark, folder), COLS) == want


def test_history_versions(spark, folder):
    by = defaultdict(list)
    for r in station_rows(folder):
        if r["id"] is not None and r["timestamp"] is not None:
            by[r["id"]].append(r)
    want = []

    def key(r):
        return (r["timestamp"], *[(0, "") if r[c] is None else (1, r[c]) for c in ("name", "address", "latitude", "longitude")])
    for i, seq in by.items():
        seq.sort(key=key)
        versions = []
        for r in seq:
            attrs = (r["name"], r["address"], r["latitude"], r["longitude"])
            if not versions or versions[-1][0] != attrs:
                versions.append((attrs, r["timestamp"]))
        for j, (attrs, start) in enumerate(versions):
            end = versions[j + 1][1] if j + 1 < len(versions) else None
            want.append((i, *attrs, start, end, end is None))
    got = rows(sa.station_history_scd2(spark, folder),
               ["id", "name", "address", "latitude", "longitude", "valid_from", "valid_to", "is_current"])
    assert got == sorted(want, key=repr)


def test_availability_and_capacity(spark, folder):
    hours = defaultdict(list)
    cap = {}
    for r in station_rows(folder):
        if r["id"] is not None and r["timestamp"] is not None:
            hours[(r["id"], r["timestamp"].replace(minute=0, second=0, microsecond=0))].append(r["free_bikes"])
        if r["id"] is not None and r["free_bikes"] is not None and r["empty_slots"] is not None:
            c = cap.setdefault(r["id"], [None, 0, None])
            total = r["free_bikes"] + r["empty_slots"]
            c[0] = total if c[0] is None else max(c[0], total)
            c[1] += 1
            k = (_tkey(r["timestamp"]), r["name"])
            if c[2] is None or (k[0] > c[2][0]) or (k[0] == c[2][0] and (r["name"] or "￿") < (c[2][1] or "￿")):
                c[2] = k
    want = []
    for (i, h), v in hours.items():
        nn = [x for x in v if x is not None]
        want.append((i, h, len(v), sum(nn) / len(nn) if nn else None, min(nn) if nn else None, sum(x == 0 for x in nn)))
    got = rows(sa.station_availability_hourly(spark, folder),
               ["id", "hour", "samples", "avg_free_bikes", "min_free_bikes", "empty_samples"])
    assert got == sorted(want, key=repr)
    got = rows(sa.station_capacity(spark, folder), ["id", "capacity", "observations", "name"])
    assert got == sorted(((i, c[0], c[1], c[2][1]) for i, c in cap.items()), key=repr)


def _runs(folder, is_in, skip_null_free):
    by = defaultdict(set)
    for r in station_rows(folder):
        if r["id"] is None or r["timestamp"] is None:
            continue
        if skip_null_free and r["free_bikes"] is None:
            continue
        by[r["id"]].add(tuple(r[c] for c in COLS))
    out = []
    ts = COLS.index("timestamp")
    for i, rowset in by.items():
        seq = sorted(rowset, key=lambda t: (t[ts], *[(0, 0) if x is None else (1, x) for j, x in enumerate(t) if j != ts]))
        j = 0
        while j < len(seq):
            if not is_in(dict(zip(COLS, seq[j]))):
                j += 1
                continue
            k = j
            while k + 1 < len(seq) and is_in(dict(zip(COLS, seq[k + 1]))):
                k += 1
            run = [dict(zip(COLS, x)) for x in seq[j:k + 1]]
            nxt = seq[k + 1][ts] if k + 1 < len(seq) else None
            out.append((i, run, nxt))
            j = k + 1
    return out


def test_empty_episodes(spark, folder):
    want = [(i, run[0]["timestamp"], run[-1]["timestamp"], nxt, len(run))
            for i, run, nxt in _runs(folder, lambda r: r["free_bikes"] == 0, True)]
    got = rows(sa.station_empty_episodes(spark, folder), ["id", "began_at", "last_seen_empty", "ended_at", "samples"])
    assert got == sorted(want, key=repr)


def test_outages(spark, folder):
    def out(r):
        return r["renting"] == 0 or r["returning"] == 0
    want = [(i, run[0]["timestamp"], run[-1]["timestamp"], nxt, any(r["renting"] == 0 for r in run),
             any(r["returning"] == 0 for r in run)) for i, run, nxt in _runs(folder, out, False)]
    got = rows(sa.station_outage_intervals(spark, folder),
               ["id", "began_at", "last_seen_out", "ended_at", "no_renting", "no_returning"])
    assert got == sorted(want, key=repr)


def test_stale_updates(spark, folder):
    want = []
    for r in station_rows(folder):
        if r["last_updated"] is None or r["timestamp"] is None:
            continue
        lu = dt.datetime.strptime(r["last_updated"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        lag = int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() // 1) - int(lu.timestamp())
        if lag > 3600:
            want.append((r["doc_id"], r["id"], r["uid"], r["timestamp"], lag))
    got = rows(sa.stale_station_updates(spark, folder), ["doc_id", "id", "uid", "timestamp", "lag_seconds"])
    assert got == sorted(want, key=repr)


def test_nearest_stations(spark, folder):
    latest = {}
    for r in station_rows(folder):
        if r["id"] is None:
            continue
        k = (_tkey(r["timestamp"]), r["fetched_at"], r["doc_id"], r["pos"])
        if r["id"] not in latest or k > latest[r["id"]][0]:
            latest[r["id"]] = (k, r)
    pts = {i: (r["latitude"], r["longitude"]) for i, (_, r) in latest.items()
           if r["latitude"] is not None and r["longitude"] is not None}
    want = []
    for i, (la, lo) in pts.items():
        ds = sorted((brute.haversine(la, lo, *p), j) for j, p in pts.items() if j != i)
        want += [(i, k + 1, j, round(d, 6)) for k, (d, j) in enumerate(ds[:3])]
    got = [(a, b, c, round(d, 6)) for a, b, c, d in rows(sa.nearest_stations(spark, folder),
                                                          ["id", "rank", "neighbour_id", "distance_m"])]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _trip_dicts(folder):
    return [dict(zip(brute.rules.TRIP_FIELDS, t)) for t in brute.distinct_trips(folder)]


def test_trips_with_station_state(spark, folder):
    snaps = defaultdict(list)
    for r in station_rows(folder):
        if r["uid"] is not None and r["timestamp"] is not None:
            snaps[r["uid"].strip()].append(r)
    want = []
    for t in _trip_dicts(folder):
        if t["startstationid"] is None or t["starttime"] is None:
            continue
        cands = [s for s in snaps.get(str(t["startstationid"]), []) if s["timestamp"] <= t["starttime"]]
        best = max(cands, key=lambda s: (s["timestamp"], (0, 0) if s["free_bikes"] is None else (1, s["free_bikes"]),
                                         (0, 0) if s["empty_slots"] is None else (1, s["empty_slots"])), default=None)
        want.append((t["bikeid"], t["starttime"], t["startstationid"], best and best["timestamp"],
                     best and best["free_bikes"], best and best["empty_slots"]))
    got = rows(sa.trips_with_station_state(spark, folder),
               ["bikeid", "starttime", "startstationid", "snapshot_at", "free_bikes", "empty_slots"])
    assert got == sorted(want, key=repr)


def test_demand_vs_supply_and_first_last(spark, folder):
    dep = Counter()
    seen_trip = defaultdict(list)
    for t in _trip_dicts(folder):
        if t["startstationid"] is not None and t["starttime"] is not None:
            dep[(t["startstationid"], t["starttime"].date())] += 1
            seen_trip[t["startstationid"]].append(t["starttime"])
        if t["endstationid"] is not None and t["stoptime"] is not None:
            seen_trip[t["endstationid"]].append(t["stoptime"])
    supply = defaultdict(list)
    seen_snap = defaultdict(list)
    for r in station_rows(folder):
        if r["uid"] is None or r["timestamp"] is None:
            continue
        u = r["uid"].strip()
        if r["free_bikes"] is not None and u.lstrip("-").isdigit() and str(int(u)) == u:
            supply[(int(u), r["timestamp"].date())].append(r["free_bikes"])
        body = u[1:] if u[:1] in "+-" else u
        if body.isdigit() and -2**31 <= int(u) < 2**31:
            seen_snap[int(u)].append(r["timestamp"])
    keys = set(dep) | set(supply)
    want = [(s, d, dep.get((s, d), 0), (sum(supply[(s, d)]) / len(supply[(s, d)])) if (s, d) in supply else None)
            for s, d in keys]
    got = rows(sa.demand_vs_supply_daily(spark, folder), ["station_id", "day", "departures", "avg_free_bikes"])
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want, key=repr)]
    ids = set(seen_trip) | set(seen_snap)
    want = [(i, min(seen_trip[i]) if seen_trip[i] else None, max(seen_trip[i]) if seen_trip[i] else None,
             min(seen_snap[i]) if seen_snap[i] else None, max(seen_snap[i]) if seen_snap[i] else None) for i in ids]
    got = rows(sa.station_first_last_seen(spark, folder),
               ["station_id", "first_trip_at", "last_trip_at", "first_snapshot_at", "last_snapshot_at"])
    assert got == sorted(want, key=repr)


def _good_status(folder):
    recs = brute.status_records(folder)
    return [{k: _n(v) for k, v in r.items()} for r in recs[recs["good"]].to_dict("records")]


def test_manifest(spark, folder):
    present = {r["file_name"] for t in ("trip_lines", "station_docs", "status_lines")
               for r in brute.records(folder, t)}
    lands = defaultdict(list)
    for r in brute.records(folder, "landings"):
        lands[r["file_name"]].append(r["landed_at"])
    want = []
    for f in present | set(lands):
        n = len(lands[f])
        p = f in present
        status = ("missing" if n > 0 and not p else "unannounced" if p and n == 0
                  else "redelivered" if p and n > 1 else "ok")
        want.append((f, n, min(lands[f]) if n else None, max(lands[f]) if n else None, p, status))
    got = rows(ingestion.landing_manifest_check(spark, folder),
               ["file_name", "landings", "first_landed_at", "last_landed_at", "present", "status"])
    assert got == sorted(want, key=repr)


def test_upsert_and_incremental_windows(spark, small):
    first = {}
    for r in brute.records(small, "landings"):
        first[r["file_name"]] = min(first.get(r["file_name"], r["landed_at"]), r["landed_at"])
    best = {}
    for r in brute.good_trips(small):
        if r["bikeid"] is None or r["starttime"] is None:
            continue
        lt = first.get(r["file_name"])
        k = (lt is None, lt or dt.datetime.min, r["file_name"], r["line_no"])
        key = (r["bikeid"], r["starttime"])
        if key not in best or k > best[key][0]:
            best[key] = (k, r)
    fields = brute.rules.TRIP_FIELDS
    want = sorted((tuple(r[c] for c in fields) for _, r in best.values()), key=repr)
    assert rows(ingestion.upsert_trips(spark, small), fields) == want
    assert rows(ingestion.upsert_trips(spark, small), fields) == want  # applying again changes nothing
    times = sorted(set(first.values()))
    cut = times[len(times) // 2]
    a = ingestion.ingest_new_landings(spark, small, "1900-01-01 00:00:00", str(cut)).count()
    b = ingestion.ingest_new_landings(spark, small, str(cut), "9999-12-31 23:59:59").count()
    whole = ingestion.ingest_new_landings(spark, small).count()
    taken = {f for f in first}
    assert a + b == whole == sum(1 for r in brute.good_trips(small) if r["file_name"] in taken)


def test_partition_replacement(spark, small):
    full = ingestion.ingest_trips_by_period(spark, small).count()
    periods = sorted({r["file_name"].split("/")[1] for r in brute.records(small, "trip_lines")})
    again = ingestion.ingest_trips_by_period(spark, small, periods=periods[:1]).count()
    assert full == again == len(brute.good_trips(small))
    by_month = ingestion.trips_partitioned_by_start_month(spark, small).count()
    rewritten = ingestion.trips_partitioned_by_start_month(spark, small, months=["201306"]).count()
    assert by_month == rewritten == len(brute.distinct_trips(small))

"""Trip analytics against brute-force pandas results over the same raw tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import brute
from velolake.plans import ingestion, network, ridership, trip_analytics as ta

TABLES = ["small", "odd"]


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


def trips_of(folder):
    return [dict(zip(brute.rules.TRIP_FIELDS, t)) for t in brute.distinct_trips(folder)]


@pytest.fixture(params=TABLES)
def folder(request):
    return request.getfixturevalue(request.param)


def test_dedupe(spark, folder):
    got = rows(ta.dedupe_trips(spark, folder), brute.rules.TRIP_FIELDS)
    want = sorted((tuple(t) for t in brute.distinct_trips(folder)), key=repr)
    assert got == want


def test_duplicates(spark, folder):
    groups = defaultdict(list)
    for r in brute.good_trips(folder):
        groups[tuple(r[f] for f in brute.rules.TRIP_FIELDS)].append(r["file_name"])
    want = sorted(((*k, len(v), len(set(v))) for k, v in groups.items() if len(v) > 1), key=repr)
    got = rows(ta.duplicate_trip_records(spark, folder), [*brute.rules.TRIP_FIELDS, "copies", "files"])
    assert got == want


def test_daily_departures_and_flow(spark, folder):
    dep, dur, arr = Counter(), Counter(), Counter()
    for t in trips_of(folder):
        if t["startstationid"] is not None and t["starttime"] is not None:
            k = (t["startstationid"], t["starttime"].date())
            dep[k] += 1
            dur[k] += t["tripduration"] or 0
        if t["endstationid"] is not None and t["stoptime"] is not None:
            arr[(t["endstationid"], t["stoptime"].date())] += 1
    got = rows(ta.daily_station_departures(spark, folder), ["station_id", "day", "departures", "total_duration"])
    assert got == sorted(((*k, dep[k], dur[k]) for k in dep), key=repr)
    keys = set(dep) | set(arr)
    got = rows(ta.station_net_flow_daily(spark, folder), ["station_id", "day", "departures", "arrivals", "net_flow"])
    assert got == sorted(((*k, dep[k], arr[k], arr[k] - dep[k]) for k in keys), key=repr)


def test_routes_and_top_routes(spark, folder):
    cnt, durs = Counter(), defaultdict(list)
    for t in trips_of(folder):
        if None in (t["startstationid"], t["endstationid"], t["starttime"]):
            continue
        k = (t["starttime"].strftime("%Y%m"), t["startstationid"], t["endstationid"])
        cnt[k] += 1
        if t["tripduration"] is not None:
            durs[k].append(t["tripduration"])
    got = {r[:4]: r[4] for r in rows(ta.route_counts_monthly(spark, folder),
                                     ["month", "start_station", "end_station", "trips", "avg_duration"])}
    assert set(got) == {(*k, cnt[k]) for k in cnt}
    for k in cnt:
        want = sum(durs[k]) / len(durs[k]) if durs[k] else None
        have = got[(*k, cnt[k])]
        assert (have is None and want is None) or abs(have - want) < 1e-9
    by_month = defaultdict(list)
    for (m, s, e), c in cnt.items():
        by_month[m].append((-c, s, e))
    want_top = []
    for m, items in by_month.items():
        for rank, (c, s, e) in enumerate(sorted(items)[:10], 1):
            want_top.append((m, rank, s, e, -c))
    got_top = rows(ta.top_routes_per_month(spark, folder), ["month", "rank", "start_station", "end_station", "trips"])
    assert got_top == sorted(want_top, key=repr)


def test_percentiles(spark, folder):
    by = defaultdict(list)
    for t in trips_of(folder):
        if t["startstationid"] is not None and t["tripduration"] is not None:
            by[t["startstationid"]].append(t["tripduration"])
    want = []
    for s, v in by.items():
        v.sort()
        n = len(v)
        want.append((s, n, v[math.ceil(0.5 * n) - 1], v[math.ceil(0.9 * n) - 1], v[-1]))
    got = rows(ta.duration_percentiles_by_station(spark, folder), ["station_id", "trips", "p50", "p90", "max_duration"])
    assert got == sorted(want, key=repr)


def _bike_sequences(folder, need):
    by = defaultdict(list)
    for t in trips_of(folder):
        if all(t[c] is not None for c in need):
            by[t["bikeid"]].append(t)
    key = ["starttime", "stoptime", "tripduration", "startstationid", "endstationid"]

    def order(t):
        return tuple((0, 0) if t[c] is None else (1, t[c]) for c in key)
    for b in by:
        by[b].sort(key=order)
    return by


def test_rebalancing_moves(spark, folder):
    want = []
    for b, seq in _bike_sequences(folder, ["bikeid", "starttime", "startstationid", "endstationid"]).items():
        for prev, nxt in zip(seq, seq[1:]):
            if prev["endstationid"] != nxt["startstationid"]:
                want.append((b, prev["endstationid"], nxt["startstationid"], prev["stoptime"], nxt["starttime"]))
    got = rows(ta.bike_rebalancing_moves(spark, folder), ["bikeid", "from_station", "to_station", "dropped_at", "picked_at"])
    assert got == sorted(want, key=repr)


def test_longest_idle(spark, folder):
    want = []
    for b, seq in _bike_sequences(folder, ["bikeid", "starttime", "stoptime"]).items():
        best = None
        for prev, nxt in zip(seq, seq[1:]):
            gap = int((nxt["starttime"] - prev["stoptime"]).total_seconds())
            if best is None or gap > best[0] or (gap == best[0] and prev["stoptime"] < best[1]):
                best = (gap, prev["stoptime"])
        want.append((b, len(seq), best[0] if best else None, best[1] if best else None))
    got = rows(ta.bike_longest_idle(spark, folder), ["bikeid", "trips", "max_idle_seconds", "idle_after"])
    assert got == sorted(want, key=repr)


def test_speed_outliers(spark, folder):
    want = []
    for t in trips_of(folder):
        coords = [t[c] for c in ("startstationlatitude", "startstationlongitude", "endstationlatitude", "endstationlongitude")]
        if t["tripduration"] is None or t["tripduration"] <= 0 or None in coords:
            continue
        d = brute.haversine(*coords)
        if d / t["tripduration"] * 3.6 > 40:
            want.append((t["bikeid"], t["starttime"], round(d, 3)))
    got = [(r[0], r[1], round(r[2], 3)) for r in rows(ta.trip_speed_outliers(spark, folder),
                                                      ["bikeid", "starttime", "distance_m"])]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_time_inconsistencies_and_late(spark, folder):
    want_incons, want_late = [], []
    for r in brute.good_trips(folder):
        start, stop, dur = r["starttime"], r["stoptime"], r["tripduration"]
        if start is not None and stop is not None and dur is not None:
            gap = int((stop - start).total_seconds())
            issue = "stop_before_start" if gap < 0 else ("duration_mismatch" if abs(dur - gap) > 120 else None)
            if issue:
                want_incons.append((r["file_name"], r["line_no"], dur, gap, issue))
        if start is not None:
            parts = [p for p in r["file_name"].split("/")[:-1] if len(p) == 6 and p.isdigit()]
            if parts and parts[0] != start.strftime("%Y%m"):
                want_late.append((r["file_name"], r["line_no"], parts[0], start.strftime("%Y%m"), start))
    got = rows(ta.trip_time_inconsistencies(spark, folder), ["file_name", "line_no", "tripduration", "gap_seconds", "issue"])
    assert got == sorted(want_incons, key=repr)
    got = rows(ta.late_trip_records(spark, folder), ["file_name", "line_no", "file_period", "trip_period", "starttime"])
    assert got == sorted(want_late, key=repr)


def test_top_start_stations_and_heavy(spark, folder):
    c = Counter(t["startstationid"] for t in trips_of(folder) if t["startstationid"] is not None)
    total = sum(c.values())
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(i + 1, s, n, n / total) for i, (s, n) in enumerate(ranked)]
    got = sorted(rows(ta.top_start_stations(spark, folder), ["rank", "station_id", "departures", "share"]))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))
    heavy = {r["station_id"]: r["departures_estimate"] for r in ta.approx_heavy_start_stations(spark, folder).collect()}
    for s, n in c.items():
        if n >= 0.01 * total:
            assert abs(heavy[s] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert s not in heavy


def test_fault_classes_and_file_counts(spark, folder):
    recs = brute.trip_records(folder)
    want = sorted(((r["file_name"], r["line_no"], r["fault"], r["field_count"]) for r in recs if not r["good"]), key=repr)
    assert rows(ta.trip_fault_classes(spark, folder), ["file_name", "line_no", "fault", "field_count"]) == want
    lines = brute.table(folder, "trip_lines")
    got = {r["file_name"]: r for r in ta.trip_error_counts_by_file(spark, folder).collect()}
    for f, grp in lines.groupby("file_name"):
        r = got[f]
        assert r["lines"] == len(grp)
        assert r["blank_lines"] == int(((grp["line"] == "") & (grp["line_no"] != 1)).sum())
        sub = [x for x in recs if x["file_name"] == f]
        assert r["good_records"] == sum(x["good"] for x in sub)
        assert r["bad_records"] == sum(not x["good"] for x in sub)
        assert r["lines"] == 1 + r["blank_lines"] + r["good_records"] + r["bad_records"]


def test_headers(spark, folder):
    lines = brute.table(folder, "trip_lines")
    expected = brute.rules.TRIP_FIELDS
    got = {r["file_name"]: (r["header_ok"], r["first_mismatch"]) for r in ingestion.check_trip_headers(spark, folder).collect()}
    for f, grp in lines.groupby("file_name"):
        header = grp.sort_values("line_no").iloc[0]["line"]
        names = ["".join(ch for ch in n.replace('"', "") if not ch.isspace()).lower() for n in header.split(",")]
        first = None
        for i in range(max(len(names), 15)):
            if i >= len(names) or i >= 15 or names[i] != expected[i]:
                first = i + 1
                break
        assert got[f] == (first is None, first)


def test_station_dimension_and_conflicts(spark, folder):
    obs = []
    for t in trips_of(folder):
        for p, side in (("startstation", "s"), ("endstation", "e")):
            if t[p + "id"] is not None:
                obs.append((t[p + "id"], t[p + "name"], t[p + "latitude"], t[p + "longitude"], side))
    by = defaultdict(list)
    for o in obs:
        by[o[0]].append(o)
    want = []
    for s, items in by.items():
        names = Counter(o[1] for o in items if o[1] is not None)
        name = sorted(names.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0] if names else None
        pos = Counter((o[2], o[3]) for o in items if o[2] is not None and o[3] is not None)
        lat, lon = sorted(pos.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if pos else (None, None)
        want.append((s, name, lat, lon, sum(o[4] == "s" for o in items), sum(o[4] == "e" for o in items)))
    got = rows(ta.station_dimension_from_trips(spark, folder),
               ["station_id", "name", "latitude", "longitude", "trips_started", "trips_ended"])
    assert got == sorted(want, key=repr)


def test_flow_rank_matches_power_iteration(spark, small):
    trips = trips_of(small)
    nodes = sorted({t[c] for t in trips for c in ("startstationid", "endstationid") if t[c] is not None})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = defaultdict(float)
    for t in trips:
        if t["startstationid"] is not None and t["endstationid"] is not None:
            w[(t["startstationid"], t["endstationid"])] += 1
    out = defaultdict(float)
    for (u, _), x in w.items():
        out[u] += x
    r = [1.0 / n] * n
    for _ in range(500):
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        new = [0.15 / n + 0.85 * dangling / n] * n
        for (u, v), x in w.items():
            new[idx[v]] += 0.85 * r[idx[u]] * x / out[u]
        r = new
    got = {row["station_id"]: row["score"] for row in network.station_flow_rank(spark, small).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_communities_match_union_find(spark, small):
    trips = trips_of(small)
    nodes = {t[c] for t in trips for c in ("startstationid", "endstationid") if t[c] is not None}
    pair = Counter()
    for t in trips:
        a, b = t["startstationid"], t["endstationid"]
        if a is not None and b is not None and a != b:
            pair[(min(a, b), max(a, b))] += 1
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), c in pair.items():
        if c >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in nodes}
    members = defaultdict(set)
    for v, c in comp.items():
        members[c].add(v)
    want = sorted(((v, min(members[comp[v]]), len(members[comp[v]])) for v in nodes), key=repr)
    got = rows(network.station_communities(spark, small), ["station_id", "community", "size"])
    assert got == want


def test_sample_is_stable_and_bounded(spark, small):
    a = rows(ta.sample_trips_monthly(spark, small), ["month", "bikeid", "starttime", "stoptime"])
    b = rows(ta.sample_trips_monthly(spark, small), ["month", "bikeid", "starttime", "stoptime"])
    assert a == b
    per_month = Counter(t["starttime"].strftime("%Y%m") for t in trips_of(small) if t["starttime"] is not None)
    got = Counter(r[0] for r in a)
    for m, n in per_month.items():
        assert abs(got[m] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_approximations_within_bounds(spark, medium):
    trips = trips_of(medium)
    bikes = defaultdict(set)
    durs = defaultdict(list)
    for t in trips:
        if t["starttime"] is None:
            continue
        m = t["starttime"].strftime("%Y%m")
        if t["bikeid"] is not None:
            bikes[m].add(t["bikeid"])
        if t["tripduration"] is not None:
            durs[m].append(t["tripduration"])
    for r in ridership.approx_distinct_bikes_monthly(spark, medium).collect():
        exact = len(bikes[r["month"]])
        assert abs(r["bikes"] - exact) <= 0.05 * exact
    for r in ta.approx_duration_quantiles_monthly(spark, medium).collect():
        v = sorted(durs[r["month"]])
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n

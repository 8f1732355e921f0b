"""Brute-force results computed in plain Python from the raw tables.

Everything here runs on one machine over the small test tables and follows
the written definitions directly (loops and sorts), so it can check the Spark
jobs without sharing any of their code.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import pandas as pd

from tests import rules

STATION_COLS = ["last_updated", "address", "renting", "returning", "uid", "empty_slots", "free_bikes", "id",
                "latitude", "longitude", "name", "timestamp"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def records(folder: str, name: str) -> list[dict]:
    """Rows of a raw table as plain Python dicts (no dtype coercion)."""
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@lru_cache(maxsize=None)
def _trip_records(folder: str) -> tuple:
    out = []
    for r in records(folder, "trip_lines"):
        if r["line_no"] == 1 or r["line"] == "":
            continue
        good, values, count, fault = rules.parse_trip(r["line"])
        out.append({"line_id": r["line_id"], "file_name": r["file_name"], "line_no": r["line_no"], "line": r["line"],
                    "good": good, "field_count": count, "fault": fault,
                    **dict(zip(rules.TRIP_FIELDS, values or [None] * 15))})
    return tuple(out)


def trip_records(folder: str) -> list[dict]:
    """Every record line with its verdict, values (good only), field count and fault."""
    return list(_trip_records(folder))


def good_trips(folder: str) -> list[dict]:
    return [r for r in _trip_records(folder) if r["good"]]


def distinct_trips(folder: str) -> list[tuple]:
    seen = {}
    for r in good_trips(folder):
        seen[tuple(r[f] for f in rules.TRIP_FIELDS)] = True
    return list(seen)


@lru_cache(maxsize=None)
def station_rows(folder: str) -> pd.DataFrame:
    docs = table(folder, "station_docs")
    out = []
    for d in docs.itertuples(index=False):
        good, rows = rules.parse_station_doc(d.body)
        if not good:
            continue
        for pos, row in enumerate(rows):
            out.append({"doc_id": d.doc_id, "fetched_at": d.fetched_at, "pos": pos, **dict(zip(STATION_COLS, row))})
    return pd.DataFrame(out, columns=["doc_id", "fetched_at", "pos", *STATION_COLS])


def bad_docs(folder: str) -> set[int]:
    docs = table(folder, "station_docs")
    return {d.doc_id for d in docs.itertuples(index=False) if not rules.parse_station_doc(d.body)[0]}


@lru_cache(maxsize=None)
def status_records(folder: str) -> pd.DataFrame:
    lines = table(folder, "status_lines")
    rows = []
    names = ["station_id", "num_bikes_available", "num_docks_available", "is_renting", "is_returning",
             "last_reported", "service_date"]
    for r in lines.itertuples(index=False):
        if r.line == "":
            continue
        good, vals = rules.parse_status(r.line)
        rows.append({"line_id": r.line_id, "file_name": r.file_name, "line_no": r.line_no, "line": r.line,
                     "good": good, **dict(zip(names, vals or [None] * 7))})
    return pd.DataFrame(rows)


def haversine(lat1, lon1, lat2, lon2) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, max(0.0, a))))

"""Brute-force, Spark-free statements of the parsing rules, used as test oracles.

Each function takes one raw record and returns (good, values) following the
written rules of the feeds, character by character, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import json
import re

TRIP_FIELDS = [
    "tripduration", "starttime", "stoptime", "startstationid", "startstationname",
    "startstationlatitude", "startstationlongitude", "endstationid", "endstationname",
    "endstationlatitude", "endstationlongitude", "bikeid", "usertype", "birthyear", "gender",
]
TRIP_TYPES = ["int", "ts", "ts", "int", "str", "dbl", "dbl", "int", "str", "dbl", "dbl", "int", "str", "int", "int"]

_INT = re.compile(r"^[+-]?\d+$")
_DBL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_TRIP_TS = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$")
_STATUS_TS = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$")
_SHORT_DATE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2})$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?$")


def split_csv(line: str) -> list[tuple[str, bool]]:
    """Fields as (text, quoted). Commas outside double quotes separate fields; a
    doubled quote inside quotes is one quote; unquoted text is trimmed."""
    fields: list[tuple[str, bool]] = []
    i, n = 0, len(line)
    while True:
        while i < n and line[i] in " \t":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                i += 1
            fields.append(("".join(buf), True))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append((line[i:j].strip(), False))
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(("", False))
            return fields


def _int32(text: str):
    if not _INT.match(text):
        raise ValueError
    v = int(text)
    if not -2**31 <= v < 2**31:
        raise ValueError
    return v


def _trip_ts(text: str):
    m = _TRIP_TS.match(text)
    if not m:
        raise ValueError
    mo, d, y, h, mi = (int(g) for g in m.groups())
    if h > 23 or mi > 59:
        raise ValueError
    return dt.datetime(2000 + y, mo, d, h, mi)


def parse_trip(line: str):
    """(good, values or None, field_count, first_bad_field)."""
    fields = split_csv(line)
    if len(fields) != 15:
        return False, None, len(fields), "field_count"
    values = []
    first_bad = None
    for name, kind, (text, quoted) in zip(TRIP_FIELDS, TRIP_TYPES, fields):
        if (not quoted and text == "") or text == "NULL":
            values.append(None)
            continue
        try:
            if kind == "int":
                v = _int32(text)
            elif kind == "dbl":
                if not _DBL.match(text):
                    raise ValueError
                v = float(text)
            elif kind == "ts":
                v = _trip_ts(text)
            else:
                v = text
        except ValueError:
            first_bad = first_bad or name
            v = None
        values.append(v)
    if first_bad:
        return False, None, 15, first_bad
    return True, values, 15, None


def _json_int(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
        raise ValueError
    return v


def _json_long(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not -2**63 <= v < 2**63:
        raise ValueError
    return v


def _json_double(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise ValueError
    return float(v)


def _json_str(v):
    if v is None:
        return None
    if not isinstance(v, str):
        raise ValueError
    return v


def _status_ts(v):
    if v is None:
        return None
    if not isinstance(v, str):
        raise ValueError
    m = _STATUS_TS.match(v)
    if not m:
        raise ValueError
    mo, d, y, h, mi, s = (int(g) for g in m.groups()[:6])
    if not 1 <= h <= 12:
        raise ValueError
    h = h % 12 + (12 if m.group(7).upper() == "PM" else 0)
    return dt.datetime(y, mo, d, h, mi, s)


def _short_date(v):
    if v is None:
        return None
    if not isinstance(v, str):
        raise ValueError
    m = _SHORT_DATE.match(v)
    if not m:
        raise ValueError
    mo, d, y = (int(g) for g in m.groups())
    return dt.date(2000 + y, mo, d)


def _loads(text: str):
    """Plain JSON: Python also takes NaN and Infinity, the feeds don't."""
    def refuse(token):
        raise ValueError(token)
    return json.loads(text, parse_constant=refuse)


def parse_status(line: str):
    """(good, [station_id, bikes, docks, renting, returning, last_reported, service_date])."""
    try:
        doc = _loads(line)
    except ValueError:
        return False, None
    if not isinstance(doc, dict):
        return False, None
    try:
        vals = [_json_int(doc.get(k)) for k in
                ("station_id", "num_bikes_available", "num_docks_available", "is_renting", "is_returning")]
        vals.append(_status_ts(doc.get("last_reported")))
        vals.append(_short_date(doc.get("service_date")))
    except (ValueError, TypeError):
        return False, None
    return True, vals


def _iso_ts(v):
    if v is None:
        return None
    if not isinstance(v, str):
        raise ValueError
    m = _ISO.match(v)
    if not m:
        raise ValueError
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7) or ""
    micros = int(frac.ljust(6, "0")) if frac else 0
    t = dt.datetime(y, mo, d, h, mi, s, micros)
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return t


def parse_station_doc(body: str):
    """(good, rows) where rows are the 12 flattened columns per array element."""
    try:
        doc = _loads(body)
    except ValueError:
        return False, None
    if not isinstance(doc, dict):
        return False, None
    arr = doc.get("stations")
    if arr is None:
        return True, []
    if not isinstance(arr, list):
        return False, None
    rows = []
    try:
        for el in arr:
            if el is None:
                rows.append([None] * 12)
                continue
            if not isinstance(el, dict):
                raise ValueError
            extra = el.get("extra")
            if extra is not None and not isinstance(extra, dict):
                raise ValueError
            extra = extra or {}
            lu = _json_long(extra.get("last_updated"))
            rows.append([
                None if lu is None else dt.datetime.fromtimestamp(lu, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
                _json_str(extra.get("address")), _json_int(extra.get("renting")), _json_int(extra.get("returning")),
                _json_str(extra.get("uid")), _json_int(el.get("empty_slots")), _json_int(el.get("free_bikes")),
                _json_str(el.get("id")), _json_double(el.get("latitude")), _json_double(el.get("longitude")),
                _json_str(el.get("name")), _iso_ts(el.get("timestamp")),
            ])
    except (ValueError, TypeError, OverflowError):
        return False, None
    return True, rows

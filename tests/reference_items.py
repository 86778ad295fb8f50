"""A plain-Python statement of how landed bodies become clean readings.

Used only by the tests, as an independent check of the Spark expressions: it
walks each body with the ``json`` module, one item at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MONTHS = {m: i + 1 for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
ISO = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})")
FIELDS = ["mA_DIEMDO", "ngaygio", "gio", "importkwh", "impbt", "impcd", "imptd", "a_A", "a_B", "a_C",
          "v_A", "v_B", "v_C", "v_AD", "v_BD", "v_CD", "pF_A", "pF_B", "pF_C", "aP_A", "aP_B", "aP_C", "aP_T"]
DIRECT = {
    "voltage_AB": "v_AD", "voltage_BC": "v_BD", "voltage_CA": "v_CD",
    "voltage_AN": "v_A", "voltage_BN": "v_B", "voltage_CN": "v_C",
    "current_A": "a_A", "current_B": "a_B", "current_C": "a_C",
    "power_A": "aP_A", "power_B": "aP_B", "power_C": "aP_C", "power_total": "aP_T",
    "energy_kWh": "importkwh", "energy_bt": "impbt", "energy_cd": "impcd", "energy_td": "imptd",
}
MEANS = {
    "voltage_LL_avg": ("v_AD", "v_BD", "v_CD"), "voltage_LN_avg": ("v_A", "v_B", "v_C"),
    "current_avg": ("a_A", "a_B", "a_C"), "power_factor": ("pF_A", "pF_B", "pF_C"),
}


def items(responses):
    """(response_id, position, meter_id, request_day, fetched_at, item) for each landed item."""
    seen = set()
    for r in responses:
        if r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        try:
            obj = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("soLieu"), dict):
            continue
        arr = obj["soLieu"].get("items")
        if not isinstance(arr, list):
            continue
        for pos, item in enumerate(arr):
            yield r["response_id"], pos, r["meter_id"], r["request_day"], r["fetched_at"], item


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMBER.fullmatch(v.strip()):
        x = float(v.strip())
    else:
        return None
    return x if math.isfinite(x) else None


def _stamp(y, mo, d, h, mi, s):
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def iso_time(v):
    if not isinstance(v, str):
        return None
    m = ISO.fullmatch(v)
    return _stamp(*map(int, m.groups())) if m else None


def display_time(v):
    if not isinstance(v, str):
        return None
    parts = v.split()
    if len(parts) != 4:
        return None
    day, mon, year, clock = parts
    c = re.fullmatch(r"(\d{1,2}):(\d{1,2})", clock)
    if mon not in MONTHS or not re.fullmatch(r"\d{1,2}", day) or not re.fullmatch(r"\d{4}", year) or not c:
        return None
    return _stamp(int(year), MONTHS[mon], int(day), int(c.group(1)), int(c.group(2)), 0)


def reading_time(item):
    main = item.get("ngaygio")
    t = iso_time(main)
    if t is not None:
        return t
    if main is None or main == "":
        return None
    return display_time(item.get("gio"))


def mean(a, b, c):
    return None if None in (a, b, c) else (a + b + c) / 3


def normalized(responses):
    """Clean rows keyed by (response_id, position), measures rounded as stored."""
    out = {}
    for rid, pos, meter, _day, fetched, item in items(responses):
        t = reading_time(item)
        if t is None:
            continue
        row = {"meter_id": meter, "timestamp": t, "fetched_at": fetched}
        for m, f in DIRECT.items():
            row[m] = number(item.get(f))
        for m, fs in MEANS.items():
            row[m] = mean(*[number(item.get(f)) for f in fs])
        for m in list(DIRECT) + list(MEANS):
            if row[m] is not None:
                row[m] = round(row[m], 2)
        out[(rid, pos)] = row
    return out

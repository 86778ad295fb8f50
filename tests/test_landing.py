"""Landed bodies are parsed where they are read, once, and only when they are whole."""

import datetime as dt
import json

import pytest

from meterline import entrypoints
from meterline.functions import numbers, times
from meterline.schema import RESPONSE_SCHEMA
from meterline.sources import landing


def _scan(spark, bodies):
    values = {"batch_id": 1, "meter_id": "M1", "request_day": dt.date(2026, 1, 7), "fetched_at": dt.datetime(2026, 1, 10), "http_status": 200, "file_name": "f"}
    rows = [tuple({"response_id": n, "body": body, **values}[f] for f in RESPONSE_SCHEMA.fieldNames()) for n, body in enumerate(bodies)]
    return landing.payload_scan(spark.createDataFrame(rows, RESPONSE_SCHEMA))


def test_text_of_any_kind_after_the_object_gives_no_rows(spark):
    good = json.dumps({"soLieu": {"items": [{"ngaygio": "a"}]}})
    # Deliberately damaged bodies, made up for this test; only the first two are whole.
    after = ["", "\n ", ',"x":1', ',"end":1}', ',{"end":1}]', ",", "]", "}]", ",5", "//x", ',"end":1},{"end":1', "\x00"]
    assert [r.response_id for r in _scan(spark, [good + text for text in after]).orderBy("response_id").collect()] == [0, 1]


def test_no_white_space_or_separator_stops_a_time(spark):
    # Made-up display times with every kind of white space inside and behind each part.
    texts = {}
    for space in numbers.WHITESPACE:
        texts |= {f"1{space}Mar{space}2025{space}1:00": True, f"{space}1 Mar 2025 1:00{space}": True, f"1 Mar 2025 1:{space}00": False}
    rows = spark.createDataFrame([(t, ok) for t, ok in texts.items()], "gio string, ok boolean")
    for row in rows.select("gio", "ok", times.parse_display_time("gio").alias("t")).collect():
        assert row.t == (dt.datetime(2025, 3, 1, 1) if row.ok else None), ascii(row.gio)
    padded = spark.createDataFrame([(f"{space}2.5{space}",) for space in numbers.WHITESPACE], "x string")
    assert {r[0] for r in padded.select(numbers.safe_double("x")).collect()} == {2.5}


@pytest.mark.parametrize("job", ["payload_scan", "load_counts", "normalize_readings"])
def test_bodies_are_parsed_once_before_any_exchange(spark, sf001, job):
    df = getattr(entrypoints, job)(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert sum("FileScan parquet" in line and "body" in line for line in plan.split("\n")) == 1
    below = df._jdf.queryExecution().executedPlan().toString().split("Generate posexplode")[1].split("FileScan")[0]
    assert "Exchange" not in below


def test_load_counts_of_a_few_items(spark):
    requested = spark.createDataFrame([("M1", dt.date(2026, 1, 7)), ("M1", dt.date(2026, 1, 7)), ("M2", dt.date(2026, 1, 7))], "meter_id string, day date")
    day, other = dt.date(2026, 1, 7), dt.date(2026, 1, 8)
    a, b = dt.datetime(2026, 1, 7, 1), dt.datetime(2026, 1, 7, 2)
    items = spark.createDataFrame([("M1", day, a), ("M1", day, a), ("M1", day, b), ("M1", day, None), ("M1", other, a)],
                                  "meter_id string, request_day date, timestamp timestamp_ntz")
    stored = spark.createDataFrame([("M1", b), ("M2", a)], "meter_id string, timestamp timestamp_ntz")
    found = entrypoints.aggregates.load_counts(requested, items, stored).collect()
    assert sorted(map(tuple, found)) == [("M1", day, 4, 3, 1), ("M2", day, 0, 0, 0)]

"""Landed items to clean readings, checked against a plain-Python statement of the rules."""

import datetime as dt
import json
import math

import pytest

from meterline.functions.numbers import round_half_even_exact, round_half_up, safe_double
from meterline.functions.times import reading_time, time_bucket
from meterline.operators import normalize
from meterline.schema import MEASURES
from meterline.sources import landing
from tests import reference_items as ref


def _responses(spark, path):
    return landing.read_responses(spark, f"{path}/api_responses.parquet")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalize_matches_reference(spark, request, which):
    path = request.getfixturevalue(which)
    responses = _responses(spark, path)
    expected = ref.normalized(r.asDict() for r in responses.orderBy("response_id").collect())
    got = {(r["response_id"], r["position"]): r.asDict()
           for r in normalize.normalize_readings(landing.payload_scan(responses)).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        g = got[key]
        assert g["meter_id"] == row["meter_id"] and g["timestamp"] == row["timestamp"], key
        for m in MEASURES:
            a, b = g[m], row[m]
            assert (a is None and b is None) or (a is not None and b is not None and a == b), (key, m, a, b)


def test_payload_scan_text_reads_back(spark, odd):
    responses = _responses(spark, odd)
    rows = responses.orderBy("response_id").collect()
    expected = {(rid, pos): item for rid, pos, *_rest, item in ref.items(r.asDict() for r in rows)}
    got = {(r["response_id"], r["position"]): r.asDict() for r in landing.payload_scan(responses).collect()}
    assert set(got) == set(expected)
    for key, item in expected.items():
        for f in ref.FIELDS:
            v, text = item.get(f), got[key][f]
            if v is None:
                assert text is None, (key, f)
            elif isinstance(v, str):
                assert text == v, (key, f)
            elif isinstance(v, bool):
                assert text == json.dumps(v)
            elif isinstance(v, (int, float)):
                assert math.isclose(float(text), float(v), rel_tol=0, abs_tol=0), (key, f, text, v)
            else:
                assert json.loads(text) == v


def _one(spark, exprs, rows, schema):
    return spark.createDataFrame(rows, schema).select(*exprs).collect()


TIME_CASES = [
    ("2025-03-01T01:00:07", "02 Mar 2025 09:00", dt.datetime(2025, 3, 1, 1, 0, 7)),
    ("2025-3-1T1:0:0", None, dt.datetime(2025, 3, 1, 1, 0, 0)),
    ("2025-03-01T01:00:07.5", "01 Mar 2025 01:00", dt.datetime(2025, 3, 1, 1, 0)),
    ("bad", "1  Mar 2025 1:00", dt.datetime(2025, 3, 1, 1, 0)),
    ("bad", "01 MAR 2025 01:00", None),
    ("bad", "01 March 2025 01:00", None),
    ("bad", "01 Mar 2025 01:00:00", None),
    ("2025-02-30T01:00:00", None, None),
    (None, "01 Mar 2025 01:00", None),
    ("", "01 Mar 2025 01:00", None),
    ("2025-03-01 01:00:00", "01 Mar 2025 02:00", dt.datetime(2025, 3, 1, 2, 0)),
    ("2025-03-01T01:00:00Z", "30 Feb 2025 02:00", None),
    ("2025-03-01T01:00:60", " 01 Mar 2025 23:59 ", dt.datetime(2025, 3, 1, 23, 59)),
    ("12345", "01 Mar 2025 24:00", None),
]


def test_reading_time_cases(spark):
    got = _one(spark, [reading_time("a", "b").alias("t")], [(a, b) for a, b, _ in TIME_CASES],
               "a string, b string")
    assert [r["t"] for r in got] == [c[2] for c in TIME_CASES]


NUMBER_CASES = [
    ("13.5", 13.5), (" 2 ", 2.0), ("1e3", 1000.0), ("-0.5E-1", -0.05), (".5", 0.5), ("5.", 5.0),
    (None, None), ("", None), ("abc", None), ("1,5", None), ("1.5d", None), ("0x1p3", None),
    ("1_000", None), ("NaN", None), ("Infinity", None), ("true", None), ("[]", None), ("1e999", None),
]


def test_safe_double_cases(spark):
    got = _one(spark, [safe_double("a").alias("x")], [(a,) for a, _ in NUMBER_CASES], "a string")
    assert [r["x"] for r in got] == [c[1] for c in NUMBER_CASES]


def test_ingest_rounding_is_exact_half_even(spark):
    values = [0.125, 0.975, 0.985, 1.005, 2.675, -2.345, 1.0049999, 123456.785, None]
    got = _one(spark, [round_half_even_exact("x").alias("r")], [(v,) for v in values], "x double")
    assert [r["r"] for r in got] == [None if v is None else round(v, 2) for v in values]


def test_mean_then_round(spark):
    df = spark.createDataFrame([("1.004", "1.004", "1.014"), ("1", "2", None), ("0", "0", "0")], "a string, b string, c string")
    from meterline.functions.numbers import phase_mean
    got = df.select(round_half_even_exact(phase_mean(safe_double("a"), safe_double("b"), safe_double("c"))).alias("m")).collect()
    assert [r["m"] for r in got] == [1.01, None, 0.0]


def test_non_finite_values_pass_rounding_unchanged(spark):
    values = [float("inf"), float("-inf"), float("nan"), 1e300]
    got = _one(spark, [round_half_even_exact("x").alias("r")], [(v,) for v in values], "x double")
    assert [r["r"] for r in got][:2] == [float("inf"), float("-inf")]
    assert math.isnan(got[2]["r"]) and got[3]["r"] == 1e300


def test_phase_mean_overflow_does_not_stop_the_load(spark):
    from meterline.functions.numbers import phase_mean
    df = spark.createDataFrame([("1e308", "1e308", "1e308"), ("1e308", "-1e308", "3")], "a string, b string, c string")
    got = df.select(round_half_even_exact(phase_mean(safe_double("a"), safe_double("b"), safe_double("c"))).alias("m")).collect()
    assert [r["m"] for r in got] == [float("inf"), 1.0]


def test_output_rounding_is_half_up_on_shortest_text(spark):
    got = _one(spark, [round_half_up("x").alias("r")], [(1.005,), (-2.345,), (0.125,), (2.67,)], "x double")
    assert [r["r"] for r in got] == [1.01, -2.35, 0.13, 2.67]


def test_time_bucket_floors_to_half_hours(spark):
    rows = [(dt.datetime(2025, 3, 1, 10, 29, 59),), (dt.datetime(2025, 3, 1, 10, 30),),
            (dt.datetime(2025, 3, 1, 23, 59, 59, 999999),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r["b"] for r in df.select(time_bucket("t").alias("b")).collect()]
    assert got == [dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10, 30), dt.datetime(2025, 3, 1, 23, 30)]


def test_untimed_items_dropped_but_all_null_kept(spark):
    # Made-up response bodies for the test: one good item with junk measures, one untimed item.
    body = json.dumps({"soLieu": {"items": [
        {"ngaygio": "2025-03-01T00:40:00", "v_A": "abc", "aP_T": None},
        {"ngaygio": None, "gio": "01 Mar 2025 00:50", "v_A": 1},
    ]}})
    responses = spark.createDataFrame(
        [(1, 1, "M1", dt.date(2025, 3, 1), dt.datetime(2025, 3, 2, 6), 200, "f", body)],
        landing.RESPONSE_SCHEMA)
    rows = normalize.normalize_readings(landing.payload_scan(responses)).collect()
    assert len(rows) == 1 and rows[0]["timestamp"] == dt.datetime(2025, 3, 1, 0, 40)
    assert all(rows[0][m] is None for m in MEASURES)

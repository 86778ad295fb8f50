"""Runs that stop half-way, and landed items with unusual dates or shapes."""

import datetime as dt
import json

import pytest

from meterline.operators import gapfill
from meterline.plans import jobs
from meterline.schema import RAW_SCHEMA, RESPONSE_SCHEMA
from meterline.sources import tables
from meterline.sources.landing import payload_scan

NOW = dt.datetime(2026, 1, 10, 7)
DAYS = [dt.date(2026, 1, d) for d in (7, 8, 9)]


def _item(time, meter="M1", power="5"):
    return {"mA_DIEMDO": meter, "ngaygio": time, "aP_T": power}


def _responses(spark, bodies):
    """Made-up responses: ``(meter, day, body)``."""
    rows = []
    for n, (meter, day, body) in enumerate(bodies):
        values = {"response_id": n, "batch_id": 1, "meter_id": meter, "request_day": day, "fetched_at": NOW, "http_status": 200,
                  "file_name": "f", "body": body}
        rows.append(tuple(values[f] for f in RESPONSE_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _body(*items):
    return json.dumps({"soLieu": {"items": list(items)}})


def _new_tables(spark, folder):
    tables.init_raw_table(spark.createDataFrame([], RAW_SCHEMA), f"{folder}/raw")
    tables.init_final_table(spark, f"{folder}/final")
    return f"{folder}/raw", f"{folder}/final"


def _state(spark, raw, final):
    read = [tables.read_raw(spark, raw).select("meter_id", "timestamp", "power_total"),
            tables.read_final(spark, final).select("meter_id", "timestamp", "power_total", "Is_Interpolated")]
    return [sorted(map(tuple, t.collect())) for t in read]


@pytest.mark.parametrize("stop_at", ["write_raw", "log_cursors", "rebuild_days"])
def test_next_run_finishes_what_a_stopped_run_began(spark, tmp_dir, monkeypatch, stop_at):
    landed = _responses(spark, [("M1", d, _body(_item(f"{d}T00:00:05"), _item(f"{d}T01:10:00"))) for d in DAYS])
    meters = spark.createDataFrame([("M1",)], "meter_id string")

    def run(raw, final):
        jobs.incremental_run(spark, landed, meters, raw, final, DAYS[-1], NOW, start=DAYS[0])

    whole = _new_tables(spark, f"{tmp_dir}/whole")
    run(*whole)
    stopped = _new_tables(spark, f"{tmp_dir}/stopped")
    with monkeypatch.context() as patch:
        def stop(*args, **kwargs):
            raise KeyboardInterrupt
        patch.setattr(jobs if stop_at == "rebuild_days" else tables, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            run(*stopped)
    run(*stopped)
    assert _state(spark, *stopped) == _state(spark, *whole)
    assert len(_state(spark, *whole)[0]) == 6


def test_no_single_date_stops_a_load(spark, tmp_dir):
    times = ["0000-01-01T00:00:00", "0001-01-01T00:00:00", "9999-12-31T00:00:00", "2026-01-07T00:00:00"]
    landed = _responses(spark, [("M1", DAYS[0], _body(*map(_item, times)))])
    raw, final = _new_tables(spark, tmp_dir)
    repairs = spark.createDataFrame([(" m1 ", DAYS[0])], "meter_id string, day date")
    left = jobs.repair_days(spark, repairs, landed, raw, final, NOW).collect()
    stored = tables.read_raw(spark, raw).selectExpr("cast(timestamp AS string) AS t").collect()
    assert left == []
    assert sorted(r.t[:4] for r in stored) == ["0001", "2026", "9999"]


def test_elements_that_are_no_objects_are_rows_without_fields(spark):
    # Deliberately odd bodies, made up for this test.
    bodies = [_body(_item("a"), 5, _item("b"), None, "x"), "{'soLieu':{'items':[{}]}}", '{"soLieu":{"items":[{"ngaygio":"a"}', _body()]
    rows = payload_scan(_responses(spark, [("M1", DAYS[0], b) for b in bodies])).orderBy("response_id", "position").collect()
    assert [(r.response_id, r.position, r.ngaygio) for r in rows] == [(0, 0, "a"), (0, 1, None), (0, 2, "b"), (0, 3, None), (0, 4, None)]


def test_bodies_with_text_after_their_object_give_no_rows(spark):
    # Deliberately damaged bodies, made up for this test; only the first is whole.
    good = _body(_item("a"))
    bodies = [f" {good}\n", f"{good} x", good + "}", good + "]", f"{good},{good}", f"{good}{good}", f"[{good}]"]
    rows = payload_scan(_responses(spark, [("M1", DAYS[0], b) for b in bodies])).collect()
    assert [(r.response_id, r.position, r.ngaygio) for r in rows] == [(0, 0, "a")]


@pytest.mark.parametrize("start", ["00:00", "00:30", "10:00"])
def test_range_refresh_equals_the_range_operator(spark, tmp_dir, start):
    times = ["2026-01-06 22:00:00", "2026-01-07 00:10:00", "2026-01-07 09:10:00", "2026-01-07 12:40:00"]
    readings = [{"id": n, "meter_id": "M1", "timestamp": dt.datetime.fromisoformat(t), "created_at": NOW, "power_total": float(n)} for n, t in enumerate(times)]
    raw = spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMA.fieldNames()) for r in readings], RAW_SCHEMA)
    _, final = _new_tables(spark, tmp_dir)
    begin, end = f"2026-01-07 {start}:00", "2026-01-08 00:00:00"
    found = jobs.refresh_range(spark, raw, final, begin, end, NOW).collect()
    assert found and sorted(found, key=lambda r: r.timestamp) == gapfill.regularize_range(raw, begin, end, NOW).orderBy("timestamp").collect()


@pytest.mark.parametrize("lookback_days", [0, 1])
def test_only_a_look_back_loads_late_readings_of_the_day_before(spark, tmp_dir, lookback_days):
    raw, final = _new_tables(spark, tmp_dir)
    meters = spark.createDataFrame([("M1",)], "meter_id string")
    early = [("M1", d, _body(_item(f"{d}T00:00:05"))) for d in DAYS[:2]]
    late = [("M1", d, _body(_item(f"{d}T05:00:05"))) for d in DAYS]
    jobs.incremental_run(spark, _responses(spark, early), meters, raw, final, DAYS[1], NOW, DAYS[0], lookback_days)
    counts = jobs.incremental_run(spark, _responses(spark, early + late), meters, raw, final, DAYS[2], NOW, DAYS[0], lookback_days)
    assert sorted(r.day for r in counts.collect()) == DAYS[1 - lookback_days:]
    assert len(_state(spark, raw, final)[0]) == 4 + lookback_days


def test_refreshing_yesterday_replaces_that_day_only(spark, tmp_dir):
    times = [f"{d} {h}:10:00" for d in DAYS for h in ("03", "04")]
    rows = [{"id": n, "meter_id": "M1", "timestamp": dt.datetime.fromisoformat(t), "created_at": NOW, "power_total": float(n)} for n, t in enumerate(times)]
    readings = spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)
    _, final = _new_tables(spark, tmp_dir)
    before = NOW - dt.timedelta(days=1)
    jobs.backfill_final(spark, readings.where("id != 3"), final, before)
    jobs.refresh_yesterday(spark, readings, final, DAYS[2], NOW)
    found = tables.read_final(spark, final).collect()
    assert {(r.day, r.created_at) for r in found} == {(DAYS[0], before), (DAYS[1], NOW), (DAYS[2], before)}
    assert [r.power_total for r in found if r.timestamp == dt.datetime(2026, 1, 8, 4)] == [3.0]

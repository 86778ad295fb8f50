"""Replaying the daily schedule: each response is parsed once, and each run sees only what had landed by then."""

import datetime as dt
import json

import pytest

from meterline.plans import jobs
from meterline.schema import RAW_SCHEMA, RESPONSE_SCHEMA
from meterline.sources import tables

DAYS = [dt.date(2026, 1, d) for d in (5, 6, 7)]


def _landing(spark):
    """Made-up responses: each run fetches its own day, and again the day before with one reading more and another value."""
    rows = []
    for n, today in enumerate(DAYS):
        for day in DAYS[max(0, n - 1):n + 1]:
            hours = range(3 if day == today else 4)
            items = [{"ngaygio": f"{day}T{h:02}:00:05", "aP_T": f"{n}.{h}"} for h in hours] + [{"ngaygio": "junk"}]
            values = {"response_id": len(rows), "batch_id": n, "meter_id": "M1", "request_day": day, "http_status": 200, "file_name": "f",
                      "fetched_at": dt.datetime.combine(today, dt.time(6)), "body": json.dumps({"soLieu": {"items": items}})}
            rows.append(tuple(values[f] for f in RESPONSE_SCHEMA.fieldNames()))
    # A file delivered twice repeats the whole row.
    return spark.createDataFrame([*rows, rows[0]], RESPONSE_SCHEMA)


def _new_tables(spark, folder):
    tables.init_raw_table(spark.createDataFrame([], RAW_SCHEMA), f"{folder}/raw")
    tables.init_final_table(spark, f"{folder}/final")
    return f"{folder}/raw", f"{folder}/final"


@pytest.fixture()
def meters(spark):
    return spark.createDataFrame([("M1",)], "meter_id string")


def test_the_replay_parses_the_landing_once_and_leaves_what_single_runs_leave(spark, tmp_dir, meters, monkeypatch):
    landed = _landing(spark)
    raw, final = _new_tables(spark, f"{tmp_dir}/single")
    for n, today in enumerate(DAYS):
        jobs.incremental_run(spark, landed.where(f"batch_id <= {n}"), meters, raw, final, today, dt.datetime.combine(today, dt.time(6)), start=DAYS[0])
    replayed = _new_tables(spark, f"{tmp_dir}/replay")
    scans, scan = [], jobs.payload_scan
    monkeypatch.setattr(jobs, "payload_scan", lambda responses: scans.append(1) or scan(responses))
    report = jobs.scheduled_runs_replay(spark, landed, meters, *replayed, start=DAYS[0])
    assert len(scans) == 1
    # The first value of each reading stays, and the last day has not been fetched again.
    assert sorted(map(tuple, report.collect())) == [("M1", DAYS[0], 4, 7, 3), ("M1", DAYS[1], 4, 7, 3), ("M1", DAYS[2], 3, 5, 2)]
    for read, one, other in ((tables.read_raw, raw, replayed[0]), (tables.read_final, final, replayed[1])):
        want, got = (sorted(map(str, read(spark, path).drop("id").collect())) for path in (one, other))
        assert got == want


def test_reading_some_days_lists_no_other_folder(spark, tmp_dir, meters):
    raw, final = _new_tables(spark, tmp_dir)
    jobs.scheduled_runs_replay(spark, _landing(spark), meters, raw, final, start=DAYS[0])
    for read, path in ((tables.read_raw, raw), (tables.read_final, final)):
        some = read(spark, path, [str(DAYS[1]), "2020-01-01"])
        assert some.columns == read(spark, path).columns
        assert {r.day for r in some.select("day").collect()} == {DAYS[1]}
        assert all(f"day={DAYS[1]}" in f for f in some.inputFiles())
        assert read(spark, path, ["2020-01-01"]).count() == 0

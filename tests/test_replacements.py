"""Days of the final table survive a stop at any step, and rebuilds read only what they need."""

import datetime as dt
import shutil
from pathlib import Path

import pytest

from meterline.operators import gapfill
from meterline.plans import jobs
from meterline.schema import RAW_SCHEMA
from meterline.sources import tables

NOW = dt.datetime(2026, 1, 10, 7)


def _raw(spark, readings):
    """Made-up readings: ``(meter, time)``, with their number as power."""
    rows = [{"id": n, "meter_id": m, "timestamp": dt.datetime.fromisoformat(t), "created_at": NOW, "power_total": float(n)} for n, (m, t) in enumerate(readings)]
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)


def _content(df):
    return sorted((r.meter_id, r.timestamp, r.power_total, r.Is_Interpolated) for r in df.collect())


def _tables(spark, folder, readings):
    raw = _raw(spark, readings)
    tables.init_raw_table(raw, f"{folder}/raw")
    jobs.backfill_final(spark, raw, f"{folder}/final", NOW)
    return f"{folder}/raw", f"{folder}/final"


@pytest.mark.parametrize("stop_at", ["before the entry is applied", "between deleting and moving a day", "before the entry is removed"])
def test_the_next_replacement_restores_all_meters_of_a_stopped_one(spark, tmp_dir, monkeypatch, stop_at):
    raw, final = _tables(spark, tmp_dir, [("A", "2026-01-05 00:40"), ("B", "2026-01-05 00:10"), ("B", "2026-01-06 01:10"), ("A", "2026-01-07 00:10")])
    whole = _content(tables.read_final(spark, final))
    pairs = spark.createDataFrame([("A", dt.date(2026, 1, 5))], "meter_id string, day date")
    write_final = tables.write_final

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    def lose_the_day(rows, path, **options):
        if path != final:
            return write_final(rows, path, **options)
        # What an overwrite does first; the folder was made by this test.
        shutil.rmtree(f"{final}/day=2026-01-05")
        stop()

    with monkeypatch.context() as patch:
        if stop_at.startswith("between"):
            patch.setattr(tables, "write_final", lose_the_day)
        else:
            patch.setattr(tables, "_apply_replacement" if "applied" in stop_at else "_remove_own_scratch", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.rebuild_days(spark, raw, final, pairs, NOW)
    later = spark.createDataFrame([("A", dt.date(2026, 1, 7))], "meter_id string, day date")
    for _ in range(2):
        jobs.rebuild_days(spark, raw, final, later, NOW)
        assert _content(tables.read_final(spark, final)) == whole


def test_a_late_reading_reads_its_day_the_next_and_the_one_before(spark, tmp_dir):
    readings = [("A", "2025-01-05 00:40"), ("B", "2025-01-06 00:10"), ("A", "2025-01-08 01:10"), ("B", "2025-06-01 01:10"), ("A", "2026-01-07 00:10")]
    raw, final = _tables(spark, tmp_dir, readings)
    late = _raw(spark, [*readings, ("A", "2025-01-07 12:10")]).where("id = 5")
    tables.append_raw(late, raw)
    expected = _content(gapfill.regularize_daily(tables.read_raw(spark, raw), NOW))
    for day in ("2025-01-06", "2025-06-01", "2026-01-07"):
        # A reader that opens any other day fails.
        for file in Path(f"{raw}/day={day}").glob("*.parquet"):
            file.write_bytes(b"not a table, for this test")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    scope = jobs.rebuild_scope(late, tables.stored_days(spark, raw))
    jobs.rebuild_days(spark, raw, final, scope, NOW)
    assert {(r.day.isoformat(), r.reason) for r in scope.collect()} == {("2025-01-07", "inserted"), ("2025-01-08", "next")}
    assert _content(tables.read_final(spark, final)) == expected


def test_a_history_merge_that_stopped_half_way_is_completed(spark, tmp_dir, monkeypatch):
    raw, final = _tables(spark, tmp_dir, [("A", "2026-01-09 00:40")])
    legacy = _raw(spark, [("A", f"2026-01-0{d} 10:00") for d in range(1, 9)])
    meters = spark.createDataFrame([("A", 1.0)], "meter_id string, multiplier double")
    write_raw = tables.write_raw

    def half(rows, path, mode="append"):
        write_raw(rows.where("day(timestamp) % 2 = 0"), path, mode)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_raw", half)
        with pytest.raises(KeyboardInterrupt):
            jobs.legacy_merge(spark, legacy, meters, raw, final, NOW)
    assert jobs.legacy_merge(spark, legacy, meters, raw, final, NOW).count() == 4
    stored = tables.read_raw(spark, raw)
    assert stored.count() == 9 and stored.select("id").distinct().count() == 9
    assert _content(tables.read_final(spark, final)) == _content(gapfill.regularize_daily(stored, NOW))

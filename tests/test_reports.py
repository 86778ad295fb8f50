"""Reports and recovery jobs on small tables, and the load profile against the regular series."""

import datetime as dt

from pyspark.sql import functions as F

from meterline import entrypoints
from meterline.operators import gapfill, reports
from meterline.plans import jobs
from meterline.schema import MEASURES, RAW_SCHEMA
from meterline.sources import tables

NOW = dt.datetime(2026, 1, 10, 7)


def _raw(spark, *readings):
    """Made-up readings: ``(meter, time, {measure: value})``."""
    rows = [{"id": n, "meter_id": m, "timestamp": dt.datetime.fromisoformat(t), "created_at": NOW, **values}
            for n, (m, t, values) in enumerate(readings, 1)]
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)


def _series(df):
    return sorted(map(tuple, df.select("meter_id", "timestamp", *MEASURES, "Is_Interpolated").collect()), key=str)


def test_load_profile_equals_the_profile_of_the_regular_series(spark, sf001):
    series = (entrypoints.regularize_daily(spark, sf001)
              .where(~F.col("Is_Interpolated") & F.col("power_total").isNotNull())
              .selectExpr("meter_id", "weekday(timestamp) + 1 AS weekday",
                          "hour(timestamp) * 2 + int(minute(timestamp) / 30) AS half_hour", "timestamp", "power_total")
              .toPandas())
    keys = ["meter_id", "weekday", "half_hour"]
    ordered = series.sort_values(["power_total", "timestamp"], ascending=[False, True])
    expected = series.groupby(keys).power_total.agg(["size", "mean", "max"]).join(
        ordered.groupby(keys).timestamp.first())
    got = entrypoints.load_profile(spark, sf001).toPandas().set_index(keys).sort_index()
    assert len(got) == len(expected) > 0
    assert (got.n_slots == expected["size"]).all() and (got.peak_power == expected["max"]).all()
    assert (got.peak_at == expected.timestamp).all() and (abs(got.mean_power - expected["mean"]) < 1e-6).all()


def test_missed_corrections_compare_the_kept_with_the_latest_value(spark):
    raw = _raw(spark, ("A", "2026-01-05 00:00:01", {"power_total": 1.0, "energy_kWh": 5.0}))
    deliveries = [  # response, key, power, energy
        (1, "A", 1.0, 5.0), (2, "A", 2.0, 6.0), (3, "A", None, 5.0),
        (1, "B", None, 7.0), (2, "B", 4.0, 7.0), (4, "C", 9.0, 9.0)]
    rows = spark.createDataFrame(
        [(r, 0, NOW, m, dt.datetime(2026, 1, 5, 0, 0, 1), p, e) for r, m, p, e in deliveries],
        "response_id long, position int, fetched_at timestamp_ntz, meter_id string, timestamp timestamp_ntz, power_total double, energy_kWh double")
    others = [F.lit(None).cast("double").alias(m) for m in MEASURES if m not in rows.columns]
    got = reports.missed_corrections(rows.select("*", *others), raw).drop("timestamp").collect()
    assert sorted(map(tuple, got)) == [("A", "power_total", 1.0, 2.0, 2), ("B", "power_total", None, 4.0, 2)]


def test_older_history_is_added_once_before_each_meters_first_day(spark, tmp_dir):
    raw = _raw(spark, ("A", "2026-01-05 00:40:00", {"energy_kWh": 3.0}))
    legacy = _raw(spark,
                  ("A", "2026-01-03 10:00:00", {"energy_kWh": 8.0, "power_total": 2.675}),
                  ("A", "2026-01-03 10:00:00", {"energy_kWh": 9.0}),
                  ("A", "2026-01-05 00:10:00", {"energy_kWh": 9.0}),
                  ("B", "2026-01-06 10:00:00", {"energy_kWh": 9.0}))
    meters = spark.createDataFrame([("A", 4.0), ("B", 0.0)], "meter_id string, multiplier double")
    raw_path, final_path = f"{tmp_dir}/raw", f"{tmp_dir}/final"
    tables.init_raw_table(raw, raw_path)
    jobs.backfill_final(spark, raw, final_path, NOW)
    added = jobs.legacy_merge(spark, legacy, meters, raw_path, final_path, NOW)
    assert sorted((r.meter_id, r.timestamp.day, r.energy_kWh, r.power_total) for r in added.collect()) \
        == [("A", 3, 2.0, 2.67), ("B", 6, None, None)]
    stored = tables.read_raw(spark, raw_path)
    assert _series(tables.read_final(spark, final_path)) == _series(gapfill.regularize_daily(stored, NOW))
    assert jobs.legacy_merge(spark, legacy, meters, raw_path, final_path, NOW).count() == 0
    assert tables.read_raw(spark, raw_path).count() == 3


def test_a_stopped_run_is_finished_without_touching_days_up_to_date(spark, tmp_dir):
    raw = _raw(spark,
               ("A", "2026-01-05 00:10:00", {"power_total": 1.0}), ("A", "2026-01-06 00:40:00", {"power_total": 2.0}),
               ("B", "2026-01-05 00:10:00", {"power_total": 1.0}),
               ("A", "2026-01-05 01:10:00", {"power_total": 3.0}))
    final_path = f"{tmp_dir}/final"
    before, later = NOW - dt.timedelta(days=1), NOW
    jobs.backfill_final(spark, raw.where("id < 4"), final_path, before)
    behind = jobs.finish_stopped_run(spark, raw, final_path, later).collect()
    # The 5th gains slots 00:30 and 01:00; the 6th is filled from the new reading at its first slot.
    assert sorted((r.meter_id, r.day.day, r.n_slots, r.n_new, r.n_changed) for r in behind) == [("A", 5, 3, 2, 0), ("A", 6, 2, 0, 1)]
    final = tables.read_final(spark, final_path)
    assert _series(final) == _series(gapfill.regularize_daily(raw, later))
    assert {(r.meter_id, r.created_at) for r in final.collect()} == {("A", later), ("B", before)}
    assert jobs.finish_stopped_run(spark, raw, final_path, later).count() == 0

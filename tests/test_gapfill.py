"""The regular 30-minute series on hand-worked readings, and against a brute force."""

import datetime as dt

import pytest

from meterline.operators import gapfill, joins
from meterline.schema import MEASURES, RAW_SCHEMA

NOW = dt.datetime(2026, 1, 10, 7)


def T(s):
    return dt.datetime.fromisoformat(s)


def raw_rows(spark, rows, meter="M1"):
    """Raw rows from (time, power_total, energy_kWh); other measures null."""
    data = []
    for i, (t, p, e) in enumerate(rows, start=1):
        values = {m: None for m in MEASURES}
        values["power_total"], values["energy_kWh"] = p, e
        data.append((i, meter, *[values[m] for m in MEASURES], T(t), NOW))
    return spark.createDataFrame(data, RAW_SCHEMA)


CASE = [
    ("2025-03-01 00:40", 10.0, 100.0),
    ("2025-03-01 00:55", 11.0, 101.0),
    ("2025-03-01 01:30", None, 103.0),
    ("2025-03-01 02:35", 14.0, None),
    ("2025-03-03 00:30", 20.0, 200.0),
]

EXPECTED_DAILY = [
    ("2025-03-01 00:00", None, None, True),
    ("2025-03-01 00:30", 10.0, 100.0, False),
    ("2025-03-01 01:00", 11.0, 101.0, True),
    ("2025-03-01 01:30", 11.0, 103.0, False),
    ("2025-03-01 02:00", None, 103.0, True),
    ("2025-03-01 02:30", 14.0, 103.0, False),
    ("2025-03-03 00:00", 14.0, None, True),
    ("2025-03-03 00:30", 20.0, 200.0, False),
]


def _rows(df):
    return [(r["timestamp"], r["power_total"], r["energy_kWh"], r["Is_Interpolated"])
            for r in df.orderBy("meter_id", "timestamp").collect()]


def test_daily_hand_worked(spark):
    out = gapfill.regularize_daily(raw_rows(spark, CASE), NOW)
    assert _rows(out) == [(T(t), p, e, f) for t, p, e, f in EXPECTED_DAILY]


def test_range_over_three_days(spark):
    raw = raw_rows(spark, CASE)
    out = gapfill.regularize_range(raw, T("2025-03-01"), T("2025-03-04"), NOW).collect()
    assert len(out) == 98 and sum(r["Is_Interpolated"] for r in out) == 94


def test_range_needs_seed_from_before_start(spark):
    raw = raw_rows(spark, CASE)
    out = gapfill.regularize_range(raw, T("2025-03-03"), T("2025-03-04"), NOW)
    assert _rows(out) == [(T(t), p, e, f) for t, p, e, f in EXPECTED_DAILY[-2:]]


def test_empty_range_gives_nothing(spark):
    raw = raw_rows(spark, CASE)
    assert gapfill.regularize_range(raw, T("2025-03-02"), T("2025-03-03"), NOW).count() == 0


def test_unaligned_start_is_rejected(spark):
    with pytest.raises(ValueError):
        gapfill.regularize_range(raw_rows(spark, CASE), T("2025-03-01 00:10"), T("2025-03-02"), NOW)


def test_late_reading_changes_two_days(spark):
    raw = raw_rows(spark, CASE + [("2025-03-01 23:00", 15.0, 150.0)])
    rows = gapfill.regularize_daily(raw, NOW).collect()
    first_day = [r for r in rows if r["timestamp"].date() == dt.date(2025, 3, 1)]
    assert len(first_day) == 47
    third = {r["timestamp"]: r for r in rows}[T("2025-03-03 00:00")]
    assert (third["power_total"], third["energy_kWh"]) == (15.0, 150.0)


def test_days_subset_with_seeds_equals_full(spark):
    raw = raw_rows(spark, CASE + [("2025-03-01 23:00", 15.0, 150.0)])
    full = _rows(gapfill.regularize_daily(raw, NOW).where("timestamp >= '2025-03-03'"))
    seeds = gapfill.latest_rows_before(raw, T("2025-03-03"))
    days = spark.createDataFrame([("M1", dt.date(2025, 3, 3))], "meter_id string, day date")
    part = gapfill.regularize_daily(raw.where("timestamp >= '2025-03-03'"), NOW, days=days, seeds=seeds)
    assert _rows(part) == full


def test_meters_do_not_affect_each_other(spark):
    a = raw_rows(spark, CASE, "A")
    b = raw_rows(spark, [("2025-03-01 00:05", 1.0, 1.0), ("2025-03-03 00:10", 2.0, 2.0)], "B")
    both = gapfill.regularize_daily(a.unionByName(b), NOW)
    alone = gapfill.regularize_daily(a, NOW)
    assert _rows(both.where("meter_id = 'A'")) == _rows(alone)


def _brute_force(rows):
    """Slots and fills computed one slot at a time from the rule text."""
    by_day = {}
    for r in rows:
        by_day.setdefault((r["meter_id"], r["timestamp"].date()), []).append(r)
    out = {}
    for (meter, day), day_rows in by_day.items():
        last = max(r["timestamp"] for r in day_rows)
        slot = dt.datetime.combine(day, dt.time())
        history = sorted((r for r in rows if r["meter_id"] == meter), key=lambda r: r["timestamp"])
        while slot <= last:
            bucket = [r for r in day_rows if slot <= r["timestamp"] < slot + dt.timedelta(minutes=30)]
            winner = min(bucket, key=lambda r: r["timestamp"]) if bucket else None
            before = [r for r in history if r["timestamp"] < slot]
            prev = before[-1] if before else None
            out[(meter, slot)] = (winner["id"] if winner else None, prev["id"] if prev else None)
            slot += dt.timedelta(minutes=30)
    return out


def test_slots_match_brute_force_on_real_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    meters = [r[0] for r in raw.select("meter_id").distinct().orderBy("meter_id").limit(4).collect()]
    raw = raw.where(raw.meter_id.isin(meters))
    expected = _brute_force([r.asDict() for r in raw.collect()])
    slots = gapfill.daily_slots(raw).select("meter_id", "slot", "winner.id", "prev.id").collect()
    got = {(r[0], r[1]): (r[2], r[3]) for r in slots}
    assert got == expected


def test_general_asof_matches_bucket_method(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    grid = gapfill.daily_grid(raw)
    general = joins.asof_previous(grid, raw, "slot", "timestamp", ["id"]).select("meter_id", "slot", "prev_id")
    bucket = gapfill.daily_slots(raw).select("meter_id", "slot", "prev.id")
    assert general.exceptAll(bucket).count() == 0 and bucket.exceptAll(general).count() == 0


@pytest.mark.parametrize("period_days", [1, 28, 366])
def test_general_asof_at_unaligned_instants_matches_brute_force(spark, sf001, period_days):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    meters = [r[0] for r in raw.select("meter_id").distinct().orderBy("meter_id").limit(3).collect()]
    raw = raw.where(raw.meter_id.isin(meters))
    readings = sorted((r["meter_id"], r["timestamp"], r["id"]) for r in raw.collect())
    # Probe instants: each reading's own time (a match must be strictly earlier),
    # one second and seventeen minutes after it, one before all history, one
    # far after it, and one for a meter without readings.
    probes = {(m, t + d) for m, t, _ in readings for d in (dt.timedelta(0), dt.timedelta(seconds=1),
                                                             dt.timedelta(minutes=17))}
    probes |= {(m, T("2000-01-01 00:00")) for m in meters} | {(m, T("2030-06-01 12:34:56")) for m in meters}
    probes.add(("NO-SUCH-METER", T("2025-12-01 00:00")))
    left = spark.createDataFrame(sorted(probes), "meter_id string, at timestamp_ntz")
    got = {(r[0], r[1]): r[2] for r in joins.asof_previous(left, raw, "at", "timestamp", ["id"],
                                                           period_days=period_days).collect()}
    expected = {}
    for m, at in probes:
        before = [(t, i) for mm, t, i in readings if mm == m and t < at]
        expected[(m, at)] = max(before)[1] if before else None
    assert got == expected


def test_coverage_and_gap_runs_agree_with_series(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    series = gapfill.regularize_daily(raw, NOW).collect()
    flagged = sum(r["Is_Interpolated"] for r in series)
    cov = gapfill.fill_coverage_daily(raw).collect()
    assert sum(r["n_slots"] for r in cov) == len(series)
    assert sum(r["n_filled"] for r in cov) == flagged
    runs = gapfill.gap_runs(raw).collect()
    assert sum(r["n_slots"] for r in runs) == flagged
    assert all(r["gap_start"].date() == r["gap_end"].date() for r in runs)

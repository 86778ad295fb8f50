"""Properties of the regular series on generated readings (hypothesis).

Readings are generated for up to three meters over four days, at minute and
second resolution, with null measures mixed in; the series must match a
slot-by-slot brute force, have unique keys 30 minutes apart, not depend on how
the input is partitioned, and treat meters independently.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.operators import gapfill
from meterline.schema import MEASURES, RAW_SCHEMA
from tests.test_gapfill import _brute_force

NOW = dt.datetime(2026, 1, 10, 7)
BASE = dt.datetime(2025, 3, 1)

reading = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(min_value=0, max_value=4 * 24 * 3600 - 1),      # seconds after BASE
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
)
readings = st.lists(reading, min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _raw(spark, rows):
    data = []
    for i, (meter, offset, power) in enumerate(rows, start=1):
        values = {m: None for m in MEASURES}
        values["power_total"] = power
        data.append((i, meter, *[values[m] for m in MEASURES], BASE + dt.timedelta(seconds=offset), NOW))
    return spark.createDataFrame(data, RAW_SCHEMA)


def _series(df):
    return sorted((r["meter_id"], r["timestamp"], r["power_total"], r["Is_Interpolated"]) for r in df.collect())


@SETTINGS
@given(rows=readings)
def test_slots_match_brute_force(spark, rows):
    raw = _raw(spark, rows)
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           gapfill.daily_slots(raw).select("meter_id", "slot", "winner.id", "prev.id").collect()}
    assert got == _brute_force([r.asDict() for r in raw.collect()])


@SETTINGS
@given(rows=readings, parts=st.integers(min_value=1, max_value=7))
def test_series_keys_and_partitioning(spark, rows, parts):
    raw = _raw(spark, rows)
    series = _series(gapfill.regularize_daily(raw, NOW))
    keys = [(m, t) for m, t, _, _ in series]
    assert len(keys) == len(set(keys))
    assert all(t.minute % 30 == 0 and t.second == 0 for _, t in keys)
    assert series == _series(gapfill.regularize_daily(raw.repartition(parts), NOW))


@SETTINGS
@given(rows=readings)
def test_meters_are_independent(spark, rows):
    raw = _raw(spark, rows)
    together = _series(gapfill.regularize_daily(raw, NOW))
    apart = []
    for meter in sorted({m for m, _, _ in rows}):
        apart += _series(gapfill.regularize_daily(raw.where(raw.meter_id == meter), NOW))
    assert together == sorted(apart)

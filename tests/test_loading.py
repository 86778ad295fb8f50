"""Loading, planning, range replacement and reruns on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from meterline.operators import gapfill, loading
from meterline.plans import jobs, resume
from meterline.schema import MEASURES, RAW_SCHEMA
from meterline.sources import tables

NOW = dt.datetime(2026, 1, 10, 7)


def T(s):
    return dt.datetime.fromisoformat(s)


def reading(meter, t, p, rid=1, pos=0, fetched="2025-03-02 06:00"):
    values = {m: None for m in MEASURES}
    values["power_total"] = p
    return (meter, T(t), *[values[m] for m in MEASURES], rid, pos, T(fetched))


BATCH_SCHEMA = ", ".join(["meter_id string", "timestamp timestamp_ntz"]
                         + [f"{m} double" for m in MEASURES]
                         + ["response_id bigint", "position int", "fetched_at timestamp_ntz"])


def raw_table(spark, path, rows):
    data = []
    for i, (meter, t, p) in enumerate(rows, start=1):
        values = {m: None for m in MEASURES}
        values["power_total"] = p
        data.append((i, meter, *[values[m] for m in MEASURES], T(t), NOW))
    tables.init_raw_table(spark.createDataFrame(data, RAW_SCHEMA), path)


def test_first_write_wins_and_replay_inserts_nothing(spark, tmp_dir):
    raw_path = f"{tmp_dir}/raw"
    raw_table(spark, raw_path, [("M1", "2025-03-01 10:00", 1.0)])
    batch = spark.createDataFrame([
        reading("M1", "2025-03-01 10:00", 9.0, rid=1, pos=0),
        reading("M1", "2025-03-01 10:30", 2.0, rid=1, pos=1),
        reading("M1", "2025-03-01 10:30", 3.0, rid=2, pos=0),
    ], BATCH_SCHEMA)
    appended = jobs.load_batch(spark, batch, raw_path, f"{tmp_dir}/w1", NOW)
    assert appended.count() == 1
    stored = {(r["timestamp"], r["power_total"]) for r in tables.read_raw(spark, raw_path).collect()}
    assert stored == {(T("2025-03-01 10:00"), 1.0), (T("2025-03-01 10:30"), 2.0)}
    again = jobs.load_batch(spark, batch, raw_path, f"{tmp_dir}/w2", NOW)
    assert again.count() == 0
    ids = [r["id"] for r in tables.read_raw(spark, raw_path).collect()]
    assert len(ids) == len(set(ids)) == 2


def test_ids_increase_with_time_within_meter(spark):
    rows = spark.createDataFrame(
        [(m, T(f"2025-03-01 {h:02d}:00"), *[None] * len(MEASURES)) for m in ("A", "B") for h in range(10)],
        ", ".join(["meter_id string", "timestamp timestamp_ntz"] + [f"{m} double" for m in MEASURES]))
    out = loading.assign_audit_columns(rows, 500, NOW).collect()
    assert len({r["id"] for r in out}) == 20 and min(r["id"] for r in out) > 500
    for meter in ("A", "B"):
        seq = [r["id"] for r in sorted((r for r in out if r["meter_id"] == meter), key=lambda r: r["timestamp"])]
        assert seq == sorted(seq)
    assert all(r["created_at"] == NOW for r in out)


def test_resume_plan_look_back(spark):
    meters = spark.createDataFrame([("NEW",), ("MID",), ("AHEAD",)], "meter_id string")
    raw = spark.createDataFrame([("MID", T("2025-12-03 10:00")), ("AHEAD", T("2025-12-06 01:00"))],
                                "meter_id string, timestamp timestamp_ntz")
    plan = resume.resume_plan(meters, raw, dt.date(2025, 12, 4), dt.date(2025, 12, 1), 1).collect()
    got = {}
    for r in plan:
        got.setdefault(r["meter_id"], []).append(r["day"])
    assert sorted(got["NEW"]) == [dt.date(2025, 12, d) for d in range(1, 5)]
    assert sorted(got["MID"]) == [dt.date(2025, 12, d) for d in range(2, 5)]
    assert "AHEAD" not in got


def test_replace_range_empties_days_without_readings_and_reruns(spark, tmp_dir):
    raw_path, final_path = f"{tmp_dir}/raw", f"{tmp_dir}/final"
    raw_table(spark, raw_path, [("M1", "2025-03-01 00:40", 1.0), ("M1", "2025-03-02 00:10", 2.0),
                                ("M2", "2025-03-02 05:00", 3.0), ("M1", "2025-03-03 01:00", 4.0)])
    raw = tables.read_raw(spark, raw_path)
    tables.write_final(gapfill.regularize_daily(raw, NOW), final_path)
    before = tables.read_final(spark, final_path).count()
    # Raw loses 03-02 for both meters (as if the day was wrongly loaded); rebuild that day.
    shrunk = raw.where(F.col("day") != F.lit(dt.date(2025, 3, 2)))
    rows = gapfill.regularize_range(shrunk, T("2025-03-02"), T("2025-03-03"), NOW)
    tables.replace_range(spark, final_path, rows, T("2025-03-02"), T("2025-03-03"))
    after = tables.read_final(spark, final_path)
    assert after.where(F.col("day") == F.lit(dt.date(2025, 3, 2))).count() == 0
    assert after.where(F.col("day") != F.lit(dt.date(2025, 3, 2))).count() > 0
    snapshot = sorted(tuple(r) for r in after.select("meter_id", "timestamp", "power_total").collect())
    tables.replace_range(spark, final_path, rows, T("2025-03-02"), T("2025-03-03"))
    again = sorted(tuple(r) for r in tables.read_final(spark, final_path).select("meter_id", "timestamp", "power_total").collect())
    assert again == snapshot and before > len(snapshot)


def test_rebuild_scope_adds_next_day_with_data(spark):
    raw = spark.createDataFrame([("M1", T("2025-03-01 10:00")), ("M1", T("2025-03-05 10:00")),
                                 ("M1", T("2025-03-09 10:00"))], "meter_id string, timestamp timestamp_ntz")
    new = spark.createDataFrame([("M1", T("2025-03-03 10:00")), ("M1", T("2025-03-05 11:00"))],
                                "meter_id string, timestamp timestamp_ntz")
    got = {(r["day"], r["reason"]) for r in loading.rebuild_scope(new, raw).collect()}
    assert got == {(dt.date(2025, 3, 3), "inserted"), (dt.date(2025, 3, 5), "inserted"),
                   (dt.date(2025, 3, 9), "next")}


def test_incremental_run_rerun_changes_nothing(spark, sf001, tmp_dir):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    meters = spark.read.parquet(f"{sf001}/meter_points.parquet")
    raw_path, final_path = f"{tmp_dir}/raw", f"{tmp_dir}/final"
    tables.init_raw_table(spark.read.parquet(f"{sf001}/raw_readings.parquet"), raw_path)
    tables.init_final_table(spark, final_path)
    today = dt.date(2026, 1, 10)
    first = jobs.incremental_run(spark, responses, meters, raw_path, final_path, today, NOW).collect()
    assert sum(r["inserted"] for r in first) > 0
    raw_after = tables.read_raw(spark, raw_path).count()
    final_rows = sorted(tuple(r) for r in tables.read_final(spark, final_path).collect())
    second = jobs.incremental_run(spark, responses, meters, raw_path, final_path, today, NOW).collect()
    assert sum(r["inserted"] for r in second) == 0
    assert tables.read_raw(spark, raw_path).count() == raw_after
    assert sorted(tuple(r) for r in tables.read_final(spark, final_path).collect()) == final_rows
    # Rebuilt days equal a from-scratch series over the loaded raw table.
    final = tables.read_final(spark, final_path).drop("day")
    full = gapfill.regularize_daily(tables.read_raw(spark, raw_path), NOW).join(
        final.select("meter_id", "timestamp"), ["meter_id", "timestamp"], "left_semi")
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0


def test_row_by_row_statuses_match_a_sequential_load(spark, tmp_dir):
    raw_path = f"{tmp_dir}/raw"
    raw_table(spark, raw_path, [("M1", "2025-03-01 00:00", 1.0)])
    batch = [
        reading("M1", "2025-03-01 00:00", 9.0, rid=5, pos=0),                    # stored key
        reading("M1", "2025-03-01 00:30", 2.0, rid=7, pos=1, fetched="2025-03-03 06:00"),
        reading("M1", "2025-03-01 00:30", 3.0, rid=6, pos=4),                    # earlier fetch wins
        reading("M1", "2025-03-01 00:30", 4.0, rid=6, pos=2),                    # same fetch, earlier position
        reading("M2", "2025-03-01 00:30", 5.0, rid=6, pos=3),
        ("M2", None, *[None] * len(MEASURES), 6, 9, T("2025-03-02 06:00")),      # no usable time
    ]
    rows = spark.createDataFrame(batch, BATCH_SCHEMA)
    got = {(r["meter_id"], r["response_id"], r["position"]): r["status"]
           for r in loading.classify_batch(rows, tables.read_raw(spark, raw_path)).collect()}

    # A sequential load in arrival order: each item is inserted unless its key is held.
    held = {("M1", T("2025-03-01 00:00"))}
    expected = {}
    for item in sorted(batch, key=lambda b: (b[-1], b[-3], b[-2])):
        key, ident = (item[0], item[1]), (item[0], item[-3], item[-2])
        if item[1] is None:
            expected[ident] = "invalid"
        elif key in held:
            expected[ident] = "duplicate"
        else:
            expected[ident] = "new"
            held.add(key)
    assert got == expected
    assert got[("M1", 6, 2)] == "new" and got[("M1", 6, 4)] == "duplicate"


def test_range_rebuild_reads_raw_in_place_or_from_its_table(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    raw_path = f"{tmp_dir}/raw"
    tables.init_raw_table(raw, raw_path)
    finals = []
    for source, name in ((raw_path, "from-table"), (raw, "in-place")):
        final_path = f"{tmp_dir}/final-{name}"
        tables.init_final_table(spark, final_path)
        jobs.refresh_range(spark, source, final_path, T("2025-12-20"), T("2025-12-27"), NOW)
        finals.append(tables.read_final(spark, final_path).drop("day"))
    assert finals[0].count() > 0
    assert finals[0].exceptAll(finals[1]).count() == 0 and finals[1].exceptAll(finals[0]).count() == 0


def test_a_hot_day_is_split_over_several_files(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    hot_day = raw.groupBy(F.to_date("timestamp").alias("d")).count().orderBy(F.desc("count")).first()["d"]
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        # Many map tasks, as a large input has; a hot day is split by ranges of them.
        tables.write_raw(raw.repartition(16), f"{tmp_dir}/raw", mode="overwrite")
    finally:
        spark.conf.set(key, before)
    import glob
    files = glob.glob(f"{tmp_dir}/raw/day={hot_day.isoformat()}/*.parquet")
    assert len(files) > 1
    back = tables.read_raw(spark, f"{tmp_dir}/raw").drop("day")
    assert back.count() == raw.count() and back.exceptAll(raw).count() == 0


def test_selecting_responses_before_parsing_gives_the_planned_items(spark, sf001):
    from meterline.sources import landing
    responses = landing.read_responses(spark, f"{sf001}/api_responses.parquet")
    plan = resume.resume_plan(spark.read.parquet(f"{sf001}/meter_points.parquet"),
                              spark.read.parquet(f"{sf001}/raw_readings.parquet"),
                              dt.date(2026, 1, 10), dt.date(2025, 12, 1), 1)
    after = resume.meter_day_select(landing.payload_scan(responses), plan)
    before = landing.payload_scan(resume.responses_for_plan(responses, plan)).select(*after.columns)
    assert after.count() > 0
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0

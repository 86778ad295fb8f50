"""Runnable jobs over a folder of tables, one function per job: ``f(spark, data_dir)``.

``data_dir`` holds the landed and stored tables as Parquet: ``api_responses``,
``raw_readings``, ``legacy_readings``, ``meter_points`` and ``repair_list``.
Jobs that write raw (loads, repairs, streams) first copy the stored raw table
into a fresh folder of the session's shared workspace (``spark.checkpoint.dir``),
laid out as the jobs keep it (partitioned by day). Jobs that only rebuild the
final table read raw in place and write a final table in a fresh workspace
folder. Each returns what it wrote, read back.

The run parameters default to the landing's snapshot: the run of
2026-01-10 at 07:00, first fetch day 2025-12-01. Pass others to the
underlying operators for other runs.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up
from meterline.functions import times
from meterline.functions.times import day_end, day_of, day_start, ntz
from meterline.operators import aggregates, gapfill, joins, loading, normalize, reports
from meterline.plans import jobs, resume
from meterline.schema import DAY, FINAL_COLUMNS, MEASURES, RAW_COLUMNS, READING_COLUMNS
from meterline.sources import jdbc, landing, tables
from meterline.streaming import ingest

TODAY = _dt.date(2026, 1, 10)
NOW = _dt.datetime(2026, 1, 10, 7, 0, 0)
START = _dt.date(2025, 12, 1)
RANGE_FROM = _dt.datetime(2025, 12, 20)
RANGE_TO = _dt.datetime(2025, 12, 27)
SCAN_FROM = _dt.datetime(2025, 12, 1)
SCAN_TO = _dt.datetime(2025, 12, 15)
FILTER_FROM = _dt.datetime(2025, 12, 31)
FILTER_TO = _dt.datetime(2026, 1, 1)
REPLACE_FROM = _dt.datetime(2025, 12, 15)
REPLACE_TO = _dt.datetime(2025, 12, 22)
PAGE_CAP = 1000


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _raw(spark, data_dir):
    return _read(spark, data_dir, "raw_readings")


def _responses(spark, data_dir):
    return landing.read_responses(spark, f"{data_dir.rstrip('/')}/api_responses.parquet")


def _items(spark, data_dir):
    return landing.payload_scan(_responses(spark, data_dir))


def _workspace_tables(spark, data_dir, with_final: bool = True, stored_before=None):
    """A fresh workspace with a copy of the stored raw table (and an empty final table).

    ``stored_before`` keeps the rows that were stored before that time.
    """
    ws = tables.shared_workspace(spark)
    raw_path, final_path = f"{ws}/raw", f"{ws}/final"
    raw = _raw(spark, data_dir)
    tables.init_raw_table(raw if stored_before is None else raw.where(F.col("created_at") < ntz(stored_before)), raw_path)
    if with_final:
        tables.init_final_table(spark, final_path)
    return ws, raw_path, final_path


# ---- the regular series ---------------------------------------------------------

def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's 30-minute series per calendar day, forward-filled and flagged."""
    return gapfill.regularize_daily(_raw(spark, data_dir), NOW)


def _final_workspace(spark):
    """A fresh workspace with an empty final table (raw is read in place)."""
    final_path = f"{tables.shared_workspace(spark)}/final"
    tables.init_final_table(spark, final_path)
    return final_path


def regularize_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-fill procedure over one range for every meter, replacing it in final."""
    final_path = _final_workspace(spark)
    jobs.refresh_range(spark, _raw(spark, data_dir), final_path, RANGE_FROM, RANGE_TO, NOW)
    return tables.table_scan(tables.read_final(spark, final_path), RANGE_FROM, RANGE_TO).select(*FINAL_COLUMNS)


def refresh_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild yesterday's final rows for every meter and replace that day."""
    final_path = _final_workspace(spark)
    jobs.refresh_yesterday(spark, _raw(spark, data_dir), final_path, TODAY, NOW)
    yesterday = TODAY - _dt.timedelta(days=1)
    return tables.read_final(spark, final_path).where(F.col(DAY) == F.lit(yesterday)).select(*FINAL_COLUMNS)


def backfill_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole final table from all raw history."""
    ws = tables.shared_workspace(spark)
    return jobs.backfill_final(spark, _raw(spark, data_dir), f"{ws}/final", NOW)


def replace_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final table built daily, then one range replaced by a range rebuild."""
    ws = tables.shared_workspace(spark)
    final_path = f"{ws}/final"
    raw = _raw(spark, data_dir)
    jobs.backfill_final(spark, raw, final_path, NOW)
    rows = gapfill.regularize_range(raw, REPLACE_FROM, REPLACE_TO, NOW)
    tables.replace_range(spark, final_path, rows, REPLACE_FROM, REPLACE_TO)
    return tables.read_final(spark, final_path).select(*FINAL_COLUMNS)


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.daily_grid(_raw(spark, data_dir))


def first_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.first_per_bucket(_raw(spark, data_dir))


def grid_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return gapfill.grid_left_join(gapfill.daily_grid(raw), gapfill.first_per_bucket(raw))


def asof_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    out = joins.asof_previous(gapfill.daily_grid(raw), raw, "slot", "timestamp", ["id", "timestamp"])
    return out.select("meter_id", "slot", "prev_id", "prev_timestamp")


def coalesce_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.coalesce_fill(gapfill.daily_slots(_raw(spark, data_dir)))


def interpolated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.interpolated_flags(gapfill.daily_slots(_raw(spark, data_dir), measures=[]))


def fill_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.fill_coverage_daily(_raw(spark, data_dir))


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.gap_runs(_raw(spark, data_dir))


# ---- raw-table scans and aggregates --------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.table_scan(_raw(spark, data_dir), SCAN_FROM, SCAN_TO).select(*RAW_COLUMNS)


def table_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed raw table (partitioned by day, with its id and day logs)
    from the stored readings, and an empty final table; return raw as stored."""
    _, raw_path, _ = _workspace_tables(spark, data_dir)
    return tables.read_raw(spark, raw_path).select(*RAW_COLUMNS)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.high_water_mark(_read(spark, data_dir, "meter_points"), _raw(spark, data_dir))


def last_reading_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.last_reading_in_range(_raw(spark, data_dir), RANGE_FROM, RANGE_TO)


def last_reading_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.last_reading_per_day(_raw(spark, data_dir))


def latest_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.latest_before(_raw(spark, data_dir), RANGE_FROM)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("id", times.time_bucket("timestamp").alias("bucket"))


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    d = day_of("timestamp")
    return _raw(spark, data_dir).select(
        "id", d.alias(DAY), F.date_format(d, "yyyy-MM-dd").alias("day_text"),
        day_start(d).alias("day_from"), day_end(d).alias("day_to"),
        F.date_sub(d, 1).alias("prev_day"), F.date_add(d, 1).alias("next_day"))


def round_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("id", *[round_half_up(m).alias(m) for m in MEASURES])


def billing_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.billing_energy(_raw(spark, data_dir), _read(spark, data_dir, "meter_points"))


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.key_check({"raw_readings": _raw(spark, data_dir),
                                 "legacy_readings": _read(spark, data_dir, "legacy_readings")})


def legacy_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.legacy_dedupe(_read(spark, data_dir, "legacy_readings"))


def _own_database() -> str:
    """The address of a new in-memory database that only this process sees (no server)."""
    return f"jdbc:derby:memory:raw_{uuid.uuid4().hex[:10]};create=true"


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings through an embedded in-memory database in this process."""
    return jdbc.roundtrip(_raw(spark, data_dir).select(*RAW_COLUMNS), _own_database(), "RAW_READINGS", "id")


def database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed item into a database table that holds raw; return the whole table."""
    url = _own_database()
    jdbc.write_table(_raw(spark, data_dir).select(*RAW_COLUMNS), url, "RAW_READINGS", column_types=jobs.METER_TYPE)
    jobs.load_into_database(spark, normalize.normalize_readings(_items(spark, data_dir)), url, "RAW_READINGS", NOW)
    return jdbc.read_split(spark, url, "RAW_READINGS", "id").select(*RAW_COLUMNS)


# ---- reports ----------------------------------------------------------------------

def consumption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy imported per meter and day, with days that have filled slots marked."""
    return reports.consumption_daily(_raw(spark, data_dir), _read(spark, data_dir, "meter_points"))


def billing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable energy per meter and month, in total and by tariff band."""
    return reports.billing_monthly(_raw(spark, data_dir), _read(spark, data_dir, "meter_points"))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's typical week: mean and peak power by weekday and half hour."""
    return reports.load_profile(_raw(spark, data_dir))


def stale_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters in service that have not reported for more than a day."""
    return reports.stale_meters(_read(spark, data_dir, "meter_points"), _raw(spark, data_dir), TODAY)


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that later deliveries corrected but loads never took over."""
    return reports.missed_corrections(normalize.normalize_readings(_items(spark, data_dir)), _raw(spark, data_dir))


# ---- landed responses -----------------------------------------------------------

def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _items(spark, data_dir)


def page_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.page_cap_audit(_responses(spark, data_dir), PAGE_CAP)


def parse_iso_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.iso_times(_items(spark, data_dir))


def parse_fallback_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.fallback_times(_items(spark, data_dir))


def safe_double(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.numeric_fields(_items(spark, data_dir))


def phase_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.phase_average(_items(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.project_rename(_items(spark, data_dir))


def drop_untimed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.drop_untimed(_items(spark, data_dir))


def round_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = normalize.unrounded_readings(_items(spark, data_dir))
    return normalize.round_ingest(rows).select("response_id", "position", *MEASURES)


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = normalize.normalize_readings(_items(spark, data_dir))
    return rows.select("response_id", "position", *READING_COLUMNS)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = normalize.normalize_readings(_items(spark, data_dir))
    return tables.table_scan(rows, FILTER_FROM, FILTER_TO).select("response_id", "position", "meter_id", "timestamp")


def dedupe_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = loading.dedupe_first_arrival(normalize.normalize_readings(_items(spark, data_dir)))
    return rows.select("meter_id", "timestamp", "response_id", "position", *MEASURES)


def anti_join_new(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = normalize.normalize_readings(_items(spark, data_dir))
    return loading.anti_join_new(rows, _raw(spark, data_dir)).select("response_id", "position", "meter_id", "timestamp")


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    rows = loading.new_readings(normalize.normalize_readings(_items(spark, data_dir)), raw)
    last_id = raw.agg(F.max("id")).first()[0] or 0
    return loading.assign_audit_columns(rows.select(*READING_COLUMNS), last_id, NOW) \
        .select("id", "meter_id", "timestamp", "created_at")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _responses(spark, data_dir)
    items = landing.payload_scan(responses, ["ngaygio", "gio"])
    requested = responses.select("meter_id", F.col("request_day").alias(DAY))
    return aggregates.load_counts(requested, normalize.item_times(items), _raw(spark, data_dir))


def rebuild_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    items = landing.payload_scan(_responses(spark, data_dir), ["ngaygio", "gio"])
    # Written once, since the days gained are read several times.
    times = normalize.item_times(items).where(F.col("timestamp").isNotNull())
    new_rows = jobs._stage(loading.anti_join_new(times, raw).select("meter_id", "timestamp").distinct(), f"{tables.shared_workspace(spark)}/new")
    return loading.rebuild_scope(new_rows, raw)


def append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed item into a copy of raw; return the rows appended."""
    ws, raw_path, _ = _workspace_tables(spark, data_dir, with_final=False)
    batch = normalize.normalize_readings(_items(spark, data_dir))
    appended = jobs.load_batch(spark, batch, raw_path, f"{ws}/load", NOW)
    return appended.select(*READING_COLUMNS)


def append_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-by-row load semantics: status per item; new rows appended, invalid ones rejected."""
    ws, raw_path, _ = _workspace_tables(spark, data_dir, with_final=False)
    rows = normalize.normalize_readings(_items(spark, data_dir), keep_untimed=True)
    raw = tables.read_raw(spark, raw_path)
    status = jobs._stage(loading.classify_batch(rows, raw), f"{ws}/status")
    status.where(F.col("status") == "invalid").select("response_id", "position", "meter_id", "request_day") \
        .write.mode("overwrite").parquet(f"{ws}/rejects")
    jobs.load_batch(spark, status.where(F.col("status") == "new").drop("status"), raw_path, f"{ws}/load", NOW)
    return status.select("response_id", "position", "meter_id", "timestamp", "status")


# ---- planning and jobs ------------------------------------------------------------

def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume.resume_plan(_read(spark, data_dir, "meter_points"), _raw(spark, data_dir), TODAY, START, 1)


def resume_plan_no_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume.resume_plan(_read(spark, data_dir, "meter_points"), _raw(spark, data_dir), TODAY, START, 0)


def meter_day_select(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = resume_plan(spark, data_dir)
    selected = landing.payload_scan(resume.responses_for_plan(_responses(spark, data_dir), plan))
    return selected.select("response_id", "position", "meter_id", "request_day", "fetched_at")


def skip_empty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = resume_plan(spark, data_dir)
    items = landing.payload_scan(resume.responses_for_plan(_responses(spark, data_dir), plan))
    return resume.skip_empty_days(plan, items)


def empty_or_failed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = resume_plan(spark, data_dir)
    responses = resume.responses_for_plan(_responses(spark, data_dir), plan)
    return resume.empty_or_failed_days(plan, landing.payload_scan(responses),
                                       landing.response_item_counts(responses))


def _incremental(spark, data_dir, lookback_days):
    _, raw_path, final_path = _workspace_tables(spark, data_dir)
    return jobs.incremental_run(spark, _responses(spark, data_dir), _read(spark, data_dir, "meter_points"),
                                raw_path, final_path, TODAY, NOW, START, lookback_days)


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, 1)


def incremental_run_no_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, 0)


def repair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    _, raw_path, final_path = _workspace_tables(spark, data_dir)
    return jobs.repair_days(spark, _read(spark, data_dir, "repair_list"), _responses(spark, data_dir),
                            raw_path, final_path, NOW)


def legacy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the older history table into a copy of raw; return the rows added."""
    _, raw_path, final_path = _workspace_tables(spark, data_dir)
    return jobs.legacy_merge(spark, _read(spark, data_dir, "legacy_readings"), _read(spark, data_dir, "meter_points"),
                             raw_path, final_path, NOW)


def scheduled_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    first_run = _responses(spark, data_dir).agg(F.min("fetched_at")).first()[0]
    _, raw_path, final_path = _workspace_tables(spark, data_dir, stored_before=first_run)
    return jobs.scheduled_runs_replay(spark, _responses(spark, data_dir), _read(spark, data_dir, "meter_points"),
                                      raw_path, final_path, START, 1)


# ---- streams ------------------------------------------------------------------------

def _landing_glob(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/api_responses*.parquet"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing into a copy of raw; return the rows the stream appended."""
    ws, raw_path, _ = _workspace_tables(spark, data_dir, with_final=False)
    checkpoint = f"{ws}/checkpoint"
    ingest.stream_ingest(spark, _landing_glob(data_dir), raw_path, checkpoint, NOW)
    return ingest.appended_rows(spark, checkpoint).select(*READING_COLUMNS)


def stream_late_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing into raw and rebuild touched days; return the rebuilt days' rows."""
    ws, raw_path, final_path = _workspace_tables(spark, data_dir)
    checkpoint = f"{ws}/checkpoint"
    ingest.stream_late_rebuild(spark, _landing_glob(data_dir), raw_path, final_path, checkpoint, NOW)
    final = tables.read_final(spark, final_path)
    scope = ingest.rebuilt_scope(spark, checkpoint)
    return final.join(scope, ["meter_id", DAY], "left_semi").select(*FINAL_COLUMNS).drop("created_at")

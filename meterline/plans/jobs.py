"""Composed jobs over the stored tables: scheduled runs, repairs, backfills, refreshes.

Each job is a handful of Spark writes for all meters and days at once. Every
step is safe to rerun after a failure:

* loads anti-join against the stored keys, so a replayed batch inserts nothing;
* the rows to append are staged in the run's workspace before the append, so
  the append never reads the table it writes and a retried task rewrites the
  same rows;
* the id log is written before the append, so a crash between the two only
  leaves a gap in ids, never a repeat;
* rebuilds overwrite whole day partitions with rows computed from raw.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import WHITESPACE
from meterline.functions.times import as_date, as_datetime, day_literal, day_of, ntz
from meterline.operators import gapfill
from meterline.operators.aggregates import legacy_dedupe, load_counts
from meterline.operators.loading import (
    anti_join_new,
    assign_audit_columns,
    classify_batch,
    earlier_history,
    new_readings,
    raw_for_span,
    raw_rows,
    rebuild_scope,
    touched_days,
)
from meterline.operators.normalize import normalize_readings
from meterline.plans.resume import DEFAULT_START, responses_for_plan, resume_plan, skip_empty_days
from meterline.schema import DAY, FINAL_COLUMNS, KEY, MEASURES, READING_COLUMNS
from meterline.sources import jdbc, tables
from meterline.sources.landing import payload_scan

ARRIVAL = ["response_id", "position", "fetched_at"]

# How databases hold meter ids, so that they can be compared.
METER_TYPE = "meter_id VARCHAR(64)"

# Days searched for each meter's previous reading before a deep look-up.
RECENT_SEED_DAYS = 7


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back (cuts lineage, durable)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_batch(spark: SparkSession, batch: DataFrame, raw_path: str, workspace: str, now,
               staged: bool = False) -> DataFrame:
    """Append the batch's new readings to the raw table; return the appended rows.

    ``batch``: normalized rows with arrival columns. Among rows with one key the
    first arrival wins; keys already stored are skipped; stored rows never change.
    The batch is staged once (``staged=True`` when the caller already did), so
    the landing is parsed once however many steps read it.
    """
    if not staged:
        batch = _stage(batch.select(*READING_COLUMNS, *ARRIVAL), f"{workspace}/batch")
    candidates = new_readings(batch, tables.read_raw(spark, raw_path, touched_days(batch)))
    staged = _stage(candidates.select(*READING_COLUMNS), f"{workspace}/new-readings")
    with_ids = assign_audit_columns(staged, tables.last_id(spark, raw_path), now)
    appended = _stage(raw_rows(with_ids), f"{workspace}/append")
    tables.append_raw(appended, raw_path, batch)
    return appended


def load_into_database(spark: SparkSession, batch: DataFrame, url: str, table: str, now, properties: dict | None = None) -> int:
    """Add the batch's new readings to a relational table with the raw columns; return how many.

    As in :func:`load_batch`, the first arrival of a key wins and stored rows never change.
    Keys already stored are left out before rows are sent, and the database checks them again.
    """
    workspace = tables.shared_workspace(spark)
    batch = _stage(batch.select(*READING_COLUMNS, *ARRIVAL), f"{workspace}/batch")
    first, last = batch.agg(F.min("timestamp"), F.max("timestamp")).first()
    if first is None:
        return 0
    stored = jdbc.read_table(spark, url, table, properties=properties)
    held = stored.where(F.col("timestamp").between(ntz(first), ntz(last)))
    fresh = _stage(new_readings(batch, held).select(*READING_COLUMNS), f"{workspace}/new-readings")
    last_id = stored.agg(F.max("id")).first()[0] or 0
    rows = _stage(raw_rows(assign_audit_columns(fresh, last_id, now)), f"{workspace}/append")
    return jdbc.insert_absent(rows, url, table, KEY, METER_TYPE, properties)


def seed_rows(raw: DataFrame, first_day, meters: DataFrame | None = None,
              recent_days: int = RECENT_SEED_DAYS) -> DataFrame:
    """Each meter's latest raw row before ``first_day`` (at any age).

    The last ``recent_days`` partitions are searched first; only meters with
    no reading there trigger a search of older partitions, restricted to those
    meters. A daily run therefore reads about a week of raw, not all history.
    """
    first_day = as_date(first_day)
    start = _dt.datetime.combine(first_day, _dt.time())
    recent_from = _dt.date.fromordinal(max(1, first_day.toordinal() - recent_days))
    has_day = DAY in raw.columns
    recent_raw = raw.where((F.col(DAY) >= day_literal(recent_from)) & (F.col(DAY) < day_literal(first_day))) \
        if has_day else raw.where(F.col("timestamp") >= ntz(recent_from))
    recent = gapfill.latest_rows_before(recent_raw, start)
    if meters is None:
        return gapfill.latest_rows_before(raw, start)
    missing = meters.select("meter_id").distinct().join(recent.select("meter_id"), "meter_id", "left_anti")
    if missing.limit(1).count() == 0:
        return recent
    old_raw = raw.where(F.col(DAY) < day_literal(recent_from)) if has_day else raw.where(F.col("timestamp") < ntz(recent_from))
    deep = gapfill.latest_rows_before(old_raw.join(missing, "meter_id", "left_semi"), start)
    return recent.unionByName(deep)


def rebuild_days(spark: SparkSession, raw_path: str, final_path: str, pairs: DataFrame, now) -> DataFrame:
    """Rebuild the final rows of the given ``(meter_id, day)`` pairs from raw and
    replace them in the final table; return the rebuilt rows.

    Only those days are read, and for each the day that the meter last reported before it,
    whose last reading fills the first slots. What lies between is not.
    """
    pairs = _stage(pairs.select("meter_id", DAY).distinct(), f"{tables.shared_workspace(spark)}/rebuild-days")
    before = _stage(days_before(pairs, tables.stored_days(spark, raw_path)), f"{tables.shared_workspace(spark)}/days-before")
    earlier, days = tables.days_of(before), tables.days_of(pairs)
    seeds = gapfill.latest_rows(tables.of_days(tables.read_raw(spark, raw_path, earlier), before, earlier), "meter_id", DAY)
    rows = gapfill.regularize_daily(tables.of_days(tables.read_raw(spark, raw_path, days), pairs, days), now, seeds=seeds)
    tables.replace_days(spark, final_path, rows, pairs, days)
    return tables.of_days(tables.read_final(spark, final_path, days), pairs, days).select(*FINAL_COLUMNS)


def days_before(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """The last day in ``held`` before each of ``pairs``, unless it is one of them (all ``(meter_id, day)``)."""
    known = held.join(pairs.select("meter_id").distinct(), "meter_id", "left_semi").unionByName(pairs).distinct()
    w = Window.partitionBy("meter_id").orderBy(DAY)
    return (known.withColumn("_before", F.lag(DAY).over(w)).join(pairs, ["meter_id", DAY], "left_semi")
            .where(F.col("_before").isNotNull()).select("meter_id", F.col("_before").alias(DAY))
            .join(pairs, ["meter_id", DAY], "left_anti"))


def incremental_run(spark: SparkSession, responses: DataFrame, meters: DataFrame, raw_path: str,
                    final_path: str, today, now, start=DEFAULT_START, lookback_days: int = 1,
                    workspace: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """The scheduled job, for every meter at once; returns the load counts.

    1. Plan days per meter from the stored cursor (with the look-back).
    2. Pick the landed items of the planned meter-days and normalize them.
    3. Count fetched, offered and new rows per planned day (before loading).
    4. Append new keys to raw (first arrival wins).
    5. Rebuild the final rows of every planned day that fetched items, and of days that an
       earlier run loaded but stopped before rebuilding.

    ``parsed``: the normalized items of all ``responses`` and maybe of others, untimed ones
    included, when the caller has them. Bodies are then not parsed again.
    """
    workspace = workspace or tables.shared_workspace(spark)
    cursors = tables.cursor_rows(spark, raw_path)
    plan = _stage(resume_plan(meters, cursors, today, start, lookback_days), f"{workspace}/plan")
    fetched = responses_for_plan(responses, plan)
    if parsed is None:
        items = normalize_readings(payload_scan(fetched), keep_untimed=True)
    else:
        # Written first, the ids have a known small size, and Spark need not shuffle all items to find theirs.
        items = parsed.join(_stage(fetched.select("response_id"), f"{workspace}/fetched"), "response_id", "left_semi")
    items = _stage(items, f"{workspace}/items")
    offered = items.where(F.col("timestamp").isNotNull())
    stored = tables.read_raw(spark, raw_path, touched_days(offered))
    counts = _stage(load_counts(plan, items, stored), f"{workspace}/load-counts")
    planned = tables.plan_rebuild(skip_empty_days(plan, items), raw_path)
    load_batch(spark, offered, raw_path, workspace, now, staged=True)
    rebuild_days(spark, raw_path, final_path, planned, now)
    tables.rebuild_finished(planned, raw_path)
    return counts


def repair_days(spark: SparkSession, repair_list: DataFrame, responses: DataFrame, raw_path: str,
                final_path: str, now, workspace: str | None = None) -> DataFrame:
    """Reload a hand-written list of meter-days; return listed days still without readings.

    Meter ids are trimmed and upper-cased; entries without a day are ignored.
    Items are loaded as a row-by-row load would: stored or earlier-seen keys
    are skipped, items without a usable time go to a reject table in the
    workspace. The reloaded days and each meter's next day with data are
    rebuilt in the final table.
    """
    workspace = workspace or tables.shared_workspace(spark)
    wanted = _stage(
        repair_list.where(F.col(DAY).isNotNull())
        .select(F.upper(F.trim(F.col("meter_id"), F.lit(WHITESPACE))).alias("meter_id"), DAY).distinct(),
        f"{workspace}/repair-list")
    items = payload_scan(responses_for_plan(responses, wanted))
    rows = _stage(normalize_readings(items, keep_untimed=True), f"{workspace}/repair-items")
    raw = tables.read_raw(spark, raw_path)
    status = _stage(classify_batch(rows, raw_for_span(raw, rows.where(F.col("timestamp").isNotNull()))),
                    f"{workspace}/repair-status")
    status.where(F.col("status") == "invalid").select("response_id", "position", "meter_id", "request_day") \
        .write.mode("overwrite").parquet(f"{workspace}/rejects")
    timed = rows.where(F.col("timestamp").isNotNull())
    load_batch(spark, timed, raw_path, workspace, now)
    # From the items, not from the rows appended: a rerun after a stop appends nothing.
    scope = rebuild_scope(timed, tables.stored_days(spark, raw_path))
    rebuild_days(spark, raw_path, final_path, scope, now)
    return wanted.join(tables.stored_days(spark, raw_path), ["meter_id", DAY], "left_anti")


def legacy_merge(spark: SparkSession, legacy: DataFrame, meters: DataFrame, raw_path: str,
                 final_path: str, now) -> DataFrame:
    """Fold the older history table into raw, before each meter's first raw day; return the rows added.

    The added days and each meter's next day with data are rebuilt in the final table. A
    rerun adds nothing, and finishes the rebuild if the run before it stopped there.
    """
    workspace = tables.shared_workspace(spark)
    raw = tables.read_raw(spark, raw_path)
    begins = tables.history_begins(legacy, raw_path)
    rows = _stage(earlier_history(legacy_dedupe(legacy), begins, meters), f"{workspace}/history")
    fresh = _stage(anti_join_new(rows, raw_for_span(raw, rows)), f"{workspace}/new-history")
    planned = tables.plan_rebuild(rebuild_scope(fresh, tables.stored_days(spark, raw_path)), raw_path)
    added = _stage(raw_rows(assign_audit_columns(fresh, tables.last_id(spark, raw_path), now)), f"{workspace}/append")
    tables.append_raw(added, raw_path, rows)
    rebuild_days(spark, raw_path, final_path, planned, now)
    tables.rebuild_finished(planned, raw_path)
    return added.select(*READING_COLUMNS)


def finish_stopped_run(spark: SparkSession, raw: DataFrame, final_path: str, now) -> DataFrame:
    """Bring the final table up to date with raw after a run stopped between load and rebuild.

    The series is computed anew and compared with the stored one. Only meter-days that differ
    are replaced; all other rows stay as they were. Returns those meter-days with their slots,
    the slots that were missing (``n_new``) and those that had other values (``n_changed``).
    """
    workspace = tables.shared_workspace(spark)
    wanted = _stage(gapfill.regularize_daily(raw, now), f"{workspace}/series")
    content = F.struct(*MEASURES, "Is_Interpolated")
    pairs = wanted.select(*KEY, content.alias("_new")).join(
        tables.read_final(spark, final_path).select(*KEY, content.alias("_old")), KEY, "full")
    is_slot, was_slot = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    behind = pairs.groupBy("meter_id", day_of("timestamp").alias(DAY)).agg(
        F.count_if(is_slot).alias("n_slots"),
        F.count_if(is_slot & ~was_slot).alias("n_new"),
        F.count_if(is_slot & was_slot & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("n_changed"),
        F.count_if(~is_slot).alias("_gone"))
    behind = _stage(behind.where(F.col("n_new") + F.col("n_changed") + F.col("_gone") > 0).drop("_gone"),
                    f"{workspace}/behind")
    tables.replace_days(spark, final_path, wanted, behind)
    return behind


def backfill_final(spark: SparkSession, raw: DataFrame, final_path: str, now) -> DataFrame:
    """Rebuild the whole final table from all raw history; return it read back.

    The table is overwritten as a whole (static overwrite), so days that no
    longer hold readings disappear and a rerun gives the same table.
    """
    rows = gapfill.regularize_daily(raw, now)
    (tables.day_layout(rows.withColumn(DAY, day_of("timestamp")))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(DAY).parquet(final_path))
    return tables.read_final(spark, final_path).select(*FINAL_COLUMNS)


def refresh_range(spark: SparkSession, raw: str | DataFrame, final_path: str, start, end, now) -> DataFrame:
    """The gap-fill procedure over ``[start, end)``: rebuild and replace that range.

    ``raw`` is the raw table's path, or raw rows as a DataFrame (read in place:
    the job never writes raw). With the ``day`` column, partitions outside the
    range and the seed search are pruned.
    """
    raw = tables.read_raw(spark, raw) if isinstance(raw, str) else raw
    start_d = as_datetime(start).date()
    seeds = seed_rows(raw, start_d, tables.table_scan(raw, start_d, end).select("meter_id").distinct())
    # Readings of the first day before the range starts are newer than those of earlier days.
    seeds = gapfill.latest_rows_before(seeds.unionByName(tables.table_scan(raw, start_d, start)), start)
    scope = tables.table_scan(raw, start, end)
    rows = gapfill.regularize_range(scope, start, end, now, seeds=seeds)
    rows = _stage(rows, f"{tables.shared_workspace(spark)}/range-rows")
    tables.replace_range(spark, final_path, rows, start, end)
    return rows


def refresh_yesterday(spark: SparkSession, raw: str | DataFrame, final_path: str, today, now) -> DataFrame:
    """Rebuild yesterday for every meter, replacing that day in the final table."""
    today = as_date(today)
    return refresh_range(spark, raw, final_path, today - _dt.timedelta(days=1), today, now)


def scheduled_runs_replay(spark: SparkSession, responses: DataFrame, meters: DataFrame, raw_path: str,
                          final_path: str, start=DEFAULT_START, lookback_days: int = 1) -> DataFrame:
    """Replay the daily schedule run by run, each seeing only responses fetched by then.

    Runs are the landing's distinct ``batch_id`` values in order; run ``b`` sees
    responses with ``batch_id <= b`` and uses the run's date as today and its
    last fetch as now. The loop is over runs (one per scheduled day), each a
    full Spark job over all meters. Returns, per meter-day, what the raw and
    final tables hold afterwards.

    Runs look back, so several of them read the same responses. The landing is therefore
    parsed once, and each run picks the items of the responses that it would have fetched.
    """
    parsed = _stage(normalize_readings(payload_scan(responses), keep_untimed=True), f"{tables.shared_workspace(spark)}/landed-items")
    runs = (responses.groupBy("batch_id").agg(F.max("fetched_at").alias("last_fetch"))
            .orderBy("batch_id").collect())
    for run in runs:
        seen = responses.where(F.col("batch_id") <= F.lit(run["batch_id"]))
        incremental_run(spark, seen, meters, raw_path, final_path, today=run["last_fetch"].date(),
                        now=run["last_fetch"], start=start, lookback_days=lookback_days, parsed=parsed)
    raw = tables.read_raw(spark, raw_path)
    final = tables.read_final(spark, final_path)
    raw_days = raw.groupBy("meter_id", DAY).agg(F.count(F.lit(1)).alias("raw_rows"))
    final_days = final.groupBy("meter_id", DAY).agg(
        F.count(F.lit(1)).alias("final_slots"),
        F.count_if(F.col("Is_Interpolated")).alias("final_filled"))
    return (raw_days.join(final_days, ["meter_id", DAY], "full")
            .select("meter_id", DAY,
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("raw_rows", "final_slots", "final_filled")]))


__all__ = [
    "KEY", "backfill_final", "finish_stopped_run", "incremental_run", "legacy_merge", "load_batch", "load_into_database", "rebuild_days", "refresh_range",
    "refresh_yesterday", "repair_days", "scheduled_runs_replay", "seed_rows",
]

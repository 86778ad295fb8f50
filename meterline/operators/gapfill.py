"""The regular 30-minute series: slot grids, bucket winners, forward fill, flags.

Semantics (per meter):

* A slot grid starts at a segment start (a day's 00:00, or a range's start) and
  steps every 30 minutes while ``slot <= `` the last reading of the segment, so
  trailing gaps stay unfilled and a segment without readings has no slots.
* A slot's *winner* is the earliest reading whose timestamp floored to :00/:30
  equals the slot.
* A slot's *prev* is the meter's reading with the greatest timestamp strictly
  before the slot, at any age, carried as one whole row (its nulls stay).
* Each measure is ``coalesce(winner, prev)``; the slot is flagged
  ``Is_Interpolated`` iff it has no winner.

Plan. Raw readings cross the network once, dealt out by meter and week, so a
meter that sends a third of all readings still spreads over tasks. Within a period they are
sorted by time. A reading whose predecessor lies in another half hour is its half hour's
winner, and that predecessor is *prev* of the winner's slot and of every empty slot between
the two. The last reading before a period comes from a small table of each period's last
reading, taken from the same shuffled rows. Slots are generated with ``sequence``/``explode``
inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up
from meterline.functions.times import (
    STEP_MINUTES,
    as_datetime,
    day_of,
    day_start,
    is_aligned,
    ntz,
    step_interval,
    time_bucket,
)
from meterline.operators.joins import PERIOD_DAYS
from meterline.schema import DAY, FINAL_COLUMNS, MEASURES

def _segments(raw: DataFrame, seeds: DataFrame | None, segment_start: Column, minutes: int, measures=MEASURES) -> DataFrame:
    """One row per ``(meter_id, bucket)`` holding readings.

    Columns: ``bucket``; ``first``, its earliest reading, and ``prev``, the meter's latest
    reading before the bucket, both as ``struct<id, timestamp, measures...>``; ``run_start``,
    the first slot of the run of slots that ends at the bucket. Readings with every measure
    null still count; those without a meter id belong to no series. ``seeds`` are earlier
    readings that feed ``prev`` but make no slots.

    ``segment_start`` is evaluated per bucket (its day's midnight, or a range start). The run
    starts after the previous bucket with data when that lies in the same segment, else at
    the segment start.
    """
    rows = raw if seeds is None else raw.withColumn("_seed", F.lit(False)).unionByName(seeds.withColumn("_seed", F.lit(True)), allowMissingColumns=True)
    # Both readers below must read the same rows and columns, or Spark deals readings out twice.
    rows = (rows.where(F.col("meter_id").isNotNull())
            .select("meter_id", "timestamp", F.struct("id", "timestamp", *measures, *([] if seeds is None else ["_seed"])).alias("first"),
                    F.floor(F.unix_date(day_of("timestamp")) / PERIOD_DAYS).alias("_period"))
            .repartition("meter_id", "_period"))
    last = rows.groupBy("meter_id", "_period").agg(F.max_by("first", "timestamp").alias("_last"))
    carried = last.select("meter_id", "_period", F.lag("_last").over(Window.partitionBy("meter_id").orderBy("_period")).alias("_carried"))
    before = F.lag("first").over(Window.partitionBy("meter_id", "_period").orderBy("timestamp"))
    rows = rows.withColumn("_before", before).withColumn("bucket", time_bucket("timestamp", minutes))
    winners = rows.where(F.col("_before").isNull() | (F.col("_before.timestamp") < F.col("bucket")))
    if seeds is not None:
        winners = winners.where(~F.col("first._seed"))
    winners = winners.join(carried, ["meter_id", "_period"], "left").select("meter_id", "bucket", "first", F.coalesce("_before", "_carried").alias("prev"))
    earlier = time_bucket("prev.timestamp", minutes)
    start = F.when(earlier.isNull() | (earlier < segment_start), segment_start).otherwise(earlier + step_interval(minutes))
    return winners.select("meter_id", "bucket", "first", "prev", start.alias("run_start"))


def _expand(segments: DataFrame, minutes: int) -> DataFrame:
    slots = segments.select(
        "meter_id", "bucket", "first", "prev",
        F.explode(F.sequence(F.col("run_start"), F.col("bucket"), step_interval(minutes))).alias("slot"),
    )
    return slots.select(
        "meter_id", "slot",
        F.when(F.col("slot") == F.col("bucket"), F.col("first")).alias("winner"),
        "prev",
    )


def daily_segments(raw: DataFrame, seeds: DataFrame | None = None, minutes: int = STEP_MINUTES,
                   measures=MEASURES) -> DataFrame:
    """The daily series' buckets with readings; see :func:`_segments`."""
    return _segments(raw, seeds, day_start(day_of("bucket")), minutes, measures)


def daily_slots(raw: DataFrame, seeds: DataFrame | None = None, minutes: int = STEP_MINUTES,
                measures=MEASURES) -> DataFrame:
    """Every slot of each meter-day holding readings, with its ``winner`` and ``prev``.

    Columns: ``meter_id``, ``slot``, ``winner`` (null when the half hour has no
    reading) and ``prev`` (null before the meter's first reading). ``raw`` must
    hold all history before the days of interest, or ``seeds`` must give each
    meter's latest reading before the earliest day in ``raw``.
    """
    return _expand(daily_segments(raw, seeds, minutes, measures), minutes)


def range_slots(raw: DataFrame, start, end, seeds: DataFrame | None = None,
                minutes: int = STEP_MINUTES) -> DataFrame:
    """Slots of one range ``[start, end)``: from ``start`` while ``slot <=`` the
    meter's last reading in the range, crossing midnights and empty days.

    ``raw`` may hold any history: readings outside the range are reduced to one
    seed per meter (its latest reading before ``start``), unless ``seeds`` is given.
    """
    start_dt = as_datetime(start)
    if not is_aligned(start_dt, minutes):
        raise ValueError(f"range start {start_dt} is not on a {minutes}-minute boundary")
    lo, hi = ntz(start_dt), ntz(end)
    in_range = raw.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    if seeds is None:
        seeds = latest_rows_before(raw, start_dt)
    return _expand(_segments(in_range, seeds, lo, minutes), minutes)


def latest_rows_before(raw: DataFrame, instant) -> DataFrame:
    """Each meter's whole raw row with the greatest timestamp strictly before ``instant``.

    Grouped by meter with ``max_by``, which aggregates partially on each map
    task, so a meter with a third of all rows is still reduced where it is read.
    """
    return latest_rows(raw.where(F.col("timestamp") < ntz(instant)), "meter_id")


def latest_rows(raw: DataFrame, *by: str) -> DataFrame:
    """The whole raw row with the greatest timestamp of each group."""
    row = F.struct(*[F.col(c) for c in raw.columns])
    return raw.groupBy(*by).agg(F.max_by(row, F.col("timestamp")).alias("_r")).select("_r.*")


def fill_measures(slots: DataFrame, measures=MEASURES) -> list[Column]:
    """``coalesce(winner.m, prev.m)`` for each measure, unrounded."""
    return [F.coalesce(F.col(f"winner.{m}"), F.col(f"prev.{m}")).alias(m) for m in measures]


def final_rows(slots: DataFrame, now, measures=MEASURES) -> DataFrame:
    """Final-table rows from slots: filled measures rounded half away from zero,
    the interpolation flag and the load time."""
    return slots.select(
        "meter_id",
        F.col("slot").alias("timestamp"),
        *[round_half_up(F.coalesce(F.col(f"winner.{m}"), F.col(f"prev.{m}"))).alias(m) for m in measures],
        F.col("winner").isNull().alias("Is_Interpolated"),
        ntz(now).alias("created_at"),
    )


def regularize_daily(raw: DataFrame, now, days: DataFrame | None = None,
                     seeds: DataFrame | None = None, minutes: int = STEP_MINUTES) -> DataFrame:
    """The final table's rows: each meter-day's 30-minute grid, forward-filled and flagged.

    ``days`` (``meter_id``, ``day``) limits the output to those meter-days;
    ``raw`` then needs only those days plus ``seeds`` (each meter's latest
    reading before them).
    """
    out = final_rows(daily_slots(raw, seeds, minutes), now)
    if days is not None:
        out = (out.withColumn(DAY, day_of("timestamp"))
               .join(days.select("meter_id", DAY), ["meter_id", DAY], "left_semi")
               .drop(DAY))
    return out.select(*FINAL_COLUMNS)


def regularize_range(raw: DataFrame, start, end, now, seeds: DataFrame | None = None,
                     minutes: int = STEP_MINUTES) -> DataFrame:
    """The gap-fill procedure over one range ``[start, end)`` for every meter."""
    return final_rows(range_slots(raw, start, end, seeds, minutes), now).select(*FINAL_COLUMNS)


def first_per_bucket(raw: DataFrame, minutes: int = STEP_MINUTES) -> DataFrame:
    """The earliest reading of each meter's bucket: ``meter_id, bucket, id, timestamp``."""
    return (
        raw.select("meter_id", "id", "timestamp")
        .withColumn("bucket", time_bucket("timestamp", minutes))
        .groupBy("meter_id", "bucket")
        .agg(F.min_by(F.struct("id", "timestamp"), F.col("timestamp")).alias("_w"))
        .select("meter_id", "bucket", "_w.id", "_w.timestamp")
    )


def day_last_readings(raw: DataFrame) -> DataFrame:
    """``meter_id, day, max_ts, n_rows`` for each meter-day holding readings."""
    return (
        raw.select("meter_id", "timestamp")
        .groupBy("meter_id", day_of("timestamp").alias(DAY))
        .agg(F.max("timestamp").alias("max_ts"), F.count(F.lit(1)).alias("n_rows"))
    )


def slot_grid(bounds: DataFrame, start: str = "start", end: str = "max_ts",
              minutes: int = STEP_MINUTES) -> DataFrame:
    """Explode ``(meter_id, start, end)`` rows into slots ``start + k*step <= end``."""
    return bounds.select(
        "meter_id",
        F.explode(F.sequence(F.col(start), F.col(end), step_interval(minutes))).alias("slot"),
    )


def daily_grid(raw: DataFrame, minutes: int = STEP_MINUTES) -> DataFrame:
    """Slots of every meter-day holding readings, from 00:00 to the day's last reading."""
    bounds = day_last_readings(raw).withColumn("start", day_start(DAY))
    return slot_grid(bounds, "start", "max_ts", minutes)


def grid_left_join(grid: DataFrame, winners: DataFrame) -> DataFrame:
    """Attach each slot's bucket winner (or nulls): ``meter_id, slot, winner_id, winner_timestamp``.

    A left equi-join on ``(meter_id, slot = bucket)``; slots never multiply
    since winners are unique per bucket.
    """
    w = winners.select("meter_id", F.col("bucket").alias("slot"),
                       F.col("id").alias("winner_id"), F.col("timestamp").alias("winner_timestamp"))
    return grid.join(w, ["meter_id", "slot"], "left")


def interpolated_flags(slots: DataFrame) -> DataFrame:
    return slots.select("meter_id", F.col("slot").alias("timestamp"),
                        F.col("winner").isNull().alias("Is_Interpolated"))


def coalesce_fill(slots: DataFrame, measures=MEASURES) -> DataFrame:
    return slots.select("meter_id", F.col("slot").alias("timestamp"), *fill_measures(slots, measures))


def _minutes_between(a: Column, b: Column) -> Column:
    """Whole minutes from ``a`` to ``b`` (wall clock, no zone)."""
    return F.timestamp_diff("MINUTE", a, b)


def fill_coverage_daily(raw: DataFrame, minutes: int = STEP_MINUTES) -> DataFrame:
    """Per meter-day of the regular series: slot, filled and real counts, first and last slot.

    Computed from bucket counts alone: a day's grid runs from 00:00 to the
    bucket of its last reading, and exactly its buckets with readings are real.
    """
    buckets = (raw.select("meter_id", "timestamp")
               .withColumn("bucket", time_bucket("timestamp", minutes))
               .withColumn(DAY, day_of("timestamp")))
    per_day = buckets.groupBy("meter_id", DAY).agg(
        F.count_distinct("bucket").alias("n_real"), F.max("bucket").alias("last_slot"))
    first_slot = day_start(DAY)
    n_slots = (_minutes_between(first_slot, F.col("last_slot")) / minutes + 1).cast("long")
    return per_day.select(
        "meter_id", DAY,
        n_slots.alias("n_slots"),
        (n_slots - F.col("n_real")).alias("n_filled"),
        F.col("n_real").cast("long").alias("n_real"),
        first_slot.alias("first_slot"),
        "last_slot",
    )


def gap_runs(raw: DataFrame, minutes: int = STEP_MINUTES) -> DataFrame:
    """Maximal runs of forward-filled slots per meter: ``gap_start, gap_end, n_slots``.

    Every bucket with readings closes the run of empty slots before it, which
    starts where the bucket's grid run starts; so runs come straight from the
    bucket segments without generating slots. Runs never cross midnight, as
    each day's grid ends on a real reading.
    """
    seg = daily_segments(raw, None, minutes, measures=[])
    gap_end = F.col("bucket") - step_interval(minutes)
    n = (_minutes_between(F.col("run_start"), F.col("bucket")) / minutes).cast("long")
    return (seg.where(F.col("run_start") < F.col("bucket"))
            .select("meter_id", F.col("run_start").alias("gap_start"), gap_end.alias("gap_end"),
                    n.alias("n_slots")))

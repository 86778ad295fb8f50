"""Loading clean readings into the raw table: first arrival wins, stored keys stay.

The raw table is append-only and keyed by ``(meter_id, timestamp)``. A batch
is de-duplicated by key with the earliest arrival ``(fetched_at, response_id,
position)`` winning, then anti-joined against the stored keys, so a corrected
value for a stored time is ignored and replaying a batch inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.times import day_of, ntz
from meterline.operators.normalize import round_ingest
from meterline.schema import DAY, ENERGY_REGISTERS, KEY, MEASURES, RAW_COLUMNS

ARRIVAL_ORDER = ["fetched_at", "response_id", "position"]


def dedupe_first_arrival(rows: DataFrame) -> DataFrame:
    """One row per ``(meter_id, timestamp)``: the first item to arrive.

    ``row_number() == 1`` over the key is planned by Catalyst as a window group
    limit, which keeps only each key's first row per map task before the
    shuffle; later copies and corrections never cross the network.
    """
    w = Window.partitionBy(*KEY).orderBy(*ARRIVAL_ORDER)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def anti_join_new(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows whose ``(meter_id, timestamp)`` the raw table does not hold.

    Repeated keys within ``rows`` all pass; de-duplication is not part of this step.
    """
    return rows.join(raw.select(*KEY), KEY, "left_anti")


def raw_for_span(raw: DataFrame, rows: DataFrame) -> DataFrame:
    """The raw rows that can collide with ``rows``: those of the calendar days they touch.

    The list of days is short whatever the number of rows. As text it holds any year, and
    with a day-partitioned raw table it prunes every other partition before the scan.
    """
    day = F.col(DAY) if DAY in raw.columns else day_of("timestamp")
    return raw.where(day.cast("string").isin(touched_days(rows)))


def touched_days(rows: DataFrame) -> list[str]:
    """The calendar days of the rows' times, as text; untimed rows have none."""
    days = rows.select(day_of("timestamp").cast("string")).distinct().collect()
    return [r[0] for r in days if r[0] is not None]


def new_readings(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """The rows a guarded append would insert: first arrivals whose key is not stored."""
    return anti_join_new(dedupe_first_arrival(batch), raw)


def classify_batch(items: DataFrame, raw: DataFrame) -> DataFrame:
    """Status of every item of a row-by-row load: ``new``, ``duplicate`` or ``invalid``.

    ``invalid``: no usable time. ``duplicate``: raw holds the key, or an earlier
    arrival in the batch has it. ``new``: the rest, one per key.
    Input: normalized rows kept with untimed items (``timestamp`` null).

    Each key's first arrival is found by an aggregate, which collapses a key
    repeated many times map-side before the shuffle; every item is then matched
    to its key's winner by a join, which adaptive execution splits when one key
    holds a large share of the batch. No window ever holds all copies of a key.
    """
    timed = items.where(F.col("timestamp").isNotNull())
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    winners = (timed.groupBy(*KEY).agg(F.min(arrival).alias("_first"))
               .join(raw.select(*KEY), KEY, "left_anti"))
    tagged = timed.join(winners, KEY, "left").select(
        *items.columns,
        F.when(F.coalesce(arrival == F.col("_first"), F.lit(False)), F.lit("new"))
        .otherwise(F.lit("duplicate")).alias("status"),
    )
    invalid = items.where(F.col("timestamp").isNull()).withColumn("status", F.lit("invalid"))
    return tagged.unionByName(invalid)


def assign_audit_columns(rows: DataFrame, last_id: int, now) -> DataFrame:
    """Give rows to append an ``id`` above ``last_id`` and ``created_at = now``.

    Rows are range-partitioned by ``(meter_id, timestamp)`` and sorted within
    partitions, so ``monotonically_increasing_id`` increases with the key: ids
    are distinct, greater than ``last_id``, and increase with time within a
    meter. Range partitioning splits even a very hot meter across tasks, and
    the ids stay stable if a task is retried (its partition is recomputed
    with the same bounds and order).
    """
    ordered = rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    return ordered.withColumn("id", F.monotonically_increasing_id() + F.lit(int(last_id) + 1)) \
                  .withColumn("created_at", ntz(now))


def raw_rows(rows: DataFrame) -> DataFrame:
    """Project rows with audit columns to the raw table's column order."""
    return rows.select(*RAW_COLUMNS)


def rebuild_scope(new_rows: DataFrame, raw_after: DataFrame) -> DataFrame:
    """Meter-days whose final rows must be rebuilt after ``new_rows`` landed.

    Each day gaining a row (``inserted``), and the meter's next later day that
    holds raw rows after the insert (``next``, unless inserted itself): its
    leading slots were filled from the previous day's last reading. ``raw_after``
    holds raw rows, or just the ``(meter_id, day)`` pairs that have any.
    """
    inserted = new_rows.select("meter_id", day_of("timestamp").alias(DAY)).distinct()
    first_day = inserted.agg(F.min(DAY).cast("string")).first()[0]
    if first_day is None:
        return inserted.withColumn("reason", F.lit("inserted")).where(F.lit(False))
    day = F.col(DAY) if DAY in raw_after.columns else day_of("timestamp")
    held = raw_after.select("meter_id", day.alias(DAY)).where(F.col(DAY) >= F.lit(first_day).cast("date"))
    held = held.join(inserted.select("meter_id").distinct(), "meter_id", "left_semi").unionByName(inserted).distinct()
    w = Window.partitionBy("meter_id").orderBy(DAY)
    nexts = (held.withColumn("_next", F.lead(DAY).over(w))
             .join(inserted, ["meter_id", DAY], "left_semi")
             .select("meter_id", F.col("_next").alias(DAY))
             .where(F.col(DAY).isNotNull())
             .join(inserted, ["meter_id", DAY], "left_anti")
             .distinct())
    return (inserted.withColumn("reason", F.lit("inserted"))
            .unionByName(nexts.withColumn("reason", F.lit("next"))))


def earlier_history(legacy: DataFrame, begins: DataFrame, meters: DataFrame) -> DataFrame:
    """Rows of the older history table for the days before each meter's raw data begins.

    ``begins``: ``meter_id`` and ``_begins``, that day or null. ``legacy`` holds one row per key. Its energy is already multiplied by the meter's billing
    factor, so it is divided by it again (null without a usable factor), and every measure
    is rounded as a load rounds it.
    """
    factor = F.when(F.col("multiplier") != 0, F.col("multiplier"))
    rows = (legacy.select(*KEY, *MEASURES)
            .join(begins, "meter_id", "left")
            .where(F.col("_begins").isNull() | (day_of("timestamp") < F.col("_begins")))
            .join(meters.select("meter_id", "multiplier"), "meter_id", "left")
            .select(*KEY, *[(F.col(m) / factor).alias(m) if m in ENERGY_REGISTERS else F.col(m) for m in MEASURES]))
    return round_ingest(rows)


__all__ = [
    "ARRIVAL_ORDER", "MEASURES", "anti_join_new", "assign_audit_columns", "classify_batch",
    "dedupe_first_arrival", "earlier_history", "new_readings", "raw_for_span", "raw_rows", "rebuild_scope",
    "touched_days",
]

"""Per-meter aggregates: cursors, last readings, load counts, key checks, billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.times import day_of, ntz
from meterline.schema import DAY, ENERGY_REGISTERS, KEY, RAW_COLUMNS


def high_water_mark(meters: DataFrame, raw: DataFrame) -> DataFrame:
    """Each registered meter's cursor: the date of its newest raw reading (null if none).

    Meters only present in raw are not listed.
    """
    latest = raw.groupBy("meter_id").agg(F.max("timestamp").alias("_max_ts"))
    return (meters.select("meter_id").distinct()
            .join(latest, "meter_id", "left")
            .select("meter_id", day_of("_max_ts").alias("latest_day")))


def last_reading_in_range(raw: DataFrame, start, end) -> DataFrame:
    """Each meter's greatest timestamp inside ``[start, end)``; the range's grid stops there."""
    return (raw.where((F.col("timestamp") >= ntz(start)) & (F.col("timestamp") < ntz(end)))
            .groupBy("meter_id").agg(F.max("timestamp").alias("max_ts")))


def last_reading_per_day(raw: DataFrame) -> DataFrame:
    """``meter_id, day, max_ts, n_rows`` per meter and calendar day holding readings."""
    return (raw.groupBy("meter_id", day_of("timestamp").alias(DAY))
            .agg(F.max("timestamp").alias("max_ts"), F.count(F.lit(1)).alias("n_rows")))


def latest_before(raw: DataFrame, instant) -> DataFrame:
    """Each meter's newest raw row strictly before ``instant``: ``meter_id, id, timestamp``."""
    return (raw.where(F.col("timestamp") < ntz(instant))
            .groupBy("meter_id")
            .agg(F.max_by(F.struct("id", "timestamp"), F.col("timestamp")).alias("_r"))
            .select("meter_id", "_r.id", "_r.timestamp"))


def key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Key violations: ``(meter_id, timestamp)`` values that are null or repeated.

    One row per table and key value with ``n_rows``; null parts group together.
    """
    out = None
    for name, df in tables.items():
        v = (df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("meter_id").isNull() | F.col("timestamp").isNull() | (F.col("n_rows") > 1))
             .select(F.lit(name).alias("table_name"), *KEY, "n_rows"))
        out = v if out is None else out.unionByName(v)
    return out


def legacy_dedupe(legacy: DataFrame) -> DataFrame:
    """One row per ``(meter_id, timestamp)`` of the older history table: the smallest id."""
    w = Window.partitionBy(*KEY).orderBy("id")
    return (legacy.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).select(*RAW_COLUMNS))


def billing_energy(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """The four energy registers times each meter's billing factor (``multiplier``).

    Nothing else is multiplied. A null register, a null factor or an
    unregistered meter gives null. The registry has one row per meter, so it is
    joined as a small dimension (Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise).
    """
    factors = meters.select("meter_id", F.col("multiplier").alias("_factor"))
    joined = raw.select("id", "meter_id", "timestamp", *ENERGY_REGISTERS).join(factors, "meter_id", "left")
    return joined.select("id", "meter_id", "timestamp",
                         *[(F.col(c) * F.col("_factor")).alias(c) for c in ENERGY_REGISTERS])


def load_counts(requested: DataFrame, items: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ``(meter_id, day)``: items fetched, rows offered after cleaning, rows new to raw.

    ``requested``: the ``(meter_id, day)`` pairs to report; ``items``: ``meter_id``,
    ``request_day`` and ``timestamp`` (null without a usable time) of every item; ``stored``:
    raw keys. ``inserted`` counts distinct keys of a day's items that raw does not hold.

    Items are read once. They are counted by request and time first, which collapses repeats
    where they are read; each time then meets the stored keys and adds to all three counts.
    """
    times = items.groupBy("meter_id", F.col("request_day").alias(DAY), "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    known = times.join(stored.select(*KEY, F.lit(True).alias("_stored")), KEY, "left")
    timed = F.col("timestamp").isNotNull()
    counted = known.select("meter_id", DAY, F.col("_n").alias("fetched"), F.when(timed, F.col("_n")).alias("offered"),
                           (timed & F.col("_stored").isNull()).cast("int").alias("inserted"))
    names = ["fetched", "offered", "inserted"]
    nothing = requested.select("meter_id", DAY, F.lit(True).alias("_asked"), *[F.lit(0).alias(c) for c in names])
    return (counted.withColumn("_asked", F.lit(False)).unionByName(nothing)
            .groupBy("meter_id", DAY)
            .agg(F.max("_asked").alias("_asked"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
            .where("_asked").drop("_asked"))

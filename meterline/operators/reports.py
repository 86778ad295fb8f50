"""Reports over stored readings: energy used, load profiles, meters behind, missed corrections.

Readings are reduced per meter and period by aggregates, which collapse a busy meter's rows
before the shuffle. Only the much smaller per-period rows meet a join or a window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up
from meterline.functions.times import STEP_MINUTES, as_date, day_literal, day_of, ntz
from meterline.operators.gapfill import daily_segments
from meterline.operators.loading import ARRIVAL_ORDER
from meterline.schema import DAY, ENERGY_REGISTERS, KEY, MEASURES


def _half_hour(time: Column) -> Column:
    """The half hour of the day, from 0 (00:00) to 47 (23:30)."""
    return (F.hour(time) * 2 + F.floor(F.minute(time) / STEP_MINUTES)).cast("int")


def consumption_daily(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Energy imported per meter and day, between the day's first and last register readings.

    Readings without a register value do not count; a day with none has null energy and
    times. An unregistered meter, or one without a factor, has null energy. ``has_filled``
    tells whether the day's regular series has filled slots: the half hours with readings
    are kept as bits of one number, and a zero below the highest bit is a filled slot.
    """
    read_at = F.when(F.col("energy_kWh").isNotNull(), F.col("timestamp"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _half_hour(F.col("timestamp")))
    days = raw.groupBy("meter_id", day_of("timestamp").alias(DAY)).agg(
        F.min(read_at).alias("first_at"), F.max(read_at).alias("last_at"),
        (F.max_by("energy_kWh", read_at) - F.min_by("energy_kWh", read_at)).alias("_rise"),
        F.bit_or(bit).alias("_slots"))
    factors = meters.select("meter_id", "multiplier")
    return days.join(factors, "meter_id", "left").select(
        "meter_id", DAY, "first_at", "last_at",
        (F.col("_rise") * F.col("multiplier")).alias("energy_kWh"),
        (F.col("_slots").bitwiseAND(F.col("_slots") + 1) != 0).alias("has_filled"))


def billing_monthly(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Billable energy per meter and calendar month, for each of the four registers.

    A month runs from the register's last value before it (at any age), or from its own first
    value if there is none, to its last value. So the months of a meter add up to the whole
    rise of the register. A register without a value in the month has null energy.
    """
    def read_at(register):
        return F.when(F.col(register).isNotNull(), F.col("timestamp"))

    months = raw.groupBy("meter_id", F.trunc(day_of("timestamp"), "month").alias("month")).agg(
        *[F.min_by(r, read_at(r)).alias(f"_first_{r}") for r in ENERGY_REGISTERS],
        *[F.max_by(r, read_at(r)).alias(f"_last_{r}") for r in ENERGY_REGISTERS])
    before = Window.partitionBy("meter_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opened = months.select("*", *[
        F.coalesce(F.last(f"_last_{r}", ignorenulls=True).over(before), F.col(f"_first_{r}")).alias(f"_open_{r}")
        for r in ENERGY_REGISTERS])
    factors = meters.select("meter_id", "customer_code", "multiplier")
    return opened.join(factors, "meter_id", "left").select(
        "meter_id", "month", "customer_code",
        *[((F.col(f"_last_{r}") - F.col(f"_open_{r}")) * F.col("multiplier")).alias(r) for r in ENERGY_REGISTERS])


def load_profile(raw: DataFrame) -> DataFrame:
    """Each meter's typical week: mean and peak active power by weekday and half hour.

    Taken from the slots of the regular daily series that hold a reading, with the series'
    own power (a reading without power takes that of the reading before the slot). Of equal
    peaks the earliest counts.
    """
    slots = daily_segments(raw, measures=["power_total"]).select(
        "meter_id", F.col("bucket").alias("slot"),
        round_half_up(F.coalesce("first.power_total", "prev.power_total")).alias("power"))
    slot = F.col("slot")
    earlier_first = F.timestamp_diff("MINUTE", slot, ntz(_dt.datetime(2000, 1, 1)))
    return (slots.where(F.col("power").isNotNull())
            .groupBy("meter_id", (F.weekday(slot) + 1).alias("weekday"), _half_hour(slot).alias("half_hour"))
            .agg(F.count(F.lit(1)).alias("n_slots"), F.avg("power").alias("mean_power"),
                 F.max("power").alias("peak_power"),
                 F.max_by(slot, F.struct("power", earlier_first)).alias("peak_at")))


def stale_meters(meters: DataFrame, raw: DataFrame, today, max_days: int = 1) -> DataFrame:
    """Meters in service whose newest reading is more than ``max_days`` days before ``today``.

    A meter that never reported counts from the day it was installed.
    """
    newest = raw.groupBy("meter_id").agg(F.max("timestamp").alias("newest_reading"))
    behind = F.date_diff(day_literal(as_date(today)), F.coalesce(day_of("newest_reading"), F.col("installed_on")))
    return (meters.where(F.col("removed_on").isNull()).select("meter_id", "installed_on")
            .join(newest, "meter_id", "left")
            .select("meter_id", "newest_reading", behind.alias("days_behind"))
            .where(F.col("days_behind") > max_days))


def missed_corrections(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Measures of kept readings for which a later delivery brought another value.

    ``deliveries``: normalized rows with their arrival columns. Loads keep what is stored, or
    else the first delivery, so a correction never reaches the raw table by itself. One row
    per key and measure, with the kept value, the latest value that is not null, and the
    response that brought it.
    """
    arrival = [F.col(c) for c in ARRIVAL_ORDER]
    delivered = deliveries.groupBy(*KEY).agg(
        F.min_by(F.struct(*MEASURES), F.struct(*arrival)).alias("_first"),
        *[F.max(F.when(F.col(m).isNotNull(), F.struct(*arrival, F.col(m).alias("value")))).alias(f"_latest_{m}")
          for m in MEASURES])
    stored = raw.select(*KEY, F.struct(*MEASURES).alias("_stored"))
    kept = delivered.join(stored, KEY, "left").withColumn("_kept", F.coalesce("_stored", "_first"))
    compared = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_kept.{m}").alias("kept_value"),
                 F.col(f"_latest_{m}.value").alias("latest_value"), F.col(f"_latest_{m}.response_id").alias("response_id"))
        for m in MEASURES])
    return (kept.select(*KEY, F.inline(compared))
            .where(F.col("latest_value").isNotNull() & ~F.col("latest_value").eqNullSafe(F.col("kept_value"))))

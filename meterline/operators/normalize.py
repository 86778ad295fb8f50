"""Landed items to clean typed readings: time, numbers, phase means, names, rounding.

Every step is a column expression over the item rows of
:func:`meterline.sources.landing.payload_scan`; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.numbers import phase_mean, round_half_even_exact, with_safe_doubles
from meterline.functions.times import parse_display_time, parse_iso_time, reading_time
from meterline.schema import DIRECT_FIELDS, MEASURES, NUMERIC_FIELDS, PHASE_MEANS

ITEM_KEY = ["response_id", "position"]
ARRIVAL = ["fetched_at", "response_id", "position"]

# Measures copied from one field, in the order the rename step lists them.
RENAMED = [
    "voltage_AB", "voltage_BC", "voltage_CA", "voltage_AN", "voltage_BN", "voltage_CN",
    "current_A", "current_B", "current_C", "power_A", "power_B", "power_C", "power_total",
    "energy_kWh", "energy_bt", "energy_cd", "energy_td",
]


def numeric_fields(items: DataFrame, fields=NUMERIC_FIELDS) -> DataFrame:
    """Each numeric field as a double, null when it is not a clean finite number."""
    return with_safe_doubles(items, ITEM_KEY, list(fields))


def iso_times(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_KEY, parse_iso_time("ngaygio").alias("iso_time"))


def fallback_times(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_KEY, reading_time("ngaygio", "gio").alias("time"))


def display_times(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_KEY, parse_display_time("gio").alias("display_time"))


def _numbers(items: DataFrame, keep: list[str]) -> DataFrame:
    """Each numeric field converted once, as ``_n_<field>``, beside the ``keep`` columns.

    Phase fields feed both a measure and a mean; converting them in their own
    projections lets Catalyst evaluate each conversion once rather than inline it
    into every expression that reads it.
    """
    return with_safe_doubles(items, keep, NUMERIC_FIELDS, prefix="_n_")


def _renamed():
    return [F.col(f"_n_{DIRECT_FIELDS[m]}").alias(m) for m in RENAMED]


def _means():
    return [phase_mean(*[F.col(f"_n_{f}") for f in PHASE_MEANS[m]]).alias(m) for m in PHASE_MEANS]


def project_rename(items: DataFrame) -> DataFrame:
    """The fields the job reads under their stored names, unrounded.

    ``power_total`` is the meter's own total, never the sum of phases; energy
    registers are never multiplied.
    """
    return _numbers(items, ITEM_KEY).select(*ITEM_KEY, *_renamed())


def phase_average(items: DataFrame) -> DataFrame:
    """The four three-phase means, unrounded; null unless all three phases exist."""
    return _numbers(items, ITEM_KEY).select(*ITEM_KEY, *_means())


def unrounded_readings(items: DataFrame, keep_untimed: bool = False) -> DataFrame:
    """Items with a reading time, their 21 measures unrounded, plus identity and arrival."""
    timed = items.select("response_id", "position", "meter_id", "request_day", "fetched_at",
                         reading_time("ngaygio", "gio").alias("timestamp"), *NUMERIC_FIELDS)
    out = _numbers(timed, ["response_id", "position", "meter_id", "request_day", "fetched_at", "timestamp"]) \
        .select("response_id", "position", "meter_id", "request_day", "fetched_at", "timestamp",
                *_renamed(), *_means())
    if not keep_untimed:
        out = out.where(F.col("timestamp").isNotNull())
    return out.select("response_id", "position", "meter_id", "request_day", "fetched_at",
                      "timestamp", *MEASURES)


def round_ingest(rows: DataFrame, measures=MEASURES) -> DataFrame:
    """Round each measure to 2 places by its exact binary value, ties to even."""
    keep = [c for c in rows.columns if c not in measures]
    return rows.select(*keep, *[round_half_even_exact(m).alias(m) for m in measures])


def normalize_readings(items: DataFrame, keep_untimed: bool = False) -> DataFrame:
    """Clean typed readings: one row per item with a usable time.

    Columns: ``response_id, position, meter_id, request_day, fetched_at,
    timestamp`` and the 21 measures rounded as the loader stores them.
    ``meter_id`` is the response's (the request's meter). Repeated items stay;
    de-duplication is a separate step. With ``keep_untimed`` items without a
    time are kept with a null ``timestamp`` (for reject reporting).
    """
    return round_ingest(unrounded_readings(items, keep_untimed))


def item_times(items: DataFrame) -> DataFrame:
    """Each item's meter, requested day and reading time (null when unusable), for counts."""
    return items.select("meter_id", "request_day", reading_time("ngaygio", "gio").alias("timestamp"))


def drop_untimed(items: DataFrame) -> DataFrame:
    """Items that carry a usable reading time (their measures may all be null)."""
    return (items.select(*ITEM_KEY, reading_time("ngaygio", "gio").alias("timestamp"))
            .where(F.col("timestamp").isNotNull()))

"""What a scheduled run fetches, loads and rebuilds, per meter and day.

The plan is a ``(meter_id, day)`` DataFrame, never a driver-side loop: a run
covers every meter's days in one pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.times import as_date
from meterline.operators.aggregates import high_water_mark
from meterline.schema import DAY

DEFAULT_START = _dt.date(2025, 12, 1)


def resume_plan(meters: DataFrame, raw: DataFrame, today, start=DEFAULT_START,
                lookback_days: int = 1) -> DataFrame:
    """Days to fetch and rebuild: from each meter's cursor minus the look-back
    (or ``start`` when it has no readings) through ``today``.

    ``lookback_days=1`` is the current schedule (re-reads the day before the
    newest stored day, whose readings may still have been arriving);
    ``lookback_days=0`` is the older one. ``raw`` needs only ``meter_id`` and
    ``timestamp``: the raw table itself, or its day log.
    """
    hwm = high_water_mark(meters, raw)
    first = F.coalesce(F.date_sub(F.col("latest_day"), int(lookback_days)), F.lit(as_date(start)))
    today_lit = F.lit(as_date(today))
    return (hwm.withColumn("_first", first)
            .where(F.col("_first") <= today_lit)
            .select("meter_id", F.explode(F.sequence(F.col("_first"), today_lit)).alias(DAY)))


def meter_day_select(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Items of responses whose request matches a planned ``(meter_id, day)`` exactly."""
    keys = plan.select("meter_id", F.col(DAY).alias("request_day")).distinct()
    return items.join(keys, ["meter_id", "request_day"], "left_semi")


def responses_for_plan(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Landed responses whose request matches a planned ``(meter_id, day)``.

    Selecting on the response rows, before bodies are parsed, means a run
    parses only the bodies of its planned days, however many earlier runs the
    landing holds. The optimizer does not move this join below the parse by
    itself. Parsing the result gives the same items as
    :func:`meter_day_select` over all items.
    """
    keys = plan.select("meter_id", F.col(DAY).alias("request_day")).distinct()
    return responses.join(keys, ["meter_id", "request_day"], "left_semi")


def days_with_items(items: DataFrame) -> DataFrame:
    return items.select("meter_id", F.col("request_day").alias(DAY)).distinct()


def skip_empty_days(plan: DataFrame, items: DataFrame) -> DataFrame:
    """Planned meter-days for which the landing holds at least one item (timed or not)."""
    return plan.select("meter_id", DAY).join(days_with_items(items), ["meter_id", DAY], "left_semi")


def empty_or_failed_days(plan: DataFrame, items: DataFrame, response_counts: DataFrame) -> DataFrame:
    """Planned meter-days with no item in any response, with why.

    ``n_responses``: distinct responses for the pair; ``n_failed``: those with a
    status other than 200, or a body that is null, does not parse or lacks the
    items array. ``response_counts`` comes from
    :func:`meterline.sources.landing.response_item_counts`.
    """
    failed = (F.col("http_status") != 200) | F.col("n_items").isNull()
    per_day = (response_counts.groupBy("meter_id", F.col("request_day").alias(DAY))
               .agg(F.count_distinct("response_id").alias("n_responses"),
                    F.count_distinct(F.when(failed, F.col("response_id"))).alias("n_failed")))
    empty = plan.select("meter_id", DAY).distinct().join(days_with_items(items), ["meter_id", DAY], "left_anti")
    return (empty.join(per_day, ["meter_id", DAY], "left")
            .select("meter_id", DAY,
                    F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
                    F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed")))

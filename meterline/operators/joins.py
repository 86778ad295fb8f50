"""The backward as-of join: for each left row, the latest right row strictly before it.

Spark has no as-of join operator, and a correlated ``LATERAL ... LIMIT 1`` plans as a
nested-loop join. Here both sides are dealt out once, by meter and *period* (a week by
default), and a running value within each period finds the latest right row. What happened
before a period comes from a small table of each period's last right row: the latest one of
earlier periods joins the period as a row of its own. No task holds more than one meter's
rows of one period, however much of the table the meter has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 7


def with_carried_rows(rows: DataFrame, payload: list[str], time: str, by: str = "meter_id", period_days: int = PERIOD_DAYS) -> DataFrame:
    """``rows`` with their ``_period``, plus each period's latest reading of earlier periods.

    Rows with a true ``_reading`` are readings. A carried one keeps its time and ``payload``
    and has nulls in all other columns. The small table takes two exchanges of at most one
    row per meter and period and map task; ``rows`` themselves are not moved.
    """
    rows = rows.withColumn("_period", F.floor(F.unix_date(F.to_date(time)) / period_days))
    read_at = F.when(F.col("_reading"), F.col(time))
    # One aggregate per column keeps them all in a hash aggregate, which a struct would not.
    last = rows.groupBy(by, "_period").agg(F.max(read_at).alias(time), *[F.max_by(c, read_at).alias(c) for c in payload])
    earlier = Window.partitionBy(by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    reading = F.when(F.col(time).isNotNull(), F.struct(time, *payload))
    carried = (last.select(by, "_period", F.last(reading, ignorenulls=True).over(earlier).alias("_carried"))
               .where(F.col("_carried").isNotNull())
               .select(by, "_period", "_carried.*", F.lit(True).alias("_reading")))
    return rows.unionByName(carried, allowMissingColumns=True)


def asof_previous(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
                  payload: list[str], by: str = "meter_id", prefix: str = "prev_",
                  period_days: int = PERIOD_DAYS) -> DataFrame:
    """Left rows plus ``prefix + c`` for each ``payload`` column of the matching right row.

    The match is the right row with the greatest ``right_time`` strictly less
    than ``left_time`` for the same ``by`` value; nulls when there is none.
    """
    values = [f"_value_{c}" for c in payload]
    asked = left.select(F.col(by), F.col(left_time).alias("_time"), F.lit(False).alias("_reading"), F.struct(*left.columns).alias("_left"))
    given = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(by), F.col(right_time).alias("_time"), F.lit(True).alias("_reading"), *[F.col(c).alias(v) for c, v in zip(payload, values, strict=True)])
    rows = with_carried_rows(asked.unionByName(given, allowMissingColumns=True), values, "_time", by, period_days)
    # A left row sorts before a right one of the same time.
    before = Window.partitionBy(by, "_period").orderBy("_time", "_reading").rowsBetween(Window.unboundedPreceding, -1)
    match = F.last(F.when(F.col("_reading"), F.struct(*values)), ignorenulls=True).over(before)
    return (rows.withColumn("_match", match).where(~F.col("_reading"))
            .select("_left.*", *[F.col(f"_match.{v}").alias(prefix + c) for c, v in zip(payload, values, strict=True)]))

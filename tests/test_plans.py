"""Physical plans of the main jobs: no nested-loop joins, Python UDFs or single-partition
steps, and scans that read only the columns and day partitions a job needs."""

import datetime as dt

import pytest

from meterline.operators import gapfill, joins, normalize
from meterline.sources import landing, tables

NOW = dt.datetime(2026, 1, 10, 7)
FORBIDDEN = ["NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition"]


def _executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/raw_readings.parquet")
    items = landing.payload_scan(landing.read_responses(spark, f"{data_dir}/api_responses.parquet"))
    grid = gapfill.daily_grid(raw)
    return {
        "normalize": normalize.normalize_readings(items),
        "range": gapfill.regularize_range(raw, dt.datetime(2025, 12, 20), dt.datetime(2025, 12, 27), NOW),
        "daily": gapfill.regularize_daily(raw, NOW),
        "asof": joins.asof_previous(grid, raw, "slot", "timestamp", ["id"]),
    }


@pytest.mark.parametrize("job", ["normalize", "range", "daily", "asof"])
def test_no_forbidden_operators(spark, sf001, job):
    plan = _executed_plan(_jobs(spark, sf001)[job])
    assert [op for op in FORBIDDEN if op in plan] == []


def test_daily_series_reads_only_the_columns_it_needs(spark, sf001):
    plan = _executed_plan(gapfill.regularize_daily(spark.read.parquet(f"{sf001}/raw_readings.parquet"), NOW))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("created_at" not in line.split("ReadSchema")[-1] for line in scans)


def test_range_scan_of_the_day_table_prunes_partitions(spark, sf001, tmp_dir):
    raw_path = f"{tmp_dir}/raw"
    tables.init_raw_table(spark.read.parquet(f"{sf001}/raw_readings.parquet"), raw_path)
    scan = tables.table_scan(tables.read_raw(spark, raw_path), dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 15))
    plan = _executed_plan(scan)
    line = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(day" in line and "PushedFilters: [IsNotNull(timestamp)" in line


def test_the_daily_series_deals_readings_out_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    series = gapfill.regularize_daily(raw, NOW)
    series.collect()
    plan = series._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Two steps read the shuffled readings, the second one without another shuffle.
    assert plan.count("ReusedExchange") == 1 and plan.count("FileScan parquet") == 1


def test_the_asof_join_deals_rows_out_once(spark, sf001):
    """Besides two small tables: each period's last reading, and the same by meter."""
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    slots = raw.select("meter_id", "timestamp").withColumnRenamed("timestamp", "slot")
    plan = joins.asof_previous(slots, raw, "slot", "timestamp", ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan

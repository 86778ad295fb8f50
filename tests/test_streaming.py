"""Streams give the batch result however the landing is split, and survive restarts."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterline.operators import gapfill, normalize
from meterline.plans import jobs
from meterline.schema import DAY, READING_COLUMNS
from meterline.sources import landing, tables
from meterline.streaming import ingest

NOW = dt.datetime(2026, 1, 10, 7)


def _split_landing(spark, sf_dir, out):
    """Write the landing as one file per run, oldest run first (arrival order)."""
    responses = spark.read.parquet(f"{sf_dir}/api_responses.parquet")
    for (batch_id,) in responses.select("batch_id").distinct().orderBy("batch_id").collect():
        responses.where(F.col("batch_id") == batch_id).coalesce(1).write.parquet(f"{out}/run={batch_id}")
    return f"{out}/run=*"


def _rows(df):
    return sorted(tuple(r) for r in df.select(*READING_COLUMNS).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_dir):
    landing_glob = _split_landing(spark, sf001, f"{tmp_dir}/landing")
    raw_source = spark.read.parquet(f"{sf001}/raw_readings.parquet")

    batch_raw = f"{tmp_dir}/batch-raw"
    tables.init_raw_table(raw_source, batch_raw)
    items = landing.payload_scan(landing.read_responses(spark, f"{sf001}/api_responses.parquet"))
    expected = jobs.load_batch(spark, normalize.normalize_readings(items), batch_raw, f"{tmp_dir}/w", NOW)

    stream_raw, checkpoint = f"{tmp_dir}/stream-raw", f"{tmp_dir}/ckpt"
    tables.init_raw_table(raw_source, stream_raw)
    ingest.stream_ingest(spark, landing_glob, stream_raw, checkpoint, NOW, files_per_batch=1)
    got = ingest.appended_rows(spark, checkpoint)
    assert got.select("epoch").distinct().count() > 1
    assert _rows(got) == _rows(expected)

    count = tables.read_raw(spark, stream_raw).count()
    ingest.stream_ingest(spark, landing_glob, stream_raw, checkpoint, NOW, files_per_batch=1)
    assert tables.read_raw(spark, stream_raw).count() == count


def test_replayed_epoch_inserts_nothing(spark, sf001, tmp_dir):
    raw_path = f"{tmp_dir}/raw"
    tables.init_raw_table(spark.read.parquet(f"{sf001}/raw_readings.parquet"), raw_path)
    responses = landing.read_responses(spark, f"{sf001}/api_responses.parquet")
    first = ingest.load_epoch(spark, responses, raw_path, f"{tmp_dir}/state", 0, NOW)
    count = tables.read_raw(spark, raw_path).count()
    again = ingest.load_epoch(spark, responses, raw_path, f"{tmp_dir}/state", 0, NOW)
    assert tables.read_raw(spark, raw_path).count() == count
    assert _rows(first) == _rows(again)


def test_late_rebuild_matches_from_scratch(spark, sf001, tmp_dir):
    landing_glob = _split_landing(spark, sf001, f"{tmp_dir}/landing")
    raw_path, final_path, checkpoint = f"{tmp_dir}/raw", f"{tmp_dir}/final", f"{tmp_dir}/ckpt"
    tables.init_raw_table(spark.read.parquet(f"{sf001}/raw_readings.parquet"), raw_path)
    tables.init_final_table(spark, final_path)
    ingest.stream_late_rebuild(spark, landing_glob, raw_path, final_path, checkpoint, NOW, files_per_batch=2)
    scope = ingest.rebuilt_scope(spark, checkpoint)
    final = tables.read_final(spark, final_path).join(scope, ["meter_id", DAY], "left_semi").drop(DAY)
    scratch = (gapfill.regularize_daily(tables.read_raw(spark, raw_path), NOW)
               .withColumn(DAY, F.to_date("timestamp")).join(scope, ["meter_id", DAY], "left_semi").drop(DAY))
    assert final.count() > 0
    assert final.exceptAll(scratch).count() == 0 and scratch.exceptAll(final).count() == 0


def test_replay_after_a_stop_before_logging_logs_and_appends(spark, sf001, tmp_dir):
    stored = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    responses = landing.read_responses(spark, f"{sf001}/api_responses.parquet")
    done_path, stopped_path, state = f"{tmp_dir}/raw-done", f"{tmp_dir}/raw-stopped", f"{tmp_dir}/state"
    tables.init_raw_table(stored, done_path)
    tables.init_raw_table(stored, stopped_path)
    staged = ingest.load_epoch(spark, responses, done_path, state, 0, NOW)
    # The second table stands for one whose run stopped after staging the epoch,
    # before its ids were logged or its rows appended.
    ingest.load_epoch(spark, responses, stopped_path, state, 0, NOW)
    assert tables.last_id(spark, stopped_path) == staged.agg(F.max("id")).first()[0]
    assert tables.read_raw(spark, stopped_path).count() == tables.read_raw(spark, done_path).count()


def test_files_that_come_in_the_wrong_order_give_the_same_rows(spark, sf001, tmp_dir, monkeypatch):
    _split_landing(spark, sf001, f"{tmp_dir}/landing")
    files = sorted(Path(f"{tmp_dir}/landing").glob("run=*/*.parquet"))
    for age, file in enumerate(files):
        os.utime(file, (1_700_000_000 - age * 3600,) * 2)
    raw_source = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    tables.init_raw_table(raw_source, f"{tmp_dir}/batch-raw")
    items = landing.payload_scan(landing.read_responses(spark, f"{sf001}/api_responses.parquet"))
    expected = jobs.load_batch(spark, normalize.normalize_readings(items), f"{tmp_dir}/batch-raw", f"{tmp_dir}/w", NOW)

    raw_path, checkpoint = f"{tmp_dir}/raw", f"{tmp_dir}/ckpt"
    tables.init_raw_table(raw_source, raw_path)

    def run():
        ingest.stream_ingest(spark, f"{tmp_dir}/landing/run=*", raw_path, checkpoint, NOW, files_per_batch=3)

    # The first run stops after its rows were staged and before they are in the table.
    with monkeypatch.context() as patch:
        def stop(*args, **kwargs):
            raise KeyboardInterrupt
        patch.setattr(tables, "write_raw", stop)
        with pytest.raises(KeyboardInterrupt):
            run()
    run()
    added = tables.read_raw(spark, raw_path).join(raw_source, ["meter_id", "timestamp"], "left_anti")
    assert _rows(added) == _rows(expected) == _rows(ingest.appended_rows(spark, checkpoint))

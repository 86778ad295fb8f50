"""Structured Streaming: load landed responses into raw, and rebuild touched days.

The landing is read as a file stream (``readStream`` over the landing folder with the
declared response schema). State lives in the tables, not in a streaming state store: no
watermark is used, because a watermark would drop old readings that the append-if-absent
rule still accepts.

Order of arrival. Files reach a stream by modification time, which copying or re-delivery can
turn around, while the reading that was *fetched* first must win. A micro-batch therefore
only parses its responses and stages the readings under ``<state>/batch/epoch=<id>``. Once
the stream has caught up, one load takes all epochs staged since the last one, and picks
each key's first arrival among them.

Exactly once. A replayed micro-batch overwrites its own stage. A load writes the rows it will
append under ``<state>/append/load=<last epoch>`` first. After a stop the next run finds them
and appends only what raw lacks. A load counts as finished when everything that follows from
it (the rebuild, too) is done; until then each run repeats it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.loading import assign_audit_columns, new_readings, raw_for_span, rebuild_scope
from meterline.operators.normalize import normalize_readings
from meterline.plans.jobs import rebuild_days
from meterline.schema import DAY, KEY, RAW_COLUMNS, READING_COLUMNS, RESPONSE_SCHEMA
from meterline.sources import tables
from meterline.sources.landing import payload_scan


_exists = tables.path_exists


def read_landing_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder (Parquet response files) as a stream, oldest files first."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_path)


def stage_epoch(responses: DataFrame, state_path: str, epoch_id: int) -> None:
    """Parse one micro-batch and keep its readings for the next load."""
    normalize_readings(payload_scan(responses)).write.mode("overwrite").parquet(f"{state_path}/batch/epoch={int(epoch_id)}")


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the complete stages below a folder, such as 3 for ``epoch=3``."""
    return sorted(int(p.rsplit("=", 1)[1]) for p in tables.subfolders(spark, path) if _exists(spark, f"{p}/_SUCCESS"))


def load_staged(spark: SparkSession, raw_path: str, state_path: str, last_epoch: int, now) -> DataFrame:
    """Append the new readings of all epochs after the last load up to ``last_epoch``; return them.

    A repeated load appends what is missing of the rows it chose before.
    """
    append_stage = f"{state_path}/append/load={int(last_epoch)}"
    replay = _exists(spark, f"{append_stage}/_SUCCESS")
    if not replay:
        loaded = max((n for n in _numbers(spark, f"{state_path}/append") if n < last_epoch), default=-1)
        epochs = [n for n in _numbers(spark, f"{state_path}/batch") if loaded < n <= last_epoch]
        rows = spark.read.option("basePath", f"{state_path}/batch").parquet(*[f"{state_path}/batch/epoch={n}" for n in epochs])
        fresh = new_readings(rows, raw_for_span(tables.read_raw(spark, raw_path), rows))
        new_stage = f"{state_path}/new/load={int(last_epoch)}"
        fresh.select(*READING_COLUMNS, "epoch").write.mode("overwrite").parquet(new_stage)
        with_ids = assign_audit_columns(spark.read.parquet(new_stage), tables.last_id(spark, raw_path), now)
        with_ids.select(*RAW_COLUMNS, "epoch").write.mode("overwrite").parquet(append_stage)
    appended = spark.read.parquet(append_stage)
    rows = appended
    if replay:
        # An earlier attempt may have stopped after appending some of the rows.
        rows = appended.join(raw_for_span(tables.read_raw(spark, raw_path), appended).select(*KEY), KEY, "left_anti")
    # The logs hold maxima, so logging again is harmless.
    tables.log_ids(appended, raw_path)
    tables.write_raw(rows, raw_path, mode="append")
    tables.log_cursors(appended, raw_path)
    return appended


def load_epoch(spark: SparkSession, responses: DataFrame, raw_path: str, state_path: str,
               epoch_id: int, now) -> DataFrame:
    """Stage one micro-batch and load it at once; return the rows it adds."""
    stage_epoch(responses, state_path, epoch_id)
    return load_staged(spark, raw_path, state_path, epoch_id, now)


def _run(spark: SparkSession, landing_path: str, raw_path: str, checkpoint_path: str, now, files_per_batch: int | None,
         after_load: Callable[[DataFrame, int], None]) -> None:
    """Stage everything new in the landing, then finish earlier loads and make the next one."""
    state = f"{checkpoint_path}/_epochs"
    query = (read_landing_stream(spark, landing_path, files_per_batch).writeStream
             .foreachBatch(lambda batch, epoch_id: stage_epoch(batch, state, epoch_id))
             .option("checkpointLocation", f"{checkpoint_path}/stream")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    loads = {*_numbers(spark, f"{state}/append"), *_numbers(spark, f"{state}/batch")[-1:]}
    for load in sorted(loads.difference(_numbers(spark, f"{state}/finished"))):
        after_load(load_staged(spark, raw_path, state, load, now), load)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{state}/finished/load={load}")


def appended_rows(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Every row the stream has appended to raw so far, with its ``epoch``."""
    path = f"{checkpoint_path}/_epochs/append"
    if not _exists(spark, path):
        return spark.createDataFrame([], tables.RAW_SCHEMA)
    return spark.read.parquet(path)


def stream_ingest(spark: SparkSession, landing_path: str, raw_path: str, checkpoint_path: str,
                  now=None, files_per_batch: int | None = None) -> None:
    """Load everything new in the landing into raw exactly once, then stop.

    Runs with ``availableNow``: it processes what has landed since the last
    checkpoint and returns; rerunning later resumes from the checkpoint.
    """
    now = now or _dt.datetime.now().replace(microsecond=0)
    _run(spark, landing_path, raw_path, checkpoint_path, now, files_per_batch, lambda appended, load: None)


def stream_late_rebuild(spark: SparkSession, landing_path: str, raw_path: str, final_path: str,
                        checkpoint_path: str, now=None, files_per_batch: int | None = None) -> None:
    """As readings stream into raw, rebuild each touched meter-day and the meter's
    next day with data, so forward-filled slots take the late readings.

    Raw is appended first; then the load's rebuild scope (from all rows it chose, so a repeated
    load has the same) is rebuilt from raw and replaced in the final table, and recorded under
    ``<checkpoint>/_scope/load=<last epoch>``.
    """
    now = now or _dt.datetime.now().replace(microsecond=0)

    def rebuild(appended: DataFrame, load: int) -> None:
        path = f"{checkpoint_path}/_scope/load={load}"
        rebuild_scope(appended, tables.stored_days(spark, raw_path)).write.mode("overwrite").parquet(path)
        rebuild_days(spark, raw_path, final_path, spark.read.parquet(path), now)

    _run(spark, landing_path, raw_path, checkpoint_path, now, files_per_batch, rebuild)


def rebuilt_scope(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Every meter-day the late-rebuild stream has rebuilt so far."""
    scopes = f"{checkpoint_path}/_scope"
    if not _exists(spark, scopes):
        return spark.createDataFrame([], "meter_id string, day date")
    return spark.read.parquet(scopes).select("meter_id", DAY).distinct()

"""The two stored tables: raw readings and the regular 30-minute (final) series.

Both are Parquet directories partitioned by ``day`` (the calendar date of
``timestamp``), so a daily job touches only the partitions of its days and a
time-range read prunes partitions before it reads a byte. Writers never update
a file in place: appends add files, replacements overwrite whole day partitions.

Overwriting a partition deletes its files before the new ones move in. Each replacement is
therefore written down beside the final table first, with all rows of its days, and the next
replacement begins by finishing any that a stopped run left half done.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import as_datetime, day_literal, day_of, ntz
from meterline.schema import DAY, FINAL_COLUMNS, FINAL_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, with_day

RAW_TABLE_SCHEMA = with_day(RAW_SCHEMA)
FINAL_TABLE_SCHEMA = with_day(FINAL_SCHEMA)

# Subfolders of a raw table holding small rows written at each append: the
# greatest id appended, and the newest timestamp of each meter-day. The next load
# finds ``last_id``, the next run each meter's cursor, and a rebuild the days that
# hold readings, without scanning the table. Spark's partition discovery ignores
# names starting with an underscore.
LOAD_LOG = "_load_log"
DAY_LOG = "_day_log"
# Meter-days to rebuild after each load, and the runs that have rebuilt theirs.
REBUILD_LOG = "_rebuild_log"
REBUILD_DONE = "_rebuild_done"
# Each meter's first raw day when older history was first merged.
HISTORY_LOG = "_history_log"
# Replacements of days of the final table, in its own folder.
REPLACEMENTS = "_replacements"


def shared_workspace(spark: SparkSession) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder.

    The folder is ``spark.checkpoint.dir`` as the session names it. When the
    session has none (a local test session), a new temporary folder is made and
    set as the checkpoint folder, since local mode has only one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job workspaces")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/meterline-{uuid.uuid4().hex[:12]}"


def read_raw(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Read a raw table written by :func:`write_raw` (with its ``day`` partition).

    ``days``: the only days to read. No other day's folder is then listed, which for a long
    history takes longer than reading a few days.
    """
    return _read_table(spark, path, RAW_TABLE_SCHEMA, days)


def read_final(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Read a final table, or only the given days of it, as :func:`read_raw` does."""
    return _read_table(spark, path, FINAL_TABLE_SCHEMA, days)


def _read_table(spark: SparkSession, path: str, schema, days: list[str] | None) -> DataFrame:
    reader = spark.read.schema(schema)
    if days is None:
        return reader.parquet(path)
    wanted = {f"{DAY}={d}" for d in days}
    return reader.option("basePath", path).parquet(*[f for f in subfolders(spark, path) if f.rsplit("/", 1)[-1] in wanted])


def table_scan(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Raw rows with ``start <= timestamp < end`` (either bound optional).

    When the input carries the ``day`` partition column, the matching day
    filter is added too so that partitions outside the range are never listed.
    """
    out = raw
    if start is not None:
        out = out.where(F.col("timestamp") >= ntz(start))
        if DAY in raw.columns:
            out = out.where(F.col(DAY) >= F.lit(as_datetime(start).date()))
    if end is not None:
        out = out.where(F.col("timestamp") < ntz(end))
        if DAY in raw.columns:
            end_dt = as_datetime(end)
            last_day = end_dt.date() if end_dt.time() != _dt.time(0) else end_dt.date() - _dt.timedelta(days=1)
            out = out.where(F.col(DAY) <= F.lit(last_day))
    return out


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, day_of("timestamp"))


def day_layout(df: DataFrame) -> DataFrame:
    """Arrange rows carrying ``day`` for a write partitioned by day.

    The rebalance hint shuffles on ``day`` so each task writes few day folders,
    and lets adaptive execution split a day larger than the advisory partition
    size over several tasks (and merge small days), so no task holds a whole
    busy day. Rows are sorted by meter and time within each file.
    """
    return df.hint("rebalance", DAY).sortWithinPartitions(DAY, "meter_id", "timestamp")


def write_raw(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write raw rows (raw column order) partitioned by day."""
    day_layout(_with_day(rows.select(*RAW_COLUMNS))).write.mode(mode).partitionBy(DAY).parquet(path)


def init_raw_table(rows: DataFrame, path: str) -> None:
    """Create a raw table at ``path`` from existing rows, and log its ids and cursors."""
    write_raw(rows, path, mode="overwrite")
    stored = read_raw(rows.sparkSession, path)
    log_ids(stored, path)
    log_cursors(stored, path)


def log_ids(rows: DataFrame, path: str) -> None:
    """Record the greatest id of an append to the raw table at ``path``. Written before
    the rows, so a stop in between leaves an unused id range, never a reused one."""
    (rows.agg(F.max("id").alias("max_id"), F.count(F.lit(1)).alias("n_rows"))
     .withColumn("logged_at", F.localtimestamp().cast("timestamp_ntz"))
     .coalesce(1).write.mode("append").parquet(f"{path}/{LOAD_LOG}"))


def log_cursors(rows: DataFrame, path: str) -> None:
    """Record the newest timestamp of each meter-day of ``rows``, which the table holds by now.

    Written after an append: after a stop in between, the next run plans from older cursors
    and skips what is stored. It passes its whole batch, so those days are recorded too.
    """
    (rows.groupBy("meter_id", day_of("timestamp")).agg(F.max("timestamp").alias("timestamp"))
     .select("meter_id", "timestamp").write.mode("append").parquet(f"{path}/{DAY_LOG}"))


def plan_rebuild(days: DataFrame, path: str) -> DataFrame:
    """Note ``(meter_id, day)`` pairs to rebuild before raw at ``path`` changes; return
    them with those of earlier runs that stopped before rebuilding."""
    spark = days.sparkSession
    (days.select("meter_id", DAY).distinct().withColumn("run", F.lit(uuid.uuid4().hex))
     .write.mode("append").parquet(f"{path}/{REBUILD_LOG}"))
    planned = spark.read.parquet(f"{path}/{REBUILD_LOG}")
    if path_exists(spark, f"{path}/{REBUILD_DONE}"):
        planned = planned.join(spark.read.parquet(f"{path}/{REBUILD_DONE}"), "run", "left_anti")
    return planned


def rebuild_finished(planned: DataFrame, path: str) -> None:
    """Mark the runs in ``planned`` (from :func:`plan_rebuild`) as rebuilt."""
    planned.select("run").distinct().write.mode("append").parquet(f"{path}/{REBUILD_DONE}")


def cursor_rows(spark: SparkSession, path: str) -> DataFrame:
    """``meter_id, timestamp``: the newest timestamps of meter-days, from the day log (a
    few rows per meter and run). They have the same per-meter maximum as the raw table, for
    planning runs without scanning raw. A table without a day log is read itself."""
    if not path_exists(spark, f"{path}/{DAY_LOG}"):
        return read_raw(spark, path).select("meter_id", "timestamp")
    return spark.read.parquet(f"{path}/{DAY_LOG}")


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The ``(meter_id, day)`` pairs for which the raw table at ``path`` holds readings."""
    return cursor_rows(spark, path).select("meter_id", day_of("timestamp").alias(DAY)).distinct()


def days_of(pairs: DataFrame) -> list[str]:
    """The distinct days of ``(meter_id, day)`` pairs: a short list, whatever the number of meters."""
    return [r[0] for r in pairs.select(F.col(DAY).cast("string")).distinct().collect()]


def of_days(table: DataFrame, pairs: DataFrame, days: list[str]) -> DataFrame:
    """The table's rows of the given ``(meter_id, day)`` pairs, whose ``days`` select the partitions to read."""
    in_days = table.where(F.col(DAY).cast("string").isin(days))
    return in_days.join(pairs.select("meter_id", DAY), ["meter_id", DAY], "left_semi")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def last_id(spark: SparkSession, path: str) -> int:
    """The greatest id stored in a raw table, read from its load log (0 when empty)."""
    if path_exists(spark, f"{path}/{LOAD_LOG}"):
        value = spark.read.parquet(f"{path}/{LOAD_LOG}").agg(F.max("max_id")).first()[0]
    else:
        value = read_raw(spark, path).agg(F.max("id")).first()[0]
    return int(value or 0)


def append_raw(rows: DataFrame, path: str, batch: DataFrame | None = None) -> None:
    """Append rows that already carry ``id`` and ``created_at``: ids are logged first, cursors last.

    ``batch``: the rows that ``rows`` were chosen from, all of which are stored afterwards.
    """
    log_ids(rows, path)
    write_raw(rows, path, mode="append")
    log_cursors(rows if batch is None else batch, path)


def write_final(rows: DataFrame, path: str, mode: str = "overwrite", laid_out: bool = False) -> None:
    """Write final rows partitioned by day; ``overwrite`` replaces only the days present.

    ``laid_out``: the rows were read from a table already written by day (each
    file split holds one day, sorted), so they are written as they are split,
    without a second shuffle.
    """
    rows = _with_day(rows.select(*FINAL_COLUMNS))
    (rows if laid_out else day_layout(rows)) \
        .write.mode(mode).option("partitionOverwriteMode", "dynamic") \
        .partitionBy(DAY).parquet(path)


def init_final_table(spark: SparkSession, path: str) -> None:
    """Create an empty final table at ``path``."""
    spark.createDataFrame([], FINAL_SCHEMA).write.mode("overwrite").parquet(path)


def replace_range(spark: SparkSession, final_path: str, rows: DataFrame, start, end) -> None:
    """Replace the final table's rows in ``[start, end)`` with ``rows``.

    Every stored row of any meter inside the range goes, even for meters that
    ``rows`` lacks; rows outside the range stay. Only the day partitions the
    range touches are rewritten: kept rows of those days are unioned with the
    new rows, written down beside the table (so the overwrite never reads the
    files it replaces), and written back with dynamic partition overwrite. A
    touched day left with no rows at all is overwritten with an empty file.
    Rerunning with the same rows gives the same table.
    """
    finish_replacements(spark, final_path)
    start_dt, end_dt = as_datetime(start), as_datetime(end)
    first_day = start_dt.date()
    last_day = end_dt.date() if end_dt.time() != _dt.time(0) else end_dt.date() - _dt.timedelta(days=1)
    in_days = F.col(DAY).between(day_literal(first_day), day_literal(last_day))
    current = read_final(spark, final_path).where(in_days)
    kept = current.where((F.col("timestamp") < ntz(start_dt)) | (F.col("timestamp") >= ntz(end_dt)))
    new_rows = rows.where((F.col("timestamp") >= ntz(start_dt)) & (F.col("timestamp") < ntz(end_dt)))
    merged = kept.select(*FINAL_COLUMNS).unionByName(new_rows.select(*FINAL_COLUMNS))
    span = (last_day - first_day).days + 1
    _overwrite_days(spark, final_path, merged, [(first_day + _dt.timedelta(days=i)).isoformat() for i in range(span)])


def replace_days(spark: SparkSession, final_path: str, rows: DataFrame, days: DataFrame, touched: list[str] | None = None) -> None:
    """Replace the final rows of the given ``(meter_id, day)`` pairs with ``rows``.

    Other meters' rows in those days stay. Only partitions of the given days are read and
    rewritten, as in :func:`replace_range`. ``touched``: their distinct days, when known.
    """
    finish_replacements(spark, final_path)
    pairs = days.select("meter_id", DAY).distinct()
    touched = days_of(pairs) if touched is None else touched
    if not touched:
        return
    kept = read_final(spark, final_path, touched).join(pairs, ["meter_id", DAY], "left_anti")
    new_rows = _with_day(rows.select(*FINAL_COLUMNS)).join(pairs, ["meter_id", DAY], "left_semi")
    _overwrite_days(spark, final_path, kept.select(*FINAL_COLUMNS).unionByName(new_rows.select(*FINAL_COLUMNS)), touched)


def _overwrite_days(spark: SparkSession, final_path: str, merged: DataFrame, touched: list[str]) -> None:
    """Make ``merged`` the only rows of the days ``touched``; after a stop, :func:`finish_replacements` does."""
    entry = f"{final_path}/{REPLACEMENTS}/{uuid.uuid4().hex}"
    write_final(merged, f"{entry}/rows")
    # Written last: an entry without its days is not complete, and the table not yet touched.
    spark.createDataFrame([(d,) for d in touched], f"{DAY} string").coalesce(1).write.parquet(f"{entry}/days")
    _apply_replacement(spark, final_path, entry, touched)
    # The entry was made above, in this run, and nothing reads it any more.
    _remove_own_scratch(spark, entry)


def _apply_replacement(spark: SparkSession, final_path: str, entry: str, touched: list[str]) -> None:
    write_final(read_final(spark, f"{entry}/rows").drop(DAY), final_path, laid_out=True)
    # Days that now hold nothing keep their old files under a dynamic overwrite, so each is
    # overwritten with an empty file.
    present = {folder.rsplit("=", 1)[-1] for folder in subfolders(spark, f"{entry}/rows")}
    for d in sorted(set(touched) - present):
        spark.createDataFrame([], FINAL_SCHEMA).write.mode("overwrite").parquet(f"{final_path}/{DAY}={d}")


def finish_replacements(spark: SparkSession, final_path: str) -> None:
    """Carry out the replacements that stopped runs wrote down but did not finish.

    Each holds all rows of its days, so applying one again changes nothing. It is then marked
    as done; only the run that made an entry removes it.
    """
    for entry in subfolders(spark, f"{final_path}/{REPLACEMENTS}"):
        if path_exists(spark, f"{entry}/days/_SUCCESS") and not path_exists(spark, f"{entry}/done"):
            _apply_replacement(spark, final_path, entry, [r[0] for r in spark.read.parquet(f"{entry}/days").collect()])
            spark.range(1).coalesce(1).write.parquet(f"{entry}/done")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The paths directly below a folder, in order; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return sorted(f"{path}/{status.getPath().getName()}" for status in found)


def history_begins(legacy: DataFrame, path: str) -> DataFrame:
    """``meter_id`` and ``_begins``: each legacy meter's first raw day before any of its history was merged.

    Written down before the first merge. A merge that stopped half-way leaves raw beginning
    earlier, and would otherwise take the rest of the history for already known.
    """
    spark = legacy.sparkSession
    log = f"{path}/{HISTORY_LOG}"
    meters = legacy.select("meter_id").distinct()
    if path_exists(spark, log):
        meters = meters.join(spark.read.parquet(log), "meter_id", "left_anti")
    first = read_raw(spark, path).groupBy("meter_id").agg(F.min(DAY).alias("_begins"))
    meters.join(first, "meter_id", "left").write.mode("append").parquet(log)
    return spark.read.parquet(log)

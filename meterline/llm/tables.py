"""Intermediate tables shared by the executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.sources.tables import shared_workspace

# Rows go to Python in batches of about this many bytes, whatever the length of their texts.
BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with batches of ``BATCH_BYTES``; sets that limit for the session."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, columns)


def stored(df: DataFrame, folder: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet below ``folder`` and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """A new folder for one run's intermediate tables, in the shared checkpoint folder."""
    return shared_workspace(spark)


def where_text(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for whose ``text`` (an array of them) ``keep`` returns true, unmoved."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(at))))

    return map_batches(docs, kept, docs.schema)


def without_ids(docs: DataFrame, ids: DataFrame, most: int = 500_000) -> DataFrame:
    """``docs`` without the ``doc_id`` in ``ids``, which is sent to all tasks if it has at most ``most`` rows."""
    ids = ids.select("doc_id")
    return docs.join(F.broadcast(ids) if ids.count() <= most else ids, "doc_id", "left_anti").select(docs.columns)

"""A corpus pipeline: from the documents table to token ids for training.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the next stage's
documents. :func:`run` writes every stage's result as Parquet and reads it back, so that a
stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.entrypoints import distinct_documents, encoded_documents, good_documents, harmless_documents, mixed_documents
from meterline.llm.tables import new_folder, stored

STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", harmless_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("mixing sources to target weights", mixed_documents),
    ("BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``data_dir``."""
    folder = new_folder(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), folder)
    return docs

"""One function of ``(spark, data_dir)`` for each operator over its Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import alignment, bpe_tree, curve_shards, mixing, neardup_texts, neardup_vectors, quality, topk, toxicity
from meterline.llm.tables import new_folder, stored, where_text, without_ids
from meterline.llm.token_counts import count_tokens


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _quality_trees(statistics: DataFrame, labels: DataFrame) -> quality.Trees:
    return quality.train(statistics, labels.where(_fold(5) != 0), "quality")


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.LinearModel:
    return toxicity.train(docs, labels.where(_fold(3) != 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the fold with remainder 0 of 5 is held out of training."""
    labels = _table(spark, data_dir, "labels")
    statistics = stored(quality.document_statistics(_table(spark, data_dir, "documents")), new_folder(spark))
    trees = _quality_trees(statistics, labels)
    return quality.score(statistics, trees).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the fold with remainder 1 of 3 is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return toxicity.score(docs, _toxicity_model(docs, labels)).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    found = count_tokens(_table(spark, data_dir, "documents"), _tokenizer())
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and decoded text."""
    return bpe_tree.round_trip_digests(_table(spark, data_dir, "documents"), _tokenizer())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by integer inner product to every vector whose id is divisible by 50."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with one label and a cosine of at least 0.98."""
    return neardup_vectors.near_duplicates(_table(spark, data_dir, "embeddings"), 0.98)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of every document, small sources repeated at most twice."""
    return mixing.mix(_table(spark, data_dir, "documents"), repetition_limit=2.0).select("doc_id", "source", "epoch", "position")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return neardup_texts.near_duplicates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, near in source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    found = curve_shards.curve_shards(docs, ["source", "lang", "n_chars"], 40, new_folder(spark))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary align on every document."""
    groups = alignment.token_groups(_table(spark, data_dir, "documents"), _tokenizer(), _tokenizer("piece_bpe_32k.model"))
    return alignment.link_statistics(groups, new_folder(spark))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose quality score is at least 0.3."""
    labels = _table(spark, data_dir, "labels")
    sample = docs.join(F.broadcast(quality.training_rows(labels.where(_fold(5) != 0), "quality")), "doc_id")
    trees = _quality_trees(quality.document_statistics(sample), labels)
    return where_text(docs, lambda text: trees.scores(quality.text_statistics(text)) >= 0.3)


def harmless_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity score is below 0.7."""
    model = _toxicity_model(docs, _table(spark, data_dir, "labels"))
    return where_text(docs, lambda text: model.scores(text) < 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat an id or have none are documents of their own.
    """
    folder = new_folder(spark)
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").count() == 0:
        found = neardup_texts.near_duplicates(docs)
        return without_ids(docs, stored(found.where("doc_id != component_id").select("doc_id"), folder))
    # Row numbers hold only for one reading of the rows, so they are written down with them.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("doc")), folder)
    found = stored(neardup_texts.near_duplicates(rows.select("doc_id", "doc.text")), folder)
    order = F.struct(F.col("own").isNull(), "own", "doc_id")
    first = found.join(rows.select("doc_id", F.col("doc.doc_id").alias("own")), "doc_id").groupBy("component_id").agg(F.min(order).alias("first"))
    others = found.join(first.select("first.doc_id"), "doc_id", "left_anti")
    return without_ids(rows, stored(others.select("doc_id"), folder)).select("doc.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, in the order of reading.

    ``epoch`` and ``position`` stay, as a table's files may be read in any order.
    """
    return mixing.mix(docs, repetition_limit=2.0).orderBy("position", F.xxhash64("doc_id", "epoch"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, as packed little-endian unsigned 32-bit integers, with its place in the order."""
    reading = F.struct(*(c for c in ("doc_id", "epoch", "position") if c in docs.columns)).alias("reading")
    return bpe_tree.encode_texts(docs.select(reading, "text"), _tokenizer(), "reading").select(
        "reading.*", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))

"""Landed API responses: one row per fetch of one meter-day, with the body as text.

The utility's API answers ``{"soLieu": {"items": [...]}}``. Bodies are parsed
with a declared all-string item schema (no inference), so numbers sent as text,
junk and missing keys all arrive as text or null and are converted later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import ITEM_FIELDS, ITEM_SCHEMA, RESPONSE_SCHEMA


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing index (Parquet) of responses with the declared response schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def parsed_items(responses: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """The items array of each body with the given fields, or null when the body is null, damaged or lacks it.

    Spark's parser stops after the first JSON value and ignores what follows. The body is
    therefore read as the first of two elements of an array, and the second holds the body's
    hash. Text after the body's own object breaks the array or adds to it, and no text can end
    the array early and still name the hash of the whole. Such a body has no items.

    An array that also holds numbers, text or null does not fit the declared items. Only
    such a body is read again, element by element; those elements have no fields.
    """
    strict = {"allowSingleQuotes": "false"}
    item = T.StructType([ITEM_SCHEMA[f] for f in fields])
    mark = F.xxhash64("body")
    whole = F.concat(F.lit("["), F.col("body"), F.lit(',{"end":'), mark.cast("string"), F.lit("}]"))

    def items_of(item_type: str):
        # The filter reads the parsed value twice without parsing it twice.
        parsed = F.from_json(whole, f"array<struct<soLieu: struct<items: array<{item_type}>>, end: bigint>>", strict)
        complete = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))["end"] == mark))
        return F.get(F.get(complete, F.lit(0)), F.lit(0))["soLieu"]["items"]

    mixed = F.transform(items_of("string"), lambda text: F.from_json(text, item, strict))
    return responses.withColumn("_items", F.coalesce(items_of(item.simpleString()), mixed))


def payload_scan(responses: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """Unwrap bodies into one row per reading item, in array order.

    ``position`` counts from 0. Bodies that are null, cut off, not JSON, or lack
    ``soLieu.items`` give no rows; an empty array gives none. Re-delivered copies
    of a response (same ``response_id``) yield their items once. Items are not
    deduplicated otherwise: an item repeated inside a body stays.

    Bodies are parsed where they are read and never cross the network. Copies are removed
    from the item rows with ``distinct()``, which plans as a hash aggregate with map-side
    de-duplication; only the requested fields are shuffled.
    """
    # The outer form plus a filter on its output keeps the optimizer from
    # inferring a non-empty-array filter below the projection, which would
    # parse every body twice.
    items = (
        parsed_items(responses, fields)
        .select("response_id", "meter_id", "request_day", "fetched_at",
                F.posexplode_outer("_items").alias("position", "_item"))
        .where(F.col("position").isNotNull())
        .select("response_id", F.col("position").cast("int").alias("position"),
                "meter_id", "request_day", "fetched_at",
                *[F.col("_item").getField(f).alias(f) for f in fields])
    )
    return items.distinct()


def response_item_counts(responses: DataFrame) -> DataFrame:
    """One row per distinct response: its request, status and the number of items.

    ``n_items`` is null when the body does not parse or lacks ``soLieu.items``.
    """
    return (
        parsed_items(responses, ITEM_FIELDS[:1])
        .select("response_id", "meter_id", "request_day", "fetched_at", "http_status",
                F.size("_items").alias("_size"), F.col("_items").isNull().alias("_no_items"))
        .select("response_id", "meter_id", "request_day", "fetched_at", "http_status",
                F.when(~F.col("_no_items"), F.col("_size")).alias("n_items"))
        .distinct()
    )


def page_cap_audit(responses: DataFrame, cap: int = 1000) -> DataFrame:
    """Responses whose items array reached the API's page cap and may be cut short."""
    return (
        response_item_counts(responses)
        .where(F.col("n_items") >= F.lit(cap))
        .select("response_id", "meter_id", "request_day", F.col("n_items").cast("int").alias("n_items"))
    )

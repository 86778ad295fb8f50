"""Merkle fixity audit of WARC files held in two replicas.

Each record is hashed where it lies. The hashes of the records that begin in one range of
offsets, in order, give the range's hash; neighbouring ranges are hashed together level by
level up to one root per file. Two replicas are compared from the roots down, and only the
children of nodes that differ are looked at. A node has at most the records of 64 KiB or 16
children below it (the root: one per 4 GiB), so a file of any size is spread over many tasks.

A lost, added or resized record moves all later ones of its file. Below the nodes that
differ, records are therefore matched by id and digest wherever they lie, and only those
that are changed, missing or surplus are reported.

Null addresses and bodies are written as empty. Repeated ids are records of their own.
Files that only one replica has are reported record by record. An empty replica differs
from the other in all records, and two empty ones in none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import new_folder, stored

# Bits of an offset that the nodes of each level leave out, from leaves to root.
LEVELS = (16, 20, 24, 28, 32, 62)


def warc_record(url: Column, body: Column, record_id: Column, date: str = "1970-01-01T00:00:00Z") -> Column:
    """A page as the bytes of a WARC ``resource`` record."""
    body = F.coalesce(body.cast("string"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce(url.cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(pages: DataFrame, records_per_file: int = 1_000) -> DataFrame:
    """Lay out pages as WARC files: ``(file, offset, length, record_id, digest)`` of each record.

    Pages go to files by ranges of ``page_id``. Only lengths and hashes are shuffled.
    """
    record = warc_record(F.col("url"), F.col("html"), F.col("page_id"))
    file = F.format_string("pages-%010d.warc", F.floor(F.coalesce("page_id", F.lit(0)) / records_per_file))
    hashed = pages.select(
        file.alias("file"), F.col("page_id").alias("record_id"), F.octet_length(record).cast("long").alias("length"),
        F.sha2(record, 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def tree(records: DataFrame) -> DataFrame:
    """All nodes of the files' trees: ``(level, file, node, hash)``."""
    leaf = F.struct("offset", "length", "digest")
    lines = F.transform(F.sort_array(F.collect_list(leaf)), lambda r: F.concat_ws(" ", r["offset"], r["length"], r["digest"]))
    nodes = records.groupBy("file", F.shiftright("offset", LEVELS[0]).alias("node")).agg(F.sha2(F.array_join(lines, "\n"), 256).alias("hash"))
    levels = [nodes]
    for below, bits in zip(LEVELS, LEVELS[1:]):
        parts = F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda c: F.concat_ws(" ", c["node"], c["hash"]))
        nodes = nodes.groupBy("file", F.shiftright("node", bits - below).alias("up")).agg(
            F.sha2(F.array_join(parts, "\n"), 256).alias("hash")).withColumnRenamed("up", "node").select("file", "node", "hash")
        levels.append(nodes)
    out = levels[0].select(F.lit(0).alias("level"), "file", "node", "hash")
    for k, nodes in enumerate(levels[1:], 1):
        out = out.unionByName(nodes.select(F.lit(k).alias("level"), "file", "node", "hash"))
    return out


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``(file, offset, problem, record_id, length, digest, other_offset, other_length, other_digest)``.

    Both sides have the columns of :func:`record_hashes`. ``problem`` is ``changed``,
    ``missing`` (only in the first) or ``surplus`` (only in the second). ``offset`` is the
    place in the first replica, for surplus records that in the second.
    """
    folder = new_folder(one.sparkSession)
    one, other = stored(one, folder), stored(other, folder)
    trees = [stored(tree(side), folder) for side in (one, other)]
    suspects = None
    for level in range(len(LEVELS) - 1, -1, -1):
        sides = [t.where(F.col("level") == level).select("file", "node", "hash") for t in trees]
        if suspects is not None:
            up = LEVELS[level + 1] - LEVELS[level]
            sides = [side.withColumn("up", F.shiftright("node", up)).join(suspects, ["file", "up"], "left_semi").drop("up") for side in sides]
        met = sides[0].join(sides[1].withColumnRenamed("hash", "other_hash"), ["file", "node"], "full")
        differ = met.where(~F.col("hash").eqNullSafe(F.col("other_hash")))
        suspects = stored(differ.select("file", F.col("node").alias("up")), folder)
    records = [side.withColumn("up", F.shiftright("offset", LEVELS[0])).join(suspects, ["file", "up"], "left_semi").drop("up") for side in (one, other)]
    return _differences(*records)


def _differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """What is left of two sets of records when equal ones are taken out in pairs."""
    same = ["file", "record_id", "digest", "length"]
    both = one.withColumn("side", F.lit(1)).unionByName(other.withColumn("side", F.lit(-1)))
    # Records in their old place go first, so that of several equal ones the right one is left.
    moved = both.groupBy(*same, "offset").agg(F.sum("side").alias("side")).where("side != 0")
    copy = F.row_number().over(Window.partitionBy(*same, "side").orderBy("offset"))
    left = moved.withColumn("copy", copy).groupBy(*same, "copy").agg(F.sum("side").alias("side"), F.min("offset").alias("offset")).where("side != 0")
    # The rest of an id's records are changed as far as both sides have one.
    turn = F.row_number().over(Window.partitionBy("file", "record_id", "side").orderBy("offset"))
    found = F.struct("offset", "length", "digest")
    met = left.withColumn("turn", turn).groupBy("file", "record_id", "turn").agg(
        F.max(F.when(F.col("side") > 0, found)).alias("a"), F.max(F.when(F.col("side") < 0, found)).alias("b"))
    problem = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "surplus").otherwise("changed")
    return met.select(
        "file", F.coalesce("a.offset", "b.offset").alias("offset"), problem.alias("problem"), "record_id", "a.length", "a.digest",
        F.col("b.offset").alias("other_offset"), F.col("b.length").alias("other_length"), F.col("b.digest").alias("other_digest"))

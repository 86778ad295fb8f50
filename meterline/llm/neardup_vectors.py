"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order. An inverted list
holds the vectors of one label that have a pivot among their nearest. Two vectors of a list
are compared exactly only if they share at least ``SHARED`` pivots, and only in the first
list that holds both. The pivots come from a bounded sample, but every vector is indexed.
Vectors of a length with fewer pivots than that must share them all, which they do. Long lists
are cut into chunks, and every pair of chunks is a group of its own, so that no task holds
a whole list and no pair is left out. A group returns each vector's number of links and a
link to the smallest vector it reaches there, never the pairs themselves.

Equal vectors of a label are compared as one. Vectors that are null, empty, zero or hold
null or non-finite components, and those without a label, link with nothing; vectors of
different lengths do not link. Rows that repeat a ``vec_id`` each count as a vector. An empty
table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import components, local_roots
from meterline.llm.tables import map_batches, new_folder, stored
from meterline.llm.vectors import matrix, usable

PIVOTS = 62  # at most 62: the pivots of a vector are kept as bits of a long
NEAREST = 6
SHARED = 3
SAMPLE_ROWS = 4_096
CHUNK_ROWS = 2_048
COMPARED_PAIRS = 16_384


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Reference points far from each other: each next one is the row least like those chosen."""
    chosen = [0]
    like = sample @ sample[0]
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(like.argmin()))
        like = np.maximum(like, sample @ sample[chosen[-1]])
    return sample[chosen]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``."""
    folder = new_folder(vectors.sparkSession)
    embedding = F.col("embedding").cast("array<double>")
    comparable = usable(F.col("embedding")) & F.exists(embedding, lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", embedding.alias("embedding"), comparable.alias("ok"))
    classes = stored(
        rows.where("ok").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), folder)
    links = stored(_links(classes, threshold), folder)
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), folder)
    linked = links.groupBy("id").agg(F.sum("links").alias("others"))
    of_class = classes.join(linked, "id", "left").join(found, "id", "left").select(
        "label", "embedding", F.lit(True).alias("ok"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(of_class, ["label", "embedding", "ok"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    """``(id, root, links)`` from each pair of chunks: verified links of a class, weighted by copies."""
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    by_width = {}
    for width in {len(v) for v in sample}:
        by_width[width] = choose_pivots(_unit(np.array([v.as_py() for v in sample if len(v) == width])), PIVOTS)

    def index(batches):
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                # A length that the sample lacks is rare: all its vectors share one list.
                pivots = by_width.get(int(width), np.ones((1, width)))
                like = _unit(matrix(part.column(1))) @ pivots.T
                nearest = np.argsort(-like, axis=1)[:, :NEAREST]
                bits = np.bitwise_or.reduce(np.int64(1) << nearest.astype(np.int64), axis=1)
                flat = pa.ListArray.from_arrays(np.arange(0, nearest.size + 1, nearest.shape[1], dtype=np.int32), nearest.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), flat, pa.array(bits)], ["id", "pivots", "bits"])

    kinds = "id long, pivots array<int>, bits long"
    described = map_batches(classes.select("id", "embedding"), index, kinds)
    posted = classes.join(described, "id").select(
        "id", "label", "copies", "embedding", "bits", F.size("embedding").alias("width"), F.explode("pivots").alias("pivot"))
    lists = posted.groupBy("label", "width", "pivot").agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    chunked = posted.join(lists, ["label", "width", "pivot"]).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    grouped = chunked.withColumn("other", other).select(
        "*", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j")).groupBy("label", "width", "pivot", "i", "j")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, i, j = (part.as_py() for part in key[2:])
        chunk, bits, copies = (rows[c].to_numpy() for c in ("chunk", "bits", "copies"))
        x = _unit(matrix(rows["embedding"]))
        left, right = np.flatnonzero(chunk == i), np.flatnonzero(chunk == j)
        lower = np.int64((1 << pivot) - 1)
        shared = min(SHARED, int(np.bitwise_count(bits[0])))
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for first in range(0, len(left), 256):
            part = left[first : first + 256]
            common = bits[part, None] & bits[None, right]
            p, q = np.nonzero((np.bitwise_count(common) >= shared) & (common & lower == 0))
            p, q = part[p], right[q]
            if i == j:
                p, q = p[p < q], q[p < q]
            for at in range(0, len(p), COMPARED_PAIRS):
                some = slice(at, at + COMPARED_PAIRS)
                near = np.einsum("pd,pd->p", x[p[some]], x[q[some]]) >= threshold
                a.append(p[some][near]), b.append(q[some][near])
        a, b = np.concatenate(a), np.concatenate(b)
        ids = rows["id"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root, hit = local_roots(a, b, len(ids)), links > 0
        return pa.table({"id": ids[hit], "root": ids[root[hit]], "links": links[hit].astype(np.int64)})

    return grouped.applyInArrow(compare, "id long, root long, links long")

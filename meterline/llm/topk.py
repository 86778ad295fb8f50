"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are turned to the main axes of the candidates they meet, which changes no product.
A segment of axes is summed up by its mean and deviation. For two vectors
``<q, x> <= sum of width * (mean_q * mean_x + dev_q * dev_x)`` over the segments, which is
the same as a lower bound of their distance. The coarsest level has one segment. Each finer
one splits leading axes off, one to a segment, where the mean is the component itself, so a
level only adds to the sums of the one before. A candidate is discarded as soon as its bound
is below the query's ``k``-th best score so far. Survivors of all levels are compared
component by component. Nothing that could be among the best is discarded.

Queries and candidates are dealt into blocks, and every pair of a query block and a
candidate block is one small group. Vectors that are null, empty or hold null or non-finite
components take no part. Shorter vectors count as filled up with zeros. Ties go to the
smaller id; repeated ids are separate candidates, but never answer a query of their own id.
Without queries or candidates the result is empty. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.vectors import matrix, usable

LEVELS = (0, 1 / 8, 1 / 2, 7 / 8)  # shares of the axes that have a segment of their own
BLOCK_ROWS = 8_192
PART_ROWS = 2_048


def segment_statistics(x: np.ndarray) -> np.ndarray:
    """Mean and deviation of each row, scaled so that a product of two rows bounds the segment's."""
    return np.stack([x.mean(1), x.std(1)], 1) * math.sqrt(x.shape[1])


def survivors(q: np.ndarray, x: np.ndarray, bar: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``q`` and ``x`` of the pairs in ``alive`` whose bounds reach the query's bar at every level."""
    rows, columns = np.arange(len(q)), np.arange(len(x))
    known, done = np.zeros(alive.shape), 0
    for level in LEVELS:
        axes = int(level * q.shape[1])
        known += q[rows, done:axes] @ x[columns, done:axes].T
        alive &= known + segment_statistics(q[rows, axes:]) @ segment_statistics(x[columns, axes:]).T >= bar[rows, None]
        done = axes
        # Queries and candidates without a pair left are not looked at again.
        r, c = alive.any(1), alive.any(0)
        if not (r.all() and c.all()):
            rows, columns, alive, known = rows[r], columns[c], alive[r][:, c], known[r][:, c]
    qi, xi = np.nonzero(alive)
    return rows[qi], columns[xi]


def best_pairs(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``q``, row of ``x`` and score of each query's ``k`` best candidates.

    Candidates come in parts, the first ones small, so that the bar is high before most of them are met.
    """
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    q_turned, x_turned = q @ axes, x @ axes
    slack = 1e-9 * (np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max(initial=0) + 1)
    bar = np.full(len(q), -np.inf)
    best = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    start, size = 0, 8 * k
    while start < len(x):
        part = slice(start, start + size)
        found = [best]
        for first in range(0, len(q), PART_ROWS):
            some = slice(first, first + PART_ROWS)
            qi, xi = survivors(q_turned[some], x_turned[part], (bar - slack)[some], q_ids[some, None] != x_ids[None, part])
            qi, xi = qi + first, xi + start
            scores = [np.einsum("pd,pd->p", q[qi[i : i + 65_536]], x[xi[i : i + 65_536]]) for i in range(0, len(qi), 65_536)]
            found.append((qi, xi, np.concatenate([np.zeros(0), *scores])))
        qi, xi, scores = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((x_ids[xi], -scores, qi))
        qi, xi, scores = qi[order], xi[order], scores[order]
        place = np.arange(len(qi)) - np.searchsorted(qi, qi)
        best = qi[place < k], xi[place < k], scores[place < k]
        bar[qi[place == k - 1]] = scores[place == k - 1]
        start, size = start + size, min(2 * size, PART_ROWS)
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best candidates of each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``embedding``; a component ``x`` is compared as the
    integer ``floor(scale * x)``. ``is_query`` picks the queries among the rows.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    ready = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("embedding"))
    queries = ready.where(is_query)
    blocks = [max(1, math.ceil(part.count() / block_rows)) for part in (queries, ready)]

    def dealt(part: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        """Each row in a block of its side, once for each block of the other side."""
        return part.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def search(q: pa.Table, x: pa.Table) -> pa.Table:
        q_ids, x_ids = q["vec_id"].to_numpy(), x["vec_id"].to_numpy()
        found = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(q_ids) and len(x_ids):
            a, b = matrix(q["embedding"]), matrix(x["embedding"])
            width = max(a.shape[1], b.shape[1])
            a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
            found = best_pairs(a, q_ids, b, x_ids, k)
        return pa.table({"query_id": q_ids[found[0]], "vec_id": x_ids[found[1]], "score": found[2].astype(np.int64)})

    pairs = dealt(queries, "q", "c", *blocks).groupBy("q", "c").cogroup(dealt(ready, "c", "q", *blocks[::-1]).groupBy("q", "c"))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

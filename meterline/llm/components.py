"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For vertices ``0..n-1`` and edges ``a[i]-b[i]`` in memory: each one's smallest reachable vertex."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``(id, component_id)`` for every vertex with an edge to another; the component is its smallest vertex.

    ``edges`` has the long columns ``a`` and ``b``; order, repeats and loops do not matter.
    Each pass links every vertex's larger neighbours to its smallest one, then its smaller
    neighbours, until all edges point at the component's smallest vertex. A pass consists
    of aggregates and joins only, so that a vertex with very many edges is split over tasks.
    """
    edges = stored(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(moved.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a != b").distinct(), folder)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = now

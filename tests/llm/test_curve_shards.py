"""Shards along a Hilbert curve."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.llm.curve_shards import curve_shards, hilbert_index, write_shards


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_the_curve_visits_every_cell_by_single_steps(spark, dimensions):
    cells = spark.createDataFrame(list(itertools.product(range(4), repeat=dimensions)), [f"c{k}" for k in range(dimensions)])
    placed = cells.withColumn("place", hilbert_index([F.col(c).cast("int") for c in cells.columns], 2)).collect()
    along = [r[:-1] for r in sorted(placed, key=lambda r: r.place)]
    assert sorted(r.place for r in placed) == list(range(4**dimensions))
    assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for a, b in itertools.pairwise(along))


def _rows(n):
    rng = random.Random(2)
    # A third of the rows share one cell; some columns are null.
    return [(k % (n - 5), *(("site-a", 7) if k % 3 == 0 else (rng.choice([None, "site-b", "site-c/x", ""]), rng.choice([None, k]))), "clash")
            for k in range(n)]


def test_shards_hold_all_rows_evenly(spark, tmp_dir):
    docs = spark.createDataFrame(_rows(1000), "doc_id long, source string, n long, shard string")
    found = curve_shards(docs, ["source", "n"], 7, tmp_dir).collect()
    assert Counter((r.doc_id, r.source, r.n) for r in found) == Counter(r[:3] for r in _rows(1000))
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        own = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(size))
        assert [r.cell for r in own] == sorted(r.cell for r in own)
    few = curve_shards(docs.limit(3), ["source", "n"], 7, tmp_dir)
    assert few.count() == 3 and few.groupBy("shard").count().where("count > 1").count() == 0
    assert curve_shards(docs.limit(0), ["source", "n"], 7, tmp_dir).count() == 0


def test_files_can_be_skipped_by_any_column(spark, tmp_dir):
    rng = random.Random(3)
    points = spark.createDataFrame([(k, rng.random(), rng.random()) for k in range(4000)], "doc_id long, x double, y double")
    write_shards(curve_shards(points, ["x", "y"], 64, tmp_dir), f"{tmp_dir}/shards")
    written = spark.read.parquet(f"{tmp_dir}/shards")
    assert written.count() == 4000
    ranges = written.groupBy("shard").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max))).collect()
    # 64 squares would meet a line in 8 of them; in the order of ids every shard would.
    for c in "xy":
        assert sum(r[f"min_{c}"] <= 0.3 <= r[f"max_{c}"] for r in ranges) <= 16

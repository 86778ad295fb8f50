"""Quality classifier: histogram gradient-boosted trees over document statistics.

Every text is reduced once to a short row of statistics (lengths, character classes,
repetition). Trees are boosted on a bounded sample of labelled rows, flattened into
arrays, and walked for a whole batch of documents at once with numpy.

Null and empty texts have all-zero statistics and get a score like any other text. With
no labels the score is 0.5; with labels of one value it is that value's smoothed share.
Repeated rows are scored alike. Only ``id_column`` and ``text`` are read, so further
columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.shingles import text_slices, word_hashes, word_spans
from meterline.llm.tables import map_batches

# Character classes counted per byte; bytes beyond ASCII count as letters without case.
_CLASSES = ("lower", "upper", "digit", "space", "newline", "stop", "exclaim", "bar", "sign", "other", "wide")
STATISTICS = tuple(f"share_{c}" for c in _CLASSES) + (
    "log_bytes", "log_words", "word_bytes", "distinct_words", "commonest_word", "repeated_next", "distinct_pairs",
)

# At most this many labelled rows train the trees, those with the smallest hash of their id.
MAX_TRAINING_ROWS = 20_000


def _class_table() -> np.ndarray:
    table = np.full(256, _CLASSES.index("other"))
    for name, chars in (
        ("lower", bytes(range(97, 123))), ("upper", bytes(range(65, 91))), ("digit", b"0123456789"), ("space", b" \t"),
        ("newline", b"\r\n"), ("stop", b".,;:?'\""), ("exclaim", b"!"), ("bar", b"|"), ("sign", b"#$%&*@^~=+<>{}[]\\"),
        ("wide", bytes(range(128, 256))),
    ):
        table[list(chars)] = _CLASSES.index(name)
    return table


_CLASS = _class_table()


def _distinct_and_most(values: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: how many distinct values it has, and how often its commonest one occurs."""
    if not len(values):
        return np.zeros(rows), np.zeros(rows)
    keyed = np.sort((row.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    first = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1]))
    owner = (keyed[first] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(rows)
    np.maximum.at(most, owner, np.diff(np.append(first, len(keyed))))
    return np.bincount(owner, minlength=rows).astype(float), most


def text_statistics(text: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for first, end, data, offsets in text_slices(text):
        rows = end - first
        size = np.diff(offsets)
        of_byte = np.repeat(np.arange(rows) * len(_CLASSES), size)
        shares = np.bincount(of_byte + _CLASS[data], minlength=rows * len(_CLASSES)).reshape(rows, -1)
        begins, ends, of_row = word_spans(data, offsets)
        words = np.diff(of_row)
        hashes = word_hashes(data, begins, ends)
        row = np.repeat(np.arange(rows), words)
        distinct, most = _distinct_and_most(hashes, row, rows)
        same = row[1:] == row[:-1]
        again = np.bincount(row[1:][same & (hashes[1:] == hashes[:-1])], minlength=rows)
        pairs, _ = _distinct_and_most((hashes[1:] * np.uint64(3) + hashes[:-1])[same], row[1:][same], rows)
        n, w = np.maximum(size, 1), np.maximum(words, 1)
        parts.append(np.column_stack([
            shares / n[:, None], np.log1p(size), np.log1p(words), (size - shares[:, 3] - shares[:, 4]) / w,
            distinct / w, most / w, again / w, pairs / np.maximum(words - 1, 1),
        ]))
    return np.concatenate(parts)


def document_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and an array of :data:`STATISTICS` for each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(1))
            offsets = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
            values = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "statistics"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    return map_batches(found, rows, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: node ``i`` has children ``2i+1`` and ``2i+2``."""

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves)

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        inner = self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def boost(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 48, ridge: float = 2.0
) -> Trees:
    """Boost logistic-loss trees, choosing each split from per-bin gradient sums."""
    inner, features = 2**depth - 1, x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(features)])
    margin = np.full(len(y), start)
    all_features, all_limits, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        feature, limit, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = (node - first) * bins
            g = np.stack([np.bincount(at + b, slope, width * bins) for b in binned]).reshape(features, width, bins)
            h = np.stack([np.bincount(at + b, bend, width * bins) for b in binned]).reshape(features, width, bins)
            gl, hl = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            gr, hr = g.sum(2)[:, :, None] - gl, h.sum(2)[:, :, None] - hl
            gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - (gl + gr) ** 2 / (hl + hr + ridge)
            gain[(hl < 0.5) | (hr < 0.5)] = 0
            gain = gain.transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-6
            f, cut = best // (bins - 1), best % (bins - 1)
            feature[first : first + width] = f
            limit[first : first + width] = np.where(split, cuts[f, cut], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(len(y)), f[own]] > limit[node])
        at = node - inner
        leaf = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + ridge)
        margin += leaf[at]
        all_features.append(feature), all_limits.append(limit), all_leaves.append(leaf)
    return Trees(start, np.stack(all_features), np.stack(all_limits), np.stack(all_leaves))


def training_rows(labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``y`` of the labelled rows to train on: those with the smallest hash of their id."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def train(statistics: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Boost trees on labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null rows are left out). When there
    are more than ``max_rows``, those with the smallest hash of their id are taken.
    """
    sample = training_rows(labels, label, max_rows)
    rows = statistics.join(F.broadcast(sample), "doc_id").orderBy("doc_id").select("y", "statistics").toPandas()
    if rows.empty:
        return boost(np.zeros((0, len(STATISTICS))), np.zeros(0))
    return boost(np.stack(rows["statistics"].to_numpy()), rows["y"].to_numpy(float))


def score(statistics: DataFrame, trees: Trees) -> DataFrame:
    """Each row of ``statistics`` with its ``score`` (0 to 1, higher: label 1 is likelier)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.scores(x))], ["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return map_batches(statistics.select("doc_id", "statistics"), scored, f"doc_id {kind}, score double")

"""Toxicity classifier trained by weak supervision.

Voters are word lists and word-start patterns: some given, most found in a bounded sample
of labelled rows as words or beginnings that toxic texts hold far more often than chance
allows. A generative label model estimates by expectation maximisation how often each
voter fires on toxic and on clean texts, and how far voters repeat each other; marks given
by hand are one voter among them. Its posterior labels train a linear classifier over the
terms, which scores every whole text.

Null and empty texts hold no term and get the classifier's base score. Without any
training row only the given word lists count. Repeated rows are scored alike, and only
``doc_id`` and ``text`` are read, so further columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterline.llm.shingles import text_slices, word_hashes, word_spans
from meterline.llm.tables import map_batches, new_folder, stored

# At most this many labelled rows find voters and train, those with the smallest hash of their id.
MAX_TRAINING_ROWS = 12_000
MAX_TERMS = 1_000

# Abusive words by theme; each list is one voter.
WORD_LISTS = {
    "insult": "idiot idiots moron morons stupid dumb fool imbecile cretin loser losers clown",
    "contempt": "worthless pathetic useless trash garbage scum vermin filth",
    "disgust": "disgusting vile repulsive revolting gross",
    "other languages": "idiota imbécil estúpido basura idiote imbécile ordure abruti trottel dummkopf abschaum arschloch",
}

# Beginnings of a word that count as a pattern, in bytes.
PATTERN_BYTES = (4, 5, 6)

# Words here are runs of letters: every ASCII byte that is no letter separates them.
_BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row of each."""
    begins, ends, of_row = word_spans(data, offsets, _BREAKS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(of_row))
    found, rows = [word_hashes(data, begins, ends)], [row]
    for size in PATTERN_BYTES:
        longer = ends - begins > size
        found.append(word_hashes(data, begins[longer], begins[longer] + size) ^ np.uint64(size))
        rows.append(row[longer])
    return np.concatenate(found), np.concatenate(rows)


def word_terms(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    begins, ends, _ = word_spans(data, np.array([0, len(data)]), _BREAKS)
    return word_hashes(data, begins, ends)


GIVEN_LISTS = [word_terms(words) for words in WORD_LISTS.values()]
GIVEN_TERMS = np.unique(np.concatenate(GIVEN_LISTS))


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(y, text)`` to ``(y, the text's distinct terms as packed 64-bit hashes)``."""
    for batch in batches:
        packed = []
        for first, end, data, offsets in text_slices(batch.column(1)):
            terms, rows = _terms(data, offsets)
            order = np.argsort(rows, kind="stable")
            parts = np.split(terms[order], np.searchsorted(rows[order], np.arange(1, end - first)))
            packed += [np.unique(part).tobytes() for part in parts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["y", "terms"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(y, packed terms)`` to ``(term, texts that hold it, toxic ones among them)``, summed per batch."""
    for batch in batches:
        packed = batch.column(1).to_pylist()
        y = np.repeat(batch.column(0).to_numpy(), [len(p) // 8 for p in packed])
        known, code, count = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True, return_counts=True)
        toxic = np.bincount(code, y, len(known)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(count), pa.array(toxic)], ["term", "texts", "toxic"])


@dataclass(frozen=True)
class LinearModel:
    """Weights of terms, ascending by hash, and a base value."""

    terms: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, text: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        maybe = np.zeros(1 << 20, bool)
        maybe[(self.terms & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        for first, end, data, offsets in text_slices(text):
            terms, rows = _terms(data, offsets)
            near = maybe[(terms & np.uint64((1 << 20) - 1)).astype(np.int64)]
            terms, rows = terms[near], rows[near]
            at = np.searchsorted(self.terms, terms)
            hit = at < len(self.terms)
            hit[hit] = self.terms[at[hit]] == terms[hit]
            once = np.unique(rows[hit] * len(self.terms) + at[hit]) if hit.any() else np.zeros(0, np.int64)
            row, term = np.divmod(once, max(1, len(self.terms)))
            parts.append(self.base + np.bincount(row, self.weights[term], end - first))
        return 1 / (1 + np.exp(-np.concatenate(parts)))


def surprise(texts: Column, toxic: Column, share: float) -> Column:
    """How unlikely it is that chance makes so many of a term's texts toxic (log-likelihood ratio)."""
    clean = texts - toxic
    return toxic * F.log(toxic / (texts * share)) + F.when(clean > 0, clean * F.log(clean / (texts * (1 - share)))).otherwise(0.0)


def telling_terms(rows: DataFrame, share: float) -> np.ndarray:
    """The terms that mark toxic texts, at most ``MAX_TERMS``, the most surprising first.

    Beyond the logarithm of the number of terms tried, chance alone explains no term.
    Nearly all texts of a term must also be toxic: a word that only leans that way marks
    a topic or language, and many such words in one list fire on any text.
    """
    tried = Observation()
    counts = map_batches(rows, _term_counts, "term long, texts long, toxic long").groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).observe(tried, F.count(F.lit(1)).alias("terms"))
    best = counts.where("toxic > 0.9 * texts").select("term", surprise(F.col("texts"), F.col("toxic"), share).alias("found"))
    best = best.orderBy(F.desc("found"), "term").limit(MAX_TERMS).collect()
    least = np.log(max(1, tried.get["terms"])) + 3
    return np.array([r.term for r in best if r.found > least], np.int64).view(np.uint64)


def label_posteriors(votes: np.ndarray, marks: np.ndarray, share: float, steps: int = 10) -> np.ndarray:
    """Posterior probability of label 1 from 0/1 votes (texts by voters) and the marks given by hand.

    Expectation maximisation of each voter's firing rates given the label. It begins from
    the marks, which vote like any other voter, so that wrong marks are outvoted and lists
    that also fire on clean texts lose their weight. A silent voter abstains: a list in one
    language says nothing of a text in another. One more voter fires where all lists are
    silent. Voters that agree beyond what the label explains split their weight.
    """
    votes = np.column_stack([votes, ~votes.any(1), marks, 1 - marks]).astype(float)
    rest = votes.copy()
    for group in (marks > 0, marks <= 0):
        if group.any():
            rest[group] -= votes[group].mean(0)
    spread = np.sqrt((rest**2).sum(0)) + 1e-6
    alike = np.abs(rest.T @ rest) / np.outer(spread, spread)
    own = 1 / np.maximum(1, np.where(alike > 0.3, alike, 0).sum(1))
    posterior = np.where(marks > 0, 0.95, 0.02)
    for _ in range(steps):
        one, zero = posterior.sum(), (1 - posterior).sum()
        fires = np.stack([((1 - posterior) @ votes + 0.1) / (zero + 10), (posterior @ votes + 0.1) / (one + 1)])
        margin = np.log(share / (1 - share)) + votes @ (own * np.log(fires[1] / fires[0]))
        posterior = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    return posterior


def _fit(rows: np.ndarray, terms: np.ndarray, y: np.ndarray, n_terms: int, steps: int = 12) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on (row, term) incidences by Newton steps; the last column is the base."""
    x = np.zeros((len(y), n_terms + 1), np.float32)
    x[rows, terms] = 1
    x[:, -1] = 1
    ridge = np.full(n_terms + 1, 0.03)
    ridge[-1] = 1e-3
    weights = np.zeros(n_terms + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights)))
        bend = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x
        weights += np.linalg.solve(bend + np.diag(ridge), x.T @ (y - p) - ridge * weights)
    return weights[:-1], float(weights[-1])


def learn(packed: list[bytes], y: np.ndarray, strong: np.ndarray) -> LinearModel:
    """Label the sample by its voters and fit the linear model.

    ``packed`` has the terms of each text that are in ``strong`` or the given lists.
    """
    used = np.union1d(strong, GIVEN_TERMS)
    row = np.repeat(np.arange(len(y)), [len(p) // 8 for p in packed])
    term = np.searchsorted(used, np.frombuffer(b"".join(packed), np.uint64))
    # Voters: the given lists, and the found terms dealt into lists of neighbours in strength.
    lists = [np.searchsorted(used, words) for words in GIVEN_LISTS]
    lists += [np.searchsorted(used, part) for part in np.array_split(strong, min(len(strong), 48) or 1) if len(part)]
    votes = np.zeros((len(y), len(lists)))
    for k, members in enumerate(lists):
        votes[row[np.isin(term, members)], k] = 1
    weights, base = _fit(row, term, label_posteriors(votes, y, _toxic_share(y.mean())), len(used))
    seen = np.bincount(term, minlength=len(used)) > 0
    # A given word that the sample never shows keeps the usual weight of its list.
    weights = np.where(~seen & np.isin(used, GIVEN_TERMS), max(4.0, 1.5 - base), weights)
    return LinearModel(used, weights, base)


def _toxic_share(mean: float) -> float:
    return float(np.clip(mean, 0.01, 0.5))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> LinearModel:
    """Train on labelled documents; beyond ``max_rows``, those with the smallest hash of their id.

    Spark counts the sample's terms; only the telling ones of each text reach the driver.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("y"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").select("y", "text")
    rows = stored(map_batches(texts, _distinct_terms, "y double, terms binary"), new_folder(docs.sparkSession))
    mean = rows.agg(F.avg("y")).first()[0]
    if mean is None:
        return LinearModel(GIVEN_TERMS, np.full(len(GIVEN_TERMS), 4.0), -3.0)
    strong = telling_terms(rows, _toxic_share(mean))
    used = np.union1d(strong, GIVEN_TERMS)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.intersect1d(np.frombuffer(p, np.uint64), used, assume_unique=True).tobytes() for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary())], ["y", "terms"])

    found = map_batches(rows, telling, "y double, terms binary").toPandas()
    return learn(found["terms"].tolist(), found["y"].to_numpy(float), strong)


def score(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier) of each whole text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), scored, f"doc_id {kind}, score double")

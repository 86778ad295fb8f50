"""Alignment of two tokenizers over the same texts.

Each text, with a space before it, is encoded by a byte-level BPE vocabulary (A) and by a
SentencePiece model (B). The byte offsets at which tokens of both end cut the text into
groups: the smallest parts that both write as whole tokens. The shorter list of ends drives
the search. Each of its ends is looked up in the longer list from where it should lie, by
steps that double until they enclose it and then by halving. The common ends slice the
groups, and the differences of their ranks say how many tokens of each side a group holds.

All tokens of A and B in one group are linked. :func:`link_statistics` counts in how many
documents each pair of ids is linked, and what that says about each document's links.

Texts that are null or empty have no tokens, and neither have texts that a tokenizer does not
give back byte by byte. Strings of special tokens are ordinary text. Repeated rows and ids
count as documents of their own, and only ``id_column`` and ``text`` are read. A text must
fit into a task's memory about thirty times over.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.pieces import Encoder, byte_of_character
from meterline.llm.tables import map_batches, stored

# Pairs of ids linked in the most documents are sent to all tasks; at most this many.
FREQUENT_PAIRS = 1 << 20
# Links are listed for this many at a time, and pairs are summed within a task up to this many.
LINKS_AT_ONCE = 1 << 21
# A pair of ids is one number: A's id, then B's in the lower bits.
ID_BITS = 20
PAIR_MASK = (1 << 2 * ID_BITS) - 1
NONE = np.zeros(0, np.int64)
# At most this many distinct words are remembered per task.
WORDS = 500_000
TEXTS_AT_ONCE = 128

# Spaces and the text up to the next ones: pieces of the SentencePiece model never cross these.
_WORD = re.compile(" +[^ ]*")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class ByteLevel:
    """Ids of whole texts and the length of each id in bytes, for a byte-level BPE file."""

    def __init__(self, path: str):
        self.encoder = Encoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        of_char, words = byte_of_character(), self.encoder.words
        self.lengths = np.zeros(max(words) + 1, np.int64)
        for number, word in words.items():
            self.lengths[number] = sum(c in of_char for c in word)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoder.encode(text) for text in texts]


class Pieces:
    """The same for a SentencePiece model, which encodes each distinct word once per task."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        written = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in written]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.space = written.index("▁")
        # None for words that the model changes.
        self.words: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of texts that begin with a space; None where their pieces differ from the text."""
        split = [_WORD.findall(text) for text in texts]
        if len(self.words) > WORDS:
            self.words.clear()
        new = list({word for words in split for word in words}.difference(self.words))
        # The model puts the first space itself, except before nothing.
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1), strict=True):
            ids = ids or [self.space]
            same = b"".join(map(self.bytes.__getitem__, ids)) == word.encode()
            self.words[word] = array("I", ids).tobytes() if same else None
        found = [list(map(self.words.__getitem__, words)) for words in split]
        return [None if None in ids else np.frombuffer(b"".join(ids), "<u4") for ids in found]


def gallop(sought: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Where each sought value lies in the sorted ``ends``, or -1, searching from position ``near``."""
    low, high = near.copy(), near.copy()
    for edge, way in ((low, -1), (high, 1)):
        step, still = way, np.arange(len(sought))
        while len(still):
            at = edge[still]
            still = still[((ends[at] - sought[still]) * way < 0) & (at != (0 if way < 0 else len(ends) - 1))]
            edge[still] = np.clip(edge[still] + step, 0, len(ends) - 1)
            step *= 2
    still = np.flatnonzero(low < high)
    while len(still):
        first, last = low[still], high[still]
        middle = (first + last) // 2
        before = ends[middle] < sought[still]
        first, last = np.where(before, np.minimum(middle + 1, last), first), np.where(before, last, middle)
        low[still], high[still] = first, last
        still = still[first < last]
    return np.where(ends[low] == sought, low, -1)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the ends they share.

    The lists hold the ends of several documents one after another, ``n_a`` and ``n_b`` of
    each. In every document the shorter list drives the search.
    """
    a_first, b_first = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    found = []
    for ends, others, n, m, first, start, drives in (
        (a_ends, b_ends, n_a, n_b, a_first, b_first, n_a <= n_b), (b_ends, a_ends, n_b, n_a, b_first, a_first, n_a > n_b),
    ):
        at = np.flatnonzero(np.repeat(drives, n))
        doc = np.repeat(np.arange(len(n)), n)[at]
        near = start[doc] + (at - first[doc]) * m[doc] // n[doc]
        other = gallop(ends[at], others, near) if len(at) else at
        found.append((at[other >= 0], other[other >= 0]))
    (a, b), (b_too, a_too) = found
    return np.sort(np.concatenate([a, a_too])), np.sort(np.concatenate([b, b_too]))


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each document, from the values of all of them."""
    data = np.ascontiguousarray(values, "<u4")
    offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _aligned(texts: list[str | None], a_side: ByteLevel, b_side: Pieces) -> list[pa.Array]:
    """The packed ids and group sizes of both sides for some texts."""
    texts = [" " + (text or "") for text in texts]
    pairs = list(zip(a_side.encode(texts), b_side.encode(texts), strict=True))
    for k, (text, (a, b)) in enumerate(zip(texts, pairs, strict=True)):
        # Byte-level ids always hold the bytes they were made from, or fewer.
        if len(text) == 1 or b is None or a_side.lengths[a].sum() != b_side.lengths[b].sum():
            pairs[k] = NONE, NONE
    a_ids, b_ids = (np.concatenate(side).astype(np.int32) for side in zip(*pairs, strict=True))
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*pairs, strict=True))
    # Both sides cover the same bytes, so their ends stay comparable from text to text.
    a, b = common_ends(np.cumsum(a_side.lengths[a_ids]), np.cumsum(b_side.lengths[b_ids]), n_a, n_b)
    groups = np.diff(np.searchsorted(a, np.concatenate([[0], np.cumsum(n_a)])))
    return [_binary(a_ids, n_a), _binary(b_ids, n_b), *(_binary(np.diff(at, prepend=-1), groups) for at in (a, b))]


def token_groups(docs: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id") -> DataFrame:
    """The tokens of each text and how many of them each group holds, as packed unsigned 32-bit integers.

    Columns: ``id_column``, ``a_ids``, ``b_ids``, ``a_sizes`` and ``b_sizes``.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = ByteLevel(byte_level_path), Pieces(pieces_path)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), *_aligned(part.column(1).to_pylist(), a_side, b_side)], names)

    names = ["id", "a_ids", "b_ids", "a_sizes", "b_sizes"]
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, aligned, f"id {kind}, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary").withColumnRenamed("id", id_column)


def linked_pairs(groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of linked ids in each text of a batch: the text's number, the pair and how often it is linked."""
    a_sizes, b_sizes = groups.a_sizes, groups.b_sizes
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    text = np.repeat(np.arange(len(groups.n_groups)), groups.n_groups) << 2 * ID_BITS
    links = a_sizes * b_sizes
    found, counts = [], []
    # Parts of some million links each; a group alone may hold more, and is then counted by distinct ids.
    part = (np.cumsum(links) - links) // LINKS_AT_ONCE
    for some in np.split(np.arange(len(links)), np.flatnonzero(np.diff(part)) + 1):
        large = links[some] > LINKS_AT_ONCE
        for g in some[large]:
            a, n = np.unique(groups.a_ids[a_first[g]:a_first[g] + a_sizes[g]], return_counts=True)
            b, m = np.unique(groups.b_ids[b_first[g]:b_first[g] + b_sizes[g]], return_counts=True)
            found.append(text[g] | ((a << ID_BITS)[:, None] | b).ravel())
            counts.append((n[:, None] * m).ravel())
        some = some[~large]
        if len(some):
            group = np.repeat(some, links[some])
            k = np.arange(len(group)) - np.repeat(np.cumsum(links[some]) - links[some], links[some])
            of_a, of_b = np.divmod(k, b_sizes[group])
            keys = text[group] | groups.a_ids[a_first[group] + of_a] << ID_BITS | groups.b_ids[b_first[group] + of_b]
            keys, n = np.unique(keys, return_counts=True)
            found.append(keys)
            counts.append(n)
    keys, n = _summed(found, counts) if len(found) != 1 else (found[0], counts[0])
    return keys >> 2 * ID_BITS, keys & PAIR_MASK, n


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all arrays, in order, and the sum of their counts."""
    every, number = np.concatenate([*keys, NONE]), np.concatenate([*counts, NONE])
    if not len(every):
        return every, number
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=every[0] - 1))
    return every[first], np.add.reduceat(number[order], first)


class Groups:
    """The packed columns of a batch, each as one array for all of its texts."""

    def __init__(self, batch: pa.RecordBatch):
        (self.a_ids, self.n_a), (self.b_ids, self.n_b), (self.a_sizes, self.n_groups), (self.b_sizes, _) = (
            self._values(batch.column(name)) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes"))

    @staticmethod
    def _values(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
        values = np.frombuffer(data, np.uint8)[at[0]:at[-1]].view("<u4") if at[-1] > at[0] else NONE
        return values.astype(np.int64), np.diff(at) // 4


def document_frequencies(groups: DataFrame) -> DataFrame:
    """``pair`` (A's id above the lowest 20 bits, B's in them) and ``n_docs``, the number of documents that link it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            _, pairs, _ = linked_pairs(Groups(batch))
            keys.append(pairs)
            counts.append(np.ones(len(pairs), np.int64))
            held += len(pairs)
            if held > LINKS_AT_ONCE:
                pairs, n = _summed(keys, counts)
                keys, counts, held = [pairs], [n], len(pairs)
                if held > LINKS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
                    keys, counts, held = [], [], 0
        pairs, n = _summed(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return map_batches(groups.select("a_ids", "b_ids", "a_sizes", "b_sizes"), counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))


def _frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs above the lowest power of two that at most ``most`` pairs reach, with their columns."""
    level = F.floor(F.log2("n_docs")).cast("int")
    sizes = dict(pairs.groupBy(level.alias("level")).count().collect())
    least = next(k for k in range(65) if sum(n for level, n in sizes.items() if level >= k) <= most)
    table = pairs.where(level >= least).select("pair", "n_docs", "best").toArrow().sort_by("pair")
    return tuple(table.column(name).to_numpy() for name in ("pair", "n_docs", "best"))


def link_statistics(groups: DataFrame, folder: str, id_column: str = "doc_id", frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """What each document's links amount to, from the result of :func:`token_groups`.

    Columns: ``id_column``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links
    whose pair no other pair of the same A id exceeds in documents; ``count_sum``, the
    documents of all links' pairs, summed; ``groups_sha256``, the digest of the groups as
    text (``a1,a2|b1;a3|b2,b3``), empty without tokens.

    Frequent pairs are looked up in each task, where their number is limited by
    ``frequent_pairs``. The others are joined with the table of all pairs; none of them is in
    many documents, so no key of that join is a hot one.
    """
    groups = stored(groups.withColumn("row", F.monotonically_increasing_id()), folder, "zstd")
    pairs = stored(document_frequencies(groups), folder)
    # There are at most as many rows here as the vocabulary has entries.
    highest = pairs.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("n_docs").alias("highest"))
    pairs = stored(pairs.join(F.broadcast(highest), F.shiftright("pair", ID_BITS) == F.col("a"))
                   .select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), folder)
    known, known_docs, known_best = _frequent(pairs, frequent_pairs)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = written_ids(0)
        for batch in batches:
            groups = Groups(batch)
            highest = max(ids.max(initial=0) for ids in (groups.a_ids, groups.b_ids))
            if 3 * highest >= len(words):
                words = written_ids(highest * 5 // 4 + 1)
            text, linked, links = linked_pairs(groups)
            at = np.searchsorted(known, linked)
            at[at == len(known)] = 0
            hit = known[at] == linked if len(known) else np.zeros(len(linked), bool)

            def total(values: np.ndarray, text: np.ndarray, n: int = len(batch)) -> pa.Array:
                sums = np.concatenate([[0], np.cumsum(values)])
                return pa.array(np.diff(sums[np.searchsorted(text, np.arange(n + 1))]))

            found, n = at[hit], links[hit]
            totals = [total(links, text), total(n * known_best[found], text[hit]), total(n * known_docs[found], text[hit])]
            sizes = np.searchsorted(text[~hit], np.arange(len(batch) + 1)).astype(np.int32)
            rare = [pa.ListArray.from_arrays(sizes, x[~hit]) for x in (linked, links)]
            counts = [pa.array(n.astype(np.int64)) for n in (groups.n_a, groups.n_b, groups.n_groups)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts, *totals, pa.array(digests(groups, words), pa.string()), *rare], names)

    names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare", "links"]
    kind = groups.schema[id_column].dataType.simpleString()
    columns = f"row long, id {kind}, {', '.join(f'{name} long' for name in names[2:8])}, groups_sha256 string, rare array<long>, links array<long>"
    found = stored(map_batches(groups.select("row", F.col(id_column).alias("id"), "a_ids", "b_ids", "a_sizes", "b_sizes"), measured, columns), folder)
    rare = found.select("row", F.explode(F.arrays_zip("rare", "links")).alias("x")).select("row", F.col("x.rare").alias("pair"), "x.links")
    rare = rare.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("_best"), F.sum(F.col("links") * F.col("n_docs")).alias("_sum"))
    return found.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256")


def digests(groups: Groups, words: np.ndarray) -> Iterator[str]:
    """The digest of each text's groups written as text, such as ``a1,a2|b1;a3|b2,b3``, with the ``words`` of :func:`written_ids`."""
    a, b = groups.a_ids * 3, groups.b_ids * 3
    a_ends, b_ends = np.cumsum(groups.a_sizes), np.cumsum(groups.b_sizes)
    a[a_ends - 1] += 1
    b[b_ends - 1] += 2
    # A group's tokens of B follow those of A.
    both = np.empty(len(a) + len(b), np.int64)
    both[np.arange(len(a)) + np.repeat(b_ends - groups.b_sizes, groups.a_sizes)] = a
    both[np.arange(len(b)) + np.repeat(a_ends, groups.b_sizes)] = b
    ends = np.cumsum(groups.n_a + groups.n_b)
    for first, last in zip([0, *ends[:-1]], ends, strict=True):
        # Fixed-width words are filled up with null bytes.
        written = words[both[first:last]].tobytes().translate(None, b"\0")
        yield hashlib.sha256(written[:-1]).hexdigest() if written else ""


def written_ids(n: int) -> np.ndarray:
    """The first ``n`` ids as text, each followed by every mark that can come after it."""
    return np.array([f"{k}{mark}".encode() for k in range(n) for mark in ",|;"])

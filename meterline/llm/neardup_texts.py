"""Near-duplicate texts by a parity-sketch join over word shingles.

Two texts are linked when their sets of distinct five-word shingles have a Jaccard
similarity of at least ``PERCENT`` percent. The join keeps every such pair:

* A text's sketch is a very long row of bits; every shingle flips one. The bits in which two
  sketches differ are at most the shingles that only one text has, and for linked texts
  those are at most a seventh of both sizes together.
* Sketches are cut into more segments than that, as many for all texts of a band of sizes.
  Linked texts therefore have equal segments. If every text lists its segments in one common
  order, it is enough to look at the first ones of each list, one more than may differ. The
  order puts segments with many set bits first, as these are rare. A segment's key is the
  exclusive or of its shingles' hashes. A text near the edge of a band takes part in both.
* Texts that share a key meet in the group of the member that shares most keys. There the
  whole sets are compared. A large group is cut into chunks, each pair of chunks being a
  group of its own. A group returns only the smallest text that each text reaches in it.

Texts with equal sets are compared once. Null, empty and blank texts have no shingles and
link with nothing. Rows without an id are left out; other repeated rows stay. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import components, local_roots
from meterline.llm.shingles import mix, shingle_sets
from meterline.llm.tables import map_batches, new_folder, stored

PERCENT = 75
KEYS_AT_ONCE = 700_000  # keys that a task holds before it passes them on
BYTES_PER_BUCKET = 8_000_000  # of text: about half a million keys
CHUNK_TEXTS = 512
# Up to this many ids of texts to compare are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 500_000

_PACKED = [("bucket", pa.int32()), ("about", pa.bool_()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary()), ("d", pa.binary())]


def segment_keys(shingles: np.ndarray, band: int, may_differ: int) -> np.ndarray:
    """The first ``may_differ + 1`` segment keys of an ascending set, for the sizes up to ``8 << band``."""
    # Few shingles get segments of their own; else about two and a half share one in the largest texts.
    segments = np.uint64(1 << 32 if band == 0 else max(64, (8 << band) * 9 // 20))
    segment = ((shingles >> np.uint64(32)) * segments) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    parity = np.bitwise_xor.reduceat(mix(shingles), first)
    bits = np.minimum(np.diff(np.append(first, len(shingles))), 63).astype(np.uint64)
    keys = (bits << np.uint64(58)) | (mix(parity ^ mix(segment[first] + np.uint64(band << 40))) >> np.uint64(6))
    wanted = may_differ + 1
    return keys if len(keys) <= wanted else np.partition(keys, len(keys) - wanted)[len(keys) - wanted :]


def text_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a text in its own band of sizes and, near that band's lower edge, in the one below."""
    n = len(shingles)
    band = max(0, (n - 1).bit_length() - 3)
    # For linked sizes a <= b: b <= 4a/3, and at most (a + b) / 7 shingles are in one text only.
    keys = segment_keys(shingles, band, n // 3)
    lower = 4 << band
    if band and 3 * n <= 4 * lower:
        keys = np.concatenate([keys, segment_keys(shingles, band - 1, (lower + n) // 7)])
    return keys


def _packed_keys(keys: np.ndarray, docs: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Rows of keys and texts for each bucket.

    Where several texts of this task share a key, one of them stands for the key in the
    key's bucket. The others are known to share it and go to any bucket, so that a key
    that very many texts have does not fill its bucket.
    """
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    first = np.append(True, keys[1:] != keys[:-1])
    shared = ~first | np.append(~first[1:], False)
    bucket = np.where(first, keys % np.uint64(buckets), mix(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, docs, shared, bucket = keys[order], docs[order], shared[order], bucket[order]
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    for a, b in zip(edges, np.append(edges[1:], len(keys)), strict=True):
        yield int(bucket[a]), False, keys[a:b].tobytes(), docs[a:b].tobytes(), shared[a:b].tobytes(), None


def _sketched(buckets: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, known = [], 0, set()

        def passed_on(packed: list[tuple]) -> pa.RecordBatch:
            columns = zip(*packed, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _PACKED, strict=True)], [n for n, _ in _PACKED])

        def flushed() -> pa.RecordBatch:
            docs = np.repeat(np.array([d for d, _ in held], np.int64), [len(k) for _, k in held])
            return passed_on(list(_packed_keys(np.concatenate([k for _, k in held]), docs, buckets)))

        for batch in batches:
            ids = batch.column(0).to_numpy()
            about = np.zeros((3, len(ids)), np.int64)
            for k, shingles in enumerate(shingle_sets(batch.column(1))):
                if not len(shingles):
                    continue
                spread = mix(shingles)
                about[:, k] = len(shingles), np.bitwise_xor.reduce(spread).view(np.int64), spread.sum(dtype=np.uint64).view(np.int64)
                if (digest := tuple(about[:, k])) in known:
                    continue  # an equal set of this task stands for it
                known.add(digest)
                held.append((ids[k], text_keys(shingles)))
                count += len(held[-1][1])
                if count >= KEYS_AT_ONCE:
                    yield flushed()
                    held, count, known = [], 0, set()
            if len(ids):
                yield passed_on([(int(ids[0] % buckets), True, ids.tobytes(), *(x.tobytes() for x in about))])
        if held:
            yield flushed()

    return rows


def _meet(rows: pa.Table) -> pa.Table:
    """Unpack one bucket: what is known about each text, and the keys that several texts have."""
    about, keyed = (rows.filter(pc.equal(rows["about"], flag)) for flag in (True, False))

    def joined(table: pa.Table, name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in table[name]), kind)

    keys, docs, shared = (joined(keyed, name, kind) for name, kind in (("a", np.uint64), ("b", np.int64), ("c", bool)))
    order = np.argsort(keys, kind="stable")
    keys, docs, shared = keys[order], docs[order], shared[order]
    same = keys[1:] == keys[:-1]
    several = shared | np.append(False, same) | np.append(same, False) if len(keys) else shared
    keys, docs = keys[several].view(np.int64), docs[several]
    ids, n, d1, d2 = (joined(about, name, np.int64) for name in "abcd")
    gap = pa.nulls(len(keys), pa.int64())
    return pa.table({
        "key": pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(keys)]),
        "doc": np.concatenate([ids, docs]),
        **{name: pa.concat_arrays([pa.array(v), gap]) for name, v in (("n", n), ("d1", d1), ("d2", d2))},
    })


def _short(shingles: np.ndarray) -> bytes:
    """A set by the upper 48 bits of its hashes, which still tell the shingles of two texts apart."""
    return (shingles >> np.uint64(32)).astype(np.uint32).tobytes() + (shingles >> np.uint64(16)).astype(np.uint16).tobytes()


def _unpacked(short: bytes) -> np.ndarray:
    n = len(short) // 6
    upper, lower = np.frombuffer(short, np.uint32, n), np.frombuffer(short, np.uint16, n, 4 * n)
    return (upper.astype(np.uint64) << np.uint64(16)) | lower


def linked_roots(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For ascending sets compared whole: the smallest position that each one reaches by links."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles that one set alone has cannot be common to two.
    place = np.cumsum(count > 1) - 1
    owner, column = owner[count[column] > 1], place[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4_096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        rows = np.unique(owner[a:b])
        held = held[rows]
        common[np.ix_(rows, rows)] += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    return local_roots(*np.nonzero(np.triu(linked, 1)), len(sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document; the component is its smallest id."""
    folder = new_folder(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // BYTES_PER_BUCKET)
    packed = map_batches(texts, _sketched(buckets), "bucket int, about boolean, a binary, b binary, c binary, d binary")
    met = stored(packed.groupBy("bucket").applyInArrow(_meet, "key long, doc long, n long, d1 long, d2 long"), folder)

    about = met.where(F.col("key").isNull()).select("doc", "n", "d1", "d2")
    equal = about.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc").alias("of"))
    classes = stored(about.join(equal, ["n", "d1", "d2"], "left").select("doc", "n", "of"), folder)
    # One text per class and key, with the member that has most shared keys as the key's host.
    keyed = met.where(F.col("key").isNotNull()).select("key", "doc").join(classes.select("doc", "of"), "doc")
    members = stored(keyed.select("key", "of").distinct(), folder)
    weights = members.groupBy("of").agg(F.count("*").alias("weight"))
    hosts = members.join(weights, "of").groupBy("key").agg(
        F.max(F.struct("weight", "of")).alias("host"), F.count("*").alias("texts")).where("texts > 1")
    guests = stored(members.join(hosts, "key").select(F.col("host.of").alias("host"), "of").distinct(), folder)

    links = _compare(texts, guests)
    copies = classes.where(F.col("doc") != F.col("of")).select(F.col("doc").alias("a"), F.col("of").alias("b"))
    found = components(links.unionByName(copies), folder)
    return classes.join(found, F.col("doc") == F.col("id"), "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def _compare(texts: DataFrame, guests: DataFrame) -> DataFrame:
    """Verified links ``(a, b)`` between the texts of each host."""
    wanted = guests.select(F.col("of").alias("doc")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_short(s) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["of", "shingles"])

    whole = map_batches(texts.join(wanted, "doc", "left_semi"), sets, "of long, shingles binary").dropDuplicates(["of"])
    chunks = guests.groupBy("host").agg(F.ceil(F.count("*") / CHUNK_TEXTS).alias("chunks"))
    dealt = guests.join(chunks, "host").withColumn("own", F.pmod(F.xxhash64("of"), "chunks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    grouped = dealt.select("host", "of", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(whole, "of")

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["of"].to_numpy()
        root = linked_roots([_unpacked(x.as_py()) for x in rows["shingles"]])
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return grouped.groupBy("host", "i", "j").applyInArrow(compare, "a long, b long")

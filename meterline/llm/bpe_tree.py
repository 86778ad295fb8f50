"""BPE encoding and decoding of whole texts, with tree concatenation for long pieces.

Merges never cross a piece of text (see :mod:`meterline.llm.pieces`), so texts of short
pieces are encoded directly. A long piece without any split (a run of letters or signs,
say) is cut into leaves that are encoded side by side. Neighbouring encodings are then
joined in a tree: a window around each join is encoded again and grown until its outer
tokens and their neighbours on both sides are what encoding those two together gives. A
sequence in which every pair of neighbours passes that test is the encoding of its text.

Null texts count as empty and have no ids. Strings of special tokens inside a text become
those tokens, as the tokenizer does by default, and are decoded to the same string.
Repeated rows are encoded alike, and only ``id_column`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.pieces import Encoder, byte_of_character, special_tokens, split_pieces, split_specials
from meterline.llm.tables import map_batches

# Pieces longer than this many characters are cut into leaves of half that to all of it.
LEAF_CHARS = 1024
TEXTS_AT_ONCE = 256


class Codec:
    """Encodes texts to packed ids (little-endian unsigned 32-bit) and decodes them."""

    def __init__(self, tokenizer_path: str, leaf_chars: int = LEAF_CHARS):
        self.encoder = Encoder(tokenizer_path)
        self.specials = special_tokens(self.encoder.tokenizer)
        self.leaf_chars = leaf_chars
        self.long_run = re.compile(r"\S{%d}|\s{%d}" % (leaf_chars, leaf_chars))
        of_char = byte_of_character()
        by_id = {number: bytes(of_char.get(c, 63) for c in word) for number, word in self.encoder.words.items()}
        by_id |= {number: word.encode() for word, number in self.specials.items()}
        words = [by_id.get(k, b"") for k in range(max(by_id) + 1)]
        self.sizes = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(words), np.uint8)

    def _text(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[at + np.arange(len(at))].tobytes()

    def _together(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens are what their joined text encodes to."""
        pair = self._encode_bytes(self._text(np.array([a, b])))
        return pair is not None and len(pair) == 2 and pair[0] == a and pair[1] == b

    def _encode_bytes(self, text: bytes) -> np.ndarray | None:
        """Ids of a part of a piece, or None where it cuts a character or would be split."""
        try:
            whole = text.decode()
        except UnicodeDecodeError:
            return None
        if len(split_pieces(whole, self.encoder.tokenizer)) > 1:
            return None
        return self.encoder.encode(whole)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two neighbouring parts of a piece, from the encodings of each."""
        width = 4
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = self._encode_bytes(self._text(np.concatenate([left[a:], right[:b]])))
            if window is not None and (a == 0 or self._together(left[a - 1], window[0])) and (
                b == len(right) or self._together(window[-1], right[b])
            ):
                return np.concatenate([left[:a], window, right[b:]])
            if a == 0 and b == len(right):
                raise ValueError("the parts joined are not one piece")
            width *= 2

    def encode_long(self, piece: str) -> np.ndarray:
        """Ids of one long piece: leaves first, then joins up the tree."""
        leaves = [piece]
        while len(leaves[0]) > self.leaf_chars:
            leaves = [half for part in leaves for half in (part[: len(part) // 2], part[len(part) // 2 :])]
        level = [self.encoder.encode(leaf) for leaf in leaves]
        while len(level) > 1:
            level = [self.join(level[k], level[k + 1]) for k in range(0, len(level), 2)]
        return level[0]

    def encode(self, text: str) -> bytes:
        found = []
        for part, special in split_specials(text, self.specials):
            if self.long_run.search(part):
                for piece in split_pieces(part, self.encoder.tokenizer):
                    found.append(self.encode_long(piece) if len(piece) > self.leaf_chars else self.encoder.encode(piece))
            elif part:
                found.append(self.encoder.encode(part))
            if special is not None:
                found.append(np.array([special], np.uint32))
        return b"".join(ids.astype("<u4").tobytes() for ids in found)

    def decode(self, packed: bytes) -> str:
        return self._text(np.frombuffer(packed, "<u4")).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``ids`` (packed little-endian unsigned 32-bit) of each whole text."""
    return _coded(docs, tokenizer_path, id_column, "ids binary", lambda codec, ids: (ids,))


def round_trip_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """Each text's number of tokens and digests of its ids and of the text decoded from them."""

    def digests(codec: Codec, ids: bytes) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    return _coded(docs, tokenizer_path, id_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _coded(docs: DataFrame, tokenizer_path: str, id_column: str, columns: str, result) -> DataFrame:
    names = ["id", *(c.split()[0] for c in columns.split(", "))]
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    types = [kinds[c.split()[1]] for c in columns.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_path)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                found = [result(codec, codec.encode(text)) for text in part.column(1).to_pylist()]
                values = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], names)

    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return map_batches(docs.select(F.col(id_column).alias("id"), text), rows, f"id {kind}, {columns}").withColumnRenamed("id", id_column)

"""Token counts from distinct pieces.

Texts are split into pieces (see :mod:`meterline.llm.pieces`). Each distinct piece is
encoded once per task, only its number of tokens is kept, and a text's count is the sum
over its pieces. No ids of a text are ever built.

Null and empty texts have no bytes and no tokens. A special token's string inside a text
counts as that one token, as the tokenizer does by default. Repeated rows are counted
alike, and only ``id_column`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.pieces import REMEMBERED, Encoder, special_tokens, split_pieces, split_specials
from meterline.llm.tables import map_batches

# Texts whose pieces are looked up together.
TEXTS_AT_ONCE = 256


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        specials = special_tokens(encoder.tokenizer)
        sizes: dict[str, int] = {}
        for batch in batches:
            n_tokens, texts = [], batch.column(1)
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                split, extra = [], []
                for text in texts.slice(first, TEXTS_AT_ONCE).to_pylist():
                    parts = list(split_specials(text, specials))
                    split.append([piece for part, _ in parts for piece in split_pieces(part, encoder.tokenizer)])
                    extra.append(sum(special is not None for _, special in parts))
                if len(sizes) > REMEMBERED:
                    sizes.clear()
                for piece in set(chain.from_iterable(split)).difference(sizes):
                    sizes[piece] = len(encoder.encode(piece))
                n_tokens += [sum(map(sizes.__getitem__, pieces)) + more for pieces, more in zip(split, extra, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n_tokens, pa.int64())], ["id", "b", "t"])

    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return map_batches(found, counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)

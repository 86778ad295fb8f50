"""Token alignment against a walk over both token lists. All texts are made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from meterline.llm import alignment
from meterline.llm.pieces import byte_of_character, load_tokenizer

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "  ", "a ", " a  b", "a▁b", "a\n  b\t\r\n", "it's 'tis", "<|endoftext|> </s> <0x0A>", "日本語 テスト😀", "\x00x", "ab" * 3000,
         "!?" * 900, "the cat", "the cat", "The cat and the hat", "ﬁ é é ½"]


def _tokens():
    """Both libraries' own tokens of a text as (id, bytes)."""
    tokenizer, model = load_tokenizer(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    of_char = byte_of_character()

    def piece(k):
        written = model.id_to_piece(k)
        byte = re.fullmatch(r"<0x(..)>", written)
        return bytes.fromhex(byte[1]) if byte else written.replace("▁", " ").encode()

    def both(text):
        a = tokenizer.encode(" " + text, add_special_tokens=False)
        return [(k, bytes(of_char[c] for c in t)) for k, t in zip(a.ids, a.tokens, strict=True)], [(k, piece(k)) for k in model.encode(text)]

    return both


def _groups(a, b):
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right = [a[i]], [b[j]]
        while (n := sum(len(t) for _, t in left)) != (m := sum(len(t) for _, t in right)):
            if n < m:
                left.append(a[i + len(left)])
            else:
                right.append(b[j + len(right)])
        groups.append(([k for k, _ in left], [k for k, _ in right]))
        i, j = i + len(left), j + len(right)
    return groups


def _expected(texts):
    both, found = _tokens(), []
    for text in texts:
        a, b = both(text) if text else ([], [])
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in (a, b)):
            a = b = []
        groups = _groups(a, b)
        found.append((len(a), len(b), groups, Counter((x, y) for left, right in groups for x in left for y in right)))
    docs = Counter(pair for *_, links in found for pair in links)
    best = {a: max(n for (x, _), n in docs.items() if x == a) for a, _ in docs}
    for n_a, n_b, groups, links in found:
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        yield (n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if docs[p] == best[p[0]]),
               sum(n * docs[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if n_a else "")


@pytest.mark.parametrize("frequent", [0, 5, 1 << 20])
def test_links_equal_a_walk_over_both_token_lists(spark, tmp_dir, frequent):
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choice(["a", "the ", " ", "  ", "\n", "é", "日", "▁", "ing", "<s>", "\r", "😀"]) for _ in range(12)) for _ in range(60)]
    docs = spark.createDataFrame([(k // 2, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, row string")
    groups = alignment.token_groups(docs, BYTE_LEVEL, PIECES)
    found = alignment.link_statistics(groups, tmp_dir, frequent_pairs=frequent).collect()
    assert Counter(map(tuple, found)) == Counter((k // 2, *row) for k, row in enumerate(_expected(texts)))


def test_no_documents_give_no_rows(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_statistics(alignment.token_groups(docs, BYTE_LEVEL, PIECES), tmp_dir).count() == 0


def test_galloping_finds_what_a_plain_search_finds():
    rng = np.random.default_rng(4)
    ends = np.unique(rng.integers(0, 5000, 900))
    sought = rng.integers(-10, 5010, 400)
    found = alignment.gallop(sought, ends, rng.integers(0, len(ends), 400))
    assert [ends[k] if k >= 0 else None for k in found] == [x if x in ends else None for x in sought]


def test_one_large_group_counts_all_its_links(monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 50)
    columns = {"a_ids": [1, 2, 1, 7] * 5, "b_ids": [3, 3, 4, 9], "a_sizes": [19, 1], "b_sizes": [3, 1]}
    batch = pa.RecordBatch.from_pydict({name: [np.array(column, "<u4").tobytes()] for name, column in columns.items()})
    _, pairs, counts = alignment.linked_pairs(alignment.Groups(batch))
    a, b = columns["a_ids"], columns["b_ids"]
    expected = Counter((x, y) for x in a[:19] for y in b[:3]) + Counter({(7, 9): 1})
    assert {divmod(int(p), 1 << alignment.ID_BITS): int(n) for p, n in zip(pairs, counts, strict=True)} == expected

"""Splitting texts into the pieces that byte-level BPE encodes one by one.

Merges never cross a piece (a word with its leading space, a run of digits, of signs or
of white space), so ids found once for a piece hold wherever it occurs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same rule in terms of Python's classes. They agree with the
# tokenizer's own classes for the characters of _PLAIN; other texts are split by it.
_SPLIT = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_APOSTROPHE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_PLAIN = re.compile("[^\t-\r -~À-ɏ‐-‧€]")

# At most this many pieces are remembered per task.
REMEMBERED = 1_000_000


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer file at ``path``, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts without special tokens or long pieces to arrays of ids.

    Where the vocabulary numbers its merges in order, ``tiktoken`` gives the same ids as the
    tokenizer's own library several times faster; it is used for plain characters.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.words = {number: word for word, number in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        special = special_tokens(self.tokenizer)
        of_char, self.ranks = byte_of_character(), None
        if all(self.words.get(256 + k) == "".join(m if isinstance(m, list) else m.split(" ")) for k, m in enumerate(merges)):
            ranks = {bytes(of_char[c] for c in word): n for n, word in self.words.items() if word not in special}
            self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.ranks is not None and not _NOT_PLAIN.search(text):
            return self.ranks.encode_to_numpy(text, disallowed_special=())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def special_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    return {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}


def split_pieces(text: str, tokenizer: Tokenizer) -> list[str]:
    """The pieces of a text that holds no special token; joined, they are the text."""
    if _NOT_PLAIN.search(text):
        spans = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in spans]
    return (_APOSTROPHE if "'" in text else _SPLIT).findall(text)


def split_specials(text: str, specials: dict[str, int]) -> Iterator[tuple[str, int | None]]:
    """``(ordinary text, id of the special token after it or None)`` in order."""
    if any(word in text for word in specials):
        parts = re.split("(" + "|".join(map(re.escape, specials)) + ")", text)
        yield from ((parts[k], specials[parts[k + 1]]) for k in range(0, len(parts) - 1, 2))
        text = parts[-1]
    yield text, None

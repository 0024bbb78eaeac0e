"""Token ids and counts by the tokenizers library, with each distinct word encoded once.

A tokenizer that splits at white space gives a word the same tokens wherever it stands, so
a text's tokens are its words' tokens in turn. Workers keep the words they have met, up to
a fixed number, and ask the library only for new ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

KEPT_WORDS = 600_000
# White space as Unicode defines it.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A run of other characters with the blank before it, or white space but for the blank before a word.
PIECES = re.compile(f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
# How byte-level tokenizers split text before they merge bytes.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load(path: str):
    """The tokenizer of a ``.json`` file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounts(dict):
    """Token counts of words, for tokenizers that drop white space."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load(path)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        n = self[word] = len(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.encode().split()))


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary by bytes. Its tokens write printable Latin-1 bytes as they are, and the
    others in turn as the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    codes = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(codes[c] for c in token): rank for token, rank in vocabulary.items() if codes.keys() >= set(token)}


class WordIds(dict):
    """Token ids of words with the blank before them, for byte-level tokenizers that keep white space.

    New words go through tiktoken with the tokenizer's own vocabulary, which gives the same ids
    in a third of the time. Texts with special strings go to the tokenizer whole.
    """

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        self.tokenizer = load(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {t: i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.special = list(special)
        self.words = tiktoken.Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[piece] = np.array(self.words.encode_ordinary(piece), "<u4").tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(path)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)

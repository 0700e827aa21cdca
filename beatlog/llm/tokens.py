"""Fast tokenization with vocabularies that drop white space, by remembering each word's ids."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

# Words that a Python worker remembers, in each of two generations, and the longest that it keeps.
REMEMBERED, LONGEST = 300_000, 40


class WordIds(dict):
    """The ids of words as bytes, computed when first asked for.

    When the memory is full, words that were not used since it was last full go.
    """

    older: dict[str, bytes] = {}

    def compute(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.compute(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class _TokenizerWords(WordIds):
    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if self.compute(" a\nb ") != self.compute("a") + self.compute("b"):
            raise ValueError(f"{tokenizer_file} keeps white space, so words can't be tokenized one by one")

    def compute(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes() if word else b""


_words = lru_cache(maxsize=2)(_TokenizerWords)


def token_bytes(texts: list[str | None], tokenizer_file: str) -> list[bytes]:
    """The ids of each text as little-endian 32-bit numbers; null is the empty text."""
    ids = _words(tokenizer_file).__getitem__
    return [b"".join(map(ids, (t or "").replace("\n", " ").split(" "))) for t in texts]

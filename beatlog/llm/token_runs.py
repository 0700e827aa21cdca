"""Token ids of whole batches of texts at once, with a vocabulary of the byte-level kind.

Such a vocabulary keeps white space: a word's ids include the space before it. A
text can still be cut before any space that follows a visible character, because
no token reaches across that place. So the different words of a batch are
encoded once each, in one string, and numpy puts the ids of all texts together.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from beatlog.llm.words import text_bytes

if TYPE_CHECKING:
    from tiktoken import Encoding

# Words with these bytes are left to the tokenizer itself: control characters, and first bytes of characters outside of
# the Latin letters, which another program may sort into other classes.
_RARE = np.array([b < 0x09 or 0x0E <= b < 0x20 or b == 0x7F or b == 0xC2 or b >= 0xCA for b in range(256)])
_STRETCH = 1 << 13


def repeated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's start, and the spaces that follow a character which can't be white space."""
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[spaces >= 3]
    last, second, third = data[spaces - 1], data[spaces - 2], data[spaces - 3]
    # Characters from U+0080 on are taken as white space if their first byte also begins some white space.
    spaces = spaces[(last > 0x20) & ((last < 0x80) | ((second != 0xC2) & ((third < 0xE1) | (third > 0xE3))))]
    start = np.zeros(len(data) + 1, dtype=bool)
    start[spaces] = True
    start[offsets[:-1]] = True
    return np.flatnonzero(start[:-1])


def _byte_of_sign() -> dict[str, int]:
    """Which byte each sign of a byte-level vocabulary stands for: visible ones for themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """A tokenizer file of the byte-level kind. Plain words are encoded by a faster library with the same vocabulary."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary, split = content["model"]["vocab"], content["pre_tokenizer"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"] or merged != sorted(merged):
            raise ValueError(f"{tokenizer_file} isn't a plain byte-level vocabulary in the order of its merges")
        special = {x["content"] for x in content["added_tokens"]}
        sign = _byte_of_sign()
        ranks = {bytes(map(sign.__getitem__, word)): i for word, i in vocabulary.items() if word not in special}
        self.plain = tiktoken.Encoding(
            "plain", mergeable_ranks=ranks, special_tokens={},
            pat_str=r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.width = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for word, i in ranks.items():
            self.width[i] = len(word)
        self.special = [x.encode() for x in special]

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, sizes.sum()), sizes

    def _words(self, words: pa.LargeStringArray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in order and their number in each; ``first`` marks those that may begin without a space."""
        data, bounds = text_bytes(words)
        odd = _RARE[data]
        text = data.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                odd[at] = True
                at = text.find(special, at + 1)
        open_end = data[bounds[1:] - 1] <= 0x20  # white space at the end would join the next word
        odd = (np.add.reduceat(odd, bounds[:-1], dtype=np.int64) > 0) | first | open_end
        plain = words.filter(pa.array(~odd))
        data, bounds = text_bytes(plain)
        ids = np.array(self.plain.encode_ordinary(data.tobytes().decode()), dtype=np.uint32)
        ends = np.searchsorted(np.cumsum(self.width[ids]), bounds[1:]) + 1
        others, their_sizes = self._each(words.filter(pa.array(odd)).to_pylist())
        sizes = np.empty(len(words), dtype=np.int64)
        sizes[~odd], sizes[odd] = np.diff(ends, prepend=0), their_sizes
        out = np.empty(sizes.sum(), dtype=np.uint32)
        mine = np.repeat(odd, sizes)
        out[~mine], out[mine] = ids, others
        return out, sizes

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in order, and how many each text has; null is the empty text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        starts = _word_starts(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        which = words.indices.to_numpy()
        first = np.zeros(len(words.dictionary), dtype=bool)
        first[which[data[starts] != 0x20]] = True
        pool, sizes = self._words(words.dictionary, first)
        lengths = sizes[which]
        ids = pool[repeated_ranges((np.cumsum(sizes) - sizes)[which], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(starts, offsets)])


class RankedVocabulary(ByteVocabulary):
    """A vocabulary of the tiktoken library."""

    def __init__(self, encoding: Encoding):
        self.plain, self.special = encoding, []
        self.width = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self.plain.encode_ordinary
        # The time for one word grows with the square of its length, so very long ones are encoded in stretches.
        found = [[i for at in range(0, len(w), _STRETCH) for i in encode(w[at:at + _STRETCH])] for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, sizes.sum()), sizes


@lru_cache(maxsize=2)
def byte_vocabulary(tokenizer_file: str) -> ByteVocabulary:
    """The vocabulary of ``tokenizer_file``, read once in each process."""
    return ByteVocabulary(tokenizer_file)


def by_size(texts: pa.Array, limit: int = 1 << 24) -> list[tuple[int, int]]:
    """First and last row (excluded) of consecutive parts of ``texts`` with up to ``limit`` bytes; longer texts stand alone."""
    _, offsets = text_bytes(texts)
    cuts = [0]
    while cuts[-1] < len(texts):
        a = cuts[-1]
        cuts.append(min(len(texts), max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)))
    return list(zip(cuts, cuts[1:]))

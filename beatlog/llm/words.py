"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of UTF-8 bytes other than the space and the bytes 0x09 to 0x0D,
or, on request, other than all ASCII signs too; the letters A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BREAKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SIGNS = _BREAKS | np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
# One random 64-bit number for each byte value, and the same with one for both cases of a letter.
_BYTES = np.random.default_rng(20).integers(1, 2 ** 64, 256, dtype=np.uint64)
_VALUES = _BYTES[_LOWER]
_BASE = 0x5851F42D4C957F2D
_BLOCK = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Each 64-bit number replaced by another one, one to one, so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2 ** 64), _BLOCK)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and where each text starts, with the end of the last one; null is the empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, signs_break: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in what :func:`text_bytes` returns."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~(_SIGNS if signs_break else _BREAKS)[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside[:-1] & ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(texts: pa.Array, signs_break: bool = False, stem: int = 0) -> tuple[np.ndarray, ...]:
    """The hashes of all words of ``texts`` in order, and the number of words in each text.

    With ``signs_break``, ASCII signs end words as white space does. With
    ``stem``, the hashes of each word's first ``stem`` bytes come last.
    """
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets, signs_break)
    hashes = np.empty(len(starts), dtype=np.uint64)
    stems = np.empty(len(starts) if stem else 0, dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _BLOCK - 1, side="right")))
        low = starts[a]
        n = int(ends[b - 1] - low)
        up, down = (_UP, _DOWN) if n < _BLOCK else (_powers(_BASE, n), _DOWN)  # one very long word
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[low:low + n]] * up[:n], out=sums[1:])
        hashes[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * down[starts[a:b] - low]
        if stem:
            cut = np.minimum(ends[a:b], starts[a:b] + stem)
            stems[a:b] = (sums[cut - low] - sums[starts[a:b] - low]) * down[starts[a:b] - low]
        a = b
    counts = np.diff(np.searchsorted(starts, offsets))
    return (mixed(hashes), counts, mixed(stems)) if stem else (mixed(hashes), counts)


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their number in each text.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    ends = np.cumsum(counts)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    firsts = np.repeat(ends - counts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    short = np.repeat((counts < size) & (counts > 0), runs)
    left = np.repeat(ends, runs)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(firsts), dtype=np.uint64)
    for i in range(size):
        word = padded[firsts + i]
        out = out * np.uint64(_BASE) + (np.where(short & (firsts + i >= left), np.uint64(0), word) if short.any() else word)
    return mixed(out), runs


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` bytes of ``data``, which has at most twice 2 ** 20 bytes; case counts."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2 ** 64), n))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[:n - size + 1])


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their column ``part``, regrouped so that no part is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        other = np.flatnonzero(part != part[-1:])
        whole = int(other[-1]) + 1 if len(other) else 0  # the last part may go on in the next batch
        if held and part[:1] != held[-1].column("part")[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if whole:
            yield pa.Table.from_batches([*held, batch.slice(0, whole)])
            held = []
        if whole < batch.num_rows:
            held.append(batch.slice(whole))
    if held:
        yield pa.Table.from_batches(held)

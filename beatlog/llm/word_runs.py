"""Runs of wanted bytes in many texts at once, as Arrow words that are looked up once for each different one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The longest runs of ``inside`` bytes within each text, A to Z as a to z, and where each one starts in ``data``.

    ``offsets`` bound the texts in ``data``, as UTF-8; no character may be cut by ``inside``.
    """
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[heads] = inside[heads]
    starts = np.flatnonzero(start)
    letters = LOWER[data[inside]]
    bounds = np.append(np.flatnonzero(start[inside]), len(letters))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))
    return words.dictionary_encode(), starts

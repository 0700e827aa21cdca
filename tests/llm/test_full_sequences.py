from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatlog.llm.full_sequences import RANKS, fill_sequences, shortest_pack_plan
from beatlog.llm.token_runs import by_size, byte_vocabulary
from tests.llm.rows import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: white space of all kinds, special tokens, scripts and very long words.
ODD = ["a  b \n c", "  x", "x  y  z ", "”  q” r", "a\x1c b\x1f c \x1d", "é à b à ", "<|endoftext|> a <|endoftext|>", "", None,
       "日本 語　 あ", "don't  stop 's 's", "a" * 5000 + " b", "tab\t x", "\u0085 x", " ", "x   z", "y ", "same same", "same same"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_ids_are_those_of_the_tokenizer(tokenizer):
    draw = random.Random(7)
    signs = ["a", "B", " ", " ", "\n", "'s", "9", "é", " ", "—", "я", "!", "\t", "ǆ", "𝄞"]
    texts = pa.array(ODD + ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(3000)])
    for part in (texts, texts.slice(5, 40), texts.slice(0, 0)):
        ids, sizes = byte_vocabulary(FILE).ids(part)
        found = [x.tolist() for x in np.split(ids, np.cumsum(sizes))[:-1]] if len(part) else []
        assert found == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in part.to_pylist()]


def test_parts_by_size_hold_every_row_once():
    texts = pa.array(["abc", None, "x" * 100, "", "de", "fgh"])
    assert by_size(texts, 5) == [(0, 2), (2, 3), (3, 6)]


@pytest.mark.parametrize("seed", range(20))
def test_plans_fill_every_sequence(seed):
    draw = random.Random(seed)
    capacity = 16
    counts = {n: draw.choice([1, 5, 90]) for n in draw.sample(range(1, capacity + 1), draw.randrange(1, capacity))}
    plan = shortest_pack_plan(counts, capacity).tolist()
    filled = defaultdict(list)
    for length, n in counts.items():
        for rank in range(n):
            left, at = length, rank
            while left:
                key, taken, first, offset, rest = max(row for row in plan if row[0] <= left * RANKS + at)
                nth = left * RANKS + at - key
                filled[first + nth] += range(offset, offset + taken)
                left, at = left - taken, rest + nth
    assert all(sorted(places) == list(range(len(places))) for places in filled.values())
    total = sum(n * c for n, c in counts.items())
    assert sorted(map(len, filled.values()), reverse=True) == (
        [capacity] * (total // capacity) + [1 << bit for bit in (3, 2, 1, 0) if total % capacity >> bit & 1])
    assert shortest_pack_plan({n: c * 10 ** 9 for n, c in counts.items()}, capacity).shape[0] < 40 * capacity


def test_pieces_restore_every_document_and_fill_sequences(spark, tokenizer):
    draw = random.Random(3)
    texts = ODD + [" ".join(f"w{draw.randrange(99)}" for _ in range(draw.randrange(60))) for _ in range(300)]
    found = fill_sequences(documents(spark, texts).repartition(5).withColumn("task", F.lit(1)), FILE, capacity=32).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(by_document) == len(texts)
    cut = 0
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(by_document[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:at], "<u4").tobytes())
        assert at == len(ids)
        cut += len(by_document[i]) > -(-len(ids) // 32)
    lengths = []
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        lengths.append(at)
    shorter = sorted(n for n in lengths if n < 32)
    assert max(lengths) == 32 and len(set(shorter)) == len(shorter) and all(n & (n - 1) == 0 for n in shorter)
    assert cut <= len(lengths)


def test_no_documents_give_no_rows(spark):
    assert fill_sequences(documents(spark, []), FILE).collect() == []
    assert [tuple(r) for r in fill_sequences(documents(spark, [None]), FILE).select("start", "length", "offset").collect()] == [(0, 1, 0)]

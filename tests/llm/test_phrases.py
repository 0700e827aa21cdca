from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatlog.llm import phrases
from tests.llm.rows import documents


def expected(rows, least, best):
    """Collocations of (language, text) rows by counting every phrase."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in totals.items():
        f = counts[lang]
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            inside = (q for q in found if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * found[q] >= 80 * a for q in inside):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("bits, hot", [(20, 20_000), (15, 20)])
def test_agrees_with_counting_every_phrase(spark, monkeypatch, bits, hot):
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    monkeypatch.setattr(phrases, "HOT_SHARE", hot)
    draw = random.Random(bits)
    vocabulary = ["The", "the", "of", "é", "new", "york", "city", "hall", "漢字", "x y", *(f"w{i}" for i in range(40))]
    texts = [" ".join(draw.choices(vocabulary, weights=[9, 9, 9, 4, 4, 4, 4, 4, 3, 3] + [1] * 40, k=draw.randrange(60)))
             .replace("w1 ", "w1. ").replace("w2 ", "w2\n").replace("w3 ", "w3 \t ") + draw.choice(["", ".", " new york city hall"])
             for _ in range(300)]
    texts += [None, "", "...", "one", "hot hot hot hot hot " * 300, "new york", "new york"]
    languages = ["en", "fr", None, "rare"]
    table = documents(spark, texts).withColumn("lang", F.element_at(F.split(F.lit("en,fr,,rare"), ","), (F.col("doc_id") % 4 + 1).cast("int")))
    table = table.withColumn("lang", F.nullif("lang", F.lit(""))).withColumn("size", F.lit(1)).repartition(4)
    for best in (5, 10 ** 6):
        found = phrases.find_collocations(table, min_count=8, best=best)
        want = expected([(languages[i % 4], t) for i, t in enumerate(texts)], 8, best)
        assert sorted(map(tuple, found.collect())) == want and len(want) > 10


def test_no_texts_give_no_rows(spark):
    assert phrases.find_collocations(documents(spark, [])).collect() == []
    assert phrases.find_collocations(documents(spark, [None, "", "a b"])).collect() == []


def test_long_stripes_are_sent_in_several_rows_and_add_up(monkeypatch):
    monkeypatch.setattr(phrases, "ROW_ENTRIES", 3)
    keys = np.arange(100, 120, dtype=np.uint64)
    draw = np.random.default_rng(1)
    prefix, following = draw.integers(0, 4, 900), draw.integers(0, 20, 900)
    rows = list(phrases._stripes(2, prefix, keys, keys[:1], following, keys))
    assert max(len(x) for batch in rows for x in batch.column("next").to_pylist()) == 3
    table = pa.Table.from_batches(rows * 2).sort_by([("prefix", "ascending"), ("part", "ascending")])
    found = {(r["prefix"], r["next"]): r["n"] for batch in phrases._merge(1)(iter(table.to_batches(max_chunksize=4))) for r in batch.to_pylist()}
    assert found == {(100 + a, 100 + b): 2 * n for (a, b), n in Counter(zip(prefix.tolist(), following.tolist())).items()}

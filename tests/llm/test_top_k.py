from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from beatlog.llm import top_k


def brute(rows, k):
    ok = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
          if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ok:
        if q % 5 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q and len(a) == len(b))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("n, lists", [(90, 64), (90, 2), (3, 64)])
def test_agrees_with_brute_force(spark, monkeypatch, n, lists):
    monkeypatch.setattr(top_k, "MERGE_LISTS", lists)
    monkeypatch.setattr(top_k, "SHARD_ROWS", 7)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 4)
    random.seed(n)
    rows = [(i, [random.choice([-1.0, -0.3, 0.0, 0.1, 0.5]) for _ in range(3)]) for i in range(n)]
    rows += [(1000, None), (1005, []), (1010, [1.0, None, 2.0]), (1015, [1.0, math.nan, 2.0]), (1020, [math.inf] * 3),
             (None, [1.0] * 3), (1025, [1.0, 2.0]), (1026, [3.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows],
                                  "vec_id long, embedding array<float>, shard int, rank int")
    found = top_k.nearest_vectors(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5)


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.nearest_vectors(empty, F.col("vec_id") % 5 == 0).collect() == []


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("size", [1e5, 1e7, 1e30, 1e200])
def test_large_components_are_ranked_exactly(spark, monkeypatch, ansi, size):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 7)
    monkeypatch.setattr(top_k, "MERGE_LISTS", 2)
    random.seed(5)
    rows = [(i, [random.choice([-size, 1.0, 0.5, size, size * (1 + 2 ** -40)]) for _ in range(3)]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = sorted(map(tuple, top_k.nearest_vectors(table, F.col("vec_id") % 5 == 0).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == [(q, n, i, max(-2 ** 63, min(2 ** 63 - 1, s))) for q, n, i, s in brute(rows, 5)]

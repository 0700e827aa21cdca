from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from beatlog.llm import exact_copies
from beatlog.llm.exact_copies import directory, drop_exact_copies, find_exact_copies
from tests.llm.rows import documents


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def test_agrees_with_brute_force_on_odd_texts(spark):
    random.seed(3)
    texts = ["", None, "a", "a ", "A", "é", "é", "x" * 300_000, "x" * 300_000, "x" * 299_999 + "y", "a\x00", "\n"]
    texts += [random.choice(["hot"] * 5 + ["p", "q", "é"]) for _ in range(200)]
    docs = documents(spark, texts)
    found = find_exact_copies(docs, bucket_keys=2).collect()
    assert sorted(map(tuple, found)) == expected(list(enumerate(texts)))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in expected(list(enumerate(texts))) if r[3]}


def test_no_documents_give_no_rows(spark):
    assert find_exact_copies(documents(spark, ["a"]).limit(0)).collect() == []


def test_repeated_rows_and_null_ids_are_counted(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_exact_copies(docs).collect()]
    assert sorted(found, key=repr) == sorted(
        [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)], key=repr)
    assert sorted((r.doc_id or 0, r.text) for r in drop_exact_copies(docs).collect()) == [(0, "b"), (1, "a")]


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.range(5_000).select(F.shiftrightunsigned(F.xxhash64("id"), 1).alias("key"))  # the upper half is empty
    slots = directory(keys, 1_000).collect()
    sizes = defaultdict(int)
    for r in keys.collect():
        sizes[{s.slot: s.bucket for s in slots}[r.key >> 50]] += 1
    assert sum(sizes.values()) == 5_000
    assert 5 <= len(sizes) <= 16
    assert max(sizes.values()) <= 1_100


def test_texts_are_compared_only_in_the_bucket_of_the_directory(spark, monkeypatch):
    docs = documents(spark, [f"text {i % 50}" for i in range(100)])
    slots = [r.slot for r in docs.select(F.shiftrightunsigned(F.xxhash64("text"), 50).alias("slot")).distinct().collect()]
    missing = slots[0]
    monkeypatch.setattr(exact_copies, "directory", lambda keys, n: directory(keys, n).where(F.col("slot") != missing))
    assert find_exact_copies(docs).count() == 98
    assert drop_exact_copies(docs).count() == 49

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from beatlog.llm.shards import lookup_table, place_on_shards
from tests.llm.rows import documents

NAMES = [f"s{i}" for i in range(20)]


def test_slots_are_shared_evenly_and_mostly_stay_when_a_shard_goes():
    before, after = lookup_table(NAMES, 10_007), lookup_table(NAMES[:-1], 10_007)
    sizes = Counter(before.tolist())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    stayed = before != 19
    assert np.mean(before[stayed] != after[stayed]) < 0.15


@pytest.mark.parametrize("names, slots", [(NAMES, 10_000), ([], 7), (["a", "a"], 7), (NAMES, 7)])
def test_unusable_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        lookup_table(names, slots)


def test_every_row_gets_one_shard(spark):
    docs = documents(spark, ["", None, "a", "a"] * 500)
    placed = place_on_shards(docs, NAMES).collect()
    assert len(placed) == 2_000
    assert min(Counter(r.shard for r in placed).values()) > 50
    table = lookup_table(NAMES, 65_537)
    assert all(r.shard == NAMES[table[r.slot]] for r in placed)


def test_keys_stay_together_and_rows_without_a_key_spread(spark):
    rows = [(7, "a"), (7, "b")] + [(None, str(i)) for i in range(300)]
    placed = place_on_shards(spark.createDataFrame(rows, "doc_id long, text string"), NAMES).collect()
    assert len({r.shard for r in placed if r.doc_id == 7}) == 1
    assert len({r.shard for r in placed if r.doc_id is None}) > 10
    assert place_on_shards(documents(spark, ["a"]).limit(0), NAMES).collect() == []

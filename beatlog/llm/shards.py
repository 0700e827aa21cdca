"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming its most preferred slot
that is still free, until the table is full. All shards then own nearly the
same number of slots, and adding or removing one moves few of the others'
slots. A document is placed by one look-up of its key's slot, in constant
time and without a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.sources.tables import read_table


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def _numbers(name: str) -> tuple[int, int]:
    digest = hashlib.sha256(name.encode()).digest()
    return int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:16], "little")


def lookup_table(shards: list[str], slots: int = 65_537) -> np.ndarray:
    """For each of ``slots`` slots (a prime), the position in ``shards`` of its owner.

    A shard prefers the slots ``start, start + step, start + 2 * step, ...``
    modulo ``slots``; both numbers come from its name, so the order of the list
    matters only for whose turn comes first.
    """
    if not _is_prime(slots):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be named, distinct and no more than the slots")
    wish, step = [], []
    for name in shards:
        a, b = _numbers(name)
        wish.append(a % slots)
        step.append(b % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + step[shard]) % slots
        owner[wish[shard]] = shard
    return np.array(owner, dtype=np.int32)


def place_on_shards(documents: DataFrame, shards: list[str], key: str = "doc_id",
                    slots: int = 65_537) -> DataFrame:
    """``documents`` with ``slot`` and ``shard`` (a name of ``shards``) added.

    Rows of one key go to one shard. A row without a key is placed by its whole
    content, so such rows spread out too. The broadcast table has ``slots``
    rows at any input size. Columns named ``slot`` or ``shard`` are replaced.
    """
    spark = documents.sparkSession
    owners = lookup_table(shards, slots)
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(owners.tolist())], "slot int, shard string")
    plain = documents.drop("slot", "shard")
    texts = [F.col(f"`{f.name}`").cast("string") for f in plain.schema.fields]
    place = F.coalesce(F.xxhash64(F.when(F.col(key).isNotNull(), F.col(key).cast("string"))), F.lit(0))
    place = F.when(F.col(key).isNull(), F.xxhash64(*texts)).otherwise(place)
    return (plain.withColumn("slot", F.pmod(place, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "slot")
            .select(*[f"`{c}`" for c in plain.columns], "slot", "shard"))


def document_shards(spark: SparkSession, base: str, shards: int = 256) -> DataFrame:
    """The slot, shard and size in bytes of every document, over ``shards`` shards."""
    placed = place_on_shards(read_table(spark, base, "documents").select("doc_id", "text"),
                             [f"shard-{i:05d}" for i in range(shards)])
    return placed.select("doc_id", "slot", "shard", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"))

"""Exact nearest vectors by inner product: tiled matrix products with a tree of merges.

The vectors are packed into shards, one matrix of bounded size per row, and
the queries into blocks. Each query block meets each shard once; that tile is
one matrix product, of which every query keeps its best ``k``. The lists of one
query are then merged in groups of fixed size, level by level, so no task sees
more than a bounded number of them. Where components are so large that the
product is rounded, it only selects candidates, whose scores are then summed as
whole numbers of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.sources.files import checkpointed
from beatlog.sources.tables import read_table

# Rows of a shard, queries of a block, and lists that one merge takes.
SHARD_ROWS = 8_192
BLOCK_QUERIES = 1_024
MERGE_LISTS = 64


LARGEST = 2 ** 63 - 1


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """``ids`` and ``matrix``, both as bytes, for up to ``rows`` rows of ``id, parts`` each.

    Parts are rounded down and take 32 bits each, or 64 as floats where one of the block doesn't fit.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
            if np.abs(parts).max() < 2 ** 31:
                parts = parts.astype("<i4")
            return pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([parts.tobytes()], pa.binary()),
                 pa.array([parts.shape[1]], pa.int32())], ["ids", "matrix", "width"])

        held: dict[int, list] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            lists = batch.column(1)
            flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False)).astype("<f8")
            widths = np.diff(lists.offsets.to_numpy())
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths):  # vectors of another length never meet
                mine = np.flatnonzero(widths == width)
                parts = flat[starts[mine][:, None] + np.arange(width)]
                kept = held.setdefault(int(width), [ids[:0], parts[:0]])
                kept[0], kept[1] = np.concatenate([kept[0], ids[mine]]), np.concatenate([kept[1], parts])
                while len(kept[0]) >= rows:
                    yield block(kept[0][:rows], kept[1][:rows])
                    kept[0], kept[1] = kept[0][rows:], kept[1][rows:]
        for ids, parts in held.values():
            if len(ids):
                yield block(ids, parts)

    return vectors.mapInArrow(pack, "ids binary, matrix binary, width int")


def _matrix(values: bytes, ids: np.ndarray, width: int) -> np.ndarray:
    return np.frombuffer(values, "<i4" if len(values) == 4 * width * len(ids) else "<f8").reshape(-1, width).astype(np.float64)


def _beyond(score: int) -> bytes | None:
    """Bytes in the order of the scores, for those that 64 bits don't hold between their two extremes."""
    if -LARGEST <= score <= LARGEST:
        return None
    size = abs(score).bit_length() // 8 + 1
    key = size.to_bytes(2, "big") + abs(score).to_bytes(size, "big")
    return key if score > 0 else bytes(255 - b for b in key)


def _tile(k: int):
    """The best ``k`` of each query within one shard."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                q_ids, ids = np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                queries, rows = _matrix(row["q_matrix"], q_ids, width), _matrix(row["matrix"], ids, width)
                order = np.argsort(ids, kind="stable")  # of equal scores the smaller id then comes first
                ids, rows = ids[order], rows[order]
                with np.errstate(over="ignore", invalid="ignore"):
                    scores = queries @ rows.T
                    # Whole numbers below 2 ** 53 are exact in float64, whatever the order of the sums.
                    exact = np.abs(queries).max() * np.abs(rows).max() * width < 2 ** 53
                    low = high = scores
                    if not exact:
                        error = np.abs(queries) @ np.abs(rows).T * (width * 2.0 ** -51)
                        sure = np.isfinite(error)
                        low, high = np.where(sure, scores - error, -np.inf), np.where(sure, scores + error, np.inf)
                own = q_ids[:, None] == ids
                low = np.where(own, -np.inf, low)
                n = min(k, len(ids))
                cut = np.partition(low, len(ids) - n, axis=1)[:, len(ids) - n]
                q, c = np.nonzero((high >= cut[:, None]) & ~own)
                if exact:
                    order = np.lexsort((c, -scores[q, c], q))
                    found, beyond = scores[q, c].astype(np.int64), np.full(len(q), None)
                else:
                    sums = [sum(int(x) * int(y) for x, y in zip(queries[i], rows[j])) for i, j in zip(q, c)]
                    order = np.array(sorted(range(len(q)), key=lambda i: (q[i], -sums[i], c[i])), dtype=np.int64)
                    found = np.array([max(-LARGEST - 1, min(LARGEST, x)) for x in sums], dtype=np.int64)
                    beyond = np.array([*map(_beyond, sums), None], dtype=object)[:-1]
                order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[q[order]]), pa.array(ids[c[order]]), pa.array(found[order]),
                     pa.array(beyond[order], pa.binary()), pa.array(np.full(len(order), row["shard"], dtype=np.int64))],
                    ["query_id", "vec_id", "score", "beyond", "list"])

    return best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product for each query row.

    Components are compared as ``floor(scale * x)``, so scores are whole numbers
    and exact; one outside the 64-bit range is ranked by its true value and given
    as the nearest number of that range. Ties go to the smaller id. All rows are candidates except those
    with the query's own id; with fewer than ``k`` of them, all are returned.
    Rows take no part if the id or vector is null, the vector is empty, or a
    component, once scaled, is null, infinite or not a number. Vectors of different lengths
    are not compared. An id repeated among the queries is searched once, with
    its largest vector; a repeated candidate may fill several ranks. Other
    columns are ignored.
    """
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < float("inf")))
    scaled = F.transform(x, lambda c: c.cast("double") * scale)
    rows = vectors.where(F.coalesce(usable, F.lit(False)))
    shards = checkpointed(_packed(rows.select(F.col(id_col).cast("long").alias("id"), scaled.alias("parts")), SHARD_ROWS)
                          .withColumn("shard", F.monotonically_increasing_id()))
    queries = (rows.where(is_query).select(F.col(id_col).cast("long").alias("id"), scaled.alias("parts"))
               .groupBy("id").agg(F.max("parts").alias("parts")))
    blocks = _packed(queries, BLOCK_QUERIES).select(
        F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"), F.col("width").alias("q_width"))
    # Every block is to meet every shard once: each goes to all groups of shards, one row for thousands of vectors.
    lists = max(1, shards.count())
    groups = shards.withColumn("group", F.pmod(F.xxhash64("shard"), F.lit(lists)))
    tiles = (groups.join(blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(lists - 1)))), "group")
             .where(F.col("width") == F.col("q_width"))
             .select("shard", "ids", "matrix", "width", "q_ids", "q_matrix"))
    best = tiles.mapInArrow(_tile(k), "query_id long, vec_id long, score long, beyond binary, list long")
    order = [F.desc("score"), F.desc_nulls_last("beyond"), F.asc("vec_id")]
    best = best.withColumn("list", F.pmod(F.xxhash64("list"), F.lit(lists)))
    while lists > MERGE_LISTS:
        lists = -(-lists // MERGE_LISTS)
        best = best.withColumn("list", F.pmod("list", F.lit(lists)))
        rank = F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*order))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)

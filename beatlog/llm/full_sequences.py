"""Packing of tokenized documents into training sequences without padding, cutting few documents.

Full sequences are cut off every document first; what is left of it is a tail.
Only the histogram of tail lengths matters for the plan, and it has fewer entries
than a sequence has tokens, however many documents there are. The plan opens just
as many sequences as the tokens fill and packs lengths from the longest to the
shortest, each into the shortest pack. Packs with the same content are one
pattern with a count. A tail that doesn't even fit into the shortest pack is cut
there, and its rest waits among the shorter lengths. Spark then ranks the tails
of each length and looks up their places in the patterns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.llm.token_runs import by_size, byte_vocabulary, repeated_ranges
from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

# Tails of one length are told apart by their rank; the key of a plan's row is the length times this, plus the first rank.
RANKS = 1 << 48


def shortest_pack_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where ``counts`` tails of each length (1 to ``capacity``) go, so that every sequence is full.

    Rows, in order of the first column: length * RANKS + first rank; length
    taken; first sequence; offset in it; first rank of the rests among their
    length. A row holds for all ranks up to the next row's: the n-th of them goes
    to the n-th sequence. Sequences have ``capacity`` tokens, but for the last
    few, whose lengths are different powers of two that make up the remainder.
    """
    counts = dict(counts)
    total = sum(length * n for length, n in counts.items())
    sizes = [(capacity, total // capacity)] if total >= capacity else []
    sizes += [(1 << bit, 1) for bit in reversed(range(capacity.bit_length())) if total % capacity >> bit & 1]
    packs, sequence = [], 0  # patterns: room left (negative: most room first), first sequence, count, filled so far
    for size, n in sizes:
        packs.append((-size, sequence, n, 0))
        sequence += n
    heapify(packs)
    ranks: dict[int, int] = {}
    rows = []
    for length in range(capacity, 0, -1):
        left, rank = counts.get(length, 0), 0
        while left:
            room, first, n, filled = heappop(packs)
            taken, many = min(length, -room), min(n, left)
            rest = length - taken
            rows.append((length * RANKS + rank, taken, first, filled, counts.get(rest, 0) if rest else 0))
            if rest:
                counts[rest] = counts.get(rest, 0) + many
            if many < n:
                heappush(packs, (room, first + many, n - many, filled))
            if room + taken:
                heappush(packs, (room + taken, first, many, filled + taken))
            left, rank = left - many, rank + many
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _tails(tokenizer_file: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, chunks = TaskContext.get().partitionId(), np.zeros(capacity, dtype=np.int64), 0
        for batch in batches:
            texts = batch.column(1)
            for first, last in by_size(texts):
                ids, sizes = byte_vocabulary(tokenizer_file).ids(texts.slice(first, last - first))
                data, stop, out = ids.astype("<u4").tobytes(), 0, []
                for n in sizes.tolist():
                    own = data[4 * stop:4 * (stop + n)] + end
                    stop += n
                    full, tail = (n + 1) // capacity, (n + 1) % capacity
                    checks = [zlib.crc32(own[4 * i * capacity:4 * (i + 1) * capacity]) for i in range(full)]
                    out.append((n + 1, checks, chunks, own[len(own) - 4 * tail:], tail, int(seen[tail])))
                    seen[tail] += 1
                    chunks += full
                tokens, checks, chunk, own, tail, number = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(tokens, pa.int64()), pa.array(checks, pa.list_(pa.int64())),
                     pa.array(chunk, pa.int64()), pa.array(own, pa.binary()), pa.array(tail, pa.int64()),
                     pa.array([task] * len(out), pa.int64()), pa.array(number, pa.int64())],
                    ["doc_id", "doc_tokens", "checks", "chunk", "ids", "length", "task", "number"])

    return cut


def _placed(plan: np.ndarray, capacity: int, sequences: int, tasks: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            tokens, task = batch.column("doc_tokens").to_numpy(), batch.column("task").to_numpy()
            # The full sequences of each document, numbered after those of the plan, task by task in turn.
            full = tokens // capacity
            row, nth = np.repeat(np.arange(len(full)), full), repeated_ranges(np.zeros_like(full), full)
            checks = batch.column("checks").flatten().to_numpy()
            number = batch.column("chunk").to_numpy()[row] + nth
            pieces = [(row, nth * capacity, np.full(len(row), capacity), checks, sequences + number * tasks + task[row],
                       np.zeros_like(row))]
            row = np.flatnonzero(length)
            ids, start, left, rank = batch.column("ids").to_pylist(), np.zeros_like(row), length[row], rank[row]
            while len(row):
                at = np.searchsorted(plan[:, 0], left * RANKS + rank, side="right") - 1
                key, taken, sequence, offset, rest_rank = plan[at].T
                nth = left * RANKS + rank - key
                crc = [zlib.crc32(ids[r][4 * a:4 * (a + n)]) for r, a, n in zip(row.tolist(), start.tolist(), taken.tolist())]
                pieces.append((row, tokens[row] - length[row] + start, taken, np.array(crc, dtype=np.int64), sequence + nth, offset))
                start, left, rank = start + taken, left - taken, rest_rank + nth
                more = left > 0
                row, start, left, rank = row[more], start[more], left[more], rank[more]
            row, start, taken, crc, sequence, offset = map(np.concatenate, zip(*pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start, taken, crc, tokens[row], sequence, offset))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return place


def fill_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a training sequence; no sequence needs padding.

    A document's tokens are those of its text, then ``end_id``; a null or empty
    text has only that one. All sequences have ``capacity`` tokens (a power of
    two), except for a few at the end of the plan: their lengths are smaller
    powers of two. Columns: ``doc_id, start`` (the document's tokens before the
    piece), ``length, ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` (of the whole document), ``sequence_id`` (unique, not dense),
    ``offset``. Repeated rows and rows without an id are packed like others;
    other columns are ignored; no documents give no rows.
    """
    if capacity < 2 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    tails = stored(
        documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_tails(tokenizer_file, capacity, end_id), "doc_id long, doc_tokens long, checks array<long>, chunk long, "
                                                              "ids binary, length long, task long, number long"), "tails")
    per_task = tails.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    found = per_task.groupBy("length").agg(F.sum("n").alias("n"), F.max("task").alias("task")).collect()  # <= capacity rows
    plan = shortest_pack_plan({r["length"]: r["n"] for r in found if r["length"]}, capacity)
    sequences = 1 + sum(r["length"] * r["n"] for r in found) // capacity + capacity.bit_length()
    tasks = 1 + max((r["task"] for r in found), default=0)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (tails.join(starts, ["length", "task"])
            .select("doc_id", "doc_tokens", "checks", "chunk", "ids", "length", "task",
                    (F.col("before") + F.col("number")).alias("rank"))
            .mapInArrow(_placed(plan, capacity, sequences, tasks),
                        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"))


def full_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 tokens; ``tokenizer_dir`` is TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return fill_sequences(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

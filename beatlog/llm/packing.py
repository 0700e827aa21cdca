"""Packing of tokenized documents into training sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, and there are
no more lengths than the capacity. So the plan is made on that short table of
counts, however many documents there are: first, sets of one to three lengths
that provably dominate every other choice are fixed for good and taken out
(the reduction of Martello and Toth); what remains is packed longest first into
the fullest sequence that still has room. Spark then numbers the pieces of each
length and looks up every piece's place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.llm.tokens import token_bytes
from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

# Sequences filled alike: how many, and which lengths each takes how often, in order.
Pattern = tuple[int, list[tuple[int, int]]]


def _dominating_set(length: int, lengths: list[int], counts: dict[int, int], room: int) -> list[int] | None:
    """The set with ``length`` that dominates all others that fit, if one of up to three pieces can be proved to.

    ``lengths`` has the lengths left in rising order; one piece of ``length`` is
    already taken from ``counts``. A set dominates another if the other's pieces
    fit, in groups, within its own pieces.
    """
    fits = [x for x in lengths[:bisect_right(lengths, room)] if counts[x]]
    if not fits:
        return [length]
    first = fits[-1]
    least = []  # of the smallest pieces, three at most
    for x in fits[:3]:
        least += [x] * min(3, counts[x])
    if first == room or len(least) < 2 or least[0] + least[1] > room:
        return [length, first]
    if len(least) >= 3 and sum(least[:3]) <= room:
        return None
    # At most two more pieces fit. The smaller one of any such pair is at most `small`.
    small = max((x for x in fits if 2 * x <= room and counts[x] > 1), default=0)
    for x in fits:
        partner = next((y for y in reversed(fits) if x + y <= room and y > x), 0)
        small = max(small, x if partner else 0)
    second = next((y for y in reversed(fits) if first + y <= room and counts[y] > (y == first)), 0)
    return [length, first, second] if second >= small and second else None


def fill_plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """How to pack ``counts`` pieces of each length (1 to ``capacity``): patterns that use up every piece."""
    counts = dict(counts)
    lengths = sorted(counts)
    plan: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for length in reversed(lengths):
            while counts[length]:
                counts[length] -= 1
                found = _dominating_set(length, lengths, counts, capacity - length)
                counts[length] += 1
                if not found:
                    break
                uses = {x: found.count(x) for x in found}
                # The proof holds as long as its pieces last, and then for the ones left.
                times = min(counts[x] // n for x, n in uses.items())
                plan.append((times, sorted(uses.items(), reverse=True)))
                for x, n in uses.items():
                    counts[x] -= times * n
                changed = True
    open_: list[tuple[int, int]] = []  # room left and number of the pattern, in rising order
    patterns: list[list] = []
    for length in reversed(lengths):
        left = counts[length]
        while left:
            at = bisect_left(open_, (length, 0))
            if at < len(open_):
                room, number = open_.pop(at)
            else:
                room, number = capacity, len(patterns)
                patterns.append([left, []])
            many, items = patterns[number]
            each = min(room // length, left)
            filled = min(many, left // each)
            if filled < many and not (at >= len(open_) and room == capacity):
                insort(open_, (room, len(patterns)))
                patterns.append([many - filled, list(items)])
            patterns[number] = [filled, [*items, (length, each)]]
            left -= filled * each
            if room - each * length:
                insort(open_, (room - each * length, number))
    return plan + [(many, items) for many, items in patterns]


def _slots(plan: list[Pattern]) -> dict[int, np.ndarray]:
    """By length, rows of: first piece number, pieces per sequence, first sequence, offset in it."""
    rows: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for many, items in plan:
        offset = 0
        for length, each in items:
            rows.setdefault(length, []).append((used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + many * each
            offset += each * length
        sequence += many
    return {length: np.array(x, dtype=np.int64) for length, x in rows.items()}


def _pieces(tokenizer_file: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                out = []
                for row, ids in enumerate(token_bytes(rows.column(1).to_pylist(), tokenizer_file)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        length = len(part) // 4
                        out.append((row, piece, start // 4, length, zlib.crc32(part), int(seen[length])))
                        seen[length] += 1
                row, piece, start, length, crc, number = (np.array(x, dtype=np.int64) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.array(crc), pa.array(np.full(len(row), task)), pa.array(number)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    return cut


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document's tokens are those of its text, then ``end_id``; a null or empty
    text has only that one. Documents of more than ``capacity`` tokens are cut
    into pieces of that length and a shorter last one; others stay whole.
    Columns: ``doc_id, piece, start, length, ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id, offset``. The pieces of a
    sequence fill it from offset 0 without gaps. Repeated rows and rows without
    an id are packed like others; other columns are ignored; no documents give
    no rows.
    """
    pieces = stored(
        documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_pieces(tokenizer_file, capacity, end_id),
                    "doc_id long, piece int, start long, length long, ids_crc32 long, task long, number long"), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity
    slots = _slots(fill_plan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for x in np.unique(length):
                mine = np.flatnonzero(length == x)
                table = slots[int(x)]
                start, each, base, at = table[np.searchsorted(table[:, 0], number[mine], side="right") - 1].T
                nth = number[mine] - start
                sequence[mine], offset[mine] = base + nth // each, at + nth % each * x
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (pieces.join(starts, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("rank"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens; ``tokenizer_dir`` is TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base, "documents"), os.path.join(folder, "word_bpe_49k.json"))

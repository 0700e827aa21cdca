"""Grouping of words that are spelling variants of each other.

Two words are near if one edit leads from one to the other. Such words have the
same first half or the same second half, and their letter counts lie close
together. So words meet in blocks of one or two adjacent lengths that share a
half. Within a block, one matrix product of the letter counts gives the squared
distances of all words at once; an edit changes them by two at most. Only pairs
within that distance are compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.llm.token_runs import by_size, repeated_ranges
from beatlog.llm.word_runs import LOWER, byte_runs
from beatlog.llm.words import text_bytes
from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

# Words of a block that one task compares with each other at once; larger blocks are dealt into parts, compared two by two.
PART_WORDS = 4096
# Rows and columns of one matrix product.
TILE = 512
# Longest run whose checksum is taken together with others.
SHORT = 64

_A, _Z = ord("a"), ord("z")


def _crc_table() -> np.ndarray:
    """What the checksum CRC-32 does with each value of a byte: eight steps of division by its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _checksums(before: np.ndarray, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``zlib.crc32`` of each word of ``letters``, going on from the checksum ``before`` it."""
    sizes = np.diff(bounds)
    order = np.argsort(-np.minimum(sizes, SHORT + 1), kind="stable")
    long = int(np.count_nonzero(sizes > SHORT))
    out = np.empty(len(sizes), dtype=np.uint32)
    for i in order[:long]:
        out[i] = zlib.crc32(letters[bounds[i]:bounds[i + 1]].tobytes(), int(before[i]))
    order = order[long:]
    state, first = ~before[order].astype(np.uint32), bounds[:-1][order]
    ends = np.searchsorted(-sizes[order], -np.arange(SHORT), side="left")  # words longer than each position
    for i in range(SHORT):
        n = ends[i]
        if not n:
            break
        state[:n] = _CRC[(state[:n] ^ letters[first[:n] + i]) & 0xFF] ^ (state[:n] >> 8)
    out[order] = ~state
    return out


def _count_words(every: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_size(batch.column(1)):
                data, offsets = text_bytes(batch.column(1).slice(a, b - a))
                small = LOWER[data]
                accent = data == 0xC3  # first byte of U+00C0 to U+00FF
                inside = ((small >= _A) & (small <= _Z)) | accent
                inside[1:] |= accent[:-1]
                words, starts = byte_runs(data, offsets, inside)
                which, different = words.indices.to_numpy(), words.dictionary
                letters, bounds = text_bytes(different)
                counts = np.bincount(which, minlength=len(different))
                ids = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0).slice(a, b - a).to_pylist()]
                text = np.searchsorted(offsets, starts, side="right") - 1
                # The same word of the same text has the same checksum: both are taken once, with their number.
                pairs, times = np.unique(text * len(different) + which, return_counts=True)
                text, which = np.divmod(pairs, max(1, len(different)))
                first, sizes = bounds[:-1][which], np.diff(bounds)[which]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                checks = _checksums(np.array(ids, dtype=np.uint32)[text], letters[repeated_ranges(first, sizes)], ends)
                changed: Counter[str] = Counter()
                hit = np.flatnonzero(checks % every == 0)
                np.subtract.at(counts, which[hit], times[hit])
                for word, check, n in zip(different.take(pa.array(which[hit])).to_pylist(), checks[hit].tolist(), times[hit].tolist()):
                    at = check % len(word)
                    changed[word[:at] + word[at + 1:]] += n
                kept = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([different.take(pa.array(kept)), pa.array(list(changed), pa.large_string())]).cast(pa.string()),
                     pa.array(np.concatenate([counts[kept], np.fromiter(changed.values(), np.int64, len(changed))]))], ["word", "n"])

    return count


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3, typo_every: int = 97,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, n``: the letter runs of all texts with typing errors put in, and how often each occurs.

    Runs consist of a to z, A to Z (taken as a to z) and the characters U+00C0
    to U+00FF. If ``typo_every`` divides the CRC-32 of ``<id>:<run>``, the run
    loses the character at the place that the checksum gives. Words of fewer
    than ``min_letters`` characters or ``min_count`` occurrences are left out.
    Null texts have no words; a null id counts as an empty one.
    """
    found = (documents.select(F.col(id_col), F.col(text_col).alias("text"))
             .mapInArrow(_count_words(typo_every), "word string, n long"))
    return (found.where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all ``words`` as one byte each, and the bounds of the words."""
    data, bounds = text_bytes(words)
    second = np.zeros(len(data) + 1, dtype=np.int64)
    second[1:] = data == 0xC3
    codes = (data + 0x40 * second[:-1].astype(np.uint8))[data != 0xC3]
    return codes, bounds - np.concatenate([[0], np.cumsum(second[1:])])[bounds]


def _close(counts: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows i < j of the same ``block`` (in rising order) whose counts have a squared distance of at most two."""
    own = (counts * counts).sum(axis=1)
    ends = np.searchsorted(block, block, side="right")
    left, right = [], []
    for a in range(0, len(block), TILE):
        b = min(a + TILE, len(block))
        for c in range(a, ends[b - 1], TILE):
            d = min(c + TILE, ends[b - 1])
            distance = own[a:b, None] + own[None, c:d] - 2 * (counts[a:b] @ counts[c:d].T)
            i, j = np.nonzero(distance <= 2)
            i, j = i + a, j + c
            ok = (i < j) & (block[i] == block[j])
            left.append(i[ok])
            right.append(j[ok])
    return np.concatenate(left), np.concatenate(right)


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, each in both orders, from rows sorted by ``block``."""
    for table in _whole_blocks(batches):
        words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
        block, shorter = table.column("block").to_numpy(), table.column("shorter").to_numpy()
        ahead, part = table.column("ahead").to_numpy(zero_copy_only=False), table.column("part").to_numpy()
        codes, bounds = _codes(words)
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(sizes)), sizes)
        # Letters with the same last five bits share a counter, which can only let more pairs through.
        counts = np.bincount(row * 32 + (codes & 31), minlength=32 * len(sizes)).reshape(-1, 32)
        i, j = _close(counts.astype(np.float32 if sizes.max() < 4096 else np.float64), block)
        i, j = np.where(sizes[i] <= sizes[j], i, j), np.where(sizes[i] <= sizes[j], j, i)
        ok = (sizes[i] == shorter[i]) & ((part[i] < 0) | (part[i] != part[j]))
        ok &= (shorter[i] == shorter[j]) & (ahead[i] == ahead[j])  # two blocks may have the same number
        i, j = i[ok], j[ok]
        if not len(i):
            continue
        length, longer = sizes[i], sizes[j] - sizes[i]
        at = repeated_ranges(np.zeros_like(length), length)
        one, two = repeated_ranges(bounds[i], length), repeated_ranges(bounds[j], length)
        heads = np.cumsum(length) - length
        differs = codes[one] != codes[two]
        same_until = np.minimum.reduceat(np.where(differs, at, 1 << 40), heads)
        shifted = np.maximum.reduceat(np.where(codes[one] != codes[two + np.repeat(longer, length)], at + 1, 0), heads)
        near = np.where(longer == 1, shifted <= same_until, np.add.reduceat(differs.astype(np.int64), heads) == 1)
        near &= ahead[i] == (same_until >= length // 2)  # pairs that share both halves count in the block of the first
        i, j = i[near], j[near]
        a, b = np.concatenate([i, j]), np.concatenate([j, i])
        yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, regrouped so that no block is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        last = int(np.searchsorted(block, block[-1])) if len(block) else 0
        if last or held and len(block) and held[-1].column("block")[-1].as_py() != block[0]:
            yield from (t for t in [pa.Table.from_batches([*held, batch.slice(0, last)], batch.schema)] if t.num_rows)
            held = []
        held.append(batch.slice(last))
    if held:
        yield from (t for t in [pa.Table.from_batches(held)] if t.num_rows)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``) that are one edit apart, each in both orders."""
    length, word = F.length("word"), F.col("word")

    def halves(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.struct(shorter.alias("shorter"), F.lit(True).alias("ahead"), F.left(word, half).alias("half")),
                F.struct(shorter.alias("shorter"), F.lit(False).alias("ahead"), F.right(word, shorter - half).alias("half"))]

    keyed = (words.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("key"))
             .select("word", "n", "key.*"))
    sizes = (keyed.groupBy("shorter", "ahead", "half").agg(F.count(F.lit(1)).alias("size"), F.min(length).alias("least"))
             .where("size > 1 and least = shorter"))
    parts = F.ceil(F.col("size") / PART_WORDS).cast("int")
    mine = F.pmod(F.xxhash64("word"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = (keyed.join(sizes, ["shorter", "ahead", "half"])
             .select("word", "n", "shorter", "ahead", "half", mine.alias("mine"), other.alias("other"))
             # In a block of two parts, words of the same part have met already in that part's own block.
             .select("word", "n", "shorter", "ahead", F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).alias("part"),
                     F.xxhash64("shorter", "ahead", "half", F.least("mine", "other"), F.greatest("mine", "other")).alias("block")))
    return (dealt.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_near_pairs, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all rows of ``word, form``: the end of the chain of forms, in steps that double."""
    chain = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = stored(chain.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if chain.where("moved").isEmpty():
            return chain.select("word", "root")
        chain = chain.select("word", "root")


def group_spellings(words: DataFrame) -> DataFrame:
    """The form that each word is a variant of, from ``word, n``; no word may occur twice.

    A word's ``form`` is its most frequent near word (ties: the first in the order
    of code points), if that is at least twice as frequent; ``form_n`` is its
    number, ``n_near`` that of all near words. ``root`` is the end of the chain of
    forms, the word itself if it has none. Words without near ones stay; no words
    give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    doubled = -F.col("best.n") >= 2 * F.col("n")
    found = stored(words.join(near, "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(doubled, F.col("best.form")).alias("form"), F.when(doubled, -F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_groups(spark: SparkSession, base: str) -> DataFrame:
    """Spelling variants among the words of all ``documents`` with at least five letters and three occurrences."""
    return group_spellings(count_words(read_table(spark, base, "documents")))

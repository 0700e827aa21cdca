"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted as stripes. A stripe belongs to a prefix and counts which word
comes next how often; adding up the stripes of all tasks entry by entry gives the
numbers of all phrases that are one word longer. As no phrase is more frequent
than its parts, each pass over the texts only follows prefixes and words that the
pass before it found often enough. Tasks know these from a bitmap of fixed size.
Where keys share a bit, more stripes are counted, and the exact numbers decide.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.llm.token_runs import by_size
from beatlog.llm.word_runs import byte_runs
from beatlog.llm.words import hash_words, mixed, text_bytes
from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

# Bits of the bitmaps that tell which words or phrases are frequent.
FILTER_BITS = 27
# Entries of a stripe that are sent in one row.
ROW_ENTRIES = 256
# A prefix with at least one in so many of all words is dealt out by its next words, to so many tasks.
HOT_SHARE, HOT_PARTS = 2000, 64

_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])
_STRIPES = "size int, prefix long, part int, next array<long>, n array<long>"


def _joined(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The key of a phrase from the keys of its prefix and of its last word."""
    return mixed(prefix * np.uint64(0x5851F42D4C957F2D) + following)


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For parts of one language: its name, the different words, the word at each place, and whether the next one follows it."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        for number, language in enumerate(languages.dictionary.to_pylist()):
            all_texts = batch.column(1).take(pa.array(np.flatnonzero(languages.indices.to_numpy() == number)))
            for a, b in by_size(all_texts):
                data, offsets = text_bytes(all_texts.slice(a, b - a))
                words, starts = byte_runs(data, offsets, ~_ENDS_WORD[data])
                if not len(starts):
                    continue
                piece = np.cumsum(_ENDS_PIECE[data])[starts] + np.searchsorted(offsets, starts, side="right")
                follows = np.append(piece[1:] == piece[:-1], False)
                keys = mixed(hash_words(words.dictionary)[0] ^ np.uint64(zlib.crc32(language.encode())))
                yield language, words.dictionary, keys, words.indices.to_numpy().astype(np.int64), follows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, words, keys, places, _ in _texts_by_language(batches):
        counts = np.append(np.bincount(places, minlength=len(words)), len(places))  # the last row has the number of all words
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(counts)), pa.concat_arrays([words, pa.nulls(1, words.type)]).cast(pa.string()),
             pa.array(np.append(keys, np.uint64(0)).view(np.int64)), pa.array(counts)], ["lang", "phrase", "key", "n"])


def _stripes(size: int, prefix: np.ndarray, prefix_keys: np.ndarray, hot: np.ndarray, following: np.ndarray,
             keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row or more for each different ``prefix`` (a number of ``prefix_keys``), counting the words after it."""
    entries, counts = np.unique(prefix * len(keys) + following, return_counts=True)
    if not len(entries):
        return
    prefix, following = np.divmod(entries, len(keys))
    part = np.where(np.isin(prefix_keys[prefix], hot), keys[following] % np.uint64(HOT_PARTS), np.uint64(0)).astype(np.int32)
    if part.any():
        order = np.lexsort((part, prefix))
        prefix, following, part, counts = prefix[order], following[order], part[order], counts[order]
    new = np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1]))
    place = np.arange(len(new))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % ROW_ENTRIES == 0
    heads = np.flatnonzero(new)
    bounds = pa.array(np.append(heads, len(new)).astype(np.int32))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(heads), size, np.int32)), pa.array(prefix_keys[prefix[heads]].view(np.int64)), pa.array(part[heads]),
         pa.ListArray.from_arrays(bounds, pa.array(keys[following].view(np.int64))),
         pa.ListArray.from_arrays(bounds, pa.array(counts))], ["size", "prefix", "part", "next", "n"])


def _stripes_of(size: int, frequent: Broadcast, hot: np.ndarray):
    """Stripes whose prefixes have ``size`` - 1 words; ``frequent`` tells the frequent phrases of that many words."""

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent.value, np.uint8)
        for _, _, keys, places, follows in _texts_by_language(batches):
            phrase, whole = keys[places], np.ones(len(places), dtype=bool)
            for n in range(1, size - 1):  # the phrase of size - 1 words that begins at each place
                whole = whole[:-1] & follows[n - 1:len(whole) + n - 2]
                phrase = _joined(phrase[:-1], keys[places[n:]])
            good = whole & _has(bitmap, phrase)
            # A longer phrase can only be frequent if its words without the last and without the first are.
            at = np.flatnonzero(good[:-1] & good[1:] & follows[:len(good) - 1])
            prefix_keys, prefix = np.unique(phrase[at], return_inverse=True)
            yield from _stripes(size, prefix, prefix_keys, hot, places[at + size - 1], keys)

    return stripes


def _merge(min_count: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up stripes sorted by prefix; only the last prefix waits for the next batch."""

        def frequent(table: pa.Table) -> pa.RecordBatch:
            size, prefix, following, n = (table.column(x).to_numpy() for x in ("size", "prefix", "next", "n_sum"))
            ok = n >= min_count
            size, prefix, following, n = size[ok], prefix[ok], following[ok], n[ok]
            key = _joined(prefix.view(np.uint64), following.view(np.uint64)).view(np.int64)
            return pa.RecordBatch.from_arrays(list(map(pa.array, (size, prefix, following, n, key))), ["size", "prefix", "next", "n", "key"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            entries = np.diff(batch.column("next").offsets.to_numpy())
            size, prefix = (np.repeat(batch.column(x).to_numpy(), entries) for x in ("size", "prefix"))
            table = pa.table({"size": size, "prefix": prefix, "next": batch.column("next").flatten(), "n_sum": batch.column("n").flatten()})
            table = pa.concat_tables([held, table]) if held else table
            table = table.rename_columns(["size", "prefix", "next", "n"]).group_by(["size", "prefix", "next"], use_threads=False).aggregate(
                [("n", "sum")]).select(["size", "prefix", "next", "n_sum"])
            last = table.column("prefix").to_numpy() == prefix[-1]
            held = table.filter(pa.array(last))
            yield frequent(table.filter(pa.array(~last)))
        if held:
            yield frequent(held)

    return merge


def _bitmap(frequent: DataFrame) -> Broadcast:
    """Which keys are among those of ``frequent``, by their last bits."""
    slot = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    blocks = (frequent.groupBy(F.shiftright(slot, 15).alias("block"))
              .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")).collect())  # 2 ** (FILTER_BITS - 15) at most
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), dtype=np.uint8)
    for r in blocks:
        bits[r["block"]] = np.frombuffer(r["bits"], np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(bits.tobytes())


def _hot_keys(frequent: DataFrame, total: int) -> np.ndarray:
    """Keys with at least one in HOT_SHARE of all words, so at most as many as that."""
    found = frequent.where(F.col("n") * HOT_SHARE >= total).select("key").collect()
    return np.array([r["key"] for r in found], dtype=np.int64).view(np.uint64)


def _count_phrases(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang, size, phrase, n`` of all phrases with ``min_count`` occurrences, and ``lang, n`` of all words."""
    counted = stored(texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long")
                     .groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
                     .where(F.col("phrase").isNull() | (F.col("n") >= min_count)), "words")
    totals = counted.where("phrase is null").select("lang", "n")
    words = counted.where("phrase is not null")
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    last = words.select(F.col("key").alias("next"), F.col("phrase").alias("last"))
    levels = [words.withColumn("size", F.lit(1))]
    for size in (2, 3, 4):
        shorter = levels[-1]
        stripes = (texts.mapInArrow(_stripes_of(size, _bitmap(shorter), _hot_keys(shorter, total)), _STRIPES)
                   .repartition("prefix", "part").sortWithinPartitions("prefix", "part")
                   .mapInArrow(_merge(min_count), "size int, prefix long, next long, n long, key long"))
        before = shorter.select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("first"))
        levels.append(stored(stripes.join(before, "prefix").join(last, "next")
                             .select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "key", "n", "size"), "phrases"))
    return reduce(DataFrame.unionByName, levels).select("lang", "size", "phrase", "n"), totals


def find_collocations(documents: DataFrame, min_count: int = 30, best: int = 2000,
                      lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``best`` phrases of each language whose words belong together most.

    Texts end a piece at ``.,;:!?`` and line breaks, and a word at spaces and tabs;
    A to Z count as a to z. A phrase has two to four words of one piece and at
    least ``min_count`` occurrences ``a``. Cut in two, its parts occur ``l`` and
    ``r`` times, which gives floor(2,000,000 a / (l + r)); the ``score`` is that of
    the worst cut (ties: the first). Phrases are left out if a longer one holds
    them at least four times out of five. Columns: ``lang, rank, phrase, a, l, r,
    n`` (all words of the language), ``score``. Null texts are empty, a null
    language is ``und``; repeated rows count again; no phrases give no rows.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    phrases, totals = _count_phrases(texts, min_count)
    words = F.split("phrase", " ")
    candidates = phrases.where("size > 1").withColumn("words", words)

    def part(first, size) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    within = F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1)))
    held = (candidates.where("size > 2").select("lang", within.alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longest")))
    cuts = (candidates.join(held, ["lang", "phrase"], "left").where("longest is null or 5 * longest < 4 * n")
            .select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"),
                    part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right")))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score").withColumn("rank", rank)
            .where(F.col("rank") <= best).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    return find_collocations(read_table(spark, base, "documents"))

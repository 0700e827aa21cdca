"""Removal of byte strings that occur more than once in a text collection.

The suffixes of all texts would fill many times the disk space of the texts, so
only those that can matter are looked at. Each stretch of the minimum length has
an anchor, the short string with the smallest hash in it; equal stretches have
equal anchors in the same place. Suffixes that begin with the same anchor form
one interval of the suffix order, and only intervals of two or more suffixes are
kept. Each is sorted, with the bytes in front of its suffixes (the columns of the
Burrows-Wheeler transform and its repeated application) beside it. All intervals
are then extended backwards together, one byte at a time: a longer string to the
left needs a shorter common prefix to the right. A suffix whose interval still
has another member at the minimum length starts a repeated string.

An anchor in a line that many texts have would bring all of them into one task.
Around such crowded anchors, digests of strings are grouped instead: first what
the strings of a block of neighbouring starts have in common, then, where that
occurs again, each string of the block.

Repeated runs of words, which may be shorter in bytes, are found likewise: runs
are compared by their digests, and only those around repeated anchors of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from beatlog.llm.words import find_words, gram_hashes, hash_words, mixed, text_bytes, whole_parts
from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

ANCHOR = 32
CROWD = 20_000  # an anchor with more places than this is crowded
BLOCKS = 8  # blocks of starts around a crowded anchor
_BLOCK = 1 << 20


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches of ``length`` bytes of one text."""
    width = length - ANCHOR + 1
    found = []
    for start in range(0, len(data) - length + 1, _BLOCK):
        hashes = gram_hashes(data[start:start + _BLOCK + length - 1], ANCHOR)
        # The low bits hold the position, so of equal hashes the first one is the smallest.
        marked = (hashes & ~np.uint64((1 << 21) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        windows = len(hashes) - width + 1
        padded = np.full(-(-len(marked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:len(marked)] = marked
        rows = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        least = np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows])
        at = (least[np.flatnonzero(np.append(True, least[1:] != least[:-1]))] & np.uint64((1 << 21) - 1)).astype(np.int64)
        found.append((start + at, hashes[at]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
    return at, np.concatenate([f[1] for f in found])[first]


def _post_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                data, offsets = text_bytes(rows.column("text"))
                posts = [_anchors(data[a:b], length) for a, b in zip(offsets, offsets[1:])]
                row = pa.array(np.repeat(np.arange(len(posts)), [len(p[0]) for p in posts]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(row), rows.column("n_bytes").take(row),
                     pa.array(np.concatenate([p[0] for p in posts])),
                     pa.array(np.concatenate([p[1] for p in posts]).view(np.int64))], ["key", "n_bytes", "at", "part"])

    return run


def _surroundings(length: int):
    """For each anchor, ``before`` (the nearest byte first) and ``after``, which begins with the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                spots = batch.column("spots")[row].values
                spots = spots.filter(pc.invert(spots.field("crowded")))
                at = spots.field("at").to_pylist()
                many = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("key")[row].as_py()] * many, pa.int64()),
                     pa.array([len(text)] * many, pa.int64()), pa.array(at, pa.int64()), spots.field("part"),
                     pa.array([text[max(0, i - length + ANCHOR):i][::-1] for i in at], pa.binary()),
                     pa.array([text[i:i + length] for i in at], pa.binary())],
                    ["key", "n_bytes", "at", "part", "before", "after"])

    return run


def _ordered(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of ``strings`` and the common prefix of each with the one before it."""
    table = np.array(strings, dtype=f"S{width}")
    order = np.argsort(table, kind="stable")
    letters = table[order].view(np.uint8).reshape(len(table), width)
    common = np.zeros(len(table), dtype=np.int64)
    for first in range(1, len(table), 4_096):
        unequal = letters[first:first + 4_096] != letters[first - 1:first - 1 + len(letters[first:first + 4_096])]
        common[first:first + 4_096] = np.where(unequal.any(axis=1), unequal.argmax(axis=1), width)
    return order, common


def _extend(length: int):
    """``key, n_bytes, start, end`` of what the repeated strings around each anchor cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            n, reach = rows.num_rows, length - ANCHOR
            at, size = rows["at"].to_numpy(), rows["n_bytes"].to_numpy()
            order, common = _ordered(rows["after"].to_pylist(), length)
            back_order, back_common = _ordered(rows["before"].to_pylist(), reach)
            least, most = np.full(n, -1), np.full(n, -1)
            forward, backward = np.empty(n, np.int64), np.empty(n, np.int64)
            for left in range(reach + 1):
                forward[order] = np.cumsum(common < length - left)
                backward[back_order] = np.cumsum(back_common < left) if left else 0
                fits = np.flatnonzero((at >= left) & (at - left + length <= size))
                interval = forward[fits] * (n + 1) + backward[fits]
                by = np.argsort(interval)
                same = interval[by][1:] == interval[by][:-1]
                again = fits[by[np.append(same, False) | np.append(False, same)]] if len(by) else by
                most[again] = left
                least[again[least[again] < 0]] = left
            hit = np.flatnonzero(most >= 0)
            # Strings around one anchor overlap, so the outermost two cover all that lies between them.
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["key"].to_numpy()[hit]), pa.array(size[hit]), pa.array(at[hit] - most[hit]),
                 pa.array(at[hit] - least[hit] + length)], ["key", "n_bytes", "start", "end"])

    return run


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some), schema.types)], schema=schema)


def _block_width(length: int) -> int:
    return -(-(length - ANCHOR + 1) // BLOCKS)


def _blocks(length: int):
    """The blocks of starts before each crowded anchor, by their first start ``low``.

    ``core`` is the digest of the bytes that all strings of the block have in
    common, and ``whole`` that of all their bytes, null if not all of them fit.
    """
    width = _block_width(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, text = batch.column("key")[row].as_py(), batch.column("text")[row].as_py().encode()
                spots = batch.column("spots")[row].values
                at = spots.field("at").filter(spots.field("crowded")).to_pylist()
                for low in {i - width * n + 1 for i in at for n in range(1, BLOCKS + 1)}:
                    high = low + width - 1
                    if high >= 0 and low + length <= len(text):
                        fits = low >= 0 and high + length <= len(text)
                        yield (key, len(text), low, xxh3_128_digest(text[high:low + length]),
                               xxh3_128_digest(text[low:high + length]) if fits else None)

    schema = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("low", pa.int64()),
                        ("core", pa.binary()), ("whole", pa.binary())])
    return lambda batches: _in_batches(rows(batches), schema)


def _strings(length: int):
    """The digest of each string of ``length`` bytes that starts in one of the blocks ``lows`` of a text."""
    width = _block_width(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, text = batch.column("key")[row].as_py(), batch.column("text")[row].as_py().encode()
                for start in {i for low in batch.column("lows")[row].as_py() for i in range(low, low + width)}:
                    if 0 <= start <= len(text) - length:
                        yield key, len(text), start, xxh3_128_digest(text[start:start + length])

    schema = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("start", pa.int64()), ("string", pa.binary())])
    return lambda batches: _in_batches(rows(batches), schema)


def _again(rows: DataFrame, by: str, start: str) -> DataFrame:
    """The values of ``by`` that stand in more than one place, with the number of places and the smallest hash of one.

    They are stored, because Spark splits a crowded value only in a join of two plain shuffles.
    """
    place = F.xxhash64("key", "n_bytes", start)
    return stored(rows.where(F.col(by).isNotNull()).groupBy(by)
                  .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("places"))
                  .where("first != last").drop("last"), f"repeated-{by}")


def _crowded_spans(suspects: DataFrame, length: int) -> DataFrame:
    """``key, n_bytes, start, end`` of what repeated strings around crowded anchors cover."""
    texts = suspects.where(F.exists("spots", lambda s: s["crowded"]))
    blocks = stored(texts.mapInArrow(_blocks(length), "key long, n_bytes long, low long, core binary, whole binary"), "blocks")
    shared = stored(blocks.join(_again(blocks, "core", "low"), "core", "left_semi")
                    .join(_again(blocks, "whole", "low"), "whole", "left")
                    .select("key", "n_bytes", "low", "first"), "shared-blocks")
    # Of blocks that are equal as a whole, one stands for all when their strings are compared with those of other blocks.
    one = F.col("first").isNull() | (F.col("first") == F.xxhash64("key", "n_bytes", "low"))
    lows = shared.where(one).groupBy("key", "n_bytes").agg(F.collect_set("low").alias("lows"))
    strings = stored(texts.join(lows, ["key", "n_bytes"]).select("key", "text", "lows")
                     .mapInArrow(_strings(length), "key long, n_bytes long, start long, string binary"), "strings")
    single = strings.join(_again(strings, "string", "start"), "string", "left_semi").select(
        "key", "n_bytes", "start", (F.col("start") + length).alias("end"))
    return single.union(shared.where("first is not null").select(
        "key", "n_bytes", "low", F.col("low") + _block_width(length) - 1 + length))


def _word_runs(texts: pa.Array, words: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, end, digest and anchor of each run of ``words`` words within one of ``texts``."""
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets)
    digests, counts = hash_words(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    many = max(0, len(digests) - words + 1)
    size, anchors = 1, digests
    while 2 * size <= words:
        anchors = digests
        digests = mixed(digests[:-size] * np.uint64(3) + digests[size:])
        size *= 2
    # Two runs that overlap make up the whole one; the same goes for the smallest anchor in it.
    digests = mixed(digests[:many] * np.uint64(3) + digests[words - size:][:many])
    reach, width = words - max(1, size // 2) + 1, 1
    while 2 * width <= reach:
        anchors = np.minimum(anchors[:-width], anchors[width:])
        width *= 2
    anchors = np.minimum(anchors[:many], anchors[reach - width:][:many])
    whole = np.flatnonzero(text[:many] == text[words - 1:][:many])
    text = text[whole]
    return (text, starts[whole] - offsets[text], ends[whole + words - 1] - offsets[text],
            digests[whole].view(np.int64), anchors[whole].view(np.int64))


def _post_word_anchors(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                text, start, _, _, anchor = _word_runs(rows.column("text"), words)
                new = np.flatnonzero((np.diff(anchor, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
                row = pa.array(text[new])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(row), rows.column("n_bytes").take(row), pa.array(start[new]),
                     pa.array(anchor[new])], ["key", "n_bytes", "start", "anchor"])

    return run


def _suspect_word_runs(words: int):
    """The runs of each text whose anchor is one of its ``anchors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = batch.slice(row, 1)
                _, start, end, digest, anchor = _word_runs(rows.column("text"), words)
                hit = np.flatnonzero(np.isin(anchor, rows.column("anchors")[0].values.to_numpy()))
                first = pa.array(np.zeros(len(hit), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(first), rows.column("n_bytes").take(first), pa.array(start[hit]),
                     pa.array(end[hit]), pa.array(digest[hit])], ["key", "n_bytes", "start", "end", "run"])

    return run


def _word_spans(texts: DataFrame, words: int) -> DataFrame:
    """``key, n_bytes, start, end`` of the runs of ``words`` words that stand in several places of ``texts``."""
    posts = stored(texts.mapInArrow(_post_word_anchors(words), "key long, n_bytes long, start long, anchor long"), "word-anchors")
    anchors = (posts.join(_again(posts, "anchor", "start").select("anchor"), "anchor", "left_semi")
               .groupBy("key", "n_bytes").agg(F.collect_set("anchor").alias("anchors")))
    runs = stored(texts.join(anchors, ["key", "n_bytes"]).select("key", "n_bytes", "text", "anchors")
                  .mapInArrow(_suspect_word_runs(words), "key long, n_bytes long, start long, end long, run long"), "word-runs")
    return runs.join(_again(runs, "run", "start"), "run", "left_semi").select("key", "n_bytes", "start", "end")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "spans"))):
            text, kept, removed, runs, end = text.encode(), [], 0, 0, 0
            for a, b in sorted((s["start"], s["end"]) for s in spans):
                if a > end or not runs:
                    kept.append(text[end:a])
                    runs += 1
                    end = a
                removed += max(0, b - end)
                end = max(end, b)
            kept = b"".join([*kept, text[end:]])
            out.append((key, len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        names = ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names)


def _keyed(documents: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.struct("*").alias("_row"), text.alias("_text"), F.xxhash64(text).alias("_key"),
                            F.octet_length(text).cast("long").alias("_bytes"))


def _cut_texts(keyed: DataFrame, length: int, words: int | None = None) -> DataFrame:
    """What stays of each text that loses something: ``key, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Copies of a text are one text here, so that no common text is handled twice.
    """
    if length <= ANCHOR:
        raise ValueError(f"the minimum length must be above {ANCHOR} bytes")
    texts = keyed.where(F.col("_bytes") >= length).select(
        F.col("_key").alias("key"), F.col("_bytes").alias("n_bytes"), F.col("_text").alias("text"))
    posts = stored(texts.mapInArrow(_post_anchors(length), "key long, n_bytes long, at long, part long"), "anchors")
    repeated = _again(posts, "part", "at").select("part", (F.col("places") > CROWD).alias("crowded"))
    spots = posts.join(repeated, "part").groupBy("key", "n_bytes").agg(
        F.collect_set(F.struct("at", "part", "crowded")).alias("spots"))
    suspects = stored(texts.groupBy("key", "n_bytes").agg(F.any_value("text").alias("text"))
                      .join(spots, ["key", "n_bytes"]), "suspect-texts")
    covered = (suspects.mapInArrow(_surroundings(length), "key long, n_bytes long, at long, part long, before binary, after binary")
               .repartition("part").sortWithinPartitions("part")
               .mapInArrow(_extend(length), "key long, n_bytes long, start long, end long")
               .union(_crowded_spans(suspects, length)))
    if words:
        suspects = keyed.where(F.col("_bytes") >= min(length, 2 * words - 1)).groupBy(
            F.col("_key").alias("key"), F.col("_bytes").alias("n_bytes")).agg(F.any_value("_text").alias("text"))
        covered = covered.union(_word_spans(suspects, words))
    covered = covered.groupBy("key", "n_bytes").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (suspects.join(covered, ["key", "n_bytes"]).select("key", "text", "spans")
            .mapInArrow(_cut, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"))


def _copied(keyed: DataFrame, length: int, words: int | None = None) -> DataFrame:
    """Texts of ``length`` bytes or ``words`` words or more that several rows have: nothing of them is unique."""
    long = F.col("_bytes") >= length
    if words:
        long = long | (F.regexp_count("_text", F.lit(r"[^ \x09-\x0D]+")) >= words)
    return (keyed.where(long).groupBy(F.col("_key").alias("key"), F.col("_bytes").alias("n_bytes"))
            .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))


def find_repeats(documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` for each row of ``documents``.

    Every byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else, in the same text or another one, counts as removed; runs of
    such bytes are spans. Strings never reach over the end of a text. A repeated
    row counts as another text. Null is the empty text, of which nothing is
    removed. In ``kept_text``, a character of which only some bytes are left goes
    too. Other columns are ignored; no documents give no rows.
    """
    keyed = _keyed(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    cut = _cut_texts(keyed, length).join(_copied(keyed, length), ["key", "n_bytes"], "full_outer")
    whole = F.col("copies").isNotNull()
    found = cut.select("key", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
                       F.when(whole, 1).otherwise(F.col("n_spans")).alias("n_spans"),
                       F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
                       F.when(whole, "").otherwise(F.col("kept")).alias("kept"))
    rows = keyed.select(F.col("_row.id").alias("doc_id"), "_text", F.col("_key").alias("key"), F.col("_bytes").alias("n_bytes"),
                        F.sha2("_text", 256).alias("sha"))
    return rows.join(found, ["key", "n_bytes"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"),
        F.coalesce("kept", "_text").alias("kept_text"))


def drop_repeats(documents: DataFrame, length: int = 400, text_col: str = "text", words: int | None = None) -> DataFrame:
    """``documents`` with the bytes that :func:`find_repeats` removes taken out of the texts; no row goes.

    A character of which only some bytes are left goes too. With ``words``, runs
    of so many words that also start anywhere else go as well, however short they
    are in bytes; white space and the case of A to Z make no difference to them.
    """
    keyed = _keyed(documents, text_col)
    cut = _cut_texts(keyed, length, words).select(F.col("key").alias("_k"), F.col("n_bytes").alias("_n"), F.col("kept").alias("_kept"))
    copied = _copied(keyed, length, words).select(F.col("key").alias("_k"), F.col("n_bytes").alias("_n"), F.lit("").alias("_none"))
    changed = cut.join(copied, ["_k", "_n"], "full_outer").select("_k", "_n", F.coalesce("_none", "_kept").alias("_kept"))
    joined = keyed.join(changed, (F.col("_key") == F.col("_k")) & (F.col("_bytes") == F.col("_n")), "left")
    row = F.col("_row")
    return joined.select(*[F.coalesce("_kept", row[c]).alias(c) if c == text_col else row[c].alias(c) for c in documents.columns])


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What all ``documents`` lose when passages of 400 bytes that occur twice are removed."""
    return find_repeats(read_table(spark, base, "documents"))

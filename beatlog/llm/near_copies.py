"""Near copies of documents: an inverted join on coordinates of min-hash signatures.

Each document's set of word shingles gets a signature of min-hashes. Documents
are posted under coordinate-value pairs, a coordinate being a few min-hashes
together. Documents that meet in a posting list are compared by the number of
equal min-hashes; most pairs are skipped there. Pairs above the match threshold
are then confirmed on their full sets, and links join documents into groups.

Posting lists of often-copied documents are never expanded into all pairs. A
document first proposes only its best match in each list; that joins most of a
group. Then documents of one list that are still in different groups are
compared in full, inside one task, and only the links that join groups leave
it. Lists beyond a fixed size are dealt into parts, in another way for each list
and pass, and passes go on until they bring no new link.

Two documents may still never have been in one part. So documents of dealt lists
are posted again, under their rarest shingles: as many as it takes for any two
above the threshold to have one of them in common. Of those lists, only the ones
that hold several groups are compared, and all of their pairs that could join
groups are; a list beyond the fixed size is compared part by part with itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.llm.words import hash_words, mixed, shingles, whole_parts
from beatlog.operators.graph import connected_components
from beatlog.sources.files import checkpointed, stored
from beatlog.sources.tables import read_table

# A signature has COORDINATES * ROWS min-hashes. Two sets of similarity 0.8 agree on all ROWS of a coordinate with
# probability 0.51, so all coordinates miss them once in a million times.
COORDINATES, ROWS = 20, 3
_SEEDS = np.random.default_rng(4).integers(0, 2 ** 63, COORDINATES * ROWS, dtype=np.uint64) | np.uint64(1)
# Documents of one posting list that are compared with each other at once, and shingles that they may have together.
PART_DOCUMENTS, PART_SHINGLES = 2_048, 1 << 22
_BUCKETS = 1 << 16  # of shingles, to tell common ones from rare ones


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, runs = shingles(*hash_words(texts), size)
    for part in np.split(hashes, np.cumsum(runs)[:-1]):
        yield np.unique(part)


def _sketch(size: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                sets = list(_sets(rows.column(1), size))
                sizes = np.array([len(s) for s in sets])
                used, joined = np.flatnonzero(sizes), np.concatenate(sets)
                lows = np.full((len(sets), len(_SEEDS)), 0, dtype=np.uint32)
                if len(used):
                    begins = (np.cumsum(sizes) - sizes)[used]
                    for k, seed in enumerate(_SEEDS):
                        h = joined * seed
                        lows[used, k] = np.minimum.reduceat(h ^ (h >> np.uint64(29)), begins) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([x.tobytes() for x in lows], pa.binary())], ["doc_id", "n_shingles", "set_id", "signature"])

    return sketches


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and coordinate, ``post`` standing for the coordinate and its value."""
    for batch in batches:
        lows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, COORDINATES, ROWS)
        post = np.broadcast_to(np.arange(COORDINATES, dtype=np.uint64), lows.shape[:2])
        for r in range(ROWS):
            post = mixed(post * np.uint64(0x100000001B3) + lows[:, :, r])
        ids = np.repeat(batch.column(0).to_numpy(), COORDINATES)
        sizes = np.repeat(batch.column(2).to_numpy(), COORDINATES)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(post.reshape(-1).view(np.int64)), pa.array(sizes)],
                                         ["id", "post", "n_shingles"])


def _matches(rows: pa.Table, needed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of two documents and their equal min-hashes, for pairs of one part that are in different groups."""
    part, group = rows["part"].to_numpy(), rows["component"].to_numpy()
    lows = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, len(_SEEDS))
    found = [(np.zeros(0, np.int64),) * 3]
    at, lag = np.arange(len(part)), 0
    while len(at):
        lag += 1
        at = at[at + lag < len(part)]
        at = at[part[at] == part[at + lag]]
        apart = at[group[at] != group[at + lag]]
        equal = (lows[apart] == lows[apart + lag]).sum(axis=1)
        good = equal >= needed
        found.append((apart[good], apart[good] + lag, equal[good]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best_matches(needed: int):
    """``a, b`` for each document and the one that agrees with it most in its part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            a, b, equal = _matches(rows, needed)
            one, other, ids = np.concatenate([a, b]), np.concatenate([b, a]), rows["id"].to_numpy()
            order = np.lexsort((ids[other], -np.concatenate([equal, equal]), one))
            first = order[np.unique(one[order], return_index=True)[1]]
            pairs = np.sort(np.stack([ids[one[first]], ids[other[first]]]), axis=0)
            pairs = np.unique(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def _undecided(needed: int):
    """``id, part, component`` of the documents that may have a link to another group within their part.

    ``part`` is new and stands for the documents left in the part, so parts with the same ones are equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            a, b, _ = _matches(rows, needed)
            kept = np.unique(np.concatenate([a, b]))
            ids, part, component = (rows[c].to_numpy()[kept] for c in ("id", "part", "component"))
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else kept
            sums = np.add.reduceat(mixed(ids.astype(np.uint64)), starts) if len(part) else ids.astype(np.uint64)
            same = np.repeat(sums, np.diff(np.append(starts, len(part)))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(same), pa.array(component)], ["id", "part", "component"])

    return run


def _joining_links(percent: int):
    """``a, b``: links on full sets, as many as it takes to join the groups of a part that have any."""

    def joined(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        mine = np.zeros(shingle.max() + 1, dtype=np.int64)
        groups = groups.copy()
        for i in range(len(ids)):
            own = shingle[starts[i]:starts[i] + sizes[i]]
            mine[own] = 1
            shared = np.add.reduceat(mine[shingle], starts)
            mine[own] = 0
            for j in np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (groups != groups[i])):
                if groups[j] != groups[i]:
                    yield int(ids[i]), int(ids[j])
                    groups[groups == groups[j]] = groups[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            ids, part, groups = (rows[c].to_numpy() for c in ("id", "part", "component"))
            sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
            links = [x for i, j in zip(cuts, cuts[1:]) for x in joined(ids[i:j], groups[i:j], sets[i:j])]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        for x in batch.column(0):
            counts += np.bincount(np.frombuffer(x.as_buffer(), np.uint64).astype(np.int64) & (_BUCKETS - 1), minlength=_BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _rarest(percent: int, counts: np.ndarray):
    """Each document under its rarest shingles, ``early`` marking those that the smaller one of two documents needs.

    All documents order their shingles alike. If two have ``percent`` hundredths of their union in common, the first
    shingle that they share is followed by all others that they share, so it can't stand far behind in either.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes, early = [np.zeros(0, np.uint64)], [], [np.zeros(0, bool)]
            for x in batch.column(2):
                own = np.frombuffer(x.as_buffer(), np.uint64)
                n = len(own)
                reach = n + 1 - -(-percent * n // 100)
                order = np.lexsort((own, counts[own.astype(np.int64) & (_BUCKETS - 1)]))[:reach]
                tokens.append(own[order])
                early.append(np.arange(len(order)) < n + 1 - -(-2 * percent * n // (100 + percent)))
                sizes.append((n, len(order)))
            size, many = np.array(sizes, np.int64).reshape(-1, 2).T
            row = pa.array(np.repeat(np.arange(batch.num_rows), many))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.concatenate(tokens).view(np.int64)),
                 pa.array(np.repeat(size, many)), pa.array(np.concatenate(early))],
                ["id", "component", "token", "n_shingles", "early"])

    return run


def _by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``id, component, part`` so that any two of ``sets`` that have a link and different groups meet in a part."""
    counts = np.zeros(_BUCKETS, np.int64)
    for bucket, n in (sets.select("shingles").mapInArrow(_bucket_counts, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    posts = sets.select("id", "component", "shingles").mapInArrow(
        _rarest(percent, counts), "id long, component long, token long, n_shingles long, early boolean")

    def parts(members: str, size: str) -> str:
        return f"cast(ceil(greatest({members} / {PART_DOCUMENTS}, {size} / {PART_SHINGLES})) as int)"

    # The largest group of a large list is not compared with itself: its parts only meet those of the rest.
    lists = stored(
        posts.groupBy("token", "component").agg(
            F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("size"), F.max("early").alias("early"))
        .groupBy("token").agg(
            F.count(F.lit(1)).alias("groups"), F.max("early").alias("early"), F.sum("members").alias("members"),
            F.sum("size").alias("size"), F.max(F.struct("members", "size", "component")).alias("top"))
        .where("groups > 1 and early")
        .withColumn("large", F.expr(parts("members", "size") + " > 1"))
        .selectExpr("token", "if(large, top.component, null) as main",
                    f"if(large, {parts('top.members', 'top.size')}, 0) as main_parts",
                    f"if(large, {parts('(members - top.members)', '(size - top.size)')}, 1) as rest_parts"), "rare-shingles")
    return (posts.select("id", "component", "token").join(lists, "token")
            .withColumn("in_main", F.expr("component <=> main"))
            .withColumn("own", F.expr("cast(pmod(xxhash64(id, token), if(in_main, main_parts, rest_parts)) as int)"))
            .withColumn("cell", F.explode(F.expr("""
                if(in_main, transform(sequence(0, rest_parts - 1), r -> struct(own as a, r as b)),
                   concat(transform(filter(sequence(0, main_parts), m -> m < main_parts), m -> struct(m as a, own as b)),
                          transform(sequence(0, rest_parts - 1),
                                    r -> struct(-1 - least(own, r) as a, greatest(own, r) as b))))""")))
            .select("id", "component", F.xxhash64("token", "cell.a", "cell.b").alias("part")))


def find_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles have
    ``percent`` hundredths or more of their union in common. ``component_id`` is
    the smallest id that a document reaches over links; that document is
    ``kept``. A text with fewer words has one shingle, the whole sequence. Null
    and empty texts and those without words have none and are linked with
    nothing. Rows without an id are left out; a repeated id should have one text.
    Other columns are ignored; no documents give no rows.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch(shingle_words),
                                       "doc_id long, n_shingles long, set_id binary, signature binary"), "sketches")
    filled = sketches.where("n_shingles > 0")
    # Documents with equal sets are one from here on: the one with the smallest id.
    leads = filled.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    lead_sketches = filled.join(leads.select("id"), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), "signature", "n_shingles").dropDuplicates(["id"])
    posts = lead_sketches.mapInArrow(_postings, "id long, post long, n_shingles long")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_DOCUMENTS, F.sum("n_shingles") / PART_SHINGLES))
    lists = posts.groupBy("post").agg(F.count(F.lit(1)).alias("members"), parts.alias("parts")).where("members > 1")
    met = stored(posts.drop("n_shingles").join(lists.drop("members"), "post"), "posting-lists")
    candidates = met.select("id").distinct()
    full_sets = stored(
        texts.join(candidates, F.col("doc_id") == F.col("id"), "left_semi")
        .mapInArrow(lambda batches: (
            pa.RecordBatch.from_arrays([b.column(0), pa.array([s.tobytes() for s in _sets(b.column(1), shingle_words)],
                                                              pa.binary())], ["id", "shingles"]) for b in batches),
                    "id long, shingles binary").dropDuplicates(["id"]), "shingle-sets")
    signatures = stored(lead_sketches.join(candidates, "id", "left_semi"), "signatures")

    # Five standard deviations below the matches expected at the threshold.
    share, n = percent / 100, len(_SEEDS)
    needed = max(1, int(n * share - 5 * (n * share * (1 - share)) ** 0.5))

    def by_part(groups: DataFrame, turn: int) -> DataFrame:
        dealt = F.pmod(F.xxhash64("id", "post", F.lit(turn)), "parts")
        rows = met.join(groups, "id").select("id", F.xxhash64("post", dealt).alias("part"), "component", "signature")
        return rows.repartition("part").sortWithinPartitions("part")

    def joining_links(rows: DataFrame) -> DataFrame:
        undecided = rows.mapInArrow(_undecided(needed), "id long, part long, component long").distinct()
        return checkpointed(undecided.join(full_sets, "id").repartition("part").sortWithinPartitions("part")
                            .mapInArrow(_joining_links(percent), "a long, b long"))

    pairs = (by_part(signatures.withColumn("component", F.col("id")), 0)
             .mapInArrow(_best_matches(needed), "a long, b long").distinct())
    links = checkpointed(
        pairs.join(full_sets.toDF("a", "x"), "a").join(full_sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
        .mapInArrow(_confirm(percent), "a long, b long"))
    dealt_lists = bool(met.where("parts > 1").take(1))
    turn = 0
    while True:
        turn += 1
        groups = checkpointed(connected_components(signatures.select("id"), links, "id", "a", "b"))
        found = joining_links(by_part(signatures.join(groups, "id"), turn))
        if not found.take(1):
            break
        links = links.union(found)
        if not dealt_lists:
            groups = connected_components(signatures.select("id"), links, "id", "a", "b")
            break
    if dealt_lists:
        dealt = full_sets.join(met.where("parts > 1").select("id").distinct(), "id", "left_semi").join(groups, "id")
        found = joining_links(_by_rare_shingles(dealt, percent).join(signatures.select("id", "signature"), "id")
                              .repartition("part").sortWithinPartitions("part"))
        if found.take(1):
            groups = connected_components(signatures.select("id"), links.union(found), "id", "a", "b")
    of_sets = leads.join(groups, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    return (sketches.join(of_sets, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those that :func:`find_near_copies` doesn't keep; rows without an id stay."""
    gone = find_near_copies(documents, id_col=id_col, **options).where("not kept").select(F.col("doc_id").alias("_gone"))
    return documents.join(gone, documents[id_col] == gone["_gone"], "left_anti")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of ``documents`` that share four fifths of their four-word shingles."""
    return find_near_copies(read_table(spark, base, "documents"), shingle_words=4)

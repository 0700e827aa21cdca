"""Log probabilities of texts under a small causal self-attention model, beside those of a word count model.

The attention model learns from the subword ids of all training documents: tasks
fit it to their parts of them with numpy, and the results are averaged. To score
a text, it is cut into windows that overlap; every token is scored once, in the
window that gives it context, with masked attention over a whole batch of
windows. The next id is drawn in two steps, first its class and then the id
within the class.

The word model needs the count of every word in all training documents. Counts
are summed before they are shuffled, the most frequent words are looked up in a
broadcast table of fixed size, and only the others are joined.
"""

from __future__ import annotations

import base64
import copy
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.llm.token_runs import RankedVocabulary, by_size
from beatlog.llm.toxicity import in_fold
from beatlog.llm.words import hash_words
from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

WINDOW, CONTEXT, WIDTH, CLASSES, SINGLE = 32, 8, 16, 192, 176
FREQUENT_WORDS = 1 << 17
# The split pattern of the vocabulary: contractions, then runs of letters, digits, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BATCH = 64  # windows handled at once, so that their arrays stay in the processor's cache
_SCALE = np.float32(WIDTH ** -0.5)
# Ids that one task learns from, on average, and rows of parameters that are averaged together.
PART, _BLOCK = 4_000_000, 1024


@lru_cache(maxsize=2)
def _vocabulary(ranks_file: str) -> RankedVocabulary:
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return RankedVocabulary(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))


def _encoded(texts: pa.Array, ranks_file: str) -> list[bytes]:
    """The ids of each text between two end ids, as 32-bit numbers."""
    vocabulary = _vocabulary(ranks_file)
    end = np.array([len(vocabulary.width)], "<u4").tobytes()
    ids, sizes = vocabulary.ids(texts)
    data, stops = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [end + data[a:b] + end for a, b in zip([0, *stops], stops)]


def _windows(texts: list[np.ndarray], context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and next ids by window, which of them count, and the text of each window. Each next id counts once.

    Windows overlap by ``context`` ids.
    """
    sizes = np.array([len(t) - 1 for t in texts])
    step = WINDOW - context
    many = np.maximum(1, -(-(sizes - context) // step))
    text = np.repeat(np.arange(len(texts)), many)
    number = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    place = number[:, None] * step + np.arange(WINDOW)
    inside = place < sizes[text][:, None]
    ids, base = np.concatenate(texts), np.cumsum(sizes + 1) - sizes - 1
    at = base[text][:, None] + np.minimum(place, sizes[text][:, None] - 1)
    counts = inside & ((number == 0)[:, None] | (np.arange(WINDOW) >= context))
    return ids[at], ids[at + 1], counts, text


class AttentionModel:
    """One head of causal self-attention over subword embeddings, with a residual and a softmax over classes.

    ``seen`` tells how often each id occurs. It decides the classes and the
    shares of the ids within them. All other parameters are rows of one array:
    an embedding for each id, then the position embeddings and the weights.
    """

    def __init__(self, seen: np.ndarray, seed: int = 9):
        seen = seen + 0.5
        order = np.argsort(-seen, kind="stable")
        mass = np.cumsum(seen[order[SINGLE:]])
        self.classes = np.empty(len(seen), dtype=np.int32)
        self.classes[order[:SINGLE]] = np.arange(SINGLE)
        self.classes[order[SINGLE:]] = SINGLE + np.minimum(mass / mass[-1] * (CLASSES - SINGLE), CLASSES - SINGLE - 1).astype(int)
        total = np.bincount(self.classes, weights=seen, minlength=CLASSES)
        self.within = np.log(seen / total[self.classes]).astype(np.float32)
        self.vocabulary = len(seen)
        rows = len(seen) + WINDOW + 3 * WIDTH + CLASSES + CLASSES // WIDTH
        self.rows = np.random.default_rng(seed).normal(0, 0.25, (rows, WIDTH)).astype(np.float32)
        _, places, _, _, bias = self._parts(self.rows)
        places *= np.float32(0.08)
        bias[:] = np.log(total / total.sum())
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)

    def _parts(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Views of the embeddings of ids and places, the weights of query, key and value, and those and the bias of the classes."""
        cuts = np.cumsum([self.vocabulary, WINDOW, 3 * WIDTH, CLASSES])
        ids, places, inner, outer, bias = np.split(rows, cuts)
        return ids, places, inner.reshape(WIDTH, 3 * WIDTH), outer.reshape(WIDTH, CLASSES), bias.reshape(-1)

    def _forward(self, ids: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each layer gives; the last one, in ``room``, holds the classes' logits."""
        embedding, places, inner, outer, bias = self._parts(self.rows)
        x = embedding[ids] + places
        inside = (x.reshape(-1, WIDTH) @ inner).reshape(*ids.shape, 3 * WIDTH)
        q, k, v = inside[..., :WIDTH] * _SCALE, inside[..., WIDTH:2 * WIDTH], inside[..., 2 * WIDTH:]
        a = q @ k.transpose(0, 2, 1)
        a += self.mask
        np.exp(np.minimum(a, 60, out=a), out=a)
        a /= (a @ np.ones(WINDOW, np.float32))[..., None]
        h = (x + a @ v).reshape(-1, WIDTH)
        y = np.matmul(h, outer, out=room[:len(h)])
        y += bias
        if np.sqrt((h ** 2).sum(axis=1).max() * (outer ** 2).sum(axis=0).max()) + bias.max() > 60:
            np.minimum(y, 60, out=y)
        return x, q, k, v, a, h, y

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural logarithm of each text's probability."""
        out = np.zeros(len(texts))
        ids, following, counts, text = _windows(texts)
        room, ones = np.empty((_BATCH * WINDOW, CLASSES), np.float32), np.ones(CLASSES, np.float32)
        for i in range(0, len(ids), _BATCH):
            y = self._forward(ids[i:i + _BATCH], room)[-1]
            target = following[i:i + _BATCH].reshape(-1)
            p = y[np.arange(len(y)), self.classes[target]] + self.within[target]
            p -= np.log(np.exp(y, out=y) @ ones)
            used = counts[i:i + _BATCH]
            out += np.bincount(text[i:i + _BATCH], weights=(p.reshape(used.shape) * used).sum(axis=1), minlength=len(out))
        return out

    def _gradients(self, ids: np.ndarray, following: np.ndarray, counts: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gradients of the classes' mean log loss: the ids that occur, those of their embeddings, and those of all other rows."""
        x, q, k, v, a, h, y = self._forward(ids, room)
        _, _, inner, outer, _ = self._parts(self.rows)
        d = np.exp(y, out=y)
        total = d @ np.ones(CLASSES, np.float32)
        d[np.arange(len(d)), self.classes[following.reshape(-1)]] -= total
        share = counts.reshape(-1) / (total * np.float32(counts.sum()))  # still to be multiplied with each row of d
        dh = (d @ outer.T * share[:, None]).reshape(x.shape)
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True))
        inside = np.concatenate([ds @ k * _SCALE, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh], axis=2).reshape(-1, 3 * WIDTH)
        dx = dh + (inside @ inner.T).reshape(x.shape)
        order = np.argsort(ids.reshape(-1), kind="stable")
        used, first = np.unique(ids.reshape(-1)[order], return_index=True)
        of_classes = np.matmul((h * share[:, None]).reshape(x.shape).transpose(0, 2, 1), d.reshape(*ids.shape, CLASSES)).sum(axis=0)
        others = [dx.sum(axis=0), x.reshape(-1, WIDTH).T @ inside, of_classes, share @ d]
        return (used, np.add.reduceat(dx.reshape(-1, WIDTH)[order], first, axis=0),
                np.concatenate([g.reshape(-1, WIDTH) for g in others]))

    def fit(self, texts: list[np.ndarray], least: int = 1, rate: float = 0.01, seed: int = 9) -> np.ndarray:
        """Adam over all of ``texts``, again and again until there were ``least`` steps; returns how often each row was used."""
        ids, following, counts, _ = _windows(texts, 0)
        draw, room = np.random.default_rng(seed), np.empty((_BATCH * WINDOW, CLASSES), np.float32)
        first, second = np.zeros_like(self.rows), np.zeros_like(self.rows)
        each = -(-len(ids) // _BATCH)
        steps = each * -(-least // each)
        for step in range(steps):
            if step % each == 0:
                order = draw.permutation(len(ids))
            chosen = order[step % each * _BATCH:][:_BATCH]
            used, of_ids, of_others = self._gradients(ids[chosen], following[chosen], counts[chosen], room)
            for at, g in ((used, of_ids), (slice(self.vocabulary, None), of_others)):
                first[at] = m = 0.9 * first[at] + 0.1 * g
                second[at] = n = 0.99 * second[at] + 0.01 * g ** 2
                self.rows[at] -= np.float32(rate * (1 - step / steps) / (1 - 0.9 ** (step + 1))) * m / (
                    np.sqrt(n / np.float32(1 - 0.99 ** (step + 1))) + np.float32(1e-8))
        uses = np.full(len(self.rows), counts.sum(), dtype=np.float32)
        uses[:self.vocabulary] = np.bincount(ids[counts], minlength=self.vocabulary)
        return uses


def _read(ids: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4") for x in ids.to_pylist()]


def _count_ids(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                texts = _read(batch.column(0).slice(start, 1000))
                seen += np.bincount(np.concatenate(texts), minlength=size)
                seen[-1] -= len(texts)  # the end id before a text is given, not drawn
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(seen)], ["id", "n"])

    return run


def _fit_part(start: Broadcast, least: int, rate: float):
    """Fits a copy of the model to the texts of one part; gives its rows times their uses, and the uses, block by block."""
    def run(part: pa.Table) -> pa.Table:
        model = copy.deepcopy(start.value)
        uses = model.fit(_read(part.sort_by("doc_id")["ids"]), least, rate)
        sums = np.column_stack([model.rows * uses[:, None], uses])
        blocks = [sums[i:i + _BLOCK].tobytes() for i in range(0, len(sums), _BLOCK)]
        return pa.table({"block": pa.array(range(len(blocks)), pa.int32()), "sums": pa.array(blocks, pa.binary())})

    return run


def _add_blocks(same: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in same["sums"])
    return pa.table({"block": same["block"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def fit_language_model(texts: DataFrame, vocabulary: int, steps: int = 1_500) -> AttentionModel:
    """A model fitted to all ``texts``, whose column ``ids`` holds 32-bit ids below ``vocabulary``.

    The texts are dealt into parts by their ``doc_id``. One part is fitted first,
    in ``steps`` steps or more. From there each other part is fitted by itself,
    and the parameters are averaged, each by how often a part used it.
    """
    counts = texts.select("ids").mapInArrow(_count_ids(vocabulary), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(vocabulary, dtype=np.int64)
    seen[counts["id"].to_numpy()] = counts["n"].to_numpy()
    model = AttentionModel(seen)
    parts = 1 + int(seen.sum()) // PART
    dealt = texts.select("doc_id", "ids", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    for chosen, least, rate in [("part = 0", steps, 0.01), ("part > 0", 1, 0.003)][:1 + (parts > 1)]:
        start = texts.sparkSession.sparkContext.broadcast(model)
        fitted = (dealt.where(chosen).groupBy("part").applyInArrow(_fit_part(start, least, rate), "block int, sums binary")
                  .groupBy("block").applyInArrow(_add_blocks, "block int, sums binary").toArrow().sort_by("block"))
        if len(fitted):
            sums = np.frombuffer(b"".join(fitted["sums"].to_pylist())).reshape(-1, WIDTH + 1)
            used = sums[:, -1] > 0
            model.rows[used] = sums[used, :-1] / sums[used, -1:]
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(hash_words(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "c"])


def score_documents(documents: DataFrame, held_out: Column, ranks_file: str, **fit_options) -> DataFrame:
    """One row per ``doc_id``: ``n_tokens, n_known, train_tokens, base_score, score``.

    Both models learn from the rows that aren't held out. ``score`` is the log10
    probability of the text and its end under the attention model, and
    ``base_score`` that of its words and end by their counts, each raised by one
    half. ``n_known`` tokens occur in the training documents, which have
    ``train_tokens`` in all. Null and empty texts have only their end. Repeated
    rows give one row; rows without an id are left out, and other columns are
    ignored. No documents give no rows.
    """
    docs = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    training = docs.where("not held_out")
    counts = stored(training.select("text").mapInArrow(_count_words, "word long, c long")
                    .groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens = total + ends
    norm = float(np.log10(train_tokens + 0.5 * (distinct + (ends > 0) + 1)))
    common = counts.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    context = documents.sparkSession.sparkContext
    frequent = context.broadcast((common["word"].to_numpy(), common["c"].to_numpy()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = frequent.value
        logs, end = np.log10(np.append(known_counts, 0) + 0.5), np.log10(ends + 0.5)
        for batch in batches:
            for start, stop in by_size(batch.column(1), 1 << 21):
                rows = batch.slice(start, stop - start)
                words, n = hash_words(rows.column(1))
                words, row = words.view(np.int64), np.repeat(np.arange(len(n)), n)
                at = np.searchsorted(known, words)
                found = np.append(known, 0)[at] == words if len(known) else np.zeros(len(words), bool)
                found &= at < len(known)
                part = end + np.bincount(row[found], weights=logs[at[found]], minlength=len(n))
                hits = (ends > 0) + np.bincount(row[found], minlength=len(n))
                ids = _encoded(rows.column(1), ranks_file)
                rare, owner = words[~found], row[~found]
                none = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([rows.column(0), rows.column(0).take(pa.array(owner))]),
                     pa.concat_arrays([rows.column(2), rows.column(2).take(pa.array(owner))]),
                     pa.array(np.append(np.zeros(len(n), np.int64), rare), mask=np.append(np.ones(len(n), bool), none > 0)),
                     pa.array(np.append(n + 1, none.astype(int))), pa.array(np.append(hits, none.astype(int))),
                     pa.array(np.append(part, none)), pa.array(ids + [None] * len(rare), pa.binary())],
                    ["doc_id", "held_out", "word", "n_tokens", "n_known", "part", "ids"])

    parts = stored(docs.select("doc_id", "text", "held_out").mapInArrow(
        encode, "doc_id long, held_out boolean, word long, n_tokens long, n_known long, part double, ids binary"), "text-ids")
    texts = parts.where("word is null")
    fitted = context.broadcast(fit_language_model(texts.where("not held_out"), len(_vocabulary(ranks_file).width) + 1, **fit_options))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                scores = fitted.value.log_probabilities(_read(rows.column(4))) / np.log(10)
                yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.array(scores)], [*rows.schema.names[:4], "score"])

    rare = (parts.where("word is not null").select("doc_id", "word").join(counts, "word", "left")
            .select("doc_id", F.lit(0).alias("row"), F.lit(0).alias("n_tokens"), F.col("c").isNotNull().cast("long").alias("n_known"),
                    F.log10(F.coalesce("c", F.lit(0)) + 0.5).alias("part"), F.lit(0.0).alias("score")))
    rows = (texts.select("doc_id", "n_tokens", "n_known", "part", "ids")
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, part double, score double")
            .select("doc_id", F.lit(1).alias("row"), "n_tokens", "n_known", "part", "score"))
    sums = rows.union(rare).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("row", "n_tokens", "n_known", "part", "score")])
    each = {c: F.col(c) / F.col("row") for c in ("n_tokens", "n_known", "part", "score")}
    return sums.select("doc_id", each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
                       F.lit(train_tokens).cast("long").alias("train_tokens"),
                       (each["part"] - each["n_tokens"] * norm).alias("base_score"), each["score"].alias("score"))


def language_model_scores(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both log probabilities of all ``documents``, learned outside the second test fold."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = in_fold(F.col("doc_id"), 1)
    scores = score_documents(read_table(spark, base, "documents"), held_out, ranks)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

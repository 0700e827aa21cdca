"""Toxicity scores from a small convolutional text classifier, trained with numpy.

A word's embedding is that of its own hash beside that of its stem's hash.
Filters over one, two and three neighbouring words slide over the whole text;
each keeps its strongest response anywhere, and a logistic unit weighs them. The
model is fitted on a bounded sample of labelled documents. Texts of different
languages get different scores for the same tone, so the threshold between the
classes is set for each language, which is told from function words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.llm.words import hash_words
from beatlog.sources.tables import read_table

BUCKETS, HALF, WIDTHS, FILTERS, STEM = 1 << 18, 6, (1, 2, 3), 8, 4
# Function words by which the language of a text is told; other languages share one threshold.
FUNCTION_WORDS = (
    ("the", "of", "and", "is", "with", "that"),
    ("der", "die", "und", "ist", "nicht", "mit"),
    ("le", "les", "et", "est", "une", "du"),
    ("el", "los", "y", "es", "una", "del"),
)


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_words(pa.array([w for ws in FUNCTION_WORDS for w in ws]), signs_break=True)[0]
    order = np.argsort(hashes)
    return hashes[order], np.repeat(np.arange(len(FUNCTION_WORDS)), [len(ws) for ws in FUNCTION_WORDS])[order]


@dataclass
class Texts:
    """Bucket numbers of the words of many texts, each text followed by empty places so that no filter spans two."""

    words: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    language: np.ndarray


def encode(texts: pa.Array) -> Texts:
    """``texts`` as bucket numbers (0 for no word), with the language group of each."""
    words, counts, stems = hash_words(texts, signs_break=True, stem=STEM)
    known, group = _function_words()
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = np.flatnonzero(known[at] == words)
    text = np.repeat(np.arange(len(counts)), counts)
    votes = np.bincount(text[hit] * len(FUNCTION_WORDS) + group[at[hit]], minlength=len(counts) * len(FUNCTION_WORDS))
    votes = votes.reshape(-1, len(FUNCTION_WORDS))
    language = np.where(votes.any(axis=1), votes.argmax(axis=1), len(FUNCTION_WORDS))
    gap = max(WIDTHS)
    starts = np.cumsum(counts + gap) - counts - gap
    place = np.arange(len(words)) + text * gap
    out = []
    for hashes in (words, stems):
        ids = np.zeros(len(words) + gap * len(counts), dtype=np.int32)
        ids[place] = hashes % np.uint64(BUCKETS - 1) + np.uint64(1)
        out.append(ids)
    return Texts(*out, starts, language)


class Classifier:
    """The network's weights, how it is trained and how it scores."""

    def __init__(self, seed: int = 6):
        draw = np.random.default_rng(seed)
        self.embeddings = [draw.normal(0, 0.01, (BUCKETS, HALF)).astype(np.float32) for _ in range(2)]
        for table in self.embeddings:
            table[0] = 0
        self.filters = [draw.normal(0, 0.5, (w, 2 * HALF, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = np.resize(np.float32([1, -1]), len(WIDTHS) * FILTERS) * np.float32(0.5)
        self.bias = np.float32(-1)
        self.shift = np.zeros(len(FUNCTION_WORDS) + 1, dtype=np.float32)

    def _responses(self, x: np.ndarray) -> list[np.ndarray]:
        out = []
        for f in self.filters:
            y = x @ f[0]
            for k in range(1, len(f)):
                y[:-k] += x[k:] @ f[k]
            out.append(y)
        return out

    def _inputs(self, texts: Texts) -> np.ndarray:
        return np.hstack([table[ids] for table, ids in zip(self.embeddings, (texts.words, texts.stems))])

    def margins(self, texts: Texts) -> np.ndarray:
        """Log odds of each text before its language's threshold is taken off."""
        best = [np.maximum.reduceat(y, texts.starts, axis=0) for y in self._responses(self._inputs(texts))]
        return np.hstack(best) @ self.weights + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability-like scores; 0.5 is the threshold of the text's language."""
        return 1 / (1 + np.exp(-np.clip(self.margins(texts) - self.shift[texts.language], -30, 30).astype(np.float64)))

    def fit(self, batches: list[tuple[Texts, np.ndarray]], steps: int, rate: float = 0.1, seed: int = 6) -> None:
        """Adagrad on the log loss; gradients flow only to the words at which a filter responded most."""
        draw = np.random.default_rng(seed)
        seen = [np.full(BUCKETS, 1e-6, dtype=np.float32) for _ in self.embeddings]
        seen_f = [np.full_like(f, 1e-6) for f in self.filters]
        seen_w = np.full(len(self.weights) + 1, 1e-6, dtype=np.float32)
        for _ in range(-(-steps // len(batches))):
            for number in draw.permutation(len(batches)):
                texts, labels = batches[number]
                x = self._inputs(texts)
                ends = np.append(texts.starts[1:], len(x))
                where, best = [], []
                for y in self._responses(x):
                    at = np.stack([a + y[a:b].argmax(axis=0) for a, b in zip(texts.starts, ends)])
                    where.append(at)
                    best.append(np.take_along_axis(y, at, axis=0))
                pooled = np.hstack(best)
                odds = pooled @ self.weights + self.bias
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels).astype(np.float32) / len(labels)
                back = error[:, None] * self.weights
                step = np.append(error @ pooled, error.sum())
                seen_w += step ** 2
                step *= rate / np.sqrt(seen_w)
                self.weights -= step[:-1]
                self.bias -= step[-1]
                touched, pushes = [], []
                for i, f in enumerate(self.filters):
                    g = back[:, i * FILTERS:(i + 1) * FILTERS]
                    step = np.zeros_like(f)
                    for k in range(len(f)):
                        at = np.minimum(where[i] + k, len(x) - 1)
                        step[k] = np.einsum("tf,tfd->df", g, x[at])
                        touched.append(at.reshape(-1))
                        pushes.append((g[:, :, None] * f[k].T).reshape(-1, 2 * HALF))
                    seen_f[i] += step ** 2
                    f -= rate * 0.3 * step / np.sqrt(seen_f[i])
                at, push = np.concatenate(touched), np.concatenate(pushes)
                for half, (table, ids) in enumerate(zip(self.embeddings, (texts.words, texts.stems))):
                    used, slot = np.unique(ids[at], return_inverse=True)
                    step = np.zeros((len(used), HALF), dtype=np.float32)
                    np.add.at(step, slot, push[:, half * HALF:(half + 1) * HALF])
                    seen[half][used] += (step ** 2).mean(axis=1)
                    table[used] -= rate * step / np.sqrt(seen[half][used])[:, None]
                    table[0] = 0

    def calibrate(self, margins: np.ndarray, labels: np.ndarray, language: np.ndarray, least: int = 10) -> None:
        """For each language, the threshold in the middle of those with the fewest wrong decisions.

        A language with fewer than ``least`` texts of either class takes the threshold of all texts.
        """
        for group in (None, *range(len(self.shift))):
            mine = np.flatnonzero((language == group) | (group is None))
            mine = mine[np.argsort(margins[mine])]
            m, y = margins[mine], labels[mine]
            if min(y.sum(), len(y) - y.sum()) < least:
                continue
            wrong = np.append(0, np.cumsum(y)) + np.append(np.cumsum((1 - y)[::-1])[::-1], 0)
            cuts = np.concatenate([m[:1] - 1, (m[1:] + m[:-1]) / 2, m[-1:] + 1])
            self.shift[slice(None) if group is None else group] = np.median(cuts[wrong == wrong.min()])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 3_000, longest: int = 200_000,
                 steps: int = 1_000) -> Classifier:
    """A classifier fitted on labelled documents: at most ``sample`` of each class.

    They are picked by a hash of the id, among texts of up to ``longest``
    characters; repeated texts count once. A fifth of them is held back to set
    the thresholds. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a
    null in either are left out. Without both classes, all scores follow from the
    untrained network and no text is called toxic.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [marked.where(F.col("toxic") == c).orderBy(order).limit(sample) for c in (0, 1)]
    rows = (documents.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow())  # 2 * sample rows at most
    rows = rows.take(pa.array(np.argsort(rows["doc_id"].to_numpy(), kind="stable")))
    first = list({t: i for i, t in reversed(list(enumerate(rows["text"].to_pylist())))}.values())
    model, draw = Classifier(), np.random.default_rng(5)
    texts, toxic = rows["text"].combine_chunks(), rows["toxic"].to_numpy()
    first = draw.permutation(np.sort(np.array(first, dtype=np.int64)))
    if len({*toxic[first].tolist()}) < 2:
        model.shift[:] = 30
        return model
    held, used = first[:len(first) // 5], first[len(first) // 5:]
    batches = [(encode(texts.take(pa.array(part))), toxic[part].astype(np.float32))
               for part in np.array_split(used, max(1, len(used) // 50))]
    model.fit(batches, steps)
    parts = [p for p in np.array_split(held, max(1, len(held) // 50)) if len(p)]
    if parts:
        tuned = [encode(texts.take(pa.array(part))) for part in parts]
        model.calibrate(np.concatenate([model.margins(t) for t in tuned]), toxic[held],
                        np.concatenate([t.language for t in tuned]))
    return model


def score_toxicity(documents: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text",
                   keep_columns: bool = False) -> DataFrame:
    """``doc_id, score`` for each row of ``documents``: from 0 to 1, toxic from 0.5.

    With ``keep_columns``, all columns and then ``score``, which replaces one of
    that name. Whole texts are scored. Null and empty texts get the score of a
    text without words. Repeated rows are repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("score") if keep_columns else documents.select(F.col(id_col).alias("doc_id"), text_col)
    text_at = rows.columns.index(text_col)
    kept = range(len(rows.columns)) if keep_columns else [0]
    schema = rows.select(*[rows[i] for i in kept]).withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 50):
                part = batch.slice(start, 50)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in kept], pa.array(shared.value.scores(encode(part.column(text_at))))],
                    schema.names)

    return rows.mapInArrow(score, schema)


def in_fold(doc_id: Column, fold: int) -> Column:
    """Whether a document belongs to test fold ``fold`` of five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of all ``documents``, learned from ``labels`` outside the first test fold."""
    documents = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(~in_fold(F.col("doc_id"), 0))
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id", in_fold(F.col("doc_id"), 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

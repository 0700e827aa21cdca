"""The text operators on small tables with odd rows, against brute force, other libraries or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatlog.llm import language_model, near_copies, packing, repeated_passages, toxicity
from beatlog.llm.pieces import decode_pieces, encode_pieces
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = words(100, 1)
    out = [None, "", " \n", "one", "One", "two words", "x" * 50_000, "same " * 3_000, "é漢字 𝄞  a\n\n b ", "é漢字 𝄞  a\n\n b "]
    for i in range(30):  # near copies of one text
        copy = list(base)
        copy[i * 3] = f"new{i}"
        out.append(" ".join(copy[: 100 - i]))
    return [*out, " ".join(words(40, 2) + base[:70] + words(40, 3))]


def test_near_copies_agree_with_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", 8)  # lists are dealt into parts
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_copies.find_near_copies(documents(spark, texts), shingle_words=4).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_copies.drop_near_copies(documents(spark, texts), shingle_words=4).count() == len(set(group))


def test_near_copies_are_found_among_many_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", 2)  # nearly all lists are dealt into parts
    template = words(340, 1)  # three quarters of the union of any two texts; only the two of a pair are near copies
    texts = [" ".join(template + words(20, 100 + i // 2) + words(38, 1_000 + i)) for i in range(160)]
    found = near_copies.find_near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(160)}


@pytest.mark.parametrize("crowd", [1, 5, repeated_passages.CROWD])
def test_repeats_agree_with_all_substrings(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts = [*texts, *(" ".join(words(9, i) + words(12 + i % 3, 7) + words(i, 50 + i)) for i in range(20))]  # a common line
    length, encoded = 60, [(t or "").encode() for t in texts if t is None or len(t) < 20_000]
    seen = Counter(b[i:i + length] for b in encoded for i in range(len(b) - length + 1))
    expected = []
    for n, b in enumerate(encoded):
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((n, len(b), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()),
                         hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    table = documents(spark, [b.decode() for b in encoded]).withColumns({"_key": F.lit(1), "_text": F.lit("clash"), "_bytes": F.lit(2)})
    assert sorted(map(tuple, repeated_passages.find_repeats(table, length).collect())) == expected
    cut = repeated_passages.drop_repeats(table, length)
    assert cut.columns == table.columns and cut.count() == table.count()


def test_repeated_runs_of_words_go_however_short_they_are(spark):
    short = [w[:4] for w in words(400, 3)]
    run, line = short[:53], short[60:110]  # 53 words in under 400 bytes, and 50 words, which are too few
    texts = [words(9, 1) + run + words(60, 2), words(70, 3) + run, line + words(5, 4), words(5, 5) + line, short[200:255],
             short[200:255], short[300:351] + ["between"] + short[300:351]]
    cut = corpus_pipeline.without_repeats(spark, documents(spark, [*map(" ".join, texts), None, ""]), "").collect()
    kept = [words(9, 1) + words(60, 2), words(70, 3), texts[2], texts[3], [], [], ["between"], [], []]
    assert [(r.text or "").split() for r in sorted(cut, key=lambda r: r.doc_id)] == kept


def test_piece_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(documents(spark, texts), model, decoded=True)
    assert sorted(map(tuple, encoded.collect())) == sorted(map(tuple, decode_pieces(encoded.drop("text"), model).collect()))
    for r in encoded.collect():
        assert r.ids == expected.encode(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")


def test_packing_keeps_every_token_in_gapless_sequences(spark, texts):
    from tokenizers import Tokenizer
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer, sequences, pieces = Tokenizer.from_file(file), defaultdict(list), {}
    for r in packing.pack_documents(documents(spark, texts), file, capacity=256).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.piece] = (r.start, r.length, r.ids_crc32)
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert sum(p[1] for p in parts) <= 256
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        for n, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            assert pieces.pop((i, n)) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces


def test_fill_plans_use_every_piece_once():
    draw = random.Random(1)
    for _ in range(300):
        capacity = draw.choice([5, 10, 100])
        counts = {draw.randint(1, capacity): draw.randint(1, 9) for _ in range(8)}
        used: Counter = Counter()
        for many, items in packing.fill_plan(counts, capacity):
            assert sum(length * each for length, each in items) <= capacity
            for length, each in items:
                used[length] += many * each
        assert used == Counter(counts)


def test_toxic_words_are_learned(spark):
    # Made up for the test: "vilestuff" stands for an insult.
    texts = [" ".join(words(30, i) + ["vilestuff"] * (i % 2) + words(30, i + 9_999)) for i in range(600)]
    docs = documents(spark, [*texts, None, ""])
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, steps=300)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(400, 600)]) > 0.95


def test_word_scores_equal_their_formula(spark, texts):
    texts = [t for t in texts if t is None or len(t) < 20_000]
    held_out = F.col("doc_id") % 5 == 1
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(split) if i % 5 != 1 for w in ws)
    total, norm = sum(counts.values()), np.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    found = language_model.score_documents(documents(spark, texts), held_out, ranks, steps=20).collect()
    assert len(found) == len(texts)
    for r in found:
        ws = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(np.log10(counts[w] + 0.5) - norm for w in ws))
        assert r.score < 0


def test_windows_overlap_and_score_each_token_once():
    texts = [np.arange(n) for n in (2, 31, 32, 33, 34, 57, 200)]
    _, following, counts, text = language_model._windows(texts)
    for i, t in enumerate(texts):
        assert sorted(following[text == i][counts[text == i]].tolist()) == t[1:].tolist()


def test_every_training_document_teaches_the_language_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART", 20_000)
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    # Only very long documents hold the known words; the new ones occur nowhere.
    known, new = "the harbour office opens its gates at seven ", "purple engines borrow quiet lamps from nine sailors "
    texts = [known * 1_200] * 4 + [" ".join(words(300, i)) for i in range(20)] + [known * 5, new * 5]
    scores = {r.doc_id: r.score for r in language_model.score_documents(
        documents(spark, texts), F.col("doc_id") >= 24, ranks, steps=100).collect()}
    assert scores[24] > 0.5 * scores[25]

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from beatlog.llm import spellings
from tests.llm.rows import documents


def expected_words(rows, every=97, letters=5, count=3):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    found = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % every == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= letters and n >= count}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_groups(words: dict[str, int]) -> list[tuple]:
    out, forms = {}, {}
    for w, n in words.items():
        near = [x for x in words if one_edit(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        out[w] = len(near)
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, out[w], words.get(forms[w])))
    return sorted(rows)


def test_counts_words_with_typing_errors(spark):
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("abÉé×XYZ", k=draw.randrange(1, 9))) + draw.choice(["", ",", "9", "Ω", "Ā"])
                      for _ in range(400)) for _ in range(40)]
    texts += [None, "", "1 2", "abcdef" * 3000 + " " + "abcdef" * 3000, "abcde", "abcde abcde"]
    rows = list(enumerate(texts))
    table = documents(spark, texts).repartition(3)
    for every in (97, 2):
        found = spellings.count_words(table, typo_every=every).collect()
        assert {r["word"]: r["n"] for r in found} == expected_words(rows, every) and len({r["word"] for r in found}) == len(found)


@pytest.mark.parametrize("part", [4096, 3])
def test_groups_agree_with_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "PART_WORDS", part)  # with three, blocks are dealt into parts
    draw = random.Random(part)
    words = {"".join(draw.choices("abé", k=draw.randrange(5, 8))): draw.randrange(3, 60) for _ in range(500)}
    words |= {"x" * 6000: 9, "x" * 6001: 3, "x" * 5999 + "y": 20, "straße": 5, "strasse": 50, "lonely": 4}
    chain = "abcdefghijklmnop"
    words |= {chain[:i]: 3 * 2 ** i for i in range(5, 17)}
    found = spellings.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected_groups(words)


def test_no_words_give_no_rows(spark):
    assert spellings.group_spellings(spellings.count_words(documents(spark, [None, ""]))).collect() == []
    assert spellings.group_spellings(spellings.count_words(documents(spark, []))).collect() == []


def test_checksums_go_on_from_earlier_ones():
    words = [b"", b"a", b"abc" * 40, b"xyz"]
    before = np.array([zlib.crc32(b"7:")] * 4, dtype=np.uint32)
    bounds = np.cumsum([0, *map(len, words)])
    found = spellings._checksums(before, np.frombuffer(b"".join(words), np.uint8), bounds)
    assert found.tolist() == [zlib.crc32(b"7:" + w) for w in words]

"""Small tables that the tests of this folder build."""

from __future__ import annotations


def documents(spark, texts, first: int = 0):
    """A documents table of ``texts`` with ids from ``first``; names other columns that operators use inside."""
    rows = [(first + i, t, "en", f"src{i % 3}", len(t or ""), "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, key string, slot int")

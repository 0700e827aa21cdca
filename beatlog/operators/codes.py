"""MO code dictionary parsing and code matching.

The dictionary is a text file of ``<code> <description>`` lines. Incidents
carry their MO codes as one string, and few different strings stand for many
incidents. A code set is therefore matched through an index from each code to
the distinct strings that hold it, and the strings found are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlog.functions.columns import WEAPON_WORDS, contains_any, word_tokens


def parse_code_lines(lines: DataFrame, value: str = "value", lower: bool = True) -> DataFrame:
    """Split dictionary lines at the first space into ``(code, description)``.

    code loses all surrounding white space, tabs too; lines whose code is empty (blank lines, lines starting
    with a space) are dropped. description is the rest of the line, lower-cased
    when ``lower`` (Unicode-aware), and NULL when the line has no space.
    Repeated codes are kept.
    """
    parts = F.split(F.col(value), " ", 2)
    code = F.btrim(F.get(parts, 0), F.lit(" \t\n\r\f\v"))
    rest = F.get(parts, 1)
    return (lines.select(code.alias("code"), (F.lower(rest) if lower else rest).alias("description"))
            .where(F.col("code") != ""))


def dictionary_codes(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct non-empty codes of the dictionary lines."""
    return parse_code_lines(lines, value).select("code").distinct()


def weapon_codes(lines: DataFrame, words: Sequence[str] = WEAPON_WORDS, value: str = "value") -> DataFrame:
    """Distinct codes whose lower-cased description contains any of ``words``.

    Substrings count ('begun' contains 'gun'); lines without a description
    never qualify.
    """
    parsed = parse_code_lines(lines, value)
    return parsed.where(contains_any(F.col("description"), list(words))).select("code").distinct()


def texts_with_codes(facts: DataFrame, codes: DataFrame, column: str = "mocodes", tokens=word_tokens) -> DataFrame:
    """The distinct texts of ``column``, as ``code_text``, of which a whole token equals one of ``codes.code``."""
    index = (facts.select(F.col(column).alias("code_text")).where(F.col("code_text").isNotNull()).distinct()
             .select("code_text", F.explode(tokens(F.col("code_text"))).alias("code")))
    return index.join(codes.select("code"), "code", "left_semi").select("code_text").distinct()


def with_code_match(facts: DataFrame, codes: DataFrame, column: str = "mocodes",
                    out: str = "code_match", tokens=word_tokens) -> DataFrame:
    """Add boolean ``out``: does a whole token of ``column`` equal one of ``codes.code``?

    NULL text never matches; an empty code set matches nothing. Rows without
    text stay out of the join, so they don't meet in one task.
    """
    found = texts_with_codes(facts, codes, column, tokens)
    matched = (facts.where(F.col(column).isNotNull()).join(found, F.col(column) == F.col("code_text"), "left")
               .withColumn(out, F.col("code_text").isNotNull()).drop("code_text"))
    return matched.unionByName(facts.where(F.col(column).isNull()).withColumn(out, F.lit(False)))


def code_semi_join(facts: DataFrame, codes: DataFrame, column: str = "mocodes") -> DataFrame:
    """Rows of ``facts`` with at least one whole-token code in ``codes``, each kept once."""
    found = texts_with_codes(facts, codes, column)
    return facts.where(F.col(column).isNotNull()).join(found, F.col(column) == F.col("code_text"), "left_semi")


def exploded_tokens(facts: DataFrame, column: str, keep: Sequence[str | Column], tokens) -> DataFrame:
    """One row per token of ``column`` with its 1-based ``position``; ``keep`` columns come along."""
    return facts.select(*keep, F.posexplode(tokens(F.col(column))).alias("_pos", "code")) \
        .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")

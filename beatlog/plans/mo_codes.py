"""Modus-operandi (MO) code jobs: the dictionary, code use, pairs and families.

An incident's MO codes are one string of space-separated tokens. Jobs turn
the string into an array per row and explode it; counting "rows containing a
code" first removes repeats within the row (``array_distinct``), so each row
adds at most one to a code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.functions import loose_year, mo_tokens
from beatlog.functions.columns import matches_any_token, matches_token
from beatlog.operators.codes import dictionary_codes, exploded_tokens, parse_code_lines, weapon_codes
from beatlog.operators.graph import connected_components
from beatlog.sources import incidents, mo_lines


def mo_code_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary lines as (code, lower-cased description); codes stay text."""
    return parse_code_lines(mo_lines(spark, base))


def weapon_code_set(spark: SparkSession, base: str) -> DataFrame:
    """Codes whose description mentions 'gun' or 'weapon' (also inside words), once each."""
    return weapon_codes(mo_lines(spark, base))


def incident_mo_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per MO token of each incident row: dr_no, 1-based position, code."""
    return exploded_tokens(incidents(spark, base), "mocodes", ["dr_no"], mo_tokens) \
        .select("dr_no", "position", "code")


def _row_codes(df: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct token of each incident row, with ``keep`` columns."""
    return df.select(*keep, F.explode(F.array_distinct(mo_tokens(F.col("mocodes")))).alias("code"))


def mo_code_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Rows using each MO token, and whether the dictionary lists it.

    The per-code counts are small (one row per distinct code), so the join with
    the dictionary codes is between two small sides; adaptive execution picks
    a broadcast at run time.
    """
    counts = _row_codes(incidents(spark, base)).groupBy("code").agg(F.count(F.lit(1)).alias("reports"))
    known = dictionary_codes(mo_lines(spark, base)).withColumn("in_dictionary", F.lit(True))
    return (counts.join(known, "code", "left")
            .select("code", "reports", F.coalesce(F.col("in_dictionary"), F.lit(False)).alias("in_dictionary")))


def unknown_mo_codes(spark: SparkSession, base: str) -> DataFrame:
    """Tokens the dictionary does not list: rows using them and their first report year."""
    rows = incidents(spark, base).withColumn("year", loose_year(F.col("date_rptd")))
    counts = (_row_codes(rows, "year").groupBy("code")
              .agg(F.count(F.lit(1)).alias("reports"), F.min("year").alias("first_year")))
    return counts.join(dictionary_codes(mo_lines(spark, base)), "code", "left_anti")


def _row_pairs(df: DataFrame, *keep: str) -> DataFrame:
    """Each unordered pair of distinct tokens of each row, once per row (code_a < code_b).

    The row's sorted distinct tokens are exploded twice with their positions
    and only position pairs i < j are kept: generated code, no lambdas. The
    work per row is bounded by the length of its own MO string.
    """
    codes = F.array_sort(F.array_distinct(mo_tokens(F.col("mocodes"))))
    return (df.select(*keep, codes.alias("_codes"))
            .select(*keep, "_codes", F.posexplode("_codes").alias("_i", "code_a"))
            .select(*keep, "_i", "code_a", F.posexplode("_codes").alias("_j", "code_b"))
            .where(F.col("_i") < F.col("_j"))
            .select(*keep, "code_a", "code_b"))


def mo_code_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Rows containing both codes, for every pair of different codes seen together."""
    return (_row_pairs(incidents(spark, base))
            .groupBy("code_a", "code_b")
            .agg(F.count(F.lit(1)).alias("reports")))


def top_mo_codes_per_area(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The ``top`` most used tokens of each area (ties by code text), with their place."""
    counts = (_row_codes(incidents(spark, base), "area_name")
              .groupBy("area_name", "code")
              .agg(F.count(F.lit(1)).alias("reports")))
    in_area = Window.partitionBy("area_name").orderBy(F.desc("reports"), F.asc("code"))
    return (counts.withColumn("position", F.row_number().over(in_area).cast("int"))
            .where(F.col("position") <= top))


def mo_code_components(spark: SparkSession, base: str, min_rows: int = 2) -> DataFrame:
    """Families of tokens used together: connected components of the link graph.

    Two tokens are linked when at least ``min_rows`` rows contain both. Each
    token is labelled with the smallest token (as text) of its family; a token
    without links is its own family.
    """
    rows = incidents(spark, base).select("mocodes")
    vertices = _row_codes(rows).select(F.col("code").alias("id")).distinct()
    links = (_row_pairs(rows)
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_rows))
    return (connected_components(vertices, links, vertex="id", src="code_a", dst="code_b")
            .select(F.col("id").alias("code"), "component"))


def approx_mo_heavy_hitters(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """MO tokens found in at least ``min_share`` of all rows, with their share.

    The shares are exact. Each task combines its counts before the shuffle,
    which then carries one row per (task, code); the number of all rows is a
    plain row count, which reads no columns.
    """
    rows = incidents(spark, base)
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (rows.select(F.explode(F.array_distinct(mo_tokens(F.col("mocodes")))).alias("code"))
            .groupBy("code").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.col("n") / total)
            .where(F.col("code").isNotNull() & (F.col("share") >= min_share))
            .select("code", "share"))


def unrecorded_weapons(spark: SparkSession, base: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Report numbers whose MO codes speak of a weapon although none of their rows records one, with these codes.

    ``codes`` replaces the weapon codes of the dictionary. A code counts where its
    whole text stands in the MO codes without a letter, digit or underscore next
    to it. One pattern of all codes finds the few rows to look at more closely.
    """
    if codes is None:
        codes = [r["code"] for r in weapon_code_set(spark, base).collect()]  # a dictionary made by hand
    text = F.col("mocodes")
    known = F.array(*map(F.lit, sorted(set(codes)))).cast("array<string>")
    found = F.filter(known, lambda code: matches_token(text, code))
    hits = F.when(matches_any_token(text, codes), found)
    rows = incidents(spark, base).select("dr_no", F.col("weapon_used_cd").isNotNull().alias("recorded"), F.explode_outer(hits).alias("code"))
    return (rows.groupBy("dr_no").agg(F.array_sort(F.collect_set("code")).alias("codes"), F.max("recorded").alias("recorded"))
            .where(~F.col("recorded") & (F.size("codes") > 0)).select("dr_no", "codes"))

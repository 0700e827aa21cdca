"""Column builders and operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from beatlog.functions import (
    age_band,
    distance_udf,
    is_located,
    loose_date,
    mo_tokens,
    normalise_address,
    not_null_island,
    parse_money,
    solved_flag,
    strict_timestamp,
    text_year,
    word_tokens,
)
from beatlog.operators.codes import code_semi_join, parse_code_lines, weapon_codes, with_code_match
from beatlog.operators.graph import connected_components


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_readers_never_raise(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        dates = ["03/09/2021 12:00:00 AM", "3/9/2021", "junk", "02/30/2021", "", None]
        assert one_column(spark, dates, "string", loose_date) == [
            dt.date(2021, 3, 9), dt.date(2021, 3, 9), None, None, None, None]
        assert one_column(spark, dates, "string", strict_timestamp) == [
            dt.datetime(2021, 3, 9), None, None, None, None, None]
        assert one_column(spark, ["03/09/2021 12:00:00 AM", "3/9/2021", "junk", "1/2/x3", None], "string",
                          text_year) == [2021, 2021, None, None, None]
        assert one_column(spark, ["$52,806", "1200", "---", "", " $1,000 ", None], "string", parse_money) == [
            52806.0, 1200.0, None, None, 1000.0, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_age_band_edges(spark):
    ages = [-1, 0, 17, 18, 24, 25, 64, 65, 120, None]
    assert one_column(spark, ages, "int", age_band) == [
        "Children < 18", "Children < 18", "Children < 18", "Young Adults: 18-24", "Young Adults: 18-24",
        "Adults: 25-64", "Adults: 25-64", "Elderly > 65", "Elderly > 65", "Elderly > 65"]


def test_solved_flag_counts_null_and_variants_as_solved(spark):
    assert one_column(spark, ["IC", "CC", "AA", "ic", " IC", None], "string", solved_flag) == [0, 0, 1, 1, 1, 1]


def test_tokens(spark):
    rows = ["0416  1822 ", None, "0416 0416", "", "12-34 ab_c"]
    assert one_column(spark, rows, "string", mo_tokens) == [["0416", "1822"], [], ["0416", "0416"], [], ["12-34", "ab_c"]]
    assert one_column(spark, rows, "string", word_tokens) == [["0416", "1822"], [], ["0416", "0416"], [], ["12", "34", "ab_c"]]


def test_address_normalisation(spark):
    assert one_column(spark, ["  1700    cañada  pl ", "X\tY", None], "string", normalise_address) == [
        "1700 CAÑADA PL", "X Y", None]


def test_location_predicates(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, -118.0), (None, -118.0), (None, 0.0), (None, None), (34.0, -118.0)],
                               "lat double, lon double")
    kept = [tuple(r) for r in df.where(not_null_island(F.col("lat"), F.col("lon"))).collect()]
    assert kept == [(0.0, -118.0), (None, -118.0), (None, 0.0), (None, None), (34.0, -118.0)]
    located = [tuple(r) for r in df.where(is_located(F.col("lat"), F.col("lon"))).collect()]
    assert located == [(0.0, -118.0), (34.0, -118.0)]


def test_dictionary_lines(spark):
    # made-up dictionary lines for the test
    lines = spark.createDataFrame([("0100 Two Words",), ("0200",), ("",), ("   ",), (" 0300 lead",),
                                   ("0400 Suspect showed a GUN ",), ("0500 Work had BEGUN",), ("0600 Took bolt",),
                                   ("0700 Weapon: knife",), ("0100 Revised text",)], "value string")
    parsed = [tuple(r) for r in parse_code_lines(lines).collect()]
    assert parsed == [("0100", "two words"), ("0200", None), ("0400", "suspect showed a gun "),
                      ("0500", "work had begun"), ("0600", "took bolt"), ("0700", "weapon: knife"),
                      ("0100", "revised text")]
    assert sorted(r[0] for r in weapon_codes(lines).collect()) == ["0400", "0500", "0700"]


def test_code_semi_join_whole_tokens(spark):
    facts = spark.createDataFrame([(1, "0416"), (2, "1822 0416"), (3, "0416 0416"), (4, "10416"), (5, None)],
                                  "id int, mocodes string")
    codes = spark.createDataFrame([("0416",)], "code string")
    assert sorted(r[0] for r in code_semi_join(facts, codes).collect()) == [1, 2, 3]
    assert code_semi_join(facts, codes.where(F.lit(False))).count() == 0
    marked = {r["id"]: r["code_match"] for r in with_code_match(facts, codes).collect()}
    assert marked == {1: True, 2: True, 3: True, 4: False, 5: False}
    assert not any(r["code_match"] for r in with_code_match(facts, codes.where(F.lit(False))).collect())


def test_distance_rule_runs_once_for_repeated_places(spark, scratch_dir):
    log = os.path.join(scratch_dir, "calls")

    def rule(a, b, c, d):
        with open(log, "a") as calls:
            calls.write("call\n")
        return None if a == 2.0 else a + b + c + d

    rows = [(1.0, 1.0), (1.0, 1.0), (2.0, 1.0), (None, 1.0)] * 50
    places = spark.createDataFrame(rows, "a double, b double").coalesce(1)
    found = places.select(distance_udf(rule)("a", "b", "b", "b").alias("km")).collect()
    assert [r["km"] for r in found] == [4.0, 4.0, None, None] * 50
    with open(log) as calls:
        assert len(calls.readlines()) == 2


def test_connected_components(spark):
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "id string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("d", "e"), ("f", "f")], "src string, dst string")
    got = dict(tuple(r) for r in connected_components(vertices, edges).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def test_regex_token_match_equals_array_match(spark):
    from beatlog.functions import matches_any_token
    rows = ["0416", "1822 0416", "0416 0416", "10416", None, "0416-x", "a.b 1822"]
    assert one_column(spark, rows, "string", lambda c: matches_any_token(c, ["0416"])) == [
        True, True, True, False, False, True, False]
    assert one_column(spark, rows, "string", lambda c: matches_any_token(c, [])) == [False] * 7
    words = one_column(spark, rows, "string", lambda c: F.arrays_overlap(word_tokens(c), F.array(F.lit("1822"))))
    assert one_column(spark, rows, "string", lambda c: matches_any_token(c, ["1822"])) == [bool(w) for w in words]


def test_csv_and_text_readers(spark, scratch_dir):
    import os
    from beatlog.sources import read_csv_text, read_text_lines
    path = os.path.join(scratch_dir, "codes.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("0100 one two three\n0200 x\n")
    lossy = read_csv_text(spark, path, schema="mo_code int, description string", sep=" ", header=False).collect()
    assert [tuple(r) for r in lossy] == [(100, "one"), (200, "x")]
    assert [r[0] for r in read_text_lines(spark, path).collect()] == ["0100 one two three", "0200 x"]
    headed = os.path.join(scratch_dir, "zips.csv")
    with open(headed, "w", encoding="utf-8") as f:
        f.write("zip,size\n0416,2.5\n")
    assert read_csv_text(spark, headed).collect()[0]["zip"] == "0416"
    assert read_csv_text(spark, headed, infer=True).collect()[0]["zip"] == 416


def test_drifted_headers_union_by_trimmed_name(spark):
    from pyspark.errors import AnalysisException

    from beatlog.sources import union_by_trimmed_name
    older = spark.createDataFrame([(1, 7)], "dr_no long, `AREA ` int")
    newer = spark.createDataFrame([(8, 2)], "AREA int, dr_no long")
    with pytest.raises(AnalysisException):
        older.unionByName(newer).collect()
    both = union_by_trimmed_name([older, newer])
    assert both.columns == ["dr_no", "AREA"]
    assert sorted(tuple(r) for r in both.collect()) == [(1, 7), (2, 8)]


def test_zip_join_keys_and_divisors(spark):
    from beatlog.plans.income import income_per_person_rows
    census = spark.createDataFrame([("A", 2.5), ("B", -1.0), ("C", 0.0), ("D", None), ("E", 2.0), (None, 2.0)],
                                   "zip_code string, average_household_size double")
    income = spark.createDataFrame([("A", "$50,000"), ("B", "1200"), ("C", "$1"), ("D", "$1"), ("E", " $10 "),
                                    ("E", "---"), ("F", "$5"), (None, "$5")],
                                   "zip_code string, estimated_median_income string")
    got = sorted((tuple(r) for r in income_per_person_rows(census, income).collect()),
                 key=lambda r: (r[0], r[1] is not None, r[1] or 0.0))
    assert got == [("A", 20000.0), ("B", -1200.0), ("E", None), ("E", 5.0)]


def test_shared_ranks_and_distinct_positions(spark):
    from pyspark.sql import Window

    from beatlog.plans.clearance import _rank_in_year
    rates = spark.createDataFrame([(2020, "b", 0.5), (2020, "a", 0.5), (2020, "c", 0.2)],
                                  "year int, area_name string, solved_rate double")
    ranks = {r["area_name"]: r["rank"] for r in _rank_in_year(rates, "year").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}
    ordered = Window.partitionBy("year").orderBy(F.desc("solved_rate"), F.asc("area_name"))
    positions = {r["area_name"]: r["p"] for r in rates.withColumn("p", F.row_number().over(ordered)).collect()}
    assert positions == {"a": 1, "b": 2, "c": 3}


def test_codes_lose_tabs_and_lines_of_tabs_go(spark):
    lines = spark.createDataFrame([("\t0100 Gun",), ("\t",), ("0200\t",)], "value string")
    assert [r.code for r in parse_code_lines(lines).collect()] == ["0100", "0200"]

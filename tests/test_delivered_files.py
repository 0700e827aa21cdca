"""Text files loaded by a declared schema or by their values, and weapon codes found by pattern."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from beatlog import plans
from beatlog.sources import incidents, read_csv_text
from tests.conftest import data_dir

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("at", T.TimestampNTZType()),
                       T.StructField("note", T.StringType()), T.StructField("km", T.DoubleType())])


def test_lines_that_do_not_fit_are_set_aside_unchanged(spark, scratch_dir):
    good = ["007;03/09/2021 12:05:00 AM; a\"b\\ ;1.5", r"\N;\N;\N;\N", "-1;12/31/2020 12:00:00 PM;;1.0E-4"]
    bad = ["1;3/9/2021;x;1", "1;02/30/2021 01:00:00 AM;x;1", "1;\\N;x", "1;\\N;x;y;1", " 1;\\N;x;1", "3000000000;\\N;x;1", "", "1;\\N;x;1d",
           "1;01/01/2021 13:00:00 PM;x;1", ";\\N;x;1"]
    path, side = os.path.join(scratch_dir, "in.txt"), os.path.join(scratch_dir, "side")
    with open(path, "w") as f:
        f.write("\n".join(good + bad) + "\n")
    found = plans.load_headerless_files(spark, path, SCHEMA, ";", side).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (7, dt.datetime(2021, 3, 9, 0, 5), ' a"b\\ ', 1.5), (None,) * 4, (-1, dt.datetime(2020, 12, 31, 12), "", 1e-4)], key=str)
    assert sorted(r[0] for r in spark.read.parquet(side).collect()) == sorted(bad)


def test_lines_are_parsed_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.txt")
    with open(path, "w") as f:
        f.write("1|\\N|a|2.5\nx\n")
    found = plans.load_headerless_files(spark, path, SCHEMA, rejected=os.path.join(scratch_dir, "side"))
    assert found.collect() == [(1, None, "a", 2.5)]
    assert all("in.txt" not in file for file in found.inputFiles())  # the rows come from what the first pass kept


def test_types_follow_from_all_values(spark, scratch_dir):
    columns = {"whole": (["1", "-20", ""], "bigint"), "code": (["0416", "1", ""], "string"), "number": (["1", "2.5", ""], "double"),
               "large": (["9223372036854775808", "1", ""], "string"), "day": (["2021-03-09", "", ""], "date"),
               "moment": (["2021-03-09T10:00:00.000", "", ""], "timestamp"), "padded": ([" 1", "2", ""], "string"),
               "none": (["", "", ""], "string"), "text": (['"a, ""b""\nc"', '""', ""], "string"), "no_day": (["2021-02-30", "", ""], "string")}
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as f:
        f.write("\n".join([",".join(columns), *(",".join(values[i] for values, _ in columns.values()) for i in range(3))]) + "\n")
    found = plans.ingest_undeclared_files(spark, {"t": path}, scratch_dir).collect()
    assert {r.column_name: r.type for r in found} == {c: kind for c, (_, kind) in columns.items()}
    assert {r.column_name: r.filled for r in found}["text"] == 2
    table = spark.read.parquet(f"{scratch_dir}/t.parquet")
    assert {r.text for r in table.collect()} == {'a, "b"\nc', "", None} and table.where("code = '0416'").count() == 1


@pytest.mark.parametrize("last,shared", [("plain", True), ('"two\nlines"', False)])
def test_many_tasks_ingest_a_large_file_without_line_breaks(spark, scratch_dir, last, shared):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as f:
        f.write("id,text\n" + "".join(f'{i},"a, ""{i}"""\n' for i in range(50_000)) + f"50000,{last}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = plans.ingest_undeclared_files(spark, {"t": path}, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.column_name, r.type, r.filled) for r in found] == [("id", "bigint", 50_001), ("text", "string", 50_001)]
    table = spark.read.parquet(f"{scratch_dir}/t.parquet")
    assert (len(table.inputFiles()) > 3) == shared
    assert table.where("id = 50000").first().text == last.strip('"') and table.where("id = 7").first().text == 'a, "7"'


@pytest.mark.parametrize("codes", [None, ["0416", "1822 0344", "("], []])
def test_unrecorded_weapons_equal_a_search_by_hand(spark, codes):
    base = data_dir("odd")
    used = codes if codes is not None else [r.code for r in plans.weapon_code_set(spark, base).collect()]
    found, recorded = defaultdict(set), set()
    for r in incidents(spark, base).select("dr_no", "mocodes", "weapon_used_cd").collect():
        found[r.dr_no] |= {c for c in used if re.search(rf"(?<!\w){re.escape(c)}(?!\w)", r.mocodes or "")}
        recorded |= {r.dr_no} if r.weapon_used_cd is not None else set()
    result = {r.dr_no: r.codes for r in plans.unrecorded_weapons(spark, base, codes).collect()}
    assert result == {k: sorted(v) for k, v in found.items() if v and k not in recorded}


def test_many_tasks_share_a_large_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w") as f:
        f.write("id,text\n" + "".join(f'{i},"a, {i}"\n' for i in range(100_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        shared = read_csv_text(spark, path, line_breaks=False)
        assert shared.rdd.getNumPartitions() > 5
        assert shared.distinct().count() == 100_000 and shared.where("text = concat('a, ', id)").count() == 100_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

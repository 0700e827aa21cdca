"""Jobs that write files: save modes, single files, headers, tuple lines, reruns."""

from __future__ import annotations

import glob
import os

import pytest

from beatlog import plans
from beatlog.functions import age_band_label
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _parts(folder: str, suffix: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, f"part-*{suffix}")))


def test_csv_sink_writes_one_headed_file_and_refuses_existing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "bands")
    rows = plans.assault_age_bands(spark, data_dir("sf0.001"), out=out).collect()
    files = _parts(out, ".csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        assert f.readline().strip() == "crm_cd_desc,age_group,count"
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    with pytest.raises(Exception):
        plans.assault_age_bands(spark, data_dir("sf0.001"), out=out)


def test_csv_sink_overwrite_replaces(spark, scratch_dir):
    out = os.path.join(scratch_dir, "rank")
    plans.clearance_rank(spark, data_dir("sf0.001"), out=out)
    rows = plans.clearance_rank(spark, data_dir("sf0.01"), out=out).collect()
    assert len(_parts(out, ".csv")) == 1
    assert rows == sorted(rows, key=lambda r: (r["year"] is not None, r["year"], r["rank"], r["area_name"]))


def test_sql_and_dataframe_rankings_agree(spark):
    base = data_dir("odd")
    assert_same_rows(plans.clearance_rank_sql(spark, base).collect(), plans.clearance_rank(spark, base).collect())


def test_tuple_text_lines(spark, scratch_dir):
    out = os.path.join(scratch_dir, "totals")
    rows = plans.assault_age_totals(spark, data_dir("sf0.001"), out=out).collect()
    files = _parts(out, ".txt")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = [line.rstrip("\n") for line in f]
    assert lines == [f"('{r['age_group']}', {r['count']})" for r in rows]


def test_udf_rule_equals_native_bands(spark):
    base = data_dir("odd")
    assert_same_rows(plans.assault_age_bands_udf(spark, base).collect(), plans.assault_age_bands(spark, base).collect())


def test_udf_rule_is_pluggable(spark):
    rows = plans.assault_age_bands_udf(spark, data_dir("sf0.001"),
                                       rule=lambda age: "known" if age is not None else "unknown").collect()
    assert {r["age_group"] for r in rows} <= {"known", "unknown"}
    assert age_band_label(None) == "Elderly > 65"


def test_distance_rule_is_pluggable(spark):
    base = data_dir("sf0.001")
    native = plans.incident_station_pairs(spark, base).collect()
    custom = plans.station_distance_udf(spark, base).collect()
    assert_same_rows(custom, native)
    flat = plans.station_distance_udf(spark, base, rule=lambda a, b, c, d: abs(a - c) + abs(b - d)).collect()
    assert len(flat) == len(native)


def test_ingest_rerun_yields_same_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "catalog")
    first = sorted(tuple(r) for r in plans.ingest_catalog(spark, data_dir("odd"), out=out).collect())
    second = sorted(tuple(r) for r in plans.ingest_catalog(spark, data_dir("odd"), out=out).collect())
    assert first == second
    codes = spark.read.parquet(os.path.join(out, "mo_code_lines"))
    assert codes.columns == ["code", "description"]
    assert codes.where("code LIKE '0%'").count() > 0


def test_clean_parse_quarantines_unreadable_dates(spark, scratch_dir):
    base = data_dir("odd")
    out, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    clean = plans.incident_clean_parse(spark, base, out=out, quarantine=quarantine).count()
    held = spark.read.parquet(quarantine).count()
    assert clean + held == plans.crime_union_eras(spark, base).count()


def test_exact_dedup_laws(spark, scratch_dir):
    base = data_dir("odd")
    dedup = plans.crime_exact_dedup(spark, base, out=os.path.join(scratch_dir, "dedup"))
    assert dedup.count() == dedup.distinct().count()
    source = plans.crime_union_eras(spark, base).drop("era")
    assert source.subtract(dedup).count() == 0
    assert dedup.count() == source.distinct().count()

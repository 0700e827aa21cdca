"""Jobs whose answer is an estimate or an iteration, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from beatlog import plans
from tests.compare import duck
from tests.conftest import data_dir

INCIDENTS = "(SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reports_within_five_percent(spark, folder):
    base = data_dir(folder)
    got = {(r["year"], r["area_name"]): (r["distinct_reports"], r["reports"])
           for r in plans.approx_distinct_reports(spark, base).collect()}
    exact = duck(base).execute(f"""
        SELECT year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')) AS y, area_name,
               count(DISTINCT dr_no), count(*) FROM {INCIDENTS} GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for y, area, distinct, rows in exact:
        estimate, reports = got[(y, area)]
        assert reports == rows
        assert abs(estimate - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_quartiles_within_rank_tolerance(spark, folder):
    base = data_dir(folder)
    ages = {}
    for area, age in duck(base).execute(f"SELECT area_name, vict_age FROM {INCIDENTS} WHERE vict_age > 0").fetchall():
        ages.setdefault(area, []).append(age)
    rows = plans.approx_victim_age_quantiles(spark, base).collect()
    assert {r["area_name"] for r in rows} == set(ages)
    for r in rows:
        values = sorted(ages[r["area_name"]])
        n = len(values)
        assert r["known_ages"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * n)
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offence_age_quartiles_within_rank_tolerance(spark, folder):
    base = data_dir(folder)
    ages, rows_per_code = {}, {}
    for code, age in duck(base).execute(f"SELECT crm_cd, vict_age FROM {INCIDENTS}").fetchall():
        rows_per_code[code] = rows_per_code.get(code, 0) + 1
        if age is not None and age > 0:
            ages.setdefault(code, []).append(age)
    rows = plans.victim_age_by_offence(spark, base).collect()
    assert {r["crm_cd"] for r in rows} == set(rows_per_code)
    for r in rows:
        values = sorted(ages.get(r["crm_cd"], []))
        n = len(values)
        assert r["known_ages"] == n
        assert r["unknown_share"] == pytest.approx((rows_per_code[r["crm_cd"]] - n) / rows_per_code[r["crm_cd"]])
        if n == 0:
            assert (r["p25"], r["p50"], r["p75"]) == (None, None, None)
            continue
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * n)
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_cover_every_frequent_code(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    total = con.execute(f"SELECT count(*) FROM {INCIDENTS}").fetchone()[0]
    shares = {code: n / total for code, n in con.execute(f"""
        SELECT code, count(*) FROM (
          SELECT unnest(list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\\s+'),
                                                  lambda x: x <> ''))) AS code FROM {INCIDENTS})
        GROUP BY code""").fetchall()}
    got = {r["code"]: r["share"] for r in plans.approx_mo_heavy_hitters(spark, base).collect()}
    assert {c for c, s in shares.items() if s >= 0.01} <= set(got)
    for code, share in got.items():
        assert shares[code] >= 0.009
        assert abs(share - shares[code]) <= 0.001


def test_sample_is_reproducible_and_close(spark):
    base = data_dir("sf0.01")
    first = sorted(tuple(r) for r in plans.sampled_area_counts(spark, base, seed=7).collect())
    second = sorted(tuple(r) for r in plans.sampled_area_counts(spark, base, seed=7).collect())
    assert first == second
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(tuple(r) for r in plans.sampled_area_counts(spark, base, seed=7).collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    true = dict(duck(base).execute(f"SELECT area_name, count(*) FROM {INCIDENTS} GROUP BY 1").fetchall())
    for area, sampled, estimate in first:
        assert estimate == 100 * sampled
        assert abs(estimate - true[area]) <= 4 * math.sqrt(99 * true[area])


def _kmeans_brute_force(points: np.ndarray, ids: list, centres: np.ndarray, rounds: int = 20):
    before = None
    counts = np.zeros(len(ids), dtype=int)
    for _ in range(rounds):
        d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d2.argmin(axis=1)  # first (smallest id) on ties
        counts = np.bincount(assign, minlength=len(ids))
        moved = centres.copy()
        for k in range(len(ids)):
            if counts[k]:
                moved[k] = points[assign == k].mean(axis=0)
        centres = moved
        if before is not None and (assign == before).all():
            break
        before = assign
    return centres, counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kmeans_matches_brute_force(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    points = np.array(con.execute(f"""SELECT lat, lon FROM {INCIDENTS}
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)""").fetchall(), dtype=float)
    seeds = con.execute("SELECT fid, y, x FROM police_stations WHERE x IS NOT NULL AND y IS NOT NULL ORDER BY fid").fetchall()
    ids = [s[0] for s in seeds]
    centres, counts = _kmeans_brute_force(points, ids, np.array([[s[1], s[2]] for s in seeds]))
    got = {r["fid"]: r for r in plans.hotspot_kmeans(spark, base).collect()}
    assert set(got) == set(ids)
    for k, fid in enumerate(ids):
        assert got[fid]["points"] == counts[k]
        assert got[fid]["center_lat"] == pytest.approx(centres[k][0], abs=1e-9)
        assert got[fid]["center_lon"] == pytest.approx(centres[k][1], abs=1e-9)

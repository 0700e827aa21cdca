"""Searches by place against brute force, and the forecast against last year's counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlog import plans
from beatlog.functions import loose_date
from beatlog.operators.nearest import with_nearest_sites
from beatlog.sources import incidents, read_table
from tests.conftest import data_dir


def km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 12742 * np.arcsin(np.sqrt(np.minimum(a, 1)))


@pytest.mark.parametrize("count,k", [(2, 3), (21, 1), (50_000, 3)])
def test_nearest_sites_equal_brute_force_at_every_size(spark, count, k):
    draw = np.random.default_rng(count)
    lat, lon = 34 + draw.normal(0, 0.2, count).round(3), -118 + draw.normal(0, 0.2, count).round(3)
    lat[-1], lon[-1] = lat[0], lon[0]  # two sites share a position
    sites = spark.createDataFrame([(i, float(y), float(x)) for i, (y, x) in enumerate(zip(lat, lon))],
                                  "id long, site_lat double, site_lon double")
    places = [(34 + float(a), -118 + float(b)) for a, b in draw.normal(0, 0.3, (60, 2))]
    places += [(float(lat[0]), float(lon[0])), (0.0, -118.0), (-89.9, 179.9), (34.0, None)]
    points = spark.createDataFrame(places, "lat double, lon double")
    found = with_nearest_sites(points, sites, k, key="id", sides=(1.0, 1 / 8, 1 / 64)).collect()
    assert len(found) == len(places)
    for row in found:
        if row.lon is None:
            assert row.nearest is None
            continue
        distances = km(row.lat, row.lon, lat, lon)
        assert [n.km for n in row.nearest] == pytest.approx(np.sort(distances)[:k].tolist(), abs=1e-5)
        assert [distances[n.key] for n in row.nearest] == pytest.approx([n.km for n in row.nearest], abs=1e-5)
        assert [(n.km, n.key) for n in row.nearest] == sorted((n.km, n.key) for n in row.nearest)


def test_forecast_beats_the_counts_of_a_year_earlier(spark):
    base = data_dir("sf0.1")
    true = Counter()
    for area, day, n in (incidents(spark, base).select("area", F.trunc(loose_date(F.col("date_rptd")), "month").alias("month"))
                         .groupBy("area", "month").count().collect()):
        true[area, day] += n
    found = plans.monthly_report_forecast(spark, base).collect()
    months = defaultdict(set)
    for r in found:
        months[r.area].add(r.month)
    assert all(len(m) == 12 and min(m) == dt.date(2024, 7, 1) and max(m) == dt.date(2025, 6, 1) for m in months.values())
    ours = sum(abs(r.expected_reports - true[r.area, r.month]) for r in found)
    naive = sum(abs(true[r.area, r.month.replace(year=r.month.year - 1)] - true[r.area, r.month]) for r in found)
    assert ours < naive

"""Addresses over the years, months of offences, hours of stations: against plain Python over the rows with odd values."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from beatlog import plans
from beatlog.operators import nearest
from beatlog.sources import incidents, stations
from beatlog.sources.files import read_csv_text, write_csv
from tests.conftest import data_dir


def day(text: str | None) -> date | None:
    found = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", (text or "").split(" ")[0])
    try:
        return date(int(found[3]), int(found[1]), int(found[2])) if found else None
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(spark, base):
    return incidents(spark, base).collect()


def test_offence_seasonality(spark, base, rows):
    counts = Counter((r.part_1_2, day(r.date_occ).month) for r in rows if day(r.date_occ))
    total = Counter()
    for (part, _), n in counts.items():
        total[part] += n
    found = plans.offence_seasonality(spark, base).collect()
    assert {(r.part_1_2, r.month): r.reports for r in found} == counts
    assert all(r.share == pytest.approx(r.reports / total[r.part_1_2]) for r in found)


def test_station_hourly_load(spark, base, rows):
    sites = [s for s in stations(spark, base).collect() if s.x is not None and s.y is not None]

    def km(r, s):
        a, b, c, d = map(math.radians, (r.lat, r.lon, s.y, s.x))
        return 2 * 6371.0 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    best = {}
    for r in rows:
        if r.lat is not None and r.lon is not None and (r.lat or r.lon):
            pick = min((round(km(r, s), 9), s.division, r.time_occ) for s in sites)
            best[r.dr_no] = min(best.get(r.dr_no, pick), pick)
    groups = defaultdict(list)
    for distance, division, time in best.values():
        groups[division, None if time is None else time // 100].append(distance)
    found = plans.station_hourly_load(spark, base).collect()
    assert {(r.division, r.hour): r.reports for r in found} == {k: len(v) for k, v in groups.items()}
    assert all(r.mean_km == pytest.approx(sum(groups[r.division, r.hour]) / r.reports) for r in found)


def test_of_two_stations_for_one_area_the_smaller_name_counts(spark):
    points = spark.createDataFrame([(1, 34.0, -118.0), (2, 34.0, -118.0)], "area int, lat double, lon double")
    sites = spark.createDataFrame([("B", 34.0, -118.1, 1), ("A", 34.3, -118.0, 1), ("A", 34.3, -118.0, 1)],
                                  "division string, site_lat double, site_lon double, prec int")

    both = nearest.with_nearest_and_matching_site(points, sites, "area", "prec")
    found = both.select("area", "nearest.key", "matching.km").orderBy("area").collect()
    assert found[0][1] == "B" and found[0][2] > 30 and found[1][2] is None


def test_csv_keeps_empty_text_and_null_apart(spark, scratch_dir):
    table = spark.createDataFrame([("a", ""), ("", "b"), ("c", None), (None, "d")], "x string, y string")
    write_csv(table, f"{scratch_dir}/t")
    assert set(map(tuple, read_csv_text(spark, f"{scratch_dir}/t").collect())) == set(map(tuple, table.collect()))

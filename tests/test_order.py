"""Jobs whose rows come back in a stated order."""

from __future__ import annotations

from beatlog import plans
from tests.conftest import data_dir


def test_victims_oldest_first_order(spark):
    ages = [r["vict_age"] for r in plans.victims_oldest_first(spark, data_dir("odd")).select("vict_age").collect()]
    known = [a for a in ages if a is not None]
    assert known == sorted(known, reverse=True)
    assert ages[len(known):] == [None] * (len(ages) - len(known))


def test_income_sorted_by_zip_text(spark):
    zips = [r["zip"] for r in plans.income_per_person_sorted(spark, data_dir("odd")).collect()]
    assert zips == sorted(zips)


def test_ordinal_positions_are_ordered(spark):
    rows = plans.clearance_ordinal(spark, data_dir("odd")).collect()
    keys = [(r["year"] is not None, r["year"], r["position"]) for r in rows]
    assert keys == sorted(keys)


def test_busiest_station_first(spark):
    counts = [r["incident_count"] for r in plans.weapon_nearest_station(spark, data_dir("odd")).collect()]
    assert counts == sorted(counts, reverse=True)

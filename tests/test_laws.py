"""Laws that tie jobs to each other and to the input, and parsers against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatlog import plans
from beatlog.functions import loose_date, mo_tokens, normalise_address, parse_money
from tests.compare import duck
from tests.conftest import data_dir

INCIDENTS = "(SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)"


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_band_counts_agree_across_jobs(spark, odd):
    totals = {r["age_group"]: r["count"] for r in plans.assault_age_totals(spark, odd).collect()}
    by_text, by_year, by_area = Counter(), Counter(), Counter()
    for r in plans.assault_age_bands(spark, odd).collect():
        by_text[r["age_group"]] += r["count"]
    for r in plans.assault_age_bands_by_year(spark, odd).collect():
        by_year[r["age_group"]] += r["count"]
    for r in plans.assault_victims_by_area_band(spark, odd).collect():
        by_area[r["age_group"]] += r["count"]
    assert totals == dict(by_text) == dict(by_year) == dict(by_area)
    kept = duck(odd).execute(f"SELECT count(*) FROM {INCIDENTS} WHERE crm_cd_desc LIKE '%AGGRAVATED ASSAULT%'").fetchone()[0]
    assert sum(totals.values()) == kept


def test_counts_add_up_to_rows(spark, odd):
    rows = duck(odd).execute(f"SELECT count(*) FROM {INCIDENTS}").fetchone()[0]
    year_counts = plans.area_year_counts(spark, odd).collect()
    assert sum(r["reports"] for r in year_counts) == rows
    assert all(r["incidents"] <= r["reports"] for r in year_counts)
    assert sum(r["reports"] for r in plans.status_mix_by_area_year(spark, odd).collect()) == rows
    assert sum(r["reports"] for r in plans.hour_of_day_profile(spark, odd).collect()) == rows
    shares = [r["share"] for r in plans.victim_demographics(spark, odd).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_rates_are_shares(spark, odd):
    for job in (plans.clearance_by_offence_class, plans.offence_counts, plans.weapon_type_counts, plans.age_band_clearance):
        assert all(0.0 <= r["solved_rate"] <= 1.0 for r in job(spark, odd).collect())


def test_station_counts_add_up_to_report_numbers(spark, odd):
    stations = plans.weapon_nearest_station(spark, odd).collect()
    numbers = {r["dr_no"] for r in plans.weapon_incidents(spark, odd).collect()
               if r["lat"] is not None and r["lon"] is not None}
    assert sum(r["incident_count"] for r in stations) == len(numbers)
    nearest = plans.nearest_station_all(spark, odd).collect()
    bands = plans.station_distance_bands(spark, odd).collect()
    assert sum(r["incidents"] for r in bands) == len(nearest)


def test_top3_is_the_top_of_the_ranking(spark, odd):
    ranking = {(r["year"], r["area_name"]): r["rank"] for r in plans.clearance_rank(spark, odd).collect()}
    top = {(r["year"], r["area_name"]): r["rank"] for r in plans.clearance_rank_top3(spark, odd).collect()}
    assert top == {k: v for k, v in ranking.items() if v <= 3}


def _python_money(text):
    if text is None:
        return None
    try:
        return float(text.replace("$", "").replace(",", "").strip(" "))
    except ValueError:
        return None


def _python_date(text):
    match = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text.split(" ")[0]) if text is not None else None
    if not match:
        return None
    try:
        return dt.date(int(match.group(3)), int(match.group(1)), int(match.group(2)))
    except ValueError:
        return None


money_text = st.one_of(st.none(), st.from_regex(r"\A ?\$?[0-9]{1,3}(,[0-9]{3}){0,2} ?\Z"),
                       st.sampled_from(["---", "", "n/a", "$", ","]))
date_text = st.one_of(st.none(), st.builds(lambda m, d, y, t: f"{m}/{d}/{y}{t}",
                                           st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2026),
                                           st.sampled_from(["", " 12:00:00 AM"])))
code_text = st.one_of(st.none(), st.lists(st.from_regex(r"\A[0-9]{4}\Z"), max_size=6).map(lambda cs: "  ".join(cs) + " "))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(money_text, date_text, code_text), min_size=50, max_size=80))
def test_parsers_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "money string, day string, codes string")
    got = df.select(parse_money(df["money"]), loose_date(df["day"]), mo_tokens(df["codes"])).collect()
    for (money, day, codes), (g_money, g_day, g_codes) in zip(rows, got):
        assert g_money == _python_money(money)
        assert g_day == _python_date(day)
        assert g_codes == ([] if codes is None else codes.split())


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \tabcñÁ1", max_size=12)), min_size=30, max_size=60))
def test_address_normalisation_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalise_address(df["t"])).collect()]
    assert got == [None if t is None else " ".join(t.split()).upper() for t in texts]

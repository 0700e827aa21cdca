"""Physical plans: native jobs stay in the JVM, station jobs pair nothing, filters reach the scan."""

from __future__ import annotations

import pytest

from beatlog import plans
from beatlog.plans.clearance import clearance_ranking
from beatlog.plans.stations import weapon_station_load
from beatlog.plans.victims import assault_band_counts
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_rule_jobs_use_arrow_batches(spark):
    text = plan_text(plans.station_distance_udf(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark):
    bands = plan_text(assault_band_counts(spark, data_dir("sf0.001")))
    assert "StringContains(crm_cd_desc,AGGRAVATED ASSAULT)" in bands
    assert "ReadSchema: struct<crm_cd_desc:string,vict_age:int>" in bands
    ranking = plan_text(clearance_ranking(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<date_rptd:string,area_name:string,status:string>" in ranking
    weapons = plan_text(weapon_station_load(spark, data_dir("sf0.001")))
    assert "IsNotNull(lat)" in weapons and "EvalPython" not in weapons

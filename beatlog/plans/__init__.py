"""Jobs: one function per question, each callable as ``job(spark, base)``.

``base`` is the folder holding the source tables as ``<name>.parquet``. A job
returns a lazy DataFrame, except where writing files is part of the job; then
it writes them and returns the stored rows.

Where a job's result can be stated in SQL, ``<job>.sql`` beside the code does
so for DuckDB over views named after the source tables; ``job_sql(name)``
returns that text.
"""

from __future__ import annotations

from beatlog._statements import statement, statement_names
from beatlog.plans.clearance import (
    CLEARANCE_RANK_SPARK_SQL,
    area_volume_rank_by_year,
    clearance_by_offence_class,
    clearance_ordinal,
    clearance_rank,
    clearance_rank_sql,
    clearance_rank_top3,
    clearance_trend,
    offence_counts,
    premise_weapon_mix,
    status_mix_by_area_year,
    weapon_type_counts,
    yearly_area_rate_lists,
)
from beatlog.plans.delivered_files import ingest_undeclared_files, load_headerless_files
from beatlog.plans.extracts import (
    amended_status_reports,
    crime_exact_dedup,
    crime_union_eras,
    duplicate_reports,
    incident_clean_parse,
    ingest_catalog,
    ingest_raw_files,
)
from beatlog.plans.income import (
    income_per_person,
    income_per_person_csv,
    income_per_person_sorted,
    income_quintiles,
    zip_income_conflicts,
    zip_key_coverage,
)
from beatlog.plans.mo_codes import (
    approx_mo_heavy_hitters,
    incident_mo_tokens,
    mo_code_components,
    mo_code_dictionary,
    mo_code_frequency,
    mo_code_pairs,
    top_mo_codes_per_area,
    unknown_mo_codes,
    unrecorded_weapons,
    weapon_code_set,
)
from beatlog.plans.models import clearance_classifier, offence_from_mo_codes
from beatlog.plans.profiles import (
    approx_distinct_reports,
    area_month_rolling_counts,
    area_year_counts,
    hour_of_day_profile,
    monthly_report_forecast,
    multi_offence_counts,
    offence_seasonality,
    premise_counts_by_area,
    report_delay_profile,
    sampled_area_counts,
    weekday_profile,
    weekly_report_spikes,
)
from beatlog.plans.stations import (
    area_station_proximity,
    hotspot_kmeans,
    incident_station_pairs,
    nearest_station_all,
    station_catchment_overlap,
    station_distance_bands,
    station_distance_udf,
    station_hourly_load,
    station_weapon_load_by_year,
    weapon_incidents,
    weapon_nearest_station,
    weapon_share_by_area,
    weapon_station_load,
)
from beatlog.plans.updates import apply_status_updates, solve_time_by_offence, status_history, unsolved_backlog
from beatlog.plans.victims import (
    age_band_clearance,
    approx_victim_age_quantiles,
    assault_age_bands,
    assault_age_bands_by_year,
    assault_age_bands_udf,
    assault_age_totals,
    assault_victims_by_area_band,
    victim_age_by_offence,
    victim_age_stats_by_area,
    victim_demographics,
    victims_oldest_first,
)


def job_sql(name: str) -> str:
    """The DuckDB statement of job ``name``'s result."""
    return statement(__package__, name)


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return statement_names(__package__)

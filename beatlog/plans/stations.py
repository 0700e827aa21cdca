"""Weapon incidents and police stations: code matching, distances, nearest stations.

Weapon codes come from the MO dictionary (descriptions mentioning a gun or a
weapon). A row carries a weapon code when a whole token of its MO string
equals one. Each incident meets the few stations that can be nearest to it
through a join on map cells; the per-report minimum and the per-station totals
are combined inside tasks before they shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.functions import (
    distance_udf,
    haversine_km,
    haversine_py,
    is_located,
    loose_date,
    loose_year,
    not_null_island,
    safe_ratio,
    solved_flag,
)
from beatlog.operators.codes import code_semi_join, weapon_codes, with_code_match
from beatlog.operators.kmeans import seeded_kmeans
from beatlog.operators.nearest import (
    nearest_by,
    nearest_per_key,
    site_pairs,
    usable_sites,
    with_nearest_and_matching_site,
)
from beatlog.plans._sinks import csv_round_trip
from beatlog.sources import incidents, mo_lines, stations

# Distance bands from the nearest station: (upper bound in km, exclusive; label).
DISTANCE_BANDS = ((1.0, "<1 km"), (2.0, "1-2 km"), (5.0, "2-5 km"))
FAR_BAND = ">=5 km"


def weapon_rows(spark: SparkSession, base: str) -> DataFrame:
    """Incident rows with at least one weapon MO code, not placed at exactly (0, 0)."""
    rows = incidents(spark, base).where(not_null_island(F.col("lat"), F.col("lon")))
    return code_semi_join(rows, weapon_codes(mo_lines(spark, base)))


def weapon_incidents(spark: SparkSession, base: str) -> DataFrame:
    """``(dr_no, lat, lon)`` of every weapon incident row; one zero or a NULL coordinate stays."""
    return weapon_rows(spark, base).select("dr_no", "lat", "lon")


def _located_weapon_points(spark: SparkSession, base: str) -> DataFrame:
    return weapon_rows(spark, base).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def incident_station_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every located weapon incident row paired with every usable station, with the km between."""
    points = _located_weapon_points(spark, base).select("dr_no", "lat", "lon")
    return (site_pairs(points, usable_sites(stations(spark, base)))
            .select("dr_no", "lat", "lon", "division", "km"))


def station_distance_udf(spark: SparkSession, base: str,
                         rule: Callable[[float, float, float, float], float] = haversine_py) -> DataFrame:
    """``incident_station_pairs`` with km from a user function of (lat, lon, station lat, station lon).

    The function runs in an Arrow-batched pandas UDF; the default is the
    haversine distance, giving the same km as ``incident_station_pairs``.
    """
    points = _located_weapon_points(spark, base).select("dr_no", "lat", "lon")
    return (site_pairs(points, usable_sites(stations(spark, base)), distance=distance_udf(rule))
            .select("dr_no", "lat", "lon", "division", "km"))


def _nearest_per_report(spark: SparkSession, base: str) -> DataFrame:
    points = incidents(spark, base).where(is_located(F.col("lat"), F.col("lon"))).select("dr_no", "lat", "lon")
    return nearest_by(points, usable_sites(stations(spark, base)), ["dr_no"])


def nearest_station_all(spark: SparkSession, base: str) -> DataFrame:
    """For every report number with a located row: its nearest station and the km.

    The nearest (row, station) pair over all located rows of the number wins;
    equal distances go to the smaller division.
    """
    return _nearest_per_report(spark, base)


def _weapon_nearest_per_report(spark: SparkSession, base: str) -> DataFrame:
    points = (_located_weapon_points(spark, base)
              .where(is_located(F.col("lat"), F.col("lon")))
              .select("dr_no", "lat", "lon"))
    return nearest_by(points, usable_sites(stations(spark, base)), ["dr_no"])


def weapon_station_load(spark: SparkSession, base: str) -> DataFrame:
    """Per station: mean km and number of weapon report numbers it is nearest to, busiest first."""
    return (_weapon_nearest_per_report(spark, base)
            .groupBy("division")
            .agg(F.avg("km").alias("average_crime_distance"),
                 F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.desc("incident_count"), "division"))


def weapon_nearest_station(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``weapon_station_load`` stored as one new CSV file (fails if ``out`` exists)."""
    return csv_round_trip(spark, weapon_station_load(spark, base), "weapon_nearest_station", out,
                          order=[F.desc("incident_count"), F.col("division")])


def _nearest_pick(spark: SparkSession, base: str, points: DataFrame, *then: str) -> DataFrame:
    """Per report number, ``pick``: the smallest (km, division, ``then``) of its located rows."""
    near = nearest_by(points, usable_sites(stations(spark, base)), ["dr_no", *then])
    return nearest_per_key(near.select("dr_no", F.struct("km", "division", *then).alias("pick")), "dr_no", "pick")


def station_weapon_load_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Weapon report numbers per nearest station and occurrence year, with mean km.

    Each number takes its nearest (row, station) pair; equal distances go to
    the smaller division, then to the earlier occurrence, whose year is used.
    """
    points = (_located_weapon_points(spark, base)
              .where(is_located(F.col("lat"), F.col("lon")))
              .select("dr_no", "lat", "lon", loose_date(F.col("date_occ")).alias("occ_date"), "time_occ"))
    best = _nearest_pick(spark, base, points, "occ_date", "time_occ")
    return (best.groupBy(F.col("pick.division").alias("division"), F.year("pick.occ_date").alias("occ_year"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg("pick.km").alias("mean_km")))


def station_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    """Located report numbers per nearest station and hour of occurrence, with mean km.

    Each number takes its nearest (row, station) pair; equal distances go to
    the smaller division, then to the smaller ``time_occ``, which gives the hour.
    """
    points = incidents(spark, base).where(is_located(F.col("lat"), F.col("lon"))).select("dr_no", "lat", "lon", "time_occ")
    best = _nearest_pick(spark, base, points, "time_occ")
    return (best.groupBy(F.col("pick.division").alias("division"), F.floor(F.col("pick.time_occ") / 100).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"), F.avg("pick.km").alias("mean_km")))


def station_distance_bands(spark: SparkSession, base: str) -> DataFrame:
    """Report numbers per nearest station and distance band (<1, 1-2, 2-5, >=5 km)."""
    nearest = _nearest_per_report(spark, base)
    band = None
    for upper, label in DISTANCE_BANDS:
        band = (F.when(F.col("km") < upper, F.lit(label)) if band is None
                else band.when(F.col("km") < upper, F.lit(label)))
    band = band.otherwise(F.lit(FAR_BAND))
    return nearest.groupBy("division", band.alias("band")).agg(F.count(F.lit(1)).alias("incidents"))


def area_station_proximity(spark: SparkSession, base: str) -> DataFrame:
    """Per area: located reports, their mean km to the area's own station, and how often it is nearest.

    The own station is the one whose ``prec`` equals the row's area. It counts
    as nearest when no other station is strictly closer.
    """
    points = incidents(spark, base).where(is_located(F.col("lat"), F.col("lon"))).select("area", "lat", "lon")
    sites = usable_sites(stations(spark, base), extra=("prec",))
    own_km = F.col("matching.km")
    return (with_nearest_and_matching_site(points, sites, "area", "prec").groupBy("area")
            .agg(F.count(F.lit(1)).alias("located_reports"), F.avg(own_km).alias("own_station_km"),
                 F.count_if(own_km <= F.col("nearest.km")).alias("own_is_nearest")))


def station_catchment_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per station and report year: its area's located reports, and how many lie nearer another station.

    A station serves the area equal to its ``prec``. A located report of that
    area lies nearer another station when some station is strictly closer
    than the own one. Stations without coordinates have no rows.
    """
    points = (incidents(spark, base).where(is_located(F.col("lat"), F.col("lon")))
              .select("area", loose_year(F.col("date_rptd")).alias("year"), "lat", "lon"))
    sites = usable_sites(stations(spark, base), extra=("prec",))
    own_km = F.col("matching.km")
    counts = (with_nearest_and_matching_site(points, sites, "area", "prec").groupBy("area", "year")
              .agg(F.count(own_km).alias("reports"), F.count_if(own_km > F.col("nearest.km")).alias("nearer_other"))
              .where(F.col("reports") > 0))
    served = sites.select(F.col("prec").alias("area"), "division").where(F.col("area").isNotNull())
    return (counts.join(served, "area")
            .select("division", "year", "reports", "nearer_other",
                    safe_ratio(F.col("nearer_other"), F.col("reports")).alias("nearer_other_share")))


def weapon_share_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per area: reports, reports with a weapon code, their share and their solved share."""
    marked = with_code_match(incidents(spark, base), weapon_codes(mo_lines(spark, base)), out="weapon")
    weapon = F.col("weapon")
    solved = solved_flag(F.col("status")) == 1
    return (marked.groupBy("area_name")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(weapon).alias("weapon_reports"),
                 F.count_if(weapon & solved).alias("_weapon_solved"))
            .select("area_name", "reports", "weapon_reports",
                    safe_ratio(F.col("weapon_reports"), F.col("reports")).alias("weapon_share"),
                    safe_ratio(F.col("_weapon_solved"), F.col("weapon_reports")).alias("weapon_solved_rate")))


def hotspot_kmeans(spark: SparkSession, base: str, max_rounds: int = 20) -> DataFrame:
    """Incident hotspots: k-means of located report positions, seeded at the stations.

    One centre per station with coordinates, identified by ``fid``; distances
    are squared differences in degrees.
    """
    points = incidents(spark, base).where(is_located(F.col("lat"), F.col("lon"))).select("lat", "lon")
    seeds = (stations(spark, base).where(F.col("x").isNotNull() & F.col("y").isNotNull())
             .select("fid", F.col("y").alias("lat"), F.col("x").alias("lon")))
    return seeded_kmeans(spark, points, seeds, id_col="fid", max_rounds=max_rounds)

"""Readers of the incident extracts and the lookup tables.

Every table lives as ``<base>/<name>.parquet``; ``base`` is any Spark path
(local, HDFS, object store). Readers are lazy: they only resolve the schema,
so Catalyst can prune columns and push filters into each scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The two incident extracts, oldest first; their position gives the era (1, 2).
INCIDENT_TABLES = ("crimes_2010s", "crimes_2020s")

# The 28 columns of an incident extract, in file order.
INCIDENT_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name",
    "rpt_dist_no", "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age",
    "vict_sex", "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd",
    "weapon_desc", "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3",
    "crm_cd_4", "location", "cross_street", "lat", "lon",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove surrounding white space from every column name.

    Extracts of different years disagree on header padding (``"AREA "`` vs
    ``"AREA"``); trimming first lets a by-name union line them up.
    """
    return df.toDF(*[c.strip() for c in df.columns])


def union_by_trimmed_name(frames: list[DataFrame]) -> DataFrame:
    """Append tables by trimmed column name, keeping duplicates.

    A column missing from one side is an error, as in ``unionByName``.
    """
    return reduce(lambda a, b: a.unionByName(b), [strip_column_names(f) for f in frames])


def incidents(spark: SparkSession, base: str, era: bool = False) -> DataFrame:
    """All rows of both incident extracts, repeats kept.

    With ``era=True`` an ``era`` column tells the source: 1 for the 2010s
    extract, 2 for the 2020s extract. The union is a plain append; it adds no
    shuffle, and each side keeps its own column pruning and filter pushdown.
    """
    frames = []
    for position, name in enumerate(INCIDENT_TABLES, start=1):
        frame = strip_column_names(read_table(spark, base, name))
        if era:
            frame = frame.withColumn("era", F.lit(position))
        frames.append(frame)
    return reduce(lambda a, b: a.unionByName(b), frames)


def stations(spark: SparkSession, base: str) -> DataFrame:
    """Police stations: ``fid, division, location, prec, x (lon), y (lat)``."""
    return strip_column_names(read_table(spark, base, "police_stations"))


def mo_lines(spark: SparkSession, base: str) -> DataFrame:
    """The MO code dictionary as raw text lines (``value``)."""
    return read_table(spark, base, "mo_code_lines")


def zip_census(spark: SparkSession, base: str) -> DataFrame:
    """Population by ZIP code, one row per ``zip_code``."""
    return strip_column_names(read_table(spark, base, "zip_census"))


def zip_income(spark: SparkSession, base: str) -> DataFrame:
    """Median household income text by ZIP code and community."""
    return strip_column_names(read_table(spark, base, "zip_income"))

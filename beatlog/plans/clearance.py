"""Case-clearance jobs: solved shares per area and year, rankings, trends and mixes.

A report is solved unless its status is exactly ``IC`` or ``CC``. Rates are
computed with one partial/final aggregation on the group keys; rankings then
run as windows over the aggregated rows only (a year holds a few dozen areas),
never over raw incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.functions import loose_year, safe_ratio, solved_flag, strict_year, text_year
from beatlog.plans._sinks import csv_round_trip, tuple_text
from beatlog.sources import incidents

# The yearly clearance ranking as Spark SQL over a view of the incidents
# ({view}); the year is read strictly from the export pattern.
CLEARANCE_RANK_SPARK_SQL = """
SELECT year, area_name, solved_rate,
       CAST(RANK() OVER (PARTITION BY year ORDER BY solved_rate DESC) AS INT) AS rank
FROM (
  SELECT year(try_to_timestamp(date_rptd, 'MM/dd/yyyy hh:mm:ss a')) AS year,
         area_name,
         CAST(SUM(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) AS DOUBLE) / COUNT(*) AS solved_rate
  FROM {view}
  GROUP BY 1, 2
)
ORDER BY year, rank
"""


def solved_rates(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Per group: ``reports`` (rows), ``solved`` (rows not IC/CC) and ``solved_rate`` in 0..1."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum(solved_flag(F.col("status"))).cast("long").alias("solved"))
            .withColumn("solved_rate", safe_ratio(F.col("solved"), F.col("reports"))))


def yearly_area_rates(spark: SparkSession, base: str, year: Column | None = None) -> DataFrame:
    """``(year, area_name, reports, solved, solved_rate)``; year strictly read by default."""
    year = strict_year(F.col("date_rptd")) if year is None else year
    return solved_rates(incidents(spark, base), year.alias("year"), F.col("area_name"))


def _rank_in_year(rates: DataFrame, *partition: str) -> DataFrame:
    by_rate = Window.partitionBy(*partition).orderBy(F.desc("solved_rate"))
    return rates.withColumn("rank", F.rank().over(by_rate).cast("int"))


def clearance_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every area of each report year ranked by solved share; ties share a rank."""
    rates = yearly_area_rates(spark, base)
    return (_rank_in_year(rates, "year")
            .select("year", "area_name", "solved_rate", "rank")
            .orderBy("year", "rank", "area_name"))


def clearance_rank(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The yearly clearance ranking stored as one CSV file, replacing ``out``."""
    return csv_round_trip(spark, clearance_ranking(spark, base), "clearance_rank", out, mode="overwrite",
                          order=[F.col("year"), F.col("rank"), F.col("area_name")])


def clearance_rank_sql(spark: SparkSession, base: str, out: str | None = None,
                       view: str = "incidents") -> DataFrame:
    """The yearly clearance ranking as one SQL statement over the view ``view``.

    The incidents are registered as a temporary view; the result is stored as
    one CSV file, replacing ``out``.
    """
    incidents(spark, base).createOrReplaceTempView(view)
    result = spark.sql(CLEARANCE_RANK_SPARK_SQL.format(view=view))
    return csv_round_trip(spark, result, "clearance_rank_sql", out, mode="overwrite",
                          order=[F.col("year"), F.col("rank"), F.col("area_name")])


def clearance_ordinal(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Areas numbered 1..n per report year by solved share, ties by area name; stored as tuple lines.

    The year is the digits after the second ``/`` of the report date, so
    unpadded date-only text still has a year.
    """
    rates = yearly_area_rates(spark, base, year=text_year(F.col("date_rptd")))
    by_rate = Window.partitionBy("year").orderBy(F.desc("solved_rate"), F.asc("area_name"))
    result = (rates.withColumn("position", F.row_number().over(by_rate).cast("int"))
              .select("year", "area_name", "solved_rate", "position")
              .orderBy("year", "position"))
    return tuple_text(spark, result, "clearance_ordinal", out)


def clearance_rank_top3(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The ``top`` best-clearing areas of each year; ties at the cut are all kept."""
    rates = yearly_area_rates(spark, base)
    return (_rank_in_year(rates, "year")
            .where(F.col("rank") <= top)
            .select("year", "area_name", "solved_rate", "rank"))


def clearance_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each area's solved share per report year and its change from the previous calendar year.

    ``rate_change`` is NULL when the area has no rows in the year before; the
    range frame looks exactly one year back, so gaps are not bridged.
    """
    rates = yearly_area_rates(spark, base, year=loose_year(F.col("date_rptd")))
    year_before = Window.partitionBy("area_name").orderBy("year").rangeBetween(-1, -1)
    previous = F.first("solved_rate").over(year_before)
    return rates.select("area_name", "year", "solved_rate",
                        F.when(F.col("year").isNotNull(), F.col("solved_rate") - previous).alias("rate_change"))


def clearance_by_offence_class(spark: SparkSession, base: str) -> DataFrame:
    """Areas ranked by solved share per report year, separately per offence class (part_1_2)."""
    rates = solved_rates(incidents(spark, base), strict_year(F.col("date_rptd")).alias("year"),
                         F.col("part_1_2"), F.col("area_name"))
    return (_rank_in_year(rates, "year", "part_1_2")
            .select("year", "part_1_2", "area_name", "reports", "solved_rate", "rank"))


def yearly_area_rate_lists(spark: SparkSession, base: str) -> DataFrame:
    """One row per report year: all its areas as (area_name, solved_rate), best share first.

    Each list holds one entry per area of the year, so it is bounded by the
    number of areas, not by the number of incidents.
    """
    rates = yearly_area_rates(spark, base)
    keyed = F.struct((-F.col("solved_rate")).alias("k"), F.col("area_name"), F.col("solved_rate"))
    ordered = F.sort_array(F.collect_list(keyed))
    return (rates.groupBy("year")
            .agg(F.transform(ordered, lambda e: F.struct(e["area_name"].alias("area_name"),
                                                         e["solved_rate"].alias("solved_rate"))).alias("areas")))


def status_mix_by_area_year(spark: SparkSession, base: str) -> DataFrame:
    """Reports per (report year, area, exact status text); NULL status is its own group."""
    return (incidents(spark, base)
            .groupBy(loose_year(F.col("date_rptd")).alias("year"), "area", "status")
            .agg(F.count(F.lit(1)).alias("reports")))


def offence_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reports and solved share per (offence code, exact offence text)."""
    return (solved_rates(incidents(spark, base), "crm_cd", "crm_cd_desc")
            .select("crm_cd", "crm_cd_desc", "reports", "solved_rate"))


def weapon_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reports and solved share per recorded weapon (code and exact text)."""
    rows = incidents(spark, base).where(F.col("weapon_used_cd").isNotNull())
    return (solved_rates(rows, "weapon_used_cd", "weapon_desc")
            .select("weapon_used_cd", "weapon_desc", "reports", "solved_rate"))


def premise_weapon_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per premises type and recorded weapon: reports, solved share, and share of the premises' weapon reports.

    Rows without a recorded weapon are left out. The share window runs over
    the aggregated (premises, weapon) rows of one premises type, a few dozen
    weapons at most.
    """
    rows = incidents(spark, base).where(F.col("weapon_used_cd").isNotNull())
    counts = solved_rates(rows, "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc")
    premises = Window.partitionBy("premis_cd", "premis_desc")
    return counts.select("premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "reports", "solved_rate",
                         safe_ratio(F.col("reports"), F.sum("reports").over(premises)).alias("premise_share"))


def area_volume_rank_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Areas ranked by report count within each (strictly read) report year, with their share."""
    counts = (incidents(spark, base)
              .groupBy(strict_year(F.col("date_rptd")).alias("year"), "area_name")
              .agg(F.count(F.lit(1)).alias("reports")))
    in_year = Window.partitionBy("year")
    return (counts
            .withColumn("rank", F.rank().over(in_year.orderBy(F.desc("reports"))).cast("int"))
            .withColumn("share", safe_ratio(F.col("reports"), F.sum("reports").over(in_year))))

"""Victim jobs: aggravated-assault victims by age band, victim age and demographics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.functions import (
    AGGRAVATED_ASSAULT,
    age_band,
    age_band_label,
    label_udf,
    loose_year,
    safe_ratio,
    solved_flag,
)
from beatlog.plans._sinks import csv_round_trip, tuple_text
from beatlog.sources import incidents


def assault_rows(spark: SparkSession, base: str) -> DataFrame:
    """Incident rows whose offence text contains ``AGGRAVATED ASSAULT`` (case-sensitive)."""
    return incidents(spark, base).where(F.col("crm_cd_desc").contains(AGGRAVATED_ASSAULT))


def assault_band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Aggravated-assault victims per offence text and age band, largest first."""
    return (assault_rows(spark, base)
            .groupBy("crm_cd_desc", age_band(F.col("vict_age")).alias("age_group"))
            .count()
            .orderBy(F.desc("count"), "crm_cd_desc", "age_group"))


def assault_age_bands(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Victims per offence text and age band, largest first, stored as one new CSV file.

    Fails if ``out`` already exists. Returns the stored rows.
    """
    result = assault_band_counts(spark, base)
    return csv_round_trip(spark, result, "assault_age_bands", out,
                          order=[F.desc("count"), F.col("crm_cd_desc"), F.col("age_group")])


def assault_age_bands_udf(spark: SparkSession, base: str,
                          rule: Callable[[int | None], str | None] = age_band_label,
                          out: str | None = None) -> DataFrame:
    """``assault_age_bands`` with the band given by a user rule (int or None -> label).

    The rule runs in an Arrow-batched pandas UDF, once per offence text and age
    instead of once per victim; with the default rule the rows equal those of
    ``assault_age_bands``.
    """
    ages = assault_rows(spark, base).groupBy("crm_cd_desc", "vict_age").count()
    result = (ages.groupBy("crm_cd_desc", label_udf(rule)(F.col("vict_age")).alias("age_group"))
              .agg(F.sum("count").alias("count"))
              .orderBy(F.desc("count"), "crm_cd_desc", "age_group"))
    return csv_round_trip(spark, result, "assault_age_bands_udf", out,
                          order=[F.desc("count"), F.col("crm_cd_desc"), F.col("age_group")])


def assault_age_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The four age bands ordered by aggravated-assault victims, stored as tuple lines."""
    result = (assault_rows(spark, base)
              .groupBy(age_band(F.col("vict_age")).alias("age_group"))
              .count()
              .orderBy(F.desc("count"), "age_group"))
    return tuple_text(spark, result, "assault_age_totals", out)


def assault_age_bands_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Aggravated-assault victims per report year (date part of the text) and age band."""
    return (assault_rows(spark, base)
            .groupBy(loose_year(F.col("date_rptd")).alias("year"),
                     age_band(F.col("vict_age")).alias("age_group"))
            .count())


def assault_victims_by_area_band(spark: SparkSession, base: str) -> DataFrame:
    """Aggravated-assault victims per area name and age band."""
    return (assault_rows(spark, base)
            .groupBy("area_name", age_band(F.col("vict_age")).alias("age_group"))
            .count())


def age_band_clearance(spark: SparkSession, base: str) -> DataFrame:
    """Solved share of all reports per victim age band."""
    return (incidents(spark, base)
            .groupBy(age_band(F.col("vict_age")).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("reports"), F.sum(solved_flag(F.col("status"))).cast("long").alias("solved"))
            .withColumn("solved_rate", safe_ratio(F.col("solved"), F.col("reports"))))


def victim_age_stats_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Known (positive) and unknown victim ages per area, with mean and exact median.

    The median is ``percentile(age, 0.5)``: exact, interpolating between the
    two middle ages; it aggregates per area without a global sort.
    """
    known = F.when(F.col("vict_age") > 0, F.col("vict_age"))
    return (incidents(spark, base)
            .groupBy("area_name")
            .agg(F.count(known).alias("known_ages"),
                 F.count_if(known.isNull()).alias("unknown_ages"),
                 F.avg(known).alias("mean_age"),
                 F.percentile(known, F.lit(0.5)).alias("median_age")))


def victim_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Reports per (victim sex, victim descent), with each pair's share of all rows."""
    counts = incidents(spark, base).groupBy("vict_sex", "vict_descent").agg(F.count(F.lit(1)).alias("reports"))
    # The total is a scalar subquery over the per-pair counts; adaptive
    # execution reuses the counts' shuffle for it.
    total = counts.agg(F.sum("reports")).scalar()
    return counts.withColumn("share", safe_ratio(F.col("reports"), total))


def victims_oldest_first(spark: SparkSession, base: str) -> DataFrame:
    """All incident rows, oldest victim first; NULL ages last (a distributed range sort).

    Ages take about a hundred values and one of them (0, no person victim)
    covers a large share of rows, so the range partitioner also sorts by a
    hash of the whole row: rows of one age spread over many partitions
    instead of landing in one task. Order among equal ages is left open.
    """
    rows = incidents(spark, base)
    spread = F.xxhash64(*[F.col(c) for c in rows.columns])
    return rows.orderBy(F.col("vict_age").desc_nulls_last(), spread)


def approx_victim_age_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of positive victim ages per area.

    ``percentile_approx`` keeps a bounded sketch per area and merges partial
    sketches across tasks; relative rank error is about 1 / ``accuracy``.
    """
    known = F.when(F.col("vict_age") > 0, F.col("vict_age"))
    q = F.percentile_approx(known, [0.25, 0.5, 0.75], accuracy)
    return (incidents(spark, base)
            .where(F.col("vict_age") > 0)
            .groupBy("area_name")
            .agg(F.count(F.lit(1)).alias("known_ages"), q.alias("_q"))
            .select("area_name", "known_ages",
                    F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"),
                    F.col("_q")[2].cast("int").alias("p75")))


def victim_age_by_offence(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per offence code: known (positive) ages, the share of rows without one, and approximate quartiles.

    Quartiles come from ``percentile_approx`` sketches merged across tasks;
    codes whose rows carry no known age have NULL quartiles.
    """
    known = F.when(F.col("vict_age") > 0, F.col("vict_age"))
    q = F.percentile_approx(known, [0.25, 0.5, 0.75], accuracy)
    return (incidents(spark, base)
            .groupBy("crm_cd")
            .agg(F.count(known).alias("known_ages"), F.count(F.lit(1)).alias("_rows"), q.alias("_q"))
            .select("crm_cd", "known_ages",
                    safe_ratio(F.col("_rows") - F.col("known_ages"), F.col("_rows")).alias("unknown_share"),
                    F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"),
                    F.col("_q")[2].cast("int").alias("p75")))

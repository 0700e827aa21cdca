"""Volume and time profiles of the incident extracts.

All jobs here are single-pass aggregations: each task pre-aggregates its rows
(partial aggregation) before the shuffle on the group key, so a hot key such
as the busiest area costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.functions import loose_date, loose_year
from beatlog.sources import incidents, read_table
from beatlog.sources.tables import INCIDENT_TABLES, union_by_trimmed_name


def area_year_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reports and distinct report numbers per occurrence year, area number and area name.

    The distinct count is exact; Spark plans it as a two-level aggregation
    (deduplicate (group, dr_no) map-side, then count), never one task per group.
    """
    return (incidents(spark, base)
            .groupBy(loose_year(F.col("date_occ")).alias("occ_year"), "area", "area_name")
            .agg(F.count(F.lit(1)).alias("reports"), F.countDistinct("dr_no").alias("incidents")))


def area_month_rolling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly report counts per area and the total of that month and the 11 before it.

    The trailing window is a range frame over a month number, so months
    without reports count as zero without being materialised; it runs over the
    aggregated (area, month) rows only.
    """
    month = F.trunc(loose_date(F.col("date_occ")), "month")
    counts = (incidents(spark, base)
              .groupBy("area", month.alias("month"))
              .agg(F.count(F.lit(1)).alias("reports")))
    month_no = F.year("month") * 12 + F.month("month")
    trailing = Window.partitionBy("area").orderBy(month_no).rangeBetween(-11, 0)
    return counts.withColumn("reports_12m",
                             F.when(F.col("month").isNotNull(), F.sum("reports").over(trailing)))


def hour_of_day_profile(spark: SparkSession, base: str) -> DataFrame:
    """Reports per hour of occurrence (HHMM // 100) and offence class."""
    hour = F.floor(F.col("time_occ") / 100).cast("int")
    return (incidents(spark, base)
            .groupBy(hour.alias("hour"), "part_1_2")
            .agg(F.count(F.lit(1)).alias("reports")))


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Reports per ISO weekday of occurrence (1 = Monday .. 7 = Sunday) and offence class."""
    weekday = (F.weekday(loose_date(F.col("date_occ"))) + 1).cast("int")
    return (incidents(spark, base)
            .groupBy(weekday.alias("weekday"), "part_1_2")
            .agg(F.count(F.lit(1)).alias("reports")))


def report_delay_profile(spark: SparkSession, base: str, late_after_days: int = 30) -> DataFrame:
    """Days from occurrence to report per area: mean, largest and count of late reports."""
    delay = F.datediff(loose_date(F.col("date_rptd")), loose_date(F.col("date_occ")))
    return (incidents(spark, base)
            .select("area_name", delay.alias("delay"))
            .groupBy("area_name")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg("delay").alias("mean_delay_days"),
                 F.max("delay").cast("int").alias("max_delay_days"),
                 F.count_if(F.col("delay") > late_after_days).alias("late_reports")))


def premise_counts_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Premises types ranked by reports within each area; NULL premises form a group."""
    counts = (incidents(spark, base)
              .groupBy("area_name", "premis_cd", "premis_desc")
              .agg(F.count(F.lit(1)).alias("reports")))
    in_area = Window.partitionBy("area_name").orderBy(F.desc("reports"))
    return counts.withColumn("rank", F.rank().over(in_area).cast("int"))


def multi_offence_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per primary offence code: reports, reports with further codes, further codes listed."""
    further = [F.col(c) for c in ("crm_cd_2", "crm_cd_3", "crm_cd_4")]
    listed = sum((c.isNotNull().cast("int") for c in further), F.lit(0))
    return (incidents(spark, base)
            .groupBy("crm_cd")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(listed > 0).alias("with_secondary"),
                 F.sum(listed).cast("long").alias("secondary_codes")))


def approx_distinct_reports(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct report numbers per report year and area name, plus exact row counts.

    HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size register set
    per group and merges partial sketches, so memory does not grow with the
    number of distinct ids; ``rsd`` is the relative standard deviation.
    """
    return (incidents(spark, base)
            .groupBy(loose_year(F.col("date_rptd")).alias("year"), "area_name")
            .agg(F.approx_count_distinct("dr_no", rsd).alias("distinct_reports"),
                 F.count(F.lit(1)).alias("reports")))


def offence_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Reports per offence class and calendar month of occurrence, with the month's share of the class."""
    monthly = (incidents(spark, base)
               .groupBy("part_1_2", F.month(loose_date(F.col("date_occ"))).alias("month"))
               .agg(F.count(F.lit(1)).alias("reports"))
               .where(F.col("month").isNotNull()))
    share = F.col("reports") / F.sum("reports").over(Window.partitionBy("part_1_2"))
    return monthly.withColumn("share", share)


def sampled_area_counts(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Report counts per area estimated from a Bernoulli sample of rows.

    Each row is kept independently with probability ``fraction``, decided by a
    hash of the seed and the row's place in its file. So the same seed over the
    same files gives the same sample, however Spark splits them. The estimate
    scales the sampled count by ``1 / fraction``.
    """
    scale = round(1 / fraction)
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    rows = union_by_trimmed_name([
        read_table(spark, base, name).select("*", F.xxhash64(F.lit(seed), F.lit(name), *place).alias("_draw"))
        for name in INCIDENT_TABLES])
    return (rows.where(F.pmod("_draw", F.lit(1 << 53)) < F.lit(fraction * (1 << 53)))
            .groupBy("area_name")
            .agg(F.count(F.lit(1)).alias("sampled"))
            .withColumn("estimated_reports", (F.col("sampled") * scale).cast("long")))


def weekly_report_spikes(spark: SparkSession, base: str, least: int = 3, weeks: int = 52) -> DataFrame:
    """Weeks in which an area had unusually many reports of an offence.

    ``usual`` is the mean of the ``weeks`` weeks before, weeks without rows
    counting 0. A week is returned with at least ``least`` reports that exceed
    ``usual`` by more than three times its square root, the spread of random
    counts. The first ``weeks`` weeks of the data have no full past and are left out.
    """
    week = F.floor(F.datediff(loose_date(F.col("date_rptd")), F.lit("1970-01-05").cast("date")) / 7)
    counts = (incidents(spark, base).groupBy("area", "crm_cd", week.alias("n"))
              .agg(F.count(F.lit(1)).alias("reports")).where(F.col("n").isNotNull()))
    before = Window.partitionBy("area", "crm_cd").orderBy("n").rangeBetween(-weeks, -1)
    usual = F.col("usual")
    return (counts.withColumn("usual", F.coalesce(F.sum("reports").over(before), F.lit(0)) / weeks)
            .where(F.col("n") >= counts.agg(F.min("n")).scalar() + weeks)
            .where((F.col("reports") >= least) & (F.col("reports") > usual + 3 * F.sqrt(usual)))
            .select("area", "crm_cd", F.date_add(F.lit("1970-01-05").cast("date"), (F.col("n") * 7).cast("int")).alias("week"),
                    "reports", "usual"))


def monthly_report_forecast(spark: SparkSession, base: str, last_day: str = "2024-06-30", years: int = 3) -> DataFrame:
    """Expected reports per area for each of the twelve months after ``last_day``, the end of a month.

    An area's reports of the last twelve months are spread over the calendar
    months as all areas' reports of the last ``years`` years were. Single
    months of one area vary by chance; these two sums hardly do. Later rows
    are not read into the forecast.
    """
    last = F.lit(last_day).cast("date")
    age = F.floor(F.months_between(F.trunc(last, "month"), F.trunc("day", "month"))).cast("int")
    counts = (incidents(spark, base).select("area", loose_date(F.col("date_rptd")).alias("day")).where(F.col("day") <= last)
              .groupBy("area", age.alias("age")).agg(F.count(F.lit(1)).alias("reports")))
    level = counts.groupBy("area").agg(F.coalesce(F.sum(F.when(F.col("age") < 12, F.col("reports"))), F.lit(0)).alias("level"))
    ahead = (12 - F.col("age") % 12).alias("ahead")
    recent = counts.where(F.col("age") < 12 * years)
    season = recent.groupBy(ahead).agg(F.sum("reports").alias("season"))
    total = recent.agg(F.sum("reports")).scalar()
    months = level.select("area", "level", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("ahead"))
    return (months.join(season, "ahead", "left")
            .select("area", F.add_months(F.trunc(last, "month"), F.col("ahead")).alias("month"),
                    F.coalesce(F.col("level") * F.col("season") / total, F.lit(0.0)).alias("expected_reports")))

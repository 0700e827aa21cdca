"""ZIP-code income jobs: income per person, key coverage, conflicts and quintiles.

Census and income tables are lookup tables with one (census) or a few
(income) rows per ZIP code, so their join is small and adaptive execution
broadcasts it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.functions import parse_money, safe_ratio
from beatlog.operators.ranking import equal_count_group, with_global_position
from beatlog.plans._sinks import csv_round_trip, tuple_text
from beatlog.sources import read_csv_text, run_folder, zip_census, zip_income
from beatlog.sources.files import write_csv


def income_per_person_rows(census: DataFrame, income: DataFrame) -> DataFrame:
    """``(zip, income_per_person)`` for each matching census row and income row.

    Inner join on the exact ZIP text; pairs with a NULL or zero household size
    are dropped (negative sizes stay). Unreadable income text gives NULL and
    the row stays. A ZIP on two income rows gives two rows.
    """
    size = F.col("average_household_size").try_cast("double")
    return (census.select("zip_code", size.alias("size"))
            .join(income.select("zip_code", "estimated_median_income"), "zip_code")
            .where(F.col("size").isNotNull() & (F.col("size") != 0))
            .select(F.col("zip_code").alias("zip"),
                    safe_ratio(parse_money(F.col("estimated_median_income")), F.col("size")).alias("income_per_person")))


def income_per_person(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Income per person per ZIP from the Parquet tables, stored as one new CSV file."""
    result = income_per_person_rows(zip_census(spark, base), zip_income(spark, base))
    return csv_round_trip(spark, result, "income_per_person", out)


def income_per_person_csv(spark: SparkSession, base: str, out: str | None = None,
                          text_copies: str | None = None) -> DataFrame:
    """Income per person computed from comma-separated text copies of the two tables.

    The census and income tables are written as headed CSV files under
    ``text_copies`` and read back with every column as text; the household
    size is then read as a number from its text. The result is stored as one
    new CSV file and equals ``income_per_person`` row for row.
    """
    copies = text_copies or run_folder(spark, "income_text_copies")
    write_csv(zip_census(spark, base), f"{copies}/zip_census")
    write_csv(zip_income(spark, base), f"{copies}/zip_income")
    census = read_csv_text(spark, f"{copies}/zip_census")
    income = read_csv_text(spark, f"{copies}/zip_income")
    return csv_round_trip(spark, income_per_person_rows(census, income), "income_per_person_csv", out)


def income_per_person_sorted(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Income per person ordered by ZIP as text, stored as tuple lines."""
    result = income_per_person_rows(zip_census(spark, base), zip_income(spark, base)).orderBy("zip")
    return tuple_text(spark, result, "income_per_person_sorted", out)


def income_quintiles(spark: SparkSession, base: str, groups: int = 5) -> DataFrame:
    """ZIP-level income per person cut into ``groups`` equal-count groups, lowest first.

    Group sizes differ by at most one, larger groups first (as ``ntile``).
    Positions come from a range-partitioned global order, so no single task
    has to hold every value.
    """
    values = (income_per_person_rows(zip_census(spark, base), zip_income(spark, base))
              .where(F.col("income_per_person").isNotNull()))
    placed = with_global_position(values, ["income_per_person"])
    total = placed.agg(F.count(F.lit(1))).scalar()
    return (placed.withColumn("quintile", equal_count_group("position", total, groups))
            .groupBy("quintile")
            .agg(F.count(F.lit(1)).alias("zips"),
                 F.min("income_per_person").alias("min_value"),
                 F.max("income_per_person").alias("max_value")))


def zip_income_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """ZIP codes on more than one income row: rows, distinct incomes, smallest and largest."""
    income = parse_money(F.col("estimated_median_income"))
    return (zip_income(spark, base)
            .groupBy("zip_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(income).alias("distinct_incomes"),
                 F.min(income).alias("min_income"),
                 F.max(income).alias("max_income"))
            .where(F.col("rows") > 1))


def zip_key_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every ZIP in either table: in census?, number of income rows, and whether both have it."""
    census = zip_census(spark, base).select("zip_code").distinct().withColumn("in_census", F.lit(True))
    income = zip_income(spark, base).groupBy("zip_code").agg(F.count(F.lit(1)).alias("income_rows"))
    joined = census.join(income, "zip_code", "full_outer")
    in_census = F.coalesce(F.col("in_census"), F.lit(False))
    rows = F.coalesce(F.col("income_rows"), F.lit(0)).cast("long")
    return joined.select("zip_code", in_census.alias("in_census"), rows.alias("income_rows"),
                         (in_census & (rows > 0)).alias("joined"))

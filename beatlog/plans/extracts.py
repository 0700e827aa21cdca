"""Jobs over the raw extracts themselves: ingest, union, deduplication, cleaning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.functions import loose_date, loose_year, occurred_at, solved_flag
from beatlog.operators.codes import parse_code_lines
from beatlog.sources import (
    INCIDENT_COLUMNS,
    incidents,
    read_csv_text,
    read_table,
    read_text_lines,
    run_folder,
    strip_column_names,
    write_parquet,
)

# The six raw sources converted by the ingest job, in catalog order.
CATALOG = ("crimes_2010s", "crimes_2020s", "police_stations", "mo_code_lines", "zip_census", "zip_income")


def _catalog_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    raw = read_table(spark, base, name)
    if name == "mo_code_lines":
        return parse_code_lines(raw, lower=False)
    return strip_column_names(raw)


# Columns of the raw text files that are not text.
RAW_TYPES = {
    "int": ("time_occ", "area", "rpt_dist_no", "part_1_2", "crm_cd", "vict_age", "premis_cd", "weapon_used_cd",
            "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "prec"),
    "bigint": ("dr_no", "fid", "total_population", "total_males", "total_females", "total_households"),
    "double": ("lat", "lon", "x", "y", "median_age", "average_household_size"),
}


def _raw_table(spark: SparkSession, path: str) -> DataFrame:
    """One delivered file: lines of a ``.txt`` file, or the typed columns of a ``.csv`` file with a header."""
    if path.endswith(".txt"):
        return parse_code_lines(read_text_lines(spark, path), lower=False)
    if not path.endswith(".csv"):
        raise ValueError(f"neither .csv nor .txt: {path}")
    text = read_csv_text(spark, path, line_breaks=False)
    text = text.toDF(*[c.strip().lower().replace(" ", "_") for c in text.columns])
    types = {c: kind for kind, columns in RAW_TYPES.items() for c in columns}
    return text.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in text.columns])


def ingest_raw_files(spark: SparkSession, files: dict[str, str], out: str | None = None) -> DataFrame:
    """Convert delivered text files to Parquet tables ``<out>/<source>.parquet``, and return the incident rows.

    ``files`` maps each source of ``CATALOG`` to its path, whose extension
    chooses the reader. Headers become column names: trimmed, lower-cased, with
    underscores for spaces. Codes and ZIP codes stay text. Earlier output is
    replaced. The rows of both extracts come back with their ``era``. Quoted
    values can't hold line breaks, so that many tasks share a large file.
    """
    target = (out or run_folder(spark, "ingest_raw_files")).rstrip("/")
    with ThreadPoolExecutor(max_workers=len(CATALOG)) as pool:  # small files are converted beside the large ones
        list(pool.map(lambda name: write_parquet(_raw_table(spark, files[name]), f"{target}/{name}.parquet"), CATALOG))
    return incidents(spark, target, era=True)


def ingest_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each raw source as a Parquet table ``<out>/<source>`` and report the rows written.

    Tables are copied row for row with column names trimmed; the MO dictionary
    becomes ``(code, description)`` with codes kept as text (leading zeros)
    and descriptions as written. Each write replaces earlier output, so a
    rerun yields the same tables. The report counts the written tables.
    """
    target = out or run_folder(spark, "ingest_catalog")
    paths = {name: f"{target.rstrip('/')}/{name}" for name in CATALOG}

    def convert(name: str) -> None:
        write_parquet(_catalog_table(spark, base, name), paths[name])

    # The six writes are independent Spark jobs; submitting them together lets
    # the small lookup tables run alongside the large extracts.
    with ThreadPoolExecutor(max_workers=len(CATALOG)) as pool:
        list(pool.map(convert, CATALOG))
    reports = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows_written"))
               .select(F.lit(name).alias("source"), "rows_written") for name in CATALOG]
    return reduce(lambda a, b: a.unionByName(b), reports)


def crime_union_eras(spark: SparkSession, base: str) -> DataFrame:
    """Both extracts as one table, matched by trimmed column name, with ``era`` 1 or 2."""
    return incidents(spark, base, era=True)


def crime_exact_dedup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Both extracts with exact re-deliveries removed, stored as a Parquet table.

    Rows equal in all 28 columns (NULLs equal) collapse to one; amended
    versions stay. Each task drops its own repeats before the shuffle, so a
    row delivered many times costs one shuffled row per task.
    """
    path = out or run_folder(spark, "crime_exact_dedup")
    write_parquet(incidents(spark, base).dropDuplicates(), path)
    return spark.read.parquet(path)


def duplicate_reports(spark: SparkSession, base: str) -> DataFrame:
    """Report numbers on more than one row: copies, distinct versions and their statuses.

    Repeated numbers are found with a cheap count per ``dr_no`` first; only
    their rows go through the all-column comparison.
    """
    rows = incidents(spark, base)
    repeated = rows.groupBy("dr_no").count().where(F.col("count") > 1).select("dr_no")
    versions = (rows.join(repeated, "dr_no", "left_semi")
                .groupBy(*INCIDENT_COLUMNS)
                .agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("dr_no")
            .agg(F.sum("_copies").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.array_sort(F.collect_set("status")).alias("statuses")))


def amended_status_reports(spark: SparkSession, base: str) -> DataFrame:
    """Report numbers delivered in versions with different statuses, per report year and area name.

    A report number is amended when its rows carry more than one distinct
    status (NULL counts as a value); it flips when its versions include both
    an open status (IC, CC) and a solved one. The year is the earliest report
    year (date part of the text) of its rows and the area the smallest area
    name, so each number is counted once. The per-number step combines
    map-side, so a number delivered many times costs one row per task.
    """
    per_number = (incidents(spark, base)
                  .groupBy("dr_no")
                  .agg((F.countDistinct("status") + F.max(F.col("status").isNull().cast("int"))).alias("_statuses"),
                       F.min(solved_flag(F.col("status"))).alias("_any_open"),
                       F.max(solved_flag(F.col("status"))).alias("_any_solved"),
                       F.min(loose_year(F.col("date_rptd"))).alias("year"),
                       F.min("area_name").alias("area_name"))
                  .where(F.col("_statuses") > 1))
    return (per_number.groupBy("year", "area_name")
            .agg(F.count(F.lit(1)).alias("amended_reports"),
                 F.count_if((F.col("_any_open") == 0) & (F.col("_any_solved") == 1)).alias("open_and_solved")))


def cleaned_incidents(flagged: DataFrame) -> DataFrame:
    """Typed, cleaned rows from ``incidents(era=True)`` rows whose dates can be read."""
    lat, lon = F.col("lat"), F.col("lon")
    no_position = lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
    return flagged.select(
        "dr_no", "era",
        loose_date(F.col("date_rptd")).alias("reported_on"),
        occurred_at(F.col("date_occ"), F.col("time_occ")).alias("occurred_at"),
        "area", "crm_cd",
        F.upper(F.trim(F.col("status"))).alias("status"),
        F.when(F.col("vict_age") > 0, F.col("vict_age")).alias("vict_age"),
        F.when(~no_position, lat).alias("lat"),
        F.when(~no_position, lon).alias("lon"),
    )


def incident_clean_parse(spark: SparkSession, base: str, out: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Clean both extracts into typed rows; rows with unreadable dates go to quarantine.

    Cleaned rows are written as a Parquet table at ``out``; rows whose report
    or occurrence date cannot be read are written unchanged (with their
    ``era``) to ``quarantine``. Returns the cleaned table.
    """
    rows = incidents(spark, base, era=True)
    readable = loose_date(F.col("date_rptd")).isNotNull() & loose_date(F.col("date_occ")).isNotNull()
    clean_path = out or run_folder(spark, "incident_clean")
    quarantine_path = quarantine or run_folder(spark, "incident_quarantine")
    write_parquet(cleaned_incidents(rows.where(readable)), clean_path)
    write_parquet(rows.where(~readable), quarantine_path)
    return spark.read.parquet(clean_path)

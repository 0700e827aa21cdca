"""Structured Streaming jobs over incident rows arriving as appended files.

Each job reads both incident extracts as file streams (new Parquet files
appended to each source are picked up), keeps its progress and state in a
checkpoint folder, and writes to a sink that tolerates replays:

* running counts use ``complete`` output through ``foreachBatch``, which
  rewrites the (small) result table for every micro-batch; replaying a batch
  after a failure rewrites the same table;
* row feeds append to a Parquet file sink, whose commit log makes each row
  land exactly once across stops and restarts;
* a feed that needs joins within its batch writes one folder for each batch,
  which a replay replaces.

What a stream remembers lies in the RocksDB state store, on disk, so that it
may outgrow the executors' memory.

The ``(spark, base)`` forms run every job to completion with an
``availableNow`` trigger and return the sink's rows; the same functions take
``checkpoint`` and ``out`` folders to resume a stream where it stopped, and a
``source`` folder when the incident files arrive somewhere other than the
lookup tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.functions import is_located, loose_date, loose_year, solved_flag
from beatlog.functions.statuses import latest_change
from beatlog.operators.codes import code_semi_join, weapon_codes
from beatlog.operators.nearest import usable_sites, with_nearest_site
from beatlog.sources import INCIDENT_TABLES, mo_lines, run_folder, stations, strip_column_names


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (a file or a folder of parts), as file streams need."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


# Most new files read per source in one micro-batch, so a first run over a
# large backlog proceeds in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    """The table ``name`` under ``base`` as a stream of appended files."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(strip_column_names(spark.read.parquet(path)).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return strip_column_names(reader.parquet(_exact_glob(path)))


def incident_stream(spark: SparkSession, base: str,
                    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Both incident extracts as one stream, with ``era`` 1 (2010s) or 2 (2020s).

    Each source is ``<base>/<table>.parquet``, a file or a folder that new
    part files are appended to. Column names are trimmed before the by-name
    union, as in the batch reader. ``max_files_per_trigger`` bounds the files
    one micro-batch takes from each source (None: no bound).
    """
    frames = [table_stream(spark, base, name, max_files_per_trigger).withColumn("era", F.lit(era))
              for era, name in enumerate(INCIDENT_TABLES, start=1)]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _folders(spark: SparkSession, name: str, checkpoint: str | None, out: str | None) -> tuple[str, str]:
    run = None if checkpoint and out else run_folder(spark, name)
    return checkpoint or f"{run}/checkpoint", out or f"{run}/output"


def _started(spark: SparkSession, writer):
    """The started query, with its state in RocksDB; a resumed query keeps the store that it began with."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_running_counts(spark: SparkSession, counts: DataFrame, name: str, checkpoint: str | None,
                       out: str | None, available_now: bool = True,
                       summary: Callable[[DataFrame], DataFrame] = lambda counts: counts):
    """Maintain ``summary`` of ``counts`` (a streaming aggregate) as a Parquet table at ``out``.

    Returns the started query when ``available_now`` is False; otherwise runs
    all available input and returns the table.
    """
    checkpoint, out = _folders(spark, name, checkpoint, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary(batch).write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(f"{name}_{abs(hash(checkpoint))}"))
    if not available_now:
        return _started(spark, writer)
    _run(_started(spark, writer.trigger(availableNow=True)))
    return spark.read.parquet(out)


def run_feed(spark: SparkSession, rows: DataFrame, name: str, checkpoint: str | None, out: str | None,
             available_now: bool = True):
    """Append the streaming ``rows`` to a Parquet table at ``out``, each row exactly once."""
    checkpoint, out = _folders(spark, name, checkpoint, out)
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    if not available_now:
        return _started(spark, writer)
    _run(_started(spark, writer.trigger(availableNow=True)))
    return spark.read.schema(rows.schema).parquet(out)


def run_batch_feed(spark: SparkSession, rows: DataFrame, change: Callable[[DataFrame], DataFrame], name: str,
                   checkpoint: str | None, out: str | None, available_now: bool = True):
    """Store ``change`` of each micro-batch of ``rows`` in its own folder under ``out``, replaced if the batch is replayed."""
    checkpoint, out = _folders(spark, name, checkpoint, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if not available_now:
        return _started(spark, writer)
    _run(_started(spark, writer.trigger(availableNow=True)))
    return spark.read.parquet(out).drop("batch")


def area_year_count_stream(stream: DataFrame) -> DataFrame:
    """Running reports per report year (date part) and area name."""
    return (stream.groupBy(loose_year(F.col("date_rptd")).alias("year"), "area_name")
            .agg(F.count(F.lit(1)).alias("reports")))


def clearance_rate_stream(stream: DataFrame) -> DataFrame:
    """Running reports, solved reports and solved share per report year and area name."""
    return (stream.groupBy(loose_year(F.col("date_rptd")).alias("year"), "area_name")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum(solved_flag(F.col("status"))).cast("long").alias("solved"))
            .withColumn("solved_rate", F.col("solved") / F.col("reports")))


def timely_count_stream(stream: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Running reports per area name and occurrence month, without rows reported too late.

    Lateness is a property of the row (report date minus occurrence date), so
    the result does not depend on arrival order.
    """
    occurred = loose_date(F.col("date_occ"))
    delay = F.datediff(loose_date(F.col("date_rptd")), occurred)
    return (stream.where(~F.coalesce(delay > max_delay_days, F.lit(False)))
            .groupBy("area_name", F.trunc(occurred, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("reports")))


def first_report_stream(stream: DataFrame) -> DataFrame:
    """Each report number once: the first row to arrive with it. The state holds every number seen."""
    return stream.dropDuplicates(["dr_no"]).select("dr_no", "area", "crm_cd", "status")


def weapon_feed_rows(base: str, rows: DataFrame) -> DataFrame:
    """Located weapon incidents among ``rows`` with their nearest station (ties to the smaller division)."""
    spark = rows.sparkSession
    located = rows.where(is_located(F.col("lat"), F.col("lon")))
    weapon = code_semi_join(located, weapon_codes(mo_lines(spark, base))).select("dr_no", "lat", "lon")
    near = with_nearest_site(weapon, usable_sites(stations(spark, base)))
    return (near.where(F.col("nearest").isNotNull())
            .select("dr_no", F.col("nearest.key").alias("division"), F.col("nearest.km").alias("km")))


def stream_area_year_counts(spark: SparkSession, base: str, checkpoint: str | None = None,
                            out: str | None = None, available_now: bool = True,
                            source: str | None = None,
                            max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Running report counts per report year and area, resumable from ``checkpoint``."""
    stream = incident_stream(spark, source or base, max_files_per_trigger)
    return run_running_counts(spark, area_year_count_stream(stream), "stream_area_year_counts",
                              checkpoint, out, available_now)


def stream_clearance_rates(spark: SparkSession, base: str, checkpoint: str | None = None,
                           out: str | None = None, available_now: bool = True,
                           source: str | None = None,
                           max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Running solved and total counts per report year and area, resumable from ``checkpoint``."""
    stream = incident_stream(spark, source or base, max_files_per_trigger)
    return run_running_counts(spark, clearance_rate_stream(stream), "stream_clearance_rates",
                              checkpoint, out, available_now)


def stream_timely_report_counts(spark: SparkSession, base: str, checkpoint: str | None = None,
                                out: str | None = None, available_now: bool = True,
                                source: str | None = None,
                                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Running counts per area and occurrence month of rows reported within 30 days."""
    stream = incident_stream(spark, source or base, max_files_per_trigger)
    return run_running_counts(spark, timely_count_stream(stream), "stream_timely_report_counts",
                              checkpoint, out, available_now)


def stream_dedup_reports(spark: SparkSession, base: str, checkpoint: str | None = None,
                         out: str | None = None, available_now: bool = True,
                         source: str | None = None,
                         max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Each report number passed on once (its first arriving row), appended to ``out``."""
    stream = incident_stream(spark, source or base, max_files_per_trigger)
    return run_feed(spark, first_report_stream(stream), "stream_dedup_reports", checkpoint, out, available_now)


def stream_ingest_checkpointed(spark: SparkSession, base: str, checkpoint: str | None = None,
                               out: str | None = None, available_now: bool = True,
                               source: str | None = None,
                               max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Every arriving incident row with its ``era`` appended once to one Parquet table."""
    stream = incident_stream(spark, source or base, max_files_per_trigger)
    return run_feed(spark, stream, "stream_ingest_checkpointed", checkpoint, out, available_now)


def stream_weapon_incident_feed(spark: SparkSession, base: str, checkpoint: str | None = None,
                                out: str | None = None, available_now: bool = True,
                                source: str | None = None,
                                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Each arriving located weapon incident row with its nearest station, appended once."""
    stream = incident_stream(spark, source or base, max_files_per_trigger)
    return run_batch_feed(spark, stream.select("dr_no", "lat", "lon", "mocodes"), lambda rows: weapon_feed_rows(base, rows),
                          "stream_weapon_incident_feed", checkpoint, out, available_now)


def stream_unsolved_board(spark: SparkSession, base: str, checkpoint: str | None = None,
                          out: str | None = None, available_now: bool = True,
                          source: str | None = None,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Reports and unsolved reports per area, kept current while reports and status changes arrive in any order.

    The state holds, for each report number, its areas and its latest status.
    Each micro-batch counts all of them and replaces the small table of areas
    at ``out``.
    """
    reports = incident_stream(spark, source or base, max_files_per_trigger).select(
        "dr_no", "area", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("string").alias("status"))
    changes = table_stream(spark, source or base, "status_updates", max_files_per_trigger).select(
        "dr_no", F.lit(None).cast("int").alias("area"), "changed_at", "status")
    latest = (reports.union(changes).groupBy("dr_no")
              .agg(F.collect_set("area").alias("areas"), latest_change().alias("latest")))

    def board(state: DataFrame) -> DataFrame:
        unsolved = F.col("latest").isNull() | (solved_flag(F.col("latest.status")) == 0)
        return (state.select(F.explode("areas").alias("area"), unsolved.alias("unsolved"))
                .groupBy("area").agg(F.count(F.lit(1)).alias("reports"), F.count_if("unsolved").alias("unsolved")))

    return run_running_counts(spark, latest, "stream_unsolved_board", checkpoint, out, available_now, summary=board)

"""Jobs over the feed of status changes: current status, backlog, time until a report is solved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.functions import loose_date, solved_flag
from beatlog.functions.statuses import latest_change
from beatlog.sources import incidents, read_table, run_folder, write_parquet


def apply_status_updates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every incident row with its report's latest status, and the moment of that change.

    Rows without a change keep their own status. The result is stored as
    ``<out>/incidents``; changes to reports that no extract holds go to
    ``<out>/unknown_reports`` as they came.
    """
    target = out or run_folder(spark, "apply_status_updates")
    updates = read_table(spark, base, "status_updates")
    rows = incidents(spark, base).select("dr_no", "area", "crm_cd", "status")
    latest = updates.groupBy("dr_no").agg(latest_change().alias("latest"))
    known = F.col("latest").isNotNull()
    current = rows.join(latest, "dr_no", "left").select(
        "dr_no", "area", "crm_cd", F.when(known, F.col("latest.status")).otherwise(F.col("status")).alias("status"),
        F.col("latest.changed_at").alias("status_changed_at"))
    write_parquet(current, f"{target}/incidents")
    write_parquet(updates.join(rows.select("dr_no").distinct(), "dr_no", "left_anti"), f"{target}/unknown_reports")
    return spark.read.parquet(f"{target}/incidents")


def _reports(spark: SparkSession, base: str, by: str) -> DataFrame:
    """Distinct (``dr_no``, ``by``) with ``reported``, their earliest readable report date."""
    return (incidents(spark, base).groupBy("dr_no", by).agg(F.min(loose_date(F.col("date_rptd"))).alias("reported"))
            .where(F.col("reported").isNotNull()))


def unsolved_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per area and calendar month: reports opened in it, and reports unsolved at its end.

    A report's status at a month's end comes from its latest change until
    then; without one it is unsolved. Only months in which a report turns from
    solved to unsolved or back leave a row, and a running total over the
    calendar adds them up.
    """
    opened = _reports(spark, base, "area").withColumn("month", F.trunc("reported", "month"))
    month_ends = (read_table(spark, base, "status_updates")
                  .groupBy("dr_no", F.trunc("changed_at", "month").alias("changed")).agg(latest_change().alias("latest")))
    changes = opened.join(month_ends, "dr_no").select(
        "dr_no", "area", F.greatest("month", "changed").alias("month"), "changed",
        (1 - solved_flag(F.col("latest.status"))).alias("unsolved"))
    opening = opened.select("dr_no", "area", "month", F.lit(None).cast("date").alias("changed"), F.lit(1).alias("unsolved"))
    states = (opening.unionByName(changes).groupBy("dr_no", "area", "month")
              .agg(F.max(F.struct("changed", "unsolved"))["unsolved"].alias("unsolved")))
    before = F.lag("unsolved", 1, 0).over(Window.partitionBy("dr_no", "area").orderBy("month"))
    turns = (states.select("area", "month", (F.col("unsolved") - before).alias("turn"))
             .groupBy("area", "month").agg(F.sum("turn").alias("turn")))
    counts = opened.groupBy("area", "month").agg(F.count(F.lit(1)).alias("opened"))
    span = opened.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months")).scalar()
    calendar = counts.select("area").distinct().select("area", F.explode(span).alias("month"))
    so_far = Window.partitionBy("area").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"o.{k}")) for k in ("area", "month")]
    also = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in ("area", "month")]
    return (calendar.alias("c").join(counts.alias("o"), same, "left").join(turns.alias("t"), also, "left")
            .select("c.area", "c.month", F.coalesce("o.opened", F.lit(0)).alias("opened"), "t.turn")
            .select("area", "month", "opened", F.coalesce(F.sum("turn").over(so_far), F.lit(0)).alias("unsolved")))


def status_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The periods in which each report kept one status, from its opening on, stored as ``<out>/status_history``.

    A report opens as IC at the start of its earliest readable report date;
    changes from before count from that moment. ``valid_to`` is the start of the
    next period and NULL for the last one, so the status at a moment is that of
    the row with ``valid_from <= moment`` and no ``valid_to`` up to it.
    """
    target = f"{out or run_folder(spark, 'status_history')}/status_history"
    opened = (incidents(spark, base).groupBy("dr_no").agg(F.min(loose_date(F.col("date_rptd"))).alias("day"))
              .where(F.col("day").isNotNull()).select("dr_no", F.col("day").cast("timestamp_ntz").alias("opened")))
    # One status for each moment first, so that a change repeated many times is one row.
    changes = (read_table(spark, base, "status_updates").groupBy("dr_no", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"))
               .agg(F.min("status").alias("status")).where(F.col("changed_at").isNotNull())
               .join(opened, "dr_no").select("dr_no", F.greatest("opened", "changed_at").alias("valid_from"), "changed_at", "status"))
    opening = opened.select("dr_no", F.col("opened").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                            F.lit("IC").alias("status"))
    moments = (opening.union(changes).groupBy("dr_no", "valid_from")
               .agg(F.max(F.struct("changed_at", "status"))["status"].alias("status")))
    report = Window.partitionBy("dr_no").orderBy("valid_from")
    turns = (moments.withColumn("before", F.lag(F.struct("status")).over(report))
             .where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))))
    write_parquet(turns.select("dr_no", "status", "valid_from", F.lead("valid_from").over(report).alias("valid_to")), target)
    return spark.read.parquet(target)


def solve_time_by_offence(spark: SparkSession, base: str) -> DataFrame:
    """Per offence code: reports, how many were ever solved, within 30 and 365 days, and the median number of days.

    A report is solved on the date of its first change to a status other than
    IC and CC; later reopening doesn't matter.
    """
    solved = (read_table(spark, base, "status_updates").where(solved_flag(F.col("status")) == 1)
              .groupBy("dr_no").agg(F.to_date(F.min("changed_at")).alias("solved_on")))
    days = F.datediff("solved_on", "reported")
    return (_reports(spark, base, "crm_cd").join(solved, "dr_no", "left").withColumn("days", days).groupBy("crm_cd")
            .agg(F.count(F.lit(1)).alias("reports"), F.count("days").alias("solved"),
                 F.count_if(F.col("days") <= 30).alias("solved_30d"), F.count_if(F.col("days") <= 365).alias("solved_365d"),
                 F.median("days").alias("median_days")))

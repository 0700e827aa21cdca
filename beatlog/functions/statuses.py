"""The feed of status changes: which change of a report counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_change(changed_at: str = "changed_at", status: str = "status") -> Column:
    """Aggregate: ``struct(changed_at, status)`` of a group's latest change, NULL without any.

    Among changes of the same moment, the smallest status that isn't NULL
    counts (binary order), so neither the order of the feed nor repeated rows
    matter.
    """
    age = F.expr("timestamp_ntz'1970-01-01 00:00:00'") - F.col(changed_at).cast("timestamp_ntz")
    first = F.min(F.when(F.col(changed_at).isNotNull(), F.struct(
        age.alias("age"), F.col(status).isNull().alias("unknown"), F.col(status).alias("status"),
        F.col(changed_at).alias("changed_at"))))
    return F.when(first.isNotNull(), F.struct(first["changed_at"].alias("changed_at"), first["status"].alias("status")))

"""Structured Streaming versions of the running counts and incident feeds.

Where a stream's final result can be stated in SQL, ``<job>.sql`` beside the
code states it for DuckDB over views named after the source tables.
"""

from beatlog._statements import statement, statement_names
from beatlog.streaming.jobs import (
    incident_stream,
    stream_area_year_counts,
    stream_clearance_rates,
    stream_dedup_reports,
    stream_ingest_checkpointed,
    stream_timely_report_counts,
    stream_unsolved_board,
    stream_weapon_incident_feed,
)


def job_sql(name: str) -> str:
    """The DuckDB statement of stream job ``name``'s final result."""
    return statement(__package__, name)


def jobs_with_sql() -> list[str]:
    """Names of the stream jobs that have a DuckDB statement."""
    return statement_names(__package__)

"""Readers of the raw tables and writers of job results."""

from beatlog.sources.files import (
    read_csv_text,
    read_text_lines,
    run_folder,
    shared_folder,
    write_csv_single,
    write_parquet,
    write_tuples,
)
from beatlog.sources.tables import (
    INCIDENT_COLUMNS,
    INCIDENT_TABLES,
    incidents,
    mo_lines,
    read_table,
    stations,
    strip_column_names,
    union_by_trimmed_name,
    zip_census,
    zip_income,
)

__all__ = [
    "INCIDENT_COLUMNS",
    "INCIDENT_TABLES",
    "incidents",
    "mo_lines",
    "read_csv_text",
    "read_text_lines",
    "read_table",
    "run_folder",
    "shared_folder",
    "stations",
    "strip_column_names",
    "union_by_trimmed_name",
    "write_csv_single",
    "write_parquet",
    "write_tuples",
    "zip_census",
    "zip_income",
]

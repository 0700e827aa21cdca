"""Lookup of the DuckDB statements kept beside the job code as ``<job>.sql``."""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def statement_names(package: str) -> list[str]:
    """Names of the ``.sql`` files in ``package``, without the suffix."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))

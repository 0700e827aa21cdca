"""User-supplied rules as Arrow-batched pandas UDFs.

Some jobs let the user plug in a Python rule (an age label, a distance). The
rule is a plain scalar function; it runs inside a ``pandas_udf`` so rows cross
the JVM/Python boundary in Arrow batches, never one at a time. Prefer the
native Column builders (``age_band``, ``haversine_km``) when no custom rule
is needed: they stay in whole-stage codegen.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Different arguments whose distances a task remembers.
REMEMBERED = 1 << 17


def _ship_by_value(fn: Callable) -> None:
    # Python workers may not have this package on their path, so rules
    # defined here travel inside the pickled function instead of by import.
    module = getattr(fn, "__module__", None) or ""
    if module.split(".")[0] == "beatlog" and module in sys.modules:
        cloudpickle.register_pickle_by_value(sys.modules[module])


def label_udf(rule: Callable[[int | None], str | None]) -> Callable[[Column], Column]:
    """A Column function applying ``rule`` (int or None -> text) to an integer column."""
    _ship_by_value(rule)

    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([rule(None if pd.isna(v) else int(v)) for v in values], dtype=object)

    return F.pandas_udf(apply, "string")


def distance_udf(rule: Callable[[float, float, float, float], float | None]
                 ) -> Callable[[Column, Column, Column, Column], Column]:
    """A Column function applying ``rule(lat1, lon1, lat2, lon2)`` to four double columns.

    A row with any NULL input gives NULL without calling the rule. A task asks
    the rule once for arguments that it has seen lately, so reports from one
    address cost one call; the rule must depend on nothing but its arguments.
    """
    _ship_by_value(rule)

    def apply(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = lru_cache(maxsize=REMEMBERED)(rule)
        for places in batches:
            given = ~pd.concat(places, axis=1).isna().any(axis=1)
            yield pd.Series([known(*x) if ok else None for ok, x in zip(given, zip(*(p.tolist() for p in places)))],
                            dtype="float64")

    return F.pandas_udf(apply, "double")

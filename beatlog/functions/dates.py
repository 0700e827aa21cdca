"""Date readers for the exported date text.

Extracts carry dates as ``MM/dd/yyyy hh:mm:ss AM/PM`` text, with a few
date-only, unpadded values such as ``3/9/2021``. Three readings are offered,
all NULL-safe in both ANSI and non-ANSI sessions (no reader raises):

* ``loose_date``: the date part, month/day/year, padded or not;
* ``strict_timestamp``: the full pattern, anything else is NULL;
* ``text_year``: the digits after the second ``/``, up to a space or the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export pattern of report and occurrence dates.
EXPORT_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def loose_date(c: Column) -> Column:
    """The date before the first space, month/day/year, padded or not; NULL if unreadable."""
    return F.try_to_date(F.split_part(c, F.lit(" "), F.lit(1)), "M/d/yyyy")


def loose_year(c: Column) -> Column:
    """Calendar year of ``loose_date``."""
    return F.year(loose_date(c))


def strict_timestamp(c: Column) -> Column:
    """The text read strictly as ``MM/dd/yyyy hh:mm:ss AM/PM``; NULL otherwise."""
    return F.try_to_timestamp(c, F.lit(EXPORT_PATTERN))


def strict_year(c: Column) -> Column:
    """Calendar year of ``strict_timestamp``."""
    return F.year(strict_timestamp(c))


def text_year(c: Column) -> Column:
    """The digits after the second ``/``, up to the first space or the end, as an int.

    ``'3/9/2021'`` and ``'03/09/2021 12:00:00 AM'`` both give 2021; a missing
    second ``/`` or a non-digit part gives NULL.
    """
    after = F.regexp_extract(c, r"^[^/]*/[^/]*/(.*)$", 1)
    digits = F.split_part(after, F.lit(" "), F.lit(1))
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("int"))


def occurred_at(date_text: Column, hhmm: Column) -> Column:
    """Occurrence timestamp (without time zone) from the date text and an HHMM integer.

    NULL when the date is unreadable, the hour exceeds 23 or the minute 59.
    """
    day = loose_date(date_text)
    hour = F.floor(hhmm / 100)
    minute = F.pmod(hhmm, F.lit(100))
    valid = (hhmm >= 0) & (hour <= 23) & (minute <= 59)
    stamp = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                 hour.cast("int"), minute.cast("int"), F.lit(0))
    return F.when(valid & day.isNotNull(), stamp)

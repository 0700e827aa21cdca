"""Column builders shared by the jobs: bands, flags, parsers, tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim age bands: upper bound (inclusive) and label; the last label takes
# everything else, NULL ages included.
AGE_BANDS = (
    (17, "Children < 18"),
    (24, "Young Adults: 18-24"),
    (64, "Adults: 25-64"),
)
ELDERLY = "Elderly > 65"

# Case statuses that mean the case is still open; every other value, NULL
# included, counts as solved.
OPEN_STATUSES = ("IC", "CC")

# Substring that marks an aggravated assault in the offence text.
AGGRAVATED_ASSAULT = "AGGRAVATED ASSAULT"

# Words that make an MO code a weapon code when found in its description.
WEAPON_WORDS = ("gun", "weapon")


def bucketize(c: Column, bounds: Sequence[tuple[float, str]], otherwise: str,
              null_label: str | None = None) -> Column:
    """Label ``c`` by the first ``(upper_inclusive, label)`` it does not exceed.

    Values above every bound get ``otherwise``; NULL gets ``null_label`` when
    given and ``otherwise`` when not.
    """
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for upper, label in bounds:
        expr = F.when(c <= upper, F.lit(label)) if expr is None else expr.when(c <= upper, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def age_band(age: Column) -> Column:
    """The victim age band; ages up to 0 are children, NULL is elderly."""
    return bucketize(age, AGE_BANDS, ELDERLY)


def age_band_label(age: int | None) -> str:
    """The same band as ``age_band`` for one Python value (the default labelling rule)."""
    if age is not None:
        for upper, label in AGE_BANDS:
            if age <= upper:
                return label
    return ELDERLY


def solved_flag(status: Column, open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """1 unless ``status`` is exactly one of ``open_statuses``; NULL status gives 1."""
    return F.when(status.isin(*open_statuses), F.lit(0)).otherwise(F.lit(1))


def contains_any(c: Column, words: Sequence[str]) -> Column:
    """True when ``c`` contains any of ``words``; NULL text gives NULL (not kept by a filter)."""
    expr = None
    for w in words:
        hit = c.contains(w)
        expr = hit if expr is None else expr | hit
    return expr


def parse_money(c: Column) -> Column:
    """Money text such as ``$52,806`` as a double; unreadable or NULL text gives NULL."""
    return F.trim(F.regexp_replace(c, r"[$,]", "")).try_cast("double")


def normalise_address(c: Column) -> Column:
    """Trim, collapse inner white space to one space and upper-case (Unicode-aware)."""
    return F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def is_located(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not the (0, 0) placeholder."""
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def not_null_island(lat: Column, lon: Column) -> Column:
    """False only for exactly (0, 0); a single zero or a NULL coordinate passes."""
    return ~F.coalesce((lat == 0) & (lon == 0), F.lit(False))


def mo_tokens(c: Column) -> Column:
    """The non-empty pieces of ``c`` between runs of white space; NULL text gives none."""
    return F.array_remove(F.split(F.coalesce(c, F.lit("")), r"\s+"), "")


def matches_any_token(c: Column, codes: Sequence[str]) -> Column:
    """True when a whole word-token of ``c`` equals one of ``codes`` (a short list given by the caller).

    Codes are quoted literally in the pattern; for codes made of letters,
    digits and underscores this equals matching ``word_tokens``. For a code
    set that comes from data, use ``beatlog.operators.codes.with_code_match``.
    """
    if not codes:
        return F.lit(False)
    alternatives = "|".join(r"\Q" + code.replace(r"\E", r"\E\\E\Q") + r"\E" for code in codes)
    return F.coalesce(c.rlike(r"(?<![\p{L}\p{Nd}_])(?:" + alternatives + r")(?![\p{L}\p{Nd}_])"), F.lit(False))


def matches_token(c: Column, code: Column) -> Column:
    """True when the text of ``code`` stands in ``c`` without a letter, digit or underscore next to it."""
    quoted = F.concat(F.lit(r"(?<![\p{L}\p{Nd}_])\Q"), F.replace(code, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{Nd}_])"))
    return F.coalesce(F.regexp_like(c, quoted), F.lit(False))


def word_tokens(c: Column) -> Column:
    """Runs of letters, digits and underscores in ``c``; NULL text gives none."""
    return F.array_remove(F.split(F.coalesce(c, F.lit("")), r"[^\p{L}\p{Nd}_]+"), "")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

"""Column builders: date readers, bands, flags, parsers, tokens, distances, UDF wrappers."""

from beatlog.functions.columns import (
    AGE_BANDS,
    AGGRAVATED_ASSAULT,
    ELDERLY,
    OPEN_STATUSES,
    WEAPON_WORDS,
    age_band,
    age_band_label,
    bucketize,
    contains_any,
    is_located,
    matches_any_token,
    mo_tokens,
    normalise_address,
    not_null_island,
    parse_money,
    safe_ratio,
    solved_flag,
    word_tokens,
)
from beatlog.functions.dates import (
    EXPORT_PATTERN,
    loose_date,
    loose_year,
    occurred_at,
    strict_timestamp,
    strict_year,
    text_year,
)
from beatlog.functions.udfs import distance_udf, label_udf

__all__ = [
    "AGE_BANDS", "AGGRAVATED_ASSAULT", "ELDERLY", "EXPORT_PATTERN",
    "OPEN_STATUSES", "WEAPON_WORDS", "age_band", "age_band_label", "bucketize",
    "contains_any", "distance_udf", "is_located",
    "label_udf", "loose_date", "matches_any_token", "loose_year", "mo_tokens", "normalise_address",
    "not_null_island", "occurred_at", "parse_money", "safe_ratio", "solved_flag",
    "strict_timestamp", "strict_year", "text_year", "word_tokens",
]

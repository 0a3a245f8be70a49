"""Reusable column expressions: tokens, value shapes, parsing and names."""

from riffle.functions.names import normalise_name, normalise_name_col, normalised_names
from riffle.functions.text import (
    DECIMAL_NUMBER,
    DIGITS,
    LISTEN_TIME,
    NULL_TOKENS,
    SIGNED_INTEGER,
    decimal_value,
    digit_id,
    engagement_score,
    is_digits,
    is_missing,
    is_null_token,
    listen_ts,
    null_if_token,
)

__all__ = [
    "DECIMAL_NUMBER",
    "DIGITS",
    "LISTEN_TIME",
    "NULL_TOKENS",
    "SIGNED_INTEGER",
    "decimal_value",
    "digit_id",
    "engagement_score",
    "is_digits",
    "is_missing",
    "is_null_token",
    "listen_ts",
    "normalise_name",
    "normalise_name_col",
    "normalised_names",
    "null_if_token",
]

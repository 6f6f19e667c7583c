"""Scalar column builders shared by the models.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so the work stays inside whole-stage code generation.
"""

from shelfwise.functions.columns import (
    NULL_KEY_MARKER,
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    day_difference,
    flag,
    hash_text,
    money,
    parse_date,
    ratio,
    strict_cast,
    surrogate_key,
    timestamp_literal,
    trim_spaces,
    whole_number,
)

__all__ = [
    "NULL_KEY_MARKER",
    "CALENDAR_END",
    "CALENDAR_START",
    "date_key",
    "day_difference",
    "flag",
    "hash_text",
    "money",
    "parse_date",
    "ratio",
    "strict_cast",
    "surrogate_key",
    "timestamp_literal",
    "trim_spaces",
    "whole_number",
]

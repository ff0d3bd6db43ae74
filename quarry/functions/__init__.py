"""Shared column expressions: tokenising, trimming and record parsing."""

from quarry.functions.records import (
    INTEGER_PATTERN,
    PRICE_PATTERN,
    PRICE_TYPE,
    access_log_fields,
    access_log_hour,
    access_log_time,
    name_fields,
    parse_int32,
    purchase_fields,
    student_fields,
    tab_message,
)
from quarry.functions.text import (
    CONTROL_AND_SPACE,
    non_space_chars,
    repeated_tokens,
    split_tokens,
    strip_control,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "INTEGER_PATTERN",
    "PRICE_PATTERN",
    "PRICE_TYPE",
    "access_log_fields",
    "access_log_hour",
    "access_log_time",
    "name_fields",
    "non_space_chars",
    "parse_int32",
    "purchase_fields",
    "repeated_tokens",
    "split_tokens",
    "strip_control",
    "student_fields",
    "tab_message",
]

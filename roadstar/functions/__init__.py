"""Column-to-column functions: parsing, calendar flags, labels and keys."""

from roadstar.functions.dates import (
    CARNIVAL_WINDOWS,
    canonical_time,
    carnival_flag,
    day_shift,
    in_windows,
    iso_weekday,
    parse_date,
    window_days,
)
from roadstar.functions.keys import encode_attributes, member_key
from roadstar.functions.measures import (
    CARNIVAL_LABEL,
    REST_LABEL,
    percent,
    period_label,
    rounded_ratio,
    sum_or_zero,
    whole_metres,
)
from roadstar.functions.text import (
    MISSING_TOKENS,
    highway_label,
    highway_number,
    is_decimal_text,
    is_missing_token,
    km_text,
    null_if_missing,
    parse_decimal_comma,
    parse_integer,
    state_kept,
    state_matches,
)

__all__ = [
    "CARNIVAL_LABEL", "CARNIVAL_WINDOWS", "MISSING_TOKENS", "REST_LABEL",
    "canonical_time", "carnival_flag", "day_shift", "encode_attributes",
    "highway_label", "highway_number", "in_windows", "is_decimal_text",
    "is_missing_token", "iso_weekday", "km_text", "member_key", "null_if_missing",
    "parse_date", "parse_decimal_comma", "parse_integer", "percent", "period_label",
    "rounded_ratio", "state_kept", "state_matches", "sum_or_zero", "whole_metres", "window_days",
]

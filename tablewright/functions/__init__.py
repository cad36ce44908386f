"""Scalar ``Column -> Column`` helpers; each one compiles to built-in Spark expressions."""

from tablewright.functions.dates import (
    date_from_parts,
    local_micros,
    month_label,
    month_start,
    parse_date,
    parse_date_or_sentinel,
    parse_date_two_digit_year,
    truncate_local,
    try_parse_date,
)
from tablewright.functions.nested import array_first, map_first_value
from tablewright.functions.numbers import (
    nan_to_null,
    ratio_rounded_half_up,
    round_half_even,
    round_half_up,
)
from tablewright.functions.text import (
    bin_right_closed,
    capitalize_first,
    clean_price,
    concat_text,
    convert_milligrams,
    duration_minutes,
    extract_number,
    flag_equals,
    normalize_path,
    rating_count,
    rating_stars,
    replace_text,
    slice_text,
)

__all__ = [
    "array_first",
    "bin_right_closed",
    "capitalize_first",
    "clean_price",
    "concat_text",
    "convert_milligrams",
    "date_from_parts",
    "local_micros",
    "duration_minutes",
    "extract_number",
    "flag_equals",
    "map_first_value",
    "month_label",
    "month_start",
    "nan_to_null",
    "normalize_path",
    "parse_date",
    "parse_date_or_sentinel",
    "parse_date_two_digit_year",
    "rating_count",
    "rating_stars",
    "ratio_rounded_half_up",
    "replace_text",
    "round_half_even",
    "round_half_up",
    "slice_text",
    "truncate_local",
    "try_parse_date",
]

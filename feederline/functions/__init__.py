"""Column expressions used across the feeds and datasets."""

from feederline.functions.columns import (
    TECHNOLOGY_COLUMNS,
    audit_timestamp,
    blank_text,
    cast_count,
    cast_date,
    days_from,
    der_category,
    is_valid_number,
    non_blank,
    pack_technology_json,
    parse_iso_date,
    parse_iso_date_prefix,
    parse_offset_stamp,
    parse_us_date,
    parse_us_timestamp,
    positive_rating,
    standardize_technology,
    sum_null_as_zero,
    trim_spaces,
    utc_date,
)

__all__ = [
    "TECHNOLOGY_COLUMNS",
    "audit_timestamp",
    "blank_text",
    "cast_count",
    "cast_date",
    "days_from",
    "der_category",
    "is_valid_number",
    "non_blank",
    "pack_technology_json",
    "parse_iso_date",
    "parse_iso_date_prefix",
    "parse_offset_stamp",
    "parse_us_date",
    "parse_us_timestamp",
    "positive_rating",
    "standardize_technology",
    "sum_null_as_zero",
    "trim_spaces",
    "utc_date",
]

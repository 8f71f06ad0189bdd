"""Scalar cleaning and typing expressions (Column -> Column)."""

from shopdeck.functions.columns import (
    clean_cell,
    empty_to_null,
    iso_date_prefix,
    month_label,
    parse_count,
    parse_export_date,
    parse_timestamp,
    parse_won,
    period_start,
    platform_label,
    returned_flag,
    route_options,
    strip_label_prefix,
    truncate_amount,
    zero_to_null,
)

__all__ = [
    "clean_cell",
    "empty_to_null",
    "iso_date_prefix",
    "month_label",
    "parse_count",
    "parse_export_date",
    "parse_timestamp",
    "parse_won",
    "period_start",
    "platform_label",
    "returned_flag",
    "route_options",
    "strip_label_prefix",
    "truncate_amount",
    "zero_to_null",
]

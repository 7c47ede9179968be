"""Column functions: parsing, dates, seeded hashes, labels and formats."""

from tidewater.functions.columns import (
    DEFAULT_SEED,
    build_address,
    date_parts_from_text,
    day_name,
    format_thousands,
    merge_overflow_columns,
    parse_date,
    parse_number,
    parse_timestamp,
    seeded_hash,
    slot_label,
    split_lat_lon,
    strip_query,
    weekday_monday0,
)

__all__ = [
    "DEFAULT_SEED",
    "build_address",
    "date_parts_from_text",
    "day_name",
    "format_thousands",
    "merge_overflow_columns",
    "parse_date",
    "parse_number",
    "parse_timestamp",
    "seeded_hash",
    "slot_label",
    "split_lat_lon",
    "strip_query",
    "weekday_monday0",
]

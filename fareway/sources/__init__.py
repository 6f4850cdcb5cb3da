"""Readers for trip files, trip tables and the zone lookup."""

from fareway.sources.trips import (
    conform_trips,
    lowercase_columns,
    read_trip_files,
    read_trip_table,
    union_trip_layouts,
    with_source_month,
)
from fareway.sources.zones import (
    MISSING_VALUE_TOKENS,
    normalize_zone_lookup,
    read_zone_csv,
    read_zone_lookup,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "conform_trips",
    "lowercase_columns",
    "normalize_zone_lookup",
    "read_trip_files",
    "read_trip_table",
    "read_zone_csv",
    "read_zone_lookup",
    "union_trip_layouts",
    "with_source_month",
]

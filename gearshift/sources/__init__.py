"""Readers and writers for listing tables and stored stages."""

from gearshift.sources.tables import (
    LISTING_COLUMNS,
    PROVENANCE_COLUMNS,
    REQUIRED_COLUMNS,
    read_listings,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "LISTING_COLUMNS",
    "PROVENANCE_COLUMNS",
    "REQUIRED_COLUMNS",
    "read_listings",
    "read_table",
    "table_path",
    "write_table",
]

"""Readers for the stored tables, saved deliveries and trip CSV files."""

from tripspark.sources.tables import (
    read_box_requests,
    read_csv_rows,
    read_envelopes,
    read_region_requests,
    read_table,
    read_trips,
)
from tripspark.sources.files import read_saved_envelopes, read_trip_csv_files, stream_saved_envelopes

__all__ = [
    "read_box_requests", "read_csv_rows", "read_envelopes", "read_region_requests",
    "read_table", "read_trips", "read_saved_envelopes", "read_trip_csv_files",
    "stream_saved_envelopes",
]

"""Column expressions: geodesy and time keys."""

from tripspark.functions.geo import (
    chord_for_arc,
    ecef,
    geodesic_distance,
    in_geodesic_box,
    in_planar_box,
    with_geodesic_distance,
    within_chord,
)
from tripspark.functions.timeparts import day_of_week, event_date, hour_of_day, iso_text, week_start

__all__ = [
    "chord_for_arc", "ecef", "geodesic_distance", "in_geodesic_box", "in_planar_box", "with_geodesic_distance",
    "within_chord", "day_of_week", "event_date", "hour_of_day", "iso_text", "week_start",
]

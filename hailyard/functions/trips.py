"""Row-level predicates and derived columns for the trips table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailyard.functions.clock import elapsed_minutes
from hailyard.functions.money import to_minor_units

CELL_COLUMNS = ["cell_lat", "cell_lon"]
UNITS_PER_DEGREE = 10**7


def is_completed() -> Column:
    return F.col("status") == "completed"


def is_cancelled() -> Column:
    return F.col("status") == "cancelled"


def is_closed() -> Column:
    """Check whether the trip is completed or cancelled, and so may have been charged."""
    return F.col("status").isin("completed", "cancelled")


def is_completed_with_duration() -> Column:
    """Check whether the trip is completed and has a positive duration."""
    return is_completed() & (F.col("end_ts") > F.col("start_ts"))


def has_invalid_time_order() -> Column:
    """Check whether the trip ends at or before its start. Returns false, not null, if either timestamp is missing."""
    return F.coalesce(F.col("end_ts") <= F.col("start_ts"), F.lit(False))


def duration_min() -> Column:
    return elapsed_minutes(F.col("start_ts"), F.col("end_ts"))


def distance_units() -> Column:
    """Return the distance in integer hundredths of a kilometre."""
    return to_minor_units(F.col("distance_km"), 100)


def speed_kmh(scaled_distance: Column, minutes: Column) -> Column:
    """Compute average speed from a distance in hundredths of a kilometre, or null for durations under one minute.

    Uses a single division of two integers, so equal speeds produce identical doubles.
    """
    return F.try_divide(scaled_distance * 60, F.greatest(minutes, F.lit(0)) * 100)


def has_position(endpoint: str) -> Column:
    """Check whether the trip's `origin` or `dest` coordinates are known. Faulty GPS receivers report (0, 0)."""
    return (F.col(f"{endpoint}_lat") != 0) | (F.col(f"{endpoint}_lon") != 0)


def grid_cell(endpoint: str, cells_per_degree: int) -> list[Column]:
    """Return `cell_lat` and `cell_lon` for the trip's `origin` or `dest`, using exact floor division."""
    scaled_coords = (
        to_minor_units(F.col(f"{endpoint}_{axis}"), UNITS_PER_DEGREE)
        for axis in ("lat", "lon")
    )
    cells = (
        F.floor(coord * cells_per_degree / UNITS_PER_DEGREE).cast("int")
        for coord in scaled_coords
    )
    return [cell.alias(name) for cell, name in zip(cells, CELL_COLUMNS)]

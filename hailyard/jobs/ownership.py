"""Publish trip-to-driver attribution and vehicle ownership history."""

from pyspark.sql import DataFrame

from hailyard.operators.ownership import credit_trip_drivers, ownership_history
from hailyard.sources.warehouse import Run

TRIP_DRIVERS = "trip_drivers"
OWNERSHIP_HISTORY = "ownership_history"


def credit_trips(run: Run) -> DataFrame:
    """Overwrite the `trip_drivers` and `ownership_history` tables, and return `trip_drivers`."""
    run.publish({TRIP_DRIVERS: lambda: credit_trip_drivers(run)})
    trip_drivers_df = run.written(TRIP_DRIVERS)
    run.publish({OWNERSHIP_HISTORY: lambda: ownership_history(trip_drivers_df)})
    return trip_drivers_df

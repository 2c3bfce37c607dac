"""A copy of the trips table optimized for both per-vehicle lookups and date range scans."""

from pyspark.sql import DataFrame

from hailyard.sources.layout import START_MONTH, STORED_SCHEMAS, with_partition_column
from hailyard.sources.warehouse import REPLACE, Run, Warehouse

TRIPS_BY_MONTH = "trips_by_month"


def write_trips(run: Run, trips: DataFrame) -> None:
    """Write trips partitioned by start month, with each file sorted by vehicle and start time.

    Including the trip id in the range partitioning keeps file sizes even when months or vehicles are skewed. Each file
    covers a narrow range of vehicles, which enables data skipping with Parquet statistics.
    """
    sort_columns = [START_MONTH, "vehicle_id", "start_ts", "trip_id"]
    writer = (
        with_partition_column("trips", trips)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .write
    )
    run.warehouse.commit(
        TRIPS_BY_MONTH, REPLACE, run.label, writer.partitionBy(START_MONTH).parquet
    )


def read_trips(warehouse: Warehouse) -> DataFrame:
    """Read the latest snapshot written by `write_trips`, including the `start_month` partition column."""
    return warehouse.rows_of(
        TRIPS_BY_MONTH, warehouse.writes(TRIPS_BY_MONTH), STORED_SCHEMAS["trips"]
    )

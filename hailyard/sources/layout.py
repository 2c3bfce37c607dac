"""Warehouse layout of the six tables: trips are partitioned by start month, and audit rows carry a `change_id`."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.clock import month_label
from hailyard.plans.combine import any_of
from hailyard.plans.lookup import coalesce_ranges
from hailyard.sources.schemas import FARE_AUDIT, ID, TABLES, TEXT, TRIPS, TIMESTAMP_NTZ

START_MONTH = "start_month"
PARTITION_COLUMNS = {TRIPS.name: [START_MONTH]}

# An audit row's `change_id` references the change feed record it logs, and is null for rows from any other source.
STORED_SCHEMAS = {
    **{name: table.schema for name, table in TABLES.items()},
    TRIPS.name: TRIPS.schema.add(START_MONTH, TEXT),
    FARE_AUDIT.name: FARE_AUDIT.schema.add("change_id", ID),
}


def with_partition_column(table_name: str, df: DataFrame) -> DataFrame:
    """Add the table's extra warehouse column, if any: `start_month` for trips or `change_id` for the fare audit."""
    if table_name == TRIPS.name:
        return df.withColumn(START_MONTH, month_label("start_ts"))
    if table_name == FARE_AUDIT.name and "change_id" not in df.columns:
        return df.withColumn("change_id", F.lit(None).cast(ID))
    return df


def _date_literal(day: date) -> Column:
    return F.lit(str(day)).cast("date")


def _starts_between(first_day: date, last_day: date) -> Column:
    start_ts = F.col("start_ts")
    return (start_ts >= _date_literal(first_day).cast(TIMESTAMP_NTZ)) & (
        start_ts < F.date_add(_date_literal(last_day), 1).cast(TIMESTAMP_NTZ)
    )


def started_between(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the trips that start within the inclusive date range, pruning month partitions when present."""
    if START_MONTH in trips.columns:
        trips = trips.filter(
            F.col(START_MONTH).between(
                month_label(_date_literal(first_day)),
                month_label(_date_literal(last_day)),
            )
        )
    return trips.filter(_starts_between(first_day, last_day))


def started_on(trips: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the trips that start on any of the given days, allowing partition pruning and predicate pushdown."""
    if START_MONTH in trips.columns:
        trips = trips.filter(
            F.col(START_MONTH).isin(list({str(day)[:7] for day in days}))
        )
    day_ranges = coalesce_ranges([(day.toordinal(), day.toordinal()) for day in days])
    in_range = any_of(
        _starts_between(*map(date.fromordinal, day_range)) for day_range in day_ranges
    )
    return trips.filter(
        in_range & F.to_date("start_ts").isin(list(map(_date_literal, days)))
    )

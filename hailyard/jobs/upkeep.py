"""Maintenance shared by all jobs that modify a table: prevent id reuse and keep daily revenue up to date."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.operators.revenue import daily_totals
from hailyard.plans.lookup import prefilter_by_keys
from hailyard.plans.scratch import materialize
from hailyard.sources.layout import started_on
from hailyard.sources.schemas import Table
from hailyard.sources.warehouse import REMOVED, Run

DAILY_REVENUE = "daily_revenue"


def get_used_ids(
    run: Run, table: Table, latest_df: DataFrame | None = None
) -> DataFrame:
    """Return the ids in the table (or in `latest_df`, if given), plus the table's id high-water mark if one exists."""
    ids_df = (run[table.name] if latest_df is None else latest_df).select(table.key)
    high_water_mark_table = f"{table.name}_highest_id"
    return (
        ids_df.union(run[high_water_mark_table])
        if high_water_mark_table in run
        else ids_df
    )


def remember_highest_id(run: Run, table: Table) -> None:
    """Save the id high-water mark. Call before removing ids, as a reused id would inherit the old row's audit trail."""
    run.replace(
        f"{table.name}_highest_id",
        get_used_ids(run, table).agg(F.max(table.key).alias(table.key)),
    )


def store_daily_revenue(run: Run) -> None:
    """Create the `daily_revenue` table if it does not exist. Every job that changes trips then keeps it up to date."""
    run.warehouse.initialize(
        DAILY_REVENUE, lambda: daily_totals(run.warehouse["trips"])
    )


def stored_trips_among(run: Run, trips: DataFrame) -> DataFrame:
    """Return `trip_id, start_ts` for the given trips as they were stored before the run."""
    return prefilter_by_keys(
        run["trips"].select("trip_id", "start_ts"), trips, "trip_id"
    ).join(trips, "trip_id", "left_semi")


def refresh_days(
    run: Run, get_changed_trips: Callable[[], DataFrame] | None = None
) -> None:
    """Recompute the daily revenue table, if it exists. Call after the run has written trips.

    If given, `get_changed_trips` returns the old and new `start_ts` values, and only those days are read and rewritten.
    """
    if DAILY_REVENUE not in run or run.written(DAILY_REVENUE) is not None:
        return
    trips_df = run.warehouse["trips"]
    if get_changed_trips is None:
        run.replace(DAILY_REVENUE, daily_totals(trips_df))
        return
    affected_days_df = materialize(
        get_changed_trips().select(F.to_date("start_ts").alias("day")).distinct()
    )
    if days := [day for (day,) in affected_days_df.collect()]:
        totals_df = affected_days_df.join(
            daily_totals(started_on(trips_df, days)), "day", "left"
        )
        run.upsert(
            DAILY_REVENUE, totals_df.withColumn(REMOVED, F.col("total_trips").isNull())
        )

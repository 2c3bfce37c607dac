"""Run the end-to-end pipeline: load the tables, adjust fares, then publish every report and analysis."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.jobs.fares import adjust_fares
from hailyard.operators import churn, customers, demand, drivers, revenue, speeds
from hailyard.operators.shapes import control_total, table_shapes
from hailyard.sources.schemas import SYSTEM_USER, TABLES
from hailyard.sources.tables import TableFolder
from hailyard.sources.warehouse import Warehouse

# Maps each output to the column summed as its control total, used to verify that the write is complete.
CONTROL_COLUMNS = {
    "trips": "final_fare",
    "fare_audit": "new_final_fare",
    "daily_revenue": "total_revenue",
    "driver_leaderboard": "revenue",
    "demand_by_hour": "total_trips",
    "revenue_report": "revenue",
    "top_drivers": "revenue",
    "peak_hours": "total_trips",
    "churn_risk": "trips",
    "vip_customers": "total_spend",
    "speed_outliers": "distance_km",
    "demand_features": "prev_hour_trips",
}


@dataclass(frozen=True)
class RebuildSettings:
    """Report date range, top-N limit and fare adjustment (by default, +10% on every twentieth trip, if completed)."""

    first_day: date
    last_day: date
    top_n: int = 10
    fare_factor: str = "1.10"
    adjusted_trips: str = "status = 'completed' AND trip_id % 20 = 0"
    user: str = SYSTEM_USER
    now: datetime | None = None


def rebuild_all(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: RebuildSettings,
) -> DataFrame:
    """Build a warehouse in `output_folder` from a table folder, and return each output's row count and control total.

    Rerunning with the same output folder skips completed steps and resumes the rest, so fares are adjusted exactly
    once no matter how often the job is interrupted.
    """
    source = TableFolder(spark, input_folder)
    warehouse = Warehouse(spark, output_folder)
    warehouse.run("rebuild-load").publish(
        {name: partial(source.__getitem__, name) for name in TABLES}
    )

    snapshot = warehouse.run("rebuild-results")
    trip_filter = F.expr(settings.adjusted_trips)
    if snapshot.written("daily_revenue") is None:
        adjust_fares(
            warehouse.run("rebuild-fares"),
            settings.fare_factor,
            trip_filter,
            settings.user,
            settings.now,
        )

    trips_df = snapshot["trips"]
    date_range = (settings.first_day, settings.last_day)
    snapshot.publish(
        {
            "vip_customers": lambda: customers.vip_customers(snapshot),
            "daily_revenue": lambda: revenue.daily_revenue(trips_df),
            "driver_leaderboard": lambda: drivers.driver_leaderboard(snapshot),
            "demand_by_hour": lambda: demand.demand_by_hour(trips_df),
            "revenue_report": lambda: revenue.revenue_report(trips_df, *date_range),
            "top_drivers": lambda: drivers.top_drivers(
                snapshot, *date_range, settings.top_n
            ),
            "peak_hours": lambda: demand.peak_hours(demand.demand_by_hour(trips_df)),
            "churn_risk": lambda: churn.churn_risk(
                churn.driver_monthly_trips(snapshot)
            ),
            "speed_outliers": lambda: speeds.speed_outliers(
                speeds.trip_speeds(trips_df)
            ),
            "demand_features": lambda: demand.demand_features(snapshot),
        }
    )

    outputs = {name: warehouse[name] for name in CONTROL_COLUMNS}
    stats_df = table_shapes(
        outputs, control_total=lambda name, df: control_total(CONTROL_COLUMNS[name])
    )
    return stats_df.select(
        F.col("table_name").alias("output"), "row_count", "control_total"
    )

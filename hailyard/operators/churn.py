"""Driver churn indicators based on month-over-month drops in completed trips.

The windows run over one row per driver and month, so partition size is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hailyard.functions.clock import month_label, month_of
from hailyard.functions.money import (
    TOTAL_TYPE,
    Number,
    decimal_lit,
    coalesce_zero,
    safe_divide,
    rounded_ratio,
)
from hailyard.functions.trips import is_completed
from hailyard.operators.drivers import driver_names
from hailyard.plans.scratch import materialize
from hailyard.sources.tables import Tables


def _monthly_activity(tables: Tables) -> DataFrame:
    """Aggregate completed `trips` and their `revenue` per vehicle owner and `month` (the first day of the month)."""
    return (
        tables["trips"]
        .filter(is_completed())
        .groupBy("vehicle_id", month_of("start_ts").alias("month"))
        .agg(F.count("*").alias("trips"), F.sum("final_fare").alias("revenue"))
        .join(tables["vehicles"].select("vehicle_id", "driver_id"), "vehicle_id")
        .groupBy("driver_id", "month")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    )


def driver_monthly_trips(tables: Tables) -> DataFrame:
    """Count completed trips per driver and `yyyy-MM` month across all their vehicles, omitting months without trips."""
    return (
        _monthly_activity(tables)
        .join(driver_names(tables["drivers"]), "driver_id")
        .select(
            "driver_id", "driver_name", month_label("month").alias("month"), "trips"
        )
    )


def _driver_month_window() -> WindowSpec:
    return Window.partitionBy("driver_id").orderBy("month")


def _with_prev_trips(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("prev_trips", F.lag("trips").over(_driver_month_window()))


def _drop_exceeds(drop_pct: Number) -> Column:
    return F.col("trips") * 100 < F.col("prev_trips") * (100 - decimal_lit(drop_pct))


def _scaled_trip_change() -> Column:
    return (F.col("trips") - F.col("prev_trips")) * 100


def churn_risk(monthly: DataFrame, drop_pct: Number = 5) -> DataFrame:
    """Return `driver_monthly_trips` rows down more than `drop_pct` from the previous calendar month, largest drop first.

    Both months must have trips, so drops to zero and months after a gap are excluded; see `driver_dropouts`.
    """
    month_start = F.to_date("month")
    is_consecutive = (
        F.add_months(F.lag(month_start).over(_driver_month_window()), 1) == month_start
    )
    return (
        _with_prev_trips(monthly)
        .withColumn("follows_on", is_consecutive)
        .filter(F.col("follows_on") & _drop_exceeds(drop_pct))
        .drop("follows_on")
        .withColumn(
            "change_pct",
            rounded_ratio(
                _scaled_trip_change(), F.col("prev_trips"), DecimalType(5, 2)
            ),
        )
        .orderBy("change_pct", "driver_id", "month")
    )


def churn_risk_observed(monthly: DataFrame, drop_pct: Number = 5) -> DataFrame:
    """Like `churn_risk`, but compare with the driver's previous month with trips, even across a gap, without rounding."""
    return (
        _with_prev_trips(monthly)
        .filter(_drop_exceeds(drop_pct))
        .withColumn(
            "change_pct", safe_divide(_scaled_trip_change(), F.col("prev_trips"))
        )
        .orderBy("driver_id", "month")
    )


def at_risk_history(
    monthly: DataFrame, drop_pct: Number = 5, max_charted: int = 5
) -> DataFrame:
    """Return the full monthly history of each driver in `churn_risk_observed`, with `flagged` marking the drops.

    `charted` marks the rows of the `max_charted` lowest driver ids, to limit the number of lines in a chart.
    """
    history = materialize(
        _with_prev_trips(monthly)
        .withColumn("flagged", _drop_exceeds(drop_pct).eqNullSafe(True))
        .withColumn(
            "at_risk", F.bool_or("flagged").over(Window.partitionBy("driver_id"))
        )
        .filter("at_risk")
        .drop("prev_trips", "at_risk")
    )
    last_charted_id = (
        history.select("driver_id")
        .distinct()
        .orderBy("driver_id")
        .limit(max_charted)
        .agg(F.max("driver_id"))
    )
    return history.withColumn(
        "charted", (F.col("driver_id") <= last_charted_id.scalar()).eqNullSafe(True)
    )


def driver_dropouts(tables: Tables, drop_pct: Number = 20) -> DataFrame:
    """Return month-over-month drops in trips of more than `drop_pct`, including drops to zero, with the revenue lost.

    Each month with trips is compared with the next calendar month, up to the latest month in which any driver had trips.
    """
    statuses = tables["drivers"].select(
        "driver_id", F.col("status").alias("driver_status")
    )
    monthly = materialize(_monthly_activity(tables).join(statuses, "driver_id"))
    next_month = F.add_months("month", 1)
    next_row = F.lead(F.struct("month", "trips", "revenue")).over(
        _driver_month_window()
    )
    return (
        monthly.withColumn("next", F.when(next_row["month"] == next_month, next_row))
        .filter(F.col("month") < monthly.agg(F.max("month")).scalar())
        .select(
            "driver_id",
            month_label(next_month).alias("month"),
            "driver_status",
            coalesce_zero("next.trips").alias("trips"),
            F.col("trips").alias("prev_trips"),
            F.col("next").isNull().alias("stopped"),
            (coalesce_zero("revenue") - coalesce_zero("next.revenue"))
            .cast(TOTAL_TYPE)
            .alias("revenue_lost"),
        )
        .filter(_drop_exceeds(drop_pct))
    )

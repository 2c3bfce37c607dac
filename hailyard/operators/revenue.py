"""Daily revenue reports and monthly reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.functions.clock import month_label, month_of
from hailyard.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    mean,
    coalesce_zero,
    rounded_ratio,
    sum_amount,
)
from hailyard.functions.trips import is_cancelled, is_closed, is_completed
from hailyard.sources.layout import started_between


def daily_totals(trips: DataFrame) -> DataFrame:
    """Compute the `daily_revenue` aggregates without sorting. Also supports streaming DataFrames."""
    return (
        trips.filter(is_closed())
        .groupBy(F.to_date("start_ts").alias("day"))
        .agg(
            F.count("*").alias("total_trips"),
            sum_amount("final_fare").alias("total_revenue"),
            mean("final_fare").alias("avg_fare"),
            F.count_if(is_cancelled()).alias("cancelled_trips"),
        )
    )


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Return the count, revenue and mean fare of completed and cancelled trips per start date, sorted by date.

    Cancellation fees count as revenue. The mean ignores null fares, so it can differ from revenue / trip count.
    """
    return daily_totals(trips).orderBy("day")


def revenue_report(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the daily count, revenue and mean fare of completed trips from `start_date` to `end_date`.

    The mean fare is rounded to cents, and rows are sorted by date.
    """
    return (
        started_between(trips, start_date, end_date)
        .filter(is_completed())
        .groupBy(F.to_date("start_ts").alias("day"))
        .agg(
            F.count("*").alias("completed_trips"),
            sum_amount("final_fare").alias("revenue"),
            rounded_ratio(
                F.sum("final_fare"), F.count("final_fare"), AMOUNT_TYPE
            ).alias("avg_fare"),
        )
        .orderBy("day")
    )


def reconcile_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the trips table by month, and report completed trips and revenue from `after`.

    A trip is `added` or `removed` if its id is in only one snapshot, and moved if its start month differs between them.
    """
    old = before.select("trip_id", month_of("start_ts").alias("old"))
    new = after.select(
        "trip_id", month_of("start_ts").alias("new"), "status", "final_fare"
    )
    snapshot_structs = [
        F.struct(
            F.col(side).alias("month"),
            F.col(other_side).alias("other"),
            F.lit(side == "new").alias("is_now"),
        )
        for side, other_side in (("old", "new"), ("new", "old"))
    ]
    is_current = F.col("is_now")
    is_unmatched = F.isnull("other")
    has_moved = F.col("other") != F.col("month")
    return (
        old.join(new, "trip_id", "full")
        .select("status", "final_fare", F.inline(F.array(*snapshot_structs)))
        .dropna(subset="month")
        .groupBy("month")
        .agg(
            F.count_if(~is_current).alias("trips_before"),
            F.count_if(is_current & is_unmatched).alias("added"),
            F.count_if(is_current & has_moved).alias("moved_in"),
            F.count_if(~is_current & is_unmatched).alias("removed"),
            F.count_if(~is_current & has_moved).alias("moved_out"),
            F.count_if(is_current).alias("trips_after"),
            F.count_if(is_current & is_completed()).alias("completed_trips"),
            coalesce_zero(
                F.sum(F.when(is_current & is_completed(), F.col("final_fare")))
            )
            .cast(TOTAL_TYPE)
            .alias("revenue"),
        )
        .withColumn("month", month_label("month"))
    )

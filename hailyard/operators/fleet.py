"""Fleet utilization and vehicle demand by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailyard.functions.clock import (
    day_and_hour_columns,
    hour_index,
    month_label,
    month_of,
)
from hailyard.functions.money import mean, coalesce_zero, safe_divide, sum_amount
from hailyard.functions.trips import (
    has_position,
    is_cancelled,
    is_closed,
    is_completed,
    grid_cell,
    is_completed_with_duration,
)
from hailyard.plans.lookup import lookup_join
from hailyard.plans.ordered import (
    preceding_max,
    hourly_window,
    row_number,
    with_window_measures,
    explode_following_hours,
)
from hailyard.plans.scratch import materialize
from hailyard.sources.tables import Tables


def vehicle_type_report(tables: Tables) -> DataFrame:
    """Return completed and cancelled trip counts, distance, revenue and mean rating by vehicle type and month.

    Distance, revenue and rating cover completed trips only.
    """
    vehicle_types = tables["vehicles"].select("vehicle_id", "vehicle_type")
    trips = tables["trips"].withColumn("month", month_of("start_ts"))
    utilization = (
        trips.filter(is_closed())
        .groupBy("vehicle_id", "month")
        .agg(
            F.count_if(is_completed()).alias("completed"),
            F.count_if(is_cancelled()).alias("cancelled"),
            *(
                F.sum(F.when(is_completed(), F.col(name))).alias(name)
                for name in ("distance_km", "final_fare")
            ),
        )
        .join(vehicle_types, "vehicle_id")
        .groupBy("vehicle_type", "month")
        .agg(
            F.sum("completed").alias("completed_trips"),
            F.sum("cancelled").alias("cancelled_trips"),
            F.count_if(F.col("completed") > 0).alias("active_vehicles"),
            sum_amount("distance_km").alias("total_km"),
            sum_amount("final_fare").alias("revenue"),
        )
    )

    # The ratings join is the largest shuffle, so run it without the amount columns to keep its rows small.
    completed_trips = trips.filter(is_completed()).select(
        "trip_id", "vehicle_id", "month"
    )
    scores = lookup_join(
        tables["ratings"], completed_trips, "trip_id", "inner", spread_by="rating_id"
    )
    avg_ratings = (
        lookup_join(
            scores,
            vehicle_types,
            "vehicle_id",
            "inner",
            spread_by="rating_id",
            keys_of=trips,
        )
        .groupBy("vehicle_type", "month")
        .agg(mean("score").alias("avg_rating"))
    )
    return utilization.join(avg_ratings, ["vehicle_type", "month"], "left").withColumn(
        "month", month_label("month")
    )


def vehicle_performance(tables: Tables) -> DataFrame:
    """Return the trip count, revenue, busy time and revenue per busy hour for every vehicle, including unused ones.

    Trips are ordered by start time and each adds only the time after the latest preceding end, so overlapping
    intervals are not double-counted.
    """
    completed_trips = (
        tables["trips"]
        .filter(is_completed_with_duration())
        .select("vehicle_id", "trip_id", "start_ts", "end_ts", "final_fare")
    )
    added_time = F.greatest("end_ts", "busy_until") - F.greatest(
        "start_ts", "busy_until"
    )
    utilization = (
        with_window_measures(
            completed_trips,
            ["start_ts", "trip_id"],
            per=["vehicle_id"],
            busy_until=preceding_max("end_ts"),
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("trips"),
            sum_amount("final_fare").alias("revenue"),
            F.sum(added_time).cast("long").alias("busy_seconds"),
            F.count_if(F.col("start_ts") < F.col("busy_until")).alias(
                "overlapping_trips"
            ),
        )
    )
    return (
        tables["vehicles"]
        .select("vehicle_id", "driver_id")
        .join(utilization, "vehicle_id", "left")
        .withColumns({name: coalesce_zero(name) for name in utilization.columns[1:]})
        .withColumn(
            "revenue_per_hour",
            safe_divide(F.col("revenue") * 3600, F.col("busy_seconds")),
        )
    )


def _hourly_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Compute the change in concurrent trips within each clock hour from start and end events.

    `net` is the net change over the hour and `top` is the maximum cumulative change within it. `gone` counts trips that
    end exactly at the start of the hour. Events are pre-aggregated by timestamp, so the window processes at most one
    row per second regardless of trip volume.
    """
    event_ts = F.col("moment")
    starts = F.col("starts")
    ends = F.col("ends")
    running_window = (
        Window.partitionBy("hour_index")
        .orderBy(event_ts)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_hour_boundary = F.hour(event_ts - F.expr("INTERVAL 1 MICROSECOND")) != F.hour(
        event_ts
    )
    return (
        trips.filter(is_completed_with_duration())
        .select(F.posexplode(F.array("start_ts", "end_ts")).alias("is_end", "moment"))
        .groupBy(event_ts)
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
        .withColumn("hour_index", hour_index(event_ts))
        .withColumn("rise", F.sum(starts - ends).over(running_window))
        .groupBy("hour_index")
        .agg(
            F.sum(starts).alias("started"),
            F.sum(starts - ends).alias("net"),
            F.max("rise").alias("top"),
            F.min(event_ts).alias("moment"),
            F.min_by(ends, event_ts).alias("ends"),
        )
        .select(
            "hour_index",
            "started",
            "net",
            "top",
            F.when(is_hour_boundary, ends).otherwise(0).alias("gone"),
        )
    )


def fleet_need(trips: DataFrame) -> DataFrame:
    """Return the number of started, active and peak concurrent trips per clock hour.

    A sweep line runs over each hour independently, and a running sum across hours supplies the trips carried over.
    Hours with no start or end events are forward-filled with the closing count of the last hour that had any.
    """
    index = F.col("hour_index")
    active_at_end = F.col("left_over")
    carried_over = active_at_end - F.col("net")
    active_at_start = carried_over - F.col("gone")
    is_filled_hour = F.col("hours_later") > 0
    next_event_hour = F.lead(index).over(hourly_window())
    deltas = _hourly_concurrency_deltas(trips).withColumns(
        {
            "left_over": F.sum("net").over(hourly_window()),
            "until": F.coalesce(next_event_hour - 1, index),
        }
    )
    return (
        explode_following_hours(
            deltas, F.when(active_at_end > 0, F.col("until") - index).otherwise(0)
        )
        .withColumn("hour_index", index + F.col("hours_later"))
        .select(
            *day_and_hour_columns(),
            F.when(is_filled_hour, 0)
            .otherwise(F.col("started"))
            .alias("started_trips"),
            F.when(is_filled_hour, active_at_end)
            .otherwise(active_at_start + F.col("started"))
            .alias("active_trips"),
            F.when(is_filled_hour, active_at_end)
            .otherwise(F.greatest(active_at_start, carried_over + F.col("top")))
            .alias("peak_concurrent"),
        )
        .filter(F.col("active_trips") > 0)
    )


def zone_demand(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return pickups, drop-offs and their difference per hour of day and grid cell, ranked by pickups in each hour."""
    stops = [
        F.when(
            has_position(endpoint) & F.col(ts_column).isNotNull(),
            F.struct(
                F.hour(ts_column).alias("hour"), *grid_cell(endpoint, cells_per_degree)
            ),
        )
        for endpoint, ts_column in (("origin", "start_ts"), ("dest", "end_ts"))
    ]
    cells = materialize(
        trips.filter(is_completed())
        .select(F.posexplode(F.array(*stops)).alias("is_dropoff", "stop"))
        .filter(F.col("stop").isNotNull())
        .groupBy("stop.hour", "stop.cell_lat", "stop.cell_lon")
        .agg(
            F.sum(1 - F.col("is_dropoff")).alias("pickups"),
            F.sum("is_dropoff").alias("dropoffs"),
        )
        .withColumn("shortfall", F.col("pickups") - F.col("dropoffs"))
    )
    ranked = with_window_measures(
        cells,
        [-F.col("pickups"), "cell_lat", "cell_lon"],
        per=["hour"],
        demand_rank=row_number(),
    )
    return ranked.withColumn("demand_rank", F.col("demand_rank").cast("int"))

"""Demand over time: peak hours, hourly time series for forecasting and campaign lift."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    day_and_hour_columns,
    date_from_index,
    day_of_week,
    hour_from_index,
    hour_index,
    month_label,
)
from hailyard.functions.money import mean, coalesce_zero, safe_divide, sum_amount
from hailyard.functions.trips import is_completed
from hailyard.operators.drivers import with_driver
from hailyard.operators.speeds import SpeedProfile, faster_than, with_speed
from hailyard.plans.ordered import hourly_window, explode_following_hours
from hailyard.sources.layout import started_between
from hailyard.sources.tables import Tables


def demand_by_hour(trips: DataFrame) -> DataFrame:
    """Return the completed trip count and mean fare per hour of day across all dates, ordered by hour."""
    return (
        trips.filter(is_completed())
        .groupBy(F.hour("start_ts").alias("hour"))
        .agg(F.count("*").alias("total_trips"), mean("final_fare").alias("avg_fare"))
        .orderBy("hour")
    )


def peak_hours(by_hour: DataFrame) -> DataFrame:
    """Rank `demand_by_hour` or its extract (at most 24 rows) by descending trip count. Ties go to the earlier hour."""
    rank = F.row_number().over(Window.orderBy(F.desc("total_trips"), "hour"))
    return by_hour.select("hour", "total_trips", rank.alias("hour_rank")).orderBy(
        "hour_rank"
    )


def driver_hours(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate completed trips into trip count, revenue and non-null fare count per `hour_index` and `driver_id`.

    `driver_id` is null for trips with no matching vehicle.
    """
    return (
        with_driver(trips.filter(is_completed()), vehicles, "left")
        .groupBy(hour_index("start_ts").alias("hour_index"), "driver_id")
        .agg(
            F.count("*").alias("trips"),
            sum_amount("final_fare").alias("revenue"),
            F.count("final_fare").alias("fares"),
        )
    )


def hour_totals(
    per_driver: DataFrame, counts_as_driver: Column | None = None
) -> DataFrame:
    """Roll up `driver_hours` into hourly measures that are additive across batches.

    Each row also contributes to the next hour's `prev_hour_trips`, which avoids a self-join or a global window. Trips
    with no matching vehicle contribute only to that column. `counts_as_driver` filters the rows counted in
    `unique_drivers`.
    """
    is_next_hour = F.col("hours_ahead") == 1
    is_current_with_driver = ~is_next_hour & F.col("driver_id").isNotNull()
    return (
        per_driver.withColumn("hours_ahead", F.explode(F.lit([0, 1])))
        .groupBy((F.col("hour_index") + F.col("hours_ahead")).alias("hour_index"))
        .agg(
            coalesce_zero(F.sum(F.when(is_current_with_driver, F.col("trips")))).alias(
                "trips"
            ),
            sum_amount(F.when(is_current_with_driver, F.col("revenue"))).alias(
                "revenue"
            ),
            coalesce_zero(F.sum(F.when(is_current_with_driver, F.col("fares")))).alias(
                "fares"
            ),
            F.count_if(
                is_current_with_driver
                if counts_as_driver is None
                else is_current_with_driver & counts_as_driver
            ).alias("unique_drivers"),
            coalesce_zero(F.sum(F.when(is_next_hour, F.col("trips")))).alias(
                "prev_hour_trips"
            ),
        )
    )


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Convert `hour_totals` into unordered `demand_features` rows."""
    return totals.filter(F.col("trips") > 0).select(
        *day_and_hour_columns(),
        day_of_week(),
        "trips",
        safe_divide(F.col("revenue"), F.col("fares")).alias("avg_fare"),
        "unique_drivers",
        "prev_hour_trips",
    )


def hourly_demand(tables: Tables) -> DataFrame:
    """Return the completed trip count, mean fare and distinct driver count per date and hour.

    Trips with no matching vehicle are excluded, and hours without trips are omitted.
    """
    return (
        with_driver(tables["trips"].filter(is_completed()), tables["vehicles"])
        .groupBy(hour_index("start_ts").alias("hour_index"))
        .agg(
            F.count("*").alias("trips"),
            mean("final_fare").alias("avg_fare"),
            F.count_distinct("driver_id").alias("unique_drivers"),
        )
        .select(
            *day_and_hour_columns(),
            day_of_week(),
            "trips",
            "avg_fare",
            "unique_drivers",
        )
    )


def demand_features(tables: Tables) -> DataFrame:
    """Return `hourly_demand` in time order, with the previous clock hour's count of all completed trips (0 if none)."""
    return features_from_totals(
        hour_totals(driver_hours(tables["trips"], tables["vehicles"]))
    ).orderBy("day", "hour")


def demand_features_observed(hourly: DataFrame) -> DataFrame:
    """Add the previous row's trip count to `hourly_demand` or its extract, regardless of the time gap between rows.

    The first row has no lag value and is dropped. `time_index` numbers the rest, and `first_week` flags the first 168.
    """
    window = hourly_window("day", "hour")
    time_index = F.col("time_index")
    return (
        hourly.withColumn("prev_hour_trips", F.lag("trips").over(window))
        .withColumn("time_index", F.row_number().over(window).cast("long") - 1)
        .withColumn("first_week", time_index <= HOURS_PER_WEEK)
        .filter(time_index >= 1)
        .orderBy("day", "hour")
    )


def demand_slice(features: DataFrame, num_rows: int = HOURS_PER_WEEK) -> DataFrame:
    """Return the first `num_rows` rows of `demand_features_observed` for plotting the daily pattern against its lag."""
    series = features.select("time_index", "day", "hour", "trips", "prev_hour_trips")
    return series.orderBy("time_index").limit(num_rows)


def get_hour_range(counts: DataFrame) -> range:
    """Return the range from the minimum to the maximum `hour_index`, inclusive."""
    first, last = counts.agg(F.min("hour_index"), F.max("hour_index")).first()
    return range(0) if first is None else range(first, last + 1)


def fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Return one row per hour from the first to the last `hour_index`, filling missing hours with zero counts.

    `prev_hour_trips` and `next_hour_trips` hold the `trips` of the adjacent hours, or null outside the series.
    """
    index = F.col("hour_index")
    hours_later = F.col("hours_later")
    gap = F.col("gap")
    counts, observation = counts.drop("prev_hour_trips"), F.struct(
        "hour_index", "trips"
    )
    neighbours = {
        "earlier": F.lag(observation).over(hourly_window()),
        "later": F.lead(observation).over(hourly_window()),
    }
    counts_with_gaps = counts.withColumns(neighbours).withColumn(
        "gap", coalesce_zero(F.col("later.hour_index") - index - 1)
    )
    adjacent_lag_trips = F.col("earlier.trips") * (
        F.col("earlier.hour_index") == index - 1
    ).cast("int")
    prev_hour_trips = (
        F.when(hours_later == 0, adjacent_lag_trips)
        .when(hours_later == 1, F.col("trips"))
        .otherwise(0)
    )
    return explode_following_hours(counts_with_gaps, gap).select(
        (index + hours_later).alias("hour_index"),
        *(
            F.when(hours_later == 0, F.col(name)).otherwise(0).alias(name)
            for name in counts.drop(index).columns
        ),
        prev_hour_trips.alias("prev_hour_trips"),
        F.when(hours_later == gap, F.col("later.trips"))
        .otherwise(0)
        .alias("next_hour_trips"),
    )


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Count completed trips per hour, filling gaps with `fill_missing_hours`."""
    grouped_by_hour = trips.filter(is_completed()).groupBy(
        hour_index("start_ts").alias("hour_index")
    )
    return fill_missing_hours(grouped_by_hour.agg(F.count("*").alias("trips")))


def clean_demand_series(trips: DataFrame, k: float = 2) -> DataFrame:
    """Return gap-filled hourly counts of completed trips, excluding speed outliers, with one-hour lag and lead."""
    trips_with_speed = with_speed(trips)
    is_outlier = F.col("is_outlier")
    counts = (
        trips_with_speed.withColumn(
            "is_outlier", faster_than(SpeedProfile.of(trips_with_speed).threshold(k))
        )
        .groupBy(hour_index("start_ts").alias("hour_index"))
        .agg(
            F.count_if(~is_outlier).alias("trips"),
            F.count_if(is_outlier).alias("removed_trips"),
        )
    )
    return fill_missing_hours(counts).select(
        *day_and_hour_columns(),
        day_of_week(),
        "trips",
        "removed_trips",
        "prev_hour_trips",
        "next_hour_trips",
    )


def weekly_demand_profile(trips: DataFrame) -> DataFrame:
    """Compute weekly seasonality: the mean, minimum and maximum completed trip count for each hour of the week.

    Hours without trips count as 0. `seasonal_index` is the hour's mean divided by the overall mean, so 1.5 means 50%
    above average.
    """
    global_window = Window.partitionBy()
    overall_mean = safe_divide(
        F.sum("total_trips").over(global_window), F.sum("weeks").over(global_window)
    )
    return (
        trips_per_hour(trips)
        .groupBy(day_of_week(), hour_from_index(F.col("hour_index")).alias("hour"))
        .agg(
            F.count("*").alias("weeks"),
            F.sum("trips").alias("total_trips"),
            mean("trips").alias("avg_trips"),
            F.min("trips").alias("min_trips"),
            F.max("trips").alias("max_trips"),
        )
        .withColumn("seasonal_index", F.col("avg_trips") / overall_mean)
        .orderBy("day_of_week", "hour")
    )


def campaign_lift(
    trips: DataFrame, first_day: date, last_day: date, baseline_days: int = 28
) -> DataFrame:
    """Compare completed trips during a campaign with the preceding `baseline_days`, per hour of day.

    `expected_trips` scales the baseline to the campaign's length. Lift is null for hours with no baseline trips.
    """
    in_campaign = F.to_date("start_ts") >= F.lit(str(first_day)).cast("date")
    counts = (
        started_between(trips, first_day - timedelta(days=baseline_days), last_day)
        .filter(is_completed())
        .groupBy(F.hour("start_ts").alias("hour"))
        .agg(
            F.count_if(in_campaign).alias("campaign_trips"),
            F.count_if(~in_campaign).alias("baseline_trips"),
        )
    )
    hours = trips.sparkSession.range(HOURS_PER_DAY, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    expected = (
        F.col("baseline_trips") * ((last_day - first_day).days + 1) / baseline_days
    )
    lift = safe_divide((F.col("campaign_trips") - expected) * 100, expected)
    return (
        hours.join(counts, "hour", "left")
        .fillna(0)
        .withColumns({"expected_trips": expected, "lift_pct": lift})
    )


def approx_active_counts(tables: Tables, log2_registers: int = 13) -> DataFrame:
    """Estimate distinct drivers and customers per hour, day, month and overall, with exact trip counts.

    Trips are scanned once into hourly HyperLogLog sketches, which are merged for the coarser grains. The default sketch
    size has a standard error of about 1.2%.
    """
    index = F.col("hour_index")
    day = date_from_index(index).cast("string")
    periods = {
        "hour": F.format_string("%s %02d", day, hour_from_index(index)),
        "day": day,
        "month": month_label(date_from_index(index)),
        "all": F.lit("all"),
    }
    grains = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), period.alias("period"))
            for grain, period in periods.items()
        )
    )
    id_columns = {"active_drivers": "driver_id", "active_customers": "customer_id"}
    return (
        with_driver(tables["trips"].filter(is_completed()), tables["vehicles"])
        .groupBy(hour_index("start_ts").alias("hour_index"))
        .agg(
            F.count("*").alias("trips"),
            *(
                F.hll_sketch_agg(column, log2_registers).alias(metric)
                for metric, column in id_columns.items()
            ),
        )
        .select(F.inline(grains), "trips", *id_columns)
        .groupBy("grain", "period")
        .agg(
            F.sum("trips").alias("trips"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
                for metric in id_columns
            ),
        )
    )

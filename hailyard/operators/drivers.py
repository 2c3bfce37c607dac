"""Driver performance and ratings.

Trips have no driver column and are attributed to the vehicle's current owner. Transferring a vehicle therefore
reassigns its trip history, and a trip whose vehicle or owner is missing is not attributed to any driver.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hailyard.functions.clock import month_label, month_of
from hailyard.functions.money import safe_divide, rounded_ratio, sum_amount
from hailyard.functions.text import full_name
from hailyard.functions.trips import is_completed
from hailyard.operators.rules import is_valid_score
from hailyard.plans.lookup import lookup_join, prefilter_by_keys
from hailyard.sources.layout import started_between
from hailyard.sources.tables import Tables

RATING_TYPE = DecimalType(5, 2)


def with_driver(trips: DataFrame, vehicles: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `driver_id` of each trip's vehicle owner. A left join keeps unmatched trips with a null `driver_id`."""
    return lookup_join(
        trips,
        vehicles.select("vehicle_id", "driver_id"),
        "vehicle_id",
        how,
        spread_by="trip_id",
    )


def driver_names(drivers: DataFrame) -> DataFrame:
    return drivers.select("driver_id", full_name().alias("driver_name"))


def _aggregate_driver_performance(
    trips: DataFrame, ratings: DataFrame, vehicles: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute driver metrics, pre-aggregating ratings per trip and trips per vehicle so that join keys are unique."""
    per_trip = ratings.groupBy("trip_id").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("scores")
    )
    per_vehicle = (
        trips.filter(is_completed())
        .join(per_trip, "trip_id", "left")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in ("final_fare", "score_sum", "scores"))
        )
    )
    per_driver = (
        per_vehicle.join(vehicles.select("vehicle_id", "driver_id"), "vehicle_id")
        .groupBy("driver_id")
        .agg(
            F.sum("trips").alias("completed_trips"),
            sum_amount("final_fare").alias("revenue"),
            rounded_ratio(F.sum("score_sum"), F.sum("scores"), RATING_TYPE).alias(
                "avg_rating"
            ),
        )
    )
    return (
        driver_names(drivers)
        .join(per_driver, "driver_id")
        .orderBy(F.desc_nulls_last("revenue"), "driver_id")
    )


def driver_leaderboard(tables: Tables) -> DataFrame:
    """Return the completed trip count, revenue and mean rating per active driver, ordered by descending revenue.

    Ratings are attributed to the trip's driver, and scores are not validated. Unrated drivers have a null rating.
    """
    active_drivers = tables["drivers"].filter(F.col("status") == "active")
    return _aggregate_driver_performance(
        tables["trips"], tables["ratings"], tables["vehicles"], active_drivers
    )


def top_drivers(tables: Tables, first_day: date, last_day: date, n: int) -> DataFrame:
    """Return the top `n` drivers by revenue from `first_day` to `last_day`.

    Unlike the leaderboard, this includes inactive drivers and reports a rating of 0 for unrated drivers.
    """
    trips = started_between(tables["trips"], first_day, last_day)
    ratings = prefilter_by_keys(
        tables["ratings"].select("trip_id", "score"), trips, "trip_id"
    )
    return (
        _aggregate_driver_performance(
            trips, ratings, tables["vehicles"], tables["drivers"]
        )
        .limit(n)
        .fillna({"avg_rating": 0})
    )


def driver_rating_trend(ratings: DataFrame) -> DataFrame:
    """Return the monthly and cumulative count and mean of valid scores, by the `driver_id` recorded on the rating."""
    monthly = (
        ratings.filter(is_valid_score(F.col("score")))
        .groupBy("driver_id", month_of("rated_ts").alias("month_start"))
        .agg(F.count("*").alias("ratings"), F.sum("score").alias("score_sum"))
    )
    running_window = Window.partitionBy("driver_id").orderBy("month_start")
    return monthly.select(
        "driver_id",
        month_label("month_start").alias("month"),
        "ratings",
        safe_divide(F.col("score_sum"), F.col("ratings")).alias("avg_score"),
        F.sum("ratings").over(running_window).alias("ratings_to_date"),
        safe_divide(
            F.sum("score_sum").over(running_window),
            F.sum("ratings").over(running_window),
        ).alias("avg_score_to_date"),
    )


def rating_owner_mismatch(tables: Tables) -> DataFrame:
    """Return ratings whose driver or customer differs from the trip's, for example after a vehicle is sold."""
    owners = with_driver(tables["trips"], tables["vehicles"], "left").select(
        "trip_id",
        F.col("driver_id").alias("current_driver_id"),
        F.col("customer_id").alias("trip_customer_id"),
    )
    driver_differs = F.col("driver_id") != F.col("current_driver_id")
    customer_differs = F.col("customer_id") != F.col("trip_customer_id")
    mismatch = (
        F.when(driver_differs & customer_differs, "both")
        .when(driver_differs, "driver")
        .otherwise("customer")
    )
    return (
        lookup_join(
            tables["ratings"], owners, "trip_id", "inner", spread_by="rating_id"
        )
        .filter(driver_differs | customer_differs)
        .select(
            "rating_id",
            "trip_id",
            F.col("driver_id").alias("rated_driver_id"),
            "current_driver_id",
            F.col("customer_id").alias("rated_customer_id"),
            "trip_customer_id",
            mismatch.alias("mismatch"),
        )
    )

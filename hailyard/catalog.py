"""Register the tables, views, reports and fare formula for use from `spark.sql`."""

from pyspark.sql import DataFrame, SparkSession

from hailyard.functions.fares import FLAT_CHARGE, PER_KM, PER_MINUTE
from hailyard.operators import demand, drivers, revenue
from hailyard.sources.layout import START_MONTH, with_partition_column
from hailyard.sources.schemas import TABLES
from hailyard.sources.tables import Tables

VIEWS = {
    "daily_revenue": lambda tables: revenue.daily_revenue(tables["trips"]),
    "driver_leaderboard": drivers.driver_leaderboard,
    "demand_by_hour": lambda tables: demand.demand_by_hour(tables["trips"]),
}

# Spark inlines SQL functions into the calling query, so these run as fast as the equivalent DataFrame operators.
# A function argument can't be used as a LIMIT, so `top_drivers` ranks drivers within revenue buckets 0.4% wide (fewer
# than 20,000 in total) and offsets each rank by the number of drivers in higher buckets.
_FUNCTIONS = (
    f"""
    dynamic_fare(distance_km DECIMAL(10,2), duration_min BIGINT, demand_factor DECIMAL(3,2)) RETURNS DECIMAL(10,2)
    RETURN try_cast(
        try_cast({FLAT_CHARGE} + {PER_KM} * distance_km + {PER_MINUTE} * duration_min AS DECIMAL(10,2)) * demand_factor
        AS DECIMAL(10,2))
    """,
    """
    elapsed_minutes(since TIMESTAMP_NTZ, until TIMESTAMP_NTZ) RETURNS BIGINT
    RETURN CAST(until - since AS BIGINT) DIV 60
    """,
    """
    completed_between(from_day DATE, to_day DATE) RETURNS TABLE
    RETURN SELECT * EXCEPT (start_month) FROM trips_by_month
    WHERE status = 'completed'
      AND start_month BETWEEN substring_index(string(from_day), '-', 2) AND substring_index(string(to_day), '-', 2)
      AND start_ts >= CAST(from_day AS TIMESTAMP_NTZ) AND start_ts < CAST(to_day + 1 AS TIMESTAMP_NTZ)
    """,
    """
    revenue_report(from_day DATE, to_day DATE) RETURNS TABLE
    RETURN SELECT to_date(start_ts) AS day, count(*) AS completed_trips, sum(final_fare) AS revenue,
                  CAST(try_divide(sum(final_fare), count(final_fare)) AS DECIMAL(8,2)) AS avg_fare
    FROM completed_between(from_day, to_day)
    GROUP BY ALL
    ORDER BY day
    """,
    """
    top_drivers(from_day DATE, to_day DATE, n INT) RETURNS TABLE
    RETURN WITH driven AS (
        SELECT trip_id, vehicle_id, final_fare FROM completed_between(from_day, to_day)
    ), scored AS (
        SELECT trip_id, sum(score) AS score_sum, count(score) AS scores FROM ratings
        WHERE trip_id >= (SELECT min(trip_id) FROM driven) AND trip_id <= (SELECT max(trip_id) FROM driven)
        GROUP BY trip_id
    ), per_vehicle AS (
        SELECT vehicle_id, count(*) AS trips, sum(final_fare) AS revenue,
               sum(score_sum) AS score_sum, sum(scores) AS scores
        FROM driven LEFT JOIN scored USING (trip_id)
        GROUP BY vehicle_id
    ), per_driver AS (
        SELECT driver_id, sum(trips) AS completed_trips, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
               CAST(try_divide(CAST(sum(score_sum) AS DECIMAL(20,2)), sum(scores)) AS DECIMAL(5,2)) AS avg_rating
        FROM per_vehicle JOIN vehicles USING (vehicle_id)
        GROUP BY driver_id
    ), banded AS (
        SELECT *, coalesce(floor(256 * sign(revenue) * log1p(abs(revenue))), -99999) AS band
        FROM per_driver JOIN drivers USING (driver_id)
    ), bands AS (
        SELECT band, sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS higher FROM banded GROUP BY band
    ), ranked AS (
        SELECT *, higher + row_number() OVER (PARTITION BY band ORDER BY revenue DESC, driver_id) AS place
        FROM banded JOIN bands USING (band)
        WHERE higher < n
    )
    SELECT driver_id, first_name || ' ' || last_name AS driver_name, completed_trips, revenue,
           coalesce(avg_rating, 0.00) AS avg_rating
    FROM ranked
    WHERE place <= n
    ORDER BY revenue DESC NULLS LAST, driver_id
    """,
)


def register_view(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Create or replace one of the three report views and return it."""
    VIEWS[name](tables).createOrReplaceTempView(name)
    return spark.table(name)


def register_sql(spark: SparkSession, tables: Tables) -> None:
    """Create or replace the following temporary views and functions in the session.

    - The six tables, and the views `daily_revenue`, `driver_leaderboard` and `demand_by_hour`.
    - `trips_by_month`: trips with the `start_month` column, which enables partition pruning in a warehouse.
    - The table functions `revenue_report(from_day, to_day)`, `top_drivers(from_day, to_day, n)` and
      `completed_between(from_day, to_day)`.
    - The scalar functions `dynamic_fare(distance_km, duration_min, demand_factor)` and `elapsed_minutes(since, until)`.
    """
    for name, table in TABLES.items():
        tables[name].select(table.columns).createOrReplaceTempView(name)
    trips = tables["trips"]
    (
        trips if START_MONTH in trips.columns else with_partition_column("trips", trips)
    ).createOrReplaceTempView("trips_by_month")
    for name in VIEWS:
        register_view(spark, tables, name)
    for definition in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")

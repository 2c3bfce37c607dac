"""Revenue, driver and pricing reports."""

from pyspark.sql import DataFrame, SparkSession

from hailyard import catalog
from hailyard.functions.fares import DEMAND_FACTORS
from hailyard.operators import drivers, pricing, revenue
from hailyard.queries.defaults import REPORT_PERIOD, SETTINGS
from hailyard.queries.terms import (
    BAND_SQL,
    BAND_FACTOR_SQL,
    COMPLETED_TRIPS_SQL,
    IN_REPORT_PERIOD_SQL,
    DURATION_MINUTES_SQL,
    dynamic_fare_sql,
    rounded_ratio_sql,
)
from hailyard.sources.tables import TableFolder, load


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the daily_revenue view: trip count, revenue, mean fare and cancellations per day."""
    return catalog.register_view(spark, TableFolder(spark, folder), "daily_revenue")


DAILY_REVENUE_SQL = """
SELECT start_ts::DATE AS day, count(*) AS total_trips, sum(final_fare)::DECIMAL(18,2) AS total_revenue,
       avg(final_fare) AS avg_fare, count(*) FILTER (status = 'cancelled') AS cancelled_trips
FROM trips WHERE status IN ('completed', 'cancelled')
GROUP BY day ORDER BY day
"""


def revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed trip count, revenue and mean fare for each day of the report period."""
    return revenue.revenue_report(load(spark, folder, "trips"), *REPORT_PERIOD)


REVENUE_REPORT_SQL = f"""
SELECT start_ts::DATE AS day, count(*) AS completed_trips, sum(final_fare)::DECIMAL(18,2) AS revenue,
       {rounded_ratio_sql("sum(final_fare)", "count(final_fare)", 8, 2)} AS avg_fare
FROM {COMPLETED_TRIPS_SQL} WHERE {IN_REPORT_PERIOD_SQL}
GROUP BY day ORDER BY day
"""


def _driver_performance_sql(condition: str) -> str:
    return f"""
SELECT d.driver_id, d.first_name || ' ' || d.last_name AS driver_name, count(*) AS completed_trips,
       sum(final_fare)::DECIMAL(18,2) AS revenue, {rounded_ratio_sql("sum(points)", "sum(scores)", 5, 2)} AS avg_rating
FROM {COMPLETED_TRIPS_SQL} t JOIN vehicles v USING (vehicle_id) JOIN drivers d USING (driver_id)
LEFT JOIN (SELECT trip_id, sum(score) AS points, count(*) AS scores FROM ratings GROUP BY trip_id) USING (trip_id)
WHERE {condition}
GROUP BY 1, 2
"""


def driver_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the driver_leaderboard view: completed trips, revenue and mean rating per active driver."""
    return catalog.register_view(
        spark, TableFolder(spark, folder), "driver_leaderboard"
    )


DRIVER_LEADERBOARD_SQL = (
    _driver_performance_sql("d.status = 'active'")
    + "ORDER BY revenue DESC NULLS LAST, d.driver_id"
)


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 drivers by revenue in the report period."""
    return drivers.top_drivers(
        TableFolder(spark, folder), *REPORT_PERIOD, SETTINGS.top_n
    )


TOP_DRIVERS_SQL = f"""
SELECT * REPLACE (coalesce(avg_rating, 0)::DECIMAL(5,2) AS avg_rating) FROM ({_driver_performance_sql(IN_REPORT_PERIOD_SQL)})
ORDER BY revenue DESC NULLS LAST, driver_id LIMIT {SETTINGS.top_n}
"""


def driver_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's monthly and cumulative mean rating."""
    return drivers.driver_rating_trend(load(spark, folder, "ratings"))


DRIVER_RATING_TREND_SQL = """
SELECT driver_id, strftime(rated_ts, '%Y-%m') AS month, count(*) AS ratings, avg(score) AS avg_score,
       (sum(count(*)) OVER to_date)::BIGINT AS ratings_to_date,
       sum(sum(score)) OVER to_date / sum(count(*)) OVER to_date AS avg_score_to_date
FROM ratings WHERE score BETWEEN 1 AND 5
GROUP BY 1, 2 WINDOW to_date AS (PARTITION BY driver_id ORDER BY strftime(rated_ts, '%Y-%m'))
"""


def rating_owner_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find ratings that do not match the trip's customer or the current driver of the trip's vehicle."""
    return drivers.rating_owner_mismatch(TableFolder(spark, folder))


RATING_OWNER_MISMATCH_SQL = """
SELECT rating_id, trip_id, r.driver_id AS rated_driver_id, v.driver_id AS current_driver_id,
       r.customer_id AS rated_customer_id, t.customer_id AS trip_customer_id,
       CASE WHEN r.customer_id = t.customer_id THEN 'driver' WHEN r.driver_id <> v.driver_id THEN 'both'
            ELSE 'customer' END AS mismatch
FROM ratings r JOIN trips t USING (trip_id) LEFT JOIN vehicles v USING (vehicle_id)
WHERE r.driver_id <> v.driver_id OR r.customer_id <> t.customer_id
"""


def price_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's dynamic fare at normal, high and low demand."""
    band_by_column = {"fare_normal": "normal", "fare_high": "peak", "fare_low": "low"}
    factors = {column: DEMAND_FACTORS[band] for column, band in band_by_column.items()}
    return pricing.price_trips(load(spark, folder, "trips"), **factors).select(
        "trip_id", "duration_min", *factors
    )


PRICE_TRIPS_SQL = f"""
SELECT trip_id, {DURATION_MINUTES_SQL} AS duration_min,
       {dynamic_fare_sql("1.00")} AS fare_normal, {dynamic_fare_sql("1.50")} AS fare_high, {dynamic_fare_sql("0.80")} AS fare_low
FROM trips
"""


def demand_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's demand band, weekend flag and demand factor."""
    return pricing.demand_bands(load(spark, folder, "trips")).select(
        "trip_id", "band", "is_weekend", "demand_factor"
    )


DEMAND_BANDS_SQL = f"""
SELECT trip_id, {BAND_SQL} AS band, isodow(start_ts) >= 6 AS is_weekend, {BAND_FACTOR_SQL} AS demand_factor FROM trips
"""


def dynamic_pricing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual revenue with revenue under dynamic pricing, by month, demand band and weekend flag."""
    return pricing.dynamic_pricing_impact(load(spark, folder, "trips"))


DYNAMIC_PRICING_IMPACT_SQL = f"""
SELECT strftime(start_ts, '%Y-%m') AS month, {BAND_SQL} AS band, isodow(start_ts) >= 6 AS is_weekend, count(*) AS trips,
       sum(final_fare)::DECIMAL(18,2) AS charged_revenue, sum(dynamic)::DECIMAL(18,2) AS dynamic_revenue,
       sum(dynamic - final_fare)::DECIMAL(18,2) AS difference, count(*) FILTER (dynamic > final_fare) AS dearer_trips
FROM (
    SELECT *, round(round(5.00 + 1.50 * distance_km + 0.20 * {DURATION_MINUTES_SQL}::DECIMAL(20,0), 2) * {BAND_FACTOR_SQL}, 2) AS dynamic
    FROM {COMPLETED_TRIPS_SQL} WHERE end_ts > start_ts AND distance_km IS NOT NULL AND final_fare IS NOT NULL
)
GROUP BY 1, 2, 3
"""


def register_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL catalog and compare daily revenue with the revenue report and fare formula totals."""
    catalog.register_sql(spark, TableFolder(spark, folder))
    return spark.sql(f"""
        WITH formula AS (
            SELECT to_date(start_ts) AS day,
                   sum(dynamic_fare(distance_km, elapsed_minutes(start_ts, end_ts), 1.00)) AS formula_revenue
            FROM trips WHERE status = 'completed'
            GROUP BY day
        )
        SELECT day, total_trips, total_revenue, report.revenue AS report_revenue, formula_revenue
        FROM daily_revenue
        LEFT JOIN revenue_report(DATE '{REPORT_PERIOD[0]}', DATE '{REPORT_PERIOD[1]}') AS report USING (day)
        LEFT JOIN formula USING (day)
        """)


REGISTER_SQL_SQL = f"""
SELECT start_ts::DATE AS day, count(*) AS total_trips, sum(final_fare)::DECIMAL(18,2) AS total_revenue,
       (sum(final_fare) FILTER (status = 'completed' AND {IN_REPORT_PERIOD_SQL}))::DECIMAL(18,2) AS report_revenue,
       (sum({dynamic_fare_sql("1.00")}) FILTER (status = 'completed'))::DECIMAL(20,2) AS formula_revenue
FROM trips WHERE status IN ('completed', 'cancelled')
GROUP BY day
"""

"""Queries that backfill each streaming job from a full table in several micro-batches and read its output."""

from pyspark.sql import DataFrame, SparkSession

from hailyard.queries.changes import CURRENT_TRIPS, JUDGED_CHANGES
from hailyard.queries.defaults import new_warehouse
from hailyard.queries.demand import DEMAND_FEATURES_SQL
from hailyard.queries.intake import FAILED_TRIP_RULES
from hailyard.queries.reports import DAILY_REVENUE_SQL
from hailyard.queries.speeds import THRESHOLD
from hailyard.queries.terms import (
    BAND_FACTOR_SQL,
    COMPLETED_TRIPS_SQL,
    DURATION_MINUTES_SQL,
    SPEED_SQL,
    dynamic_fare_sql,
)
from hailyard.streaming.index import STREAMS

_NEW_ROWS = "(SELECT change_id, trip_id, old_row, unnest(new_row) FROM trip_changes)"


def validate_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return every incoming trip with all the validation rules it fails."""
    return STREAMS["validate_trip_stream"].backfill(
        folder, new_warehouse(spark, folder)
    )


VALIDATE_TRIP_STREAM_SQL = f"""
SELECT *, failed_rules = '' AS is_valid FROM (SELECT intake_id, {FAILED_TRIP_RULES} AS failed_rules FROM trip_intake)
"""


def daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, updated incrementally as trips arrive."""
    return STREAMS["daily_revenue_stream"].backfill(
        folder, new_warehouse(spark, folder)
    )


DAILY_REVENUE_STREAM_SQL = DAILY_REVENUE_SQL


def demand_features_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly forecasting features, updated incrementally as trips arrive."""
    return STREAMS["demand_features_stream"].backfill(
        folder, new_warehouse(spark, folder)
    )


DEMAND_FEATURES_STREAM_SQL = DEMAND_FEATURES_SQL


def audit_fare_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fare audit log from the change feed's before and after images."""
    return STREAMS["audit_fare_stream"].backfill(
        folder, new_warehouse(spark, folder, tables=[])
    )


AUDIT_FARE_STREAM_SQL = f"""
SELECT DISTINCT change_id, trip_id, old_row.base_fare AS old_base_fare, new_row.base_fare AS new_base_fare,
       old_row.final_fare AS old_final_fare, new_row.final_fare AS new_final_fare, changed_ts, changed_by
FROM trip_changes
WHERE (old_base_fare <> new_base_fare OR old_final_fare <> new_final_fare)
  AND change_id IN (SELECT change_id FROM {JUDGED_CHANGES} WHERE NOT is_refused)
"""


def price_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dynamic fare for each trip completion event as it arrives."""
    return STREAMS["price_trip_stream"].backfill(folder, new_warehouse(spark, folder))


PRICE_TRIP_STREAM_SQL = f"""
SELECT DISTINCT change_id, trip_id, {DURATION_MINUTES_SQL} AS duration_min, {BAND_FACTOR_SQL} AS demand_factor,
       {dynamic_fare_sql(BAND_FACTOR_SQL)} AS dynamic_fare
FROM {_NEW_ROWS} WHERE status = 'completed' AND end_ts > start_ts AND old_row.status IS DISTINCT FROM 'completed'
"""


def speed_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each incoming change whose trip speed exceeds the threshold derived from stored trips."""
    return STREAMS["speed_alert_stream"].backfill(folder, new_warehouse(spark, folder))


SPEED_ALERT_STREAM_SQL = f"""
FROM (SELECT DISTINCT change_id, trip_id, {SPEED_SQL} AS speed_kmh, {THRESHOLD} AS threshold_kmh
      FROM {_NEW_ROWS} WHERE status = 'completed')
WHERE speed_kmh > threshold_kmh
"""


def upsert_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert trips from the out-of-order change feed and return their current state."""
    return STREAMS["upsert_trip_stream"].backfill(
        folder, new_warehouse(spark, folder, tables=["trips"])
    )


UPSERT_TRIP_STREAM_SQL = (
    f"SELECT * EXCLUDE (change_id), change_id AS last_change_id FROM {CURRENT_TRIPS}"
)


def driver_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's average rating, updated incrementally as ratings arrive."""
    return STREAMS["driver_rating_stream"].backfill(
        folder, new_warehouse(spark, folder)
    )


DRIVER_RATING_STREAM_SQL = f"""
WITH kept AS (SELECT trip_id, arg_min(score, rating_id) AS kept_score FROM ratings GROUP BY trip_id),
     sent AS (
         SELECT trip_id, arg_min(score, intake_id) AS sent_score FROM rating_intake
         WHERE score BETWEEN 1 AND 5 GROUP BY trip_id
     )
SELECT driver_id, count(*) AS rated_trips, count(*) FILTER (kept_score IS NULL) AS new_ratings,
       avg(coalesce(kept_score, sent_score)) AS avg_rating
FROM {COMPLETED_TRIPS_SQL} JOIN vehicles USING (vehicle_id) LEFT JOIN kept USING (trip_id) LEFT JOIN sent USING (trip_id)
WHERE coalesce(kept_score, sent_score) IS NOT NULL
GROUP BY driver_id
"""

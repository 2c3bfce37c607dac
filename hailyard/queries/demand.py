"""Queries for demand by time and location, and for fleet utilization."""

from pyspark.sql import DataFrame, SparkSession

from hailyard import catalog
from hailyard.operators import demand, fleet
from hailyard.queries.defaults import CAMPAIGN_PERIOD
from hailyard.queries.speeds import THRESHOLD
from hailyard.queries.terms import COMPLETED_TRIPS_SQL, SPEED_SQL
from hailyard.sources.tables import TableFolder, load

DRIVEN = f"(SELECT * FROM {COMPLETED_TRIPS_SQL} WHERE end_ts > start_ts)"


def demand_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed trip count and mean fare per hour of day, using the `demand_by_hour` view."""
    return catalog.register_view(spark, TableFolder(spark, folder), "demand_by_hour")


DEMAND_BY_HOUR_SQL = f"""
SELECT hour(start_ts)::INT AS hour, count(*) AS total_trips, avg(final_fare) AS avg_fare
FROM {COMPLETED_TRIPS_SQL} GROUP BY 1 ORDER BY 1
"""


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hours of the day by completed trip count."""
    return demand.peak_hours(demand.demand_by_hour(load(spark, folder, "trips")))


PEAK_HOURS_SQL = f"""
SELECT hour, total_trips, (row_number() OVER (ORDER BY total_trips DESC, hour))::INT AS hour_rank
FROM ({DEMAND_BY_HOUR_SQL}) ORDER BY hour_rank
"""


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed trip count, mean fare and distinct driver count per date and hour."""
    return demand.hourly_demand(TableFolder(spark, folder))


HOURLY_DEMAND_SQL = f"""
SELECT start_ts::DATE AS day, hour(start_ts)::INT AS hour, (dayofweek(start_ts) + 1)::INT AS day_of_week,
       count(*) AS trips, avg(final_fare) AS avg_fare, count(DISTINCT driver_id) AS unique_drivers
FROM {COMPLETED_TRIPS_SQL} JOIN vehicles USING (vehicle_id)
GROUP BY 1, 2, 3
"""


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly demand features for forecasting, including the previous clock hour's demand."""
    return demand.demand_features(TableFolder(spark, folder))


DEMAND_FEATURES_SQL = f"""
SELECT h.*, coalesce(earlier.trips, 0) AS prev_hour_trips
FROM ({HOURLY_DEMAND_SQL}) h
LEFT JOIN (SELECT date_trunc('hour', start_ts) AS began, count(*) AS trips FROM {COMPLETED_TRIPS_SQL} GROUP BY 1) earlier
  ON began = h.day + to_hours(h.hour - 1)
ORDER BY h.day, h.hour
"""


def demand_features_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly demand series with a one-row lag, a time index and a first-week flag."""
    return demand.demand_features_observed(hourly_demand(spark, folder))


DEMAND_FEATURES_OBSERVED_SQL = f"""
SELECT *, lag(trips) OVER series AS prev_hour_trips, row_number() OVER series - 1 AS time_index,
       row_number() OVER series - 1 <= 168 AS first_week
FROM ({HOURLY_DEMAND_SQL}) WINDOW series AS (ORDER BY day, hour)
QUALIFY time_index >= 1 ORDER BY time_index
"""


def demand_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first week of hourly demand and its lag, for plotting the daily pattern."""
    return demand.demand_slice(demand_features_observed(spark, folder))


DEMAND_SLICE_SQL = f"""
SELECT time_index, day, hour, trips, prev_hour_trips FROM ({DEMAND_FEATURES_OBSERVED_SQL})
WHERE first_week ORDER BY time_index
"""


def clean_demand_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled hourly series that excludes speed outliers, with next-hour demand as the target."""
    return demand.clean_demand_series(load(spark, folder, "trips"))


CLEAN_DEMAND_SERIES_SQL = f"""
WITH marked AS (
    SELECT date_trunc('hour', start_ts) AS began, coalesce({SPEED_SQL} > {THRESHOLD}, false) AS is_outlier FROM {COMPLETED_TRIPS_SQL}
), counts AS (
    SELECT began::DATE AS day, hour(began)::INT AS hour, (dayofweek(began) + 1)::INT AS day_of_week,
           count(*) FILTER (NOT is_outlier) AS trips, count(*) FILTER (is_outlier) AS removed_trips
    FROM (SELECT unnest(generate_series(min(began), max(began), INTERVAL 1 HOUR)) AS began FROM marked)
    LEFT JOIN marked USING (began)
    GROUP BY began
)
SELECT *, lag(trips) OVER series AS prev_hour_trips, lead(trips) OVER series AS next_hour_trips
FROM counts WINDOW series AS (ORDER BY day, hour)
"""


def weekly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return average demand per hour of the week, with a seasonal index relative to the overall hourly average."""
    return demand.weekly_demand_profile(load(spark, folder, "trips"))


WEEKLY_DEMAND_PROFILE_SQL = f"""
WITH series AS (SELECT day_of_week, hour, trips + removed_trips AS trips FROM ({CLEAN_DEMAND_SERIES_SQL}))
SELECT day_of_week, hour, count(*) AS weeks, sum(trips)::BIGINT AS total_trips, avg(trips) AS avg_trips,
       min(trips) AS min_trips, max(trips) AS max_trips, avg_trips / (SELECT avg(trips) FROM series) AS seasonal_index
FROM series GROUP BY 1, 2 ORDER BY 1, 2
"""


def campaign_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the campaign's demand lift per hour of day, using the preceding four weeks as the baseline."""
    return demand.campaign_lift(load(spark, folder, "trips"), *CAMPAIGN_PERIOD)


CAMPAIGN_LIFT_SQL = f"""
SELECT h::INT AS hour,
       count(*) FILTER (start_ts::DATE BETWEEN '{CAMPAIGN_PERIOD[0]}' AND '{CAMPAIGN_PERIOD[1]}') AS campaign_trips,
       count(*) FILTER (DATE '{CAMPAIGN_PERIOD[0]}' - start_ts::DATE BETWEEN 1 AND 28) AS baseline_trips,
       baseline_trips / 4 AS expected_trips,
       (campaign_trips - expected_trips) * 100 / nullif(expected_trips, 0) AS lift_pct
FROM range(24) hours(h) LEFT JOIN {COMPLETED_TRIPS_SQL} ON hour(start_ts) = h
GROUP BY h
"""


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct driver and customer counts per hour, day, month and overall."""
    return demand.approx_active_counts(TableFolder(spark, folder))


def vehicle_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, cancellations, distance, revenue and ratings by vehicle type and month."""
    return fleet.vehicle_type_report(TableFolder(spark, folder))


VEHICLE_TYPE_REPORT_SQL = """
SELECT vehicle_type, strftime(start_ts, '%Y-%m') AS month,
       count(*) FILTER (done) AS completed_trips, count(*) FILTER (NOT done) AS cancelled_trips,
       count(DISTINCT vehicle_id) FILTER (done) AS active_vehicles,
       (sum(distance_km) FILTER (done))::DECIMAL(18,2) AS total_km,
       (sum(final_fare) FILTER (done))::DECIMAL(18,2) AS revenue,
       sum(points) FILTER (done) / sum(scores) FILTER (done) AS avg_rating
FROM (SELECT *, status = 'completed' AS done FROM trips WHERE status IN ('completed', 'cancelled'))
JOIN vehicles USING (vehicle_id)
LEFT JOIN (SELECT trip_id, sum(score) AS points, count(*) AS scores FROM ratings GROUP BY trip_id) USING (trip_id)
GROUP BY 1, 2
"""


def vehicle_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vehicle's busy time and revenue per busy hour, merging overlapping trip intervals."""
    return fleet.vehicle_performance(TableFolder(spark, folder))


VEHICLE_PERFORMANCE_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(start_ts < max(end_ts) OVER (
        PARTITION BY vehicle_id ORDER BY start_ts, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS overlapping
    FROM {DRIVEN}
), spells AS (
    SELECT vehicle_id, count(*) AS n, sum(final_fare) AS fares, epoch_us(max(end_ts)) - epoch_us(min(start_ts)) AS busy
    FROM (SELECT *, count_if(NOT overlapping) OVER (PARTITION BY vehicle_id ORDER BY start_ts, trip_id) AS spell
          FROM marked)
    GROUP BY vehicle_id, spell
)
SELECT vehicle_id, driver_id, coalesce(sum(n), 0)::BIGINT AS trips, coalesce(sum(fares), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(busy) // 1000000, 0)::BIGINT AS busy_seconds, coalesce(sum(n - 1), 0)::BIGINT AS overlapping_trips,
       revenue::DOUBLE * 3600 / nullif(busy_seconds, 0) AS revenue_per_hour
FROM vehicles LEFT JOIN spells USING (vehicle_id)
GROUP BY 1, 2
"""


def fleet_need(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent trips in each clock hour."""
    return fleet.fleet_need(load(spark, folder, "trips"))


FLEET_NEED_SQL = f"""
WITH present AS (
    SELECT start_ts, end_ts, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS began FROM {DRIVEN}
), events AS (
    SELECT began, start_ts, unnest([greatest(start_ts, began), end_ts]) AS moment, unnest([1, -1]) AS step FROM present
)
SELECT began::DATE AS day, hour(began)::INT AS hour, count(*) FILTER (step = 1 AND start_ts >= began) AS started_trips,
       count(*) FILTER (step = 1) AS active_trips, max(under_way)::BIGINT AS peak_concurrent
FROM (SELECT *, sum(step) OVER (PARTITION BY began ORDER BY moment) AS under_way FROM events)
GROUP BY began
"""


def zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickup and drop-off counts and their difference per grid cell and hour of day."""
    return fleet.zone_demand(load(spark, folder, "trips"))


ZONE_DEMAND_SQL = f"""
WITH stops AS (
    SELECT start_ts AS moment, origin_lat AS lat, origin_lon AS lon, true AS is_pickup FROM {COMPLETED_TRIPS_SQL}
    UNION ALL
    SELECT end_ts, dest_lat, dest_lon, false FROM {COMPLETED_TRIPS_SQL} WHERE end_ts IS NOT NULL
), cells AS (
    SELECT hour(moment)::INT AS hour, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
           count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM stops WHERE lat <> 0 OR lon <> 0 GROUP BY 1, 2, 3
)
SELECT *, pickups - dropoffs AS shortfall,
       (row_number() OVER (PARTITION BY hour ORDER BY pickups DESC, cell_lat, cell_lon))::INT AS demand_rank
FROM cells
"""

"""Trip speed statistics and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from hailyard.operators import speeds
from hailyard.queries.terms import (
    COMPLETED_TRIPS_SQL,
    DURATION_MINUTES_SQL,
    SPEED_SQL,
    rounded_ratio_sql,
)
from hailyard.sources.tables import TableFolder, load

MEASURED = f"(SELECT *, {DURATION_MINUTES_SQL} AS duration_min, {SPEED_SQL} AS speed_kmh FROM {COMPLETED_TRIPS_SQL} WHERE speed_kmh IS NOT NULL)"

# Clamp the mean: if all speeds are equal, floating-point error could put it just below them and flag them all as outliers.
MEAN = f"(SELECT greatest(avg(speed_kmh), min(speed_kmh)) FROM {MEASURED})"
THRESHOLD = f"(SELECT {MEAN} + 2 * stddev_pop(speed_kmh) FROM {MEASURED})"


def trip_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each completed trip's duration and mean speed."""
    return speeds.trip_speeds(load(spark, folder, "trips"))


TRIP_SPEEDS_SQL = f"""
SELECT trip_id, distance_km, {DURATION_MINUTES_SQL} AS duration_min, {SPEED_SQL} AS speed_kmh FROM {COMPLETED_TRIPS_SQL} WHERE duration_min >= 1
"""


def speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips with speeds more than two population standard deviations above the mean."""
    return speeds.speed_outliers(trip_speeds(spark, folder))


SPEED_OUTLIERS_SQL = f"""
SELECT *, {rounded_ratio_sql("distance_km * 60", "duration_min", 10, 1)} AS speed_kmh_rounded
FROM ({TRIP_SPEEDS_SQL}) WHERE speed_kmh > {THRESHOLD}
"""


def flag_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return all trip speeds, flagging those more than two sample standard deviations above the mean."""
    return speeds.flag_speeds(trip_speeds(spark, folder))


FLAG_SPEEDS_SQL = f"""
SELECT *, coalesce(speed_kmh > {MEAN} + 2 * stddev_samp(speed_kmh) OVER (), false) AS is_outlier
FROM ({TRIP_SPEEDS_SQL})
"""


def speed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean speed, standard deviation, threshold and outlier count for the population and sample variants."""
    return speeds.speed_stats(trip_speeds(spark, folder))


SPEED_STATS_SQL = f"""
WITH variants AS (
    SELECT unnest(['population', 'sample']) AS variant, count(*) AS speeds, {MEAN} AS mean_kmh,
           unnest([stddev_pop(speed_kmh), stddev_samp(speed_kmh)]) AS stddev_kmh
    FROM {MEASURED}
)
SELECT *, mean_kmh + 2 * stddev_kmh AS threshold_kmh,
       (SELECT count(*) FROM {MEASURED} WHERE speed_kmh > mean_kmh + 2 * stddev_kmh) AS outliers
FROM variants
"""


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips in 50 equal-width speed bins."""
    return speeds.speed_histogram(trip_speeds(spark, folder))


SPEED_HISTOGRAM_SQL = f"""
WITH fractions AS (
    SELECT speed_kmh, (distance_km * 100)::HUGEINT AS c, duration_min::HUGEINT AS m FROM {MEASURED}
), ranged AS (
    SELECT *, min(fractions) OVER () AS lo, max(fractions) OVER () AS hi FROM fractions
), counts AS (
    SELECT least(50, 1 + coalesce(50 * (c * lo.m - lo.c * m) * hi.m // nullif(m * (hi.c * lo.m - lo.c * hi.m), 0), 0))
           AS bin, count(*) AS trips
    FROM ranged GROUP BY 1
), bins AS (
    SELECT *, unnest(generate_series(1, size)) AS bin
    FROM (SELECT min(speed_kmh) AS lo, max(speed_kmh) AS hi, CASE WHEN lo = hi THEN 1 WHEN lo < hi THEN 50 END AS size
          FROM fractions)
)
SELECT bin::INT AS bin, lo + (hi - lo) * (bin - 1) / size AS lower_kmh, lo + (hi - lo) * bin / size AS upper_kmh,
       coalesce(trips, 0) AS trips
FROM bins LEFT JOIN counts USING (bin)
"""


def speed_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of trip speeds at 200 evenly spaced points."""
    return speeds.speed_density(trip_speeds(spark, folder))


SPEED_DENSITY_SQL = f"""
WITH kernels AS (
    SELECT speed_kmh AS v, min(v) OVER () AS lo, max(v) OVER () AS hi,
           stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM {MEASURED}
), curve AS (
    SELECT point::INT AS point, lo + (hi - lo) * (point - 1) / 199 AS speed_kmh,
           avg(exp(-pow((speed_kmh - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (SELECT *, unnest(generate_series(1, 200)) AS point FROM kernels WHERE lo < hi)
    GROUP BY 1, 2
)
SELECT point, speed_kmh, CASE WHEN density >= 1e-12 THEN density ELSE 0 END AS density FROM curve
"""


def distance_duration_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips and speed outliers by 5-minute duration bin and 2 km distance bin."""
    return speeds.distance_duration_grid(trip_speeds(spark, folder))


DISTANCE_DURATION_GRID_SQL = f"""
SELECT duration_min // 5 * 5 AS from_min, floor(distance_km * 0.5)::BIGINT * 2 AS from_km, count(*) AS trips,
       count(*) FILTER (is_outlier) AS outliers
FROM ({FLAG_SPEEDS_SQL}) WHERE distance_km IS NOT NULL
GROUP BY 1, 2
"""


def trim_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trim outliers iteratively and return every speed with the iteration that removed it, if any."""
    return speeds.trim_speed_outliers(trip_speeds(spark, folder))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate speed percentiles by hour of day."""
    return speeds.approx_speed_percentiles(load(spark, folder, "trips"))


def driver_outlier_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return drivers with speed outliers and their outlier rates, to identify unrealistic reported distances."""
    return speeds.driver_outlier_review(TableFolder(spark, folder))


DRIVER_OUTLIER_REVIEW_SQL = f"""
SELECT driver_id, first_name || ' ' || last_name AS driver_name, count(*) AS measured_trips,
       count(*) FILTER (is_outlier) AS outliers, outliers / measured_trips AS outlier_share,
       max(speed_kmh) AS max_speed_kmh, (sum(distance_km) FILTER (is_outlier))::DECIMAL(18,2) AS outlier_km,
       (sum(final_fare) FILTER (is_outlier))::DECIMAL(18,2) AS outlier_revenue
FROM (SELECT *, speed_kmh > {THRESHOLD} AS is_outlier FROM {MEASURED})
JOIN vehicles USING (vehicle_id) JOIN drivers USING (driver_id)
GROUP BY 1, 2 HAVING outliers > 0
"""

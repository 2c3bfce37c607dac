"""Trip speed distributions and outlier detection. Outliers suggest positioning errors or fraud.

Any `speeds` argument is the output of `trip_speeds`, either computed directly or read from its extract.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import safe_divide, sum_amount
from hailyard.functions.trips import (
    distance_units,
    duration_min,
    is_completed,
    speed_kmh,
)
from hailyard.operators.drivers import driver_names
from hailyard.plans.scratch import materialize
from hailyard.plans.sizing import get_shuffle_parallelism
from hailyard.sources.tables import Tables, empty_dataframe

# A speed can equal the threshold exactly, e.g. 70 in [30, 30, 30, 30, 70]. This relative tolerance prevents
# floating-point error in the mean and standard deviation from flagging it as an outlier.
ROUNDING_MARGIN = 1e-12

MIN_DENSITY = 1e-12


@dataclass(frozen=True)
class SpeedProfile:
    """Summary statistics for a set of speeds. All fields except `count` are None for an empty set."""

    count: int
    mean: float | None
    population_deviation: float | None
    sample_deviation: float | None
    lowest: float | None
    highest: float | None

    @classmethod
    def of(cls, speeds: DataFrame) -> "SpeedProfile":
        agg_fns = (F.count, F.avg, F.stddev_pop, F.stddev_samp, F.min, F.max)
        return cls(*speeds.agg(*(agg_fn("speed_kmh") for agg_fn in agg_fns)).first())

    def deviation(self, sample: bool = False) -> float | None:
        return self.sample_deviation if sample else self.population_deviation

    def threshold(self, k: float = 2, sample: bool = False) -> float | None:
        """Return the mean plus `k` standard deviations, or None if the standard deviation is undefined."""
        if self.deviation(sample) is None:
            return None
        return (
            self.highest
            if self.lowest == self.highest
            else self.mean + k * self.deviation(sample)
        )


def _with_margin(threshold: float) -> float:
    return threshold + abs(threshold) * ROUNDING_MARGIN


def faster_than(threshold: float | None) -> Column:
    """Return whether `speed_kmh` is strictly above `threshold`. The result is false, not null, if either is missing."""
    if threshold is None:
        return F.lit(False)
    return F.coalesce(F.col("speed_kmh") > _with_margin(threshold), F.lit(False))


def with_speed(trips: DataFrame) -> DataFrame:
    """Filter to completed trips and add `duration_min` and `speed_kmh`, which is null if it can't be computed."""
    completed = trips.filter(is_completed()).withColumn("duration_min", duration_min())
    return completed.withColumn(
        "speed_kmh", speed_kmh(distance_units(), F.col("duration_min"))
    )


def trip_speeds(trips: DataFrame) -> DataFrame:
    """Return the distance, duration in whole minutes and mean speed of completed trips lasting at least a minute.

    The speed is null if the distance is null.
    """
    meets_min_duration = F.col("end_ts") - F.col("start_ts") >= F.expr(
        "INTERVAL 1 MINUTE"
    )
    return with_speed(trips.filter(meets_min_duration)).select(
        "trip_id", "distance_km", "duration_min", "speed_kmh"
    )


def speed_outliers(speeds: DataFrame, k: float = 2) -> DataFrame:
    """Return trips faster than the mean plus `k` population standard deviations, with speed rounded to one decimal."""
    rounded_speed = (F.col("distance_km") * 60 / F.col("duration_min")).cast(
        "decimal(10,1)"
    )
    return speeds.filter(faster_than(SpeedProfile.of(speeds).threshold(k))).withColumn(
        "speed_kmh_rounded", rounded_speed
    )


def flag_speeds(speeds: DataFrame, k: float = 2) -> DataFrame:
    """Add `is_outlier`, which flags trips faster than the mean plus `k` sample standard deviations."""
    return speeds.withColumn(
        "is_outlier", faster_than(SpeedProfile.of(speeds).threshold(k, sample=True))
    )


def speed_stats(speeds: DataFrame, k: float = 2) -> DataFrame:
    """Return the mean, standard deviation, outlier threshold and outlier count, in population and sample variants."""
    profile = SpeedProfile.of(speeds)
    variants = [
        F.struct(
            F.lit(variant).alias("variant"),
            F.count("speed_kmh").alias("speeds"),
            F.lit(profile.mean).cast("double").alias("mean_kmh"),
            F.lit(profile.deviation(sample)).cast("double").alias("stddev_kmh"),
            F.lit(profile.threshold(k, sample)).cast("double").alias("threshold_kmh"),
            F.count_if(faster_than(profile.threshold(k, sample))).alias("outliers"),
        )
        for variant, sample in (("population", False), ("sample", True))
    ]
    return speeds.agg(F.array(*variants).alias("variants")).select(F.inline("variants"))


def speed_histogram(speeds: DataFrame, bins: int = 50) -> DataFrame:
    """Count trips in `bins` equal-width bins between the minimum and maximum speed, including empty bins.

    Bins include their lower edge, and the last also includes the maximum. If all speeds are equal, there is one bin.
    Binning uses integer arithmetic on distance and duration, so rounding can't put a boundary value in the wrong bin.
    """
    measured = speeds.dropna(subset="distance_km").withColumn("units", distance_units())
    bounds = [
        agg_fn(c, "speed_kmh")
        for agg_fn in (F.min_by, F.max_by)
        for c in ("units", "duration_min", "speed_kmh")
    ]
    low_units, low_minutes, min_speed, high_units, high_minutes, max_speed = (
        measured.agg(*bounds).first()
    )

    if min_speed == max_speed:
        bins = 0 if min_speed is None else 1
        bin_index = F.lit(0)
    else:
        units, minutes = (
            F.col(c).cast("decimal(38,0)") for c in ("units", "duration_min")
        )
        scaled_offset = (units * low_minutes - minutes * low_units) * high_minutes
        scaled_range = minutes * (high_units * low_minutes - low_units * high_minutes)
        bin_index = F.least(
            F.call_function("div", scaled_offset * bins, scaled_range), F.lit(bins - 1)
        )
    counts = (
        measured.groupBy("units", "duration_min")
        .count()
        .select(bin_index.alias("id"), "count")
    )
    empty_bins = speeds.sparkSession.range(bins, numPartitions=1).withColumn(
        "count", F.lit(0)
    )

    bin_id = F.col("id")
    return (
        counts.union(empty_bins)
        .groupBy(bin_id)
        .agg(F.sum("count").alias("trips"))
        .select(
            (bin_id + 1).cast("int").alias("bin"),
            _interpolate_speed(min_speed, max_speed, bin_id, bins).alias("lower_kmh"),
            _interpolate_speed(min_speed, max_speed, bin_id + 1, bins).alias(
                "upper_kmh"
            ),
            "trips",
        )
    )


def distance_duration_grid(
    speeds: DataFrame, cell_minutes: int = 5, cell_km: int = 2, k: float = 2
) -> DataFrame:
    """Count trips and outliers in a duration-by-distance grid, identifying each cell by its lower edges.

    Used to chart distance against duration when there are too many trips for a scatter plot. Outliers are those
    flagged by `flag_speeds`.
    """
    return (
        flag_speeds(speeds.dropna(subset="distance_km"), k)
        .groupBy(
            (F.floor(F.col("duration_min") / cell_minutes) * cell_minutes).alias(
                "from_min"
            ),
            (F.floor(distance_units() / (100 * cell_km)) * cell_km).alias("from_km"),
        )
        .agg(F.count("*").alias("trips"), F.count_if("is_outlier").alias("outliers"))
    )


def _interpolate_speed(
    min_speed: float | None, max_speed: float | None, index: Column, steps: int
) -> Column:
    """Linearly interpolate the speed at step `index` of `steps`. The final step returns exactly `max_speed`."""
    low = F.lit(min_speed).cast("double")
    high = F.lit(max_speed).cast("double")
    return F.when(index == steps, high).otherwise(
        low + F.try_divide((high - low) * index, F.lit(steps))
    )


def _trips_per_speed(speeds: DataFrame) -> DataFrame:
    return (
        speeds.groupBy("speed_kmh")
        .agg(F.count("speed_kmh").alias("trips"))
        .filter(F.col("trips") > 0)
    )


def speed_density(speeds: DataFrame, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid over the speed range, using Scott's rule.

    Each distinct speed is exploded only to the grid points within the kernel's cutoff radius, beyond which it can't
    affect a reported density in double precision. The result is empty if there are fewer than two distinct speeds.
    """
    spark = speeds.sparkSession
    profile = SpeedProfile.of(speeds)
    if profile.lowest == profile.highest:
        return empty_dataframe(spark, "point int, speed_kmh double, density double")

    bandwidth = profile.sample_deviation * profile.count ** (-1 / 5)
    kernel_peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    kernel_radius = bandwidth * math.sqrt(
        2 * math.log(kernel_peak / math.ulp(MIN_DENSITY))
    )
    step = (profile.highest - profile.lowest) / (points - 1)

    offset = F.col("speed_kmh") - profile.lowest
    first_index = F.greatest(F.floor((offset - kernel_radius) / step), F.lit(0))
    last_index = F.least(F.ceil((offset + kernel_radius) / step), F.lit(points - 1))
    grid_speed = _interpolate_speed(
        profile.lowest, profile.highest, F.col("id"), points - 1
    )
    z = (grid_speed - F.col("speed_kmh")) / bandwidth
    densities = (
        _trips_per_speed(speeds)
        .withColumn("id", F.explode(F.sequence(first_index, last_index)))
        .groupBy("id")
        .agg(
            (
                F.sum(F.col("trips") * F.exp(-z * z / 2))
                * (kernel_peak / profile.count)
            ).alias("density")
        )
    )
    return (
        spark.range(points, numPartitions=1)
        .join(densities, "id", "left")
        .select(
            (F.col("id") + 1).cast("int").alias("point"),
            grid_speed.alias("speed_kmh"),
            F.when(F.col("density") >= MIN_DENSITY, F.col("density"))
            .otherwise(0.0)
            .alias("density"),
        )
    )


def trim_speed_outliers(speeds: DataFrame, k: float = 2) -> DataFrame:
    """Trim outliers iteratively until none remain (sigma clipping), since extreme outliers mask milder ones.

    Returns every trip that has a speed, with `removed_round` set to the iteration that removed it, or null if it was
    retained. Iterations run on the counts per distinct speed, which are much smaller than the trip data.
    """
    cutoffs = _trimming_cutoffs(materialize(_trips_per_speed(speeds)), k)
    speed = F.col("speed_kmh")
    removed_round = F.lit(None).cast("int")
    if cutoffs:
        rounds_retained = F.size(
            F.filter(F.lit(cutoffs), lambda cutoff: speed <= cutoff)
        )
        removed_round = F.when(speed > cutoffs[-1], rounds_retained + 1)
    return speeds.dropna(subset="distance_km").select(
        "trip_id", "speed_kmh", removed_round.alias("removed_round")
    )


def _trimming_cutoffs(speed_counts: DataFrame, k: float) -> list[float]:
    """Return the cutoff of each iteration that removes outliers, in descending order.

    Moments are computed about the minimum speed, which is never removed, to avoid catastrophic cancellation in the
    variance.
    """
    speed, weight = F.col("speed_kmh"), F.col("trips")
    min_speed = speed_counts.agg(F.min(speed)).first()[0]
    if min_speed is None:
        return []
    offset = speed - min_speed
    aggregates = [
        F.sum(weight),
        F.sum(weight * offset),
        F.sum(weight * offset * offset),
        F.max(speed),
    ]
    cutoffs, remaining = [], speed_counts
    while True:
        count, offset_sum, sum_of_squares, max_speed = remaining.agg(
            *aggregates
        ).first()
        mean_offset = offset_sum / count
        cutoff = _with_margin(
            min_speed
            + mean_offset
            + k * math.sqrt(max(sum_of_squares / count - mean_offset**2, 0))
        )
        if max_speed <= cutoff:
            return cutoffs
        cutoffs.append(cutoff)
        remaining = speed_counts.filter(speed <= cutoff)


def approx_speed_percentiles(trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 95th and 99th percentile speed per hour of day. The rank error is at most n/`accuracy`."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "speed_kmh", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_speed(trips)
        .select("trip_id", F.hour("start_ts").alias("hour"), "speed_kmh")
        # One task merges all sketches for an hour, so the sketch count should scale with cluster size, not table size.
        .repartition(get_shuffle_parallelism(trips.sparkSession), "trip_id")
        .groupBy("hour")
        .agg(
            F.count("speed_kmh").alias("speeds"),
            *(
                estimates[index].alias(f"p{percentile}_kmh")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .filter(F.col("speeds") > 0)
    )


def driver_outlier_review(tables: Tables, k: float = 2) -> DataFrame:
    """Summarize the count, share, distance and revenue of speed outliers for each driver with at least one.

    The threshold is computed over all trips, including those with no known driver.
    """
    measured = with_speed(tables["trips"])
    is_outlier = F.col("is_outlier")
    per_vehicle = (
        measured.withColumn(
            "is_outlier", faster_than(SpeedProfile.of(measured).threshold(k))
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("speed_kmh").alias("measured_trips"),
            F.count_if(is_outlier).alias("outliers"),
            F.max("speed_kmh").alias("max_speed_kmh"),
            F.sum(F.when(is_outlier, F.col("distance_km"))).alias("outlier_km"),
            F.sum(F.when(is_outlier, F.col("final_fare"))).alias("outlier_revenue"),
        )
    )
    per_driver = (
        per_vehicle.join(
            tables["vehicles"].select("vehicle_id", "driver_id"), "vehicle_id"
        )
        .groupBy("driver_id")
        .agg(
            F.sum("measured_trips").alias("measured_trips"),
            F.sum("outliers").alias("outliers"),
            safe_divide(F.sum("outliers"), F.sum("measured_trips")).alias(
                "outlier_share"
            ),
            F.max("max_speed_kmh").alias("max_speed_kmh"),
            sum_amount("outlier_km").alias("outlier_km"),
            sum_amount("outlier_revenue").alias("outlier_revenue"),
        )
    )
    return driver_names(tables["drivers"]).join(
        per_driver.filter(F.col("outliers") > 0), "driver_id"
    )

"""Cluster pickup positions into demand zones with scalable k-means++ (Bahmani et al. 2012).

Spark samples candidate centres from all distinct positions in rounds, with probability proportional to the trip count
and the squared distance to the nearest existing candidate. Sampling stops once the candidates fit the pickups far
better than the zones will. The best of several initializations is then refined by Lloyd's algorithm on all positions.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.trips import has_position, is_completed
from hailyard.plans.scratch import materialize

Position = tuple[float, float]

CANDIDATES_PER_ZONE = 8
NUM_STARTS = 4

# Sampling stops when the candidates' squared error is at most this fraction of the best initialization's error.
CANDIDATE_ERROR = 0.1

# Convergence tolerance in degrees: the maximum distance between a centre and the mean of its pickups.
TOLERANCE = 5e-4


def pickup_zones(trips: DataFrame, num_zones: int = 12) -> DataFrame:
    """Assign each completed trip with a known origin to the nearest of `num_zones` centres (Euclidean, in degrees).

    Zones are numbered from 1 by latitude, then longitude. No zone is empty, so there is at most one per distinct position.
    """
    pickups = trips.filter(is_completed() & has_position("origin")).select(
        "trip_id",
        F.col("origin_lat").cast("double").alias("lat"),
        F.col("origin_lon").cast("double").alias("lon"),
    )
    positions = materialize(
        pickups.groupBy("lat", "lon").agg(F.count("*").alias("weight"))
    )
    centres = (
        [(0.0, 0.0)]
        if positions.isEmpty()
        else _refine_centres(positions, _init_centres(positions, num_zones))
    )
    zone = F.col("zone")
    latitudes, longitudes = (F.lit(list(axis)) for axis in zip(*centres))
    return _with_zone(pickups, centres).select(
        "trip_id",
        zone,
        latitudes[zone - 1].alias("centre_lat"),
        longitudes[zone - 1].alias("centre_lon"),
    )


def _weighted_mean(axis: str) -> Column:
    return (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")).alias(axis)


def _with_zone(points: DataFrame, centres: list[Position]) -> DataFrame:
    """Add the 1-based index of the nearest centre as `zone` and the squared distance to it as `miss`."""

    def squared_distance(centre: Position) -> Column:
        delta_lat = F.col("lat") - centre[0]
        delta_lon = F.col("lon") - centre[1]
        return delta_lat * delta_lat + delta_lon * delta_lon

    with_distances = points.withColumn(
        "misses", F.array(*map(squared_distance, centres))
    ).withColumn("miss", F.array_min("misses"))
    return with_distances.withColumn(
        "zone", F.array_position("misses", F.col("miss")).cast("int")
    )


def _with_nearest_candidate(points: DataFrame, candidates: list[Position]) -> DataFrame:
    """Like `_with_zone`, but use an Arrow UDF to handle more centres than fit into Spark's generated code."""

    @F.arrow_udf("zone bigint, miss double")
    def find_nearest(lat: pa.Array, lon: pa.Array) -> pa.Array:
        lat, lon = lat.to_numpy(), lon.to_numpy()
        zones = np.zeros(len(lat), np.int64)
        min_sq_dist = np.full(len(lat), np.inf)
        for zone, (centre_lat, centre_lon) in enumerate(candidates, 1):
            sq_dist = (lat - centre_lat) ** 2 + (lon - centre_lon) ** 2
            zones[sq_dist < min_sq_dist] = zone
            np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
        return pa.StructArray.from_arrays([zones, min_sq_dist], ["zone", "miss"])

    return points.withColumn("nearest", find_nearest("lat", "lon")).select(
        *points.columns, "nearest.*"
    )


def _init_centres(positions: DataFrame, num_zones: int) -> list[Position]:
    candidates = []
    with_distances = positions.withColumn("miss", F.lit(1.0))
    error = F.col("weight") * F.col("miss")
    while True:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("lat", "lon", F.lit(len(candidates))), 11)
            + 1
        ) / 2**53
        ranked = with_distances.withColumn(
            "turn", F.try_divide(-F.log(uniform), error)
        ).orderBy(F.asc_nulls_last("turn"))
        candidates += [
            (row.lat, row.lon)
            for row in ranked.take(CANDIDATES_PER_ZONE * num_zones)
            if row.miss
        ]
        with_distances = _with_nearest_candidate(positions, candidates)
        clusters = (
            with_distances.groupBy("zone")
            .agg(
                _weighted_mean("lat"),
                _weighted_mean("lon"),
                F.sum("weight"),
                F.sum(error),
            )
            .collect()
        )
        _, lat, lon, weights, errors = np.array(sorted(clusters)).T
        rng = np.random.default_rng(0)
        starts = [
            _select_centres(
                np.stack([lat, lon], axis=1),
                weights,
                min(num_zones, len(clusters)),
                rng,
            )
            for _ in range(NUM_STARTS)
        ]
        min_error, centres = min(starts)
        if errors.sum() <= CANDIDATE_ERROR * min_error:
            return centres


def _select_centres(
    points: np.ndarray, weights: np.ndarray, num_zones: int, rng: np.random.Generator
) -> tuple[float, list[Position]]:
    """Select candidates by swap-based local search from a random start. Return their clusters' squared error and means."""
    costs = weights[:, None] * ((points[:, None] - points) ** 2).sum(axis=2)
    selected = rng.choice(len(points), num_zones, replace=False)
    prev_error = math.inf
    while (error := costs[:, selected].min(axis=1).sum()) < prev_error:
        prev_error = error
        for i in range(num_zones):
            costs_without_centre = costs[:, np.delete(selected, i)].min(
                axis=1, initial=math.inf, keepdims=True
            )
            selected[i] = np.minimum(costs, costs_without_centre).sum(axis=0).argmin()
    labels = np.unique(costs[:, selected].argmin(axis=1), return_inverse=True)[1]
    means = np.stack(
        [
            np.bincount(labels, weights * axis) / np.bincount(labels, weights)
            for axis in points.T
        ],
        axis=1,
    )
    return weights @ ((points - means[labels]) ** 2).sum(axis=1), list(
        map(tuple, means.tolist())
    )


def _refine_centres(points: DataFrame, centres: list[Position]) -> list[Position]:
    """Run Lloyd's algorithm, one aggregation per pass. Reseed an empty zone at the point farthest from its own centre."""
    while True:
        centres = sorted(centres)
        assigned = _with_zone(points, centres)
        mean_rows = (
            assigned.groupBy("zone")
            .agg(_weighted_mean("lat"), _weighted_mean("lon"))
            .collect()
        )
        means = {row.zone - 1: (row.lat, row.lon) for row in mean_rows}
        empty_zones = [i for i in range(len(centres)) if i not in means]
        if empty_zones:
            farthest = assigned.orderBy(F.desc("miss"), "lat", "lon").first()
            means[empty_zones[0]] = (farthest.lat, farthest.lon)
        elif all(
            math.dist(means[i], centre) <= TOLERANCE for i, centre in enumerate(centres)
        ):
            return centres
        centres = [means.get(i, centre) for i, centre in enumerate(centres)]

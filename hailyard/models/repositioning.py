"""Recommend where to reposition available drivers to meet the next hour's demand.

The map is partitioned into one-degree regions, each a 32 by 32 grid of cells about 3 km wide. A region's available
drivers are allocated to its cells in proportion to expected pickups. Surplus drivers are assigned to cells with a
deficit by a min-cost flow that minimizes the total distance from their current quarter cells. Each task solves one
region from at most 4,096 rows, regardless of the number of drivers. Drivers are never moved across regions.
"""

import sys
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.functions.clock import (
    date_from_index,
    hour_from_index,
    hour_index,
    is_weekend,
)
from hailyard.functions.trips import (
    CELL_COLUMNS,
    has_position,
    is_cancelled,
    is_completed,
    grid_cell,
)
from hailyard.operators.drivers import with_driver
from hailyard.plans.lookup import lookup_join
from hailyard.plans.ordered import row_number, with_window_measures
from hailyard.plans.scratch import materialize
from hailyard.sources.schemas import TIMESTAMP_NTZ
from hailyard.sources.tables import Tables

CELLS_PER_DEGREE = 32
KM_PER_DEGREE = 111.195
QUARTER_CELL_COLUMNS = [*CELL_COLUMNS, "quarter"]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def driver_repositioning(
    tables: Tables, at: datetime, max_idle: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return one row per driver to reposition for the hour after the wall-clock time `at`, ignoring later trips.

    A driver is available if they are active and their last trip ended at a known position within `max_idle` before
    `at`. Within a cell, the drivers idle the longest are moved first. Each row has the current position, the centre of
    the destination cell, the distance to it, and its expected pickups.
    """
    now = F.lit(str(at)).cast(TIMESTAMP_NTZ)
    next_hour = hour_index(now) + 1
    past_trips = tables["trips"].where(F.col("start_ts") <= now)

    available = materialize(_find_available_drivers(past_trips, tables, now, max_idle))
    ranked = with_window_measures(
        available, ["free_since", "driver_id"], per=CELL_COLUMNS, place=row_number()
    )
    cells = materialize(
        _compute_driver_surplus(available, _expected_pickups(past_trips, next_hour))
    )
    half_indices = [
        F.pmod(F.floor(F.col(axis) * 2 * CELLS_PER_DEGREE), 2)
        for axis in ("from_lat", "from_lon")
    ]
    surplus = materialize(
        lookup_join(
            ranked,
            cells,
            CELL_COLUMNS,
            "inner",
            spread_by="driver_id",
            keys_of=available,
        )
        .where(F.col("place") <= F.col("excess"))
        .select(
            *available.columns, (2 * half_indices[0] + half_indices[1]).alias("quarter")
        )
    )
    ranked = with_window_measures(
        surplus, ["driver_id"], per=QUARTER_CELL_COLUMNS, place=row_number()
    )
    moves = (
        lookup_join(
            ranked,
            _assign_destinations(surplus, cells),
            QUARTER_CELL_COLUMNS,
            "inner",
            spread_by="driver_id",
            keys_of=surplus,
        )
        .withColumn(
            "goal",
            F.array_min(
                F.filter("goals", lambda dest: dest["last_place"] >= F.col("place"))
            ),
        )
        .select(
            "driver_id",
            "from_lat",
            "from_lon",
            "goal.to_lat",
            "goal.to_lon",
            "goal.expected_pickups",
        )
    )
    delta_lat = F.col("to_lat") - F.col("from_lat")
    delta_lon = F.col("to_lon") - F.col("from_lon")
    return moves.withColumns(
        {
            "distance_km": KM_PER_DEGREE
            * F.hypot(delta_lat, delta_lon * F.cos(F.radians("from_lat"))),
            "day": date_from_index(next_hour),
            "hour": hour_from_index(next_hour),
        }
    )


def _find_available_drivers(
    trips: DataFrame, tables: Tables, now: Column, max_idle: timedelta
) -> DataFrame:
    recent_trips = trips.where(
        ~is_cancelled() & (F.greatest("start_ts", "end_ts") >= now - F.lit(max_idle))
    )
    last_trip = F.max(
        F.struct("start_ts", "trip_id", "status", "end_ts", "dest_lat", "dest_lon")
    )
    return (
        with_driver(recent_trips, tables["vehicles"])
        .groupBy("driver_id")
        .agg(last_trip.alias("last"), F.max("end_ts").alias("free_since"))
        .select("driver_id", "free_since", "last.*")
        .where(
            is_completed()
            & F.col("end_ts").isNotNull()
            & (F.col("free_since") <= now)
            & has_position("dest")
        )
        .join(
            tables["drivers"].where(F.col("status") == "active"),
            "driver_id",
            "left_semi",
        )
        .select(
            "driver_id",
            "free_since",
            *grid_cell("dest", CELLS_PER_DEGREE),
            F.col("dest_lat").cast("double").alias("from_lat"),
            F.col("dest_lon").cast("double").alias("from_lon"),
        )
    )


def _expected_pickups(trips: DataFrame, hour: Column) -> DataFrame:
    """Average each cell's pickups in that hour of the day over earlier days of the same type (weekday or weekend)."""
    day = F.to_date("start_ts")
    comparable_trips = trips.where(
        is_completed()
        & (day < date_from_index(hour))
        & (is_weekend(day) == is_weekend(date_from_index(hour)))
    )
    return (
        comparable_trips.where(
            has_position("origin") & (F.hour("start_ts") == hour_from_index(hour))
        )
        .groupBy(grid_cell("origin", CELLS_PER_DEGREE))
        .agg(F.count("*").alias("pickups"))
        .withColumn(
            "expected_pickups",
            F.col("pickups") / comparable_trips.agg(F.count_distinct(day)).scalar(),
        )
    )


def _region_keys() -> list[Column]:
    return [F.floor(F.col(axis) / CELLS_PER_DEGREE) for axis in CELL_COLUMNS]


def _compute_driver_surplus(available: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each cell's `excess` drivers over its allocation: negative for a deficit, null without regional demand."""
    region_window = Window.partitionBy(_region_keys())

    def allocate_drivers(pickups: Column) -> Column:
        share = F.try_divide(pickups, F.sum("pickups").over(region_window))
        return F.round(share * F.sum("drivers").over(region_window)).cast("long")

    # Round the running total rather than each share, so that the allocations sum to the number of drivers.
    cumulative_pickups = F.sum("pickups").over(region_window.orderBy(CELL_COLUMNS))
    excess = F.col("drivers") - (
        allocate_drivers(cumulative_pickups)
        - allocate_drivers(cumulative_pickups - F.col("pickups"))
    )
    cells = (
        available.groupBy(CELL_COLUMNS)
        .agg(F.count("*").alias("drivers"))
        .join(demand, CELL_COLUMNS, "full")
        .fillna(0)
    )
    return cells.select(*CELL_COLUMNS, "expected_pickups", excess.alias("excess"))


def _assign_destinations(surplus: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each quarter cell's destinations as `goals`. Each takes the surplus drivers ranked up to its `last_place`."""
    mean_coords = (F.avg(axis).alias(axis) for axis in ("from_lat", "from_lon"))
    origins = surplus.groupBy(QUARTER_CELL_COLUMNS).agg(
        F.count("*").alias("excess"), *mean_coords
    )
    dest_schema = (
        "last_place bigint, to_lat double, to_lon double, expected_pickups double"
    )
    return (
        origins.unionByName(cells.where(F.col("excess") < 0), allowMissingColumns=True)
        .fillna(0)
        .groupBy(_region_keys())
        .applyInPandas(
            _plan_region, f"cell_lat int, cell_lon int, quarter bigint, {dest_schema}"
        )
        .groupBy(QUARTER_CELL_COLUMNS)
        .agg(
            F.collect_list(
                F.struct("last_place", "to_lat", "to_lon", "expected_pickups")
            ).alias("goals")
        )
    )


def _plan_region(places: pd.DataFrame) -> pd.DataFrame:
    """Return one row per flow from a quarter cell with surplus drivers to a cell with a deficit."""
    places = places.sort_values(QUARTER_CELL_COLUMNS)
    places[["to_lat", "to_lon"]] = (places[CELL_COLUMNS] + 0.5) / CELLS_PER_DEGREE
    origins = places[places.excess > 0]
    destinations = places[places.excess < 0]

    delta_lat = np.subtract.outer(
        origins.from_lat.to_numpy(), destinations.to_lat.to_numpy()
    )
    delta_lon = np.subtract.outer(
        origins.from_lon.to_numpy(), destinations.to_lon.to_numpy()
    )
    distances_m = (
        1000
        * KM_PER_DEGREE
        * np.hypot(delta_lat, delta_lon * np.cos(np.radians(places.to_lat.mean())))
    )
    flows = solve_min_cost_flow(
        distances_m.round(), origins.excess.to_numpy(), -destinations.excess.to_numpy()
    )

    origin_idx, dest_idx = flows.nonzero()
    moves = destinations.iloc[dest_idx][["to_lat", "to_lon", "expected_pickups"]]
    moves = moves.assign(
        **{name: origins[name].to_numpy()[origin_idx] for name in QUARTER_CELL_COLUMNS}
    )
    return moves.assign(last_place=flows.cumsum(axis=1)[origin_idx, dest_idx])


def solve_min_cost_flow(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the min-cost flow from each row to each column. Requires balanced supply and demand, and integer costs.

    Uses successive shortest paths: each iteration augments the flow along the cheapest path to a column with unmet
    demand. The path may reverse earlier flows, which is what makes the total cost optimal.
    """
    flows = np.zeros(costs.shape, int)
    while (unmet_demand := demand - flows.sum(axis=0)).any():
        remaining_supply = supply - flows.sum(axis=1)
        row_dist = np.where(remaining_supply > 0, 0, np.inf)
        prev_column = np.full(len(supply), -1)
        column_dist = np.full(len(demand), np.inf)
        prev_row = np.full(len(demand), -1)
        while _relax_distances(column_dist, prev_row, row_dist[:, None] + costs):
            _relax_distances(
                row_dist,
                prev_column,
                np.where(flows > 0, column_dist - costs, np.inf).T,
            )

        columns = [np.where(unmet_demand > 0, column_dist, np.inf).argmin()]
        rows = []
        while columns[-1] >= 0:
            rows.append(prev_row[columns[-1]])
            columns.append(prev_column[rows[-1]])
        bottleneck = min(
            unmet_demand[columns[0]],
            remaining_supply[rows[-1]],
            *flows[rows[:-1], columns[1:-1]],
        )
        flows[rows, columns[:-1]] += bottleneck
        flows[rows[:-1], columns[1:-1]] -= bottleneck
    return flows


def _relax_distances(
    distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
) -> bool:
    """Relax `distances` in place to the column minima of `candidates`, set `predecessors`, and return whether any changed."""
    is_shorter = candidates.min(axis=0) < distances
    distances[is_shorter], predecessors[is_shorter] = (
        candidates.min(axis=0)[is_shorter],
        candidates.argmin(axis=0)[is_shorter],
    )
    return is_shorter.any()

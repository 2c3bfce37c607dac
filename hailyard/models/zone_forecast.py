"""Forecast next-hour pickups for every grid cell.

The forecast is the cell's baseline demand for that hour of the week, scaled by the ratio of actual to baseline demand
over the last few hours. Averages are noisy in low-volume cells, so they may be smoothed towards the citywide weekly
pattern. The smoothing weight and the lookback are selected by leave-one-out error on all training hours.

Each cell's hours are partitioned into blocks, so window size is fixed regardless of trip volume and history length.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hailyard.functions.clock import (
    HOURS_PER_WEEK,
    day_and_hour_columns,
    hour_index,
    in_hour_range,
)
from hailyard.functions.money import coalesce_zero
from hailyard.functions.trips import CELL_COLUMNS, has_position, is_completed, grid_cell
from hailyard.models.holdout import split
from hailyard.operators.demand import get_hour_range
from hailyard.plans.ordered import with_overlapping_blocks, explode_following_hours
from hailyard.plans.scratch import materialize

# Hyperparameter grid: the weight of the citywide pattern, in trips, and the lookback hours used to estimate the level.
PATTERN_WEIGHTS = (0, 10)
RECENT_HOURS = (0, 1, 3, 24)

# The level is smoothed with a prior of this many trips at the baseline rate and clamped to these bounds, to limit the
# effect of small samples and single outlier hours.
LEVEL_PRIOR_TRIPS = 30
LOWEST_LEVEL, HIGHEST_LEVEL = 0.25, 3.0


def zone_demand_forecast(
    trips: DataFrame, cells_per_degree: int = 20, freak_factor: float | None = None
) -> DataFrame:
    """Forecast each of the last 336 hours, from earlier trips only, for every cell that had a pickup before them.

    Training outliers are capped only if `freak_factor` is given. For each hour of the week, the busiest week is then
    capped at `freak_factor * (mean of the other weeks + 1)`, so that a one-off event isn't forecast to recur weekly.
    """
    counts = materialize(
        trips.filter(is_completed() & has_position("origin"))
        .groupBy(
            *grid_cell("origin", cells_per_degree),
            hour_index("start_ts").alias("hour_index"),
        )
        .agg(F.count("*").alias("trips"))
    )
    train_hours, holdout_hours = split(get_hour_range(counts))
    slots = _slot_totals(counts, train_hours, freak_factor)
    grid = with_overlapping_blocks(
        _with_baseline_demand(counts, slots, train_hours, holdout_hours.stop),
        lookback=max(RECENT_HOURS),
    )

    candidates = {
        f"forecast_{weight}_{hours}": _forecast(F.col(f"usual_{weight}"), hours)
        for weight in PATTERN_WEIGHTS
        for hours in RECENT_HOURS
    }
    forecasts = grid.withColumns(
        {**candidates, "prev_hour_trips": F.lag("trips").over(_cell_hour_window())}
    )
    forecasts = materialize(forecasts.filter("is_own_block"))

    squared_errors = [
        coalesce_zero(F.sum((F.col(name) - F.col("trips")) ** 2)).alias(name)
        for name in candidates
    ]
    tuning_errors = (
        forecasts.filter(in_hour_range(train_hours)).agg(*squared_errors).first()
    )
    best_candidate = min(candidates, key=tuning_errors.__getitem__)
    return forecasts.filter(in_hour_range(holdout_hours)).select(
        *CELL_COLUMNS,
        *day_and_hour_columns(),
        "trips",
        "prev_hour_trips",
        F.col(best_candidate).alias("predicted_trips"),
    )


def _cell_hour_window() -> WindowSpec:
    return Window.partitionBy(*CELL_COLUMNS, "block").orderBy("hour_index")


def _hour_of_week() -> Column:
    """Return the hour of the week as `slot`."""
    return F.pmod("hour_index", HOURS_PER_WEEK).alias("slot")


def _count_slot_occurrences(hours: range) -> Column:
    """Count the occurrences of a row's `slot` in `hours`."""
    before_stop, before_start = (
        F.ceil((bound - F.col("slot")) / HOURS_PER_WEEK)
        for bound in (hours.stop, hours.start)
    )
    return before_stop - before_start


def _slot_totals(
    counts: DataFrame, train_hours: range, freak_factor: float | None
) -> DataFrame:
    """Sum training trips per cell and slot as `slot_trips`, with each week capped at the slot's `ceiling`."""
    max_trips = F.max("trips")
    other_trips = F.sum("trips") - F.max("trips")
    cap = F.least(
        max_trips,
        F.lit(freak_factor)
        * (other_trips / (_count_slot_occurrences(train_hours) - 1) + 1),
    )
    slots = (
        counts.filter(in_hour_range(train_hours))
        .withColumn("slot", _hour_of_week())
        .groupBy(*CELL_COLUMNS, "slot")
    )
    return slots.agg((other_trips + cap).alias("slot_trips"), cap.alias("ceiling"))


def _with_baseline_demand(
    counts: DataFrame, slots: DataFrame, train_hours: range, stop: int
) -> DataFrame:
    """Return each training cell's hours before `stop`, with `trips` and the leave-one-out baselines `usual_<weight>`."""
    share_of_week = F.sum("slot_trips") / F.sum(F.sum("slot_trips")).over(
        Window.partitionBy()
    )
    cells = slots.groupBy(CELL_COLUMNS).agg(F.sum("slot_trips").alias("cell_trips"))
    grid = (
        explode_following_hours(
            cells,
            F.lit(max(0, stop - train_hours.start - 1)).cast("long"),
            CELL_COLUMNS,
        )
        .withColumn("hour_index", train_hours.start + F.col("hours_later"))
        .withColumn("slot", _hour_of_week())
        .join(counts, [*CELL_COLUMNS, "hour_index"], "left")
        .join(slots, [*CELL_COLUMNS, "slot"], "left")
        .join(
            slots.groupBy("slot").agg(share_of_week.alias("slot_share")), "slot", "left"
        )
        .fillna(0, ["trips", "slot_trips", "slot_share"])
    )

    is_training = in_hour_range(train_hours).cast("int")
    weeks = _count_slot_occurrences(train_hours)
    other_weeks = weeks - is_training
    other_trips = F.col("slot_trips") - is_training * F.least("trips", "ceiling")
    prior_mean = F.col("cell_trips") * F.col("slot_share") / weeks

    def estimate_baseline(weight: int) -> Column:
        if not weight:
            return other_trips / other_weeks
        return prior_mean * (other_trips + weight) / (prior_mean * other_weeks + weight)

    return grid.select(
        *CELL_COLUMNS,
        "hour_index",
        "trips",
        *(estimate_baseline(w).alias(f"usual_{w}") for w in PATTERN_WEIGHTS),
    )


def _forecast(baseline: Column, recent_hours: int) -> Column:
    if not recent_hours:
        return baseline
    window = _cell_hour_window().rowsBetween(-recent_hours, -1)
    actual, expected = (
        coalesce_zero(F.sum(value).over(window)) + LEVEL_PRIOR_TRIPS
        for value in (F.col("trips"), baseline)
    )
    return baseline * F.least(
        F.greatest(actual / expected, F.lit(LOWEST_LEVEL)), F.lit(HIGHEST_LEVEL)
    )

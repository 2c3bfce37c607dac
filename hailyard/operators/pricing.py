"""Demand-based trip pricing and bulk fare adjustments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.clock import is_weekend, month_label, month_of
from hailyard.functions.fares import demand_band, demand_factor, dynamic_fare
from hailyard.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    Number,
    decimal_lit,
    sum_amount,
)
from hailyard.functions.trips import (
    duration_min,
    has_invalid_time_order,
    is_completed_with_duration,
)


def price_trips(trips: DataFrame, **factors: Column | Number) -> DataFrame:
    """Add `duration_min` and one dynamic fare column per keyword, whose value is a demand factor (constant or column)."""
    fares = {
        name: dynamic_fare(F.col("distance_km"), F.col("duration_min"), factor)
        for name, factor in factors.items()
    }
    return trips.withColumn("duration_min", duration_min()).withColumns(fares)


def propose_fares(
    trips: DataFrame, factor: Number, condition: Column | bool = True
) -> DataFrame:
    """Multiply `final_fare` by `factor` for trips matching `condition`, rounding to cents.

    The original fare is kept in `old_final_fare`. `refused` flags matching trips that can't be stored because they
    end at or before their start, or because the new fare overflows its type.
    """
    is_selected = F.lit(condition).eqNullSafe(True)
    fare = F.col("final_fare")
    new_fare = (fare * decimal_lit(factor)).try_cast(AMOUNT_TYPE)
    return trips.withColumns(
        {
            "old_final_fare": fare,
            "final_fare": F.when(is_selected, new_fare).otherwise(fare),
            "refused": is_selected
            & (has_invalid_time_order() | (fare.isNotNull() & new_fare.isNull())),
        }
    )


def demand_bands(trips: DataFrame) -> DataFrame:
    """Add the demand `band` of the start hour, `is_weekend` and the band's `demand_factor`."""
    return trips.withColumns(
        {
            "band": demand_band("start_ts"),
            "is_weekend": is_weekend("start_ts"),
            "demand_factor": demand_factor("start_ts"),
        }
    )


def price_by_demand(trips: DataFrame) -> DataFrame:
    """Add each trip's demand band and the `dynamic_fare` computed with that band's factor."""
    return price_trips(demand_bands(trips), dynamic_fare=F.col("demand_factor"))


def dynamic_pricing_impact(trips: DataFrame) -> DataFrame:
    """Compare charged revenue with revenue under dynamic pricing, by month, demand band and weekend flag.

    Only completed trips with both a charged and a dynamic fare are compared. Dynamic fares use the wider `TOTAL_TYPE`
    so that large values aren't lost to overflow.
    """
    comparable = trips.filter(is_completed_with_duration()).dropna(
        subset=["distance_km", "final_fare"]
    )
    return (
        demand_bands(comparable)
        .withColumn(
            "dynamic_fare",
            dynamic_fare(
                F.col("distance_km"), duration_min(), F.col("demand_factor"), TOTAL_TYPE
            ),
        )
        .groupBy(month_of("start_ts").alias("month"), "band", "is_weekend")
        .agg(
            F.count("*").alias("trips"),
            sum_amount("final_fare").alias("charged_revenue"),
            sum_amount("dynamic_fare").alias("dynamic_revenue"),
            (F.sum("dynamic_fare") - F.sum("final_fare"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
            F.count_if(F.col("dynamic_fare") > F.col("final_fare")).alias(
                "dearer_trips"
            ),
        )
        .withColumn("month", month_label("month"))
    )

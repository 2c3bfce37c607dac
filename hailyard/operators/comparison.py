"""Compare the database and extract definitions of each analysis.

Churn, VIP customers, speed outliers and previous-hour demand each have one definition for the database and a slightly
different one for the extracts. Both are in use, so this module measures how much their results differ.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.operators import churn, customers, demand, speeds
from hailyard.plans.combine import run_concurrently, union_all
from hailyard.plans.scratch import materialize
from hailyard.sources.tables import Tables


def _count_overlap(
    analysis: str, df: DataFrame, in_database: Column, in_extract: Column
) -> DataFrame:
    return df.agg(
        F.lit(analysis).alias("analysis"),
        F.count_if(in_database & in_extract).alias("in_both"),
        F.count_if(in_database & ~in_extract).alias("database_only"),
        F.count_if(~in_database & in_extract).alias("extract_only"),
    )


def _compare_by_key(
    analysis: str, database_df: DataFrame, extract_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    left = database_df.select(*join_keys, F.lit(1).alias("first"))
    right = extract_df.select(*join_keys, F.lit(1).alias("second"))
    return _count_overlap(
        analysis,
        left.join(right, join_keys, "full"),
        F.col("first").isNotNull(),
        F.col("second").isNotNull(),
    )


def _compare_churn(tables: Tables) -> DataFrame:
    monthly = materialize(churn.driver_monthly_trips(tables).drop("driver_name"))
    return _compare_by_key(
        "churn",
        churn.churn_risk(monthly),
        churn.churn_risk_observed(monthly),
        ["driver_id", "month"],
    )


def _compare_vip_customers(tables: Tables) -> DataFrame:
    quartile_vips = customers.spend_quartiles(
        customers.customer_spend(tables).drop("customer_name")
    ).filter("is_vip")
    return _compare_by_key(
        "vip", customers.vip_customers(tables), quartile_vips, ["customer_id"]
    )


def _compare_speed_outliers(tables: Tables) -> DataFrame:
    """Compare both speed outlier definitions in a single pass, since they differ only in their threshold."""
    trip_speeds = speeds.trip_speeds(tables["trips"])
    profile = speeds.SpeedProfile.of(trip_speeds)
    return _count_overlap(
        "speed",
        trip_speeds,
        *(
            speeds.faster_than(profile.threshold(sample=sample))
            for sample in (False, True)
        )
    )


def _compare_demand_lags(tables: Tables) -> DataFrame:
    lagged_by_hour = materialize(
        demand.demand_features(tables).select("day", "hour", "trips", "prev_hour_trips")
    )
    lagged_by_row = demand.demand_features_observed(
        lagged_by_hour.drop("prev_hour_trips")
    )
    return _compare_by_key(
        "demand", lagged_by_hour, lagged_by_row, ["day", "hour", "prev_hour_trips"]
    )


def compare_definitions(tables: Tables) -> DataFrame:
    """For each of the four analyses, count the rows returned by both definitions and by only one of them."""
    comparisons = [
        partial(compare, tables)
        for compare in (
            _compare_churn,
            _compare_vip_customers,
            _compare_speed_outliers,
            _compare_demand_lags,
        )
    ]
    return union_all(run_concurrently(tables["trips"].sparkSession, comparisons))

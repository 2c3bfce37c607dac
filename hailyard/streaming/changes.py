"""Streaming jobs for the trip CDC feed of inserts and updates, where each change has before and after images."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailyard.functions.trips import is_completed_with_duration
from hailyard.jobs.fares import audit_once
from hailyard.jobs.updates import CHANGE_LOG, upsert_trips
from hailyard.operators import changes
from hailyard.operators.audit import build_audit_rows
from hailyard.operators.pricing import price_by_demand
from hailyard.operators.speeds import SpeedProfile, faster_than, with_speed
from hailyard.sources.schemas import FARE_AUDIT, TRIPS
from hailyard.sources.warehouse import Warehouse
from hailyard.streaming.batches import append_deduplicated, foreach_batch

PRICED_TRIPS = "priced_trips"
SPEED_ALERTS = "speed_alerts"
SPEED_THRESHOLD = "speed_alert_threshold"


def audit_fare_stream(
    trip_changes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Write exactly one `fare_audit` row for each valid change whose before and after images differ in a fare."""
    audit_df = build_audit_rows(
        changes.filter_valid_changes(trip_changes),
        F.col("old_row"),
        F.col("new_row"),
        "change_id",
        "trip_id",
    )
    return foreach_batch(audit_df, warehouse, "audit-fares", audit_once)


def audited_changes(warehouse: Warehouse) -> DataFrame:
    """Return the audit rows that originate from the change feed, keyed by `change_id`."""
    return (
        warehouse["fare_audit"]
        .dropna(subset="change_id")
        .select("change_id", *FARE_AUDIT.columns[1:])
    )


def price_trip_stream(
    trip_changes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append the dynamic fare to `priced_trips` for each change that completes a trip."""
    not_completed_before = trip_changes.filter(
        ~F.col("old_row.status").eqNullSafe("completed")
    )
    priced_df = price_by_demand(
        changes.to_updated_trips(not_completed_before).filter(
            is_completed_with_duration()
        )
    )
    columns = ("change_id", "trip_id", "duration_min", "demand_factor", "dynamic_fare")
    return append_deduplicated(
        priced_df.select(*columns), warehouse, PRICED_TRIPS, "change_id"
    )


def speed_alert_stream(
    trip_changes: DataFrame, warehouse: Warehouse, k: float = 2
) -> DataStreamWriter:
    """Append changes to `speed_alerts` when the updated trip's speed exceeds the mean plus `k` standard deviations.

    The threshold is computed from the stored trips on first start and persisted, so it is stable across restarts.
    """

    def compute_threshold() -> DataFrame:
        speed_kmh = SpeedProfile.of(with_speed(warehouse["trips"])).threshold(k)
        return warehouse.spark.range(1, numPartitions=1).select(
            F.lit(speed_kmh).cast("double").alias("threshold_kmh")
        )

    warehouse.initialize(SPEED_THRESHOLD, compute_threshold)
    threshold = warehouse[SPEED_THRESHOLD].first().threshold_kmh
    alerts = (
        with_speed(changes.to_updated_trips(trip_changes))
        .filter(faster_than(threshold))
        .select(
            "change_id",
            "trip_id",
            "speed_kmh",
            F.lit(threshold).cast("double").alias("threshold_kmh"),
        )
    )
    return append_deduplicated(alerts, warehouse, SPEED_ALERTS, "change_id")


def upsert_trip_stream(
    trip_changes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert only the changed trips into the trips table and quarantine rejected changes.

    A change never overwrites a newer one. Fare changes are audited too, so there is no need to run `audit_fare_stream`.
    """
    return foreach_batch(
        trip_changes,
        warehouse,
        "upsert-trips",
        partial(upsert_trips, trust_old_rows=True),
    )


def versioned_trips(warehouse: Warehouse) -> DataFrame:
    """Return the current trips with the `last_change_id` applied to each, or null for trips that never changed."""
    versions = (
        warehouse[CHANGE_LOG]
        .groupBy("trip_id")
        .agg(F.max("change_id").alias("last_change_id"))
    )
    return warehouse["trips"].select(TRIPS.columns).join(versions, "trip_id", "left")

"""Process the change data capture (CDC) feed of trip inserts and updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import coalesce_zero
from hailyard.operators.audit import FARE_COLUMNS
from hailyard.plans.combine import any_of
from hailyard.plans.lookup import lookup_join, prefilter_by_keys
from hailyard.plans.ordered import first_per_key, previous_row, with_window_measures
from hailyard.sources.schemas import TRIP_DETAILS, TRIPS

APPLIED = "applied"
OVERTAKEN = "overtaken"
REJUDGED = "rejudged"


def rejection_reason() -> Column:
    """Return the reason a change is rejected, `required` or `time_order`, or null if it is valid."""
    new_row = F.col("new_row")
    missing_required = any_of(
        new_row[field.name].isNull() for field in TRIP_DETAILS if field.required
    )
    return F.when(missing_required, "required").when(
        new_row["end_ts"] <= new_row["start_ts"], "time_order"
    )


def refused(changes: DataFrame) -> DataFrame:
    """Return the rejected changes as received, with the rejection reason as `outcome`."""
    return changes.withColumn("outcome", rejection_reason()).dropna(subset="outcome")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(rejection_reason().isNull())


def to_updated_trips(changes: DataFrame) -> DataFrame:
    """Flatten each change into the resulting trip row, with the change metadata and the old fares as `before`."""
    old_fares = F.struct(*(f"old_row.{fare}" for fare in FARE_COLUMNS)).alias("before")
    return changes.select(
        *TRIPS.columns[:3],
        "new_row.*",
        "change_id",
        "changed_ts",
        "changed_by",
        old_fares,
    )


def get_latest_change_per_trip(changes: DataFrame) -> DataFrame:
    """Return the row with the highest `change_id` for each trip, deduplicating repeated deliveries."""
    return first_per_key(changes, "trip_id", F.desc("change_id"))


def classify_changes(incoming: DataFrame, processed: DataFrame) -> DataFrame:
    """Add a `role` to each incoming change, based on the changes already `processed` for its trip.

    The role is `overtaken` if a processed change has a higher `change_id`, and `applied` otherwise. `origin` holds the
    fares before the earliest processed change.
    """
    histories = processed.groupBy("trip_id").agg(
        F.max("change_id").alias("last_change_id"),
        F.min_by("before", "change_id").alias("origin"),
    )
    role = F.when(F.col("change_id") < F.col("last_change_id"), OVERTAKEN).otherwise(
        APPLIED
    )
    return (
        lookup_join(incoming, histories, "trip_id", spread_by="change_id")
        .withColumn("role", role)
        .drop("last_change_id")
    )


def with_previous_fares(
    incoming: DataFrame, processed: DataFrame, trips: DataFrame
) -> DataFrame:
    """Set `before` on the output of `classify_changes` to the trip's fares just before each change, by `change_id`.

    A late-arriving (`overtaken`) change is sequenced among the processed changes. This gives the processed change that
    follows it a new `before`, so that change is re-emitted with the role `rejudged`.
    """
    role, prev_change = F.col("role"), F.col("last")
    all_changes = incoming.unionByName(
        processed.withColumn("role", F.lit(REJUDGED)), allowMissingColumns=True
    )
    all_changes = all_changes.withColumn("fares", F.struct(*FARE_COLUMNS))
    stored_fares = prefilter_by_keys(
        trips.select("trip_id", F.struct(*FARE_COLUMNS).alias("stored")),
        incoming,
        "trip_id",
    )
    sequenced = with_window_measures(
        all_changes, ["change_id"], per=["trip_id"], last=previous_row("fares", "role")
    )
    use_stored_fares = (role == APPLIED) & ~prev_change["role"].eqNullSafe(APPLIED)
    return (
        lookup_join(
            sequenced,
            stored_fares,
            "trip_id",
            spread_by="change_id",
            keys_of=all_changes,
        )
        .filter((role != REJUDGED) | (prev_change["role"] == OVERTAKEN))
        .withColumn(
            "before",
            F.when(use_stored_fares, F.col("stored")).otherwise(
                F.coalesce(prev_change["fares"], "origin")
            ),
        )
    )


def merge_trip_events(
    trips: DataFrame, events: DataFrame, counted_events: Sequence[str]
) -> DataFrame:
    """Upsert the `applied` events into the trips, and add a count column for each event type in `counted_events`.

    Events are aggregated per trip first, so the trips are shuffled only once.
    """
    event = F.col("event")
    values = F.struct(*TRIPS.columns[1:])
    per_trip = events.groupBy("trip_id").agg(
        F.max_by(values, F.when(event == APPLIED, F.col("change_id"))).alias("new"),
        *(F.count_if(event == name).alias(name) for name in counted_events),
    )
    return (
        trips.select("trip_id", values.alias("old"))
        .join(per_trip, "trip_id", "full")
        .withColumn("trip", F.coalesce("new", "old"))
        .filter(F.isnotnull("trip"))
        .select(
            "trip_id",
            "trip.*",
            *(coalesce_zero(name).alias(name) for name in counted_events),
        )
    )

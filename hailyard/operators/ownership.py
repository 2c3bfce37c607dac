"""Driver attribution for trips. Vehicles store only their current owner, but ratings record the driver at trip time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.plans.lookup import lookup_join
from hailyard.plans.ordered import (
    preceding_max,
    previous_row,
    running_sum,
    with_window_measures,
)
from hailyard.plans.scratch import materialize
from hailyard.sources.tables import Tables

CHRONOLOGICAL_ORDER = ["start_ts", "trip_id"]


def credit_trip_drivers(tables: Tables) -> DataFrame:
    """Return `trip_id, vehicle_id, driver_id, basis, spell, current_driver_id, start_ts` for every trip.

    `basis` records the source of the driver. In order of precedence: the trip's own rating (`rated`), the vehicle's
    previous rated trip (`earlier`), its next rated trip (`later`), its current `owner`, or `unknown`.
    `spell` numbers each vehicle's runs of consecutive trips with the same driver, starting at 1.
    """
    driver_ids = tables["drivers"].select("driver_id")
    ratings = lookup_join(
        tables["ratings"], driver_ids, "driver_id", "left_semi", spread_by="rating_id"
    )
    rated_drivers = ratings.groupBy("trip_id").agg(
        F.min_by("driver_id", "rating_id").alias("rated")
    )
    trips = materialize(
        tables["trips"]
        .select("vehicle_id", *CHRONOLOGICAL_ORDER)
        .join(rated_drivers, "trip_id", "left")
    )

    rated_trip = F.when(F.isnotnull("rated"), F.struct(*CHRONOLOGICAL_ORDER, "rated"))
    filled = with_window_measures(
        trips, CHRONOLOGICAL_ORDER, per=["vehicle_id"], last=preceding_max(rated_trip)
    )
    filled = materialize(filled.withColumn("earlier", F.col("last.rated")).drop("last"))
    driver_changed = (F.col("rated") != F.col("earlier")).cast("long")
    numbered = with_window_measures(
        filled,
        CHRONOLOGICAL_ORDER,
        per=["vehicle_id"],
        handovers=running_sum(driver_changed),
    )

    # Only trips before a vehicle's first rated trip need to be backfilled from a later one.
    fallbacks = (
        trips.groupBy("vehicle_id")
        .agg(F.min(rated_trip)["rated"].alias("later"))
        .join(
            tables["vehicles"].select("vehicle_id", F.col("driver_id").alias("owner")),
            "vehicle_id",
            "left",
        )
    )
    sources = ("rated", "earlier", "later", "owner")
    return lookup_join(
        numbered, fallbacks, "vehicle_id", spread_by="trip_id", keys_of=trips
    ).select(
        "trip_id",
        "vehicle_id",
        F.coalesce(*sources).alias("driver_id"),
        F.coalesce(
            *(F.when(F.isnotnull(source), source) for source in sources),
            F.lit("unknown")
        ).alias("basis"),
        (F.col("handovers") + 1).alias("spell"),
        F.col("owner").alias("current_driver_id"),
        "start_ts",
    )


def ownership_history(trip_drivers: DataFrame) -> DataFrame:
    """Return `vehicle_id, spell, driver_id, from_ts, until_ts` for each ownership period.

    A period ends when the next one starts. `until_ts` is null for a vehicle's latest period.
    """
    periods = materialize(
        trip_drivers.groupBy("vehicle_id", "spell", "driver_id").agg(
            F.min("start_ts").alias("from_ts")
        )
    )
    with_next = with_window_measures(
        periods,
        [-F.col("spell")],
        per=["vehicle_id"],
        following=previous_row("from_ts"),
    )
    return with_next.select(
        *periods.columns, F.col("following.from_ts").alias("until_ts")
    )

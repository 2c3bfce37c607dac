"""Streaming jobs for incoming trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailyard.functions.clock import hour_index
from hailyard.functions.trips import is_completed
from hailyard.operators import demand
from hailyard.operators.revenue import daily_totals
from hailyard.operators.rules import conform, with_failed_rules
from hailyard.plans.lookup import lookup_join, prefilter_by_keys
from hailyard.sources.schemas import TRIPS
from hailyard.sources.warehouse import Run, Warehouse
from hailyard.streaming.batches import upsert_totals, foreach_batch

VALID_TRIPS = "valid_trips"
INVALID_TRIPS = "invalid_trips"
LIVE_DAILY_REVENUE = "live_daily_revenue"
DRIVER_HOURS = "driver_hours_log"
HOUR_TOTALS = "live_hour_totals"


def validate_trip_stream(
    trip_intake: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Validate incoming trips, tagging each with every rule it fails.

    Valid trips are cast to the table's types and written to `valid_trips`; the rest go to `invalid_trips` as received.
    Customers and vehicles are reloaded for every batch, so new registrations apply as soon as they are stored.
    """

    def get_invalid_trips(intake_df: DataFrame, run: Run) -> DataFrame:
        tagged_df = with_failed_rules(intake_df, TRIPS, run, spread_by="delivery")
        return tagged_df.filter(F.col("failed_rules") != "").drop("delivery")

    def process_batch(run: Run, batch: DataFrame) -> None:
        # Duplicates are retained, so identify rows by their position in the source, which is stable across rereads.
        intake_df = batch.withColumn("delivery", F.monotonically_increasing_id())
        invalid_df = run.journal(
            INVALID_TRIPS, lambda: get_invalid_trips(intake_df, run)
        )

        # Treat all non-quarantined rows as valid. Revalidating after a restart could classify a trip differently.
        quarantined_ids = invalid_df.select("intake_id").distinct()
        valid_df = lookup_join(
            intake_df, quarantined_ids, "intake_id", "left_anti", spread_by="delivery"
        )
        run.append(VALID_TRIPS, conform(valid_df, TRIPS).select(batch.columns))

    return foreach_batch(trip_intake, warehouse, "validate-trips", process_batch)


def validated_trips(warehouse: Warehouse) -> DataFrame:
    """Return every trip processed by `validate_trip_stream`, with its failed rules."""
    valid_df = warehouse[VALID_TRIPS].select(
        "intake_id", F.lit("").alias("failed_rules"), F.lit(True).alias("is_valid")
    )
    return valid_df.union(
        warehouse[INVALID_TRIPS].select("intake_id", "failed_rules", F.lit(False))
    )


def daily_revenue_stream(trips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `live_daily_revenue`. The state is one row per day, and each batch upserts only the affected days."""

    def process_batch(run: Run, daily_df: DataFrame) -> None:
        if run.written(LIVE_DAILY_REVENUE) is None:
            run.upsert(LIVE_DAILY_REVENUE, daily_df)
        else:
            # A replayed batch is already written, but Spark only commits its state once the batch is evaluated.
            daily_df.write.format("noop").mode("append").save()

    return foreach_batch(
        daily_totals(trips), warehouse, "daily-revenue", process_batch
    ).outputMode("update")


def demand_features_stream(trips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the hourly totals for `live_demand_features`. A late trip updates features for its hour and the next.

    An exact distinct driver count requires tracking the drivers seen in each hour. They are stored in a table rather
    than in streaming state, and each batch reads only the hours it covers.
    """
    join_keys = ["hour_index", "driver_id"]

    def flag_new_driver_hours(run: Run, batch: DataFrame) -> DataFrame:
        per_driver = demand.driver_hours(batch, run["vehicles"])
        if DRIVER_HOURS not in run:
            return per_driver.select(
                *join_keys,
                *per_driver.drop(*join_keys).columns,
                F.lit(True).alias("is_new")
            )
        batch_hours = batch.select(hour_index("start_ts").alias("hour_index"))
        existing_df = prefilter_by_keys(
            run[DRIVER_HOURS].filter("is_new"), batch_hours, "hour_index"
        )
        joined_df = per_driver.join(
            existing_df.select(*join_keys, F.lit(False).alias("is_new")),
            join_keys,
            "left",
        )
        return joined_df.fillna({"is_new": True})

    def process_batch(run: Run, batch: DataFrame) -> None:
        per_driver = run.journal(
            DRIVER_HOURS, lambda: flag_new_driver_hours(run, batch)
        )
        upsert_totals(
            run,
            HOUR_TOTALS,
            demand.hour_totals(per_driver, counts_as_driver=F.col("is_new")),
        )

    return foreach_batch(
        trips.filter(is_completed()), warehouse, "demand-features", process_batch
    )


def live_demand_features(warehouse: Warehouse) -> DataFrame:
    """Return the forecasting features as of the latest batch of `demand_features_stream`."""
    return demand.features_from_totals(warehouse[HOUR_TOTALS])

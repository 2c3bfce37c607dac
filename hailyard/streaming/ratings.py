"""Incrementally update each driver's average rating as scores arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailyard.functions.money import coalesce_zero, safe_divide
from hailyard.functions.trips import is_completed
from hailyard.operators.drivers import with_driver
from hailyard.operators.rules import is_valid_score
from hailyard.plans.lookup import prefilter_by_keys
from hailyard.sources.warehouse import Run, Warehouse
from hailyard.streaming.batches import upsert_totals, foreach_batch

RATEABLE_TRIPS = "rateable_trips"
COUNTED_SCORES = "counted_scores_log"
RATING_TOTALS = "live_rating_totals"


def _rateable_trips(warehouse: Warehouse) -> DataFrame:
    """Return completed trips of known vehicles with their driver and stored `score` (null if unrated)."""
    scores = (
        warehouse["ratings"]
        .groupBy("trip_id")
        .agg(F.min_by("score", "rating_id").alias("score"))
    )
    trips_with_driver = with_driver(
        warehouse["trips"].filter(is_completed()), warehouse["vehicles"]
    )
    return trips_with_driver.select("trip_id", "driver_id").join(
        scores, "trip_id", "left"
    )


def _stored_totals(rateable_trips: DataFrame) -> DataFrame:
    return (
        rateable_trips.dropna(subset="score")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("rated_trips"),
            F.lit(0).cast("long").alias("new_ratings"),
            F.sum("score").alias("score_sum"),
        )
    )


def _first_score_per_trip(scores: DataFrame, prefix: str = "") -> DataFrame:
    return scores.groupBy("trip_id").agg(
        F.min("intake_id").alias(f"{prefix}intake_id"),
        F.min_by("score", "intake_id").alias(f"{prefix}score"),
    )


def _get_effective_scores(run: Run, batch: DataFrame) -> DataFrame:
    """Return batch scores that are the earliest so far for trips with no stored rating, plus any score they replace."""
    unrated = prefilter_by_keys(
        run[RATEABLE_TRIPS].filter(F.col("score").isNull()).drop("score"),
        batch,
        "trip_id",
    )
    counted = (
        prefilter_by_keys(run[COUNTED_SCORES], batch, "trip_id")
        if COUNTED_SCORES in run
        else batch.limit(0)
    )
    previous_intake_id = F.col("displaced_intake_id")
    return (
        _first_score_per_trip(batch)
        .join(unrated, "trip_id")
        .join(_first_score_per_trip(counted, "displaced_"), "trip_id", "left")
        .filter(previous_intake_id.isNull() | (F.col("intake_id") < previous_intake_id))
    )


def driver_rating_stream(
    rating_intake: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the running totals used by `live_driver_ratings`, counting one score per trip.

    Trips, their drivers and their stored ratings are snapshotted when the job first starts. A trip without a stored
    rating uses the valid submission with the lowest `intake_id`; if that arrives late, it replaces the previously
    counted score.
    """
    warehouse.initialize(RATEABLE_TRIPS, lambda: _rateable_trips(warehouse))
    warehouse.initialize(
        RATING_TOTALS, lambda: _stored_totals(warehouse[RATEABLE_TRIPS])
    )

    def process_batch(run: Run, batch: DataFrame) -> None:
        scores = run.journal(COUNTED_SCORES, lambda: _get_effective_scores(run, batch))
        is_first_score = F.col("displaced_score").isNull().cast("long")
        increments = scores.select(
            "driver_id",
            is_first_score.alias("rated_trips"),
            is_first_score.alias("new_ratings"),
            (F.col("score") - coalesce_zero("displaced_score"))
            .cast("long")
            .alias("score_sum"),
        )
        upsert_totals(run, RATING_TOTALS, increments)

    valid_df = (
        rating_intake.filter(is_valid_score(F.col("score")))
        .select("intake_id", "trip_id", "score")
        .dropna()
    )
    return foreach_batch(valid_df, warehouse, "driver-ratings", process_batch)


def live_driver_ratings(warehouse: Warehouse) -> DataFrame:
    """Return each driver's rated trip count, the number of those rated via the stream, and the average rating."""
    mean_score = safe_divide(F.col("score_sum"), F.col("rated_trips"))
    return warehouse[RATING_TOTALS].select(
        "driver_id", "rated_trips", "new_ratings", mean_score.alias("avg_rating")
    )

"""Validation of incoming records that don't map directly to one table: registrations, scores and whole batches."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.text import fold
from hailyard.functions.trips import is_completed
from hailyard.operators.drivers import with_driver
from hailyard.operators.rules import (
    ACCEPTED,
    Check,
    Sent,
    is_accepted,
    is_valid_score,
    get_validation_outcome,
    reject_duplicates,
    row_checks,
)
from hailyard.plans.combine import union_all
from hailyard.plans.lookup import lookup_join, prefilter_by_keys
from hailyard.plans.scratch import materialize
from hailyard.sources.schemas import CUSTOMERS, DRIVERS
from hailyard.sources.tables import Tables

# Maps each registration kind to its target table and the date column populated from `joined_on`.
PERSON_KINDS = {
    "driver": (DRIVERS, "hire_date"),
    "customer": (CUSTOMERS, "signup_date"),
}

# Fields common to all registrations, and fields specific to drivers.
PERSON_FIELDS = (
    *CUSTOMERS.values[:-1],
    replace(CUSTOMERS["signup_date"], name="joined_on"),
)
DRIVER_ONLY_FIELDS = (DRIVERS["license"], DRIVERS["status"])

# Outcome for a valid row that is rejected because another row in its batch is invalid.
BATCH_REJECTED = "batch"


def registrations(people: DataFrame, kind: str) -> DataFrame:
    """Filter registrations by `kind` and copy `joined_on` to the target table's date column."""
    _, date_column = PERSON_KINDS[kind]
    return people.filter(F.col("kind") == kind).withColumn(
        date_column, F.col("joined_on")
    )


def person_checks(people: DataFrame) -> list[Check]:
    """Build the field validation checks for registrations. License and status checks apply only to drivers."""
    common_checks = row_checks(
        {field.name: Sent.of(people, field) for field in PERSON_FIELDS}
    )
    driver_checks = row_checks(
        {field.name: Sent.of(people, field) for field in DRIVER_ONLY_FIELDS}
    )
    is_driver = F.col("kind") == "driver"
    return common_checks + [
        Check(rule, column, is_driver & is_violated)
        for rule, column, is_violated in driver_checks
    ]


def judge_people(people: DataFrame, tables: Tables) -> DataFrame:
    """Validate registrations and add `outcome`. Unknown kinds fail the enum check; emails must be unique per kind."""

    def build_dedup_key(kind: Column) -> Column:
        return F.concat(kind, F.lit(":"), fold(F.col("email"))).alias("claim")

    kind_check = Check(
        "enum", "kind", ~F.col("kind").isin(*PERSON_KINDS).eqNullSafe(True)
    )
    validated = people.select(
        "*", get_validation_outcome([kind_check, *person_checks(people)])
    )
    existing_keys = union_all(
        tables[table.name].select(build_dedup_key(F.lit(kind)))
        for kind, (table, _) in PERSON_KINDS.items()
    )
    return reject_duplicates(validated, build_dedup_key(F.col("kind")), existing_keys)


def _with_trip_details(scores: DataFrame, tables: Tables) -> DataFrame:
    """Add the `status`, `customer_id` and `driver_id` of the rated trip; null if the trip or its vehicle is missing."""
    trips = prefilter_by_keys(
        tables["trips"].select("trip_id", "customer_id", "vehicle_id", "status"),
        scores,
        "trip_id",
    )
    trip_details = with_driver(trips, tables["vehicles"]).drop("vehicle_id")
    return lookup_join(scores, trip_details, "trip_id", spread_by="intake_id")


def attribute_ratings(scores: DataFrame, tables: Tables) -> DataFrame:
    """Return scores for completed trips with a known vehicle, enriched with the trip's `customer_id` and `driver_id`."""
    return _with_trip_details(scores, tables).filter(is_completed()).drop("status")


def judge_scores(scores: DataFrame, tables: Tables) -> DataFrame:
    """Validate submitted scores and add `outcome` along with the trip's `customer_id` and `driver_id`.

    The customer and driver are not required to exist in their tables. Each completed trip can have one rating: the
    existing one if present, otherwise the first valid submission.
    """
    outcome = (
        F.when(F.col("trip_id").isNull() | F.col("score").isNull(), "required")
        .when(~is_valid_score(F.col("score")), "score")
        .when(F.col("driver_id").isNull(), "reference")
        .when(~is_completed(), "not_completed")
        .otherwise(ACCEPTED)
    )
    validated = (
        _with_trip_details(scores, tables).withColumn("outcome", outcome).drop("status")
    )
    return reject_duplicates(
        validated, F.col("trip_id"), tables["ratings"].select("trip_id")
    )


def reject_whole_batches(
    validated: DataFrame, previous_results: DataFrame | None = None
) -> DataFrame:
    """Reject an entire batch, like an atomic insert, if it has a rejected row in `validated` or `previous_results`."""
    validated = materialize(validated)
    all_results = (
        validated
        if previous_results is None
        else validated.unionByName(
            prefilter_by_keys(previous_results, validated, "batch_id")
        )
    )
    failed_batches = (
        all_results.filter(~is_accepted())
        .select("batch_id", F.lit(True).alias("_spoiled"))
        .distinct()
    )
    outcome = F.when(is_accepted() & F.col("_spoiled"), BATCH_REJECTED).otherwise(
        F.col("outcome")
    )
    return (
        lookup_join(validated, failed_batches, "batch_id", spread_by="intake_id")
        .withColumn("outcome", outcome)
        .drop("_spoiled")
    )


def batch_report(validated: DataFrame) -> DataFrame:
    """Summarize the output of `reject_whole_batches` with total, invalid and written row counts per batch."""
    is_invalid = ~F.col("outcome").isin(ACCEPTED, BATCH_REJECTED)
    return validated.groupBy("batch_id").agg(
        F.count("*").alias("batch_rows"),
        F.count_if(is_invalid).alias("invalid_rows"),
        F.min(F.when(is_invalid, F.col("intake_id"))).alias("first_invalid_id"),
        (F.count_if(is_invalid) == 0).alias("committed"),
        F.count_if(is_accepted()).alias("written_rows"),
    )

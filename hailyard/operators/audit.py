"""Build the fare audit trail and report on it.

A change is logged when the base or final fare changes between two non-null values. Setting a fare for the first time
or clearing it isn't logged. Each audit row records the old and new values of both fares.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.clock import moment, month_of, utc_date
from hailyard.functions.money import TOTAL_TYPE, coalesce_zero, sum_amount
from hailyard.functions.trips import is_completed
from hailyard.plans.ordered import previous_row, with_window_measures
from hailyard.sources.schemas import TIMESTAMP_LTZ, SYSTEM_USER

FARE_COLUMNS = ("base_fare", "final_fare")


def build_audit_rows(df: DataFrame, old: Column, new: Column, *keys: str) -> DataFrame:
    """Return an audit row for each row whose `old` and `new` structs differ in a fare, keeping its timestamp and user."""
    fare_cols = [
        image[fare].alias(f"{prefix}_{fare}")
        for fare in FARE_COLUMNS
        for prefix, image in (("old", old), ("new", new))
    ]
    fare_changed = (old["base_fare"] != new["base_fare"]) | (
        old["final_fare"] != new["final_fare"]
    )
    return df.filter(fare_changed).select(*keys, *fare_cols, "changed_ts", "changed_by")


def signed(df: DataFrame, user: str, now: datetime | None) -> DataFrame:
    """Add the audit columns `changed_ts` and `changed_by` for a change made by `user`."""
    return df.withColumns(
        {"changed_ts": moment(now).cast(TIMESTAMP_LTZ), "changed_by": F.lit(user)}
    )


def audit_fare_changes(
    before: DataFrame,
    after: DataFrame,
    user: str = SYSTEM_USER,
    now: datetime | None = None,
) -> DataFrame:
    """Return one audit row for each trip whose fare differs between two snapshots of trips."""
    old = before.select("trip_id", F.struct(*FARE_COLUMNS).alias("old"))
    new = after.select("trip_id", *FARE_COLUMNS)
    return build_audit_rows(
        signed(old.join(new, "trip_id"), user, now),
        F.col("old"),
        F.struct(*FARE_COLUMNS),
        "trip_id",
    )


def audit_count(fare_audit: DataFrame) -> DataFrame:
    """Count the rows in the audit trail."""
    return fare_audit.agg(F.count("*").alias("audit_rows"))


def audit_summary(fare_audit: DataFrame) -> DataFrame:
    """Aggregate fare changes per UTC day and user, with counts of increases and decreases and the net final fare change."""
    fare_delta = F.col("new_final_fare") - F.col("old_final_fare")
    return fare_audit.groupBy(utc_date("changed_ts").alias("day"), "changed_by").agg(
        F.count("*").alias("changes"),
        F.count_distinct("trip_id").alias("trips"),
        F.count_if(F.col("old_base_fare") != F.col("new_base_fare")).alias(
            "base_changes"
        ),
        F.count_if(fare_delta > 0).alias("raised"),
        F.count_if(fare_delta < 0).alias("lowered"),
        coalesce_zero(F.sum(fare_delta)).alias("net_final_change"),
    )


def _fares_match(left_prefix: str, right_prefix: str) -> Column:
    """Check both fares under the two column prefixes for null-safe equality."""
    base_matches, final_matches = (
        F.col(left_prefix + fare).eqNullSafe(F.col(right_prefix + fare))
        for fare in FARE_COLUMNS
    )
    return base_matches & final_matches


def audit_reconciliation(fare_audit: DataFrame, trips: DataFrame) -> DataFrame:
    """Check each audited trip's history for unlogged changes.

    `breaks` counts entries whose old fares differ from the previous entry's new fares. `state` indicates whether the
    last entry `matches` the stored fares, `differs` from them, or the trip no longer exists (`trip_missing`).
    """
    entries = with_window_measures(
        fare_audit,
        ["audit_id"],
        per=["trip_id"],
        before=previous_row("new_base_fare", "new_final_fare"),
    )
    histories = entries.groupBy("trip_id").agg(
        F.count("*").alias("entries"),
        F.count_if(
            F.col("before").isNotNull() & ~_fares_match("before.new_", "old_")
        ).alias("breaks"),
        F.min_by("old_final_fare", "audit_id").alias("first_final_fare"),
        *(
            F.max_by(f"new_{fare}", "audit_id").alias(f"last_{fare}")
            for fare in FARE_COLUMNS
        ),
    )
    state = (
        F.when(F.col("stored").isNull(), "trip_missing")
        .when(_fares_match("stored.", "last_"), "matches")
        .otherwise("differs")
    )
    return histories.join(
        trips.select("trip_id", F.struct(*FARE_COLUMNS).alias("stored")),
        "trip_id",
        "left",
    ).select(
        "trip_id",
        "entries",
        "breaks",
        "first_final_fare",
        "last_final_fare",
        state.alias("state"),
    )


def revenue_as_of(trips: DataFrame, fare_audit: DataFrame) -> DataFrame:
    """Compare daily revenue from completed trips as of month-end close (00:00 UTC) with its current value.

    A trip's closing fare is the old fare of its first change after the close. A close is a month boundary, so only the
    first change of each month is needed, which bounds the array collected per trip to one element per month.
    """
    changes = (
        fare_audit.dropna(subset="changed_ts")
        .groupBy("trip_id", month_of(utc_date("changed_ts")).alias("month"))
        .agg(
            F.min("audit_id").alias("audit_id"),
            F.min_by("old_final_fare", "audit_id").alias("fare"),
        )
        .groupBy("trip_id")
        .agg(F.collect_list(F.struct("audit_id", "month", "fare")).alias("changes"))
    )
    first_after_close = F.array_min(
        F.filter("changes", lambda change: change["month"] > month_of("start_ts"))
    )
    closing_fare = F.when(F.col("restated").isNull(), F.col("final_fare")).otherwise(
        F.col("restated.fare")
    )
    closing_revenue = coalesce_zero(sum_amount(closing_fare))
    current_revenue = coalesce_zero(sum_amount("final_fare"))
    return (
        trips.filter(is_completed())
        .join(changes, "trip_id", "left")
        .withColumn("restated", first_after_close)
        .groupBy(F.to_date("start_ts").alias("day"))
        .agg(
            F.count("*").alias("trips"),
            closing_revenue.alias("revenue_at_close"),
            current_revenue.alias("revenue_now"),
            (current_revenue - closing_revenue).cast(TOTAL_TYPE).alias("restatement"),
            F.count_if(~closing_fare.eqNullSafe(F.col("final_fare"))).alias(
                "restated_trips"
            ),
        )
    )

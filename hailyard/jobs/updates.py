"""Apply the change feed of trip inserts and updates.

Each valid change is logged once in `trip_changes_log`, along with the previous fares, before anything else is
written. A late-arriving change that has already been superseded does not update the trip, but is still audited.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.jobs.fares import audit_once
from hailyard.jobs.upkeep import (
    DAILY_REVENUE,
    refresh_days,
    store_daily_revenue,
    stored_trips_among,
)
from hailyard.operators import changes
from hailyard.operators.audit import FARE_COLUMNS, build_audit_rows
from hailyard.plans.combine import run_concurrently
from hailyard.plans.lookup import prefilter_by_keys
from hailyard.plans.ordered import deduplicate_feed
from hailyard.plans.scratch import materialize
from hailyard.sources.schemas import TRIPS
from hailyard.sources.warehouse import Run

CHANGE_LOG = "trip_changes_log"
CHANGE_QUARANTINE = "trip_changes_quarantine"


def apply_trip_updates(run: Run, trip_changes: DataFrame) -> DataFrame:
    """Merge the changes into a new trips snapshot in `change_id` order, auditing every fare change.

    Returns the new snapshot with this run's per-trip counts of `applied`, `refused` and `audited` changes.
    """
    applied_df, rejected_df, audit_df = _record_changes(run, trip_changes)
    events_df = applied_df.withColumn("event", F.lit("applied"))
    for event, df in {"refused": rejected_df, "audited": audit_df}.items():
        events_df = events_df.unionByName(
            df.select("trip_id", F.lit(event).alias("event")), allowMissingColumns=True
        )

    # The counts are written to the snapshot's files, outside the table schema, to avoid a second join.
    merged_df = changes.merge_trip_events(
        run["trips"], events_df, ["applied", "refused", "audited"]
    )
    snapshot_df = run.replace("trips", merged_df)
    _refresh_affected_days(run, applied_df)
    return snapshot_df.select(merged_df.columns)


def upsert_trips(
    run: Run, trip_changes: DataFrame, trust_old_rows: bool = False
) -> None:
    """Apply changes like `apply_trip_updates`, but upsert only the changed trips. Suited to small batches.

    With `trust_old_rows`, each change is audited from its own before and after images, without reading stored trips.
    """
    applied_df, _, _ = _record_changes(run, trip_changes, trust_old_rows)
    run.upsert(
        "trips", changes.get_latest_change_per_trip(applied_df).select(TRIPS.columns)
    )
    _refresh_affected_days(run, applied_df)


def refresh_daily_revenue(run: Run, trip_changes: DataFrame) -> DataFrame:
    """Apply any unprocessed changes and incrementally refresh the daily revenue table.

    A change affects both the old and the new start date of its trip. Only those days are read and rewritten.
    Returns the refreshed table, with `changed` flagging the days whose trip counts or revenue changed.
    """
    run = run.step("revenue")
    store_daily_revenue(run)
    upsert_trips(run, trip_changes)

    metrics = F.struct("total_trips", "cancelled_trips", "total_revenue")
    before_df = run[DAILY_REVENUE].select("day", metrics.alias("before"))
    after_df = run.warehouse[DAILY_REVENUE].join(before_df, "day", "left")
    return after_df.withColumn("changed", ~metrics.eqNullSafe(F.col("before"))).drop(
        "before"
    )


def _record_changes(
    run: Run, trip_changes: DataFrame, trust_old_rows: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Log, audit and quarantine new changes. Return the changes to apply, the rejected changes and the audit rows."""

    def log_and_audit() -> tuple[DataFrame, DataFrame]:
        logged_df = run.journal(
            CHANGE_LOG,
            partial(_build_new_log_entries, run, trip_changes, trust_old_rows),
        )
        audit_entries_df = build_audit_rows(
            logged_df, F.col("before"), F.struct(*FARE_COLUMNS), "change_id", "trip_id"
        )
        return logged_df.filter(F.col("role") == changes.APPLIED), audit_once(
            run, audit_entries_df
        )

    def quarantine_rejected() -> DataFrame:
        return run.append(
            CHANGE_QUARANTINE,
            run.unseen(CHANGE_QUARANTINE, changes.refused(trip_changes), "change_id"),
        )

    (applied_df, audit_df), rejected_df = run_concurrently(
        run.spark, [log_and_audit, quarantine_rejected]
    )
    return applied_df, rejected_df, audit_df


def _build_new_log_entries(
    run: Run, trip_changes: DataFrame, trust_old_rows: bool
) -> DataFrame:
    incoming_df = changes.to_updated_trips(changes.filter_valid_changes(trip_changes))
    new_df = deduplicate_feed(incoming_df, "change_id")
    history_df = incoming_df.limit(0)
    if CHANGE_LOG in run:
        processed_df = prefilter_by_keys(
            run[CHANGE_LOG], incoming_df, "trip_id"
        ).filter(F.col("role") != changes.REJUDGED)
        history_df = materialize(
            processed_df.join(
                incoming_df.select("trip_id").distinct(), "trip_id", "left_semi"
            )
        )
        new_df = materialize(new_df.join(history_df, "change_id", "left_anti"))
    entries_df = changes.classify_changes(new_df, history_df)
    if not trust_old_rows:
        entries_df = changes.with_previous_fares(entries_df, history_df, run["trips"])
    return entries_df.select(*incoming_df.columns, "role")


def _refresh_affected_days(run: Run, applied_df: DataFrame) -> None:
    refresh_days(
        run,
        lambda: stored_trips_among(run, applied_df).union(
            applied_df.select("trip_id", "start_ts")
        ),
    )

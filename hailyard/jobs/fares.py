"""Bulk fare adjustments, with an audit row for each change."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import Number
from hailyard.jobs.upkeep import get_used_ids, refresh_days
from hailyard.operators.audit import FARE_COLUMNS, build_audit_rows, signed
from hailyard.operators.ids import assign_ids
from hailyard.operators.pricing import propose_fares
from hailyard.plans.combine import run_concurrently
from hailyard.plans.scratch import materialize
from hailyard.sources.layout import STORED_SCHEMAS, with_partition_column
from hailyard.sources.schemas import FARE_AUDIT, SYSTEM_USER, TRIPS
from hailyard.sources.warehouse import Run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FareAdjustmentResult:
    """The result of a bulk fare adjustment.

    `outcomes` holds each trip's `old_final_fare`, `final_fare` and `outcome`. `audit_rows` is the total row count of
    the audit table after the run.
    """

    outcomes: DataFrame
    applied: bool
    audit_rows: int


def append_audit_rows(run: Run, entries: DataFrame, sequence: str) -> DataFrame:
    """Append audit rows with sequential ids ordered by the `sequence` column, and return the stored rows."""
    used_ids = get_used_ids(run, FARE_AUDIT, _read_latest_audit_rows(run))
    entries_with_ids = assign_ids(
        with_partition_column("fare_audit", entries),
        used_ids,
        FARE_AUDIT.key,
        [sequence],
    )
    return run.append(
        "fare_audit", entries_with_ids.select(STORED_SCHEMAS["fare_audit"].names)
    )


def audit_once(run: Run, entries: DataFrame) -> DataFrame:
    """Append audit rows, skipping any `change_id` already logged by a job or stream, and return the stored rows."""
    logged_rows = run.written("fare_audit")
    if logged_rows is not None:
        return logged_rows
    return append_audit_rows(
        run, run.unseen("fare_audit", entries, "change_id"), "change_id"
    )


def _read_latest_audit_rows(run: Run) -> DataFrame:
    """Read audit rows that include the maximum id. Ids increase monotonically, so a full scan can be avoided."""
    for write in reversed(run.warehouse.writes("fare_audit", run.label)[1:]):
        df = run.warehouse.rows_of("fare_audit", [write])
        if not df.isEmpty():
            return df
    return run["fare_audit"]


def adjust_fares(
    run: Run,
    factor: Number,
    condition: Column,
    user: str = SYSTEM_USER,
    now: datetime | None = None,
) -> FareAdjustmentResult:
    """Multiply the final fare of trips matching `condition` by `factor`, rounding to cents, and audit each change.

    The adjustment is all-or-nothing: a matching trip with an invalid end time or an overflowing new fare is marked
    `refused` and aborts the run. Retries read the snapshot from before this run, so the factor is never applied twice.
    """
    trips = run["trips"]
    old_fare = F.col("old_final_fare")
    new_fare = F.col("final_fare")
    proposed = propose_fares(trips, factor, condition)
    matched = materialize(
        propose_fares(trips.filter(condition), factor).select(
            "trip_id", *FARE_COLUMNS, old_fare, "refused"
        )
    )

    applied = matched.filter("refused").isEmpty()
    if applied:
        before = F.struct("base_fare", old_fare.alias("final_fare"))
        entries = build_audit_rows(
            signed(matched, user, now), before, F.struct(*FARE_COLUMNS), "trip_id"
        )
        write_trips = partial(run.replace, "trips", proposed.select(TRIPS.columns))
        run_concurrently(
            run.spark,
            [write_trips, partial(append_audit_rows, run, entries, "trip_id")],
        )
        refresh_days(run, lambda: trips.filter(condition))
    else:
        log.warning(
            "Fare adjustment %s is cancelled because some chosen trips are refused",
            run.label,
        )
        proposed = proposed.withColumn("final_fare", old_fare)

    audit_row_count = run.warehouse["fare_audit"].count()
    log.info(
        "The audit trail holds %d rows after fare adjustment %s",
        audit_row_count,
        run.label,
    )
    outcome = (
        F.when(F.col("refused"), "refused")
        .when(old_fare != new_fare, "adjusted")
        .otherwise("unchanged")
    )
    return FareAdjustmentResult(
        proposed.select("trip_id", old_fare, new_fare, outcome.alias("outcome")),
        applied,
        audit_row_count,
    )

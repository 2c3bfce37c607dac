"""Ingest incoming rows into the warehouse tables.

Each job validates previously unseen rows and logs them, unmodified and with their outcome, in `<feed>_log`. From that
log, accepted rows are cast, assigned ids and appended to their table, and rejected rows are appended to
`<feed>_quarantine`. The jobs are idempotent: neither retries nor redelivered rows create duplicates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.jobs.upkeep import get_used_ids, refresh_days
from hailyard.operators import intake
from hailyard.operators.ids import assign_ids
from hailyard.operators.rules import ACCEPTED, conform, enforce, is_accepted, judge
from hailyard.plans.combine import run_concurrently
from hailyard.sources.schemas import RATINGS, TABLES, TRIPS, VEHICLES, Table
from hailyard.sources.warehouse import Run

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Receipt:
    """All raw rows with their outcomes (`judged`), and the inserted rows per table with their `intake_id` (`stored`)."""

    judged: DataFrame
    stored: Mapping[str, DataFrame]

    @property
    def refused(self) -> DataFrame:
        return self.judged.filter(~is_accepted())


def _insert(
    run: Run,
    feed: str,
    df: DataFrame,
    validate: Transform,
    targets: Mapping[str, Transform | None],
    now: datetime | None = None,
) -> Receipt:
    """Validate and insert new rows. `targets` maps each table to a transform selecting its rows, or None for all rows."""
    validated_df = run.journal(
        f"{feed}_log", lambda: validate(run.unseen(f"{feed}_log", df, "intake_id"))
    )
    accepted_df = validated_df.filter(is_accepted())

    def append_to_table(table: Table, select_rows: Transform | None) -> DataFrame:
        typed_df = conform(
            select_rows(accepted_df) if select_rows else accepted_df, table, now
        )
        with_ids_df = assign_ids(
            typed_df, get_used_ids(run, table), table.key, ["intake_id"]
        )

        # `intake_id` is written to the files, outside the table schema, so building the result needs no text parsing.
        inserted_df = run.append(
            table.name, with_ids_df.select(*table.columns, "intake_id")
        )
        if table == TRIPS:
            refresh_days(run, lambda: inserted_df)
        return inserted_df.withColumn("outcome", F.lit(ACCEPTED))

    quarantine_task = partial(
        run.append, f"{feed}_quarantine", validated_df.filter(~is_accepted())
    )
    append_tasks = [
        partial(append_to_table, TABLES[name], select_rows)
        for name, select_rows in targets.items()
    ]
    _, *inserted_dfs = run_concurrently(run.spark, [quarantine_task, *append_tasks])
    return Receipt(validated_df, dict(zip(targets, inserted_dfs)))


def append_rows(
    run: Run,
    table: Table,
    df: DataFrame,
    feed: str,
    on_error: str = "fail",
    now: datetime | None = None,
) -> Receipt:
    """Insert string or typed rows into any of the six tables, enforcing all of its constraints.

    `intake_id` orders the rows and identifies them within `feed`. With `on_error="fail"`, any rejected row raises
    `RuleViolation` and nothing is written; with `"quarantine"`, the valid rows are still inserted.
    """
    validate = partial(enforce, table=table, tables=run, on_error=on_error)
    return _insert(run, feed, df, validate, {table.name: None}, now)


def ingest_trips(
    run: Run, trip_intake: DataFrame, whole_batches: bool = False
) -> Receipt:
    """Insert raw trips. With `whole_batches`, one invalid row rejects every row with the same `batch_id`."""

    def validate(new_df: DataFrame) -> DataFrame:
        validated_df = judge(new_df, TRIPS, run)
        if not whole_batches:
            return validated_df
        return intake.reject_whole_batches(
            validated_df, run["trip_intake_log"] if "trip_intake_log" in run else None
        )

    return _insert(run, "trip_intake", trip_intake, validate, {"trips": None})


def ingest_vehicles(run: Run, vehicle_intake: DataFrame) -> Receipt:
    """Register vehicles that have an existing owner and a unique plate."""
    validate = partial(judge, table=VEHICLES, tables=run)
    return _insert(run, "vehicle_intake", vehicle_intake, validate, {"vehicles": None})


def ingest_people(run: Run, person_intake: DataFrame) -> Receipt:
    """Register drivers and customers, keeping emails unique within each of the two tables."""
    targets = {
        table.name: partial(intake.registrations, kind=kind)
        for kind, (table, _) in intake.PERSON_KINDS.items()
    }
    return _insert(
        run,
        "person_intake",
        person_intake,
        partial(intake.judge_people, tables=run),
        targets,
    )


def ingest_ratings(run: Run, rating_intake: DataFrame) -> Receipt:
    """Insert the first valid score for each unrated completed trip, using `received_ts` as the rating timestamp."""
    targets = {
        RATINGS.name: lambda accepted_df: accepted_df.withColumn(
            "rated_ts", F.col("received_ts")
        )
    }
    return _insert(
        run,
        "rating_intake",
        rating_intake,
        partial(intake.judge_scores, tables=run),
        targets,
    )

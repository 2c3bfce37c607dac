"""Apply requests to delete rows or remap their keys. The audit trail is not modified."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.jobs.upkeep import refresh_days, remember_highest_id, stored_trips_among
from hailyard.operators import keys
from hailyard.plans.combine import run_concurrently, union_all
from hailyard.sources.schemas import (
    CUSTOMERS,
    DRIVERS,
    TRIPS,
    VEHICLES,
    Table,
    get_child_tables,
)
from hailyard.sources.warehouse import Run

# Delete from child tables first, so their foreign keys don't block parent deletions in the next stage.
DELETION_STAGES = ((TRIPS,), (VEHICLES, CUSTOMERS), (DRIVERS,))

RENUMBERINGS_LOG = "renumberings_log"
RENUMBERED_VALUES_LOG = "renumbered_values_log"


@dataclass(frozen=True)
class RenumberingResult:
    """All updated values (`changed`), and the requested old-to-new id mappings with their outcomes (`pairs`)."""

    changed: DataFrame
    pairs: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.pairs.filter(F.col("outcome") != "applied")


def delete_rows(
    run: Run,
    key_requests: DataFrame,
    stages: Sequence[Sequence[Table]] = DELETION_STAGES,
) -> DataFrame:
    """Write new snapshots with the permitted deletions applied, and return the outcome for each targeted row.

    Each stage logs its outcomes in `<table>_deletions_log` and checks earlier stages' snapshots for blocking references.
    """
    table_names = {
        related.name
        for stage in stages
        for table in stage
        for related in (table, *get_child_tables(table))
    }
    snapshots = {name: run[name] for name in table_names}

    def delete_from(table: Table) -> DataFrame:
        compute_outcomes = partial(
            keys.deletion_outcomes, key_requests, table, snapshots
        )
        outcomes_df = run.journal(f"{table.name}_deletions_log", compute_outcomes)
        affected_tables = [table, *keys.get_cascade_tables(table)]
        run_concurrently(
            run.spark, [partial(remember_highest_id, run, t) for t in affected_tables]
        )
        run.publish(
            {
                t.name: partial(keys.remaining_rows, snapshots[t.name], t, outcomes_df)
                for t in affected_tables
            }
        )
        snapshots.update({t.name: run.written(t.name) for t in affected_tables})
        if table == TRIPS:
            deleted_ids_df = outcomes_df.filter(F.col("outcome") == "deleted").select(
                F.col("row_id").alias("trip_id")
            )
            refresh_days(run, partial(stored_trips_among, run, deleted_ids_df))
        return outcomes_df

    outcome_dfs = []
    for stage in stages:
        outcome_dfs += run_concurrently(
            run.spark, [partial(delete_from, table) for table in stage]
        )
    return union_all(outcome_dfs)


def remap_keys(run: Run, key_requests: DataFrame) -> RenumberingResult:
    """Write new snapshots with each valid key change applied to the parent row and cascaded to all referencing rows.

    Every requested mapping is logged in `renumberings_log` as `applied` or with its rejection reason, and every
    changed value is logged in `renumbered_values_log`.
    """
    outcomes_df, *_ = run_concurrently(
        run.spark,
        [
            partial(
                run.journal,
                RENUMBERINGS_LOG,
                partial(keys.rekey_outcomes, key_requests, run),
            ),
            *(
                partial(remember_highest_id, run, table)
                for table in keys.REQUESTABLE_TABLES
            ),
        ],
    )
    changed_df = run.journal(
        RENUMBERED_VALUES_LOG, partial(keys.renumbered_values, run, outcomes_df)
    )
    run.publish(
        {
            table.name: partial(
                keys.renumbered_rows, run[table.name], table, changed_df
            )
            for table in keys.LINKED_TABLES
        }
    )
    return RenumberingResult(changed_df, pairs=outcomes_df)

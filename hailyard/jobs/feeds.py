"""The regular upkeep of the tables: applying everything that the six feeds have delivered."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.jobs import ingest, keys, updates
from hailyard.jobs.upkeep import store_daily_revenue
from hailyard.operators.changes import REJUDGED
from hailyard.plans.combine import run_concurrently, union_all
from hailyard.sources.schemas import TABLES, Table
from hailyard.sources.tables import Tables
from hailyard.sources.warehouse import Run

KEY_REQUESTS_LOG = "key_requests_log"

_REPORT_COLUMNS = ["step", "table_name", "outcome", "row_count", "id_sum"]
_ID_SUM_TYPE = "decimal(38,0)"


def apply_feeds(run: Run, feeds: Tables) -> DataFrame:
    """Apply the feed rows that no earlier run has handled, and keep the stored daily revenue current.

    Parents are inserted before their children. Trip changes bring their own ids, so they go before the trips that
    are numbered here. Deleting and renumbering come last, because the other feeds still use the old keys.

    Returns the `row_count` of each `step`, `table_name` and `outcome`. The step `final` counts the rows that the six
    tables hold afterwards, with the `id_sum` of their keys as a control total.
    """
    reports = [*_apply_row_feeds(run, feeds), *_apply_key_requests(run, feeds)]
    stored = (
        _control_totals(run.warehouse[name], table) for name, table in TABLES.items()
    )
    return union_all([*reports, *stored]).filter(F.col("row_count") > 0)


def _apply_row_feeds(run: Run, feeds: Tables) -> list[DataFrame]:
    def insert(job: Callable[[Run, DataFrame], ingest.Receipt], feed: str) -> DataFrame:
        return _summarise_outcomes(
            job.__name__,
            job(run.step(job.__name__), feeds[feed]).judged,
            feed,
            F.col("outcome"),
        )

    def register() -> list[DataFrame]:
        return [
            insert(ingest.ingest_people, "person_intake"),
            insert(ingest.ingest_vehicles, "vehicle_intake"),
        ]

    def update() -> DataFrame:
        store_daily_revenue(run)
        step = run.step("apply_trip_updates")
        updates.apply_trip_updates(step, feeds["trip_changes"])
        return _summarise_outcomes(
            "apply_trip_updates",
            _read_change_outcomes(step),
            "trip_changes",
            F.col("outcome"),
        )

    # Neither of these two reads a table that the other writes.
    registered, updated = run_concurrently(run.spark, [register, update])
    trips = insert(ingest.ingest_trips, "trip_intake")
    return [*registered, updated, trips, insert(ingest.ingest_ratings, "rating_intake")]


def _apply_key_requests(run: Run, feeds: Tables) -> list[DataFrame]:
    requests = run.journal(
        KEY_REQUESTS_LOG,
        lambda: run.unseen(KEY_REQUESTS_LOG, feeds["key_requests"], "request_id"),
    )
    reports, table = [], F.col("table_name")

    # These two steps rewrite whole tables, so they are left out when nobody asks for them.
    if not requests.filter(F.col("kind") == "delete").isEmpty():
        outcomes = keys.delete_rows(run.step("delete_rows"), requests)
        reports.append(
            _summarise_outcomes("delete_rows", outcomes, table, F.col("outcome"))
        )
    if not requests.filter(F.col("kind") == "rekey").isEmpty():
        changed = keys.remap_keys(run.step("remap_keys"), requests).changed
        reports.append(_summarise_outcomes("remap_keys", changed, table, "changed"))
    return reports


def _summarise_outcomes(
    step: str, rows: DataFrame, table: Column | str, outcome: Column | str
) -> DataFrame:
    counts = rows.groupBy(F.lit(step), F.lit(table), F.lit(outcome)).agg(
        F.count("*"), F.lit(None).cast(_ID_SUM_TYPE)
    )
    return counts.toDF(*_REPORT_COLUMNS)


def _control_totals(rows: DataFrame, table: Table) -> DataFrame:
    """Without a grouping key the wide sum stays in a variable, instead of being packed into a row for every id."""
    totals = F.count("*"), F.sum(F.col(table.key).cast(_ID_SUM_TYPE))
    return rows.agg(F.lit("final"), F.lit(table.name), F.lit("stored"), *totals).toDF(
        *_REPORT_COLUMNS
    )


def _read_change_outcomes(run: Run) -> DataFrame:
    accepted = run.written(updates.CHANGE_LOG).select(F.col("role").alias("outcome"))
    others = {"refused": updates.CHANGE_QUARANTINE, "audited": "fare_audit"}
    tagged = (
        run.written(table).select(F.lit(outcome).alias("outcome"))
        for outcome, table in others.items()
    )
    return union_all([accepted.filter(F.col("outcome") != REJUDGED), *tagged])

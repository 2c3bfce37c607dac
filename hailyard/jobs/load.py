"""Bulk load the six tables from operational database dumps, and export them as dumps."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hailyard.functions.trips import has_invalid_time_order
from hailyard.jobs.upkeep import refresh_days
from hailyard.operators.shapes import count_characters, grand_total, count_nulls
from hailyard.plans.combine import any_of, run_concurrently, union_all
from hailyard.plans.lookup import lookup_join
from hailyard.sources.dumps import read_table, write_dump
from hailyard.sources.namespace import register_tables
from hailyard.sources.schemas import TABLES, TEXT, Table
from hailyard.sources.tables import Tables
from hailyard.sources.warehouse import Run

TRIPS_QUARANTINE = "trips_quarantine"


def dump_database(tables: Tables, folder: str, file_format: str = "csv") -> None:
    """Write each of the six tables to a new folder `<folder>/<table>`."""
    dump_tasks = [
        partial(write_dump, tables[name], name, f"{folder}/{name}", file_format)
        for name in TABLES
    ]
    run_concurrently(tables["trips"].sparkSession, dump_tasks)


def load_database(
    run: Run, folder: str, namespace: str = "rides", **dialect: str | None
) -> None:
    """Overwrite the six tables with the dumps in `<folder>/<table>`, passing the `dialect` options to `read_table`.

    Foreign keys are not checked, so orphan rows are loaded too. Only trips with an invalid time order are quarantined.
    The loaded tables are also registered in the catalog under `namespace`.
    """
    source_dfs = {
        name: read_table(run.spark, name, f"{folder}/{name}", **dialect)
        for name in TABLES
    }
    trips_df = source_dfs["trips"]
    observation = Observation()
    is_retry = run.written("trips") is not None
    source_dfs["trips"] = trips_df.observe(
        observation, F.count_if(has_invalid_time_order()).alias("rejected")
    ).filter(~has_invalid_time_order())
    run_concurrently(
        run.spark, [partial(run.replace, name, df) for name, df in source_dfs.items()]
    )

    # A clean dump has no rejected trips, in which case we can skip parsing the largest table a second time.
    may_have_rejects = is_retry or observation.get["rejected"] > 0
    run.replace(
        TRIPS_QUARANTINE, trips_df.filter(has_invalid_time_order() & may_have_rejects)
    )
    refresh_days(run)
    register_tables(run.warehouse, namespace, run.label)


def _profile_table(table: Table, tables: Tables) -> DataFrame:
    """Profile one table, counting nulls and characters before the joins to avoid shuffling text columns."""
    text_columns = [field.name for field in table.fields if field.type == TEXT]
    df = joined_df = tables[table.name].withColumns(
        {"nulls": count_nulls(table.columns), "chars": count_characters(text_columns)}
    )
    for field in table.foreign_keys:
        parent_keys_df = tables[field.parent].select(
            field.name, F.lit(True).alias(f"in_{field.parent}")
        )
        joined_df = lookup_join(
            joined_df, parent_keys_df, field.name, spread_by=table.key, keys_of=df
        )
    rejected_count = (
        tables[TRIPS_QUARANTINE].agg(F.count("*")).scalar()
        if table.name == "trips"
        else F.lit(0).cast("long")
    )
    return joined_df.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(len(table.fields)).alias("column_count"),
        F.count("*").alias("loaded_rows"),
        rejected_count.alias("rejected_rows"),
        grand_total("nulls").alias("null_values"),
        grand_total("chars").alias("text_chars"),
        F.count_if(
            any_of(F.col(f"in_{field.parent}").isNull() for field in table.foreign_keys)
        ).alias("orphan_rows"),
    )


def load_report(tables: Tables) -> DataFrame:
    """Return per-table counts of loaded rows, rejected rows, nulls, characters and orphans after `load_database`."""
    return union_all(_profile_table(table, tables) for table in TABLES.values())

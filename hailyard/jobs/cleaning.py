"""Restore consistency across the six tables after a bulk load, which runs with constraint checks disabled."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.jobs.upkeep import refresh_days, remember_highest_id
from hailyard.operators.cleaning import get_quarantine_reasons
from hailyard.plans.combine import run_concurrently, union_all
from hailyard.plans.lookup import prefilter_by_keys
from hailyard.sources.schemas import TABLES, Table
from hailyard.sources.warehouse import Run


def clean_database(run: Run) -> DataFrame:
    """Quarantine rows that violate a rule, and their dependent rows, in `<table>_set_aside` with a `reason`.

    Returns `table_name, row_id, reason` for the quarantined rows. Idempotent: a second pass quarantines nothing.
    """
    reasons_by_table: dict[str, DataFrame] = {}
    for name, table in TABLES.items():
        reasons_by_table[name] = get_quarantine_reasons(
            run[name], table, reasons_by_table
        )

    def clean_table(table: Table) -> DataFrame:
        df = run[table.name]
        violations = reasons_by_table[table.name].dropna(subset="reason")
        invalid_rows = prefilter_by_keys(
            df.select(table.columns), violations, table.key
        ).join(violations, table.key)
        quarantined = run.append(f"{table.name}_set_aside", invalid_rows)
        remember_highest_id(run, table)
        run.replace(table.name, df.join(quarantined, table.key, "left_anti"))
        return quarantined.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            "reason",
        )

    reports = run_concurrently(
        run.spark, [partial(clean_table, table) for table in TABLES.values()]
    )
    refresh_days(run, lambda: run.written("trips_set_aside"))
    return union_all(reports)

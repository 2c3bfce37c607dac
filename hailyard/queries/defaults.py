"""Default parameters and scratch warehouse setup for the predefined queries."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from hailyard.jobs.rebuild import RebuildSettings
from hailyard.plans.scratch import scratch_path
from hailyard.sources.schemas import TABLES
from hailyard.sources.tables import TableFolder
from hailyard.sources.warehouse import Run, Warehouse

REPORT_PERIOD = (date(2026, 2, 1), date(2026, 2, 28))
CAMPAIGN_PERIOD = (date(2026, 3, 9), date(2026, 3, 15))
DISPATCH_TIME = datetime(2026, 4, 30, 17, 45)
RUN_TIME = datetime(2026, 6, 1, tzinfo=UTC)
SETTINGS = RebuildSettings(*REPORT_PERIOD, now=RUN_TIME)


def new_warehouse(
    spark: SparkSession, folder: str, tables: Collection[str] = TABLES
) -> Warehouse:
    """Create an empty scratch warehouse backed by `tables` in `folder`. Each table is copied on first write."""
    return Warehouse(
        spark, scratch_path(spark, "warehouse"), TableFolder(spark, folder), tables
    )


def new_run(spark: SparkSession, folder: str, tables: Collection[str] = TABLES) -> Run:
    return new_warehouse(spark, folder, tables).run("query")

"""Register the six tables in a session catalog namespace, so any Spark user can read them without this library."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hailyard.plans.combine import run_concurrently
from hailyard.sources.layout import PARTITION_COLUMNS, STORED_SCHEMAS
from hailyard.sources.schemas import RATINGS, TABLES, TRIPS, Table
from hailyard.sources.tables import Tables
from hailyard.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Namespace:
    """A table source that lets any operator read the catalog tables `<name>.<table>`."""

    spark: SparkSession
    name: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")


def register_tables(warehouse: Warehouse, namespace: str, label: str) -> Namespace:
    """Register the six snapshots written by the run `label` as external tables in the namespace. No data is copied."""
    spark = warehouse.spark
    _reset_namespace(spark, namespace, f"{warehouse.folder.path}/_catalog")

    def register_table(name: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS[name])})"
            if name in PARTITION_COLUMNS
            else ""
        )
        table_ddl = f"({STORED_SCHEMAS[name].toDDL()}) USING parquet {partition_clause} LOCATION :path"
        sql_args = {
            "table": f"{namespace}.{name}",
            "path": warehouse.write_by(name, label).path,
        }
        spark.sql(f"CREATE TABLE IDENTIFIER(:table) {table_ddl}", args=sql_args)
        if partition_clause:
            spark.catalog.recoverPartitions(sql_args["table"])

    run_concurrently(spark, [partial(register_table, name) for name in TABLES])
    return Namespace(spark, namespace)


def publish_tables(
    tables: Tables, namespace: str, location: str, buckets: int
) -> Namespace:
    """Write and register a new copy of the six tables under `location`, bucketed for their largest join.

    Trips and ratings both grow with the number of trips, so neither side can be broadcast. Both are bucketed by
    `trip_id`, which is unique in each, so they join without a shuffle. Each bucket is read by one task, so choose
    enough `buckets` to keep each within a few hundred megabytes of trips.
    """
    spark = tables["trips"].sparkSession
    version_path = f"{location}/{uuid.uuid4().hex}"
    _reset_namespace(spark, namespace, location)

    def write_table(table: Table) -> None:
        df = tables[table.name].select(table.columns)
        writer = df.write
        if table in (TRIPS, RATINGS):
            # Repartition by the bucket key first, or every task would write a file to every bucket.
            writer = (
                df.repartition(buckets, TRIPS.key)
                .write.bucketBy(buckets, TRIPS.key)
                .sortBy(TRIPS.key)
            )
        writer.saveAsTable(
            f"{namespace}.{table.name}",
            format="parquet",
            path=f"{version_path}/{table.name}",
        )

    run_concurrently(spark, [partial(write_table, table) for table in TABLES.values()])
    return Namespace(spark, namespace)


def _reset_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if needed and drop its six tables from the catalog, leaving their data files in place."""
    sql_args = {"name": namespace, "path": location}
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", args=sql_args
    )
    existing_tables = [
        table
        for name in TABLES
        if spark.catalog.tableExists(table := f"{namespace}.{name}")
    ]
    if managed_tables := [
        table
        for table in existing_tables
        if spark.catalog.getTable(table).tableType != "EXTERNAL"
    ]:
        raise ValueError(
            f"Replacing these tables would delete them: {', '.join(managed_tables)}"
        )
    for table in existing_tables:
        spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})

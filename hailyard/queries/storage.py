"""Queries that load, partition, export and rebuild full tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.functions.money import sum_amount
from hailyard.jobs import archive, rebuild
from hailyard.jobs import extracts as extract_jobs
from hailyard.jobs import load as load_jobs
from hailyard.operators import comparison, shapes
from hailyard.plans.scratch import scratch_path
from hailyard.queries import changes, demand, people, reports, speeds
from hailyard.queries.defaults import SETTINGS, new_run
from hailyard.sources import dumps, extracts
from hailyard.sources.schemas import DUMP_STATUSES, TABLES, TEXT, Table
from hailyard.sources.tables import TableFolder, load


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each of the six tables."""
    return shapes.table_shapes({name: load(spark, folder, name) for name in TABLES})


TABLE_SHAPES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count
FROM {name}
""" for name in TABLES)


def _round_trip_sql(table: Table) -> str:
    """Build SQL for a table after a dump and reload. Statuses that were already in Spanish come back in English."""
    if "status" not in table.columns:
        return f"SELECT * FROM {table.name}"
    when_clauses = " ".join(
        f"WHEN '{DUMP_STATUSES[status]}' THEN '{status}'"
        for status in table["status"].allowed
    )
    return f"SELECT * REPLACE (CASE status {when_clauses} ELSE status END AS status) FROM {table.name}"


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trips as a CSV dump using the operational database's naming, and read it back."""
    dump_path = scratch_path(spark, "dump")
    dumps.write_dump(load(spark, folder, "trips"), "trips", dump_path)
    return dumps.read_table(spark, "trips", dump_path)


READ_TABLE_SQL = _round_trip_sql(TABLES["trips"])


def load_database(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the six tables as CSV, bulk-load them into a new namespace, and return load statistics per table."""
    dump_folder = scratch_path(spark, "dumps")
    run = new_run(spark, folder)
    load_jobs.dump_database(TableFolder(spark, folder), dump_folder)
    load_jobs.load_database(run, dump_folder, namespace=f"rides_{uuid.uuid4().hex}")
    return load_jobs.load_report(run.warehouse)


def _loaded_table_sql(table: Table) -> str:
    time_order_filter = (
        " WHERE end_ts IS NULL OR end_ts > start_ts" if table.name == "trips" else ""
    )
    return f"({_round_trip_sql(table)}{time_order_filter})"


def _load_report_sql(table: Table) -> str:
    null_count_sql = " + ".join(
        f"count(*) - count({column})" for column in table.columns
    )
    char_count_sql = " + ".join(
        f"coalesce(sum(length({field.name})), 0)"
        for field in table.fields
        if field.type == TEXT
    )
    orphan_conditions = (
        f"{f.name} NOT IN (SELECT {f.name} FROM {_loaded_table_sql(TABLES[f.parent])})"
        for f in table.foreign_keys
    )
    return f"""
SELECT '{table.name}' AS table_name, {len(table.fields)} AS column_count, count(*) AS loaded_rows,
       (SELECT count(*) FROM {table.name}) - count(*) AS rejected_rows, {null_count_sql} AS null_values,
       ({char_count_sql})::BIGINT AS text_chars, count(*) FILTER ({" OR ".join(["false", *orphan_conditions])}) AS orphan_rows
FROM {_loaded_table_sql(table)}
"""


LOAD_DATABASE_SQL = "UNION ALL".join(map(_load_report_sql, TABLES.values()))


def write_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trips partitioned by month and sorted by vehicle, then aggregate them per month and vehicle."""
    run = new_run(spark, folder)
    archive.write_trips(run, run["trips"])
    return (
        archive.read_trips(run.warehouse)
        .groupBy("start_month", "vehicle_id")
        .agg(
            F.count("*").alias("trips"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
            sum_amount("final_fare").alias("revenue"),
        )
    )


WRITE_TRIPS_SQL = """
SELECT strftime(start_ts, '%Y-%m') AS start_month, vehicle_id, count(*) AS trips, min(start_ts) AS first_start,
       max(start_ts) AS last_start, sum(final_fare)::DECIMAL(18,2) AS revenue
FROM trips GROUP BY 1, 2
"""


def _round_trip_extract(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, "extract")
    extracts.write_extract(rows, name, path)
    return extracts.read_extract(rows.sparkSession, name, path)


def write_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customer spend extract and return the rows read back from its files."""
    return _round_trip_extract(people.customer_spend(spark, folder), "gasto_cliente")


WRITE_EXTRACT_SQL = people.CUSTOMER_SPEND_SQL


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the hourly demand extract and read it back with its declared schema, as an analyst would."""
    return _round_trip_extract(demand.hourly_demand(spark, folder), "demanda_horaria")


READ_EXTRACT_SQL = demand.HOURLY_DEMAND_SQL


def _export(spark: SparkSession, folder: str) -> str:
    run = new_run(spark, folder)
    extract_jobs.export_extracts(TableFolder(spark, folder), run)
    return run.warehouse.folder.path


def export_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five analyst extracts, read them back and report each one's shape and control totals."""
    return extract_jobs.profile_extracts(
        extract_jobs.read_extracts(spark, _export(spark, folder))
    )


EXPORT_EXTRACTS_SQL = "UNION ALL".join(
    f"""
SELECT '{name}' AS extract_name, count(*) AS row_count, {column_count} AS column_count,
       count(*) - count({nullable_column}) + count(*) - count({control_column}) AS null_values,
       coalesce(sum(length({name_column})), 0)::BIGINT AS name_chars,
       coalesce(sum({control_column}), 0)::DECIMAL(28,2) AS control_total
FROM ({source_sql})
"""
    for name, source_sql, column_count, nullable_column, name_column, control_column in (
        ("viajes_por_hora", demand.PEAK_HOURS_SQL, 2, "*", "''", "total_trips"),
        (
            "viajes_conductor_mes",
            people.DRIVER_MONTHLY_TRIPS_SQL,
            4,
            "*",
            "driver_name",
            "trips",
        ),
        (
            "gasto_cliente",
            people.CUSTOMER_SPEND_SQL,
            3,
            "*",
            "customer_name",
            "total_spend",
        ),
        (
            "velocidad_viajes",
            speeds.TRIP_SPEEDS_SQL,
            4,
            "speed_kmh",
            "''",
            "distance_km",
        ),
        ("demanda_horaria", demand.HOURLY_DEMAND_SQL, 6, "avg_fare", "''", "trips"),
    )
)


def analyse_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the extracts, run the five analyses using only those files, and return their summary metrics."""
    return extract_jobs.analyse_extracts(new_run(spark, folder), _export(spark, folder))


ANALYSE_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, ({agg_expr})::DOUBLE AS value FROM ({source_sql})"
    for metric, agg_expr, source_sql in (
        ("busiest_hour", "max(hour) FILTER (hour_rank = 1)", demand.PEAK_HOURS_SQL),
        (
            "top_ten_hour_trips",
            "coalesce(sum(total_trips) FILTER (hour_rank <= 10), 0)",
            demand.PEAK_HOURS_SQL,
        ),
        ("flagged_months", "count(*)", people.CHURN_RISK_OBSERVED_SQL),
        (
            "flagged_drivers",
            "count(DISTINCT driver_id)",
            people.CHURN_RISK_OBSERVED_SQL,
        ),
        ("vip_customers", "count(*) FILTER (is_vip)", people.SPEND_QUARTILES_SQL),
        (
            "vip_spend",
            "coalesce(sum(total_spend) FILTER (is_vip), 0)",
            people.SPEND_QUARTILES_SQL,
        ),
        ("mean_kmh", "avg(speed_kmh)", speeds.TRIP_SPEEDS_SQL),
        ("stddev_kmh", "stddev_samp(speed_kmh)", speeds.TRIP_SPEEDS_SQL),
        (
            "threshold_kmh",
            "avg(speed_kmh) + 2 * stddev_samp(speed_kmh)",
            speeds.TRIP_SPEEDS_SQL,
        ),
        ("outliers", "count(*) FILTER (is_outlier)", speeds.FLAG_SPEEDS_SQL),
        ("feature_rows", "count(*)", demand.DEMAND_FEATURES_OBSERVED_SQL),
    )
)


def compare_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the results of the database analyses with those of their extract-based versions."""
    return comparison.compare_definitions(TableFolder(spark, folder))


COMPARE_DEFINITIONS_SQL = "UNION ALL".join(
    f"""
(WITH first_set AS (SELECT {key_columns} FROM ({database_sql})), second_set AS (SELECT {key_columns} FROM ({extract_sql}) WHERE {extract_filter})
 SELECT '{analysis}' AS analysis,
        (SELECT count(*) FROM (FROM first_set INTERSECT FROM second_set)) AS in_both,
        (SELECT count(*) FROM (FROM first_set EXCEPT FROM second_set)) AS database_only,
        (SELECT count(*) FROM (FROM second_set EXCEPT FROM first_set)) AS extract_only)
"""
    for analysis, key_columns, database_sql, extract_sql, extract_filter in (
        (
            "churn",
            "driver_id, month",
            people.CHURN_RISK_SQL,
            people.CHURN_RISK_OBSERVED_SQL,
            "true",
        ),
        (
            "vip",
            "customer_id",
            people.VIP_CUSTOMERS_SQL,
            people.SPEND_QUARTILES_SQL,
            "is_vip",
        ),
        (
            "speed",
            "trip_id",
            speeds.SPEED_OUTLIERS_SQL,
            speeds.FLAG_SPEEDS_SQL,
            "is_outlier",
        ),
        (
            "demand",
            "day, hour, prev_hour_trips",
            demand.DEMAND_FEATURES_SQL,
            demand.DEMAND_FEATURES_OBSERVED_SQL,
            "true",
        ),
    )
)


def rebuild_all(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables, adjust fares, publish ten results, and report each output's row count and control total."""
    return rebuild.rebuild_all(
        spark, folder, scratch_path(spark, "warehouse"), SETTINGS
    )


_REBUILT_OUTPUTS = "UNION ALL".join(
    f"""
SELECT '{output}' AS output, count(*) AS row_count, coalesce(sum({control_column}), 0)::DECIMAL(28,2) AS control_total
FROM ({source_sql})
"""
    for output, control_column, source_sql in (
        ("trips", "final_fare", "FROM trips"),
        ("fare_audit", "new_final_fare", "FROM logged"),
        ("daily_revenue", "total_revenue", reports.DAILY_REVENUE_SQL),
        ("driver_leaderboard", "revenue", reports.DRIVER_LEADERBOARD_SQL),
        ("demand_by_hour", "total_trips", demand.DEMAND_BY_HOUR_SQL),
        ("revenue_report", "revenue", reports.REVENUE_REPORT_SQL),
        ("top_drivers", "revenue", reports.TOP_DRIVERS_SQL),
        ("peak_hours", "total_trips", demand.PEAK_HOURS_SQL),
        ("churn_risk", "trips", people.CHURN_RISK_SQL),
        ("vip_customers", "total_spend", people.VIP_CUSTOMERS_SQL),
        ("speed_outliers", "distance_km", speeds.SPEED_OUTLIERS_SQL),
        ("demand_features", "prev_hour_trips", demand.DEMAND_FEATURES_SQL),
    )
)

REBUILD_ALL_SQL = f"""
WITH adjustment AS ({changes.ADJUST_FARES_SQL}),
     adjusted AS (SELECT t.* REPLACE (a.final_fare AS final_fare) FROM trips t JOIN adjustment a USING (trip_id)),
     logged AS (
         SELECT new_final_fare FROM fare_audit UNION ALL SELECT final_fare FROM adjustment WHERE outcome = 'adjusted'
     )
FROM (WITH trips AS (FROM adjusted) {_REBUILT_OUTPUTS})
"""

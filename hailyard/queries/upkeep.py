"""Multi-step maintenance jobs that run against a single stored copy of the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.jobs import cleaning, fares, feeds, ingest, keys, ownership, updates
from hailyard.operators.revenue import reconcile_months
from hailyard.plans.lookup import lookup_join
from hailyard.queries import changes, intake
from hailyard.queries.defaults import RUN_TIME, SETTINGS, new_run, new_warehouse
from hailyard.queries.streams import AUDIT_FARE_STREAM_SQL
from hailyard.queries.terms import substitute_tables
from hailyard.sources.schemas import FARE_AUDIT, TABLES, TRIPS, Table
from hailyard.sources.tables import TableFolder
from hailyard.streaming.index import STREAMS

_UPDATED_TRIPS = f"(SELECT * EXCLUDE (change_id) FROM {changes.CURRENT_TRIPS})"


def apply_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all six feeds in dependency order and count each step's outcomes."""
    return feeds.apply_feeds(new_run(spark, folder), TableFolder(spark, folder))


def _step_summary_sql(
    step: str, table_name: str, outcome: str, rows: str, key: str = "NULL"
) -> str:
    return f"""
SELECT '{step}' AS step, {table_name} AS table_name, {outcome} AS outcome, count(*) AS row_count,
       sum({key}::HUGEINT)::DECIMAL(38,0) AS id_sum
FROM {rows} GROUP BY 1, 2, 3
"""


def _remaining_rows_cte(table: Table) -> str:
    deleted_ids_sql = f"SELECT row_id FROM deletions WHERE table_name = '{table.name}' AND outcome IN ('deleted', 'cascaded')"
    return f"kept_{table.name} AS MATERIALIZED (FROM all_{table.name} WHERE {table.key} NOT IN ({deleted_ids_sql}))"


def _final_summary_sql(table: Table) -> str:
    key_mapping_sql = f"SELECT row_id, new_id FROM renumbered WHERE table_name = '{table.name}' AND column_name = '{table.key}'"
    source_sql = (
        f"kept_{table.name} LEFT JOIN ({key_mapping_sql}) ON row_id = {table.key}"
    )
    return _step_summary_sql(
        "final",
        f"'{table.name}'",
        "'stored'",
        source_sql,
        f"coalesce(new_id, {table.key})",
    )


_FEED_TALLIES = [
    _step_summary_sql("ingest_people", "'person_intake'", "outcome", "sent_people"),
    _step_summary_sql(
        "ingest_vehicles", "'vehicle_intake'", "outcome", "sent_vehicles"
    ),
    _step_summary_sql(
        "apply_trip_updates",
        "'trip_changes'",
        "if(is_refused, 'refused', 'applied')",
        changes.JUDGED_CHANGES,
    ),
    _step_summary_sql("apply_trip_updates", "'trip_changes'", "'audited'", "audited"),
    _step_summary_sql("ingest_trips", "'trip_intake'", "outcome", "sent_trips"),
    _step_summary_sql("ingest_ratings", "'rating_intake'", "outcome", "sent_scores"),
    _step_summary_sql("delete_rows", "table_name", "outcome", "deletions"),
    _step_summary_sql("remap_keys", "table_name", "'changed'", "renumbered"),
    *map(_final_summary_sql, TABLES.values()),
]
_REGISTERED = {"customers": "all_customers", "vehicles": "all_vehicles"}

APPLY_FEEDS_SQL = f"""
WITH sent_people AS MATERIALIZED ({intake.INGEST_PEOPLE_SQL}), all_drivers AS (
    SELECT driver_id FROM drivers UNION ALL SELECT new_id FROM sent_people WHERE kind = 'driver' AND new_id NOT NULL
), all_customers AS (
    SELECT customer_id FROM customers
    UNION ALL SELECT new_id FROM sent_people WHERE kind = 'customer' AND new_id NOT NULL
), sent_vehicles AS MATERIALIZED {substitute_tables(intake.INGEST_VEHICLES_SQL, drivers="all_drivers")}, all_vehicles AS (
    SELECT vehicle_id, driver_id FROM (FROM vehicles UNION ALL BY NAME FROM sent_vehicles) WHERE vehicle_id NOT NULL
), updated AS MATERIALIZED {_UPDATED_TRIPS}, audited AS (
    SELECT unnest(range(audited)) FROM ({changes.APPLY_TRIP_UPDATES_SQL})
), all_fare_audit AS (
    SELECT audit_id FROM fare_audit
    UNION ALL SELECT (SELECT coalesce(max(audit_id), 0) FROM fare_audit) + row_number() OVER () FROM audited
), sent_trips AS MATERIALIZED {substitute_tables(intake.INGEST_TRIPS_SQL, trips="updated", **_REGISTERED)}, all_trips AS (
    SELECT trip_id, customer_id, vehicle_id, status FROM updated
    UNION ALL SELECT DISTINCT trip_id, customer_id, vehicle_id, sent_trips.status
    FROM sent_trips JOIN trip_intake USING (intake_id) WHERE trip_id NOT NULL
), sent_scores AS MATERIALIZED {substitute_tables(intake.INGEST_RATINGS_SQL, trips="all_trips", **_REGISTERED)},
all_ratings AS (
    SELECT rating_id, trip_id, customer_id, driver_id
    FROM (FROM ratings UNION ALL BY NAME FROM sent_scores) WHERE rating_id NOT NULL
), deletions AS MATERIALIZED {substitute_tables(changes.DELETE_ROWS_SQL, **{name: f"all_{name}" for name in TABLES})},
{", ".join(map(_remaining_rows_cte, TABLES.values()))},
renumbered AS MATERIALIZED {substitute_tables(changes.REMAP_KEYS_SQL, **{name: f"kept_{name}" for name in TABLES})}
{"UNION ALL".join(_FEED_TALLIES)}
"""


def keep_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the changes, replay them as a batch, adjust fares, and return the combined audit trail."""
    warehouse = new_warehouse(spark, folder)
    tables = TableFolder(spark, folder)
    STREAMS["upsert_trip_stream"].backfill(folder, warehouse)
    updates.upsert_trips(warehouse.run("resubmitted"), tables["trip_changes"])
    adjustment_run = warehouse.run("adjustment")
    fares.adjust_fares(
        adjustment_run,
        SETTINGS.fare_factor,
        F.expr(SETTINGS.adjusted_trips),
        SETTINGS.user,
        SETTINGS.now,
    )

    is_new = F.coalesce(
        F.col("audit_id") > tables["fare_audit"].agg(F.max("audit_id")).scalar(),
        F.lit(True),
    )
    current_fares = warehouse["trips"].select(
        "trip_id", F.col("final_fare").alias("current_final_fare")
    )
    return lookup_join(
        warehouse["fare_audit"], current_fares, "trip_id", spread_by="audit_id"
    ).select(
        F.when(~is_new, "stored")
        .when(F.isnotnull("change_id"), "change")
        .otherwise("adjustment")
        .alias("source"),
        F.when(is_new, F.coalesce("change_id", "trip_id"))
        .otherwise(F.col("audit_id"))
        .alias("source_id"),
        *FARE_AUDIT.columns,
        "current_final_fare",
    )


# New audit ids depend on the arrival order of the changes, so this query omits `audit_id`.
UNNUMBERED_AUDIT_TRAIL_SQL = f"""
WITH updated AS {_UPDATED_TRIPS}, adjusted AS {substitute_tables(changes.ADJUST_FARES_SQL, trips="updated")}, added AS (
    SELECT 'change' AS source, change_id AS source_id, * EXCLUDE (change_id) FROM ({AUDIT_FARE_STREAM_SQL})
    UNION ALL
    SELECT 'adjustment', trip_id, trip_id, base_fare, base_fare, old_final_fare, adjusted.final_fare,
           TIMESTAMPTZ '{RUN_TIME}', '{SETTINGS.user}'
    FROM adjusted JOIN updated USING (trip_id) WHERE outcome = 'adjusted'
), trail AS (
    SELECT 'stored' AS source, * RENAME (audit_id AS source_id) FROM fare_audit UNION ALL FROM added
)
SELECT trail.*, adjusted.final_fare AS current_final_fare FROM trail LEFT JOIN adjusted USING (trip_id)
"""


def maintain_live_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Update, delete and insert trips in three runs on the month-partitioned table, then reconcile each month."""
    warehouse = new_warehouse(spark, folder)
    tables = TableFolder(spark, folder)
    updates.apply_trip_updates(warehouse.run("updates"), tables["trip_changes"])
    keys.delete_rows(
        warehouse.run("deletions"), tables["key_requests"], stages=[[TRIPS]]
    )
    ingest.ingest_trips(warehouse.run("inserts"), tables["trip_intake"])
    return reconcile_months(tables["trips"], warehouse["trips"])


MAINTAIN_LIVE_TRIPS_SQL = f"""
WITH updated AS {_UPDATED_TRIPS}, given AS (SELECT trip_id, strftime(start_ts, '%Y-%m') AS month FROM trips), live AS (
    SELECT trip_id, strftime(start_ts, '%Y-%m') AS month, status, final_fare
    FROM (FROM updated ANTI JOIN (FROM key_requests WHERE kind = 'delete') USING (trip_id)
          UNION ALL BY NAME FROM {substitute_tables(intake.INGEST_TRIPS_SQL, trips="updated")} WHERE outcome = 'accepted')
), sides AS (
    SELECT false AS is_live, given.month, live.month AS other FROM given LEFT JOIN live USING (trip_id)
    UNION ALL BY NAME
    SELECT true AS is_live, live.*, given.month AS other FROM live LEFT JOIN given USING (trip_id)
)
SELECT month, count(*) FILTER (NOT is_live) AS trips_before, count(*) FILTER (is_live AND other IS NULL) AS added,
       count(*) FILTER (is_live AND other <> month) AS moved_in,
       count(*) FILTER (NOT is_live AND other IS NULL) AS removed,
       count(*) FILTER (NOT is_live AND other <> month) AS moved_out, count(*) FILTER (is_live) AS trips_after,
       count(*) FILTER (status = 'completed') AS completed_trips,
       coalesce(sum(final_fare) FILTER (status = 'completed'), 0)::DECIMAL(18,2) AS revenue
FROM sides GROUP BY month
"""


def clean_database(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine stored rows that fail validation, along with their dependent rows, and return each with its reason."""
    return cleaning.clean_database(new_run(spark, folder))


def _quarantine_reasons_cte(table: Table) -> str:
    rules = [
        rule
        for field in table.fields
        for rule in intake.stored_rules_sql(table, field).items()
    ]
    for field in table.foreign_keys:
        rules.append(
            (
                "parent",
                f"{field.name} IN (SELECT row_id FROM of_{field.parent} WHERE reason NOT NULL)",
            )
        )
    reasons = [
        "required",
        "domain",
        "email",
        "score",
        "time_order",
        "reference",
        "parent",
    ]
    reason_conditions = [
        ("domain" if rule in ("enum", "length", "type") else rule, condition)
        for rule, condition in rules
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason in reasons
        for rule, condition in reason_conditions
        if rule == reason
    )
    unique_key = next(
        (intake.unique_key_sql(field) for field in table.fields if field.unique),
        table.key,
    )
    return f"""of_{table.name} AS (
    SELECT '{table.name}' AS table_name, {table.key} AS row_id,
           coalesce(fault, if(row_id > min({table.key}) OVER rivals, 'duplicate', NULL)) AS reason
    FROM (SELECT *, CASE {when_clauses} END AS fault FROM {table.name}) WINDOW rivals AS (PARTITION BY {unique_key}, fault)
)"""


CLEAN_DATABASE_SQL = f"""
WITH {", ".join(map(_quarantine_reasons_cte, TABLES.values()))}
FROM ({" UNION ALL ".join(f"FROM of_{name}" for name in TABLES)}) WHERE reason NOT NULL
"""


def credit_trip_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the vehicle ownership history inferred from ratings, and attribute each trip to its driver at the time."""
    return ownership.credit_trips(new_run(spark, folder)).drop("start_ts")


CREDIT_TRIP_DRIVERS_SQL = """
WITH recorded AS (
    SELECT trip_id, arg_min(driver_id, rating_id) AS rated FROM ratings SEMI JOIN drivers USING (driver_id) GROUP BY 1
), credited AS (
    SELECT trip_id, vehicle_id, start_ts, rated, driver_id AS owner, lag(rated IGNORE NULLS) OVER history AS earlier,
           lead(rated IGNORE NULLS) OVER history AS later, coalesce(rated, earlier, later, owner) AS credit
    FROM trips LEFT JOIN recorded USING (trip_id) LEFT JOIN vehicles USING (vehicle_id)
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY start_ts, trip_id)
), marked AS (
    SELECT *, credit IS DISTINCT FROM lag(credit, 1, credit) OVER history AS is_handover
    FROM credited WINDOW history AS (PARTITION BY vehicle_id ORDER BY start_ts, trip_id)
)
SELECT trip_id, vehicle_id, credit AS driver_id,
       CASE WHEN rated NOT NULL THEN 'rated' WHEN earlier NOT NULL THEN 'earlier' WHEN later NOT NULL THEN 'later'
            WHEN owner NOT NULL THEN 'owner' ELSE 'unknown' END AS basis,
       1 + count(*) FILTER (is_handover) OVER (PARTITION BY vehicle_id ORDER BY start_ts, trip_id) AS spell,
       owner AS current_driver_id
FROM marked
"""

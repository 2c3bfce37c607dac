"""Queries for modifying stored rows and for the fare audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.jobs import fares, ingest, updates
from hailyard.jobs import keys as key_jobs
from hailyard.operators import audit, changes, keys
from hailyard.queries.defaults import RUN_TIME, SETTINGS, new_run
from hailyard.queries.reports import DAILY_REVENUE_SQL
from hailyard.queries.terms import COMPLETED_TRIPS_SQL, next_id_sql
from hailyard.sources.schemas import FARE_AUDIT
from hailyard.sources.tables import load

JUDGED_CHANGES = """(
SELECT *, coalesce(end_ts <= start_ts, false) OR start_ts IS NULL OR origin_lat IS NULL OR origin_lon IS NULL
          OR dest_lat IS NULL OR dest_lon IS NULL OR base_fare IS NULL OR status IS NULL AS is_refused
FROM (SELECT trip_id, customer_id, vehicle_id, unnest(new_row), change_id FROM (SELECT DISTINCT * FROM trip_changes))
)"""
TRIP_VERSIONS = f"""(
SELECT *, NULL::BIGINT AS change_id FROM trips
UNION ALL SELECT * EXCLUDE (is_refused) FROM {JUDGED_CHANGES} WHERE NOT is_refused
)"""
CURRENT_TRIPS = f"""(
SELECT * FROM {TRIP_VERSIONS} QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY change_id DESC NULLS LAST) = 1
)"""


def adjust_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bulk fare adjustment and return each trip's old and new fare, outcome and audit row count."""
    run = new_run(spark, folder)
    trip_filter = F.expr(SETTINGS.adjusted_trips)
    adjustment = fares.adjust_fares(
        run, SETTINGS.fare_factor, trip_filter, SETTINGS.user, SETTINGS.now
    )
    audit_counts_df = (
        run.warehouse["fare_audit"]
        .groupBy("trip_id")
        .agg(F.count("*").alias("audit_rows"))
    )
    return adjustment.outcomes.join(audit_counts_df, "trip_id", "left").fillna(
        0, "audit_rows"
    )


ADJUST_FARES_SQL = f"""
WITH proposed AS (
    SELECT *, {SETTINGS.adjusted_trips} AS chosen, round(final_fare * {SETTINGS.fare_factor}, 2) AS raised,
           coalesce(chosen AND (end_ts <= start_ts OR abs(raised) >= 1000000), false) AS is_refused
    FROM trips
), settled AS (
    SELECT *, if(chosen AND NOT bool_or(is_refused) OVER (), raised, final_fare)::DECIMAL(8,2) AS new_fare FROM proposed
)
SELECT trip_id, final_fare AS old_final_fare, new_fare AS final_fare,
       CASE WHEN is_refused THEN 'refused' WHEN new_fare <> final_fare THEN 'adjusted' ELSE 'unchanged' END AS outcome,
       coalesce(logged, 0) + if(outcome = 'adjusted', 1, 0) AS audit_rows
FROM settled LEFT JOIN (SELECT trip_id, count(*) AS logged FROM fare_audit GROUP BY trip_id) USING (trip_id)
"""


def apply_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into trips and return each trip with its counts of applied, refused and audited changes."""
    return updates.apply_trip_updates(
        new_run(spark, folder), load(spark, folder, "trip_changes")
    )


APPLY_TRIP_UPDATES_SQL = f"""
WITH tallies AS (
    SELECT trip_id, count(*) FILTER (NOT is_refused) AS applied, count(*) FILTER (is_refused) AS refused
    FROM {JUDGED_CHANGES} GROUP BY trip_id
), logged AS (
    SELECT trip_id FROM {TRIP_VERSIONS} WINDOW steps AS (PARTITION BY trip_id ORDER BY change_id NULLS FIRST)
    QUALIFY base_fare <> lag(base_fare) OVER steps OR final_fare <> lag(final_fare) OVER steps
)
SELECT t.* EXCLUDE (change_id), coalesce(applied, 0) AS applied, coalesce(refused, 0) AS refused,
       (SELECT count(*) FROM logged WHERE logged.trip_id = t.trip_id) AS audited
FROM {CURRENT_TRIPS} t LEFT JOIN tallies USING (trip_id)
"""


def refresh_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily revenue, refresh the days affected by the change feed, and flag those whose totals changed."""
    return updates.refresh_daily_revenue(
        new_run(spark, folder, ["trips"]), load(spark, folder, "trip_changes")
    )


REFRESH_DAILY_REVENUE_SQL = f"""
WITH earlier AS ({DAILY_REVENUE_SQL}), changed_trips AS {CURRENT_TRIPS},
     later AS (WITH trips AS (FROM changed_trips) {DAILY_REVENUE_SQL})
SELECT later.*, later.total_trips IS DISTINCT FROM earlier.total_trips
                OR later.cancelled_trips IS DISTINCT FROM earlier.cancelled_trips
                OR later.total_revenue IS DISTINCT FROM earlier.total_revenue AS changed
FROM later LEFT JOIN earlier USING (day)
"""


def audit_fare_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit row for each trip whose stored fare differs from the fare in its latest change."""
    changes_df = load(spark, folder, "trip_changes").select(
        "change_id", "trip_id", "new_row.base_fare", "new_row.final_fare"
    )
    return audit.audit_fare_changes(
        load(spark, folder, "trips"),
        changes.get_latest_change_per_trip(changes_df),
        now=RUN_TIME,
    )


AUDIT_FARE_CHANGES_SQL = f"""
SELECT trip_id, base_fare AS old_base_fare, latest.base_fare AS new_base_fare, final_fare AS old_final_fare,
       latest.final_fare AS new_final_fare, TIMESTAMPTZ '{RUN_TIME}' AS changed_ts, '{SETTINGS.user}' AS changed_by
FROM trips JOIN (SELECT trip_id, arg_max(new_row, change_id) AS latest FROM trip_changes GROUP BY 1) USING (trip_id)
WHERE base_fare <> latest.base_fare OR final_fare <> latest.final_fare
"""


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the result of `audit_fare_changes` to the stored audit trail, enforcing the table's constraints."""
    run = new_run(spark, folder)
    audit_df = audit_fare_changes(spark, folder).select(
        F.col("trip_id").alias("intake_id"), "*"
    )
    ingest.append_rows(run, FARE_AUDIT, audit_df, feed="snapshot_differences")
    return run.warehouse["fare_audit"].select(FARE_AUDIT.columns)


APPEND_ROWS_SQL = f"""
SELECT * FROM fare_audit
UNION ALL
SELECT {next_id_sql("(SELECT max(audit_id) FROM fare_audit)", "trip_id")}, * FROM ({AUDIT_FARE_CHANGES_SQL})
"""


def audit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the audit trail."""
    return audit.audit_count(load(spark, folder, "fare_audit"))


AUDIT_COUNT_SQL = "SELECT count(*) AS audit_rows FROM fare_audit"


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the audit trail by day and user, including the net fare change."""
    return audit.audit_summary(load(spark, folder, "fare_audit"))


AUDIT_SUMMARY_SQL = """
SELECT make_timestamp(epoch_us(changed_ts))::DATE AS day, changed_by, count(*) AS changes,
       count(DISTINCT trip_id) AS trips, count(*) FILTER (old_base_fare <> new_base_fare) AS base_changes,
       count(*) FILTER (new_final_fare > old_final_fare) AS raised,
       count(*) FILTER (new_final_fare < old_final_fare) AS lowered,
       coalesce(sum(new_final_fare - old_final_fare), 0)::DECIMAL(19,2) AS net_final_change
FROM fare_audit GROUP BY 1, 2
"""


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each trip's audit history for unlogged changes and reconcile it with the stored fares."""
    return audit.audit_reconciliation(
        load(spark, folder, "fare_audit"), load(spark, folder, "trips")
    )


AUDIT_RECONCILIATION_SQL = """
WITH entries AS (
    SELECT *, fare_audit AS entry, lag(audit_id) OVER history IS NOT NULL AND (
        old_base_fare IS DISTINCT FROM lag(new_base_fare) OVER history
        OR old_final_fare IS DISTINCT FROM lag(new_final_fare) OVER history) AS is_break
    FROM fare_audit WINDOW history AS (PARTITION BY trip_id ORDER BY audit_id)
), histories AS (
    SELECT trip_id, count(*) AS entries, count(*) FILTER (is_break) AS breaks,
           arg_min(entry, audit_id) AS opening, arg_max(entry, audit_id) AS closing
    FROM entries GROUP BY trip_id
)
SELECT trip_id, entries, breaks, opening.old_final_fare AS first_final_fare, closing.new_final_fare AS last_final_fare,
       CASE WHEN status IS NULL THEN 'trip_missing'
            WHEN closing.new_base_fare = base_fare AND closing.new_final_fare IS NOT DISTINCT FROM final_fare
            THEN 'matches' ELSE 'differs' END AS state
FROM histories LEFT JOIN trips USING (trip_id)
"""


def revenue_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue as of month close and the amount restated since."""
    return audit.revenue_as_of(
        load(spark, folder, "trips"), load(spark, folder, "fare_audit")
    )


REVENUE_AS_OF_SQL = f"""
WITH fares AS (
    SELECT start_ts, final_fare, if(audit_id IS NULL, final_fare, old_final_fare) AS closing_fare
    FROM {COMPLETED_TRIPS_SQL} t LEFT JOIN fare_audit a
      ON a.trip_id = t.trip_id AND epoch_us(changed_ts) >= epoch_us(date_trunc('month', start_ts) + INTERVAL 1 MONTH)
    QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY audit_id) = 1
)
SELECT start_ts::DATE AS day, count(*) AS trips, coalesce(sum(closing_fare), 0)::DECIMAL(18,2) AS revenue_at_close,
       coalesce(sum(final_fare), 0)::DECIMAL(18,2) AS revenue_now,
       (revenue_now - revenue_at_close)::DECIMAL(18,2) AS restatement,
       count(*) FILTER (closing_fare IS DISTINCT FROM final_fare) AS restated_trips
FROM fares GROUP BY day
"""


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delete requests and return the outcome for each requested or cascade-deleted row."""
    return key_jobs.delete_rows(
        new_run(spark, folder), load(spark, folder, "key_requests")
    )


def _deletion_report_sql(table: str, *child_tables: str) -> str:
    key = table.removesuffix("s") + "_id"
    ref_count_sql = " + ".join(
        [
            "0",
            *(
                f"(SELECT count(*) FROM {child} WHERE {key} = row_id)"
                for child in child_tables
            ),
        ]
    )
    return f"""
SELECT '{table}' AS table_name, row_id,
       CASE WHEN NOT is_found THEN 'not_found' WHEN uses > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       if(is_found, uses, 0)::BIGINT AS blockers
FROM (SELECT row_id, row_id IN (SELECT {key} FROM {table}) AS is_found, {ref_count_sql} AS uses
      FROM (SELECT DISTINCT {key} AS row_id FROM key_requests WHERE kind = 'delete' AND {key} IS NOT NULL))
"""


DELETE_ROWS_SQL = f"""
WITH of_trips AS ({_deletion_report_sql("trips")}),
     gone_trips AS (SELECT row_id AS trip_id FROM of_trips WHERE outcome = 'deleted'),
     trips_left AS (FROM trips ANTI JOIN gone_trips USING (trip_id)),
     ratings_left AS (FROM ratings ANTI JOIN gone_trips USING (trip_id)),
     of_vehicles AS ({_deletion_report_sql("vehicles", "trips_left")}),
     vehicles_left AS (FROM vehicles WHERE vehicle_id NOT IN (SELECT row_id FROM of_vehicles WHERE outcome = 'deleted'))
FROM of_trips
UNION ALL SELECT 'ratings', rating_id, 'cascaded', 0 FROM ratings SEMI JOIN gone_trips USING (trip_id)
UNION ALL FROM of_vehicles
UNION ALL {_deletion_report_sql("customers", "trips_left", "ratings_left")}
UNION ALL {_deletion_report_sql("drivers", "vehicles_left", "ratings_left")}
"""


def remap_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the key remapping requests and return every changed key value."""
    return key_jobs.remap_keys(
        new_run(spark, folder), load(spark, folder, "key_requests")
    ).changed


REMAP_KEYS_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS column_name, {table.removesuffix("s")}_id AS row_id, old_id, new_id
FROM {table} JOIN (
    FROM (SELECT DISTINCT {key} AS old_id, new_{key} AS new_id FROM key_requests
          WHERE kind = 'rekey' AND old_id IS NOT NULL AND new_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY old_id) = 1 AND count(*) OVER (PARTITION BY new_id) = 1
) ON {key} = old_id
WHERE old_id IN (SELECT {key} FROM {tables[0]}) AND new_id NOT IN (SELECT {key} FROM {tables[0]})
"""
    for key, tables in (
        ("driver_id", ["drivers", "vehicles", "ratings"]),
        ("vehicle_id", ["vehicles", "trips"]),
        ("customer_id", ["customers", "trips", "ratings"]),
        ("trip_id", ["trips", "ratings"]),
    )
    for table in tables
)


def trace_audit_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each audit row's final trip ID by following the chain of key remappings."""
    return keys.trace_audit_trips(
        load(spark, folder, "fare_audit"), load(spark, folder, "key_requests")
    )


TRACE_AUDIT_TRIPS_SQL = """
WITH RECURSIVE links AS (
    SELECT trip_id, arg_min(new_trip_id, request_id) AS next_id FROM key_requests
    WHERE kind = 'rekey' AND trip_id <> new_trip_id GROUP BY trip_id
), ends AS (
    SELECT trip_id, next_id AS end_id, 1 AS steps FROM links WHERE next_id NOT IN (SELECT trip_id FROM links)
    UNION ALL
    SELECT links.trip_id, end_id, steps + 1 FROM links JOIN ends ON next_id = ends.trip_id
)
SELECT audit_id, trip_id, if(next_id IS NULL, trip_id, end_id) AS final_trip_id, if(next_id IS NULL, 0, steps) AS hops,
       next_id IS NOT NULL AND end_id IS NULL AS in_cycle
FROM fare_audit LEFT JOIN links USING (trip_id) LEFT JOIN ends USING (trip_id)
"""

"""Validation, type conversion and ingestion of incoming rows."""

from pyspark.sql import DataFrame, SparkSession

from hailyard.jobs import ingest
from hailyard.operators import ids, intake, quality, rules
from hailyard.plans.combine import union_all
from hailyard.plans.ordered import deduplicate_feed
from hailyard.plans.scratch import materialize
from hailyard.queries.defaults import new_run
from hailyard.queries.terms import COMPLETED_TRIPS_SQL, next_id_sql
from hailyard.sources.schemas import TABLES, TEXT, TRIPS, VEHICLES, Field, Table
from hailyard.sources.tables import TableFolder, load, empty_dataframe

_COORDINATES = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
_AMOUNTS = ("distance_km", "base_fare", "final_fare")
_IS_EMAIL = "regexp_full_match(email, '(?s).+@..+[.]..+')"


def _parse_time_sql(column: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} AND year({parsed}) > 0 THEN {parsed} END"


def _number(column: str, precision: int, scale: int) -> str:
    # Truncate to scale + 1 decimal places; later digits cannot affect rounding half away from zero.
    truncated = rf"regexp_replace({column}, '([.][0-9]{{{scale + 1}}})[0-9]+', '\1')"
    value = f"try_cast(round(try_cast({truncated} AS DECIMAL(38,{scale + 1})), {scale}) AS DECIMAL({precision},{scale}))"
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?') THEN {value} END"


def _normalize_text_sql(column: str) -> str:
    return f"rtrim(lower(strip_accents({column})), ' ')"


_TRIP_VALUES = {
    **{column: _parse_time_sql(column) for column in ("start_ts", "end_ts")},
    **{column: _number(column, 10, 7) for column in _COORDINATES},
    **{column: _number(column, 8, 2) for column in _AMOUNTS},
}
_IS_YEAR = "regexp_full_match(model_year, '[0-9]{4}') AND (model_year BETWEEN '1901' AND '2155' OR model_year = '0000')"


def _missing_value_conditions(*columns: str) -> dict[str, str]:
    return {
        column: f"nullif({column}::VARCHAR, 'DEFAULT') IS NULL" for column in columns
    }


def _max_length_conditions(**limits: int) -> dict[str, tuple[str, str]]:
    return {
        column: ("length", f"length({column}) > {limit}")
        for column, limit in limits.items()
    }


# Violation predicates by feed and column: _MISSING covers required values, _UNFIT holds (domain rule, predicate) pairs.
_MISSING = {
    "trip_intake": {
        **_missing_value_conditions(
            "customer_id", "vehicle_id", "start_ts", *_COORDINATES, "base_fare"
        ),
        "status": "status IS NULL",
    },
    "rating_intake": _missing_value_conditions("trip_id", "score"),
    "person_intake": {
        **_missing_value_conditions(
            "first_name", "last_name", "email", "phone", "joined_on"
        ),
        "license": "kind = 'driver' AND nullif(license, 'DEFAULT') IS NULL",
        "status": "kind = 'driver' AND status IS NULL",
    },
    "vehicle_intake": _missing_value_conditions(
        "plate", "make", "model", "model_year", "vehicle_type", "driver_id"
    ),
}
_UNFIT = {
    "trip_intake": {
        **{
            column: ("type", f"{value} IS NULL")
            for column, value in _TRIP_VALUES.items()
        },
        "status": ("enum", "status NOT IN ('completed', 'cancelled', 'in_progress')"),
    },
    "person_intake": {
        **_max_length_conditions(first_name=50, last_name=50, email=100, phone=20),
        "kind": ("enum", "kind NOT IN ('driver', 'customer')"),
        "joined_on": ("type", f"{_parse_time_sql('joined_on', '%Y-%m-%d')} IS NULL"),
        "license": ("length", "kind = 'driver' AND length(license) > 30"),
        "status": ("enum", "kind = 'driver' AND status NOT IN ('active', 'inactive')"),
    },
    "vehicle_intake": {
        **_max_length_conditions(plate=10, make=30, model=30),
        "model_year": ("type", f"NOT ({_IS_YEAR})"),
        "vehicle_type": (
            "enum",
            "vehicle_type NOT IN ('sedan', 'suv', 'hatchback', 'moto', 'van')",
        ),
    },
}


def _any_missing_sql(feed: str) -> str:
    return " OR ".join(f"({condition})" for condition in _MISSING[feed].values())


def _any_invalid_sql(feed: str) -> str:
    return " OR ".join(
        f"({column} <> 'DEFAULT' AND {condition})"
        for column, (_, condition) in _UNFIT[feed].items()
    )


def _violations_sql(
    table: str,
    rule: str,
    column: str,
    id_column: str,
    condition: str,
    detail_sql: str = "",
) -> str:
    return f"""
SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, {id_column} AS row_id, {detail_sql}
FROM {table} WHERE {condition}
"""


def _is_orphan_sql(key: str) -> str:
    return f"({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {key.removesuffix('_id')}s))"


def _new_id_sql(max_id_sql: str, *partition_columns: str) -> str:
    return f"CASE WHEN outcome = 'accepted' THEN {next_id_sql(max_id_sql, 'intake_id', 'outcome', *partition_columns)} END"


FAILED_TRIP_RULES = f"""concat_ws(',',
    CASE WHEN {_any_missing_sql("trip_intake")} THEN 'required' END,
    CASE WHEN {_any_invalid_sql("trip_intake")} THEN 'domain' END,
    CASE WHEN {_is_orphan_sql("customer_id")} OR {_is_orphan_sql("vehicle_id")} THEN 'reference' END,
    CASE WHEN {_parse_time_sql("end_ts")} <= {_parse_time_sql("start_ts")} THEN 'time_order' END)"""

_TRIP_OUTCOMES = f"""(
SELECT DISTINCT intake_id, batch_id,
       coalesce(nullif(split_part({FAILED_TRIP_RULES}, ',', 1), ''), 'accepted') AS outcome
FROM trip_intake)"""


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required values in incoming rows."""
    return quality.check_required(TableFolder(spark, folder))


CHECK_REQUIRED_SQL = "UNION ALL".join(
    _violations_sql(feed, "required", column, "intake_id", condition)
    for feed, conditions in _MISSING.items()
    for column, condition in conditions.items()
)


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming values that violate enum, length or type constraints."""
    return quality.check_domains(TableFolder(spark, folder))


CHECK_DOMAINS_SQL = "UNION ALL".join(
    _violations_sql(
        feed, rule, column, "intake_id", f"{column} <> 'DEFAULT' AND {condition}"
    )
    for feed, domain_rules in _UNFIT.items()
    for column, (rule, condition) in domain_rules.items()
)


def check_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and incoming email addresses with an invalid format."""
    return quality.check_emails(TableFolder(spark, folder))


CHECK_EMAILS_SQL = "UNION ALL".join(
    _violations_sql(
        table, "email", "email", id_column, f"NOT {_IS_EMAIL} AND {row_filter}", "email"
    )
    for table, id_column, row_filter in (
        ("drivers", "driver_id", "true"),
        ("customers", "customer_id", "true"),
        ("person_intake", "intake_id", "email <> 'DEFAULT'"),
    )
)


def check_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and incoming scores outside the range 1 to 5."""
    return quality.check_scores(TableFolder(spark, folder))


CHECK_SCORES_SQL = "UNION ALL".join(
    _violations_sql(
        table,
        "score",
        "score",
        id_column,
        "score < 1 OR score > 5",
        "score::INT AS score",
    )
    for table, id_column in (("ratings", "rating_id"), ("rating_intake", "intake_id"))
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find all stored and incoming rows with a duplicate email, plate or rated trip ID."""
    return quality.check_unique(TableFolder(spark, folder))


CHECK_UNIQUE_SQL = "UNION ALL".join(
    f"""
SELECT * EXCLUDE (pooled), count(*) OVER (PARTITION BY pooled) AS clash_size
FROM ({_violations_sql(table, "unique", column, table.removesuffix("s") + "_id", "true", f"{key_sql} AS pooled")} UNION ALL
      {_violations_sql(feed, "unique", column, "intake_id", f"{column}::VARCHAR <> 'DEFAULT' AND {feed_filter}", key_sql)})
QUALIFY clash_size > 1
"""
    for table, feed, feed_filter, column, key_sql in (
        (
            "drivers",
            "person_intake",
            "kind = 'driver'",
            "email",
            _normalize_text_sql("email"),
        ),
        (
            "customers",
            "person_intake",
            "kind = 'customer'",
            "email",
            _normalize_text_sql("email"),
        ),
        ("vehicles", "vehicle_intake", "true", "plate", _normalize_text_sql("plate")),
        ("ratings", "rating_intake", "true", "trip_id", "trip_id"),
    )
)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned rows in the stored tables across all six foreign keys."""
    return quality.check_references(TableFolder(spark, folder))


CHECK_REFERENCES_SQL = "UNION ALL".join(
    _violations_sql(
        table,
        "reference",
        key,
        table.removesuffix("s") + "_id",
        _is_orphan_sql(key),
        f"{key} AS missing_id",
    )
    for table, foreign_keys in (
        ("vehicles", ["driver_id"]),
        ("trips", ["customer_id", "vehicle_id"]),
        ("ratings", ["trip_id", "customer_id", "driver_id"]),
    )
    for key in foreign_keys
)


def check_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored trips, inserts and updates whose end time is at or before their start time."""
    return quality.check_trip_times(TableFolder(spark, folder))


CHECK_TRIP_TIMES_SQL = "UNION ALL".join(
    _violations_sql(
        table,
        "time_order",
        "end_ts",
        key,
        f"{end} <= {start}",
        f"date_sub('s', {end}, {start}) seconds_early",
    )
    for table, key, start, end in (
        ("trips", "trip_id", "start_ts", "end_ts"),
        (
            "trip_intake",
            "intake_id",
            _parse_time_sql("start_ts"),
            _parse_time_sql("end_ts"),
        ),
        ("trip_changes", "change_id", "new_row.start_ts", "new_row.end_ts"),
    )
)


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each data quality rule across the six stored tables."""
    return quality.quality_scorecard(TableFolder(spark, folder))


def unique_key_sql(field: Field) -> str:
    """Return the SQL comparison key for a field's uniqueness check, normalizing text fields."""
    return _normalize_text_sql(field.name) if field.type == TEXT else field.name


def stored_rules_sql(table: Table, field: Field) -> dict[str, str]:
    """Map each rule on a stored field to a SQL predicate that matches violating rows."""
    name, key_sql = field.name, unique_key_sql(field)
    conditions = {
        "required": field.required and f"{name} IS NULL",
        "enum": field.allowed and f"{name} NOT IN {field.allowed}",
        "length": field.max_length and f"length({name}) > {field.max_length}",
        "type": name == "model_year"
        and "model_year <> 0 AND model_year NOT BETWEEN 1901 AND 2155",
        "email": name == "email" and f"NOT {_IS_EMAIL}",
        "score": name == "score" and "score NOT BETWEEN 1 AND 5",
        "time_order": name == "end_ts" and "end_ts <= start_ts",
        "reference": field.parent and _is_orphan_sql(name),
        "unique": (field.unique or name == table.key)
        and f"count({name}) OVER (PARTITION BY {key_sql}) > 1",
    }
    return {rule: condition for rule, condition in conditions.items() if condition}


QUALITY_SCORECARD_SQL = "UNION ALL".join(
    f"""
SELECT '{table.name}' AS table_name, '{rule}' AS rule, '{field.name}' AS column_name,
       count(*) FILTER (is_broken) AS violations, count(*) AS checked_rows
FROM (SELECT {condition} AS is_broken FROM {table.name})
"""
    for table in TABLES.values()
    for field in table.fields
    for rule, condition in stored_rules_sql(table, field).items()
)


def _load_deduplicated_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return deduplicate_feed(load(spark, folder, feed), "intake_id")


def conform_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cast raw trips to the table schema, applying defaults for omitted columns."""
    typed_df = rules.conform(
        _load_deduplicated_feed(spark, folder, "trip_intake"), TRIPS
    )
    return typed_df.select("intake_id", *TRIPS.columns[1:], "failed_values")


CONFORM_TRIPS_SQL = f"""
SELECT * EXCLUDE (no_distance) REPLACE (if(no_distance, 0, distance_km)::DECIMAL(8,2) AS distance_km)
FROM (
    SELECT DISTINCT intake_id, customer_id, vehicle_id, {", ".join(f"{v} AS {c}" for c, v in _TRIP_VALUES.items())},
           if(status = 'DEFAULT', 'in_progress', status) AS status, distance_km = 'DEFAULT' AS no_distance,
           {" + ".join(f"if({c} <> 'DEFAULT' AND {v} IS NULL, 1, 0)" for c, v in _TRIP_VALUES.items())} AS failed_values
    FROM trip_intake
)
"""


def conform(spark: SparkSession, folder: str) -> DataFrame:
    """Cast raw vehicle registrations to the table schema."""
    typed_df = rules.conform(
        _load_deduplicated_feed(spark, folder, "vehicle_intake"), VEHICLES
    )
    return typed_df.select("intake_id", *VEHICLES.columns[1:], "failed_values")


CONFORM_SQL = f"""
SELECT DISTINCT intake_id, nullif(plate, 'DEFAULT') AS plate, nullif(make, 'DEFAULT') AS make,
       nullif(model, 'DEFAULT') AS model, CASE WHEN {_IS_YEAR} THEN model_year::SMALLINT END AS model_year,
       nullif(vehicle_type, 'DEFAULT') AS vehicle_type, driver_id,
       if(model_year <> 'DEFAULT' AND NOT ({_IS_YEAR}), 1, 0) AS failed_values
FROM vehicle_intake
"""


def enforce(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the trip insert and return rejected rows with their raw values and rejection reason."""
    raw_df = _load_deduplicated_feed(spark, folder, "trip_intake")
    return rules.enforce(
        raw_df, TRIPS, TableFolder(spark, folder), on_error="quarantine"
    ).filter(~rules.is_accepted())


ENFORCE_SQL = f"""
SELECT DISTINCT trip_intake.*, outcome FROM trip_intake JOIN {_TRIP_OUTCOMES} USING (intake_id)
WHERE outcome <> 'accepted'
"""


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential IDs to all incoming trips in arrival order, starting after the maximum stored ID."""
    incoming_df = materialize(
        load(spark, folder, "trip_intake").select("intake_id", "received_ts").distinct()
    )
    with_ids_df = ids.assign_ids(
        incoming_df,
        load(spark, folder, "trips"),
        "trip_id",
        ["received_ts", "intake_id"],
    )
    return with_ids_df.drop("received_ts")


ASSIGN_IDS_SQL = """
SELECT intake_id,
       (SELECT coalesce(max(trip_id), 0) FROM trips) + row_number() OVER (ORDER BY received_ts, intake_id) AS trip_id
FROM (SELECT DISTINCT intake_id, received_ts FROM trip_intake)
"""


def attribute_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return submitted scores for completed trips, enriched with each trip's customer and driver IDs."""
    scores_df = (
        load(spark, folder, "rating_intake")
        .select("intake_id", "trip_id", "score")
        .distinct()
    )
    return intake.attribute_ratings(scores_df, TableFolder(spark, folder))


ATTRIBUTE_RATINGS_SQL = f"""
SELECT DISTINCT intake_id, trip_id, score, customer_id, driver_id
FROM rating_intake JOIN {COMPLETED_TRIPS_SQL} USING (trip_id) JOIN vehicles USING (vehicle_id)
"""


def _union_outcomes(
    result: ingest.Receipt,
    stored: DataFrame,
    common_columns: list[str],
    stored_only_columns: list[str],
) -> DataFrame:
    return stored.select(*common_columns, *stored_only_columns).unionByName(
        result.refused.select(common_columns), allowMissingColumns=True
    )


def ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw trips and return each row's outcome, plus the ID and main fields of accepted rows."""
    result = ingest.ingest_trips(
        new_run(spark, folder), load(spark, folder, "trip_intake")
    )
    stored_only_columns = [
        "trip_id",
        "start_ts",
        "end_ts",
        "distance_km",
        "final_fare",
        "status",
    ]
    return _union_outcomes(
        result, result.stored["trips"], ["intake_id", "outcome"], stored_only_columns
    )


INGEST_TRIPS_SQL = f"""
SELECT judged.intake_id, outcome, trip_id, start_ts, end_ts, distance_km, final_fare, status
FROM (SELECT *, {_new_id_sql("(SELECT max(trip_id) FROM trips)")} AS trip_id FROM {_TRIP_OUTCOMES}) judged
LEFT JOIN ({CONFORM_TRIPS_SQL}) typed ON typed.intake_id = CASE WHEN outcome = 'accepted' THEN judged.intake_id END
"""


def enforce_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Insert raw trips into an empty trips table in atomic batches and return a summary of each batch."""
    run = new_run(spark, folder)
    run.warehouse.initialize("trips", lambda: empty_dataframe(spark, TRIPS.schema))
    result = ingest.ingest_trips(
        run, load(spark, folder, "trip_intake"), whole_batches=True
    )
    return intake.batch_report(result.judged)


ENFORCE_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS batch_rows, count(*) FILTER (outcome <> 'accepted') AS invalid_rows,
       min(intake_id) FILTER (outcome <> 'accepted') AS first_invalid_id, invalid_rows = 0 AS committed,
       if(invalid_rows = 0, batch_rows, 0) AS written_rows
FROM {_TRIP_OUTCOMES} GROUP BY batch_id
"""


def ingest_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new vehicles and return each row's outcome and assigned ID."""
    result = ingest.ingest_vehicles(
        new_run(spark, folder), load(spark, folder, "vehicle_intake")
    )
    common_columns = ["intake_id", "plate", "driver_id", "outcome"]
    return _union_outcomes(
        result, result.stored["vehicles"], common_columns, ["vehicle_id"]
    )


INGEST_VEHICLES_SQL = f"""
WITH checked AS (
    SELECT DISTINCT *, {_normalize_text_sql("plate")} AS claim,
           CASE WHEN {_any_missing_sql("vehicle_intake")} THEN 'required' WHEN {_any_invalid_sql("vehicle_intake")} THEN 'domain'
                WHEN {_is_orphan_sql("driver_id")} THEN 'reference' END AS fault
    FROM vehicle_intake
), judged AS (
    SELECT *, coalesce(fault, if(
        claim IN (SELECT {_normalize_text_sql("plate")} FROM vehicles)
        OR intake_id > min(intake_id) OVER (PARTITION BY claim, fault),
        'duplicate', 'accepted')) AS outcome
    FROM checked
)
SELECT intake_id, plate, driver_id, outcome, {_new_id_sql("(SELECT max(vehicle_id) FROM vehicles)")} AS vehicle_id
FROM judged
"""


def ingest_people(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new drivers and customers and return each row's outcome and assigned ID."""
    result = ingest.ingest_people(
        new_run(spark, folder), load(spark, folder, "person_intake")
    )
    stored = union_all(
        result.stored[table.name].selectExpr(
            "intake_id", f"'{kind}' AS kind", "outcome", f"{table.key} AS new_id"
        )
        for kind, (table, _) in intake.PERSON_KINDS.items()
    )
    return _union_outcomes(result, stored, ["intake_id", "kind", "outcome"], ["new_id"])


INGEST_PEOPLE_SQL = f"""
WITH stored AS (
    SELECT 'driver' AS kind, driver_id AS id, email FROM drivers
    UNION ALL SELECT 'customer', customer_id, email FROM customers
), checked AS (
    SELECT DISTINCT *, kind || {_normalize_text_sql("email")} AS claim,
           CASE WHEN {_any_missing_sql("person_intake")} THEN 'required'
                WHEN kind = 'DEFAULT' OR {_any_invalid_sql("person_intake")} THEN 'domain'
                WHEN NOT {_IS_EMAIL} THEN 'email' END AS fault
    FROM person_intake
), judged AS (
    SELECT *, coalesce(fault, if(
        claim IN (SELECT kind || {_normalize_text_sql("email")} FROM stored)
        OR intake_id > min(intake_id) OVER (PARTITION BY claim, fault),
        'duplicate', 'accepted')) AS outcome
    FROM checked
)
SELECT intake_id, kind, outcome, {_new_id_sql("highest", "kind")} AS new_id
FROM judged LEFT JOIN (SELECT kind, max(id) AS highest FROM stored GROUP BY kind) USING (kind)
"""


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ratings and return each row's outcome, plus the rating, customer and driver IDs of accepted rows."""
    result = ingest.ingest_ratings(
        new_run(spark, folder), load(spark, folder, "rating_intake")
    )
    stored_only_columns = ["rating_id", "customer_id", "driver_id", "rated_ts"]
    return _union_outcomes(
        result,
        result.stored["ratings"],
        ["intake_id", "trip_id", "score", "outcome"],
        stored_only_columns,
    )


INGEST_RATINGS_SQL = f"""
WITH checked AS (
    SELECT DISTINCT intake_id, trip_id, score, received_ts, customer_id, driver_id,
           CASE WHEN {_any_missing_sql("rating_intake")} THEN 'required' WHEN score < 1 OR score > 5 THEN 'score'
                WHEN driver_id IS NULL THEN 'reference' WHEN status <> 'completed' THEN 'not_completed' END AS fault
    FROM rating_intake LEFT JOIN trips USING (trip_id) LEFT JOIN vehicles USING (vehicle_id)
), judged AS (
    SELECT *, coalesce(fault, if(
        trip_id IN (SELECT trip_id FROM ratings) OR intake_id > min(intake_id) OVER (PARTITION BY trip_id, fault),
        'duplicate', 'accepted')) AS outcome
    FROM checked
)
SELECT intake_id, trip_id, score, outcome, {_new_id_sql("(SELECT max(rating_id) FROM ratings)")} AS rating_id,
       if(outcome = 'accepted', customer_id, NULL) AS customer_id,
       if(outcome = 'accepted', driver_id, NULL) AS driver_id,
       if(outcome = 'accepted', received_ts, NULL) AS rated_ts
FROM judged
"""

"""Data quality reports for the stored tables and feeds.

Each check returns `table_name, rule, column_name, row_id` per violation, some with a detail column. `row_id` is the
row's first column. Redelivered feed rows are deduplicated after filtering, when few rows remain.
"""

from collections.abc import Collection, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.clock import elapsed_seconds
from hailyard.functions.money import coalesce_zero
from hailyard.functions.text import is_email
from hailyard.functions.trips import has_invalid_time_order
from hailyard.operators.intake import PERSON_KINDS, person_checks
from hailyard.operators.rules import (
    DOMAIN_RULES,
    DEFAULT_SENTINEL,
    Check,
    Sent,
    is_valid_score,
    parse_raw_fields,
    reference_checks,
    row_checks,
    unique_key,
)
from hailyard.plans.combine import union_all
from hailyard.plans.hot_keys import HotKeys, with_group_size
from hailyard.plans.lookup import lookup_join
from hailyard.sources.schemas import (
    FEEDS,
    RATINGS,
    TABLES,
    TEXT,
    TRIPS,
    VEHICLES,
    Field,
    Table,
)
from hailyard.sources.tables import Tables

# Field definitions used to validate each intake feed. The remaining person fields depend on `kind`.
INTAKE_FIELDS = {
    "trip_intake": TRIPS.values,
    "rating_intake": (RATINGS["trip_id"], RATINGS["score"]),
    "person_intake": (
        Field("kind", "kind", TEXT, required=False, allowed=tuple(PERSON_KINDS)),
    ),
    "vehicle_intake": VEHICLES.values,
}


def _build_violation_report(
    df: DataFrame, name: str, rule: Column | str, column: Column | str, *details: Column
) -> DataFrame:
    violations = df.select(
        F.lit(name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(df.columns[0]).alias("row_id"),
        *details,
    )
    return violations.distinct() if name in FEEDS else violations


def find_violations(df: DataFrame, name: str, checks: Iterable[Check]) -> DataFrame:
    """Return all violations of `checks` in the table or feed `name`, using a single scan."""
    results = F.array(
        *(
            F.when(check.is_broken, F.lit([check.rule, check.column]))
            for check in checks
        )
    )
    violations = df.select(df.columns[0], F.explode(results).alias("finding")).filter(
        F.col("finding").isNotNull()
    )
    return _build_violation_report(
        violations, name, F.col("finding")[0], F.col("finding")[1]
    )


def _find_intake_violations(
    df: DataFrame, feed: str, rules: Collection[str]
) -> DataFrame:
    checks = row_checks(
        {field.name: Sent.of(df, field) for field in INTAKE_FIELDS[feed]}
    )
    if feed == "person_intake":
        checks += person_checks(df)
    return find_violations(df, feed, (check for check in checks if check.rule in rules))


def check_required(tables: Tables) -> DataFrame:
    """Report required values that are null in incoming rows, or omitted with no default. Empty strings are allowed."""
    return union_all(
        _find_intake_violations(tables[feed], feed, ["required"])
        for feed in INTAKE_FIELDS
    )


def check_domains(tables: Tables) -> DataFrame:
    """Report incoming strings that are outside the allowed set (`enum`), too long (`length`) or unparsable (`type`)."""
    feeds = ("trip_intake", "person_intake", "vehicle_intake")
    return union_all(
        _find_intake_violations(tables[feed], feed, DOMAIN_RULES) for feed in feeds
    )


def check_emails(tables: Tables) -> DataFrame:
    """Report stored and incoming emails that don't match the format `a@bc.de`."""
    email = F.col("email")
    sources = {name: tables[name] for name in ("drivers", "customers")}
    sources["person_intake"] = tables["person_intake"].filter(email != DEFAULT_SENTINEL)
    return union_all(
        _build_violation_report(
            df.filter(~is_email(email)), name, "email", "email", email
        )
        for name, df in sources.items()
    )


def check_scores(tables: Tables) -> DataFrame:
    """Report stored and incoming scores outside the range 1 to 5."""
    score = F.col("score")
    return union_all(
        _build_violation_report(
            tables[name].filter(~is_valid_score(score)),
            name,
            "score",
            "score",
            score.cast("int"),
        )
        for name in ("ratings", "rating_intake")
    )


def check_trip_times(tables: Tables) -> DataFrame:
    """Report stored trips, inserts and updates that end at or before their start, with the difference in seconds."""
    intake = tables["trip_intake"]
    sources = {
        "trips": tables["trips"],
        "trip_intake": intake.withColumns(
            {c: Sent.of(intake, TRIPS[c]).converted for c in ("start_ts", "end_ts")}
        ),
        "trip_changes": tables["trip_changes"].select(
            "change_id", "new_row.start_ts", "new_row.end_ts"
        ),
    }
    seconds_early = elapsed_seconds(F.col("end_ts"), F.col("start_ts")).alias(
        "seconds_early"
    )
    return union_all(
        _build_violation_report(
            df.filter(has_invalid_time_order()),
            name,
            "time_order",
            "end_ts",
            seconds_early,
        )
        for name, df in sources.items()
    )


def _find_unique_violations(
    table: Table, column: str, stored: DataFrame, feed: str, incoming: DataFrame
) -> DataFrame:
    field = table[column]
    if field.type == TEXT:
        incoming = incoming.filter(F.col(column) != DEFAULT_SENTINEL)

    def select_keys(df: DataFrame, is_stored: bool) -> DataFrame:
        key = unique_key(F.col(column), field)
        return (
            df.dropna(subset=column)
            .select(df.columns[0], key, F.lit(is_stored))
            .toDF("id", "value", "stored")
        )

    stored_keys = select_keys(stored, True)
    incoming_keys = select_keys(incoming, False)
    hot_keys = HotKeys.among(stored_keys.union(incoming_keys).select("value"))
    with_counts = with_group_size(
        stored_keys.union(incoming_keys.distinct()),
        "clash_size",
        hot_keys,
        spread_by="id",
    )
    return with_counts.filter(F.col("clash_size") > 1).select(
        F.when(F.col("stored"), table.name).otherwise(feed).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("id").alias("row_id"),
        "clash_size",
    )


def check_unique(tables: Tables) -> DataFrame:
    """Report every stored or incoming row with a duplicate email, plate or rated trip, and its duplicate group's size.

    Driver and customer emails are checked separately. String comparison ignores case, accents and trailing spaces.
    """
    people = tables["person_intake"]
    emails = [
        _find_unique_violations(
            table,
            "email",
            tables[table.name],
            "person_intake",
            people.filter(F.col("kind") == kind),
        )
        for kind, (table, _) in PERSON_KINDS.items()
    ]
    plates = _find_unique_violations(
        VEHICLES,
        "plate",
        tables["vehicles"],
        "vehicle_intake",
        tables["vehicle_intake"],
    )
    rated_trips = _find_unique_violations(
        RATINGS, "trip_id", tables["ratings"], "rating_intake", tables["rating_intake"]
    )
    return union_all([*emails, plates, rated_trips])


def check_references(tables: Tables) -> DataFrame:
    """Report foreign key values in stored rows that have no match in the direct parent table."""
    reports = []
    for table in TABLES.values():
        for field in table.foreign_keys:
            children = tables[table.name]
            parents = tables[field.parent].select(field.name)
            orphans = lookup_join(
                children, parents, field.name, "left_anti", spread_by=table.key
            )
            reports.append(
                _build_violation_report(
                    orphans,
                    table.name,
                    "reference",
                    field.name,
                    F.col(field.name).alias("missing_id"),
                )
            )
    return union_all(reports)


def _rule_score_struct(rule: str, column: str, violation_count: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        violation_count.alias("violations"),
    )


def _row_rule_scores(table: Table, tables: Tables) -> DataFrame:
    """Count violations of every rule except uniqueness in a single aggregation.

    Row-level checks run before the joins to avoid shuffling string columns.
    """
    parsed, inputs = parse_raw_fields(tables[table.name], table.fields)
    field_checks = row_checks(
        {name: replace(column, omitted=F.lit(False)) for name, column in inputs.items()}
    )
    flags = {
        f"_{rule}_{column}": is_violated for rule, column, is_violated in field_checks
    }
    parents = {
        field.parent: tables[field.parent].select(field.name).distinct()
        for field in table.foreign_keys
    }
    joined, fk_checks = reference_checks(
        parsed.withColumns(flags), table, parents, spread_by=table.key
    )
    checks = [
        *(
            check._replace(is_broken=F.col(flag))
            for check, flag in zip(field_checks, flags)
        ),
        *fk_checks,
    ]
    scores = (
        _rule_score_struct(rule, column, F.count_if(is_violated))
        for rule, column, is_violated in checks
    )
    return joined.agg(
        F.count("*").alias("checked_rows"), F.array(*scores).alias("scores")
    )


def _uniqueness_score(df: DataFrame, field: Field) -> DataFrame:
    group_size = F.col("count")
    duplicate_count = coalesce_zero(
        F.sum(F.when(F.col("value").isNotNull() & (group_size > 1), group_size))
    )
    scores = F.array(_rule_score_struct("unique", field.name, duplicate_count))
    counts = df.groupBy(unique_key(F.col(field.name), field).alias("value")).count()
    return counts.agg(
        coalesce_zero(F.sum(group_size)).alias("checked_rows"), scores.alias("scores")
    )


def quality_scorecard(tables: Tables) -> DataFrame:
    """Count checked rows and violations for every rule on the six stored tables, including primary key uniqueness.

    Bulk loads skip validation, so this shows which constraints actually hold. Rules with no violations report 0.
    """
    scorecards = []
    for name, table in TABLES.items():
        unique_fields = [
            field for field in table.fields if field.unique or field.name == table.key
        ]
        scores = union_all(
            [
                _row_rule_scores(table, tables),
                *(_uniqueness_score(tables[name], f) for f in unique_fields),
            ]
        )
        scorecards.append(
            scores.select(
                F.lit(name).alias("table_name"), F.inline("scores"), "checked_rows"
            )
        )
    return union_all(scorecards)

"""Row deletes and key updates that preserve referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import coalesce_zero
from hailyard.plans.chains import resolve_chains
from hailyard.plans.combine import sum_of, union_all
from hailyard.plans.lookup import lookup_join, prefilter_by_keys, filter_by_bitmap
from hailyard.plans.scratch import materialize
from hailyard.sources.schemas import (
    CUSTOMERS,
    DRIVERS,
    RATINGS,
    TRIPS,
    VEHICLES,
    Table,
    get_child_tables,
)
from hailyard.sources.tables import Tables

# Tables that a request can target directly, and all tables that a request can affect.
REQUESTABLE_TABLES = (DRIVERS, VEHICLES, CUSTOMERS, TRIPS)
LINKED_TABLES = (*REQUESTABLE_TABLES, RATINGS)


def get_cascade_tables(table: Table) -> list[Table]:
    """Return the child tables that deletes from `table` cascade to."""
    return [
        child
        for child in get_child_tables(table)
        if child[table.key].deleted_with_parent
    ]


def _count_key_occurrences(key: list[str], **sources: DataFrame) -> DataFrame:
    """Count the occurrences of each key per source DataFrame. A single aggregation avoids joins and handles key skew."""
    tagged = union_all(
        rows.select(*key, F.lit(tag).alias("tag"))
        for tag, rows in enumerate(sources.values())
    )
    return tagged.groupBy(key).agg(
        *(
            F.count_if(F.col("tag") == tag).alias(name)
            for tag, name in enumerate(sources)
        )
    )


def remaining_rows(rows: DataFrame, table: Table, outcomes: DataFrame) -> DataFrame:
    """Filter out the rows of `table` that `deletion_outcomes` marked as `deleted` or `cascaded`."""
    deleted = outcomes.filter(
        (F.col("table_name") == table.name)
        & F.col("outcome").isin("deleted", "cascaded")
    )
    return rows.join(
        deleted.select(F.col("row_id").alias(table.key)), table.key, "left_anti"
    )


def _deletion_report(
    rows: DataFrame, table: Table, outcome: Column | str, blocker_count: Column | int
) -> DataFrame:
    return rows.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        F.lit(outcome).alias("outcome"),
        F.lit(blocker_count).cast("long").alias("blockers"),
    )


def deletion_outcomes(requests: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Classify each key of `table` requested for deletion as `deleted`, `not_found` or `blocked`.

    A delete is blocked if child rows reference the key; `blockers` holds their count. The exception is a trip's rating,
    which is deleted with the trip and reported as `cascaded`.
    """
    key = table.key
    cascade_tables = get_cascade_tables(table)
    requested_keys = requests.filter(F.col("kind") == "delete").select(key).dropna()
    blocking_tables = [
        child.name for child in get_child_tables(table) if child not in cascade_tables
    ]
    keys_by_table = {
        name: prefilter_by_keys(tables[name].select(key), requested_keys, key)
        for name in (table.name, *blocking_tables)
    }
    counts = _count_key_occurrences(
        [key], named=requested_keys, **keys_by_table
    ).filter(F.col("named") > 0)
    if cascade_tables:
        counts = materialize(counts)

    is_found = F.col(table.name) > 0
    blocker_count = sum_of(map(F.col, blocking_tables))
    outcome = (
        F.when(~is_found, "not_found")
        .when(blocker_count > 0, "blocked")
        .otherwise("deleted")
    )
    reports = [
        _deletion_report(
            counts, table, outcome, F.when(is_found, blocker_count).otherwise(0)
        )
    ]
    for child in cascade_tables:
        candidates = prefilter_by_keys(
            tables[child.name].select(child.key, key), requested_keys, key
        )
        cascaded = lookup_join(
            candidates,
            counts.filter(outcome == "deleted"),
            key,
            "left_semi",
            spread_by=child.key,
        )
        reports.append(_deletion_report(cascaded, child, "cascaded", 0))
    return union_all(reports)


def rekey_outcomes(requests: DataFrame, tables: Tables) -> DataFrame:
    """Validate each distinct rekey request and return `key, old_id, new_id, outcome`.

    The outcome is `applied` unless the old id doesn't exist (`not_found`), the new id already exists (`taken`), or
    another request has the same old or new id (`conflict`). All requests are validated against the existing keys, so
    chained rekeys are not resolved.
    """
    rekey_structs = [
        F.struct(
            F.lit(t.key), F.col(t.key).alias("old"), F.col(f"new_{t.key}").alias("new")
        )
        for t in REQUESTABLE_TABLES
    ]
    rekeys = requests.filter(F.col("kind") == "rekey")
    id_pairs = materialize(
        rekeys.select(F.inline(F.array(*rekey_structs)))
        .toDF("key", "old_id", "new_id")
        .dropna()
        .distinct()
    )

    old_ids, new_ids = (
        id_pairs.select("key", F.col(side).alias("id")) for side in ("old_id", "new_id")
    )
    existing_ids = union_all(
        tables[t.name].select(F.lit(t.key).alias("key"), F.col(t.key).alias("id"))
        for t in REQUESTABLE_TABLES
    )
    existing_ids = prefilter_by_keys(existing_ids, old_ids.union(new_ids), "id")
    id_counts = _count_key_occurrences(
        ["key", "id"], as_old=old_ids, as_new=new_ids, stored=existing_ids
    )
    id_counts = materialize(id_counts.filter(F.col("as_old") + F.col("as_new") > 0))

    pairs_with_counts = id_pairs
    for side, other_side in (("old", "new"), ("new", "old")):
        side_counts = id_counts.select(
            "key",
            F.col("id").alias(f"{side}_id"),
            F.struct("as_old", "as_new", "stored").alias(side),
        )
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            side_counts,
            ["key", f"{side}_id"],
            spread_by=f"{other_side}_id",
            keys_of=id_pairs,
        )
    outcome = (
        F.when(F.col("old.stored") == 0, "not_found")
        .when(F.col("new.stored") > 0, "taken")
        .when((F.col("old.as_old") > 1) | (F.col("new.as_new") > 1), "conflict")
        .otherwise("applied")
    )
    return pairs_with_counts.select(*id_pairs.columns, outcome.alias("outcome"))


def _get_key_columns(table: Table) -> list[str]:
    return [parent.key for parent in REQUESTABLE_TABLES if parent.key in table.columns]


def renumbered_values(tables: Tables, outcomes: DataFrame) -> DataFrame:
    """Return `table_name, column_name, row_id, old_id, new_id` for each value changed by the applied `rekey_outcomes`.

    `row_id` is the row's original primary key. Only key columns are read, and all tables are handled in a single join.
    """

    def unpivot_keys(table: Table) -> DataFrame:
        key_structs = [
            F.struct(F.lit(key).alias("key"), F.col(key).alias("old_id"))
            for key in _get_key_columns(table)
        ]
        id_columns = F.lit(table.name).alias("table_name"), F.col(table.key).alias(
            "row_id"
        )
        return tables[table.name].select(*id_columns, F.inline(F.array(*key_structs)))

    applied = outcomes.filter(F.col("outcome") == "applied")
    key_values = filter_by_bitmap(
        union_all(map(unpivot_keys, LINKED_TABLES)), applied.select("old_id")
    )
    changed = lookup_join(
        key_values, applied, ["key", "old_id"], "inner", spread_by="row_id"
    )
    return changed.select(
        "table_name", F.col("key").alias("column_name"), "row_id", "old_id", "new_id"
    )


def renumbered_rows(rows: DataFrame, table: Table, changed: DataFrame) -> DataFrame:
    """Apply the key updates from `renumbered_values` to a table's rows with a single join on its primary key."""
    keys = _get_key_columns(table)
    new_keys = (
        changed.filter(F.col("table_name") == table.name)
        .groupBy(F.col("row_id").alias(table.key))
        .agg(
            *(
                F.max(F.when(F.col("column_name") == key, F.col("new_id"))).alias(
                    f"new_{key}"
                )
                for key in keys
            )
        )
    )
    joined = rows.join(new_keys, table.key, "left")
    return joined.withColumns(
        {key: F.coalesce(f"new_{key}", key) for key in keys}
    ).select(table.columns)


def trace_audit_trips(fare_audit: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each audit row's trip id through all rekey requests, returning the final id and the hop count.

    Audit rows retain the trip id they were written with. If several requests target the same id, the earliest is used.
    The final id and hop count are null for ids that lead into a cycle.
    """
    edges = (
        requests.filter(
            (F.col("kind") == "rekey") & (F.col("trip_id") != F.col("new_trip_id"))
        )
        .groupBy(F.col("trip_id").alias("source"))
        .agg(F.min_by("new_trip_id", "request_id").alias("target"))
    )
    resolved_ids = resolve_chains(edges).withColumnRenamed("source", "trip_id")
    in_cycle = F.col("in_cycle").eqNullSafe(True)
    return lookup_join(
        fare_audit.select("audit_id", "trip_id"),
        resolved_ids,
        "trip_id",
        spread_by="audit_id",
    ).select(
        "audit_id",
        "trip_id",
        F.when(~in_cycle, F.coalesce("target", "trip_id")).alias("final_trip_id"),
        F.when(~in_cycle, coalesce_zero("hops").cast("int")).alias("hops"),
        in_cycle.alias("in_cycle"),
    )

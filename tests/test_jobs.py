"""Tests for batch job output, including crash recovery after each write and idempotency on replayed input."""

from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hailyard.catalog import register_sql
from hailyard.jobs import (
    cleaning,
    fares,
    feeds,
    ingest,
    keys,
    load,
    ownership,
    rebuild,
    updates,
)
from hailyard.jobs.upkeep import DAILY_REVENUE, store_daily_revenue
from hailyard.operators.keys import deletion_outcomes
from hailyard.operators.quality import check_references
from hailyard.operators.revenue import daily_totals, revenue_report
from hailyard.operators.rules import RuleViolation
from hailyard.queries.defaults import SETTINGS
from hailyard.sources.layout import START_MONTH, started_on
from hailyard.sources.schemas import DRIVERS, RATINGS, TABLES, TRIPS
from hailyard.sources.tables import TableFolder
from hailyard.sources.warehouse import Run, Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_formatted_plan,
    values,
)
from tests.stops import table_names, run_with_crashes
from tests.tables import (
    NOON,
    change,
    customer,
    driver,
    rating,
    request,
    sent_person,
    sent_score,
    sent_trip,
    sent_vehicle,
    trip,
    vehicle,
)

NOW = datetime(2026, 6, 1, 8, 30, tzinfo=UTC)
PARENT_TABLES = {
    "drivers": [driver(1)],
    "vehicles": [vehicle(1, 1)],
    "customers": [customer(1)],
}


@pytest.fixture
def stopped(spark, warehouse_over):
    """Run a job with a simulated crash after each write, restarting from on-disk state only."""

    def run_job(tables, job, *args, writes_per_attempt=1):
        root = warehouse_over(tables).folder.path
        result = run_with_crashes(
            lambda: job(Warehouse(spark, root, tables).run("night"), *args),
            writes_per_attempt,
        )
        return Warehouse(spark, root, tables), result

    return run_job


def test_fares_are_adjusted_and_audited_exactly_once(given, stopped):
    tables = given(
        trips=[
            trip(1, final_fare="10.15"),
            trip(2, final_fare="0.04"),
            trip(3, final_fare=None),
            trip(4),
        ],
        fare_audit=[{"audit_id": 70, "trip_id": 4}],
    )
    warehouse, adjustment = stopped(
        tables, fares.adjust_fares, 1.1, F.col("trip_id") < 4, "billing", NOW
    )
    assert collect_by_key(warehouse["trips"], "trip_id", "final_fare") == {
        1: "11.17",
        2: "0.04",
        3: None,
        4: "10.00",
    }
    assert_same_rows(
        warehouse["trips"].drop("final_fare", START_MONTH),
        tables["trips"].drop("final_fare"),
    )
    audit_df = (
        warehouse["fare_audit"]
        .filter("audit_id > 70")
        .withColumn("changed_ts", F.unix_seconds("changed_ts"))
    )
    assert values(audit_df) == [
        (71, 1, "5.00", "5.00", "10.15", "11.17", NOW.timestamp(), "billing", None)
    ]
    assert adjustment.applied and adjustment.audit_rows == 2


@pytest.mark.parametrize("unfit", [trip(2, final_fare=950000), trip(2, seconds=0)])
def test_one_invalid_trip_aborts_fare_adjustment(given, warehouse_over, unfit):
    warehouse = warehouse_over(given(trips=[trip(1), unfit]))
    adjustment = fares.adjust_fares(warehouse.run("night"), "1.10", F.lit(True))
    assert not adjustment.applied and table_names(warehouse) == []
    assert collect_by_key(adjustment.outcomes, "trip_id", "outcome") == {
        1: "unchanged",
        2: "refused",
    }
    assert adjustment.outcomes.filter("old_final_fare != final_fare").isEmpty()


def test_ingest_trips_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    given, stopped
):
    intake_rows = [
        sent_trip(1, distance_km="DEFAULT", status="DEFAULT"),
        sent_trip(2, base_fare="5,5"),
        sent_trip(3),
    ]
    tables = given(**PARENT_TABLES, trips=[trip(10)], trip_intake=intake_rows * 2)
    warehouse, _ = stopped(tables, ingest.ingest_trips, tables["trip_intake"])
    ingest.ingest_trips(
        warehouse.run("next-night"),
        given(trip_intake=[*intake_rows, sent_trip(4)])["trip_intake"],
    )

    expected = [
        trip(10),
        trip(11, distance_km=0, status="in_progress"),
        trip(12),
        trip(13),
    ]
    assert_same_rows(
        warehouse["trips"].drop(START_MONTH), given(trips=expected)["trips"]
    )
    rejected_df = given(trip_intake=[intake_rows[1]])["trip_intake"].withColumn(
        "outcome", F.lit("domain")
    )
    assert_same_rows(warehouse["trip_intake_quarantine"], rejected_df)


def test_rejected_batch_is_fully_quarantined_including_late_arriving_rows(
    given, stopped
):
    intake_rows = [
        sent_trip(1, batch_id=1),
        sent_trip(2, batch_id=1, status="?"),
        sent_trip(3, batch_id=2, final_fare="33"),
    ]
    tables = given(**PARENT_TABLES, trip_intake=intake_rows)
    ingest_whole_batches = partial(ingest.ingest_trips, whole_batches=True)
    warehouse, _ = stopped(tables, ingest_whole_batches, tables["trip_intake"])
    ingest_whole_batches(
        warehouse.run("next-night"),
        given(trip_intake=[sent_trip(4, batch_id=1)])["trip_intake"],
    )
    assert values(warehouse["trips"], "final_fare") == [("33.00",)]
    assert collect_by_key(
        warehouse["trip_intake_quarantine"], "intake_id", "outcome"
    ) == {1: "batch", 2: "domain", 4: "batch"}


def test_email_uniqueness_is_checked_per_table_against_existing_and_accepted_rows_only(
    given, stopped
):
    intake_rows = [
        sent_person(1, email="D1@mail.example "),
        sent_person(2, email="new@mail.example", joined_on="2026-02-30"),
        sent_person(3, email="NÉW@mail.example", first_name=' "Ana"\n'),
        sent_person(4, email="new@mail.example"),
        sent_person(5, "customer", email="new@mail.example", license=None),
    ]
    tables = given(**PARENT_TABLES, person_intake=intake_rows)
    warehouse, _ = stopped(tables, ingest.ingest_people, tables["person_intake"])
    outcomes = collect_by_key(
        warehouse["person_intake_quarantine"], "intake_id", "outcome"
    )
    assert outcomes == {1: "duplicate", 2: "domain", 4: "duplicate"}
    new_drivers = collect_by_key(
        warehouse["drivers"].filter("driver_id > 1"),
        "driver_id",
        "email",
        "first_name",
        "status",
    )
    assert new_drivers == {2: ("NÉW@mail.example", ' "Ana"\n', "active")}
    assert collect_by_key(warehouse["customers"], "customer_id", "email") == {
        1: "c1@mail.example",
        2: "new@mail.example",
    }


def test_ingest_vehicles_requires_existing_driver_and_unique_plate(given, stopped):
    intake_rows = [
        sent_vehicle(1, plate="p1"),
        sent_vehicle(2, driver_id=9),
        sent_vehicle(3, model_year="0000"),
    ]
    tables = given(**PARENT_TABLES, vehicle_intake=intake_rows)
    warehouse, _ = stopped(tables, ingest.ingest_vehicles, tables["vehicle_intake"])
    assert collect_by_key(
        warehouse["vehicles"], "vehicle_id", "plate", "model_year"
    ) == {1: ("P1", 2020), 2: ("N3", 0)}
    assert collect_by_key(
        warehouse["vehicle_intake_quarantine"], "intake_id", "outcome"
    ) == {1: "duplicate", 2: "reference"}


def test_ingest_ratings_keeps_first_valid_rating_per_trip(given, stopped):
    intake_rows = [
        sent_score(1, 1, 5),
        sent_score(2, 2, 9),
        sent_score(3, 2, 4, comment="DEFAULT"),
        sent_score(4, 2, 1),
    ]
    tables = given(
        **PARENT_TABLES,
        trips=[trip(1), trip(2)],
        ratings=[rating(7, 1, 3)],
        rating_intake=intake_rows,
    )
    warehouse, _ = stopped(tables, ingest.ingest_ratings, tables["rating_intake"])
    expected = given(ratings=[rating(7, 1, 3), rating(8, 2, 4, comment="DEFAULT")])
    assert_same_rows(warehouse["ratings"], expected["ratings"])


def test_append_rows_fills_missing_columns_with_defaults(spark, given, warehouse_over):
    warehouse = warehouse_over(given(**PARENT_TABLES, trips=[trip(1)]))
    input_df = spark.sql(
        "SELECT 4 AS score, 1 AS trip_id, '1' AS customer_id, 1 AS driver_id, 1 AS intake_id"
    )
    ingest.append_rows(warehouse.run("desk"), RATINGS, input_df, feed="desk", now=NOW)
    assert values(warehouse["ratings"]) == [
        (1, 1, 1, 1, 4, None, NOW.replace(tzinfo=None))
    ]


def test_failed_append_reports_invalid_row_and_writes_nothing(given, warehouse_over):
    warehouse = warehouse_over(given(**PARENT_TABLES))
    input_df = given(drivers=[driver(5), driver(6, email="nobody")])[
        "drivers"
    ].withColumnRenamed("driver_id", "intake_id")
    with pytest.raises(
        RuleViolation, match="Row 6 for drivers breaks the rule 'email'"
    ):
        ingest.append_rows(warehouse.run("desk"), DRIVERS, input_df, feed="desk")
    assert table_names(warehouse) == []


def test_changes_are_applied_and_audited_exactly_once(given, stopped):
    changes = [
        change(3, trip(1, final_fare=14), changed_by="late"),
        change(1, trip(1, final_fare=12), changed_by="early"),
        change(2, trip(1, seconds=0, final_fare=13)),
        change(4, trip(2)),
    ]
    tables = given(trips=[trip(1)], trip_changes=changes * 2)
    warehouse, result_df = stopped(
        tables, updates.apply_trip_updates, tables["trip_changes"]
    )
    assert collect_by_key(result_df, "trip_id", "applied", "refused", "audited") == {
        1: (2, 1, 2),
        2: (1, 0, 0),
    }

    updates.apply_trip_updates(warehouse.run("next-night"), tables["trip_changes"])
    assert collect_by_key(warehouse["trips"], "trip_id", "final_fare") == {
        1: "14.00",
        2: "10.00",
    }
    audit_rows = collect_by_key(
        warehouse["fare_audit"],
        "audit_id",
        "old_final_fare",
        "new_final_fare",
        "changed_by",
    )
    assert audit_rows == {1: ("10.00", "12.00", "early"), 2: ("12.00", "14.00", "late")}
    assert collect_by_key(
        warehouse[updates.CHANGE_QUARANTINE], "change_id", "outcome"
    ) == {2: "time_order"}


@pytest.mark.parametrize("nights", [[[1, 3, 5], [2, 4, 6]], [[2, 4, 6], [1, 3, 5]]])
def test_changes_split_across_runs_are_audited_regardless_of_arrival_order(
    given, warehouse_over, no_broadcast, nights
):
    fares_by_change = {
        1: (1, 11),
        2: (1, 12),
        3: (2, 11),
        4: (2, 10),
        5: (3, 10),
        6: (3, 12),
    }
    warehouse = warehouse_over(given(trips=[trip(1), trip(2)]))
    for run_index, change_ids in enumerate(nights):
        changes = [
            change(
                key, trip(fares_by_change[key][0], final_fare=fares_by_change[key][1])
            )
            for key in change_ids
        ]
        updates.apply_trip_updates(
            warehouse.run(f"night-{run_index}"),
            given(trip_changes=changes)["trip_changes"],
        )
    assert collect_by_key(warehouse["trips"], "trip_id", "final_fare") == {
        1: "12.00",
        2: "10.00",
        3: "12.00",
    }
    assert collect_by_key(
        warehouse["fare_audit"], "change_id", "old_final_fare", "new_final_fare"
    ) == {
        1: ("10.00", "11.00"),
        2: ("11.00" if 1 in nights[0] else "10.00", "12.00"),
        3: ("10.00", "11.00"),
        4: ("11.00", "10.00"),
        6: ("10.00", "12.00"),
    }


def corrupt_month_partitions(warehouse, *months):
    """Corrupt the trips Parquet files for the given months so that any read of those partitions fails."""
    for month in months:
        files = list(
            Path(warehouse.folder.path, "trips").rglob(
                f"{START_MONTH}={month}/*.parquet"
            )
        )
        assert files
        for file in files:
            file.write_bytes(b"opening this file would fail")


def test_revenue_refresh_writes_only_affected_days(spark, given, stopped):
    trips = [trip(key, f"2026-02-0{key} 12:00") for key in (1, 2, 3)]
    tables = given(trips=trips, trip_changes=[change(1, trip(1, "2026-02-03 09:00"))])
    warehouse, _ = stopped(
        tables, updates.refresh_daily_revenue, tables["trip_changes"]
    )
    written_df = spark.read.parquet(warehouse.writes(DAILY_REVENUE)[-1].path)
    assert sorted(row.day.day for row in written_df.collect()) == [1, 3]

    assert (
        updates.refresh_daily_revenue(warehouse.run("again"), tables["trip_changes"])
        .filter("changed")
        .isEmpty()
    )
    updates.apply_trip_updates(warehouse.run("again"), tables["trip_changes"])
    assert_same_rows(warehouse[DAILY_REVENUE], daily_totals(warehouse["trips"]))


def test_revenue_refreshes_are_cumulative(given, warehouse_over):
    warehouse = warehouse_over(given(trips=[trip(1), trip(2)]))
    for key, fare, expected_revenue in [(1, 100, "110.00"), (2, 50, "150.00")]:
        changes_df = given(trip_changes=[change(key, trip(key, final_fare=fare))])[
            "trip_changes"
        ]
        refreshed_df = updates.refresh_daily_revenue(
            warehouse.run(f"night-{key}"), changes_df
        )
        assert values(refreshed_df, "total_revenue", "changed") == [
            (expected_revenue, True)
        ]


def test_trip_writes_maintain_month_partitions_and_daily_revenue_without_reusing_ids(
    spark, given, warehouse_over
):
    tables = given(
        **PARENT_TABLES,
        trips=[
            trip(1, "2026-01-05 12:00"),
            trip(2, "2026-01-06 12:00"),
            trip(3, "2026-03-01 12:00"),
            trip(9),
        ],
        trip_changes=[change(1, trip(1, final_fare=20))],
        key_requests=[request(1, "delete", trip_id=9)],
        trip_intake=[sent_trip(1)],
    )
    warehouse = warehouse_over(tables)
    store_daily_revenue(warehouse.run("start"))
    updates.apply_trip_updates(warehouse.run("updates"), tables["trip_changes"])
    keys.delete_rows(
        warehouse.run("deletions"), tables["key_requests"], stages=[[TRIPS]]
    )
    fares.adjust_fares(warehouse.run("fares"), 2, F.col("trip_id") == 3)
    warehouse = Warehouse(spark, warehouse.folder.path, tables)
    ingest.ingest_trips(warehouse.run("inserts"), tables["trip_intake"])
    months = collect_by_key(warehouse["trips"], "trip_id", START_MONTH)
    assert months == {1: "2026-02", 2: "2026-01", 3: "2026-03", 10: "2026-02"}
    assert_same_rows(warehouse[DAILY_REVENUE], daily_totals(warehouse["trips"]))

    corrupt_month_partitions(warehouse, "2026-02")
    filtered_df = started_on(warehouse["trips"], [date(2026, 1, 6), date(2026, 3, 1)])
    assert sorted(values(filtered_df, "trip_id")) == [(2,), (3,)]
    assert values(
        revenue_report(warehouse["trips"], date(2026, 3, 1), date(2026, 3, 31)),
        "revenue",
    ) == [("20.00",)]
    register_sql(spark, warehouse)
    assert values(
        spark.sql(
            "SELECT revenue FROM revenue_report(DATE '2026-01-01', DATE '2026-01-31')"
        )
    ) == [("10.00",)]


@pytest.mark.parametrize(
    "job, feed",
    [(updates.apply_trip_updates, "trip_changes"), (keys.remap_keys, "key_requests")],
)
def test_full_width_rows_are_shuffled_once(
    odd, warehouse_over, no_broadcast, monkeypatch, job, feed
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = job(warehouse_over(odd).run("night"), odd[feed])
    plans.append(
        get_formatted_plan(result.changed if job is keys.remap_keys else result)
    )
    for name, column in [("trips", "origin_lat"), ("ratings", "comment")]:
        scans = [
            node
            for plan in plans
            for node in plan.split("\n\n")
            if f"{name}.parquet" in node and column in node
        ]
        assert len(scans) == (name == "trips" or job is keys.remap_keys)
        for plan in (plan for plan in plans if scans and scans[0] in plan):
            assert plan.partition("\n\n")[0].count("Join") == 1


def test_cleaning_cascades_to_child_rows_and_is_idempotent(given, stopped):
    tables = given(
        drivers=[
            driver(1, email="x@mail.example", phone="5" * 21),
            driver(2, email="X@mail.example"),
            driver(3),
        ],
        customers=[
            customer(1, email="é@mail.example"),
            customer(2, email="E@mail.example "),
        ],
        vehicles=[
            vehicle(1, 2),
            vehicle(2, 1),
            vehicle(3, 9),
            vehicle(4, 9, model_year=1900),
        ],
        trips=[
            trip(1),
            trip(2, vehicle_id=2),
            trip(3, seconds=0, customer_id=9),
            trip(4, customer_id=2),
        ],
        ratings=[
            rating(1, 1, 9, driver_id=2),
            rating(2, 1, 5, driver_id=2),
            rating(3, 1, 4, driver_id=3),
        ],
        fare_audit=[
            {"audit_id": 1, "trip_id": 404},
            {"audit_id": 2, "trip_id": 1, "changed_by": "x" * 51},
        ],
    )
    warehouse, report_df = stopped(
        tables, cleaning.clean_database, writes_per_attempt=10
    )
    assert sorted(values(report_df)) == [
        *[
            ("customers", 2, "duplicate"),
            ("drivers", 1, "domain"),
            ("fare_audit", 2, "domain"),
        ],
        *[("ratings", 1, "score"), ("ratings", 3, "duplicate")],
        *[("trips", 2, "parent"), ("trips", 3, "time_order"), ("trips", 4, "parent")],
        *[
            ("vehicles", 2, "parent"),
            ("vehicles", 3, "reference"),
            ("vehicles", 4, "domain"),
        ],
    ]
    for name, table in TABLES.items():
        valid_df, quarantined_df = (
            warehouse[output].select(table.columns)
            for output in (name, f"{name}_set_aside")
        )
        assert_same_rows(valid_df.union(quarantined_df), tables[name])
    assert cleaning.clean_database(warehouse.run("again")).isEmpty()


def test_trips_are_attributed_to_driver_as_of_trip_time(given, stopped):
    tables = given(
        drivers=[driver(1), driver(2)],
        vehicles=[vehicle(1, 2), vehicle(2, 8)],
        trips=[
            *(trip(day, f"2026-02-0{day}") for day in range(1, 6)),
            trip(6, vehicle_id=2),
            trip(7, vehicle_id=3),
        ],
        ratings=[
            rating(1, 2, 5),
            rating(2, 3, 5, driver_id=9),
            rating(3, 4, 5, driver_id=2),
            rating(4, 5, 0),
        ],
    )
    warehouse, attributed_df = stopped(tables, ownership.credit_trips)
    assert values(attributed_df.orderBy("trip_id"), "driver_id", "basis", "spell") == [
        *[
            (1, "later", 1),
            (1, "rated", 1),
            (1, "earlier", 1),
            (2, "rated", 2),
            (1, "rated", 3),
        ],
        *[(8, "owner", 1), (None, "unknown", 1)],
    ]
    history_df = (
        warehouse[ownership.OWNERSHIP_HISTORY].filter("vehicle_id = 1").orderBy("spell")
    )
    assert values(history_df, "driver_id", F.day("from_ts"), F.day("until_ts")) == [
        (1, 1, 4),
        (2, 4, 5),
        (1, 5, None),
    ]


def find_orphans(tables):
    return set(values(check_references(tables), "table_name", "column_name", "row_id"))


def test_delete_removes_only_reported_rows_and_creates_no_orphans(
    spark, odd_folder, stopped
):
    tables = TableFolder(spark, odd_folder)
    warehouse, outcomes_df = stopped(tables, keys.delete_rows, tables["key_requests"])
    assert_matches_sql(outcomes_df, "delete_rows", odd_folder)
    deleted_keys = values(
        outcomes_df.filter("outcome IN ('deleted', 'cascaded')"), "table_name", "row_id"
    )
    for name, table in TABLES.items():
        is_retained = ~F.col(table.key).isin(
            [key for table_name, key in deleted_keys if table_name == name]
        )
        assert_same_rows(
            warehouse[name].select(table.columns), tables[name].filter(is_retained)
        )
    assert find_orphans(warehouse) <= find_orphans(
        tables
    ) and "fare_audit" not in table_names(warehouse)


def test_remap_keys_cascades_to_foreign_keys_exactly_once(given, stopped):
    requests = [
        request(1, "rekey", customer_id=1, new_customer_id=2, trip_id=1, new_trip_id=2),
        request(2, "rekey", trip_id=2, new_trip_id=3),
        request(
            3, "rekey", driver_id=1, new_driver_id=5, vehicle_id=1, new_vehicle_id=1
        ),
    ]
    audit = [{"audit_id": 1, "trip_id": 1}]
    tables = given(
        **PARENT_TABLES,
        trips=[trip(1)],
        ratings=[rating(1, 1, 5)],
        fare_audit=audit,
        key_requests=requests,
    )
    warehouse, remap_result = stopped(tables, keys.remap_keys, tables["key_requests"])
    assert values(warehouse["trips"], "trip_id", "customer_id", "vehicle_id") == [
        (2, 2, 1)
    ]
    assert values(warehouse["ratings"], "trip_id", "customer_id", "driver_id") == [
        (2, 2, 5)
    ]
    assert values(warehouse["fare_audit"], "trip_id") == [(1,)] and not find_orphans(
        warehouse
    )
    assert collect_by_key(remap_result.refused, "key", "outcome") == {
        "trip_id": "not_found",
        "vehicle_id": "taken",
    }


def test_load_keeps_orphans_and_quarantines_trips_with_invalid_end_times(
    given, stopped, tmp_path
):
    tables = given(
        **PARENT_TABLES,
        trips=[trip(1, customer_id=9), trip(2, seconds=0)],
        ratings=[rating(1, 2, 5)],
    )
    load.dump_database(tables, str(tmp_path))
    warehouse, _ = stopped(None, load.load_database, str(tmp_path))
    report = collect_by_key(
        load.load_report(warehouse),
        "table_name",
        "loaded_rows",
        "rejected_rows",
        "orphan_rows",
    )
    assert (report["trips"], report["ratings"], report["fare_audit"]) == (
        (1, 1, 1),
        (1, 0, 1),
        (0, 0, 0),
    )
    assert_same_rows(
        warehouse["trips"].drop(START_MONTH).union(warehouse[load.TRIPS_QUARANTINE]),
        tables["trips"],
    )


def test_load_registers_all_catalog_tables_and_is_idempotent(
    spark, given, warehouse_over, tmp_path
):
    warehouse = warehouse_over()
    for num_trips, label in [(1, "monday"), (2, "tuesday")]:
        load.dump_database(
            given(**PARENT_TABLES, trips=map(trip, range(num_trips))),
            str(tmp_path / label),
        )
        for _retry in range(2):
            load.load_database(
                warehouse.run(label), str(tmp_path / label), namespace="loaded"
            )
        assert (
            spark.table("loaded.trips").filter(F.col(START_MONTH) == "2026-02").count()
            == num_trips
        )
    assert {
        table.name
        for table in spark.catalog.listTables("loaded")
        if not table.isTemporary
    } == set(TABLES)


def test_rebuild_recovers_from_crashes_and_rerun_is_noop(spark, odd_folder, tmp_path):
    job = partial(rebuild.rebuild_all, spark, odd_folder, str(tmp_path), SETTINGS)
    assert_matches_sql(
        run_with_crashes(job, writes_per_attempt=7), "rebuild_all", odd_folder
    )
    files_before = set(Path(tmp_path).rglob("*"))
    assert_matches_sql(job(), "rebuild_all", odd_folder)
    assert set(Path(tmp_path).rglob("*")) == files_before


def test_feeds_are_applied_in_dependency_order_exactly_once(given, warehouse_over):
    tables = given(
        **PARENT_TABLES,
        trips=[trip(1)],
        person_intake=[sent_person(1), sent_person(2, "customer")],
        vehicle_intake=[sent_vehicle(1, driver_id=2)],
        trip_changes=[change(1, trip(2))],
        trip_intake=[sent_trip(1, customer_id=2, vehicle_id=2)],
        rating_intake=[sent_score(1, 3, 5)],
        key_requests=[
            request(1, "delete", trip_id=1),
            request(2, "rekey", trip_id=3, new_trip_id=1),
        ],
    )
    warehouse = warehouse_over(tables)
    report_df = feeds.apply_feeds(warehouse.run("night"), tables)
    assert sorted(
        values(
            report_df.filter("step != 'final'"),
            "step",
            "table_name",
            "outcome",
            "row_count",
        )
    ) == [
        ("apply_trip_updates", "trip_changes", "applied", 1),
        ("delete_rows", "trips", "deleted", 1),
        ("ingest_people", "person_intake", "accepted", 2),
        ("ingest_ratings", "rating_intake", "accepted", 1),
        ("ingest_trips", "trip_intake", "accepted", 1),
        ("ingest_vehicles", "vehicle_intake", "accepted", 1),
        ("remap_keys", "ratings", "changed", 1),
        ("remap_keys", "trips", "changed", 1),
    ]
    assert_same_rows(feeds.apply_feeds(warehouse.run("night"), tables), report_df)
    assert_same_rows(
        feeds.apply_feeds(warehouse.run("next-night"), tables),
        report_df.filter("step = 'final'"),
    )
    assert_same_rows(warehouse[DAILY_REVENUE], daily_totals(warehouse["trips"]))
    assert collect_by_key(warehouse["trips"], "trip_id", "vehicle_id") == {1: 2, 2: 1}
    assert values(warehouse["ratings"]) == [(1, 1, 2, 2, 5, None, NOON)]


def test_trip_changes_and_person_intake_run_concurrently_and_id_sum_does_not_overflow(
    given, warehouse_over, monkeypatch
):
    barrier = Barrier(2, timeout=120)
    original_journal = Run.journal

    def journal_with_barrier(run, name, decide):
        if name in ("person_intake_log", updates.CHANGE_LOG):
            barrier.wait()
        return original_journal(run, name, decide)

    monkeypatch.setattr(Run, "journal", journal_with_barrier)
    large_ids = [2**62, 2**62 + 1]
    tables = given(
        **PARENT_TABLES,
        trips=[trip(large_ids[0])],
        trip_changes=[change(1, trip(large_ids[1]))],
    )
    final_rows = (
        feeds.apply_feeds(warehouse_over(tables).run("night"), tables)
        .filter("step = 'final'")
        .collect()
    )
    assert {row.table_name: (row.row_count, row.id_sum) for row in final_rows} == {
        **dict.fromkeys(PARENT_TABLES, (1, 1)),
        "trips": (2, sum(large_ids)),
    }


def test_cascading_delete_scans_trips_once(given, monkeypatch):
    requests = [request(1, "delete", trip_id=1), request(2, "delete", trip_id=9)]
    tables = given(
        trips=[trip(1), trip(2)],
        ratings=[rating(7, 1, 5), rating(8, 2, 5)],
        key_requests=requests,
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    outcomes_df = deletion_outcomes(tables["key_requests"], TRIPS, tables)
    assert (
        "".join([*plans, get_formatted_plan(outcomes_df)]).count("trips.parquet") == 1
    )
    assert sorted(values(outcomes_df, "table_name", "row_id", "outcome")) == [
        ("ratings", 7, "cascaded"),
        ("trips", 1, "deleted"),
        ("trips", 9, "not_found"),
    ]

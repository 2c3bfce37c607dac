"""Test the streaming jobs with late and duplicate rows, and with crashes between and during micro-batches."""

import os
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hailyard.functions.clock import SECONDS_PER_DAY
from hailyard.jobs.updates import CHANGE_QUARANTINE, apply_trip_updates
from hailyard.queries import upkeep
from hailyard.sources import warehouse as warehouses
from hailyard.sources.warehouse import Warehouse
from hailyard.streaming import changes, ratings, trips
from hailyard.streaming.batches import process_available, read_stream
from hailyard.streaming.index import STREAMS
from tests.compare import (
    assert_matches_sql,
    assert_same_table,
    collect_by_key,
    connect,
    values,
)
from tests.stops import Stopped, crash_after_writes, run_with_crashes
from tests.tables import (
    arrow_table,
    change,
    customer,
    sent_score,
    sent_trip,
    trip,
    vehicle,
)


@pytest.mark.parametrize("name", STREAMS)
def test_mid_batch_crashes_do_not_affect_results(spark, odd, tmp_path, name):
    stream = STREAMS[name]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    source_table = pq.read_table(odd.location(stream.source))
    newest_first = source_table.sort_by([(source_table.column_names[0], "descending")])
    midpoint = len(source_table) // 2
    for index, batch in enumerate([newest_first[:midpoint], newest_first[midpoint:]]):
        pq.write_table(batch, input_dir / f"{index}.parquet")

    def run_stream():
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), odd)
        process_available(stream.watch(str(input_dir), warehouse, files_per_batch=1))
        return warehouse

    assert (
        assert_matches_sql(stream.result(run_with_crashes(run_stream)), name, odd.path)
        > 0
    )

    # Simulate a crash after the last batch is written but before Spark commits it to the checkpoint.
    (commits_dir,) = tmp_path.glob("warehouse/_streams/*/commits")
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    assert_matches_sql(stream.result(run_stream()), name, odd.path)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the input directory and runs the job on all available data."""

    def write_and_process(job, warehouse, feed, rows):
        pq.write_table(
            arrow_table(feed, rows),
            tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
        )
        process_available(job(read_stream(spark, feed, str(tmp_path)), warehouse))

    return write_and_process


def test_late_or_duplicate_change_does_not_overwrite_newer_change(
    given, warehouse_over, deliver
):
    warehouse = warehouse_over(given(trips=[trip(1), trip(2)]))
    older = change(1, trip(1, final_fare=11))
    newer = change(2, trip(1, final_fare=12))
    invalid = change(3, trip(1, seconds=0))
    for batch in ([newer, invalid], [], [older, invalid]):
        deliver(changes.upsert_trip_stream, warehouse, "trip_changes", batch)
    actual = collect_by_key(
        changes.versioned_trips(warehouse), "trip_id", "final_fare", "last_change_id"
    )
    assert actual == {1: ("12.00", 2), 2: ("10.00", None)}
    assert values(warehouse[CHANGE_QUARANTINE], "change_id", "outcome") == [
        (3, "time_order")
    ]


def test_change_redelivered_much_later_is_logged_once(
    warehouse_over, deliver, no_broadcast
):
    warehouse = warehouse_over()
    first, second = (
        change(key, trip(1, final_fare=11 + key), old=trip(1)) for key in (1, 500)
    )
    for batch in ([first], [second], [first]):
        deliver(changes.audit_fare_stream, warehouse, "trip_changes", batch)
    assert collect_by_key(warehouse["fare_audit"], "change_id", "new_final_fare") == {
        1: "12.00",
        500: "511.00",
    }


def test_streams_and_batch_job_log_each_change_once_in_shared_audit_trail(
    given, warehouse_over, deliver
):
    first, second = (
        change(key, trip(1, final_fare=10 + key), old=trip(1, final_fare=9 + key))
        for key in (1, 2)
    )
    tables = given(
        trips=[trip(1)],
        fare_audit=[{"audit_id": 70, "trip_id": 9}],
        trip_changes=[first, second],
    )
    warehouse = warehouse_over(tables)
    deliver(changes.upsert_trip_stream, warehouse, "trip_changes", [second])
    deliver(changes.audit_fare_stream, warehouse, "trip_changes", [first])
    apply_trip_updates(warehouse.run("night"), tables["trip_changes"])
    actual = collect_by_key(
        warehouse["fare_audit"],
        "audit_id",
        "change_id",
        "old_final_fare",
        "new_final_fare",
    )
    assert actual == {
        70: (None, None, None),
        71: (2, "11.00", "12.00"),
        72: (1, "10.00", "11.00"),
    }
    assert values(warehouse["trips"], "final_fare") == [("12.00",)]


def test_audit_trail_is_complete_after_stream_batch_and_adjustment(spark, data_dir):
    input_dir = f"{data_dir}/sf0.001"
    audit_trail = upkeep.keep_audit_trail(spark, input_dir).toArrow()
    expected = (
        connect(input_dir).sql(upkeep.UNNUMBERED_AUDIT_TRAIL_SQL).to_arrow_table()
    )
    assert_same_table(audit_trail.drop_columns("audit_id"), expected)
    sorted_pdf = audit_trail.sort_by("audit_id").to_pandas()
    assert sorted_pdf.audit_id.is_unique
    assert [source for source, _ in groupby(sorted_pdf.source)] == [
        "stored",
        "change",
        "adjustment",
    ]


def test_file_arriving_a_month_late_is_processed(warehouse_over, deliver, tmp_path):
    warehouse = warehouse_over()
    deliver(trips.daily_revenue_stream, warehouse, "trips", [trip(1)])
    late_file = tmp_path / "held-up.parquet"
    pq.write_table(arrow_table("trips", [trip(2)]), late_file)
    backdated_mtime = late_file.stat().st_mtime - 30 * SECONDS_PER_DAY
    os.utime(late_file, (backdated_mtime, backdated_mtime))
    deliver(trips.daily_revenue_stream, warehouse, "trips", [trip(3)])
    assert values(warehouse[trips.LIVE_DAILY_REVENUE], "total_trips") == [(3,)]


def test_late_score_with_lower_intake_id_replaces_current_score(
    given, warehouse_over, deliver
):
    warehouse = warehouse_over(given(vehicles=[vehicle(1, 8)], trips=[trip(1)]))
    for intake_id, score, expected_mean in [(5, 1, 1.0), (2, 4, 4.0), (3, 2, 4.0)]:
        deliver(
            ratings.driver_rating_stream,
            warehouse,
            "rating_intake",
            [sent_score(intake_id, 1, score)],
        )
        assert values(ratings.live_driver_ratings(warehouse)) == [
            (8, 1, 1, expected_mean)
        ]


def test_late_trip_updates_its_hour_and_next_hour_lag(given, warehouse_over, deliver):
    warehouse = warehouse_over(given(vehicles=[vehicle(1, 8), vehicle(2, 8)]))
    on_time_trips = [
        trip(1, "2026-02-01 23:05"),
        trip(2, "2026-02-02 00:05"),
        trip(3, "2026-04-01 10:00"),
    ]
    late_trips = [
        trip(4, "2026-02-01 23:30", vehicle_id=2),
        trip(5, "2026-02-01 23:40", vehicle_id=404),
    ]
    for batch in (on_time_trips, late_trips):
        deliver(trips.demand_features_stream, warehouse, "trips", batch)
    features = collect_by_key(
        trips.live_demand_features(warehouse),
        "hour",
        "trips",
        "unique_drivers",
        "prev_hour_trips",
    )
    assert features == {23: (2, 1, 0), 0: (1, 1, 3), 10: (1, 1, 0)}


def test_new_customer_is_visible_from_next_batch(given, warehouse_over, deliver):
    warehouse = warehouse_over(given(vehicles=[vehicle(1, 1)]))
    deliver(trips.validate_trip_stream, warehouse, "trip_intake", [sent_trip(1)])
    warehouse.run("signup").append(
        "customers", given(customers=[customer(1)])["customers"]
    )
    deliver(trips.validate_trip_stream, warehouse, "trip_intake", [sent_trip(2)])
    assert collect_by_key(
        trips.validated_trips(warehouse), "intake_id", "failed_rules"
    ) == {1: "reference", 2: ""}


def test_customer_added_before_restart_does_not_drop_or_duplicate_trip(
    given, warehouse_over, deliver
):
    warehouse = warehouse_over(given(vehicles=[vehicle(1, 1)]))
    with crash_after_writes(1), pytest.raises(
        StreamingQueryException, match=Stopped.__name__
    ):
        deliver(trips.validate_trip_stream, warehouse, "trip_intake", [sent_trip(1)])
    warehouse.run("signup").append(
        "customers", given(customers=[customer(1)])["customers"]
    )
    deliver(trips.validate_trip_stream, warehouse, "trip_intake", [])
    assert values(trips.validated_trips(warehouse), "intake_id") == [(1,)]


def test_alert_threshold_stays_fixed_when_trips_change(given, warehouse_over, deliver):
    warehouse = warehouse_over(
        given(trips=[trip(1, distance_km=20), trip(2, distance_km=40)])
    )
    deliver(
        changes.speed_alert_stream,
        warehouse,
        "trip_changes",
        [change(1, trip(3, distance_km=50))],
    )
    warehouse.run("import").append(
        "trips", given(trips=[trip(4, distance_km=500)])["trips"]
    )
    deliver(
        changes.speed_alert_stream,
        warehouse,
        "trip_changes",
        [change(2, trip(3, distance_km=51))],
    )
    assert values(warehouse[changes.SPEED_ALERTS]) == [(2, 3, 51.0, 50.0)]


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_batches_and_resumes_after_crashes(
    given, warehouse_over, tmp_path, files
):
    trips_df = given(trips=[trip(key) for key in range(60)])["trips"]
    trips_df.repartition(files).write.parquet(str(tmp_path / "trips.parquet"))
    warehouse = warehouse_over()
    result_df = run_with_crashes(
        lambda: STREAMS["daily_revenue_stream"].backfill(str(tmp_path), warehouse)
    )
    assert values(result_df, "total_trips") == [(60,)]
    assert len(warehouse.writes(trips.LIVE_DAILY_REVENUE)) == 3


def test_compacting_running_totals_does_not_double_count_batches(
    given, warehouse_over, monkeypatch
):
    monkeypatch.setattr(warehouses, "FOLD_AFTER", 2)
    tables = given(
        vehicles=[vehicle(1, 8)],
        trips=[trip(key) for key in range(4)],
        rating_intake=[sent_score(key, key, key + 1) for key in range(4)],
    )
    warehouse = warehouse_over(tables)
    result_df = run_with_crashes(
        lambda: STREAMS["driver_rating_stream"].backfill(
            tables.path, warehouse, batches=4
        )
    )
    assert values(result_df) == [(8, 4, 4, 2.5)]
    assert [write.folds for write in warehouse.writes(ratings.RATING_TOTALS)] == [
        0,
        1,
        0,
        0,
    ]

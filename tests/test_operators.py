"""Operator tests with hand-calculated results, covering edge cases where the definitions are easy to misinterpret."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from hailyard.operators import (
    audit,
    churn,
    customers,
    demand,
    drivers,
    fleet,
    ids,
    quality,
    revenue,
    speeds,
)
from tests.compare import collect_by_key, values
from tests.tables import NOON, customer, driver, rating, trip, vehicle

FEBRUARY = date(2026, 2, 1), date(2026, 2, 28)


def test_daily_revenue_counts_cancelled_trips_but_averages_only_fares(given):
    tables = given(
        trips=[
            trip(1, final_fare=10),
            trip(2, final_fare=20),
            trip(3, status="cancelled", final_fare=None),
            trip(4, status="in_progress"),
            trip(5, NOON + timedelta(days=1), status="cancelled", final_fare=None),
        ]
    )
    assert values(revenue.daily_revenue(tables["trips"]).drop("day")) == [
        (3, "30.00", 15.0, 1),
        (1, None, None, 1),
    ]


def test_revenue_report_includes_entire_end_date(given):
    start_times = [
        "2026-01-31 23:59:59",
        "2026-02-01",
        "2026-02-28 23:59:59.999999",
        "2026-03-01",
    ]
    tables = given(
        trips=[trip(trip_id, start) for trip_id, start in enumerate(start_times)]
    )
    report_df = revenue.revenue_report(tables["trips"], *FEBRUARY)
    assert collect_by_key(report_df, "day", "completed_trips") == dict.fromkeys(
        FEBRUARY, 1
    )


def test_leaderboard_and_top_drivers_differ_on_inactive_and_unrated_drivers(given):
    tables = given(
        drivers=[driver(1, status="inactive"), driver(2), driver(3), driver(4)],
        vehicles=[
            vehicle(1, 1),
            vehicle(2, 2),
            vehicle(3, 3),
            vehicle(4, 3),
            vehicle(5, 4),
        ],
        trips=[
            trip(key, vehicle_id=key, final_fare=fare)
            for key, fare in {1: 50, 2: 20, 3: 10, 4: 10}.items()
        ],
        ratings=[rating(1, 3, 4), rating(2, 4, 5)],
    )
    columns = "driver_id", "revenue", "avg_rating"
    assert values(drivers.driver_leaderboard(tables), *columns) == [
        (2, "20.00", None),
        (3, "20.00", "4.50"),
    ]
    assert values(drivers.top_drivers(tables, *FEBRUARY, 2), *columns) == [
        (1, "50.00", "0.00"),
        (2, "20.00", "0.00"),
    ]


@pytest.fixture
def driving(given):
    """Return a factory that builds single-driver tables from a mapping of start time to trip count."""

    def build_tables(trips_per_start):
        trip_ids = count()
        trips = [
            trip(next(trip_ids), start)
            for start, num_trips in trips_per_start.items()
            for _ in range(num_trips)
        ]
        return given(drivers=[driver(1)], vehicles=[vehicle(1, 1)], trips=trips)

    return build_tables


def test_churn_risk_excludes_drop_of_exactly_five_percent(driving):
    monthly_df = churn.driver_monthly_trips(
        driving({"2025-11-03": 100, "2025-12-03": 95, "2026-01-03": 90})
    )
    assert values(churn.churn_risk(monthly_df), "month", "change_pct") == [
        ("2026-01", "-5.26")
    ]


def test_churn_definitions_handle_empty_month_differently(driving):
    tables = driving({"2026-01-03": 100, "2026-03-03": 50})
    monthly_df = churn.driver_monthly_trips(tables)
    assert values(churn.churn_risk(monthly_df)) == []
    assert values(churn.churn_risk_observed(monthly_df), "month", "change_pct") == [
        ("2026-03", -50.0)
    ]
    assert values(
        churn.driver_dropouts(tables), "month", "stopped", "revenue_lost"
    ) == [("2026-02", True, "1000.00")]


def test_calendar_and_observed_lags_differ_after_empty_hour(driving):
    tables = driving(
        {"2026-02-01 23:10": 3, "2026-02-02 00:10": 2, "2026-02-02 02:10": 4}
    )
    assert values(demand.demand_features(tables), "hour", "prev_hour_trips") == [
        (23, 0),
        (0, 3),
        (2, 0),
    ]
    observed_df = demand.demand_features_observed(demand.hourly_demand(tables))
    assert values(observed_df, "hour", "prev_hour_trips") == [(0, 3), (2, 2)]


@pytest.mark.parametrize(
    "spends, by_rank, quartiles",
    [
        ([10], [], [4]),
        ([10, 20, 30], [], [4, 3, 1]),
        ([10, 20, 30, 40, 50], [4], [4, 4, 3, 2, 1]),
        ([10, 10, 10, 10, None], [0], [4, 4, 4, 4, None]),
    ],
)
def test_top_quartile_by_rank_and_by_value(given, spends, by_rank, quartiles):
    tables = given(
        customers=[customer(key) for key in range(len(spends))],
        trips=[
            trip(key, customer_id=key, final_fare=spend)
            for key, spend in enumerate(spends)
        ],
    )
    assert [
        row.customer_id for row in customers.vip_customers(tables).collect()
    ] == by_rank
    quartiles_df = customers.spend_quartiles(customers.customer_spend(tables))
    assert collect_by_key(quartiles_df, "customer_id", "quartile") == dict(
        enumerate(quartiles)
    )


@pytest.mark.parametrize("fraction, listed", [(0, 0), ("0.25", 2), (0.5, 4), (1, 8)])
def test_customers_with_null_spend_rank_last_but_can_qualify_as_vip(
    given, fraction, listed
):
    spends = {7: 5, 3: -2, **dict.fromkeys([0, 1, 2, 4, 5, 6])}
    trips = [
        trip(key, customer_id=key, final_fare=spend) for key, spend in spends.items()
    ]
    ranked_df = customers.vip_customers(
        given(customers=map(customer, spends), trips=trips), fraction
    )
    assert (
        values(ranked_df, "spend_rank", "customer_id")
        == list(enumerate(spends, 1))[:listed]
    )


def test_quartile_edges_are_interpolated(spark):
    spend_df = spark.sql(
        "SELECT explode(array(10.00, 20.01, 40.00, 80.00, NULL)) AS total_spend"
    )
    assert customers.quartile_edges(spend_df) == [
        Decimal("17.5075"),
        Decimal("30.005"),
        Decimal("50"),
    ]


@pytest.fixture
def measured(given):
    """Return a factory that builds a `trip_speeds` DataFrame from speeds in km/h."""
    return lambda *kmh: speeds.trip_speeds(
        given(trips=[trip(n, distance_km=km) for n, km in enumerate(kmh)])["trips"]
    )


def test_trip_speeds_excludes_trips_under_one_minute(given):
    tables = given(
        trips=[trip(1, seconds=59, distance_km=1), trip(2, seconds=119, distance_km=1)]
    )
    assert values(speeds.trip_speeds(tables["trips"])) == [(2, "1.00", 1, 60.0)]


def test_population_and_sample_stddev_can_disagree_on_outlier(measured):
    speeds_df = measured(20, 30, 30, 30, 40, 70)
    assert values(speeds.speed_outliers(speeds_df), "speed_kmh") == [(70.0,)]
    assert speeds.flag_speeds(speeds_df).filter("is_outlier").isEmpty()


@pytest.mark.parametrize(
    "kmh", [(30, 30, 30, 30, 70), ("0.1",) * 4 + ("0.7",), ("33.33",) * 7, (50,)]
)
def test_speed_equal_to_threshold_is_not_an_outlier(measured, kmh):
    assert speeds.speed_outliers(measured(*kmh)).isEmpty()


def test_histogram_bins_include_lower_edge_and_last_bin_includes_max(measured):
    assert collect_by_key(
        speeds.speed_histogram(measured(0, 5, 10), bins=2), "bin", "trips"
    ) == {1: 1, 2: 2}
    assert collect_by_key(
        speeds.speed_histogram(measured("0.1", "0.3", "0.4"), bins=3), "bin", "trips"
    ) == {1: 1, 2: 0, 3: 2}
    assert values(speeds.speed_histogram(measured(7, 7))) == [(1, 7.0, 7.0, 2)]


def test_fleet_need_handles_adjacent_trips_and_hour_boundaries(given):
    intervals = [("08:10", 20), ("08:30", 30), ("08:45", 195), ("14:00", 5)]
    tables = given(
        trips=[
            trip(key, f"2026-02-02 {start}", 60 * minutes)
            for key, (start, minutes) in enumerate(intervals)
        ]
    )
    actual = collect_by_key(
        fleet.fleet_need(tables["trips"]),
        "hour",
        "started_trips",
        "active_trips",
        "peak_concurrent",
    )
    assert actual == {
        8: (3, 3, 2),
        9: (0, 1, 1),
        10: (0, 1, 1),
        11: (0, 1, 1),
        14: (1, 1, 1),
    }


def test_busy_time_does_not_double_count_overlapping_trips(given):
    intervals = [("08:00", 60), ("08:10", 10), ("08:50", 40), ("09:30", 30)]
    trips = [
        trip(key, f"2026-02-02 {start}", 60 * minutes)
        for key, (start, minutes) in enumerate(intervals)
    ]
    performance_df = fleet.vehicle_performance(
        given(vehicles=[vehicle(1, 1), vehicle(2, 1)], trips=trips)
    )
    actual = collect_by_key(
        performance_df,
        "vehicle_id",
        "busy_seconds",
        "overlapping_trips",
        "revenue_per_hour",
    )
    assert actual == {1: (7200, 2, 20.0), 2: (0, 0, None)}


def test_audit_logs_only_changes_between_non_null_fares(given):
    final_fares = {
        1: (10, 11),
        2: (10, 10),
        3: (None, 10),
        4: (10, None),
        5: (None, 10),
    }
    before = given(
        trips=[trip(key, final_fare=old) for key, (old, _) in final_fares.items()]
    )
    after = given(
        trips=[
            trip(key, final_fare=new, base_fare=6 if key == 5 else 5)
            for key, (_, new) in final_fares.items()
        ]
    )
    audit_df = audit.audit_fare_changes(before["trips"], after["trips"])
    actual = collect_by_key(
        audit_df,
        "trip_id",
        "old_base_fare",
        "new_base_fare",
        "old_final_fare",
        "new_final_fare",
    )
    assert actual == {
        1: ("5.00", "5.00", "10.00", "11.00"),
        5: ("5.00", "6.00", None, "10.00"),
    }


@pytest.mark.parametrize(
    "highest, sequence, expected",
    [
        (40, [-2, 0, 5], [41, 42, 43]),
        (0, [1, 200], [1, 2]),
        (None, [7, 8], [1, 2]),
        (40, [-(2**63), 0, 2**63 - 1], [41, 42, 43]),
        (2**63 - 4, [1, 2, 9], [2**63 - 3, 2**63 - 2, 2**63 - 1]),
    ],
)
def test_new_ids_are_consecutive_after_max_id_for_sparse_sequence(
    spark, highest, sequence, expected
):
    existing_df = spark.range(1).select(F.lit(highest).cast("long").alias("key"))
    new_df = spark.createDataFrame([(number,) for number in sequence], "number long")
    assert collect_by_key(
        ids.assign_ids(new_df, existing_df, "key", ["number"]), "number", "key"
    ) == dict(zip(sequence, expected))


@pytest.mark.parametrize("tasks", [1, 7])
def test_consecutive_ids_are_independent_of_partitioning(spark, tasks):
    df = spark.range(500).withColumn("arrival", F.col("id") % 3).repartition(tasks)
    numbered_df = ids.assign_ids(
        df, spark.range(10).toDF("key"), "key", ["arrival", "id"]
    )
    assert collect_by_key(numbered_df, "key", "id") == dict(
        enumerate(sorted(range(500), key=lambda n: (n % 3, n)), 10)
    )


def test_scorecard_detects_duplicate_keys_and_treats_stored_text_literally(given):
    tables = given(
        drivers=[
            driver(1, first_name="DEFAULT"),
            driver(1, email="x@mail.example", phone=None),
        ],
        vehicles=[vehicle(1, 9, model_year=1900)],
    )
    violations_df = quality.quality_scorecard(tables).filter("violations > 0")
    assert sorted(values(violations_df)) == [
        ("drivers", "required", "phone", 1, 2),
        ("drivers", "unique", "driver_id", 2, 2),
        ("vehicles", "reference", "driver_id", 1, 1),
        ("vehicles", "type", "model_year", 1, 1),
    ]


def test_scorecard_counts_row_once_when_parent_is_duplicated(given):
    tables = given(
        drivers=[driver(1), driver(1)], vehicles=[vehicle(1, 1, vehicle_type="tram")]
    )
    violations_df = quality.quality_scorecard(tables).filter(
        "table_name = 'vehicles' AND violations > 0"
    )
    assert values(violations_df) == [("vehicles", "enum", "vehicle_type", 1, 1)]

"""Test queries on small inputs against hand-calculated results. All invalid values are synthetic test data."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from hailyard.queries.index import QUERIES
from tests.compare import collect_by_key, values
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

FLEET = {"drivers": [driver(1), driver(2)], "vehicles": [vehicle(1, 1), vehicle(2, 2)]}


@pytest.fixture
def ask(spark, given):
    return lambda name, **tables: QUERIES[name](spark, given(**tables).path)


def rows(df, *columns):
    return sorted(values(df, *columns), key=repr)


def audit_row(audit_id, trip_id, old, new, **overrides):
    fares = {
        "old_base_fare": 5,
        "new_base_fare": 5,
        "old_final_fare": old,
        "new_final_fare": new,
    }
    return {"audit_id": audit_id, "trip_id": trip_id, **fares, **overrides}


def make_monthly_trips(vehicle_id, **trips_per_month):
    """Build trips for one vehicle, given a trip count per month (`jan` to `apr` of 2026)."""
    dates_by_month = {
        "jan": "2026-01-10",
        "feb": "2026-02-10",
        "mar": "2026-03-10",
        "apr": "2026-04-10",
    }
    start_dates = [
        dates_by_month[month]
        for month, num_trips in trips_per_month.items()
        for _ in range(num_trips)
    ]
    return [
        trip(1000 * vehicle_id + key, start, vehicle_id=vehicle_id)
        for key, start in enumerate(start_dates)
    ]


def make_spending_tables(*fares):
    keys = range(1, len(fares) + 1)
    trips = [
        trip(key, customer_id=key, final_fare=fare) for key, fare in zip(keys, fares)
    ]
    return {"customers": [customer(key) for key in keys], "trips": trips}


def test_default_keyword_counts_as_missing_only_without_column_default(ask):
    result_df = ask(
        "check_required",
        trip_intake=[
            sent_trip(
                1, base_fare="DEFAULT", status="DEFAULT", end_ts=None, vehicle_id=None
            )
        ]
        * 2,
        person_intake=[
            sent_person(2, license=None, first_name=""),
            sent_person(3, "customer", license=None),
        ],
        rating_intake=[sent_score(4, 1, None)],
        vehicle_intake=[sent_vehicle(5, make="default")],
    )
    assert rows(result_df, "row_id", "column_name") == [
        (1, "base_fare"),
        (1, "vehicle_id"),
        (2, "license"),
        (4, "score"),
    ]


def test_domain_checks_on_boundary_values(ask):
    result_df = ask(
        "check_domains",
        trip_intake=[
            sent_trip(
                1,
                base_fare="999999.994",
                final_fare="999999.995",
                status="Completed",
                end_ts="DEFAULT",
            ),
            sent_trip(2, start_ts="2026-02-30 12:00:00", distance_km=None),
        ],
        person_intake=[
            sent_person(3, first_name="😀" * 50, last_name="x" * 51),
            sent_person(4, "customer", status="?"),
        ],
        vehicle_intake=[
            sent_vehicle(5, model_year="1900"),
            sent_vehicle(6, model_year="0000"),
        ],
    )
    assert rows(result_df, "row_id", "column_name", "rule") == [
        *[(1, "final_fare", "type"), (1, "status", "enum"), (2, "start_ts", "type")],
        *[(3, "last_name", "length"), (5, "model_year", "type")],
    ]


def test_unique_check_reports_all_duplicates_within_each_entity_type(ask):
    result_df = ask(
        "check_unique",
        drivers=[driver(1, email="jose@mail.example")],
        customers=[customer(2, email="jose@mail.example")],
        person_intake=[
            sent_person(3, email="JOSÉ@mail.example "),
            *[sent_person(4, email=" jose@mail.example")] * 2,
        ],
        vehicle_intake=[
            sent_vehicle(5, plate="DEFAULT"),
            sent_vehicle(6, plate="DEFAULT"),
        ],
        ratings=[rating(7, 1, 5)],
        rating_intake=[sent_score(8, 1, 9), sent_score(9, 1, 4)],
    )
    assert collect_by_key(result_df, "row_id", "clash_size") == {
        1: 2,
        3: 2,
        7: 3,
        8: 3,
        9: 3,
    }


def test_email_score_trip_time_and_reference_checks(ask):
    emails = ["a@bc.de", "a b@@c.de", "a@b.de", "@bc.de", "a@bc.d", ""]
    result_df = ask(
        "check_emails",
        customers=[customer(key, email=email) for key, email in enumerate(emails)],
    )
    assert rows(result_df, "row_id") == [(2,), (3,), (4,), (5,)]

    intake_rows = [
        sent_score(key, 1, score) for key, score in enumerate([0, 1, 5, 6, None])
    ]
    assert collect_by_key(
        ask("check_scores", rating_intake=intake_rows * 2), "row_id", "score"
    ) == {0: 0, 3: 6}

    result_df = ask(
        "check_trip_times",
        trips=[trip(1, seconds=0), trip(2, seconds=1), trip(3, seconds=None)],
        trip_intake=[
            sent_trip(4, trip(0, seconds=-61)),
            sent_trip(5, end_ts="yesterday"),
        ],
        trip_changes=[change(6, trip(1, seconds=-5))],
    )
    assert collect_by_key(result_df, "row_id", "seconds_early") == {1: 0, 4: 61, 6: 5}

    result_df = ask(
        "check_references",
        **FLEET,
        trips=[trip(1, vehicle_id=7)],
        ratings=[rating(2, 1, 5, customer_id=8)],
    )
    expected = [(1, "customer_id", 1), (1, "vehicle_id", 7), (2, "customer_id", 8)]
    assert rows(result_df, "row_id", "column_name", "missing_id") == expected


def test_conform_trips_rounds_fills_defaults_and_counts_failures(ask):
    intake_rows = [
        sent_trip(
            1,
            base_fare="012.345",
            final_fare="-0.005",
            distance_km="DEFAULT",
            status="DEFAULT",
        ),
        sent_trip(
            2,
            base_fare="1.2e1",
            final_fare=" 3",
            distance_km=None,
            status="?",
            end_ts="2026-02-02T13:00:00",
        ),
    ]
    columns = "base_fare", "final_fare", "distance_km", "status", "failed_values"
    assert collect_by_key(
        ask("conform_trips", trip_intake=intake_rows * 2), "intake_id", *columns
    ) == {
        1: ("12.35", "-0.01", "0.00", "in_progress", 0),
        2: (None, None, None, "?", 3),
    }


def test_audit_summary_groups_by_utc_day_and_case_sensitive_user(ask):
    change_metadata = {
        "changed_ts": datetime(2026, 2, 3, 0, 30, tzinfo=UTC),
        "changed_by": "ana",
    }
    audit_rows = [
        audit_row(1, 1, 10, 13, **change_metadata),
        audit_row(2, 1, 13, 12, new_base_fare=6, **change_metadata),
        audit_row(3, 2, None, 9, **change_metadata),
        audit_row(4, 2, 9, 9, changed_by="Ana"),
    ]
    assert rows(ask("audit_summary", fare_audit=audit_rows)) == [
        (None, "Ana", 1, 1, 0, 0, 0, "0.00"),
        (date(2026, 2, 3), "ana", 3, 2, 1, 1, 1, "2.00"),
    ]


def test_audit_reconciliation_detects_unlogged_changes(ask):
    audit_rows = [
        audit_row(1, 1, 7, 8),
        audit_row(3, 1, 9, 10),
        audit_row(2, 1, 8, None),
        audit_row(4, 2, None, 11),
        audit_row(5, 3, 1, 2),
    ]
    assert rows(
        ask("audit_reconciliation", fare_audit=audit_rows, trips=[trip(1), trip(2)])
    ) == [
        (1, 3, 1, "7.00", "10.00", "matches"),
        (2, 1, 0, None, "11.00", "differs"),
        (3, 1, 0, "1.00", "2.00", "trip_missing"),
    ]


def test_revenue_as_of_reverts_only_changes_at_or_after_close(ask):
    close_ts = datetime(2026, 3, 1, tzinfo=UTC)
    one_second = timedelta(seconds=1)
    audit_rows = [
        *(
            audit_row(
                key, 1, 6 + key, 7 + key, changed_ts=close_ts + (key - 2) * one_second
            )
            for key in (1, 2, 3)
        ),
        audit_row(4, 2, None, 10, changed_ts=close_ts),
        audit_row(5, 3, 1, 10),
    ]
    result_df = ask(
        "revenue_as_of",
        fare_audit=audit_rows,
        trips=[trip(1), trip(2), trip(3), trip(4, status="cancelled")],
    )
    assert values(result_df) == [(NOON.date(), 3, "18.00", "30.00", "12.00", 2)]


def test_trace_audit_trips_resolves_rekey_chains_using_earliest_request(ask):
    id_mappings = [(1, 2), (2, 3), (1, 9), (4, 5), (5, 4)]
    requests = [
        request(key, "rekey", trip_id=old, new_trip_id=new)
        for key, (old, new) in enumerate(id_mappings)
    ]
    result_df = ask(
        "trace_audit_trips",
        key_requests=requests,
        fare_audit=[audit_row(key, key, 1, 2) for key in (1, 3, 4)],
    )
    assert rows(result_df) == [
        (1, 1, 3, 2, False),
        (3, 3, 3, 0, False),
        (4, 4, None, None, True),
    ]


def test_tied_customers_share_rfm_quartiles(ask):
    tables = make_spending_tables(40, 10, 10, None)
    tables["trips"].append(
        trip(5, NOON + timedelta(days=3), customer_id=4, final_fare=5)
    )
    assert rows(ask("customer_rfm", **tables)) == [
        (1, 3, 1, "40.00", 2, 2, 1),
        (2, 3, 1, "10.00", 2, 2, 2),
        (3, 3, 1, "10.00", 2, 2, 2),
        (4, 0, 2, "5.00", 1, 1, 4),
    ]


def test_customer_history_counts_all_trips_but_only_completed_spend(ask):
    trips = [
        trip(3),
        trip(2, status="cancelled"),
        trip(1, NOON + timedelta(seconds=90), final_fare=5),
    ]
    result_df = ask("customer_history", trips=trips).drop("customer_id", "start_ts")
    assert rows(result_df) == [
        (1, 3, 90, "15.00"),
        (2, 1, None, "0.00"),
        (3, 2, 0, "10.00"),
    ]


def test_tied_spends_can_leave_a_quartile_empty(ask):
    # The quartile edges are 10, 10 and 17.50.
    assert rows(
        ask("quartile_summary", **make_spending_tables(10, 10, 10, 10, 20, 50, None))
    ) == [
        (1, 2, "33.3", 35, "20.00", "50.00"),
        (2, 0, "0.0", None, None, None),
        (3, 0, "0.0", None, None, None),
        (4, 4, "66.7", 10, "10.00", "10.00"),
    ]


def test_at_risk_driver_has_full_history_and_empty_month_counts_as_dropout(ask):
    trips = make_monthly_trips(1, jan=2, mar=1, apr=3) + make_monthly_trips(
        2, mar=20, apr=19
    )
    assert rows(ask("at_risk_history", **FLEET, trips=trips).drop("driver_id")) == [
        ("Ana d1", "2026-01", 2, False, True),
        ("Ana d1", "2026-03", 1, True, True),
        ("Ana d1", "2026-04", 3, False, True),
    ]
    assert values(ask("driver_dropouts", **FLEET, trips=trips)) == [
        (1, "2026-02", "active", 0, 2, True, "20.00")
    ]


def test_metric_definitions_disagree_on_sparse_data(ask):
    # March drops only relative to January, the top 25% of three customers is empty, and no two hours are consecutive.
    trips = [
        {**row, "customer_id": key, "final_fare": key}
        for key, row in enumerate(make_monthly_trips(1, jan=2, mar=1), 1)
    ]
    result_df = ask(
        "compare_definitions", **FLEET, customers=map(customer, (1, 2, 3)), trips=trips
    )
    assert rows(result_df) == [
        ("churn", 0, 0, 1),
        ("demand", 0, 2, 1),
        ("speed", 0, 0, 0),
        ("vip", 0, 0, 1),
    ]


def test_speed_density_matches_gaussian_kde_for_two_speeds(ask):
    result_df = ask(
        "speed_density", trips=[trip(1, distance_km=20), trip(2, distance_km=40)]
    )
    curve = collect_by_key(result_df, "point", "speed_kmh", "density")
    bandwidth = math.sqrt(200) * 2**-0.2
    endpoint_density = (
        (1 + math.exp(-((20 / bandwidth) ** 2) / 2))
        / 2
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    assert len(curve) == 200 and (*curve[1], *curve[200]) == pytest.approx(
        (20, endpoint_density, 40, endpoint_density)
    )


def test_outlier_appears_in_driver_review_and_is_excluded_from_clean_series(ask):
    trips = [
        *(trip(key) for key in range(8)),
        trip(8, distance_km=300),
        trip(9, NOON + timedelta(hours=3)),
    ]
    result_df = ask("driver_outlier_review", **FLEET, trips=trips)
    assert values(result_df) == [(1, "Ana d1", 10, 1, 0.1, 300, "300.00", "10.00")]
    assert rows(ask("clean_demand_series", trips=trips).drop("day", "day_of_week")) == [
        (12, 8, 1, None, 0),
        (13, 0, 0, 8, 0),
        (14, 0, 0, 0, 1),
        (15, 1, 0, 0, None),
    ]


def test_campaign_lift_uses_weekly_average_of_four_week_baseline(ask):
    days = ["02-08", "02-09", "03-08", "03-09", "03-15", "03-16"]
    trips = [
        *(trip(key, f"2026-{day} 23:59") for key, day in enumerate(days)),
        trip(9, "2026-03-10 00:00"),
    ]
    actual = {row[0]: row[1:] for row in values(ask("campaign_lift", trips=trips))}
    assert actual == dict.fromkeys(range(24), (0, 0, 0, None)) | {
        0: (1, 0, 0, None),
        23: (2, 2, 0.5, 300),
    }


def test_pickups_and_dropoffs_count_in_their_own_hour_and_grid_cell(ask):
    trips = [
        trip(1),
        trip(2, seconds=60, origin_lon="-99.1300001"),
        trip(3, seconds=None, origin_lat=0, origin_lon=0),
    ]
    assert rows(ask("zone_demand", trips=trips)) == [
        (12, 1943, -9913, 1, 0, 1, 2),
        (12, 1943, -9914, 1, 0, 1, 1),
        (12, 1945, -9915, 0, 1, -1, 3),
        (13, 1945, -9915, 0, 1, -1, 1),
    ]


def test_rating_trend_owner_mismatch_and_vehicle_type_report(ask):
    ratings = [
        rating(1, 1, 5),
        rating(2, 2, 4, customer_id=7),
        rating(3, 9, 3, rated_ts="2026-03-01"),
        rating(4, 3, 9, driver_id=2),
    ]
    trips = [trip(1), trip(2, vehicle_id=2), trip(3), trip(4, status="cancelled")]
    tables = {**FLEET, "ratings": ratings, "trips": trips}
    assert rows(ask("driver_rating_trend", **tables)) == [
        (1, "2026-02", 2, 4.5, 2, 4.5),
        (1, "2026-03", 1, 3, 3, 4),
    ]
    assert collect_by_key(
        ask("rating_owner_mismatch", **tables), "rating_id", "mismatch"
    ) == {2: "both", 4: "driver"}
    assert values(ask("vehicle_type_report", **tables)) == [
        ("sedan", "2026-02", 3, 1, 2, "90.00", "30.00", 6)
    ]


def test_dynamic_fares_by_band(ask):
    # Fare before the band multiplier: 5.00 + 1.50 * 30 km + 0.20 * 60 minutes = 62.00.
    trips = [
        trip(1, "2026-02-02 09:59"),
        trip(2, "2026-02-02 10:00", final_fare=62),
        trip(3, "2026-02-07 23:00"),
    ]
    assert rows(ask("dynamic_pricing_impact", trips=trips).drop("month", "trips")) == [
        ("low", True, "10.00", "49.60", "39.60", 1),
        ("normal", False, "62.00", "62.00", "0.00", 0),
        ("peak", False, "10.00", "93.00", "83.00", 1),
    ]

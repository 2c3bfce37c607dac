"""Tests that compare the models with exact solutions and simple holdout baselines, and check for data leakage."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations, starmap
from math import floor
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hailyard.models import lstm
from hailyard.models.demand_sequence import demand_sequence_model
from hailyard.models.driver_churn import driver_churn_model
from hailyard.models.holdout import HOLDOUT_HOURS
from hailyard.models.regression import demand_regression
from hailyard.models.repositioning import (
    CELLS_PER_DEGREE,
    solve_min_cost_flow,
    driver_repositioning,
)
from hailyard.models.zone_forecast import zone_demand_forecast
from hailyard.models.zones import pickup_zones
from hailyard.queries.defaults import DISPATCH_TIME
from hailyard.queries.people import DRIVER_MONTHLY_TRIPS_SQL
from hailyard.sources.tables import TableFolder
from tests.compare import assert_same_rows, collect_by_key, connect
from tests.tables import NOON, driver, trip, vehicle


@pytest.fixture
def sample(spark, data_dir):
    return TableFolder(spark, f"{data_dir}/sf0.1")


def mean_squared_error(predicted, actual):
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def load_completed_trips(tables):
    columns = "date_trunc('hour', start_ts) AS hour, origin_lat::DOUBLE AS lat, origin_lon::DOUBLE AS lon"
    cell_cols = "floor(origin_lat * 20)::INT AS cell_lat, floor(origin_lon * 20)::INT AS cell_lon"
    return (
        connect(tables.path)
        .sql(
            f"SELECT trip_id, {columns}, {cell_cols} FROM trips WHERE status = 'completed'"
        )
        .df()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_regression_matches_least_squares_on_full_design_matrix(request, tables):
    tables = request.getfixturevalue(tables)
    counts = (
        load_completed_trips(tables).groupby("hour").size().asfreq("h", fill_value=0)
    )
    hours = counts.index[1:]
    targets = counts.to_numpy()[1:]
    design_matrix = np.column_stack(
        [counts.to_numpy()[:-1], np.eye(24)[hours.hour], np.eye(7)[hours.dayofweek]]
    )
    weights = np.linalg.lstsq(
        design_matrix[:-HOLDOUT_HOURS], targets[:-HOLDOUT_HOURS], rcond=None
    )[0]

    predictions = demand_regression(tables["trips"]).orderBy("day", "hour").toPandas()
    assert predictions.trips.tolist() == targets[-HOLDOUT_HOURS:].tolist()
    assert predictions.predicted_trips.tolist() == pytest.approx(
        design_matrix[-HOLDOUT_HOURS:] @ weights, abs=1e-6
    )


@pytest.mark.parametrize(
    "forecast, hours, rows",
    [
        (demand_regression, 672, 0),
        (demand_regression, 673, HOLDOUT_HOURS),
        (zone_demand_forecast, 671, 0),
        (zone_demand_forecast, 672, HOLDOUT_HOURS),
    ],
)
def test_forecasts_require_two_weeks_of_training_data(given, forecast, hours, rows):
    tables = given(trips=[trip(1), trip(2, NOON + timedelta(hours=hours - 1))])
    assert forecast(tables["trips"]).dropna().count() == rows


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    weights = lstm.initial_weights(3)
    sequences = rng.normal(size=(5, 6, 3))
    targets = rng.normal(size=5)
    gradient = lstm.gradient(weights, sequences, targets)
    for direction in rng.normal(size=(5, len(weights))):
        loss_plus, loss_minus = (
            mean_squared_error(
                lstm.predict(weights + eps * direction, sequences), targets
            )
            for eps in (1e-6, -1e-6)
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            gradient @ direction, rel=1e-5
        )


def test_lstm_trains_on_each_example_once_per_epoch(monkeypatch):
    example_counts = Counter()
    monkeypatch.setattr(
        lstm,
        "gradient",
        lambda weights, sequences, targets: example_counts.update(targets)
        or 0 * weights,
    )
    lstm.train(
        lstm.initial_weights(1),
        np.zeros((150, 2, 1)),
        np.arange(150),
        epochs=3,
        rate=0.1,
        seed=[0],
    )
    assert example_counts == dict.fromkeys(range(150), 3)


def test_sequence_model_outperforms_previous_hour_and_regression_baselines(sample):
    predictions = demand_sequence_model(sample).toPandas()
    baseline = demand_regression(sample["trips"]).toPandas()
    mse = mean_squared_error(predictions.predicted_trips, predictions.trips)
    assert len(predictions) == HOLDOUT_HOURS
    assert mse < 0.5 * mean_squared_error(
        predictions.prev_hour_trips, predictions.trips
    )
    assert mse < mean_squared_error(baseline.predicted_trips, baseline.trips)


@pytest.mark.parametrize(
    "forecast",
    [demand_sequence_model, lambda tables: zone_demand_forecast(tables["trips"])],
)
def test_forecast_has_no_leakage_from_target_hour_or_later(given, odd, forecast):
    surge_at = datetime(2026, 4, 12, 9)
    surge = given(
        trips=[
            trip(10_000 + n, surge_at, origin_lat="0.01", origin_lon="0.01")
            for n in range(50)
        ]
    )
    tables_with_surge = {
        "trips": odd["trips"].union(surge["trips"]),
        "vehicles": odd["vehicles"],
    }
    baseline, perturbed = (
        forecast(tables).toPandas() for tables in (odd, tables_with_surge)
    )
    merged = baseline.merge(
        perturbed, on=[name for name in baseline.columns if not name.endswith("trips")]
    )
    is_changed = ~np.isclose(
        merged.predicted_trips_x, merged.predicted_trips_y, atol=1e-6
    )
    hours = pd.to_datetime(merged.day) + pd.to_timedelta(merged.hour, unit="h")
    assert len(merged) == len(baseline) and (baseline.predicted_trips >= 0).all()
    assert is_changed.any() and hours[is_changed].min() > surge_at


def test_zone_forecast_outperforms_per_cell_hour_of_week_mean(sample):
    cell_cols = ["cell_lat", "cell_lon"]
    pickups = load_completed_trips(sample).query("lat != 0 or lon != 0")
    counts = (
        pickups.groupby(["hour", *cell_cols])
        .size()
        .unstack(cell_cols, fill_value=0)
        .asfreq("h", fill_value=0)
    )
    counts = counts.loc[:, counts.iloc[:-HOLDOUT_HOURS].any()].sort_index(
        axis="columns"
    )
    training = counts.iloc[:-HOLDOUT_HOURS]
    holdout = counts.iloc[-HOLDOUT_HOURS:]
    baseline = (
        training.groupby(training.index.strftime("%w %H"))
        .mean()
        .loc[holdout.index.strftime("%w %H")]
    )

    predictions = (
        zone_demand_forecast(sample["trips"])
        .orderBy("day", "hour", *cell_cols)
        .toPandas()
    )
    assert predictions.trips.tolist() == holdout.to_numpy().ravel().tolist()
    assert (
        predictions.prev_hour_trips.tolist()
        == counts.iloc[-HOLDOUT_HOURS - 1 : -1].to_numpy().ravel().tolist()
    )
    assert mean_squared_error(
        predictions.predicted_trips, predictions.trips
    ) < mean_squared_error(baseline, holdout)


def test_zone_forecast_optionally_suppresses_demand_outliers(given):
    regular_trips = [trip(hour, NOON + timedelta(hours=hour)) for hour in range(1200)]
    spike_trips = [trip(2000 + i, NOON + timedelta(hours=700)) for i in range(600)]
    trips_df = given(trips=regular_trips + spike_trips)["trips"]
    assert (
        zone_demand_forecast(trips_df, freak_factor=5)
        .toPandas()
        .predicted_trips.between(0.8, 3)
        .all()
    )
    assert zone_demand_forecast(trips_df).toPandas().predicted_trips.max() > 50


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_model_outperforms_trip_count_and_constant_baselines(sample):
    predictions = driver_churn_model(sample).toPandas()
    assert (
        predictions.churned.sum() >= 50
        and predictions.churn_probability.between(0, 1).all()
    )
    assert roc_auc(predictions.churn_probability, predictions.churned) > roc_auc(
        -predictions.prev_trips, predictions.churned
    )
    assert mean_squared_error(
        predictions.churn_probability, predictions.churned
    ) < mean_squared_error(predictions.churned.mean(), predictions.churned)


def test_churn_model_is_comparable_to_trip_count_baseline_early_in_month(sample):
    tables = {name: sample[name] for name in ("vehicles", "drivers", "ratings")}
    predictions = driver_churn_model(
        {**tables, "trips": sample["trips"].where("start_ts < '2026-04-04'")}
    ).toPandas()
    baseline_auc = roc_auc(-predictions.prev_trips, predictions.churned)
    assert (
        roc_auc(predictions.churn_probability, predictions.churned)
        > baseline_auc - 0.01
    )


def test_churn_model_has_no_leakage_from_latest_month_or_driver_status(sample):
    masked_tables = {
        "trips": sample["trips"].where("start_ts < '2026-04-02'"),
        "ratings": sample["ratings"].where("rated_ts < '2026-04-01'"),
        "drivers": sample["drivers"].withColumn("status", F.lit("inactive")),
        "vehicles": sample["vehicles"],
    }
    expected, actual = (
        collect_by_key(driver_churn_model(t), "driver_id", "churn_probability")
        for t in (sample, masked_tables)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_churn_model_scores_every_previous_month_driver_on_edge_case_data(odd):
    monthly_trips = connect(odd.path).sql(DRIVER_MONTHLY_TRIPS_SQL).fetchall()
    retained_ids = {key for key, _, month, _ in monthly_trips if month == "2026-04"}
    expected = {
        key: (trips, key not in retained_ids)
        for key, _, month, trips in monthly_trips
        if month == "2026-03"
    }
    predictions_df = driver_churn_model(odd).where("churn_probability BETWEEN 0 AND 1")
    assert (
        expected
        and collect_by_key(predictions_df, "driver_id", "prev_trips", "churned")
        == expected
    )


def test_churn_model_ranks_by_trip_count_without_training_history(given):
    trip_starts = [
        (1, "2026-01-05"),
        (1, "2026-01-06"),
        (2, "2026-01-05"),
        (1, "2026-02-05"),
        (3, "2026-02-05"),
    ]
    tables = given(
        drivers=[driver(key) for key in (1, 2, 3)],
        vehicles=[vehicle(key, key) for key in (1, 2, 3)],
        trips=[
            trip(trip_id, start, vehicle_id=key)
            for trip_id, (key, start) in enumerate(trip_starts)
        ],
    )
    predictions = collect_by_key(
        driver_churn_model(tables),
        "driver_id",
        "month",
        "prev_trips",
        "churned",
        "churn_probability",
    )
    assert {key: row[:3] for key, row in predictions.items()} == {
        1: ("2026-02", 2, False),
        2: ("2026-02", 1, True),
    }
    assert 0 < predictions[1][3] < predictions[2][3] < 1


def check_zones_converged(tables):
    """Assert that the zones are a fixed point of k-means, and return their centroids and mean squared distance."""
    pickups = load_completed_trips(tables).query("lat != 0 or lon != 0")
    clustered = pickups.merge(
        pickup_zones(tables["trips"]).toPandas(), how="outer", validate="one_to_one"
    )
    assert not clustered.isna().any(axis=None)
    centroids = clustered.groupby("zone")[["centre_lat", "centre_lon"]].first()
    assert centroids.index.tolist() == list(range(1, len(centroids) + 1))
    centroids = centroids.to_numpy()
    assert centroids.tolist() == sorted(centroids.tolist())
    assert (
        np.linalg.norm(
            clustered.groupby("zone")[["lat", "lon"]].mean().to_numpy() - centroids,
            axis=1,
        ).max()
        < 0.001
    )
    distances = np.linalg.norm(
        clustered[["lat", "lon"]].to_numpy()[:, None] - centroids, axis=2
    )
    assert np.allclose(
        distances[np.arange(len(clustered)), clustered.zone - 1],
        distances.min(axis=1),
        rtol=0,
        atol=1e-12,
    )
    return centroids, np.mean(distances.min(axis=1) ** 2)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_pickup_zones_converge_to_twelve_clusters(request, tables):
    centroids, _ = check_zones_converged(request.getfixturevalue(tables))
    assert len(centroids) == 12


def test_pickup_zones_recover_imbalanced_synthetic_clusters(given):
    rng, trips, ground_truth_sse = Random(5), [], 0
    clusters = [
        (19 + 0.01 * (n % 4), -99 + 0.01 * (n // 4), 2000 if n == 0 else 20)
        for n in range(10)
    ]
    for lat, lon, size in [*clusters, (-80, 170, 1), (85, 3, 2)]:
        for _ in range(size):
            delta_lat = rng.gauss(0, 0.0003)
            delta_lon = rng.gauss(0, 0.0003)
            ground_truth_sse += delta_lat**2 + delta_lon**2
            trips.append(
                trip(
                    len(trips),
                    origin_lat=f"{lat + delta_lat:.7f}",
                    origin_lon=f"{lon + delta_lon:.7f}",
                )
            )
    _, mse = check_zones_converged(given(trips=trips))
    assert mse <= ground_truth_sse / len(trips)


@pytest.mark.parametrize("singles", [598, 599])
def test_adjacent_hotspots_get_separate_zones(given, singles):
    locations = [
        (19.4005 + 0.001 * (n % 25), -99.1495 + 0.001 * (n // 25), 1)
        for n in range(singles)
    ]
    locations += [(19.43005, -99.13995, 50_000), (19.43095, -99.13905, 50_000)]
    rows = [
        trip(copies, origin_lat=f"{lat:.7f}", origin_lon=f"{lon:.7f}")
        for lat, lon, copies in locations
    ]
    trips_df = given(trips=rows)["trips"].withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "trip_id"))
    )
    trips_df = trips_df.withColumn(
        "trip_id", F.xxhash64("origin_lat", "origin_lon", "copy")
    )
    squared_error = F.expr(
        "pow(origin_lat - centre_lat, 2) + pow(origin_lon - centre_lon, 2)"
    )

    # One centroid per hotspot and ten for the remaining points give a sum of squared errors of 0.00608.
    assert (
        pickup_zones(trips_df)
        .join(trips_df, "trip_id")
        .agg(F.sum(squared_error))
        .first()[0]
        < 1.2 * 0.00608
    )


def test_one_zone_per_distinct_location_when_fewer_locations_than_clusters(given):
    latitudes = ["19.0000001", "19.0000002", "19.0000002", "-60"]
    centroids, mse = check_zones_converged(
        given(trips=[trip(key, origin_lat=lat) for key, lat in enumerate(latitudes)])
    )
    assert len(centroids) == 3 and mse < 1e-20


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(7)
    for _ in range(40):
        costs, (origins, destinations) = rng.integers(20, size=(4, 4)).astype(
            float
        ), rng.integers(4, size=(2, 6))
        supply = np.bincount(origins, minlength=4)
        demand = np.bincount(destinations, minlength=4)
        flows = solve_min_cost_flow(costs, supply, demand)
        assert (
            (flows >= 0).all()
            and (flows.sum(axis=1) == supply).all()
            and (flows.sum(axis=0) == demand).all()
        )
        assert (flows * costs).sum() == min(
            costs[origins, order].sum() for order in permutations(destinations)
        )


def test_idle_drivers_are_allocated_in_proportion_to_expected_demand(given):
    depot_lat = "19.01"
    station_lat = "19.11"
    market_lat = "19.21"
    last_week = NOON - timedelta(days=7) + timedelta(hours=1)
    history = [
        trip(100 + n, last_week, origin_lat=lat, origin_lon="-99.15", vehicle_id=99)
        for n, lat in enumerate([depot_lat, station_lat, station_lat, market_lat])
    ]
    arrivals = [
        trip(key, NOON - timedelta(hours=8 - key), vehicle_id=key, dest_lat=depot_lat)
        for key in range(1, 6)
    ]
    ongoing_trip = trip(
        6, NOON - timedelta(minutes=5), vehicle_id=6, dest_lat=depot_lat
    )
    stale_trip = trip(7, NOON - timedelta(days=2), vehicle_id=7, dest_lat=depot_lat)
    tables = given(
        drivers=[
            driver(key, status="inactive" if key == 1 else "active")
            for key in range(1, 8)
        ],
        vehicles=[vehicle(key, key) for key in range(1, 8)],
        trips=[*history, *arrivals, ongoing_trip, stale_trip],
    )
    moves = driver_repositioning(tables, at=NOON).collect()
    assert sorted(move.driver_id for move in moves) == [2, 3, 4]
    assert Counter(
        (round(move.to_lat, 1), move.expected_pickups) for move in moves
    ) == {(19.1, 2): 2, (19.2, 1): 1}
    assert {(move.day, move.hour) for move in moves} == {(NOON.date(), 13)}


def test_repositioning_leaves_each_cell_within_one_driver_of_its_regional_share(given):
    rng = Random(6)
    last_week = NOON - timedelta(days=7) + timedelta(hours=1)

    def generate_locations(count):
        """Generate random locations around a corner shared by four regions, with a third of them in one cell."""
        locations = [
            (rng.randrange(-99, 99, 2) / 1000, rng.randrange(-99, 99, 2) / 1000)
            for _ in range(count)
        ]
        return [*locations, *locations[:1] * (count // 2)]

    def to_cell(lat, lon):
        return floor(lat * CELLS_PER_DEGREE), floor(lon * CELLS_PER_DEGREE)

    driver_locations = generate_locations(200)
    pickup_locations = generate_locations(400)
    arrivals = [
        trip(key, NOON - timedelta(hours=2), vehicle_id=key, dest_lat=lat, dest_lon=lon)
        for key, (lat, lon) in enumerate([*driver_locations, (0, 0)])
    ]
    history = [
        trip(1000 + key, last_week, vehicle_id=-1, origin_lat=lat, origin_lon=lon)
        for key, (lat, lon) in enumerate([*pickup_locations, (0, 0)])
    ]
    keys = range(len(arrivals))
    tables = given(
        drivers=map(driver, keys),
        vehicles=map(vehicle, keys, keys),
        trips=arrivals + history,
    )

    supply = Counter(starmap(to_cell, driver_locations))
    demand = Counter(starmap(to_cell, pickup_locations))
    initial_supply = supply.copy()
    for key, destination in collect_by_key(
        driver_repositioning(tables, at=NOON), "driver_id", "to_lat", "to_lon"
    ).items():
        supply.update({to_cell(*driver_locations[key]): -1, to_cell(*destination): 1})
    for cell in initial_supply | demand:
        region = [
            other
            for other in initial_supply | demand
            if (other[0] < 0, other[1] < 0) == (cell[0] < 0, cell[1] < 0)
        ]
        share = (
            demand[cell]
            / sum(demand[other] for other in region)
            * sum(initial_supply[other] for other in region)
        )
        assert abs(supply[cell] - share) <= 1


def test_repositioning_moves_active_drivers_once_and_is_near_optimal_under_pairwise_swaps(
    sample,
):
    moves = driver_repositioning(sample, DISPATCH_TIME).toPandas()
    statuses = collect_by_key(sample["drivers"], "driver_id", "status")
    assert (
        len(moves) > 50
        and moves.driver_id.is_unique
        and set(moves.driver_id.map(statuses)) == {"active"}
    )

    delta_lat, delta_lon = (
        np.subtract.outer(*moves[[f"from_{axis}", f"to_{axis}"]].to_numpy().T)
        for axis in ("lat", "lon")
    )
    distances = np.hypot(
        delta_lat, delta_lon * np.cos(np.radians(moves.from_lat.mean()))
    )
    planned_distance = distances.trace()
    while (
        swap_gains := np.add.outer(*[distances.diagonal()] * 2)
        - distances
        - distances.T
    ).max() > 1e-12:
        pair = list(divmod(swap_gains.argmax(), len(moves)))
        distances[:, pair] = distances[:, pair[::-1]]
    assert planned_distance < 1.08 * distances.trace()


def test_repositioning_ignores_future_dated_trip(sample, given):
    future_df = given(trips=[trip(-1, "2026-06-15 12:00", status="cancelled")])["trips"]
    tables = {
        "trips": sample["trips"].union(future_df),
        "vehicles": sample["vehicles"],
        "drivers": sample["drivers"],
    }
    assert_same_rows(
        driver_repositioning(tables, DISPATCH_TIME),
        driver_repositioning(sample, DISPATCH_TIME),
    )

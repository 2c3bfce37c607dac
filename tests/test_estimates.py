"""Tests that compare approximate aggregates and iterative outlier trimming with exact reference results."""

from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import count
from statistics import mean, pvariance

import pytest

from hailyard.queries import demand, people, speeds
from tests.compare import collect_by_key, connect


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_folder):
    return f"{data_dir}/sf0.1" if request.param == "sample" else odd_folder


def assert_near_quantile(estimate, sorted_values, quantile, error):
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - error) * len(sorted_values) - 1
    )


def test_approx_spend_quartiles_are_within_tolerance(spark, folder):
    spend_rows = connect(folder).sql(people.CUSTOMER_SPEND_SQL).fetchall()
    spends = sorted(spend for *_, spend in spend_rows if spend is not None)
    rows = people.approx_spend_quartiles(spark, folder).collect()
    assert [(row.percent, row.customers) for row in rows] == [
        (percent, len(spends)) for percent in (25, 50, 75)
    ]
    for row in rows:
        assert_near_quantile(
            row.spend_threshold, spends, row.percent / 100, error=0.001
        )


def test_approx_speed_percentiles_are_within_tolerance(spark, folder):
    hourly_speeds_sql = f"SELECT hour(start_ts), list(speed_kmh ORDER BY speed_kmh) FROM {speeds.MEASURED} GROUP BY 1"
    speeds_by_hour = dict(connect(folder).sql(hourly_speeds_sql).fetchall())
    rows = speeds.approx_speed_percentiles(spark, folder).collect()
    assert {row.hour: row.speeds for row in rows} == {
        hour: len(values) for hour, values in speeds_by_hour.items()
    }
    for row in rows:
        for percent in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percent}_kmh"],
                speeds_by_hour[row.hour],
                percent / 100,
                error=0.001,
            )


def test_approx_active_counts_are_within_tolerance(spark, folder):
    counts_sql = """
        SELECT period, count(*), count(DISTINCT driver_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(start_ts, '%Y-%m-%d %H'), strftime(start_ts, '%Y-%m-%d'),
                                strftime(start_ts, '%Y-%m'), 'all']) AS period
              FROM trips JOIN vehicles USING (vehicle_id) WHERE status = 'completed')
        GROUP BY period
    """
    expected = {
        period: counts for period, *counts in connect(folder).sql(counts_sql).fetchall()
    }
    actual = collect_by_key(
        demand.approx_active_counts(spark, folder),
        "period",
        "trips",
        "active_drivers",
        "active_customers",
    )
    assert actual.keys() == expected.keys()
    for period, (trip_count, *active_counts) in expected.items():
        assert actual[period][0] == trip_count
        assert actual[period][1:] == pytest.approx(active_counts, rel=0.05, abs=2)


def test_outlier_trimming_matches_exact_arithmetic_reference(
    spark, data_dir, odd_folder
):
    for folder in (f"{data_dir}/sf0.01", odd_folder):
        rows = (
            connect(folder)
            .sql(f"SELECT trip_id, distance_km, duration_min FROM {speeds.MEASURED}")
            .fetchall()
        )
        remaining = {
            trip_id: Fraction(km) * 60 / minutes for trip_id, km, minutes in rows
        }
        expected = dict.fromkeys(remaining)
        for iteration in count(1):
            mean_speed, variance = mean(remaining.values()), pvariance(
                remaining.values()
            )
            outlier_ids = {
                key
                for key, speed in remaining.items()
                if speed > mean_speed and (speed - mean_speed) ** 2 > 4 * variance
            }
            if not outlier_ids:
                break
            expected |= dict.fromkeys(outlier_ids, iteration)
            remaining = {
                key: speed for key, speed in remaining.items() if key not in outlier_ids
            }
        assert iteration > 2
        assert (
            collect_by_key(
                speeds.trim_speed_outliers(spark, folder), "trip_id", "removed_round"
            )
            == expected
        )

"""Tests that the registered SQL views and functions match the equivalent DataFrame operators."""

from datetime import date

import pytest

from hailyard.catalog import register_sql
from hailyard.operators.drivers import top_drivers
from hailyard.operators.pricing import price_trips
from hailyard.operators.revenue import revenue_report
from hailyard.sources.tables import TableFolder
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    get_formatted_plan,
    values,
)
from tests.tables import trip

PERIOD = date(2025, 12, 31), date(2026, 2, 28)
PERIOD_SQL_ARGS = f"DATE '{PERIOD[0]}', DATE '{PERIOD[1]}'"


@pytest.fixture
def tables(spark, odd_folder):
    tables = TableFolder(spark, odd_folder)
    register_sql(spark, tables)
    return tables


def test_revenue_report(spark, tables):
    actual_df = spark.sql(f"SELECT * FROM revenue_report({PERIOD_SQL_ARGS})")
    assert_same_table(
        actual_df.toArrow(),
        revenue_report(tables["trips"], *PERIOD).toArrow(),
        ordered=True,
    )


@pytest.mark.parametrize("n", [3, 5000])
def test_top_drivers_avoids_shuffling_drivers_to_single_partition(spark, tables, n):
    actual_df = spark.sql(f"SELECT * FROM top_drivers({PERIOD_SQL_ARGS}, {n})")
    single_partition_nodes = [
        node
        for node in get_formatted_plan(actual_df).split("\n\n")
        if "SinglePartition" in node
    ]
    assert single_partition_nodes and not any(
        "driver_id" in node for node in single_partition_nodes
    )
    assert_same_table(
        actual_df.toArrow(), top_drivers(tables, *PERIOD, n).toArrow(), ordered=True
    )


def test_fare_formula(spark, tables):
    actual_df = spark.sql(
        "SELECT dynamic_fare(distance_km, elapsed_minutes(start_ts, end_ts), 1.255) AS fare FROM trips"
    )
    assert_same_rows(
        actual_df, price_trips(tables["trips"], fare="1.255").select("fare")
    )


def test_registering_again_replaces_views_and_functions(spark, tables, given):
    register_sql(spark, given(trips=[trip(1)]))
    assert values(spark.table("daily_revenue"), "total_trips") == [(1,)]
    assert values(
        spark.sql(f"SELECT revenue FROM revenue_report({PERIOD_SQL_ARGS})")
    ) == [("10.00",)]

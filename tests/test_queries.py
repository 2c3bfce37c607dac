"""Test each query that has a SQL equivalent against it: columns, types, rows and, where guaranteed, row order."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from hailyard.plans import hot_keys
from hailyard.queries.index import QUERIES
from hailyard.session import with_settings
from tests.compare import QUERIES_WITH_SQL, assert_matches_sql, get_formatted_plan
from tests.tables import trip

MAX_CONCURRENT_QUERIES = 5


def start_queries(request, spark, input_dir, settings):
    """Submit the queries that the selected tests need from this fixture and yield their futures, keyed by name.

    On small tables, planning and scheduling dominate the runtime, so queries run concurrently in separate sessions.
    No plan may contain a Cartesian product, a broadcast nested loop join or a row-at-a-time Python UDF.
    """

    def run_query(name):
        result_df = QUERIES[name](with_settings(spark, settings), input_dir)
        assert not re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            get_formatted_plan(result_df),
        )
        return result_df.toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    yield from start_queries(request, spark, f"{data_dir}/sf0.01", {})


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_folder):
    """Force large-table plans by disabling broadcast joins and sampling all rows so every hot key is detected."""
    with patch.object(hot_keys, "SAMPLE", 1.0):
        yield from start_queries(
            request, spark, odd_folder, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_folder):
    yield from start_queries(request, spark, empty_folder, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(sample_results, data_dir, name):
    assert (
        assert_matches_sql(sample_results[name].result(), name, f"{data_dir}/sf0.01")
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_without_broadcasts(
    odd_results, odd_folder, name
):
    assert assert_matches_sql(odd_results[name].result(), name, odd_folder) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, empty_folder, name):
    result = empty_results[name].result()
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, name, empty_folder)
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "speed_outliers",
        "flag_speeds",
        "speed_stats",
        "speed_histogram",
        "speed_density",
    ],
)
def test_query_matches_sql_on_equal_speeds_not_representable_as_double(
    spark, given, name
):
    input_dir = given(
        trips=[trip(key, seconds=420, distance_km="1.01") for key in range(200)]
    ).path
    assert_matches_sql(QUERIES[name](spark, input_dir), name, input_dir)


@pytest.mark.parametrize(
    "name, columns, pushed",
    [
        (
            "daily_revenue",
            "start_ts final_fare status",
            "In(status, [cancelled,completed])",
        ),
        (
            "revenue_report",
            "start_ts final_fare status",
            "LessThan(start_ts,2026-03-01T00:00)",
        ),
        (
            "top_drivers",
            "trip_id vehicle_id start_ts final_fare status",
            "LessThan(start_ts,2026-03-01T00:00)",
        ),
        (
            "campaign_lift",
            "start_ts status",
            "GreaterThanOrEqual(start_ts,2026-02-09T00:00)",
        ),
        ("peak_hours", "start_ts status", "EqualTo(status,completed)"),
        ("churn_risk", "vehicle_id start_ts status", "EqualTo(status,completed)"),
        (
            "demand_features",
            "vehicle_id start_ts final_fare status",
            "EqualTo(status,completed)",
        ),
        ("fleet_need", "start_ts end_ts status", "EqualTo(status,completed)"),
    ],
)
def test_trips_are_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, odd_folder, name, columns, pushed
):
    plan_nodes = get_formatted_plan(QUERIES[name](spark, odd_folder)).split("\n\n")
    (scan,) = (
        node for node in plan_nodes if "ReadSchema" in node and "start_ts" in node
    )
    assert re.findall(r"[<,](\w+):", scan.partition("ReadSchema")[2]) == columns.split()
    assert pushed in scan

"""Helpers for comparing results with their reference SQL, with each other and with expected values."""

import math
from collections import Counter
from decimal import Decimal

import duckdb
import pyarrow as pa

from hailyard.queries.index import QUERIES, statement
from hailyard.sources.schemas import SCHEMAS

QUERIES_WITH_SQL = [name for name in QUERIES if statement(name)]

ORDERED_QUERIES = {
    "daily_revenue",
    "revenue_report",
    "driver_leaderboard",
    "top_drivers",
    "churn_risk",
    "churn_risk_observed",
    "vip_customers",
    "demand_by_hour",
    "peak_hours",
    "demand_features",
    "demand_features_observed",
    "demand_slice",
    "weekly_demand_profile",
}


def connect(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def _normalize_timestamps(table):
    def normalize_type(data_type):
        return (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(data_type) and data_type.tz
            else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_table(table):
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-13)
    return found == expected


def assert_same_table(found, expected, ordered=False):
    found, expected = _normalize_timestamps(found), _normalize_timestamps(expected)
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    if not ordered:
        found, expected = _sort_table(found), _sort_table(expected)
    for row, expected_row in zip(found.to_pylist(), expected.to_pylist()):
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
    assert found.num_rows == expected.num_rows


def assert_matches_sql(result, name, folder):
    """Assert that a DataFrame or Arrow table matches the query's reference SQL, and return the row count."""
    expected = connect(folder).sql(statement(name)).to_arrow_table()
    assert_same_table(
        result if isinstance(result, pa.Table) else result.toArrow(),
        expected,
        name in ORDERED_QUERIES,
    )
    return expected.num_rows


def values(df, *columns):
    """Collect the given columns (default: all) as tuples in row order. Decimals become strings to show their scale."""
    rows = df.select(*columns or df.columns).collect()
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def collect_by_key(df, key, *columns):
    """Return a dict mapping each key to a single column's value, or to a tuple for multiple columns."""
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_rows(found, expected):
    assert found.dtypes == expected.dtypes
    assert Counter(found.collect()) == Counter(expected.collect())


def get_formatted_plan(df):
    """Return the output of `explain("formatted")` without using stdout, which is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )

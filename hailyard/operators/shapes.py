"""Reconciliation metrics for verifying that tables are complete after a load, export or rebuild."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import CONTROL_TOTAL_TYPE, coalesce_zero
from hailyard.plans.combine import sum_of, union_all


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return sum_of(F.col(column).isNull().cast("int") for column in columns)


def count_characters(columns: Iterable[str]) -> Column:
    """Count the Unicode code points across `columns` in each row."""
    return sum_of(coalesce_zero(F.length(column)) for column in columns)


def grand_total(value: Column | str) -> Column:
    """Sum `value` over all rows, returning 0 instead of null."""
    return coalesce_zero(F.sum(value))


def control_total(column: str) -> Column:
    """Return `grand_total` cast to a common type for counts and amounts."""
    return grand_total(column).cast(CONTROL_TOTAL_TYPE)


def table_shapes(
    tables: Mapping[str, DataFrame], **metrics: Callable[[str, DataFrame], Column]
) -> DataFrame:
    """Return `table_name`, `row_count` and `column_count` for each table, plus one column per metric.

    Each metric is a function that takes the table's name and DataFrame and returns an aggregate expression.
    """
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            *(
                metric_fn(name, df).alias(metric_name)
                for metric_name, metric_fn in metrics.items()
            ),
        )
        for name, df in tables.items()
    )

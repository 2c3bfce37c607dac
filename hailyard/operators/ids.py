"""Deterministic surrogate key generation. Ids don't depend on partitioning, so a retry assigns the same ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import coalesce_zero
from hailyard.plans.ordered import row_number, with_window_measures


def assign_ids(
    df: DataFrame, existing: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a `key` column of consecutive ids in `order_by` order, starting after the maximum id in `existing`."""
    max_id = existing.agg(coalesce_zero(F.max(key))).scalar()
    return (
        with_window_measures(df, order_by, _number=row_number())
        .withColumn(key, max_id + F.col("_number"))
        .drop("_number")
    )

"""Identify stored rows that violate a table constraint or depend on a row that does."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.operators.rules import (
    ACCEPTED,
    Sent,
    get_validation_outcome,
    row_checks,
    unique_key,
)
from hailyard.plans.combine import any_of
from hailyard.plans.lookup import lookup_join
from hailyard.plans.scratch import materialize
from hailyard.sources.schemas import Table


def get_quarantine_reasons(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each row's key and first quarantine `reason`, or null if valid. `parents` holds the parent tables' results.

    Row-level checks take precedence, then a missing parent (`reference`), a quarantined parent (`parent`), and finally
    a unique value shared with a valid row with a lower key (`duplicate`). Only keys and unique values are shuffled.
    """
    key, reason = table.key, F.col("reason")
    checks = row_checks(
        {
            field.name: replace(Sent.of(df, field), omitted=F.lit(False))
            for field in table.fields
        }
    )
    unique_cols = {
        f"claim_{field.name}": unique_key(F.col(field.name), field)
        for field in table.fields
        if field.unique
    }
    validated = df.withColumns(
        {
            "reason": F.nullif(get_validation_outcome(checks), F.lit(ACCEPTED)),
            **unique_cols,
        }
    )

    for field in table.foreign_keys:
        parent_status = parents[field.parent].select(
            field.name, F.isnotnull("reason").alias(field.parent)
        )
        validated = lookup_join(
            validated, parent_status, field.name, spread_by=key, keys_of=df
        )
    parent_quarantined = [F.col(field.parent) for field in table.foreign_keys]
    parent_reason = F.when(any_of(map(F.isnull, parent_quarantined)), "reference").when(
        any_of(parent_quarantined), "parent"
    )
    validated = materialize(
        validated.select(
            key, F.coalesce(reason, parent_reason).alias("reason"), *unique_cols
        )
    )

    for unique_col in unique_cols:
        deduplicated = (
            validated.filter(reason.isNull())
            .groupBy(unique_col)
            .agg(F.min(key).alias(key), F.lit(True).alias("won"))
        )
        joined = validated.join(deduplicated.drop(unique_col), key, "left")
        duplicate_reason = F.when(F.isnull("won"), "duplicate")
        validated = materialize(
            joined.withColumn("reason", F.coalesce(reason, duplicate_reason)).drop(
                "won", unique_col
            )
        )
    return validated

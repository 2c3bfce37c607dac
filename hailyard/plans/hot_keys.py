"""Hot key detection and salting for skewed joins and windows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.plans.sizing import fits_broadcast, get_shuffle_parallelism

SAMPLE = 0.01
SALTS_PER_TASK = 4
MAX_SALTS = 1024


@dataclass(frozen=True)
class HotKeys:
    """Keys, including null, whose row count exceeds a fraction of one task's share.

    `ways` maps each hot key's hash to its number of salt buckets. Sampling and hashing only affect which keys are
    salted, never which rows match. Buckets are proportional to row count, so the total is at most 2 * MAX_SALTS.
    """

    columns: Sequence[str]
    ways: Mapping[int, int]

    @classmethod
    def among(cls, keys_df: DataFrame) -> "HotKeys":
        """Detect hot keys from a sample of `keys_df`. No key is hot if `keys_df` is small enough to broadcast."""
        if fits_broadcast(keys_df):
            return cls(keys_df.columns, {})
        num_salts = min(
            SALTS_PER_TASK * get_shuffle_parallelism(keys_df.sparkSession), MAX_SALTS
        )
        sample_df = keys_df.sample(SAMPLE, seed=0).select(
            F.xxhash64(*keys_df.columns).alias("hash")
        )
        counts = dict(
            sample_df.rollup("hash").count().orderBy(F.desc("count")).take(num_salts)
        )
        bucket_size = max(counts.pop(None, 0) / num_salts, 1)
        return cls(
            keys_df.columns,
            {
                key: math.ceil(n / bucket_size)
                for key, n in counts.items()
                if n > bucket_size
            },
        )

    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(list(self.ways))

    def _ways(self) -> Column:
        salt_counts = F.expr(
            f"map({', '.join(f'{key}L, {n}' for key, n in self.ways.items())})"
        ).cast("map<long, int>")
        return salt_counts[F.xxhash64(*self.columns)]

    def salt(self, spread_by: str) -> Column:
        """Return the row's salt. It is a deterministic hash, so task retries send each row to the same partition."""
        return F.when(self.is_hot(), F.pmod(F.hash(spread_by), self._ways())).otherwise(
            0
        )

    def all_salts(self) -> Column:
        """Return an array of all possible salts for the row's key."""
        return F.when(self.is_hot(), F.sequence(F.lit(0), self._ways() - 1)).otherwise(
            F.lit([0])
        )


def with_group_size(
    rows: DataFrame, name: str, hot_keys: HotKeys, spread_by: str
) -> DataFrame:
    """Add a column `name` with the row count per key. The key columns, `hot_keys.columns`, must not be null.

    Non-skewed keys are counted with a window in a single shuffle. Hot keys (at most MAX_SALTS) are counted map-side and
    their counts are broadcast.
    """
    key_cols = list(hot_keys.columns)
    hot_counts_df = (
        rows.filter(hot_keys.is_hot())
        .groupBy(key_cols)
        .agg(F.count("*").alias("_hot_size"))
    )
    return (
        rows.withColumn(
            name,
            F.count("*").over(Window.partitionBy(*key_cols, hot_keys.salt(spread_by))),
        )
        .join(F.broadcast(hot_counts_df), key_cols, "left")
        .select(*rows.columns, F.coalesce("_hot_size", name).alias(name))
    )

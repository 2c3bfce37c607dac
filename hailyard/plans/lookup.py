"""Skew-safe many-to-one joins against a table with one row per key.

Each side's size is compared with the session's broadcast threshold, and Spark broadcasts the side that fits. The only
forced broadcast is a fixed-size bitmap.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.plans.combine import any_of
from hailyard.plans.hot_keys import HotKeys
from hailyard.plans.sizing import fits_broadcast

MAX_RANGES = 16
BITMAP_WORDS = 2**18

Range = tuple[int, int]


def prefilter_by_keys(
    table: DataFrame, lookup_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter `table` to a superset of the rows matching `lookup_keys`, so a small batch doesn't shuffle a large table.

    IDs increase over time, so a few range predicates let the scan skip most files, even if some requested IDs are old.
    The remaining rows are filtered on read by the keys, or by a bitmap of them if they are too large to broadcast.
    """
    if fits_broadcast(table):
        return table
    keys = lookup_keys.select(on)
    id_columns = [name for name, dtype in keys.dtypes if dtype == "bigint"]
    for name in id_columns:
        table = table.filter(
            any_of(
                F.col(name).between(*bounds) for bounds in _id_ranges(keys.select(name))
            )
        )
    if fits_broadcast(keys):
        return table.join(keys, on, "left_semi").select(table.columns)
    return filter_by_bitmap(table, keys.select(id_columns[0])) if id_columns else table


def coalesce_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge disjoint ranges into at most MAX_RANGES closed ranges, preserving the widest gaps between them."""
    ranges = sorted(ranges)
    gaps = [
        (left[1], right[0])
        for left, right in pairwise(ranges)
        if right[0] > left[1] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = (
        [ranges[0][0], *(bound for gap in widest_gaps for bound in gap), ranges[-1][1]]
        if ranges
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _id_ranges(ids: DataFrame) -> list[Range]:
    """Return ranges covering `ids`. Bucketing by log distance from the maximum ID yields at most 512 buckets."""
    (id_column,) = ids.columns
    distance = ids.agg(F.max(id_column)).scalar().cast("double") - F.col(id_column)
    buckets = (
        ids.dropna()
        .withColumn("age", F.floor(8 * F.log2(distance + 1)))
        .groupBy("age")
        .agg(F.min(id_column), F.max(id_column))
    )
    return coalesce_ranges((min_id, max_id) for _, min_id, max_id in buckets.collect())


def filter_by_bitmap(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep all rows whose ID is in the single column of `ids`, plus some false positives, without shuffling `rows`.

    The IDs are encoded in a bitmap of at most BITMAP_WORDS words. The false positive rate grows with the number of IDs.
    """
    (id_column,) = ids.columns
    word_index = F.pmod(F.shiftright(id_column, 6), BITMAP_WORDS)
    bit_mask = F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table`, which must have no hot keys; `how` is inner, left, left_semi or left_anti.

    If both sides are too large to broadcast, hot keys (including null) are salted by the `spread_by` column to
    distribute their rows across tasks, and only the matching rows of `table` are replicated.
    `keys_of` is an optional DataFrame that has all keys of `rows` and is cheaper to read, e.g. `rows` before other joins.
    """
    keys = (rows if keys_of is None else keys_of).select(on)
    if fits_broadcast(table) or spread_by in keys.columns:
        joined = rows.join(table, on, how)
    elif fits_broadcast(keys):
        joined = rows.join(prefilter_by_keys(table, keys, on), on, how)
    else:
        joined = _salted_join(rows, table, HotKeys.among(keys), how, spread_by)
    return joined.select(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, hot_keys: HotKeys, how: str, spread_by: str
) -> DataFrame:
    if not hot_keys.ways:
        return rows.join(table, list(hot_keys.columns), how)
    replicated = table.withColumn("_salt", F.explode(hot_keys.all_salts()))
    return (
        rows.withColumn("_salt", hot_keys.salt(spread_by))
        .join(replicated, [*hot_keys.columns, "_salt"], how)
        .drop("_salt")
    )

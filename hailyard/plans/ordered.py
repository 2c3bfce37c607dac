"""Row numbers, running sums and previous values over groups of any size.

A Spark window sends a whole group to one task, which fails for a ranking of all customers or for an account that
holds a third of all trips. `with_window_measures` splits such groups into slices of similar size, evaluates the window
within each slice and merges in the carry from the group's preceding slices. Slice boundaries are sampled, but they
only affect load balancing: the result is always exact.

The input is shuffled once. A subset of its columns is also scanned twice more, for the boundaries and the carries, so
materialize it first if it is expensive to compute.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hailyard.functions.clock import HOURS_PER_WEEK
from hailyard.functions.money import coalesce_zero
from hailyard.plans.sizing import fits_broadcast, get_shuffle_parallelism

SLICES_PER_TASK = 4
MAX_SLICES = 2**14
LEAST_ROWS_PER_SLICE = 500
SAMPLES_PER_SLICE = 8
HOURS_PER_BLOCK = 1024


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over a group's preceding rows, split into four steps so slices can run in parallel.

    `within_slice` evaluates it over one slice's window. `slice_total` aggregates a slice, given the rows' sort key.
    `carry` aggregates the totals of the preceding slices, and `combine` merges that carry with the slice-local value.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_total: Callable[[Column], Column]
    carry: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a long."""
    return WindowMeasure(
        within_slice=lambda window: F.row_number().over(window).cast("long"),
        slice_total=lambda position: F.count("*"),
        carry=F.sum,
        combine=lambda carry, local: coalesce_zero(carry) + local,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, treating nulls as zero."""
    return WindowMeasure(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        slice_total=lambda position: F.sum(value),
        carry=F.sum,
        combine=lambda carry, local: coalesce_zero(carry) + coalesce_zero(local),
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows, null for a group's first row."""
    return WindowMeasure(
        within_slice=lambda window: F.max(value).over(_preceding_rows(window)),
        slice_total=lambda position: F.max(value),
        carry=F.max,
        combine=F.greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's `columns` as a struct, null for a group's first row."""
    return WindowMeasure(
        within_slice=lambda window: F.lag(F.struct(*columns)).over(window),
        slice_total=lambda position: F.max_by(F.struct(*columns), position),
        carry=F.last,
        combine=lambda carry, local: F.coalesce(local, carry),
    )


def hourly_window(*time_columns: str) -> WindowSpec:
    """Return an unpartitioned window over the hours that have trips, ordered by `hour_index` by default.

    An hourly series needs no slicing: it has at most 8,784 rows a year, regardless of trip volume.
    """
    return Window.orderBy(*time_columns or ["hour_index"])


def explode_following_hours(
    rows: DataFrame, following: Column, key: Sequence[str] = ("hour_index",)
) -> DataFrame:
    """Explode each row into one row per hour, with `hours_later` from 0 through `following`.

    One mistyped date can generate millions of hours, so rows are exploded into weeks and repartitioned first.
    """
    max_offset = F.col("_following")
    week_start = F.col("_week")
    return (
        rows.withColumn("_following", following)
        .withColumn(
            "_week", F.explode(F.sequence(F.lit(0), max_offset, F.lit(HOURS_PER_WEEK)))
        )
        .repartition(get_shuffle_parallelism(rows.sparkSession), *key, "_week")
        .withColumn(
            "hours_later",
            F.explode(
                F.sequence(
                    week_start, F.least(week_start + HOURS_PER_WEEK - 1, max_offset)
                )
            ),
        )
        .drop("_following", "_week")
    )


def with_overlapping_blocks(hours: DataFrame, lookback: int) -> DataFrame:
    """Add a `block` partition key for a window that looks back `lookback` hours over a series of any length.

    A block's trailing hours are duplicated at the start of the next block, with `is_own_block` set to false.
    """
    own_block, last_block = (
        F.floor((F.col("hour_index") + offset) / HOURS_PER_BLOCK)
        for offset in (0, lookback)
    )
    return hours.withColumn(
        "block", F.explode(F.sequence(own_block, last_block))
    ).withColumn("is_own_block", F.col("block") == own_block)


def first_per_key(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the first row per key by `order`. Spark also applies the limit before the shuffle, which reduces skew."""
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return (
        rows.withColumn("_place", row_num).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_feed(feed: DataFrame, key: str) -> DataFrame:
    """Deduplicate a feed by `key`. Rows that share a key are exact duplicates, so other columns needn't be compared."""
    return first_per_key(feed, key, key)


def with_window_measures(
    rows: DataFrame,
    order: Sequence[Column | str],
    per: Sequence[str] = (),
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed in ascending `order` and optionally partitioned by the `per` columns.

    Nulls sort first. The `per` columns must not be null, and the ordering must have no ties within a group.
    """
    sort_keys = {
        f"_order_{i}": F.col(expr) if isinstance(expr, str) else expr
        for i, expr in enumerate(order)
    }
    keyed = rows.withColumns(
        {**sort_keys, "_group": F.xxhash64(*per) if per else F.lit(0)}
    )
    position = [*per, *sort_keys]
    boundaries = (
        [] if fits_broadcast(rows) else _sample_slice_boundaries(keyed, position)
    )
    is_split_group = F.col("_group").isin(
        list({boundary.group for boundary in boundaries})
    )
    sliced = _with_slice(keyed, position, boundaries, is_split_group)

    # Assign slices round-robin to balance the tasks; hash partitioning would put several on the same task.
    partitioned = (
        sliced
        if per
        else sliced.repartitionById(
            min(get_shuffle_parallelism(rows.sparkSession), len(boundaries) + 1),
            "_slice",
        )
    )
    slice_window = Window.partitionBy(*per, "_slice").orderBy(*sort_keys)
    local_results = partitioned.withColumns(
        {name: measure.within_slice(slice_window) for name, measure in measures.items()}
    )
    if not boundaries:
        without_carry = (
            m.combine(F.when(F.lit(False), F.col(name)), F.col(name)).alias(name)
            for name, m in measures.items()
        )
        return local_results.select(*rows.columns, *without_carry)

    # Only split groups span slices, so there are at most 2 * MAX_SLICES carries to aggregate and broadcast.
    slice_totals = (
        sliced.filter(is_split_group)
        .groupBy(*per, "_slice")
        .agg(
            *(
                m.slice_total(F.struct(*sort_keys)).alias(f"_total_{name}")
                for name, m in measures.items()
            )
        )
    )
    preceding_slices = _preceding_rows(Window.partitionBy(*per).orderBy("_slice"))
    carries = slice_totals.select(
        *per,
        "_slice",
        *(
            m.carry(f"_total_{name}").over(preceding_slices).alias(f"_carry_{name}")
            for name, m in measures.items()
        ),
    )
    return (
        local_results.join(F.broadcast(carries), [*per, "_slice"], "left")
        .withColumns(
            {
                name: m.combine(F.col(f"_carry_{name}"), F.col(name))
                for name, m in measures.items()
            }
        )
        .select(*rows.columns, *measures)
    )


def _sample_slice_boundaries(rows: DataFrame, position: list[str]) -> list[Row]:
    """Return ascending boundaries for groups larger than a slice, as rows of `group` and `place` (JSON sort key).

    Keeping the row with the minimum hash in each of a fixed number of hash buckets gives a uniform sample of bounded
    size in one pass, without knowing the row count.
    """
    max_slices = min(
        SLICES_PER_TASK * get_shuffle_parallelism(rows.sparkSession), MAX_SLICES
    )
    num_buckets = max_slices * SAMPLES_PER_SLICE
    sample = (
        rows.withColumn("_hash", F.xxhash64(*position))
        .groupBy(F.pmod("_hash", num_buckets))
        .agg(
            F.count("*").alias("size"),
            *(F.min_by(name, "_hash").alias(name) for name in ("_group", *position)),
        )
        .orderBy(*position)
        .select(
            "size",
            F.col("_group").alias("group"),
            F.to_json(F.struct(*position)).alias("place"),
        )
        .take(num_buckets)
    )
    num_slices = min(
        max_slices, sum(bucket.size for bucket in sample) // LEAST_ROWS_PER_SLICE
    )
    boundaries = [sample[i * len(sample) // num_slices] for i in range(1, num_slices)]
    boundaries_per_group = Counter(boundary.group for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundaries_per_group[boundary.group] > 1
    ]


def _with_slice(
    rows: DataFrame, position: list[str], boundaries: list[Row], is_split_group: Column
) -> DataFrame:
    """Add `_slice` by binary search over the boundaries, using one projection per level to stay within codegen."""
    boundaries_type = ArrayType(rows.select(position).schema)
    row_position = F.col("_position")
    slice_index = F.col("_slice")
    rows = rows.withColumns(
        {"_position": F.when(is_split_group, F.struct(*position)), "_slice": F.lit(0)}
    )
    stride = 2 ** len(boundaries).bit_length()
    while stride > 1:
        level_json = ",".join(
            boundary.place for boundary in boundaries[stride // 2 - 1 :: stride]
        )
        boundary = F.get(
            F.from_json(F.lit(f"[{level_json}]"), boundaries_type), slice_index
        )
        rows = rows.withColumn(
            "_slice", slice_index * 2 + F.when(row_position > boundary, 1).otherwise(0)
        )
        stride //= 2
    return rows

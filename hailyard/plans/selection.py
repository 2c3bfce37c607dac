"""Exact order statistics (values at given ranks) without sorting.

The first pass builds a log-scale histogram. Each further pass subdivides only the bin containing a target rank, until
that bin holds one distinct value. The passes are map-side aggregations over a bounded number of bins, so no input rows
are shuffled. Two passes suffice for amounts up to about 2,000, and six for the full decimal(18,2) range.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hailyard.functions.money import TOTAL_TYPE

BINS = 4096
BINS_PER_DIGIT = BINS // (2 * TOTAL_TYPE.precision)


@dataclass(frozen=True)
class _ValueRange:
    """A range of one measure: unbounded, or from `lowest` to `highest` inclusive, both of which occur in the data."""

    measure: str
    lowest: Decimal | None = None
    highest: Decimal | None = None

    def is_one_value(self) -> bool:
        return self.lowest is not None and self.lowest == self.highest

    def place(self) -> Column:
        """Return a struct of the row's `bin` and `value`, or null if the value is out of range."""
        value = F.col(self.measure)
        if self.lowest is None:
            in_range = value.isNotNull()
            scaled_value = (
                F.signum(value)
                * F.log10(1 + F.abs(value.cast("double")))
                * BINS_PER_DIGIT
            )
        else:
            in_range = value.between(self.lowest, self.highest)
            scaled_value = (
                (value - self.lowest).cast("double")
                / float(self.highest - self.lowest)
                * (BINS - 1)
            )
        return F.when(
            in_range, F.struct(F.floor(scaled_value).alias("bin"), value.alias("value"))
        )


def get_values_at_ranks(
    rows: DataFrame, ranks: Iterable[int], **measures: Column
) -> dict[tuple[str, int], Decimal]:
    """Return each measure's value at a small number of 1-based ascending ranks, keyed by (measure, rank).

    Measures must be counts or amounts, and nulls are ignored. The input is read once per pass, so materialize it first
    if it is expensive to compute.
    """
    values_df = rows.select(
        [value.cast(TOTAL_TYPE).alias(name) for name, value in measures.items()]
    )

    # Search state per (measure, rank): the remaining value range and the rank within that range.
    searches = {
        (name, rank): (_ValueRange(name), rank) for rank in ranks for name in measures
    }
    while unresolved := {
        span for span, _ in searches.values() if not span.is_one_value()
    }:
        bins = _histograms(values_df, list(unresolved))
        searches |= {
            key: _narrow_range(span, rank, bins[span])
            for key, (span, rank) in searches.items()
            if span in unresolved
        }
    return {key: span.lowest for key, (span, _) in searches.items()}


def _histograms(
    values_df: DataFrame, spans: list[_ValueRange]
) -> dict[_ValueRange, list[Row]]:
    """Return each range's non-empty bins (at most BINS) in ascending order."""
    bins = (
        values_df.select(
            F.posexplode(F.array(*(span.place() for span in spans))).alias(
                "span", "place"
            )
        )
        .filter(F.col("place").isNotNull())
        .groupBy("span", "place.bin")
        .agg(
            F.count("*").alias("size"),
            F.min("place.value").alias("lowest"),
            F.max("place.value").alias("highest"),
        )
        .collect()
    )
    return {
        span: sorted(row for row in bins if row.span == i)
        for i, span in enumerate(spans)
    }


def _narrow_range(
    span: _ValueRange, rank: int, bins: list[Row]
) -> tuple[_ValueRange, int]:
    for row in bins:
        if rank <= row.size:
            return _ValueRange(span.measure, row.lowest, row.highest), rank
        rank -= row.size
    raise ValueError(f"A rank is greater than the number of values of {span.measure}")

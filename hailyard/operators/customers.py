"""Customer spend, segmentation and trip history.

Spend is pre-aggregated map-side before the shuffle, rankings are split across partitions and quartile boundaries are
computed without a sort, so neither a high-volume corporate account nor the full customer base lands in a single task.
"""

from collections.abc import Iterable
from decimal import Decimal
from math import ceil, floor, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hailyard.functions.clock import elapsed_seconds
from hailyard.functions.money import (
    TOTAL_TYPE,
    Number,
    mean,
    coalesce_zero,
    rounded_ratio,
    sum_amount,
)
from hailyard.functions.text import full_name
from hailyard.functions.trips import is_completed
from hailyard.plans.combine import sum_of
from hailyard.plans.ordered import (
    preceding_max,
    row_number,
    running_sum,
    with_window_measures,
)
from hailyard.plans.scratch import materialize
from hailyard.plans.selection import get_values_at_ranks
from hailyard.sources.tables import Tables

# Segment label for the highest-spending quartile.
TOP_SEGMENT = "Cuartil 1 (alto)"

QUARTILE_INDEXES = (1, 2, 3)
SKETCH_ACCURACY = 2000


def _spend_by_customer(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(is_completed())
        .groupBy("customer_id")
        .agg(sum_amount("final_fare").alias("total_spend"))
    )


def _customer_names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", full_name().alias("customer_name"))


def customer_spend(tables: Tables) -> DataFrame:
    """Return the total spend of each customer with a completed trip, or null if none of those trips has a fare."""
    return _customer_names(tables["customers"]).join(
        _spend_by_customer(tables["trips"]), "customer_id"
    )


def vip_customers(tables: Tables, fraction: Number = "0.25") -> DataFrame:
    """Return the top `fraction` of customers with completed trips, ordered by spend rank.

    Ties go to the lower id. Customers missing from the customers table count toward the total and occupy a rank, but
    are excluded from the output.
    """
    spend = materialize(_spend_by_customer(tables["trips"]))
    amount = F.col("total_spend")

    # The sketch's bounded rank error gives a threshold safely below the cutoff, so lower spends don't need ranking.
    spend_value = F.coalesce(amount.cast("double"), F.lit(-inf))
    prefilter_quantile = max(1 - float(fraction) - 10 / SKETCH_ACCURACY, 0)
    customer_count, threshold = spend.agg(
        F.count("*"),
        F.percentile_approx(spend_value, prefilter_quantile, SKETCH_ACCURACY),
    ).first()
    return (
        with_window_measures(
            spend.filter(spend_value >= threshold),
            [amount.isNull(), -amount, "customer_id"],
            spend_rank=row_number(),
        )
        .filter(F.col("spend_rank") <= int(customer_count * Decimal(str(fraction))))
        .join(_customer_names(tables["customers"]), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "total_spend",
            "spend_rank",
            F.lit(customer_count).cast("long").alias("total_customers"),
            F.lit(TOP_SEGMENT).alias("segment"),
        )
        .orderBy("spend_rank")
    )


def _count_edges_below(value: Column, edges: Iterable[Decimal]) -> Column:
    return sum_of((value > edge).cast("int") for edge in edges)


def quartile_edges(spend: DataFrame) -> list[Decimal]:
    """Return the exact 25th, 50th and 75th percentiles of `total_spend`, using linear interpolation.

    The list is empty if there are no non-null values.
    """
    spend = spend.dropna(subset="total_spend")
    count = spend.count()
    if not count:
        return []
    ranks = [1 + Decimal(count - 1) * quartile / 4 for quartile in QUARTILE_INDEXES]
    values = get_values_at_ranks(
        spend, {*map(floor, ranks), *map(ceil, ranks)}, spend=F.col("total_spend")
    )

    def interpolate(rank: Decimal) -> Decimal:
        lower = values["spend", floor(rank)]
        upper = values["spend", ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    return [interpolate(rank) for rank in ranks]


def spend_quartiles(spend: DataFrame) -> DataFrame:
    """Add `quartile` (1 is the highest spend) and `is_vip` (true for quartile 1) to the output of `customer_spend`.

    A value on a boundary goes to the lower-spending quartile, so equal values share a quartile. Null spend gets a null
    quartile.
    """
    spend = materialize(spend)
    amount = F.col("total_spend")
    quartile = F.when(
        amount.isNotNull(), 4 - _count_edges_below(amount, quartile_edges(spend))
    )
    return spend.withColumn("quartile", quartile).withColumn(
        "is_vip", F.col("quartile").eqNullSafe(1)
    )


def quartile_summary(quartiles: DataFrame) -> DataFrame:
    """Summarize `spend_quartiles` per quartile, including empty ones: customer count, share and mean/min/max spend."""
    placeholders = quartiles.sparkSession.range(1, 5, numPartitions=1).select(
        F.col("id").cast("int").alias("quartile")
    )
    summary = (
        quartiles.select("quartile", "total_spend")
        .dropna()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("quartile")
        .agg(
            F.count("total_spend").alias("customers"),
            mean("total_spend").alias("avg_spend"),
            F.min("total_spend").alias("min_spend"),
            F.max("total_spend").alias("max_spend"),
        )
    )
    total_customers = F.sum("customers").over(Window.partitionBy())
    share = rounded_ratio(F.col("customers") * 100, total_customers, DecimalType(4, 1))
    return summary.select(
        "quartile",
        "customers",
        share.alias("share_pct"),
        "avg_spend",
        "min_spend",
        "max_spend",
    ).orderBy("quartile")


def approx_spend_quartiles(
    spend: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate the three quartile thresholds with a mergeable sketch (no sort). Rank error is at most n/`accuracy`."""
    quantiles = [quartile / 4 for quartile in QUARTILE_INDEXES]
    return (
        spend.agg(
            F.count("total_spend").alias("customers"),
            F.percentile_approx("total_spend", quantiles, accuracy).alias("thresholds"),
        )
        .select(
            "customers", F.posexplode("thresholds").alias("place", "spend_threshold")
        )
        .select(
            (25 * (F.col("place") + 1)).alias("percent"), "customers", "spend_threshold"
        )
    )


def customer_rfm(tables: Tables) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer with a completed trip.

    Each metric gets a quartile from 1 (best) to 4, defined as 1 + floor(4b/N), where b of the N customers are strictly
    better. The quartile increments just past the values at ranks ceil(N/4), ceil(2N/4) and ceil(3N/4), so nine boundary
    values are enough to score every customer without joining ranks back.
    """
    customer_metrics = materialize(
        tables["trips"]
        .filter(is_completed())
        .groupBy("customer_id")
        .agg(
            F.to_date(F.max("start_ts")).alias("last_day"),
            F.count("*").alias("frequency"),
            coalesce_zero(sum_amount("final_fare")).alias("monetary"),
        )
        .join(tables["customers"], "customer_id", "left_semi")
    )
    count, latest_day = customer_metrics.agg(
        F.count("*"), F.max(F.unix_date("last_day"))
    ).first()
    rfm = customer_metrics.withColumn(
        "recency_days", F.lit(latest_day).cast("int") - F.unix_date("last_day")
    )

    sort_keys = {
        "r": F.col("recency_days"),
        "f": -F.col("frequency"),
        "m": -F.col("monetary"),
    }
    ranks = [(count * quartile + 3) // 4 for quartile in QUARTILE_INDEXES if count]
    edges = get_values_at_ranks(rfm, ranks, **sort_keys)
    quartiles = [
        (1 + _count_edges_below(value, (edges[name, rank] for rank in ranks))).alias(
            f"{name}_quartile"
        )
        for name, value in sort_keys.items()
    ]
    return rfm.select(
        "customer_id", "recency_days", "frequency", "monetary", *quartiles
    )


def customer_history(trips: DataFrame) -> DataFrame:
    """Return each trip with its per-customer sequence number, seconds since the previous start and cumulative spend."""
    history = with_window_measures(
        trips.select(
            "trip_id",
            "customer_id",
            "start_ts",
            F.when(is_completed(), F.col("final_fare")).alias("spend"),
        ),
        ["start_ts", "trip_id"],
        per=["customer_id"],
        trip_number=row_number(),
        previous_start=preceding_max("start_ts"),
        spend_to_date=running_sum("spend"),
    )
    return history.select(
        "trip_id",
        "customer_id",
        "start_ts",
        "trip_number",
        elapsed_seconds(F.col("previous_start"), F.col("start_ts")).alias(
            "seconds_since_previous"
        ),
        F.col("spend_to_date").cast(TOTAL_TYPE),
    )

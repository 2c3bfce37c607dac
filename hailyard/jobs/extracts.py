"""Export the five analyst extracts and run the downstream analyses on them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.operators import churn, customers, demand, speeds
from hailyard.operators.shapes import (
    count_characters,
    control_total,
    grand_total,
    count_nulls,
    table_shapes,
)
from hailyard.plans.combine import run_concurrently, union_all
from hailyard.sources.extracts import EXTRACTS, read_extract, write_extract
from hailyard.sources.tables import Tables
from hailyard.sources.warehouse import REPLACE, Run, Warehouse

# The column summed as a control total to verify that each extract is complete.
CONTROL_COLUMNS = {
    "viajes_por_hora": "total_trips",
    "viajes_conductor_mes": "trips",
    "gasto_cliente": "total_spend",
    "velocidad_viajes": "distance_km",
    "demanda_horaria": "trips",
}


def export_extracts(tables: Tables, run: Run) -> None:
    """Write the five extracts as CSV folders. Each replaces the previous export only once it is fully written."""
    extracts = {
        "viajes_por_hora": demand.peak_hours(demand.demand_by_hour(tables["trips"])),
        "viajes_conductor_mes": churn.driver_monthly_trips(tables),
        "gasto_cliente": customers.customer_spend(tables),
        "velocidad_viajes": speeds.trip_speeds(tables["trips"]),
        "demanda_horaria": demand.hourly_demand(tables),
    }

    def export(name: str) -> None:
        run.warehouse.commit(
            name, REPLACE, run.label, partial(write_extract, extracts[name], name)
        )

    run_concurrently(run.spark, [partial(export, name) for name in EXTRACTS])


def read_extracts(spark: SparkSession, extracts_dir: str) -> dict[str, DataFrame]:
    """Read the five extracts from the latest `export_extracts` output, falling back to `<name>.csv` files."""

    def resolve_path(name: str) -> str:
        exports = Warehouse(spark, extracts_dir).writes(name)
        return exports[-1].path if exports else f"{extracts_dir}/{name}.csv"

    return {name: read_extract(spark, name, resolve_path(name)) for name in EXTRACTS}


def profile_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each extract's shape, null count, total characters in name columns and control total."""
    return table_shapes(
        extracts,
        null_values=lambda name, df: grand_total(count_nulls(df.columns)),
        name_chars=lambda name, df: grand_total(
            count_characters(c for c in df.columns if c.endswith("_name"))
        ),
        control_total=lambda name, df: control_total(CONTROL_COLUMNS[name]),
    ).withColumnRenamed("table_name", "extract_name")


def analyse_extracts(run: Run, extracts_dir: str) -> DataFrame:
    """Publish the extract shapes and five analyses using only `extracts_dir` as input, and return summary metrics."""
    extracts = read_extracts(run.spark, extracts_dir)
    analyses = {
        "extract_shapes": lambda: table_shapes(extracts),
        "peak_hours": lambda: demand.peak_hours(extracts["viajes_por_hora"]),
        "churn_risk_observed": lambda: churn.churn_risk_observed(
            extracts["viajes_conductor_mes"]
        ),
        "spend_quartiles": lambda: customers.spend_quartiles(extracts["gasto_cliente"]),
        "flag_speeds": lambda: speeds.flag_speeds(extracts["velocidad_viajes"]),
        "demand_features_observed": lambda: demand.demand_features_observed(
            extracts["demanda_horaria"]
        ),
    }
    run.publish(analyses)
    return compute_summary_metrics(run.warehouse)


def _compute_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    wide_df = df.agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return wide_df.unpivot([], list(metrics), "metric", "value")


def compute_summary_metrics(analyses: Tables) -> DataFrame:
    """Summarise the five stored analyses as (`metric`, `value`) rows."""
    rank = F.col("hour_rank")
    mean_kmh = F.avg("speed_kmh")
    stddev_kmh = F.stddev_samp("speed_kmh")
    return union_all(
        [
            _compute_metrics(
                analyses["peak_hours"],
                busiest_hour=F.min_by("hour", rank),
                top_ten_hour_trips=grand_total(
                    F.when(rank <= 10, F.col("total_trips"))
                ),
            ),
            _compute_metrics(
                analyses["churn_risk_observed"],
                flagged_months=F.count("*"),
                flagged_drivers=F.count_distinct("driver_id"),
            ),
            _compute_metrics(
                analyses["spend_quartiles"].filter("is_vip"),
                vip_customers=F.count("*"),
                vip_spend=grand_total("total_spend"),
            ),
            _compute_metrics(
                analyses["flag_speeds"],
                mean_kmh=mean_kmh,
                stddev_kmh=stddev_kmh,
                threshold_kmh=mean_kmh + 2 * stddev_kmh,
                outliers=F.count_if("is_outlier"),
            ),
            _compute_metrics(
                analyses["demand_features_observed"], feature_rows=F.count("*")
            ),
        ]
    )

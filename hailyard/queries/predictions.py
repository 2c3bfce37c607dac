"""Forecasts, predictions and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from hailyard.models import (
    demand_sequence,
    driver_churn,
    regression,
    repositioning,
    zone_forecast,
    zones,
)
from hailyard.queries.defaults import DISPATCH_TIME
from hailyard.sources.tables import TableFolder, load


def demand_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return linear regression forecasts and actual demand for each of the last 336 hours."""
    return regression.demand_regression(load(spark, folder, "trips"))


def demand_sequence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return recurrent neural network forecasts and actual demand for each of the last 336 hours."""
    return demand_sequence.demand_sequence_model(TableFolder(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast pickups per grid cell for each of the last 336 hours."""
    return zone_forecast.zone_demand_forecast(load(spark, folder, "trips"))


def driver_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each driver's probability of churn, defined as no completed trips in the latest month."""
    return driver_churn.driver_churn_model(TableFolder(spark, folder))


def pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster pickup locations into 12 demand zones and assign each trip to a zone."""
    return zones.pickup_zones(load(spark, folder, "trips"))


def driver_repositioning(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend where to reposition available drivers before the evening rush hour."""
    return repositioning.driver_repositioning(TableFolder(spark, folder), DISPATCH_TIME)

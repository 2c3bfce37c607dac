"""An LSTM forecast of next-hour demand, with distributed training.

Spark builds one example per hour from the hourly features and partitions the examples into shards of bounded size. In
each pass, every shard trains a model replica on all of its examples, and Spark averages the replicas' weights to
initialize the next pass (local SGD). Only the weights are collected to the driver.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailyard.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    day_and_hour_columns,
    in_hour_range,
)
from hailyard.functions.money import safe_divide
from hailyard.models import lstm
from hailyard.models.holdout import split
from hailyard.operators.demand import (
    driver_hours,
    get_hour_range,
    fill_missing_hours,
    hour_totals,
)
from hailyard.plans.ordered import with_overlapping_blocks
from hailyard.plans.scratch import materialize
from hailyard.sources.tables import Tables, empty_dataframe

LOOKBACK_HOURS = 24
MIN_SHARDS = 4
EXAMPLES_PER_SHARD = 2048
EPOCHS_PER_PASS = 4
LEARNING_RATES = (0.02, 0.01, 0.005, 0.002)

FEATURE_COLUMNS = ("root_trips", "root_drivers", "log_fare")
INPUT_SIZE = len(FEATURE_COLUMNS) + HOURS_PER_DAY + DAYS_PER_WEEK
OUTPUT_COLUMNS = ["hour_index", "trips", "prev_hour_trips"]

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(lstm)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def demand_sequence_model(tables: Tables) -> DataFrame:
    """Forecast each of the last 336 hours from the 24 hours before it, with an LSTM trained on the earlier hours.

    The features are each hour's completed trips, distinct drivers and mean fare, plus the next hour's time of week.
    Returns an empty DataFrame if there is less than two weeks of training data.
    """
    totals = materialize(
        hour_totals(driver_hours(tables["trips"], tables["vehicles"])).where(
            F.col("trips") > 0
        )
    )
    train_hours, holdout_hours = split(get_hour_range(totals)[LOOKBACK_HOURS:])
    if not train_hours:
        schema = "day date, hour int, trips bigint, prev_hour_trips bigint, predicted_trips double"
        return empty_dataframe(totals.sparkSession, schema)

    series = _build_feature_series(totals, train_hours)
    moments = (
        series.where("is_taught")
        .agg(*(F.struct(F.avg(c), F.stddev_pop(c)) for c in FEATURE_COLUMNS))
        .first()
    )
    scales = {
        name: (mean, std or 1.0) for name, (mean, std) in zip(FEATURE_COLUMNS, moments)
    }
    standardized = series.withColumns(
        {name: (F.col(name) - mu) / sigma for name, (mu, sigma) in scales.items()}
    )

    examples = materialize(
        _build_examples(standardized).where(
            F.col("is_taught") | in_hour_range(holdout_hours)
        )
    )
    weights = _train(examples.where("is_taught"))
    mean, std = scales["root_trips"]
    predicted = F.greatest(F.col("output") * std + mean, F.lit(0)) ** 2
    return _with_predictions(
        examples.where(in_hour_range(holdout_hours)), weights
    ).select(
        *day_and_hour_columns(),
        "trips",
        "prev_hour_trips",
        predicted.alias("predicted_trips")
    )


def _build_feature_series(totals: DataFrame, train_hours: range) -> DataFrame:
    """Build a gap-filled hourly series with FEATURE_COLUMNS and an `is_taught` flag marking the training set.

    Square roots stabilize the variance across quiet and busy hours, and the log limits the effect of mistyped fares.
    """
    return fill_missing_hours(totals).withColumns(
        {
            "root_trips": F.sqrt("trips"),
            "root_drivers": F.sqrt("unique_drivers"),
            "log_fare": F.log1p(
                F.greatest(safe_divide(F.col("revenue"), F.col("fares")), F.lit(0))
            ),
            "is_taught": in_hour_range(train_hours),
        }
    )


def _build_examples(series: DataFrame) -> DataFrame:
    """Build one example per hour with its `trips`, the standardized `target` and the lookback features in `history`."""
    lookback_window = (
        Window.partitionBy("block")
        .orderBy("hour_index")
        .rowsBetween(-LOOKBACK_HOURS, -1)
    )
    return (
        with_overlapping_blocks(series, LOOKBACK_HOURS)
        .withColumn(
            "history",
            F.flatten(F.collect_list(F.array(*FEATURE_COLUMNS)).over(lookback_window)),
        )
        .where("is_own_block")
        .select(
            *OUTPUT_COLUMNS, "is_taught", F.col("root_trips").alias("target"), "history"
        )
    )


def _build_input_sequences(examples: pd.DataFrame) -> np.ndarray:
    """Build the LSTM input: each past hour's features, plus the following hour's one-hot hour of day and weekday."""
    features = np.stack(examples["history"].tolist()).reshape(
        -1, LOOKBACK_HOURS, len(FEATURE_COLUMNS)
    )
    next_hours = examples["hour_index"].to_numpy()[:, None] + np.arange(
        1 - LOOKBACK_HOURS, 1
    )
    day, hour = np.divmod(next_hours, HOURS_PER_DAY)
    return np.concatenate(
        [
            features,
            np.eye(HOURS_PER_DAY)[hour],
            np.eye(DAYS_PER_WEEK)[day % DAYS_PER_WEEK],
        ],
        axis=2,
    )


def _train(examples: DataFrame) -> np.ndarray:
    n_shards = max(MIN_SHARDS, math.ceil(examples.count() / EXAMPLES_PER_SHARD))
    sharded = examples.withColumn(
        "shard", F.pmod(F.hash("hour_index"), n_shards)
    ).repartitionById(n_shards, "shard")
    weights = lstm.initial_weights(INPUT_SIZE)
    for pass_index, lr in enumerate(LEARNING_RATES):
        weights = _train_and_average(sharded, weights, lr, pass_index)
    return weights


def _train_and_average(
    sharded: DataFrame, weights: np.ndarray, lr: float, pass_index: int
) -> np.ndarray:
    """Run one pass of local SGD. Examples are sorted and batches are seeded, so task retries are deterministic."""

    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("hour_index")
        seed = [pass_index, int(shard["shard"].iloc[0])]
        trained = lstm.train(
            weights,
            _build_input_sequences(shard),
            shard["target"].to_numpy(),
            EPOCHS_PER_PASS,
            lr,
            seed,
        )
        return pd.DataFrame({"position": np.arange(len(trained)), "weight": trained})

    replicas = sharded.groupBy("shard").applyInPandas(
        train_shard, "position long, weight double"
    )
    return np.array(
        [
            weight
            for _, weight in sorted(
                replicas.groupBy("position").avg("weight").collect()
            )
        ]
    )


def _with_predictions(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[OUTPUT_COLUMNS].assign(
                output=lstm.predict(weights, _build_input_sequences(batch))
            )

    return examples.mapInPandas(
        predict_batches,
        "hour_index long, trips long, prev_hour_trips long, output double",
    )

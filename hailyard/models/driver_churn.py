"""Driver churn model: predict which drivers will complete no trips next month."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.functions.clock import month_label, month_of
from hailyard.functions.money import coalesce_zero
from hailyard.functions.trips import is_completed
from hailyard.operators.rules import LOWEST_SCORE
from hailyard.plans.combine import sum_of
from hailyard.plans.scratch import materialize
from hailyard.sources.tables import Tables

# Trip count predicts churn in any month. The other features are unreliable in atypical or incomplete months, so a
# strong ridge penalty shrinks their weights. Scaling a feature up leaves it almost unregularized.
REG_PARAM = 0.15
FEATURE_SCALES = {
    "log_trips": 20,
    "log_late_trips": 1,
    "log_trips_before": 1,
    "log_idle_days": 1,
    "log_low_scores": 1,
}

LATE_DAYS = 10
LOW_SCORE = 2


def driver_churn_model(tables: Tables) -> DataFrame:
    """Return the latest month's `churned` label and churn probability for each driver active in the previous month.

    A logistic regression is trained on all earlier pairs of months to predict next-month churn from monthly activity.
    Training excludes all data from the latest month, and driver status is not used as a feature.
    """
    monthly_features = materialize(_build_monthly_features(tables))
    next_month = F.add_months("month", 1)
    latest_month = monthly_features.agg(F.max("month")).scalar()
    return monthly_features.filter(next_month == latest_month).select(
        "driver_id",
        month_label(next_month).alias("month"),
        F.col("trips").alias("prev_trips"),
        "churned",
        _fit(monthly_features.filter(next_month < latest_month)).alias(
            "churn_probability"
        ),
    )


def _build_monthly_features(tables: Tables) -> DataFrame:
    """Build features per driver and active month, labelled `churned` if the next month has no completed trips."""
    days_left = F.datediff(F.last_day(F.to_date("start_ts")), F.to_date("start_ts"))
    activity = (
        tables["trips"]
        .filter(is_completed())
        .groupBy("vehicle_id", month_of("start_ts").alias("month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(days_left < LATE_DAYS).alias("late"),
            F.min(days_left).alias("idle"),
        )
        .join(tables["vehicles"].select("vehicle_id", "driver_id"), "vehicle_id")
        .groupBy("driver_id", "month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("late").alias("late"),
            F.min("idle").alias("idle"),
        )
        .join(tables["drivers"], "driver_id", "left_semi")
    )
    low_score_counts = (
        tables["ratings"]
        .filter(F.col("score").between(LOWEST_SCORE, LOW_SCORE))
        .groupBy("driver_id", month_of("rated_ts").alias("month"))
        .agg(F.count("*").alias("low_scores"))
    )

    def trips_at_offset(month_offset: int) -> Column:
        other = F.lead(F.struct("month", "trips"), month_offset).over(
            Window.partitionBy("driver_id").orderBy("month")
        )
        return F.when(
            other["month"] == F.add_months("month", month_offset), other["trips"]
        ).otherwise(0)

    return activity.join(low_score_counts, ["driver_id", "month"], "left").select(
        "driver_id",
        "month",
        "trips",
        (trips_at_offset(1) == 0).alias("churned"),
        F.log("trips").alias("log_trips"),
        F.log1p("late").alias("log_late_trips"),
        F.log1p(trips_at_offset(-1)).alias("log_trips_before"),
        F.log1p("idle").alias("log_idle_days"),
        F.log1p(coalesce_zero("low_scores")).alias("log_low_scores"),
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the churn probability as a column expression over the features."""
    num_examples, num_churned = examples.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_examples):
        # With only one class, fall back to a smoothed churn rate that is lower for drivers with more trips.
        return (num_churned + 1) / (num_examples + 2) / F.sqrt("trips")

    features = [F.col(name) * scale for name, scale in FEATURE_SCALES.items()]
    training_data = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REG_PARAM, standardization=False).fit(
        training_data
    )
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-(model.intercept + sum_of(terms))))

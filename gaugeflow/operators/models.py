"""Feature engineering, training and scoring for the water level forecast and warning classifier.

Neither model has look-ahead leakage: no feature uses a reading later than the current row.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from gaugeflow.functions.numbers import clamp, flag
from gaugeflow.functions.times import HOUR, follows_within
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import with_lag_lead
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.scratch import materialized

FORECAST_FEATURES = ("trend", "spike", "slow_change")
WARNING_FEATURES = ("relative_level", "is_high_risk", "record_share")

# Number of readings used to compute forecast features, including the current one.
FORECAST_READINGS = 3

# Readings further apart than this are treated as unrelated.
FORECAST_HORIZON = 24 * HOUR

# Maximum lookback needed to compute forecast features.
LOOKBACK = (FORECAST_READINGS - 1) * FORECAST_HORIZON

# Longest gap over which a river's level trend tends to persist.
MAX_TREND_GAP = 2 * HOUR

# Largest change between two readings, in metres, that counts as a normal rise or fall.
SPIKE_THRESHOLD = 0.3


def build_forecast_examples(readings: DataFrame) -> DataFrame:
    """Add forecast features to each reading, plus `next_level` and `next_time` within the horizon.

    The latest level change maps to one of three features, because each case behaves differently:
    a normal change tends to continue, a sudden jump after stable readings is a sensor spike that
    will revert, and a change over a long gap partly reverts.
    """
    lag_lead_df = with_lag_lead(
        readings.select(*READING_COLUMNS),
        "station_id",
        "reading_datetime",
        {
            "level_before_last": ("water_level", -2),
            "time_before_last": ("reading_datetime", -2),
            "last_level": ("water_level", -1),
            "last_time": ("reading_datetime", -1),
            "next_level": ("water_level", 1),
            "next_time": ("reading_datetime", 1),
        },
    )
    change = col("water_level") - col("last_level")
    previous_change = when(
        follows_within("time_before_last", "last_time", FORECAST_HORIZON),
        col("last_level") - col("level_before_last"),
    ).otherwise(0.0)
    is_recent = follows_within("last_time", "reading_datetime", MAX_TREND_GAP)
    is_long_gap = ~is_recent & follows_within(
        "last_time", "reading_datetime", FORECAST_HORIZON
    )
    is_spike = F.abs(change) > SPIKE_THRESHOLD + 5 * F.abs(previous_change)
    reverts_spike = (change * previous_change < 0) & (
        F.abs(previous_change) > SPIKE_THRESHOLD
    )
    clamped_change = clamp(change, -SPIKE_THRESHOLD, SPIKE_THRESHOLD)
    has_next = follows_within("reading_datetime", "next_time", FORECAST_HORIZON)
    return lag_lead_df.select(
        *READING_COLUMNS,
        when(is_recent & ~is_spike & ~reverts_spike, clamped_change)
        .otherwise(0.0)
        .alias("trend"),
        when(is_recent & is_spike, change).otherwise(0.0).alias("spike"),
        when(is_long_gap, clamp(change, -1.0, 1.0)).otherwise(0.0).alias("slow_change"),
        when(has_next, col("next_level")).alias("next_level"),
        when(has_next, col("next_time")).alias("next_time"),
    )


def fit_forecast(examples: DataFrame) -> PipelineModel:
    """Fit a least-squares regression that predicts the next change in level.

    Examples are grouped by their features rounded to the millimetre, with the mean change as the
    label and the count as the weight. Levels are bounded, so the number of groups is bounded too.
    """
    rounded_features = [
        (rint(col(name) * 1000) / 1000).alias(name) for name in FORECAST_FEATURES
    ]
    weighted_df = examples.groupBy(*rounded_features).agg(
        avg(col("next_level") - col("water_level")).alias("label"),
        count("*").alias("weight"),
    )
    # Light regularization keeps the normal equations solvable when a feature is always zero.
    regression = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    return _fit_pipeline(regression, FORECAST_FEATURES, weighted_df)


def predict_levels(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the readings with their `next_level`, if known, and the model's `predicted_level`."""
    predicted_level = (col("water_level") + col("prediction")).alias("predicted_level")
    return model.transform(examples).select(
        *READING_COLUMNS, "next_level", predicted_level
    )


def build_warning_examples(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Return fact rows for stations with a typical range, with features normalized per station.

    Features are coarsely binned to keep the number of distinct training examples small.
    """
    typical_ranges = stations.select(
        "station_key", "typical_low", "typical_high"
    ).dropna()
    joined_df = lookup_join(
        levels, typical_ranges, ["station_key"], ["reading_datetime"], how="inner"
    )
    low = col("typical_low")
    high = col("typical_high")
    relative_level = coalesce(
        try_divide(col("water_level") - high, F.abs(high - low)), lit(0.0)
    )
    return joined_df.select(
        *levels.columns,
        (rint(clamp(relative_level, -2.0, 2.0) * 50) / 50).alias("relative_level"),
        (rint(col("risk_score") / 2) / 50).alias("record_share"),
    )


def fit_warning_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `under_warning`.

    Identical examples are aggregated into one weighted row, so only the aggregation scans the full
    dataset. The solver iterates over a few thousand rows regardless of input size.
    """
    label = col("under_warning").alias("label")
    weighted_df = examples.groupBy(*WARNING_FEATURES, label).agg(
        count("*").alias("weight")
    )
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, tol=1e-4, weightCol="weight"
    )
    return _fit_pipeline(regression, WARNING_FEATURES, weighted_df)


def predict_warnings(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `warning_probability` and `predicted_warning` (1 if the probability is at least 0.5)."""
    probability = vector_to_array(col("probability"))[1].alias("warning_probability")
    scored_df = model.transform(examples).select(*examples.columns, probability)
    return scored_df.withColumn(
        "predicted_warning", flag(col("warning_probability") >= 0.5)
    )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Compare forecast RMSE and MAE with a persistence baseline that repeats the current level."""

    def build_error_metrics(prediction_col: str) -> dict[str, Column]:
        error = col(prediction_col) - col("next_level")
        return {"rmse": sqrt(avg(error * error)), "mae": avg(F.abs(error))}

    return _compare_with_baseline(
        predictions,
        build_error_metrics("water_level"),
        build_error_metrics("predicted_level"),
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compare the classifier's confusion matrix with a baseline that predicts `is_high_risk`."""

    def build_confusion_matrix(prediction_col: str) -> dict[str, Column]:
        predicted = col(prediction_col) == 1
        actual = col("under_warning") == 1
        return {
            "true_positives": count_if(predicted & actual),
            "false_positives": count_if(predicted & ~actual),
            "false_negatives": count_if(~predicted & actual),
            "true_negatives": count_if(~predicted & ~actual),
        }

    return _compare_with_baseline(
        predictions,
        build_confusion_matrix("is_high_risk"),
        build_confusion_matrix("predicted_warning"),
    )


def _fit_pipeline(
    estimator: Estimator, feature_cols: Sequence[str], weighted_df: DataFrame
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    pipeline = Pipeline(stages=[assembler, estimator])
    with materialized(weighted_df) as training_df:
        if not training_df.isEmpty():
            return pipeline.fit(training_df)
    # With no training data, fit on a dummy row so the model predicts no change and no warning.
    dummy_row = {**dict.fromkeys(weighted_df.columns, lit(0.0)), "weight": lit(1.0)}
    return pipeline.fit(weighted_df.sparkSession.range(1).withColumns(dummy_row))


def _compare_with_baseline(
    predictions: DataFrame,
    baseline_metrics: dict[str, Column],
    model_metrics: dict[str, Column],
) -> DataFrame:
    metrics = [
        struct(
            lit(name).alias("metric"),
            count("*").alias("test_rows"),
            baseline_metrics[name].cast("double").alias("baseline_value"),
            model_metrics[name].cast("double").alias("model_value"),
        )
        for name in baseline_metrics
    ]
    return predictions.agg(array(*metrics).alias("metrics")).select(inline("metrics"))

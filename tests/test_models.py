"""Tests that the models avoid leaking future data and handle limited training data."""

import math

import pytest

from gaugeflow.operators import facts, models
from gaugeflow.plans import training
from tests.build import (
    READINGS_DDL,
    at,
    make_df,
    random_series,
    make_series_df,
    collect_tuples,
)

CUTOFF = at(hours=200)
SCALES_DDL = """
    station_key string, typical_low double, typical_high double, max_on_record_value double"""


def make_sine_readings(station_id, hours):
    return [(station_id, at(hours=hour), 1 + math.sin(hour / 12)) for hour in hours]


def load_forecast_model(lake):
    return training.load_model(
        lake.spark, lake.model_path(training.FORECAST_MODEL_NAME)
    )


def test_forecast_features_do_not_leak_future_readings(spark):
    full_series = random_series(seed=6)
    truncated_series = {
        station_id: rows[: len(rows) // 2] for station_id, rows in full_series.items()
    }
    columns = ("station_id", "reading_datetime", *models.FORECAST_FEATURES)
    truncated_features, full_features = (
        set(
            collect_tuples(
                models.build_forecast_examples(make_series_df(spark, series)), *columns
            )
        )
        for series in (truncated_series, full_series)
    )
    assert truncated_features < full_features


def test_forecast_trains_only_on_rows_before_cutoff_and_saves_model(spark, lake):
    def train(holdout_rows):
        readings_df = make_df(
            spark, READINGS_DDL, make_sine_readings("A", range(200)) + holdout_rows
        )
        predictions_df = training.train_forecast(lake, readings_df, CUTOFF)
        return predictions_df, load_forecast_model(lake).stages[-1].coefficients

    predictions_df, weights = train(make_sine_readings("unseen", range(200, 300)))
    _, other_weights = train([("A", at(hours=hour), 40.0) for hour in range(200, 210)])
    assert list(weights) == pytest.approx(list(other_weights))
    for metric in models.evaluate_forecast(predictions_df).collect():
        assert metric.test_rows == 99
        assert metric.model_value < metric.baseline_value / 4


def test_holdout_predictions_use_history_from_before_cutoff(spark, lake):
    boundary_readings = [
        (at(hours=hour), level) for hour, level in ((176, 2.0), (199, 1.0), (200, 2.0))
    ]
    series = {
        **random_series(seed=7),
        "across": [*boundary_readings, (at(hours=201), 2.0)],
    }
    readings_df = make_series_df(spark, series)
    predictions_df = training.train_forecast(lake, readings_df, CUTOFF)
    examples_df = models.build_forecast_examples(readings_df).dropna(
        subset=["next_level"]
    )
    holdout_df = examples_df.filter(examples_df.reading_datetime >= CUTOFF)
    model = load_forecast_model(lake)
    assert collect_tuples(predictions_df) == collect_tuples(
        models.predict_levels(model, holdout_df)
    )


def test_forecast_falls_back_to_current_level_without_training_rows(spark, lake):
    readings_df = make_df(spark, READINGS_DDL, make_sine_readings("A", range(200, 205)))
    predictions = training.train_forecast(lake, readings_df, CUTOFF).collect()
    assert [row.predicted_level - row.water_level for row in predictions] == [0] * 4


@pytest.mark.parametrize(
    ("label", "expected"), [("0", {0}), ("1", {1}), ("is_high_risk", {0, 1})]
)
def test_classifier_predicts_labels_seen_in_training(spark, lake, label, expected):
    stations_df = make_df(spark, SCALES_DDL, [("A", 0.0, 1.5, 3.0), ("unscaled",)])
    readings_df = make_df(
        spark,
        READINGS_DDL,
        make_sine_readings("A", range(300))
        + make_sine_readings("unscaled", range(300)),
    )
    labelled_df = facts.build_water_level_fact(readings_df, stations_df).selectExpr(
        "*", f"{label} AS under_warning"
    )
    predictions = training.train_classifier(
        lake, labelled_df, stations_df, CUTOFF
    ).collect()
    assert len(predictions) == 100
    assert {row.predicted_warning for row in predictions} == expected
    assert all(row.predicted_warning == row.under_warning for row in predictions)


def test_loading_model_fails_before_training(lake):
    with pytest.raises(FileNotFoundError, match="has been trained"):
        load_forecast_model(lake)

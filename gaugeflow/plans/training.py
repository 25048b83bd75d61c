"""Jobs that train and save models on data before a cutoff and score data from the cutoff on."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, lit, sequence

from gaugeflow.functions.times import month_columns, period_index
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import facts, models
from gaugeflow.operators.entities import FLOOD_AREAS, READINGS, WARNINGS
from gaugeflow.operators.series import latest_per_key
from gaugeflow.operators.warning_periods import label_readings, warning_periods
from gaugeflow.sources import files
from gaugeflow.sources.scratch import materialize, materialized

FORECAST_MODEL_NAME = "level_forecast"
CLASSIFIER_MODEL_NAME = "flood_risk_classifier"


def train_models(lake: Lakehouse, cutoff: datetime) -> DataFrame:
    """Train both models on the stored tables, save them and return their evaluation metrics."""
    stations = lake.dim_stations.read()
    periods = warning_periods(
        lake.silver(WARNINGS).read(), lake.silver(FLOOD_AREAS).read()
    )
    labelled = label_readings(lake.fact_water_levels.read(), stations, periods)
    return evaluate_models(
        train_forecast(lake, lake.silver(READINGS).read(), cutoff),
        train_classifier(lake, labelled, stations, cutoff),
    )


def score_latest(lake: Lakehouse) -> None:
    """Score each station's latest reading with the saved models, then write and register the results."""
    key_columns = ["station_id"]
    order_columns = ["reading_datetime"]
    readings = lake.silver(READINGS).read()
    stations = lake.dim_stations.read()
    recent = latest_per_key(
        readings, key_columns, order_columns, count=models.FORECAST_READINGS
    )
    latest = materialize(
        latest_per_key(
            models.build_forecast_examples(recent), key_columns, order_columns
        )
    )
    forecast_model = load_model(lake.spark, lake.model_path(FORECAST_MODEL_NAME))
    lake.level_forecasts.overwrite(models.predict_levels(forecast_model, latest))

    examples = models.build_warning_examples(
        facts.build_water_level_fact(latest, stations), stations
    )
    classifier = load_model(lake.spark, lake.model_path(CLASSIFIER_MODEL_NAME))
    lake.warning_forecasts.overwrite(models.predict_warnings(classifier, examples))
    for table in (lake.level_forecasts, lake.warning_forecasts):
        lake.catalog.register_table(table)


def write_predictions(lake: Lakehouse, model: PipelineModel, since: datetime) -> None:
    """Overwrite the predictions table with a forecast for every silver reading from `since` on."""
    lake.level_predictions.overwrite(
        _build_predictions(model, _read_forecast_inputs(lake, since), since)
    )


def refresh_predictions(
    lake: Lakehouse, model: PipelineModel, since: datetime, changed: DataFrame
) -> None:
    """Rescore changed readings and their dependents, and upsert the predictions.

    A changed reading is the label of the previous reading and a feature input to later ones. These
    dependencies span only a few forecast horizons, so only those periods are read for each station.
    """
    join_keys = ["station_id", "period"]
    lookback_periods = models.LOOKBACK // models.FORECAST_HORIZON
    period = period_index("reading_datetime", models.FORECAST_HORIZON).alias("period")
    offset = explode(
        sequence(lit(-1 - lookback_periods), lit(lookback_periods + 1))
    ).alias("step")
    required_periods = (
        changed.select("station_id", period)
        .distinct()
        .select("*", offset)
        .groupBy("station_id", (col("period") + col("step")).alias("period"))
        .agg(bool_or(col("step").between(-1, lookback_periods)).alias("is_affected"))
    )

    def filter_to_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
        # A station has few readings per period, so the join keys are not skewed enough to need salting.
        return df.select("*", period).join(periods, join_keys, "left_semi")

    with materialized(required_periods) as periods:
        scored = _build_predictions(
            model, filter_to_periods(_read_forecast_inputs(lake, since), periods), since
        )
        with materialized(
            filter_to_periods(scored, periods.filter("is_affected"))
        ) as updates:
            lake.level_predictions.merge(updates, READINGS.key)
    lake.catalog.refresh(lake.level_predictions)


def train_forecast(
    lake: Lakehouse,
    readings: DataFrame,
    cutoff: datetime,
    scoring_readings: DataFrame | None = None,
) -> DataFrame:
    """Train and save the next-level forecast model and return its predictions from the cutoff on.

    To prevent leakage, readings from the cutoff on are excluded from training, even as labels.
    `scoring_readings` is an optional, cheaper source of the readings to score, starting `LOOKBACK`
    before the cutoff.
    """

    def build_labelled_examples(df: DataFrame) -> DataFrame:
        return models.build_forecast_examples(df).filter("next_level IS NOT NULL")

    time = col("reading_datetime")
    model = models.fit_forecast(build_labelled_examples(readings.filter(time < cutoff)))
    save_model(lake, FORECAST_MODEL_NAME, model)
    scoring_readings = readings if scoring_readings is None else scoring_readings
    holdout = build_labelled_examples(
        scoring_readings.filter(time >= cutoff - models.LOOKBACK)
    ).filter(time >= cutoff)
    return models.predict_levels(model, holdout)


def train_classifier(
    lake: Lakehouse, labelled: DataFrame, stations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train and save the warning classifier and return its predictions from the cutoff on."""
    examples = models.build_warning_examples(labelled, stations)
    time = col("reading_datetime")
    model = models.fit_warning_classifier(examples.filter(time < cutoff))
    save_model(lake, CLASSIFIER_MODEL_NAME, model)
    return models.predict_warnings(model, examples.filter(time >= cutoff))


def evaluate_models(forecasts: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return holdout metrics for both models, each compared with a simple baseline."""
    forecast_metrics = models.evaluate_forecast(forecasts).select(
        lit(FORECAST_MODEL_NAME).alias("model_name"), "*"
    )
    return forecast_metrics.union(
        models.evaluate_classifier(classifications).select(
            lit(CLASSIFIER_MODEL_NAME), "*"
        )
    )


def save_model(lake: Lakehouse, name: str, model: PipelineModel) -> None:
    """Save a new version of a model, retaining earlier versions."""
    version_path = f"{lake.model_path(name)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(version_path)
    files.make_dirs(lake.spark, f"{version_path}/complete")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version under `path` that has a completion marker."""
    for version_path in reversed(files.list_dir(spark, path)):
        if files.exists(spark, f"{version_path}/complete"):
            return PipelineModel.load(version_path)
    raise FileNotFoundError(f"no model has been trained in {path}")


def _read_forecast_inputs(lake: Lakehouse, since: datetime) -> DataFrame:
    """Read the silver readings needed to predict from `since` on, including the lookback window."""
    start = (since - models.LOOKBACK).astimezone(UTC)
    partition_filter = col("year") * 12 + col("month") >= start.year * 12 + start.month
    return (
        lake.silver(READINGS)
        .read()
        .filter(partition_filter & (col("reading_datetime") >= start))
    )


def _build_predictions(
    model: PipelineModel, readings: DataFrame, since: datetime
) -> DataFrame:
    examples = models.build_forecast_examples(readings).filter(
        col("reading_datetime") >= since
    )
    return models.predict_levels(model, examples).withColumns(
        month_columns("reading_datetime")
    )

"""Train, evaluate and apply models that forecast each user's CPU, RAM and disk demand."""

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.sql import with_column_exprs
from fleetfit.operators import features, forecast, series_models
from fleetfit.operators.features import SERIES_KEYS
from fleetfit.runtime import materialize
from fleetfit.sources.history_files import (
    parse_archived_lines,
    bad_lines,
    select_valid_samples,
)
from fleetfit.sources.models import get_weekly_models
from fleetfit.sources.workspace import DataLocation, Workspace

HORIZON_STEPS = 10
POOLED_MODELS = "pooled_models"


def lag_features(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Build the training rows: each usage sample with its ten previous values as lag features."""
    return features.lag_features(
        Workspace(spark, data_dir, out_dir).table("usage_samples")
    )


def latest_features(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Build one scoring row per usage series from its ten latest values."""
    return features.latest_features(
        Workspace(spark, data_dir, out_dir).table("usage_samples")
    )


def forecast_error(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute the error of the last-value baseline forecast, per series and per resource."""
    usage = Workspace(spark, data_dir, out_dir).table("usage_samples")
    return forecast.error_by_series_and_resource(forecast.last_value_predictions(usage))


def train_forecaster(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Train and save one boosted-tree forecaster per resource on the pooled history of all users.

    The returned error metrics are computed after reloading the models from the store.
    """
    tables = Workspace(spark, data_dir, out_dir)
    training_sets = _train_and_save(tables)
    return training_sets.errors(_load_or_train_models(tables))


def _train_and_save(tables: Workspace) -> forecast.TrainingSets:
    training_sets = forecast.TrainingSets(
        features.lag_features(tables.table("usage_samples"))
    )
    with tables.publish() as draft:
        draft.marks[POOLED_MODELS] = tables.new_folder("models")
        training_sets.fit().save(tables.spark, draft.marks[POOLED_MODELS])
    return training_sets


def _load_or_train_models(tables: Workspace) -> forecast.Forecasters:
    """Load the pooled models from the store, training them first if none are saved."""
    if POOLED_MODELS not in tables.marks:
        _train_and_save(tables)
    return forecast.Forecasters.load(tables.spark, tables.marks[POOLED_MODELS])


def forecast_usage(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Forecast the next sample of every series with the saved models, and store the forecasts."""
    tables = Workspace(spark, data_dir, out_dir)
    forecasts = forecast.forecast_usage(
        tables.table("usage_samples"), _load_or_train_models(tables)
    )
    with tables.publish() as draft:
        return draft.replace("forecasts", forecasts)


def forecast_horizon(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    steps: int = HORIZON_STEPS,
) -> DataFrame:
    """Recursively forecast every series ``steps`` samples ahead, feeding predictions back as lags."""
    tables = Workspace(spark, data_dir, out_dir)
    forecasts = forecast.forecast_horizon(
        tables.table("usage_samples"), _load_or_train_models(tables), steps
    )
    return forecasts.select(*SERIES_KEYS, "step", "method", "forecast")


def forecast_backtest(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest over the usage history with weekly retraining."""
    tables = Workspace(spark, data_dir, out_dir)
    samples = forecast.placed_samples(tables.table("usage_samples"))
    with tables.publish() as draft:
        weekly_models = get_weekly_models(
            draft, "backtest_models", samples, forecast.weeks_of(samples)
        )
    return forecast.backtest(samples, weekly_models)


def compare_forecasters(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Rank boosted trees, random forest, linear regression and last value by held-out error."""
    usage = Workspace(spark, data_dir, out_dir).table("usage_samples")
    return forecast.compare_forecasters(features.lag_features(usage))


def linear_forecaster(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Fit a ten-lag least-squares model per series with enough data, and forecast its next sample."""
    tables = Workspace(spark, data_dir, out_dir)
    windows = features.build_series_windows(tables.table("usage_samples"))
    models = series_models.fit_series_lines(windows)
    models = models.select(
        *SERIES_KEYS, "n_frames", "intercept", "weights", "train_rmse", "forecast"
    )
    with tables.publish() as draft:
        return draft.replace("linear_models", models)


def forecast_usage_per_series(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Fit a separate boosted-tree model to each series and forecast its next sample."""
    tables = Workspace(spark, data_dir, out_dir)
    models = series_models.fit_series_trees(
        features.build_series_windows(tables.table("usage_samples"))
    )
    with tables.publish() as draft:
        saved_models = draft.replace("own_models", models)
        return draft.replace(
            "own_forecasts", series_models.series_forecasts(saved_models)
        )


def history_model_training(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Train and save a boosted-tree model per user and resource from the archived history files."""
    tables = Workspace(spark, data_dir, out_dir)
    lines = materialize(parse_archived_lines(tables.table("history_files")))
    # History files have no sequence numbers, so break timestamp ties by usage value.
    samples = with_column_exprs(select_valid_samples(lines), seq="usage")
    models = series_models.fit_series_trees(features.build_series_windows(samples))
    with tables.publish() as draft:
        saved_models = draft.replace("history_models", models)
        series_models.check_reloaded(saved_models)
        metrics = saved_models.selectExpr(
            *SERIES_KEYS,
            "n_samples",
            "n_frames > 0 AS trained",
            "n_frames",
            "label_sd",
            "last_value_rmse",
            "train_rmse",
        )
        draft.write(
            replace={"history_model_errors": metrics, "bad_lines": bad_lines(lines)}
        )
    return tables.table("history_model_errors")

"""Modelling entry points: each takes a session and a source folder.

All of them start from the stored silver table.  Jobs that need the tuned
models call ``tuned_models``, which runs the grid search once per silver
contents and reuses the saved result afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.modeling import features as FE
from pricelake.modeling import forecast as FC
from pricelake.modeling import training as TR
from pricelake.operators.explore import dataset_profile, latest_price, numeric_summary, price_distribution
from pricelake.plans.store import LayerStore
from pricelake.sources.tables import layer_scan, read_table

HORIZON = 365


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return layer_scan(read_table(spark, source_dir, "silver_prices"))


def label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.label_encode(_silver(spark, source_dir))


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.calendar_features(_silver(spark, source_dir))


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.feature_matrix(_silver(spark, source_dir))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.train_test_split(FE.feature_matrix(_silver(spark, source_dir)))


def cv_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.cv_folds(FE.feature_matrix(_silver(spark, source_dir)))


def future_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.future_grid(_silver(spark, source_dir), HORIZON)


def baseline_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.baseline_regression_metrics(FE.feature_matrix(_silver(spark, source_dir)))


def random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.random_forest(FE.feature_matrix(_silver(spark, source_dir)))


def boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.boosted_trees(FE.feature_matrix(_silver(spark, source_dir)))


def tuned_models(spark: SparkSession, source_dir: str) -> tuple[FE.Encoders, DataFrame, TR.Tuned]:
    silver = _silver(spark, source_dir)
    enc = FE.fit_encoders(silver)
    features = FE.feature_matrix(silver, enc)
    return enc, features, TR.grid_search(features)


def cv_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return tuned_models(spark, source_dir)[2].scores


def grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return tuned_models(spark, source_dir)[2].winners


def holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    _, features, tuned = tuned_models(spark, source_dir)
    return TR.holdout_predictions(features, tuned)


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    _, features, tuned = tuned_models(spark, source_dir)
    return FE.regression_metrics(TR.holdout_predictions(features, tuned))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.feature_importance(tuned_models(spark, source_dir)[2].boosted)


def forecast_accuracy_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test errors of both tuned models for each fuel; one error over all fuels mostly shows their price gap."""
    _, features, tuned = tuned_models(spark, source_dir)
    return FE.regression_metrics(TR.holdout_predictions(features, tuned), "fuel_type")


def _forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    enc, features, tuned = tuned_models(spark, source_dir)
    grid = FE.future_grid(silver, HORIZON, enc)
    return FC.forecast_rows(TR.score_grid(grid, tuned.boosted))


def forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scored grid, written once to the work folder and read back."""
    store = LayerStore.create(spark, "forecast")
    _, written = store.staging_table("forecast", _forecast(spark, source_dir))
    return written


def forecast_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = latest_price(read_table(spark, source_dir, "silver_prices"))
    return FC.forecast_comparison(_forecast(spark, source_dir), latest)


def forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.forecast_report(forecast_comparison(spark, source_dir))


def forecast_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.forecast_series(_forecast(spark, source_dir))


def price_forecasting(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole modelling job; returns the forecast report and writes every intermediate.

    Profiles silver, builds features, splits, tunes both families, evaluates
    them against the series-mean baseline, scores the year-ahead grid with
    the boosted model and compares it with current prices.  Every report is
    written under one work folder, so nothing is recomputed for another view.
    """
    stored = read_table(spark, source_dir, "silver_prices")
    silver = layer_scan(stored)
    store = LayerStore.create(spark, "price-forecasting")
    for name, df in (
        ("profile", dataset_profile(silver)),
        ("numeric_summary", numeric_summary(silver)),
        ("price_distribution", price_distribution(silver)),
    ):
        store.staging_table(name, df)
    enc, features, tuned = tuned_models(spark, source_dir)
    metrics = FE.regression_metrics(TR.holdout_predictions(features, tuned)).unionByName(
        FE.baseline_regression_metrics(features)
    )
    store.staging_table("regression_metrics", metrics)
    _, scored = store.staging_table("forecast", FC.forecast_rows(TR.score_grid(FE.future_grid(silver, HORIZON, enc), tuned.boosted)))
    comparison = FC.forecast_comparison(scored, latest_price(stored))
    _, report = store.staging_table("forecast_report", FC.forecast_report(comparison))
    return report

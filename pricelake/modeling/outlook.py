"""Forecasts from models with fixed settings: the year ahead by month, and a test on the latest days.

Each call fits its own models; nothing is searched and no earlier result is
reused.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.modeling import features as FE
from pricelake.modeling import training as TR
from pricelake.modeling import trees
from pricelake.modeling.forecast import forecast_rows
from pricelake.operators.explore import latest_price
from pricelake.plans.store import LayerStore
from pricelake.sources.tables import layer_scan, read_table

SERIES = ["city_id", "fuel_type"]
BACKTEST_SCHEMA = (
    "fuel_type string, model string, n_test long, mae double, rmse double, baseline_mae double, baseline_rmse double"
)


def monthly_outlook(forecast: DataFrame, latest: DataFrame) -> DataFrame:
    """Mean forecast per city, fuel and month beside the current price."""
    month = F.trunc("forecast_date", "month").alias("month")
    months = forecast.groupBy(*SERIES, month).agg(
        F.count("*").cast("int").alias("forecast_days"), F.avg("predicted_price").alias("predicted_avg")
    )
    current = F.col("current_price").cast("double")
    change = F.when(current != 0, (F.col("predicted_avg") - current) / current * 100)
    return months.join(latest.select(*SERIES, "current_price"), SERIES).select(
        *SERIES, "month", "forecast_days", "current_price", "predicted_avg", change.alias("percent_change")
    )


def price_outlook(stored: DataFrame, store: LayerStore, horizon: int = 365) -> DataFrame:
    """Forecast every series ``horizon`` days ahead with boosted trees; returns the monthly outlook.

    The store also receives the daily forecast, the model's test error beside
    that of the series means, and the importance of each feature.
    """
    silver = layer_scan(stored)
    encoders = FE.fit_encoders(silver)
    # Written once, as each of the steps below reads them.
    staging, split = store.staging_table("features", FE.with_split(FE.feature_matrix(silver, encoders)))
    with TR.kept(split.where("split = 'train'")) as train:
        model = trees.fit_boosted(train)
    scored = trees.predict(model, split.where("split = 'test'")).withColumn("model", F.lit("boosted_trees"))
    errors = FE.regression_metrics(scored).unionByName(FE.baseline_regression_metrics(split))
    errors.write.parquet(store.path("regression_metrics"))
    store.drop_staging(staging)
    TR.feature_importance(model).write.parquet(store.path("feature_importance"))
    grid = FE.future_grid(silver, horizon, encoders)
    forecast_rows(TR.score_grid(grid, model)).write.parquet(store.path("forecast"))
    return monthly_outlook(store.spark.read.parquet(store.path("forecast")), latest_price(stored))


def forecast_backtest(stored: DataFrame, days: int = 90) -> DataFrame:
    """Error per fuel of both kinds of model on the last ``days`` days, fitted on the days before.

    The baseline keeps each series' last earlier price.  Series without
    earlier prices are left out; without any the result is empty.
    """
    features = FE.feature_matrix(layer_scan(stored))
    last = features.agg(F.max("applicable_on")).first()[0]
    start = last - _dt.timedelta(days=days - 1) if last else None
    train = features.where(F.col("applicable_on") < F.lit(start))
    if train.isEmpty():
        return stored.sparkSession.createDataFrame([], BACKTEST_SCHEMA)
    kept = latest_price(stored.where(F.col("applicable_on") < F.lit(start)))
    kept = kept.select(*SERIES, F.col("current_price").cast("double").alias("kept"))
    test = features.where(F.col("applicable_on") >= F.lit(start)).join(kept, SERIES)
    scored = [
        trees.predict(fit(train), test).select("fuel_type", F.lit(name).alias("model"), "label", "kept", "prediction")
        for name, fit in (("random_forest", trees.fit_forest), ("boosted_trees", trees.fit_boosted))
    ]
    miss, kept_miss = F.col("label") - F.col("prediction"), F.col("label") - F.col("kept")
    return functools.reduce(DataFrame.unionByName, scored).groupBy("fuel_type", "model").agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(miss)).alias("mae"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
        F.avg(F.abs(kept_miss)).alias("baseline_mae"),
        F.sqrt(F.avg(kept_miss * kept_miss)).alias("baseline_rmse"),
    )


def price_outlook_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_outlook(read_table(spark, source_dir, "silver_prices"), LayerStore.create(spark, "price-outlook"))


def forecast_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_backtest(read_table(spark, source_dir, "silver_prices"))

"""Year-ahead forecast: scored grid, comparison with current prices, report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_FUELS = ("petrol", "diesel")


def forecast_rows(scored_grid: DataFrame) -> DataFrame:
    return scored_grid.select("forecast_date", "city_id", "fuel_type", F.col("predicted_price").cast("double"))


def forecast_comparison(forecast: DataFrame, latest: DataFrame) -> DataFrame:
    """Mean forecast per city and fuel against the current price; only pairs with a current price."""
    mean = forecast.groupBy("city_id", "fuel_type").agg(F.avg("predicted_price").alias("_mean"))
    joined = mean.join(latest.select("city_id", "fuel_type", "current_price"), ["city_id", "fuel_type"], "inner")
    current = F.col("current_price").cast("double")
    diff = F.col("_mean") - current
    return joined.select(
        "city_id",
        "fuel_type",
        "current_price",
        F.round("_mean", 2).alias("predicted_avg"),
        F.round(diff, 2).alias("price_difference"),
        F.when(current != 0, F.round(diff / current * 100, 2)).alias("percent_change"),
    )


def _signed(text: Column, value: Column, zero: str) -> Column:
    return F.when(value > 0, F.concat(F.lit("+"), text)).when(value == 0, F.lit(zero)).otherwise(text)


def forecast_report(comparison: DataFrame, fuels: Sequence[str] = REPORT_FUELS, limit: int = 10) -> DataFrame:
    """Printable rows of the chosen fuels with signed difference and percent as text."""
    diff, pct = F.col("price_difference"), F.col("percent_change")
    rows = comparison.where(F.col("fuel_type").isin(list(fuels))).orderBy("city_id", "fuel_type").limit(limit)
    return rows.select(
        F.col("city_id").alias("city"),
        "fuel_type",
        "current_price",
        "predicted_avg",
        _signed(F.format_string("%.2f", diff), diff, "0.00").alias("price_change"),
        F.when(pct.isNotNull(), F.concat(_signed(pct.cast("string"), pct, "0.0"), F.lit("%"))).alias("change_percent"),
    )


def forecast_series(forecast: DataFrame, fuels: Sequence[str] = REPORT_FUELS) -> DataFrame:
    return forecast.where(F.col("fuel_type").isin(list(fuels))).select(
        "city_id", "fuel_type", "forecast_date", "predicted_price"
    )

"""Catching up on missed days: fetch again the cities whose stored history has gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.plans import refresh as R
from pricelake.plans.store import LayerStore
from pricelake.sources.fetch import Transport
from pricelake.sources.requests import default_locations, request_plan


def missing_days(bronze: DataFrame) -> DataFrame:
    """Per city its first and last stored day, the number of stored ``days`` and of ``missing_days`` between them."""
    n_days = F.count_distinct("applicable_on")
    span = F.date_diff(F.max("applicable_on"), F.min("applicable_on")) + 1
    return bronze.where("city_id is not null").groupBy("city_id").agg(
        F.min("applicable_on").alias("first_day"),
        F.max("applicable_on").alias("last_day"),
        n_days.alias("days"),
        (span - n_days).alias("missing_days"),
    )


def history_backfill(
    store: LayerStore, locations: DataFrame, transport: Transport, params: R.RefreshParams = R.RefreshParams()
) -> DataFrame:
    """Fetch and merge the history of listed cities with gaps; returns what was filled and what is still missing.

    Days outside a city's earlier span are merged too, but not counted.
    """
    locations = default_locations(store.spark) if locations.isEmpty() else locations
    gaps = missing_days(store.read("bronze")).where("missing_days > 0")
    plan = request_plan(locations).where("endpoint_kind = 'history'").join(gaps, "city_id")
    _, plan = store.staging_table("backfill_plan", plan)  # as it was before the merge
    R.extract_to_bronze(store, R.land_payloads(store, plan.select("endpoint"), transport), params)

    cities = plan.select("city_id", "first_day", "last_day", "days", "missing_days").distinct()
    stored = store.read("bronze").select("city_id", "applicable_on").distinct().join(cities, "city_id")
    earlier = F.lag("applicable_on").over(Window.partitionBy("city_id").orderBy("applicable_on"))
    within = stored.where("applicable_on between first_day and last_day")
    return (
        within.withColumn("gap", F.coalesce(F.date_diff("applicable_on", earlier) - 1, F.lit(0)))
        .groupBy("city_id", "days", "missing_days")
        .agg(F.count("*").alias("now"), F.max("gap").cast("long").alias("longest_gap"))
        .withColumn("filled_days", F.col("now") - F.col("days"))
        .select("city_id", "missing_days", "filled_days", (F.col("missing_days") - F.col("filled_days")).alias("still_missing"), "longest_gap")
    )

"""Exploration reports over the stored layers: comparisons, profiles,
distributions, current prices, series and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import json as J
from pricelake.functions.exact import exact_mean
from pricelake.sources.tables import ANALYSIS_COLUMNS

DEFAULT_SERIES_FUELS = ("petrol", "diesel")


def fuel_comparison(silver: DataFrame) -> DataFrame:
    """Per fuel over all of silver: exact mean (2 places), least and greatest price."""
    grouped = silver.groupBy("fuel_type").agg(
        F.sum(F.col("retail_price").cast("decimal(38,2)")).alias("_sum"),
        F.count("retail_price").alias("_n"),
        F.min("retail_price").alias("min_price"),
        F.max("retail_price").alias("max_price"),
    )
    return grouped.select(
        "fuel_type",
        exact_mean(F.col("_sum"), F.col("_n"), 2).cast("decimal(10,2)").alias("avg_price"),
        "min_price",
        "max_price",
    )


def dataset_profile(silver: DataFrame) -> DataFrame:
    """One row: rows, columns, date range, distinct cities and fuels of the analysis scan."""
    return silver.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(ANALYSIS_COLUMNS)).alias("column_count"),
        F.min("applicable_on").alias("first_date"),
        F.max("applicable_on").alias("last_date"),
        F.count_distinct("city_id").alias("city_count"),
        F.count_distinct("fuel_type").alias("fuel_count"),
    )


def numeric_summary(silver: DataFrame) -> DataFrame:
    """Count, exact mean, sample deviation, min and max of price and change (2 places).

    Both columns are summarised in one pass; the one-row result is then
    unpivoted into a row per column.
    """
    aggs = []
    for c in ("retail_price", "price_change"):
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.sum(F.col(c).cast("decimal(38,2)")).alias(f"{c}__sum"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    one = silver.agg(*aggs)
    rows = []
    for c in ("retail_price", "price_change"):
        n = F.col(f"{c}__count")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                n.alias("count"),
                exact_mean(F.col(f"{c}__sum"), n, 2).cast("double").alias("mean"),
                F.when(n > 1, F.round(F.col(f"{c}__std"), 2)).alias("std"),
                F.col(f"{c}__min").cast("double").alias("min"),
                F.col(f"{c}__max").cast("double").alias("max"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _price_counts(silver: DataFrame) -> DataFrame:
    """``(fuel_type, price, weight)``: distinct prices per fuel, combined map-side."""
    return (
        silver.where(F.col("retail_price").isNotNull())
        .groupBy("fuel_type", F.col("retail_price").alias("price"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def price_distribution(silver: DataFrame) -> DataFrame:
    """Box-plot statistics per fuel: exact quartiles, 1.5 IQR whiskers and outliers.

    Work runs on the distinct prices of each fuel with their frequencies, so
    its size is bounded by the number of distinct prices, not rows.
    """
    counts = _price_counts(silver)
    quart = counts.groupBy("fuel_type").agg(
        F.sum("weight").alias("n"),
        F.percentile(F.col("price").cast("double"), [0.25, 0.5, 0.75], F.col("weight")).alias("_q"),
    )
    fences = quart.select(
        "fuel_type",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    p = F.col("price").cast("double")
    joined = counts.join(fences, "fuel_type")
    return joined.groupBy("fuel_type", "n", "q1", "median", "q3").agg(
        F.min(F.when(p >= F.col("_lo"), p)).alias("lower_whisker"),
        F.max(F.when(p <= F.col("_hi"), p)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((p < F.col("_lo")) | (p > F.col("_hi")), F.col("weight"))), F.lit(0))
        .cast("long")
        .alias("outliers"),
    ).select("fuel_type", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_price_quartiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per fuel from a bounded-size sketch (rank error about n / accuracy)."""
    priced = silver.where(F.col("retail_price").isNotNull())
    grouped = priced.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("retail_price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return grouped.select(
        "fuel_type",
        "n",
        F.col("_q")[0].cast("decimal(10,2)").alias("q1"),
        F.col("_q")[1].cast("decimal(10,2)").alias("median"),
        F.col("_q")[2].cast("decimal(10,2)").alias("q3"),
    )


def latest_price(silver: DataFrame) -> DataFrame:
    """Last non-NULL price by date per ``(city_id, fuel_type)``; ties by load time, then price."""
    priced = silver.where(F.col("retail_price").isNotNull())
    order = F.struct("applicable_on", "processed_timestamp", "retail_price")
    return priced.groupBy("city_id", "fuel_type").agg(
        F.max("applicable_on").alias("latest_date"),
        F.max_by("retail_price", order).alias("current_price"),
    )


def price_series(silver: DataFrame, fuels: Sequence[str] = DEFAULT_SERIES_FUELS) -> DataFrame:
    """Daily price rows of the chosen fuels (exact names), as stored."""
    return silver.where(F.col("fuel_type").isin(list(fuels))).select(
        "city_id", "city_name", "fuel_type", "applicable_on", "retail_price"
    )


def bronze_preview(bronze: DataFrame, limit: int = 10) -> DataFrame:
    """Latest bronze rows with the petrol price read from the stored JSON as text."""
    petrol = F.try_variant_get(J.parse(F.col("raw_data")), "$.fuel.petrol.retailPrice", "string")
    top = bronze.orderBy(
        F.col("applicable_on").desc_nulls_last(),
        F.col("city_id").asc_nulls_last(),
        F.col("ingestion_timestamp").desc_nulls_last(),
        F.col("raw_data").asc_nulls_last(),
    ).limit(limit)
    return top.select("city_id", "city_name", "state_name", "applicable_on", petrol.alias("petrol_price"))


def silver_preview(silver: DataFrame, limit: int = 12) -> DataFrame:
    """Latest silver rows by date, city and fuel."""
    return silver.orderBy(
        F.col("applicable_on").desc_nulls_last(),
        F.col("city_id").asc_nulls_last(),
        F.col("fuel_type").asc_nulls_last(),
        F.col("processed_timestamp").desc_nulls_last(),
        F.col("retail_price").desc_nulls_last(),
    ).limit(limit).select("city_id", "city_name", "applicable_on", "fuel_type", "retail_price", "price_change")


def gold_preview(gold: DataFrame, limit: int = 12) -> DataFrame:
    """First gold state rows by state name (NULL last), fuel, date and state id."""
    return gold.orderBy(
        F.col("state_name").asc_nulls_last(),
        F.col("fuel_type").asc_nulls_last(),
        F.col("report_date").asc_nulls_last(),
        F.col("state_id").asc_nulls_last(),
    ).limit(limit).select("state_name", "fuel_type", "avg_price", "min_price", "max_price", "city_count")


LAYER_DESCRIPTIONS = {
    "Bronze": "Raw provider history items, one per city and day",
    "Silver": "Normalized prices, one per city, day and fuel",
    "Gold": "State statistics per day and fuel",
}


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Stored row counts of the three layers in one labelled table."""
    parts = []
    for label, df in (("Bronze", bronze), ("Silver", silver), ("Gold", gold)):
        parts.append(
            df.agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(label).alias("layer"), "records", F.lit(LAYER_DESCRIPTIONS[label]).alias("description")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_metrics(bronze: DataFrame, silver: DataFrame, gold: DataFrame, run_id: str) -> DataFrame:
    """One row of layer counts and the silver-to-bronze ratio under ``etl_quality_{run_id}``."""
    counts = layer_counts(bronze, silver, gold)
    one = counts.agg(
        F.sum(F.when(F.col("layer") == "Bronze", F.col("records"))).alias("bronze_records"),
        F.sum(F.when(F.col("layer") == "Silver", F.col("records"))).alias("silver_records"),
        F.sum(F.when(F.col("layer") == "Gold", F.col("records"))).alias("gold_records"),
    )
    return one.select(
        F.lit(f"etl_quality_{run_id}").alias("run_name"),
        "bronze_records",
        "silver_records",
        "gold_records",
        (F.col("silver_records") / F.greatest(F.col("bronze_records"), F.lit(1))).cast("double").alias(
            "bronze_to_silver_ratio"
        ),
    )


def _mean_sql(expr: str, scale: int = 2) -> str:
    """DuckDB text of the exact mean of a 2-place decimal, rounded half away from zero."""
    units = f"sum(CAST({expr} * 100 AS HUGEINT)) * {10 ** (scale - 2)}"
    n = f"count({expr})"
    return (
        f"CAST(sign({units}) * ((2 * abs({units}) + {n}) // (2 * {n})) / {10 ** scale} "
        f"AS DECIMAL(10,{scale}))"
    )


# Reference SQL (DuckDB, tables as views) of the exploration reports.
FUEL_COMPARISON_SQL = f"""
SELECT fuel_type, {_mean_sql('retail_price')} AS avg_price, min(retail_price) AS min_price,
       max(retail_price) AS max_price
FROM silver_prices GROUP BY fuel_type
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS row_count, 8 AS column_count, min(applicable_on) AS first_date,
       max(applicable_on) AS last_date, count(DISTINCT city_id) AS city_count,
       count(DISTINCT fuel_type) AS fuel_count
FROM silver_prices
"""

NUMERIC_SUMMARY_SQL = f"""
SELECT 'retail_price' AS column_name, count(retail_price) AS count,
       CAST({_mean_sql('retail_price')} AS DOUBLE) AS mean, round(stddev_samp(retail_price), 2) AS std,
       CAST(min(retail_price) AS DOUBLE) AS min, CAST(max(retail_price) AS DOUBLE) AS max
FROM silver_prices
UNION ALL
SELECT 'price_change', count(price_change), CAST({_mean_sql('price_change')} AS DOUBLE),
       round(stddev_samp(price_change), 2), CAST(min(price_change) AS DOUBLE), CAST(max(price_change) AS DOUBLE)
FROM silver_prices
"""

PRICE_DISTRIBUTION_SQL = """
WITH p AS (SELECT fuel_type, CAST(retail_price AS DOUBLE) AS price FROM silver_prices WHERE retail_price IS NOT NULL),
q AS (SELECT fuel_type, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM p GROUP BY fuel_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.fuel_type, f.n, f.q1, f.median, f.q3,
       min(p.price) FILTER (WHERE p.price >= f.lo) AS lower_whisker,
       max(p.price) FILTER (WHERE p.price <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE p.price < f.lo OR p.price > f.hi) AS outliers
FROM f JOIN p USING (fuel_type)
GROUP BY f.fuel_type, f.n, f.q1, f.median, f.q3
"""

SILVER_PREVIEW_SQL = """
SELECT city_id, city_name, applicable_on, fuel_type, retail_price, price_change
FROM silver_prices
ORDER BY applicable_on DESC, city_id, fuel_type, processed_timestamp DESC, retail_price DESC NULLS LAST
LIMIT 12
"""

GOLD_PREVIEW_SQL = """
SELECT state_name, fuel_type, avg_price, min_price, max_price, city_count
FROM state_analytics
ORDER BY state_name ASC NULLS LAST, fuel_type, report_date, state_id
LIMIT 12
"""

LATEST_PRICE_SQL = """
SELECT city_id, fuel_type, max(applicable_on) AS latest_date,
       arg_max(retail_price, (applicable_on, processed_timestamp, retail_price)) AS current_price
FROM silver_prices WHERE retail_price IS NOT NULL
GROUP BY city_id, fuel_type
"""

PRICE_SERIES_SQL = """
SELECT city_id, city_name, fuel_type, applicable_on, retail_price
FROM silver_prices WHERE fuel_type IN ('petrol', 'diesel')
"""

LAYER_COUNTS_SQL = """
SELECT 'Bronze' AS layer, count(*) AS records, 'Raw provider history items, one per city and day' AS description FROM bronze_prices
UNION ALL SELECT 'Silver', count(*), 'Normalized prices, one per city, day and fuel' FROM silver_prices
UNION ALL SELECT 'Gold', count(*), 'State statistics per day and fuel' FROM state_analytics
"""

QUALITY_METRICS_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM bronze_prices) AS b, (SELECT count(*) FROM silver_prices) AS s,
                  (SELECT count(*) FROM state_analytics) AS g)
SELECT 'etl_quality_run-2025-02-01' AS run_name, b AS bronze_records, s AS silver_records, g AS gold_records,
       s / greatest(b, 1) AS bronze_to_silver_ratio
FROM c
"""

"""Gold layer: state statistics, price trends and the national summary.

Means are exact: prices are summed as decimals and divided once in integer
units, then rounded half away from zero (see ``functions.exact``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.exact import div_round, exact_mean
from pricelake.operators.upsert import keyed_merge

STATE_COLUMNS = [
    "state_id",
    "state_name",
    "report_date",
    "fuel_type",
    "avg_price",
    "min_price",
    "max_price",
    "price_std_dev",
    "city_count",
]


def _cents_sum(price: Column) -> Column:
    return F.sum(price.cast("decimal(38,2)"))


def state_analytics(silver: DataFrame) -> DataFrame:
    """Per ``(state_id, date, fuel_type)`` over priced rows, repeats counted.

    Greatest state name, exact mean (2 places), least and greatest price,
    sample deviation (4 places, NULL for one row) and distinct cities.
    """
    priced = silver.where(F.col("retail_price").isNotNull())
    grouped = priced.groupBy("state_id", F.col("applicable_on").alias("report_date"), "fuel_type").agg(
        F.max("state_name").alias("state_name"),
        _cents_sum(F.col("retail_price")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.min("retail_price").alias("min_price"),
        F.max("retail_price").alias("max_price"),
        F.stddev_samp(F.col("retail_price").cast("double")).alias("_sd"),
        F.count_distinct("city_id").alias("_cities"),
    )
    return grouped.select(
        "state_id",
        "state_name",
        "report_date",
        "fuel_type",
        exact_mean(F.col("_sum"), F.col("_n"), 2).cast("decimal(10,2)").alias("avg_price"),
        "min_price",
        "max_price",
        F.when(F.col("_n") > 1, F.round(F.col("_sd"), 4)).cast("decimal(10,4)").alias("price_std_dev"),
        F.col("_cities").cast("int").alias("city_count"),
    )


def approx_city_counts(silver: DataFrame) -> DataFrame:
    """Approximate distinct cities per state, day and fuel, groups exact.

    The sketches grow with the cities they hold, so the many small groups stay cheap.
    """
    priced = silver.where(F.col("retail_price").isNotNull())
    return priced.groupBy("state_id", "applicable_on", "fuel_type").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("city_id")), F.lit(1)).alias("approx_city_count")
    )


def state_merge(stored: DataFrame, incoming: DataFrame, run_ts: Column) -> DataFrame:
    """Upsert fresh state statistics into the stored gold table, keeping stored state names."""
    return keyed_merge(
        stored,
        incoming.withColumn("computed_timestamp", F.lit(None).cast("timestamp_ntz")),
        key=schemas.GOLD_KEY,
        updates=schemas.GOLD_UPDATES,
        stamp="computed_timestamp",
        run_ts=run_ts,
        columns=schemas.STATE_ANALYTICS.fieldNames(),
    )


def state_analytics_upsert(stored_gold: DataFrame, silver: DataFrame, run_ts: Column) -> DataFrame:
    return state_merge(stored_gold, state_analytics(silver), run_ts)


TREND_COLUMNS = [
    "city_id",
    "city_name",
    "state_id",
    "fuel_type",
    "trend_start_date",
    "trend_end_date",
    "days_count",
    "price_trend_slope",
    "slope_per_day",
    "avg_daily_change",
    "total_change",
    "start_price",
    "end_price",
    "net_change",
]

SECONDS_PER_DAY = 86400


def price_trends(
    silver: DataFrame, as_of: _dt.date, lookback_days: int = 30, min_points: int = 5
) -> DataFrame:
    """Recent trend per ``(city_id, fuel_type)`` over priced rows dated on or after ``as_of - lookback``.

    The least-squares slope is computed exactly from integer sums with the
    date as a day offset from ``as_of`` (the slope does not depend on the
    origin), then scaled to per-second and per-day units:
    ``price_trend_slope`` is the per-second slope rounded to 6 and then 4
    places; ``slope_per_day`` is the per-day slope rounded to 4 places.
    """
    cutoff = as_of - _dt.timedelta(days=lookback_days)
    rows = silver.where(F.col("retail_price").isNotNull() & (F.col("applicable_on") >= F.lit(cutoff)))
    x = F.datediff(F.col("applicable_on"), F.lit(as_of)).cast("long")
    cents = (F.col("retail_price") * 100).cast("long")
    change_sum = F.sum(F.col("price_change").cast("decimal(38,2)"))
    start_order = F.struct(-F.unix_date("applicable_on"), F.col("processed_timestamp"), F.col("retail_price"))
    end_order = F.struct(F.unix_date("applicable_on"), F.col("processed_timestamp"), F.col("retail_price"))
    grouped = rows.groupBy("city_id", "fuel_type").agg(
        F.max("city_name").alias("city_name"),
        F.max("state_id").alias("state_id"),
        F.min("applicable_on").alias("trend_start_date"),
        F.max("applicable_on").alias("trend_end_date"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(x).alias("_sx"),
        F.sum(x * x).alias("_sxx"),
        F.sum(cents.cast("decimal(38,0)")).alias("_sy"),
        F.sum((x * cents).cast("decimal(38,0)")).alias("_sxy"),
        change_sum.alias("_csum"),
        F.count("price_change").alias("_cn"),
        F.min("retail_price").alias("_min"),
        F.max("retail_price").alias("_max"),
        F.max_by("retail_price", start_order).alias("start_price"),
        F.max_by("retail_price", end_order).alias("end_price"),
    ).where(F.col("_n") >= min_points)

    n = F.col("_n").cast("decimal(38,0)")
    num = n * F.col("_sxy") - F.col("_sx").cast("decimal(38,0)") * F.col("_sy")  # cents per day * D
    den = n * F.col("_sxx").cast("decimal(38,0)") - F.col("_sx").cast("decimal(38,0)") * F.col("_sx").cast(
        "decimal(38,0)"
    )
    # slope per day in price units = num / (100 * den)
    per_day_4 = div_round(num * F.lit(100), den)  # units of 1e-4 per day
    per_sec_6 = div_round(num * F.lit(10_000), den * F.lit(SECONDS_PER_DAY))  # units of 1e-6 per second
    per_sec_4 = div_round(per_sec_6, F.lit(100))
    has_slope = den > 0
    return grouped.select(
        "city_id",
        "city_name",
        "state_id",
        "fuel_type",
        "trend_start_date",
        "trend_end_date",
        F.col("_n").cast("int").alias("days_count"),
        F.when(has_slope, per_sec_4 / F.lit(10_000)).cast("decimal(10,4)").alias("price_trend_slope"),
        F.when(has_slope, per_day_4 / F.lit(10_000)).cast("decimal(10,4)").alias("slope_per_day"),
        exact_mean(F.col("_csum"), F.col("_cn"), 4).cast("decimal(10,4)").alias("avg_daily_change"),
        (F.col("_max") - F.col("_min")).cast("decimal(10,2)").alias("total_change"),
        "start_price",
        "end_price",
        (F.col("end_price") - F.col("start_price")).cast("decimal(10,2)").alias("net_change"),
    )


def national_summary(gold: DataFrame) -> DataFrame:
    """Per fuel at the latest report date of the whole table.

    Unweighted exact mean of the state means (2 places), lowest minimum,
    highest maximum and total cities; NULLs become 0.
    """
    latest = gold.agg(F.max("report_date").alias("_latest"))
    on_latest = gold.join(F.broadcast(latest), F.col("report_date") == F.col("_latest"))
    grouped = on_latest.groupBy("fuel_type", "report_date").agg(
        F.sum(F.col("avg_price").cast("decimal(38,2)")).alias("_sum"),
        F.count("avg_price").alias("_n"),
        F.min("min_price").alias("_min"),
        F.max("max_price").alias("_max"),
        F.sum("city_count").alias("_cities"),
    )
    zero = F.lit(0.0)
    return grouped.select(
        "fuel_type",
        "report_date",
        F.coalesce(exact_mean(F.col("_sum"), F.col("_n"), 2).cast("double"), zero).alias("national_avg"),
        F.coalesce(F.col("_min").cast("double"), zero).alias("national_min"),
        F.coalesce(F.col("_max").cast("double"), zero).alias("national_max"),
        F.coalesce(F.col("_cities").cast("long"), F.lit(0).cast("long")).alias("total_cities"),
    )


# Reference SQL (DuckDB, tables as views).  Means and slopes are computed in
# integer units and rounded half away from zero: sign(a) * ((2|a| + b) // 2b).
STATE_ANALYTICS_SQL = """
WITH p AS (SELECT *, CAST(retail_price * 100 AS HUGEINT) AS c FROM silver_prices WHERE retail_price IS NOT NULL),
g AS (SELECT state_id, max(state_name) AS state_name, applicable_on AS report_date, fuel_type,
             sum(c) AS s, count(*) AS n, min(retail_price) AS min_price, max(retail_price) AS max_price,
             stddev_samp(retail_price) AS sd, count(DISTINCT city_id) AS city_count
      FROM p GROUP BY state_id, applicable_on, fuel_type)
SELECT state_id, state_name, report_date, fuel_type,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS avg_price,
       min_price, max_price,
       CAST(CASE WHEN n > 1 THEN round(sd, 4) END AS DECIMAL(10,4)) AS price_std_dev,
       CAST(city_count AS INTEGER) AS city_count
FROM g
"""

NATIONAL_SUMMARY_SQL = """
WITH l AS (SELECT * FROM state_analytics WHERE report_date = (SELECT max(report_date) FROM state_analytics)),
g AS (SELECT fuel_type, report_date, sum(CAST(avg_price * 100 AS HUGEINT)) AS s, count(avg_price) AS n,
             min(min_price) AS mn, max(max_price) AS mx, sum(city_count) AS cities
      FROM l GROUP BY fuel_type, report_date)
SELECT fuel_type, report_date,
       coalesce(CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 AS DOUBLE) END, 0) AS national_avg,
       coalesce(CAST(mn AS DOUBLE), 0) AS national_min,
       coalesce(CAST(mx AS DOUBLE), 0) AS national_max,
       coalesce(CAST(cities AS BIGINT), 0) AS total_cities
FROM g
"""

PRICE_TRENDS_SQL = """
WITH p AS (
  SELECT *, CAST(date_diff('day', DATE '2024-12-20', applicable_on) AS HUGEINT) AS x,
         CAST(retail_price * 100 AS HUGEINT) AS y
  FROM silver_prices
  WHERE retail_price IS NOT NULL AND applicable_on >= DATE '2024-12-20' - INTERVAL 30 DAY),
g AS (
  SELECT city_id, max(city_name) AS city_name, max(state_id) AS state_id, fuel_type,
         min(applicable_on) AS trend_start_date, max(applicable_on) AS trend_end_date,
         count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy,
         sum(CAST(price_change * 100 AS HUGEINT)) AS cs, count(price_change) AS cn,
         max(retail_price) - min(retail_price) AS total_change,
         arg_max(retail_price, (-epoch(applicable_on), processed_timestamp, retail_price)) AS start_price,
         arg_max(retail_price, (epoch(applicable_on), processed_timestamp, retail_price)) AS end_price
  FROM p GROUP BY city_id, fuel_type HAVING count(*) >= 5),
s AS (SELECT *, n * sxy - sx * sy AS num, n * sxx - sx * sx AS den FROM g),
r AS (SELECT *,
        CASE WHEN den > 0 THEN sign(num) * ((2 * abs(num * 10000) + den * 86400) // (2 * den * 86400)) END AS sec6
      FROM s)
SELECT city_id, city_name, state_id, fuel_type, trend_start_date, trend_end_date,
       CAST(n AS INTEGER) AS days_count,
       CAST(CASE WHEN den > 0 THEN sign(sec6) * ((2 * abs(sec6) + 100) // 200) / 10000 END AS DECIMAL(10,4)) AS price_trend_slope,
       CAST(CASE WHEN den > 0 THEN sign(num) * ((2 * abs(num * 100) + den) // (2 * den)) / 10000 END AS DECIMAL(10,4)) AS slope_per_day,
       CAST(CASE WHEN cn > 0 THEN sign(cs) * ((2 * abs(cs * 100) + cn) // (2 * cn)) / 10000 END AS DECIMAL(10,4)) AS avg_daily_change,
       CAST(total_change AS DECIMAL(10,2)) AS total_change,
       start_price, end_price, CAST(end_price - start_price AS DECIMAL(10,2)) AS net_change
FROM r
"""

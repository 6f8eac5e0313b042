"""Data-quality audits of the stored layers.

Parquet enforces neither NOT NULL, length limits nor unique keys, so these
reports check them after the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions import json as J


def _reasons(pairs: list[tuple[Column, str]]) -> Column:
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in pairs])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _too_long(df: DataFrame) -> Column:
    return _any(
        [F.length(F.col(c)) > limit for c, limit in schemas.TEXT_LIMITS.items() if c in df.columns]
    )


def constraint_violations(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every stored bronze and silver row breaking a layer constraint, with its reasons."""
    raw = F.col("raw_data")
    bad_json = raw.isNotNull() & ~(J.parse(raw).isNotNull() & J.is_object_text(raw))
    b = bronze.select(
        F.lit("bronze_prices").alias("table_name"),
        "city_id",
        "applicable_on",
        F.lit(None).cast("string").alias("fuel_type"),
        _reasons(
            [
                (_any([F.col(c).isNull() for c in schemas.BRONZE_REQUIRED]), "missing_required"),
                (_too_long(bronze), "too_long"),
                (bad_json, "bad_json"),
            ]
        ).alias("reasons"),
    )
    limit = F.lit(schemas.MONEY_LIMIT)
    s = silver.select(
        F.lit("silver_prices").alias("table_name"),
        "city_id",
        "applicable_on",
        "fuel_type",
        _reasons(
            [
                (_any([F.col(c).isNull() for c in schemas.SILVER_REQUIRED]), "missing_required"),
                (_too_long(silver), "too_long"),
                (_any([F.abs("retail_price") >= limit, F.abs("price_change") >= limit]), "out_of_range"),
            ]
        ).alias("reasons"),
    )
    return b.unionByName(s).where(F.size("reasons") > 0)


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _key_text(parts: list[str]) -> Column:
    cols = []
    for p in parts:
        c = F.col(p)
        cols.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws("|", *cols)


def repeated_keys(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Keys held by two or more rows: occurrences and distinct whole rows.

    Keys are counted first; only the rows of repeated keys are then compared
    as a whole.
    """
    repeated = df.groupBy(*key).count().where("count > 1").select(*[F.col(k).alias(f"_{k}") for k in key])
    same_key = _all([F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    whole = df.join(repeated, same_key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(*key).agg(
        F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.select(
        F.lit(table_name).alias("table_name"),
        _key_text(key).alias("key_text"),
        F.col("occurrences").cast("long").alias("occurrences"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
    )


def key_uniqueness_audit(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Repeated natural keys of the bronze, silver and gold state tables."""
    return (
        repeated_keys(bronze, "bronze_prices", schemas.BRONZE_KEY)
        .unionByName(repeated_keys(silver, "silver_prices", schemas.SILVER_KEY))
        .unionByName(repeated_keys(gold, "state_analytics", schemas.GOLD_KEY))
    )


# Reference SQL (DuckDB, tables as views) of the repeated-key audit.
KEY_UNIQUENESS_AUDIT_SQL = """
WITH b AS (SELECT city_id, applicable_on, count(*) AS occ, count(DISTINCT (city_id, city_name, state_id, state_name,
                  country_id, applicable_on, raw_data, ingestion_timestamp)) AS d
           FROM bronze_prices GROUP BY ALL),
s AS (SELECT city_id, applicable_on, fuel_type, count(*) AS occ,
             count(DISTINCT (city_id, city_name, state_id, state_name, applicable_on, fuel_type, retail_price,
                   price_change, change_interval, retail_unit, currency, processed_timestamp)) AS d
      FROM silver_prices GROUP BY ALL),
g AS (SELECT state_id, report_date, fuel_type, count(*) AS occ,
             count(DISTINCT (state_id, state_name, report_date, fuel_type, avg_price, min_price, max_price,
                   price_std_dev, city_count, computed_timestamp)) AS d
      FROM state_analytics GROUP BY ALL)
SELECT 'bronze_prices' AS table_name,
       coalesce(city_id, '') || '|' || coalesce(strftime(applicable_on, '%Y-%m-%d'), '') AS key_text,
       occ AS occurrences, d AS distinct_rows FROM b WHERE occ > 1
UNION ALL
SELECT 'silver_prices', coalesce(city_id, '') || '|' || coalesce(strftime(applicable_on, '%Y-%m-%d'), '') || '|' ||
       coalesce(fuel_type, ''), occ, d FROM s WHERE occ > 1
UNION ALL
SELECT 'state_analytics', coalesce(state_id, '') || '|' || coalesce(strftime(report_date, '%Y-%m-%d'), '') || '|' ||
       coalesce(fuel_type, ''), occ, d FROM g WHERE occ > 1
"""


def price_change_audit(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Reported day-over-day change against the stored prices, per city and fuel.

    Silver first collapses to one row per key (latest ``processed_timestamp``).
    Within each ``(city_id, fuel_type)`` series ordered by date, a row whose
    previous day is present and both prices are known is compared: the
    actual change is the price minus the previous day's price, and the row is
    a mismatch when the reported ``price_change`` is NULL or differs by more
    than ``tolerance``.  One row per series with at least one compared day:
    ``compared``, ``mismatches``, ``max_abs_gap`` (largest absolute difference
    between reported and actual change, NULL reported changes excluded) and
    the first mismatching date.  A series holds one row per day, so the
    window's partitions stay bounded by the calendar even for a hot city.
    """
    from pyspark.sql import Window

    from pricelake.operators.silver import collapse_stored_silver

    # Dealt out by key first, a task sorts one partition of the shuffle, not the many rows of a whole Parquet split.
    rows = collapse_stored_silver(silver.repartition(*schemas.SILVER_KEY)).select("city_id", "fuel_type", "applicable_on", "retail_price", "price_change")
    w = Window.partitionBy("city_id", "fuel_type").orderBy("applicable_on")
    with_prev = rows.select(
        "*",
        F.lag("applicable_on").over(w).alias("_prev_date"),
        F.lag("retail_price").over(w).alias("_prev_price"),
    )
    compared = with_prev.where(
        (F.datediff("applicable_on", "_prev_date") == 1)
        & F.col("retail_price").isNotNull()
        & F.col("_prev_price").isNotNull()
    )
    actual = F.col("retail_price") - F.col("_prev_price")
    gap = F.abs(F.col("price_change") - actual)
    mismatch = F.col("price_change").isNull() | (gap > F.lit(tolerance))
    return compared.groupBy("city_id", "fuel_type").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(mismatch).alias("mismatches"),
        F.max(gap).cast("decimal(10,2)").alias("max_abs_gap"),
        F.min(F.when(mismatch, F.col("applicable_on"))).alias("first_mismatch_on"),
    )


# Reference SQL (DuckDB, tables as views) of the constraint check.
CONSTRAINT_VIOLATIONS_SQL = """
WITH b AS (
  SELECT 'bronze_prices' AS table_name, city_id, applicable_on, CAST(NULL AS VARCHAR) AS fuel_type,
    list_sort(list_filter([
      CASE WHEN city_id IS NULL OR state_id IS NULL OR applicable_on IS NULL OR raw_data IS NULL
           THEN 'missing_required' END,
      CASE WHEN coalesce(length(city_id) > 100 OR length(city_name) > 100 OR length(state_id) > 100
                OR length(state_name) > 100 OR length(country_id) > 50, false) THEN 'too_long' END,
      CASE WHEN raw_data IS NOT NULL
            AND NOT coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END, false)
           THEN 'bad_json' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM bronze_prices),
s AS (
  SELECT 'silver_prices' AS table_name, city_id, applicable_on, fuel_type,
    list_sort(list_filter([
      CASE WHEN city_id IS NULL OR state_id IS NULL OR applicable_on IS NULL OR fuel_type IS NULL
           THEN 'missing_required' END,
      CASE WHEN coalesce(length(city_id) > 100 OR length(city_name) > 100 OR length(state_id) > 100
                OR length(state_name) > 100 OR length(fuel_type) > 20 OR length(change_interval) > 20
                OR length(retail_unit) > 20 OR length(currency) > 10, false) THEN 'too_long' END,
      CASE WHEN coalesce(abs(retail_price) >= 100000000 OR abs(price_change) >= 100000000, false)
           THEN 'out_of_range' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM silver_prices)
SELECT * FROM b WHERE len(reasons) > 0
UNION ALL
SELECT * FROM s WHERE len(reasons) > 0
"""

"""Model features of the silver layer.

Codes and the start date are fitted on every silver row (NULL prices
included); rows without a price are dropped afterwards.  The seven features
are plain integers: ``city_encoded, fuel_encoded, day_of_week (Monday 0),
day_of_month, month, year, days_since_start``; the label is the price.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.calendar import FEATURES as CALENDAR_FEATURES
from pricelake.functions.calendar import calendar_columns
from pricelake.functions.ranking import attach, dense_codes

FEATURE_COLUMNS = ["city_encoded", "fuel_encoded", *CALENDAR_FEATURES]
KEY = ["city_id", "applicable_on", "fuel_type"]

SPLIT_SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
FOLD_SALT = "cv-fold"


@dataclass
class Encoders:
    """Fitted label codes and origin date, shared by training and forecasting."""

    cities: DataFrame  # city_id, city_encoded
    fuels: DataFrame  # fuel_type, fuel_encoded
    start: _dt.date
    last: _dt.date


def fit_encoders(silver: DataFrame) -> Encoders:
    """Codes in code-point label order and the first and last date, over all rows."""
    cities = dense_codes(silver, "city_id")
    fuels = dense_codes(silver, "fuel_type")
    span = silver.agg(F.min("applicable_on").alias("s"), F.max("applicable_on").alias("l")).first()
    return Encoders(
        cities.withColumnRenamed("code", "city_encoded"),
        fuels.withColumnRenamed("code", "fuel_encoded"),
        span["s"],
        span["l"],
    )


def label_encode(silver: DataFrame, encoders: Encoders | None = None) -> DataFrame:
    """One row per distinct city (kind 'city') and fuel (kind 'fuel') with its 0-based code."""
    enc = encoders or fit_encoders(silver)
    return enc.cities.select(F.lit("city").alias("kind"), F.col("city_id").alias("label"), F.col("city_encoded").alias("code")).unionByName(
        enc.fuels.select(F.lit("fuel").alias("kind"), F.col("fuel_type").alias("label"), F.col("fuel_encoded").alias("code"))
    )


def calendar_features(silver: DataFrame, start: _dt.date | None = None) -> DataFrame:
    """Calendar features of every silver row; days counted from the first silver date."""
    if start is None:
        start = silver.agg(F.min("applicable_on")).first()[0]
    cols = calendar_columns(F.col("applicable_on"), F.lit(start))
    return silver.select("city_id", "applicable_on", "fuel_type", *[v.alias(k) for k, v in cols.items()])


def feature_matrix(silver: DataFrame, encoders: Encoders | None = None) -> DataFrame:
    """Features and label of every silver row that has a price, repeats included."""
    enc = encoders or fit_encoders(silver)
    rows = silver.where(F.col("retail_price").isNotNull()).select(*KEY, "retail_price")
    rows = attach(rows, enc.cities, "city_id", "city_encoded")
    rows = attach(rows, enc.fuels, "fuel_type", "fuel_encoded")
    cols = calendar_columns(F.col("applicable_on"), F.lit(enc.start))
    return rows.select(
        *KEY,
        "city_encoded",
        "fuel_encoded",
        *[cols[c].alias(c) for c in CALENDAR_FEATURES],
        F.col("retail_price").cast("double").alias("label"),
    )


def split_hash(seed: int = SPLIT_SEED):
    """First 8 hex digits of MD5('seed|city|yyyy-MM-dd|fuel') as an unsigned integer."""
    text = F.concat_ws(
        "|", F.lit(str(seed)), F.col("city_id"), F.date_format("applicable_on", "yyyy-MM-dd"), F.col("fuel_type")
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: 'test' when the key hash is at most ``test_fraction * 2**32``, else 'train'."""
    threshold = int(test_fraction * 2**32)
    return rows.withColumn("split", F.when(split_hash(seed) <= F.lit(threshold), "test").otherwise("train"))


def train_test_split(features: DataFrame) -> DataFrame:
    return with_split(features).select(*KEY, "split")


def with_fold(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` in ``0..folds-1``: a salted hash of the key, independent of the test split."""
    h = F.xxhash64(F.lit(FOLD_SALT), F.col("city_id"), F.col("applicable_on"), F.col("fuel_type"))
    return rows.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


def cv_folds(features: DataFrame) -> DataFrame:
    train = with_split(features).where(F.col("split") == "train")
    return with_fold(train).select(*KEY, "fold")


def future_grid(silver: DataFrame, horizon: int = 365, encoders: Encoders | None = None) -> DataFrame:
    """Every city x every fuel x the ``horizon`` days after the last silver date, with features.

    The grid is the product of the two code tables and the dates, which is what
    a forecast for every combination needs.
    """
    enc = encoders or fit_encoders(silver)
    first, last = enc.last + _dt.timedelta(days=1), enc.last + _dt.timedelta(days=horizon)
    dates = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))
    grid = enc.cities.crossJoin(enc.fuels).withColumn("forecast_date", F.explode(dates))
    cols = calendar_columns(F.col("forecast_date"), F.lit(enc.start))
    return grid.select(
        "forecast_date",
        "city_id",
        "fuel_type",
        "city_encoded",
        "fuel_encoded",
        *[cols[c].alias(c) for c in CALENDAR_FEATURES],
    )


def baseline_regression_metrics(features: DataFrame) -> DataFrame:
    """Test error of predicting each series' training mean (global training mean when unseen)."""
    rows = features if "split" in features.columns else with_split(features)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    series = train.groupBy("city_id", "fuel_type").agg(F.avg("label").alias("_series_mean"))
    overall = train.agg(F.avg("label")).first()[0]
    scored = test.join(series, ["city_id", "fuel_type"], "left").withColumn(
        "prediction", F.coalesce(F.col("_series_mean"), F.lit(overall).cast("double"))
    )
    return regression_metrics(scored.withColumn("model", F.lit("series_mean")))


def regression_metrics(predictions: DataFrame, *groups: str) -> DataFrame:
    """Per model, and per value of the ``groups`` if any are named: test rows, MAE and RMSE (2 places), R^2 = 1 - SSE/SST (4 places, NULL if SST is 0)."""
    err = F.col("label") - F.col("prediction")
    grouped = predictions.groupBy("model", *groups).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    )
    return grouped.select(
        "model",
        *groups,
        F.col("n_test").cast("long").alias("n_test"),
        F.round("_mae", 2).alias("mae"),
        F.round(F.sqrt("_mse"), 2).alias("rmse"),
        F.when(F.col("_sst") > 0, F.round(1 - F.col("_sse") / F.col("_sst"), 4)).alias("r2"),
    )




# Reference SQL (DuckDB, tables as views) of the feature tables.
LABEL_ENCODE_SQL = """
SELECT 'city' AS kind, city_id AS label, CAST(row_number() OVER (ORDER BY city_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT city_id FROM silver_prices WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'fuel', fuel_type, CAST(row_number() OVER (ORDER BY fuel_type) - 1 AS INTEGER)
FROM (SELECT DISTINCT fuel_type FROM silver_prices WHERE fuel_type IS NOT NULL)
"""

CALENDAR_FEATURES_SQL = """
SELECT city_id, applicable_on, fuel_type,
       CAST(isodow(applicable_on) - 1 AS INTEGER) AS day_of_week,
       CAST(day(applicable_on) AS INTEGER) AS day_of_month,
       CAST(month(applicable_on) AS INTEGER) AS month,
       CAST(year(applicable_on) AS INTEGER) AS year,
       CAST(date_diff('day', (SELECT min(applicable_on) FROM silver_prices), applicable_on) AS INTEGER) AS days_since_start
FROM silver_prices
"""

FEATURE_MATRIX_SQL = """
WITH c AS (SELECT city_id, CAST(row_number() OVER (ORDER BY city_id) - 1 AS INTEGER) AS city_encoded
           FROM (SELECT DISTINCT city_id FROM silver_prices)),
f AS (SELECT fuel_type, CAST(row_number() OVER (ORDER BY fuel_type) - 1 AS INTEGER) AS fuel_encoded
      FROM (SELECT DISTINCT fuel_type FROM silver_prices)),
s AS (SELECT min(applicable_on) AS start FROM silver_prices)
SELECT p.city_id, p.applicable_on, p.fuel_type, c.city_encoded, f.fuel_encoded,
       CAST(isodow(p.applicable_on) - 1 AS INTEGER) AS day_of_week,
       CAST(day(p.applicable_on) AS INTEGER) AS day_of_month,
       CAST(month(p.applicable_on) AS INTEGER) AS month,
       CAST(year(p.applicable_on) AS INTEGER) AS year,
       CAST(date_diff('day', s.start, p.applicable_on) AS INTEGER) AS days_since_start,
       CAST(p.retail_price AS DOUBLE) AS label
FROM silver_prices p JOIN c USING (city_id) JOIN f USING (fuel_type) CROSS JOIN s
WHERE p.retail_price IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT city_id, applicable_on, fuel_type,
       CASE WHEN ('0x' || substr(md5('42|' || city_id || '|' || strftime(applicable_on, '%Y-%m-%d') || '|' || fuel_type), 1, 8))::UBIGINT
                 <= 858993459 THEN 'test' ELSE 'train' END AS split
FROM silver_prices WHERE retail_price IS NOT NULL
"""

FUTURE_GRID_SQL = """
WITH c AS (SELECT city_id, CAST(row_number() OVER (ORDER BY city_id) - 1 AS INTEGER) AS city_encoded
           FROM (SELECT DISTINCT city_id FROM silver_prices)),
f AS (SELECT fuel_type, CAST(row_number() OVER (ORDER BY fuel_type) - 1 AS INTEGER) AS fuel_encoded
      FROM (SELECT DISTINCT fuel_type FROM silver_prices)),
s AS (SELECT min(applicable_on) AS start, max(applicable_on) AS last FROM silver_prices),
d AS (SELECT CAST(g AS DATE) AS forecast_date, s.start
      FROM s, generate_series(s.last + INTERVAL 1 DAY, s.last + INTERVAL 365 DAY, INTERVAL 1 DAY) t(g))
SELECT d.forecast_date, c.city_id, f.fuel_type, c.city_encoded, f.fuel_encoded,
       CAST(isodow(d.forecast_date) - 1 AS INTEGER) AS day_of_week,
       CAST(day(d.forecast_date) AS INTEGER) AS day_of_month,
       CAST(month(d.forecast_date) AS INTEGER) AS month,
       CAST(year(d.forecast_date) AS INTEGER) AS year,
       CAST(date_diff('day', d.start, d.forecast_date) AS INTEGER) AS days_since_start
FROM d CROSS JOIN c CROSS JOIN f
"""

BASELINE_REGRESSION_METRICS_SQL = """
WITH m AS (SELECT city_id, applicable_on, fuel_type, CAST(retail_price AS DOUBLE) AS label,
                  CASE WHEN ('0x' || substr(md5('42|' || city_id || '|' || strftime(applicable_on, '%Y-%m-%d') || '|' || fuel_type), 1, 8))::UBIGINT
                       <= 858993459 THEN 'test' ELSE 'train' END AS split
           FROM silver_prices WHERE retail_price IS NOT NULL),
tr AS (SELECT city_id, fuel_type, avg(label) AS sm FROM m WHERE split = 'train' GROUP BY ALL),
g AS (SELECT avg(label) AS gm FROM m WHERE split = 'train'),
t AS (SELECT m.label, coalesce(tr.sm, g.gm) AS prediction FROM m LEFT JOIN tr USING (city_id, fuel_type) CROSS JOIN g
      WHERE m.split = 'test')
SELECT 'series_mean' AS model, count(*) AS n_test, round(avg(abs(label - prediction)), 2) AS mae,
       round(sqrt(avg((label - prediction) ^ 2)), 2) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN round(1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)), 4) END AS r2
FROM t
"""

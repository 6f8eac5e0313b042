"""Price reports over the stored silver layer: stale cities, regional spread, price periods and a price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.exact import INTEGRAL, div_round


def daily_prices(silver: DataFrame, *key: str) -> DataFrame:
    """One ``price`` per key: of the latest ``processed_timestamp`` (NULL lowest), then the greatest."""
    latest = F.max(F.struct("processed_timestamp", "retail_price"))["retail_price"]
    return silver.where("retail_price is not null").groupBy(*key).agg(latest.alias("price"))


def stale_cities(silver: DataFrame, max_days: int = 30) -> DataFrame:
    """Cities whose latest price is more than ``max_days`` behind the newest of their state."""
    newest = F.max(F.struct("applicable_on", "state_id"))
    cities = silver.where("retail_price is not null").groupBy("city_id").agg(newest.alias("newest"))
    cities = cities.select("city_id", "newest.state_id", F.col("newest.applicable_on").alias("latest_date"))
    states = cities.groupBy("state_id").agg(F.max("latest_date").alias("state_latest_date"))
    behind = F.date_diff("state_latest_date", "latest_date")
    return cities.join(states, "state_id").where(behind > max_days).select(
        "city_id", "state_id", "latest_date", "state_latest_date", behind.alias("days_behind")
    )


# Reference SQL (DuckDB, tables as views) of the stale cities.
STALE_CITIES_SQL = """
WITH p AS (SELECT * FROM silver_prices WHERE retail_price IS NOT NULL),
l AS (SELECT city_id, max(applicable_on) AS latest_date FROM p GROUP BY 1),
c AS (SELECT l.city_id, max(p.state_id) AS state_id, l.latest_date
      FROM l JOIN p ON p.city_id = l.city_id AND p.applicable_on = l.latest_date GROUP BY ALL),
s AS (SELECT *, max(latest_date) OVER (PARTITION BY state_id) AS state_latest_date FROM c)
SELECT city_id, state_id, latest_date, state_latest_date, state_latest_date - latest_date AS days_behind
FROM s WHERE state_latest_date - latest_date > 30
"""


def state_price_spread(silver: DataFrame) -> DataFrame:
    """Gap between the dearest and the cheapest city of a state, day and fuel, ranked among the states."""
    group = ["state_id", "applicable_on", "fuel_type"]
    spread = daily_prices(silver, *group, "city_id").groupBy(*group).agg(
        F.count("*").cast("int").alias("city_count"),
        F.min(F.struct("price", "city_id"))["city_id"].alias("cheapest_city"),
        F.min(F.struct(-F.col("price"), "city_id"))["city_id"].alias("dearest_city"),
        (F.max("price") - F.min("price")).cast("decimal(11,2)").alias("price_gap"),
        F.sum("price").cast("decimal(20,2)").alias("total"),
    )
    # Hundredths of a percent in whole numbers, so the share is rounded once.
    gap = (F.col("price_gap") * 100).cast(INTEGRAL) * F.col("city_count") * 10_000
    percent = div_round(gap, (F.col("total") * 100).cast(INTEGRAL)) / 100
    ranked = spread.withColumn("gap_percent", F.when(F.col("total") > 0, percent).cast("decimal(12,2)"))
    states = Window.partitionBy("applicable_on", "fuel_type").orderBy(F.desc_nulls_last("gap_percent"))
    return ranked.drop("total").withColumn("gap_rank", F.rank().over(states))


# Reference SQL (DuckDB, tables as views) of the regional spread.
STATE_PRICE_SPREAD_SQL = """
WITH d AS (SELECT state_id, applicable_on, fuel_type, city_id, retail_price AS price FROM silver_prices
           WHERE retail_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY state_id, applicable_on, fuel_type, city_id
                                      ORDER BY processed_timestamp DESC NULLS LAST, retail_price DESC) = 1),
g AS (SELECT state_id, applicable_on, fuel_type, count(*) AS city_count,
             first(city_id ORDER BY price, city_id) AS cheapest_city,
             first(city_id ORDER BY price DESC, city_id) AS dearest_city,
             max(price) - min(price) AS price_gap, sum(price) AS total FROM d GROUP BY ALL),
r AS (SELECT *, CASE WHEN total <> 0 THEN
             ((price_gap * 100)::HUGEINT * city_count * 20000 + (total * 100)::HUGEINT) // (2 * (total * 100)::HUGEINT) / 100
             END AS gap_percent FROM g)
SELECT state_id, applicable_on, fuel_type, city_count, cheapest_city, dearest_city, price_gap, gap_percent,
       rank() OVER (PARTITION BY applicable_on, fuel_type ORDER BY gap_percent DESC NULLS LAST) AS gap_rank FROM r
"""


def price_periods(silver: DataFrame) -> DataFrame:
    """Each city's fuel prices condensed into periods without a change."""
    series = Window.partitionBy("city_id", "fuel_type").orderBy("applicable_on")
    before = F.lag("price").over(series)
    starts = F.col("before").isNull() | (F.col("before") != F.col("price"))
    days = daily_prices(silver, "city_id", "fuel_type", "applicable_on").withColumn("before", before)
    return (
        days.withColumn("period", F.count_if(starts).over(series))
        .groupBy("city_id", "fuel_type", "period")
        .agg(
            F.min("applicable_on").alias("first_date"),
            F.max("applicable_on").alias("last_date"),
            F.max("price").alias("price"),
            F.count("*").cast("int").alias("priced_days"),
            F.min_by("before", "applicable_on").alias("before"),
        )
        .withColumn("price_step", (F.col("price") - F.col("before")).cast("decimal(11,2)"))
        .drop("period", "before")
    )


# Reference SQL (DuckDB, tables as views) of the price periods.
PRICE_PERIODS_SQL = """
WITH d AS (SELECT city_id, fuel_type, applicable_on, retail_price AS price FROM silver_prices
           WHERE retail_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY city_id, fuel_type, applicable_on
                                      ORDER BY processed_timestamp DESC NULLS LAST, retail_price DESC) = 1),
b AS (SELECT *, lag(price) OVER (PARTITION BY city_id, fuel_type ORDER BY applicable_on) AS before FROM d),
n AS (SELECT *, sum(CASE WHEN before IS DISTINCT FROM price THEN 1 ELSE 0 END)
                OVER (PARTITION BY city_id, fuel_type ORDER BY applicable_on) AS period FROM b)
SELECT city_id, fuel_type, min(applicable_on) AS first_date, max(applicable_on) AS last_date, max(price) AS price,
       count(*) AS priced_days, max(price) - first(before ORDER BY applicable_on) AS price_step
FROM n GROUP BY city_id, fuel_type, period
"""


def national_price_index(silver: DataFrame) -> DataFrame:
    """Monthly price index per fuel, chained over the cities present in both neighbouring months."""
    month = F.trunc("applicable_on", "month").alias("month")
    city = daily_prices(silver, "city_id", "fuel_type", "applicable_on").groupBy("city_id", "fuel_type", month).agg(
        F.avg(F.col("price").cast("double")).alias("now")
    )
    earlier = city.select("city_id", "fuel_type", F.add_months("month", 1).alias("month"), F.col("now").alias("before"))
    matched = F.col("before").isNotNull()
    months = city.join(earlier, ["city_id", "fuel_type", "month"], "left").groupBy("fuel_type", "month").agg(
        F.count_if(matched).alias("matched_cities"),
        F.sum(F.when(matched, F.col("now"))).alias("now"),
        F.sum("before").alias("before"),
    )
    ratio = F.when(F.col("before") != 0, F.col("now") / F.col("before"))
    fuel = Window.partitionBy("fuel_type").orderBy("month")
    chain = Window.partitionBy("fuel_type", "chain").orderBy("month")
    # Without a ratio a new chain starts at 100; in a chain the ratios multiply.
    product = F.aggregate(F.collect_list(F.coalesce("month_ratio", F.lit(1.0))).over(chain), F.lit(100.0), lambda x, y: x * y)
    return (
        months.withColumn("month_ratio", ratio)
        .withColumn("chain", F.count_if(F.col("month_ratio").isNull()).over(fuel))
        .select("fuel_type", "month", "matched_cities", "month_ratio", product.alias("price_index"))
    )


# Reference SQL (DuckDB, tables as views) of the price index.
NATIONAL_PRICE_INDEX_SQL = """
WITH RECURSIVE d AS (SELECT city_id, fuel_type, applicable_on, retail_price::DOUBLE AS price FROM silver_prices
           WHERE retail_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY city_id, fuel_type, applicable_on
                                      ORDER BY processed_timestamp DESC NULLS LAST, retail_price DESC) = 1),
c AS (SELECT city_id, fuel_type, date_trunc('month', applicable_on)::DATE AS month, avg(price) AS p FROM d GROUP BY ALL),
m AS (SELECT a.fuel_type, a.month, count(b.p) AS matched_cities,
             sum(a.p) FILTER (b.p IS NOT NULL) / nullif(sum(b.p), 0) AS month_ratio
      FROM c a LEFT JOIN c b ON a.city_id = b.city_id AND a.fuel_type = b.fuel_type
                             AND a.month = (b.month + INTERVAL 1 MONTH)::DATE GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY fuel_type ORDER BY month) AS k FROM m),
x AS (SELECT *, 100.0::DOUBLE AS price_index FROM o WHERE k = 1
      UNION ALL SELECT o.*, coalesce(x.price_index * o.month_ratio, 100) FROM x JOIN o ON o.fuel_type = x.fuel_type AND o.k = x.k + 1)
SELECT fuel_type, month, matched_cities, month_ratio, price_index FROM x
"""


def daily_price_panel(silver: DataFrame) -> DataFrame:
    """A price for every day of a series; days without one carry on the last known price."""
    series = Window.partitionBy("city_id", "fuel_type").orderBy("applicable_on")
    last_day = F.coalesce(F.date_sub(F.lead("applicable_on").over(series), 1), F.col("applicable_on"))
    priced = daily_prices(silver, "city_id", "fuel_type", "applicable_on").withColumn("last_day", last_day)
    days = priced.withColumn("day", F.explode(F.sequence("applicable_on", "last_day")))
    return days.select("city_id", "fuel_type", "day", "price", F.date_diff("day", "applicable_on").alias("price_age"))


# Reference SQL (DuckDB, tables as views) of the daily price panel.
DAILY_PRICE_PANEL_SQL = """
WITH d AS (SELECT city_id, fuel_type, applicable_on, retail_price AS price FROM silver_prices
           WHERE retail_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY city_id, fuel_type, applicable_on
                                      ORDER BY processed_timestamp DESC NULLS LAST, retail_price DESC) = 1),
e AS (SELECT city_id, fuel_type, min(applicable_on) AS first_day, max(applicable_on) AS last_day FROM d GROUP BY ALL),
s AS (SELECT city_id, fuel_type, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM e)
SELECT s.city_id, s.fuel_type, s.day, d.price, date_diff('day', d.applicable_on, s.day)::INTEGER AS price_age
FROM s ASOF JOIN d ON s.city_id = d.city_id AND s.fuel_type = d.fuel_type AND s.day >= d.applicable_on
"""

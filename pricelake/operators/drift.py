"""Where published prices changed afterwards, and where stored layers no longer follow from the layer below."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators.bronze import accepted_fuel_objects
from pricelake.operators.gold import state_analytics
from pricelake.operators.silver import collapse_stored_silver, fuel_rows_of_objects, silver_normalize
from pricelake.sources.tables import read_table


def provider_corrections(payloads: DataFrame, ids_per_span: int = 1_000_000) -> DataFrame:
    """Prices that the provider changed after first publishing them, per city, day and fuel.

    The stored layers keep only the last price; the landed responses hold all.
    Reports are put in order within spans of ``ids_per_span`` payload ids, and
    the spans of a price are then joined by their first and last report.  So no
    task sorts all reports of a city that is fetched very often.
    """
    key = schemas.SILVER_KEY
    reports = fuel_rows_of_objects(accepted_fuel_objects(payloads), "payload_id", "position").where("retail_price is not null")
    reports = reports.select(*key, "payload_id", "position", "retail_price")
    # A response landed twice under one id counts once.
    reports = reports.dropDuplicates([*key, "payload_id", "position"])
    reports = reports.withColumn("span", F.floor(F.col("payload_id") / ids_per_span))
    before = F.lag("retail_price").over(Window.partitionBy(*key, "span").orderBy("payload_id", "position"))
    order = F.struct("payload_id", "position")
    spans = reports.withColumn("corrected", F.coalesce(before != F.col("retail_price"), F.lit(False))).groupBy(*key, "span").agg(
        F.count("*").alias("reports"),
        F.count_if("corrected").alias("corrections"),
        F.min_by("retail_price", order).alias("first_price"),
        F.max_by("retail_price", order).alias("last_price"),
        F.min("payload_id").alias("first_id"),
        F.max(F.when(F.col("corrected"), F.col("payload_id"))).alias("corrected_id"),
    )
    before = F.lag("last_price").over(Window.partitionBy(*key).orderBy("span"))
    changed = spans.withColumn("corrected", F.coalesce(before != F.col("first_price"), F.lit(False))).groupBy(*key).agg(
        F.sum("reports").alias("reports"),
        (F.sum("corrections") + F.count_if("corrected")).alias("corrections"),
        F.min_by("first_price", "span").alias("first_price"),
        F.max_by("last_price", "span").alias("last_price"),
        F.max(F.greatest("corrected_id", F.when(F.col("corrected"), F.col("first_id")))).alias("payload_id"),
    )
    fetched = payloads.groupBy("payload_id").agg(F.max("fetched_at").alias("last_corrected_at"))
    return changed.where("corrections > 0").join(fetched, "payload_id").drop("payload_id")


def _days(layer: str, expected: DataFrame, stored: DataFrame, key: list[str], day: str, measures: list[str]) -> DataFrame:
    """Per day of a layer: how many keys match, differ, are missing or are left over."""
    both = expected.select(*key, F.struct(*measures).alias("expected")).join(
        stored.select(*key, F.struct(*measures).alias("stored")), key, "full"
    )
    expected_too, stored_too = F.col("expected").isNotNull(), F.col("stored").isNotNull()
    equal = F.col("expected").eqNullSafe(F.col("stored"))
    return both.groupBy(F.lit(layer).alias("layer"), F.col(day).alias("day")).agg(
        F.count_if(expected_too & stored_too & equal).alias("matching"),
        F.count_if(expected_too & stored_too & ~equal).alias("differing"),
        F.count_if(~stored_too).alias("missing"),
        F.count_if(~expected_too).alias("leftover"),
    )


def layer_drift(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Days of silver and gold compared with what the layer below gives now."""
    prices = ["retail_price", "price_change"]
    statistics = ["avg_price", "min_price", "max_price", "price_std_dev", "city_count"]
    # Dealt out by key first, a task sorts one partition of the shuffle, not the many rows of a whole Parquet split.
    stored = collapse_stored_silver(silver.repartition(*schemas.SILVER_KEY))
    return _days("silver", silver_normalize(bronze), stored, schemas.SILVER_KEY, "applicable_on", prices).unionByName(
        _days("gold", state_analytics(silver), gold, schemas.GOLD_KEY, "report_date", statistics)
    )


def provider_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return provider_corrections(read_table(spark, source_dir, "payloads"))


def layer_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = [read_table(spark, source_dir, name) for name in ("bronze_prices", "silver_prices", "state_analytics")]
    return layer_drift(*tables)

"""Declared schemas, natural keys and constraints of every table.

Tables are always read with these schemas; nothing is inferred.  Money is
``decimal(10,2)``; deviation, slope and mean change are ``decimal(10,4)``;
audit columns are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
RATE = DecimalType(10, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(
    ("loc_id", LongType()),
    ("state_id", StringType()),
    ("city_id", StringType()),
    ("kind", StringType()),
    ("added_at", TimestampNTZType()),
)

PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("endpoint", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

BRONZE = _schema(
    ("city_id", StringType()),
    ("city_name", StringType()),
    ("state_id", StringType()),
    ("state_name", StringType()),
    ("country_id", StringType()),
    ("applicable_on", DateType()),
    ("raw_data", StringType()),
    ("ingestion_timestamp", TimestampNTZType()),
)

# Accepted history items with the place in landing order that decides which of them counts.
BRONZE_ITEMS = _schema(
    ("payload_id", LongType()),
    ("position", IntegerType()),
    ("city_id", StringType()),
    ("city_name", StringType()),
    ("state_id", StringType()),
    ("state_name", StringType()),
    ("applicable_on", DateType()),
    ("raw_data", StringType()),
)

# Days whose earlier contents a store has kept, by table.
KEPT_DAYS = _schema(("layer", StringType()), ("day", DateType()))

IMPORTS = _schema(("layer", StringType()), ("folder", StringType()), ("keyed", BooleanType()))

SILVER = _schema(
    ("city_id", StringType()),
    ("city_name", StringType()),
    ("state_id", StringType()),
    ("state_name", StringType()),
    ("applicable_on", DateType()),
    ("fuel_type", StringType()),
    ("retail_price", MONEY),
    ("price_change", MONEY),
    ("change_interval", StringType()),
    ("retail_unit", StringType()),
    ("currency", StringType()),
    ("processed_timestamp", TimestampNTZType()),
)

STATE_ANALYTICS = _schema(
    ("state_id", StringType()),
    ("state_name", StringType()),
    ("report_date", DateType()),
    ("fuel_type", StringType()),
    ("avg_price", MONEY),
    ("min_price", MONEY),
    ("max_price", MONEY),
    ("price_std_dev", RATE),
    ("city_count", IntegerType()),
    ("computed_timestamp", TimestampNTZType()),
)

PRICE_TRENDS = _schema(
    ("city_id", StringType()),
    ("city_name", StringType()),
    ("state_id", StringType()),
    ("fuel_type", StringType()),
    ("trend_start_date", DateType()),
    ("trend_end_date", DateType()),
    ("days_count", IntegerType()),
    ("price_trend_slope", RATE),
    ("slope_per_day", RATE),
    ("avg_daily_change", RATE),
    ("total_change", MONEY),
    ("start_price", MONEY),
    ("end_price", MONEY),
    ("net_change", MONEY),
    ("computed_timestamp", TimestampNTZType()),
)

ETL_RUNS = _schema(
    ("run_id", StringType()),
    ("dag_id", StringType()),
    ("task_id", StringType()),
    ("layer", StringType()),
    ("records_processed", IntegerType()),
    ("records_failed", IntegerType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("status", StringType()),
    ("error_message", StringType()),
)

QUARANTINE = _schema(
    ("stage", StringType()),
    ("unit", StringType()),
    ("payload_id", LongType()),
    ("position", IntegerType()),
    ("city_id", StringType()),
    ("applicable_on", DateType()),
    ("fuel_type", StringType()),
    ("reasons", ArrayType(StringType())),
    ("detail", StringType()),
)

METRICS = _schema(
    ("run_name", StringType()),
    ("metric", StringType()),
    ("value", DoubleType()),
    ("tags", MapType(StringType(), StringType())),
    ("logged_at", TimestampNTZType()),
)

# Stored tables of a source folder: name -> schema.
TABLES = {
    "locations": LOCATIONS,
    "payloads": PAYLOADS,
    "bronze_prices": BRONZE,
    "silver_prices": SILVER,
    "state_analytics": STATE_ANALYTICS,
    "etl_runs": ETL_RUNS,
}

# Natural keys.
BRONZE_KEY = ["city_id", "applicable_on"]
SILVER_KEY = ["city_id", "applicable_on", "fuel_type"]
GOLD_KEY = ["state_id", "report_date", "fuel_type"]
TREND_KEY = ["city_id", "fuel_type"]

# Columns an upsert overwrites when the key already exists.
BRONZE_UPDATES = ["raw_data"]
SILVER_UPDATES = ["retail_price", "price_change"]
GOLD_UPDATES = ["avg_price", "min_price", "max_price", "price_std_dev", "city_count"]

# Constraints the storage does not enforce: required columns and text limits
# (characters) of the bronze and silver layers.
BRONZE_REQUIRED = ["city_id", "state_id", "applicable_on", "raw_data"]
SILVER_REQUIRED = ["city_id", "state_id", "applicable_on", "fuel_type"]
TEXT_LIMITS = {
    "city_id": 100,
    "city_name": 100,
    "state_id": 100,
    "state_name": 100,
    "country_id": 50,
    "fuel_type": 20,
    "change_interval": 20,
    "retail_unit": 20,
    "currency": 10,
}
# Largest magnitude a decimal(10,2) price or change can hold, exclusive.
MONEY_LIMIT = 100_000_000


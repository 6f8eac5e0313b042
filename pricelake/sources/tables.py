"""Read the stored tables of a source folder with their declared schemas.

A source folder holds one Parquet dataset per table, named ``{table}.parquet``
(a file or a folder of files).  Schemas are declared in ``pricelake.schemas``;
nothing is inferred, so a drifting file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.config import prepare

# The eight analysis columns of the silver layer used by exploration and models.
ANALYSIS_COLUMNS = [
    "city_id",
    "city_name",
    "state_id",
    "state_name",
    "applicable_on",
    "fuel_type",
    "retail_price",
    "price_change",
]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``source_dir`` with its declared schema."""
    prepare(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def layer_scan(silver: DataFrame) -> DataFrame:
    """The eight analysis columns of silver, every stored row as stored."""
    return silver.select(*ANALYSIS_COLUMNS)


def layer_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver's analysis columns read from ``source_dir``."""
    return layer_scan(read_table(spark, source_dir, "silver_prices"))


# Reference SQL (DuckDB, tables as views) for the analysis scan.
LAYER_SCAN_SQL = """
SELECT city_id, city_name, state_id, state_name, applicable_on, fuel_type, retail_price, price_change
FROM silver_prices
"""

"""Request planning: the location list becomes provider endpoints.

Four endpoint shapes exist:

* ``history/india/{state}/{city}`` - a city's price history (``history``)
* ``today/india/{state}/{city}``   - a city's current prices (``today_city``)
* ``today/india/{state}``          - a state's current prices (``today_state``)
* ``today/india``                  - the whole country (``today_all``)

Ids are used exactly as listed; a location listed twice yields one endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.tables import read_table

COUNTRY = "india"

# The default location list: one city per state.
DEFAULT_LOCATIONS = [
    ("maharashtra", "mumbai"),
    ("delhi", "delhi"),
    ("karnataka", "bengaluru"),
    ("tamil-nadu", "chennai"),
    ("west-bengal", "kolkata"),
    ("telangana", "hyderabad"),
]


def default_locations(spark: SparkSession) -> DataFrame:
    """The default list as ``history`` locations."""
    rows = [(i + 1, s, c, "history") for i, (s, c) in enumerate(DEFAULT_LOCATIONS)]
    return spark.createDataFrame(rows, "loc_id long, state_id string, city_id string, kind string")


def request_plan(locations: DataFrame) -> DataFrame:
    """One row per distinct endpoint: ``endpoint, endpoint_kind, state_id, city_id``."""
    state, city, kind = F.col("state_id"), F.col("city_id"), F.col("kind")
    endpoint_kind = (
        F.when((kind == "history") & state.isNotNull() & city.isNotNull(), "history")
        .when((kind == "today") & state.isNotNull() & city.isNotNull(), "today_city")
        .when((kind == "today") & state.isNotNull() & city.isNull(), "today_state")
        .when((kind == "today") & state.isNull() & city.isNull(), "today_all")
    )
    planned = locations.select(endpoint_kind.alias("endpoint_kind"), "state_id", "city_id").where(
        F.col("endpoint_kind").isNotNull()
    )
    endpoint = (
        F.when(F.col("endpoint_kind") == "history", F.concat_ws("/", F.lit("history"), F.lit(COUNTRY), state, city))
        .when(F.col("endpoint_kind") == "today_city", F.concat_ws("/", F.lit("today"), F.lit(COUNTRY), state, city))
        .when(F.col("endpoint_kind") == "today_state", F.concat_ws("/", F.lit("today"), F.lit(COUNTRY), state))
        .otherwise(F.concat_ws("/", F.lit("today"), F.lit(COUNTRY)))
    )
    return planned.select(endpoint.alias("endpoint"), "endpoint_kind", "state_id", "city_id").dropDuplicates(
        ["endpoint"]
    )


def request_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Endpoints planned from the location list of ``source_dir``."""
    return request_plan(read_table(spark, source_dir, "locations"))


# Reference SQL (DuckDB) for the endpoint plan.
REQUEST_PLAN_SQL = """
WITH k AS (
  SELECT state_id, city_id,
    CASE WHEN kind = 'history' AND state_id IS NOT NULL AND city_id IS NOT NULL THEN 'history'
         WHEN kind = 'today' AND state_id IS NOT NULL AND city_id IS NOT NULL THEN 'today_city'
         WHEN kind = 'today' AND state_id IS NOT NULL AND city_id IS NULL THEN 'today_state'
         WHEN kind = 'today' AND state_id IS NULL AND city_id IS NULL THEN 'today_all' END AS endpoint_kind
  FROM locations)
SELECT DISTINCT
  CASE endpoint_kind WHEN 'history' THEN 'history/india/' || state_id || '/' || city_id
                     WHEN 'today_city' THEN 'today/india/' || state_id || '/' || city_id
                     WHEN 'today_state' THEN 'today/india/' || state_id
                     ELSE 'today/india' END AS endpoint,
  endpoint_kind,
  state_id,
  city_id
FROM k WHERE endpoint_kind IS NOT NULL
"""

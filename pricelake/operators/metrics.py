"""Run metrics: the national summary as named metric rows, and outages read from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NATIONAL_METRICS = ["national_avg", "national_min", "national_max", "total_cities"]
DEFAULT_DATA_SOURCE = "daily fuel price provider"


def run_metrics(
    national: DataFrame,
    run_name: str = "fuel_etl_run",
    pipeline_id: str = "price_refresh",
    data_source: str = DEFAULT_DATA_SOURCE,
) -> DataFrame:
    """One row per fuel and metric: ``{fuel}_{metric}`` with its value and pipeline tags."""
    values = F.array(
        *[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in NATIONAL_METRICS]
    )
    tags = F.create_map(F.lit("pipeline"), F.lit(pipeline_id), F.lit("data_source"), F.lit(data_source))
    return national.select("fuel_type", F.explode(values).alias("_x")).select(
        F.lit(run_name).alias("run_name"),
        F.concat_ws("_", F.col("fuel_type"), F.col("_x.m")).alias("metric"),
        F.col("_x.v").alias("value"),
        tags.alias("tags"),
    )


def quality_metric_rows(quality: DataFrame, pipeline_id: str = "price_refresh") -> DataFrame:
    """The quality row in the long metric layout."""
    names = ["bronze_records", "silver_records", "gold_records", "bronze_to_silver_ratio"]
    values = F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in names])
    tags = F.create_map(F.lit("pipeline"), F.lit(pipeline_id), F.lit("kind"), F.lit("data_quality"))
    return quality.select("run_name", F.explode(values).alias("_x")).select(
        "run_name", F.col("_x.m").alias("metric"), F.col("_x.v").alias("value"), tags.alias("tags")
    )


def stage_outages(run_log: DataFrame) -> DataFrame:
    """Stretches of failed attempts of each stage, from the first failure to the next success.

    The successes before an attempt number its outage, so a stretch and the
    success that ends it fall into one group.
    """
    attempts = run_log.distinct().where(F.col("status").isin("success", "failed"))
    failed = F.col("status") == "failed"
    until = Window.partitionBy("task_id").orderBy("start_time", "status").rowsBetween(Window.unboundedPreceding, 0)
    numbered = attempts.withColumn("outage", F.count_if(~failed).over(until) - F.when(failed, 0).otherwise(1))
    micros = F.unix_micros(F.col("start_time").cast("timestamp"))
    first = F.max(F.when(failed, F.struct((-micros).alias("order"), F.col("error_message").alias("error"))))
    return numbered.groupBy("task_id", "outage").agg(
        F.min(F.when(failed, F.col("start_time"))).alias("failed_since"),
        F.max(F.when(~failed, F.col("start_time"))).alias("recovered_at"),
        F.count_if(failed).alias("failed_attempts"),
        first.alias("first"),
    ).where("failed_attempts > 0").select("task_id", "failed_since", "recovered_at", "failed_attempts", F.col("first.error").alias("first_error"))


# Reference SQL (DuckDB, tables as views) of the stage outages.
STAGE_OUTAGES_SQL = """
WITH a AS (SELECT DISTINCT * FROM etl_runs WHERE status IN ('success', 'failed')),
f AS (SELECT a.*, (SELECT min(s.start_time) FROM a s WHERE s.task_id IS NOT DISTINCT FROM a.task_id AND s.status = 'success'
                   AND s.start_time >= a.start_time) AS recovered_at FROM a WHERE status = 'failed')
SELECT task_id, min(start_time) AS failed_since, recovered_at, count(*) AS failed_attempts,
       first(error_message ORDER BY start_time, error_message DESC NULLS LAST) AS first_error
FROM f GROUP BY task_id, recovered_at
"""

"""Entry points: each job takes a session and a source folder of stored
tables (``{table}.parquet``) and returns a DataFrame.

Read-only jobs compute a report straight from the stored tables.  Jobs that
write (upserts, the refresh and its stages, snapshots, metrics) import the
stored tables into a fresh ``LayerStore`` under the shared work folder, run
the stage there, and return the table or log rows the stage left, so the
source folder is never modified and every call starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import audit as A
from pricelake.operators import bronze as B
from pricelake.operators import explore as E
from pricelake.operators import gold as G
from pricelake.operators import metrics as M
from pricelake.operators import prices as P
from pricelake.operators import silver as S
from pricelake.plans import refresh as R
from pricelake.plans.repair import repair_layers
from pricelake.plans.store import LayerStore
from pricelake.sources.tables import read_table

PARAMS = R.RefreshParams()


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# -- exploration -----------------------------------------------------------------------------
def fuel_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.fuel_comparison(_t(spark, source_dir, "silver_prices"))


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.dataset_profile(_t(spark, source_dir, "silver_prices"))


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.numeric_summary(_t(spark, source_dir, "silver_prices"))


def price_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.price_distribution(_t(spark, source_dir, "silver_prices"))


def approx_price_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.approx_price_quartiles(_t(spark, source_dir, "silver_prices"))


def bronze_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.bronze_preview(_t(spark, source_dir, "bronze_prices"))


def silver_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.silver_preview(_t(spark, source_dir, "silver_prices"))


def gold_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.gold_preview(_t(spark, source_dir, "state_analytics"))


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.layer_counts(
        _t(spark, source_dir, "bronze_prices"),
        _t(spark, source_dir, "silver_prices"),
        _t(spark, source_dir, "state_analytics"),
    )


def latest_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.latest_price(_t(spark, source_dir, "silver_prices"))


def price_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.price_series(_t(spark, source_dir, "silver_prices"))


def layer_showcase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exploration report: previews, fuel comparison and layer counts in one table.

    One row per report line: ``section``, ``line`` (1-based position within
    the section, in the section's display order) and ``content``, the line's
    columns as JSON.  Every section is a few lines long (a top-k or a per-fuel
    or per-layer summary) and is read in the order of its report.
    """
    bronze = _t(spark, source_dir, "bronze_prices")
    silver = _t(spark, source_dir, "silver_prices")
    gold = _t(spark, source_dir, "state_analytics")
    sections = [
        ("bronze_preview", E.bronze_preview(bronze)),
        ("silver_preview", E.silver_preview(silver)),
        ("gold_preview", E.gold_preview(gold)),
        ("fuel_comparison", E.fuel_comparison(silver).orderBy("fuel_type")),
        ("layer_counts", E.layer_counts(bronze, silver, gold).orderBy("layer")),
    ]
    lines = [
        (name, number, row["content"])
        for name, report in sections
        for number, row in enumerate(report.select(F.to_json(F.struct(*report.columns)).alias("content")).collect(), 1)
    ]
    return spark.createDataFrame(lines, "section string, line int, content string")


# -- payloads and bronze ------------------------------------------------------------------
def payload_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected payloads and items, also written to a quarantine table."""
    store = LayerStore.create(spark, "quarantine")
    rejects = B.payload_rejects(_t(spark, source_dir, "payloads"))
    store.append(
        "quarantine",
        rejects.select(
            F.lit("bronze").alias("stage"),
            F.when(F.col("position").isNull(), "payload").otherwise("item").alias("unit"),
            "payload_id",
            "position",
            F.lit(None).cast("string").alias("city_id"),
            F.lit(None).cast("date").alias("applicable_on"),
            F.lit(None).cast("string").alias("fuel_type"),
            "reasons",
            F.lit(None).cast("string").alias("detail"),
        ),
    )
    return store.read("quarantine").select("payload_id", "position", "reasons")


def bronze_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.bronze_flatten(_t(spark, source_dir, "payloads"))


def _store(
    spark: SparkSession, source_dir: str, label: str, layers: tuple[str, ...], keyed: bool = True
) -> LayerStore:
    return LayerStore.create(spark, label).import_layers(source_dir, layers, keyed=keyed)


def bronze_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze table after the extract stage merged the landed payloads."""
    store = _store(spark, source_dir, "bronze-upsert", ("bronze",))
    R.extract_to_bronze(store, _t(spark, source_dir, "payloads"), PARAMS)
    return store.read("bronze")


def extract_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run-log row of the extract stage."""
    store = _store(spark, source_dir, "extract", ("bronze", "run_log"))
    R.extract_to_bronze(store, _t(spark, source_dir, "payloads"), PARAMS)
    return R.run_rows(store, PARAMS, ["extract_to_bronze"])


# -- silver -----------------------------------------------------------------------------------
def silver_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed fuel rows of stored bronze; what is rejected goes to a quarantine table."""
    return normalize_into(LayerStore.create(spark, "normalize"), _t(spark, source_dir, "bronze_prices"))


def normalize_into(store: LayerStore, bronze: DataFrame) -> DataFrame:
    """Normalize bronze rows as stored; ``store`` receives their rejects."""
    _, units = store.staging_table("silver_units", S.fuel_units(B.collapse_stored(bronze)))
    R.quarantine_fuel_units(store, units)
    return units.where(F.size("reasons") == 0).select(*S.NORMALIZED_COLUMNS)


def silver_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver table after the transform stage merged every stored bronze item."""
    store = _store(spark, source_dir, "silver-upsert", ("bronze", "silver"))
    R.transform_to_silver(store, PARAMS)
    return store.read("silver")


def transform_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "transform", ("bronze", "silver", "run_log"))
    R.transform_to_silver(store, PARAMS)
    return R.run_rows(store, PARAMS, ["transform_to_silver"])


# -- gold -------------------------------------------------------------------------------------
def state_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.state_analytics(_t(spark, source_dir, "silver_prices"))


def approx_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.approx_city_counts(_t(spark, source_dir, "silver_prices"))


def price_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trends that replaced the whole trend table."""
    rows = G.price_trends(_t(spark, source_dir, "silver_prices"), PARAMS.as_of, PARAMS.lookback_days, PARAMS.min_points)
    return trend_snapshot(spark, source_dir).select(*rows.columns)


def stale_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.stale_cities(_t(spark, source_dir, "silver_prices"))


def state_price_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.state_price_spread(_t(spark, source_dir, "silver_prices"))


def price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.price_periods(_t(spark, source_dir, "silver_prices"))


def daily_price_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.daily_price_panel(_t(spark, source_dir, "silver_prices"))


def stage_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.stage_outages(_t(spark, source_dir, "etl_runs"))


def national_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.national_price_index(_t(spark, source_dir, "silver_prices"))


def national_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.national_summary(_t(spark, source_dir, "state_analytics"))


def daily_state_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """State statistics per day and fuel straight from the landed payloads.

    No stored table is read or written: accepted history items collapse per
    city and day (last item, first names), their fuel rows are typed as in
    silver, and the priced rows are aggregated per state, day and fuel.  Each
    body is parsed once; the fuel object stays parsed through the collapse.
    """
    items = B.latest_fuel_objects(_t(spark, source_dir, "payloads"))
    return G.state_analytics(S.fuel_rows_of_objects(items))


def state_analytics_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold state table after the gold stage merged fresh statistics."""
    # The statistics are defined over silver as stored, repeated rows included.
    store = _store(spark, source_dir, "gold-upsert", ("silver", "gold_state"), keyed=False)
    R.aggregate_to_gold(store, PARAMS)
    return store.read("gold_state")


def trend_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trend table after a whole-table replace with the current trends."""
    store = LayerStore.create(spark, "trends")
    R.write_trends(store, _t(spark, source_dir, "silver_prices"), PARAMS)
    return store.read("gold_trends")


def aggregate_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "aggregate", ("silver", "gold_state", "run_log"), keyed=False)
    R.aggregate_to_gold(store, PARAMS)
    return R.run_rows(store, PARAMS, ["aggregate_to_gold"])


# -- the refresh ------------------------------------------------------------------------------
def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run-log rows one daily refresh appends (bronze, silver, gold)."""
    store = _store(spark, source_dir, "refresh", ("bronze", "silver", "gold_state", "run_log"))
    R.daily_refresh(store, _t(spark, source_dir, "payloads"), PARAMS)
    return R.run_rows(store, PARAMS, ["extract_to_bronze", "transform_to_silver", "aggregate_to_gold"])


def today_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prices of the day that one refresh brought in, beside those they replaced."""
    store = _store(spark, source_dir, "today", ("bronze", "silver", "gold_state", "run_log"))
    return R.today_refresh(store, _t(spark, source_dir, "payloads"), PARAMS)


def layer_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row that a repair of the stored silver and gold layers added, corrected or removed."""
    return repair_layers(_store(spark, source_dir, "repair", ("bronze", "silver", "gold_state")), PARAMS)


def run_log_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run log after a daily refresh: stored rows plus this run's rows."""
    store = _store(spark, source_dir, "run-log", ("bronze", "silver", "gold_state", "run_log"))
    R.daily_refresh(store, _t(spark, source_dir, "payloads"), PARAMS)
    return store.read("run_log")


# -- audits and metrics -----------------------------------------------------------------------
def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.constraint_violations(_t(spark, source_dir, "bronze_prices"), _t(spark, source_dir, "silver_prices"))


def key_uniqueness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.key_uniqueness_audit(
        _t(spark, source_dir, "bronze_prices"),
        _t(spark, source_dir, "silver_prices"),
        _t(spark, source_dir, "state_analytics"),
    )


def price_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.price_change_audit(_t(spark, source_dir, "silver_prices"))


def quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layer counts and ratio of the stored tables, also appended to the metric table."""
    row = E.quality_metrics(
        _t(spark, source_dir, "bronze_prices"),
        _t(spark, source_dir, "silver_prices"),
        _t(spark, source_dir, "state_analytics"),
        PARAMS.run_id,
    )
    store = LayerStore.create(spark, "quality")
    _, staged = store.staging_table("quality", row)
    store.append(
        "metrics", M.quality_metric_rows(staged, PARAMS.pipeline_id).withColumn("logged_at", R.ts_literal(R._now()))
    )
    return staged.select("run_name", "bronze_records", "silver_records", "gold_records", "bronze_to_silver_ratio")


def run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """National metrics of the stored gold table, appended under the run name."""
    rows = M.run_metrics(
        G.national_summary(_t(spark, source_dir, "state_analytics")),
        PARAMS.run_name,
        PARAMS.pipeline_id,
        PARAMS.data_source,
    )
    store = LayerStore.create(spark, "metrics")
    store.append("metrics", rows.withColumn("logged_at", R.ts_literal(R._now())))
    return store.read("metrics").select("run_name", "metric", "value", "tags")

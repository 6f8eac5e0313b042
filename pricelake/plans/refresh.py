"""The daily refresh: landed payloads -> bronze -> silver -> gold -> metrics.

Each data stage is a function of a ``LayerStore``.  It writes its layer by
keyed upsert (rewriting only the dates it touches), quarantines the units it
rejects with their reasons, and appends one run-log row with real start and
end times: ``success`` with its counts, or ``failed`` with 0 processed and
the error text, after which the error is re-raised and the run stops.  The
metrics stage is not fatal.

Every stage is safe to re-run: the upserts are idempotent (only audit time
stamps change), the trend table is replaced whole, and log and metric rows
are keyed by run so a replay does not append them twice.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import traceback
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import bronze as B
from pricelake.operators import gold as G
from pricelake.operators import metrics as M
from pricelake.operators import silver as S
from pricelake.plans.store import LayerStore
from pricelake.sources.fetch import Transport, fetch_payloads
from pricelake.sources.payloads import is_failure
from pricelake.sources.requests import default_locations, request_plan


@dataclasses.dataclass(frozen=True)
class RefreshParams:
    """Parameters of one refresh run."""

    run_id: str = "run-2025-02-01"
    pipeline_id: str = "price_refresh"
    run_ts: _dt.datetime = _dt.datetime(2025, 2, 1)
    as_of: _dt.date = _dt.date(2024, 12, 20)
    lookback_days: int = 30
    min_points: int = 5
    run_name: str = "fuel_etl_run"
    data_source: str = M.DEFAULT_DATA_SOURCE


def ts_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _log(
    store: LayerStore,
    params: RefreshParams,
    task_id: str,
    layer: str,
    processed: int,
    failed: int,
    status: str,
    error: str | None,
    start: _dt.datetime,
) -> Row:
    """Append one run-log row unless this run already logged the stage's success."""
    row = Row(
        run_id=params.run_id,
        dag_id=params.pipeline_id,
        task_id=task_id,
        layer=layer,
        records_processed=int(processed),
        records_failed=int(failed),
        start_time=start,
        end_time=max(_now(), start),
        status=status,
        error_message=error,
    )
    spark = store.spark
    new = spark.createDataFrame([tuple(row)], schemas.ETL_RUNS)
    if status == "success":
        logged = store.read("run_log").where(
            (F.col("run_id") == params.run_id) & (F.col("task_id") == task_id) & (F.col("status") == "success")
        )
        new = new.join(logged.select("run_id", "task_id"), ["run_id", "task_id"], "left_anti")
    store.append("run_log", new)
    return row


def _quarantine(stage: str, unit: Column, df: DataFrame, payload_id: Column, position: Column,
                city_id: Column, date: Column, fuel: Column) -> DataFrame:
    return df.select(
        F.lit(stage).alias("stage"),
        unit.alias("unit"),
        payload_id.cast("long").alias("payload_id"),
        position.cast("int").alias("position"),
        city_id.alias("city_id"),
        date.alias("applicable_on"),
        fuel.alias("fuel_type"),
        F.col("reasons"),
        F.lit(None).cast("string").alias("detail"),
    )


def _split_counts(units: DataFrame) -> tuple[int, int]:
    """(accepted, rejected) unit counts in one pass."""
    rejected = F.size("reasons") > 0
    row = units.agg(F.count_if(~rejected).alias("ok"), F.count_if(rejected).alias("bad")).first()
    return int(row["ok"] or 0), int(row["bad"] or 0)


def _run_stage(store: LayerStore, params: RefreshParams, task_id: str, layer: str, body) -> Row:
    start = _now()
    try:
        store.finish_merges()
        processed, failed = body()
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
        _log(store, params, task_id, layer, 0, 0, "failed", message, start)
        raise
    return _log(store, params, task_id, layer, processed, failed, "success", None, start)


def land_payloads(
    store: LayerStore, plan: DataFrame | None, transport: Transport, concurrency: int = 8
) -> DataFrame:
    """Call the provider once per planned endpoint, append the responses to the store and return them.

    Without a plan the default locations are fetched.  Ids continue after the
    highest one landed so far, so bronze takes a later fetch for the newer.
    """
    plan = request_plan(default_locations(store.spark)) if plan is None else plan
    highest = store.read("payloads").agg(F.max("payload_id")).first()[0]
    first_id = 0 if highest is None else highest + 1
    store.append("payloads", fetch_payloads(plan, transport, concurrency, first_id))
    return store.read("payloads").where(F.col("payload_id") >= first_id)


def fetch_to_bronze(
    store: LayerStore, locations: DataFrame, transport: Transport, params: RefreshParams = RefreshParams()
) -> Row:
    """Fetch the history of every listed city (of the default ones if none is listed) and merge it into bronze."""
    plan = None if locations.isEmpty() else request_plan(locations).where("endpoint_kind = 'history'")
    return extract_to_bronze(store, land_payloads(store, plan, transport), params)


def extract_to_bronze(
    store: LayerStore,
    payloads: DataFrame,
    params: RefreshParams = RefreshParams(),
    any_order: bool = False,
    units_of: Callable[[DataFrame], DataFrame] = B.payload_units,
) -> Row:
    """Validate landed payloads, quarantine rejects, upsert bronze and log the stage.

    Payloads overwrite what earlier calls merged.  With ``any_order`` they may
    come late: the store keeps all accepted items, and the touched dates are
    merged anew from these and from what bronze held before the first of them.
    ``units_of`` opens the payloads: by default their history.

    ``records_processed`` counts accepted history items (before repeats
    collapse); ``records_failed`` counts failed fetches plus rejected units.
    """

    def body() -> tuple[int, int]:
        staging, units = store.staging_table("bronze_units", units_of(payloads))
        rejects = B.distinct_units(units.where(F.size("reasons") > 0))
        accepted = units.where(F.size("reasons") == 0)
        n_items, n_rejects = _split_counts(B.distinct_units(units))
        n_fetch_failed = (
            payloads.where(is_failure(F.col("status_code"))).select("payload_id").distinct().count()
        )
        store.append_new(
            "quarantine",
            _quarantine(
                "bronze",
                F.when(F.col("position").isNull(), "payload").otherwise("item"),
                rejects,
                F.col("payload_id"),
                F.col("position"),
                F.col("city_id"),
                F.col("applicable_on"),
                F.lit(None).cast("string"),
            ),
        )
        if any_order:
            store.append("bronze_items", accepted)
            accepted = store.read_dates("bronze_items", accepted)
        incoming = B.collapse_incoming(accepted)
        merge = lambda stored: B.bronze_merge(stored, incoming, ts_literal(params.run_ts))
        store.upsert("bronze", merge, accepted, from_base=any_order)
        store.drop_staging(staging)
        return n_items, n_fetch_failed + n_rejects

    return _run_stage(store, params, "extract_to_bronze", "bronze", body)


def quarantine_fuel_units(store: LayerStore, units: DataFrame) -> None:
    """Add the rejected items and fuel rows among normalized bronze to the quarantine, with their reasons."""
    rejects = units.where(F.size("reasons") > 0)
    store.append_new(
        "quarantine",
        _quarantine(
            "silver",
            F.when(F.col("fuel_type").isNull(), "item").otherwise("fuel_row"),
            rejects,
            F.lit(None),
            F.lit(None),
            F.col("city_id"),
            F.col("applicable_on"),
            F.col("fuel_type"),
        ),
    )


def transform_to_silver(
    store: LayerStore,
    params: RefreshParams = RefreshParams(),
    dates: DataFrame | None = None,
    any_order: bool = False,
) -> Row:
    """Normalize stored bronze items into fuel rows, upsert silver and log the stage.

    Every bronze item is normalized, or only those dated in ``dates`` (one
    ``applicable_on`` column) when an incremental run knows what changed; with
    a ``city_id`` column too, only the items of these cities and dates.
    With ``any_order`` the rows are merged into what silver held before the
    run's first batch, as bronze items may since have given way to others.
    ``records_processed`` counts the fuel rows written (new or updated);
    ``records_failed`` the quarantined items and fuel rows.
    """

    def body() -> tuple[int, int]:
        # Stored bronze holds one row per key already, so no collapse is needed.
        bronze = store.read("bronze") if dates is None else store.read_dates("bronze", dates)
        if dates is not None and "city_id" in dates.columns:
            bronze = bronze.join(dates, schemas.BRONZE_KEY, "left_semi")
        staging, units = store.staging_table("silver_units", S.fuel_units(bronze))
        good = units.where(F.size("reasons") == 0).select(*S.NORMALIZED_COLUMNS)
        n_good, n_rejects = _split_counts(units)
        quarantine_fuel_units(store, units)
        merge = lambda stored: S.silver_merge(stored, good, ts_literal(params.run_ts))
        store.upsert("silver", merge, good, from_base=any_order)
        store.drop_staging(staging)
        return n_good, n_rejects

    return _run_stage(store, params, "transform_to_silver", "silver", body)


def write_trends(store: LayerStore, silver: DataFrame, params: RefreshParams = RefreshParams()) -> int:
    """Replace the trend table whole with the current trends; returns the row count."""
    trends = G.price_trends(silver, params.as_of, params.lookback_days, params.min_points).withColumn(
        "computed_timestamp", ts_literal(params.run_ts)
    )
    store.replace("gold_trends", trends)
    return store.read("gold_trends").count()


def aggregate_to_gold(
    store: LayerStore, params: RefreshParams = RefreshParams(), dates: DataFrame | None = None
) -> Row:
    """Upsert state statistics, replace the trend table and log the stage.

    State statistics are recomputed for every silver date, or only for
    ``dates`` in an incremental run (a state group never spans dates).  The
    trend table is always recomputed over its whole lookback.
    ``records_processed`` is state rows plus trend rows.  A retry after a
    failure between the two writes brings both tables to their contents.
    """

    def body() -> tuple[int, int]:
        silver = store.read("silver")
        changed = silver if dates is None else store.read_dates("silver", dates)
        staging, fresh = store.staging_table("gold_state_rows", G.state_analytics(changed))
        n_state = fresh.count()
        stored = store.read_dates("gold_state", fresh.select("report_date"))
        merged = G.state_merge(stored, fresh, ts_literal(params.run_ts))
        store.overwrite_partitions("gold_state", merged)
        n_trends = write_trends(store, silver, params)
        store.drop_staging(staging)
        return n_state + n_trends, 0

    return _run_stage(store, params, "aggregate_to_gold", "gold", body)


def log_metrics(store: LayerStore, params: RefreshParams = RefreshParams()) -> DataFrame | None:
    """Append the national metrics of the current gold table under the run name.

    A failure is reported and swallowed: metrics never fail a refresh.
    Rows already logged for this run (a replay) are not appended again.
    """
    try:
        rows = M.run_metrics(
            G.national_summary(store.read("gold_state")), params.run_name, params.pipeline_id, params.data_source
        ).withColumn("tags", F.map_concat("tags", F.create_map(F.lit("run_id"), F.lit(params.run_id))))
        rows = rows.withColumn("logged_at", ts_literal(_now()))
        logged = store.read("metrics").where(F.col("tags")["run_id"] == params.run_id).select("run_name", "metric")
        store.append("metrics", rows.join(logged, ["run_name", "metric"], "left_anti"))
        return rows
    except Exception:
        traceback.print_exc()
        return None


def daily_refresh(store: LayerStore, payloads: DataFrame, params: RefreshParams = RefreshParams()) -> list[Row]:
    """Run bronze, silver and gold in order, then metrics; returns this run's log rows."""
    rows = [
        extract_to_bronze(store, payloads, params),
        transform_to_silver(store, params),
        aggregate_to_gold(store, params),
    ]
    log_metrics(store, params)
    return rows


def today_refresh(store: LayerStore, payloads: DataFrame, params: RefreshParams = RefreshParams()) -> DataFrame:
    """Bring the prices of the day through bronze and silver into gold; other payloads are left alone.

    Returns every fuel row that came in, with the price that silver held for
    it before (``old_price``, NULL for a new key).
    """
    store.finish_merges()
    payloads = B.today_responses(payloads)
    accepted = B.today_units(payloads).where(F.size("reasons") == 0)
    _, touched = store.staging_table("today_items", accepted.select(*schemas.BRONZE_KEY).distinct())
    before = store.read_dates("silver", touched).select(*schemas.SILVER_KEY, F.col("retail_price").alias("old_price"))
    _, before = store.staging_table("today_before", before.join(touched, schemas.BRONZE_KEY, "left_semi"))
    extract_to_bronze(store, payloads, params, units_of=B.today_units)
    transform_to_silver(store, params, touched)
    aggregate_to_gold(store, params, touched)
    items = store.read_dates("bronze", touched).join(touched, schemas.BRONZE_KEY, "left_semi")
    rows = S.fuel_rows(items).select(*schemas.SILVER_KEY, *schemas.SILVER_UPDATES)
    return rows.join(before, schemas.SILVER_KEY, "left")


def run_rows(store: LayerStore, params: RefreshParams, tasks: list[str]) -> DataFrame:
    """The log rows this run appended for ``tasks``, without the time columns."""
    log = store.read("run_log").where((F.col("run_id") == params.run_id) & F.col("task_id").isin(tasks))
    return log.select(
        "run_id", "dag_id", "task_id", "layer", "records_processed", "records_failed", "status", "error_message"
    )

"""The refresh and its stages against a layer store, on the smallest tables."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake.operators import bronze as B
from pricelake.operators import gold as G
from pricelake.operators import silver as S
from pricelake.plans import jobs
from pricelake.plans import refresh as R
from pricelake.plans.store import LayerStore
from pricelake.sources.tables import read_table
from pricelake.streaming import ingest

RUN_TS = R.RefreshParams().run_ts


def _ts():
    return R.ts_literal(RUN_TS)


def _same(a, b, drop=()):
    cols = [c for c in a.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_bronze_stage_matches_operator_and_is_idempotent(spark, sf001):
    payloads = read_table(spark, sf001, "payloads")
    expected = B.bronze_upsert(read_table(spark, sf001, "bronze_prices"), payloads, _ts())
    store = LayerStore.create(spark, "t-bronze").import_layers(sf001, ("bronze",))
    R.extract_to_bronze(store, payloads)
    first = store.read("bronze")
    assert _same(first, expected)
    later = dict(run_id="again", run_ts=dt.datetime(2025, 3, 1))
    R.extract_to_bronze(store, payloads, R.RefreshParams(**later))
    assert _same(store.read("bronze"), expected, drop=("ingestion_timestamp",))
    keys = store.read("bronze").groupBy("city_id", "applicable_on").count()
    assert keys.where("count > 1").count() == 0


def test_daily_refresh_log_counts(spark, sf001):
    payloads = read_table(spark, sf001, "payloads")
    rows = {r.task_id: r for r in jobs.daily_refresh(spark, sf001).collect()}
    assert set(rows) == {"extract_to_bronze", "transform_to_silver", "aggregate_to_gold"}
    assert all(r.status == "success" and r.error_message is None for r in rows.values())
    assert rows["extract_to_bronze"].records_processed == B.bronze_flatten(payloads).count()
    failed = payloads.where("status_code is null or status_code <> 200").select("payload_id").distinct().count()
    assert rows["extract_to_bronze"].records_failed == failed + B.payload_rejects(payloads).count()
    new_bronze = B.bronze_upsert(read_table(spark, sf001, "bronze_prices"), payloads, _ts())
    assert rows["transform_to_silver"].records_processed == S.silver_normalize(new_bronze).count()


def test_run_log_appends_three_rows(spark, sf001):
    stored = read_table(spark, sf001, "etl_runs")
    log = jobs.run_log_append(spark, sf001)
    assert log.count() == stored.count() + 3
    assert stored.exceptAll(log).count() == 0


def test_trend_snapshot_holds_exactly_the_trends(spark, sf001):
    snap = jobs.trend_snapshot(spark, sf001)
    trends = jobs.price_trends(spark, sf001)
    assert _same(snap.drop("computed_timestamp"), trends)
    assert snap.where(F.col("computed_timestamp") != F.lit(RUN_TS).cast("timestamp_ntz")).count() == 0


def test_state_upsert_keeps_stored_names(spark, sf001):
    out = jobs.state_analytics_upsert(spark, sf001)
    stored = read_table(spark, sf001, "state_analytics")
    fresh = G.state_analytics(read_table(spark, sf001, "silver_prices"))
    assert out.count() == stored.join(fresh, ["state_id", "report_date", "fuel_type"], "full_outer").count()
    both = out.join(stored.select("state_id", "report_date", "fuel_type", F.col("state_name").alias("s")),
                    ["state_id", "report_date", "fuel_type"])
    assert both.where(~F.col("state_name").eqNullSafe(F.col("s"))).count() == 0


def test_streams_equal_batch(spark, sf001):
    payloads = read_table(spark, sf001, "payloads")
    bronze = read_table(spark, sf001, "bronze_prices")
    streamed = ingest.streaming_bronze_ingest(spark, sf001)
    assert _same(streamed, B.bronze_upsert(bronze, payloads, _ts()), drop=("ingestion_timestamp",))
    silver = ingest.incremental_refresh(spark, sf001)
    expected = S.silver_upsert(
        read_table(spark, sf001, "silver_prices"), B.bronze_upsert(bronze, payloads, _ts()), _ts()
    )
    assert _same(silver, expected, drop=("processed_timestamp",))


def test_failed_stage_logs_and_reraises(spark):
    store = LayerStore.create(spark, "t-fail")
    params = R.RefreshParams(run_id="failing-run")

    def body():
        raise ValueError("made-up stage failure for the test")

    try:
        R._run_stage(store, params, "transform_to_silver", "silver", body)
    except ValueError:
        pass
    else:
        raise AssertionError("the stage error must propagate")
    row = store.read("run_log").where("run_id = 'failing-run'").first()
    assert row.status == "failed" and row.records_processed == 0
    assert "made-up stage failure" in row.error_message
    assert row.start_time <= row.end_time


def test_replayed_success_is_logged_once(spark):
    store = LayerStore.create(spark, "t-replay")
    params = R.RefreshParams(run_id="replayed-run")
    for _ in range(2):
        R._run_stage(store, params, "aggregate_to_gold", "gold", lambda: (3, 0))
    assert store.read("run_log").where("run_id = 'replayed-run'").count() == 1


def test_parse_once_path_equals_stored_json_path(spark, sf001):
    payloads = read_table(spark, sf001, "payloads")
    via_text = G.state_analytics(S.fuel_rows(B.collapse_incoming(B.accepted_items(payloads))))
    parsed_once = jobs.daily_state_prices(spark, sf001)
    assert _same(via_text, parsed_once)

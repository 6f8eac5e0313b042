"""Fetching, landing in any order, and what each step leaves in the store."""

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import bronze as B
from pricelake.operators import explore, metrics
from pricelake.operators import silver as S
from pricelake.plans import refresh as R
from pricelake.plans.backfill import history_backfill
from pricelake.plans.jobs import layer_showcase, normalize_into
from pricelake.plans.store import LayerStore
from pricelake.sources import fetch
from pricelake.sources.tables import read_table
from pricelake.streaming.ingest import run_stream

DAY = dt.date(2024, 5, 1)


def body(city, prices, state="s", name=None):
    """A made-up provider response: one history item for each day of ``prices``."""
    items = [{"applicableOn": str(DAY + dt.timedelta(d)), "fuel": {"petrol": {"retailPrice": p}}} for d, p in prices.items()]
    return json.dumps({"cityId": city, "cityName": name or city.upper(), "stateId": state, "stateName": "S", "history": items})


def locations(spark, *cities):
    rows = [(k, "s", city, "history", None) for k, city in enumerate(cities)] + [(99, "s", None, "today", None)]
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def provider(answers):
    """A stand-in for the price provider that knows the given cities only."""

    def call(endpoint):
        city = endpoint.rsplit("/", 1)[1]
        if city == "down":
            raise ConnectionError("made-up outage")
        return (200, answers[city]) if city in answers else (404, None)

    return call


def test_fetching_fills_bronze_and_reports_failures(spark):
    store = LayerStore.create(spark, "t-fetch")
    transport = provider({"a": body("a", {0: 100, 1: 101}), "b": "<html>"})
    listed = locations(spark, "a", "b", "a", "down", "gone")
    for _ in range(2):
        log = R.fetch_to_bronze(store, listed, transport)
        rows = store.read("bronze").select("city_id", "applicable_on").collect()
        assert sorted(map(tuple, rows)) == [("a", DAY), ("a", DAY + dt.timedelta(1))]
    assert (log.records_processed, log.records_failed) == (2, 3)
    landed = store.read("payloads").orderBy("payload_id").collect()
    assert [r.endpoint.rsplit("/", 1)[1] for r in landed] == 2 * ["a", "b", "down", "gone"]
    assert [r.status_code for r in landed[:4]] == [200, 200, None, 404] and "made-up outage" in landed[2].error
    assert {r.unit for r in store.read("quarantine").collect()} == {"payload"}


def test_responses_are_handed_on_before_many_pile_up():
    asked = pd.DataFrame({"payload_id": range(1200), "endpoint": [f"history/s/{k}" for k in range(1200)]})
    frames = list(fetch._fetch_partition(lambda endpoint: (200, endpoint))(iter([asked, asked[:0]])))
    assert max(map(len, frames)) <= 500
    assert [e for f in frames for e in f["body"]] == asked["endpoint"].tolist()


def test_without_locations_the_default_cities_are_fetched(spark):
    store = LayerStore.create(spark, "t-default")
    R.fetch_to_bronze(store, locations(spark).limit(0), provider({"mumbai": body("mumbai", {0: 100})}))
    assert store.read("payloads").count() == 6 and store.read("bronze").count() == 1


def test_backfill_asks_for_cities_with_gaps_only(spark):
    store = LayerStore.create(spark, "t-backfill")
    first = {"a": body("a", {0: 1, 5: 1, 9: 1}), "whole": body("whole", {0: 1, 1: 1}), "b": body("b", {0: 1, 3: 1})}
    R.fetch_to_bronze(store, locations(spark, *first), provider(first))
    later = {"a": body("a", {1: 1, 2: 1, 7: 1, 20: 1}), "whole": body("whole", {8: 1})}
    for filled in (3, 0):
        got = {r.city_id: tuple(r)[1:] for r in history_backfill(store, locations(spark, *first), provider(later)).collect()}
        if filled:  # afterwards the span of the city reaches to its new last day
            assert got == {"a": (7, 3, 4, 2), "b": (2, 0, 2, 2)}
    assert got["a"][1] == got["b"][1] == 0
    assert store.read("payloads").where("endpoint like '%whole'").count() == 1


def test_normalizing_quarantines_rejects_with_reasons(spark):
    fuels = [{"petrol": {"retailPrice": "101.205"}, "diesel": {"retailPrice": "N/A"}, "cng": None}, None, {}]
    rows = [
        (city, city, "s", "S", "india", DAY, json.dumps({"fuel": fuel}), dt.datetime(2025, 1, 1))
        for city, fuel in zip("abc", fuels, strict=True)
    ]
    store = LayerStore.create(spark, "t-normalize")
    good = normalize_into(store, spark.createDataFrame(rows, schemas.BRONZE)).collect()
    assert sorted((r.city_id, r.fuel_type, r.retail_price) for r in good) == [("a", "cng", None), ("a", "petrol", Decimal("101.21"))]
    rejects = {(r.city_id, r.unit, r.fuel_type): r.reasons for r in store.read("quarantine").collect()}
    assert set(rejects) == {("a", "fuel_row", "diesel"), ("b", "item", None)} and all(rejects.values())


def test_a_stopped_stream_takes_late_files_in_any_order(spark, sf001, tmp_path, monkeypatch):
    payloads = read_table(spark, sf001, "payloads")
    middle = payloads.agg(F.percentile_approx("payload_id", 0.5)).first()[0]
    late = spark.createDataFrame([(-1, "history/india/s/new", dt.datetime(2025, 1, 1), 200, body("new", {0: 90}, name="Oldest"), None)], schemas.PAYLOADS)
    newer = [(10**9, "history/india/s/new", dt.datetime(2025, 1, 1), 200, body("new", {0: 95}, name="Newest"), None)]
    parts = [payloads.where(F.col("payload_id") >= middle).union(spark.createDataFrame(newer, schemas.PAYLOADS)), payloads.where(F.col("payload_id") < middle).union(late)]
    store = LayerStore.create(spark, "t-late").import_layers(sf001)
    parts[0].coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    run_stream(spark, store, f"{tmp_path}/landing")
    parts[1].coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    def stop(*args, **kwargs):
        raise RuntimeError("made-up stop between two stages")

    with monkeypatch.context() as patch:
        patch.setattr(R, "transform_to_silver", stop)
        with pytest.raises(Exception, match="made-up stop"):
            run_stream(spark, store, f"{tmp_path}/landing")
    store = LayerStore(spark, store.root)  # as after a restart
    run_stream(spark, store, f"{tmp_path}/landing")

    stamp = R.ts_literal(dt.datetime(2025, 2, 1))
    bronze = B.bronze_upsert(read_table(spark, sf001, "bronze_prices"), parts[0].union(parts[1]), stamp)
    silver = S.silver_upsert(read_table(spark, sf001, "silver_prices"), bronze, stamp)
    for mine, theirs in ((store.read("bronze"), bronze.drop("ingestion_timestamp")), (store.read("silver"), silver.drop("processed_timestamp"))):
        mine = mine.select(*theirs.columns)
        assert mine.exceptAll(theirs).count() == theirs.exceptAll(mine).count() == 0
    new = store.read("silver").where("city_id = 'new'").first()
    assert (new.city_name, new.retail_price) == ("Oldest", Decimal("95.00"))


def test_bronze_preview_shows_the_latest_rows_with_their_petrol_price(spark):
    raw = lambda price: json.dumps({"fuel": {"petrol": {"retailPrice": price}}})
    stored = [(c, c, "s", "S", "india", DAY + dt.timedelta(d), raw(p), None) for c, d, p in (("b", 1, 2.5), ("a", 1, "N/A"), ("a", 0, 1), ("c", 2, None))]
    got = [(r.city_id, r.applicable_on.day, r.petrol_price) for r in explore.bronze_preview(spark.createDataFrame(stored, schemas.BRONZE), 3).collect()]
    assert got == [("c", 3, None), ("a", 2, "N/A"), ("b", 2, "2.5")]


def test_run_metrics_name_fuel_and_figure(spark):
    national = spark.createDataFrame([("petrol", 101.5, 90.0, 110.0, 7)], "fuel_type string, national_avg double, national_min double, national_max double, total_cities long")
    rows = metrics.run_metrics(national, "night").collect()
    figures = {"national_avg": 101.5, "national_min": 90.0, "national_max": 110.0, "total_cities": 7.0}
    assert {r.metric: r.value for r in rows} == {f"petrol_{k}": v for k, v in figures.items()}
    assert all(r.run_name == "night" and r.tags["pipeline"] == "price_refresh" for r in rows)


def test_showcase_lists_each_report_in_its_order(spark, sf001):
    lines = {(r.section, r.line): json.loads(r.content) for r in layer_showcase(spark, sf001).collect()}
    preview = [r.asDict() for r in explore.gold_preview(read_table(spark, sf001, "state_analytics")).collect()]
    for k, row in enumerate(preview, 1):
        assert lines["gold_preview", k]["avg_price"] == float(row["avg_price"]) and lines["gold_preview", k]["fuel_type"] == row["fuel_type"]
    assert [lines["layer_counts", k]["layer"] for k in (1, 2, 3)] == sorted(["Bronze", "Silver", "Gold"])

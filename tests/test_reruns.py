"""Reruns and stopped writes leave whole layers, and prices are rounded once from their text."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from pricelake import schemas
from pricelake.operators.silver import silver_normalize
from pricelake.plans.refresh import RefreshParams, extract_to_bronze, land_payloads
from pricelake.plans.store import LayerStore


def test_quarantine_holds_each_reject_once(spark):
    store = LayerStore.create(spark, "rerun-test")
    row = ("bronze", "item", 1, 0, "a", dt.date(2024, 1, 1), None, ["bad_date"], None)
    names = schemas.QUARANTINE.fieldNames()
    assert names == ["stage", "unit", "payload_id", "position", "city_id", "applicable_on", "fuel_type", "reasons", "detail"]
    rejects = spark.createDataFrame([row, (*row[:3], 1, *row[4:])], schemas.QUARANTINE)
    store.append_new("quarantine", rejects)
    store.append_new("quarantine", rejects)
    assert store.read("quarantine").count() == 2


def test_price_text_is_rounded_once(spark):
    item = '{"fuel": {"petrol": {"retailPrice": "1.0049999999999999999999"}, "cng": {"retailPrice": "1.005"}}}'
    row = ("a", "A", "s", "S", "india", dt.date(2024, 1, 1), item, dt.datetime(2024, 1, 2))
    prices = silver_normalize(spark.createDataFrame([row], schemas.BRONZE)).collect()
    assert {r["fuel_type"]: r["retail_price"] for r in prices} == {"petrol": Decimal("1.00"), "cng": Decimal("1.01")}


class _Provider:
    """A made-up provider that answers every city with one price."""

    def __init__(self, price):
        self.price = price

    def __call__(self, endpoint):
        state, city = endpoint.split("/")[2:]
        item = {"applicableOn": "2024-01-01", "fuel": {"petrol": {"retailPrice": self.price}}}
        return 200, json.dumps({"cityId": city, "stateId": state, "history": [item]})


def test_a_later_fetch_brings_the_newer_price(spark):
    store = LayerStore.create(spark, "fetch-test")
    plan = spark.createDataFrame([("history/india/s/b",), ("history/india/s/a",)], "endpoint string")
    first = [r["payload_id"] for r in land_payloads(store, plan, _Provider(100)).orderBy("endpoint").collect()]
    second = [r["payload_id"] for r in land_payloads(store, plan, _Provider(101)).orderBy("endpoint").collect()]
    assert (first, second) == ([0, 1], [2, 3])
    extract_to_bronze(store, store.read("payloads"))
    prices = [json.loads(r["raw_data"])["fuel"]["petrol"]["retailPrice"] for r in store.read("bronze").collect()]
    assert prices == [101, 101]


def test_default_locations_are_fetched_without_a_plan(spark):
    store = LayerStore.create(spark, "fetch-test")
    assert land_payloads(store, None, _Provider(100)).count() == 6


def test_a_retry_completes_a_stopped_merge(spark, monkeypatch):
    root = LayerStore.create(spark, "stop-test").root
    plan = spark.createDataFrame([("history/india/s/a",)], "endpoint string")
    store = LayerStore(spark, root)
    payloads = land_payloads(store, plan, _Provider(100))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_put_partitions", stop)
    with pytest.raises(RuntimeError):
        extract_to_bronze(store, payloads)
    assert store.read("bronze").count() == 0
    again = LayerStore(spark, root)
    again.finish_merges()
    assert again.read("bronze").count() == 1
    newer = land_payloads(again, plan, _Provider(101))
    extract_to_bronze(again, newer, RefreshParams(run_id="second"))
    again.finish_merges()
    assert "101" in again.read("bronze").first()["raw_data"]

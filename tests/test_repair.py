"""The day's prices on their way through the layers, and the repair of layers that drifted apart."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from pricelake import schemas
from pricelake.operators.drift import layer_drift
from pricelake.operators.gold import state_analytics
from pricelake.operators.silver import silver_merge
from pricelake.plans import repair
from pricelake.plans import refresh as R
from pricelake.plans.store import LayerStore

DAY = dt.date(2024, 5, 1)
NEXT = dt.date(2024, 5, 2)
THEN = dt.datetime(2025, 1, 1)


def silver(city, day, fuel, price):
    return (city, city, "s", "S", day, fuel, None if price is None else Decimal(price), None, None, None, None, THEN)


def bronze(city, day, raw):
    return (city, city, "s", "S", "india", day, raw if isinstance(raw, str) else json.dumps(raw), THEN)


def fuels(**prices):
    return {"fuel": {fuel: {"retailPrice": price} for fuel, price in prices.items()}}


def test_prices_of_the_day_reach_all_layers(spark):
    """Made-up responses: a state with two good cities and odd ones, a city, a failure and a country."""
    item = lambda city, **prices: {"cityId": city, "cityName": city, "applicableOn": str(DAY), **fuels(**prices)}
    state = {"stateId": "s", "stateName": "S"}
    responses = [
        ("today/india/s", 200, state | {"cities": [item("a", petrol=100, cng="x"), item("b", petrol=90), 5, fuels(petrol=1)]}),
        ("today/india/s/a", 200, state | item("a", petrol=101, diesel=None)),
        ("today/india/s", 200, state | {"cities": "none"}),
        ("today/india/s", 200, state),
        ("today/india/s", 500, state | {"cities": [item("c", petrol=1)]}),
        ("today/india", 200, {"states": [state]}),
        ("history/india/s/d", 200, state | item("d", petrol=1)),
    ]
    rows = [(k, endpoint, THEN, status, json.dumps(body), None) for k, (endpoint, status, body) in enumerate(responses)]
    store = LayerStore.create(spark, "t-today")
    stored = [silver("a", DAY, "petrol", 99), silver("a", DAY, "lpg", 50), silver("z", DAY, "petrol", 80)]
    store.replace("silver", spark.createDataFrame(stored, schemas.SILVER))
    store.replace("bronze", spark.createDataFrame([bronze("z", DAY, fuels(petrol=1))], schemas.BRONZE))
    payloads = spark.createDataFrame(rows + rows[:2], schemas.PAYLOADS)
    for old_a, old_b in ((99, None), (101, 90)):
        got = {(r.city_id, r.fuel_type): (r.retail_price, r.old_price) for r in R.today_refresh(store, payloads).collect()}
        assert got == {("a", "petrol"): (101, old_a), ("a", "diesel"): (None, None), ("b", "petrol"): (90, old_b)}
    prices = {(r.city_id, r.fuel_type): r.retail_price for r in store.read("silver").collect()}
    assert prices == {("a", "petrol"): 101, ("a", "diesel"): None, ("a", "lpg"): 50, ("b", "petrol"): 90, ("z", "petrol"): 80}
    assert {r.fuel_type: r.city_count for r in store.read("gold_state").collect()} == {"petrol": 3, "lpg": 1}
    reasons = {(r.payload_id, r.position): r.reasons for r in store.read("quarantine").where("stage = 'bronze'").collect()}
    assert reasons.pop((2, None)) == ["cities_not_array"] and "item_not_object" in reasons.pop((0, 2))
    assert reasons == {(0, 3): ["bad_date", "missing_city_id"]}
    assert {r.task_id: r.records_failed for r in store.read("run_log").collect()}["extract_to_bronze"] == 4


def drifted(spark):
    store = LayerStore.create(spark, "t-repair")
    items = [
        bronze("a", DAY, fuels(petrol=100, diesel="N/A", cng=70)),
        bronze("b", DAY, "{broken"),
        bronze("c", DAY, {"fuel": None}),
        bronze("d", NEXT, {}),
    ]
    stored = [
        silver("a", DAY, "petrol", 99),  # to be corrected
        silver("a", DAY, "diesel", 88),  # its new price is rejected
        silver("a", DAY, "lpg", 50),  # left over
        silver("b", DAY, "petrol", 91),  # its item can't be read
        silver("c", DAY, "petrol", 92),  # its item is rejected
        silver("d", NEXT, "petrol", 93),  # left over, the only row of its day
        silver("e", DAY, "petrol", 94),  # no item at all
    ]
    store.replace("bronze", spark.createDataFrame(items, schemas.BRONZE))
    store.replace("silver", spark.createDataFrame(stored, schemas.SILVER))
    store.replace("gold_state", state_analytics(spark.createDataFrame(stored, schemas.SILVER)).withColumn("computed_timestamp", R.ts_literal(THEN)))
    return store


def changes(table):
    return {(r.layer, r.place_id, r.day, r.fuel_type): (r.action, r.old_price, r.new_price) for r in table.collect()}


GOLD = {
    ("gold", "s", DAY, "petrol"): ("corrected", Decimal("94.00"), Decimal("94.25")),
    ("gold", "s", DAY, "cng"): ("added", None, 70),
    ("gold", "s", DAY, "lpg"): ("removed", 50, None),
    ("gold", "s", NEXT, "petrol"): ("removed", 93, None),
}


def test_repair_lists_every_change_once(spark):
    store = drifted(spark)
    assert changes(repair.repair_layers(store)) == GOLD | {
        ("silver", "a", DAY, "petrol"): ("corrected", 99, 100),
        ("silver", "a", DAY, "cng"): ("added", None, 70),
        ("silver", "a", DAY, "lpg"): ("removed", 50, None),
        ("silver", "d", NEXT, "petrol"): ("removed", 93, None),
    }
    assert changes(repair.repair_layers(store)) == {}
    assert store.read("silver").count() == 6
    drift = layer_drift(store.read("bronze"), store.read("silver"), store.read("gold_state"))
    assert drift.where("missing + differing > 0 or (layer = 'gold' and leftover > 0)").count() == 0


def test_a_repair_that_stopped_before_gold_is_completed(spark, monkeypatch):
    store = drifted(spark)

    def stop(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(repair, "_repair_gold", stop)
        with pytest.raises(RuntimeError):
            repair.repair_layers(store)
    assert changes(repair.repair_layers(store)) == GOLD


def test_imported_layers_are_first_written_by_a_merge(spark, tmp_path):
    """A made-up source with a repeated row and a day that no payload touches."""
    later = (*silver("a", NEXT, "petrol", 5)[:-1], THEN + dt.timedelta(1))
    spark.createDataFrame([silver("a", NEXT, "petrol", 4), later, silver("b", DAY, "lpg", 3)], schemas.SILVER).write.parquet(f"{tmp_path}/silver_prices.parquet")
    spark.createDataFrame([bronze("b", DAY, fuels(petrol=2))], schemas.BRONZE).write.parquet(f"{tmp_path}/bronze_prices.parquet")
    store = LayerStore.create(spark, "t-import").import_layers(str(tmp_path), ("bronze", "silver"))
    prices = lambda store: {(r.city_id, r.fuel_type, r.retail_price) for r in store.read("silver").collect()}
    assert not store._exists(store.path("silver"))  # a copy would shuffle and write every row once more
    assert prices(store) == {("a", "petrol", 5), ("b", "lpg", 3)}
    R.transform_to_silver(LayerStore(spark, store.root))
    assert store._exists(store.path("silver")) and not store._exists(store.path("bronze"))
    assert prices(store) == {("a", "petrol", 5), ("b", "lpg", 3), ("b", "petrol", 2)}
    assert store.read("silver").count() == 3


def test_a_merge_deals_rows_out_once(spark):
    """The collapse of repeated rows, the match and the layout by day share one shuffle."""
    stored = spark.createDataFrame([silver("a", DAY, "petrol", 1), silver("a", DAY, "petrol", 1)], schemas.SILVER)
    merged = silver_merge(stored, stored.drop("processed_timestamp").limit(1).localCheckpoint(), R.ts_literal(THEN))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert merged.count() == 1

"""Corrections, layer drift and fixed-model forecasts on small rows made up for the tests."""

import bisect
import datetime as dt
import json
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.modeling import features
from pricelake.modeling.outlook import forecast_backtest, price_outlook
from pricelake.operators import audit
from pricelake.operators.drift import layer_drift, provider_corrections
from pricelake.operators.explore import approx_price_quartiles
from pricelake.operators.gold import approx_city_counts
from pricelake.plans.store import LayerStore
from pricelake.sources.tables import read_table

DAY = dt.date(2024, 5, 1)


def _payload(number, prices):
    history = [{"applicableOn": str(DAY), "fuel": {fuel: {"retailPrice": price} for fuel, price in prices.items()}}]
    body = {"cityId": "c", "cityName": "C", "stateId": "s", "stateName": "S", "history": history}
    return number, "history/india/s/c", dt.datetime(2024, 5, number), 200, json.dumps(body), None


def test_corrections_count_changes_in_landing_order(spark):
    landed = [
        _payload(3, {"petrol": 100, "diesel": 90}),
        _payload(1, {"petrol": 100, "diesel": 90}),
        _payload(2, {"petrol": "101.50", "diesel": "90.00"}),
        _payload(2, {"petrol": "101.50", "diesel": "90.00"}),  # landed twice
        _payload(4, {"petrol": "N/A"}),
    ]
    rows = provider_corrections(spark.createDataFrame(landed, schemas.PAYLOADS)).collect()
    assert [r.asDict() for r in rows] == [{
        "city_id": "c", "applicable_on": DAY, "fuel_type": "petrol", "reports": 3, "corrections": 2,
        "first_price": Decimal("100.00"), "last_price": Decimal("100.00"), "last_corrected_at": dt.datetime(2024, 5, 3),
    }]


@pytest.mark.parametrize("ids_per_span", [1, 3, 1_000_000])
def test_corrections_match_reports_read_in_a_row(spark, ids_per_span):
    prices = {number: random.Random(number).choice([90, 91, 92]) for number in range(1, 30)}
    landed = spark.createDataFrame([_payload(n, {"petrol": price}) for n, price in prices.items()], schemas.PAYLOADS)
    changed = [n for n in prices if n > 1 and prices[n] != prices[n - 1]]
    row = provider_corrections(landed, ids_per_span).first()
    assert (row.reports, row.corrections, row.last_corrected_at.day) == (len(prices), len(changed), changed[-1])
    assert (row.first_price, row.last_price) == (prices[1], prices[29])


def test_approximate_city_counts_stay_within_five_percent(spark, sf001):
    silver = read_table(spark, sf001, "silver_prices")
    cities = defaultdict(set)
    for r in silver.where("retail_price is not null").select("state_id", "applicable_on", "fuel_type", "city_id").collect():
        cities[r[:3]].add(r.city_id)
    got = {r[:3]: r.approx_city_count for r in approx_city_counts(silver).collect()}
    assert got.keys() == cities.keys()
    assert all(abs(n - len(cities[k])) <= math.ceil(0.05 * len(cities[k])) and n > 0 for k, n in got.items())
    many = spark.range(5000).select(F.col("id").cast("string").alias("city_id"), F.lit("s").alias("state_id"),
                                    F.lit(DAY).alias("applicable_on"), F.lit("petrol").alias("fuel_type"), F.lit(1).alias("retail_price"))
    assert abs(approx_city_counts(many.union(many)).first().approx_city_count - 5000) <= 250


def test_approximate_quartiles_are_prices_near_their_rank(spark, sf001):
    silver = read_table(spark, sf001, "silver_prices")
    prices = defaultdict(list)
    for r in silver.where("retail_price is not null").select("fuel_type", "retail_price").collect():
        prices[r.fuel_type].append(r.retail_price)
    got = approx_price_quartiles(silver).collect()
    assert {r.fuel_type: r.n for r in got} == {fuel: len(held) for fuel, held in prices.items()}
    for r in got:
        held = sorted(prices[r.fuel_type])
        for part, price in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            want, slack = math.ceil(part * len(held)), math.ceil(0.01 * len(held))
            assert price in held
            assert bisect.bisect_left(held, price) + 1 <= want + slack and bisect.bisect_right(held, price) >= want - slack


def _silver(spark, rows):
    full = [(city, city, "s", "S", day, fuel, price and Decimal(price), None, None, None, None, dt.datetime(2025, 1, 1))
            for city, day, fuel, price in rows]
    return spark.createDataFrame(full, schemas.SILVER)


def test_drift_names_each_kind_of_difference(spark):
    fuel = {"petrol": {"retailPrice": 100}, "diesel": {"retailPrice": 91}, "cng": None, "lpg": {"retailPrice": 800}}
    item = json.dumps({"applicableOn": str(DAY), "fuel": fuel})
    bronze = spark.createDataFrame([("a", "A", "s", "S", "india", DAY, item, dt.datetime(2025, 1, 1))], schemas.BRONZE)
    silver = _silver(spark, [("a", DAY, "petrol", "100"), ("a", DAY, "diesel", "90"), ("a", DAY, "cng", None), ("a", DAY, "ev", "9")])
    gold = spark.createDataFrame(
        [("s", "S", DAY, "petrol", Decimal(100), Decimal(100), Decimal(100), None, 1, None),
         ("s", "S", DAY, "lpg", Decimal(800), Decimal(800), Decimal(800), None, 1, None)], schemas.STATE_ANALYTICS)
    rows = {r.layer: tuple(r)[1:] for r in layer_drift(bronze, silver, gold).collect()}
    assert rows == {"silver": (DAY, 2, 1, 1, 1), "gold": (DAY, 1, 0, 2, 1)}


def _series(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(120)]
    rows = [(city, day, fuel, price) for day in days for city in "ab" for fuel, price in (("petrol", "100"), ("lpg", "800"))]
    return _silver(spark, [*rows, ("new", days[-1], "petrol", "100")])


def test_outlook_covers_every_month(spark):
    store = LayerStore.create(spark, "outlook-test")
    rows = price_outlook(_series(spark), store).collect()
    per_pair = {}
    for r in rows:
        per_pair[r.city_id, r.fuel_type] = per_pair.get((r.city_id, r.fuel_type), 0) + r.forecast_days
        assert abs(r.percent_change - (r.predicted_avg / float(r.current_price) - 1) * 100) < 1e-9
    assert set(per_pair) == {(c, f) for c in "ab" for f in ("petrol", "lpg")} | {("new", "petrol")}
    assert set(per_pair.values()) == {365}
    assert spark.read.parquet(store.path("regression_metrics")).count() == 2
    assert spark.read.parquet(store.path("feature_importance")).count() == 7


def test_outlook_splits_the_prices_once(spark, monkeypatch):
    hashed, with_split = [], features.with_split
    monkeypatch.setattr(features, "with_split", lambda rows: hashed.append(rows) or with_split(rows))
    store = LayerStore.create(spark, "t-outlook-once")
    price_outlook(_series(spark), store)
    assert len(hashed) == 1
    assert {r.model for r in spark.read.parquet(store.path("regression_metrics")).collect()} == {"boosted_trees", "series_mean"}


def test_backtest_leaves_out_new_series_and_keeps_the_last_price(spark):
    stored = _series(spark).where(F.col("applicable_on") != dt.date(2024, 4, 29)).union(
        _silver(spark, [("a", dt.date(2024, 4, 29), "petrol", "110")]))
    rows = {(r.fuel_type, r.model): r for r in forecast_backtest(stored, 10).collect()}
    assert {key: r.n_test for key, r in rows.items()} == {
        (f, m): n for f, n in (("petrol", 19), ("lpg", 18)) for m in ("random_forest", "boosted_trees")}
    petrol = rows["petrol", "boosted_trees"]
    assert abs(petrol.baseline_mae - 10 / 19) < 1e-9 and abs(petrol.baseline_rmse - (100 / 19) ** 0.5) < 1e-9
    assert forecast_backtest(stored.limit(0), 10).count() == 0


def test_price_change_audit_sorts_only_dealt_out_rows(spark, sf001):
    """Rows are shuffled as read: sorting a whole Parquet split before would take the memory of all its rows."""
    plan = audit.price_change_audit(read_table(spark, sf001, "silver_prices"))._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rindex("Exchange")
    assert "Aggregate" in plan[:first_shuffle] and "Aggregate" not in plan[first_shuffle:]

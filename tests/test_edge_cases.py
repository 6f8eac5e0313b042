"""Hand-derived expectations on small rows built here, including odd ones.

Payload bodies, ids and prices below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.modeling import features as FE
from pricelake.modeling import forecast as FC
from pricelake.operators import bronze as B
from pricelake.operators import explore as E
from pricelake.operators import gold as G
from pricelake.operators import silver as S
from pricelake.sources.fetch import fetch_payloads

RUN_TS = dt.datetime(2025, 2, 1)


def _payloads(spark, bodies):
    rows = [
        (i + 1, f"history/india/s/c{i}", dt.datetime(2025, 1, 1, 6), status, body, None)
        for i, (status, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def _doc(history, city="c1", state="s1", **extra):
    d = {"cityId": city, "cityName": "City", "stateId": state, "stateName": "State", "history": history}
    d.update(extra)
    return json.dumps(d)


def _item(date, fuel):
    return {"applicableOn": date, "fuel": fuel}


def test_payload_rejects_and_flatten(spark):
    bodies = [
        (200, _doc([_item("2025-01-01", {"petrol": {"retailPrice": 100}})])),
        (200, '{"cityId": "c1", "history": [{"applicableOn": "2025-01-0'),  # truncated
        (200, _doc(None)),  # history null
        (200, _doc([])),  # empty history: nothing, no reject
        (200, json.dumps({"cityId": "c9", "stateId": "s9"})),  # no history: nothing
        (200, _doc([5, _item("01-02-2025", {}), _item("2025-01-03", None)])),
        (200, _doc([_item("2025-01-04", {})], city=None)),
        (404, None),
        (200, "[1, 2]"),
        (200, '{"cityId": "x", "cityId": "c2", "stateId": "s2", "history": [{"applicableOn": "2025-01-05"}]}'),
    ]
    payloads = _payloads(spark, bodies)
    rejects = {(r.payload_id, r.position): r.reasons for r in B.payload_rejects(payloads).collect()}
    assert rejects == {
        (2, None): ["not_json"],
        (3, None): ["history_not_array"],
        (6, 0): ["bad_date", "item_not_object"],
        (6, 1): ["bad_date"],
        (7, 0): ["missing_city_id"],
        (9, None): ["not_json"],
    }
    flat = {(r.payload_id, r.position): r for r in B.bronze_flatten(payloads).collect()}
    assert set(flat) == {(1, 0), (6, 2), (10, 0)}
    assert flat[(10, 0)].city_id == "c2"  # a repeated member keeps its last value
    assert flat[(6, 2)].applicable_on == dt.date(2025, 1, 3)
    assert json.loads(flat[(1, 0)].raw_data) == {"applicableOn": "2025-01-01", "fuel": {"petrol": {"retailPrice": 100}}}


def _bronze(spark, items):
    rows = [
        ("c1", "City", "s1", "State", "india", dt.date.fromisoformat(d), json.dumps(raw), dt.datetime(2025, 1, 1))
        for d, raw in items
    ]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_silver_normalize_typing_and_rejects(spark):
    bronze = _bronze(
        spark,
        [
            ("2025-01-01", _item("2025-01-01", {"petrol": {"retailPrice": 1.005, "retailPriceChange": "7.5",
                                                           "retailUnit": "litre"},
                                                "cng": None, "ev": 3, "lpg": {"retailPrice": "N/A"},
                                                "diesel": {"retailPrice": 123456789.1}})),
            ("2025-01-02", _item("2025-01-02", {})),
            ("2025-01-03", {"applicableOn": "2025-01-03"}),
            ("2025-01-04", _item("2025-01-04", None)),
            ("2025-01-05", _item("2025-01-05", [1, 2])),
        ],
    )
    rows = {r.fuel_type: r for r in S.silver_normalize(bronze).collect()}
    assert set(rows) == {"petrol", "cng", "ev"}
    assert rows["petrol"].retail_price == Decimal("1.01")
    assert rows["petrol"].price_change == Decimal("7.50")
    assert rows["petrol"].retail_unit == "litre" and rows["petrol"].currency is None
    assert rows["cng"].retail_price is None and rows["ev"].retail_price is None
    rejects = S.silver_rejects(bronze).collect()
    by_fuel = {(r.applicable_on, r.fuel_type): r.reasons for r in rejects}
    assert by_fuel[(dt.date(2025, 1, 1), "lpg")] == ["price_not_numeric"]
    assert by_fuel[(dt.date(2025, 1, 1), "diesel")] == ["price_out_of_range"]
    assert by_fuel[(dt.date(2025, 1, 4), None)] == ["fuel_not_object"]
    assert by_fuel[(dt.date(2025, 1, 5), None)] == ["fuel_not_object"]
    assert len(rejects) == 4


def test_bronze_upsert_keeps_names_and_takes_latest_item(spark):
    stored = _bronze(spark, [("2025-01-01", _item("2025-01-01", {"petrol": {"retailPrice": 100}}))])
    bodies = [
        (200, _doc([_item("2025-01-01", {"petrol": {"retailPrice": 101}})], city="c1", state="s1")),
        (200, json.dumps({"cityId": "c1", "cityName": "Renamed", "stateId": "s1", "stateName": "State",
                          "history": [_item("2025-01-01", {"petrol": {"retailPrice": 102}}),
                                      _item("2025-01-02", {"petrol": {"retailPrice": 103}})]})),
    ]
    merged = {r.applicable_on: r for r in B.bronze_upsert(stored, _payloads(spark, bodies), F.lit(RUN_TS).cast("timestamp_ntz")).collect()}
    old, new = merged[dt.date(2025, 1, 1)], merged[dt.date(2025, 1, 2)]
    assert json.loads(old.raw_data)["fuel"]["petrol"]["retailPrice"] == 102
    assert old.city_name == "City" and old.ingestion_timestamp == RUN_TS
    assert new.city_name == "Renamed" and new.country_id == "india"


def _silver(spark, rows):
    full = []
    for city, state, date, fuel, price, change in rows:
        full.append((city, city.title(), state, state.title(), dt.date.fromisoformat(date), fuel,
                     None if price is None else Decimal(price), None if change is None else Decimal(change),
                     "day", "litre", "INR", dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(full, schemas.SILVER)


def test_silver_upsert_overwrites_price_only(spark):
    stored = _silver(spark, [("c1", "s1", "2025-01-01", "petrol", "100.00", "0.00")])
    incoming = stored.select(
        "city_id", F.lit("Other").alias("city_name"), "state_id", "state_name", "applicable_on", "fuel_type",
        F.lit(None).cast("decimal(10,2)").alias("retail_price"), "price_change",
        "change_interval", F.lit("kg").alias("retail_unit"), "currency",
    )
    row = S.silver_merge(stored, incoming, F.lit(RUN_TS).cast("timestamp_ntz")).first()
    assert row.retail_price is None and row.city_name == "C1" and row.retail_unit == "litre"
    assert row.processed_timestamp == RUN_TS


def test_state_statistics_exact_mean_and_deviation(spark):
    silver = _silver(
        spark,
        [
            ("a", "s1", "2025-01-01", "petrol", "100.00", None),
            ("b", "s1", "2025-01-01", "petrol", "101.00", None),
            ("c", "s1", "2025-01-01", "petrol", "105.00", None),
            ("a", "s2", "2025-01-01", "petrol", "100.00", None),
            ("b", "s2", "2025-01-01", "petrol", "100.01", None),
            ("a", "s3", "2025-01-01", "petrol", None, None),
        ],
    )
    rows = {r.state_id: r for r in G.state_analytics(silver).collect()}
    assert set(rows) == {"s1", "s2"}
    assert rows["s1"].avg_price == Decimal("102.00") and rows["s1"].price_std_dev == Decimal("2.6458")
    assert rows["s1"].city_count == 3
    assert rows["s2"].avg_price == Decimal("100.01") and rows["s2"].price_std_dev == Decimal("0.0071")


def _series(spark, prices, start="2024-12-01", fuel="petrol", city="c1"):
    d0 = dt.date.fromisoformat(start)
    rows = [(city, "s1", (d0 + dt.timedelta(days=i)).isoformat(), fuel, p, "0.00") for i, p in enumerate(prices)]
    return _silver(spark, rows)


def test_price_trend_slopes(spark):
    as_of = dt.date(2024, 12, 20)
    cases = {
        "up1": (["100", "101", "102", "103", "104"], Decimal("0.0000"), Decimal("1.0000")),
        "up5": (["100", "105", "110", "115", "120"], Decimal("0.0001"), Decimal("5.0000")),
        "mixed": (["104", "110", "100", "103", "102"], None, Decimal("-1.1000")),
    }
    for name, (prices, slope, per_day) in cases.items():
        row = G.price_trends(_series(spark, prices), as_of).first()
        if slope is not None:
            assert row.price_trend_slope == slope, name
        assert row.slope_per_day == per_day, name
    mixed = G.price_trends(_series(spark, cases["mixed"][0]), as_of).first()
    assert mixed.total_change == Decimal("10.00") and mixed.net_change == Decimal("-2.00")
    assert G.price_trends(_series(spark, ["100", "101", None, "103", "104"]), as_of).count() == 0


def test_price_trend_cutoff_is_inclusive(spark):
    as_of = dt.date(2024, 12, 20)
    rows = [("c1", "s1", (as_of + dt.timedelta(days=k)).isoformat(), "petrol", "100", "0")
            for k in (-31, -30, -10, -5, 0, 1)]
    row = G.price_trends(_silver(spark, rows), as_of).first()
    assert row.days_count == 5 and row.trend_start_date == as_of - dt.timedelta(days=30)


def test_national_summary_unweighted_mean(spark):
    rows = [
        ("s1", "S1", dt.date(2025, 1, 2), "petrol", Decimal("100.00"), Decimal("99"), Decimal("101"), None, 3, None),
        ("s2", "S2", dt.date(2025, 1, 2), "petrol", Decimal("110.00"), Decimal("110"), Decimal("110"), None, 1, None),
        ("s1", "S1", dt.date(2025, 1, 1), "diesel", Decimal("90.00"), Decimal("90"), Decimal("90"), None, 1, None),
    ]
    gold = spark.createDataFrame(rows, schemas.STATE_ANALYTICS)
    out = G.national_summary(gold).collect()
    assert len(out) == 1 and out[0].national_avg == 105.0 and out[0].total_cities == 4
    assert G.national_summary(spark.createDataFrame([], schemas.STATE_ANALYTICS)).count() == 0


def test_quality_ratio_with_empty_bronze(spark):
    silver = _silver(spark, [("c", "s", f"2025-01-0{i}", "petrol", "1", None) for i in range(1, 9)])
    bronze = spark.createDataFrame([], schemas.BRONZE)
    gold = spark.createDataFrame([], schemas.STATE_ANALYTICS)
    assert E.quality_metrics(bronze, silver, gold, "r").first().bronze_to_silver_ratio == 8.0


def test_latest_price_skips_trailing_null(spark):
    silver = _silver(spark, [("c", "s", "2025-01-01", "petrol", "100.00", None),
                             ("c", "s", "2025-01-02", "petrol", None, None)])
    row = E.latest_price(silver).first()
    assert row.current_price == Decimal("100.00") and row.latest_date == dt.date(2025, 1, 1)


def test_monday_is_weekday_zero(spark):
    silver = _silver(spark, [("c", "s", "2025-08-11", "petrol", "1", None)])
    assert FE.calendar_features(silver).first().day_of_week == 0


def test_forecast_report_text(spark):
    comp = spark.createDataFrame(
        [("mumbai", "petrol", Decimal("103.49"), 105.23, 1.74, 1.68),
         ("delhi", "petrol", Decimal("94.27"), 94.27, 0.0, 0.0),
         ("pune", "diesel", Decimal("0.00"), 1.0, 1.0, None)],
        "city_id string, fuel_type string, current_price decimal(10,2), predicted_avg double, "
        "price_difference double, percent_change double",
    )
    rows = {r.city: r for r in FC.forecast_report(comp).collect()}
    assert (rows["mumbai"].price_change, rows["mumbai"].change_percent) == ("+1.74", "+1.68%")
    assert (rows["delhi"].price_change, rows["delhi"].change_percent) == ("0.00", "0.0%")
    assert rows["pune"].change_percent is None


def test_forecast_comparison_difference(spark):
    forecast = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "c", "petrol", 105.0), (dt.date(2025, 1, 2), "c", "petrol", 105.46),
         (dt.date(2025, 1, 1), "x", "petrol", 1.0)],
        "forecast_date date, city_id string, fuel_type string, predicted_price double",
    )
    latest = spark.createDataFrame([("c", "petrol", dt.date(2024, 12, 31), Decimal("103.49"))],
                                   "city_id string, fuel_type string, latest_date date, current_price decimal(10,2)")
    row = FC.forecast_comparison(forecast, latest).collect()
    assert len(row) == 1
    assert row[0].predicted_avg == 105.23 and row[0].price_difference == 1.74 and row[0].percent_change == 1.68


class _OneFails:
    """A made-up provider: every call succeeds except one endpoint."""

    def __call__(self, endpoint):
        if endpoint.endswith("bad"):
            raise TimeoutError("no answer")
        return 200, json.dumps({"cityId": endpoint.rsplit("/", 1)[-1], "history": []})


def test_fetch_isolates_failures(spark):
    plan = spark.createDataFrame([(f"history/india/s/c{i}",) for i in range(5)] + [("history/india/s/bad",)],
                                 "endpoint string")
    rows = fetch_payloads(plan, _OneFails(), concurrency=3).collect()
    assert len(rows) == 6
    failed = [r for r in rows if r.status_code is None]
    assert len(failed) == 1 and "TimeoutError" in failed[0].error


def test_price_change_audit_against_brute_force(spark):
    from pricelake.operators.audit import price_change_audit

    rows = [
        ("c1", "s", "2025-01-01", "petrol", "100.00", "0.00"),
        ("c1", "s", "2025-01-02", "petrol", "101.00", "1.00"),   # agrees
        ("c1", "s", "2025-01-03", "petrol", "101.50", "0.00"),   # disagrees by 0.50
        ("c1", "s", "2025-01-05", "petrol", "103.00", "9.00"),   # gap in dates: not compared
        ("c1", "s", "2025-01-06", "petrol", None, "0.00"),       # no price: not compared
        ("c1", "s", "2025-01-07", "petrol", "103.00", None),     # previous price unknown
        ("c2", "s", "2025-01-01", "diesel", "90.00", None),
        ("c2", "s", "2025-01-02", "diesel", "90.00", None),      # reported change missing
    ]
    silver = _silver(spark, rows)
    out = {(r.city_id, r.fuel_type): r for r in price_change_audit(silver).collect()}
    # Brute force over the same rows.
    series = {}
    for city, _, date, fuel, price, change in rows:
        series.setdefault((city, fuel), []).append((dt.date.fromisoformat(date), price, change))
    for key, days in series.items():
        days.sort()
        compared = mismatches = 0
        for (d0, p0, _), (d1, p1, c1) in zip(days, days[1:]):
            if (d1 - d0).days == 1 and p0 is not None and p1 is not None:
                compared += 1
                actual = Decimal(p1) - Decimal(p0)
                if c1 is None or abs(Decimal(c1) - actual) > Decimal("0.005"):
                    mismatches += 1
        assert (out[key].compared, out[key].mismatches) == (compared, mismatches)
    assert out[("c1", "petrol")].max_abs_gap == Decimal("0.50")
    assert out[("c1", "petrol")].first_mismatch_on == dt.date(2025, 1, 3)

"""Physical plans: filters reach the Parquet scan, scans read only needed
columns, and no Python evaluation appears outside the fetcher."""

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pricelake.operators import bronze as B
from pricelake.operators import gold
from pricelake.operators import silver as S
from pricelake.plans import jobs
from pricelake.sources.tables import read_table


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_series_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(jobs.price_series(spark, sf001))
    assert "PushedFilters: [In(fuel_type" in plan
    scan = plan[plan.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "processed_timestamp" not in read_schema and "currency" not in read_schema


def test_trend_cutoff_is_pushed(spark, sf001):
    plan = _plan(gold.price_trends(read_table(spark, sf001, "silver_prices"), dt.date(2024, 12, 20), 30, 5))
    assert "GreaterThanOrEqual(applicable_on,2024-11-20)" in plan
    assert "IsNotNull(retail_price)" in plan


def test_statistics_stay_in_the_jvm(spark, sf001):
    for df in (jobs.state_analytics(spark, sf001), jobs.daily_state_prices(spark, sf001),
               jobs.fuel_comparison(spark, sf001)):
        df.collect()  # adaptive plans show their final, code-generated form after a run
        plan = _plan(df, "simple")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "*(" in plan  # operators fused by whole-stage code generation


def test_previews_are_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.silver_preview(spark, sf001))


def test_each_body_and_item_is_parsed_once(spark, sf001):
    payloads, bronze = read_table(spark, sf001, "payloads"), read_table(spark, sf001, "bronze_prices")
    for df in (B.bronze_flatten(payloads), B.payload_rejects(payloads), jobs.daily_state_prices(spark, sf001),
               S.silver_normalize(bronze), S.silver_rejects(bronze)):
        optimized = _plan(df, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert len(re.findall("parse_?json", optimized, re.IGNORECASE)) == 1

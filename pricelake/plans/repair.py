"""Bring silver and gold back in line with the layer below, and list every change.

Missing rows are added, differing ones corrected and leftovers removed.  A
leftover is a silver price whose city and day are in bronze, but whose fuel the
bronze item no longer has.  Where an item can't be read, or a fuel's price is
rejected, the old price stays; so do prices of days that bronze doesn't hold.

Only days with a change are rewritten.  Gold is compared with the silver table
as written, so a run that stops between the two is completed by the next one,
and a run after a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import gold as G
from pricelake.operators import silver as S
from pricelake.operators.upsert import matched_by_day
from pricelake.plans.refresh import RefreshParams, quarantine_fuel_units, ts_literal
from pricelake.plans.store import LAYOUT, LayerStore


def _changes(before: DataFrame, after: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    """Keys whose measures differ or that only one side has, with the measures of both sides."""
    sides = [side.select(*key, F.struct(*measures).alias(name)) for side, name in ((before, "old"), (after, "new"))]
    return sides[0].join(sides[1], key, "full").where(~F.col("old").eqNullSafe(F.col("new")))


def _report(layer: str, changes: DataFrame, key: list[str], price: str) -> DataFrame:
    place, day, fuel = key
    action = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("corrected")
    return changes.select(
        F.lit(layer).alias("layer"),
        F.col(place).alias("place_id"),
        F.col(day).alias("day"),
        fuel,
        action.alias("action"),
        F.col(f"old.{price}").alias("old_price"),
        F.col(f"new.{price}").alias("new_price"),
    )


def _rewrite(store: LayerStore, name: str, rows: DataFrame, changes: DataFrame) -> None:
    """Write the days that have changes; days that lost all their rows are emptied."""
    _, day, _ = LAYOUT[name]
    # The calendar bounds the number of days.
    days = {r[0] for r in changes.select(day).distinct().collect()}
    left = rows.where(F.col(day).isin(list(days)))
    emptied = days - {r[0] for r in left.select(day).distinct().collect()}
    store.overwrite_partitions(name, left)
    store.clear_partitions(name, sorted(emptied))


def _silver_changes(stored: DataFrame, units: DataFrame, good: DataFrame, listing: DataFrame) -> DataFrame:
    """Like ``_changes``; stored rows that no good row matches only matter as leftovers."""
    sides = {"_stored": stored, "_good": good, "_rejected": units.where(F.size("reasons") > 0), "_listing": listing}
    matched = matched_by_day(sides, schemas.SILVER_KEY, "processed_timestamp", schemas.SILVER.fieldNames(), "applicable_on")
    # Rows of one city and day are together already.
    item = Window.partitionBy("applicable_on", "city_id")
    listed = F.max(F.col("_listing").isNotNull()).over(item) & F.col("city_id").isNotNull() & F.col("applicable_on").isNotNull()
    leftover = F.col("_rejected").isNull() & F.col("_listed")
    old, new = (
        F.when(F.col(side).isNotNull(), F.struct(*[F.col(f"{side}.{c}").alias(c) for c in schemas.SILVER_UPDATES])).alias(name)
        for side, name in (("_stored", "old"), ("_good", "new"))
    )
    rows = matched.withColumn("_listed", listed).where(F.col("_good").isNotNull() | (F.col("_stored").isNotNull() & leftover))
    return rows.select(*schemas.SILVER_KEY, old, new).where(~F.col("old").eqNullSafe(F.col("new")))


def _repair_silver(store: LayerStore, stamp: Column) -> DataFrame:
    key = schemas.SILVER_KEY
    bronze = store.read("bronze")
    _, units = store.staging_table("repair_units", S.fuel_units(bronze))
    _, listing = store.staging_table("repair_listing", S.listing_items(bronze))
    quarantine_fuel_units(store, units)
    good = units.where(F.size("reasons") == 0).select(*S.NORMALIZED_COLUMNS)
    _, changes = store.staging_table("repair_silver", _silver_changes(store.rows("silver"), units, good, listing))
    # The calendar bounds the number of days.
    fresh = good.join(F.broadcast(changes.select("applicable_on").distinct()), "applicable_on", "left_semi")
    removed = changes.where("new is null")
    store.upsert("silver", lambda stored: S.silver_merge(stored, fresh, stamp, removed), changes)
    return _report("silver", changes, key, "retail_price")


def _repair_gold(store: LayerStore, stamp: Column) -> DataFrame:
    key = schemas.GOLD_KEY
    _, fresh = store.staging_table("repair_state_rows", G.state_analytics(store.read("silver")))
    _, changes = store.staging_table("repair_gold", _changes(store.read("gold_state"), fresh, key, schemas.GOLD_UPDATES))
    _rewrite(store, "gold_state", fresh.withColumn("computed_timestamp", stamp), changes)
    return _report("gold", changes, key, "avg_price")


def repair_layers(store: LayerStore, params: RefreshParams = RefreshParams()) -> DataFrame:
    """Repair silver from bronze, then gold from silver; one row for each changed key."""
    store.finish_merges()
    stamp = ts_literal(params.run_ts)
    return _repair_silver(store, stamp).unionByName(_repair_gold(store, stamp))

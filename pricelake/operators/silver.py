"""Silver layer: each bronze item's ``fuel`` object becomes typed price rows.

Bronze first collapses to one row per ``(city_id, applicable_on)`` (latest
``ingestion_timestamp``).  When ``fuel`` is a JSON object, every member is a
row: its name is ``fuel_type``; when the member value is an object,
``retailPrice`` and ``retailPriceChange`` (a JSON number or a string holding a
decimal number) are rounded half away from zero from their exact decimal text
to 2 places, and the interval, unit and currency are taken as text.  A member
whose value is null or not an object gives a row of NULLs.  ``fuel`` absent
or ``{}`` gives nothing.

Quarantined instead of written:

* the whole item when ``fuel`` is null or not an object (``fuel_not_object``)
* a fuel row whose price or change is not numeric (``price_not_numeric``,
  ``change_not_numeric``) or has magnitude 100,000,000 or more
  (``price_out_of_range``, ``change_out_of_range``)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions import json as J
from pricelake.operators.bronze import collapse_stored
from pricelake.operators.upsert import collapse_latest, merge_by_day

NORMALIZED_COLUMNS = [
    "city_id",
    "city_name",
    "state_id",
    "state_name",
    "applicable_on",
    "fuel_type",
    "retail_price",
    "price_change",
    "change_interval",
    "retail_unit",
    "currency",
]

# Casting text to this type rounds its exact value once, half away from zero.
_MONEY_TEXT = "decimal(38,2)"


def _number(value: Column) -> tuple[Column, Column, Column]:
    """(rounded decimal(10,2) or NULL, not-numeric flag, out-of-range flag) of a member."""
    present = value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(False))
    text = F.try_variant_get(value, "$", "string")
    rounded = text.try_cast(_MONEY_TEXT)
    as_double = text.try_cast("double")
    not_numeric = present & rounded.isNull() & as_double.isNull()
    out_of_range = present & (
        (rounded.isNull() & as_double.isNotNull())
        | F.coalesce(F.abs(rounded) >= F.lit(schemas.MONEY_LIMIT), F.lit(False))
    )
    ok = present & ~not_numeric & ~out_of_range
    return F.when(ok, rounded.cast("decimal(10,2)")), not_numeric, out_of_range


def _fuel_objects(bronze_items: DataFrame) -> DataFrame:
    doc = J.parse(F.col("raw_data"))
    return bronze_items.select(
        "city_id", "city_name", "state_id", "state_name", "applicable_on", J.member(doc, "fuel").alias("_fuel")
    )


def _fuel_units(staged: DataFrame, *carried: str) -> DataFrame:
    """Every fuel row, and one row without ``fuel_type`` per item whose ``fuel`` is no object."""
    fuel = F.col("_fuel")
    columns = [*carried, "city_id", "city_name", "state_id", "state_name", "applicable_on"]
    members = staged.select(*columns, fuel.isNotNull().alias("_has_fuel"), J.as_object(fuel).alias("_members")).select(
        *columns,
        (F.col("_has_fuel") & F.col("_members").isNull()).alias("_no_object"),
        F.explode_outer("_members").alias("fuel_type", "_value"),
    ).where(F.col("fuel_type").isNotNull() | F.col("_no_object"))
    value = F.col("_value")
    body = F.when(J.as_object(value).isNotNull(), value)
    price, price_nan, price_oor = _number(J.member(body, "retailPrice"))
    change, change_nan, change_oor = _number(J.member(body, "retailPriceChange"))
    flags = [
        (price_nan, "price_not_numeric"),
        (price_oor, "price_out_of_range"),
        (change_nan, "change_not_numeric"),
        (change_oor, "change_out_of_range"),
    ]
    reasons = F.array_sort(
        F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code)) for c, code in flags]))
    )
    return members.select(
        "city_id",
        "city_name",
        "state_id",
        "state_name",
        "applicable_on",
        "fuel_type",
        price.alias("retail_price"),
        change.alias("price_change"),
        J.text_member(body, "retailPriceChangeInterval").alias("change_interval"),
        J.text_member(body, "retailUnit").alias("retail_unit"),
        J.text_member(body, "currency").alias("currency"),
        F.when(F.col("fuel_type").isNull(), F.array(F.lit("fuel_not_object"))).otherwise(reasons).alias("reasons"),
        *carried,
    )


def fuel_units(bronze_items: DataFrame) -> DataFrame:
    """Every fuel row and every item-level reject of collapsed bronze rows.

    Columns: the normalized columns plus ``reasons`` (empty for good rows).
    Item-level rejects carry a NULL ``fuel_type``.  Materialise the result
    when both parts are needed, or each use parses the items again.
    """
    return _fuel_units(_fuel_objects(bronze_items))


def listing_items(bronze_items: DataFrame) -> DataFrame:
    """Keys of the items whose fuels are all known: readable, with a ``fuel`` object or none at all."""
    doc = J.parse(F.col("raw_data"))
    fuel = J.member(doc, "fuel")
    known = J.as_object(doc).isNotNull() & (fuel.isNull() | J.as_object(fuel).isNotNull())
    return bronze_items.where(known).select(*schemas.BRONZE_KEY)


def fuel_rows(bronze_items: DataFrame) -> DataFrame:
    """Good typed fuel rows only (the fuel path alone)."""
    return fuel_rows_of_objects(_fuel_objects(bronze_items))


def fuel_rows_of_objects(items: DataFrame, *carried: str) -> DataFrame:
    """Good typed fuel rows of items whose ``fuel`` member is already parsed (``_fuel``).

    Columns named in ``carried`` are taken along from the items.
    """
    rows = _fuel_units(items, *carried)
    return rows.where(F.size("reasons") == 0).select(*NORMALIZED_COLUMNS, *carried)


def silver_normalize(bronze: DataFrame) -> DataFrame:
    """Typed fuel rows of the stored bronze table, one per ``(city_id, applicable_on, fuel_type)``."""
    return fuel_rows(collapse_stored(bronze))


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Quarantined items and fuel rows of the stored bronze table, with reasons."""
    units = fuel_units(collapse_stored(bronze))
    return units.where(F.size("reasons") > 0)


def collapse_stored_silver(silver: DataFrame) -> DataFrame:
    """One stored silver row per key: latest ``processed_timestamp``, ties by the other columns."""
    return collapse_latest(silver, schemas.SILVER_KEY, "processed_timestamp", schemas.SILVER.fieldNames())


def silver_merge(stored: DataFrame, incoming: DataFrame, run_ts: Column, gone: DataFrame | None = None) -> DataFrame:
    """Upsert normalized rows into stored silver on ``(city_id, applicable_on, fuel_type)``.

    A matched key takes the incoming price and change (an incoming NULL
    overwrites) and ``run_ts``; names, state, interval, unit and currency keep
    their stored values.  Of repeated stored rows the latest counts.  Nothing is
    deleted but the keys in ``gone``, which ``incoming`` has no rows for.
    """
    incoming = incoming.withColumn("_gone", F.lit(False))
    if gone is not None:
        incoming = incoming.unionByName(gone.select(*schemas.SILVER_KEY, F.lit(True).alias("_gone")), allowMissingColumns=True)
    merged = merge_by_day(
        stored.withColumn("_gone", F.lit(False)),
        incoming.withColumn("processed_timestamp", F.lit(None).cast("timestamp_ntz")),
        key=schemas.SILVER_KEY,
        updates=[*schemas.SILVER_UPDATES, "_gone"],
        stamp="processed_timestamp",
        run_ts=run_ts,
        columns=[*schemas.SILVER.fieldNames(), "_gone"],
        day="applicable_on",
    )
    return merged.where(~F.col("_gone")).drop("_gone")


def silver_upsert(stored_silver: DataFrame, bronze: DataFrame, run_ts: Column) -> DataFrame:
    """The silver table after merging the normalized bronze rows into ``stored_silver``."""
    return silver_merge(stored_silver, silver_normalize(bronze), run_ts)

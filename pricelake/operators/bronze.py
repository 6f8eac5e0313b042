"""Bronze layer: landed payloads become one row per city and history item.

A usable payload (status 200, a JSON object body) carries the city and state
identity and a ``history`` array, newest item first.  Every item becomes a
bronze candidate carrying the identity, the item's date and the item itself
as JSON text.  Units that cannot enter bronze are kept with their reasons:

* payload level (``position`` NULL): ``not_json``, ``history_not_array``
* item level: ``item_not_object``, ``missing_city_id``, ``missing_state_id``,
  ``bad_date`` (absent, not a string, or not a ``yyyy-MM-dd`` calendar
  date), ``too_long`` (an id or name over 100 characters)

Absent or empty history is not an error and yields nothing.

Responses with the prices of the day give candidates in the same form: one for
a city's response, and one for each element of ``cities`` in a state's, which
is rejected with ``cities_not_array`` if it holds anything else there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions import json as J
from pricelake.operators.upsert import collapse_latest, merge_by_day
from pricelake.sources.payloads import spread

NAME_LIMIT = 100
COUNTRY_ID = "india"
IDENTITY = ["city_id", "city_name", "state_id", "state_name"]


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """Sorted distinct reason codes whose condition holds."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in pairs])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def _too_long(*cols: Column) -> Column:
    conds = [F.coalesce(F.length(c) > NAME_LIMIT, F.lit(False)) for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _decoded(payloads: DataFrame) -> DataFrame:
    """Status-200 payloads with their identity fields and history array decoded once."""
    body = F.col("body")
    usable = spread(payloads.where(F.col("status_code") == 200)).select(
        "payload_id", body, J.parse(body).alias("_doc")
    )
    doc = F.col("_doc")
    is_obj = doc.isNotNull() & J.is_object_text(body)
    history = J.member(doc, "history")
    items = J.as_array(history)
    return usable.select(
        "payload_id",
        is_obj.alias("_is_obj"),
        F.when(is_obj, history.isNotNull() & items.isNull()).alias("_bad_history"),
        F.when(is_obj, items).alias("_items"),
        J.string_member(doc, "cityId").alias("city_id"),
        J.string_member(doc, "cityName").alias("city_name"),
        J.string_member(doc, "stateId").alias("state_id"),
        J.string_member(doc, "stateName").alias("state_name"),
    )


def _units(decoded: DataFrame, keep_fuel: bool = False) -> DataFrame:
    """Every history item with its (possibly empty) reasons, and one row per unusable payload.

    Items carry their JSON text as ``raw_data``; with ``keep_fuel`` they carry
    their parsed ``fuel`` member instead (``_fuel``, VARIANT), for consumers
    that go straight on to the fuel rows without storing the item.

    Filters wait until the items are opened and every output column depends on
    the opened item: a filter on the body's own fields would be moved below the
    parse and parse each body again.
    """
    problem = F.when(~F.col("_is_obj"), "not_json").when(F.col("_bad_history"), "history_not_array")
    opened = decoded.select(
        "payload_id",
        problem.alias("_problem"),
        *[F.col(c).alias(f"_{c}") for c in IDENTITY],
        F.posexplode_outer("_items").alias("position", "_item"),
    )
    return _judged(opened, keep_fuel)


def _judged(opened: DataFrame, keep_fuel: bool = False) -> DataFrame:
    """Opened items, and payloads with a problem, in the form of bronze candidates with their reasons."""
    is_item = F.col("position").isNotNull()
    opened = opened.where(is_item | F.col("_problem").isNotNull())
    identity = [F.when(is_item, F.col(f"_{c}")).alias(c) for c in IDENTITY]
    item = F.col("_item")
    raw = J.to_text(item)
    if keep_fuel:
        item_is_obj = F.coalesce(J.as_object(item).isNotNull(), F.lit(False))
    else:
        item_is_obj = F.coalesce(raw.startswith("{"), F.lit(False))
    date_text = F.when(item_is_obj, J.string_member(item, "applicableOn"))
    date = F.try_to_date(date_text, "yyyy-MM-dd")
    item_reasons = _reasons(
        (~item_is_obj, "item_not_object"),
        (F.col("_city_id").isNull(), "missing_city_id"),
        (F.col("_state_id").isNull(), "missing_state_id"),
        (date.isNull(), "bad_date"),
        (_too_long(*[F.col(f"_{c}") for c in IDENTITY]), "too_long"),
    )
    return opened.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        *identity,
        date.alias("applicable_on"),
        (J.member(item, "fuel").alias("_fuel") if keep_fuel else raw.alias("raw_data")),
        F.when(is_item, item_reasons).otherwise(F.array("_problem")).alias("reasons"),
    )


def payload_units(payloads: DataFrame) -> DataFrame:
    """Every payload-level reject and every history item of status-200 payloads.

    Columns: ``payload_id, position, city_id, city_name, state_id, state_name,
    applicable_on, raw_data, reasons``.  Rows with an empty ``reasons`` array
    are bronze candidates.  Copies of a landed payload yield identical rows;
    ``distinct_units`` removes them.  Materialise the result when both
    rejects and candidates are needed, or each use decodes the bodies again.
    """
    return _units(_decoded(payloads))


def today_responses(payloads: DataFrame) -> DataFrame:
    """The fetches of the day's prices of one city or of all cities of a state."""
    return payloads.where(F.col("endpoint").rlike(r"^today/india/[^/]+(/[^/]+)?$"))


def today_units(payloads: DataFrame) -> DataFrame:
    """Like ``payload_units``, for the prices of the day.

    A state's response names the state once and each city in its own item.
    """
    body, doc = F.col("body"), F.col("_doc")
    usable = spread(today_responses(payloads).where(F.col("status_code") == 200)).select(
        "payload_id", body, (F.size(F.split("endpoint", "/")) == 4).alias("_one_city"), J.parse(body).alias("_doc")
    )
    is_obj = doc.isNotNull() & J.is_object_text(body)
    cities = J.member(doc, "cities")
    listed = J.as_array(cities)
    bad_list = ~F.col("_one_city") & cities.isNotNull() & listed.isNull()
    opened = usable.select(
        "payload_id",
        F.when(~is_obj, "not_json").when(bad_list, "cities_not_array").alias("_problem"),
        J.string_member(doc, "stateId").alias("_state_id"),
        J.string_member(doc, "stateName").alias("_state_name"),
        F.posexplode_outer(F.when(is_obj, F.when(F.col("_one_city"), F.array(doc)).otherwise(listed))).alias("position", "_item"),
    )
    item = F.col("_item")
    return _judged(
        opened.withColumns({"_city_id": J.string_member(item, "cityId"), "_city_name": J.string_member(item, "cityName")})
    )


def accepted_items(payloads: DataFrame) -> DataFrame:
    """Bronze candidates only."""
    return _units(_decoded(payloads)).where(F.size("reasons") == 0).drop("reasons")


def accepted_fuel_objects(payloads: DataFrame) -> DataFrame:
    """Bronze candidates with their parsed ``fuel`` member (``_fuel``) instead of the item's text."""
    return _units(_decoded(payloads), keep_fuel=True).where(F.size("reasons") == 0)


def latest_fuel_objects(payloads: DataFrame) -> DataFrame:
    """Per ``(city_id, applicable_on)``: the ``fuel`` member of the last accepted item, parsed.

    The same collapse as ``collapse_incoming`` (last item by ``(payload_id,
    position)``, names and state from the first) but keeping the fuel object
    as VARIANT, so nothing is serialised to text and parsed again.
    """
    items = accepted_fuel_objects(payloads)
    order = F.struct("payload_id", "position")
    first = F.min_by(F.struct("city_name", "state_id", "state_name"), order)
    return items.groupBy("city_id", "applicable_on").agg(
        F.max_by("_fuel", order).alias("_fuel"), first.alias("_first")
    ).select(
        "city_id",
        F.col("_first.city_name").alias("city_name"),
        F.col("_first.state_id").alias("state_id"),
        F.col("_first.state_name").alias("state_name"),
        "applicable_on",
        "_fuel",
    )


def distinct_units(units: DataFrame) -> DataFrame:
    """Drop the identical rows that copies of a landed payload produce."""
    return units.dropDuplicates(["payload_id", "position"])


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine report: rejected payloads and items with all their reasons."""
    units = payload_units(payloads).where(F.size("reasons") > 0)
    return distinct_units(units).select("payload_id", "position", "reasons")


def bronze_flatten(payloads: DataFrame) -> DataFrame:
    """One bronze candidate per accepted history item of the landed payloads."""
    return distinct_units(accepted_items(payloads))


def collapse_incoming(items: DataFrame) -> DataFrame:
    """One incoming bronze row per ``(city_id, applicable_on)``.

    ``raw_data`` comes from the last item by ``(payload_id, position)``; names
    and state from the first.  Copies of a payload are harmless here, so the
    items need not be de-duplicated first.  Partial aggregation bounds what a
    hot city sends through the shuffle to one row per key and map task.
    """
    order = F.struct("payload_id", "position")
    first = F.min_by(F.struct("city_name", "state_id", "state_name"), order)
    return items.groupBy("city_id", "applicable_on").agg(
        F.max_by("raw_data", order).alias("raw_data"),
        first.alias("_first"),
    ).select(
        "city_id",
        F.col("_first.city_name").alias("city_name"),
        F.col("_first.state_id").alias("state_id"),
        F.col("_first.state_name").alias("state_name"),
        F.lit(COUNTRY_ID).alias("country_id"),
        "applicable_on",
        "raw_data",
    )


def collapse_stored(bronze: DataFrame) -> DataFrame:
    """One stored bronze row per key: latest ``ingestion_timestamp``, ties by the other columns."""
    return collapse_latest(bronze, schemas.BRONZE_KEY, "ingestion_timestamp", schemas.BRONZE.fieldNames())


def bronze_merge(stored: DataFrame, incoming: DataFrame, run_ts: Column) -> DataFrame:
    """Upsert collapsed incoming rows into stored rows on ``(city_id, applicable_on)``.

    A matched key takes the incoming ``raw_data`` and ``run_ts``; every other
    column keeps its stored value.  New keys are inserted with ``run_ts``.
    Stored keys without incoming rows are unchanged.  Of repeated stored rows the
    latest counts.
    """
    return merge_by_day(
        stored,
        incoming.withColumn("ingestion_timestamp", F.lit(None).cast("timestamp_ntz")),
        key=schemas.BRONZE_KEY,
        updates=schemas.BRONZE_UPDATES,
        stamp="ingestion_timestamp",
        run_ts=run_ts,
        columns=schemas.BRONZE.fieldNames(),
        day="applicable_on",
    )


def bronze_upsert(stored: DataFrame, payloads: DataFrame, run_ts: Column) -> DataFrame:
    """The bronze table after merging ``payloads`` into ``stored`` (both as read)."""
    return bronze_merge(stored, collapse_incoming(accepted_items(payloads)), run_ts)


__all__ = [
    "bronze_flatten",
    "bronze_merge",
    "accepted_items",
    "bronze_upsert",
    "collapse_incoming",
    "collapse_stored",
    "distinct_units",
    "payload_rejects",
    "payload_units",
]

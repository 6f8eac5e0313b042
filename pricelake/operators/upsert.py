"""Keyed upsert and key collapse, the building blocks of every layer write.

``keyed_merge`` is ``INSERT ... ON CONFLICT (key) DO UPDATE SET updates``
expressed as one full outer join: a matched key takes the incoming values of
the update columns and the run time stamp and keeps every other stored
column; a new key is inserted; a stored key without incoming rows is left
unchanged.  Nothing is deleted.  An incoming NULL overwrites, so columns are
chosen by a presence flag, never by ``coalesce``.

``merge_by_day`` does the same to large layers that are written by day.  There
repeated stored rows collapse in the same step, and one shuffle serves the
collapse, the match and the layout.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_latest(df: DataFrame, key: Sequence[str], stamp: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``stamp``, ties broken by the other columns in order, NULL lowest.

    Implemented as ``max`` of a struct ordered ``(stamp, other columns...)``:
    an ordinary partial aggregate, so a hot key is pre-reduced on the map side.
    """
    rest = [c for c in columns if c not in key and c != stamp]
    best = F.max(F.struct(F.col(stamp), *[F.col(c) for c in rest])).alias("_best")
    collapsed = df.groupBy(*key).agg(best)
    return collapsed.select(
        *[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def keyed_merge(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    updates: Sequence[str],
    stamp: str,
    run_ts: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Merge ``incoming`` into ``stored``; both hold at most one row per key."""
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_in_s"))
    i = incoming.select(*[F.col(c).alias(f"_i_{c}") for c in columns], F.lit(True).alias("_in_i"))
    cond = [F.col(f"_s_{k}") == F.col(f"_i_{k}") for k in key]
    joined = s.join(i, cond, "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_i = F.coalesce(F.col("_in_i"), F.lit(False))
    out = []
    for c in columns:
        sc, ic = F.col(f"_s_{c}"), F.col(f"_i_{c}")
        if c in key:
            value = F.when(in_s, sc).otherwise(ic)
        elif c == stamp:
            value = F.when(in_i, run_ts).otherwise(sc)
        elif c in updates:
            value = F.when(in_i, ic).otherwise(sc)
        else:
            value = F.when(in_s, sc).otherwise(ic)
        out.append(value.alias(c))
    return joined.select(*out)


def matched_by_day(
    sides: dict[str, DataFrame], key: Sequence[str], stamp: str, columns: Sequence[str], day: str
) -> DataFrame:
    """One row per key with the latest row of each side (see ``collapse_latest``), NULL where a side has none.

    Rows are dealt out by ranges of days, and of the other key columns where one
    day is large.  Columns that a side lacks are NULL.
    """
    place = [day, *[k for k in key if k != day]]
    numbered = [rows.withColumn("_side", F.lit(n)) for n, rows in enumerate(sides.values())]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered).select(*columns, "_side")
    # A key with a NULL matches nothing, so its rows stay on their side.
    apart = F.when(functools.reduce(Column.__or__, [F.col(k).isNull() for k in key]), F.col("_side")).alias("_apart")
    row = F.struct(stamp, *[c for c in columns if c not in key and c != stamp])
    latest = [F.max(F.when(F.col("_side") == n, row)).alias(name) for n, name in enumerate(sides)]
    # Grouping needs no further shuffle, as rows with equal keys are together already.
    return rows.repartitionByRange(*place[:2]).groupBy(*place, apart).agg(*latest)


def merge_by_day(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    updates: Sequence[str],
    stamp: str,
    run_ts: Column,
    columns: Sequence[str],
    day: str,
) -> DataFrame:
    """Like ``keyed_merge``, but of repeated stored rows the latest counts, and the result is dealt out by day."""
    merged = matched_by_day({"_s": stored, "_i": incoming}, key, stamp, columns, day)
    in_s, in_i = F.col("_s").isNotNull(), F.col("_i").isNotNull()
    out = []
    for c in columns:
        if c in key:
            value = F.col(c)
        elif c == stamp:
            value = F.when(in_i, run_ts).otherwise(F.col(f"_s.{c}"))
        elif c in updates:
            value = F.when(in_i, F.col(f"_i.{c}")).otherwise(F.col(f"_s.{c}"))
        else:
            value = F.when(in_s, F.col(f"_s.{c}")).otherwise(F.col(f"_i.{c}"))
        out.append(value.alias(c))
    return merged.select(*out)

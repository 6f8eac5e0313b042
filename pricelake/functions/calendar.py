"""Calendar features of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column, start: Column) -> dict[str, Column]:
    """Weekday (Monday 0), day of month, month, year and days since ``start``."""
    return {
        "day_of_week": F.weekday(date).cast("int"),
        "day_of_month": F.dayofmonth(date).cast("int"),
        "month": F.month(date).cast("int"),
        "year": F.year(date).cast("int"),
        "days_since_start": F.datediff(date, start).cast("int"),
    }


FEATURES = ["day_of_week", "day_of_month", "month", "year", "days_since_start"]

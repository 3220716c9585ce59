"""Dates of timestamps as they are stored, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stored_date(df: DataFrame, column: str) -> Column:
    """Calendar date of a timestamp column of ``df``, without a shift to the session's time zone."""
    if df.schema[column].dataType.simpleString() == "timestamp":
        return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))
    return F.to_date(column)

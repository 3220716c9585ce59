"""Loads fare-card legs, delivery by delivery, into a table by travel day.

The table's folder holds ``state=usable`` and ``state=rejected``, each a Parquet table by travel day and delivery. A
delivery only ever replaces its own part of each day. So late legs join their day without rewriting it, and a
delivery that is loaded again, after a stop or by mistake, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions.times import stored_date
from cityreach.session import remove_scratch, scratch_path
from cityreach.sources.tables import read_table

_PARTS = ["state", "day", "delivery"]
_WEIGHT = "decimal(30,12)"


def checked_legs(legs: DataFrame) -> DataFrame:
    """``legs``, each once, with its travel ``day``, its ``delivery`` and, where it can't be used, the ``reason``."""
    weight = F.col("factor_expansion_viaje")
    reason = F.concat_ws(", ", F.when(F.col("id_tarjeta").isNull(), "no card"),
                         F.when(weight.isNull() | F.isnan(weight), "no weight"))
    return legs.dropDuplicates(["leg_id"]).withColumns({
        "reason": F.when(reason != "", reason), "day": stored_date(legs, "hora_inicio"),
        "delivery": stored_date(legs, "cargado_en"), "state": F.when(reason == "", "usable").otherwise("rejected")})


def _write(checked: DataFrame, path: str) -> None:
    # a day's legs are dealt over as many tasks as their size asks for
    checked.hint("rebalance", "state", "day").write.partitionBy(*_PARTS).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(path)


def load_delivery(legs: DataFrame, day: dt.date, path: str) -> None:
    """Put the legs that were delivered on ``day`` into the table at ``path``."""
    kind = legs.schema["cargado_en"].dataType.simpleString()
    start, end = (F.lit(f"{d}T00:00:00" + ("Z" if kind == "timestamp" else "")).cast(kind) for d in (day, day + dt.timedelta(1)))
    # a plain range of the stored column, so that Parquet skips what other deliveries hold
    _write(checked_legs(legs.where((F.col("cargado_en") >= start) & (F.col("cargado_en") < end))), path)


def read_trip_days(legs: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, which was loaded from rows like ``legs``."""
    return legs.sparkSession.read.schema(checked_legs(legs).schema).parquet(path)


def day_totals(stored: DataFrame) -> DataFrame:
    """Usable and rejected legs, riders, people and the latest delivery of every travel day."""
    usable = F.col("state") == "usable"
    return stored.groupBy("day").agg(
        F.count_if(usable).alias("legs"), F.count_if(~usable).alias("rejected"),
        F.count_distinct(F.when(usable, F.col("id_tarjeta"))).alias("riders"),
        F.coalesce(F.sum(F.when(usable, F.col("factor_expansion_viaje").cast(_WEIGHT))), F.lit(0)).cast("double").alias("people"),
        F.max("delivery").alias("last_delivery"))


def run_load_trip_days(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Load all deliveries of ``trip_legs`` in order into the table at ``path`` and return the totals of its days."""
    legs = read_table(spark, root, "trip_legs")
    _write(checked_legs(legs.limit(0)), path)  # the table exists even if nothing was delivered
    # told apart once, so that loading one delivery doesn't read all others
    apart = scratch_path(spark, "deliveries")
    delivered = legs.withColumn("delivery", stored_date(legs, "cargado_en"))
    delivered.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(apart)
    for (day,) in spark.read.schema(delivered.schema).parquet(apart).select("delivery").distinct().orderBy("delivery").collect():
        load_delivery(spark.read.schema(legs.schema).parquet(f"{apart}/delivery={day}"), day, path)
    remove_scratch(spark, apart)
    return day_totals(read_trip_days(legs, path))


def load_trip_days(spark: SparkSession, root: str) -> DataFrame:
    """Totals by travel day after the last delivery, from a table in the checkpoint folder."""
    return run_load_trip_days(spark, root, scratch_path(spark, "trip-days"))

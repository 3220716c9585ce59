"""Ad register cleaning: typed columns, exclusions, coordinate flags and addresses.

All steps are column expressions over the register, so they fuse into one
whole-stage-codegen span after the Parquet scan; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.functions import text as tx

# Values that exclude an ad from the located table, matched exactly after upper-casing.
EXCLUDED_CARACTERISTICA = ["TRANSP.PUBLICO", "TAXI"]
EXCLUDED_TIPO = ["SUBTERRANEO"]
EXCLUDED_CLASE = ["LETRERO"]


def _upper_or_empty(c: Column) -> Column:
    return F.coalesce(F.upper(tx.null_if_blank(c)), F.lit(""))


def ad_number(c: Column) -> Column:
    """Trimmed digits as a long, else null."""
    t = F.trim(tx.null_if_blank(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))


METROS_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def clean_columns() -> list[Column]:
    """Typed, standardised register columns as named expressions over raw register columns."""
    metros = tx.null_if_blank(F.col("metros"))
    fecha = tx.null_if_blank(F.col("fecha_alta_anuncio"))
    return [
        ad_number(F.col("nro_anuncio")).alias("nro_anuncio"),
        _upper_or_empty(F.col("tipo")).alias("tipo"),
        _upper_or_empty(F.col("clase")).alias("clase"),
        _upper_or_empty(F.col("caracteristica")).alias("caracteristica"),
        F.when(metros.rlike(METROS_PATTERN), metros.try_cast("double")).alias("metros"),
        F.coalesce(tx.null_if_blank(F.col("zona")).try_cast("long"), F.lit(0).cast("long")).alias("zona"),
        F.when(fecha.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(fecha, "yyyy-MM-dd")).alias(
            "fecha_alta_anuncio"
        ),
        tx.title_case(tx.null_if_blank(F.col("calle_nombre"))).alias("calle_nombre"),
        tx.house_number(F.col("calle_altura")).alias("calle_altura"),
        F.lit(tx.CITY).alias("ciudad"),
        F.lit(tx.COUNTRY).alias("pais"),
    ]


def clean_register(register: DataFrame) -> DataFrame:
    """Typed, standardised register columns; one row per input row, repeats kept."""
    df = register.toDF(*[tx.normalize_column_name(c) for c in register.columns])
    return df.select(*clean_columns())


def exclusion_flag(tipo: Column, clase: Column, caracteristica: Column) -> Column:
    """Null-safe: excluded public-transport, taxi, underground and sign ads."""
    return F.coalesce(
        F.upper(caracteristica).isin(EXCLUDED_CARACTERISTICA)
        | F.upper(tipo).isin(EXCLUDED_TIPO)
        | F.upper(clase).isin(EXCLUDED_CLASE),
        F.lit(False),
    )


def split_exclusions(register: DataFrame) -> DataFrame:
    """Register with upper-cased categories and an ``excluded`` flag; kept + excluded = input."""
    return register.select(
        "nro_anuncio",
        _upper_or_empty(F.col("tipo")).alias("tipo"),
        _upper_or_empty(F.col("clase")).alias("clase"),
        _upper_or_empty(F.col("caracteristica")).alias("caracteristica"),
        exclusion_flag(F.col("tipo"), F.col("clase"), F.col("caracteristica")).alias("excluded"),
    )


def excluded_rows(register: DataFrame) -> DataFrame:
    """Audit rows: excluded register rows with every column as stored."""
    return register.where(exclusion_flag(F.col("tipo"), F.col("clase"), F.col("caracteristica")))


def kept_rows(register: DataFrame) -> DataFrame:
    return register.where(~exclusion_flag(F.col("tipo"), F.col("clase"), F.col("caracteristica")))


def needs_geocoding(lat: Column, lon: Column) -> Column:
    """Missing coordinates, a zero latitude, or a latitude north of -30 need geocoding."""
    return F.coalesce(lat.isNull() | lon.isNull() | (lat == 0) | (lat > -30), F.lit(True))


def flag_bad_coordinates(register: DataFrame) -> DataFrame:
    lat = tx.parse_decimal_comma(F.col("lat"))
    lon = tx.parse_decimal_comma(F.col("long"))
    return register.select(
        "nro_anuncio",
        lat.alias("lat"),
        lon.alias("long"),
        needs_geocoding(lat, lon).alias("needs_geocoding"),
    )


def street_table(register: DataFrame) -> DataFrame:
    """Distinct non-null street names with their normalised spelling."""
    streets = register.select(tx.null_if_blank(F.col("calle_nombre")).alias("calle_nombre")).where(
        F.col("calle_nombre").isNotNull()
    )
    return streets.distinct().select("calle_nombre", tx.normalize_street(F.col("calle_nombre")).alias("calle_nombre_norm"))


def with_address(register: DataFrame) -> DataFrame:
    """Adds calle_nombre_norm, calle_altura text, full_address and address_key."""
    street = tx.null_if_blank(F.col("calle_nombre"))
    df = register.withColumn("calle_nombre_norm", F.when(street.isNotNull(), tx.normalize_street(street)))
    df = df.withColumn("_altura_txt", tx.house_number(F.col("calle_altura")))
    df = df.withColumn("full_address", tx.compose_address(F.col("calle_nombre_norm"), F.col("_altura_txt")))
    return df.withColumn("address_key", tx.address_key(F.col("full_address"))).drop("_altura_txt")


def compose_addresses(register: DataFrame) -> DataFrame:
    return with_address(register).select("nro_anuncio", "full_address", "address_key")


def backfill_coordinates(kept: DataFrame, cache: DataFrame) -> DataFrame:
    """Flagged rows take the cache point of their address key; misses become null.

    ``kept`` needs lat, long (parsed), needs_geocoding and address_key. The cache
    is unique per address, so the join never multiplies rows. Only flagged rows with an address are joined.
    """
    asks = F.coalesce(F.col("needs_geocoding") & F.col("address_key").isNotNull(), F.lit(False))
    hits = cache.select(F.col("address").alias("address_key"), F.col("lat").alias("_c_lat"), F.col("long").alias("_c_long"))
    joined = kept.where(asks).join(hits, "address_key", "left").unionByName(kept.where(~asks), allowMissingColumns=True)
    found = F.col("needs_geocoding") & F.col("_c_lat").isNotNull()
    return (
        joined.withColumn("lat", F.when(F.col("needs_geocoding"), F.col("_c_lat")).otherwise(F.col("lat")))
        .withColumn("long", F.when(F.col("needs_geocoding"), F.col("_c_long")).otherwise(F.col("long")))
        .withColumn("geocoded", F.coalesce(found, F.lit(False)))
        .drop("_c_lat", "_c_long")
    )


def prepare_points(register: DataFrame) -> DataFrame:
    """Register rows with parsed coordinates and the geocoding flag, all columns kept."""
    lat = tx.parse_decimal_comma(F.col("lat"))
    lon = tx.parse_decimal_comma(F.col("long"))
    return (
        register.withColumn("lat", lat)
        .withColumn("long", lon)
        .withColumn("needs_geocoding", needs_geocoding(F.col("lat"), F.col("long")))
    )

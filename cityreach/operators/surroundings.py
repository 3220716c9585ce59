"""What surrounds ads and neighbourhoods: places near each ad, and where a neighbourhood's visitors live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.functions import hexgrid
from cityreach.functions.times import stored_date
from cityreach.operators import spatial_join
from cityreach.session import reliable_checkpoint, small_side

#: How far from an ad a place counts as near it, in web-mercator metres.
NEAR_M = 200.0
# Weights are summed as decimals, so that the order of rows can't change a sum.
_WEIGHT = "decimal(30,12)"


def _real(column: str) -> Column:
    """The column with NaN as null."""
    return F.when(~F.isnan(column), F.col(column))


def _with_xy(df: DataFrame) -> DataFrame:
    known = df.withColumns({"lat": _real("lat"), "long": _real("long")}).where("lat is not null and long is not null")
    return known.withColumns({"x": hexgrid.mercator_x(F.col("long")), "y": hexgrid.mercator_y(F.col("lat"))}).drop("lat", "long")


def places_near(ads: DataFrame, places: DataFrame, distance: float = NEAR_M) -> DataFrame:
    """(nro_anuncio, macro_category, places, nearest_m) for each ad number and category with a place near it.

    ``ads`` has nro_anuncio, lat and long, ``places`` element_type, osm_id, macro_category, lat and long. A number
    may have several points; a place counts once when it is near any of them. Numbers with one point each are counted
    once for each point, so an address with many ads costs as much as one with a single ad. Rows without a
    number or a point have no surroundings. Repeated rows change nothing.
    """
    points = reliable_checkpoint(_with_xy(ads.select("nro_anuncio", "lat", "long")).where("nro_anuncio is not null").distinct())
    spots = points.groupBy("nro_anuncio").agg(F.min(F.struct("x", "y")).alias("spot"), F.max(F.struct("x", "y")).alias("other"))
    single = spots.where("spot = other").select("nro_anuncio", "spot")
    several = points.join(spots.where("spot <> other").select("nro_anuncio"), "nro_anuncio", "left_semi")

    around = _with_xy(places.select("element_type", "osm_id", "macro_category", "lat", "long")).distinct()
    around = reliable_checkpoint(around.select(
        F.struct("element_type", "osm_id").alias("place"), "macro_category", F.col("x").alias("px"), F.col("y").alias("py"),
        F.floor(F.col("x") / distance).alias("sx"), F.floor(F.col("y") / distance).alias("sy")))

    def near(seen_from: DataFrame) -> DataFrame:
        """Pairs at most ``distance`` apart, met in squares of that width: each point in its own and the eight around it."""
        column, row = (F.floor(F.col(c) / distance) for c in "xy")
        squares = F.array(*[F.struct((column + i).alias("sx"), (row + j).alias("sy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        apart = F.sqrt((F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2)
        met = around.join(small_side(seen_from.select("*", F.inline(squares))), ["sx", "sy"])
        return met.withColumn("m", apart).where(F.col("m") <= distance)

    counted = [F.count("*").alias("places"), F.floor(F.min("m")).alias("nearest_m")]
    columns = ["nro_anuncio", "macro_category", "places", "nearest_m"]
    by_spot = near(single.select("spot", "spot.x", "spot.y").distinct()).groupBy("spot", "macro_category").agg(*counted)
    by_number = near(several).groupBy("nro_anuncio", "macro_category", "place").agg(F.min("m").alias("m"))
    by_number = by_number.groupBy("nro_anuncio", "macro_category").agg(*counted)
    return single.join(by_spot, "spot").select(*columns).union(by_number.select(*columns))


def homes_of_visitors(legs: DataFrame, areas: DataFrame) -> DataFrame:
    """(barrio_id, home_barrio_id, riders, people): who visits each neighbourhood, by the neighbourhood they live in.

    ``legs`` are trip legs, ``areas`` a bucket index of neighbourhoods. A rider's day begins at the origin of its
    earliest leg with a known origin; home is where most days begin, the lowest id among equals and outside
    the city (null) last. Riders without a home are left out. A rider counts once in each neighbourhood that a leg of theirs ends in,
    with the weight of the earliest such leg. Repeated rows change nothing.
    """
    legs = legs.withColumn("w", _real("factor_expansion_viaje").cast(_WEIGHT)).where("id_tarjeta is not null and w is not null")

    def ends(which: str) -> DataFrame:
        rows = legs.select("id_tarjeta", "hora_inicio", "leg_id", "w", stored_date(legs, "hora_inicio").alias("day"),
                           _real(f"latitud_{which}_viaje").alias("lat"), _real(f"longitud_{which}_viaje").alias("long"))
        return rows.where("lat is not null and long is not null")

    # only the first origin of each day is looked up
    begins = ends("origen").groupBy("id_tarjeta", "day").agg(F.min(F.struct("hora_inicio", "leg_id", "lat", "long")).alias("leg"))
    begins = spatial_join.locate_first(begins.select("id_tarjeta", "leg.lat", "leg.long"), areas, {"_pid": "home"})
    days = begins.groupBy("id_tarjeta", "home").agg((-F.count("*")).alias("fewest"))
    homes = days.groupBy("id_tarjeta").agg(F.min(F.struct("fewest", F.col("home").isNull().alias("outside"), "home")).alias("best"))

    visits = spatial_join.locate_first(ends("destino"), areas, {"_pid": "barrio_id"}).where("barrio_id is not null")
    visits = visits.groupBy("barrio_id", "id_tarjeta").agg(F.min(F.struct("hora_inicio", "leg_id", "w")).alias("leg"))
    return visits.join(homes, "id_tarjeta").groupBy("barrio_id", F.col("best.home").alias("home_barrio_id")).agg(
        F.count("*").alias("riders"), F.sum("leg.w").cast("double").alias("people"))

"""Who a campaign reaches: riders near its ads, the ads that reach most riders together, and when riders set out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreach.functions import hexgrid
from cityreach.session import reliable_checkpoint, small_side

#: From how far away an ad is seen, in web-mercator metres.
SIGHT_M = 100.0
# Weights are summed as decimals, so that the order of rows can't change a sum.
_WEIGHT = "decimal(30,12)"
_FIRST = ["end_order", "id_viaje", "id_etapa", "leg_id"]


def _given(*columns: str) -> Column:
    """All columns have a value; NaN counts as none."""
    known = F.lit(True)
    for c in columns:
        known &= F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return known


def near_formats(points: DataFrame, ends: DataFrame, distance: float) -> DataFrame:
    """(id_tarjeta, end, formats) for each end with ads at most ``distance`` away, once, with all their formats.

    Both meet in squares as wide as the distance, each ad in the nine around it. All ads around a square lie in one row,
    by format, so an end stays one row however many ads are near it, and one near ad settles a format.
    """
    column, row = (F.floor(F.col(c) / distance) for c in "xy")
    around = F.array(*[F.struct((column + i).alias("sx"), (row + j).alias("sy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    seen_from = points.select("tipo", "x", "y").distinct().select("tipo", F.struct("x", "y").alias("at"), F.inline(around))
    seen_from = seen_from.groupBy("sx", "sy", "tipo").agg(F.collect_list("at").alias("at"))
    seen_from = seen_from.groupBy("sx", "sy").agg(F.array_sort(F.collect_list(F.struct("tipo", "at"))).alias("formats"))
    passing = ends.where(_given("lat", "long")).select(
        "id_tarjeta", F.struct(*_FIRST, F.col("factor_expansion_viaje").cast(_WEIGHT).alias("w")).alias("end"),
        hexgrid.mercator_x(F.col("long")).alias("ex"), hexgrid.mercator_y(F.col("lat")).alias("ey"))
    passing = passing.withColumns({"sx": F.floor(F.col("ex") / distance), "sy": F.floor(F.col("ey") / distance)})

    def near(at: Column) -> Column:
        return (at["x"] - F.col("ex")) ** 2 + (at["y"] - F.col("ey")) ** 2 <= distance ** 2

    formats = F.filter("formats", lambda f: F.exists(f["at"], near))["tipo"]
    return passing.join(small_side(seen_from), ["sx", "sy"]).select("id_tarjeta", "end", formats.alias("formats")).where("size(formats) > 0")


def net_reach(ads: DataFrame, ends: DataFrame, distance: float = SIGHT_M) -> DataFrame:
    """(tipo, ads, riders, people) for each format of ads, and with a null tipo for all of them together.

    A rider counts once per format when a trip end lies at most ``distance`` from one of its ads, with the weight of
    the first such end.
    """
    points = ads.where(_given("lat", "long")).withColumns(
        {"x": hexgrid.mercator_x(F.col("long")), "y": hexgrid.mercator_y(F.col("lat"))})
    counts = points.groupBy("tipo").agg(F.count("*").alias("ads"))
    # a rider's ends near the same formats become one before they are told apart by format
    reached = near_formats(points, ends, distance).groupBy("id_tarjeta", "formats").agg(F.min("end").alias("end"))
    reached = reached.select("id_tarjeta", "end", F.explode("formats").alias("tipo"))
    reached = reliable_checkpoint(reached.groupBy("tipo", "id_tarjeta").agg(F.min("end").alias("end")))

    def people(firsts: DataFrame, *by: str) -> DataFrame:
        return firsts.groupBy(*by).agg(F.count("*").alias("riders"), F.sum("end.w").cast("double").alias("people"))

    by_format = counts.join(people(reached, "tipo"), "tipo", "left")
    total = counts.agg(F.sum("ads").alias("ads")).where("ads > 0").join(
        people(reached.groupBy("id_tarjeta").agg(F.min("end").alias("end"))), how="left", on=F.lit(True))
    columns = ["ads", F.coalesce("riders", F.lit(0)).alias("riders"), F.coalesce("people", F.lit(0.0)).alias("people")]
    return by_format.select("tipo", *columns).union(total.select(F.lit(None).cast("string").alias("tipo"), *columns))


def riders_by_hour(starts: DataFrame) -> DataFrame:
    """(barrio_id, weekday, hour, riders, people) from trip starts with a barrio_id; weekdays count from 1, Monday.

    A rider counts once per neighbourhood, date and hour, with the weight of the earliest leg. Times are taken as they
    are stored, whatever the session's time zone is.
    """
    if starts.schema["hora_inicio"].dataType.simpleString() == "timestamp":
        hours = F.floor(F.unix_micros("hora_inicio") / 3_600_000_000)
    else:
        hours = F.unix_date(F.to_date("hora_inicio")).cast("long") * 24 + F.hour("hora_inicio")
    firsts = starts.withColumn("hours", hours).groupBy("barrio_id", "id_tarjeta", "hours").agg(
        F.min(F.struct("hora_inicio", "leg_id", F.col("factor_expansion_viaje").cast(_WEIGHT).alias("w"))).alias("leg"))
    weekday = F.pmod(F.floor(F.col("hours") / 24) + 3, F.lit(7)) + 1  # the count of hours starts on a Thursday
    return firsts.groupBy("barrio_id", weekday.cast("int").alias("weekday"), F.pmod("hours", F.lit(24)).cast("int").alias("hour")).agg(
        F.count("*").alias("riders"), F.sum("leg.w").cast("double").alias("people"))


def audiences(ads: DataFrame, ends: DataFrame) -> DataFrame:
    """(cell, id_tarjeta), once each, for the riders with an end in a cell that has ads or in one beside it."""
    own = hexgrid.with_known_cell(ends, "lat", "long", "cell").select("cell", "id_tarjeta").distinct()
    beside = hexgrid.disk_from_axial(F.col("_ax_res"), F.col("_ax_q"), F.col("_ax_r"), 1)
    spread = hexgrid.with_axial(own, "cell").select(F.explode(beside).alias("cell"), "id_tarjeta")
    return spread.join(small_side(ads.select("cell").distinct()), "cell", "left_semi").distinct()


def most_riders(ads: DataFrame, ends: DataFrame, n: int = 20) -> list[tuple[int, int, str, int, int]]:
    """Up to ``n`` ads as (rank, nro_anuncio, cell, new_riders, total_riders): each adds most riders to those before it.

    Ties go to the lowest number, then the lowest cell. Each rider's cells lie in one row. The riders that a choice
    reaches are taken off the counts of all their cells, so every rider is counted off once, by the first choice that
    reaches them, and a choice costs one look at the rows. Only the chosen ads come to the driver. Ads in one cell share
    an audience, so the lowest number stands for all.
    """
    # written first: a test of the cell would otherwise be worked out where the ads are read, with all steps to the cell in it
    ads = reliable_checkpoint(ads.select("nro_anuncio", "cell")).where("nro_anuncio is not null and cell is not null")
    ads = reliable_checkpoint(ads.groupBy("cell").agg(F.min("nro_anuncio").alias("nro_anuncio")))
    # riders with the same cells count together
    riders = audiences(ads, ends).groupBy("id_tarjeta").agg(F.array_sort(F.collect_set("cell")).alias("cells"))
    riders = reliable_checkpoint(riders.groupBy("cells").agg(F.count("*").alias("riders")))

    def by_cell(found: DataFrame) -> DataFrame:
        return found.select(F.explode("cells").alias("cell"), "riders").groupBy("cell").agg(F.sum("riders").alias("riders"))

    left = reliable_checkpoint(by_cell(riders).join(ads, "cell"))
    picks: list[tuple[int, int, str, int, int]] = []
    while len(picks) < n:
        best = left.where("riders > 0").orderBy(F.desc("riders"), "nro_anuncio", "cell").first()
        if best is None:
            break
        reached = F.array_contains("cells", best["cell"])
        if picks:
            reached &= ~F.arrays_overlap("cells", F.array(*[F.lit(p[2]) for p in picks]))
        picks.append((len(picks) + 1, best["nro_anuncio"], best["cell"], best["riders"],
                      (picks[-1][4] if picks else 0) + best["riders"]))
        if len(picks) < n:
            off = by_cell(riders.where(reached)).withColumnRenamed("riders", "off")
            left = reliable_checkpoint(left.join(off, "cell", "left").select(
                "cell", "nro_anuncio", (F.col("riders") - F.coalesce("off", F.lit(0))).alias("riders")))
    return picks


# ---------------------------------------------------------------- addresses between known house numbers
ADDRESS = r"^(.+) ([0-9]{1,9}), ciudad de buenos aires, argentina$"
# House numbers that are sorted together; a street of any length is spread over many such blocks.
BLOCK = 1000


def _house(df: DataFrame) -> DataFrame:
    number = F.regexp_extract("address", ADDRESS, 2).try_cast("long")
    return df.withColumns({"street": F.regexp_extract("address", ADDRESS, 1), "number": number}).withColumn(
        "block", F.floor(F.col("number") / BLOCK))


def between_known_numbers(misses: DataFrame, cache: DataFrame) -> DataFrame:
    """``misses`` with lat, long and gap from the cached house numbers around each address on its street.

    The point lies on the line between both neighbours, in proportion to the number; ``gap`` is the difference of
    their numbers. Of equal numbers the lowest address counts. All three are null where a neighbour is missing or the
    address has no readable number.
    """
    misses = _house(misses)
    known = _house(cache.select("address", "lat", "long")).where("number is not null").groupBy("street", "block", "number").agg(
        F.min(F.struct("address", "lat", "long")).alias("p"))
    house = F.struct("number", "p.lat", "p.long").alias("house")
    rows = known.select("street", "block", "number", F.lit(0).alias("asks"), house, F.lit(None).cast("string").alias("address")).union(
        misses.where("number is not null").select("street", "block", "number", F.lit(1), F.lit(None), "address"))
    in_block = Window.partitionBy("street", "block")
    rows = rows.withColumns({
        "below": F.last("house", True).over(in_block.orderBy("number", "asks")),
        "above": F.last("house", True).over(in_block.orderBy(F.desc("number"), "asks"))}).where("asks = 1")
    # what lies in other blocks: the highest number of those before and the lowest of those after
    ends = known.select("street", "block", house).groupBy("street", "block").agg(F.min("house").alias("low"), F.max("house").alias("high"))
    ends = ends.join(rows.select("street", "block").distinct(), ["street", "block"], "full")
    along = Window.partitionBy("street").orderBy("block")
    ends = ends.select("street", "block",
                       F.last("high", True).over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                       F.first("low", True).over(along.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    rows = rows.join(ends, ["street", "block"]).select(
        "address", "number", F.coalesce("below", "before").alias("a"), F.coalesce("above", "after").alias("b"))
    gap = F.col("b.number") - F.col("a.number")
    share = F.when(gap == 0, 0.0).otherwise((F.col("number") - F.col("a.number")) / gap)
    placed = rows.select("address", gap.alias("gap"), *[
        (F.col(f"a.{c}") + (F.col(f"b.{c}") - F.col(f"a.{c}")) * share).alias(c) for c in ("lat", "long")])
    return misses.drop("street", "number", "block", "lat", "long").join(placed, "address", "left")

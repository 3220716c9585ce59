"""Audience population on the hexagon grid: transit riders and census residents.

Riders: trip legs are stacked into in-city ends, each (cell, card) keeps one end
(a min-by aggregate, so map-side partial aggregation bounds heavy cards), and
weights are summed per (cell, age band) as decimals before truncation.
Residents: census counts per tract and band are split by sex with a fixed ratio
and spread over cells by the share of the tract's area in each cell; sums are
rounded once per cell. Both sides meet in a full outer join on (cell, band).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.functions import geomkernels as gk
from cityreach.functions import hexgrid
from cityreach.operators import spatial_join
from cityreach.session import reliable_checkpoint, ship_kernels, small_side

UNKNOWN_BAND = "Desconocido"
TOP_BAND = "100 Y MÁS"
AGE_VARIABLE = "PERSONA_EDADQUI"
CITY_PROVINCE = "02"
CITY_DEPARTMENTS = (2000, 5999)

# Census age bands in order, and women per 100 men in each band.
CENSUS_BANDS = [
    "00 A 04", "05 A 09", "10 A 14", "15 A 19", "20 A 24", "25 A 29", "30 A 34", "35 A 39", "40 A 44",
    "45 A 49", "50 A 54", "55 A 59", "60 A 64", "65 A 69", "70 A 74", "75 A 79", "80 A 84", "85 A 89",
    "90 A 94", "95 A 99", "100 Y MÁS",
]
FEMALE_PER_100_MALE = [97, 97, 97, 101, 108, 109, 108, 106, 110, 115, 118, 123, 126, 137, 147, 163, 187, 223, 290, 370, 557]
# Bands of the audience cube's fixed wide layout: census bands plus unknown age.
CUBE_BANDS = CENSUS_BANDS + [UNKNOWN_BAND]
MERGED_INTO_TOP = ["100 A 104", "105 Y MÁS"]

# Exact decimal types for summed weights: trip weights (up to 1e10, 8 decimals) and area shares
# (at most 1, 12 decimals). Both fit in 18 digits, so Spark keeps them as longs, not big decimals.
RIDER_WEIGHT = "decimal(18,8)"
AREA_WEIGHT = "decimal(18,12)"


# ---------------------------------------------------------------- riders
def age_band(age: Column) -> Column:
    """Five-year band label from a band's lower bound; 100 and over and unknown ages apart."""
    v = age.cast("double")
    lo = v.cast("long")
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(UNKNOWN_BAND))
        .when(v >= 100, F.lit(TOP_BAND))
        .otherwise(F.format_string("%02d A %02d", lo, lo + 4))
    )


def in_city(department: Column) -> Column:
    lo, hi = CITY_DEPARTMENTS
    return F.coalesce(department.between(lo, hi), F.lit(False))


def locate_trips(legs: DataFrame) -> DataFrame:
    df = legs.select(
        "leg_id",
        in_city(F.col("departamento_origen_viaje")).alias("origen_caba"),
        in_city(F.col("departamento_destino_viaje")).alias("destino_caba"),
        "latitud_origen_viaje", "longitud_origen_viaje", "latitud_destino_viaje", "longitud_destino_viaje",
    )
    df = hexgrid.with_cell(df, "latitud_origen_viaje", "longitud_origen_viaje", "origen_cell")
    df = hexgrid.with_cell(df, "latitud_destino_viaje", "longitud_destino_viaje", "destino_cell")
    return df.select("leg_id", "origen_caba", "destino_caba", "origen_cell", "destino_cell")


def stack_trip_ends(legs: DataFrame) -> DataFrame:
    """One row per in-city trip end of legs with a card and a weight; single scan, no shuffle."""
    kept = legs.where(F.col("id_tarjeta").isNotNull() & F.col("factor_expansion_viaje").isNotNull())

    def end(name: str, order: int, suffix: str) -> Column:
        return F.struct(
            F.lit(name).alias("end"),
            F.lit(order).alias("end_order"),
            F.col(f"latitud_{suffix}_viaje").alias("lat"),
            F.col(f"longitud_{suffix}_viaje").alias("long"),
            F.col(f"departamento_{suffix}_viaje").alias("departamento"),
        )

    ends = kept.select(
        "leg_id", "id_tarjeta", "id_viaje", "id_etapa", "factor_expansion_viaje", "genero",
        age_band(F.col("grupo_edad")).alias("tramo_edad"),
        F.inline(F.array(end("origen", 0, "origen"), end("destino", 1, "destino"))),
    )
    return ends.where(in_city(F.col("departamento")))


def kept_ends(ends: DataFrame) -> DataFrame:
    """Per (cell, id_tarjeta), the first end by (origin first, id_viaje, id_etapa, leg_id), as struct ``k``.

    A min over structs is associative and commutative, so partial aggregation
    bounds heavy cards map-side and results can be merged batch by batch.
    """
    ends = hexgrid.with_known_cell(ends, "lat", "long", "cell")
    return ends.groupBy("cell", "id_tarjeta").agg(
        F.min(
            F.struct(
                "end_order", "id_viaje", "id_etapa", "leg_id",
                F.col("factor_expansion_viaje").cast(RIDER_WEIGHT).alias("w"),
                "tramo_edad", "genero",
            )
        ).alias("k")
    )


def riders_per_band(kept: DataFrame) -> DataFrame:
    """Sums of kept weights per (cell, band) by sex, each truncated towards zero on its own."""
    w = F.col("k.w")
    sex = F.col("k.genero")
    per_band = kept.groupBy("cell", F.col("k.tramo_edad").alias("tramo_edad")).agg(
        F.sum(F.when(sex == "M", w)).alias("_m"),
        F.sum(F.when(sex == "F", w)).alias("_f"),
        F.sum(F.when(~sex.isin("M", "F") | sex.isNull(), w)).alias("_o"),
        F.sum(w).alias("_t"),
    )

    def trunc(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return per_band.select(
        "cell", "tramo_edad",
        trunc("_m").alias("hombres_circulante"),
        trunc("_f").alias("mujeres_circulante"),
        trunc("_o").alias("otros_circulante"),
        trunc("_t").alias("total_circulante"),
    )


def floating_population_from_ends(ends: DataFrame) -> DataFrame:
    """Weighted distinct riders per (cell, band) by sex, from stacked ends."""
    return riders_per_band(kept_ends(ends))


def floating_population(legs: DataFrame) -> DataFrame:
    return floating_population_from_ends(stack_trip_ends(legs))


# ---------------------------------------------------------------- residents
def census_by_age(census: DataFrame) -> DataFrame:
    rows = census.where((F.col("codigo_variable") == AGE_VARIABLE) & (F.col("valor_provincia") == CITY_PROVINCE))
    band = F.when(F.col("etiqueta_categoria").isin(MERGED_INTO_TOP), F.lit(TOP_BAND)).otherwise(
        F.col("etiqueta_categoria")
    )
    return rows.groupBy("id_geo", band.alias("tramo_edad")).agg(
        F.coalesce(F.sum("conteo"), F.lit(0)).cast("long").alias("total")
    )


def _ratio_of(band: Column) -> Column:
    pairs = []
    for b, r in zip(CENSUS_BANDS, FEMALE_PER_100_MALE):
        pairs += [F.lit(b), F.lit(float(r))]
    return F.try_element_at(F.create_map(*pairs), band)


def split_by_sex(by_age: DataFrame) -> DataFrame:
    """Men and women per tract and band from the fixed ratio; an unknown band raises an error."""
    ratio = _ratio_of(F.col("tramo_edad"))
    checked = F.when(ratio.isNull(), F.raise_error(F.concat(F.lit("no sex ratio for band "), F.col("tramo_edad")))).otherwise(ratio)
    men = F.bround(F.col("total") / (F.lit(1.0) + checked / F.lit(100.0)), 0).cast("long")
    out = by_age.withColumn("hombres", men).withColumn("mujeres", F.col("total") - F.col("hombres"))
    return out.withColumn("sum_ok", F.col("hombres") + F.col("mujeres") == F.col("total"))


def _cell_boxes(layer: DataFrame) -> DataFrame:
    """Mercator bounding box of each geometry in degrees column ``geom``."""
    merc = geo.parts_to_mercator(F.col("geom.parts"))
    return layer.withColumn("_mparts", merc).withColumn("_mbb", geo.bbox(F.col("_mparts")))


def polyfill(neighbourhoods_4326: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct cells whose centre lies strictly inside a polygon of the indexed layer."""
    boxes = _cell_boxes(neighbourhoods_4326.where(F.col("geom").isNotNull()))
    bb = F.col("_mbb")
    cand = boxes.select(
        F.explode(hexgrid.cells_covering_box(bb["minx"], bb["miny"], bb["maxx"], bb["maxy"])).alias("cell")
    ).distinct()
    cand = hexgrid.with_centre(cand, "cell", "_cx", "_cy")
    cand = cand.withColumn("_lat", hexgrid.lat_from_y(F.col("_cy"))).withColumn("_lon", hexgrid.lon_from_x(F.col("_cx")))
    hit = spatial_join.any_within(cand, index, "_in", lat="_lat", lon="_lon")
    return hit.where("_in").select("cell")


def _clip_batch(parts: pd.Series, cells_x: pd.Series, cells_y: pd.Series, edge: pd.Series) -> pd.Series:
    out = []
    ang = np.radians(30 + 60 * np.arange(6))
    for p, cx, cy, s in zip(parts, cells_x, cells_y, edge):
        hexagon = np.stack([cx + s * np.cos(ang), cy + s * np.sin(ang)], axis=1)
        polys = [[np.asarray(r, dtype=np.float64) for r in rings] for rings in p]
        out.append(gk.clipped_area(polys, hexagon))
    return pd.Series(out, dtype="float64")


def overlay_cells(tracts_4326: DataFrame, city_cells: DataFrame) -> DataFrame:
    """(cell, tract, weight): share of each tract's mercator area inside each city cell.

    Candidates are all cells whose hexagon can touch the tract's box, so cells
    only partly over a tract are found; the clip runs in Arrow batches. Tracts are
    written once before they meet their cells, so a task of the clip runs no other
    Python, and dealt out evenly, as a small file may need much clipping.
    """
    ship_kernels()
    t = _cell_boxes(tracts_4326.where(F.col("geom").isNotNull()))
    t = t.withColumn("_tarea", geo.repair(F.struct(F.lit("Polygon").alias("kind"), F.col("_mparts").alias("parts")))["area"])
    t = reliable_checkpoint(t.select("cod_indec", "_mparts", "_mbb", "_tarea").repartition(
        t.sparkSession.sparkContext.defaultParallelism))
    bb = F.col("_mbb")
    cand = t.select(
        "cod_indec", "_mparts", "_tarea",
        F.explode(hexgrid.cells_covering_box(bb["minx"], bb["miny"], bb["maxx"], bb["maxy"])).alias("cell"),
    )
    cand = cand.join(small_side(city_cells), "cell", "left_semi")
    cand = hexgrid.with_centre(cand, "cell", "_cx", "_cy")
    clip = F.pandas_udf(_clip_batch, "double").asNondeterministic()
    cand = cand.withColumn("_piece", clip(F.col("_mparts"), F.col("_cx"), F.col("_cy"),
                                          F.lit(hexgrid.edge_length(hexgrid.BASE_RESOLUTION))))
    cand = cand.where(F.col("_piece") > 0)
    weight = F.when(F.col("_tarea") > 0, F.least(F.col("_piece") / F.col("_tarea"), F.lit(1.0))).otherwise(F.lit(0.0))
    return cand.select("cell", "cod_indec", weight.alias("weight"))


def areal_interpolation(weights: DataFrame, by_sex: DataFrame) -> DataFrame:
    """Residents per (cell, band): weighted sums as decimals, rounded half to even once per cell."""
    j = weights.join(by_sex, weights["cod_indec"] == by_sex["id_geo"], "inner")
    wt = F.col("weight").cast(AREA_WEIGHT)
    agg = j.groupBy("cell", "tramo_edad").agg(
        F.sum(F.col("total").cast("decimal(18,0)") * wt).alias("_t"),
        F.sum(F.col("hombres").cast("decimal(18,0)") * wt).alias("_h"),
    )
    total = F.bround(F.col("_t"), 0).cast("long")
    men = F.bround(F.col("_h"), 0).cast("long")
    return agg.select(
        "cell", "tramo_edad",
        men.alias("hombres_residentes"),
        F.greatest(total - men, F.lit(0).cast("long")).alias("mujeres_residentes"),
        total.alias("total_residentes"),
    )


REACH_COLUMNS = [
    "hombres_residentes", "mujeres_residentes", "total_residentes",
    "hombres_circulante", "mujeres_circulante", "otros_circulante", "total_circulante",
    "hombres_total_reach", "mujeres_total_reach", "total_reach",
]


def integrate_population(residents: DataFrame, riders: DataFrame) -> DataFrame:
    """Full outer join on (cell, band), zero-filled, with the three reach sums."""
    j = residents.join(riders, ["cell", "tramo_edad"], "full")
    for c in ["hombres_residentes", "mujeres_residentes", "total_residentes", "hombres_circulante",
              "mujeres_circulante", "otros_circulante", "total_circulante"]:
        j = j.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    j = j.withColumn("hombres_total_reach", F.col("hombres_residentes") + F.col("hombres_circulante"))
    j = j.withColumn("mujeres_total_reach", F.col("mujeres_residentes") + F.col("mujeres_circulante"))
    j = j.withColumn("total_reach", F.col("total_residentes") + F.col("total_circulante"))
    return j.select("cell", "tramo_edad", *REACH_COLUMNS)


# ---------------------------------------------------------------- rings and wide layout
def kring_reach(cube: DataFrame, k: int = 1) -> DataFrame:
    """Sum every metric over each data cell and its neighbours within ``k`` steps, per band.

    Computed on the long cube: each row is sent to the centres around it, then
    summed per (centre, band). Centres are only cells holding data in any band.
    """
    ax = hexgrid.with_axial(cube, "cell")
    ring = hexgrid.disk_from_axial(F.col("_ax_res"), F.col("_ax_q"), F.col("_ax_r"), k)
    spread = ax.select(F.explode(ring).alias("centre"), "tramo_edad", *REACH_COLUMNS)
    centres = cube.select(F.col("cell").alias("centre")).distinct()
    spread = spread.join(centres, "centre", "left_semi")
    return spread.groupBy(F.col("centre").alias("cell"), "tramo_edad").agg(
        *[F.sum(c).alias(c) for c in REACH_COLUMNS]
    )


PIVOT_METRICS = [
    "hombres_residentes", "mujeres_residentes", "hombres_circulante", "mujeres_circulante",
    "hombres_total_reach", "mujeres_total_reach", "total_reach",
]


def band_suffix(band: str) -> str:
    return band.replace(" ", "_")


def pivot_population(ring: DataFrame, suffix: str = "_1ring") -> DataFrame:
    """One row per cell: 10 totals plus 7 metrics per band of the fixed band list."""
    totals = [F.sum(c).alias(f"{c}{suffix}") for c in REACH_COLUMNS]
    per_band = []
    for b in CUBE_BANDS:
        for m in PIVOT_METRICS:
            per_band.append(
                F.coalesce(F.sum(F.when(F.col("tramo_edad") == b, F.col(m))), F.lit(0)).cast("long").alias(
                    f"{m}_age_{band_suffix(b)}{suffix}"
                )
            )
    return ring.groupBy("cell").agg(*totals, *per_band)

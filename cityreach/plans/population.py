"""Population jobs: riders and residents per hexagon cell and age band, and the reach cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.functions import hexgrid
from cityreach.operators import layers, population
from cityreach.plans.ads import neighbourhood_index
from cityreach.sources.tables import read_table, write_parquet

PARENT_RESOLUTION = 7


def age_band(spark: SparkSession, root: str) -> DataFrame:
    legs = read_table(spark, root, "trip_legs")
    return legs.groupBy("grupo_edad").agg(F.count(F.lit(1)).alias("n")).select(
        "grupo_edad", population.age_band(F.col("grupo_edad")).alias("tramo_edad"), "n"
    )


def locate_trips(spark: SparkSession, root: str) -> DataFrame:
    return population.locate_trips(read_table(spark, root, "trip_legs"))


def stack_trip_ends(spark: SparkSession, root: str) -> DataFrame:
    ends = population.stack_trip_ends(read_table(spark, root, "trip_legs"))
    return ends.select("leg_id", "end", "id_tarjeta", "factor_expansion_viaje", "genero", "tramo_edad", "lat", "long",
                       "departamento")


def floating_population(spark: SparkSession, root: str) -> DataFrame:
    return population.floating_population(read_table(spark, root, "trip_legs"))


def parent_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = population.locate_trips(read_table(spark, root, "trip_legs")).select(
        F.col("origen_cell").alias("cell")
    ).where(F.col("cell").isNotNull()).distinct()
    return hexgrid.with_parent(cells, "cell", "parent", hexgrid.BASE_RESOLUTION, PARENT_RESOLUTION)


def census_by_age(spark: SparkSession, root: str) -> DataFrame:
    return population.census_by_age(read_table(spark, root, "census_counts"))


def split_by_sex(spark: SparkSession, root: str) -> DataFrame:
    by_age = population.census_by_age(read_table(spark, root, "census_counts"))
    return population.split_by_sex(by_age).select("id_geo", "tramo_edad", "total", "hombres", "mujeres", "sum_ok")


def city_cells(spark: SparkSession, root: str) -> DataFrame:
    nb = read_table(spark, root, "neighbourhoods")
    nb4326 = layers.reproject_to_4326(layers.decoded(nb))
    return population.polyfill(nb4326, neighbourhood_index(nb))


def polyfill(spark: SparkSession, root: str) -> DataFrame:
    return city_cells(spark, root)


def cell_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Hexagon polygons of the city cells, in degrees, as WKB."""
    cells = hexgrid.with_centre(city_cells(spark, root), "cell", "_cx", "_cy")
    ring = hexgrid.boundary_from_centre(F.col("_cx"), F.col("_cy"))
    parts = geo.parts_to_degrees(F.array(F.array(ring)))
    return cells.select("cell", geo.to_wkb(F.struct(F.lit("Polygon").alias("kind"), parts.alias("parts"))).alias("geometry"))


def city_tracts(spark: SparkSession, root: str) -> DataFrame:
    """City tracts, repaired, in degrees; self-intersecting and null polygons are left out."""
    tr = read_table(spark, root, "tracts").where(F.col("cpr") == layers.CITY_PROVINCE_CPR)
    return layers.reproject_to_4326(layers.repaired(tr)).where(F.col("status") == "ok")


def overlay(spark: SparkSession, root: str) -> DataFrame:
    return population.overlay_cells(city_tracts(spark, root), city_cells(spark, root))


def overlay_cells(spark: SparkSession, root: str) -> DataFrame:
    return overlay(spark, root)


def residents(spark: SparkSession, root: str) -> DataFrame:
    by_sex = population.split_by_sex(population.census_by_age(read_table(spark, root, "census_counts")))
    return population.areal_interpolation(overlay(spark, root), by_sex)


def areal_interpolation(spark: SparkSession, root: str) -> DataFrame:
    return residents(spark, root)


def reach_cube(spark: SparkSession, root: str) -> DataFrame:
    riders = population.floating_population(read_table(spark, root, "trip_legs"))
    return population.integrate_population(residents(spark, root), riders)


def run_reach_cube(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the reach cube and return tracts whose sex split fails the sum check."""
    out = out_dir.rstrip("/")
    write_parquet(reach_cube(spark, root), f"{out}/reach_cube")
    checks = split_by_sex(spark, root).where(~F.col("sum_ok"))
    write_parquet(checks, f"{out}/sex_split_failures")
    return spark.read.parquet(f"{out}/sex_split_failures")


def census_tract_population(spark: SparkSession, root: str) -> DataFrame:
    tracts = read_table(spark, root, "tracts")
    census = read_table(spark, root, "census_counts").where(F.col("codigo_variable") == "POB_TOT_P")
    j = tracts.join(census, tracts["cod_indec"] == census["id_geo"], "inner")
    return j.select(tracts["cod_indec"], tracts["dpto"], census["conteo"], tracts["geometry"])

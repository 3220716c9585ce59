"""Polygon layer jobs: preparation, repair, reprojection, simplification and GeoJSON exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.operators import layers
from cityreach.sources.tables import read_table, write_parquet, write_text

LAYER_TABLES = {"barrio": "neighbourhoods", "comuna": "boroughs", "zoning": "zoning", "tract": "tracts"}


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Every usable polygon of the four layers, with status and decoded geometry in degrees."""
    return layers.prepare_layers({k: read_table(spark, root, t) for k, t in LAYER_TABLES.items()})


def prepare_layers(spark: SparkSession, root: str) -> DataFrame:
    df = prepared(spark, root).where(F.col("status") == "ok")
    return df.select("layer", "area_id", "code", "label", "n_vertices", "area_m2")


def run_prepare_layers(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write each layer as WKB in degrees, and self-intersecting polygons to a quarantine table.

    Layers are written one by one, so a layer that fails leaves the others written.
    """
    out = out_dir.rstrip("/")
    report = {}
    for kind, table in LAYER_TABLES.items():
        try:
            df = layers.prepare_layer(read_table(spark, root, table), kind)
            df = df.withColumn("geometry", geo.to_wkb(F.col("geom"))).drop("geom")
            write_parquet(df.where(F.col("status") == "ok").drop("status"), f"{out}/layer_{kind}")
            write_parquet(df.where(F.col("status") != "ok"), f"{out}/layer_{kind}_quarantine")
            report[kind] = "ok"
        except Exception as exc:  # one broken layer must not stop the others
            report[kind] = f"failed: {exc.__class__.__name__}"
    return report


def reproject_layer(spark: SparkSession, root: str) -> DataFrame:
    return layers.reproject_layer(read_table(spark, root, "zoning")).select("zone_id", "distrito", "srid", "geometry")


def clean_geometries(spark: SparkSession, root: str) -> DataFrame:
    return layers.clean_geometries(read_table(spark, root, "tracts"))


def run_clean_geometries(spark: SparkSession, root: str, out_dir: str) -> None:
    out = out_dir.rstrip("/")
    df = clean_geometries(spark, root)
    write_parquet(df.where(F.col("status") == "ok"), f"{out}/tracts_clean")
    write_parquet(df.where(F.col("status") != "ok"), f"{out}/tracts_quarantine")


def simplify_layer(spark: SparkSession, root: str, tolerance: float = 0.0001) -> DataFrame:
    nb = layers.simplify_layer(read_table(spark, root, "neighbourhoods"), "barrio", "barrio_id", tolerance)
    co = layers.simplify_layer(read_table(spark, root, "boroughs"), "comuna", "comuna_id", tolerance)
    return nb.unionByName(co)


def simplify_zoning(spark: SparkSession, root: str) -> DataFrame:
    return layers.simplify_zoning(read_table(spark, root, "zoning"))


def borough_features(spark: SparkSession, root: str) -> DataFrame:
    df = layers.reproject_to_4326(layers.decoded(read_table(spark, root, "boroughs")))
    return layers.geojson_features(df, ["comuna_id", "comuna_desc"])


def geojson_compare(original: DataFrame, features: DataFrame) -> DataFrame:
    """Read-back boroughs compared coordinate by coordinate with the decoded originals."""
    back = layers.read_geojson_features(features, "comuna_id bigint, comuna_desc string").select(
        "properties.comuna_id", "properties.comuna_desc", F.col("geom").alias("geom_back")
    )
    orig = original.select("comuna_id", F.col("geom.parts").alias("parts_in"))
    j = back.join(orig, "comuna_id", "left")
    n_vert = F.aggregate(F.flatten(F.col("geom_back.parts")), F.lit(0), lambda acc, r: acc + (F.size(r) / 2).cast("int"))
    return j.select(
        "comuna_id", "comuna_desc", n_vert.alias("n_vertices"),
        F.coalesce(F.col("geom_back.parts") == F.col("parts_in"), F.lit(False)).alias("same"),
    )


def geojson_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Boroughs written as GeoJSON lines into the shared checkpoint folder, read back and compared."""
    from cityreach.session import scratch_path

    path = write_text(borough_features(spark, root), scratch_path(spark, "boroughs-geojson"))
    orig = layers.reproject_to_4326(layers.decoded(read_table(spark, root, "boroughs")))
    return geojson_compare(orig, spark.read.text(path))


def run_geojson_roundtrip(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    path = write_text(borough_features(spark, root), f"{out_dir.rstrip('/')}/boroughs_geojson")
    orig = layers.reproject_to_4326(layers.decoded(read_table(spark, root, "boroughs")))
    return geojson_compare(orig, spark.read.text(path))

"""Polygon layers: decode, repair, reproject, simplify and describe.

Layers are small fixed tables (neighbourhoods, boroughs, zoning, tracts). They
are decoded once from WKB in Arrow batches; every later step is a column
expression on the geometry struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.functions.text import title_case

# Zoning district families and their descriptions (distrito_simply -> distrito_desc).
ZONING_DESCRIPTIONS: list[tuple[str, str]] = [
    ("E4", "EQUIPAMIENTO ESPECIAL"),
    ("UP", "URBANIZACIÓN PARQUE"),
    ("R2a", "RESIDENCIAL GENERAL DE DENSIDAD ALTA"),
    ("ARE", "ÁREA DE RESERVA ECOLÓGICA"),
    ("R1b", "RESIDENCIAL EXCLUSIVO DE DENSIDAD MEDIA BAJA"),
    ("RU", "RENOVACIÓN URBANA"),
    ("R1a", "RESIDENCIAL EXCLUSIVO DE DENSIDAD MEDIA"),
    ("R2b", "RESIDENCIAL GENERAL DE DENSIDAD MEDIA BAJA"),
    ("C3", "CENTRO LOCAL"),
    ("E3", "EQUIPAMIENTO LOCAL"),
    ("NE", "NORMAS ESPECIALES"),
    ("U", "URBANIZACIÓN DETERMINADA"),
    ("C2", "CENTROS PRINCIPALES"),
    ("UP/APH", "URBANIZACIÓN PARQUE / ÁREA DE PROTECCIÓN HISTÓRICA"),
    ("APH", "ÁREA DE PROTECCIÓN HISTÓRICA"),
    ("E2", "EQUIPAMIENTO GENERAL"),
    ("E1", "EQUIPAMIENTO MAYORISTA"),
    ("P", "DISTRITO PORTUARIO"),
    ("UF", "URBANIZACIÓN FUTURA"),
    ("I1", "INDUSTRIAL EXCLUSIVO"),
    ("I2", "INDUSTRIAL COMPATIBLE CON EL USO RESIDENCIAL EN FORMA RESTRINGIDA"),
    ("RUA/E4", "RENOVACIÓN URBANA LINDERA A AUTOPISTAS / EQUIPAMIENTO ESPECIAL"),
    ("RUA", "RENOVACIÓN URBANA LINDERA A AUTOPISTAS"),
    ("C1", "ÁREA CENTRAL"),
]

CITY_PROVINCE_CPR = "02"


def decoded(layer: DataFrame) -> DataFrame:
    """Layer with its WKB ``geometry`` replaced by a geometry struct ``geom``."""
    return layer.withColumn("geom", geo.from_wkb(F.col("geometry")))


def reproject_to_4326(layer: DataFrame) -> DataFrame:
    """Decoded layer with ``geom`` in degrees; the srid column says where it came from."""
    srid = F.col("srid") if "srid" in layer.columns else F.lit(4326)
    return layer.withColumn("geom", geo.geometry_to_4326(F.col("geom"), srid))


def reproject_layer(layer: DataFrame) -> DataFrame:
    """WKB layer converted from web-mercator to degrees, WKB out, srid 4326."""
    df = reproject_to_4326(decoded(layer))
    return df.withColumn("geometry", geo.to_wkb(F.col("geom"))).withColumn("srid", F.lit(4326)).drop("geom")


def simplify_zoning_code(distrito):
    """First white-space token of the trimmed code; 'U' when any token has U then a digit."""
    first = F.regexp_extract(distrito, r"(\S+)", 1)
    has_u = distrito.rlike(r"U[0-9]")
    return F.when(distrito.isNull(), F.lit(None)).when(has_u, F.lit("U")).otherwise(
        F.when(first == "", F.lit(None)).otherwise(first)
    )


def zoning_descriptions(spark) -> DataFrame:
    return spark.createDataFrame(ZONING_DESCRIPTIONS, "distrito_simply string, distrito_desc string")


def simplify_zoning(zoning: DataFrame) -> DataFrame:
    """Zoning rows with their district family and its description."""
    spark = zoning.sparkSession
    df = zoning.select("zone_id", "distrito", simplify_zoning_code(F.col("distrito")).alias("distrito_simply"))
    return df.join(F.broadcast(zoning_descriptions(spark)), "distrito_simply", "left").select(
        "zone_id", "distrito", "distrito_simply", "distrito_desc"
    )


def repaired(layer: DataFrame) -> DataFrame:
    """Decoded layer in its own CRS with repaired rings plus status, area and vertex count.

    Adds ``status`` ('null', 'invalid', 'ok'), ``n_vertices`` and ``geom`` (repaired).
    Area is measured after projection to web-mercator, as ``area_m2``.
    """
    df = decoded(layer)
    rep = geo.repair(F.col("geom"))
    df = df.withColumn("_rep", rep)
    df = df.withColumn(
        "geom", F.when(F.col("geom").isNotNull(), F.struct(F.col("geom.kind").alias("kind"), F.col("_rep.parts").alias("parts")))
    )
    return df.withColumn("status", F.col("_rep.status")).withColumn("n_vertices", F.col("_rep.n_vertices")).drop("_rep")


def with_area_m2(layer: DataFrame) -> DataFrame:
    """Adds area_m2 of ``geom`` (degrees) measured in web-mercator, holes subtracted."""
    merc = F.struct(F.col("geom.kind").alias("kind"), geo.parts_to_mercator(F.col("geom.parts")).alias("parts"))
    return layer.withColumn("area_m2", F.when(F.col("geom").isNotNull(), geo.repair(merc)["area"]))


def clean_geometries(tracts: DataFrame) -> DataFrame:
    """Tract rows with repaired WKB and a status; 'null' rows carry no geometry."""
    df = repaired(tracts)
    return df.select(
        "cod_indec",
        "status",
        F.when(F.col("status") != "null", geo.to_wkb(F.col("geom"))).alias("geometry"),
    )


def _layer_rows(df: DataFrame, layer: str, area_id, code, label) -> DataFrame:
    return df.select(
        F.lit(layer).alias("layer"),
        area_id.cast("long").alias("area_id"),
        code.alias("code"),
        label.alias("label"),
        F.col("n_vertices"),
        F.col("area_m2"),
        F.col("status"),
        F.col("geom"),
    )


def prepare_layer(layer: DataFrame, kind: str) -> DataFrame:
    """One usable polygon layer in degrees with layer, area_id, code, label, n_vertices, area_m2.

    Rows with null geometry are dropped; self-intersecting polygons keep status
    'invalid' so callers can set them aside; tracts outside the city province are dropped.
    """
    if kind == "tract":
        layer = layer.where(F.col("cpr") == CITY_PROVINCE_CPR)
    df = repaired(layer)
    df = reproject_to_4326(df)
    df = df.where(F.col("status") != "null")
    df = with_area_m2(df)
    if kind == "barrio":
        return _layer_rows(df, "barrio", F.col("barrio_id"), F.lit(None).cast("string"), title_case(F.trim(F.col("barrio_desc"))))
    if kind == "comuna":
        return _layer_rows(df, "comuna", F.col("comuna_id"), F.lit(None).cast("string"), title_case(F.trim(F.col("comuna_desc"))))
    if kind == "zoning":
        return _layer_rows(df, "zoning", F.col("zone_id"), F.trim(F.col("distrito")), F.lit(None).cast("string"))
    if kind == "tract":
        return _layer_rows(df, "tract", F.lit(None), F.col("cod_indec"), F.lit(None).cast("string"))
    raise ValueError(f"unknown layer kind {kind}")


def prepare_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """All usable polygons of the given layers (keys barrio, comuna, zoning, tract)."""
    out = None
    for kind, df in layers.items():
        part = prepare_layer(df, kind)
        out = part if out is None else out.unionByName(part)
    return out


def simplify_layer(layer: DataFrame, kind: str, id_col: str, tolerance: float = 0.0001) -> DataFrame:
    """Display simplification at ``tolerance`` degrees, keeping every polygon valid."""
    df = reproject_to_4326(decoded(layer)).where(F.col("geom").isNotNull())
    df = df.withColumn("_s", geo.simplify(F.col("geom.parts"), tolerance))
    return df.select(
        F.lit(kind).alias("layer"),
        F.col(id_col).cast("long").alias("id"),
        F.col("_s.n_in").alias("n_in"),
        F.col("_s.n_out").alias("n_out"),
        geo.to_wkb(F.struct(F.col("geom.kind").alias("kind"), F.col("_s.parts").alias("parts"))).alias("geometry"),
    )


# ---------------------------------------------------------------- GeoJSON
def _ring_pairs(ring):
    return F.transform(F.sequence(F.lit(0), (F.size(ring) / 2 - 1).cast("int")),
                       lambda i: F.array(ring[i * 2], ring[i * 2 + 1]))


def geojson_geometry(geom):
    """GeoJSON geometry struct (type, coordinates as JSON text) of a geometry struct in degrees."""
    polys = F.transform(geom["parts"], lambda rings: F.transform(rings, _ring_pairs))
    coords = F.when(geom["kind"] == "MultiPolygon", F.to_json(polys)).otherwise(F.to_json(F.get(polys, 0)))
    return F.when(geom.isNotNull(), F.struct(geom["kind"].alias("type"), coords.alias("coordinates")))


def geojson_features(layer: DataFrame, properties: list[str]) -> DataFrame:
    """One GeoJSON Feature per line (column ``value``) of a decoded layer in degrees."""
    g = geojson_geometry(F.col("geom"))
    geometry = F.when(g.isNull(), F.lit("null")).otherwise(
        F.format_string('{"type":"%s","coordinates":%s}', g["type"], g["coordinates"])
    )
    return layer.select(
        F.format_string('{"type":"Feature","properties":%s,"geometry":%s}',
                        F.to_json(F.struct(*properties)), geometry).alias("value")
    )


def read_geojson_features(lines: DataFrame, property_schema: str) -> DataFrame:
    """Features of line-delimited GeoJSON text (column ``value``): properties plus a geometry struct."""
    props = F.from_json(F.get_json_object("value", "$.properties"), property_schema)
    gtype = F.get_json_object("value", "$.geometry.type")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    parts = F.when(gtype == "MultiPolygon", multi).otherwise(F.array(poly))
    flat = F.transform(parts, lambda rings: F.transform(rings, lambda ring: F.flatten(ring)))
    geom = F.when(gtype.isNotNull(), F.struct(gtype.alias("kind"), flat.alias("parts")))
    return lines.select(props.alias("properties"), geom.alias("geom"))

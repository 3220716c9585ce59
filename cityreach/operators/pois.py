"""Points of interest: features to POIs, distillation, categories and the study area."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.functions import geomkernels as gk
from cityreach.operators import spatial_join
from cityreach.operators.ranking import positions_within
from cityreach.session import reliable_checkpoint, ship_kernels

# Map keys whose values make a feature a point of interest.
POI_KEYS = ["amenity", "leisure", "tourism", "shop", "office", "craft", "industrial", "clothes"]
# Sub-tags dropped as street furniture rather than places.
DEFAULT_BLOCKLIST = ["bench", "waste_basket", "toilets", "vending_machine", "picnic_table", "information"]
STUDY_AREA_BUFFER_M = 100.0

# Macro categories and their tags, in declaration order (the order decides substring matches).
CATEGORY_RULES: dict[str, list[str]] = {
    "gastronomy": [
        "restaurant", "cafe", "fast_food", "ice_cream", "food_court", "canteen", "biergarten", "tea",
    ],
    "tourism_and_entertainment": [
        "hotel", "hostel", "guest_house", "motel", "travel_agent", "bar", "pub", "nightclub", "cinema", "theatre",
        "casino", "arts_centre", "gambling", "stripclub", "events_venue", "gallery", "viewpoint", "zoo",
        "theme_park", "video_games",
    ],
    "fashion_and_clothes": [
        "clothes", "shoes", "jewelry", "fashion", "gift", "bag", "watches", "leather", "tailor", "second_hand",
        "fabric", "baby_goods", "women", "toys", "sports", "mall",
    ],
    "health_and_beauty": [
        "pharmacy", "hairdresser", "clinic", "dentist", "doctors", "hospital", "beauty", "optician", "cosmetics",
        "massage", "tattoo", "spa", "physiotherapist",
    ],
    "daily_supply_services": [
        "supermarket", "convenience", "bakery", "butcher", "greengrocer", "kiosk", "laundry", "dry_cleaning", "pet",
        "veterinary", "beverages", "seafood", "deli", "health_food", "lottery", "florist", "photo", "cheese",
        "pasta", "confectionery", "general",
    ],
    "education_and_culture": [
        "school", "college", "university", "kindergarten", "library", "museum", "books", "stationery",
        "music_school", "language_school", "tuition", "art_school", "place_of_worship", "artwork", "memorial",
        "monument", "musical_instrument", "ticket",
    ],
    "finance_and_corporate": [
        "bank", "estate_agent", "insurance", "lawyer", "company", "office", "coworking", "travel_agency",
        "post_office", "employment_agency", "architect", "notary", "money_lender", "government", "trade",
        "payment_centre", "diplomatic",
    ],
    "automotive_and_transport": [
        "car_repair", "car", "fuel", "parking", "car_parts", "motorcycle", "bicycle", "bicycle_rental",
        "bicycle_repair", "taxi", "car_wash", "charging_station", "boat", "tyres",
    ],
    "home_and_construction": [
        "hardware", "furniture", "paint", "electronics", "mobile_phone", "locksmith", "glaziery", "doityourself",
        "interior_decoration", "garden_centre", "carpet", "curtain", "flooring", "kitchen", "lighting", "bed",
        "computer", "hifi", "appliance", "houseware",
    ],
    "sports_and_outdoor": [
        "park", "fitness_centre", "sports_centre", "playground", "stadium", "pitch", "swimming_pool", "dance",
        "yoga", "dog_park", "gym", "picnic_site",
    ],
}
OTHER_CATEGORY = "Otros"
# Clustering parameter set per category: 1 for these, 2 for PARAM_TWO, 0 for Otros.
PARAM_ONE = ["education_and_culture", "health_and_beauty", "sports_and_outdoor", "finance_and_corporate",
             "home_and_construction", "automotive_and_transport"]
PARAM_TWO = ["daily_supply_services", "gastronomy", "fashion_and_clothes", "tourism_and_entertainment"]
# (eps, min_samples) of each parameter set.
DBSCAN_PARAMS = {0: (200.0, 30), 1: (400.0, 20), 2: (500.0, 40)}


def rule_list() -> list[tuple[str, str]]:
    """(tag, category) in declaration order; a tag listed twice keeps its first place."""
    out: list[tuple[str, str]] = []
    owner: dict[str, str] = {}
    for cat, tags in CATEGORY_RULES.items():
        for t in tags:
            owner[t] = cat
    seen: set[str] = set()
    for cat, tags in CATEGORY_RULES.items():
        for t in tags:
            if t not in seen:
                seen.add(t)
                out.append((t, owner[t]))
    return out


def macro_category(sub_tag: Column) -> Column:
    """Exact tag, else the first rule tag contained in the sub-tag, else Otros; pure expression."""
    rules = rule_list()
    exact = F.create_map(*[x for t, c in rules for x in (F.lit(t), F.lit(c))])
    ordered = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in rules])
    first_contained = F.get(F.filter(ordered, lambda r: F.instr(sub_tag, r["t"]) > 0), 0)["c"]
    return F.when(sub_tag.isNull(), F.lit(OTHER_CATEGORY)).otherwise(
        F.coalesce(F.try_element_at(exact, sub_tag), first_contained, F.lit(OTHER_CATEGORY))
    )


def param_type(category: Column) -> Column:
    return F.when(category.isin(PARAM_ONE), F.lit(1)).when(category.isin(PARAM_TWO), F.lit(2)).otherwise(F.lit(0))


def dbscan_eps(ptype: Column) -> Column:
    return F.when(ptype == 1, F.lit(DBSCAN_PARAMS[1][0])).when(ptype == 2, F.lit(DBSCAN_PARAMS[2][0])).otherwise(
        F.lit(DBSCAN_PARAMS[0][0])
    )


def dbscan_min_samples(ptype: Column) -> Column:
    return F.when(ptype == 1, F.lit(DBSCAN_PARAMS[1][1])).when(ptype == 2, F.lit(DBSCAN_PARAMS[2][1])).otherwise(
        F.lit(DBSCAN_PARAMS[0][1])
    )


# ---------------------------------------------------------------- features
def feature_centroids(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct (element_type, osm_id): type, web-mercator centroid (x, y) and degrees.

    The centroid is computed on every row and repeats are dropped afterwards, so
    the de-duplicating shuffle moves narrow rows instead of geometries.
    """
    ship_kernels()
    cols = ["element_type", "osm_id"] + (keep or [])
    df = features.select(*cols, geo.wkb_mercator_centroid(F.col("geometry")).alias("_c"))
    df = (
        df.withColumn("tipo_geom_original", F.col("_c.kind"))
        .withColumn("x", F.col("_c.x"))
        .withColumn("y", F.col("_c.y"))
        .withColumn("lat", F.col("_c.lat"))
        .withColumn("long", F.col("_c.lon"))
        .drop("_c")
    )
    return df.dropDuplicates(["element_type", "osm_id"])


def _partial_hull(it):
    for pdf in it:
        if len(pdf):
            h = gk.convex_hull(pdf[["x", "y"]].to_numpy())
            yield pd.DataFrame({"x": h[:, 0], "y": h[:, 1]})


# Sides of the polygonal disc that grows the hull: the disc lies within 2 mm of a round
# 100 m buffer, so containment matches a round buffer everywhere but at that margin.
BUFFER_SIDES = 512


def _final_area(distance: float):
    def run(it):
        frames = [pdf for pdf in it if len(pdf)]
        if not frames:
            return
        pts = pd.concat(frames)[["x", "y"]].to_numpy()
        ring = gk.buffered_hull(pts, distance, BUFFER_SIDES)
        closed = np.vstack([ring, ring[:1]])
        a = gk.signed_area(ring)
        per = float(np.sum(np.hypot(*(np.diff(closed, axis=0).T))))
        yield pd.DataFrame({"ring": [closed.reshape(-1).tolist()], "area_m2": [abs(a)], "perimeter_m": [per]})

    return run


def buffered_convex_hull(points_xy: DataFrame, distance: float = STUDY_AREA_BUFFER_M) -> DataFrame:
    """One row: convex hull of mercator points (x, y) grown by ``distance``.

    Each partition reduces its points to their hull; only those hull vertices
    (a few per partition) meet in one task for the final hull and buffer.
    """
    ship_kernels()
    partial = points_xy.select("x", "y").mapInPandas(_partial_hull, "x double, y double")
    schema = "ring array<double>, area_m2 double, perimeter_m double"
    return partial.repartition(1).mapInPandas(_final_area(distance), schema)


def area_layer(area: DataFrame) -> DataFrame:
    """Study-area row as a decoded one-polygon layer in degrees (column ``geom``)."""
    parts = geo.parts_to_degrees(F.array(F.array(F.col("ring"))))
    return area.select(F.lit(1).alias("area_id"), F.struct(F.lit("Polygon").alias("kind"), parts.alias("parts")).alias("geom"))


def extract_pois(features: DataFrame, neighbourhoods_4326: DataFrame, nb_index: DataFrame,
                 poi_keys: list[str] | None = None) -> DataFrame:
    """One row per feature and POI key inside the study area, at the feature's centroid.

    The study area is the convex hull of the centroids lying inside a
    neighbourhood, grown by 100 m; ``poi_keys`` restricts the keys extracted.
    Centroids are computed once and checkpointed, since both the study area and
    the final filter read them.
    """
    keys = F.array(*[F.lit(k) for k in (POI_KEYS if poi_keys is None else poi_keys)])
    narrow = features.select(
        "element_type", "osm_id", "geometry",
        F.col("tags")["name"].alias("nombre_osm"),
        F.map_entries(F.map_filter("tags", lambda k, v: F.array_contains(keys, k))).alias("_kv"),
    )
    cents = reliable_checkpoint(feature_centroids(narrow, ["nombre_osm", "_kv"]))
    inside = spatial_join.any_within(cents.select("x", "y", "lat", "long"), nb_index, "_in").where("_in")
    area = buffered_convex_hull(inside)
    idx = spatial_join.layer_index(area_layer(area), "area_id", [])
    pois = cents.where(F.size("_kv") > 0).select(
        "element_type", "osm_id", "tipo_geom_original", "lat", "long", "x", "y", "nombre_osm",
        F.explode("_kv").alias("_e"),
    ).select("*", F.col("_e.key").alias("tag"), F.col("_e.value").alias("sub_tag")).drop("_e")
    kept = spatial_join.any_within(pois, idx, "_in").where("_in").drop("_in")
    return kept.select("element_type", "osm_id", "tag", "sub_tag", "nombre_osm", "tipo_geom_original", "lat", "long",
                       "x", "y")


def distill_pois(pois: DataFrame, blocklist: list[str] | None = None) -> DataFrame:
    block = DEFAULT_BLOCKLIST if blocklist is None else blocklist
    return pois.where(
        F.col("sub_tag").isNotNull() & ~F.col("sub_tag").isin(block) & F.col("nombre_osm").isNotNull()
        & F.col("tag").isNotNull()
    )


def subtag_counts(pois: DataFrame) -> DataFrame:
    return pois.groupBy("sub_tag").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "sub_tag")


def categorize(counts: DataFrame) -> DataFrame:
    cat = macro_category(F.col("sub_tag"))
    return counts.select("sub_tag", "n", cat.alias("macro_category")).withColumn(
        "param_type", param_type(F.col("macro_category"))
    )


def category_totals(categorized: DataFrame) -> DataFrame:
    return categorized.groupBy("macro_category").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "macro_category")


def category_codes(categorized_pois: DataFrame) -> DataFrame:
    """Dense 0-based codes of the categories present, in code-point order."""
    cats = categorized_pois.select("macro_category", F.lit(0).alias("_g")).distinct()
    return positions_within(cats, "_g", "macro_category", "code").select("macro_category", F.col("code").cast("int").alias("code"))


def wkt_points(pois: DataFrame) -> DataFrame:
    """POINT (long lat) text with shortest round-trip digits, and the values parsed back."""
    ok = F.col("lat").isNotNull() & F.col("long").isNotNull()
    wkt = F.when(ok, F.concat(F.lit("POINT ("), F.col("long").cast("string"), F.lit(" "), F.col("lat").cast("string"), F.lit(")")))
    df = pois.withColumn("wkt", wkt)
    m = r"^POINT \(([^ ]+) ([^ )]+)\)$"
    return df.withColumn("long2", F.regexp_extract("wkt", m, 1).try_cast("double")).withColumn(
        "lat2", F.regexp_extract("wkt", m, 2).try_cast("double")
    ).withColumn("long2", F.when(ok, F.col("long2"))).withColumn("lat2", F.when(ok, F.col("lat2")))


def refresh(cache: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """Keep every cached row; add fresh rows whose key the cache lacks."""
    return cache.unionByName(fresh.join(cache.select(*key), key, "left_anti").select(*cache.columns))


"""Centrality jobs: map features to POIs, categories, DBSCAN clusters, outlines and ad membership.

Every function takes (spark, root), where ``root`` is a folder of input Parquet
tables, and returns a lazy DataFrame. ``run_*`` functions write their outputs
whole, so a rerun after a stop gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.operators import dbscan as db
from cityreach.operators import hulls, layers, pois, spatial_join
from cityreach.plans.ads import locate_ads, neighbourhood_index
from cityreach.session import reliable_checkpoint, small_side
from cityreach.sources.tables import read_table, write_csv, write_parquet, write_text

POI_COLUMNS = ["element_type", "osm_id", "tag", "sub_tag", "nombre_osm", "tipo_geom_original", "lat", "long"]
DISTILLED_COLUMNS = ["element_type", "osm_id", "tag", "sub_tag", "nombre_osm", "lat", "long"]
POI_KEY = ["element_type", "osm_id", "tag"]
# Features fetched before this instant make up the POI cache of the incremental refresh.
CACHE_CUTOFF = "2024-02-01 00:00:00"
CACHED_KEYS = ["amenity", "shop", "leisure"]
GLOBAL_SCOPE = "global"


# ---------------------------------------------------------------- features to POIs
def centroids(spark: SparkSession, root: str) -> DataFrame:
    cents = pois.feature_centroids(read_table(spark, root, "osm_features"))
    return cents.select("element_type", "osm_id", "tipo_geom_original", "lat", "long")


def study_area(spark: SparkSession, root: str) -> DataFrame:
    """Convex hull of every neighbourhood vertex in web-mercator, grown by 100 m."""
    nb = layers.decoded(read_table(spark, root, "neighbourhoods")).where(F.col("geom").isNotNull())
    merc = layers.reproject_to_4326(nb).select(geo.parts_to_mercator(F.col("geom.parts")).alias("p"))
    ring = F.explode(F.flatten(F.col("p")))
    verts = merc.select(ring.alias("r")).select(
        F.explode(F.transform(F.sequence(F.lit(0), (F.size("r") / 2 - 1).cast("int")),
                              lambda i: F.struct(F.col("r")[i * 2].alias("x"), F.col("r")[i * 2 + 1].alias("y"))))
        .alias("v")
    ).select("v.x", "v.y")
    area = pois.buffered_convex_hull(verts)
    parts = geo.parts_to_degrees(F.array(F.array(F.col("ring"))))
    return area.select(
        "area_m2", "perimeter_m",
        geo.to_wkb(F.struct(F.lit("Polygon").alias("kind"), parts.alias("parts"))).alias("geometry"),
    )


def _nb_inputs(spark: SparkSession, root: str):
    nb = read_table(spark, root, "neighbourhoods")
    return layers.reproject_to_4326(layers.decoded(nb)), neighbourhood_index(nb)


def extract_from(spark: SparkSession, root: str, features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    nb4326, idx = _nb_inputs(spark, root)
    return pois.extract_pois(features, nb4326, idx, keys).select(*POI_COLUMNS, "x", "y")


def poi_table(spark: SparkSession, root: str) -> DataFrame:
    """POIs with web-mercator x, y kept for clustering."""
    return extract_from(spark, root, read_table(spark, root, "osm_features"))


def extract_pois(spark: SparkSession, root: str) -> DataFrame:
    return poi_table(spark, root).select(*POI_COLUMNS)


def refresh_pois(spark: SparkSession, root: str) -> DataFrame:
    """POI cache of early features refreshed with the keys it lacks, extracted from all features."""
    feats = read_table(spark, root, "osm_features")
    early = feats.where(F.col("fetched_at") < F.to_timestamp(F.lit(CACHE_CUTOFF)))
    cache = extract_from(spark, root, early, CACHED_KEYS).select(*POI_COLUMNS)
    missing = [k for k in pois.POI_KEYS if k not in CACHED_KEYS]
    fresh = extract_from(spark, root, feats, missing).select(*POI_COLUMNS)
    return pois.refresh(cache, fresh, POI_KEY)


def run_refresh_pois(spark: SparkSession, root: str, cache_path: str, out_dir: str) -> str:
    """Refresh a written POI cache: extract only keys it lacks and write a new snapshot."""
    cache = spark.read.parquet(cache_path)
    present = [r[0] for r in cache.select("tag").distinct().collect()]
    missing = [k for k in pois.POI_KEYS if k not in present]
    out = f"{out_dir.rstrip('/')}/pois_snapshot"
    if missing:
        fresh = extract_from(spark, root, read_table(spark, root, "osm_features"), missing).select(*POI_COLUMNS)
        write_parquet(pois.refresh(cache, fresh, POI_KEY), out)
    else:
        write_parquet(cache, out)
    return out


def distilled(spark: SparkSession, root: str) -> DataFrame:
    return pois.distill_pois(poi_table(spark, root))


def distill_pois(spark: SparkSession, root: str) -> DataFrame:
    return distilled(spark, root).select(*DISTILLED_COLUMNS)


def subtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return pois.subtag_counts(distilled(spark, root))


def categorize_pois(spark: SparkSession, root: str) -> DataFrame:
    return pois.categorize(pois.subtag_counts(distilled(spark, root)))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    return pois.category_totals(categorize_pois(spark, root))


def categorized(spark: SparkSession, root: str) -> DataFrame:
    """Distilled POIs with macro_category and param_type, as column expressions (no join)."""
    d = distilled(spark, root)
    return d.withColumn("macro_category", pois.macro_category(F.col("sub_tag"))).withColumn(
        "param_type", pois.param_type(F.col("macro_category"))
    )


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    return pois.category_codes(categorized(spark, root))


def run_poi_tables(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the POI table, the sub-tag counts and the category table."""
    out = out_dir.rstrip("/")
    write_parquet(extract_pois(spark, root), f"{out}/pois")
    counts = pois.subtag_counts(pois.distill_pois(spark.read.parquet(f"{out}/pois")))
    write_csv(counts, f"{out}/subtag_counts_csv")
    write_csv(pois.categorize(counts), f"{out}/categories_csv")


# ---------------------------------------------------------------- clustering
def _written_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categorised POIs, extracted once for all that a clustering job reads them for."""
    return reliable_checkpoint(categorized(spark, root))


def _global_points(cat: DataFrame) -> DataFrame:
    eps, minpts = pois.DBSCAN_PARAMS[0]
    return cat.select(*POI_KEY, "x", "y", F.lit(GLOBAL_SCOPE).alias("grp"), F.lit(eps).alias("eps"),
                      F.lit(minpts).alias("min_samples"))


def _group_points(cat: DataFrame) -> DataFrame:
    return cat.select(*POI_KEY, "x", "y", F.col("macro_category").alias("grp"),
                      pois.dbscan_eps(F.col("param_type")).alias("eps"),
                      pois.dbscan_min_samples(F.col("param_type")).alias("min_samples"))


def labelled_points(cat: DataFrame) -> DataFrame:
    """Global and per-category DBSCAN labels of every categorised POI in one pass of jobs.

    The global run is one more group, so both runs share every shuffle.
    """
    pts = _global_points(cat).unionByName(_group_points(cat))
    return db.dbscan(pts, POI_KEY, "grp")


def dbscan(spark: SparkSession, root: str) -> DataFrame:
    cat = _written_categories(spark, root)
    lab = db.dbscan(_global_points(cat), POI_KEY, "grp")
    return lab.select(*POI_KEY, "cluster", "is_core")


def dbscan_by_group(spark: SparkSession, root: str) -> DataFrame:
    cat = _written_categories(spark, root)
    lab = db.dbscan(_group_points(cat), POI_KEY, "grp")
    return lab.select(*POI_KEY, F.col("grp").alias("macro_category"), F.col("cluster").alias("cluster_tematico"),
                      "is_core")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    cat = _written_categories(spark, root)
    lab = db.dbscan(_global_points(cat), POI_KEY, "grp")
    return db.cluster_summary(lab)


def cluster_outlines(labelled: DataFrame) -> DataFrame:
    return hulls.cluster_hulls(labelled.withColumnRenamed("grp", "scope"))


def cluster_hulls(spark: SparkSession, root: str) -> DataFrame:
    return cluster_outlines(labelled_points(_written_categories(spark, root)))


def centrality_clusters(spark: SparkSession, root: str) -> DataFrame:
    cat = _written_categories(spark, root)
    return centrality_from_labels(cat, labelled_points(cat))


def centrality_from_labels(cat: DataFrame, lab: DataFrame) -> DataFrame:
    g = lab.where(F.col("grp") == GLOBAL_SCOPE).select(*POI_KEY, F.col("cluster").alias("cluster_global"))
    t = lab.where(F.col("grp") != GLOBAL_SCOPE).select(*POI_KEY, F.col("cluster").alias("cluster_tematico"))
    return cat.select(*POI_KEY, "sub_tag", "macro_category", "param_type").join(g, POI_KEY, "left").join(
        t, POI_KEY, "left"
    )


def outline_geojson(outlines: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per outline (properties scope, cluster, n_points)."""
    df = outlines.withColumn("geom", geo.from_wkb(F.col("geometry")))
    return layers.geojson_features(df, ["scope", "cluster", "n_points"])


def run_centrality(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write labels, outlines (WKB and GeoJSON), ad membership and the category table."""
    out = out_dir.rstrip("/")
    cat = _written_categories(spark, root)
    lab_path = write_parquet(labelled_points(cat), f"{out}/poi_labels")
    lab = spark.read.parquet(lab_path)
    write_parquet(centrality_from_labels(cat, lab), f"{out}/centrality_clusters")
    write_parquet(cluster_outlines(lab), f"{out}/cluster_outlines")
    outlines = spark.read.parquet(f"{out}/cluster_outlines")
    write_text(outline_geojson(outlines), f"{out}/cluster_outlines_geojson")
    write_parquet(assign_to_outlines(locate_ads(spark, root), outlines), f"{out}/ad_cluster_membership")
    write_csv(pois.categorize(pois.subtag_counts(cat)), f"{out}/categories_csv")
    return {"outlines": outlines.count()}


# ---------------------------------------------------------------- ads in outlines
def outline_index(outlines: DataFrame) -> DataFrame:
    """Bucket index of non-empty outlines; attributes scope and cluster."""
    df = outlines.where(~F.col("is_empty")).select(
        F.xxhash64("scope", "cluster").alias("outline_id"), "scope", "cluster",
        geo.from_wkb(F.col("geometry")).alias("geom"),
    )
    return spatial_join.layer_index(df, "outline_id", ["scope", "cluster"])


def assign_to_outlines(ads: DataFrame, outlines: DataFrame) -> DataFrame:
    """One row per located ad row and containing outline; ads in none, or without a point, keep nulls."""
    df = spatial_join.join_within(ads, outline_index(outlines), {"scope": "scope", "cluster": "cluster"},
                                  keep_null_points=True)
    return df.select("nro_anuncio", "lat", "long", "scope", "cluster")


def ads_and_outlines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return locate_ads(spark, root), cluster_hulls(spark, root)


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    return assign_to_outlines(*ads_and_outlines(spark, root))


def membership_by_ad(assigned: DataFrame) -> DataFrame:
    """Per ad number: lowest global cluster, sorted distinct thematic ids and categories, and their pairs."""
    m = assigned.where(F.col("nro_anuncio").isNotNull() & F.col("scope").isNotNull())
    is_global = F.col("scope") == GLOBAL_SCOPE
    return m.groupBy("nro_anuncio").agg(
        F.min(F.when(is_global, F.col("cluster"))).alias("cluster_global"),
        F.array_sort(F.collect_set(F.when(~is_global, F.col("cluster")))).alias("cluster_tematico"),
        F.array_sort(F.collect_set(F.when(~is_global, F.col("scope")))).alias("macro_category"),
        F.array_sort(F.collect_set(F.when(~is_global, F.struct(F.col("scope").alias("macro_category"),
                                                                  F.col("cluster").alias("cluster_tematico")))))
        .alias("thematic_clusters"),
    )


def with_membership(ads: DataFrame, outlines: DataFrame) -> DataFrame:
    return join_membership(ads, assign_to_outlines(ads, outlines))


def join_membership(ads: DataFrame, assigned: DataFrame) -> DataFrame:
    """Located ads with cluster_global, cluster_tematico[], macro_category[] (empty arrays if none)."""
    j = ads.join(small_side(membership_by_ad(assigned)), "nro_anuncio", "left")
    empty_l = F.array().cast("array<bigint>")
    empty_s = F.array().cast("array<string>")
    return (
        j.withColumn("cluster_tematico", F.coalesce(F.col("cluster_tematico"), empty_l))
        .withColumn("macro_category", F.coalesce(F.col("macro_category"), empty_s))
        .withColumn("thematic_clusters", F.coalesce(
            F.col("thematic_clusters"),
            F.array().cast("array<struct<macro_category:string,cluster_tematico:bigint>>")))
    )


def first_cluster(spark: SparkSession, root: str) -> DataFrame:
    df = with_membership(*ads_and_outlines(spark, root))
    return df.select("nro_anuncio", "lat", "long", "cluster_global")


def cluster_sets(spark: SparkSession, root: str) -> DataFrame:
    df = with_membership(*ads_and_outlines(spark, root))
    return df.select("nro_anuncio", "cluster_tematico", "macro_category", "thematic_clusters")


# Categories of the dashboard's example selection.
EXAMPLE_CATEGORIES = ["gastronomy", "fashion_and_clothes"]


def filter_any_category(spark: SparkSession, root: str, categories: list[str] | None = None) -> DataFrame:
    """Ads inside an outline of at least one selected category; an empty selection keeps every ad."""
    sel = EXAMPLE_CATEGORIES if categories is None else categories
    df = with_membership(*ads_and_outlines(spark, root))
    if sel:
        wanted = F.array(*[F.lit(c) for c in sel])
        df = df.where(F.arrays_overlap(F.col("macro_category"), wanted))
    return df.select("nro_anuncio", "tipo", "lat", "long", "macro_category", "cluster_tematico")


def wkt_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return pois.wkt_points(extract_pois(spark, root)).select(*POI_KEY, "wkt", "lat2", "long2")

"""Ad jobs: register to located ads, geocoding against the cache, audits and reports.

Every function here takes (spark, root), where ``root`` is a folder of input
Parquet tables, and returns a lazy DataFrame; ``run_*`` functions also write
their outputs and are safe to rerun after a stop (each output is overwritten
as a whole).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions import hexgrid
from cityreach.functions import text as tx
from cityreach.operators import ads, layers, spatial_join
from cityreach.sources.tables import read_table, write_csv, write_parquet, write_version

LOCATED_COLUMNS = [
    "nro_anuncio", "tipo", "clase", "caracteristica", "metros", "zona", "fecha_alta_anuncio", "ciudad", "pais",
    "calle_nombre_norm", "calle_altura", "full_address", "lat", "long", "needs_geocoding", "cell", "barrio",
    "comuna_id", "distrito_simply",
]


# ---------------------------------------------------------------- layer indexes
def neighbourhood_index(neighbourhoods: DataFrame) -> DataFrame:
    df = layers.reproject_to_4326(layers.decoded(neighbourhoods))
    return spatial_join.layer_index(df, "barrio_id", ["barrio_desc"])


def borough_index(boroughs: DataFrame) -> DataFrame:
    df = layers.reproject_to_4326(layers.decoded(boroughs))
    return spatial_join.layer_index(df, "comuna_id", [])


def zoning_index(zoning: DataFrame) -> DataFrame:
    df = layers.reproject_to_4326(layers.decoded(zoning))
    df = df.withColumn("distrito_simply", layers.simplify_zoning_code(F.col("distrito")))
    return spatial_join.layer_index(df, "zone_id", ["distrito_simply"])


def admin_index(neighbourhoods: DataFrame, boroughs: DataFrame, zoning: DataFrame) -> DataFrame:
    """One bucket index over the three administrative layers (attributes layer and label).

    Labels: the raw neighbourhood name, none for boroughs, the zoning district family.
    One index means one size check, one broadcast and one join for all three layers.
    """
    def part(layer: DataFrame, name: str, id_col: str, label) -> DataFrame:
        df = layers.reproject_to_4326(layers.decoded(layer))
        return df.select(F.col(id_col).cast("long").alias("pid"), F.lit(name).alias("layer"),
                         label.cast("string").alias("label"), "geom")

    stacked = (
        part(neighbourhoods, "barrio", "barrio_id", F.col("barrio_desc"))
        .unionByName(part(boroughs, "comuna", "comuna_id", F.lit(None)))
        .unionByName(part(zoning, "zoning", "zone_id", layers.simplify_zoning_code(F.col("distrito"))))
    )
    return spatial_join.layer_index(stacked, "pid", ["layer", "label"])


# ---------------------------------------------------------------- core flow
def cleaned_points(register: DataFrame) -> DataFrame:
    """Kept register rows, cleaned, with parsed coordinates, flag and address key.

    ``_raw_nro`` keeps the ad number text as stored.
    """
    df = ads.with_address(ads.kept_rows(register))
    lat = tx.parse_decimal_comma(F.col("lat"))
    lon = tx.parse_decimal_comma(F.col("long"))
    out = df.select(
        *ads.clean_columns(),
        "calle_nombre_norm",
        "full_address",
        "address_key",
        lat.alias("lat"),
        lon.alias("long"),
        F.col("nro_anuncio").alias("_raw_nro"),
    )
    return out.withColumn("needs_geocoding", ads.needs_geocoding(F.col("lat"), F.col("long")))


def locate(register: DataFrame, cache: DataFrame, neighbourhoods: DataFrame, boroughs: DataFrame,
           zoning: DataFrame) -> DataFrame:
    """Located ads: cleaned, geocoded from the cache, with cell and administrative areas."""
    pts = cleaned_points(register)
    pts = ads.backfill_coordinates(pts, cache)
    pts = hexgrid.with_cell(pts, "lat", "long", "cell")
    pts = spatial_join.locate_first_per_layer(pts, admin_index(neighbourhoods, boroughs, zoning), {
        "barrio": {"label": "_barrio_desc"},
        "comuna": {"_pid": "comuna_id"},
        "zoning": {"label": "distrito_simply"},
    })
    return pts.withColumn("barrio", tx.title_case(F.trim(F.col("_barrio_desc"))))


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "ad_register"),
        read_table(spark, root, "geocode_cache"),
        read_table(spark, root, "neighbourhoods"),
        read_table(spark, root, "boroughs"),
        read_table(spark, root, "zoning"),
    )


def located_with_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    return locate(*_inputs(spark, root))


def locate_ads(spark: SparkSession, root: str) -> DataFrame:
    """The located ads table."""
    return located_with_audit_columns(spark, root).select(*LOCATED_COLUMNS)


def run_locate_ads(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write located ads and the exclusion audit; return geocoding counts.

    Outputs are overwritten whole, so a rerun after a stop gives the same tables.
    """
    out = out_dir.rstrip("/")
    located = located_with_audit_columns(spark, root)
    write_parquet(located.select(*LOCATED_COLUMNS), f"{out}/located_ads")
    write_csv(ads.excluded_rows(read_table(spark, root, "ad_register")), f"{out}/excluded_ads_csv")
    stored = spark.read.parquet(f"{out}/located_ads")
    counts = stored.agg(
        F.count_if(F.col("needs_geocoding")).alias("rows_flagged"),
        F.count_if(F.col("needs_geocoding") & F.col("lat").isNull()).alias("cache_misses"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return counts.asDict()


# ---------------------------------------------------------------- single steps
def clean_ad_register(spark: SparkSession, root: str) -> DataFrame:
    return ads.clean_register(read_table(spark, root, "ad_register"))


def normalize_street(spark: SparkSession, root: str) -> DataFrame:
    return ads.street_table(read_table(spark, root, "ad_register"))


def compose_address(spark: SparkSession, root: str) -> DataFrame:
    return ads.compose_addresses(read_table(spark, root, "ad_register"))


def split_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return ads.split_exclusions(read_table(spark, root, "ad_register"))


def run_split_exclusions(spark: SparkSession, root: str, out_dir: str) -> None:
    reg = read_table(spark, root, "ad_register")
    write_parquet(ads.kept_rows(reg), f"{out_dir.rstrip('/')}/kept_ads")
    write_csv(ads.excluded_rows(reg), f"{out_dir.rstrip('/')}/excluded_ads_csv")


def flag_bad_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return ads.flag_bad_coordinates(read_table(spark, root, "ad_register"))


def backfill_coordinates(spark: SparkSession, root: str) -> DataFrame:
    reg = read_table(spark, root, "ad_register")
    cache = read_table(spark, root, "geocode_cache")
    pts = cleaned_points(reg)
    return ads.backfill_coordinates(pts, cache).select(
        F.col("_raw_nro").alias("nro_anuncio"),
        "lat", "long", "needs_geocoding", "geocoded",
    )


def exclusion_audit_csv(spark: SparkSession, root: str) -> DataFrame:
    reg = read_table(spark, root, "ad_register")
    cols = ["nro_anuncio", "tipo", "clase", "caracteristica", "metros", "zona", "fecha_alta_anuncio",
            "calle_nombre", "calle_altura", "lat", "long", "observaciones"]
    return ads.excluded_rows(reg).select(*cols)


def index_cells(spark: SparkSession, root: str) -> DataFrame:
    pts = ads.flag_bad_coordinates(read_table(spark, root, "ad_register"))
    return hexgrid.with_cell(pts, "lat", "long", "cell").select("nro_anuncio", "lat", "long", "cell")


def join_within(spark: SparkSession, root: str) -> DataFrame:
    pts = ads.flag_bad_coordinates(read_table(spark, root, "ad_register")).drop("needs_geocoding")
    idx = neighbourhood_index(read_table(spark, root, "neighbourhoods"))
    out = spatial_join.join_within(pts, idx, {"_pid": "barrio_id", "barrio_desc": "barrio_desc"})
    return out.select("nro_anuncio", "lat", "long", "barrio_id", "barrio_desc")


def enrich_admin_layers(spark: SparkSession, root: str) -> DataFrame:
    return locate_ads(spark, root).select("nro_anuncio", "lat", "long", "barrio", "comuna_id", "distrito_simply")


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per data-quality metric of the ad run, computed in two aggregation passes."""
    reg = read_table(spark, root, "ad_register")
    totals = reg.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(ads.exclusion_flag(F.col("tipo"), F.col("clase"), F.col("caracteristica"))).alias("rows_excluded"),
    )
    located = located_with_audit_columns(spark, root)
    has_point = F.col("lat").isNotNull() & F.col("long").isNotNull()
    loc = located.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col("needs_geocoding")).alias("rows_flagged"),
        F.count_if(F.col("needs_geocoding") & has_point).alias("flagged_resolved"),
        F.count_if(has_point).alias("rows_with_point"),
        F.count_if(F.col("cell").isNotNull()).alias("rows_with_cell"),
        F.count_if(F.col("barrio").isNotNull()).alias("rows_with_barrio"),
        F.count_if(F.col("comuna_id").isNotNull()).alias("rows_with_comuna"),
        F.count_if(F.col("distrito_simply").isNotNull()).alias("rows_with_distrito"),
    )
    loc = loc.withColumn(
        "geocode_rate",
        F.when(F.col("rows_flagged") > 0, F.col("flagged_resolved") / F.col("rows_flagged")).otherwise(F.lit(0.0)),
    )

    def long_form(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
        return df.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")

    return long_form(totals, ["rows_in", "rows_excluded"]).unionByName(
        long_form(loc, ["rows_kept", "rows_flagged", "flagged_resolved", "geocode_rate", "rows_with_point",
                        "rows_with_cell", "rows_with_barrio", "rows_with_comuna", "rows_with_distrito"])
    )


def sample_join_audit(spark: SparkSession, root: str, size: int = 5000, seed: int = 42) -> DataFrame:
    """Match rates per layer on a seeded sample of well-located register points."""
    pts = ads.flag_bad_coordinates(read_table(spark, root, "ad_register"))
    pts = pts.where(~F.col("needs_geocoding"))
    # a seeded hash order is a deterministic sample that does not depend on partitioning
    sample = pts.orderBy(F.xxhash64(F.col("nro_anuncio"), F.col("lat"), F.col("long"), F.lit(seed)),
                         "nro_anuncio", "lat", "long").limit(size)
    out = None
    for name, idx in (
        ("barrio", neighbourhood_index(read_table(spark, root, "neighbourhoods"))),
        ("comuna", borough_index(read_table(spark, root, "boroughs"))),
        ("zoning", zoning_index(read_table(spark, root, "zoning"))),
    ):
        m = spatial_join.any_within(sample, idx, "_hit").agg(
            F.count(F.lit(1)).alias("sampled"), F.count_if(F.col("_hit")).alias("matched")
        ).select(F.lit(name).alias("layer"), "sampled", "matched")
        out = m if out is None else out.unionByName(m)
    return out.withColumn(
        "rate", F.when(F.col("sampled") > 0, F.col("matched") / F.col("sampled")).otherwise(F.lit(0.0))
    )


# ---------------------------------------------------------------- geocoding against the cache
def register_addresses(register: DataFrame) -> DataFrame:
    """Address keys of register rows with a street, choosing the address columns by schema.

    Registers name the street either calle_nombre/calle_altura, domicilio_calle/
    domicilio_altura, or carry a single direccion column.
    """
    cols = set(register.columns)
    if {"domicilio_calle", "domicilio_altura"} <= cols:
        df = register.withColumnRenamed("domicilio_calle", "calle_nombre").withColumnRenamed(
            "domicilio_altura", "calle_altura"
        )
    elif "calle_nombre" in cols:
        df = register
    elif "direccion" in cols:
        df = register.withColumn("calle_nombre", F.col("direccion")).withColumn("calle_altura", F.lit(None).cast("string"))
    else:
        raise ValueError("register has no address columns")
    if "calle_altura" not in df.columns:
        df = df.withColumn("calle_altura", F.lit(None).cast("string"))
    return ads.with_address(df).where(F.col("address_key").isNotNull())


def geocode_from_cache(register: DataFrame, cache: DataFrame) -> DataFrame:
    """One row per distinct address key with the cached point, a hit flag and the ad count."""
    keys = register_addresses(register).groupBy("address_key").agg(F.count(F.lit(1)).alias("n_ads"))
    c = cache.select(
        F.col("address").alias("address_key"),
        F.col("lat"),
        F.col("long"),
        F.col("found_address").alias("_found"),
        F.lit(True).alias("_hit"),
    )
    out = keys.join(c, "address_key", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.select(
        F.col("address_key").alias("address"),
        "lat",
        "long",
        F.when(hit, F.coalesce(F.col("_found"), F.col("address_key"))).alias("found_address"),
        hit.alias("hit"),
        "n_ads",
    )


def geocode_addresses(spark: SparkSession, root: str) -> DataFrame:
    return geocode_from_cache(read_table(spark, root, "ad_register"), read_table(spark, root, "geocode_cache"))


def run_geocode_addresses(spark: SparkSession, root: str, out_dir: str, resolver=None) -> DataFrame:
    """Write the misses for a resolver; when ``resolver`` is given, upsert what it resolves.

    ``resolver`` is a function (pandas DataFrame with column address) -> pandas
    DataFrame (address, lat, long, found_address); it runs inside mapInPandas
    tasks, so it must not share state across calls. Failed lookups (null lat or
    long) are never written to the cache. Returns the new cache snapshot.
    """
    out = out_dir.rstrip("/")
    geo = geocode_addresses(spark, root)
    write_parquet(geo.where(~F.col("hit")).select("address"), f"{out}/geocode_misses")
    cache = read_table(spark, root, "geocode_cache")
    if resolver is None:
        return cache
    misses = spark.read.parquet(f"{out}/geocode_misses")
    schema = "address string, lat double, long double, found_address string"
    resolved = misses.mapInPandas(lambda it: (resolver(pdf) for pdf in it), schema)
    resolved = resolved.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    batch = resolved.select(
        "address", "lat", "long", "found_address", F.lit(None).cast("string").alias("raw_response"),
        F.current_timestamp().alias("cached_at"),
    )
    # resolver output is materialised once so a later action never calls it again
    write_parquet(batch, f"{out}/geocode_resolved")
    snapshot = upsert_cache(cache, spark.read.parquet(f"{out}/geocode_resolved"))
    return spark.read.parquet(write_version(snapshot, f"{out}/geocode_cache"))


def upsert_cache(cache: DataFrame, batch: DataFrame, key: str = "address") -> DataFrame:
    """New cache snapshot: batch rows replace cache rows with the same key; others unchanged."""
    cols = cache.columns
    return cache.join(batch.select(key), key, "left_anti").select(*cols).unionByName(batch.select(*cols))


# Write time given to seeded cache rows, in the session time zone.
SEED_TIMESTAMP = "2024-04-01 00:00:00"


def seed_batch(register: DataFrame) -> DataFrame:
    """Resolved addresses from well-located kept ads: per key, the lowest ad number's point."""
    kept = ads.kept_rows(register)
    pts = ads.prepare_points(kept)
    pts = pts.where(~F.col("needs_geocoding"))
    pts = register_addresses(pts)
    pts = pts.withColumn("_nro", ads.ad_number(F.col("nro_anuncio")))
    # min_by over a struct picks the row with the lowest (nro, lat, long) per key; partial aggregation applies
    best = pts.groupBy("address_key").agg(
        F.min(F.struct(F.col("_nro").isNull().alias("_nn"), "_nro", "lat", "long")).alias("_b")
    )
    return best.select(
        F.col("address_key").alias("address"),
        F.col("_b.lat").alias("lat"),
        F.col("_b.long").alias("long"),
        F.col("address_key").alias("found_address"),
        F.lit(None).cast("string").alias("raw_response"),
        F.to_timestamp(F.lit(SEED_TIMESTAMP)).alias("cached_at"),
    )


def seed_geocode_cache(spark: SparkSession, root: str) -> DataFrame:
    cache = read_table(spark, root, "geocode_cache")
    return upsert_cache(cache, seed_batch(read_table(spark, root, "ad_register")))


def run_seed_geocode_cache(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the upserted snapshot as a new version of the cache; the same batch gives the same rows.

    A stop leaves the versions before it, of which ``latest_version`` finds the last.
    """
    return write_version(seed_geocode_cache(spark, root), f"{out_dir.rstrip('/')}/geocode_cache")

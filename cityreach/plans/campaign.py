"""Campaign jobs of (spark, folder): reach of ads among transit riders, choice of ads, audiences and surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.operators import campaign, population, spatial_join, surroundings
from cityreach.plans import ads
from cityreach.plans.pois import categorized
from cityreach.sources.tables import read_table, write_parquet


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Transit riders who pass within sight of at least one ad of each format, each counted once."""
    return campaign.net_reach(ads.locate_ads(spark, root), population.stack_trip_ends(read_table(spark, root, "trip_legs")))


def plan_campaign(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` ads that together reach the most riders, chosen one by one."""
    ends = population.stack_trip_ends(read_table(spark, root, "trip_legs"))
    picks = campaign.most_riders(ads.locate_ads(spark, root).select("nro_anuncio", "cell"), ends, n)
    return spark.createDataFrame(picks, "rank int, nro_anuncio long, cell string, new_riders long, total_riders long")


def audience_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """When riders set out in each neighbourhood, by weekday and hour."""
    legs = read_table(spark, root, "trip_legs").where("id_etapa = 1")
    starts = legs.select("leg_id", "id_tarjeta", "factor_expansion_viaje", "hora_inicio",
                         F.nanvl("latitud_origen_viaje", F.lit(None)).alias("lat"),
                         F.nanvl("longitud_origen_viaje", F.lit(None)).alias("long"))
    starts = starts.where("id_tarjeta is not null and factor_expansion_viaje is not null and not isnan(factor_expansion_viaje)")
    areas = ads.neighbourhood_index(read_table(spark, root, "neighbourhoods"))
    return campaign.riders_by_hour(spatial_join.join_within(starts, areas, {"_pid": "barrio_id"}).where("barrio_id is not null"))


def ad_surroundings(spark: SparkSession, root: str) -> DataFrame:
    """The trade around each ad: places near it by category, and how near the closest one is."""
    return surroundings.places_near(ads.locate_ads(spark, root), categorized(spark, root))


def visitor_homes(spark: SparkSession, root: str) -> DataFrame:
    """Where each neighbourhood's visitors live."""
    areas = ads.neighbourhood_index(read_table(spark, root, "neighbourhoods"))
    return surroundings.homes_of_visitors(read_table(spark, root, "trip_legs"), areas)


def resolve_misses(spark: SparkSession, root: str) -> DataFrame:
    """Points for the addresses that the geocoding cache lacks, from the house numbers around them."""
    misses = ads.geocode_addresses(spark, root).where("not hit").select("address", "n_ads")
    found = campaign.between_known_numbers(misses, read_table(spark, root, "geocode_cache"))
    return found.select("address", "lat", "long", "gap", "n_ads")


def run_resolve_misses(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the placed addresses, and apart from them those that still need a resolver; a rerun replaces both."""
    out = out_dir.rstrip("/")
    write_parquet(resolve_misses(spark, root), f"{out}/resolved_misses")
    resolved = spark.read.parquet(f"{out}/resolved_misses")
    write_parquet(resolved.where("lat is null").select("address", "n_ads"), f"{out}/unresolved_addresses")
    return resolved

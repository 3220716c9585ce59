"""Consolidation: one wide audience row per located ad, and the per-ad demographic breakdown.

The reach cube stays long (cell x band) until the last step: ring sums run on
the long cube (7 neighbours per row, then one aggregate), the pivot to fixed
columns happens per cell, and ads meet the per-cell row by one equi-join on
the cell id. Cluster membership is aggregated per ad number before it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.operators import population
from cityreach.plans import pois as pois_plan
from cityreach.plans.ads import locate_ads
from cityreach.plans.population import reach_cube
from cityreach.session import reliable_checkpoint, small_side

RING_SUFFIX = "_1ring"


def ring_columns() -> list[str]:
    """Every ring metric column of the wide layout, in order."""
    cols = [f"{c}{RING_SUFFIX}" for c in population.REACH_COLUMNS]
    for b in population.CUBE_BANDS:
        for m in population.PIVOT_METRICS:
            cols.append(f"{m}_age_{population.band_suffix(b)}{RING_SUFFIX}")
    return cols


def ring_wide(cube: DataFrame, k: int = 1) -> DataFrame:
    return population.pivot_population(population.kring_reach(cube, k), RING_SUFFIX)


def attach_ring(ads: DataFrame, wide: DataFrame) -> DataFrame:
    """Ads with every ring metric of their cell; ads in cells without data, or without a cell, get 0."""
    j = ads.join(small_side(wide), "cell", "left")
    return j.fillna(0, subset=ring_columns())


def written_cube(spark: SparkSession, root: str) -> DataFrame:
    """The reach cube, written once: ring sums read it for its cells and again for their neighbours."""
    return reliable_checkpoint(reach_cube(spark, root))


def attach_reach(spark: SparkSession, root: str) -> DataFrame:
    ads = locate_ads(spark, root).select("nro_anuncio", "lat", "long", "cell")
    return attach_ring(ads, ring_wide(written_cube(spark, root)))


def consolidate(ads: DataFrame, assigned: DataFrame, cube: DataFrame) -> DataFrame:
    """Located ads without the cell id, with their clusters as ``assigned`` and every ring metric of the audience cube."""
    return attach_ring(pois_plan.join_membership(ads, assigned), ring_wide(cube)).drop("cell")


def consolidated(spark: SparkSession, root: str) -> DataFrame:
    # located ads feed both the membership and the audience joins: written once
    ads = reliable_checkpoint(locate_ads(spark, root))
    assigned = pois_plan.assign_to_outlines(ads, pois_plan.cluster_hulls(spark, root))
    return consolidate(ads, assigned, written_cube(spark, root))


def consolidate_ads(spark: SparkSession, root: str) -> DataFrame:
    return consolidated(spark, root)


POPULATION_TYPES = ["residentes", "circulante", "total_reach"]


def demographic_rows(wide: DataFrame) -> DataFrame:
    """(nro_anuncio, tramo_edad, poblacion, sexo, value) of the per-band ring columns, positive only."""
    entries = []
    for b in population.CUBE_BANDS:
        for m in population.PIVOT_METRICS:
            sex, pop = m.split("_", 1) if m != "total_reach" else ("total", "total_reach")
            col = f"{m}_age_{population.band_suffix(b)}{RING_SUFFIX}"
            entries.append(F.struct(F.lit(b).alias("tramo_edad"), F.lit(pop).alias("poblacion"),
                                    F.lit(sex).alias("sexo"), F.col(col).cast("long").alias("value")))
    rows = wide.select("nro_anuncio", F.explode(F.array(*entries)).alias("e"))
    return rows.select("nro_anuncio", "e.tramo_edad", "e.poblacion", "e.sexo", "e.value").where(F.col("value") > 0)


def demographic_profile(spark: SparkSession, root: str, nro: int | None = None) -> DataFrame:
    """One ad's audience by band, population type and sex; by default the ad with the largest reach.

    Ties on reach go to the lowest ad number; the pick is one aggregate, not a sort.
    """
    wide = attach_reach(spark, root)
    if nro is None:
        best = wide.where(F.col("nro_anuncio").isNotNull()).agg(
            F.max(F.struct(F.col(f"total_reach{RING_SUFFIX}").alias("r"), (-F.col("nro_anuncio")).alias("m")))
            .alias("_b")
        ).select((-F.col("_b.m")).alias("_n"))
        one = wide.join(F.broadcast(best), F.col("nro_anuncio") == F.col("_n"), "left_semi").limit(1)
    else:
        one = wide.where(F.col("nro_anuncio") == F.lit(nro)).limit(1)
    return demographic_rows(one)


def run_consolidate(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the consolidated table (one wide row per located ad row); overwritten whole on rerun."""
    from cityreach.sources.tables import write_parquet

    return write_parquet(consolidated(spark, root), f"{out_dir.rstrip('/')}/consolidated_ads")

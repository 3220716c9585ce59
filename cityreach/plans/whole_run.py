"""The whole workload, from the raw tables to the consolidated ad table, each result written once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.operators import pois as poi_ops
from cityreach.plans import ads, consolidate, layers, pois, population
from cityreach.session import scratch_path
from cityreach.sources.tables import is_written, write_parquet, write_text

OUTPUTS = ["located_ads", "excluded_ads", "layers", "pois", "poi_categories", "outlines", "ad_clusters", "reach", "consolidated"]


def run_everything(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write all ``OUTPUTS`` below ``out_dir`` and return (output, n_rows) for each.

    Later tables are made from the earlier ones as written. A table that is complete is left as it is, so a run that was
    stopped goes on where it was, and a second run writes nothing; start a new folder for new input. Also written:
    ``layers_quarantine`` with polygons that cross themselves, ``outlines_geojson``, and ``pois_categorised``, the
    POIs with their categories and map coordinates.
    """
    out = out_dir.rstrip("/")

    def table(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if not is_written(spark, f"{out}/{name}"):
            write_parquet(make(), f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    located = table("located_ads", lambda: ads.locate_ads(spark, root))
    table("excluded_ads", lambda: ads.split_exclusions(spark, root).where("excluded"))
    table("layers", lambda: layers.prepare_layers(spark, root))
    table("layers_quarantine", lambda: layers.prepared(spark, root).where("status <> 'ok'").withColumn(
        "geometry", geo.to_wkb(F.col("geom"))).drop("geom"))

    categorised = table("pois_categorised", lambda: pois.categorized(spark, root))
    table("pois", lambda: categorised.select(*pois.DISTILLED_COLUMNS))
    table("poi_categories", lambda: poi_ops.categorize(poi_ops.subtag_counts(categorised)))
    outlines = table("outlines", lambda: pois.cluster_outlines(pois.labelled_points(categorised)))
    if not is_written(spark, f"{out}/outlines_geojson"):
        write_text(pois.outline_geojson(outlines), f"{out}/outlines_geojson")

    assigned = table("ad_clusters", lambda: pois.assign_to_outlines(located, outlines))
    reach = table("reach", lambda: population.reach_cube(spark, root))
    table("consolidated", lambda: consolidate.consolidate(located, assigned, reach))
    return spark.createDataFrame([(name, spark.read.parquet(f"{out}/{name}").count()) for name in OUTPUTS], "output string, n_rows long")


def full_run(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of all results of a run into a new folder below the checkpoint folder."""
    return run_everything(spark, root, scratch_path(spark, "full-run"))

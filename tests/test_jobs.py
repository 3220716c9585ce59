"""Jobs that write their outputs: reruns give the same tables, audits and quarantines are written."""

import csv
import glob
import os

from pyspark.sql import functions as F

from cityreach.plans import ads, layers, pois, population
from cityreach.session import small_side
from cityreach.sources.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def read_csv_folder(path):
    rows = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(f, newline="") as fh:
            r = list(csv.reader(fh))
            if r:
                rows.append(r[0])
                rows.extend(r[1:])
    return rows


def test_locate_ads_job_is_rerunnable(spark, sf0001, scratch_dir):
    first = ads.run_locate_ads(spark, sf0001, scratch_dir)
    table1 = spark.read.parquet(f"{scratch_dir}/located_ads").cache()
    table1.count()
    second = ads.run_locate_ads(spark, sf0001, scratch_dir)
    table2 = spark.read.parquet(f"{scratch_dir}/located_ads")
    assert first == second and same_rows(table1, table2)
    assert first["rows"] == ads.locate_ads(spark, sf0001).count()
    audit = read_csv_folder(f"{scratch_dir}/excluded_ads_csv")
    header = [h for h in audit if h and h[0] == "nro_anuncio"]
    n_excluded = ads.exclusion_audit_csv(spark, sf0001).count()
    assert len(header) >= 1 and len(audit) - len(header) == n_excluded


def test_geocode_job_writes_misses_and_upserts_resolved(spark, sf0001, scratch_dir):
    import pandas as pd

    def resolver(pdf):
        # made-up resolver for the test: every address resolves to one fixed point
        return pd.DataFrame({"address": pdf["address"], "lat": -34.6, "long": -58.4, "found_address": pdf["address"]})

    snap = ads.run_geocode_addresses(spark, sf0001, scratch_dir, resolver)
    misses = spark.read.parquet(f"{scratch_dir}/geocode_misses")
    cache = read_table(spark, sf0001, "geocode_cache")
    assert snap.count() == cache.count() + misses.count()
    assert snap.groupBy("address").count().where("count > 1").count() == 0


def test_seed_snapshot_is_idempotent(spark, sf0001, scratch_dir):
    path = ads.run_seed_geocode_cache(spark, sf0001, scratch_dir)
    once = spark.read.parquet(path).cache()
    once.count()
    again = ads.upsert_cache(once, ads.seed_batch(read_table(spark, sf0001, "ad_register")))
    assert same_rows(once, again)


def test_layer_jobs_write_layers_and_quarantine(spark, sf0001, scratch_dir):
    report = layers.run_prepare_layers(spark, sf0001, scratch_dir)
    assert report == {k: "ok" for k in layers.LAYER_TABLES}
    quarantined = spark.read.parquet(f"{scratch_dir}/layer_tract_quarantine")
    assert quarantined.where(F.col("status") == "invalid").count() >= 1
    layers.run_clean_geometries(spark, sf0001, scratch_dir)
    q = spark.read.parquet(f"{scratch_dir}/tracts_quarantine")
    assert {r.status for r in q.collect()} <= {"null", "invalid"}
    back = layers.run_geojson_roundtrip(spark, sf0001, scratch_dir)
    assert all(r.same for r in back.collect())
    lines = spark.read.text(f"{scratch_dir}/boroughs_geojson").count()
    assert lines == read_table(spark, sf0001, "boroughs").count()


def test_reach_cube_job_reports_sum_failures(spark, sf0001, scratch_dir):
    failures = population.run_reach_cube(spark, sf0001, scratch_dir)
    assert failures.count() == 0
    assert spark.read.parquet(f"{scratch_dir}/reach_cube").count() == population.reach_cube(spark, sf0001).count()


def test_poi_jobs(spark, sf0001, scratch_dir):
    pois.run_poi_tables(spark, sf0001, scratch_dir)
    written = spark.read.parquet(f"{scratch_dir}/pois")
    assert same_rows(written, pois.extract_pois(spark, sf0001))
    counts = read_csv_folder(f"{scratch_dir}/subtag_counts_csv")
    assert ["sub_tag", "n"] in counts
    # a cache holding only some keys is refreshed with the rest
    written.where(F.col("tag").isin(pois.CACHED_KEYS)).write.parquet(f"{scratch_dir}/poi_cache")
    out = pois.run_refresh_pois(spark, sf0001, f"{scratch_dir}/poi_cache", scratch_dir)
    assert same_rows(spark.read.parquet(out), written)


def test_centrality_job_writes_every_output(spark, sf0001, scratch_dir):
    pois.run_centrality(spark, sf0001, scratch_dir)
    for name in ("poi_labels", "centrality_clusters", "cluster_outlines", "ad_cluster_membership"):
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() >= 0
    outlines = spark.read.parquet(f"{scratch_dir}/cluster_outlines").count()
    assert spark.read.text(f"{scratch_dir}/cluster_outlines_geojson").count() == outlines


def test_consolidation_job_writes_one_row_per_located_ad(spark, sf0001, scratch_dir):
    from cityreach.plans import consolidate

    path = consolidate.run_consolidate(spark, sf0001, scratch_dir)
    table = spark.read.parquet(path)
    assert table.count() == ads.locate_ads(spark, sf0001).count()
    assert "cell" not in table.columns
    ring = consolidate.ring_columns()
    assert set(ring) <= set(table.columns) and len(ring) == 10 + 7 * 22
    assert table.where(F.col("total_reach_1ring") < 0).count() == 0


def test_large_side_is_not_broadcast_however_small_its_files(spark):
    side = spark.range(1000).select(F.col("id").alias("key"), F.lit("x" * 1000).alias("text"))
    joined = spark.range(5).withColumnRenamed("id", "key").join(small_side(side, max_rows=999), "key", "left")
    assert joined.where("length(text) = 1000").count() == 5
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()

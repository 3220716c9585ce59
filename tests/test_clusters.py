"""DBSCAN against brute force, outlines, categories and POI tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cityreach.operators import pois
from cityreach.plans import pois as plan
from geomref import convex_hull


def brute_dbscan(xy, eps, minpts):
    """Labels numbered by falling size, ties by smallest core point; border to the smallest-core cluster."""
    X = np.asarray(xy, dtype=float).reshape(-1, 2)
    n = len(X)
    if n == 0:
        return np.array([], int), np.array([], bool)
    D = np.abs(X[:, None, 0] - X[None, :, 0]) + np.abs(X[:, None, 1] - X[None, :, 1])
    N = D <= eps
    core = N.sum(1) >= minpts
    comp = -np.ones(n, int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(N[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    cmin = {k: min((X[i, 0], X[i, 1]) for i in np.nonzero(comp == k)[0]) for k in range(c)}
    lab = comp.copy()
    for i in range(n):
        if not core[i]:
            nb = {comp[k] for k in np.nonzero(N[i] & core)[0]}
            if nb:
                lab[i] = min(nb, key=lambda k: cmin[k])
    sizes = {k: int((lab == k).sum()) for k in range(c)}
    rank = {k: r for r, k in enumerate(sorted(range(c), key=lambda k: (-sizes[k], cmin[k])))}
    return np.array([rank[v] if v >= 0 else -1 for v in lab]), core


def test_dbscan_on_pois_matches_brute_force(spark, sf001):
    cat = plan.categorized(spark, sf001).select(*plan.POI_KEY, "x", "y", "macro_category", "param_type").collect()
    got = {tuple(r[:3]): r for r in plan.dbscan(spark, sf001).collect()}
    want, core = brute_dbscan([(r.x, r.y) for r in cat], 200, 30)
    for r, w, c in zip(cat, want, core):
        g = got[tuple(r[:3])]
        assert (g.cluster, g.is_core) == (w, c)
    by_group = {tuple(r[:3]): r for r in plan.dbscan_by_group(spark, sf001).collect()}
    for name in {r.macro_category for r in cat}:
        rows = [r for r in cat if r.macro_category == name]
        eps, minpts = pois.DBSCAN_PARAMS[rows[0].param_type]
        lab, _ = brute_dbscan([(r.x, r.y) for r in rows], eps, minpts)
        assert [by_group[tuple(r[:3])].cluster_tematico for r in rows] == list(lab)


def test_cluster_sizes_laws(spark, sf001):
    sizes = plan.cluster_sizes(spark, sf001).orderBy("cluster").collect()
    labels = plan.dbscan(spark, sf001)
    assert [r.cluster for r in sizes] == list(range(len(sizes)))
    assert sum(r.n_points for r in sizes) == labels.where("cluster >= 0").count()
    keys = [(-r.n_points, r.min_x, r.min_y) for r in sizes]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "tag, cat",
    [("cafe", "gastronomy"), ("barber", "tourism_and_entertainment"), ("parking_space", "health_and_beauty"),
     ("xyz", "Otros"), (None, "Otros"), ("Cafe", "Otros"), ("sports", "fashion_and_clothes")],
)
def test_category_rules(spark, tag, cat):
    df = spark.createDataFrame([(tag,)], "t string")
    got = df.select(pois.macro_category(F.col("t")).alias("c")).select("c", pois.param_type(F.col("c"))).first()
    assert got[0] == cat
    assert got[1] == (0 if cat == "Otros" else 2 if cat in pois.PARAM_TWO else 1)


def test_rule_list_has_159_pairs():
    assert len([t for tags in pois.CATEGORY_RULES.values() for t in tags]) == 159


def test_poi_tables_laws(spark, sf001):
    ext = plan.extract_pois(spark, sf001)
    dist = plan.distill_pois(spark, sf001)
    n_dist = dist.count()
    assert ext.groupBy(*plan.POI_KEY).count().where("count > 1").count() == 0
    assert set(r.tag for r in ext.select("tag").distinct().collect()) <= set(pois.POI_KEYS)
    assert dist.where(F.col("sub_tag").isin(pois.DEFAULT_BLOCKLIST) | F.col("nombre_osm").isNull()).count() == 0
    assert sum(r.n for r in plan.subtag_counts(spark, sf001).collect()) == n_dist
    assert sum(r.n for r in plan.category_totals(spark, sf001).collect()) == n_dist
    codes = sorted((r.macro_category, r.code) for r in plan.category_codes(spark, sf001).collect())
    assert [c for _, c in codes] == list(range(len(codes)))


def test_refresh_keeps_cache_and_adds_missing_keys(spark, sf001):
    ref = plan.refresh_pois(spark, sf001)
    assert ref.groupBy(*plan.POI_KEY).count().where("count > 1").count() == 0
    full = plan.extract_pois(spark, sf001)
    missing = [k for k in pois.POI_KEYS if k not in plan.CACHED_KEYS]
    fresh = ref.where(F.col("tag").isin(missing))
    assert fresh.exceptAll(full.where(F.col("tag").isin(missing))).count() == 0
    assert full.where(F.col("tag").isin(missing)).exceptAll(fresh).count() == 0

"""Dashboard queries checked against plain Python over the located ads."""

import math

from pyspark.sql import functions as F

from cityreach.plans import ads as ads_plan
from cityreach.plans import explore


def located(spark, root):
    return [r.asDict() for r in ads_plan.locate_ads(spark, root).collect()]


def test_facet_options(spark, sf001):
    rows = located(spark, sf001)
    got = {(r.facet, r.value): r.position for r in explore.facet_options(spark, sf001).collect()}
    want = {}
    for facet in explore.FACETS:
        col = "comuna_id" if facet == "comuna" else facet
        vals = {r[col] for r in rows if r[col] is not None}
        vals = sorted(("true" if v else "false") if isinstance(v, bool) else str(v) for v in vals)
        want.update({(facet, v): i for i, v in enumerate(vals)})
    assert got == want


def test_facet_range_and_selection(spark, sf001):
    rows = located(spark, sf001)
    metros = [r["metros"] for r in rows if r["metros"] is not None]
    rng = explore.facet_range(spark, sf001).first()
    assert (rng.metros_min, rng.metros_max) == (math.floor(min(metros)), math.ceil(max(metros)))
    sel = explore.EXAMPLE_SELECTION
    want = [r for r in rows if r["tipo"] in sel.tipo and r["comuna_id"] in sel.comuna_id
            and r["metros"] is not None and 2 <= r["metros"] <= 20]
    got = explore.facet_filter(spark, sf001).collect()
    assert sorted(r.nro_anuncio for r in got) == sorted(r["nro_anuncio"] for r in want)
    empty = explore.facet_filter(spark, sf001, explore.Selection()).count()
    assert empty == len(rows)


def test_map_points_order_and_box(spark, sf001):
    got = explore.map_points(spark, sf001).collect()
    keys = [(r.nro_anuncio, r.lat, r.long) for r in got]
    assert keys == sorted(keys) and len(got) <= 1000
    assert all(-34.7 < r.lat < -34.5 and -58.5 < r.long < -58.3 for r in got)


def test_lookup_ad(spark, sf001):
    rows = located(spark, sf001)
    smallest = min(r["nro_anuncio"] for r in rows if r["nro_anuncio"] is not None)
    got = explore.lookup_ad(spark, sf001).collect()
    assert len(got) == 1 and got[0].nro_anuncio == smallest
    assert explore.lookup_ad(spark, sf001, nro=-1).count() == 0


def test_profile_exact_and_approximate(spark, sf001):
    rows = located(spark, sf001)
    got = {(r.metric, r.column): r.value for r in explore.profile_table(spark, sf001).collect()}
    assert got[("rows", "*")] == len(rows)
    assert got[("flag_true", "needs_geocoding")] == sum(1 for r in rows if r["needs_geocoding"])
    for col in rows[0]:
        vals = [r[col] for r in rows if r[col] is not None]
        assert got[("non_null", col)] == len(vals)
        assert got[("distinct", col)] == len(set(vals))
    lats = [r["lat"] for r in rows if r["lat"] is not None]
    assert (got[("min", "lat")], got[("max", "lat")]) == (min(lats), max(lats))
    approx = {(r.metric, r.column): r.value for r in explore.profile_table_approx(spark, sf001).collect()}
    for key, v in got.items():
        if key[0] == "distinct":
            assert abs(approx[key] - v) <= 0.05 * max(v, 1)
        else:
            assert approx[key] == v


def test_funnel_never_increases(spark, odd_dir):
    steps = [r.remaining for r in explore.filter_funnel(spark, odd_dir).orderBy("step").collect()]
    assert len(steps) == 7 and steps == sorted(steps, reverse=True)


def test_coverage_report_consistency(spark, sf001):
    got = {r.metric: r.value for r in ads_plan.coverage_report(spark, sf001).collect()}
    assert got["rows_in"] == got["rows_kept"] + got["rows_excluded"]
    assert got["rows_with_cell"] == got["rows_with_point"]
    assert got["rows_with_barrio"] <= got["rows_with_point"]
    assert abs(got["geocode_rate"] - got["flagged_resolved"] / got["rows_flagged"]) < 1e-12


def test_sample_audit_size(spark, sf001):
    eligible = ads_plan.ads.flag_bad_coordinates(ads_plan.read_table(spark, sf001, "ad_register")).where(
        ~F.col("needs_geocoding")).count()
    rows = ads_plan.sample_join_audit(spark, sf001).collect()
    assert {r.layer for r in rows} == {"barrio", "comuna", "zoning"}
    assert all(r.sampled == min(5000, eligible) and r.matched <= r.sampled for r in rows)

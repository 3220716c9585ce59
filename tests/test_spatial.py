"""Point-in-polygon joins, the hexagon grid, overlay weights, layer preparation and codecs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cityreach.functions import geomkernels as gk
from cityreach.functions import hexgrid
from cityreach.operators import layers as layer_ops
from cityreach.operators import spatial_join
from cityreach.plans import ads as ads_plan
from cityreach.plans import layers as layers_plan
from cityreach.plans import population as pop_plan
from cityreach.plans import pois as pois_plan
from cityreach.sources.tables import read_table
from geomref import (convex_hull, parse_wkb, ring_area, strictly_inside, to_degrees, to_mercator)


def layer_df(spark, rows):
    """rows: (id, name, kind, parts or None, srid) with parts as lists of flat rings."""
    data = [(i, n, None if p is None else gk.encode_wkb(k, [[list(r) for r in rings] for rings in p]), s)
            for i, n, k, p, s in rows]
    return spark.createDataFrame(data, "barrio_id long, barrio_desc string, geometry binary, srid int")


def square(x0, y0, x1, y1, clockwise=False, closed=True):
    pts = [x0, y0, x1, y0, x1, y1, x0, y1]
    if clockwise:
        pts = [x0, y0, x0, y1, x1, y1, x1, y0]
    return pts + pts[:2] if closed else pts


def points_df(spark, rows):
    return spark.createDataFrame(rows, "nro_anuncio string, lat double, long double")


def run_join(spark, layer_rows, point_rows):
    idx = ads_plan.neighbourhood_index(layer_df(spark, layer_rows))
    out = spatial_join.join_within(points_df(spark, point_rows), idx, {"_pid": "barrio_id"})
    return sorted((r.nro_anuncio, r.barrio_id) for r in out.collect())


def test_join_within_boundary_hole_null_and_overlap(spark):
    outer = square(-58.43, -34.58, -58.41, -34.56)
    hole = square(-58.425, -34.575, -58.415, -34.565, clockwise=True)
    layers = [
        (1, "Palermo", "Polygon", [[outer, hole]], 4326),
        (2, "Over", "Polygon", [[square(-58.42, -34.58, -58.40, -34.56, clockwise=True, closed=False)]], 4326),
        (3, "Void", "Polygon", None, 4326),
    ]
    pts = [("in", -34.577, -58.428), ("hole", -34.57, -58.418), ("edge", -34.57, -58.43),
           ("both", -34.577, -58.4125), ("none", -34.0, -58.0), ("nolat", None, -58.0)]
    got = run_join(spark, layers, pts)
    assert got == [("both", 1), ("both", 2), ("edge", None), ("hole", 2), ("in", 1), ("none", None)]


def test_layer_in_mercator_gives_same_matches(spark):
    ring = square(-58.39, -34.61, -58.37, -34.60)
    merc = []
    for i in range(0, len(ring), 2):
        merc += list(to_mercator(ring[i], ring[i + 1]))
    pts = [("a", -34.6037, -58.3816), ("b", -34.5711, -58.4233)]
    deg = run_join(spark, [(1, "San Nicolas", "Polygon", [[ring]], 4326)], pts)
    mer = run_join(spark, [(1, "San Nicolas", "Polygon", [[merc]], 3857)], pts)
    assert deg == mer == [("a", 1), ("b", None)]


def test_join_within_matches_brute_force(spark, sf001):
    got = ads_plan.join_within(spark, sf001)
    rows = got.collect()
    nb = read_table(spark, sf001, "neighbourhoods").collect()
    polys = [(r.barrio_id, parse_wkb(r.geometry)) for r in nb]
    pts = ads_plan.ads.flag_bad_coordinates(read_table(spark, sf001, "ad_register")).where(
        F.col("lat").isNotNull() & F.col("long").isNotNull()).collect()
    want = []
    for p in pts:
        hits = [bid for bid, g in polys if g is not None and strictly_inside(g[1], p.long, p.lat)]
        want += [(p.nro_anuncio, h) for h in hits] or [(p.nro_anuncio, None)]
    key = lambda t: (t[0], -1 if t[1] is None else t[1])
    assert sorted(((r.nro_anuncio, r.barrio_id) for r in rows), key=key) == sorted(want, key=key)


def test_cells_laws(spark, sf001):
    df = ads_plan.index_cells(spark, sf001).where(F.col("cell").isNotNull())
    lat, lon = hexgrid.centre_latlon(F.col("cell"))
    df = df.withColumn("clat", lat).withColumn("clon", lon)
    for r in df.collect():
        x, y = to_mercator(r.long, r.lat)
        cx, cy = to_mercator(r.clon, r.clat)
        ground = math.hypot(x - cx, y - cy) * math.cos(math.radians(r.lat))
        assert ground < 400
    same = df.groupBy("lat", "long").agg(F.countDistinct("cell").alias("n"))
    assert same.where("n > 1").count() == 0


def test_disk_and_parent(spark):
    df = spark.createDataFrame([(-34.6037, -58.3816)], "lat double, long double")
    cell = hexgrid.cell_of(F.col("lat"), F.col("long"))
    r = df.select(cell.alias("c"), F.size(hexgrid.disk(cell, 1)).alias("k1"), F.size(hexgrid.disk(cell, 2)).alias("k2"),
                  hexgrid.parent(cell, 9, 7).alias("p"), hexgrid.parent(F.lit("zz"), 9, 7).alias("bad")).first()
    assert (r.k1, r.k2) == (7, 19)
    assert r.p is not None and r.bad is None


def test_polyfill_count_close_to_city_area(spark, sf001):
    n = pop_plan.polyfill(spark, sf001).count()
    nb = read_table(spark, sf001, "neighbourhoods").collect()
    ground = 0.0
    for r in nb:
        g = parse_wkb(r.geometry)
        if g is None:
            continue
        for rings in g[1]:
            for i, ring in enumerate(rings):
                lat0 = sum(p[1] for p in ring) / len(ring)
                merc = [to_mercator(*p) for p in ring]
                a = abs(ring_area(merc)) * math.cos(math.radians(lat0)) ** 2
                ground += a if i == 0 else -a
    cell_ground = 1.5 * math.sqrt(3) * 245.0 ** 2 * math.cos(math.radians(-34.6)) ** 2
    assert abs(n * cell_ground - ground) / ground < 0.05


def test_cell_polygons_are_hexagons_around_their_centre(spark, sf0001):
    rows = pop_plan.cell_polygons(spark, sf0001).limit(50).collect()
    for r in rows:
        kind, parts = parse_wkb(r.geometry)
        ring = parts[0][0]
        assert kind == "Polygon" and ring[0] == ring[-1] and len(set(ring[:-1])) == 6
        assert ring_area(ring) > 0
        cx = sum(p[0] for p in ring[:-1]) / 6
        cy = sum(p[1] for p in ring[:-1]) / 6
        assert strictly_inside([[ring]], cx, cy)


def test_overlay_weights(spark, sf001):
    w = pop_plan.overlay_cells(spark, sf001)
    assert w.where((F.col("weight") <= 0) | (F.col("weight") > 1)).count() == 0
    per_tract = w.groupBy("cod_indec").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s <= 1 + 1e-12 for r in per_tract)
    assert sum(1 for r in per_tract if r.s > 0.999) > len(per_tract) / 2


def test_reproject_layer_round_trips(spark, sf0001):
    back = {r.zone_id: r.geometry for r in layers_plan.reproject_layer(spark, sf0001).collect()}
    for r in read_table(spark, sf0001, "zoning").collect():
        if r.geometry is None:
            assert back[r.zone_id] is None
            continue
        src, dst = parse_wkb(r.geometry), parse_wkb(back[r.zone_id])
        for ps, pd_ in zip(src[1], dst[1]):
            for rs, rd in zip(ps, pd_):
                for (x, y), (lon, lat) in zip(rs, rd):
                    x2, y2 = to_mercator(lon, lat)
                    assert abs(x2 - x) < 1e-6 and abs(y2 - y) < 1e-6


def test_clean_geometries_statuses_and_idempotence(spark, sf0001):
    from cityreach.functions.geomkernels import parts_valid, repair_parts

    rows = layers_plan.clean_geometries(spark, sf0001).collect()
    status = [r.status for r in rows]
    assert "null" in status and "invalid" in status and "ok" in status
    for r in rows:
        if r.status == "null":
            assert r.geometry is None
            continue
        g = gk.decode_wkb(r.geometry)
        again = repair_parts(g[1])
        assert all((a == b).all() for pa, pb in zip(g[1], again) for a, b in zip(pa, pb))
        assert parts_valid(g[1]) == (r.status == "ok")
        for rings in g[1]:
            for i, ring in enumerate(rings):
                pts = list(zip(ring[0::2], ring[1::2]))
                assert pts[0] == pts[-1]
                assert (ring_area(pts) > 0) == (i == 0)


def test_prepare_layers_areas(spark, sf0001):
    got = layers_plan.prepare_layers(spark, sf0001)
    barrios = {r.area_id: r for r in got.where("layer = 'barrio'").collect()}
    for r in read_table(spark, sf0001, "neighbourhoods").collect():
        g = parse_wkb(r.geometry)
        if g is None:
            assert r.barrio_id not in barrios
            continue
        area = 0.0
        for rings in g[1]:
            for i, ring in enumerate(rings):
                a = abs(ring_area([to_mercator(*p) for p in ring]))
                area += a if i == 0 else -a
        assert abs(barrios[r.barrio_id].area_m2 - area) < 1e-6 * area
        assert barrios[r.barrio_id].label == barrios[r.barrio_id].label.strip()
    tracts = got.where("layer = 'tract'").count()
    assert tracts < read_table(spark, sf0001, "tracts").count()


def test_simplify_layer_keeps_input_vertices(spark, sf0001):
    for r in layers_plan.simplify_layer(spark, sf0001).collect():
        assert r.n_out <= r.n_in
        g = parse_wkb(r.geometry)
        assert g is not None


def test_geojson_and_wkt_round_trips(spark, sf0001):
    assert all(r.same for r in layers_plan.geojson_roundtrip(spark, sf0001).collect())
    rows = pois_plan.wkt_roundtrip(spark, sf0001).collect()
    assert rows and all(r.lat2 is not None for r in rows)
    pois = {(r.element_type, r.osm_id, r.tag): r for r in pois_plan.extract_pois(spark, sf0001).collect()}
    for r in rows:
        p = pois[(r.element_type, r.osm_id, r.tag)]
        assert (r.lat2, r.long2) == (p.lat, p.long)


def test_study_area_is_buffered_hull(spark, sf0001):
    r = pois_plan.study_area(spark, sf0001).first()
    pts = []
    for n in read_table(spark, sf0001, "neighbourhoods").collect():
        g = parse_wkb(n.geometry)
        if g is not None:
            pts += [to_mercator(*p) for rings in g[1] for ring in rings for p in ring]
    hull = convex_hull(pts)
    a = abs(ring_area(hull))
    per = sum(math.dist(hull[i], hull[(i + 1) % len(hull)]) for i in range(len(hull)))
    want = a + per * 100 + math.pi * 100 ** 2
    assert abs(r.area_m2 - want) / want < 1e-3
    assert abs(r.perimeter_m - (per + 2 * math.pi * 100)) / per < 1e-3


def test_centroids_of_points_are_exact(spark, sf0001):
    got = {(r.element_type, r.osm_id): r for r in pois_plan.centroids(spark, sf0001).collect()}
    for f in read_table(spark, sf0001, "osm_features").collect():
        g = parse_wkb(f.geometry)
        c = got[(f.element_type, f.osm_id)]
        assert c.tipo_geom_original == g[0]
        if g[0] == "Point":
            assert (c.long, c.lat) == g[1][0][0][0]
        else:
            ax = ay = at = 0.0
            for rings in g[1]:
                for i, ring in enumerate(rings):
                    m = [to_mercator(*p) for p in ring]
                    a = ring_area(m)
                    cx = sum((m[k][0] + m[(k + 1) % len(m)][0]) * (m[k][0] * m[(k + 1) % len(m)][1] - m[(k + 1) % len(m)][0] * m[k][1]) for k in range(len(m))) / 6
                    cy = sum((m[k][1] + m[(k + 1) % len(m)][1]) * (m[k][0] * m[(k + 1) % len(m)][1] - m[(k + 1) % len(m)][0] * m[k][1]) for k in range(len(m))) / 6
                    s = (1 if i == 0 else -1) * (1 if a >= 0 else -1)
                    at += s * a
                    ax += s * cx
                    ay += s * cy
            lon, lat = to_degrees(ax / at, ay / at)
            assert abs(lon - c.long) < 1e-9 and abs(lat - c.lat) < 1e-9


def _layer_polys(rows, id_col, merc=False):
    out = []
    for r in rows:
        g = parse_wkb(r.geometry)
        if g is None:
            continue
        parts = g[1]
        if merc:
            parts = [[[to_degrees(*p) for p in ring] for ring in rings] for rings in parts]
        out.append((getattr(r, id_col), parts, r))
    return sorted(out, key=lambda t: t[0])


def test_enrich_admin_layers_matches_brute_force(spark, sf001):
    got = {}
    for r in ads_plan.enrich_admin_layers(spark, sf001).collect():
        got.setdefault((r.nro_anuncio, r.lat, r.long), []).append((r.barrio, r.comuna_id, r.distrito_simply))
    nb = _layer_polys(read_table(spark, sf001, "neighbourhoods").collect(), "barrio_id")
    co = _layer_polys(read_table(spark, sf001, "boroughs").collect(), "comuna_id")
    zo = _layer_polys(read_table(spark, sf001, "zoning").collect(), "zone_id", merc=True)
    simp = {r.zone_id: r.distrito_simply for r in layers_plan.simplify_zoning(spark, sf001).collect()}

    def first(polys, lon, lat):
        for pid, parts, row in polys:
            if strictly_inside(parts, lon, lat):
                return pid, row
        return None, None

    for (nro, lat, lon), vals in got.items():
        for barrio, comuna, distrito in vals:
            if lat is None or lon is None:
                assert (barrio, comuna, distrito) == (None, None, None)
                continue
            bid, brow = first(nb, lon, lat)
            cid, _ = first(co, lon, lat)
            zid, _ = first(zo, lon, lat)
            assert (barrio is None) == (bid is None)
            if bid is not None:
                assert barrio.lower() == brow.barrio_desc.strip().lower()
            assert comuna == cid
            assert distrito == (simp[zid] if zid is not None else None)


def test_extract_pois_matches_brute_force(spark, sf001):
    from cityreach.operators.pois import POI_KEYS

    feats = {}
    for f in read_table(spark, sf001, "osm_features").collect():
        feats[(f.element_type, f.osm_id)] = f
    cents = {(r.element_type, r.osm_id): r for r in pois_plan.centroids(spark, sf001).collect()}
    nb = [p for _, p, _ in _layer_polys(read_table(spark, sf001, "neighbourhoods").collect(), "barrio_id")]
    inside = [to_mercator(c.long, c.lat) for c in cents.values() if any(strictly_inside(p, c.long, c.lat) for p in nb)]
    hull = convex_hull(inside)
    want = set()
    for key, f in feats.items():
        c = cents[key]
        x, y = to_mercator(c.long, c.lat)
        # distance to the hull: inside it, or within 100 m of an edge
        near = strictly_inside([[hull]], x, y) or min(
            _seg_dist(x, y, hull[i], hull[(i + 1) % len(hull)]) for i in range(len(hull))) < 100 - 0.01
        far = min(_seg_dist(x, y, hull[i], hull[(i + 1) % len(hull)]) for i in range(len(hull))) > 100 + 0.01
        for k in POI_KEYS:
            if f.tags.get(k) is not None or k in f.tags:
                if near:
                    want.add((key[0], key[1], k))
                elif not far:
                    want.add(("edge",) + key + (k,))
    got = {(r.element_type, r.osm_id, r.tag) for r in pois_plan.extract_pois(spark, sf001).collect()}
    edge = {w[1:] for w in want if w[0] == "edge"}
    core = {w for w in want if w[0] != "edge"}
    assert core <= got and got <= core | edge


def _seg_dist(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    L2 = dx * dx + dy * dy
    t = 0.0 if L2 == 0 else max(0.0, min(1.0, ((px - a[0]) * dx + (py - a[1]) * dy) / L2))
    return math.hypot(px - a[0] - t * dx, py - a[1] - t * dy)


def test_geojson_collection_reader(spark, scratch_dir):
    from cityreach.sources.tables import read_geojson_collection

    doc = ('{"type": "FeatureCollection", "features": ['
           '{"type": "Feature", "properties": {"comuna_id": 1, "comuna_desc": "COMUNA 1"}, '
           '"geometry": {"type": "Polygon", "coordinates": [[[-58.4, -34.6], [-58.3, -34.6], [-58.3, -34.5], [-58.4, -34.6]]]}},'
           '{"type": "Feature", "properties": {"comuna_id": 2, "comuna_desc": "COMUNA 2"}, '
           '"geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[2, 2], [3, 2], [3, 3], [2, 2]]]]}}'
           ']}')
    with open(f"{scratch_dir}/layer.geojson", "w") as fh:
        fh.write(doc)
    rows = sorted(read_geojson_collection(spark, f"{scratch_dir}/layer.geojson",
                                          "comuna_id bigint, comuna_desc string").collect(),
                  key=lambda r: r.properties.comuna_id)
    assert [r.properties.comuna_desc for r in rows] == ["COMUNA 1", "COMUNA 2"]
    assert rows[0].geom.kind == "Polygon" and rows[0].geom.parts[0][0][:2] == [-58.4, -34.6]
    assert rows[1].geom.kind == "MultiPolygon" and len(rows[1].geom.parts) == 2


def test_small_side_checks_rows_and_bytes(spark):
    from cityreach.session import fits_broadcast, small_side

    df = spark.range(100).withColumn("pad", F.lit("x" * 100))
    assert fits_broadcast(df)
    assert not fits_broadcast(df, max_rows=10)
    assert not fits_broadcast(df, max_bytes=1000)
    joined = df.join(small_side(df.select("id")), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 100


def test_join_within_same_rows_when_the_index_is_shuffled(spark, sf001):
    pts = ads_plan.ads.flag_bad_coordinates(read_table(spark, sf001, "ad_register")).drop("needs_geocoding")
    idx = ads_plan.neighbourhood_index(read_table(spark, sf001, "neighbourhoods"))
    attrs = {"_pid": "barrio_id"}
    broadcast = spatial_join.join_within(pts, idx, attrs)
    shuffled = spatial_join.join_within(pts, idx, attrs, broadcast_rows=0)
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_thinned_rings_keep_their_places():
    # a spike of the outline holds the hole; thinning would cut the spike off and leave the hole outside
    outline = [0, 0, 10, 0, 10, 10, 5.2, 10, 5, 10.9, 4.8, 10, 0, 10, 0, 0]
    in_spike = [4.95, 10.1, 5.05, 10.1, 5.0, 10.3, 4.95, 10.1]
    across = [4.9, 9.5, 5.1, 9.5, 5.0, 10.3, 4.9, 9.5]
    deep = [4, 4, 6, 4, 6, 6, 4, 4]
    for hole, thinned in ((in_spike, False), (across, False), (deep, True)):
        parts = [[np.array(outline, float), np.array(hole, float)]]
        out, done = gk.simplify_parts(parts, 1.0)
        assert done == thinned and (len(out[0][0]) < len(outline)) == thinned


def test_an_index_grows_with_the_outline_not_with_its_buckets(spark):
    n = 2000
    ring = [c for k in range(n) for r in [0.05 + 0.01 * math.sin(40 * math.pi * k / n)]
            for c in (r * math.cos(2 * math.pi * k / n), r * math.sin(2 * math.pi * k / n))]
    layer = spark.createDataFrame([(1, ("Polygon", [[ring]]))], "id long, geom struct<kind:string,parts:array<array<array<double>>>>")
    index = spatial_join.layer_index(layer, "id", [])
    assert index.select(F.sum(F.size(F.col("_polys")[0]["edges"]))).first()[0] < 3 * n
    rng = random.Random(3)
    points = [(k, rng.uniform(-0.07, 0.07), rng.uniform(-0.07, 0.07)) for k in range(3000)]
    found = spatial_join.any_within(spark.createDataFrame(points, "k long, lat double, long double"), index, "inside")

    def inside(y, x):
        corners = list(zip(ring[::2], ring[1::2]))
        return sum((b > y) != (d > y) and x < (c - a) * (y - b) / (d - b) + a
                   for (a, b), (c, d) in zip(corners, corners[1:] + corners[:1])) % 2 == 1

    assert {r.k: r.inside for r in found.collect()} == {k: inside(y, x) for k, y, x in points}


def test_filters_on_polygons_do_not_decode_or_repair_them_again(spark, sf001, capsys):
    layer = layer_ops.repaired(spark.read.parquet(f"{sf001}/tracts.parquet")).where("geom is not null and status = 'ok'")
    layer.select("cod_indec", "geom", "n_vertices").explain()
    plan = capsys.readouterr().out
    assert plan.count("_decode_batch(") == 1 and plan.count("_repair_batch(") == 1

"""Geometry columns on Spark.

A geometry column is ``struct<kind:string, parts:array<array<array<double>>>>``:
parts, then rings (outer first), then a flat [x0, y0, x1, y1, ...] vertex array.
Coordinate transforms, bounding boxes and point-in-polygon tests are built-in
higher-order functions that run in the JVM; WKB decoding, ring validity, clipping
and simplification run in Arrow-batched pandas UDFs over the numpy kernels.
Functions that filters look at are marked as not deterministic: Spark then runs them once per row
and does not repeat them, each time in a Python process more per task, below every such filter.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityreach.functions import geomkernels as gk
from cityreach.functions.hexgrid import EARTH_RADIUS
from cityreach.session import ship_kernels

RING = T.ArrayType(T.DoubleType())
PARTS = T.ArrayType(T.ArrayType(RING))
GEOMETRY = T.StructType([T.StructField("kind", T.StringType()), T.StructField("parts", PARTS)])
EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])


def _parts_to_lists(parts):
    return [[np.asarray(r, dtype=np.float64).tolist() for r in rings] for rings in parts]


def _lists_to_parts(parts):
    return [[np.asarray(r, dtype=np.float64) for r in rings] for rings in parts]


# ---------------------------------------------------------------- Arrow-batched codecs
def _decode_batch(s: pd.Series) -> pd.DataFrame:
    kinds, parts = [], []
    for b in s:
        g = gk.decode_wkb(b)
        kinds.append(None if g is None else g[0])
        parts.append(None if g is None else _parts_to_lists(g[1]))
    return pd.DataFrame({"kind": kinds, "parts": parts})


def _encode_batch(kind: pd.Series, parts: pd.Series) -> pd.Series:
    out = []
    for k, p in zip(kind, parts):
        out.append(None if k is None or p is None else gk.encode_wkb(k, _lists_to_parts(p)))
    return pd.Series(out, dtype=object)


def from_wkb(c: Column) -> Column:
    """Decode a WKB column into a geometry struct; null or empty WKB gives a null struct."""
    ship_kernels()
    dec = F.pandas_udf(_decode_batch, GEOMETRY).asNondeterministic()(c)
    return F.get(F.filter(F.array(dec), lambda g: g["parts"].isNotNull()), 0)


def to_wkb(geom: Column) -> Column:
    """Encode a geometry struct as little-endian WKB."""
    ship_kernels()
    return F.pandas_udf(_encode_batch, T.BinaryType())(geom["kind"], geom["parts"])


def make_geometry(kind: Column, parts: Column) -> Column:
    return F.when(parts.isNotNull(), F.struct(kind.alias("kind"), parts.alias("parts")))


# ---------------------------------------------------------------- coordinate transforms
def _map_vertices(parts: Column, fx, fy) -> Column:
    return F.transform(
        parts,
        lambda rings: F.transform(
            rings, lambda ring: F.transform(ring, lambda v, i: F.when(i % 2 == 0, fx(v)).otherwise(fy(v)))
        ),
    )


def parts_to_degrees(parts: Column) -> Column:
    """EPSG:3857 metres to EPSG:4326 degrees, vertex by vertex."""
    return _map_vertices(
        parts,
        lambda x: F.degrees(x / F.lit(EARTH_RADIUS)),
        lambda y: F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2)),
    )


def parts_to_mercator(parts: Column) -> Column:
    """EPSG:4326 degrees to EPSG:3857 metres, vertex by vertex."""
    return _map_vertices(
        parts,
        lambda lon: F.lit(EARTH_RADIUS) * F.radians(lon),
        lambda lat: F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)),
    )


def geometry_to_4326(geom: Column, srid: Column) -> Column:
    """Bring a geometry to degrees; a missing srid means it already is."""
    return F.when(
        geom.isNotNull(),
        F.struct(
            geom["kind"].alias("kind"),
            F.when(F.coalesce(srid, F.lit(4326)) == 3857, parts_to_degrees(geom["parts"]))
            .otherwise(geom["parts"])
            .alias("parts"),
        ),
    )


# ---------------------------------------------------------------- measures
def _xs(parts: Column) -> Column:
    return F.flatten(F.transform(F.flatten(parts), lambda r: F.filter(r, lambda v, i: i % 2 == 0)))


def _ys(parts: Column) -> Column:
    return F.flatten(F.transform(F.flatten(parts), lambda r: F.filter(r, lambda v, i: i % 2 == 1)))


def bbox(parts: Column) -> Column:
    """struct(minx, miny, maxx, maxy) of every vertex."""
    xs, ys = _xs(parts), _ys(parts)
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )


def ring_edges(parts: Column) -> Column:
    """Every ring edge of every part, the closing edge included, as array<struct<x1,y1,x2,y2>>."""

    def edges(r: Column) -> Column:
        n = F.size(r) / 2

        def edge(i: Column) -> Column:
            j = (i + 1) % n.cast("int")
            return F.struct(
                r[i * 2].alias("x1"), r[i * 2 + 1].alias("y1"), r[j * 2].alias("x2"), r[j * 2 + 1].alias("y2")
            )

        return F.when(F.size(r) >= 2, F.transform(F.sequence(F.lit(0), (n - 1).cast("int")), edge)).otherwise(
            F.array().cast(T.ArrayType(EDGE))
        )

    return F.flatten(F.transform(F.flatten(parts), edges))


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd ray casting; points on any edge are outside. Holes and parts count alike."""

    def on_edge(e: Column) -> Column:
        cross = (px - e["x1"]) * (e["y2"] - e["y1"]) - (py - e["y1"]) * (e["x2"] - e["x1"])
        return (
            (cross == 0)
            & (px >= F.least(e["x1"], e["x2"]))
            & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"]))
            & (py <= F.greatest(e["y1"], e["y2"]))
        )

    def crosses(e: Column) -> Column:
        spans = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return spans & (px < x_at)

    n_cross = F.size(F.filter(edges, crosses))
    return (~F.exists(edges, on_edge)) & (n_cross % 2 == 1)


def edges_in_strip(edges: Column, y0: Column, y1: Column) -> Column:
    """Edges that reach into y0 to y1."""
    return F.filter(edges, lambda e: (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1))


def edges_beside_box(edges: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """A few upright edges at x1 that a +x ray from the left of x1, within y0 to y1, crosses as often, odd or even, as
    it crosses all edges that lie wholly to the right of x1.

    Such edges count by their ends' y alone, and an outline that goes on from edge to edge leaves nothing to count
    where they meet.
    """
    def held(y: Column) -> Column:
        return F.least(F.greatest(y, y0), y1)

    beyond = F.filter(edges, lambda e: F.least(e["x1"], e["x2"]) > x1)
    ends = F.array_sort(F.flatten(F.transform(beyond, lambda e: F.array(held(e["y1"]), held(e["y2"])))))

    def without_pairs(kept: Column, y: Column) -> Column:
        return F.when(F.get(kept, F.size(kept) - 1) == y, F.slice(kept, F.lit(1), F.size(kept) - 1)).otherwise(
            F.concat(kept, F.array(y)))

    def upright(kept: Column) -> Column:
        edge = F.transform(kept, lambda y, i: F.struct(x1.alias("x1"), y.alias("y1"), x1.alias("x2"), F.get(kept, i + 1).alias("y2")))
        return F.filter(edge, lambda e, i: i % 2 == 0)

    return F.aggregate(ends, F.array().cast("array<double>"), without_pairs, upright)


def edges_near_box(edges: Column, x0: Column, x1: Column) -> Column:
    """Edges that reach into x0 to x1."""
    return F.filter(edges, lambda e: (F.greatest(e["x1"], e["x2"]) >= x0) & (F.least(e["x1"], e["x2"]) <= x1))


# ---------------------------------------------------------------- Python-side measures
def _repair_batch(kind: pd.Series, parts: pd.Series) -> pd.DataFrame:
    out_parts, status, area, n_vert = [], [], [], []
    for k, p in zip(kind, parts):
        if p is None:
            out_parts.append(None)
            status.append("null")
            area.append(None)
            n_vert.append(None)
            continue
        fixed = gk.repair_parts(_lists_to_parts(p))
        out_parts.append(_parts_to_lists(fixed))
        status.append("ok" if gk.parts_valid(fixed) else "invalid")
        area.append(gk.parts_area(fixed))
        n_vert.append(int(sum(max(len(rings[0]) // 2 - 1, 0) for rings in fixed if rings)))
    return pd.DataFrame({"parts": out_parts, "status": status, "area": area, "n_vertices": n_vert})


REPAIRED = T.StructType(
    [
        T.StructField("parts", PARTS),
        T.StructField("status", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("n_vertices", T.IntegerType()),
    ]
)


def repair(geom: Column) -> Column:
    """Close rings, drop repeated vertices, orient rings; report status, area and vertex count.

    status is 'null', 'invalid' (a ring crosses itself) or 'ok'; area is in the
    geometry's own units with holes subtracted.
    """
    ship_kernels()
    return F.pandas_udf(_repair_batch, REPAIRED).asNondeterministic()(geom["kind"], geom["parts"])


def _wkb_centroid_batch(wkb: pd.Series) -> pd.DataFrame:
    kinds, xs, ys, lons, lats = [], [], [], [], []
    for b in wkb:
        g = gk.decode_wkb(b)
        if g is None:
            kinds.append(None)
            xs.append(None)
            ys.append(None)
            lons.append(None)
            lats.append(None)
            continue
        merc = [[gk.ring_to_mercator(r) for r in rings] for rings in g[1]]
        x, y = gk.centroid_xy(g[0], merc)
        if g[0] == "Point":
            lon, lat = float(g[1][0][0][0]), float(g[1][0][0][1])
        else:
            lon, lat = gk.point_to_degrees(x, y)
        kinds.append(g[0])
        xs.append(x)
        ys.append(y)
        lons.append(lon)
        lats.append(lat)
    return pd.DataFrame({"kind": kinds, "x": xs, "y": ys, "lon": lons, "lat": lats})


KIND_XY = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in ("x", "y", "lon", "lat")]
)


def wkb_mercator_centroid(wkb: Column) -> Column:
    """Geometry type, web-mercator centroid (x, y) and the same point in degrees (lon, lat).

    The input is WKB in degrees. A point keeps its own degrees exactly; other shapes are measured in web-mercator.
    """
    ship_kernels()
    return F.pandas_udf(_wkb_centroid_batch, KIND_XY)(wkb)


def _simplify_batch(parts: pd.Series, tol: pd.Series) -> pd.DataFrame:
    out, n_in, n_out = [], [], []
    for p, t in zip(parts, tol):
        if p is None:
            out.append(None)
            n_in.append(None)
            n_out.append(None)
            continue
        src = _lists_to_parts(p)
        simp, _ = gk.simplify_parts(src, float(t))
        out.append(_parts_to_lists(simp))
        n_in.append(int(sum(len(r) // 2 for rings in src for r in rings)))
        n_out.append(int(sum(len(r) // 2 for rings in simp for r in rings)))
    return pd.DataFrame({"parts": out, "n_in": n_in, "n_out": n_out})


SIMPLIFIED = T.StructType(
    [T.StructField("parts", PARTS), T.StructField("n_in", T.IntegerType()), T.StructField("n_out", T.IntegerType())]
)


def simplify(parts: Column, tolerance: float) -> Column:
    """Douglas-Peucker per ring, falling back to the input when the result is invalid."""
    ship_kernels()
    return F.pandas_udf(_simplify_batch, SIMPLIFIED)(parts, F.lit(float(tolerance)))

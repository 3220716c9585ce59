"""Planar hexagon grid on web-mercator, expressed as Spark column arithmetic.

Cells are pointy-top hexagons in EPSG:3857 metres. Resolution 9 has an edge of
245 m on the mercator plane (about 0.105 km2 on the ground at the city's
latitude); every coarser level multiplies the edge by sqrt(7). A cell id packs
(resolution, q, r) axial coordinates into one long and is written as lower-case
hex text. The grid sits behind five functions (cell, centre, boundary, disk,
parent) so another hierarchical grid can replace it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0
BASE_RESOLUTION = 9
BASE_EDGE_M = 245.0
_OFFSET = 1 << 25
_SQRT3 = math.sqrt(3.0)

# Axial offsets of the six neighbours of a cell.
NEIGHBOUR_OFFSETS = [(1, 0), (1, -1), (0, -1), (-1, 0), (-1, 1), (0, 1)]


def edge_length(resolution: int) -> float:
    """Hexagon edge in mercator metres at ``resolution``."""
    return BASE_EDGE_M * math.sqrt(7.0) ** (BASE_RESOLUTION - resolution)


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def lon_from_x(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS))


def lat_from_y(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def _pack(resolution: int, q: Column, r: Column) -> Column:
    packed = (
        F.shiftleft(F.lit(resolution).cast("long"), 52)
        + F.shiftleft((q + F.lit(_OFFSET)).cast("long"), 26)
        + (r + F.lit(_OFFSET)).cast("long")
    )
    return F.lower(F.hex(packed))


def axial_from_xy(x: Column, y: Column, resolution: int) -> tuple[Column, Column]:
    """Axial (q, r) of the hexagon holding mercator point (x, y), by cube rounding."""
    s = edge_length(resolution)
    qf = (x * F.lit(_SQRT3 / 3.0) - y / F.lit(3.0)) / F.lit(s)
    rf = (y * F.lit(2.0 / 3.0)) / F.lit(s)
    sf = -qf - rf
    rq, rr, rs = (F.floor(v + F.lit(0.5)) for v in (qf, rf, sf))
    dq, dr, ds = F.abs(rq - qf), F.abs(rr - rf), F.abs(rs - sf)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return q.cast("long"), r.cast("long")


def cell_from_xy(x: Column, y: Column, resolution: int = BASE_RESOLUTION) -> Column:
    q, r = axial_from_xy(x, y, resolution)
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(_pack(resolution, q, r))


def cell_of(lat: Column, lon: Column, resolution: int = BASE_RESOLUTION) -> Column:
    """Cell id of a WGS84 point; null when either coordinate is null."""
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    x = F.when(ok, mercator_x(lon))
    y = F.when(ok, mercator_y(lat))
    return F.when(ok, cell_from_xy(x, y, resolution))


def _unpacked(cell: Column) -> tuple[Column, Column, Column, Column]:
    """(valid, resolution, q, r) of a cell id; invalid text gives valid = false."""
    n = F.conv(cell, 16, 10).try_cast("long")
    res = F.shiftright(n, 52)
    q = F.shiftright(n, 26).bitwiseAND(F.lit((1 << 26) - 1)) - F.lit(_OFFSET)
    r = n.bitwiseAND(F.lit((1 << 26) - 1)) - F.lit(_OFFSET)
    valid = (
        n.isNotNull()
        & res.between(0, 15)
        & (F.lower(F.hex(n)) == cell)
        & cell.rlike("^[0-9a-f]+$")
    )
    return F.coalesce(valid, F.lit(False)), res, q, r


def cell_resolution(cell: Column) -> Column:
    valid, res, _, _ = _unpacked(cell)
    return F.when(valid, res.cast("int"))


def centre_xy(cell: Column, resolution: int = BASE_RESOLUTION) -> tuple[Column, Column]:
    """Mercator centre of a cell id at a known resolution."""
    valid, res, q, r = _unpacked(cell)
    s = F.lit(edge_length(resolution))
    ok = valid & (res == F.lit(resolution))
    x = F.when(ok, s * F.lit(_SQRT3) * (q + r / F.lit(2.0)))
    y = F.when(ok, s * F.lit(1.5) * r)
    return x, y


def centre_latlon(cell: Column, resolution: int = BASE_RESOLUTION) -> tuple[Column, Column]:
    x, y = centre_xy(cell, resolution)
    return lat_from_y(y), lon_from_x(x)


def boundary_xy(cell: Column, resolution: int = BASE_RESOLUTION) -> Column:
    """Closed counter-clockwise ring of the cell as a flat [x0, y0, x1, y1, ...] array."""
    cx, cy = centre_xy(cell, resolution)
    s = edge_length(resolution)
    coords = []
    for k in list(range(6)) + [0]:
        ang = math.radians(30 + 60 * k)
        coords.append(cx + F.lit(s * math.cos(ang)))
        coords.append(cy + F.lit(s * math.sin(ang)))
    return F.when(cx.isNotNull(), F.array(*coords))


def disk(cell: Column, k: int = 1) -> Column:
    """Array of the cells within ``k`` steps of ``cell``, itself included."""
    valid, res, q, r = _unpacked(cell)
    offsets = [(dq, dr) for dq in range(-k, k + 1) for dr in range(-k, k + 1) if abs(dq + dr) <= k]
    members = []
    for dq, dr in offsets:
        packed = (
            F.shiftleft(res, 52)
            + F.shiftleft(q + F.lit(dq + _OFFSET), 26)
            + (r + F.lit(dr + _OFFSET))
        )
        members.append(F.lower(F.hex(packed)))
    return F.when(valid, F.array(*members))


def parent(cell: Column, resolution: int, parent_resolution: int) -> Column:
    """Cell at ``parent_resolution`` holding the centre of ``cell``; invalid ids give null."""
    cx, cy = centre_xy(cell, resolution)
    return F.when(cx.isNotNull(), cell_from_xy(cx, cy, parent_resolution))


def cells_covering_box(minx: Column, miny: Column, maxx: Column, maxy: Column,
                       resolution: int = BASE_RESOLUTION) -> Column:
    """Array of every cell whose hexagon can touch the mercator box (a small superset)."""
    s = edge_length(resolution)
    row_h = 1.5 * s
    col_w = _SQRT3 * s
    rmin = F.floor(miny / F.lit(row_h)).cast("long") - 1
    rmax = F.ceil(maxy / F.lit(row_h)).cast("long") + 1

    def row(r: Column) -> Column:
        qmin = F.floor(minx / F.lit(col_w) - r / F.lit(2.0)).cast("long") - 1
        qmax = F.ceil(maxx / F.lit(col_w) - r / F.lit(2.0)).cast("long") + 1
        return F.transform(F.sequence(qmin, qmax), lambda q: _pack(resolution, q, r))

    return F.flatten(F.transform(F.sequence(rmin, rmax), row))


# ---------------------------------------------------------------- staged DataFrame forms
# The column functions above inline every intermediate wherever it is used, which
# multiplies the work per row; these forms add each intermediate once as a column
# (the optimizer keeps such projections apart when a value is used more than once).
def _staged_cell(df, x: str, y: str, out: str, resolution: int, valid):
    s = edge_length(resolution)
    tmp = ["_hx_qf", "_hx_rf", "_hx_sf", "_hx_rq", "_hx_rr", "_hx_rs", "_hx_dq", "_hx_dr", "_hx_ds", "_hx_q", "_hx_r"]
    c = F.col
    df = df.withColumn("_hx_qf", (c(x) * F.lit(_SQRT3 / 3.0) - c(y) / F.lit(3.0)) / F.lit(s))
    df = df.withColumn("_hx_rf", c(y) * F.lit(2.0 / 3.0) / F.lit(s))
    df = df.withColumn("_hx_sf", -c("_hx_qf") - c("_hx_rf"))
    for a, b in (("q", "qf"), ("r", "rf"), ("s", "sf")):
        df = df.withColumn(f"_hx_r{a}", F.floor(c(f"_hx_{b}") + F.lit(0.5)))
    for a, b in (("q", "qf"), ("r", "rf"), ("s", "sf")):
        df = df.withColumn(f"_hx_d{a}", F.abs(c(f"_hx_r{a}") - c(f"_hx_{b}")))
    q_wins = (c("_hx_dq") > c("_hx_dr")) & (c("_hx_dq") > c("_hx_ds"))
    df = df.withColumn("_hx_q", F.when(q_wins, -c("_hx_rr") - c("_hx_rs")).otherwise(c("_hx_rq")).cast("long"))
    df = df.withColumn("_hx_r", F.when(q_wins, c("_hx_rr")).when(c("_hx_dr") > c("_hx_ds"), -c("_hx_rq") - c("_hx_rs"))
                       .otherwise(c("_hx_rr")).cast("long"))
    df = df.withColumn(out, F.when(valid, _pack(resolution, c("_hx_q"), c("_hx_r"))))
    return df.drop(*tmp)


def with_cell(df, lat: str, lon: str, out: str = "cell", resolution: int = BASE_RESOLUTION):
    """Adds ``out``: the cell of WGS84 point (lat, lon); null when either is null or NaN."""
    ok = F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon))
    df = df.withColumn("_hx_x", F.when(ok, mercator_x(F.col(lon)))).withColumn("_hx_y", F.when(ok, mercator_y(F.col(lat))))
    return _staged_cell(df, "_hx_x", "_hx_y", out, resolution, F.col("_hx_x").isNotNull()).drop("_hx_x", "_hx_y")


def with_known_cell(df, lat: str, lon: str, out: str = "cell", resolution: int = BASE_RESOLUTION):
    """Like ``with_cell``, without the rows that get no cell.

    They are told by their points. Spark would move a test of the cell itself to where the rows are read, with all steps
    to the cell written out in it many times over.
    """
    known = (F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon))
             & mercator_y(F.col(lat)).isNotNull())
    return with_cell(df.where(known), lat, lon, out, resolution)


def with_centre(df, cell: str, x_out: str, y_out: str, resolution: int = BASE_RESOLUTION):
    """Adds the mercator centre of a cell id at ``resolution``; invalid ids or other resolutions give null."""
    df = df.withColumn("_hx_n", F.conv(F.col(cell), 16, 10).try_cast("long"))
    n = F.col("_hx_n")
    valid = (n.isNotNull() & (F.shiftright(n, 52) == F.lit(resolution)) & (F.lower(F.hex(n)) == F.col(cell))
             & F.col(cell).rlike("^[0-9a-f]+$"))
    df = df.withColumn("_hx_ok", F.coalesce(valid, F.lit(False)))
    df = df.withColumn("_hx_cq", F.shiftright(n, 26).bitwiseAND(F.lit((1 << 26) - 1)) - F.lit(_OFFSET))
    df = df.withColumn("_hx_cr", n.bitwiseAND(F.lit((1 << 26) - 1)) - F.lit(_OFFSET))
    s = F.lit(edge_length(resolution))
    df = df.withColumn(x_out, F.when(F.col("_hx_ok"), s * F.lit(_SQRT3) * (F.col("_hx_cq") + F.col("_hx_cr") / F.lit(2.0))))
    df = df.withColumn(y_out, F.when(F.col("_hx_ok"), s * F.lit(1.5) * F.col("_hx_cr")))
    return df.drop("_hx_n", "_hx_ok", "_hx_cq", "_hx_cr")


def with_parent(df, cell: str, out: str, resolution: int, parent_resolution: int):
    """Adds ``out``: the cell at ``parent_resolution`` holding the centre of ``cell``; invalid ids give null."""
    df = with_centre(df, cell, "_hx_px", "_hx_py", resolution)
    df = _staged_cell(df, "_hx_px", "_hx_py", out, parent_resolution, F.col("_hx_px").isNotNull())
    return df.drop("_hx_px", "_hx_py")


def with_axial(df, cell: str, prefix: str = "_ax"):
    """Adds ``{prefix}_res``, ``{prefix}_q``, ``{prefix}_r`` of a cell id, all null when it is invalid."""
    df = df.withColumn(f"{prefix}_n", F.conv(F.col(cell), 16, 10).try_cast("long"))
    n = F.col(f"{prefix}_n")
    valid = F.coalesce(n.isNotNull() & F.shiftright(n, 52).between(0, 15) & (F.lower(F.hex(n)) == F.col(cell))
                       & F.col(cell).rlike("^[0-9a-f]+$"), F.lit(False))
    df = df.withColumn(f"{prefix}_res", F.when(valid, F.shiftright(n, 52)))
    df = df.withColumn(f"{prefix}_q", F.when(valid, F.shiftright(n, 26).bitwiseAND(F.lit((1 << 26) - 1)) - F.lit(_OFFSET)))
    df = df.withColumn(f"{prefix}_r", F.when(valid, n.bitwiseAND(F.lit((1 << 26) - 1)) - F.lit(_OFFSET)))
    return df.drop(f"{prefix}_n")


def disk_from_axial(res: Column, q: Column, r: Column, k: int = 1) -> Column:
    """Array of the cell ids within ``k`` steps of axial (q, r), the cell itself included."""
    offsets = [(dq, dr) for dq in range(-k, k + 1) for dr in range(-k, k + 1) if abs(dq + dr) <= k]
    members = [
        F.lower(F.hex(F.shiftleft(res, 52) + F.shiftleft(q + F.lit(dq + _OFFSET), 26) + (r + F.lit(dr + _OFFSET))))
        for dq, dr in offsets
    ]
    return F.when(q.isNotNull(), F.array(*members))


def boundary_from_centre(cx: Column, cy: Column, resolution: int = BASE_RESOLUTION) -> Column:
    """Closed counter-clockwise hexagon ring [x0, y0, ...] around a mercator centre."""
    s = edge_length(resolution)
    coords = []
    for k in list(range(6)) + [0]:
        ang = math.radians(30 + 60 * k)
        coords.append(cx + F.lit(s * math.cos(ang)))
        coords.append(cy + F.lit(s * math.sin(ang)))
    return F.when(cx.isNotNull(), F.array(*coords))

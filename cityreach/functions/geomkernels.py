"""Numpy geometry kernels run inside Arrow-batched Python tasks.

A geometry is (kind, parts): kind is 'Point', 'Polygon' or 'MultiPolygon'; parts is
a list of polygons, each a list of rings, each ring a flat float array
[x0, y0, x1, y1, ...] with the outer ring first. A point is one part with one
one-vertex ring. This module imports only numpy and the standard library so it can
be shipped to Python workers by value.
"""

from __future__ import annotations

import struct

import numpy as np

_KIND_CODES = {1: "Point", 3: "Polygon", 6: "MultiPolygon"}
_CODE_OF = {v: k for k, v in _KIND_CODES.items()}


# ---------------------------------------------------------------- WKB codec
def _read_polygon(buf: bytes, off: int, end: str):
    (n_rings,) = struct.unpack_from(end + "I", buf, off)
    off += 4
    rings = []
    for _ in range(n_rings):
        (n_pts,) = struct.unpack_from(end + "I", buf, off)
        off += 4
        arr = np.frombuffer(buf, dtype=end + "f8", count=2 * n_pts, offset=off).astype(np.float64)
        off += 16 * n_pts
        rings.append(arr)
    return rings, off


def decode_wkb(buf):
    """WKB (either byte order, 2D) to (kind, parts); None for null or empty input."""
    if buf is None:
        return None
    buf = bytes(buf)
    if len(buf) < 5:
        return None
    end = "<" if buf[0] == 1 else ">"
    (code,) = struct.unpack_from(end + "I", buf, 1)
    code = code % 1000
    off = 5
    if code == 1:
        x, y = struct.unpack_from(end + "dd", buf, off)
        return "Point", [[np.array([x, y], dtype=np.float64)]]
    if code == 3:
        rings, _ = _read_polygon(buf, off, end)
        return "Polygon", [rings]
    if code == 6:
        (n_parts,) = struct.unpack_from(end + "I", buf, off)
        off += 4
        parts = []
        for _ in range(n_parts):
            pend = "<" if buf[off] == 1 else ">"
            off += 5
            rings, off = _read_polygon(buf, off, pend)
            parts.append(rings)
        return "MultiPolygon", parts
    raise ValueError(f"unsupported WKB geometry type {code}")


def _write_polygon(rings) -> bytes:
    out = [struct.pack("<I", len(rings))]
    for ring in rings:
        ring = np.asarray(ring, dtype=np.float64)
        out.append(struct.pack("<I", len(ring) // 2))
        out.append(ring.astype("<f8").tobytes())
    return b"".join(out)


def encode_wkb(kind, parts):
    """(kind, parts) to little-endian WKB; None stays None."""
    if kind is None or parts is None:
        return None
    if kind == "Point":
        x, y = parts[0][0][0], parts[0][0][1]
        return struct.pack("<BIdd", 1, 1, float(x), float(y))
    if kind == "Polygon":
        body = _write_polygon(parts[0]) if parts else struct.pack("<I", 0)
        return struct.pack("<BI", 1, 3) + body
    if kind == "MultiPolygon":
        out = [struct.pack("<BII", 1, 6, len(parts))]
        for rings in parts:
            out.append(struct.pack("<BI", 1, 3) + _write_polygon(rings))
        return b"".join(out)
    raise ValueError(f"unsupported geometry kind {kind}")


# ---------------------------------------------------------------- rings
def ring_xy(ring) -> np.ndarray:
    return np.asarray(ring, dtype=np.float64).reshape(-1, 2)


def signed_area(pts: np.ndarray) -> float:
    """Shoelace signed area of an (n, 2) ring, open or closed; positive when counter-clockwise."""
    if len(pts) < 3:
        return 0.0
    # shift to the first vertex: large web-mercator coordinates would cancel badly
    x, y = pts[:, 0] - pts[0, 0], pts[:, 1] - pts[0, 1]
    xn, yn = np.roll(x, -1), np.roll(y, -1)
    return float(np.sum(x * yn - xn * y) / 2.0)


def repair_ring(ring, outer: bool) -> np.ndarray:
    """Drop consecutive repeated vertices, close the ring and orient it (outer CCW, holes CW)."""
    pts = ring_xy(ring)
    if len(pts) == 0:
        return pts.reshape(-1)
    keep = np.ones(len(pts), dtype=bool)
    keep[1:] = np.any(pts[1:] != pts[:-1], axis=1)
    pts = pts[keep]
    if len(pts) > 1 and np.all(pts[0] == pts[-1]):
        pts = pts[:-1]
    a = signed_area(pts)
    if (outer and a < 0) or (not outer and a > 0):
        pts = pts[::-1]
    if len(pts):
        pts = np.vstack([pts, pts[:1]])
    return pts.reshape(-1)


def repair_parts(parts):
    return [[repair_ring(r, i == 0) for i, r in enumerate(rings)] for rings in parts]


def _segments_cross(p1, p2, p3, p4) -> bool:
    """True when closed segments p1p2 and p3p4 share a point."""

    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return 0 if v == 0 else (1 if v > 0 else -1)

    def on_seg(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = orient(p1, p2, p3), orient(p1, p2, p4), orient(p3, p4, p1), orient(p3, p4, p2)
    if o1 != o2 and o3 != o4:
        return True
    if o1 == 0 and on_seg(p1, p2, p3):
        return True
    if o2 == 0 and on_seg(p1, p2, p4):
        return True
    if o3 == 0 and on_seg(p3, p4, p1):
        return True
    if o4 == 0 and on_seg(p3, p4, p2):
        return True
    return False


def ring_self_intersects(ring) -> bool:
    """True when a closed ring touches or crosses itself away from shared vertices."""
    pts = ring_xy(ring)
    if len(pts) > 1 and np.all(pts[0] == pts[-1]):
        pts = pts[:-1]
    n = len(pts)
    if n < 3:
        return True
    segs = [(pts[i], pts[(i + 1) % n]) for i in range(n)]
    mins = np.minimum(pts, np.roll(pts, -1, axis=0))
    maxs = np.maximum(pts, np.roll(pts, -1, axis=0))
    for i in range(n):
        # candidate segments whose boxes overlap segment i, skipping its neighbours
        cand = np.nonzero(
            (mins[:, 0] <= maxs[i, 0]) & (maxs[:, 0] >= mins[i, 0])
            & (mins[:, 1] <= maxs[i, 1]) & (maxs[:, 1] >= mins[i, 1])
        )[0]
        for j in cand:
            if j <= i + 1 or (i == 0 and j == n - 1):
                continue
            if _segments_cross(segs[i][0], segs[i][1], segs[j][0], segs[j][1]):
                return True
    return False


def parts_valid(parts) -> bool:
    return all(not ring_self_intersects(r) for rings in parts for r in rings)


def parts_area(parts) -> float:
    """Area with holes subtracted, whatever the ring orientation."""
    total = 0.0
    for rings in parts:
        for i, r in enumerate(rings):
            a = abs(signed_area(ring_xy(r)))
            total += a if i == 0 else -a
    return total


# ---------------------------------------------------------------- clipping
def clip_ring_convex(subject: np.ndarray, clip: np.ndarray) -> np.ndarray:
    """Sutherland-Hodgman: clip an (n, 2) ring by a counter-clockwise convex (m, 2) ring."""
    out = subject
    m = len(clip)
    for k in range(m):
        if len(out) == 0:
            break
        a, b = clip[k], clip[(k + 1) % m]
        ex, ey = b[0] - a[0], b[1] - a[1]
        side = ex * (out[:, 1] - a[1]) - ey * (out[:, 0] - a[0])
        inside = side >= 0
        prev = np.roll(out, 1, axis=0)
        prev_side = np.roll(side, 1)
        prev_inside = np.roll(inside, 1)
        res = []
        for i in range(len(out)):
            if inside[i]:
                if not prev_inside[i]:
                    t = prev_side[i] / (prev_side[i] - side[i])
                    res.append(prev[i] + t * (out[i] - prev[i]))
                res.append(out[i])
            elif prev_inside[i]:
                t = prev_side[i] / (prev_side[i] - side[i])
                res.append(prev[i] + t * (out[i] - prev[i]))
        out = np.array(res, dtype=np.float64).reshape(-1, 2)
    return out


def clipped_area(parts, hexagon: np.ndarray) -> float:
    """Area of the polygon parts inside a convex hexagon; holes subtracted.

    Work is done relative to the hexagon's first vertex to keep precision.
    """
    origin = hexagon[0].copy()
    hexagon = hexagon - origin
    total = 0.0
    for rings in parts:
        for i, r in enumerate(rings):
            pts = ring_xy(r) - origin
            if len(pts) > 1 and np.all(pts[0] == pts[-1]):
                pts = pts[:-1]
            a = abs(signed_area(clip_ring_convex(pts, hexagon)))
            total += a if i == 0 else -a
    return max(total, 0.0)


# ---------------------------------------------------------------- simplification
def _dp_keep(pts: np.ndarray, tol: float) -> np.ndarray:
    n = len(pts)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        a, b = pts[i], pts[j]
        seg = pts[i + 1 : j]
        d = b - a
        L2 = float(d @ d)
        if L2 == 0:
            dist = np.hypot(seg[:, 0] - a[0], seg[:, 1] - a[1])
        else:
            t = np.clip(((seg - a) @ d) / L2, 0.0, 1.0)
            proj = a + t[:, None] * d
            dist = np.hypot(seg[:, 0] - proj[:, 0], seg[:, 1] - proj[:, 1])
        k = int(np.argmax(dist))
        if dist[k] > tol:
            keep[i + 1 + k] = True
            stack.append((i, i + 1 + k))
            stack.append((i + 1 + k, j))
    return keep


def simplify_ring(ring, tol: float) -> np.ndarray:
    """Douglas-Peucker on a closed ring, split at the vertex farthest from the first one."""
    pts = ring_xy(ring)
    closed = len(pts) > 1 and np.all(pts[0] == pts[-1])
    core = pts[:-1] if closed else pts
    if len(core) <= 4:
        return ring_xy(ring).reshape(-1)
    far = int(np.argmax(np.hypot(core[:, 0] - core[0, 0], core[:, 1] - core[0, 1])))
    first = _dp_keep(core[: far + 1], tol)
    second = _dp_keep(np.vstack([core[far:], core[:1]]), tol)
    keep = np.concatenate([first[:-1], second[:-1]])
    out = core[keep]
    if len(out) < 3:
        return ring_xy(ring).reshape(-1)
    return np.vstack([out, out[:1]]).reshape(-1)


def _inside(point: np.ndarray, ring: np.ndarray) -> bool:
    """Even-odd test of a point against an (n, 2) ring."""
    after = np.roll(ring, -1, axis=0)
    level = (ring[:, 1] > point[1]) != (after[:, 1] > point[1])
    a, b = ring[level], after[level]
    at = a[:, 0] + (point[1] - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])
    return bool(np.count_nonzero(point[0] < at) % 2)


def _rings_meet(a: np.ndarray, b: np.ndarray) -> bool:
    """True when two (n, 2) rings share a point."""
    a, b = np.vstack([a, a[:1]]), np.vstack([b, b[:1]])
    low, high = np.minimum(b[:-1], b[1:]), np.maximum(b[:-1], b[1:])
    for p, q in zip(a[:-1], a[1:]):
        near = np.flatnonzero(np.all((low <= np.maximum(p, q)) & (high >= np.minimum(p, q)), axis=1))
        if any(_segments_cross(p, q, b[k], b[k + 1]) for k in near):
            return True
    return False


def rings_lie_as_before(before, after) -> bool:
    """True when no two rings of ``after`` meet and each lies inside the same others as in ``before``.

    Both hold the same rings in the same order, each beginning with the same vertex.
    """
    old, new = ([ring_xy(r) for rings in parts for r in rings] for parts in (before, after))
    for i in range(len(new)):
        for j in range(len(new)):
            if i != j and _inside(new[i][0], new[j]) != _inside(old[i][0], old[j]) or i < j and _rings_meet(new[i], new[j]):
                return False
    return True


def simplify_parts(parts, tol: float):
    """Simplified parts, or the input when the result would be invalid."""
    out = [[simplify_ring(r, tol) for r in rings] for rings in parts]
    if not parts_valid(out) or any(len(r) < 8 for rings in out for r in rings) or not rings_lie_as_before(parts, out):
        return parts, False
    return out, True


# ---------------------------------------------------------------- hulls
def convex_hull(points: np.ndarray) -> np.ndarray:
    """Monotone-chain convex hull, counter-clockwise, open (no repeated first vertex)."""
    pts = np.unique(np.asarray(points, dtype=np.float64).reshape(-1, 2), axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1], dtype=np.float64)


def buffered_hull(points: np.ndarray, distance: float, sides: int = 64) -> np.ndarray:
    """Convex hull of points grown by ``distance`` (Minkowski sum with a regular polygon)."""
    ang = 2 * np.pi * np.arange(sides) / sides
    disc = np.stack([np.cos(ang), np.sin(ang)], axis=1) * distance
    hull = convex_hull(points)
    grown = (hull[:, None, :] + disc[None, :, :]).reshape(-1, 2)
    return convex_hull(grown)


# ---------------------------------------------------------------- projections and centroids
EARTH_RADIUS = 6378137.0


def ring_to_mercator(ring) -> np.ndarray:
    """Flat degree ring [lon, lat, ...] to flat web-mercator metres."""
    pts = ring_xy(ring)
    x = EARTH_RADIUS * np.radians(pts[:, 0])
    y = EARTH_RADIUS * np.log(np.tan(np.pi / 4 + np.radians(pts[:, 1]) / 2))
    return np.stack([x, y], axis=1).reshape(-1)


def point_to_degrees(x: float, y: float) -> tuple[float, float]:
    """Web-mercator metres to (lon, lat) degrees."""
    lon = float(np.degrees(x / EARTH_RADIUS))
    lat = float(np.degrees(2.0 * np.arctan(np.exp(y / EARTH_RADIUS)) - np.pi / 2))
    return lon, lat


def centroid_xy(kind, parts):
    """Area-weighted centroid with holes subtracted; a point is itself; degenerate shapes use the vertex mean."""
    if kind == "Point":
        return float(parts[0][0][0]), float(parts[0][0][1])
    a_tot = cx = cy = 0.0
    for rings in parts:
        for i, r in enumerate(rings):
            pts = ring_xy(r)
            if len(pts) > 1 and np.all(pts[0] == pts[-1]):
                pts = pts[:-1]
            if len(pts) < 3:
                continue
            x, y = pts[:, 0], pts[:, 1]
            xn, yn = np.roll(x, -1), np.roll(y, -1)
            cr = x * yn - xn * y
            a = cr.sum() / 2.0
            # outer rings add and holes subtract, whatever their orientation
            s = (1.0 if i == 0 else -1.0) * (1.0 if a >= 0 else -1.0)
            a_tot += s * a
            cx += s * ((x + xn) * cr).sum() / 6.0
            cy += s * ((y + yn) * cr).sum() / 6.0
    if a_tot == 0:
        allpts = np.concatenate([ring_xy(r) for rings in parts for r in rings])
        return float(allpts[:, 0].mean()), float(allpts[:, 1].mean())
    return cx / a_tot, cy / a_tot

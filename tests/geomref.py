"""Plain-Python geometry used as an independent reference in tests."""

from __future__ import annotations

import math
import struct

R = 6378137.0


def parse_wkb(buf):
    """WKB to (kind, [polygon [ring [(x, y), ...]]]); None for null."""
    if buf is None:
        return None
    buf = bytes(buf)
    end = "<" if buf[0] == 1 else ">"
    (code,) = struct.unpack_from(end + "I", buf, 1)
    off = 5

    def poly(off, end):
        (nr,) = struct.unpack_from(end + "I", buf, off)
        off += 4
        rings = []
        for _ in range(nr):
            (n,) = struct.unpack_from(end + "I", buf, off)
            off += 4
            pts = [struct.unpack_from(end + "dd", buf, off + 16 * k) for k in range(n)]
            off += 16 * n
            rings.append(pts)
        return rings, off

    if code == 1:
        return "Point", [[[struct.unpack_from(end + "dd", buf, off)]]]
    if code == 3:
        rings, _ = poly(off, end)
        return "Polygon", [rings]
    if code == 6:
        (n,) = struct.unpack_from(end + "I", buf, off)
        off += 4
        parts = []
        for _ in range(n):
            e = "<" if buf[off] == 1 else ">"
            rings, off = poly(off + 5, e)
            parts.append(rings)
        return "MultiPolygon", parts
    raise ValueError(code)


def to_degrees(x, y):
    return math.degrees(x / R), math.degrees(2 * math.atan(math.exp(y / R)) - math.pi / 2)


def to_mercator(lon, lat):
    return R * math.radians(lon), R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def strictly_inside(parts, px, py) -> bool:
    """Even-odd containment over every ring of every part; boundary points are outside."""
    crossings = 0
    for rings in parts:
        for ring in rings:
            n = len(ring)
            for i in range(n):
                (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
                cross = (px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    return False
                if (y1 > py) != (y2 > py):
                    xa = (x2 - x1) * (py - y1) / (y2 - y1) + x1
                    if px < xa:
                        crossings += 1
    return crossings % 2 == 1


def ring_area(ring) -> float:
    s = 0.0
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        s += x1 * y2 - x2 * y1
    return s / 2.0


def convex_hull(points):
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def inside_or_on(ring, px, py, tol=1e-6) -> bool:
    """Point inside or within ``tol`` of a simple ring (either orientation)."""
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        dx, dy = x2 - x1, y2 - y1
        L2 = dx * dx + dy * dy
        t = 0.0 if L2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / L2))
        if math.hypot(px - (x1 + t * dx), py - (y1 + t * dy)) <= tol:
            return True
    return strictly_inside([[ring]], px, py)

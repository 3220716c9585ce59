"""Point-in-polygon joins as an equi-join on grid buckets.

Each polygon's bounding box is exploded into square buckets; per bucket the
polygons are gathered into one array sorted by id, carrying the edges that touch
the bucket and a few that stand for all edges beyond it, so an index grows with
the outlines, not with outlines times buckets. A point has exactly one bucket, so
the join key is unique on the polygon side: the join never multiplies point
rows and never needs a point identity or a regrouping shuffle. The residual
containment test (box test, boundary test, even-odd ray casting) is a built-in
higher-order expression. The bucket index is broadcast when its row count is
proven small; otherwise both sides shuffle on the bucket key and AQE splits
skewed buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityreach.functions import geometry as geo
from cityreach.session import DEFAULT_BROADCAST_ROWS, small_side

DEFAULT_BUCKET_DEG = 0.005


def layer_index(layer: DataFrame, id_col: str, attrs: list[str], bucket: float = DEFAULT_BUCKET_DEG) -> DataFrame:
    """Bucket index of a decoded layer in degrees (column ``geom``); null geometries never match."""
    b = F.lit(bucket)
    df = layer.where(F.col("geom").isNotNull()).select(
        F.col(id_col).alias("_pid"),
        *[F.col(a) for a in attrs],
        geo.bbox(F.col("geom.parts")).alias("_bb"),
        geo.ring_edges(F.col("geom.parts")).alias("_edges"),
    )
    # strips first, then the boxes of each: no box looks at edges of other strips
    edge = F.lit(bucket / 100)  # points may lie a rounding error outside their box
    df = df.withColumn("_by", F.explode(F.sequence(F.floor(F.col("_bb.miny") / b), F.floor(F.col("_bb.maxy") / b))))
    y0, y1 = F.col("_by") * b - edge, (F.col("_by") + 1) * b + edge
    df = df.withColumn("_edges", geo.edges_in_strip(F.col("_edges"), y0, y1))
    df = df.withColumn("_bx", F.explode(F.sequence(F.floor(F.col("_bb.minx") / b), F.floor(F.col("_bb.maxx") / b))))
    x0, x1 = F.col("_bx") * b - edge, (F.col("_bx") + 1) * b + edge
    df = df.withColumn("_edges", F.concat(geo.edges_near_box(F.col("_edges"), x0, x1),
                                          geo.edges_beside_box(F.col("_edges"), x1, y0, y1)))
    poly = F.struct(
        F.col("_pid").alias("pid"),
        *[F.col(a).alias(a) for a in attrs],
        F.col("_bb").alias("bb"),
        F.col("_edges").alias("edges"),
    )
    return df.groupBy("_bx", "_by").agg(F.array_sort(F.collect_list(poly)).alias("_polys"))


def _contains(p: Column, px: Column, py: Column) -> Column:
    bb = p["bb"]
    in_box = (px > bb["minx"]) & (px < bb["maxx"]) & (py > bb["miny"]) & (py < bb["maxy"])
    return in_box & geo.strictly_inside(p["edges"], px, py)


def _with_matches(points: DataFrame, index: DataFrame, lat: str, lon: str, bucket: float,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    b = F.lit(bucket)
    pts = points.withColumn("_bx", F.floor(F.col(lon) / b)).withColumn("_by", F.floor(F.col(lat) / b))
    joined = pts.join(small_side(index, max_rows=broadcast_rows), ["_bx", "_by"], "left")
    px, py = F.col(lon), F.col(lat)
    matches = F.filter(F.coalesce(F.col("_polys"), F.array()), lambda p: _contains(p, px, py))
    return joined.withColumn("_matches", matches).drop("_bx", "_by", "_polys")


def locate_first(
    points: DataFrame,
    index: DataFrame,
    attrs: dict[str, str],
    lat: str = "lat",
    lon: str = "long",
    bucket: float = DEFAULT_BUCKET_DEG,
) -> DataFrame:
    """Adds attributes of the lowest-id polygon strictly containing each point; null when none.

    ``attrs`` maps index attribute names to output column names; '_pid' is the id.
    """
    df = _with_matches(points, index, lat, lon, bucket)
    first = F.get(F.col("_matches"), 0)
    for src, dst in attrs.items():
        df = df.withColumn(dst, first["pid"] if src == "_pid" else first[src])
    return df.drop("_matches")


def locate_first_per_layer(
    points: DataFrame,
    index: DataFrame,
    per_layer: dict[str, dict[str, str]],
    lat: str = "lat",
    lon: str = "long",
    bucket: float = DEFAULT_BUCKET_DEG,
) -> DataFrame:
    """Like ``locate_first`` over an index holding several layers (attribute ``layer``).

    ``per_layer`` maps a layer name to its attribute-to-column map; each layer's
    lowest-id containing polygon is looked up in the same matches array, so the
    points meet the index once.
    """
    df = _with_matches(points, index, lat, lon, bucket)
    for layer, attrs in per_layer.items():
        first = F.get(F.filter(F.col("_matches"), lambda p: p["layer"] == F.lit(layer)), 0)
        for src, dst in attrs.items():
            df = df.withColumn(dst, first["pid"] if src == "_pid" else first[src])
    return df.drop("_matches")


def join_within(
    points: DataFrame,
    index: DataFrame,
    attrs: dict[str, str],
    lat: str = "lat",
    lon: str = "long",
    bucket: float = DEFAULT_BUCKET_DEG,
    keep_null_points: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left point-in-polygon join: one row per point and containing polygon, nulls when none.

    Points with a null coordinate are dropped unless ``keep_null_points``, which
    keeps them once with null attributes.
    """
    ok = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    pts = points if keep_null_points else points.where(ok)
    df = _with_matches(pts, index, lat, lon, bucket, broadcast_rows)
    df = df.withColumn("_m", F.explode_outer("_matches")).drop("_matches")
    for src, dst in attrs.items():
        df = df.withColumn(dst, F.col("_m.pid") if src == "_pid" else F.col(f"_m.{src}"))
    return df.drop("_m")


def any_within(points: DataFrame, index: DataFrame, flag: str, lat: str = "lat", lon: str = "long",
               bucket: float = DEFAULT_BUCKET_DEG) -> DataFrame:
    """Adds a boolean: the point lies strictly inside at least one polygon."""
    df = _with_matches(points, index, lat, lon, bucket)
    return df.withColumn(flag, F.size("_matches") > 0).drop("_matches")

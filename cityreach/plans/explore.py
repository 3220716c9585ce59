"""Dashboard queries over the located ads: facets, selection, map feed, lookup, profiles and funnel.

A selection is a ``Selection`` value turned into one ``Column`` predicate, so
Catalyst pushes it into the Parquet scan of a written located-ads table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.operators.ranking import positions_within
from cityreach.plans.ads import locate_ads

FACETS = ["tipo", "clase", "caracteristica", "needs_geocoding", "barrio", "comuna"]
MAP_BOX = (-34.7, -34.5, -58.5, -58.3)  # lat_min, lat_max, long_min, long_max, strict bounds
MAP_CAP = 1000
FUNNEL_LAT = (-35.0, -34.0)
FUNNEL_LONG = (-59.0, -58.0)


@dataclass
class Selection:
    """A dashboard selection; an empty or missing list means no condition on that facet."""

    tipo: list[str] = field(default_factory=list)
    clase: list[str] = field(default_factory=list)
    caracteristica: list[str] = field(default_factory=list)
    barrio: list[str] = field(default_factory=list)
    comuna_id: list[int] = field(default_factory=list)
    metros: tuple[float, float] | None = None
    needs_geocoding: bool | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        for name in ("tipo", "clase", "caracteristica", "barrio", "comuna_id"):
            values = getattr(self, name)
            if values:
                cond = cond & F.coalesce(F.col(name).isin(values), F.lit(False))
        if self.metros is not None:
            lo, hi = self.metros
            cond = cond & F.coalesce(F.col("metros").between(lo, hi), F.lit(False))
        if self.needs_geocoding is not None:
            cond = cond & F.coalesce(F.col("needs_geocoding") == F.lit(self.needs_geocoding), F.lit(False))
        return cond


# The dashboard's example selection.
EXAMPLE_SELECTION = Selection(tipo=["PANTALLA LED", "CARTEL SALIENTE"], metros=(2.0, 20.0), comuna_id=[1, 4, 7])


def facet_values(located: DataFrame) -> DataFrame:
    """(facet, value, position) for every distinct non-null facet value, positions by code point."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("facet"),
                   (F.col("comuna_id").cast("string") if f == "comuna" else F.col(f).cast("string")).alias("value"))
          for f in FACETS]
    )
    vals = located.select(F.explode(pairs).alias("p")).select("p.facet", "p.value").where(
        F.col("value").isNotNull()
    ).distinct()
    return positions_within(vals, "facet", "value").select("facet", "value", F.col("position").cast("int").alias("position"))


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    return facet_values(locate_ads(spark, root))


def metros_range(located: DataFrame) -> DataFrame:
    agg = located.agg(F.min("metros").alias("lo"), F.max("metros").alias("hi"))
    return agg.select(
        F.coalesce(F.floor("lo"), F.lit(0)).cast("long").alias("metros_min"),
        F.coalesce(F.ceil("hi"), F.lit(100)).cast("long").alias("metros_max"),
    )


def facet_range(spark: SparkSession, root: str) -> DataFrame:
    return metros_range(locate_ads(spark, root))


def select_ads(located: DataFrame, selection: Selection) -> DataFrame:
    return located.where(selection.predicate())


def facet_filter(spark: SparkSession, root: str, selection: Selection | None = None) -> DataFrame:
    sel = EXAMPLE_SELECTION if selection is None else selection
    return select_ads(locate_ads(spark, root), sel).select(
        "nro_anuncio", "tipo", "metros", "comuna_id", "barrio", "lat", "long"
    )


def map_feed(selected: DataFrame, cap: int = MAP_CAP) -> DataFrame:
    """Selected ads inside the map box, by ad number, capped; a top-k, so no global sort runs."""
    lat_lo, lat_hi, lon_lo, lon_hi = MAP_BOX
    lat, lon = F.col("lat"), F.col("long")
    usable = (
        lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)
        & (lat > lat_lo) & (lat < lat_hi) & (lon > lon_lo) & (lon < lon_hi)
    )
    return selected.where(usable).orderBy(F.asc_nulls_last("nro_anuncio"), "lat", "long").limit(cap)


def map_points(spark: SparkSession, root: str) -> DataFrame:
    return map_feed(facet_filter(spark, root)).select("nro_anuncio", "lat", "long", "tipo")


def find_ad(located: DataFrame, nro: int) -> DataFrame:
    return located.where(F.col("nro_anuncio") == F.lit(nro)).limit(1)


def lookup_ad(spark: SparkSession, root: str, nro: int | None = None) -> DataFrame:
    """One ad by number; without a number, the smallest number present (found by one aggregate)."""
    located = locate_ads(spark, root)
    if nro is None:
        smallest = located.agg(F.min("nro_anuncio").alias("_n"))
        pick = located.join(F.broadcast(smallest), F.col("nro_anuncio") == F.col("_n"), "left_semi")
        return pick.limit(1).select("nro_anuncio", "tipo", "clase", "metros", "full_address", "barrio", "comuna_id")
    return find_ad(located, nro).select("nro_anuncio", "tipo", "clase", "metros", "full_address", "barrio",
                                       "comuna_id")


def profile(located: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """(metric, column, value) profile computed in one aggregation pass.

    Distinct counts are exact, or HyperLogLog++ sketches with relative standard
    deviation ``rsd`` when ``approx``; both merge partial aggregates map-side.
    """
    cols = located.columns
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("needs_geocoding")).alias("flag_true"),
            F.count_if(~F.col("needs_geocoding")).alias("flag_false")]
    for c in ("lat", "long"):
        aggs += [F.min(c).alias(f"min|{c}"), F.max(c).alias(f"max|{c}")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"non_null|{c}"))
        d = F.approx_count_distinct(F.col(c), rsd) if approx else F.count_distinct(F.col(c))
        aggs.append(d.alias(f"distinct|{c}"))
    wide = located.agg(*aggs)
    entries = [F.struct(F.lit("rows").alias("metric"), F.lit("*").alias("column"),
                        F.col("rows").cast("double").alias("value")),
               F.struct(F.lit("flag_true").alias("metric"), F.lit("needs_geocoding").alias("column"),
                        F.col("flag_true").cast("double").alias("value")),
               F.struct(F.lit("flag_false").alias("metric"), F.lit("needs_geocoding").alias("column"),
                        F.col("flag_false").cast("double").alias("value"))]
    for name in wide.columns:
        if "|" in name:
            metric, col = name.split("|", 1)
            entries.append(F.struct(F.lit(metric).alias("metric"), F.lit(col).alias("column"),
                                    F.col(f"`{name}`").cast("double").alias("value")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.metric", "e.column", "e.value")


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return profile(locate_ads(spark, root))


def profile_table_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile(locate_ads(spark, root), approx=True)


def funnel(located: DataFrame) -> DataFrame:
    """Rows surviving each cumulative map condition, counted in one pass."""
    lat, lon = F.col("lat"), F.col("long")
    steps = [
        F.lit(True),
        lat.isNotNull(),
        lon.isNotNull(),
        lat != 0,
        lon != 0,
        lat.between(*FUNNEL_LAT),
        lon.between(*FUNNEL_LONG),
    ]
    cond = F.lit(True)
    aggs = []
    for i, s in enumerate(steps, start=1):
        cond = cond & F.coalesce(s, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    wide = located.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"s{i}").cast("long").alias("remaining"))
                     for i in range(1, len(steps) + 1)])
    return wide.select(F.explode(rows).alias("r")).select("r.step", "r.remaining")


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel(locate_ads(spark, root))

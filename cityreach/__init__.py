"""cityreach: location and audience analytics for outdoor advertising, on Spark.

The package cleans and geocodes an ad register, tags each ad with its hexagon
cell and administrative areas, finds commercial centres by clustering points
of interest, spreads census and transit populations over a hexagonal grid and
assembles one wide audience row per ad for faceted exploration.

Every operator is a ``DataFrame -> DataFrame`` function; ``cityreach.plans``
binds them to input tables read from a folder of Parquet files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

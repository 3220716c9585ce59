"""Property tests: street rules ignore case and spacing and are idempotent; grid cells are stable."""

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityreach.functions import hexgrid
from cityreach.functions import text as tx

WORDS = st.sampled_from(["Av", "Av.", "Avda", "Pje.", "Blvd", "Pte", "Gob.", "Dr", "Int", "Tte Gral", "Sdo.", "Gral",
                         "Cnel", "Almte.", "Cmdro", "Rgto", "Fgta.", "Santa", "Fe", "Corrientes", "Avenue", "Drago",
                         "O'Higgins", "Núñez", "3", "De", "La"])
STREETS = st.lists(WORDS, min_size=1, max_size=6).map(" ".join)


@settings(max_examples=4, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STREETS, min_size=20, max_size=40))
def test_street_rules_laws(spark, streets):
    df = spark.createDataFrame([(s,) for s in streets], "s string").select(
        tx.normalize_street(F.col("s")).alias("n"),
        tx.normalize_street(F.upper(F.col("s"))).alias("upper"),
        tx.normalize_street(F.regexp_replace(F.concat(F.lit("  "), F.col("s")), " ", "   ")).alias("spaced"),
    )
    df = df.select("n", "upper", "spaced", tx.normalize_street(F.col("n")).alias("twice"))
    for r in df.collect():
        assert r.n == r.upper == r.spaced == r.twice


@settings(max_examples=4, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.floats(-34.71, -34.52), st.floats(-58.53, -58.33)), min_size=20, max_size=60))
def test_cells_are_deterministic_and_near_their_centre(spark, points):
    df = spark.createDataFrame(points, "lat double, long double")
    df = hexgrid.with_cell(df, "lat", "long", "cell")
    df = df.withColumn("again", hexgrid.cell_of(F.col("lat"), F.col("long")))
    df = hexgrid.with_centre(df, "cell", "cx", "cy")
    for r in df.collect():
        assert r.cell == r.again
        x = 6378137.0 * math.radians(r.long)
        assert abs(x - r.cx) <= 245.0 + 1e-6

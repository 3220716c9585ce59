"""Riders, residents, the reach cube, ring sums and the incremental stream."""

import os
import shutil
import tempfile
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cityreach.functions import hexgrid
from cityreach.operators import population as pop
from cityreach.plans import consolidate
from cityreach.plans import population as plan
from cityreach.sources.tables import read_table
from cityreach.streaming import floating

LEG_SCHEMA = ("leg_id long, id_tarjeta long, id_viaje long, id_etapa int, factor_expansion_viaje double, "
              "genero string, grupo_edad double, latitud_origen_viaje double, longitud_origen_viaje double, "
              "latitud_destino_viaje double, longitud_destino_viaje double, departamento_origen_viaje long, "
              "departamento_destino_viaje long")


@pytest.mark.parametrize("age, band", [(0.0, "00 A 04"), (20.0, "20 A 24"), (23.0, "23 A 27"), (5.7, "05 A 09"),
                                       (100.0, "100 Y MÁS"), (104.0, "100 Y MÁS"), (None, "Desconocido"),
                                       (float("nan"), "Desconocido")])
def test_age_band(spark, age, band):
    df = spark.createDataFrame([(age,)], "a double")
    assert df.select(pop.age_band(F.col("a"))).first()[0] == band


def test_split_by_sex_examples(spark):
    df = spark.createDataFrame([("t", "00 A 04", 100), ("t", "100 Y MÁS", 10)], "id_geo string, tramo_edad string, total long")
    got = {r.tramo_edad: (r.hombres, r.mujeres, r.sum_ok) for r in pop.split_by_sex(df).collect()}
    assert got == {"00 A 04": (51, 49, True), "100 Y MÁS": (2, 8, True)}


def test_floating_weights_truncate_per_sex(spark):
    rows = [(i, 100 + i, 1, 1, 1.75, g, 30.0, -34.6037, -58.3816, -34.0, -58.0, 2007, 6001)
            for i, g in enumerate(["F", "M", None])]
    got = pop.floating_population(spark.createDataFrame(rows, LEG_SCHEMA)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.hombres_circulante, r.mujeres_circulante, r.otros_circulante, r.total_circulante) == (1, 1, 1, 5)


def test_floating_keeps_first_end_per_cell_and_card(spark):
    # one card, two legs ending in the same cell: the origin of trip 1 wins over later ends
    rows = [(1, 7, 2, 1, 3.0, "M", 40.0, -34.6037, -58.3816, -34.6037, -58.3816, 2007, 2007),
            (2, 7, 1, 2, 2.0, "F", 20.0, -34.6037, -58.3816, -34.6037, -58.3816, 2007, 2007),
            (3, 7, 1, 1, 9.0, "X", 20.0, -34.0, -58.0, -34.6037, -58.3816, 6001, 2007)]
    got = pop.floating_population(spark.createDataFrame(rows, LEG_SCHEMA)).collect()
    assert [(r.tramo_edad, r.mujeres_circulante, r.total_circulante) for r in got] == [("20 A 24", 2, 2)]


def test_floating_population_matches_brute_force(spark, sf001):
    legs = read_table(spark, sf001, "trip_legs")
    ends = pop.stack_trip_ends(legs).withColumn("cell", hexgrid.cell_of(F.col("lat"), F.col("long")))
    best = {}
    for e in ends.where(F.col("cell").isNotNull()).collect():
        k = (e.cell, e.id_tarjeta)
        order = (e.end_order, e.id_viaje, e.id_etapa, e.leg_id)
        if k not in best or order < best[k][0]:
            best[k] = (order, e)
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for (cell, _), (_, e) in best.items():
        w = Decimal(repr(e.factor_expansion_viaje))
        s = sums[(cell, e.tramo_edad)]
        i = 0 if e.genero == "M" else 1 if e.genero == "F" else 2
        s[i] += w
        s[3] += w
    want = sorted((c, b, int(v[0]), int(v[1]), int(v[2]), int(v[3])) for (c, b), v in sums.items())
    got = sorted(tuple(r) for r in pop.floating_population(legs).collect())
    assert got == want


@pytest.mark.parametrize("stop", [2, 3])
def test_stream_keeps_history_when_stopped_while_replacing_buckets(spark, scratch_dir, monkeypatch, stop):
    # two cards in one cell, one in each file; calls 2 and 3 replace the second file's kept ends and riders
    legs = [spark.createDataFrame([(card, card, 1, 1, 2.0, "F", 20.0, -34.6037, -58.3816, -34.0, -58.0, 2007, 6001)],
                                  LEG_SCHEMA) for card in (1, 2)]
    folders = f"{scratch_dir}/landing", legs[0].schema, f"{scratch_dir}/checkpoint", f"{scratch_dir}/out"
    replace, calls = floating._replace_buckets, []

    def stopping(df, path):
        if len(calls) == stop:
            for bucket in Path(path).glob("bucket=*"):
                shutil.rmtree(bucket)
            raise RuntimeError("stopped for the test")
        calls.append(path)
        replace(df, path)

    for df in legs:
        df.coalesce(1).write.mode("append").parquet(folders[0])
    with monkeypatch.context() as patched:
        patched.setattr(floating, "_replace_buckets", stopping)
        with pytest.raises(Exception, match="stopped for the test"):
            floating.run_until_caught_up(spark, *folders)
    got = floating.run_until_caught_up(spark, *folders)
    want = pop.floating_population(legs[0].union(legs[1]))
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert got.first().total_circulante == 4


def test_areal_interpolation_rounds_once_per_cell(spark):
    weights = spark.createDataFrame([("c1", "t", 0.5), ("c2", "t", 0.5)], "cell string, cod_indec string, weight double")
    by_sex = spark.createDataFrame([("t", "00 A 04", 5, 3, 2)], "id_geo string, tramo_edad string, total long, hombres long, mujeres long")
    got = sorted(tuple(r) for r in pop.areal_interpolation(weights, by_sex).collect())
    assert got == [("c1", "00 A 04", 2, 0, 2), ("c2", "00 A 04", 2, 0, 2)]


def test_reach_cube_laws(spark, sf001):
    cube = plan.reach_cube(spark, sf001)
    assert cube.groupBy("cell", "tramo_edad").count().where("count > 1").count() == 0
    bad = cube.where(
        (F.col("total_residentes") != F.col("hombres_residentes") + F.col("mujeres_residentes"))
        | (F.col("total_reach") != F.col("total_residentes") + F.col("total_circulante"))
        | (F.col("hombres_total_reach") != F.col("hombres_residentes") + F.col("hombres_circulante"))
        | (F.col("mujeres_total_reach") != F.col("mujeres_residentes") + F.col("mujeres_circulante"))
        | (F.least(*[F.col(c) for c in pop.REACH_COLUMNS]) < 0)
    )
    assert bad.count() == 0
    riders = plan.floating_population(spark, sf001).agg(F.sum("total_circulante")).first()[0]
    assert cube.agg(F.sum("total_circulante")).first()[0] == riders


def test_ring_sums_on_long_cube(spark):
    c0 = spark.createDataFrame([(-34.6037, -58.3816)], "lat double, long double").select(
        hexgrid.cell_of(F.col("lat"), F.col("long")).alias("c")).first()[0]
    disks = spark.createDataFrame([(c0,)], "c string").select(hexgrid.disk(F.col("c"), 1), hexgrid.disk(F.col("c"), 2)).first()
    # disks list their cells from one corner to the opposite one
    near, far = disks[0][-1], disks[1][0]
    rows = [(c0, "00 A 04"), (near, "05 A 09"), (far, "00 A 04")]
    cube = spark.createDataFrame([(c, b) + (1,) * 10 for c, b in rows],
                                 "cell string, tramo_edad string, " + ", ".join(f"{m} long" for m in pop.REACH_COLUMNS))
    wide = {r.cell: r for r in consolidate.ring_wide(cube).collect()}
    assert wide[c0]["total_reach_1ring"] == 2
    assert wide[c0]["total_reach_age_05_A_09_1ring"] == 1
    assert wide[far]["total_reach_1ring"] == 1
    assert len(wide[c0]) == 1 + len(consolidate.ring_columns())


def test_incremental_equals_batch_after_restart(spark, sf001):
    legs = read_table(spark, sf001, "trip_legs")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt, out = (os.path.join(base, p) for p in ("landing", "checkpoint", "out"))
    day = F.dayofyear("cargado_en")
    days = sorted(r[0] for r in legs.select(day.alias("d")).distinct().collect())
    cut = len(days) // 2
    legs.where(day <= days[cut]).write.parquet(landing)
    floating.run_until_caught_up(spark, landing, legs.schema, ckpt, out, files_per_batch=2)
    # the rest arrives later, late loads and repeated rows included
    legs.where(day > days[cut]).unionByName(legs.limit(50)).write.mode("append").parquet(landing)
    got = floating.run_until_caught_up(spark, landing, legs.schema, ckpt, out, files_per_batch=2)
    want = pop.floating_population(legs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_without_a_cell_are_told_by_their_point(spark):
    points = spark.createDataFrame([(1, -34.6, -58.4), (2, None, -58.4), (3, float("nan"), -58.4), (4, -95.0, -58.4), (5, -34.6, None)],
                                   "k long, lat double, long double")
    known = hexgrid.with_known_cell(points, "lat", "long")
    assert known.collect() == hexgrid.with_cell(points, "lat", "long").where("cell is not null").collect()
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert not any("FLOOR" in line.upper() for line in plan.splitlines() if "Filter" in line)

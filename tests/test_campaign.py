"""Reach, choice of ads, audiences by hour and interpolated addresses, on small made-up rows and against brute force."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cityreach.functions import hexgrid
from cityreach.operators import campaign, population
from cityreach.plans import ads as ad_jobs
from cityreach.plans import campaign as jobs
from cityreach.sources.tables import read_table

RADIUS = 6378137.0


def mercator(lat, long):
    return RADIUS * math.radians(long), RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def test_net_reach_against_brute_force(spark, sf0001):
    located = ad_jobs.locate_ads(spark, sf0001).select("tipo", "lat", "long")
    ends = population.stack_trip_ends(read_table(spark, sf0001, "trip_legs"))
    found = {r.tipo: r for r in campaign.net_reach(located, ends, 400.0).collect()}
    points = defaultdict(list)
    for r in located.where("lat is not null and long is not null").collect():
        for group in (r.tipo, None):
            points[group].append(mercator(r.lat, r.long))
    firsts = defaultdict(dict)
    for r in ends.where("lat is not null and long is not null").collect():
        x, y = mercator(r.lat, r.long)
        key = (r.end_order, r.id_viaje, r.id_etapa, r.leg_id, r.factor_expansion_viaje)
        for group, near in points.items():
            if any(math.hypot(x - a, y - b) <= 400 for a, b in near):
                firsts[group][r.id_tarjeta] = min(key, firsts[group].get(r.id_tarjeta, key))
    assert found.keys() == points.keys() and sum(r.riders for r in found.values()) > 0
    for group, r in found.items():
        assert (r.ads, r.riders) == (len(points[group]), len(firsts[group]))
        assert r.people == pytest.approx(sum(k[-1] for k in firsts[group].values()))


def test_repeated_rows_add_no_reach(spark, sf0001):
    located = ad_jobs.locate_ads(spark, sf0001).select("tipo", "lat", "long").cache()
    ends = population.stack_trip_ends(read_table(spark, sf0001, "trip_legs")).cache()
    once = {r.tipo: r for r in campaign.net_reach(located, ends, 400.0).collect()}
    for r in campaign.net_reach(located.union(located), ends.union(ends), 400.0).collect():
        assert (r.ads, r.riders, r.people) == (2 * once[r.tipo].ads, once[r.tipo].riders, once[r.tipo].people)
    assert campaign.net_reach(located.limit(0), ends).count() == 0
    assert {r.riders for r in campaign.net_reach(located, ends.limit(0)).collect()} == {0}


@pytest.mark.parametrize("n", [3, 60])
def test_planned_ads_equal_plain_greedy(spark, n):
    rng = random.Random(n)
    around = [(-34.60 - rng.random() / 30, -58.40 - rng.random() / 30) for _ in range(40)]
    ads = [(k % 35, *around[k]) for k in range(40)] + [(None, *around[0])]
    ends = [(rng.randrange(90), *rng.choice(around)) for _ in range(300)] + [(1, None, None)]
    ads = hexgrid.with_cell(spark.createDataFrame(ads, "nro_anuncio long, lat double, long double"), "lat", "long")
    ends = spark.createDataFrame(ends, "id_tarjeta long, lat double, long double")
    picks = campaign.most_riders(ads, ends, n)

    audience = defaultdict(set)
    for r in campaign.audiences(ads, ends).collect():
        audience[r.cell].add(r.id_tarjeta)
    riders_at = defaultdict(set)
    for r in hexgrid.with_cell(ends, "lat", "long").where("cell is not null").select(
            "id_tarjeta", F.explode(hexgrid.disk(F.col("cell"), 1)).alias("cell")).collect():
        riders_at[r.cell].add(r.id_tarjeta)
    choices = {(r.nro_anuncio, r.cell) for r in ads.where("nro_anuncio is not null").collect()}
    assert all(audience[cell] == riders_at[cell] for _, cell in choices)
    reached, expected = set(), []
    while len(expected) < n:
        gain, number, cell = min((-len(riders_at[c] - reached), a, c) for a, c in choices)
        if not gain:
            break
        reached |= riders_at[cell]
        expected.append((len(expected) + 1, number, cell, -gain, len(reached)))
    assert picks == expected


def test_riders_by_hour(spark):
    def at(*when):
        return dt.datetime(2024, 3, *when)

    rows = [(1, 7, at(4, 8, 5), 2.0, 5), (2, 7, at(4, 8, 1), 3.0, 5), (2, 7, at(4, 8, 1), 3.0, 5),
            (3, 7, at(11, 8, 59), 1.5, 5), (4, 8, at(10, 23, 0), 1.0, 5), (5, 7, at(4, 8, 5), 2.0, 6)]
    for kind in ("timestamp", "timestamp_ntz"):
        starts = spark.createDataFrame(rows, "leg_id long, id_tarjeta long, at timestamp_ntz, factor_expansion_viaje double, barrio_id long")
        zone = spark.conf.get("spark.sql.session.timeZone")
        try:
            spark.conf.set("spark.sql.session.timeZone", "UTC" if kind == "timestamp" else "Asia/Tokyo")
            found = campaign.riders_by_hour(starts.withColumn("hora_inicio", F.col("at").cast(kind))).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
        assert {tuple(r) for r in found} == {(5, 1, 8, 2, 4.5), (5, 7, 23, 1, 1.0), (6, 1, 8, 1, 2.0)}


def test_points_between_known_numbers(spark):
    end = ", ciudad de buenos aires, argentina"
    cache = [("mayo 100", -34.60, -58.0), ("mayo 300", -34.62, -58.2), ("mayo 0300", -34.70, -58.3), ("mayo 9000", -34.8, -58.4),
             ("otra 5", -34.0, -58.0), ("mayo s/n", 0.0, 0.0)]
    asked = ["mayo 150", "mayo 00100", "mayo 5000", "mayo 99", "mayo 9001", "otra 5000", "nueva 1", "mayo", "mayo 1234567890", "mayo 300 b"]
    long_street = [(f"larga {k}", -34.0 - k / 1e5, -58.0) for k in range(0, 9000, 10)]
    asked_there = [f"larga {k}" for k in range(5, 8990, 35) if k % 10]
    known = spark.createDataFrame([(a + end, *p) for a, *p in cache + long_street], "address string, lat double, long double")
    misses = spark.createDataFrame([(a + end, 1) for a in asked + asked_there], "address string, n_ads long")
    found = {r.address.removesuffix(end): r for r in campaign.between_known_numbers(misses, known).collect()}
    assert len(found) == len(asked + asked_there)

    def point(address):
        r = found[address]
        return r.lat and round(r.lat, 6), r.long and round(r.long, 6), r.gap

    assert point("mayo 150") == (-34.625, -58.075, 200)  # of both 300s the one that sorts first, 0300
    assert point("mayo 00100") == (-34.6, -58.0, 0)
    assert point("mayo 5000") == (round(-34.7 - 0.1 * 4700 / 8700, 6), round(-58.3 - 0.1 * 4700 / 8700, 6), 8700)
    assert all(point(a) == (None, None, None) for a in asked[3:])
    for a in asked_there:
        assert point(a) == (pytest.approx(-34.0 - int(a.split()[1]) / 1e5, abs=2e-6), -58.0, 10)


def test_jobs_on_the_smallest_and_odd_tables(spark, sf0001, odd_dir, scratch_dir):
    resolved = jobs.run_resolve_misses(spark, sf0001, scratch_dir)
    left = spark.read.parquet(f"{scratch_dir}/unresolved_addresses")
    assert left.count() == resolved.where("lat is null").count() < resolved.count() + 1
    hours = jobs.audience_by_hour(spark, odd_dir)
    assert hours.count() == hours.select("barrio_id", "weekday", "hour").distinct().count() > 0
    assert hours.where("weekday not between 1 and 7 or hour not between 0 and 23 or riders < 1").isEmpty()
    plan = jobs.plan_campaign(spark, odd_dir, 5).orderBy("rank").collect()
    assert [r.total_riders for r in plan] == [sum(r.new_riders for r in plan[:k + 1]) for k in range(len(plan))]


def test_an_end_near_many_ads_stays_one_row(spark):
    ads = spark.createDataFrame([(f"format {k % 3}", float(k % 20), float(k // 20)) for k in range(400)], "tipo string, x double, y double")
    ends = spark.createDataFrame([(k, 0, k, 1, k, 1.0, 0.0, 0.0001) for k in range(5)],
                                 "id_tarjeta long, end_order int, id_viaje long, id_etapa int, leg_id long, "
                                 "factor_expansion_viaje double, lat double, long double")
    found = campaign.near_formats(ads, ends, 100.0).collect()
    assert len(found) == 5 and all(r.formats == ["format 0", "format 1", "format 2"] for r in found)


def test_a_choice_takes_few_jobs_however_many_ads_share_riders(spark):
    rng = random.Random(1)
    spots = [(-34.50 - i / 200, -58.30 - j / 200) for i in range(20) for j in range(20)]
    ads = hexgrid.with_cell(spark.createDataFrame([(k, *p) for k, p in enumerate(spots)], "nro_anuncio long, lat double, long double"), "lat", "long")
    ends = spark.createDataFrame([(rider, *p) for rider in range(60) for p in rng.sample(spots, 60)], "id_tarjeta long, lat double, long double")
    spark.sparkContext.setJobGroup("choice", "choice of ads")
    try:
        picks = campaign.most_riders(ads, ends, 4)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("choice")) < 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert picks[-1][4] == sum(p[3] for p in picks) <= 60

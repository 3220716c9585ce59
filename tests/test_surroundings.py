"""Places near ads, homes of visitors and the table of trip days, against brute force and on small made-up rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cityreach.operators import spatial_join, surroundings
from cityreach.plans import ads as ad_jobs
from cityreach.plans import campaign as jobs
from cityreach.plans import pois as poi_jobs
from cityreach.plans import trip_days
from cityreach.sources.tables import read_table

RADIUS = 6378137.0


def mercator(lat, long):
    return RADIUS * math.radians(long), RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_places_near_ads_against_brute_force(spark, folder, request):
    root = request.getfixturevalue(folder)
    points, places = defaultdict(set), set()
    for r in ad_jobs.locate_ads(spark, root).where("nro_anuncio is not null and lat is not null and long is not null").collect():
        points[r.nro_anuncio].add(mercator(r.lat, r.long))
    for r in poi_jobs.categorized(spark, root).where("lat is not null and long is not null").collect():
        places.add((r.macro_category, (r.element_type, r.osm_id), mercator(r.lat, r.long)))
    expected = {}
    for number, spots in points.items():
        near = defaultdict(dict)
        for category, place, (x, y) in places:
            distance = min(math.hypot(x - a, y - b) for a, b in spots)
            if distance <= 900:
                near[category][place] = distance
        expected |= {(number, c): (len(found), math.floor(min(found.values()))) for c, found in near.items()}
    found = surroundings.places_near(ad_jobs.locate_ads(spark, root), poi_jobs.categorized(spark, root), 900.0).collect()
    assert expected and len(found) == len(expected)
    assert {(r.nro_anuncio, r.macro_category): (r.places, r.nearest_m) for r in found} == expected


def test_places_near_numbers_with_several_points(spark):
    ads = [(1, 0.0, 0.0), (1, 0.0, 0.0), (1, 0.0, 0.002), (2, 0.0, 0.0), (3, None, 0.0), (3, float("nan"), 0.0), (None, 0.0, 0.0)]
    places = [("node", 1, "a", 0.0, 0.001), ("node", 1, "a", 0.0, 0.001), ("way", 1, "a", 0.0, 0.003), ("node", 2, "b", 0.0, 0.0),
              ("node", 3, "b", None, 0.0), ("node", 4, "b", 1.0, 1.0)]
    ads = spark.createDataFrame(ads, "nro_anuncio long, lat double, long double")
    places = spark.createDataFrame(places, "element_type string, osm_id long, macro_category string, lat double, long double")
    found = surroundings.places_near(ads, places)
    assert sorted(map(tuple, found.collect())) == [(1, "a", 2, 111), (1, "b", 1, 0), (2, "a", 1, 111), (2, "b", 1, 0)]
    assert surroundings.places_near(ads.limit(0), places).isEmpty() and surroundings.places_near(ads, places.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_homes_of_visitors_against_brute_force(spark, folder, request):
    root = request.getfixturevalue(folder)
    areas = ad_jobs.neighbourhood_index(read_table(spark, root, "neighbourhoods"))
    legs = read_table(spark, root, "trip_legs").where(
        "id_tarjeta is not null and factor_expansion_viaje is not null and not isnan(factor_expansion_viaje)")
    for end in ("origen", "destino"):
        lat, long = f"latitud_{end}_viaje", f"longitud_{end}_viaje"
        legs = spatial_join.locate_first(legs, areas, {"_pid": end}, lat, long).withColumn(
            f"{end}_known", F.col(lat).isNotNull() & F.col(long).isNotNull())
    begins, visits = {}, {}
    for r in legs.collect():
        when = (r.hora_inicio, r.leg_id)
        if r.origen_known:
            key = r.id_tarjeta, r.hora_inicio.date()
            begins[key] = min(begins.get(key, (when, r.origen)), (when, r.origen), key=lambda leg: leg[0])
        if r.destino is not None:
            key = r.destino, r.id_tarjeta
            visit = when, r.factor_expansion_viaje
            visits[key] = min(visits.get(key, visit), visit, key=lambda leg: leg[0])
    days = defaultdict(Counter)
    for (card, _), (_, place) in begins.items():
        days[card][place] += 1
    homes = {card: min(places, key=lambda p: (-places[p], p is None, p or 0)) for card, places in days.items()}
    expected = defaultdict(list)
    for (place, card), (_, weight) in visits.items():
        if card in homes:
            expected[place, homes[card]].append(weight)
    found = {(r.barrio_id, r.home_barrio_id): (r.riders, r.people) for r in jobs.visitor_homes(spark, root).collect()}
    assert found and found == {k: (len(w), pytest.approx(sum(w))) for k, w in expected.items()}


def made_up_legs(spark, kind):
    """Made-up legs: a repeated one, a late one and two that can't be used."""
    def at(day, hour):
        return dt.datetime(2024, 3, day, hour)

    rows = [(1, 7, 2.0, at(4, 23), at(5, 1)), (1, 7, 2.0, at(4, 23), at(5, 1)), (2, 7, 1.5, at(4, 0), at(5, 0)),
            (3, 8, 1.0, at(4, 9), at(7, 23)), (4, None, 1.0, at(5, 9), at(5, 23)), (5, 9, float("nan"), at(5, 9), at(6, 0))]
    legs = spark.createDataFrame(rows, "leg_id long, id_tarjeta long, factor_expansion_viaje double, hora_inicio timestamp_ntz, cargado_en timestamp_ntz")
    return legs.withColumns({c: F.col(c).cast(kind) for c in ("hora_inicio", "cargado_en")})


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_deliveries_in_any_order_and_again(spark, scratch_dir, kind):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        made_up_legs(spark, kind).write.parquet(f"{scratch_dir}/trip_legs.parquet")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        path = f"{scratch_dir}/days"
        expected = {(dt.date(2024, 3, 4), 3, 0, 2, 4.5, dt.date(2024, 3, 7)), (dt.date(2024, 3, 5), 0, 2, 0, 0.0, dt.date(2024, 3, 6))}
        assert {tuple(r) for r in trip_days.run_load_trip_days(spark, scratch_dir, path).collect()} == expected
        legs = read_table(spark, scratch_dir, "trip_legs")
        for folder, days in ((path, (6, 5)), (f"{scratch_dir}/other", (7, 5, 6, 5))):
            for day in days:
                trip_days.load_delivery(legs, dt.date(2024, 3, day), folder)
            assert {tuple(r) for r in trip_days.day_totals(trip_days.read_trip_days(legs, folder)).collect()} == expected
        reasons = spark.read.parquet(f"{path}/state=rejected").select("leg_id", "reason").collect()
        assert {tuple(r) for r in reasons} == {(4, "no card"), (5, "no weight")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_deliveries(spark, scratch_dir):
    made_up_legs(spark, "timestamp_ntz").limit(0).write.parquet(f"{scratch_dir}/trip_legs.parquet")
    assert trip_days.run_load_trip_days(spark, scratch_dir, f"{scratch_dir}/days").isEmpty()


def test_all_legs_are_loaded_once(spark, sf0001):
    legs = read_table(spark, sf0001, "trip_legs")
    totals = trip_days.load_trip_days(spark, sf0001).agg(F.sum("legs") + F.sum("rejected")).first()[0]
    assert totals == legs.select("leg_id").distinct().count()


def test_a_delivery_is_loaded_without_reading_others(spark, scratch_dir, monkeypatch):
    made_up_legs(spark, "timestamp_ntz").write.parquet(f"{scratch_dir}/trip_legs.parquet")
    read, load = {}, trip_days.load_delivery

    def counting(legs, day, path):
        read[day.day] = legs.count()
        load(legs, day, path)

    monkeypatch.setattr(trip_days, "load_delivery", counting)
    trip_days.run_load_trip_days(spark, scratch_dir, f"{scratch_dir}/days")
    assert read == {5: 4, 6: 1, 7: 1}

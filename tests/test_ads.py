"""Ad register cleaning, street rules, addresses, exclusions and coordinate flags on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cityreach.functions import text as tx
from cityreach.operators import ads

REGISTER_COLUMNS = ["nro_anuncio", "tipo", "clase", "caracteristica", "metros", "zona", "fecha_alta_anuncio",
                    "calle_nombre", "calle_altura", "lat", "long", "observaciones"]


def register(spark, rows):
    full = [tuple(r.get(c) for c in REGISTER_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in REGISTER_COLUMNS))


@pytest.mark.parametrize(
    "raw, want",
    [("Señal ÑU", "senal_nu"), ("\tup.per  Left ", "upper_left"), ("already_fine", "already_fine"), ("Área m2.", "area_m2")],
)
def test_column_names(raw, want):
    assert tx.normalize_column_name(raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [
        ("Avda. del Ceibo", "Avenida Del Ceibo"),
        ("pje lapacho chico", "Lapacho Chico"),
        ("tte   gral   Ombú", "Ombú"),
        ("Blvd. Cnel Jacarandá", "Coronel Jacarandá"),
        ("AV. LOS ROBLES", "Avenida Los Robles"),
        ("  Gral.  Monte  Noqui ", "General Monte Noqui"),
        ("Dr. Villa Tata", "Villa Tata"),
        ("CMDRO. DEL GUTÚ", "Comodoro Del Gutú"),
        ("Avenue Drago", "Avenue Drago"),
        ("Pte", "Pte"),
        ("o'higgins", "O'Higgins"),
    ],
)
def test_street_rules(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "s string").select(tx.normalize_street(F.col("s"))).first()[0]
    assert got == want


def test_street_rules_are_idempotent(spark, sf001):
    from cityreach.plans import ads as plan

    df = plan.normalize_street(spark, sf001)
    twice = df.select("calle_nombre_norm", tx.normalize_street(F.col("calle_nombre_norm")).alias("again"))
    assert twice.where(F.col("again") != F.col("calle_nombre_norm")).count() == 0


def test_clean_register_values(spark):
    rows = [
        dict(nro_anuncio=" 70045 ", tipo=" tótem  doble", clase=None, caracteristica="null", metros="7,25",
             zona="X", fecha_alta_anuncio="31/12/2019", calle_nombre="PJE. DEL SAUCE", calle_altura="88.0"),
        dict(nro_anuncio="70046", tipo="Toldo", clase="opaco", caracteristica="", metros="12.75", zona="14",
             fecha_alta_anuncio="2019-12-31", calle_nombre=None, calle_altura="S/N"),
        dict(nro_anuncio="7-A", metros="", zona=None, fecha_alta_anuncio="mañana", calle_altura=None),
    ]
    first, second, third = ads.clean_register(register(spark, rows)).collect()
    assert (first.nro_anuncio, first.tipo, first.clase) == (70045, " TÓTEM  DOBLE", "")
    assert first.metros is None and first.zona == 0 and first.fecha_alta_anuncio is None
    assert first.calle_nombre == "Pje. Del Sauce" and first.calle_altura == "88"
    assert (second.nro_anuncio, second.metros, second.zona) == (70046, 12.75, 14)
    assert second.fecha_alta_anuncio == dt.date(2019, 12, 31)
    assert second.calle_nombre is None and second.calle_altura == ""
    assert third.nro_anuncio is None and third.metros is None and third.calle_altura == ""
    assert first.ciudad == "Ciudad de Buenos Aires" and first.pais == "Argentina"


def test_address_keeps_space_before_comma_without_number(spark):
    rows = [dict(nro_anuncio="1", calle_nombre="Gral Quebracho", calle_altura=None),
            dict(nro_anuncio="2", calle_nombre="AV DEL TALA", calle_altura="431.0"),
            dict(nro_anuncio="3", calle_nombre=None, calle_altura="12")]
    got = {r.nro_anuncio: r for r in ads.compose_addresses(register(spark, rows)).collect()}
    assert got["1"].full_address == "General Quebracho , Ciudad de Buenos Aires, Argentina"
    assert got["2"].full_address == "Avenida Del Tala 431, Ciudad de Buenos Aires, Argentina"
    assert got["2"].address_key == "avenida del tala 431, ciudad de buenos aires, argentina"
    assert got["3"].full_address is None


def test_exclusion_laws(spark):
    rows = [dict(nro_anuncio="1", clase="letrero"), dict(nro_anuncio="2", clase=" LETRERO"),
            dict(nro_anuncio="3", caracteristica="Taxi"), dict(nro_anuncio="4", tipo="SUBTERRANEO"),
            dict(nro_anuncio="5", tipo=None, clase=None, caracteristica=None)]
    reg = register(spark, rows)
    flags = {r.nro_anuncio: r.excluded for r in ads.split_exclusions(reg).collect()}
    assert flags == {"1": True, "2": False, "3": True, "4": True, "5": False}
    assert ads.kept_rows(reg).count() + ads.excluded_rows(reg).count() == reg.count()


def test_coordinate_flags(spark):
    rows = [dict(nro_anuncio="1", lat="-34,6037", long="-58,3816"), dict(nro_anuncio="2", lat="34.6", long="-58.4"),
            dict(nro_anuncio="3", lat="0", long="-58.4"), dict(nro_anuncio="4", lat="s/d", long="-58.4"),
            dict(nro_anuncio="5", lat="-58.4", long="-34.6")]
    got = {r.nro_anuncio: r for r in ads.flag_bad_coordinates(register(spark, rows)).collect()}
    assert got["1"].lat == -34.6037 and not got["1"].needs_geocoding
    assert got["2"].needs_geocoding and got["3"].needs_geocoding
    assert got["4"].lat is None and got["4"].needs_geocoding
    assert not got["5"].needs_geocoding


def test_backfill_replaces_only_flagged_rows(spark):
    """Of three ads at two addresses, one is flagged and cached, one flagged and not cached, one not flagged."""
    rows = [dict(nro_anuncio="1", calle_nombre="Aromo", calle_altura="52", lat="0", long="0"),
            dict(nro_anuncio="2", calle_nombre="Timbó", calle_altura="7", lat="12.5", long="-58.33"),
            dict(nro_anuncio="3", calle_nombre="Aromo", calle_altura="52", lat="-34.66", long="-58.47")]
    cache = spark.createDataFrame(
        [("aromo 52, ciudad de buenos aires, argentina", -34.617, -58.402)], "address string, lat double, long double")
    pts = ads.prepare_points(ads.with_address(register(spark, rows)))
    got = {r.nro_anuncio: (r.lat, r.long, r.geocoded) for r in ads.backfill_coordinates(pts, cache).collect()}
    assert got == {"1": (-34.617, -58.402, True), "2": (None, None, False), "3": (-34.66, -58.47, False)}


def test_cache_upsert_replaces_by_key_and_is_idempotent(spark):
    from cityreach.plans.ads import upsert_cache

    schema = "address string, lat double, long double"
    cache = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0)], schema)
    batch = spark.createDataFrame([("b", 3.0, 3.0), ("c", 4.0, 4.0)], schema)
    once = upsert_cache(cache, batch)
    twice = upsert_cache(once, batch)
    want = [("a", 1.0, 1.0), ("b", 3.0, 3.0), ("c", 4.0, 4.0)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_located_ads_keep_every_kept_row(spark, sf001):
    from cityreach.plans import ads as plan
    from cityreach.sources.tables import read_table

    reg = read_table(spark, sf001, "ad_register")
    located = plan.locate_ads(spark, sf001)
    assert located.count() == ads.kept_rows(reg).count()
    assert located.columns == plan.LOCATED_COLUMNS


def test_register_from_csv_with_semicolons_and_other_address_columns(spark, scratch_dir):
    from cityreach.plans.ads import geocode_from_cache
    from cityreach.sources.tables import read_register_csv

    # register rows invented for this test: a comma decimal, an abbreviated street, a missing number
    text = "\n".join([
        "NRO ANUNCIO;DOMICILIO_CALLE;METROS;DOMICILIO_ALTURA;TIPO",
        "77;Av. Invented;3,25;41.0;tótem",
        "78;Gral. Nobody;8;;Toldo",
    ])
    with open(f"{scratch_dir}/register.csv", "w") as fh:
        fh.write(text + "\n")
    reg = read_register_csv(spark, f"{scratch_dir}/register.csv")
    assert reg.columns[:3] == ["nro_anuncio", "domicilio_calle", "metros"]
    assert reg.count() == 2
    cache = spark.createDataFrame(
        [("avenida invented 41, ciudad de buenos aires, argentina", -34.5, -58.5, None)],
        "address string, lat double, long double, found_address string")
    got = {r.address: r for r in geocode_from_cache(reg, cache).collect()}
    hit = got["avenida invented 41, ciudad de buenos aires, argentina"]
    assert hit.hit and hit.found_address == hit.address and hit.n_ads == 1
    assert not got["general nobody , ciudad de buenos aires, argentina"].hit


@pytest.mark.parametrize("raw, number, degrees", [
    ("1234.0", "1234", 1234.0), (" 12 ", "12", 12.0), ("10,5", "", 10.5), ("-3.75", "-3", -3.75), (".5", "0", 0.5),
    ("1200D", "", None), ("12f", "", None), ("0x1p3", "", None), ("1e30", "", None), ("Infinity", "", None),
    ("NaN", "", None), ("9" * 40, "", 1e40), ("", "", None), (None, "", None)])
def test_only_plain_numbers_count(spark, raw, number, degrees):
    row = spark.createDataFrame([(raw,)], "s string").select(
        tx.house_number(F.col("s")), tx.parse_decimal_comma(F.col("s"))).first()
    assert tuple(row) == (number, degrees)

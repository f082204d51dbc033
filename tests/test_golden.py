"""The whole star build on five hand-made rows, with expected tables worked out by hand.

The site names, places and values are made up for the test.
"""

import math

import pytest
from pyspark.sql import functions as F
from haze.plans.analytics import facts_with_continent
from haze.plans.star import build_star
from haze.sources.daily import INSTRUMENT_HEADER, SRC_FILE, SRC_ROW
from tests.test_spatial import shapes

HEADER = ["AERONET_Site", "Date(dd:mm:yyyy)", "Time(hh:mm:ss)", "Day_of_Year", "AOD_870nm", "AOD_500nm",
          "AOD_340nm", "AOD_675nm", "Precipitable_Water(cm)", "440-870_Angstrom_Exponent", "N[AOD_500nm]",
          "Data_Quality_Level", "Site_Latitude(Degrees)", "Site_Longitude(Degrees)", "Site_Elevation(m)"]
ROWS = [
    "Alpha,31:12:2019,12:00:00,365,-999,0.5,0.75,-999,1.25,1.5,12,lev20,2,2,100",
    "Beta,29:02:2020,12:00:00,60,0.125,0.25,-999,-999,-999,1.0,8,lev20,120,35,20",
    "Alpha,1:3:2020,12:00:00,61,0.25,-999,-999,-999,2.5,1.25,0,lev20,2,2,100",
    "Gamma,01:03:2020,12:00:00,61,-999,-0.125,-999,-999,0.5,-999,3,lev20,5,12,-999",
    "Delta,02:03:2020,12:00:00,62,-999,-999,-999,-999,0.75,0.5,0,lev20,1,31,5",
]


def wide_from(spark, header, rows):
    data = [tuple(r.split(",")) + ("golden.csv", i) for i, r in enumerate(rows)]
    schema = ", ".join(f"`{h}` string" for h in header) + f", {SRC_FILE} string, {SRC_ROW} long"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def star(spark):
    return build_star(wide_from(spark, HEADER, ROWS), shapes(spark), cols=INSTRUMENT_HEADER)


def test_dimensions(star):
    assert [tuple(r) for r in star.dim_wavelength.orderBy("id_wavelength").collect()] == [
        (1, 340.0, "UV", "fine-sensitive"), (2, 500.0, "VIS", "fine-sensitive"), (3, 870.0, "NIR", "coarse-sensitive")]
    dates = [(r.id_date, str(r.Date), r.Year, r.Month, r.Day, r.Day_of_Year)
             for r in star.dim_date.orderBy("id_date").collect()]
    assert dates == [(1, "2019-12-31", 2019, 12, 31, 365), (2, "2020-02-29", 2020, 2, 29, 60),
                     (3, "2020-03-01", 2020, 3, 1, 61)]
    sites = [tuple(r) for r in star.dim_site.orderBy("id_site").collect()]
    assert sites == [(1, "Beta", 35.0, 120.0, 20.0, None, None), (2, "Alpha", 2.0, 2.0, 100.0, "A", "West"),
                     (3, "Gamma", 5.0, 12.0, None, "B", "East")]


def test_fact(star):
    facts = [tuple(r) for r in star.fact.orderBy("Fact_ID").collect()]
    assert facts == [
        (1, 2, 3, 1, "coarse", 0.125, None, 1.0), (2, 3, 3, 2, "mixed", 0.25, 2.5, 1.25),
        (3, 1, 2, 2, "fine", 0.5, 1.25, 1.5), (4, 2, 2, 1, "coarse", 0.25, None, 1.0),
        (5, 3, 2, 3, None, -0.125, 0.5, None), (6, 1, 1, 2, "fine", 0.75, 1.25, 1.5)]
    assert star.rejects.count() == 0


def test_name_fan_out_and_location_match(spark):
    header = ["AERONET_Site", "Date(dd:mm:yyyy)", "AOD_500nm", "440-870_Angstrom_Exponent", "Precipitable_Water(cm)",
              "Site_Latitude(Degrees)", "Site_Longitude(Degrees)", "Site_Elevation(m)"]
    rows = ["Twin,01:01:2020,0.1,1.2,1,10,10,5", "Twin,02:01:2020,0.2,1.2,1,10,10,6"]
    wide = wide_from(spark, header, rows)
    by_name = build_star(wide, None, cols=INSTRUMENT_HEADER)
    by_loc = build_star(wide, None, cols=INSTRUMENT_HEADER, site_match="location")
    assert by_name.fact.count() == 4 and by_loc.fact.count() == 2
    assert sorted(r.Fact_ID for r in by_name.fact.collect()) == [1, 2, 3, 4]


def test_rejects_and_null_names(spark):
    header = ["AERONET_Site", "Date(dd:mm:yyyy)", "AOD_500nm", "440-870_Angstrom_Exponent", "Precipitable_Water(cm)",
              "Site_Latitude(Degrees)", "Site_Longitude(Degrees)", "Site_Elevation(m)"]
    rows = ["Lost,01:01:2020,0.1,1.2,1,95,100,5",       # no valid coordinates: no_site
            "Okay,31:02:2020,0.1,1.2,1,10,10,5",        # impossible date: bad_date
            "Okay,01:01:2020,inf,inf,1,10,10,5",        # infinite AOD: non_finite
            "Okay,02:01:2020,0.3,inf,1,10,10,5",        # infinite exponent: fine, stored as null
            ",03:01:2020,0.4,0.5,1,20,20,5"]            # null name with valid coordinates
    star = build_star(wide_from(spark, header, rows).replace("", None), None, cols=INSTRUMENT_HEADER)
    reasons = sorted(r.reason for r in star.rejects.collect())
    assert reasons == ["bad_date", "no_site", "non_finite"]
    facts = {r.AOD_Value: r for r in star.fact.collect()}
    assert facts[0.3].Particle_type == "fine" and facts[0.3].Angstrom_Exponent is None
    null_site = star.site_rows.where(F.col("AERONET_Site").isNull()).collect()
    assert len(null_site) == 1 and facts[0.4].id_site == null_site[0].id_site
    dates = [str(r.Date) for r in star.dim_date.orderBy("Date").collect()]
    assert dates == ["2020-01-01", "2020-01-02", "2020-01-03"]


def test_band_order_changes_keys_only(spark):
    star1 = build_star(wide_from(spark, HEADER, ROWS), None, cols=INSTRUMENT_HEADER)
    order = [0, 1, 2, 3, 6, 5, 4, 7, 8, 9, 10, 11, 12, 13, 14]
    header2 = [HEADER[i] for i in order]
    rows2 = [",".join(r.split(",")[i] for i in order) for r in ROWS]
    star2 = build_star(wide_from(spark, header2, rows2), None, cols=INSTRUMENT_HEADER)

    def content(s):
        joined = s.fact.join(s.dim_site, "id_site").join(s.dim_date, "id_date").join(s.dim_wavelength, "id_wavelength")
        return sorted((r.AERONET_Site, str(r.Date), r.Wavelength_nm, r.AOD_Value) for r in joined.collect())
    assert content(star1) == content(star2)
    assert [r.AERONET_Site for r in star1.dim_site.orderBy("id_site").collect()] == ["Beta", "Alpha", "Gamma"]
    assert [r.AERONET_Site for r in star2.dim_site.orderBy("id_site").collect()] == ["Alpha", "Beta", "Gamma"]


def test_missing_exponent_column(spark):
    header = ["AERONET_Site", "Date(dd:mm:yyyy)", "AOD_500nm", "Site_Latitude(Degrees)", "Site_Longitude(Degrees)"]
    star = build_star(wide_from(spark, header, ["Solo,01:01:2020,0.1,10,10"]), None, cols=INSTRUMENT_HEADER)
    r = star.fact.collect()[0]
    assert r.Particle_type is None and r.Angstrom_Exponent is None and r.Precipitable_Water is None


def test_no_band_columns_raises(spark):
    wide = wide_from(spark, ["AERONET_Site", "N[AOD_500nm]", "AOD_500nm_x"], ["A,1,2"])
    with pytest.raises(ValueError):
        build_star(wide, None, cols=INSTRUMENT_HEADER)


def test_csv_file_to_star(spark, tmp_path):
    from haze.sources.daily import read_daily_csv
    path = tmp_path / "readings.csv"
    path.write_text("\n".join([",".join(HEADER)] + ROWS) + "\n", encoding="utf-8")
    star = build_star(read_daily_csv(spark, str(path)), shapes(spark), cols=INSTRUMENT_HEADER)
    assert [tuple(r) for r in star.fact.orderBy("Fact_ID").collect()] == [
        (1, 2, 3, 1, "coarse", 0.125, None, 1.0), (2, 3, 3, 2, "mixed", 0.25, 2.5, 1.25),
        (3, 1, 2, 2, "fine", 0.5, 1.25, 1.5), (4, 2, 2, 1, "coarse", 0.25, None, 1.0),
        (5, 3, 2, 3, None, -0.125, 0.5, None), (6, 1, 1, 2, "fine", 0.75, 1.25, 1.5)]
    assert [r.AERONET_Site for r in star.dim_site.orderBy("id_site").collect()] == ["Beta", "Alpha", "Gamma"]

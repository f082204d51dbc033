"""Jobs on a few readings made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from haze.plans import analytics, quality, timeseries

PLACE = {"Site_Latitude_Degrees": 10.0, "Site_Longitude_Degrees": 20.0, "Site_Elevation_m": 5.0}


@pytest.fixture
def stored(spark, small_dir, tmp_path):
    """Store readings, given as (site, date text, other columns), beside an empty table of boundaries."""
    def store(*readings):
        schema = spark.read.parquet(f"{small_dir}/aod_daily.parquet").schema
        rows = [{"AERONET_Site": site, "Date_dd_mm_yyyy": date, "Time_hh_mm_ss": "12:00:00", **PLACE, **values}
                for site, date, values in readings]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema).coalesce(1).write.parquet(
            f"{tmp_path}/aod_daily.parquet")
        spark.read.parquet(f"{small_dir}/country_shapes.parquet").limit(0).write.parquet(f"{tmp_path}/country_shapes.parquet")
        return str(tmp_path)
    return store


def at_500(*values):
    return [(site, date, {"AOD_500nm": value}) for site, date, value in values]


def test_anomaly_and_median(spark, stored):
    base = stored(*at_500(("A", "01:01:2020", 0.1), ("A", "02:01:2021", 0.3), ("A", "05:02:2020", 0.5),
                          ("A", "06:01:2020", -999.0), ("A", "30:02:2020", 7.0), (None, "01:01:2020", 0.7)))
    found = {(r.AERONET_Site, r.Date): (r.clim_mean, r.anomaly) for r in timeseries.aod_daily_anomaly(spark, base).collect()}
    assert found == {("A", dt.date(2020, 1, 1)): (pytest.approx(0.2), pytest.approx(-0.1)),
                     ("A", dt.date(2021, 1, 2)): (pytest.approx(0.2), pytest.approx(0.1)),
                     ("A", dt.date(2020, 2, 5)): (0.5, 0.0), (None, dt.date(2020, 1, 1)): (0.7, 0.0)}
    assert [tuple(r) for r in analytics.approx_median_aod500_by_site(spark, base).collect()] == [("A", 3, 0.3)]


def test_fitted_exponent(spark, stored):
    bands = {f"AOD_{nm}nm": 0.2 * (nm / 500) ** -1.3 for nm in (440, 500, 675, 870)}
    base = stored(("A", "01:01:2020", {**bands, "AOD_340nm": -999.0, "AOD_380nm": -0.1}),
                  ("B", "01:01:2020", {"AOD_440nm": 0.2, "AOD_500nm": 0.1}))
    row, = timeseries.spectral_fit_angstrom(spark, base).collect()
    assert (row.AERONET_Site, row.n_bands, row.ae_fit) == ("A", 4, pytest.approx(1.3))


def test_counts_that_contradict_their_values(spark, stored):
    pairs = [(0.1, 0), (0.2, None), (-999.0, 3), (0.3, 5), (None, 0)]
    base = stored(*[("A", "01:01:2020", {"AOD_500nm": value, "N_AOD_500nm": count}) for value, count in pairs])
    found = {r.value_column: (r.present_zero, r.missing_positive)
             for r in quality.count_value_consistency(spark, base).collect()}
    assert found.pop("AOD_500nm") == (2, 1) and set(found.values()) == {(0, 0)}


def test_quarantine_gives_the_first_reason(spark, stored):
    where = lambda latitude, longitude: {"Site_Latitude_Degrees": latitude, "Site_Longitude_Degrees": longitude}
    base = stored(("good", "01:01:2020", {}), ("swapped", "01:01:2020", where(100.0, 20.0)), (" ", "30:02:2020", {}),
                  (None, "01:01:2020", {}), ("no such day", "30:02:2020", where(95.0, 95.0)),
                  ("off the map", "01:01:2020", where(95.0, 95.0)), ("nowhere", "01:01:2020", where(None, 20.0)))
    assert {r.AERONET_Site: r.reason for r in quality.daily_quarantine(spark, base).collect()} == {
        " ": "no_site", None: "no_site", "no such day": "bad_date", "off the map": "bad_coordinates",
        "nowhere": "bad_coordinates"}


def test_repeated_site_days(spark, stored):
    seen = lambda instrument: {"AERONET_Instrument_Number": instrument, "AOD_500nm": 0.1}
    base = stored(("A", "01:03:2020", seen(1)), ("A", "01:03:2020", seen(1)), ("A", "01:03:2020", seen(2)),
                  ("A", "02:03:2020", seen(1)), ("B", "01:03:2020", seen(1)), (None, "01:03:2020", seen(1)),
                  (None, "01:03:2020", seen(1)))
    assert [tuple(r) for r in quality.duplicate_site_days(spark, base).collect()] == [("A", dt.date(2020, 3, 1), 3, 2, 2)]


def test_site_rows_and_years(spark, stored):
    base = stored(
        ("A", "01:01:2020", {"AOD_500nm": 0.1, "AOD_440nm": 0.3, "Precipitable_Water_cm": 1.0, "Angstrom_Exponent_440_870": 1.5}),
        ("A", "02:01:2020", {"AOD_500nm": 0.2}), ("A", "03:01:2021", {"AOD_500nm": 0.4}),
        ("moved", "01:01:2020", {"AOD_500nm": 0.5, "AOD_440nm": 0.6}),
        ("moved", "02:01:2020", {"AOD_500nm": 0.7, "Site_Latitude_Degrees": 11.0}))
    years = {r.Year: (r.n_facts, r.n_days, r.avg_aod, r.avg_water, r.avg_ae)
             for r in analytics.site_year_summary(spark, base).where("AERONET_Site = 'A'").collect()}
    assert years == {2020: (3, 2, pytest.approx(0.2), 1.0, 1.5), 2021: (1, 1, 0.4, None, None)}
    # Readings match sites by name, so each of the three counts for both places.
    assert [tuple(r) for r in quality.site_name_conflicts(spark, base).collect()] == [("moved", 2, 3, 6)]
    nowhere = quality.sites_without_country(spark, base).collect()
    assert sorted((r.AERONET_Site, r.Latitude, r.n_facts) for r in nowhere) == [
        ("A", 10.0, 4), ("moved", 10.0, 3), ("moved", 11.0, 3)]
    assert quality.foreign_key_check(spark, base).count() == 0

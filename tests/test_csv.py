"""CSV lines with their own headers, byte-order marks, carriage returns, quotes and broken lines.

All file names, sites and values are made up for the test.
"""

import datetime as dt

from haze.sources.csv_drops import parse_csv_lines, quarantine_csv_lines

BOM = "﻿"


def drops(spark):
    f1 = [BOM + "AERONET_Site,Date(dd:mm:yyyy),Time(hh:mm:ss),AOD_500nm,N[AOD_500nm],Site_Latitude(Degrees)",
          '"Port, North",1:3:2020,12:00:00,0.25,7,10.5',
          "Plain,31:02:2020,12:00:00,-999.000000,0,n/a",
          "",
          "AERONET_Site,Date(dd:mm:yyyy),Time(hh:mm:ss),AOD_500nm,N[AOD_500nm],Site_Latitude(Degrees)",
          "Short,01:03:2020,12:00:00",
          "Junk,01:03:2020,12:00:00, 0.5 ,x,inf"]
    f2 = [h + "\r" for h in ["Site_Longitude(Degrees),AOD_870nm,AERONET_Site,440-870_Angstrom_Exponent",
                             "12.5,0.1,Cr,1.25", "-999,nan,,1e3", "\r"]]
    rows = [("b.csv", i + 1, line) for i, line in enumerate(f1)] + [("a.csv", i + 1, line) for i, line in enumerate(f2)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ingest_takes_values_by_header(spark):
    got = {(r.file_name, r.line_no): r for r in parse_csv_lines(drops(spark)).collect()}
    assert set(got) == {("b.csv", 2), ("b.csv", 3), ("b.csv", 7), ("a.csv", 2), ("a.csv", 3)}
    r = got[("b.csv", 2)]
    assert (r.AERONET_Site, r.Date, r.Time, r.AOD_500nm, r.N_AOD_500nm, r.Latitude) == (
        "Port, North", dt.date(2020, 3, 1), "12:00:00", 0.25, 7, 10.5)
    r = got[("b.csv", 3)]
    assert r.Date is None and r.AOD_500nm is None and r.N_AOD_500nm == 0 and r.Latitude is None
    r = got[("b.csv", 7)]
    assert r.AOD_500nm == 0.5 and r.N_AOD_500nm is None and r.Latitude is None
    r = got[("a.csv", 2)]
    assert (r.Longitude, r.AOD_870nm, r.AERONET_Site, r.Angstrom_Exponent, r.AOD_500nm) == (12.5, 0.1, "Cr", 1.25, None)
    r = got[("a.csv", 3)]
    assert r.Longitude is None and r.AOD_870nm is None and r.AERONET_Site is None and r.Angstrom_Exponent is None


def test_quarantine_reasons(spark):
    got = {(r.file_name, r.line_no): r.reason for r in quarantine_csv_lines(drops(spark)).collect()}
    assert got == {("b.csv", 4): "empty", ("b.csv", 5): "header", ("b.csv", 6): "field_count",
                   ("a.csv", 4): "field_count"}


def test_quotes_open_from_the_left_and_numbers_start_with_a_digit(spark):
    lines = ["AERONET_Site,AOD_500nm,AOD_870nm", '"x",.5,"0.25', 'a"b,c"d,1.5,2', '"open,1,2', "plain,+3,-0.5\r", ",,"]
    made = spark.createDataFrame([("c.csv", i + 1, x) for i, x in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.AERONET_Site, r.AOD_500nm, r.AOD_870nm) for r in parse_csv_lines(made).collect()}
    assert got == {2: ("x", None, None), 3: ('a"b,c"d', 1.5, 2.0), 5: ("plain", 3.0, -0.5), 6: (None, None, None)}
    assert [(r.line_no, r.reason) for r in quarantine_csv_lines(made).collect()] == [(4, "field_count")]

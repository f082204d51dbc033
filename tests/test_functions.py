"""Threshold and parsing rules on small rows built here, including odd values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from haze.functions.classify import particle_type, sensitive_aerosol, spectral_band
from haze.functions.clean import clean_number, parse_date, text_to_double
from haze.plans.star import repair_coordinates


def test_particle_type_thresholds(spark):
    vals = [-0.2, 1.0, 1.25, 1.5, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in vals], "ae double")
    got = [r[0] for r in df.select(particle_type(F.col("ae"))).collect()]
    assert got == ["coarse", "coarse", "mixed", "fine", None, None, "fine", "coarse"]


def test_band_and_sensitivity_labels(spark):
    df = spark.createDataFrame([(w,) for w in [399.0, 400.0, 500.0, 501.0, 700.0, 701.0, 799.0, 800.0]], "w double")
    rows = df.select(spectral_band(F.col("w")), sensitive_aerosol(F.col("w"))).collect()
    assert [r[0] for r in rows] == ["UV", "VIS", "VIS", "VIS", "VIS", "NIR", "NIR", "NIR"]
    assert [r[1] for r in rows] == ["fine-sensitive", "fine-sensitive", "fine-sensitive", "balanced", "balanced",
                                    "balanced", "balanced", "coarse-sensitive"]


def test_parse_date_accepts_unpadded_and_rejects_impossible(spark):
    texts = ["1:3:2020", "01:03:2020", "31:02:2020", "00:05:2001", "12:13:2004", "2020-03-01", "", "N/A", None,
             "29:02:2020", "29:02:2019", "1:3:20201"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert got == [dt.date(2020, 3, 1), dt.date(2020, 3, 1), None, None, None, None, None, None, None,
                   dt.date(2020, 2, 29), None, None]


def test_text_numbers(spark):
    texts = ["0.051279", " 0.05 ", "-999.000000", "-999", "n/a", "", "0,05", "NaN", "inf", "-Infinity", "1e-3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    raw = [r[0] for r in df.select(text_to_double(F.col("t"))).collect()]
    assert raw[:4] == [0.051279, 0.05, -999.0, -999.0]
    assert raw[4:7] == [None, None, None]
    assert math.isnan(raw[7]) and raw[8] == float("inf") and raw[9] == float("-inf")
    assert raw[10] is None and raw[11] is None
    clean = [r[0] for r in df.select(clean_number(df, "t")).collect()]
    assert clean[:4] == [0.051279, 0.05, None, None]
    assert clean[7] is None and clean[8] == float("inf")


def test_numeric_sentinels_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [-999.0, float("nan"), -0.01, 5.9, None]], "v double")
    assert [r[0] for r in df.select(clean_number(df, "v")).collect()] == [None, None, -0.01, 5.9, None]


def test_coordinate_repair_rules(spark):
    rows = [("s1", 120.0, 35.0), ("s2", 90.0, 180.0), ("s3", 95.0, 100.0), ("s4", 200.0, 10.0),
            ("s5", None, 10.0), ("s6", -90.0, -180.0), ("s7", -999.0, 5.0)]
    df = spark.createDataFrame(rows, "AERONET_Site string, Latitude double, Longitude double")
    got = {r["AERONET_Site"]: (r["action"], r["Latitude"], r["Longitude"])
           for r in repair_coordinates(df).collect()}
    assert got["s1"] == ("swapped", 35.0, 120.0)
    assert got["s2"] == ("kept", 90.0, 180.0)
    assert got["s3"][0] == "dropped"
    assert got["s4"][0] == "dropped"
    assert got["s5"][0] == "dropped"
    assert got["s6"] == ("kept", -90.0, -180.0)
    assert got["s7"][0] == "dropped"

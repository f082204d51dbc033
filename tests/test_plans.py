"""What the plans of jobs read, and jobs whose results must not depend on the session or on data order."""

import datetime as dt

from pyspark.sql import functions as F

from haze.plans.classifier import predict_missing_types, spectral_features
from haze.plans.timeseries import aod_monthly_climatology
from haze.streaming.feed import lag_days, latest_before, utc_month


def test_a_series_of_one_band_reads_one_band(spark, small_dir, capsys):
    aod_monthly_climatology(spark, small_dir).explain("formatted")
    read = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<AERONET_Site:string,Date_dd_mm_yyyy:string,AOD_500nm:double>"]


def test_lags_and_months_are_in_utc(spark):
    rows = spark.sql("SELECT timestamp'2020-03-01 01:30:00Z' AS received_at, date'2020-02-28' AS day")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows.select(lag_days(F.col("day")), utc_month(F.col("received_at"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(got[0] - 2.0625) < 1e-9 and got[1] == dt.date(2020, 3, 1)


def test_latest_date_before_each_record(spark):
    hours = [0, 0, 0, 2, 2, 5]
    days = [3, 9, 1, 4, 12, 2]
    rows = [(i, dt.datetime(2020, 1, 1, h), dt.date(2020, 1, d)) for i, (h, d) in enumerate(zip(hours, days))]
    made = spark.createDataFrame(rows, "seq bigint, received_at timestamp, day date")
    got = {r.seq: r.prior and r.prior.day for r in latest_before(made, "day", "prior").collect()}
    assert got == {0: None, 1: 3, 2: 9, 3: 9, 4: 9, 5: 12}


def test_readings_with_too_few_bands_get_no_type(spark):
    made = [(f"s{i}", "01:01:2020", 1, 0.5 + i / 100, 0.2, 1.9 if i % 2 else 0.5) for i in range(40)]
    made += [("two", "01:01:2020", 1, 0.5, 0.2, None), ("one", "01:01:2020", 1, 0.5, None, None),
             ("none", "01:01:2020", 1, None, None, None)]
    wide = spark.createDataFrame(made, "AERONET_Site string, Date_dd_mm_yyyy string, AERONET_Instrument_Number int, "
                                       "AOD_440nm double, AOD_870nm double, Angstrom_Exponent_440_870 double")
    got = {r.AERONET_Site: r.predicted_type for r in predict_missing_types(spectral_features(wide)).collect()}
    assert set(got) == {"two", "one", "none"} and got["two"] and got["one"] is None and got["none"] is None

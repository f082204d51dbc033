"""Profiling, quality and time-series jobs against pandas over the tables with odd rows."""

import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from haze.plans import classifier, quality, regimes, star_jobs, timeseries
from haze.plans.inputs import load_star
from tests.conftest import data_dir

ODD = "odd"


@pytest.fixture(scope="module")
def raw():
    return pd.read_parquet(os.path.join(data_dir(ODD), "aod_daily.parquet"))


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, str):
        t = v.strip()
        if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
            return float(t)
        return None
    return float(v)


def test_site_name_variants(spark, raw):
    names = raw.AERONET_Site.dropna()
    keys = {}
    for n in set(names):
        keys.setdefault(unicodedata.normalize("NFC", n).strip().lower(), set()).add(n)
    exp = {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in keys.items() if len(v) >= 2}
    got = {r.name_key: (r.spellings, r.n_rows) for r in quality.site_name_variants(spark, data_dir(ODD)).collect()}
    assert {k: v[0] for k, v in got.items()} == exp
    for k, (sp, n) in got.items():
        assert n == int(names.isin(sp).sum())


@pytest.fixture(scope="module")
def valid500(spark):
    rows = star_jobs.aod_long(spark, data_dir(ODD)).toPandas()
    rows = rows[rows.Date.notna() & np.isfinite(rows.AOD_Value.astype(float)) & (rows.Wavelength_nm == 500)]
    return rows[rows.AERONET_Site.notna()]


def test_rolling_mean(spark, valid500):
    daily = valid500.groupby(["AERONET_Site", "Date"]).AOD_Value.mean().reset_index()
    got = {(r.AERONET_Site, r.Date): r for r in timeseries.aod_rolling_30d(spark, data_dir(ODD)).collect()}
    assert len(got) == len(daily)
    for site, grp in daily.groupby("AERONET_Site"):
        dates = pd.to_datetime(grp.Date)
        for d, v in zip(grp.Date, grp.AOD_Value):
            win = grp[(dates >= pd.Timestamp(d) - pd.Timedelta(days=29)) & (dates <= pd.Timestamp(d))]
            r = got[(site, d)]
            assert r.days_in_window == len(win) and math.isclose(r.rolling_mean_30d, win.AOD_Value.mean(), rel_tol=1e-9)


def test_high_aod_episodes(spark, valid500):
    daily = valid500.groupby(["AERONET_Site", "Date"]).AOD_Value.max().reset_index()
    high = daily[daily.AOD_Value > 1.0].sort_values(["AERONET_Site", "Date"])
    exp = []
    for site, grp in high.groupby("AERONET_Site"):
        run = []
        for d, v in zip(grp.Date, grp.AOD_Value):
            if run and (d - run[-1][0]).days == 1:
                run.append((d, v))
            else:
                if run:
                    exp.append((site, run[0][0], run[-1][0], len(run), max(x for _, x in run)))
                run = [(d, v)]
        if run:
            exp.append((site, run[0][0], run[-1][0], len(run), max(x for _, x in run)))
    got = sorted(tuple(r) for r in timeseries.high_aod_episodes(spark, data_dir(ODD)).collect())
    assert got == sorted(exp)


def test_trend_slope(spark, valid500):
    df = valid500.assign(Year=pd.to_datetime(valid500.Date).dt.year)
    annual = df.groupby(["AERONET_Site", "Year"]).AOD_Value.mean().reset_index()
    got = {r.AERONET_Site: r for r in timeseries.aod_trend_by_site(spark, data_dir(ODD)).collect()}
    for site, grp in annual.groupby("AERONET_Site"):
        if len(grp) < 5:
            assert site not in got
            continue
        slope = np.polyfit(grp.Year.astype(float), grp.AOD_Value, 1)[0]
        assert math.isclose(got[site].slope_per_year, slope, rel_tol=1e-6, abs_tol=1e-12)


def test_kmeans_matches_plain_loop(spark):
    star = load_star(spark, data_dir(ODD), with_shapes=False)
    feats = regimes.site_features(star.valid).toPandas().sort_values("AERONET_Site", key=lambda s: s.map(lambda x: x.encode()))
    got = {r.AERONET_Site: r.cluster for r in regimes.kmeans_sites(regimes.site_features(star.valid)).collect()}
    x = feats[["f_log_aod", "f_ae"]].to_numpy()
    k = min(4, len(x))
    centers = x[:k].copy()
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centers[c] = x[assign == c].mean(axis=0)
    assert got == dict(zip(feats.AERONET_Site, assign.tolist()))


def test_classifier_held_out_accuracy(spark):
    from haze.plans.inputs import load_wide
    feats = classifier.spectral_features(load_wide(spark, data_dir("sf0.01"), with_order=False))
    _, accuracy = classifier.train_particle_model(feats)
    assert accuracy >= 0.85


def test_name_variants_on_built_rows(spark):
    # Made-up site names for the test: one place spelled five ways, plus an unrelated name.
    nfc = unicodedata.normalize("NFC", "Rivière_Station")
    nfd = unicodedata.normalize("NFD", "Rivière_Station")
    rows = [(nfc,), (nfc,), (nfd,), (" " + nfc,), (nfc.upper(),), ("Other",), (None,)]
    df = spark.createDataFrame(rows, "AERONET_Site string")
    got = quality.name_variants(df).collect()
    assert len(got) == 1
    r = got[0]
    assert r.name_key == nfc.lower()
    assert r.spellings == sorted({nfc, nfd, " " + nfc, nfc.upper()}, key=lambda x: x.encode("utf-8"))
    assert r.n_rows == 5

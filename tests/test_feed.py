"""Streaming feed jobs against straightforward sequential versions over the same records."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from haze.session import scratch_path
from haze.streaming import feed
from tests.conftest import data_dir


def _date(text):
    if text is None or not re.fullmatch(r"\d{1,2}:\d{1,2}:\d{4}", text):
        return None
    d, m, y = (int(p) for p in text.split(":"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def records():
    pdf = pd.read_parquet(os.path.join(data_dir("odd"), "aod_feed.parquet"))
    pdf = pdf.drop_duplicates("seq").copy()
    pdf["pdate"] = pdf["Date_dd_mm_yyyy"].map(_date)
    return pdf


def _key(r):
    site = None if pd.isna(r.AERONET_Site) else r.AERONET_Site
    inst = None if pd.isna(r.AERONET_Instrument_Number) else int(r.AERONET_Instrument_Number)
    return (site, r.pdate, inst)


def expected_latest(records):
    best = {}
    for r in records.itertuples():
        if r.pdate is None:
            continue
        k = _key(r)
        v = (pd.Timestamp(r.received_at), r.seq)
        if k not in best or v > best[k][0]:
            best[k] = (v, r.seq)
    return sorted(s for _, s in best.values())


def test_dedup_keeps_each_record_once(spark, records):
    got = feed.feed_dedup(spark, data_dir("odd"))
    assert sorted(r.seq for r in got.select("seq").collect()) == sorted(records.seq)


def test_latest_version(spark, records):
    got = feed.feed_latest_version(spark, data_dir("odd"))
    assert sorted(r.seq for r in got.select("seq").collect()) == expected_latest(records)


def test_resume_after_stop_equals_uninterrupted(spark, records):
    got = feed.feed_resume_after_stop(spark, data_dir("odd"), stops=2)
    assert sorted(r.seq for r in got.select("seq").collect()) == expected_latest(records)


def test_restart_applies_nothing_twice(spark, records):
    root = scratch_path(spark, "feed_restart_test")
    path = os.path.join(data_dir("odd"), "aod_feed.parquet")
    feed.LatestVersionTable(spark, root).update(path)
    feed.LatestVersionTable(spark, root).update(path)
    got = feed.LatestVersionTable(spark, root).read()
    assert sorted(r.seq for r in got.select("seq").collect()) == expected_latest(records)


def test_watermarked_daily_mean(spark, records):
    keyed = records[records.pdate.notna()].sort_values(["received_at", "seq"])
    latest = None
    sums = {}
    for r in keyed.itertuples():
        late = latest is not None and (latest - r.pdate).days > 30
        if not late and not pd.isna(r.AERONET_Site):
            v = r.AOD_500nm
            if v is not None and not pd.isna(v) and v != -999 and abs(v) != float("inf"):
                n, s = sums.get((r.AERONET_Site, r.pdate), (0, 0.0))
                sums[(r.AERONET_Site, r.pdate)] = (n + 1, s + v)
        latest = r.pdate if latest is None else max(latest, r.pdate)
    got = {(r.AERONET_Site, r.Date): (r.n_records, r.mean_aod500)
           for r in feed.feed_daily_mean_watermarked(spark, data_dir("odd")).collect()}
    assert set(got) == set(sums)
    for k, (n, s) in sums.items():
        assert got[k][0] == n and abs(got[k][1] - s / n) < 1e-9


def test_late_arrivals_and_lag_stats(spark, records):
    keyed = records[records.pdate.notna()].copy()
    midnight = pd.to_datetime(keyed.pdate.astype(str)).dt.tz_localize("UTC")
    keyed["lag"] = (keyed.received_at - midnight).dt.total_seconds() / 86400.0
    late = sorted(keyed[keyed.lag > 30].seq)
    assert sorted(r.seq for r in feed.feed_late_arrivals(spark, data_dir("odd")).collect()) == late
    stats = {r.month_start: r for r in feed.feed_arrival_lag_stats(spark, data_dir("odd")).collect()}
    keyed["month"] = keyed.received_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    for month, grp in keyed.groupby("month"):
        r = stats[month]
        assert r.n_records == len(grp) and r.n_late == int((grp.lag > 30).sum())
        assert abs(r.max_lag_days - grp.lag.max()) < 1e-6 and abs(r.mean_lag_days - grp.lag.mean()) < 1e-6


def test_merge_into_daily_replaces_matching_keys(spark, records):
    merged = feed.feed_merge_into_daily(spark, data_dir("odd"))
    daily = pd.read_parquet(os.path.join(data_dir("odd"), "aod_daily.parquet"))
    daily["pdate"] = daily["Date_dd_mm_yyyy"].map(_date)
    latest_keys = {_key(r) for r in records[records.seq.isin(expected_latest(records))].itertuples()}
    kept = sum(1 for r in daily.itertuples() if r.pdate is None or _key(r) not in latest_keys)
    counts = {r.source: r["count"] for r in merged.groupBy("source").count().collect()}
    assert counts == {"daily": kept, "feed": len(latest_keys)}


def _fact_content(facts, dim_site, dim_date, dim_wl):
    joined = facts.join(dim_site, "id_site").join(dim_date, "id_date").join(dim_wl, "id_wavelength")
    cols = ["AERONET_Site", "raw_latitude", "raw_longitude", "Elevation", "Date", "Wavelength_nm", "AOD_Value",
            "Particle_type", "Precipitable_Water", "Angstrom_Exponent"]
    return sorted((tuple(str(v) for v in r) for r in joined.select(*cols).collect()))


def test_incremental_star_equals_rebuild(spark):
    from pyspark.sql import functions as F

    from haze.plans.star import build_star
    from haze.sources.daily import SRC_FILE, SRC_ROW, read_daily
    from haze.streaming.star_upsert import IncrementalStar

    base = data_dir("odd")
    star = IncrementalStar(spark, scratch_path(spark, "inc_star_test"), None)
    star.initialize(read_daily(spark, os.path.join(base, "aod_daily.parquet")))
    feed_path = os.path.join(base, "aod_feed.parquet")
    star.update(feed_path)
    first = sorted(tuple(r) for r in star.current_facts().select("Fact_ID", "id_site", "AOD_Value").collect())
    star.update(feed_path)
    assert sorted(tuple(r) for r in star.current_facts().select("Fact_ID", "id_site", "AOD_Value").collect()) == first
    ids = [r.Fact_ID for r in star.current_facts().select("Fact_ID").collect()]
    assert len(ids) == len(set(ids))

    sites = star.table("dim_site").select(
        "id_site", "AERONET_Site", "raw_latitude", "raw_longitude", "Elevation")
    got = _fact_content(star.current_facts().drop("AERONET_Site", "Date", "AERONET_Instrument_Number"), sites,
                        star.table("dim_date").select("id_date", "Date"),
                        star.table("dim_wavelength").select("id_wavelength", "Wavelength_nm"))

    daily = spark.read.parquet(os.path.join(base, "aod_daily.parquet"))
    merged = feed.merge_into_daily(daily, feed.feed_latest_version(spark, base)).drop("source")
    merged = merged.withColumns({SRC_FILE: F.lit("m"), SRC_ROW: F.monotonically_increasing_id()})
    rebuilt = build_star(merged, None, site_match="location")
    expected = _fact_content(rebuilt.fact, rebuilt.site_rows.select(
        "id_site", "AERONET_Site", "raw_latitude", "raw_longitude", "Elevation"),
        rebuilt.dim_date.select("id_date", "Date"), rebuilt.dim_wavelength.select("id_wavelength", "Wavelength_nm"))
    assert got == expected

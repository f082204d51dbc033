"""Regional events, site versions and instrument pairs on made-up sites, some against brute force."""

import datetime as dt
import math
import random

import pytest

from haze.plans.events import CELL_REACH_KM, join_episodes, regional_aod_events, with_cells
from haze.plans.instruments import pair_bias
from haze.plans.site_history import site_versions, with_site_version
from haze.plans.timeseries import high_aod_episodes

DAY = dt.date(2020, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def expected_events(episodes, sites):
    group = list(range(len(episodes)))
    near = lambda a, b: any(km(p[1:], q[1:]) <= 500 for p in sites if p[0] == a for q in sites if q[0] == b)
    for i, a in enumerate(episodes):
        for j, b in enumerate(episodes[:i]):
            if group[i] != group[j] and (a[1] - b[2]).days <= 1 and (b[1] - a[2]).days <= 1 and near(a[0], b[0]):
                group = [group[j] if g == group[i] else g for g in group]
    events = []
    for g in set(group):
        some = [e for e, h in zip(episodes, group) if h == g]
        start, first = min((e[1], e[0]) for e in some)
        events.append((start, first, max(e[2] for e in some), len({e[0] for e in some}), len(some), max(e[3] for e in some)))
    return sorted(events)


def test_events_match_brute_force(spark):
    rng = random.Random(5)
    centres = [(10, 10), (10, 14.4), (89.5, 0), (-60, 179.9)]
    sites = [(f"site{i}", lat + rng.uniform(-0.4, 0.4), (lon + rng.uniform(-3, 3) + 180) % 360 - 180)
             for i in range(40) for lat, lon in [centres[i % 4]]]
    sites += [("site1", -30.0, 40.0), ("site2", -30.5, 40.5), ("corner", 90.0, 180.0), ("other corner", -90.0, -180.0)]
    episodes = []
    for name in sorted({s[0] for s in sites}) + ["nowhere"]:
        at = rng.randint(0, 12)
        for _ in range(4):
            end = at + rng.choice([0, 0, 1, 3])
            episodes.append((name, day(at), day(end), rng.uniform(1, 5)))
            at = end + rng.randint(2, 25)
    found = join_episodes(spark.createDataFrame(episodes, "AERONET_Site string, start_date date, end_date date, peak_aod double"),
                          spark.createDataFrame(sites, "AERONET_Site string, Latitude double, Longitude double"))
    events = expected_events(episodes, sites)
    assert sorted(map(tuple, found.collect())) == events and 20 < len(events) < len(episodes)


def test_cells_reach_no_farther_than_assumed(spark):
    rng = random.Random(1)
    points = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(3000)]
    points += [(90.0, 180.0), (-90.0, -180.0), (0.0, 180.0), (1.0, 0.0), (-1.0, 0.0)]
    for r in with_cells(spark.createDataFrame(points, "Latitude double, Longitude double")).collect():
        assert km((r.Latitude, r.Longitude), (r.cell_latitude, r.cell_longitude)) <= CELL_REACH_KM


def test_every_episode_has_one_event(spark, small_dir):
    assert sum(r.n_episodes for r in regional_aod_events(spark, small_dir).collect()) == high_aod_episodes(
        spark, small_dir).count()


def test_site_versions(spark):
    a, b, swapped = (10.0, 20.0, 5.0), (10.0, 20.0, 90.0), (20.0, 100.0, 1.0)
    places = {("A", 0): [a], ("A", 1): [a, b, b], ("A", 5): [b], ("A", 6): [(10.0, 20.0, None)], ("A", 7): [a, b],
              ("A", 8): [(95.0, 95.0, 5.0)], ("A", 9): [b],
              ("B", 3): [swapped], ("B", 4): [(100.0, 20.0, 1.0)], ("C", 1): [(1.0, 2.0, None)], (None, 1): [a]}
    rows = [(name, day(n), *p) for (name, n), found in places.items() for p in found]
    valid = spark.createDataFrame(rows, "AERONET_Site string, Date date, Latitude double, Longitude double, Elevation double")
    versions = site_versions(valid)
    assert sorted(map(tuple, versions.collect())) == [
        ("A", 1, *a, day(0), day(0), 1), ("A", 2, *b, day(1), day(6), 2), ("A", 3, *a, day(7), day(8), 1),
        ("A", 4, *b, day(9), None, 1), ("B", 1, *swapped, day(3), None, 2), ("C", 1, 1.0, 2.0, None, day(1), None, 1)]
    joined = with_site_version(valid, versions)
    assert joined.count() == len(rows)
    assert {(r.AERONET_Site, (r.Date - DAY).days): r.site_version for r in joined.collect()} == {
        ("A", 0): 1, ("A", 1): 2, ("A", 5): 2, ("A", 6): 2, ("A", 7): 3, ("A", 8): 3, ("A", 9): 4, ("B", 3): 1,
        ("B", 4): 1, ("C", 1): 1, (None, 1): None}


def test_instrument_pairs(spark):
    rows = [("A", day(0), 7, 0.1), ("A", day(0), 3, 0.3), ("A", day(0), 5, 0.2), ("A", day(1), 3, 0.5), ("A", day(1), 7, 0.7),
            ("A", day(2), 5, 9.0), ("B", day(0), 3, 0.1), ("B", day(0), 9, 0.1 + 1e-12)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in pair_bias(
        spark.createDataFrame(rows, "AERONET_Site string, Date date, instrument int, value double")).collect()}
    assert set(found) == {("A", 3, 5), ("A", 3, 7), ("A", 5, 7), ("B", 3, 9)}
    assert found["A", 3, 7] == (2, 0.0, pytest.approx(0.2)) and found["B", 3, 9] == (1, 0.0, 0.0)
    assert found["A", 3, 5] == (1, pytest.approx(-0.1), pytest.approx(0.1))
